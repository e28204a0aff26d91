"""Corpus operators as filters and edits of a table of documents.

Every function takes (spark, docs, data_dir) and returns ``docs`` with its
columns, whatever else they are named, and their decisions applied.  Null texts
count as empty.  ``n_chars`` follows the text where the table has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quizkit.llm.common import chunks, cut, fresh, read
from quizkit.llm.packing import pack_documents
from quizkit.llm.personal_data import masked, personal_spans
from quizkit.llm.quality import fit_quality, text_features
from quizkit.llm.repeats import keyed_texts, merged, repeated_spans
from quizkit.llm.simhash import simhash_groups


def with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The given columns of ``docs`` with a new text, and n_chars to match."""
    new = {"text": text}
    if "n_chars" in columns:
        new["n_chars"] = F.coalesce(F.length(text), F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return docs.select(*[new[c].alias(c) if c in new else F.col(f"`{c}`") for c in columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score is at least 0.5, learnt from the labels.

    The text statistics decide, so repeated rows stay or go together, and the
    rows are filtered where they are read, without a join."""
    labels = read(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(docs, labels)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [bool(model.score(text_features(t.as_py() or "")) >= 0.5) for t in batch.column("text")]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(work, docs.schema)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints link at 2 bits.

    The one with the smallest doc_id stays.  Rows that repeat a document stay
    once; different texts that share a doc_id are different documents.  Rows
    without doc_id cannot be told apart and all stay."""
    key, columns = fresh(docs, "text_key"), docs.columns
    keyed = docs.withColumn(key, F.when(F.col("doc_id").isNotNull(), keyed_texts(docs)[1]))
    groups = cut(simhash_groups(keyed, shingle=3, distance=2, id_col=key).withColumnRenamed("doc_id", key), "groups")
    others = groups.where(F.col(key) != F.col("component_id")).select(key).distinct()
    kept = keyed.join(others, key, "left_anti")
    repeated = groups.where(F.col(key) == F.col("component_id")).groupBy(key).count().where("count > 1").select(key)
    if repeated.isEmpty():
        return kept.select(columns)
    once = kept.join(repeated, key, "left_semi").dropDuplicates([key]).select(columns)
    return kept.join(repeated, key, "left_anti").select(columns).unionByName(once)


def whole_characters(data: bytes, start: int, stop: int) -> tuple[int, int]:
    """The span without characters that it only covers in part."""
    while start < stop and data[start] & 0xC0 == 0x80:
        start += 1
    while stop > start and stop < len(data) and data[stop] & 0xC0 == 0x80:
        stop -= 1
    return start, stop


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of 200 bytes that occur more than once.

    A character goes if all its bytes do.  Every document stays, even if
    nothing is left of its text."""
    spans, key, columns = fresh(docs, "spans"), fresh(docs, "text_key"), docs.columns
    texts, own = keyed_texts(docs)
    found = repeated_spans(texts, 200).select(F.col("doc_id").alias(key), F.col("spans").alias(spans))
    joined = docs.withColumn(key, own).join(found, key, "left").select(*columns, spans)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = columns.index("text")
        for batch in chunks(batches):
            texts = []
            for text, runs in zip(batch.column(place).to_pylist(), batch.column(spans).to_pylist()):
                if runs:
                    data = text.encode()
                    gone = [whole_characters(data, a, b) for a, b in merged([(r["start"], r["stop"]) for r in runs], len(data))]
                    edges = [0, *(x for run in gone for x in run), len(data)]
                    text = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
                texts.append(text)
            yield batch.set_column(place, "text", pa.array(texts, pa.string()))

    edited = joined.mapInArrow(work, joined.schema)
    return with_text(edited, F.col("text"), columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind, such as <email>."""
    found = personal_spans(docs)
    fixed, more = found.columns[-2:]
    return with_text(found, masked(F.col("text"), F.concat(fixed, more)), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 1024 tokens."""
    return pack_documents(docs, capacity=1024, end_id=2)
