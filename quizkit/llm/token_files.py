"""Flat token files, and the documents in them counted without an index."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quizkit.llm.byte_bpe import text_encoder
from quizkit.llm.common import cut, whole_texts
from quizkit.llm.vocabulary import ranks_path

# The id after the last one of the vocabulary, which no text encodes to.
END_OF_DOCUMENT = 50256
TOKEN = np.dtype("<u2")
# Tokens of a block that is searched at once.
BLOCK_TOKENS = 1 << 20
DOCUMENTS_PER_FILE = 20_000
# Bytes up to which one task reads a file whole; larger ones are read in ranges.
WHOLE_FILE = 64 << 20
BLOCKS = "file string, block long, head long, tail long, inner array<long>"


def write_token_files(docs: DataFrame, path: str, tokenizer_dir: str | None = None, text_col: str = "text") -> None:
    """Write all texts to ``path`` as flat files of 16-bit token ids.

    Each document is followed by END_OF_DOCUMENT, null and empty ones too;
    nothing else is stored.  Such a file is a text file whose lines are the ids'
    bytes and whose line separator is the end-of-document id, so Spark's own
    writer puts it wherever the cluster keeps its files.
    """
    ranks = ranks_path(tokenizer_dir)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(ranks)
        for batch in batches:
            lines = [encode(t.as_py()).astype(TOKEN).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary())], ["tokens"])

    separator = np.array([END_OF_DOCUMENT], TOKEN).tobytes().decode("latin-1")
    (whole_texts(docs.select(F.lit(0).alias("doc_id"), F.col(text_col).alias("text"))).mapInArrow(work, "tokens binary")
     .select(F.col("tokens").cast("string").alias("value"))
     .write.options(lineSep=separator, encoding="ISO-8859-1", maxRecordsPerFile=DOCUMENTS_PER_FILE).text(path))


def block_lengths(tokens: np.ndarray, end: int) -> tuple[int, int, np.ndarray]:
    """Tokens before the first separator of a block, tokens after its last, and
    the lengths of the documents between.  Without a separator all tokens come
    after the last, and the first number is -1."""
    at = np.flatnonzero(tokens == end)
    if not len(at):
        return -1, len(tokens), at
    return int(at[0]), len(tokens) - 1 - int(at[-1]), np.diff(at) - 1


def range_blocks(spark: SparkSession, file: str, size: int, end: int) -> DataFrame:
    """The blocks of one large file, whose byte ranges are read by separate tasks.

    Records must fill the file exactly, so they are as long as its number of
    tokens allows: one token at worst.
    """
    tokens, block_tokens = size // TOKEN.itemsize, BLOCK_TOKENS
    record = next(n for n in range(min(block_tokens, tokens), 0, -1) if tokens % n == 0)

    def work(part: int, records: Iterator[bytes]) -> Iterator[tuple]:
        block = part << 32
        while data := b"".join(islice(records, max(1, block_tokens // record))):
            head, tail, inner = block_lengths(np.frombuffer(data, TOKEN), end)
            yield file, block, head, tail, inner.tolist()
            block += 1

    # The path is a pattern to the reader, and a comma outside braces parts two paths.
    literal = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", file).replace(",", "{\\,}")
    ranges = spark.sparkContext.binaryRecords(literal, record * TOKEN.itemsize)
    return spark.createDataFrame(ranges.mapPartitionsWithIndex(work), BLOCKS, verifySchema=False)


def count_tokens(spark: SparkSession, path: str, end: int = END_OF_DOCUMENT) -> DataFrame:
    """(file, document, n_tokens) for every document in the token files at ``path``.

    ``document`` counts from 0 within the file in which the document ends.
    Separators are searched block by block.  A document that began in an
    earlier block, or in an earlier file in order of name, gets the tokens it
    has there from a running sum over the blocks, each of which is one short
    row.  Tokens after the last separator of all are one more document.  Files
    can have any size.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content")):
                tokens = np.frombuffer(content.as_buffer(), TOKEN)
                for block, start in enumerate(range(0, len(tokens), BLOCK_TOKENS)):
                    head, tail, inner = block_lengths(tokens[start:start + BLOCK_TOKENS], end)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file.as_py()]), pa.array([block]), pa.array([head], pa.int64()),
                         pa.array([tail], pa.int64()), pa.array([inner], pa.list_(pa.int64()))],
                        ["file", "block", "head", "tail", "inner"])

    files = spark.read.format("binaryFile").load(path)
    found = files.where(F.col("length") <= WHOLE_FILE).select("path", "content").mapInArrow(work, BLOCKS)
    for file, size in files.where(F.col("length") > WHOLE_FILE).select("path", "length").collect():
        found = found.unionByName(range_blocks(spark, file, size, end))
    blocks = cut(found, "token_blocks")
    order = Window.orderBy("file", "block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    has_end = F.col("head") >= 0
    sum_before = lambda value, window: F.coalesce(F.sum(value).over(window), F.lit(0))
    # ``so_far`` adds up all tails; what it was before the last separator's block isn't part of the open document.
    short = (blocks.select("file", "block", "head", "tail", F.when(has_end, F.size("inner") + 1).otherwise(0).alias("ends"))
             .withColumn("so_far", sum_before("tail", before))
             .withColumn("open", F.col("so_far") - F.coalesce(F.max(F.when(has_end, F.col("so_far"))).over(before), F.lit(0)))
             .withColumn("rest", F.when(F.lead("file").over(order).isNull(),
                                        F.col("tail") + F.when(has_end, 0).otherwise(F.col("open"))).otherwise(0))
             .withColumn("first", sum_before("ends", Window.partitionBy("file").orderBy("block").rowsBetween(
                 Window.unboundedPreceding, -1)))
             .select("file", "block", "open", "rest", "first"))
    none = F.array().cast("array<long>")
    lengths = F.concat(F.when(has_end, F.concat(F.array(F.col("open") + F.col("head")), F.col("inner"))).otherwise(none),
                       F.when(F.col("rest") > 0, F.array("rest")).otherwise(none))
    return (blocks.join(short, ["file", "block"]).select("file", "first", F.posexplode(lengths).alias("i", "n_tokens"))
            .select("file", (F.col("first") + F.col("i")).alias("document"), "n_tokens"))
