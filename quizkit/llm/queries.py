"""The corpus operators applied to whole tables, with production parameters.

Each function takes the session and a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quizkit.llm.byte_bpe import round_trip_digests
from quizkit.llm.common import read
from quizkit.llm.embedding_dedup import near_duplicate_vectors
from quizkit.llm.id_planes import read_id_files, write_id_files
from quizkit.llm.labelled import fold
from quizkit.llm.packing import pack_documents
from quizkit.llm.personal_data import KINDS, personal_spans, written
from quizkit.llm.quality import fit_quality, score_quality
from quizkit.llm.repeats import remove_repeats
from quizkit.llm.simhash import simhash_groups
from quizkit.llm.token_files import count_tokens, write_token_files
from quizkit.llm.topk import quantised, top_k, usable
from quizkit.llm.toxicity import fit_toxicity, score_toxicity
from quizkit.session import run_folder


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint (16 hex digits) and group."""
    found = simhash_groups(read(spark, data_dir, "documents"), shingle=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces, packed into sequences of 1024 tokens."""
    return pack_documents(read(spark, data_dir, "documents"), capacity=1024, end_id=2)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best other vectors, by integer inner product, for every vector
    whose id is divisible by 50."""
    table = read(spark, data_dir, "embeddings").where(usable(F.col("embedding")))
    vectors = table.select("vec_id", quantised(F.col("embedding"), 256).alias("components"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's links at cosine 0.9 or more, and its group."""
    return near_duplicate_vectors(read(spark, data_dir, "embeddings"), cosine=0.9)


def judged(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learnt from two thirds of the labels."""
    docs, held_out = read(spark, data_dir, "documents"), fold("doc_id", 3) == 1
    labels = read(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return judged(score_quality(docs, fit_quality(docs, labels)), held_out)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learnt from four fifths of the labels."""
    docs, held_out = read(spark, data_dir, "documents"), fold("doc_id", 5) == 0
    labels = read(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return judged(score_toxicity(docs, fit_toxicity(docs, labels)), held_out)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again, as digests."""
    return round_trip_digests(read(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that recur."""
    left = remove_repeats(read(spark, data_dir, "documents"), length=200)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: counts and digest of the fixed formats, and all spans."""
    found = personal_spans(read(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda rank: F.size(F.filter("fixed_spans", lambda s: s["rank"] == rank)).cast("long")
    return found.select("doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
                        F.sha2(written(F.col("fixed_spans")), 256).alias("base_sha256"),
                        written(F.array_sort(F.concat("fixed_spans", "more_spans"))).alias("spans"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, counted in flat token files made from the table."""
    path = run_folder(spark, "token_files")
    write_token_files(read(spark, data_dir, "documents"), path)
    return count_tokens(spark, path)


def documents_in_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as found in compressed id files made from the table."""
    path = run_folder(spark, "id_files")
    write_id_files(read(spark, data_dir, "documents"), path)
    return read_id_files(spark, path, checksums=True)
