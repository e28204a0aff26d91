"""Profiling jobs over the question bank and its clean item table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizkit.operators import options as O
from quizkit.operators import profiling as P
from quizkit.plans.bank_jobs import bank, items
from quizkit.session import run_folder
from quizkit.sources import bank as B
from quizkit.sources.tables import read_word_lists


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per split for every bank column but ``item_id``."""
    raw = bank(spark, data_dir)
    cols = [c for c in raw.columns if c != "item_id"]
    rows = raw.select("*", B.T.split_from_path("source_file").alias("split"))
    return P.null_profile(rows, cols)


def length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.length_stats(B.read_items(bank(spark, data_dir)))


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.length_histogram(spark, B.read_items(bank(spark, data_dir)))


def answer_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = B.read_items(bank(spark, data_dir))
    clean = items(spark, data_dir).select("split", "answer", *B.ITEM_OPTION_COLUMNS)
    option_rows = O.explode_options(clean, ["split", "answer"]).select(
        "split", (F.col("opt_label") == F.col("answer")).cast("int").alias("label"))
    return P.answer_balance(rows, option_rows)


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    words = read_word_lists(spark, data_dir)
    return P.top_words(B.read_items(bank(spark, data_dir), "train"), words.stop, k)


def question_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.question_type_counts(B.read_items(bank(spark, data_dir), "train"))


def option_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.option_length_stats(items(spark, data_dir))


def tfidf_top_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    words = read_word_lists(spark, data_dir)
    return P.tfidf_top_terms(items(spark, data_dir), words.stop, k)


def option_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    words = read_word_lists(spark, data_dir)
    return P.option_similarity(items(spark, data_dir), words.stop)


def eda_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile of the item table per split; writes it and the histograms."""
    clean = items(spark, data_dir)
    out = out_dir or run_folder(spark, "eda_report")
    P.eda_report(clean).write.mode("overwrite").parquet(f"{out}/profile")
    P.length_histogram(spark, clean).write.mode("overwrite").parquet(f"{out}/histograms")
    P.option_length_stats(clean).write.mode("overwrite").parquet(f"{out}/option_lengths")
    return spark.read.parquet(f"{out}/profile").select("split", "measure", F.col("value").cast("double"))
