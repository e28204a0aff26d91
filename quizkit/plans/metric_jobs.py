"""Jobs over stored model predictions (``model_scores``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizkit.functions import text as T
from quizkit.operators import metrics as M
from quizkit.operators.options import question_type_expr
from quizkit.session import run_folder
from quizkit.sources.tables import BANK, SCORES, read_table, spread


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCORES)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_matrix(scores(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.classification_metrics(scores(spark, data_dir))


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.ranking_metrics(scores(spark, data_dir))


def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.error_metrics(scores(spark, data_dir))


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each model fails: by question type, school level and passage length.

    Lengths are hundreds of words, 10 standing for 1,000 words and more."""
    level = F.lower(T.strip_ws("level"))
    hundreds = F.floor(F.least(T.word_count("article"), F.lit(1000)) / 100)
    items = spread(read_table(spark, data_dir, BANK), "item_id").select(
        "item_id", question_type_expr(F.col("question")).alias("question_type"),
        F.when(level != "", level).alias("level"), hundreds.cast("string").alias("article_length"))
    return M.error_breakdown(scores(spark, data_dir), items)


def compare_models(spark: SparkSession, data_dir: str, split: str = "test",
                   pattern: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Comparison table on one split, written and read back."""
    table = M.compare_models(scores(spark, data_dir), split, pattern)
    out = out_dir or run_folder(spark, "compare_models")
    table.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.soft_vote(scores(spark, data_dir))


def hard_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.hard_vote(scores(spark, data_dir))
