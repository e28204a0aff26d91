"""Jobs scoring generated texts against gold texts (``generated_texts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quizkit.operators import text_metrics as TM
from quizkit.session import run_folder
from quizkit.sources.tables import TEXTS, read_table, spread


def pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, TEXTS), "pair_id")


def bleu_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.bleu_scores(pairs(spark, data_dir))


def rouge_l_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.rouge_l_scores(pairs(spark, data_dir))


def meteor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.meteor_scores(pairs(spark, data_dir))


def generation_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean scores per kind and system, written and read back."""
    out = out_dir or run_folder(spark, "generation_report")
    TM.generation_report(pairs(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def multi_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean scores per kind and system against all gold texts of an item."""
    return TM.multi_reference_report(pairs(spark, data_dir))
