"""Streaming attempt jobs: a graded log and live per-session totals.

Both read ``quiz_attempts`` files as a stream against the static bank.
Repeated deliveries of an attempt are dropped by streaming deduplication on
``attempt_id``; its state keeps every id seen, because a copy may arrive any
time later and must still count once.  Restarts resume from the checkpoint.

Each micro-batch adds its own totals per session to those of the batch before
and publishes the result in a folder of its own, which a replayed batch
rewrites.  The newest folder holds the current totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizkit.operators import attempts as A


def table_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream a Parquet table, be it one file or a folder of files.

    As a plain path the stream would take folders only, so it gets a pattern
    that matches just this path.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def graded_stream(stream: DataFrame, bank: DataFrame) -> DataFrame:
    """Deduplicated attempts joined to the static item keys."""
    return A.grade(stream.dropDuplicates(["attempt_id"]), A.answer_keys(bank))


def start_grade_log(stream: DataFrame, bank: DataFrame, log_dir: str, checkpoint: str):
    """Append graded rows to a Parquet log (exactly once through the checkpoint)."""
    return (graded_stream(stream, bank).writeStream.format("parquet")
            .option("path", log_dir).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())


def start_session_totals(stream: DataFrame, bank: DataFrame, totals_dir: str, checkpoint: str):
    """Publish all sessions' totals after each batch; replays overwrite their batch."""
    spark = stream.sparkSession
    graded = graded_stream(stream, bank)
    folder = lambda batch_id: f"{totals_dir}/batch_id={batch_id}"
    # What the first batch adds to: nothing.
    nothing = A.session_totals(A.grade(spark.createDataFrame([], stream.schema), A.answer_keys(bank)))
    nothing.write.mode("overwrite").parquet(folder(-1))

    def publish(batch: DataFrame, batch_id: int) -> None:
        before = spark.read.schema(nothing.schema).parquet(folder(batch_id - 1))
        A.added_totals(before.unionByName(A.session_totals(batch))).write.mode("overwrite").parquet(folder(batch_id))

    return (graded.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def current_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """Per-session statistics as last published."""
    published = spark.read.parquet(totals_dir)
    newest = published.agg(F.max("batch_id")).first()[0]
    return A.finish_stats(published.where(F.col("batch_id") == newest))
