"""Streaming quiz generation: one quiz per submitted passage, exactly once.

The stream's state keeps every submission id seen, so a repeat never gets a
second quiz, whenever it arrives.  Each micro-batch writes its quizzes into a
batch-numbered folder.  A replayed batch rewrites its own folder, so a restart
neither loses nor repeats a quiz.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizkit.functions import text as T
from quizkit.operators import generation as G
from quizkit.sources.tables import WordLists


def start_quiz_stream(stream: DataFrame, words: WordLists, out_dir: str, checkpoint: str,
                      seed: int = 42):
    """Run the quiz stream until the available input is consumed."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "submission_id", "article", "question", F.col("answer_text").alias("answer"))
        blank = T.is_blank("article")
        (rows.where(blank).withColumn("reason", F.lit("blank_article")).write.mode("overwrite")
         .parquet(f"{out_dir}/rejects/batch_id={batch_id}"))
        good = rows.where(~blank).withColumnRenamed("submission_id", "item_id")
        quizzes = G.build_quizzes(good, words, seed).withColumnRenamed("item_id", "submission_id")
        quizzes.write.mode("overwrite").parquet(f"{out_dir}/quizzes/batch_id={batch_id}")

    return (stream.dropDuplicates(["submission_id"]).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
