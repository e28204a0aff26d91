"""Learners' periods of activity, kept current while attempts arrive.

Periods can be put together from parts in any order, so the stream keeps only
periods, not attempts.  Each micro-batch joins its attempts to the periods of the
sessions that it touches and writes these sessions anew; a session's newest batch
counts.  Every few batches all sessions are written, so that readers need no
older ones.

A period is published as closed once the newest attempt is later than its end by
more than the longest pause and a delay.  An attempt that arrives after that
still counts: the batch then publishes what the period has become, and withdraws
periods that no longer start at the same time.

A batch that is run again after a failure writes its own folders anew from the
batches before it, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quizkit.operators import attempts as A
from quizkit.streaming.attempts import graded_stream

KEY = ["session_id", "period_start"]
VALUES = ["period_end", "attempts", "n_correct"]
PERIOD = "session_id bigint, period_start timestamp, period_end timestamp, attempts bigint, n_correct bigint"
# Batches after which all sessions are written again.
ALL_SESSIONS_EVERY = 20
MICROS_PER_HOUR = 3_600_000_000


def read_log(spark: SparkSession, path: str, schema: str = PERIOD) -> DataFrame:
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(path)


def newest(rows: DataFrame, key: list[str]) -> DataFrame:
    """Of the rows that share a ``key``, those of the last batch."""
    last = F.max("batch_id").over(Window.partitionBy(*key))
    return rows.withColumn("last", last).where("batch_id = last").drop("last", "batch_id")


def periods_before(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    """All periods as they were before a batch."""
    last = batch_id - 1
    first = last // ALL_SESSIONS_EVERY * ALL_SESSIONS_EVERY
    return newest(read_log(spark, f"{out_dir}/periods").where(F.col("batch_id").between(first, last)), ["session_id"])


def newest_attempt(periods: DataFrame) -> int:
    """The time of the newest attempt in microseconds, 0 without any."""
    return periods.agg(F.max(F.unix_micros("period_end"))).first()[0] or 0


def is_closed(now: int, delay_hours: float) -> Column:
    """Whether a period has ended when the newest attempt was made at ``now``."""
    wait = int(delay_hours * MICROS_PER_HOUR) + A.ACTIVITY_MINUTES * 60_000_000
    return F.unix_micros("period_end") + wait < now


def start_activity(stream: DataFrame, bank: DataFrame, out_dir: str, checkpoint: str, delay_hours: float):
    """Run the stream until the available input is consumed."""
    spark = stream.sparkSession
    nothing = spark.createDataFrame([], PERIOD)
    nothing.write.mode("overwrite").parquet(f"{out_dir}/periods/batch_id=-1")
    nothing.withColumn("withdrawn", F.lit(False)).write.mode("overwrite").parquet(f"{out_dir}/published/batch_id=-1")

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = lambda name: f"{out_dir}/{name}/batch_id={batch_id}"
        A.activity_pieces(batch).write.mode("overwrite").parquet(folder("pieces"))
        pieces = spark.read.schema(PERIOD).parquet(folder("pieces"))
        before = periods_before(spark, out_dir, batch_id)
        touched = pieces.select("session_id").distinct()
        old = before if batch_id % ALL_SESSIONS_EVERY == 0 else before.join(touched, "session_id", "left_semi")
        A.joined_periods(old.unionByName(pieces)).write.mode("overwrite").parquet(folder("periods"))

        then, now = newest_attempt(before), newest_attempt(before.unionByName(pieces))
        # Periods of other sessions that were closed before are published as they are.
        may_change = lambda rows: (rows.join(touched.withColumn("touched", F.lit(True)), "session_id", "left")
                                   .where(F.coalesce("touched", ~is_closed(then, delay_hours))))
        known = lambda rows, at, name: may_change(rows).where(is_closed(at, delay_hours)).select(*KEY, F.struct(*VALUES).alias(name))
        changes = (known(periods_before(spark, out_dir, batch_id + 1), now, "new").join(known(before, then, "old"), KEY, "full")
                   .where(~F.col("new").eqNullSafe(F.col("old")))
                   .select(*KEY, F.coalesce("new", "old").alias("period"), F.col("new").isNull().alias("withdrawn")))
        changes.select(*KEY, "period.*", "withdrawn").write.mode("overwrite").parquet(folder("published"))

    graded = graded_stream(stream, bank).select("session_id", "answered_at", "correct")
    return (graded.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def published_periods(spark: SparkSession, out_dir: str) -> DataFrame:
    """Closed periods as last published."""
    return newest(read_log(spark, f"{out_dir}/published", f"{PERIOD}, withdrawn boolean"), KEY).where("not withdrawn").drop("withdrawn")


def current_activity(spark: SparkSession, out_dir: str, delay_hours: float) -> DataFrame:
    """Published periods and those still open."""
    last = read_log(spark, f"{out_dir}/periods").agg(F.max("batch_id")).first()[0]
    periods = periods_before(spark, out_dir, last + 1)
    still_open = periods.where(~is_closed(newest_attempt(periods), delay_hours))
    return A.with_accuracy(published_periods(spark, out_dir).unionByName(still_open))
