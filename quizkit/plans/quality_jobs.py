"""Jobs that judge generated quiz material on held-out bank items: distractor
overlap with the bank's wrong options, distractor diversity, hint coverage
of the answer, and the learned hint scorer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizkit.operators import options as O
from quizkit.operators import quality as Q
from quizkit.operators import sentences as SN
from quizkit.operators import generation as G
from quizkit.plans.generation_jobs import items_with_answer
from quizkit.session import run_folder
from quizkit.sources.tables import read_word_lists


def _split_items(spark: SparkSession, data_dir: str, split: str | None) -> DataFrame:
    it = items_with_answer(spark, data_dir)
    return it if split is None else it.where(F.col("split") == split)


def _picks(spark: SparkSession, data_dir: str, it: DataFrame) -> DataFrame:
    words = read_word_lists(spark, data_dir)
    return G.rank_distractors(it.select("item_id", "article", "answer_text"), "answer_text", words.stop)


def distractor_metrics(spark: SparkSession, data_dir: str, split: str = "val") -> DataFrame:
    """Set overlap of generated distractors with the bank's wrong options."""
    it = _split_items(spark, data_dir, split)
    return Q.distractor_metrics(_picks(spark, data_dir, it), O.resolve_answer(it))


def distractor_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: 1 - mean pairwise cosine of its generated distractors."""
    it = _split_items(spark, data_dir, None)
    return Q.distractor_diversity(_picks(spark, data_dir, it))


def _hint_rows(it: DataFrame) -> DataFrame:
    return SN.hint_features(it, F.col("answer_text"))


def train_hint_scorer(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      use_has_answer: bool = False) -> DataFrame:
    """Fit the hint scorer on train items' sentences; score val items' sentences."""
    out = out_dir or run_folder(spark, "train_hint_scorer")
    model = Q.fit_hint_scorer(_hint_rows(_split_items(spark, data_dir, "train")), use_has_answer)
    model.write().overwrite().save(f"{out}/hint_scorer")
    scored = Q.score_hints(model, _hint_rows(_split_items(spark, data_dir, "val")))
    return scored.select("item_id", "pos", "probability")


def hint_metrics(spark: SparkSession, data_dir: str, split: str = "val",
                 use_has_answer: bool = False) -> DataFrame:
    """Share of items whose hints mention the answer, and the scorer's R²."""
    words = read_word_lists(spark, data_dir)
    it = _split_items(spark, data_dir, split)
    hints = G.generate_hints(it.select("item_id", "article", "question", "answer_text"),
                             "question", "answer_text", words)
    hits = Q.hint_hits(hints, it.select("item_id", "answer_text"))
    rate = hits.agg(F.count(F.lit(1)).cast("bigint").alias("items"),
                    F.coalesce(F.avg("hit"), F.lit(0.0)).alias("hint_hit_rate"))
    model = Q.fit_hint_scorer(_hint_rows(_split_items(spark, data_dir, "train")), use_has_answer)
    r2 = Q.r_squared(Q.score_hints(model, _hint_rows(it)))
    return rate.crossJoin(r2)


def train_distractor_hint_models(spark: SparkSession, data_dir: str, split: str = "val",
                                 out_dir: str | None = None) -> DataFrame:
    """Train the hint scorer and report distractor and hint quality on
    held-out items as a (metric, value) table, written and read back."""
    out = out_dir or run_folder(spark, "train_distractor_hint_models")
    it = _split_items(spark, data_dir, split)
    picks = _picks(spark, data_dir, it)
    dm = Q.distractor_metrics(picks, O.resolve_answer(it))
    div = Q.distractor_diversity(picks).agg(
        F.coalesce(F.avg("diversity"), F.lit(0.0)).alias("mean_diversity"))
    model = Q.fit_hint_scorer(_hint_rows(_split_items(spark, data_dir, "train")))
    model.write().overwrite().save(f"{out}/hint_scorer")
    hm = hint_metrics(spark, data_dir, split).drop("items")
    wide = dm.crossJoin(div).crossJoin(hm)
    names = [c for c in wide.columns]
    long = wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in names])))
    long.write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")
