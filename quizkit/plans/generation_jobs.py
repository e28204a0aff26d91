"""Jobs that generate questions, answers, distractors, hints and whole quizzes.

Bank items supply their own question and correct option text; submitted
passages (``passage_feed``) may leave either empty, and then both are
generated from the passage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizkit.functions import text as T
from quizkit.functions.arrays import posexplode_rows
from quizkit.operators import generation as G
from quizkit.operators import sentences as SN
from quizkit.operators.options import option_column
from quizkit.plans.bank_jobs import bank, items
from quizkit.session import run_folder
from quizkit.sources.tables import FEED, read_table, read_word_lists, spread


def items_with_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted items with ``answer_text``, the correct option's raw text."""
    return items(spark, data_dir).withColumn("answer_text", option_column(F.col("answer")))


def sentence_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sentence scored against its item's correct option text."""
    words = read_word_lists(spark, data_dir)
    it = items_with_answer(spark, data_dir)
    return SN.sentence_similarity(it, F.col("answer_text"), words.stop).select("item_id", "pos", "score")


def hint_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return SN.hint_features(items_with_answer(spark, data_dir), F.col("answer_text"))


def question_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Template questions of every sentence of every bank passage."""
    words = read_word_lists(spark, data_dir)
    sents = SN.sentence_rows(spread(bank(spark, data_dir).select("item_id", "article"), "item_id"))
    return G.question_candidates(sents, words)


def generate_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    words = read_word_lists(spark, data_dir)
    it = items_with_answer(spark, data_dir).select("item_id", "article", "answer_text")
    return G.generate_questions(it, F.col("answer_text"), words)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted passages, one row per submission (repeats are copies)."""
    return read_table(spark, data_dir, FEED).dropDuplicates(["submission_id"])


def choose_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    words = read_word_lists(spark, data_dir)
    rows = feed(spark, data_dir).where(~T.is_blank("article"))
    return rows.select("submission_id", G.choose_answer(F.col("article"), words.stop).alias("answer"))


def candidate_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    words = read_word_lists(spark, data_dir)
    it = items_with_answer(spark, data_dir)
    it = G.with_candidate_phrases(it.select("item_id", "article", "answer_text"), "article",
                                  "answer_text", words.stop)
    return posexplode_rows(it, "phrases", "_p", "phrase", ["item_id"]).select(
        "item_id", (F.col("_p") + 1).cast("int").alias("rank"), "phrase")


def frequency_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    words = read_word_lists(spark, data_dir)
    return G.frequency_candidates(items_with_answer(spark, data_dir), "answer_text", words.stop)


def rank_distractors(spark: SparkSession, data_dir: str) -> DataFrame:
    words = read_word_lists(spark, data_dir)
    it = items_with_answer(spark, data_dir).select("item_id", "article", "answer_text")
    return G.rank_distractors(it, "answer_text", words.stop)


def generate_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    words = read_word_lists(spark, data_dir)
    it = items_with_answer(spark, data_dir).select("item_id", "article", "question", "answer_text")
    return G.generate_hints(it, "question", "answer_text", words)


def quizzes_from_passages(spark: SparkSession, passages: DataFrame, data_dir: str,
                          key: str, out_dir: str | None, job: str, strict: bool = False,
                          seed: int = 42) -> DataFrame:
    """Split blank passages into a rejects table and build quizzes for the rest.

    ``passages`` has ``key``, ``article``, ``question`` and ``answer``.
    Strict mode fails on the first blank passage instead.
    """
    words = read_word_lists(spark, data_dir)
    blank = T.is_blank("article")
    if strict and not passages.where(blank).isEmpty():
        raise ValueError("a passage is blank")
    out = out_dir or run_folder(spark, job)
    passages.where(blank).withColumn("reason", F.lit("blank_article")).write.mode("overwrite").parquet(
        f"{out}/rejects")
    good = passages.where(~blank).withColumnRenamed(key, "item_id")
    quizzes = G.build_quizzes(good, words, seed).withColumnRenamed("item_id", key)
    quizzes.write.mode("overwrite").parquet(f"{out}/quizzes")
    return spark.read.parquet(f"{out}/quizzes")


def build_quizzes(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  strict: bool = False, seed: int = 42) -> DataFrame:
    """One quiz per distinct submitted passage; blank passages go to rejects."""
    passages = feed(spark, data_dir).select(
        "submission_id", "article", "question", F.col("answer_text").alias("answer"))
    return quizzes_from_passages(spark, passages, data_dir, "submission_id", out_dir,
                                 "build_quizzes", strict, seed)


def quiz_bank_items(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    seed: int = 42) -> DataFrame:
    """A quiz for each bank item from its own question and correct option."""
    passages = items_with_answer(spark, data_dir).select(
        "item_id", "article", "question", F.col("answer_text").alias("answer"))
    return quizzes_from_passages(spark, passages, data_dir, "item_id", out_dir,
                                 "quiz_bank_items", False, seed)
