"""Attempts graded in batch and as streams, and the statistics drawn from them."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest
from quizkit.plans import bank_jobs

START = datetime(2026, 3, 1, 12)
ATTEMPT = "attempt_id long, session_id long, item_id long, user_answer string, latency_ms double, answered_at timestamp_ntz"


@pytest.fixture(scope="module")
def bank(spark):
    return spark.createDataFrame([(1, "B", "text", "q"), (2, "x", "text", "q"), (3, "0", "text", "q")],
                                 "item_id long, answer string, article string, question string")


@pytest.fixture(scope="module")
def attempts(spark):
    at = lambda minutes, more=0: START + timedelta(minutes=minutes, microseconds=more)
    rows = [(1, 7, 1, " b", 100.0, at(0)), (2, 7, 1, "c", 900.0, at(5)), (3, 8, 1, "a", 300.0, at(0)), (4, 8, 2, "a", None, at(30)),
            (5, 9, 1, "skip", float("nan"), at(0)), (6, 9, 9, "a", 1.0, at(30, 1)), (3, 8, 1, "a", 300.0, at(0))]
    return spark.createDataFrame(rows, ATTEMPT)


@pytest.fixture(scope="module")
def folder_tables(spark, sf0001, tmp_path_factory):
    """The smallest tables, written by Spark as folders of several files."""
    out = tmp_path_factory.mktemp("folders")
    for name in ("question_bank", "quiz_attempts", "passage_feed", "word_lists"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return str(out)


def test_option_rows_survive_csv_and_missing_columns_are_listed(spark, sf0001, tmp_path):
    bank_jobs.write_tables(spark, sf0001, str(tmp_path / "out"))
    read = bank_jobs.read_option_rows_csv(spark, str(tmp_path / "out/option_rows"))
    assert read.count() == 4 * bank_jobs.items(spark, sf0001).count()
    spark.read.parquet(f"{sf0001}/question_bank.parquet").drop("option_d").write.parquet(str(tmp_path / "question_bank.parquet"))
    assert {tuple(r.missing_columns) for r in bank_jobs.verify_splits(spark, str(tmp_path)).collect()} == {("D",)}


def test_text_tables_are_read_without_a_shuffle(spark, sf0001):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan(bank_jobs.clean_corpus(spark, sf0001))
    assert "Exchange" not in plan(bank_jobs.normalize_answers(spark, sf0001))
