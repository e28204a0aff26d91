"""Training, clustering and saved models end to end on the smallest tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quizkit.operators import learners
from quizkit.plans import feature_jobs, learning_jobs


def test_saved_models_score_as_they_did_after_training(spark, sf0001, tmp_path):
    trained = {r.model: tuple(r)[1:] for r in learning_jobs.train_answer_models(spark, sf0001, str(tmp_path), skip_slow=True).collect()}
    again = learning_jobs.benchmark_saved_models(spark, sf0001, str(tmp_path), split="val")
    found = {r.model: tuple(r) for r in again.select("model", "accuracy", "macro_f1", "roc_auc").collect()}
    assert set(trained) == {"logistic", "calibrated_svm", "hard_vote", "soft_vote"} == set(found) - {"overlap_rule"}
    for model, metrics in trained.items():
        assert found[model][1:] == pytest.approx(metrics, abs=1e-12)
    scores = learning_jobs.verify_answers(spark, sf0001, model_dir=str(tmp_path))
    assert scores.count() > 0 and scores.where("score < 0 or score > 1").isEmpty()


def macro_f1_and_auc(rows):
    """Both metrics of (label, probability) rows, pair by pair."""
    f1 = []
    for y in (0, 1):
        hit = sum(label == y == (p >= 0.5) for label, p in rows)
        f1.append(2 * hit / (sum(label == y for label, _ in rows) + sum((p >= 0.5) == y for _, p in rows)))
    ones, zeros = ([p for label, p in rows if label == y] for y in (1, 0))
    return sum(f1) / 2, sum((a > b) + 0.5 * (a == b) for a in ones for b in zeros) / (len(ones) * len(zeros))


def test_tuning_follows_from_held_out_scores(spark, sf0001, tmp_path):
    table = learning_jobs.tune_logistic(spark, sf0001, str(tmp_path)).collect()
    scores = spark.read.parquet(str(tmp_path / "held_out_scores"))
    train = feature_jobs.shared_features(spark, sf0001)[0].where("split = 'train'")
    keys = sorted((r.item_id, r.opt_label) for r in train.select("item_id", "opt_label").collect())
    assert [r.c for r in sorted(table)] == [0.1, 1.0, 10.0]
    for r in table:
        own = scores.where(F.col("c") == r.c).collect()
        assert sorted((s.item_id, s.opt_label) for s in own) == keys and r.rows == len(keys)
        assert (r.macro_f1, r.roc_auc) == pytest.approx(macro_f1_and_auc([(s.label, s.probability) for s in own]))
    assert [r.c for r in table if r.is_best] == [min(table, key=lambda r: (-r.macro_f1, r.c)).c]
    # An item has one fold whatever the C, and a fold's scores are those of a model that never saw its items.
    assert scores.groupBy("item_id").agg(F.count_distinct("fold").alias("n")).where("n > 1").isEmpty()
    held = scores.where("fold = 1 and c = 1.0")
    others = train.join(held.select("item_id").distinct(), "item_id", "left_anti")
    again = learners.score_logistic(learners.fit_logistic(others), train.join(held.select("item_id").distinct(), "item_id"), "p")
    pairs = held.join(again.select("item_id", "opt_label", "p"), ["item_id", "opt_label"]).collect()
    assert len(pairs) == held.count() and all(r.p == pytest.approx(r.probability, abs=1e-3) for r in pairs)


def test_question_type_metrics_add_up(spark, sf0001):
    rows = learning_jobs.question_type_metrics(spark, sf0001).collect()
    n = learning_jobs.train_question_type(spark, sf0001).count()
    assert sum(r.support for r in rows) == sum(r.predicted_rows for r in rows) == n
    assert [r.macro_f1 for r in rows] == pytest.approx([sum(r.f1 for r in rows) / len(rows)] * len(rows))
