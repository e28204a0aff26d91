"""Learners, naive Bayes, silhouette and quality metrics on small built inputs,
checked against brute-force computations and hand-derived values."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from quizkit.operators import learners as L
from quizkit.operators import naive_bayes as NB
from quizkit.operators import quality as Q


def brute_silhouette(rows):
    pts = [(k, lab, np.asarray(v, float)) for k, lab, v in rows]
    labels = sorted({lab for _, lab, _ in pts})
    if len(labels) < 2:
        return 0.0
    total = 0.0
    for k, lab, v in pts:
        mean = {}
        for c in labels:
            d = [np.linalg.norm(v - w) for k2, l2, w in pts if l2 == c and k2 != k]
            mean[c] = sum(d) / len(d) if d else None
        own = sum(1 for _, l2, _ in pts if l2 == lab)
        a = mean[lab] or 0.0
        b = min(m for c, m in mean.items() if c != lab and m is not None)
        if own == 1 or (a == 0 and b == 0):
            s = 0.0
        else:
            s = (b - a) / max(a, b)
        total += s
    return total / len(pts)


def test_complement_naive_bayes_matches_brute_force(spark):
    train = [(1, "what", [0, 1]), (2, "what", [1, 2]), (3, "who", [2, 3]), (4, "who", [3]),
             (5, "how", [0, 3]), (6, "how", [])]
    vocab_size = 5
    val = [(10, [0, 1]), (11, [3]), (12, []), (13, [4])]
    tr = spark.createDataFrame(train, "item_id long, qtype string, term_indices array<int>")
    va = spark.createDataFrame(val, "item_id long, term_indices array<int>")
    vocab = spark.createDataFrame([(f"t{i}", i) for i in range(vocab_size)], "term string, index int")
    weights, classes = NB.fit(tr, vocab, "qtype", alpha=0.1)
    got = {r["item_id"]: r["predicted"] for r in NB.predict(va, weights, classes, ["item_id"]).collect()}

    cls = sorted({c for _, c, _ in train})
    w = {}
    for c in cls:
        m = [0.1 + sum(1 for _, c2, ts in train if c2 != c and t in ts) for t in range(vocab_size)]
        tot = sum(m)
        w[c] = [-math.log(x / tot) for x in m]
    want = {}
    for k, ts in val:
        scores = {c: sum(w[c][t] for t in ts) for c in cls}
        best = max(scores.values())
        want[k] = min(c for c in cls if scores[c] == best)
    assert got == want


def test_list_diversity_hand_cases(spark):
    rows = [(1, ["red apple", "green apple", "blue sky"]),
            (2, ["same words", "same words"]),
            (3, ["only one"]),
            (4, ["!", "?", "a"]),       # no entry has a term of two word characters
            (5, ["alpha", "beta", "gamma"])]
    df = spark.createDataFrame(rows, "item_id long, distractors array<string>")
    got = {r["item_id"]: r["diversity"] for r in Q.distractor_diversity(df).collect()}
    # pairs of item 1: {red,apple}-{green,apple} = 1/2; the others share nothing
    assert got[1] == pytest.approx(1 - (0.5 + 0 + 0) / 3)
    assert got[2] == pytest.approx(0.0)
    assert got[3] == 0.0
    assert got[4] == 0.0
    assert got[5] == pytest.approx(1.0)


def test_distractor_metrics_hand_case(spark):
    picks = spark.createDataFrame(
        [(1, ["Paris", "Rome", "Oslo"]), (2, ["Cat", "Dog", "Cow"])],
        "item_id long, distractors array<string>")
    gold = spark.createDataFrame(
        [(1, "Berlin", ["paris", "madrid", "oslo"]), (2, "cat", ["fish", "bird"])],
        "item_id long, correct_text string, wrong_options array<string>")
    r = Q.distractor_metrics(picks, gold).first()
    assert r["items"] == 2
    assert r["precision"] == pytest.approx((2 / 3 + 0) / 2)
    assert r["recall"] == pytest.approx((2 / 3 + 0) / 2)
    assert r["jaccard"] == pytest.approx((2 / 4 + 0) / 2)
    assert r["hit_rate_at_3"] == pytest.approx(0.5)
    assert r["top_pick_not_answer"] == pytest.approx(0.5)


def test_distractor_metrics_without_items_is_zero(spark):
    picks = spark.createDataFrame([], "item_id long, distractors array<string>")
    gold = spark.createDataFrame([], "item_id long, correct_text string, wrong_options array<string>")
    r = Q.distractor_metrics(picks, gold).first()
    assert r["items"] == 0 and r["f1"] == 0.0


def planted_rows(spark, n=400, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        label = 1 if rng.random() < 0.25 else 0
        x = [rng.gauss(1.5 * label, 1.0), rng.gauss(0, 1.0), rng.random()]
        rows.append((i, "A", label, Vectors.dense(x)))
    return spark.createDataFrame(rows, ["item_id", "opt_label", "label", "features"])


def test_balanced_weights_sum_to_row_count(spark):
    df = planted_rows(spark, n=100)
    weighted, total = L.with_balanced_weights(df)
    assert total == 100
    assert weighted.agg(F.sum(L.WEIGHT)).first()[0] == pytest.approx(100.0)
    per_class = {r[0]: r[1] for r in weighted.groupBy("label").agg(F.sum(L.WEIGHT)).collect()}
    assert per_class[0] == pytest.approx(50.0) and per_class[1] == pytest.approx(50.0)


def test_hint_scorer_pads_a_single_class(spark):
    rows = spark.createDataFrame([(1, i, 0.1 * i, 0.2, 0.3, 0.4, 0.0, 0) for i in range(5)],
                                 "item_id long, pos int, q_overlap double, position double, "
                                 "length double, cosine double, has_answer double, label int")
    model = Q.fit_hint_scorer(rows)
    probs = [r["probability"] for r in Q.score_hints(model, rows).collect()]
    assert len(probs) == 5 and all(0.0 <= p <= 1.0 for p in probs)
