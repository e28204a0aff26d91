"""How many rows iterative fits keep at once, and in how many tasks they read them."""

from __future__ import annotations

import threading
import time

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import Observation
from pyspark.sql import functions as F

from quizkit.operators import learners as L


@pytest.mark.parametrize("rows, most", [(1000, 3), (L.MAX_CACHED_ROWS, 1)])
def test_large_fits_run_one_after_another(rows, most):
    running, seen = [], []

    def fit():
        running.append(1)
        seen.append(len(running))
        time.sleep(0.2)
        running.pop()

    L.together([fit] * 3, rows)
    assert max(seen) == most


def test_models_score_after_a_query_was_observed(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    rows = spark.createDataFrame([(i, "A", i % 2, Vectors.dense(float(i % 2), float(i))) for i in range(40)],
                                 ["item_id", "opt_label", "label", "features"])
    for model in (L.fit_logistic(rows), L.fit_calibrated_svm(rows)):
        assert L.score_model(model, rows).where("probability IS NOT NULL").count() == 40
