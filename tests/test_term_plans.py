"""Rows are vectorised, weighted and classified where they are read: their terms are never
shuffled by row, and each text is read once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quizkit.operators import features as FE
from quizkit.operators import profiling as P
from quizkit.operators import naive_bayes as NB
from quizkit.operators import vocabulary as V

ITEM = (1, "train", "The fox ran to the river.", "Where did the fox run?", "the river", "a barn", "the fox", "", "A")
SCHEMA = "item_id long, split string, article string, question string, a string, b string, c string, d string, answer string"


def vocabulary(spark):
    return spark.createDataFrame([("fox", 0, 1.5), ("river", 1, 1.2)], "term string, index int, idf double")


def class_weights(spark):
    return spark.createDataFrame([("who", 0, 1.0)], "cls string, term_index int, weight double")


JOBS = {
    "tfidf_vectors": lambda spark, items: V.tfidf_vectors(V.option_terms(items, ["the"]), vocabulary(spark)),
    "assemble_features": lambda spark, items: FE.assemble(V.option_terms(items, ["the"], with_lexical=True), vocabulary(spark)),
    "binary_vectors": lambda spark, items: V.binary_vectors(V.option_terms(items, ["the"]), vocabulary(spark)),
    "train_question_type": lambda spark, items: NB.predict(items.select("item_id", F.array(F.lit(0)).alias("term_indices")), class_weights(spark), ["who"], ["item_id"]),
}


@pytest.mark.parametrize("job", JOBS)
def test_terms_stay_in_their_row(spark, tmp_path, job):
    spark.createDataFrame([ITEM], SCHEMA).write.parquet(f"{tmp_path}/items")
    rows = JOBS[job](spark, spark.read.parquet(f"{tmp_path}/items"))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(item_id" not in plan and plan.count("FileScan") == 1
    assert rows.count() > 0


def test_top_terms_shuffle_no_items(spark, tmp_path):
    spark.createDataFrame([ITEM, (2, *ITEM[1:])], SCHEMA).write.parquet(f"{tmp_path}/items")
    top = P.tfidf_top_terms(spark.read.parquet(f"{tmp_path}/items"), ["the"])
    assert "hashpartitioning(item_id" not in top._jdf.queryExecution().executedPlan().toString()
    assert top.count() > 0
