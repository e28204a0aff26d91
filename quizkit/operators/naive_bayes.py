"""Complement naive Bayes over term-presence rows.

For class c and term t, ``m(c,t) = α + (train rows outside c holding t)`` and
``w(c,t) = -ln(m(c,t) / Σ_t' m(c,t'))``; a row's class is the c with the
largest sum of ``w(c,t)`` over its terms (ties to the alphabetically first
class).  The weight table has (classes × vocabulary) rows, so it is bounded
by the vocabulary cap; every task gets it whole and scores its rows where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizkit.functions.arrays import explode_rows

MAX_CLASSES = 1_000


def class_names(train: DataFrame, label: str) -> list[str]:
    """Classes seen in train, alphabetically (a bounded label set)."""
    rows = train.select(label).where(F.col(label).isNotNull()).distinct().limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} classes in {label}")
    return sorted(r[0] for r in rows)


def fit(train: DataFrame, vocab: DataFrame, label: str, indices: str = "term_indices",
        alpha: float = 0.1) -> tuple[DataFrame, list[str]]:
    """Per-class term weights (``cls``, ``term_index``, ``weight``) and the classes."""
    classes = class_names(train, label)
    terms = explode_rows(train.where(F.col(label).isNotNull()), indices, "term_index", [label])
    per_class = terms.groupBy(F.col(label).alias("cls"), "term_index").agg(F.count(F.lit(1)).alias("n_ct"))
    grid = vocab.select(F.col("index").alias("term_index"),
                        F.explode(F.array(*[F.lit(c) for c in classes])).alias("cls"))
    own = F.coalesce("n_ct", F.lit(0))
    m = (grid.join(per_class, ["cls", "term_index"], "left")
         .select("cls", "term_index", (F.lit(alpha) + F.sum(own).over(Window.partitionBy("term_index")) - own).alias("m")))
    # One window partition per class over a vocabulary-sized table.
    total = F.sum("m").over(Window.partitionBy("cls"))
    return m.select("cls", "term_index", (-F.log(F.col("m") / total)).alias("weight")), classes


def predict(rows: DataFrame, weights: DataFrame, classes: list[str], keys: list[str],
            indices: str = "term_indices") -> DataFrame:
    """``keys`` plus ``predicted``: the highest-scoring class of each row."""
    place = {c: i for i, c in enumerate(classes)}
    found = weights.where(F.col("cls").isin(classes)).toPandas()
    table = np.zeros((int(found["term_index"].max()) + 1 if len(found) else 1, len(classes)))
    table[found["term_index"].to_numpy(int), found["cls"].map(place).to_numpy(int)] = found["weight"]
    table_of = rows.sparkSession.sparkContext.broadcast(table)

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = [table_of.value[at].sum(0).argmax() if at is not None and len(at) else 0 for at in batch[indices]]
            yield batch[keys].assign(predicted=[classes[i] for i in scores])

    return rows.select(*keys, indices).mapInPandas(work, rows.select(*keys).schema.add("predicted", "string"))
