"""Quality of generated distractors and hints, and the hint scorer.

All per-item work happens inside the item's row with array functions
(set overlaps, pairwise cosines over at most a few entries); the summaries
are plain aggregates, so nothing is gathered per group.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizkit.functions import text as T
from quizkit.operators.learners import without_summary

HINT_FEATURES = ("q_overlap", "position", "length", "cosine")


def _set_size(c: Column) -> Column:
    return F.size(c).cast("double")


def distractor_item_scores(picks: DataFrame, gold: DataFrame) -> DataFrame:
    """Per item: precision, recall, f1, jaccard, hit and top_ok of the
    cleaned picks (``distractors``) against the gold wrong options."""
    joined = picks.join(gold, "item_id")
    p = F.array_distinct(F.transform("distractors", lambda x: T.clean(x)))
    g = F.array_distinct(F.coalesce(F.col("wrong_options"), F.array().cast("array<string>")))
    staged = joined.select("item_id", p.alias("_p"), g.alias("_g"),
                           F.try_element_at("distractors", F.lit(1)).alias("_top"), "correct_text")
    inter = _set_size(F.array_intersect("_p", "_g"))
    precision = inter / F.greatest(F.lit(1.0), _set_size(F.col("_p")))
    recall = inter / F.greatest(F.lit(1.0), _set_size(F.col("_g")))
    staged = staged.select(
        "item_id", precision.alias("precision"), recall.alias("recall"),
        (inter / F.greatest(F.lit(1.0), _set_size(F.array_union("_p", "_g")))).alias("jaccard"),
        (inter > 0).cast("double").alias("hit"),
        F.when(F.col("_top").isNull(), F.lit(0.0))
        .otherwise((T.clean(F.col("_top")) != T.clean(F.col("correct_text"))).cast("double"))
        .alias("top_ok"))
    f1 = 2 * F.col("precision") * F.col("recall") / F.greatest(
        F.lit(1e-9), F.col("precision") + F.col("recall"))
    return staged.withColumn("f1", f1)


def distractor_metrics(picks: DataFrame, gold: DataFrame) -> DataFrame:
    """One row: item count and the mean of each per-item score (0 without items)."""
    scores = distractor_item_scores(picks, gold)

    def mean(c: str) -> Column:
        return F.coalesce(F.avg(c), F.lit(0.0))

    return scores.agg(
        F.count(F.lit(1)).cast("bigint").alias("items"),
        mean("precision").alias("precision"), mean("recall").alias("recall"),
        mean("f1").alias("f1"), mean("jaccard").alias("jaccard"),
        mean("hit").alias("hit_rate_at_3"), mean("top_ok").alias("top_pick_not_answer"))


def list_diversity(texts: Column) -> Column:
    """1 - mean pairwise binary cosine of unigram term sets of the entries;
    0 for fewer than two entries or when no entry has a term."""
    sets = F.transform(texts, lambda x: F.array_distinct(T.term_tokens(x)))
    n = F.size(texts)

    def cos(a: Column, b: Column) -> Column:
        return F.when((F.size(a) == 0) | (F.size(b) == 0), F.lit(0.0)).otherwise(
            F.size(F.array_intersect(a, b)) / F.sqrt((F.size(a) * F.size(b)).cast("double")))

    idx = F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)))
    pairs = F.flatten(F.transform(idx, lambda i: F.transform(
        F.filter(idx, lambda j: j > i),
        lambda j: cos(F.element_at(sets, i + 1), F.element_at(sets, j + 1)))))
    total = F.aggregate(pairs, F.lit(0.0), lambda acc, x: acc + x)
    any_terms = F.exists(sets, lambda s: F.size(s) > 0)
    return (F.when((n < 2) | ~any_terms, F.lit(0.0))
            .otherwise(F.lit(1.0) - total / F.size(pairs)))


def distractor_diversity(picks: DataFrame) -> DataFrame:
    return picks.select("item_id", list_diversity(F.col("distractors")).alias("diversity"))


def hint_hits(hints: DataFrame, answers: DataFrame) -> DataFrame:
    """Per item: 1.0 when some hint shares a clean word with the answer."""
    joined = answers.join(hints, "item_id", "left")
    a = F.array_distinct(T.clean_tokens("answer_text"))
    hit = F.exists(F.coalesce(F.col("hints"), F.array().cast("array<string>")),
                   lambda h: F.arrays_overlap(F.array_distinct(T.clean_tokens(h)), a))
    return joined.select("item_id", F.coalesce(hit, F.lit(False)).cast("double").alias("hit"))


def fit_hint_scorer(rows: DataFrame, use_has_answer: bool = False,
                    c: float = 1.0) -> LogisticRegressionModel:
    """Unweighted logistic model on the sentence features.

    When the rows hold one class only, one all-zero row of each class is
    added so the model can still be fitted.
    """
    cols = [*HINT_FEATURES, *(["has_answer"] if use_has_answer else [])]
    staged = rows.select(*cols, F.col("label").cast("double").alias("label"))
    labels = [r[0] for r in staged.select("label").distinct().limit(3).collect()]
    if len(labels) < 2:
        spark = rows.sparkSession
        pad = spark.createDataFrame([tuple([0.0] * len(cols)) + (float(y),) for y in (0, 1)],
                                    staged.schema)
        staged = staged.unionByName(pad)
    staged = VectorAssembler(inputCols=cols, outputCol="x").transform(staged)
    n = staged.count()
    lr = LogisticRegression(featuresCol="x", labelCol="label", regParam=1.0 / (c * n),
                            elasticNetParam=0.0, standardization=False, maxIter=100)
    return without_summary(rows.sparkSession, lr.fit(staged))


def score_hints(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """item_id, pos and the probability that the sentence is a relevant hint."""
    cols = list(HINT_FEATURES) + (["has_answer"] if model.numFeatures > len(HINT_FEATURES) else [])
    staged = VectorAssembler(inputCols=cols, outputCol="x").transform(rows)
    m = model.copy()
    m.setFeaturesCol("x").setProbabilityCol("_prob").setRawPredictionCol("_raw") \
        .setPredictionCol("_pred")
    return m.transform(staged).select("item_id", "pos", "label",
                                      vector_to_array(F.col("_prob"))[1].alias("probability"))


def r_squared(scored: DataFrame) -> DataFrame:
    """One row: 1 - SSres/SStot of probability against label (0 if labels are constant)."""
    y = F.col("label").cast("double")
    agg = scored.agg(F.sum((F.col("probability") - y) ** 2).alias("ss"),
                     (F.var_pop(y) * F.count(y)).alias("tot"))
    return agg.select(F.when(F.col("tot") > 0, F.lit(1.0) - F.col("ss") / F.col("tot"))
                      .otherwise(F.lit(0.0)).alias("scorer_r2"))
