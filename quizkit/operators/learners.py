"""Answer-verification learners on MLlib: logistic regression, a linear SVM
with sigmoid calibration, a stacked ensemble and gradient-boosted trees.

Inputs are feature rows with ``features`` (vector), ``label`` (0/1) and the
keys ``item_id``, ``opt_label``.  Every fit is an MLlib estimator running on
the executors; only coefficients and a handful of counts reach the driver.

Regularisation follows the C convention: the objective
``C · Σ wᵢ·lossᵢ + ½‖β‖²`` equals MLlib's weighted-mean loss plus
``regParam · ½‖β‖²`` with ``regParam = 1 / (C · Σ wᵢ)``.  Balanced class
weights are ``n / (2 · class count)``, so ``Σ wᵢ = n``.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml.classification import (GBTClassificationModel, GBTClassifier, LinearSVC,
                                       LinearSVCModel, LogisticRegression,
                                       LogisticRegressionModel)
from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quizkit.operators.sampling import seeded_hash, stratified_sample
from quizkit.session import run_folder
from quizkit.sources.tables import spread

KEYS = ("item_id", "opt_label")
WEIGHT = "_w"


# Stacking refits its bases for every fold and trees keep each row densely, so
# both learn from at most this many option rows, with the labels' shares kept.
MAX_SLOW_ROWS = 30_000


# Every fit caches a scaled copy of its rows.  Fits run side by side as long as
# their rows add up to no more than this; more rows keep a cluster busy anyway.
MAX_CACHED_ROWS = 3_000_000


def together(fits: list[Callable], rows_each: float = 0) -> list:
    """Run independent fits of about ``rows_each`` rows at the same time.  Each is
    a chain of small Spark jobs that leaves most of a cluster idle on its own."""
    at_once = max(1, min(len(fits), int(MAX_CACHED_ROWS // max(1, rows_each))))
    with ThreadPoolExecutor(at_once) as pool:
        return [f.result() for f in [pool.submit(fit) for fit in fits]]


def bounded_sample(train: DataFrame, max_rows: int, seed: int, features: str = "features") -> DataFrame:
    """Keys, label and features of at most ``max_rows`` rows."""
    return stratified_sample(train.select(*KEYS, "label", features), "label", list(KEYS), max_rows, seed)


def class_counts(df: DataFrame, label: str = "label") -> dict[int, int]:
    """Rows per label value (two numbers)."""
    return {int(r[0]): int(r[1]) for r in df.groupBy(label).count().collect()}


def with_balanced_weights(df: DataFrame, label: str = "label") -> tuple[DataFrame, float]:
    """Add ``_w = n / (2 · count(label))`` and return the total weight."""
    counts = class_counts(df, label)
    n = sum(counts.values())
    if n == 0:
        raise ValueError("no training rows")
    k = len(counts)
    w = F.lit(1.0)
    for value, c in counts.items():
        w = F.when(F.col(label) == value, F.lit(n / (k * c))).otherwise(w)
    return df.withColumn(WEIGHT, w), float(n)


# Iterative fits run one Spark job per iteration; partitions much smaller
# than this make per-task overhead dominate the wide (vocabulary-sized)
# gradient aggregation, so the cached input is sized by row count.
ROWS_PER_FIT_PARTITION = 100_000


def sized(df: DataFrame, rows: float) -> DataFrame:
    """The frame in one partition per ``ROWS_PER_FIT_PARTITION`` rows, never more than it has."""
    want = max(1, math.ceil(rows / ROWS_PER_FIT_PARTITION))
    return df.coalesce(want) if want < df.rdd.getNumPartitions() else df


def persisted(df: DataFrame, rows: float | None = None) -> tuple[DataFrame, bool]:
    """The frame cached for an iterative fit, and whether this call cached it.

    With ``rows`` known, the frame is ``sized``, and more than ``MAX_CACHED_ROWS``
    are not cached, since the fit caches its own copy.
    """
    if df.storageLevel.useMemory or df.storageLevel.useDisk:
        return df, False
    if rows is not None:
        df = sized(df, rows)
        if rows > MAX_CACHED_ROWS:
            return df, False
    return df.persist(StorageLevel.MEMORY_AND_DISK), True


def without_summary(spark: SparkSession, model):
    """A fitted model, saved and read back.

    Fresh ones hold their training summary and through it the session, which
    cannot be sent to tasks once the session has observed a query."""
    path = run_folder(spark, "fitted")
    model.write().save(path)
    return type(model).load(path)


def positive_probability(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def fold_column(seed: int, folds: int, keys: tuple[str, ...] = KEYS) -> Column:
    """A seeded fold number 0..folds-1 from a hash of the row key."""
    return F.pmod(seeded_hash(seed, list(keys)), F.lit(folds)).cast("int")


def fit_logistics(train: DataFrame, values: Sequence[float], balanced: bool = True,
                  max_iter: int = 1000, tol: float = 1e-4,
                  features: str = "features") -> list[LogisticRegressionModel]:
    """One L2 logistic regression for each C in ``values``, with the C
    convention and unscaled features.  All are fitted at once on one cached input."""
    if balanced:
        staged, total = with_balanced_weights(train)
    else:
        staged, total = train.withColumn(WEIGHT, F.lit(1.0)), float(train.count())
    staged, mine = persisted(staged.select(features, "label", WEIGHT), total if balanced else None)

    def fit(c: float) -> LogisticRegressionModel:
        return without_summary(train.sparkSession, LogisticRegression(
            featuresCol=features, labelCol="label", weightCol=WEIGHT, regParam=1.0 / (c * total), elasticNetParam=0.0,
            standardization=False, maxIter=max_iter, tol=tol).fit(staged))

    try:
        return together([lambda c=c: fit(c) for c in values], total)
    finally:
        if mine:
            staged.unpersist()


def fit_logistic(train: DataFrame, c: float = 1.0, **options) -> LogisticRegressionModel:
    """A single model of ``fit_logistics``, which has the options."""
    return fit_logistics(train, [c], **options)[0]


def score_logistic(model: LogisticRegressionModel, df: DataFrame, out: str = "probability") -> DataFrame:
    """Add the positive-class probability as a double column ``out``."""
    m = model.copy()
    m.setProbabilityCol("_lr_prob").setRawPredictionCol("_lr_raw").setPredictionCol("_lr_pred")
    return (m.transform(df).withColumn(out, positive_probability("_lr_prob"))
            .drop("_lr_prob", "_lr_raw", "_lr_pred"))


def cross_validated_scores(train: DataFrame, values: Sequence[float], folds: int = 3, seed: int = 42) -> DataFrame:
    """(c, fold, item_id, opt_label, label, probability, prediction): every row
    of ``train`` once for each C, scored by a logistic model of the other folds.

    An item's option rows share a fold, since they share its passage, and all C
    use the same folds.
    """
    staged = train.select(*KEYS, "label", "features").withColumn("fold", fold_column(seed, folds, ("item_id",)))
    fitted = together([lambda k=k: fit_logistics(staged.where(F.col("fold") != k), values) for k in range(folds)],
                      train.count() * len(values))
    scored = []
    for k, models in enumerate(fitted):
        held = staged.where(F.col("fold") == k)
        for i, model in enumerate(models):
            held = score_logistic(model, held, f"_p{i}")
        each = F.array(*[F.struct(F.lit(float(c)).alias("c"), F.col(f"_p{i}").alias("probability"),
                                  (F.col(f"_p{i}") >= 0.5).cast("int").alias("prediction")) for i, c in enumerate(values)])
        scored.append(held.select("fold", *KEYS, "label", F.inline(each)))
    return reduce(DataFrame.unionByName, scored)


@dataclass
class CalibratedSVM:
    """Linear SVMs fitted on k-1 folds, each with a sigmoid fitted on the
    held-out fold's margins; the probability is the mean of the k sigmoids."""

    svms: list[LinearSVCModel]
    sigmoids: list[tuple[float, float]]

    def score(self, df: DataFrame, out: str = "probability") -> DataFrame:
        staged, probs, scratch = df, [], []
        for k, (svm, (a, b)) in enumerate(zip(self.svms, self.sigmoids)):
            m = svm.copy()
            m.setRawPredictionCol(f"_svm_raw{k}").setPredictionCol(f"_svm_pred{k}")
            staged = m.transform(staged)
            margin = vector_to_array(F.col(f"_svm_raw{k}"))[1]
            probs.append(F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(a) * margin + F.lit(b)))))
            scratch += [f"_svm_raw{k}", f"_svm_pred{k}"]
        mean = probs[0]
        for p in probs[1:]:
            mean = mean + p
        return staged.withColumn(out, mean / len(probs)).drop(*scratch)

    def save(self, spark: SparkSession, path: str) -> None:
        for k, svm in enumerate(self.svms):
            svm.write().overwrite().save(f"{path}/svm{k}")
        meta = [json.dumps({"fold": k, "a": a, "b": b}) for k, (a, b) in enumerate(self.sigmoids)]
        spark.createDataFrame([(m,) for m in meta], "value string").coalesce(1) \
            .write.mode("overwrite").text(f"{path}/sigmoids")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CalibratedSVM":
        rows = sorted((json.loads(r["value"]) for r in spark.read.text(f"{path}/sigmoids").collect()),
                      key=lambda d: d["fold"])
        if not rows:
            raise FileNotFoundError(f"no calibration at {path}")
        svms = [LinearSVCModel.load(f"{path}/svm{d['fold']}") for d in rows]
        return cls(svms, [(float(d["a"]), float(d["b"])) for d in rows])


def fit_calibrated_svm(train: DataFrame, c: float = 1.0, folds: int = 3, seed: int = 42,
                       max_iter: int = 100, features: str = "features") -> CalibratedSVM:
    """Balanced linear SVM with k-fold sigmoid (Platt) calibration."""
    staged = train.withColumn("_fold", fold_column(seed, folds))

    def fit_fold(k: int) -> tuple[LinearSVCModel, tuple[float, float]]:
        fit_part = staged.where(F.col("_fold") != k)
        held = staged.where(F.col("_fold") == k)
        weighted, total = with_balanced_weights(fit_part)
        weighted, mine = persisted(weighted.select(features, "label", WEIGHT), total)
        try:
            svm = LinearSVC(featuresCol=features, labelCol="label", weightCol=WEIGHT,
                            regParam=1.0 / (c * total), standardization=False,
                            maxIter=max_iter, tol=1e-4).fit(weighted)
            svm = without_summary(train.sparkSession, svm)
        finally:
            if mine:
                weighted.unpersist()
        m = svm.copy()
        m.setRawPredictionCol("_raw").setPredictionCol("_pred")
        margins = m.transform(held).select(
            "label", vector_to_array(F.col("_raw"))[1].alias("_margin"))
        margins = VectorAssembler(inputCols=["_margin"], outputCol="_mvec").transform(margins)
        platt = LogisticRegression(featuresCol="_mvec", labelCol="label", regParam=0.0,
                                   standardization=False, maxIter=100).fit(margins)
        return svm, (float(platt.coefficients[0]), float(platt.intercept))

    fitted = together([lambda k=k: fit_fold(k) for k in range(folds)], train.count())
    return CalibratedSVM([svm for svm, _ in fitted], [sigmoid for _, sigmoid in fitted])


@dataclass
class Stacking:
    """Logistic and calibrated-SVM bases refitted on all rows, and a balanced
    logistic meta-model fitted on their out-of-fold probabilities."""

    logistic: LogisticRegressionModel
    svm: CalibratedSVM
    meta: LogisticRegressionModel

    def base_scores(self, df: DataFrame) -> DataFrame:
        out = score_logistic(self.logistic, df, "_p_lr")
        return self.svm.score(out, "_p_svm")

    def score(self, df: DataFrame, out: str = "probability") -> DataFrame:
        base = VectorAssembler(inputCols=["_p_lr", "_p_svm"], outputCol="_meta_x") \
            .transform(self.base_scores(df))
        m = self.meta.copy()
        m.setFeaturesCol("_meta_x")
        return score_logistic(m, base, out).drop("_meta_x", "_p_lr", "_p_svm")

    def save(self, spark: SparkSession, path: str) -> None:
        self.logistic.write().overwrite().save(f"{path}/logistic")
        self.svm.save(spark, f"{path}/calibrated_svm")
        self.meta.write().overwrite().save(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Stacking":
        return cls(LogisticRegressionModel.load(f"{path}/logistic"),
                   CalibratedSVM.load(spark, f"{path}/calibrated_svm"),
                   LogisticRegressionModel.load(f"{path}/meta"))


def fit_stacking(train: DataFrame, c: float = 0.7, folds: int = 3, seed: int = 42,
                 features: str = "features", max_rows: int = MAX_SLOW_ROWS) -> Stacking:
    """Out-of-fold base scores, a meta-model on them, then bases on all rows
    of a sample of at most ``max_rows``."""
    train = bounded_sample(train, max_rows, seed, features).persist(StorageLevel.MEMORY_AND_DISK)
    staged = train.withColumn("_sfold", fold_column(seed + 1, folds))

    def bases(rows: DataFrame) -> list:
        return together([lambda: fit_logistic(rows, c=c, features=features),
                         lambda: fit_calibrated_svm(rows, c=c, folds=folds, seed=seed, features=features)])

    def score_fold(k: int) -> DataFrame:
        fit_part = staged.where(F.col("_sfold") != k).drop("_sfold")
        held = staged.where(F.col("_sfold") == k).drop("_sfold")
        lr, svm = bases(fit_part)
        part = svm.score(score_logistic(lr, held, "_p_lr"), "_p_svm")
        return part.select("label", "_p_lr", "_p_svm")

    (logistic, svm), *oof_parts = together([lambda: bases(train), *[lambda k=k: score_fold(k) for k in range(folds)]])
    oof = oof_parts[0]
    for p in oof_parts[1:]:
        oof = oof.unionByName(p)
    oof = VectorAssembler(inputCols=["_p_lr", "_p_svm"], outputCol="_meta_x").transform(oof)
    meta = fit_logistic(oof, c=1.0, features="_meta_x")
    train.unpersist()
    return Stacking(logistic, svm, meta)


@dataclass
class BoostedTrees:
    """Gradient-boosted trees over the features that tell the labels apart best."""

    chosen: VectorSlicer
    trees: GBTClassificationModel

    def score(self, df: DataFrame, out: str = "probability") -> DataFrame:
        return score_logistic(self.trees, self.chosen.transform(df), out).drop(self.chosen.getOutputCol())

    def save(self, spark: SparkSession, path: str) -> None:
        self.chosen.write().overwrite().save(f"{path}/chosen")
        self.trees.write().overwrite().save(f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTrees":
        return cls(VectorSlicer.load(f"{path}/chosen"), GBTClassificationModel.load(f"{path}/trees"))


def strongest_features(rows: DataFrame, features: str, n: int) -> list[int]:
    """Indices of the ``n`` features whose means differ most between the labels,
    measured in standard errors.  Two vectors of sums per label reach the driver."""
    stats = rows.groupBy("label").agg(Summarizer.metrics("mean", "variance", "count").summary(F.col(features)).alias("s")).select("s.*").collect()
    if len(stats) < 2:
        raise ValueError("boosted trees need rows of both labels")
    means, variances = (np.array([r[c].toArray() for r in stats]) for c in ("mean", "variance"))
    error = np.sqrt((variances / np.array([[r["count"]] for r in stats])).sum(0))
    strength = np.abs(means[0] - means[1]) / np.maximum(error, 1e-12)
    return sorted(np.argsort(-strength, kind="stable")[:n].tolist())


def fit_boosted_trees(train: DataFrame, seed: int = 42, trees: int = 120, depth: int = 4,
                      rate: float = 0.08, row_share: float = 0.9, feature_share: float = 0.8,
                      positive_weight: float = 3.0, features: str = "features",
                      max_rows: int = MAX_SLOW_ROWS, max_features: int = 256) -> BoostedTrees:
    """Gradient-boosted trees on at most ``max_rows`` rows, positive ones up-weighted.

    Trees keep every row densely, so they get the ``max_features`` strongest features only."""
    staged, mine = persisted(spread(bounded_sample(train, max_rows, seed, features), "item_id"))
    chosen = VectorSlicer(inputCol=features, outputCol="_chosen", indices=strongest_features(staged, features, max_features))
    weight = F.when(F.col("label") == 1, F.lit(positive_weight)).otherwise(F.lit(1.0))
    gbt = GBTClassifier(featuresCol="_chosen", labelCol="label", weightCol=WEIGHT,
                        maxIter=trees, maxDepth=depth, stepSize=rate,
                        subsamplingRate=row_share, featureSubsetStrategy=str(feature_share),
                        seed=seed)
    try:
        return BoostedTrees(chosen, gbt.fit(chosen.transform(staged).select("_chosen", "label", weight.alias(WEIGHT))))
    finally:
        if mine:
            staged.unpersist()


def score_model(model, df: DataFrame, out: str = "probability") -> DataFrame:
    """Positive probability of any fitted model here, as column ``out``."""
    if isinstance(model, (CalibratedSVM, Stacking, BoostedTrees)):
        return model.score(df, out)
    return score_logistic(model, df, out)


def predictions(scored: DataFrame, prob: str = "probability") -> DataFrame:
    """Keys, label, probability and prediction (positive at 0.5 or more)."""
    return scored.select(*KEYS, "label", F.col(prob).alias("probability"),
                         (F.col(prob) >= 0.5).cast("int").alias("prediction"))
