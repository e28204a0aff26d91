"""Jobs that train, save, compare and apply the answer-verification models.

Every job starts from the session's feature rows (the train-fitted vocabulary
and option features per split, see ``shared_features``), fits MLlib models
on the train split, saves them under an output folder and scores the
validation (or test) split.  Saved models are read back by
``benchmark_saved_models`` and ``verify_answers``; a missing model is an
error, never a silent switch to another scorer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizkit.operators import learners as L
from quizkit.operators import metrics as M
from quizkit.operators import naive_bayes as NB
from quizkit.operators.learners import BoostedTrees, CalibratedSVM, Stacking
from quizkit.operators.options import overlap_score as rule_scores
from quizkit.plans.bank_jobs import items
from quizkit.plans.feature_jobs import shared_features
from quizkit.session import run_folder

KEYS = ["item_id", "opt_label"]


def _split(feats: DataFrame, name: str) -> DataFrame:
    return feats.where(F.col("split") == name)


def _features(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The session's feature rows; ``out``, where models will be saved, keeps their place."""
    feats, folder = shared_features(spark, data_dir)
    spark.createDataFrame([(folder,)], "value string").coalesce(1).write.mode("overwrite").text(f"{out}/features_folder")
    return feats


def _saved_features(spark: SparkSession, model_dir: str) -> DataFrame:
    """The feature rows that the models in ``model_dir`` were fitted on."""
    return spark.read.parquet(f"{spark.read.text(f'{model_dir}/features_folder').first()[0]}/features")


def _scored(preds: DataFrame) -> DataFrame:
    return preds.select(*KEYS, "probability", "prediction")


def train_logistic(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   c: float = 1.0) -> DataFrame:
    """Balanced logistic model fitted on train rows; val rows scored."""
    out = out_dir or run_folder(spark, "train_logistic")
    feats = _features(spark, data_dir, out)
    model = L.fit_logistic(_split(feats, "train"), c=c)
    model.write().overwrite().save(f"{out}/models/logistic")
    return _scored(L.predictions(L.score_logistic(model, _split(feats, "val"))))


def tune_logistic(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  values: Sequence[float] = (0.1, 1.0, 10.0), folds: int = 3, seed: int = 42) -> DataFrame:
    """The logistic model's C chosen by cross-validation on train items.

    One row per C: ``rows``, ``macro_f1`` and ``roc_auc`` of all held-out scores
    together, and ``is_best`` for the highest macro F1 (the smallest C of equal
    ones).  Writes the held-out scores, and the model with the best C fitted on
    all train rows.
    """
    out = out_dir or run_folder(spark, "tune_logistic")
    train = _split(_features(spark, data_dir, out), "train")
    L.cross_validated_scores(train, sorted(set(values)), folds, seed).write.mode("overwrite").parquet(f"{out}/held_out_scores")
    scores = spark.read.parquet(f"{out}/held_out_scores")
    found = (M.classification_metrics(scores, ["c"]).select("c", "rows", "macro_f1")
             .join(M.ranking_metrics(scores, ["c"]).select("c", "roc_auc"), "c"))
    found.write.mode("overwrite").parquet(f"{out}/tuning")
    table = spark.read.parquet(f"{out}/tuning")
    best = table.orderBy(F.desc("macro_f1"), "c").first()["c"]
    L.fit_logistic(train, c=best).write().overwrite().save(f"{out}/models/logistic")
    return table.select("c", "rows", "macro_f1", "roc_auc", (F.col("c") == best).alias("is_best"))


def train_calibrated_svm(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         c: float = 1.0, seed: int = 42) -> DataFrame:
    """Balanced linear SVM with three-fold sigmoid calibration; val rows scored."""
    out = out_dir or run_folder(spark, "train_calibrated_svm")
    feats = _features(spark, data_dir, out)
    model = L.fit_calibrated_svm(_split(feats, "train"), c=c, seed=seed)
    model.save(spark, f"{out}/models/calibrated_svm")
    return _scored(L.predictions(model.score(_split(feats, "val"))))


def train_stacking(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   seed: int = 42) -> DataFrame:
    """Stacked logistic + calibrated SVM (C=0.7) under a balanced logistic meta-model."""
    out = out_dir or run_folder(spark, "train_stacking")
    feats = _features(spark, data_dir, out)
    model = L.fit_stacking(_split(feats, "train"), seed=seed)
    model.save(spark, f"{out}/models/stacking")
    return _scored(L.predictions(model.score(_split(feats, "val"))))


def train_boosted_trees(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        seed: int = 42) -> DataFrame:
    """Gradient-boosted trees (120 trees, depth 4, rate 0.08); val rows scored."""
    out = out_dir or run_folder(spark, "train_boosted_trees")
    feats = _features(spark, data_dir, out)
    model = L.fit_boosted_trees(_split(feats, "train"), seed=seed)
    model.save(spark, f"{out}/models/boosted_trees")
    return _scored(L.predictions(model.score(_split(feats, "val"))))


def _fit_models(spark: SparkSession, train: DataFrame, out: str, skip_slow: bool, seed: int) -> dict:
    fits = {"logistic": lambda: L.fit_logistic(train, c=1.0),
            "calibrated_svm": lambda: L.fit_calibrated_svm(train, c=1.0, seed=seed)}
    if not skip_slow:
        fits |= {"stacking": lambda: L.fit_stacking(train, seed=seed),
                 "boosted_trees": lambda: L.fit_boosted_trees(train, seed=seed)}
    models = dict(zip(fits, L.together(list(fits.values()), train.count())))
    for name, model in models.items():
        path = f"{out}/models/{name}"
        if isinstance(model, (CalibratedSVM, Stacking, BoostedTrees)):
            model.save(spark, path)
        else:
            model.write().overwrite().save(path)
    spark.createDataFrame([(n,) for n in models], "value string").coalesce(1) \
        .write.mode("overwrite").text(f"{out}/models/manifest")
    return models


def saved_model_names(spark: SparkSession, model_dir: str) -> list[str]:
    """Names of the models a training run saved, from its manifest."""
    try:
        rows = spark.read.text(f"{model_dir}/models/manifest").collect()
    except Exception as exc:
        raise FileNotFoundError(f"no saved models under {model_dir}: {exc}") from exc
    return [r["value"] for r in rows]


def _load_models(spark: SparkSession, model_dir: str, names) -> dict:
    from pyspark.ml.classification import LogisticRegressionModel
    loaders = {
        "logistic": lambda p: LogisticRegressionModel.load(p),
        "calibrated_svm": lambda p: CalibratedSVM.load(spark, p),
        "stacking": lambda p: Stacking.load(spark, p),
        "boosted_trees": lambda p: BoostedTrees.load(spark, p),
    }
    models = {}
    for name in names:
        path = f"{model_dir}/models/{name}"
        try:
            models[name] = loaders[name](path)
        except Exception as exc:
            raise FileNotFoundError(f"saved model {name!r} cannot be read from {path}: {exc}") from exc
    return models


def model_predictions(models: dict, rows: DataFrame) -> DataFrame:
    """Long table (model, item_id, opt_label, label, probability, prediction)
    of every model, plus the two votes, over ``rows`` in one pass."""
    staged = rows.select(*KEYS, "label", "features")
    cols = []
    for name, model in models.items():
        staged = L.score_model(model, staged, f"p_{name}")
        cols.append(name)
    staged = staged.drop("features")
    parts = [F.struct(F.lit(n).alias("model"), F.col(f"p_{n}").alias("probability"),
                      (F.col(f"p_{n}") >= 0.5).cast("int").alias("prediction")) for n in cols]
    if "logistic" in models and "calibrated_svm" in models:
        lr, svm = F.col("p_logistic"), F.col("p_calibrated_svm")
        either = ((lr >= 0.5) | (svm >= 0.5)).cast("int")
        soft = (lr + svm) / 2.0
        parts.append(F.struct(F.lit("hard_vote").alias("model"),
                              F.lit(None).cast("double").alias("probability"), either.alias("prediction")))
        parts.append(F.struct(F.lit("soft_vote").alias("model"), soft.alias("probability"),
                              (soft >= 0.5).cast("int").alias("prediction")))
    return staged.select(*KEYS, "label", F.inline(F.array(*parts)))


def train_answer_models(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        skip_slow: bool = False, seed: int = 42) -> DataFrame:
    """Fit and save every answer model; write and return the val comparison
    (model, accuracy, macro_f1, roc_auc) and the best model by macro F1."""
    out = out_dir or run_folder(spark, "train_answer_models")
    feats = _features(spark, data_dir, out)
    models = _fit_models(spark, _split(feats, "train"), out, skip_slow, seed)
    preds = model_predictions(models, _split(feats, "val"))
    preds.write.mode("overwrite").parquet(f"{out}/val_predictions")
    table = M.compare_models(spark.read.parquet(f"{out}/val_predictions"), split=None)
    table.write.mode("overwrite").parquet(f"{out}/comparison")
    written = spark.read.parquet(f"{out}/comparison")
    written.where("is_best").select("model").write.mode("overwrite").parquet(f"{out}/best_model")
    return written.select("model", "accuracy", "macro_f1", "roc_auc")


def _rule_predictions(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    it = items(spark, data_dir).where(F.col("split") == split)
    scores = rule_scores(it)
    labels = it.select("item_id", "answer")
    return (scores.join(labels, "item_id")
            .select(F.lit("overlap_rule").alias("model"), *KEYS,
                    (F.col("opt_label") == F.col("answer")).cast("int").alias("label"),
                    F.col("score").alias("probability"),
                    (F.col("score") >= 0.5).cast("int").alias("prediction")))


def benchmark_saved_models(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                           out_dir: str | None = None, split: str = "test") -> DataFrame:
    """Score the test split with every saved model (and the overlap rule);
    write and return one metric row per model.

    Without ``model_dir`` the models are first trained into a new folder.
    """
    if model_dir is None:
        model_dir = run_folder(spark, "answer_models")
        train_answer_models(spark, data_dir, model_dir).count()
    names = saved_model_names(spark, model_dir)
    models = _load_models(spark, model_dir, names)
    feats = _saved_features(spark, model_dir)
    preds = model_predictions(models, _split(feats, split))
    preds = preds.unionByName(_rule_predictions(spark, data_dir, split))
    table = M.compare_models(preds, split=None).drop("is_best")
    out = out_dir or run_folder(spark, "benchmark_saved_models")
    table.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def verify_answers(spark: SparkSession, data_dir: str, split: str = "val", scorer: str = "models",
                   model_dir: str | None = None) -> DataFrame:
    """Correctness score of every option row of a split.

    ``scorer="models"``: mean positive probability of the saved logistic and
    calibrated-SVM models (trained into a new folder when ``model_dir`` is
    not given).  ``scorer="rule"``: the overlap rule score.
    """
    if scorer == "rule":
        return rule_scores(items(spark, data_dir).where(F.col("split") == split))
    if scorer != "models":
        raise ValueError(f"unknown scorer {scorer!r}; use 'models' or 'rule'")
    if model_dir is None:
        model_dir = run_folder(spark, "answer_models")
        feats = _features(spark, data_dir, model_dir)
        _fit_models(spark, _split(feats, "train"), model_dir, skip_slow=True, seed=42)
    models = _load_models(spark, model_dir, ("logistic", "calibrated_svm"))
    feats = _saved_features(spark, model_dir)
    staged = feats.where(F.col("split") == split)
    staged = L.score_model(models["logistic"], staged, "_p1")
    staged = L.score_model(models["calibrated_svm"], staged, "_p2")
    return staged.select(*KEYS, ((F.col("_p1") + F.col("_p2")) / 2.0).alias("score"))


def train_question_type(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        alpha: float = 0.1) -> DataFrame:
    """Complement naive Bayes from term presence to question type; val rows predicted."""
    out = out_dir or run_folder(spark, "train_question_type")
    feats, fdir = shared_features(spark, data_dir)
    vocab = spark.read.parquet(f"{fdir}/vocabulary")
    weights, classes = NB.fit(_split(feats, "train"), vocab, "qtype", alpha=alpha)
    weights.write.mode("overwrite").parquet(f"{out}/class_term_weights")
    weights = spark.read.parquet(f"{out}/class_term_weights")
    val = _split(feats, "val").select(*KEYS, "qtype", "term_indices")
    pred = NB.predict(val, weights, classes, KEYS)
    return val.select(*KEYS, "qtype").join(pred, KEYS)


def question_type_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the question-type model predicts each type on validation rows."""
    return M.class_metrics(train_question_type(spark, data_dir), "qtype", "predicted")
