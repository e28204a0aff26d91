"""Document classifiers on held-out labels, and the pipeline's stages on odd tables."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quizkit.llm import quality, queries, stages
from quizkit.llm.toxicity import fit_toxicity, score_toxicity
from tests.conftest import data_root

STAGES = [stages.keep_good_documents, stages.keep_one_of_each_group, stages.drop_repeated_passages, stages.mask_personal_data]


def held_out_rates(spark, scores, data_dir, label):
    """Share of right predictions among held-out documents of either label."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    rows = scores.where("held_out").join(labels, "doc_id").groupBy("label").agg(F.avg((F.col("predicted") == F.col("label")).cast("int")))
    return {r[0]: r[1] for r in rows.collect()}


@pytest.mark.parametrize("job, label", [("document_quality", "quality"), ("document_toxicity", "toxic")])
def test_held_out_documents_are_told_apart(spark, job, label):
    data_dir = os.path.join(data_root(), "sf0.1")  # smaller tables hold out a few toxic documents only
    scores = getattr(queries, job)(spark, data_dir).cache()
    assert scores.count() == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    assert scores.where("score is null or score < 0 or score > 1").isEmpty()
    rates = held_out_rates(spark, scores, data_dir, label)
    assert min(rates.values()) >= 0.85, rates


def test_quality_is_learnt_from_every_labelled_document(spark, monkeypatch):
    """Made up for the test: texts of two kinds, compared in several blocks."""
    rows = [(i, "Good clean words here." if i % 3 else "bad $$ ## || $$", int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    monkeypatch.setattr(quality, "BLOCK_DOCUMENTS", 50)
    model = quality.fit_quality(docs.select("doc_id", "text"), docs.select("doc_id", "label"))
    x = np.array([quality.text_features(text) for _, text, _ in rows])
    assert np.allclose(model.centre, x.mean(0)) and np.allclose(model.scale, x.std(0) + 1e-3)
    ranked = np.sort(model.preference(x))
    assert model.threshold == pytest.approx(ranked[199:201].mean(), abs=1e-9)
    assert ((model.score(x) >= 0.5) == [label == 1 for *_, label in rows]).all()


def test_every_labelled_document_is_read(spark):
    """Made up for the test: more labelled documents than one task or a fixed sample would hold."""
    docs = spark.range(25_000).select(F.col("id").alias("doc_id"), F.lit("a b.").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    assert quality.labelled_features(docs, labels).count() == 25_000


@pytest.mark.parametrize("together", [lambda a, b: a == b, lambda a, b: a and b])
def test_words_that_are_toxic_only_together_are_learnt(spark, together):
    """Made up for the test: two harmless words, each of which alone says little or nothing about the label."""
    rng = np.random.default_rng(1)
    filler = [a + b for a in ("mor", "tel", "sun", "vik") for b in ("dal", "pen", "rust", "lo", "gar")]
    rows = []
    for i in range(1200):
        a, b = (bool(x) for x in rng.integers(0, 2, 2))
        words = [*rng.choice(filler, 6), *["amber"] * a, *["birch"] * b]
        rows.append((f"text-{i}", " ".join(rng.permutation(words)), int(together(a, b))))
    docs = spark.createDataFrame(rows, "doc_id string, text string, label int")
    model = fit_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 'text-8'").select("doc_id", "label"))
    scores = score_toxicity(docs, model).join(docs, "doc_id").where("doc_id >= 'text-8'")
    right = scores.agg(F.avg(((F.col("score") >= 0.5) == (F.col("label") == 1)).cast("int"))).first()[0]
    assert right >= 0.95


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made up for the test: nulls, a repeated row, a repeated id and names that the stages use themselves."""
    good = "The river runs past the old mill, and in spring the children walk there to look for frogs. "
    rows = [(1, good), (1, good), (2, None), (3, ""), (None, "no id"), (None, None), (4, "write to someone@example.org now"),
            (5, good * 5), (6, good * 5 + "The end."), (4, "another text with the same id")]
    return spark.createDataFrame([(i, t, "x", 1, "y", "z", 2, 3, "w") for i, t in rows],
                                 "doc_id long, text string, spans string, id int, fixed_spans string, text_key string, "
                                 "component_id long, count int, label string")


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory):
    out = tmp_path_factory.mktemp("labels")
    spark.createDataFrame([(1, 1), (2, 0), (None, 1), (5, None)], "doc_id long, quality int").write.parquet(f"{out}/labels.parquet")
    return str(out)


@pytest.mark.parametrize("stage", STAGES)
def test_stages_keep_the_columns_of_odd_and_empty_tables(spark, odd_docs, labelled, stage):
    out = stage(spark, odd_docs, labelled)
    assert out.dtypes == odd_docs.dtypes
    assert 0 < out.count() <= odd_docs.count()
    assert stage(spark, odd_docs.limit(0), labelled).count() == 0


def test_one_document_of_a_group_stays(spark, odd_docs, labelled):
    left = [r.doc_id for r in stages.keep_one_of_each_group(spark, odd_docs, labelled).collect()]
    assert left.count(1) == 1 and 3 not in left and None in left


def test_texts_that_share_an_id_are_judged_apart(spark, make_docs):
    copied, own, other = "one two three four five six", "a text of its own about rivers and hills", "quite another one on ships, sails and wind"
    docs = make_docs([(1, copied), (2, copied), (2, own), (3, own + "!?"), (4, own), (4, other), (4, other), (None, copied)])
    left = [(r.doc_id, r.text) for r in stages.keep_one_of_each_group(spark, docs, "").collect()]
    assert {(1, copied), (2, own), (4, other), (None, copied)} <= set(left)
    assert (2, copied) not in left and (4, own) not in left and left.count((4, other)) == 1


def test_personal_data_is_masked(spark, odd_docs, labelled):
    out = stages.mask_personal_data(spark, odd_docs, labelled)
    assert out.where("text = 'write to <email> now'").count() == 1


def test_packing_takes_what_the_stages_leave(spark, odd_docs, labelled):
    assert stages.pack(spark, odd_docs, labelled).count() == odd_docs.count()
