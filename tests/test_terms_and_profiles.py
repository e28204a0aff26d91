"""Vocabulary, term weights and profile counts against plain counting on a few items."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log, sqrt

import pytest

from quizkit.operators import options as O
from quizkit.operators import profiling as PR
from quizkit.operators import vocabulary as V
from quizkit.sources import bank as B

STOP = ["the", "in", "did", "to", "of"]
ROWS = [
    (1, "train", "The fox ran to the river. The fox drank.", "Where did the fox run?", "the river", "a red barn", "the fox", "", "A"),
    (2, "train", "Rain fell in the valley of the fox", "what fell?", "rain rain", "snow", "the valley", "snow", "B"),
    (3, "val", None, "Why?", "one", "two", None, "rain fell", "C"),
]


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(ROWS, "item_id long, split string, article string, question string, "
                                       "a string, b string, c string, d string, answer string").cache()


@pytest.fixture(scope="module")
def rows(items):
    return V.option_terms(items, STOP).cache()


def counted_terms(rows):
    """Words of two letters or more and pairs of neighbours, stop words gone first, from each row's whole text."""
    found = {}
    for r in rows.select("item_id", "opt_label", "combined").collect():
        words = [w for w in r.combined.split() if len(w) > 1 and w not in STOP]
        found[r.item_id, r.opt_label] = Counter(words + [f"{a} {b}" for a, b in zip(words, words[1:])])
    return found


def test_vocabulary_keeps_the_terms_of_most_rows(rows):
    terms = counted_terms(rows)
    df = Counter(t for own in terms.values() for t in own)
    kept = sorted(sorted((t for t in df if df[t] >= 2), key=lambda t: (-df[t], t))[:15])
    vocabulary = V.build_vocabulary(rows, max_features=15)
    assert [tuple(r) for r in vocabulary.orderBy("index").collect()] == [(t, i, df[t]) for i, t in enumerate(kept)]
    found = sorted((r.item_id, r.opt_label, r.term_index, r.value) for r in V.binary_vectors(rows, vocabulary).collect())
    assert found == sorted((*key, kept.index(t), 1.0) for key, own in terms.items() for t in own if t in kept)


def test_tfidf_weights_have_length_one(rows):
    terms = counted_terms(rows)
    df = Counter(t for own in terms.values() for t in own)
    idf = {t: log((1 + len(terms)) / (1 + n)) + 1 for t, n in df.items() if 2 <= n <= 0.95 * len(terms)}
    expected = {}
    for key, own in terms.items():
        raw = {t: (1 + log(n)) * idf[t] for t, n in own.items() if t in idf}
        expected |= {(*key, t): w / sqrt(sum(x * x for x in raw.values())) for t, w in raw.items()}
    found = V.tfidf_vectors(rows, V.build_tfidf_vocabulary(rows)).collect()
    assert {(r.item_id, r.opt_label, r.term): r.weight for r in found} == pytest.approx(expected)


def test_top_terms_average_over_all_items_of_a_letter(spark):
    texts = [("A", "fox fox river"), ("A", "river"), ("A", "heron"), ("B", "fox heron")]
    few = spark.createDataFrame([(i, a, t) for i, (a, t) in enumerate(texts)], "item_id long, answer string, article string")
    idf = log(5 / 3) + 1  # fox, river and heron are each in two of four articles; no pair of words is
    scores = defaultdict(float)
    for letter, text in texts:
        counts = Counter(text.split())
        norm = sqrt(sum((n * idf) ** 2 for n in counts.values()))
        for word, n in counts.items():
            scores[letter, word] += n * idf / norm / (3 if letter == "A" else 1)
    found = PR.tfidf_top_terms(few, STOP, k=5).collect()
    assert {(r.answer, r.term): r.score for r in found} == pytest.approx(dict(scores))
    assert [r.term for r in sorted(found, key=lambda r: r["rank"]) if r.answer == "B"] == ["fox", "heron"]


def test_profiles_count_missing_and_odd_values(items):
    nulls = {(r.split, r.column_name): (r.nulls, r.rows) for r in PR.null_profile(items, ["article", "c"]).collect()}
    assert nulls == {("train", "article"): (0, 2), ("train", "c"): (0, 2), ("val", "article"): (1, 1), ("val", "c"): (1, 1)}
    lengths = {r.split: r for r in PR.length_stats(items).collect()}
    train, val = lengths["train"], lengths["val"]
    assert (train.article_words_mean, train.article_words_median, train.article_words_min, train.article_words_max) == (8.5, 8.5, 8, 9)
    assert train.question_words_mean == 3.5 and (val.article_words_max, val.article_chars_mean) == (0, 0)
    assert {r.qtype: r.n for r in PR.question_type_counts(items).collect()} == {"Where": 1, "What": 1, "Other": 1}
    assert [tuple(r) for r in PR.top_words(items, STOP, k=3).collect()] == [(1, "fox", 3), (2, "drank", 1), (3, "fell", 1)]
    balance = {(r.split, r.answer): (r.n, r.positive_rate) for r in PR.answer_balance(items, O.expand_options(items)
                                                                                     .join(items.select("item_id", "split"), "item_id")).collect()}
    assert balance == {("train", "A"): (1, 0.25), ("train", "B"): (1, 0.25), ("val", "C"): (1, 0.25)}
    sizes = {r.kind: r for r in PR.option_length_stats(items).collect()}
    assert (sizes["correct"].n, sizes["correct"].mean, sizes["wrong"].n, sizes["wrong"].max) == (3, 1.0, 9, 3)


def test_the_keyed_option_and_the_distinct_wrong_ones(items):
    found = {r.item_id: (r.correct_text, r.wrong_options) for r in O.resolve_answer(items).collect()}
    assert found[1] == ("the river", ["a red barn", "the fox"])
    assert found[2] == ("snow", ["rain rain", "the valley", "snow"])
    assert found[3][1] == ["one", "two", "rain fell"]


def test_columns_are_found_by_their_aliases(spark):
    raw = spark.createDataFrame([(7, "text", "why?", "1", "2", "3", "4", "B")],
                                "item_id long, Article string, ` QUESTION ` string, A string, b string, C string, d string, Answer string")
    row = B.normalize_schema(raw).first()
    assert tuple(row) == (7, "7", "text", "why?", "1", "2", "3", "4", "B")
    with pytest.raises(B.MissingColumnsError, match="answer"):
        B.normalize_schema(raw.drop("Answer"))
