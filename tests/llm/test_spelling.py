"""Spelling variants against a search that compares every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from quizkit.llm import spelling
from quizkit.llm.spelling import spelling_variants, word_counts


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts: dict[str, int], times: int) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def words(rng, n):
    made = set()
    while len(made) < n:
        word = "".join(rng.choices("aabéÿz", k=rng.randrange(1, 6)))
        made |= {word, "prefix" + word}
    return made


@pytest.fixture(params=["one block", "many blocks"])
def blocks(request, spark, monkeypatch):
    if request.param == "many blocks":
        monkeypatch.setattr(spelling, "NODES_AT_ONCE", 20)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_variants_equal_a_search_over_all_pairs(spark, blocks):
    rng = random.Random(3)
    counts = {w: rng.choice([1, 1, 2, 3, 10, 20, 100, 1000]) for w in words(rng, 400)}
    counts["k" * 40_000] = 5
    counts["k" * 40_001] = 50
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    found = {r[0]: tuple(r)[1:] for r in spelling_variants(table, times=10).collect()}
    assert found == expected(counts, 10)


def test_words_are_counted_across_windows(spark, make_docs, monkeypatch):
    monkeypatch.setattr(spelling, "WINDOW", 7)
    monkeypatch.setattr(spelling, "WORDS_AT_ONCE", 3)
    texts = [None, "", "...", "Straße STRASSE straße Ärger ärger", "naïveĀtail über汉über 12ab", "x" * 50 + " " + "x" * 50]
    want = Counter(w.translate({c: c + 32 for c in range(65, 91)}) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    found = {r.word: r.n for r in word_counts(make_docs(texts), shortest=1).collect()}
    assert found == dict(want)
    assert {r.word for r in word_counts(make_docs(texts), shortest=7).collect()} == {w for w in want if len(w) >= 7}


def test_no_words_give_no_rows(spark, make_docs):
    assert spelling_variants(word_counts(make_docs([]))).collect() == []
