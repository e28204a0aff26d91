"""Exact search against brute force, and personal data against the plain patterns."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from quizkit.llm.personal_data import KINDS, estimate_reliabilities, fixed_formats, masked, personal_spans
from quizkit.llm.topk import quantised, top_k, usable


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 12))
    x[50:60] = x[40]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, [0.0] * 12), (950, None), (951, [float("inf")] * 12), (952, [None] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").where(usable(F.col("embedding")))
    vectors = table.select("vec_id", quantised(F.col("embedding"), 256).alias("components"))
    found = top_k(vectors, vectors.where("vec_id % 50 = 0"), 5).collect()
    ids = np.array([*range(400), 900])
    q = np.floor(256 * np.vstack([x, np.zeros(12)]).astype(np.float32).astype(float)).astype(np.int64)
    expected = set()
    for i, own in enumerate(ids):
        if own % 50 == 0:
            scores = q @ q[i]
            best = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
            expected |= {(own, rank, ids[j], scores[j]) for rank, j in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == 5 * 9


def test_top_k_of_few_or_no_rows(spark):
    few = spark.createDataFrame([(0, [1, 2]), (1, [3, -1]), (None, [1, 1]), (2, None)], "vec_id long, components array<long>")
    assert {tuple(r) for r in top_k(few, few).collect()} == {(0, 1, 1, 1), (1, 1, 0, 1)}
    assert top_k(few.limit(0), few.limit(0)).count() == 0


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    for rank, kind in enumerate(KINDS):
        for m in re.finditer(PATTERNS[kind], text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 8 <= len(digits) <= 15):
                yield rank, m.start(), m.end()


# Made up for the test, like all addresses and numbers here.
ODD_TEXTS = [None, "", "a@b", "a@b.c@d.e.f", "x@y..z@w.v", "1.2.3.4.5.6.7.8", "001.002.003.0004 256.1.1.1 00000000000255.0.0.0",
             "4111 1111 1111 1111 and 4111-1111-1111-1112", "4111 1111 1111 1111 2", "+1 (555) 010-0199. +12", "+1 2 3 ) 45678 9",
             "🙂 é me@example.org 🙂 10.0.0.1", "9" * 20000, "1." * 9000, "a" * 30000 + "@", "a.b@c." * 5000, "+1" * 4000, "+1" + " " * 20000,
             "0" * 16, "0 " * 17, "call me+x@mail-1.co.uk.", "@@a@b.c"]


def random_texts(n):
    rng = random.Random(11)
    parts = [*"0123456789", *"0123456789", ".", ".", "-", " ", "+", "@", "a", "(", ")", "é", "🙂", "10.1.2.3", "x@y.z", "4111111111111111", "+1555"]
    return ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(n)]


def test_fixed_formats_equal_the_plain_patterns(make_docs, corpus):
    texts = dict(enumerate(ODD_TEXTS + random_texts(1500))) | {10_000 + r.doc_id: r.text for r in corpus.collect()}
    docs = make_docs(list(texts.items()))
    found = docs.select("doc_id", fixed_formats(F.coalesce("text", F.lit(""))).alias("spans")).collect()
    for r in found:
        assert [tuple(s) for s in r.spans] == list(plain_spans(texts[r.doc_id] or "")), repr((texts[r.doc_id] or "")[:200])


def test_loose_candidates_follow_their_context(make_docs):
    good = [f"please call me by phone on 555-{100 + i}-{2000 + i} today" for i in range(40)]
    bad = [f"see order part {100 + i}-{200 + i}-{300 + i} on page 4" for i in range(40)]
    spelt = [f"write to mary{i} [at] example [dot] org please" for i in range(20)]
    rows = {r.doc_id: r.more_spans for r in personal_spans(make_docs(good + bad + spelt)).collect()}
    assert all(len(rows[i]) == 1 for i in [*range(40), *range(80, 100)])
    assert not any(rows[i] for i in range(40, 80))


def test_national_numbers_are_found_beside_fixed_formats(make_docs):
    numbers = ["01 23 45 67 89", "612 34 56 78", "030 1234567", "555-1234", "(030) 123 45 67"]  # made up
    called = [f"please call me at {n} today" for n in numbers]
    others = ["the years 1990-1995 were", "on 2024-01-05 we met", "order 1234567 was sent", "a sum of $ 12 000 000 was", "pi is 3.14159265 or so"]
    fixed = [f"und +1 (555) 010-{1000 + i} der x{i}@example.com die" for i in range(200)]
    for more in ([], fixed):
        rows = {r.doc_id: r for r in personal_spans(make_docs(called + others + more)).collect()}
        for i, n in enumerate(numbers):
            assert [(s.start, s.stop) for s in rows[i].more_spans] == [(18, 18 + len(n))], n
        assert not any(rows[i].more_spans for i in range(len(called), len(rows)))


def test_long_runs_of_numbers_are_no_candidates(make_docs):
    runs = ["1 " * 200_000 + "1a", "555-" * 100_000 + "x", "(" * 200_000 + "1", "9" * 200_000]
    assert not any(r.more_spans for r in personal_spans(make_docs(runs)).collect())


def test_reliabilities_side_with_the_labelers_that_agree():
    chance = estimate_reliabilities([((1, 1, 1, 0, 0), 50), ((-1, -1, 0, -1, 0), 50), ((1, 1, 0, 0, 0), 20)])
    assert chance[0] > 0.9 and chance[1] < 0.1 and chance[2] > 0.5


def test_masking_replaces_each_span_once(make_docs):
    docs = make_docs(["é mail a@b.org or 10.0.0.1!", "none", "", None]).withColumn("fixed_spans", F.lit("a column of that name"))
    found = personal_spans(docs)
    fixed, more = found.columns[-2:]
    out = found.select("doc_id", "fixed_spans", masked(F.coalesce("text", F.lit("")), F.concat(fixed, more)).alias("text"))
    assert {r.doc_id: r.text for r in out.collect()} == {0: "é mail <email> or <ip>!", 1: "none", 2: "", 3: ""}


def test_an_empty_table_has_no_spans(make_docs):
    assert personal_spans(make_docs([])).count() == 0
