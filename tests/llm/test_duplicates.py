"""Near-duplicates and repeated passages against brute force over all pairs."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from quizkit.llm import embedding_dedup
from quizkit.llm.components import connected_components
from quizkit.llm.embedding_dedup import near_duplicate_vectors
from quizkit.llm.repeats import remove_repeats, repeated_extents
from quizkit.llm.simhash import fingerprint, near_fingerprints, simhash_groups


def smallest_reachable(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def plain_fingerprint(text, shingle=3):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = [w for w in lower.translate({c: " " for c in range(9, 14)}).split(" ") if w]
    if not words:
        return 0
    parts = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \t\n", "one", "One TWO", "É É É é", "a\x0bb c d", "x\x1cy z\x85w v",
                                  "the cat sat on the mat " * 9, "　wide space here too"])
def test_fingerprint_of_odd_texts(text):
    assert fingerprint(text, 3) % (1 << 64) == plain_fingerprint(text)


def test_simhash_groups_equal_brute_force(spark, corpus, make_docs):
    texts = [(r.doc_id, r.text) for r in corpus.collect()]
    # Made up for the test: missing and blank texts, and long copies with one changed word.
    base = " ".join(f"word{i}" for i in range(900))
    texts += [(10_001, None), (10_002, ""), (10_003, "  "), (10_004, base), (10_005, base.replace("word7 ", "changed ")),
              (10_006, base.upper())]
    prints = {i: plain_fingerprint(t or "") for i, t in texts}
    ids = sorted(prints)
    links = [(a, b) for n, a in enumerate(ids) for b in ids[n + 1:] if (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = smallest_reachable(ids, links)
    found = simhash_groups(make_docs(texts)).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == expected


def test_near_fingerprints_lose_no_pair(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(40)}
    for v in list(values):
        for bits in (1, 2, 3):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    near = near_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"))
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2}
    assert {(r.a, r.b) for r in near.collect()} == expected


def test_components_of_a_long_chain_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (1, None), (200, 7)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in (7, *range(200, 260))}


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(60, 16))
    close = x[:30] + rng.normal(scale=0.12, size=(30, 16))
    rows = [(i, v.tolist()) for i, v in enumerate([*x, *close, *x[:10], *(2 * x[:5])])]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15), (904, []), (905, [1.0])]
    found = near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), 0.9).collect()
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = [(i, j) for i, j in np.argwhere(unit @ unit.T >= 0.9).tolist() if i != j]
    expected = smallest_reachable([i for i, _ in rows], links) | {i: i for i, _ in odd}
    n_links = Counter(i for i, _ in links)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        i: (n_links[i], c, i == c) for i, c in expected.items()}


def test_one_dense_bucket_is_compared_in_slices(monkeypatch):
    rng = np.random.default_rng(5)
    x = rng.normal(size=16) + rng.normal(scale=0.35, size=(300, 16))
    marks = rng.integers(0, 3, (300, 4))
    marks[:, 3] = 1
    rows = pa.table({"id": np.arange(300), "v": x.tolist(), "n": rng.integers(1, 4, 300), "buckets": marks.tolist(),
                     "table": [3] * 300, "block": np.arange(300) % 2, "one_block": [False] * 300})
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    near &= np.arange(300)[:, None] % 2 != np.arange(300) % 2  # the two blocks meet for the pairs between them
    near &= (marks[:, None, :3] != marks[None, :, :3]).all(axis=2)  # others were counted in an earlier table
    expected = near @ rows.column("n").to_numpy()
    for size in (7, 256, 1000):
        monkeypatch.setattr(embedding_dedup, "SLICE_ROWS", size)
        found = embedding_dedup.compare(rows, 0.9).to_pydict()
        links = dict(zip(found["a"], found["links"]))
        assert [links.get(i, 0) for i in range(300)] == expected.tolist() and 0 < near.sum()


def without_repeats(texts, length):
    """For each text: bytes that a string of ``length`` bytes found twice covers, dropped."""
    data = {i: (t or "").encode() for i, t in texts}
    seen = Counter(d[k:k + length] for d in data.values() for k in range(len(d) - length + 1))
    out = {}
    for i, d in data.items():
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - length + 1):
            if seen[d[k:k + length]] > 1:
                gone[k:k + length] = True
        runs = int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1))
        out[i] = (len(d), runs, hashlib.sha256(np.frombuffer(d, np.uint8)[~gone].tobytes()).hexdigest())
    return out


def repeats_found(docs):
    return {r.doc_id: (r.n_bytes, len(r.spans), hashlib.sha256(bytes(r.kept)).hexdigest())
            for r in remove_repeats(docs, 200).collect()}


def test_repeats_in_the_corpus_equal_brute_force(corpus):
    texts = [(r.doc_id, r.text) for r in corpus.collect()]
    assert repeats_found(corpus) == without_repeats(texts, 200)


def test_repeats_in_odd_texts_equal_brute_force(make_docs):
    rng = random.Random(3)
    prose = lambda n: "".join(rng.choice("abcdefgh é\n") for _ in range(n))
    shared, other = prose(230), prose(199)
    texts = [None, "", "a" * 500, "a" * 199, "ab" * 150, prose(300) + shared + prose(90), shared[10:] + prose(40),
             prose(5) + shared[:205], other, prose(8) + other, prose(700) + shared[20:] + prose(3) + shared, "é" * 120, "a" * 200 + "b" * 250,
             "一" * 400, "x" + "一" * 80]
    same = prose(400)
    texts += [same, same, same + "!"]
    assert repeats_found(make_docs(texts)) == without_repeats(list(enumerate(texts)), 200)


def test_repeats_of_many_variants_of_one_passage(make_docs):
    """Hundreds of contexts share one anchor, each with another extent."""
    rng = random.Random(9)
    core = "".join(rng.choice("abcdefghijklmnop") for _ in range(320))
    texts = []
    for i in range(150):
        a, b = sorted(rng.sample(range(len(core)), 2))
        texts.append("".join(rng.choice("qrstuvw") for _ in range(60)) + core[a:b] + "".join(rng.choice("xyz0123") for _ in range(60)))
    assert repeats_found(make_docs(texts)) == without_repeats(list(enumerate(texts)), 200)


def test_a_very_common_line_in_many_contexts(make_docs):
    """One line fills thousands of places, alone and between other words."""
    line = "This made-up line of more than sixty-four bytes stands in nearly every text here.\n"
    texts = [line * 60 for _ in range(150)] + [line * (i % 4) + f"only here {i} " * 9 + line * 3 for i in range(60)]
    assert repeats_found(make_docs(texts)) == without_repeats(list(enumerate(texts)), 200)


def test_extents_need_both_sides_together():
    left, right = repeated_extents([b"x" * 10, b"y" * 10], [b"s" * 195, b"s" * 195], 200, 64)
    assert not right.any() and not left.any()


def test_empty_tables(spark, make_docs):
    assert simhash_groups(make_docs([])).count() == 0
    assert remove_repeats(make_docs([])).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
