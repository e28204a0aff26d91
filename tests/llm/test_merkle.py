"""Manifests against trees that are built node by node."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from quizkit.llm.merkle import manifest, verify

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(r) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[3], r[2], r[4], r[1])])


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf its siblings from the bottom up."""
    at, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place - place % 2
            siblings[i] += [n for j, n in enumerate(nodes[first:first + 2], first) if j != place]
            at[i] = place // 2
        nodes = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


def expected(rows: list[tuple]) -> dict[int, tuple]:
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    members = {x: sorted((r for r in rows if r[2] == x), key=lambda r: r[0]) for x in langs}
    lower = {x: tree([leaf(r) for r in members[x]]) for x in langs}
    root, upper = tree([lower[x][0] for x in langs])
    return {r[0]: (leaf(r), lower[x][0], root, own + above) for x, above in zip(langs, upper)
            for r, own in zip(members[x], lower[x][1])}


def documents(sizes: dict) -> list[tuple]:
    rows = [(lang, i) for lang, n in sizes.items() for i in range(n)]
    return [(7 * k % 100_003, None if k % 11 == 0 else f"téxt {k}", lang, None if k % 5 == 0 else "made up", k % 3 or None)
            for k, (lang, i) in enumerate(rows)]


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 1, "de": 2, "": 3}, {"en": 256, "de": 257, None: 1, "fr": 5, "é": 1300}])
def test_proofs_equal_a_tree_built_node_by_node(spark, sizes):
    rows = documents(sizes)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    changed = docs.withColumn("text", F.when(F.col("doc_id") % 3 == 0, "changed").otherwise(F.col("text")))
    found = verify(changed, manifest(docs)).collect()
    want = expected(rows)
    assert len(found) == len(rows)
    for r in found:
        assert (r.leaf, r.subroot, r.root, [x for s in r.siblings for x in (s.before, s.after) if x]) == want[r.id]
        assert r.verified == (r.id % 3 != 0) == (r.folded_root == r.root)


def test_missing_added_and_repeated_rows(spark):
    rows = [(1, "a", "en", "s", 1), (1, "b", "en", "s", 1), (1, "b", "en", "s", 1), (None, "c", "en", "s", 1), (4, "d", None, None, None)]
    trusted = manifest(spark.createDataFrame(rows, SCHEMA))
    assert [r.verified for r in verify(spark.createDataFrame(rows, SCHEMA), trusted).collect()] == [True] * 5
    other = spark.createDataFrame(rows[:4] + [(5, "e", "en", "s", 1)], SCHEMA)
    found = {r.id: (r.leaf is None, r.found is None, r.verified) for r in verify(other, trusted).collect()}
    assert found == {1: (False, False, True), None: (False, False, True), 4: (False, True, False), 5: (True, False, False)}


def test_an_empty_table_has_no_manifest(spark):
    empty = manifest(spark.createDataFrame([], SCHEMA))
    assert empty.collect() == [] and verify(spark.createDataFrame([], SCHEMA), empty).collect() == []
