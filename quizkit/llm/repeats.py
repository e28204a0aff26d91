"""Removal of long passages that occur more than once in a corpus.

A passage is a string of ``length`` bytes that starts at two or more places.
Sorting every suffix of a corpus is far too much, and not needed: both
occurrences of a passage choose the same anchor, the place within them whose
short hash is smallest.  Only anchors are matched across documents, and only
those whose surroundings differ somewhere are sorted as suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quizkit.llm.common import chunks, cut

LENGTH = 200
# Bytes that are hashed at an anchor.
SEED_BYTES = 64
# Surroundings that one task sorts at a time, about.
SORTED_ROWS = 20_000
# Surroundings that are so common that their anchors are told apart from the
# rest before the shuffle: at most this many, seen twice in one of so many anchors.
COMMON_ANCHORS, COMMON_SHARE = 1000, 256

BASE = 0x9E3779B97F4A7C15
PLACE_BITS = np.uint64((1 << 28) - 1)


@lru_cache(maxsize=2)
def powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, modulo 2**64."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        factors = np.full(1 << log_size, base, np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


def scatter(h: np.ndarray) -> np.ndarray:
    """Mix the bits of hashes, so that their order says nothing of the text."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def anchors(texts: list[bytes], length: int, seed: int) -> tuple[np.ndarray, ...]:
    """(row, place, hash, surroundings) of every anchor of the texts.

    Each window of ``length`` bytes within a text has as its anchor the place
    with the smallest hash of ``seed`` bytes.  ``surroundings`` is a hash of all
    bytes that any window with this anchor can cover, and of where they begin.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    starts = ends - sizes
    long = sizes >= length
    if not long.any():
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    power, inverse = powers(int(len(data) + 1).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=total[1:])
    hashes = scatter((total[seed:] - total[:-seed]) * inverse[:len(data) - seed + 1])
    low = (hashes & ~PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    width, span = length - seed + 1, 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < width:
        low = np.minimum(low[:span - width], low[width - span:])
    inside = np.zeros(len(data) + 1, np.int64)
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, ends[long] - length + 1, -1)
    place = (low[np.cumsum(inside)[:len(low)] > 0] & PLACE_BITS).astype(np.int64)
    place = place[np.diff(place, prepend=-1) != 0]
    row = np.searchsorted(ends, place, side="right")
    first = np.maximum(starts[row], place - (length - seed))
    last = np.minimum(ends[row], place + length)
    around = scatter((total[last] - total[first]) * inverse[first] + (place - first).astype(np.uint64))
    return row, place - starts[row], hashes[place], around


def find_anchors(texts: DataFrame, length: int, seed: int) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            row, place, near, around = anchors([t.encode() for t in batch.column("text").to_pylist()], length, seed)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(place, pa.int32()),
                 pa.array(near.view(np.int64)), pa.array(around.view(np.int64))], ["doc_id", "place", "near", "around"])

    return texts.mapInArrow(work, T.StructType([
        texts.schema["doc_id"], T.StructField("place", T.IntegerType()), T.StructField("near", T.LongType()),
        T.StructField("around", T.LongType())]))


def matrix(rows: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings as rows of a matrix, and their lengths."""
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    return np.frombuffer(b"".join(r.ljust(width, b"\0") for r in rows), np.uint8).reshape(-1, width), sizes


def common(a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each pair of rows, ``most`` at most."""
    same = a == b
    return np.minimum(np.where(same.all(axis=1), a.shape[1], same.argmin(axis=1)), most)


def prefix_intervals(shared: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """The tree of common prefixes of sorted suffixes, as (depth, first, last).

    ``shared[i]`` is the prefix that suffix i has in common with the one
    before.  A stack holds the intervals that are still open.
    """
    open_: list[tuple[int, int]] = []
    for i, depth in enumerate([*shared[1:].tolist(), 0], start=1):
        if depth < least:
            depth = 0
        first = i - 1
        while open_ and open_[-1][0] > depth:
            inner, first = open_.pop()
            yield inner, first, i - 1
        if depth and (not open_ or open_[-1][0] < depth):
            open_.append((depth, first))


def repeated_extents(before: list[bytes], after: list[bytes], length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How far repeated passages reach to the left and right of each anchor.

    ``before`` and ``after`` are the bytes on either side.  The anchors'
    suffixes are sorted and their common prefixes form a tree of intervals.
    All occurrences in an interval share a right side; sorted by what
    precedes them, each has its longest common left side with a neighbour.
    Where the left sides part, the repeat is maximal; it counts if both sides
    together have ``length`` bytes.  Zeros mean that nothing repeats.
    """
    right, right_size = matrix(after, length)
    left, left_size = matrix([b[::-1] for b in before], length - seed)
    order = np.argsort(right.view(f"S{length}").ravel(), kind="stable")
    left_rank = np.empty(len(order), np.int64)
    left_rank[np.argsort(left.view(f"S{length - seed}").ravel(), kind="stable")] = np.arange(len(order))
    shared = np.zeros(len(order), np.int64)
    shared[1:] = common(right[order[1:]], right[order[:-1]], np.minimum(right_size[order[1:]], right_size[order[:-1]]))
    reach_left, reach_right = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)

    def count(rows: np.ndarray, preceding: np.ndarray, depth: np.ndarray | int) -> None:
        found = preceding + depth >= length
        rows, depth = rows[found], np.broadcast_to(depth, found.shape)[found]
        np.maximum.at(reach_left, rows, preceding[found])
        np.maximum.at(reach_right, rows, depth)

    pairs = []
    for depth, first, last in prefix_intervals(shared, seed):
        if last == first + 1:
            pairs.append((depth, first))
            continue
        rows = order[first:last + 1]
        rows = rows[np.argsort(left_rank[rows])]
        near = common(left[rows[1:]], left[rows[:-1]], np.minimum(left_size[rows[1:]], left_size[rows[:-1]]))
        count(rows, np.maximum(np.append(near, 0), np.insert(near, 0, 0)), depth)
    for some in range(0, len(pairs), SORTED_ROWS):
        depth, first = np.array(pairs[some:some + SORTED_ROWS]).T
        a, b = order[first], order[first + 1]
        near = common(left[a], left[b], np.minimum(left_size[a], left_size[b]))
        count(a, near, depth)
        count(b, near, depth)
    return reach_left, reach_right


def surroundings(texts: DataFrame, wanted: DataFrame, length: int, seed: int) -> DataFrame:
    """(near, doc_id, place, before, after): the bytes around the ``wanted`` anchors."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows, near, places, before, after = [], [], [], [], []
            for row, (text, marks) in enumerate(zip(batch.column("text"), batch.column("marks"))):
                data = text.as_py().encode()
                for mark in marks.as_py():
                    at = mark["place"]
                    rows.append(row)
                    near.append(mark["near"])
                    places.append(at)
                    before.append(data[max(0, at - length + seed):at])
                    after.append(data[at:at + length])
            yield pa.RecordBatch.from_arrays(
                [pa.array(near, pa.int64()), batch.column("doc_id").take(pa.array(rows, pa.int64())),
                 pa.array(places, pa.int32()), pa.array(before, pa.binary()), pa.array(after, pa.binary())],
                ["near", "doc_id", "place", "before", "after"])

    marks = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("near", "place")).alias("marks"))
    return texts.join(marks, "doc_id").mapInArrow(work, T.StructType([
        T.StructField("near", T.LongType()), texts.schema["doc_id"], T.StructField("place", T.IntegerType()),
        T.StructField("before", T.BinaryType()), T.StructField("after", T.BinaryType())]))


def repeated_spans(texts: DataFrame, length: int = LENGTH, seed: int = SEED_BYTES) -> DataFrame:
    """(doc_id, spans array<struct<start, stop>>) of the bytes of ``texts`` (doc_id,
    text) that passages repeated elsewhere cover; spans may overlap."""
    side = length - seed
    same_hash = Window.partitionBy("near")
    in_order = same_hash.orderBy("around", "doc_id", "place")
    alike = lambda other: F.coalesce(other == F.col("around"), F.lit(False))
    found = cut(find_anchors(texts, length, seed), "anchors")
    # What a share of the anchors shows twice does recur, so these need no neighbours;
    # only one of each kind goes on to be compared with other surroundings.
    often = (found.where(F.pmod(F.xxhash64("doc_id", "place"), F.lit(COMMON_SHARE)) == 0)
             .groupBy("around").count().where("count > 1").orderBy(F.desc("count"), "around").limit(COMMON_ANCHORS))
    is_common = F.col("around").isin([r["around"] for r in often.collect()])
    hot = found.where(is_common)
    one_each = hot.groupBy("near", "around").agg(F.min(F.struct("doc_id", "place")).alias("first"))
    rest = found.where(~is_common).unionByName(one_each.select("first.doc_id", "first.place", "near", "around"))
    marked = (rest
              .withColumns({"follows": alike(F.lag("around").over(in_order)),
                            "leads": alike(F.lead("around").over(in_order)),
                            "mixed": F.min("around").over(same_hash) != F.max("around").over(same_hash)})
              .where("follows or leads or mixed"))
    marked = cut(marked.select("doc_id", "place", "near", (F.col("follows") | F.col("leads")).alias("whole"),
                               (F.col("mixed") & ~F.col("follows")).alias("sorted"))
                 .unionByName(hot.select("doc_id", "place", "near", F.lit(True).alias("whole"), F.lit(False).alias("sorted"))),
                 "repeated_anchors")
    around = surroundings(texts, marked.where("sorted"), length, seed)

    def sort_suffixes(rows: pa.Table) -> pa.Table:
        left, right = repeated_extents(rows.column("before").to_pylist(), rows.column("after").to_pylist(), length, seed)
        found = pa.array(np.flatnonzero(right))
        place = rows.column("place").take(found).to_numpy()
        return pa.table({"doc_id": rows.column("doc_id").take(found),
                         "start": pa.array(place - left[found], pa.int32()), "stop": pa.array(place + right[found], pa.int32())})

    tasks = max(1, marked.where("sorted").count() // SORTED_ROWS)
    spans = T.StructType([texts.schema["doc_id"], T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType())])
    partly = (around.withColumn("task", F.pmod("near", F.lit(tasks))).groupBy("task").applyInArrow(sort_suffixes, spans))
    # Where all surroundings recur, so does every window in them.  The end may lie beyond the text.
    wholly = marked.where("whole").select("doc_id", F.greatest(F.col("place") - side, F.lit(0)).alias("start"),
                                          (F.col("place") + length).alias("stop"))
    return partly.unionByName(wholly).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, Column]:
    """(doc_id, text) with a doc_id that tells different texts apart, and the
    same key over the columns of ``docs``.

    That is the id itself if no row lacks or shares it, else the id with a hash
    of the text.
    """
    shared = docs.groupBy(id_col).count().where(F.col(id_col).isNull() | (F.col("count") > 1))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    key = F.col(id_col) if shared.isEmpty() else F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text"))
    return docs.select(key.alias("doc_id"), text.alias("text")), key


def merged(spans: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """Spans within a text of ``size`` bytes, in order, with touching ones joined."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        stop = min(stop, size)
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        elif stop > start:
            out.append((start, stop))
    return out


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, spans, kept binary) for every row of ``docs``.

    ``spans`` lists the maximal runs of removed bytes.  A byte goes when a
    string of ``length`` bytes that covers it also starts anywhere else in the
    corpus, in the same text or another; every occurrence goes.  Strings never
    span two texts.  Null texts count as empty.  ``kept`` may begin or end
    within a character.  A repeated row is another occurrence of its text.
    """
    texts, _ = keyed_texts(docs, id_col, text_col)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            sizes, runs, kept = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data = text.as_py().encode()
                gone = merged([(s["start"], s["stop"]) for s in spans.as_py() or []], len(data))
                edges = [0, *(x for span in gone for x in span), len(data)]
                sizes.append(len(data))
                runs.append([{"start": a, "stop": b} for a, b in gone])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(runs, pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    run = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType())]))
    out = texts.join(repeated_spans(texts, length), "doc_id", "left").mapInArrow(work, T.StructType([
        texts.schema["doc_id"], T.StructField("n_bytes", T.LongType()), T.StructField("spans", run),
        T.StructField("kept", T.BinaryType())]))
    plain = docs.schema[id_col].dataType == texts.schema["doc_id"].dataType
    return out if plain else out.withColumn("doc_id", F.col("doc_id.id"))
