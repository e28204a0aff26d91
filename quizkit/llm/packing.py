"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quizkit.llm.byte_bpe import text_encoder
from quizkit.llm.common import cut, whole_texts
from quizkit.llm.vocabulary import ranks_path

CAPACITY = 1024
END_ID = 2
# Rows of one size are ranked in this many parts, so that a very common size
# is not ranked by one task.
RANK_PARTS = 64


def document_pieces(docs: DataFrame, capacity: int = CAPACITY, end_id: int = END_ID,
                    tokenizer_dir: str | None = None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Token pieces (doc_id, piece, start, length, ids_crc32) of every document.

    A document's ids end with ``end_id``, so an empty or null text has one
    token.  Only a document longer than ``capacity`` is cut: its first piece
    takes what is left over whole pieces.
    """
    path = ranks_path(tokenizer_dir)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(path)
        for batch in batches:
            rows, sizes, starts, crcs, pieces = [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                ids = np.append(encode(text.as_py()), end_id).astype("<u4")
                first = len(ids) % capacity or capacity
                for piece, stop in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, stop - capacity) if piece else 0
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    sizes.append(stop - start)
                    crcs.append(zlib.crc32(ids[start:stop]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(crcs, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = whole_texts(docs, id_col, text_col)
    return texts.mapInArrow(work, T.StructType([
        texts.schema["doc_id"], T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType())]))


class Gaps:
    """Sequences with room left, in runs of neighbouring numbers with equal room."""

    def __init__(self):
        self.runs: dict[int, list[tuple[int, int]]] = {}
        self.sizes: list[int] = []

    def add(self, size: int, first: int, n: int) -> None:
        if size and n:
            if size not in self.runs:
                insort(self.sizes, size)
            self.runs.setdefault(size, []).append((first, n))

    def take(self, size: int) -> tuple[int, int, int] | None:
        """The smallest gap size that holds ``size``, and a run of such gaps."""
        at = bisect_left(self.sizes, size)
        if at == len(self.sizes):
            return None
        gap = self.sizes[at]
        first, n = self.runs[gap].pop()
        if not self.runs[gap]:
            del self.runs[gap], self.sizes[at]
        return gap, first, n


def match_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best fit for ``counts`` items of each size, largest first, run by run.

    A step matches a run of equal items with a run of the smallest gaps that
    hold them, fills each of these gaps as far as it goes, and puts back what is
    left of it.  Equal items go where single ones would, one after another.

    Returns rows (size, rank, each, sequence, offset): from number ``rank`` of
    that size on, ``each`` items at a time go to one sequence after another.
    Sizes are whole numbers up to the capacity, so the number of rows depends on
    the capacity and hardly on the number of items (some 3,000 for 10 billion).
    """
    gaps, opened, rows = Gaps(), 0, []
    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            found = gaps.take(size)
            if found is None:
                new = -(-left // (capacity // size))
                gaps.add(capacity, opened, new)
                opened += new
                continue
            gap, first, n = found
            each = min(gap // size, left)
            used = min(n, left // each)
            rows.append((size, rank, each, first, capacity - gap))
            gaps.add(gap, first + used, n - used)
            gaps.add(gap - each * size, first, used)
            rank += used * each
            left -= used * each
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def best_fit(items: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """(id, sequence_id, offset) for items of (id bigint, size), 0 < size <= capacity.

    Items are counted by size; ``match_runs`` matches the runs of equal items
    with gaps; and each item finds its place by its rank among those of its size.
    Only the counts, one for each size, reach the driver.  Ids must be unique.
    """
    items = items.select("id", F.col("size").cast("long").alias("size"),
                         F.pmod(F.xxhash64("id"), F.lit(RANK_PARTS)).cast("int").alias("part"))
    counts = items.groupBy("size", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("size", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("size", "part").orderBy("id")) - 1
    ranked = (items.withColumn("number", number).join(before, ["size", "part"])
              .select("id", "size", (F.col("number") + F.col("before")).alias("rank")))
    runs = match_runs({r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}, capacity)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_of_size = np.searchsorted(runs[:, 0], np.arange(capacity + 2))
        for batch in batches:
            size, rank = (batch.column(c).to_numpy() for c in ("size", "rank"))
            run = np.zeros(len(size), np.int64)
            for s in np.unique(size):
                own = slice(first_of_size[s], first_of_size[s + 1])
                run[size == s] = own.start + np.searchsorted(runs[own, 1], rank[size == s], side="right") - 1
            _, start, each, sequence, offset = runs[run].T
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sequence + (rank - start) // each), pa.array(offset + (rank - start) % each * size)],
                ["id", "sequence_id", "offset"])

    return ranked.mapInArrow(work, "id long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, end_id: int = END_ID,
                   tokenizer_dir: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Every token piece of ``docs`` with its sequence and its place there.

    Sequences hold at most ``capacity`` tokens and have no gaps between their
    pieces.  Rows that repeat are packed each time; a null doc_id stays.
    """
    pieces = cut(document_pieces(docs, capacity, end_id, tokenizer_dir, id_col, text_col)
                 .withColumn("id", F.monotonically_increasing_id()), "pieces")
    places = best_fit(pieces.select("id", F.col("length").alias("size")), capacity)
    return pieces.join(places, "id").select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
