"""Exact nearest vectors by inner product with the threshold algorithm."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a block of candidates or of queries that one task holds.
CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 2048
# Entries read from each list before the first check of the bound.
FIRST_DEPTH = 64


def usable(vector: Column) -> Column:
    """Whether a vector is there and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def quantised(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component, with x as double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def padded(rows: pa.Array, width: int) -> np.ndarray:
    """Integer lists as a matrix; missing trailing components are zero."""
    sizes = np.diff(rows.offsets.to_numpy()) if len(rows) else np.zeros(0, np.int64)
    out = np.zeros((len(rows), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    return out


class SortedLists:
    """One list of rows per dimension, in order of that component."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.rows = ids[by_id], rows[by_id]
        self.order = np.argsort(self.rows, axis=0, kind="stable").T

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows other than ``own``, ties to smaller ids.

        Each list is read from the end that gives the query its largest
        products.  A row found in any list gets its whole score at once.  No
        row still unseen can score more than the sum of the products at the
        present depth, so reading stops when that sum is below the kth score.
        """
        dims = np.flatnonzero(query)
        lists = [self.order[d][::-1] if query[d] > 0 else self.order[d] for d in dims]
        seen = np.zeros(len(self.ids), bool)
        top, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        start, stop = 0, FIRST_DEPTH
        while start < len(self.ids):
            new = np.zeros(len(self.ids), bool)
            for rows in lists:
                new[rows[start:stop]] = True
            if not lists:
                new[:] = True
            new &= ~seen
            seen |= new
            found = np.flatnonzero(new)
            found = found[self.ids[found] != own]
            top = np.concatenate((top, found))
            scores = np.concatenate((scores, self.rows[found] @ query))
            best = np.lexsort((top, -scores))[:k]
            top, scores = top[best], scores[best]
            last = min(stop, len(self.ids)) - 1
            bound = sum(int(query[d]) * int(self.rows[rows[last], d]) for d, rows in zip(dims, lists))
            if len(top) == k and bound < scores[-1]:
                break
            start, stop = stop, stop * 2
        return self.ids[top], scores


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "components") -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` best rows for every query.

    Both tables hold ids and arrays of whole numbers.  A row is no answer to
    the query of its own id.  Shorter vectors count as ending in zeros; rows
    with a null id or vector take no part.  Equal scores rank by smaller id.

    Queries meet candidates block by block, each side dealt evenly by a hash:
    a task holds one block of each and keeps k rows a query, so its memory
    doesn't depend on the size of the tables.
    """
    def blocks(df: DataFrame, size: int) -> tuple[DataFrame, int]:
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v")).dropna()
        n = max(1, -(-rows.count() // size))
        return rows.withColumn("block", F.pmod(F.xxhash64("id", "v"), F.lit(n)).cast("int")), n

    candidates, n_candidates = blocks(vectors, CANDIDATE_BLOCK)
    asked, n_queries = blocks(queries, QUERY_BLOCK)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = candidates.withColumnRenamed("block", "c").withColumn("q", every(n_queries))
    right = asked.withColumnRenamed("block", "q").withColumn("c", every(n_candidates))

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        vectors_, asked_ = (t.column("v").combine_chunks() for t in (rows, wanted))
        width = max([0, *np.diff(vectors_.offsets.to_numpy()), *np.diff(asked_.offsets.to_numpy())])
        lists = SortedLists(rows.column("id").to_numpy(), padded(vectors_, width))
        out = [(own, *lists.search(own, query, k))
               for own, query in zip(wanted.column("id").to_numpy(), padded(asked_, width))]
        return pa.table({
            "query_id": pa.array([own for own, ids, _ in out for _ in ids], pa.int64()),
            "vec_id": pa.array([i for _, ids, _ in out for i in ids], pa.int64()),
            "score": pa.array([s for _, _, scores in out for s in scores], pa.int64())})

    near = left.groupBy("c", "q").cogroup(right.groupBy("c", "q")).applyInArrow(
        lambda a, b: search(a, b), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (near.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
