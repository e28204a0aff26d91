"""Near-duplicate vectors by random-hyperplane hashing and exact cosines."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizkit.llm.common import cut
from quizkit.llm.components import connected_components, local_roots
from quizkit.llm.topk import usable

# Distinct vectors that a bucket has on average.
BUCKET_ROWS = 32
# Rows of a bucket that are compared at once; larger buckets are compared in blocks.
BLOCK_ROWS = 2048
# Rows whose products with the rest of their bucket are held at once.
SLICE_ROWS = 256
SEED = 7


def hash_tables(cosine: float, bits: int, recall: float) -> int:
    """Tables needed so that a pair at ``cosine`` shares a bucket with the given chance."""
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - together)))


def signatures(vectors: DataFrame, bits: int, tables: int) -> DataFrame:
    """``vectors`` (id, v, n) with one bucket number per table in ``buckets``: the
    signs of the vector's products with ``bits`` random directions."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            found = []
            for v in batch.column("v"):
                x = np.asarray(v.as_py())
                if len(x) not in planes:
                    planes[len(x)] = np.random.default_rng(SEED + len(x)).standard_normal((tables * bits, len(x)))
                signs = (planes[len(x)] @ x > 0).reshape(tables, bits)
                found.append(signs @ (1 << np.arange(bits)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))],
                                             [*batch.schema.names, "buckets"])

    return vectors.mapInArrow(work, "id long, v array<double>, n long, buckets array<long>")


def compare(rows: pa.Table, cosine: float) -> pa.Table:
    """Links among the rows of some buckets of one table.

    Returns, for each vector with links, how many rows it links to (``links``)
    and a vector ``b`` that stands for all it reaches within its bucket.  A
    pair counts only in the first table in which it shares a bucket.
    """
    x = np.array(rows.column("v").to_pylist(), np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    ids, copies = rows.column("id").to_numpy(), rows.column("n").to_numpy()
    marks = np.array(rows.column("buckets").to_pylist(), np.int64)
    table, side = rows.column("table")[0].as_py(), rows.column("block").to_numpy()
    bucket = marks[:, table]
    order = np.argsort(bucket, kind="stable").astype(np.int32)
    own = rows.column("one_block").to_numpy(zero_copy_only=False)
    links = np.zeros(len(ids))
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
    left, right = [], []
    for a, b in zip(edges, edges[1:]):
        part = order[a:b]
        for start in range(0, len(part) - 1, SLICE_ROWS):
            i, j = np.nonzero(np.triu(x[part[start:start + SLICE_ROWS]] @ x[part[start:]].T >= cosine, 1))
            i, j = part[start + i], part[start + j]
            # Two different blocks of a bucket meet here only for the pairs between them.
            keep = own[i] | (side[i] != side[j])
            if not keep.any():
                continue
            i, j = i[keep], j[keep]
            left.append(i)
            right.append(j)
            first = np.ones(len(i), bool)
            for earlier in marks.T[:table]:
                first &= earlier[i] != earlier[j]
            i, j = i[first], j[first]
            links += np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    roots = local_roots(len(ids), *(np.concatenate(s) if s else np.zeros(0, np.int32) for s in (left, right)))
    some = np.flatnonzero((links > 0) | (roots != np.arange(len(ids))))
    return pa.table({"a": ids[some], "b": ids[roots[some]], "links": links[some].astype(np.int64)})


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.995,
                           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Rows link when the cosine of their vectors, in double precision, is at
    least ``cosine``; copies of one vector link with each other.
    component_id is the smallest id reachable by links, and kept marks that
    row.  Null or zero vectors and those with null or non-finite components
    link with nothing, nor do vectors of different length.

    Copies are first collapsed into one vector with a count.  Distinct vectors
    are filed by the signs of random projections in as many tables as give a
    pair at the threshold the chance ``recall`` to meet; pairs further above
    it meet more surely.  Whoever shares a bucket is compared exactly.  A
    bucket larger than a block is compared block by block in several tasks.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                          F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.withColumn("v", F.when(usable(F.col("v")) & F.exists("v", lambda x: x != 0), F.col("v")))
    distinct = cut(rows.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))
                   .select("id", "v", "n"), "distinct_vectors")
    bits = max(4, math.ceil(math.log2(max(1, distinct.count()) / BUCKET_ROWS + 1)))
    tables = hash_tables(cosine, bits, recall)
    marked = cut(signatures(distinct, bits, tables), "vector_buckets")
    filed = marked.select("*", F.size("v").alias("width"), F.posexplode("buckets").alias("table", "bucket"))
    size = (filed.groupBy("table", "bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    # Each row goes to the tasks of its own block paired with every block of its bucket.
    dealt = (filed.join(size, ["table", "bucket"]).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
             .withColumns({"one_block": F.col("low") == F.col("high"),
                           # Small buckets share tasks: about a block of rows in each.
                           "task": F.when(F.col("blocks") == 1, F.col("bucket") % max(1, (1 << bits) * BUCKET_ROWS // BLOCK_ROWS))
                                    .otherwise(-1 - F.col("bucket"))}))
    found = cut(dealt.select("id", "v", "n", "buckets", "table", "block", "one_block", "task", "low", "high", "width")
                .groupBy("width", "table", "task", "low", "high")
                .applyInArrow(lambda t: compare(t, cosine), "a long, b long, links long"), "vector_links")
    linked = connected_components(found.select("a", "b"))
    counts = found.groupBy("a").agg(F.sum("links").alias("links"))
    named = (distinct.select("id", "v", "n").join(counts.withColumnRenamed("a", "id"), "id", "left")
             .join(linked, "id", "left")
             .select("v", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"),
                     F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "vec_id")
    return rows.join(named, "v", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
