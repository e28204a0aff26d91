"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quizkit.llm.common import cut, whole_texts
from quizkit.llm.components import connected_components

BITS = 64
HASH_SEED = 42
# Shingles whose bits are counted at once.
COUNT_BLOCK = 1 << 15


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of the word shingles of ``text``, as a signed 64-bit number.

    Only A-Z are lower-cased and only ASCII white space parts words.  A text
    with fewer words than a shingle counts as one shingle; without words the
    fingerprint is zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    n = len(words) - width + 1
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, COUNT_BLOCK):
        to = min(at + COUNT_BLOCK, n)
        spans = zip(starts[at:to].tolist(), ends[at + width - 1:to + width - 1].tolist())
        h = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, to - at)
        counts += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint bigint) for every row of ``docs``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())],
                                             ["doc_id", "fingerprint"])

    texts = whole_texts(docs, id_col, text_col)
    return texts.mapInArrow(work, T.StructType([texts.schema["doc_id"], T.StructField("fingerprint", T.LongType())]))


def segment_thresholds(distance: int, segments: int) -> list[int]:
    """How far each segment may differ so that no pair is missed.

    If every segment differed by more than its threshold, the whole would
    differ by at least the sum of (threshold + 1), so thresholds that add up to
    ``distance - segments + 1`` suffice.
    """
    spare = distance - segments + 1
    if spare < 0:
        segments = distance + 1
        spare = 0
    return [spare // segments + (i < spare % segments) for i in range(segments)]


def ball(width: int, radius: int) -> list[int]:
    """All masks of at most ``radius`` bits among ``width``."""
    masks = {0}
    for _ in range(radius):
        masks |= {m ^ (1 << i) for m in masks for i in range(width)}
    return sorted(masks)


def near_fingerprints(values: DataFrame, distance: int = 2, segments: int = 2) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct ``fingerprint`` values that differ in
    at most ``distance`` bits.

    Multi-index hashing: each fingerprint is filed under every one of its
    segments.  It looks up each segment's small Hamming ball, and whole
    distances are compared only for what those lookups return.
    """
    near = segment_thresholds(distance, segments)
    edges = [BITS * i // len(near) for i in range(len(near) + 1)]

    def key(i: int, mask: Column | None = None) -> Column:
        """Segment ``i`` of the fingerprint, with the bits of ``mask`` turned."""
        width = edges[i + 1] - edges[i]
        part = F.shiftrightunsigned("fingerprint", edges[i]).bitwiseAND(F.lit(-1 if width == BITS else (1 << width) - 1))
        return F.struct(F.lit(i).alias("segment"), (part if mask is None else part.bitwiseXOR(mask)).alias("key"))

    def lookups(i: int) -> Column:
        masks = F.array(*[F.lit(m).cast("long") for m in ball(edges[i + 1] - edges[i], near[i])])
        return F.transform(masks, lambda mask: key(i, mask))

    places = range(len(near))
    filed = values.select(F.explode(F.array(*[key(i) for i in places])).alias("s"),
                          F.col("fingerprint").alias("b")).select("s.segment", "s.key", "b")
    asked = values.select(F.explode(F.concat(*[lookups(i) for i in places])).alias("s"),
                          F.col("fingerprint").alias("a")).select("s.segment", "s.key", "a")
    return (asked.join(filed, ["segment", "key"])
            .where(F.expr(f"a < b and bit_count(a ^ b) <= {int(distance)}"))
            .select("a", "b").distinct())


def simhash_groups(docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``distance``
    bits; component_id is the smallest doc_id reachable by links, the
    document's own included.  Equal fingerprints are first collapsed into one
    value, so a group of any number of copies costs no pairs.  Null and blank
    texts have fingerprint zero and link like others.  A row without doc_id
    takes its group's component_id, which is null if none there has a doc_id.
    """
    marked = cut(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    values = cut(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprint_values")
    linked = connected_components(near_fingerprints(values.select("fingerprint"), distance))
    roots = (values.join(linked.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
             .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")))
    named = roots.join(roots.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return marked.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
