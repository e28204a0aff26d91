"""Labelled training samples of bounded size, and reproducible fold numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizkit.llm.common import whole_texts


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: crc32 of its id, written as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``max_rows`` labelled documents.

    ``labels`` has (doc_id, label); rows with a null in either count as
    unlabelled.  The sample is the first rows in the order of a hash of the
    id, so it is the same on every run.  Only the sample's ids and labels are
    broadcast, which ``max_rows`` bounds; the texts stay where they are read.
    """
    chosen = (labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return whole_texts(docs).join(F.broadcast(chosen), "doc_id")
