"""Document quality by Bradley-Terry ranking of text statistics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from math import ceil
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quizkit.llm.common import cut, whole_texts

# Labelled documents that are compared with one another, about, and how many of either label there are among them at least.
BLOCK_DOCUMENTS = 1024
LEAST_OF_A_LABEL = 64
# Scores counted at once when a rank is looked for, and how often their range is narrowed.
BINS, NARROWINGS = 4096, 4
RIDGE = 1e-3

FEATURES = (
    "letters", "capitals", "digits", "spaces", "line_breaks", "sentence_marks", "pauses", "bars",
    "other_symbols", "beyond_ascii", "distinct_words", "repeated_neighbours", "capital_words",
    "words_ending_in_symbols", "word_length", "words_per_sentence", "log_words")


def byte_class(chars: bytes) -> np.ndarray:
    out = np.zeros(256)
    out[list(chars)] = 1
    return out


LOWER = bytes(range(ord("a"), ord("z") + 1))
DIGITS = b"0123456789"
CLASSES = np.stack([
    byte_class(LOWER + LOWER.upper()), byte_class(LOWER.upper()), byte_class(DIGITS), byte_class(b" \t"),
    byte_class(b"\n\r"), byte_class(b".?"), byte_class(b",;:'\"()-"), byte_class(b"|"),
    byte_class(bytes(set(range(33, 127)) - set(LOWER + LOWER.upper() + DIGITS + b".?,;:'\"()-|"))),
    byte_class(bytes(range(128, 256)))], axis=1)
SYMBOLS = frozenset("!#$%&*+/<=>@\\^_`|~")


def text_features(text: str) -> np.ndarray:
    """The statistics named in FEATURES; all zero for a text without words.

    Shares enter by their square root, which sets a small share of bad text
    apart from none.
    """
    words = text.split()
    if not words:
        return np.zeros(len(FEATURES))
    data = np.frombuffer(text.encode(), np.uint8)
    shares = np.bincount(data, minlength=256) @ CLASSES / len(data)
    n = len(words)
    sentences = text.count(".") + text.count("?") + text.count("\n") + 1
    word_shares = np.array([len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
                            sum(map(str.isupper, words)) / n, sum(w[-1] in SYMBOLS for w in words) / n])
    return np.concatenate((np.sqrt(shares), np.sqrt(word_shares),
                           [np.log1p(len(text) / n), np.log1p(n / sentences), np.log1p(n)]))


@dataclass(frozen=True)
class QualityModel:
    """A linear preference score; documents at or above ``threshold`` pass."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def preference(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.centre) / self.scale, -8, 8) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """From 0 to 1, and 0.5 at the threshold."""
        return 1 / (1 + np.exp(-np.clip(self.preference(features) - self.threshold, -30, 30)))


def matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1)


def totals(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of ``measure`` over all rows; one vector per task reaches the driver."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sum(measure(batch) for batch in batches if batch.num_rows)
        if np.ndim(found):
            yield pa.RecordBatch.from_arrays([pa.array([found], pa.list_(pa.float64()))], ["sums"])

    return np.sum([r["sums"] for r in rows.mapInArrow(work, "sums array<double>").collect()], axis=0)


def labelled_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(place, label, features) of every labelled document; ``place`` is a hash of its id.

    Rows of ``labels`` (doc_id, label) with a null in either count as unlabelled.
    Texts stay where they are read: only their statistics meet the labels."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "features"])

    texts = whole_texts(docs).where("doc_id IS NOT NULL")
    measured = texts.mapInArrow(work, T.StructType([texts.schema["doc_id"], T.StructField("features", T.ArrayType(T.DoubleType()))]))
    given = labels.groupBy("doc_id").agg(F.max("label").cast("long").alias("label")).where("label IN (0, 1)")
    return measured.join(given, "doc_id").select(F.xxhash64("doc_id").alias("place"), "label", "features")


def compared(x: np.ndarray, good: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Number, slope and curvature of the losses of all pairs of a good and a bad row."""
    better, worse = x[good], x[~good]
    lost = 1 / (1 + np.exp(np.clip((better @ weights)[:, None] - worse @ weights, -30, 30)))
    bend = lost * (1 - lost)
    both = better.T @ bend @ worse
    curve = (better.T * bend.sum(1)) @ better + (worse.T * bend.sum(0)) @ worse - both - both.T
    return np.concatenate(([lost.size], lost.sum(1) @ better - lost.sum(0) @ worse, curve.ravel()))


def scores_at(rows: DataFrame, model: QualityModel, ranks: list[int]) -> list[float]:
    """The scores at the given ranks (from 0) among all rows, found by counting them in ever narrower bins."""
    reach = 8 * np.abs(model.weights).sum() + 1
    ranges = [(-reach, reach)] * len(ranks)
    for _ in range(NARROWINGS):
        edges = np.array([np.linspace(*r, BINS + 1) for r in ranges])
        below = totals(rows, lambda batch: np.searchsorted(
            np.sort(model.preference(matrix(batch.column("features")))), edges.ravel(), "right").astype(float)).reshape(edges.shape)
        first = [int(np.argmax(n > rank)) for n, rank in zip(below, ranks)]
        ranges = [(e[max(i - 1, 0)], e[i]) for e, i in zip(edges, first)]
    return [float(high) for _, high in ranges]


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn to rank documents of label 1 above those of label 0, from every labelled one.

    In the Bradley-Terry model the chance that one document is preferred to
    another is the logistic function of the difference of their scores.  With
    linear scores its loss is that of a logistic regression, without
    intercept, on feature differences; Newton steps minimise it.  Documents are
    dealt into blocks by a hash of their id, and all pairs of a good and a bad
    one in a block are compared; documents of a rare label are in several blocks.
    The threshold is the quantile of all labelled documents' scores at the share
    of label 0.  With one label only, every score is 0.5.
    """
    rows = cut(labelled_features(docs, labels), "quality_features")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    size = len(FEATURES)
    if len(counts) < 2:
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(size), 0.0)
    n = sum(counts.values())

    centre = totals(rows, lambda batch: matrix(batch.column("features")).sum(0)) / n
    scale = np.sqrt(totals(rows, lambda batch: ((matrix(batch.column("features")) - centre) ** 2).sum(0)) / n) + 1e-3
    n_blocks = max(1, n // BLOCK_DOCUMENTS)
    copies = {label: min(n_blocks, ceil(LEAST_OF_A_LABEL * n_blocks / count)) for label, count in counts.items()}
    turns = F.sequence(F.lit(0), F.when(F.col("label") == 1, copies[1]).otherwise(copies[0]) - 1)
    dealt = rows.select("label", "features", "place", F.explode(turns).alias("turn"))
    blocks = cut(dealt.groupBy(F.pmod(F.pmod("place", F.lit(n_blocks)) + F.col("turn"), F.lit(n_blocks)).alias("block"))
                 .agg(F.array_sort(F.collect_list(F.struct("label", "features"))).alias("rows")).select("rows"), "quality_blocks")

    def losses(batch: pa.RecordBatch) -> np.ndarray:
        found = 0.0
        for block in batch.column("rows"):
            label, features = block.values.flatten()
            x = np.clip((matrix(features) - centre) / scale, -8, 8)
            found = found + compared(x, label.to_numpy() == 1, weights)
        return found

    weights = np.zeros(size)
    for _ in range(25):
        pairs, *sums = totals(blocks, losses)
        slope = np.array(sums[:size]) / pairs - RIDGE * weights
        curve = np.array(sums[size:]).reshape(size, size) / pairs + RIDGE * np.eye(size)
        step = np.linalg.solve(curve, slope)
        weights = weights + step * min(1.0, 5 / max(1e-12, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    model = QualityModel(centre, scale, weights, 0.0)
    return replace(model, threshold=sum(scores_at(rows, model, [counts[0] - 1, counts[0]])) / 2)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(doc_id, score double) for every row; a null text counts as empty."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.stack([text_features(t.as_py()) for t in batch.column("text")])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], ["doc_id", "score"])

    texts = whole_texts(docs, id_col, text_col)
    return texts.mapInArrow(work, T.StructType([texts.schema["doc_id"], T.StructField("score", T.DoubleType())]))
