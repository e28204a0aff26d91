"""Toxic documents by a factorization machine over hashed terms."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quizkit.llm.common import whole_texts
from quizkit.llm.labelled import labelled_sample

# Labelled documents that a fit reads at most.
MAX_SAMPLE = 20_000
BUCKETS = 1 << 20
# Word beginnings of these lengths are terms too, since words are inflected.
STEM_LENGTHS = (4, 5, 6)
MAX_TERMS = 2048
FACTORS = 4
# How surely a term must go with either label to enter the model, in standard
# deviations of its count.
MIN_EVIDENCE = 4.0
# The same for the documents that hold two terms together.  It is higher, as there are far more pairs.
MIN_PAIR_EVIDENCE = 7.0
# The most frequent terms, whose pairs are examined, and documents counted at once.
PAIRED_TERMS = 2048
PAIR_BLOCK = 4096
STEPS = 300
# Words whose terms a task remembers before it starts anew.
CACHED_WORDS = 400_000

WORD = re.compile(r"[^\W\d_]+")


def word_terms(word: str) -> list[int]:
    """Hash buckets of a lower-case word and of its beginnings."""
    stems = [word[:n] + "-" for n in STEM_LENGTHS if len(word) >= n]
    return [zlib.crc32(t.encode()) % BUCKETS for t in (word, *stems)]


def words_of(text: str) -> set[str]:
    """Runs of letters; only what isn't a plain word between spaces is searched for them."""
    return {word for part in set(text.lower().split())
            for word in ((part,) if part.isalpha() else WORD.findall(part))}


class TermIndex(dict):
    """Word to the positions of its terms among the model's; bounded in size."""

    def __init__(self, terms: np.ndarray):
        super().__init__()
        self.place = {int(t): i for i, t in enumerate(terms)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = tuple(self.place[t] for t in word_terms(word) if t in self.place)
        return found


@dataclass(frozen=True)
class FactorizationMachine:
    """Second-order model: bias, a weight per term, and for each pair of terms
    the product of their factor vectors."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, present: list[int]) -> float:
        """The chance of label 1 for a document with these terms."""
        v = self.factors[present]
        pairs = 0.5 * ((v.sum(axis=0) ** 2).sum() - (v ** 2).sum())
        margin = self.bias + self.weights[present].sum() + pairs
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def pair_evidence(doc: np.ndarray, term: np.ndarray, labels: np.ndarray, seen: np.ndarray,
                  ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Frequent terms, and how surely the best pair of each tells more than its two terms.

    A pair tells more if the documents holding both have label 1 more often than
    those of either term, or more rarely.  ``doc`` must ascend.
    """
    frequent = np.sort(np.argsort(-seen, kind="stable")[:min(PAIRED_TERMS, np.count_nonzero(seen))])
    place = np.full(BUCKETS, -1, np.int32)
    place[frequent] = np.arange(len(frequent))
    both, toxic = (np.zeros((len(frequent),) * 2, np.float32) for _ in range(2))
    for start in range(0, len(labels), PAIR_BLOCK):
        a, b = np.searchsorted(doc, (start, start + PAIR_BLOCK))
        at = place[term[a:b]]
        present = np.zeros((min(PAIR_BLOCK, len(labels) - start), len(frequent)), np.float32)
        present[doc[a:b][at >= 0] - start, at[at >= 0]] = 1
        both += present.T @ present
        present = present[labels[start:start + PAIR_BLOCK] == 1]
        toxic += present.T @ present
    share = (ones[frequent] / seen[frequent]).astype(np.float32)
    best = np.zeros(len(frequent), np.float32)
    for side, sign in ((np.maximum, 1), (np.minimum, -1)):
        expected = side.outer(share, share)
        surplus = sign * (toxic - both * expected) / np.sqrt(both * expected * (1 - expected) + 1)
        best = np.maximum(best, surplus.max(axis=1, initial=0))
    return frequent, best


def pick_terms(doc: np.ndarray, term: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Buckets whose documents' labels differ most surely from the average, and
    those that say something about the label only beside another term."""
    seen = np.bincount(term, minlength=BUCKETS)
    ones = np.bincount(term[(labels == 1)[doc]], minlength=BUCKETS)
    share = labels.mean()
    evidence = np.abs(ones - seen * share) / np.sqrt(seen * share * (1 - share) + 0.5) / MIN_EVIDENCE
    frequent, paired = pair_evidence(doc, term, labels, seen, ones)
    evidence[frequent] = np.maximum(evidence[frequent], paired / MIN_PAIR_EVIDENCE)
    best = np.argsort(-evidence, kind="stable")[:MAX_TERMS]
    return np.sort(best[evidence[best] >= 1])


def fit_machine(doc: np.ndarray, term: np.ndarray, labels: np.ndarray, seed: int = 3) -> FactorizationMachine:
    """Fit to documents given as pairs (doc, term) without repeats, by Adam steps on
    the logistic loss over all of them."""
    share = float(np.clip(labels.mean(), 1e-4, 1 - 1e-4)) if len(labels) else 0.5
    terms = pick_terms(doc, term, labels) if 0 < labels.sum() < len(labels) else np.zeros(0, np.int64)
    bias = float(np.log(share / (1 - share)))
    k = len(terms)
    if not k:
        return FactorizationMachine(terms, bias, np.zeros(0), np.zeros((0, FACTORS)))
    place = np.full(BUCKETS, -1, np.int32)
    place[terms] = np.arange(k)
    at = place[term]
    known = at >= 0
    n = len(labels)
    # At most MAX_SAMPLE x MAX_TERMS cells, so the driver holds 164 MB of them.
    present = np.zeros((n, k), np.float32)
    present[doc[known], at[known]] = 1
    rng = np.random.default_rng(seed)
    theta = np.concatenate((np.zeros((k, 1)), rng.normal(0, 0.01, (k, FACTORS))), axis=1)
    m, s, mb, sb = np.zeros_like(theta), np.zeros_like(theta), 0.0, 0.0
    for t in range(1, STEPS + 1):
        v = theta[:, 1:]
        sums = present @ np.column_stack((theta, (v ** 2).sum(axis=1))).astype(np.float32)
        linear, total, squares = sums[:, 0], sums[:, 1:-1], sums[:, -1]
        margin = bias + linear + 0.5 * ((total ** 2).sum(axis=1) - squares)
        miss = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        push = present.T @ np.column_stack((miss, total * miss[:, None])).astype(np.float32)
        slope = np.column_stack((push[:, 0], push[:, 1:] - v * push[:, :1])) / n + 1e-5 * theta
        slope_b = miss.mean()
        m, s = 0.9 * m + 0.1 * slope, 0.99 * s + 0.01 * slope ** 2
        mb, sb = 0.9 * mb + 0.1 * slope_b, 0.99 * sb + 0.01 * slope_b ** 2
        rate = 0.05 * np.sqrt(1 - 0.99 ** t) / (1 - 0.9 ** t)
        theta = theta - rate * m / (np.sqrt(s) + 1e-8)
        bias -= rate * mb / (np.sqrt(sb) + 1e-8)
    return FactorizationMachine(terms, float(bias), theta[:, 0], theta[:, 1:])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_SAMPLE) -> FactorizationMachine:
    """Fit on at most ``max_rows`` documents labelled in ``labels`` (doc_id, label).

    Ids can be of any type that Arrow sorts.
    """
    sample = labelled_sample(docs, labels, max_rows)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({t for w in words_of(text.as_py()) for t in word_terms(w)}) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column("doc_id"),
                                              batch.column("label").cast(pa.int64())], ["terms", "doc_id", "label"])

    schema = T.StructType([T.StructField("terms", T.ArrayType(T.IntegerType())), sample.schema["doc_id"],
                           T.StructField("label", T.LongType())])
    rows = sample.mapInArrow(work, schema).toArrow().sort_by("doc_id")
    terms = rows.column("terms").combine_chunks()
    sizes = np.diff(terms.offsets.to_numpy()) if rows.num_rows else np.zeros(0, np.int64)
    return fit_machine(np.repeat(np.arange(rows.num_rows, dtype=np.int32), sizes), terms.flatten().to_numpy(),
                       rows.column("label").to_numpy().astype(np.float64))


def score_toxicity(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(doc_id, score double) for every row; a null text counts as empty."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TermIndex(model.terms)
        for batch in batches:
            scores = [model.score(sorted({t for w in words_of(text.as_py()) for t in index[w]}))
                      for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    texts = whole_texts(docs, id_col, text_col)
    return texts.mapInArrow(work, T.StructType([texts.schema["doc_id"], T.StructField("score", T.DoubleType())]))
