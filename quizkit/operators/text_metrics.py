"""Generated-versus-gold text scores: BLEU, ROUGE-L and METEOR.

BLEU is relational: n-grams are exploded, counted per pair and clipped by a
join, all inside the JVM.  ROUGE-L needs a longest common subsequence and
METEOR a word alignment; both run as Arrow-batched pandas UDFs whose Python
part is a short per-pair kernel, while Spark partitions the pairs.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as TY

from quizkit.functions import text as T
from quizkit.functions.arrays import explode_rows
from quizkit.functions.porter import stem

MAX_ORDER = 4
ZERO_MATCH_NUMERATOR = 0.1
# METEOR parameters: recall weight, fragmentation penalty weight and exponent.
METEOR_ALPHA, METEOR_GAMMA, METEOR_BETA = 0.9, 0.5, 3.0
# Alignments that METEOR keeps while it places the words.
BEAM = 40


def _ngrams(tokens: str, n: int):
    size = F.size(F.col(tokens))
    starts = F.when(size >= n, F.sequence(F.lit(0), size - n)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.array_join(F.slice(F.col(tokens), i + 1, n), " "))


def bleu_scores(pairs: DataFrame) -> DataFrame:
    """Smoothed sentence BLEU-4 per ``pair_id`` on lower-cased white-space tokens."""
    toks = pairs.select("pair_id", T.raw_tokens("reference").alias("_r"), T.raw_tokens("hypothesis").alias("_h"))
    grams = []
    for n in range(1, MAX_ORDER + 1):
        for side, col in (("h", "_h"), ("r", "_r")):
            grams.append(explode_rows(toks, _ngrams(col, n), "gram", ["pair_id"])
                         .select("pair_id", F.lit(n).alias("n"), F.lit(side).alias("side"), "gram"))
    allg = grams[0]
    for g in grams[1:]:
        allg = allg.unionByName(g)
    counts = allg.groupBy("pair_id", "n", "gram").agg(
        F.count_if(F.col("side") == "h").alias("hc"), F.count_if(F.col("side") == "r").alias("rc"))
    per_n = counts.groupBy("pair_id", "n").agg(
        F.sum(F.least("hc", "rc")).alias("m"), F.sum("hc").alias("total"))
    wide = per_n.groupBy("pair_id").agg(
        *[F.max(F.when(F.col("n") == n, F.col("m"))).alias(f"m{n}") for n in range(1, MAX_ORDER + 1)],
        *[F.max(F.when(F.col("n") == n, F.col("total"))).alias(f"t{n}") for n in range(1, MAX_ORDER + 1)])
    lens = toks.select("pair_id", F.size("_r").alias("r"), F.size("_h").alias("c"))
    joined = lens.join(wide, "pair_id", "left")
    logs = []
    for n in range(1, MAX_ORDER + 1):
        m = F.coalesce(F.col(f"m{n}"), F.lit(0))
        t = F.greatest(F.coalesce(F.col(f"t{n}"), F.lit(0)), F.lit(1))
        p = F.when(m == 0, F.lit(ZERO_MATCH_NUMERATOR)).otherwise(m) / t
        logs.append(F.log(p))
    mean_log = sum(logs[1:], logs[0]) / MAX_ORDER
    bp = F.when(F.col("c") > F.col("r"), F.lit(1.0)).otherwise(F.exp(1.0 - F.col("r") / F.col("c")))
    zero = (F.col("r") == 0) | (F.col("c") == 0) | (F.coalesce(F.col("m1"), F.lit(0)) == 0)
    return joined.select("pair_id", F.when(zero, F.lit(0.0)).otherwise(bp * F.exp(mean_log)).alias("bleu"))


_WORD = re.compile(r"[a-z0-9]+")


def rouge_tokens(text: str | None) -> list[str]:
    """Lower-cased runs of a-z0-9; words over 3 characters are Porter-stemmed."""
    if text is None:
        return []
    return [stem(t) if len(t) > 3 else t for t in _WORD.findall(text.lower())]


def lcs_length(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence (two-row dynamic program)."""
    if not a or not b:
        return 0
    prev = [0] * (len(b) + 1)
    for x in a:
        cur = [0]
        for j, y in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if x == y else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def rouge_l(reference: str | None, hypothesis: str | None) -> float:
    r, h = rouge_tokens(reference), rouge_tokens(hypothesis)
    lcs = lcs_length(r, h)
    if lcs == 0:
        return 0.0
    p, q = lcs / len(h), lcs / len(r)
    return 2 * p * q / (p + q)


def word_matches(h: list[str], r: list[str], synonyms: dict[str, set[str]]) -> list[list[int]]:
    """For each word of ``h`` the places in ``r`` of the same word, else of the same stem, else of a synonym."""
    found = []
    for w in h:
        kinds = (lambda v: v == w, lambda v: stem(v) == stem(w), lambda v: v in synonyms.get(w, ()) or w in synonyms.get(v, ()))
        found.append(next((at for at in ([j for j, v in enumerate(r) if same(v)] for same in kinds) if at), []))
    return found


def align(matches: list[list[int]]) -> tuple[int, int]:
    """Matches and chunks of the one-to-one alignment with most matches, and among these fewest chunks.

    Words are placed from left to right.  Of all alignments so far the BEAM best
    are kept, which only matters if many words are repeated.
    """
    wanted = Counter(j for at in matches for j in at)
    states = {(frozenset(), None): (0, 0)}  # places taken, place of the last word -> minus matches, chunks
    for at in matches:
        following: dict = {}
        for (taken, last), (hits, chunks) in states.items():
            free = [j for j in at if j not in taken]
            moves = [((taken | {j}, j), (hits - 1, chunks + (last is None or j != last + 1))) for j in free]
            if not free or len(free) > 1 or wanted[free[0]] > 1:
                moves.append(((taken, None), (hits, chunks)))
            for key, cost in moves:
                following[key] = min(cost, following.get(key, cost))
        states = dict(sorted(following.items(), key=lambda s: s[1])[:BEAM])
    hits, chunks = min(states.values())
    return -hits, chunks


def meteor(reference: str | None, hypothesis: str | None, synonyms: dict[str, set[str]] | None = None) -> float:
    """METEOR on lower-cased white-space tokens with exact, stem and synonym matches."""
    r = (reference or "").lower().split()
    h = (hypothesis or "").lower().split()
    m, chunks = align(word_matches(h, r, synonyms or {}))
    if m == 0:
        return 0.0
    p, rec = m / len(h), m / len(r)
    fmean = p * rec / (METEOR_ALPHA * p + (1 - METEOR_ALPHA) * rec)
    penalty = METEOR_GAMMA * (chunks / m) ** METEOR_BETA
    return fmean * (1 - penalty)


@F.pandas_udf(TY.DoubleType())
def rouge_l_udf(reference: pd.Series, hypothesis: pd.Series) -> pd.Series:
    return pd.Series([rouge_l(r, h) for r, h in zip(reference, hypothesis)], dtype="float64")


def multi_bleu(references: list[str], hypothesis: str) -> float:
    """Sentence BLEU-4 against several references, on white-space tokens with their case.

    An n-gram counts as often as in the reference that has it most often.  The
    j-th order without a match gets ln(c) / (5 * 2**j) matches, c being the number
    of tokens (smoothing method 4 of Chen and Cherry, 2014).
    """
    h, refs = hypothesis.split(), [r.split() for r in references]
    grams = lambda tokens, n: Counter(zip(*[tokens[i:] for i in range(n)]))
    if len(h) < 2 or not refs:
        return 0.0
    logs, zeros = 0.0, 0
    for n in range(1, MAX_ORDER + 1):
        own, most = grams(h, n), Counter()
        for r in refs:
            most |= grams(r, n)
        matches = sum((own & most).values())
        if not matches:
            if n == 1:
                return 0.0
            zeros += 1
            matches = math.log(len(h)) / (5 * 2 ** zeros)
        logs += math.log(matches / max(1, len(h) - n + 1))
    closest = min((len(r) for r in refs), key=lambda r: (abs(r - len(h)), r))
    return min(1.0, math.exp(1 - closest / len(h))) * math.exp(logs / MAX_ORDER)


@F.pandas_udf(TY.StructType([TY.StructField(c, TY.DoubleType()) for c in ("bleu", "rouge_l", "meteor")]))
def multi_reference_udf(references: pd.Series, hypothesis: pd.Series) -> pd.DataFrame:
    rows = [(0.0, 0.0, 0.0) if r is None or not len(r) or not (h or "").strip() else
            (multi_bleu(list(r), h), rouge_l(" ".join(r), h), max(meteor(x, h) for x in r)) for r, h in zip(references, hypothesis)]
    return pd.DataFrame(rows, columns=["bleu", "rouge_l", "meteor"], dtype="float64")


def multi_reference_report(pairs: DataFrame) -> DataFrame:
    """Mean scores per kind and system against all gold texts of the item.

    A pair's references are the different gold texts of all pairs with its item
    and kind, in order of their first pair.  ROUGE-L takes them joined by spaces,
    METEOR the one that fits best.  Without a hypothesis or reference a pair
    scores 0.
    """
    group = ["item_id", "kind"]
    texts = pairs.where(~T.is_blank("reference")).groupBy(*group, "reference").agg(F.min("pair_id").alias("first"))
    references = texts.groupBy(*group).agg(F.array_sort(F.collect_list(F.struct("first", "reference")))["reference"].alias("references"))
    scores = multi_reference_udf("references", _none_if_null("hypothesis"))
    return (pairs.select(*group, "system", "hypothesis").join(references, group, "left").select("kind", "system", scores.alias("s"))
            .groupBy("kind", "system").agg(F.count(F.lit(1)).alias("pairs"), *[F.avg(f"s.{c}").alias(c) for c in ("bleu", "rouge_l", "meteor")]))


def _none_if_null(c: str):
    return F.when(F.col(c).isNotNull(), F.col(c))


def rouge_l_scores(pairs: DataFrame) -> DataFrame:
    return pairs.select("pair_id", rouge_l_udf(_none_if_null("reference"), _none_if_null("hypothesis"))
                        .alias("rouge_l"))


def meteor_scores(pairs: DataFrame, synonyms: dict[str, set[str]] | None = None) -> DataFrame:
    """METEOR per ``pair_id``; ``synonyms`` maps a lower-case word to words that may stand for it."""

    @F.pandas_udf(TY.DoubleType())
    def score(reference: pd.Series, hypothesis: pd.Series) -> pd.Series:
        return pd.Series([meteor(r, h, synonyms) for r, h in zip(reference, hypothesis)], dtype="float64")

    return pairs.select("pair_id", score(_none_if_null("reference"), _none_if_null("hypothesis")).alias("meteor"))


def generation_report(pairs: DataFrame) -> DataFrame:
    """Mean BLEU, ROUGE-L and METEOR per kind and generating system."""
    scored = (pairs.select("pair_id", "kind", "system")
              .join(bleu_scores(pairs), "pair_id")
              .join(rouge_l_scores(pairs), "pair_id")
              .join(meteor_scores(pairs), "pair_id"))
    return scored.groupBy("kind", "system").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("bleu").alias("bleu"),
        F.avg("rouge_l").alias("rouge_l"), F.avg("meteor").alias("meteor"))
