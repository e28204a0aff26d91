"""Corpus profiling: missing values, lengths, histograms, balance and term tables.

All of these are aggregations with map-side partial aggregation; only scalar
bounds (a histogram's min and max) and per-group counts reach the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import chain
from math import log, sqrt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quizkit.functions import text as T
from quizkit.functions.arrays import explode_rows
from quizkit.operators.options import explode_options
from quizkit.operators.vocabulary import term_weights
from quizkit.sources.bank import ITEM_OPTION_COLUMNS, OPTION_LETTERS

QUESTION_WORDS = ("what", "who", "where", "when", "why", "how")
# Characters stripped from both ends of a word when counting top words.
EDGE_PUNCTUATION = '.,!?;:"()[]'


def unpivot_counts(df: DataFrame, group: str, columns: Sequence[str], prefix: str = "") -> DataFrame:
    """(group, column_name, value) rows from one wide aggregate row per group."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(prefix + c).alias("value"))
                      for c in columns])
    return df.select(group, F.inline(pairs))


def null_profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Null count of every column per split, zeros included."""
    agg = rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in columns])
    return (unpivot_counts(agg.withColumnRenamed("_rows", "rows"), "split", columns, "_n_")
            .withColumnRenamed("value", "nulls")
            .join(agg.select("split", F.col("_rows").alias("rows")), "split")
            .select("split", "column_name", F.col("nulls").cast("bigint"), F.col("rows").cast("bigint")))


def length_stats(rows: DataFrame) -> DataFrame:
    """Per split: rows; article word mean/median/min/max; question word mean;
    article character mean.  Null text counts 0 words and 0 characters."""
    aw = T.word_count("article")
    qw = T.word_count("question")
    chars = F.coalesce(F.length("article"), F.lit(0))
    staged = rows.select("split", aw.alias("aw"), qw.alias("qw"), chars.alias("ac"))
    return staged.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("aw").alias("article_words_mean"),
        F.percentile("aw", 0.5).cast("double").alias("article_words_median"),
        F.min("aw").cast("bigint").alias("article_words_min"),
        F.max("aw").cast("bigint").alias("article_words_max"),
        F.avg("qw").alias("question_words_mean"),
        F.avg("ac").alias("article_chars_mean"),
    )


def histogram(spark: SparkSession, values: DataFrame, field: str, bins: int, rows: Column | int = 1) -> DataFrame:
    """Equal-width histogram of column ``v`` over its observed [min, max], where
    each row of ``values`` stands for ``rows`` rows.

    Bins are [lo, hi) except the last, which holds the maximum.  Only the two
    bounds are brought to the driver.
    """
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).collect()[0]
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if bounds["lo"] is None:
        return all_bins.select(F.lit(field).alias("field"), "bin", F.lit(None).cast("double").alias("lo"),
                               F.lit(None).cast("double").alias("hi"), F.lit(0).cast("bigint").alias("n"))
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    total = F.sum(F.lit(rows)).alias("n")
    if lo == hi:
        counts = values.groupBy(F.lit(0).alias("bin")).agg(total)
        edges_lo = F.when(F.col("bin") == 0, F.lit(lo - 0.5)).otherwise(F.lit(lo + 0.5))
        edges_hi = F.lit(lo + 0.5)
    else:
        width = (hi - lo) / bins
        b = F.least(F.floor((F.col("v") - F.lit(lo)) * F.lit(float(bins)) / F.lit(hi - lo)),
                    F.lit(bins - 1)).cast("int")
        counts = values.groupBy(b.alias("bin")).agg(total)
        edges_lo = F.lit(lo) + F.col("bin") * F.lit(width)
        edges_hi = F.when(F.col("bin") == bins - 1, F.lit(hi)).otherwise(
            F.lit(lo) + (F.col("bin") + 1) * F.lit(width))
    return (all_bins.join(counts, "bin", "left")
            .select(F.lit(field).alias("field"), "bin", edges_lo.cast("double").alias("lo"),
                    edges_hi.cast("double").alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def length_histogram(spark: SparkSession, rows: DataFrame, article_bins: int = 50,
                     article_clip: int = 1000, question_bins: int = 40,
                     question_clip: int = 100) -> DataFrame:
    """Article and question word-count histograms over clipped values.

    The texts are read once.  What reaches the driver is one row for each
    distinct clipped length, so the two clips bound it.
    """
    lengths = F.array(*[F.struct(F.lit(field).alias("field"), F.least(T.word_count(field), F.lit(clip)).cast("long").alias("v"))
                        for field, clip in (("article", article_clip), ("question", question_clip))])
    counts = rows.select(F.inline(lengths)).groupBy("field", "v").agg(F.count(F.lit(1)).alias("n")).collect()
    art, que = (histogram(spark, spark.createDataFrame([r for r in counts if r.field == field], "field string, v long, n long"),
                          field, bins, F.col("n")) for field, bins in (("article", article_bins), ("question", question_bins)))
    return art.unionByName(que)


def answer_balance(rows: DataFrame, option_rows: DataFrame) -> DataFrame:
    """Raw key counts per split (null as ``NA``) and the split's positive rate."""
    counts = (rows.groupBy("split", F.coalesce(F.col("answer"), F.lit("NA")).alias("answer"))
              .agg(F.count(F.lit(1)).alias("n")))
    rate = option_rows.groupBy("split").agg(F.avg("label").alias("positive_rate"))
    return counts.join(rate, "split", "left").select("split", "answer", "n", "positive_rate")


def top_words(rows: DataFrame, stop_words: Sequence[str], k: int = 20) -> DataFrame:
    """Most frequent article words; stop and short words go before edge
    punctuation is stripped."""
    tokens = T.raw_tokens(F.coalesce(F.col("article"), F.lit("")))
    kept = T.drop_words(F.filter(tokens, lambda t: F.length(t) >= 3), stop_words)
    esc = "".join("\\" + ch for ch in EDGE_PUNCTUATION)
    edge = f"^[{esc}]+|[{esc}]+$"
    words = explode_rows(rows, F.transform(kept, lambda w: F.regexp_replace(w, edge, "")), "word")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), "word").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("n"), "word")).alias("rank"),
                      "word", "n")


def question_type_counts(rows: DataFrame) -> DataFrame:
    """Counts by title-cased first word of the question, punctuation kept."""
    first = F.try_element_at(T.raw_tokens(F.col("question")), F.lit(1))
    qtype = F.when(first.isin(*QUESTION_WORDS), F.initcap(first)).otherwise(F.lit("Other"))
    return rows.groupBy(qtype.alias("qtype")).agg(F.count(F.lit(1)).alias("n"))


def option_length_stats(items: DataFrame) -> DataFrame:
    """Word-count summary of correct against wrong options."""
    rows = explode_options(items.select("item_id", "answer", *ITEM_OPTION_COLUMNS), ["answer"])
    staged = rows.select(
        F.when(F.col("opt_label") == F.col("answer"), "correct").otherwise("wrong").alias("kind"),
        T.word_count("raw_option").cast("double").alias("w"))
    q = F.percentile("w", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return staged.groupBy("kind").agg(
        F.count(F.lit(1)).alias("n"), F.avg("w").alias("mean"), F.stddev_samp("w").alias("std"),
        F.min("w").alias("min"), q.alias("_q"), F.max("w").alias("max"),
    ).select("kind", "n", "mean", "std", "min", F.col("_q")[0].alias("q25"),
             F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max")


def tfidf_top_terms(items: DataFrame, stop_words: Sequence[str], k: int = 20,
                    max_features: int = 5000, min_df: int = 2) -> DataFrame:
    """Top terms by mean normalised tf-idf weight of the article, per key letter.

    One document per item.  The per-letter mean divides by all the letter's
    items, including those whose article lacks the term.
    """
    docs = items.select("answer", T.terms("article", stop_words).alias("terms"))
    per_letter = items.groupBy("answer").agg(F.count(F.lit(1)).alias("items"))
    n_docs = sum(r["items"] for r in per_letter.collect())
    counted = F.concat(F.transform("terms", lambda t: F.struct(t.alias("term"), F.lit(0).alias("docs"), F.lit(1).alias("n"))),
                       F.transform(F.array_distinct("terms"), lambda t: F.struct(t.alias("term"), F.lit(1).alias("docs"), F.lit(0).alias("n"))))
    stats = explode_rows(docs, counted, "t").groupBy("t.term").agg(F.sum("t.docs").alias("df"), F.sum("t.n").alias("total"))
    vocab = (stats.where(F.col("df") >= min_df).orderBy(F.desc("total"), "term").limit(max_features)
             .select("term", (F.log(F.lit(1.0 + n_docs) / (F.lit(1.0) + F.col("df"))) + 1.0).alias("idf"),
                     (F.row_number().over(Window.orderBy("term")) - 1).alias("index")))
    weights = term_weights(docs, vocab, ["answer"], sublinear=False)
    scores = (weights.groupBy("answer", "term").agg(F.sum("weight").alias("s"))
              .join(F.broadcast(per_letter), "answer")
              .select("answer", "term", (F.col("s") / F.col("items")).alias("score")))
    ranked = scores.withColumn(
        "rank", F.row_number().over(Window.partitionBy("answer").orderBy(F.desc("score"), "term")))
    return ranked.where(F.col("rank") <= k).select("answer", F.col("rank").cast("int"), "term", "score")


def option_similarity(items: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Mean article-option tf-idf cosine of correct and wrong options, with
    idf fitted on each item's five texts.

    An item's terms are counted inside its row, so no term is shuffled.
    """
    @F.pandas_udf("array<double>")
    def cosines(*texts: pd.Series) -> pd.Series:
        return pd.Series([article_cosines(*item) for item in zip(*texts)], dtype=object)

    scores = cosines(*[T.drop_words(T.term_tokens(c), stop_words) for c in ("article", *ITEM_OPTION_COLUMNS)])
    rows = items.select("answer", F.posexplode(scores).alias("option", "cos"))
    kind = F.when(F.get(F.array(*map(F.lit, OPTION_LETTERS)), "option") == F.col("answer"), "correct").otherwise("wrong")
    return (rows.select(kind.alias("kind"), "cos").groupBy("kind")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("cos").alias("mean_cosine")))


def article_cosines(*texts: Sequence[str]) -> list[float]:
    """Tf-idf cosine of the first text's terms to those of each other text."""
    counts = [Counter(t) for t in texts]
    in_texts = Counter(chain.from_iterable(counts))
    article, *options = [{t: n * (log((1 + len(texts)) / (1 + in_texts[t])) + 1) for t, n in c.items()} for c in counts]
    norm = lambda v: sqrt(sum(w * w for w in v.values()))
    length = norm(article)
    return [sum(w * article.get(t, 0.0) for t, w in o.items()) / (norm(o) * length) if o and article else 0.0 for o in options]


def eda_report(items: DataFrame) -> DataFrame:
    """Long-form profile of the item table: one (split, measure, value) row each."""
    aw = T.word_count("article")
    qw = T.word_count("question")
    null_cols = ("id", "article", "question", *ITEM_OPTION_COLUMNS)
    wide = items.select("split", "answer", aw.alias("aw"), qw.alias("qw"),
                        *[F.col(c).isNull().alias(f"_null_{c}") for c in null_cols]).groupBy("split").agg(
        F.count(F.lit(1)).cast("double").alias("rows"),
        *[F.count_if(F.col(f"_null_{c}")).cast("double").alias(f"nulls_{c}") for c in null_cols],
        F.avg("aw").alias("article_words_mean"),
        F.percentile("aw", 0.5).cast("double").alias("article_words_median"),
        F.min("aw").cast("double").alias("article_words_min"),
        F.max("aw").cast("double").alias("article_words_max"),
        F.avg("qw").alias("question_words_mean"),
        *[F.count_if(F.col("answer") == x).cast("double").alias(f"answers_{x}") for x in "ABCD"],
    )
    measures = [c for c in wide.columns if c != "split"]
    return unpivot_counts(wide, "split", measures).withColumnRenamed("column_name", "measure")
