"""Per-item option work: expansion to option rows, lexical features, rule scores.

Item-level text (the passage, the question) is cleaned and tokenized once per
item, before the four options are exploded, so a long passage is never
processed four times.  Choices among an item's four options are made with
array functions inside the item's row, which needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizkit.functions import text as T
from quizkit.sources.bank import ITEM_OPTION_COLUMNS, OPTION_LETTERS

QUESTION_WORDS = ("what", "who", "where", "when", "why", "how")


def option_column(letter_col: Column, prefix: str = "") -> Column:
    """The item's option text named by a letter column (null if none)."""
    out = F.lit(None).cast("string")
    for letter, c in zip(OPTION_LETTERS, ITEM_OPTION_COLUMNS):
        out = F.when(letter_col == letter, F.col(prefix + c)).otherwise(out)
    return out


def explode_options(df: DataFrame, keep: list[str], value: str = "raw_option") -> DataFrame:
    """Four rows per item: ``opt_label`` A-D and the option's raw text."""
    opts = F.array(*[F.struct(F.lit(letter).alias("opt_label"), F.col(c).alias(value))
                     for letter, c in zip(OPTION_LETTERS, ITEM_OPTION_COLUMNS)])
    return df.select(*keep, F.inline(opts))


def expand_options(items: DataFrame) -> DataFrame:
    """Four cleaned option rows per item, label 1 for the keyed letter."""
    base = items.select(
        "item_id", "answer", T.clean("article").alias("article"),
        T.clean("question").alias("question"), *ITEM_OPTION_COLUMNS)
    rows = explode_options(base, ["item_id", "answer", "article", "question"])
    option = T.clean("raw_option")
    return rows.select(
        "item_id", "opt_label", "article", "question", option.alias("option"),
        F.col("answer").alias("correct"),
        (F.col("opt_label") == F.col("answer")).cast("int").alias("label"),
        F.concat(F.lit("article "), F.col("article"), F.lit(" question "), F.col("question"),
                 F.lit(" option "), option).alias("combined"),
    )


def resolve_answer(items: DataFrame) -> DataFrame:
    """Correct option text, and the other options cleaned as an ordered set."""
    wrong = [F.when(F.col("answer") != letter, T.clean(c))
             for letter, c in zip(OPTION_LETTERS, ITEM_OPTION_COLUMNS)]
    wrong_set = F.array_distinct(F.filter(F.array(*wrong), lambda w: w.isNotNull() & (w != "")))
    return items.select("item_id", option_column(F.col("answer")).alias("correct_text"),
                        wrong_set.alias("wrong_options"))


def lexical_features(items: DataFrame) -> DataFrame:
    """Six features per option row from clean word sets and word counts."""
    base = items.select(
        "item_id", *ITEM_OPTION_COLUMNS,
        T.clean_tokens("article").alias("_a"), T.clean_tokens("question").alias("_q"))
    base = base.select(
        "item_id", *ITEM_OPTION_COLUMNS,
        F.array_distinct("_a").alias("_as"), F.array_distinct("_q").alias("_qs"),
        F.size("_a").alias("_an"), F.size("_q").alias("_qn"))
    base = base.withColumn("overlap_aq", T.overlap(F.col("_as"), F.col("_qs")))
    rows = explode_options(base, ["item_id", "_as", "_qs", "_an", "_qn", "overlap_aq"])
    o = T.clean_tokens("raw_option")
    rows = rows.select("*", F.array_distinct(o).alias("_os"), F.size(o).alias("_on"))
    return rows.select(
        "item_id", "opt_label",
        T.overlap(F.col("_as"), F.col("_os")).cast("double").alias("overlap_ao"),
        T.overlap(F.col("_qs"), F.col("_os")).cast("double").alias("overlap_qo"),
        F.col("overlap_aq").cast("double"),
        (F.col("_an") / 100.0).alias("article_len"),
        (F.col("_qn") / 10.0).alias("question_len"),
        (F.col("_on") / 10.0).alias("option_len"),
    )


def question_type_expr(question: Column) -> Column:
    """First clean word if it is a wh-word, else ``other``."""
    first = F.substring_index(T.clean(question), " ", 1)
    return F.when(first.isin(*QUESTION_WORDS), first).otherwise(F.lit("other"))


def question_type(items: DataFrame) -> DataFrame:
    return items.select("item_id", question_type_expr(F.col("question")).alias("qtype"))


def overlap_rule(article_set: Column, question_set: Column, option: Column) -> Column:
    """Rule score of one option from raw word sets, clamped to [0.01, 0.99]."""
    o = F.array_distinct(T.raw_tokens(option))
    hits = (F.size(F.array_intersect(article_set, o))
            + 0.5 * F.size(F.array_intersect(question_set, o)))
    score = hits / F.greatest(F.lit(1), F.size(o)) / 2.0
    return F.greatest(F.lit(0.01), F.least(F.lit(0.99), score.cast("double")))


def with_rule_scores(df: DataFrame, article: str, question: str,
                     options: dict[str, Column]) -> DataFrame:
    """Add ``_scores``: an array of (opt_label, score) for the given options."""
    aset = F.array_distinct(T.raw_tokens(article))
    qset = F.array_distinct(T.raw_tokens(question))
    staged = df.withColumn("_aset", aset).withColumn("_qset", qset)
    scores = F.array(*[F.struct(F.lit(letter).alias("opt_label"),
                                overlap_rule(F.col("_aset"), F.col("_qset"), opt).alias("score"))
                       for letter, opt in options.items()])
    return staged.withColumn("_scores", scores).drop("_aset", "_qset")


def item_options(prefix: str = "") -> dict[str, Column]:
    return {letter: F.col(prefix + c) for letter, c in zip(OPTION_LETTERS, ITEM_OPTION_COLUMNS)}


def overlap_score(items: DataFrame) -> DataFrame:
    """Rule score of every option row from raw word overlap."""
    scored = with_rule_scores(items, "article", "question", item_options())
    return scored.select("item_id", F.inline("_scores")).select("item_id", "opt_label", "score")


def best_option(scores: Column) -> Column:
    """(score, letter) of the highest score, the earliest letter on ties."""
    best = F.array_min(F.transform(scores, lambda s: F.struct(
        (-s["score"]).alias("neg"), s["opt_label"].alias("opt_label"))))
    return F.struct(best["opt_label"].alias("opt_label"), (-best["neg"]).alias("score"))


def predict_option(items: DataFrame) -> DataFrame:
    """Each item's best letter by rule score and whether it is the key."""
    scored = with_rule_scores(items, "article", "question", item_options())
    best = best_option(F.col("_scores"))
    return scored.select(
        "item_id", best["opt_label"].alias("predicted"), best["score"].alias("score"),
        (best["opt_label"] == F.col("answer")).alias("hit"))
