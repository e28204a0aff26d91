"""Term vocabularies and term vectors of option rows.

An option row's text is ``article {a} question {q} option {o}``.  Its terms
(word runs, stop words removed, unigrams and adjacent bigrams) split into an
item part shared by all four rows -- everything up to the word ``option`` --
and an option part: the option's own tokens plus the one bigram that joins
them to the shared part.  Tokenizing the shared part once per item rather than
once per row cuts the dominant cost (the passage) by four, and document
frequencies follow exactly: a shared term counts four rows, an option term
(not already shared) one row.

The fitted vocabulary is bounded by ``max_features``, so it can go to every
task.  A row's terms are looked up and weighted inside the row: they are never
shuffled, however many a table has.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from quizkit.functions import text as T
from quizkit.functions.arrays import explode_rows
from quizkit.operators.options import explode_options, question_type_expr
from quizkit.sources.bank import ITEM_OPTION_COLUMNS

ROWS_PER_ITEM = 4
DEFAULT_MAX_FEATURES = 10_000
MAX_VOCABULARY_ON_DRIVER = 1_000_000


def option_terms(items: DataFrame, stop_words: Sequence[str], with_lexical: bool = False) -> DataFrame:
    """Option rows with their shared (``p_terms``) and own (``o_terms``) terms.

    Columns: item_id, split, opt_label, label, combined, p_terms, o_terms;
    with ``with_lexical`` also qtype and the six lexical features, computed
    in the same pass.  The concatenation ``p_terms ++ o_terms`` is exactly
    the multiset of terms of ``combined``.
    """
    a, q = T.clean("article"), T.clean("question")
    prefix_text = F.concat(F.lit("article "), a, F.lit(" question "), q, F.lit(" option"))
    item_extra: list = []
    if with_lexical:
        item_extra = [T.clean_tokens("article").alias("_a"), T.clean_tokens("question").alias("_q"),
                      question_type_expr(F.col("question")).alias("qtype")]
    base = items.select(
        "item_id", "split", "answer", *ITEM_OPTION_COLUMNS,
        prefix_text.alias("_prefix"), *item_extra)
    base = base.withColumn("_ptok", T.drop_words(T.term_tokens("_prefix"), stop_words))
    base = base.withColumn("p_terms", T.uni_bi_terms(F.col("_ptok")))
    base = base.withColumn("_plast", F.slice("_ptok", -1, 1))
    keep = ["item_id", "split", "answer", "_prefix", "p_terms", "_plast"]
    if with_lexical:
        base = base.select(
            *keep, *ITEM_OPTION_COLUMNS, "qtype", F.array_distinct("_a").alias("_as"), F.array_distinct("_q").alias("_qs"),
            F.size("_a").alias("_an"), F.size("_q").alias("_qn"))
        base = base.withColumn("overlap_aq", T.overlap(F.col("_as"), F.col("_qs")).cast("double"))
        keep += ["qtype", "_as", "_qs", "_an", "_qn", "overlap_aq"]
    rows = explode_options(base, keep)
    o = T.clean("raw_option")
    otok = T.drop_words(T.term_tokens(o), stop_words)
    lexical: list = []
    if with_lexical:
        rows = rows.withColumn("_otok", T.clean_tokens("raw_option"))
        rows = rows.withColumn("_os", F.array_distinct("_otok"))
        lexical = [
            "qtype",
            T.overlap(F.col("_as"), F.col("_os")).cast("double").alias("overlap_ao"),
            T.overlap(F.col("_qs"), F.col("_os")).cast("double").alias("overlap_qo"),
            "overlap_aq",
            (F.col("_an") / 100.0).alias("article_len"),
            (F.col("_qn") / 10.0).alias("question_len"),
            (F.size("_otok") / 10.0).alias("option_len"),
        ]
    rows = rows.select(
        "item_id", "split", "opt_label",
        (F.col("opt_label") == F.col("answer")).cast("int").alias("label"),
        F.concat(F.col("_prefix"), F.lit(" "), o).alias("combined"),
        "p_terms",
        F.concat(otok, T.bigrams(F.concat(F.col("_plast"), otok))).alias("o_terms"),
        *lexical,
    )
    return rows


def term_stats(rows: DataFrame, with_totals: bool = False) -> DataFrame:
    """Per term: ``doc_freq`` (rows holding it) and ``total`` (occurrences).

    Shared terms are read from one row per item (``opt_label = 'A'``) and
    weighted by the item's four rows; an option's own term adds a row only
    when the shared part lacks it.  The texts are read once, and partial
    aggregation before the shuffle collapses hot terms map-side.
    """
    first = F.when(F.col("opt_label") == "A", F.col("p_terms")).otherwise(F.array().cast("array<string>"))

    def weighted(terms: Column, in_rows: int, occurrences: int) -> Column:
        return F.transform(terms, lambda t: F.struct(t.alias("term"), F.lit(in_rows).alias("rows"), F.lit(occurrences).alias("occ")))

    parts = [weighted(F.array_distinct(first), ROWS_PER_ITEM, 0),
             weighted(F.array_except("o_terms", "p_terms"), 1, 0)]
    if with_totals:
        parts += [weighted(first, 0, ROWS_PER_ITEM), weighted(F.col("o_terms"), 0, 1)]
    return (explode_rows(rows, F.concat(*parts), "t").groupBy("t.term")
            .agg(F.sum("t.rows").cast("bigint").alias("doc_freq"), F.sum("t.occ").cast("bigint").alias("total")))


def _index_alphabetically(kept: DataFrame) -> DataFrame:
    # ``kept`` is bounded by max_features rows, so one ordered window is cheap.
    return kept.withColumn("index", (F.row_number().over(Window.orderBy("term")) - 1).cast("int"))


def build_vocabulary(train_rows: DataFrame, max_features: int = DEFAULT_MAX_FEATURES,
                     min_df: int = 2) -> DataFrame:
    """Binary vocabulary: terms in at least ``min_df`` rows, the ``max_features``
    with most rows (ties by term), indexed alphabetically."""
    stats = term_stats(train_rows).where(F.col("doc_freq") >= min_df)
    kept = stats.orderBy(F.desc("doc_freq"), "term").limit(int(max_features))
    return _index_alphabetically(kept.select("term", "doc_freq")).select("term", "index", "doc_freq")


def build_tfidf_vocabulary(train_rows: DataFrame, max_features: int = DEFAULT_MAX_FEATURES,
                           min_df: int = 2, max_df: float = 0.95) -> DataFrame:
    """TF-IDF vocabulary with smoothed idf = ln((1+N)/(1+df)) + 1.

    Terms in at least ``min_df`` and at most ``max_df`` of the N rows; the
    ``max_features`` with the highest total occurrences (ties by term).
    """
    n_rows = F.lit(train_rows.count()).cast("double")
    stats = term_stats(train_rows, with_totals=True)
    stats = stats.where((F.col("doc_freq") >= min_df) & (F.col("doc_freq") <= n_rows * max_df))
    kept = stats.orderBy(F.desc("total"), "term").limit(int(max_features))
    idf = F.log((F.lit(1.0) + n_rows) / (F.lit(1.0) + F.col("doc_freq"))) + 1.0
    return _index_alphabetically(kept.select("term", "doc_freq", idf.alias("idf")))


def vocabulary_rows(vocab: DataFrame) -> list[Row]:
    """The vocabulary in index order (bounded by ``max_features``)."""
    found = vocab.orderBy("index").limit(MAX_VOCABULARY_ON_DRIVER + 1).collect()
    if len(found) > MAX_VOCABULARY_ON_DRIVER:
        raise ValueError(f"vocabulary has more than {MAX_VOCABULARY_ON_DRIVER} terms")
    return found


def term_vectorizer(terms: list[str], input_col: str = "terms", output_col: str = "term_vec",
                    binary: bool = True) -> CountVectorizerModel:
    """Sparse vectors of term presence, or of counts; index i is ``terms[i]``,
    unknown terms are dropped."""
    return CountVectorizerModel.from_vocabulary(terms, inputCol=input_col, outputCol=output_col,
                                                binary=binary)


def vector_entries(vector: str) -> tuple[Column, Column]:
    """Indices (ascending) and values of a sparse vector column, as arrays."""
    entries = F.unwrap_udt(vector)
    return entries["indices"], entries["values"]


def binary_vectors(rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row per option row and vocabulary term present, value 1.0."""
    terms = rows.select("item_id", "opt_label", F.concat("p_terms", "o_terms").alias("terms"))
    found = term_vectorizer([r["term"] for r in vocabulary_rows(vocab)]).transform(terms)
    return (explode_rows(found, vector_entries("term_vec")[0], "term_index", ["item_id", "opt_label"])
            .withColumn("value", F.lit(1.0)))


def term_weights(docs: DataFrame, vocab: DataFrame, keep: Sequence[str], sublinear: bool) -> DataFrame:
    """(*keep, term, weight): tf-idf of each row's ``terms``, L2-normalised per row.

    ``vocab`` has ``term``, ``index`` and ``idf``.  A row is weighted whole
    before its terms become rows.
    """
    known = vocabulary_rows(vocab.select("index", "term", "idf"))
    if not known:
        return docs.select(*keep, F.lit("").alias("term"), F.lit(0.0).alias("weight")).limit(0)
    idf = F.lit(np.array([r["idf"] for r in known]))
    indices, counts = vector_entries("_counts")
    tf = (lambda n: F.lit(1.0) + F.log(n)) if sublinear else (lambda n: n)
    staged = term_vectorizer([r["term"] for r in known], output_col="_counts", binary=False).transform(docs)
    staged = staged.select(*keep, indices.alias("_at"), F.zip_with(indices, counts, lambda i, n: tf(n) * F.get(idf, i)).alias("_raw"))
    staged = staged.withColumn("_norm", F.sqrt(F.aggregate("_raw", F.lit(0.0), lambda total, w: total + w * w)))
    entries = explode_rows(staged, F.arrays_zip("_at", "_raw"), "_e", [*keep, "_norm"])
    names = docs.sparkSession.createDataFrame([(r["index"], r["term"]) for r in known], "index int, term string")
    return (entries.select(*keep, F.col("_e._at").alias("index"), (F.col("_e._raw") / F.col("_norm")).alias("weight"))
            .join(F.broadcast(names), "index").select(*keep, "term", "weight"))


def tfidf_vectors(rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """Sublinear tf times idf per option row and term, L2-normalised per row."""
    terms = rows.select("item_id", "opt_label", F.concat("p_terms", "o_terms").alias("terms"))
    return term_weights(terms, vocab, ["item_id", "opt_label"], sublinear=True)
