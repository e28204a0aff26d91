"""Model-ready option rows: term presence from a train-fitted vocabulary plus
the six lexical features.

Everything an option row needs is computed in one pass over the items: the
passage and question are cleaned and tokenized once per item, the four
options are exploded, and each row's terms and lexical features come from
the item-level arrays.  The term vector is built inside the JVM by a
``CountVectorizerModel`` whose vocabulary is the fitted one in index order
(at most ``max_features`` terms reach the driver), so features carry no
Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizkit.operators.vocabulary import option_terms, term_vectorizer, vector_entries, vocabulary_rows

LEXICAL_COLUMNS = ("overlap_ao", "overlap_qo", "overlap_aq",
                   "article_len", "question_len", "option_len")


def option_rows_with_lexical(items: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Option rows with terms, label, question type and the six lexical
    features, all from one narrow pass over ``items``."""
    return option_terms(items, stop_words, with_lexical=True)


def assemble(rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """Feature rows: ids, split, label, question type, sorted term indices,
    the six lexical features and ``features`` (term presence ++ lexical)."""
    staged = rows.withColumn("terms", F.concat("p_terms", "o_terms"))
    staged = term_vectorizer([r["term"] for r in vocabulary_rows(vocab)]).transform(staged)
    staged = VectorAssembler(inputCols=["term_vec", *LEXICAL_COLUMNS], outputCol="features").transform(staged)
    return staged.select("item_id", "opt_label", "split", "label", "qtype", vector_entries("term_vec")[0].alias("term_indices"),
                         *LEXICAL_COLUMNS, "features")
