"""Jobs that fit the term vocabulary and build term and feature tables.

The vocabulary is fitted on train option rows only and applied to every
split.  ``assemble_features`` persists the vocabulary and the feature rows
(partitioned by split) so that model training starts from a written table
instead of the whole text lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizkit.operators import features as FE
from quizkit.operators import vocabulary as V
from quizkit.plans.bank_jobs import items
from quizkit.session import run_folder
from quizkit.sources.tables import BANK, WORDS, built_once, read_word_lists

FEATURE_COLUMNS = ("item_id", "opt_label", "split", "label", "term_indices", *FE.LEXICAL_COLUMNS)


def option_rows(spark: SparkSession, data_dir: str, with_lexical: bool = False) -> DataFrame:
    """Option rows of accepted items with their terms (all splits)."""
    words = read_word_lists(spark, data_dir)
    return V.option_terms(items(spark, data_dir), words.stop, with_lexical=with_lexical)


def train_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == "train")


def build_vocabulary(spark: SparkSession, data_dir: str,
                     max_features: int = V.DEFAULT_MAX_FEATURES) -> DataFrame:
    """Binary unigram and bigram vocabulary of train option rows."""
    return V.build_vocabulary(train_rows(option_rows(spark, data_dir)), max_features)


def binary_vectors(spark: SparkSession, data_dir: str,
                   max_features: int = V.DEFAULT_MAX_FEATURES) -> DataFrame:
    """Term presence of every option row over the train vocabulary."""
    rows = option_rows(spark, data_dir)
    vocab = V.build_vocabulary(train_rows(rows), max_features)
    return V.binary_vectors(rows, vocab)


def tfidf_vectors(spark: SparkSession, data_dir: str,
                  max_features: int = V.DEFAULT_MAX_FEATURES) -> DataFrame:
    """Sublinear tf-idf weights of every option row, L2-normalised per row."""
    rows = option_rows(spark, data_dir)
    vocab = V.build_tfidf_vocabulary(train_rows(rows), max_features)
    return V.tfidf_vectors(rows, vocab)


def prepare_features(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     max_features: int = V.DEFAULT_MAX_FEATURES) -> tuple[DataFrame, str]:
    """Fit the vocabulary on train rows, write it and the feature rows of all
    splits; return the feature rows as read back and the output folder."""
    out = out_dir or run_folder(spark, "features")
    rows = option_rows(spark, data_dir, with_lexical=True)
    vocab = V.build_vocabulary(train_rows(rows), max_features)
    vocab.write.mode("overwrite").parquet(f"{out}/vocabulary")
    vocab = spark.read.parquet(f"{out}/vocabulary")
    FE.assemble(rows, vocab).write.mode("overwrite").partitionBy("split").parquet(f"{out}/features")
    return spark.read.parquet(f"{out}/features"), out


def shared_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """``prepare_features`` for all jobs of a session: built by the first that needs it."""
    folder = built_once(spark, data_dir, (BANK, WORDS), "features", lambda out: prepare_features(spark, data_dir, out))
    return spark.read.parquet(f"{folder}/features"), folder


def assemble_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Option feature rows per split: term indices and six lexical features."""
    feats, _ = prepare_features(spark, data_dir, out_dir)
    return feats.select(*FEATURE_COLUMNS)
