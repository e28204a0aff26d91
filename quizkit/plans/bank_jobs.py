"""Jobs over the question bank: ingest, split, sample, verify and persist.

Each job takes the session and the folder holding the Parquet tables and
returns a DataFrame; jobs that persist results take an output folder and
default to a new folder under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizkit.functions import text as T
from quizkit.functions.arrays import posexplode_rows
from quizkit.operators import options as O
from quizkit.operators import sampling as S
from quizkit.operators import vocabulary as V
from quizkit.session import run_folder
from quizkit.sources import bank as B
from quizkit.sources.tables import BANK, read_table, read_word_lists, spread


def bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BANK)


def items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted items (lazy; nothing is written)."""
    return spread(B.accepted_items(bank(spark, data_dir)), "item_id")


def read_items(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    """Every bank row with its split from the source folder."""
    return B.read_items(bank(spark, data_dir), split)


def normalize_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank columns renamed to the standard item schema through aliases."""
    return B.normalize_schema(bank(spark, data_dir).drop("source_file", "source_id", "level", "loaded_at"))


def normalize_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised keys of usable rows; fails when none is usable."""
    return B.require_rows(B.normalize_answers(bank(spark, data_dir)), "row with a usable answer")


def ingest_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean items (partitioned by split), rejects and a per-split
    report; return the items as read back from storage."""
    out = out_dir or run_folder(spark, "ingest_items")
    raw = bank(spark, data_dir)
    accepted = B.require_rows(B.accepted_items(raw), "accepted item")
    accepted.write.mode("overwrite").partitionBy("split").parquet(f"{out}/items")
    B.rejected_items(raw).write.mode("overwrite").parquet(f"{out}/rejects")
    written = spark.read.parquet(f"{out}/items")
    report = written.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}")
          for c in ("id", "article", "question", *B.ITEM_OPTION_COLUMNS)])
    report.write.mode("overwrite").parquet(f"{out}/report")
    return written.select("item_id", "id", "split", "article", "question",
                          *B.ITEM_OPTION_COLUMNS, "answer")


def prepare_csv_bank(spark: SparkSession, csv_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Turn the raw CSV files below ``csv_dir`` into clean train, val and test items.

    Headers are resolved file by file, keys are normalised, and rows without a
    usable key are dropped.  Items whose passages are equal once cleaned share a
    split; an item without a passage stands alone.  Writes ``items``, one folder
    for each split, and ``report``, their row counts; returns the items.
    """
    out = out_dir or run_folder(spark, "prepare_csv_bank")
    B.read_csv_cells(spark, csv_dir).write.mode("overwrite").parquet(f"{out}/raw")
    rows = spread(B.bank_from_cells(spark.read.parquet(f"{out}/raw")), "item_id")
    passage = T.clean("article")
    rows = (rows.withColumn("answer", T.normalize_answer("answer")).where("answer is not null")
            .withColumn("passage", F.when(passage == "", F.concat(F.lit("item "), "item_id")).otherwise(F.sha2(passage, 256))))
    rows = B.require_rows(rows, "row with a usable answer")
    clean = rows.select("item_id", "id", S.split_groups(rows, "passage", seed).alias("split"), "article", "question",
                        *[F.col(letter).alias(c) for letter, c in zip(B.OPTION_LETTERS, B.ITEM_OPTION_COLUMNS)], "answer")
    clean.write.mode("overwrite").partitionBy("split").parquet(f"{out}/items")
    written = spark.read.parquet(f"{out}/items")
    written.groupBy("split").agg(F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{out}/report")
    return written.select(*clean.columns)


def audit_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fault of every bank row, for editors to mend: unusable keys, blank
    or equal texts, and items that were loaded before."""
    return B.audit(spread(bank(spark, data_dir), "item_id"))


def split_items(spark: SparkSession, data_dir: str, seed: int = 42,
                out_dir: str | None = None) -> DataFrame:
    """Seeded 80/10/10 split of accepted items, one table per split."""
    assigned = S.split_items(items(spark, data_dir).select("item_id"), seed=seed)
    out = out_dir or run_folder(spark, "split_items")
    assigned.write.mode("overwrite").partitionBy("split").parquet(out)
    return spark.read.parquet(out).select("item_id", "split")


def sample_items(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    """Seeded sample of exactly min(n, rows) bank rows."""
    rows = bank(spark, data_dir).select("item_id", "article", "question", "answer")
    return S.sample_items(rows, n, seed)


def stratified_sample(spark: SparkSession, data_dir: str, max_rows: int = 30000,
                      seed: int = 42) -> DataFrame:
    """Train option rows capped at ``max_rows`` with label shares kept."""
    train = items(spark, data_dir).where(F.col("split") == "train")
    rows = O.explode_options(train.select("item_id", "answer", *B.ITEM_OPTION_COLUMNS),
                             ["item_id", "answer"])
    rows = rows.select("item_id", "opt_label",
                       (F.col("opt_label") == F.col("answer")).cast("int").alias("label"))
    return S.stratified_sample(rows, "label", ["item_id", "opt_label"], max_rows, seed)


def verify_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split and missing standard columns after renaming."""
    raw = bank(spark, data_dir)
    found = B.resolve_aliases([c for c in raw.columns if c != "item_id"])
    # A table without an id column gets its ids from item_id.
    present = ["id", *[standard for standard, column in found.items() if column]]
    return B.verify_splits(raw.select(T.split_from_path("source_file").alias("split")), present)


def write_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write items by split and option rows as gzip CSV; return items read back.

    The option rows are read back too, and the job fails if they changed.  A
    rerun over the same folder replaces what is there.
    """
    out = out_dir or run_folder(spark, "write_tables")
    clean = items(spark, data_dir)
    clean.write.mode("overwrite").partitionBy("split").parquet(f"{out}/items")
    words = read_word_lists(spark, data_dir)
    rows = V.option_terms(clean, words.stop).select("item_id", "opt_label", "label", "combined")
    (rows.write.mode("overwrite").options(**CSV_OPTIONS, compression="gzip")
     .csv(f"{out}/option_rows"))
    if digest(rows) != digest(read_option_rows_csv(spark, f"{out}/option_rows")):
        raise ValueError("option rows changed on their way through CSV")
    return (spark.read.parquet(f"{out}/items")
            .select("item_id", "split", "article", "question", *B.ITEM_OPTION_COLUMNS, "answer"))


# White space at either end of a text belongs to it.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "emptyValue": "",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def digest(rows: DataFrame) -> tuple:
    """Row count and an order-free checksum of all values."""
    return tuple(rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*rows.columns)),
                          F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first())


def read_option_rows_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read option rows written by ``write_tables`` back with their types."""
    return (spark.read.options(**CSV_OPTIONS)
            .schema("item_id bigint, opt_label string, label int, combined string").csv(path))


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text field of the bank cleaned."""
    cols = ("article", "question", *B.RAW_OPTION_COLUMNS)
    return bank(spark, data_dir).select("item_id", *[T.clean(c).alias(c) for c in cols])


def expand_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.expand_options(items(spark, data_dir))


def resolve_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.resolve_answer(items(spark, data_dir))


def lexical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.lexical_features(items(spark, data_dir))


def question_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """wh-word type of every bank question."""
    return O.question_type(bank(spark, data_dir))


def overlap_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.overlap_score(items(spark, data_dir))


def predict_option(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.predict_option(items(spark, data_dir))


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered sentences of every bank passage."""
    return posexplode_rows(bank(spark, data_dir), T.sentences("article"), "pos", "sentence", ["item_id"])
