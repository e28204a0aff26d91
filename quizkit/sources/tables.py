"""Readers for the project's Parquet tables and its fixed word lists."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizkit.session import shared_dir

BANK = "question_bank"
ATTEMPTS = "quiz_attempts"
FEED = "passage_feed"
SCORES = "model_scores"
TEXTS = "generated_texts"
WORDS = "word_lists"

# The word lists are configuration, not data: a fixed table of a few hundred
# entries.  Anything far larger is a mistake and must not reach the driver.
MAX_WORD_LIST_ROWS = 100_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def built_once(spark: SparkSession, data_dir: str, names: tuple[str, ...], what: str, build: Callable[[str], object]) -> str:
    """The folder of something that is built from tables, such as their features.

    ``build`` fills the folder unless an earlier job of this session did so from
    the same files, which their paths, sizes and times of change tell.  A folder
    whose build did not end is filled again.
    """
    files = spark.read.format("binaryFile").load([table_path(data_dir, n) for n in names]).select("path", "length", "modificationTime")
    version = files.agg(F.hex(F.bit_xor(F.xxhash64(*files.columns)))).first()[0]
    folder = f"{shared_dir(spark).rstrip('/')}/{what}/{version}"
    try:
        spark.read.parquet(f"{folder}/ready")
    except AnalysisException:
        build(folder)
        spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{folder}/ready")
    return folder


def spread(df: DataFrame, key: str) -> DataFrame:
    """``df`` over at least the session's parallelism, for CPU-heavy text work.

    A table in as many files or row groups stays as it is read, without a
    shuffle.  A single small file, which is one scan task, is dealt by ``key``.
    """
    n = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= n else df.repartition(n, key)


@dataclass(frozen=True)
class WordLists:
    """Stop words, cue words and irregular verb forms used by the text rules."""

    stop: tuple[str, ...] = ()
    person_cue: tuple[str, ...] = ()
    place_cue: tuple[str, ...] = ()
    time_cue: tuple[str, ...] = ()
    irregular_verb: dict[str, str] = field(default_factory=dict)


def word_lists_from_df(df: DataFrame) -> WordLists:
    """Bring the small word-list table to the driver, after checking its size."""
    n = df.count()
    if n > MAX_WORD_LIST_ROWS:
        raise ValueError(f"word list table has {n} rows; at most {MAX_WORD_LIST_ROWS} expected")
    rows = (df.select("list_name", F.lower(F.trim("word")).alias("word"), "base_form", "entry_id")
            .where(F.col("word").isNotNull()).orderBy("entry_id").collect())
    lists: dict[str, list[str]] = {}
    verbs: dict[str, str] = {}
    for r in rows:
        lists.setdefault(r["list_name"], []).append(r["word"])
        if r["list_name"] == "irregular_verb" and r["base_form"] is not None and r["word"] not in verbs:
            verbs[r["word"]] = r["base_form"]
    return WordLists(
        stop=tuple(lists.get("stop", [])),
        person_cue=tuple(lists.get("person_cue", [])),
        place_cue=tuple(lists.get("place_cue", [])),
        time_cue=tuple(lists.get("time_cue", [])),
        irregular_verb=verbs,
    )


def read_word_lists(spark: SparkSession, data_dir: str) -> WordLists:
    return word_lists_from_df(read_table(spark, data_dir, WORDS))
