"""Question-bank ingestion: reading, renaming, key normalisation and quarantine.

The bank arrives as CSV splits (``bank/{split}/{level}.csv``) or as a Parquet
table with the same columns plus ``item_id``.  These functions turn it into the
clean item table every other job starts from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quizkit.functions import text as T

OPTION_LETTERS = ("A", "B", "C", "D")
RAW_OPTION_COLUMNS = ("option_a", "option_b", "option_c", "option_d")
ITEM_OPTION_COLUMNS = ("a", "b", "c", "d")
STANDARD_COLUMNS = ("id", "article", "question", "A", "B", "C", "D", "answer")

# Case-insensitive header aliases; the first one present wins.
COLUMN_ALIASES = {
    "id": ["id", "example_id"],
    "article": ["article", "passage", "context", "story"],
    "question": ["question", "query"],
    "A": ["a", "option_a", "optiona", "choice_a", "choicea"],
    "B": ["b", "option_b", "optionb", "choice_b", "choiceb"],
    "C": ["c", "option_c", "optionc", "choice_c", "choicec"],
    "D": ["d", "option_d", "optiond", "choice_d", "choiced"],
    "answer": ["answer", "label", "correct", "correct_answer", "correct_option"],
}


class MissingColumnsError(ValueError):
    """Raised when required item columns cannot be found under any alias."""


# White space at either end of a text belongs to it, a quoted empty text is
# empty, and nothing at all between two commas is null.
CSV_OPTIONS = {"escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# What the reader shall call a null, or it takes quoted empty texts for nulls too.
NULL_CELL = "\0"
# Columns that a bank file can have at most.
MAX_CSV_COLUMNS = 100


def read_csv_cells(spark: SparkSession, path: str) -> DataFrame:
    """(file, row, cells) of every record in the CSV files below ``path``.

    ``row`` rises within a file, whose first record is its header.  Passages hold
    quoted line breaks, so files are parsed whole, each by one task.
    """
    names = [f"c{i}" for i in range(MAX_CSV_COLUMNS)]
    cells = spark.read.options(**CSV_OPTIONS, nullValue=NULL_CELL, recursiveFileLookup=True).schema(", ".join(f"{n} string" for n in names)).csv(path)
    return cells.select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("row"),
                        F.array(*names).alias("cells"))


def bank_from_cells(cells: DataFrame) -> DataFrame:
    """Rows of ``read_csv_cells`` as standard item columns, whatever each file calls them.

    Each file's header is resolved on its own, so files may differ in names,
    order and further columns.  Fails naming the columns that a file lacks.  An
    ``item_id`` column is kept if all files have one.  Without an ``id`` column,
    ``id`` is the item id written as text.
    """
    spark = cells.sparkSession
    headers = cells.groupBy("file").agg(F.min_by("cells", "row").alias("header"), F.min("row").alias("first"))
    places = []
    for header, file in headers.groupBy("header").agg(F.min("file")).collect():
        columns = [(name or "").lstrip("\ufeff") for name in header]
        found = resolve_aliases(columns)
        missing = [c for c in STANDARD_COLUMNS if c != "id" and found[c] is None]
        if missing:
            raise MissingColumnsError(f"missing required columns: {', '.join(missing)} (in {file})")
        own = next((c for c in columns if c.strip().lower() == "item_id"), None)
        places.append((header, [columns.index(c) if c is not None else None for c in (own, *found.values())]))
    if not places:
        raise ValueError("no bank file found")
    placed = headers.join(F.broadcast(spark.createDataFrame(places, "header array<string>, places array<int>")), "header")
    cell = lambda i: F.get("cells", F.get("places", F.lit(i)))
    rows = cells.join(placed.select("file", "first", "places"), "file").where("row > first")
    rows = rows.select(cell(0).cast("bigint").alias("item_id"), F.get("places", F.lit(1)).isNull().alias("no_id"),
                       *[cell(i).alias(c) for i, c in enumerate(COLUMN_ALIASES, 1)])
    rows = rows if all(p[0] is not None for _, p in places) else with_item_id(rows.drop("item_id"))
    return rows.withColumn("id", F.when(F.col("no_id"), F.col("item_id").cast("string")).otherwise(F.col("id"))).drop("no_id")


def with_item_id(df: DataFrame) -> DataFrame:
    """Add a stable ``item_id`` when the input has none: a content hash.

    Identical rows are told apart by an occurrence number, so re-loaded
    copies stay separate items.
    """
    if "item_id" in df.columns:
        return df
    cols = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("\u0000")) for c in df.columns]
    content = F.xxhash64(*cols)
    occurrence = F.row_number().over(Window.partitionBy(content).orderBy(content))
    return df.withColumn("item_id", F.xxhash64(content, occurrence))


def read_items(bank: DataFrame, split: str | None = None) -> DataFrame:
    """Every bank row with its split taken from the folder of its source file."""
    out = bank.select(
        "item_id",
        T.split_from_path("source_file").alias("split"),
        "article", "question", *RAW_OPTION_COLUMNS, "answer",
    )
    if split is not None:
        out = out.where(F.col("split") == split)
    return out


def resolve_aliases(columns: list[str]) -> dict[str, str | None]:
    """Map each standard column to the first matching input column, if any."""
    by_lower: dict[str, str] = {}
    for c in columns:
        by_lower.setdefault(c.strip().lower(), c)
    found: dict[str, str | None] = {}
    for std, aliases in COLUMN_ALIASES.items():
        found[std] = next((by_lower[a] for a in aliases if a in by_lower), None)
    return found


def normalize_schema(df: DataFrame) -> DataFrame:
    """Rename raw columns to ``item_id, id, article, question, A-D, answer``.

    A missing required column (any but ``id``) raises, naming the columns.
    Without an ``id`` alias, ``id`` is the item id written as text.
    """
    df = with_item_id(df)
    found = resolve_aliases([c for c in df.columns if c != "item_id"])
    missing = [c for c in STANDARD_COLUMNS if c != "id" and found[c] is None]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    id_col = (F.col(f"`{found['id']}`").cast("string") if found["id"]
              else F.col("item_id").cast("string"))
    return df.select(
        "item_id", id_col.alias("id"),
        *[F.col(f"`{found[c]}`").alias(c) for c in STANDARD_COLUMNS if c != "id"],
    )


def normalize_answers(df: DataFrame, answer: str = "answer") -> DataFrame:
    """Keep rows whose key normalises to A-D, with the normalised key."""
    return (df.select("item_id", T.normalize_answer(answer).alias("answer"))
            .where(F.col("answer").isNotNull()))


def reject_reason(answer: Column) -> Column:
    """Why a raw key is unusable, or null when it normalises to a letter."""
    return (F.when(answer.isNull(), F.lit("answer_null"))
            .when(T.strip_ws(answer) == "", F.lit("answer_empty"))
            .when(T.normalize_answer(answer).isNull(), F.lit("answer_invalid")))


def accepted_items(bank: DataFrame) -> DataFrame:
    """The clean item table: rows whose key normalises to A-D, texts verbatim."""
    return (bank.where(T.normalize_answer("answer").isNotNull())
            .select(
                "item_id",
                F.col("source_id").alias("id"),
                T.split_from_path("source_file").alias("split"),
                "article", "question",
                *[F.col(r).alias(c) for r, c in zip(RAW_OPTION_COLUMNS, ITEM_OPTION_COLUMNS)],
                T.normalize_answer("answer").alias("answer"),
            ))


def rejected_items(bank: DataFrame) -> DataFrame:
    """Bank rows kept out of the item table, each with its reason."""
    reason = reject_reason(F.col("answer"))
    return (bank.where(reason.isNotNull())
            .select("*", reason.alias("reason")))


def audit(bank: DataFrame) -> DataFrame:
    """One row for every fault of every bank row: (item_id, fault, original_item_id).

    Texts are compared in lower case with white-space runs as one space.  A
    repeated item has an earlier row, by loaded_at and then item_id, with the same
    texts and key; the earliest is its original.  Repeats are found by a digest
    of the contents: no two rows are compared, and no text is shuffled.
    """
    plain = lambda c: F.coalesce(T.strip_ws(F.regexp_replace(F.lower(c), T.WS_RUN, " ")), F.lit(""))
    texts = bank.select("item_id", "loaded_at", F.coalesce(T.normalize_answer("answer"), F.lit("")).alias("key"),
                        *[plain(c).alias(c) for c in ("article", "question")],
                        F.array(*[plain(c) for c in RAW_OPTION_COLUMNS]).alias("options"))
    given = F.filter("options", lambda o: o != "")
    faults = {"invalid_key": F.col("key") == "", "blank_article": F.col("article") == "", "blank_question": F.col("question") == "",
              "blank_option": F.size(given) < len(RAW_OPTION_COLUMNS), "equal_options": F.size(F.array_distinct(given)) < F.size(given)}
    content = F.sha2(F.to_json(F.struct("article", "question", "options", "key")), 256)
    rows = texts.select("item_id", "loaded_at", content.alias("content"),
                        F.array_compact(F.array(*[F.when(wrong, name) for name, wrong in faults.items()])).alias("faults"))
    own = F.struct("loaded_at", "item_id")
    repeated = (rows.groupBy("content").agg(F.min(own).alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1")
                .select("content", "original.item_id").withColumnRenamed("item_id", "original_item_id"))
    copies = rows.join(repeated, "content").where("item_id <> original_item_id")
    return (rows.select("item_id", F.explode("faults").alias("fault"), F.lit(None).cast("bigint").alias("original_item_id"))
            .unionByName(copies.select("item_id", F.lit("repeated_item").alias("fault"), "original_item_id")))


def verify_splits(items: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows per split and the standard columns absent from the schema.

    ``columns`` is the item schema to check, by default that of ``items``.
    """
    present = {c.strip().lower() for c in (columns if columns is not None else items.columns)}
    missing = [c for c in STANDARD_COLUMNS if c.lower() not in present]
    return (items.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
            .select("split", "rows",
                    F.array(*[F.lit(m) for m in missing]).cast("array<string>")
                    .alias("missing_columns")))


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when ``df`` is empty (a cheap one-row probe, not a full count)."""
    if df.isEmpty():
        raise ValueError(f"no {what} left")
    return df
