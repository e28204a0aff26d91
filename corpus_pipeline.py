"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on all that the one before
it kept; between stages the documents are written and read again.  All but the
last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quizkit.llm import stages
from quizkit.llm.common import cut, read

STAGES = [
    ("quality", stages.keep_good_documents),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("repeated_passages", stages.drop_repeated_passages),
    ("personal_data", stages.mask_personal_data),
    ("packing", stages.pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; returns the packed pieces."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut(stage(spark, docs, data_dir), name)
    return docs
