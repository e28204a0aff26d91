"""quizkit: multiple-choice reading-comprehension data work on Spark.

The package ingests and profiles question banks, builds lexical and term
features, trains and compares answer-verification models with MLlib, turns
passages into quizzes with distractors and graded hints, and scores both the
generated material and learners' attempts.  Every operator is a DataFrame
transformation; the ``plans`` package composes them into jobs that read the
project's Parquet tables from a folder.
"""

__all__ = ["session"]
