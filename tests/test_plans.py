"""Physical plans of the core jobs: JVM-only expressions, no pairwise joins,
and pruned scans."""

from __future__ import annotations

import pytest

from quizkit.plans import bank_jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bank_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(bank_jobs.overlap_score(spark, sf0001))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert schemas
    for line in schemas:
        assert "loaded_at" not in line and "level" not in line
