"""Reference SQL for queries whose results SQL can state exactly.

Each ``NAME.sql`` file computes the same rows as the job ``NAME`` over the
project's tables registered as views under their own names (DuckDB dialect).
The test suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
