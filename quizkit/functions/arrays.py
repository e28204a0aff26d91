"""Array-to-row helpers.

Spark's plain ``explode``/``posexplode`` lead the optimizer to add a
``size(array) > 0`` filter and push it below the projection that builds the
array, so the array expression (often a tokenized passage) is evaluated
twice, and inside lambdas it can even be inlined per element.  The outer
generators add no such filter; the rows they emit for empty arrays are
dropped right after the generator instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_rows(df: DataFrame, arr: Column | str, name: str, keep: Sequence[str | Column] = ()) -> DataFrame:
    """One row per (non-null) element of ``arr``, next to the ``keep`` columns."""
    return df.select(*keep, F.explode_outer(arr).alias(name)).where(F.col(name).isNotNull())


def posexplode_rows(df: DataFrame, arr: Column | str, pos: str, name: str,
                    keep: Sequence[str | Column] = ()) -> DataFrame:
    """One row per element of ``arr`` with its 0-based position ``pos``."""
    return df.select(*keep, F.posexplode_outer(arr).alias(pos, name)).where(F.col(pos).isNotNull())


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def counted(values: Column) -> Column:
    """The different values of an array as (first, value, n): position and number
    of occurrences, in order of first occurrence."""
    def runs(at: Column, pairs: Column) -> Column:
        return F.transform(at, lambda i, j: F.struct(
            F.get(pairs, i)["i"].alias("first"), F.get(pairs, i)["value"].alias("value"),
            (F.coalesce(F.get(at, j + 1), F.size(pairs)) - i).alias("n")))

    def starts(pairs: Column) -> Column:
        return F.filter(F.transform(pairs, lambda p, i: F.when(
            (i == 0) | (p["value"] != F.get(pairs, i - 1)["value"]), i)), lambda i: i.isNotNull())

    pairs = F.sort_array(F.transform(values, lambda v, i: F.struct(v.alias("value"), i.alias("i"))))
    return F.sort_array(let(pairs, lambda p: let(starts(p), lambda at: runs(at, p))))
