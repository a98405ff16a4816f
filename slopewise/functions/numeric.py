"""Numeric expressions that treat null, NaN and infinite values as missing."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from slopewise.functions.columns import all_of, literal, quoted


def in_range(name: str, low: float, high: float) -> str:
    """Build a SQL predicate for a column being in `[low, high]`. NaN fails because Spark orders it above infinity."""
    return f"{quoted(name)} >= {literal(low)} AND {quoted(name)} <= {literal(high)}"


def finite(name: str) -> str:
    """Build a SQL predicate that checks whether a column is finite."""
    return in_range(name, -sys.float_info.max, sys.float_info.max)


def is_finite(*names: str) -> Column:
    """Check whether all the columns are finite, using range predicates that can be pushed down to Parquet scans."""
    return all_of(map(finite, names))


def finite_or_null(name: str) -> Column:
    return when(is_finite(name), col(name))


def clamped(name: str, low: float, high: float) -> str:
    """Build SQL that clamps a column to `[low, high]`. Unlike `greatest` and `least`, it preserves nulls."""
    col_sql = quoted(name)
    low_sql = literal(low)
    high_sql = literal(high)
    return f"CASE WHEN {col_sql} < {low_sql} THEN {low_sql} WHEN {col_sql} > {high_sql} THEN {high_sql} ELSE {col_sql} END"


def clamp(name: str, low: float, high: float) -> Column:
    return expr(clamped(name, low, high))


def bin_index(value_col: str, low_col: str, width_col: str, num_bins: int) -> Column:
    """Return a value's zero-based equal-width bin index. Out-of-range values go in the first or last bin.

    Uses binary search over the bin edges `low_col + i * width_col`. Dividing by the width, as `width_bucket`
    does, assigns some values that lie exactly on an edge to the adjacent bin.
    """

    def build_search_sql(first: int, last: int) -> str:
        if first == last:
            return str(first)
        mid = (first + last + 1) // 2
        is_below = (
            f"{quoted(value_col)} < {quoted(low_col)} + {mid}D * {quoted(width_col)}"
        )
        return f"if({is_below}, {build_search_sql(first, mid - 1)}, {build_search_sql(mid, last)})"

    return expr(build_search_sql(0, num_bins - 1))
