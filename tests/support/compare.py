"""Helpers for comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame


def to_row_tuples(result):
    if isinstance(result, DataFrame):
        return [tuple(row.values()) for row in result.toArrow().to_pylist()]
    return [
        tuple(value.item() if isinstance(value, np.generic) else value for value in row)
        for row in result
    ]


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]


def _close(actual, expected, tolerance):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected and type(actual) is type(expected)


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual, expected = (
        sorted(to_row_tuples(result), key=_sort_key) for result in (actual, expected)
    )
    assert len(actual) == len(expected)
    mismatches = [
        pair for pair in zip(actual, expected) if not _close(*pair, tolerance)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result_df, sql, data_dir):
    columns, rows = run_sql(sql, data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df, rows)


def assert_within_rank_error(estimate, values, probability, error=0.001):
    values = np.asarray(values)
    assert (values < estimate).sum() <= (probability + error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - error) * len(values) - 1
