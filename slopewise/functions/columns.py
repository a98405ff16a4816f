"""Helpers for building column expressions.

Per-feature rules are built as SQL strings. Each `Column` operator requires a JVM call, and the few
hundred calls needed for a form would take longer than running a small job.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, expr, inline, lit, struct


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float) -> str:
    """Format a string or finite number as a SQL literal. Floats become bit-identical doubles."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    return f"{float(value)!r}D" if isinstance(value, float) else str(value)


def all_of(conditions: Iterable[str]) -> Column:
    return expr(" AND ".join(f"({condition})" for condition in conditions))


def failed_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return the comma-separated names of SQL conditions that are false or null, or an empty string if all pass."""
    name_exprs = ", ".join(
        f"if({condition}, NULL, {literal(name)})"
        for name, condition in conditions.items()
    )
    return expr(f"concat_ws(',', {name_exprs})")


def holds(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return coalesce(condition, lit(False))


def constant_array(values: Iterable[str | float]) -> Column:
    return expr(f"array({', '.join(map(literal, values))})")


def lookup_constant(mapping: Mapping[str | int, str | float], key_col: str) -> Column:
    """Look up the value of `key_col` in a small map literal, returning null if there is no match."""
    entries = ", ".join(literal(part) for entry in mapping.items() for part in entry)
    return expr(f"map({entries})[{quoted(key_col)}]")


def labelled_structs(
    label_field: str, fields_by_label: Mapping[str | int, Sequence[str]]
) -> Column:
    """Build an array of structs, each with a label in `label_field` followed by its SQL fields. Explode with `inline`."""
    structs = (
        f"struct({literal(label)} AS {quoted(label_field)}, {', '.join(exprs)})"
        for label, exprs in fields_by_label.items()
    )
    return expr(f"array({', '.join(structs)})")


def projection_barrier(*columns: Column | str) -> Column:
    """Wrap named columns in a single-row generator that acts as an optimization barrier.

    Predicate pushdown through a plain projection inlines a column's expression at every reference in the
    filter. Spark also fuses projections into one generated method, which the JVM does not JIT-compile once
    it exceeds 8 KB. A generator blocks the pushdown and starts a new method.
    """
    return inline(array(struct(*columns)))
