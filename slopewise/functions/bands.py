"""Labelled numeric ranges, such as risk levels or BMI categories."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from slopewise.functions.columns import literal, quoted
from slopewise.functions.numeric import finite


@dataclass(frozen=True)
class Band:
    """A labelled range with upper bound `limit`, which is exclusive unless `inclusive` is set."""

    label: str
    limit: float
    inclusive: bool = False


@dataclass(frozen=True)
class Bands:
    """Bands in ascending order, plus a `top` label for values above the last band."""

    bounded: tuple[Band, ...]
    top: str

    @property
    def labels(self) -> tuple[str, ...]:
        return (*(band.label for band in self.bounded), self.top)

    def label(self, col_name: str) -> Column:
        """Return the label of the first band containing the column's value, or null if it is null or non-finite."""
        return expr(self.as_sql(col_name))

    def as_sql(self, col_name: str) -> str:
        when_clauses = " ".join(
            f"WHEN {quoted(col_name)} {'<=' if band.inclusive else '<'} {literal(band.limit)} THEN {literal(band.label)}"
            for band in self.bounded
        )
        return f"CASE WHEN {finite(col_name)} THEN CASE {when_clauses} ELSE {literal(self.top)} END END"
