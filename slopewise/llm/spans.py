"""Column expressions for arrays of *spans*: zero-based, half-open intervals stored as `(start, stop)` structs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    get,
    size,
    struct,
    substr,
    zip_with,
)


def span(start: Column, stop: Column) -> Column:
    return struct(start.alias("start"), stop.alias("stop"))


def empty_spans() -> Column:
    return array().cast("array<struct<start: int, stop: int>>")


def merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and stops must be in ascending order."""
    last_idx = size(spans) - 1
    opening = F.filter(
        spans, lambda curr, i: (i == 0) | (get(spans, i - 1)["stop"] < curr["start"])
    )
    closing = F.filter(
        spans,
        lambda curr, i: (i == last_idx) | (curr["stop"] < get(spans, i + 1)["start"]),
    )
    return zip_with(opening["start"], closing["stop"], span)


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps in `[0, length)` not covered by `spans`, which must be sorted and non-overlapping."""
    gaps = zip_with(
        array_prepend(spans["stop"], 0), array_append(spans["start"], length), span
    )
    return F.filter(gaps, lambda gap: gap["start"] < gap["stop"])


def slice_by_span(text: Column, bounds: Column) -> Column:
    return substr(text, bounds["start"] + 1, bounds["stop"] - bounds["start"])
