"""Per-group least-squares regression for any number of groups of any size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from slopewise.functions.columns import quoted
from slopewise.functions.numeric import is_finite
from slopewise.model import INTERCEPT
from slopewise.operators.least_squares import Design, Factor


def fit_by_group(
    df: DataFrame, group_col: str, design: Design, min_rows: int
) -> DataFrame:
    """Fit a separate model for each value of an integer column, solving on the executors.

    Only per-group factors are shuffled, never the input rows. A group gets null coefficients and R²
    if it has fewer than `min_rows` complete rows or its terms overflow a double.
    """

    def factorize_or_nan(block: np.ndarray) -> Factor:
        try:
            return design.factor(block)
        except ValueError:
            placeholder = design.factor(np.zeros_like(block))
            return replace(placeholder, r=np.full_like(placeholder.r, np.nan))

    summarizer = replace(design.summarizer, summarize=factorize_or_nan)
    term_names = [INTERCEPT, *("*".join(term) for term in design.terms)]
    arrow_type = pa.struct(
        {
            group_col: pa.int64(),
            "term": pa.string(),
            "coefficient": pa.float64(),
            "n": pa.int64(),
            "r2": pa.float64(),
        }
    )

    def fit_group(key: int, summary: bytes) -> list[tuple]:
        factor = summarizer.decode(summary)
        if factor.n < min_rows or not np.isfinite(factor.r).all():
            return [(key, name, None, factor.n, None) for name in term_names]
        model = factor.fit()
        r2 = None if factor.is_constant(design.target) else factor.score(model).r2
        return [
            (key, name, value, factor.n, r2)
            for name, value in model.named_coefficients()
        ]

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for record in batch.to_pylist() for row in fit_group(**record)]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, arrow_type))

    valid_df = df.filter(col(group_col).isNotNull() & is_finite(*design.columns))
    schema = f"{quoted(group_col)} bigint, term string, coefficient double, n bigint, r2 double"
    return summarizer.by_key(valid_df, col(group_col)).mapInArrow(fit_partition, schema)
