"""Regression imputation of missing values from the observed values in the same row.

The factor of the complete rows is sufficient to regress any column on any others. Fitting therefore takes one pass,
and each task solves only for the missingness patterns it encounters. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, expr

from slopewise.functions.columns import failed_condition_names, quoted
from slopewise.functions.numeric import finite, is_finite
from slopewise.functions.polynomial import evaluate
from slopewise.model import Model, monomials
from slopewise.operators.least_squares import Design, Factor


def impute(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute null, NaN and infinite values. `estimated` lists the imputed columns, and `n_missing` counts them.

    Each value is predicted from the row's observed columns by a least-squares fit on the complete rows. The result is
    the mean if no columns are observed, or null if there are no complete rows. Incomplete rows never affect each other.
    """
    factor = Design(tuple(columns[:-1]), columns[-1]).summarizer.total(
        df.where(is_finite(*columns))
    )
    derived_cols = {
        "estimated": failed_condition_names({name: finite(name) for name in columns}),
        "n_missing": expr(" + ".join(f"if({finite(name)}, 0, 1)" for name in columns)),
        "_completed": _completed(factor, columns),
    }
    imputed_cols = {
        name: col("_completed")[index] for index, name in enumerate(columns)
    }
    return df.withColumns(derived_cols).withColumns(imputed_cols).drop("_completed")


def _completed(factor: Factor, columns: Sequence[str]) -> Column:
    @arrow_udf("array<double>")
    def impute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @cache
        def fit_estimator(target: str, predictors: tuple[str, ...]) -> Model:
            return (
                factor.explaining(target).fit(monomials(predictors, 1))
                if factor.n
                else Model(np.nan, {})
            )

        for batch in batches:
            block = (
                batch.flatten()
                .to_numpy(zero_copy_only=False, writable=True)
                .reshape(-1, len(columns))
            )
            missing_mask = ~np.isfinite(block)
            incomplete_indices = np.flatnonzero(missing_mask.any(axis=1))
            patterns, pattern_ids = np.unique(
                missing_mask[incomplete_indices], axis=0, return_inverse=True
            )
            for pattern_id, pattern in enumerate(patterns):
                row_indices = incomplete_indices[pattern_ids.ravel() == pattern_id]
                observed = {
                    columns[index]: block[row_indices, index]
                    for index in np.flatnonzero(~pattern)
                }
                for index in np.flatnonzero(pattern):
                    block[row_indices, index] = evaluate(
                        fit_estimator(columns[index], tuple(observed)), observed
                    )
            offsets = np.arange(0, block.size + 1, len(columns), dtype=np.int32)
            yield pa.ListArray.from_arrays(
                offsets, pa.array(block.ravel(), from_pandas=True)
            )

    return impute_batches(
        array(*(col(quoted(name)).cast("double") for name in columns))
    )
