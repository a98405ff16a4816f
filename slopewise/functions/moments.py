"""Z-scores for sample skewness and kurtosis, valid for any sample size of at least eight."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asinh, cbrt, log1p, sqrt, try_divide

MIN_SAMPLE_SIZE = 8


def skewness_z_score(skewness: Column, n: Column) -> Column:
    """Apply D'Agostino's transformation (1970), computing W^2 - 1 directly to avoid cancellation for large `n`."""
    standardized = skewness * sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    excess_kurtosis = (
        36 * (n - 7) * (n * n + 2 * n - 5) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w2_minus_1 = 2 * excess_kurtosis / (sqrt(4 + 2 * excess_kurtosis) + 2)
    return asinh(standardized * sqrt(w2_minus_1 / 2)) / sqrt(log1p(w2_minus_1) / 2)


def kurtosis_z_score(kurtosis: Column, n: Column) -> Column:
    """Apply the Anscombe-Glynn transformation (1983) to Pearson kurtosis (3 for a normal distribution)."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    standardized = (kurtosis - 3 * (n - 1) / (n + 1)) / sqrt(variance)
    skew = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    dof = 6 + 8 / skew * (2 / skew + sqrt(1 + 4 / (skew * skew)))
    cube_root = cbrt(try_divide(1 - 2 / dof, 1 + standardized * sqrt(2 / (dof - 4))))
    return (1 - 2 / (9 * dof) - cube_root) / sqrt(2 / (9 * dof))
