"""D'Agostino's K-squared normality test, based on skewness and kurtosis, for arbitrarily large groups.

The first four moments can be merged across tasks, so the test needs one pass and no sort. Shapiro-Wilk requires ranking
every value, and its p-value is only calibrated for up to 5,000 values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, isnotnull, kurtosis, skewness, when

from slopewise.functions.columns import quoted
from slopewise.functions.moments import (
    MIN_SAMPLE_SIZE,
    kurtosis_z_score,
    skewness_z_score,
)
from slopewise.functions.numeric import is_finite
from slopewise.operators.residuals import NORMALITY_ALPHA

# Groups with a smaller range than this are treated as constant up to rounding error.
SMALLEST_SPAN = 1e-6


def moment_normality(
    df: DataFrame, group_col: str, value_col: str, alpha: float = NORMALITY_ALPHA
) -> DataFrame:
    """Test each group's finite values, returning `n`, the moments, their z-scores, `k2`, `p_value` and `is_normal`.

    All statistics except `n` are null for groups that are too small or constant.
    """
    values = col(quoted(value_col))
    is_testable = (count("*") >= MIN_SAMPLE_SIZE) & (
        F.max(values) - F.min(values) >= SMALLEST_SPAN
    )
    moments_df = (
        df.filter(is_finite(value_col))
        .groupBy(group_col)
        .agg(
            count("*").alias("n"),
            when(is_testable, skewness(values)).alias("skewness"),
            when(is_testable, kurtosis(values) + 3).alias("kurtosis"),
        )
    )
    n = when(isnotnull("skewness"), col("n").cast("double"))
    z_scores = {
        "z_skewness": skewness_z_score(col("skewness"), n),
        "z_kurtosis": kurtosis_z_score(col("kurtosis"), n),
    }
    return (
        moments_df.withColumns(z_scores)
        .withColumn("k2", col("z_skewness") ** 2 + col("z_kurtosis") ** 2)
        .withColumn("p_value", exp(-col("k2") / 2))
        .withColumn("is_normal", col("p_value") > alpha)
    )
