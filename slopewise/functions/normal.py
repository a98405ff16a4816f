"""Normal distribution functions missing from Spark SQL, implemented as native expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, log, signum, sqrt, try_divide, when

# Numerator and denominator coefficients, lowest power first, of the three rational approximations
# in Wichura's algorithm AS 241 (Applied Statistics 37, 1988). They are accurate to about 1e-16.
_CENTRAL_COEFFICIENTS = (
    (
        3.3871328727963666080e0,
        1.3314166789178437745e2,
        1.9715909503065514427e3,
        1.3731693765509461125e4,
        4.5921953931549871457e4,
        6.7265770927008700853e4,
        3.3430575583588128105e4,
        2.5090809287301226727e3,
    ),
    (
        1.0,
        4.2313330701600911252e1,
        6.8718700749205790830e2,
        5.3941960214247511077e3,
        2.1213794301586595867e4,
        3.9307895800092710610e4,
        2.8729085735721942674e4,
        5.2264952788528545610e3,
    ),
)
_NEAR_TAIL_COEFFICIENTS = (
    (
        1.42343711074968357734e0,
        4.63033784615654529590e0,
        5.76949722146069140550e0,
        3.64784832476320460504e0,
        1.27045825245236838258e0,
        2.41780725177450611770e-1,
        2.27238449892691845833e-2,
        7.74545014278341407640e-4,
    ),
    (
        1.0,
        2.05319162663775882187e0,
        1.67638483018380384940e0,
        6.89767334985100004550e-1,
        1.48103976427480074590e-1,
        1.51986665636164571966e-2,
        5.47593808499534494600e-4,
        1.05075007164441684324e-9,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        6.65790464350110377720e0,
        5.46378491116411436990e0,
        1.78482653991729133580e0,
        2.96560571828504891230e-1,
        2.65321895265761230930e-2,
        1.24266094738807843860e-3,
        2.71155556874348757815e-5,
        2.01033439929228813265e-7,
    ),
    (
        1.0,
        5.99832206555887937690e-1,
        1.36929880922735805310e-1,
        1.48753612908506148525e-2,
        7.86869131145613259100e-4,
        1.84631831751005468180e-5,
        1.42151175831644588870e-7,
        2.04426310338993978564e-15,
    ),
)

# Densities below this are reported as 0, since they have lost most of their precision.
MIN_DENSITY = 1e-300


def _polynomial_ratio(polynomials: Sequence[Sequence[float]], col_name: str) -> Column:
    numerator, denominator = (
        reduce(
            lambda acc, coef: f"{coef!r}D + {col_name} * ({acc})",
            reversed(coefficients),
            "0D",
        )
        for coefficients in polynomials
    )
    return expr(f"({numerator}) / ({denominator})")


def with_normal_quantile(
    df: DataFrame, output_col: str, tail_prob: Column, sign: Column
) -> DataFrame:
    """Add a column with the standard normal quantile for tail probability `tail_prob` (at most 0.5).

    A negative `sign` selects the lower tail, a positive one the upper tail, and 0 gives exactly 0. Using the
    tail probability instead of a probability near 1 keeps upper quantiles accurate for very large samples.
    The approximation inputs are stored in temporary columns so that each is computed once per row.
    """
    offset = 0.5 - col("_tail")
    sqrt_neg_log = sqrt(-log("_tail"))
    temp_cols = {
        "_centre": 0.180625 - offset * offset,
        "_near": sqrt_neg_log - 1.6,
        "_far": sqrt_neg_log - 5.0,
    }
    magnitude = (
        when(
            offset <= 0.425,
            offset * _polynomial_ratio(_CENTRAL_COEFFICIENTS, "_centre"),
        )
        .when(col("_far") <= 0, _polynomial_ratio(_NEAR_TAIL_COEFFICIENTS, "_near"))
        .otherwise(_polynomial_ratio(_FAR_TAIL_COEFFICIENTS, "_far"))
    )
    staged_df = df.withColumn("_tail", tail_prob).withColumns(temp_cols)
    return staged_df.withColumn(output_col, signum(sign) * F.abs(magnitude)).drop(
        "_tail", *temp_cols
    )


def normal_pdf(x: Column, mu: Column, sigma: Column) -> Column:
    """Return the normal probability density at `x`, or null if `sigma` is 0."""
    z = try_divide(x - mu, sigma)
    density = try_divide(exp(-0.5 * z * z), sigma * math.sqrt(2 * math.pi))
    return when(density < MIN_DENSITY, 0.0).otherwise(density)
