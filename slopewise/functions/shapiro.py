"""Compute the Shapiro-Wilk statistic and p-value from pre-aggregated sums.

Follows Royston's algorithm AS R94 (Applied Statistics 44, 1995), in which all but the outermost
weights are proportional to the normal scores. This lets Spark aggregate a sample into a few sums.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

from numpy.polynomial.polynomial import polyval

CALIBRATED_SIZES = (3, 5_000)

# Royston's polynomial coefficients, lowest power first: corrections to the two outermost weights (in 1 / sqrt(n)),
# then the mean and log standard deviation of the transformed statistic (in n for n <= 11, otherwise in log(n)).
_END_CORRECTIONS = (
    (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056),
    (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633),
)
_SMALL_SAMPLE_BOUND = (-2.273, 0.459)
_SMALL_SAMPLE_MEAN = (0.544, -0.39978, 0.025054, -0.0006714)
_SMALL_SAMPLE_LOG_STD = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_SAMPLE_MEAN = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_SAMPLE_LOG_STD = (-0.4803, -0.082676, 0.0030302)


def _p_value(n: int, w: float) -> float:
    if w >= 1:
        return 1.0
    if n == 3:
        return max(0.0, 6 / math.pi * (math.asin(math.sqrt(w)) - math.pi / 3))
    if n <= 11:
        transformed = -math.log(polyval(n, _SMALL_SAMPLE_BOUND) - math.log1p(-w))
        mean = polyval(n, _SMALL_SAMPLE_MEAN)
        log_std = polyval(n, _SMALL_SAMPLE_LOG_STD)
    else:
        transformed = math.log1p(-w)
        mean = polyval(math.log(n), _LARGE_SAMPLE_MEAN)
        log_std = polyval(math.log(n), _LARGE_SAMPLE_LOG_STD)
    return math.erfc((transformed - mean) / math.exp(log_std) / math.sqrt(2)) / 2


def shapiro_wilk_from_sums(
    n: int,
    squares: float,
    score_squares: float,
    products: float,
    end_ranges: Sequence[float],
) -> tuple[float, float] | None:
    """Return the W statistic and its p-value, or None if there are fewer than three values or all are equal.

    `squares` is the sum of squared deviations, `score_squares` the sum of squared normal scores, and
    `products` the sum of score * value. `end_ranges` contains the largest value minus the smallest,
    and the second largest minus the second smallest.
    """
    if n < 3 or not squares:
        return None
    if n == 3:
        weighted_sum = math.sqrt(0.5) * end_ranges[0]
    else:
        weighted_sum = 0.0
        inner_weight_squares = 1.0
        inner_score_squares = score_squares
        inner_products = products
        for i in range(2 if n > 5 else 1):
            score = -NormalDist().inv_cdf((i + 1 - 0.375) / (n + 0.25))
            weight = score / math.sqrt(score_squares) + polyval(
                n**-0.5, _END_CORRECTIONS[i]
            )
            weighted_sum += weight * end_ranges[i]
            inner_weight_squares -= 2 * weight**2
            inner_score_squares -= 2 * score**2
            inner_products -= score * end_ranges[i]
        weighted_sum += inner_products * math.sqrt(
            inner_weight_squares / inner_score_squares
        )
    w = min(1.0, float(weighted_sum**2 / squares))
    return w, _p_value(n, w)
