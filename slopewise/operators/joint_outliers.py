"""Robust distances using the minimum covariance determinant estimator (Rousseeuw and Van Driessen, 1999).

A *concentration step* (C-step) selects the half of the rows closest to the current ellipsoid and refits on them, which
never increases the determinant. On the cluster, a step takes two passes and shuffles no input rows: the first builds a
histogram of the distances, and the second aggregates the rows well below the cutoff and collects a bounded *band* of
rows around it. Subsequent steps run on the driver as long as a bounds check shows that only rows in that band can cross
the cutoff.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    lit,
    log1p,
    nanvl,
    shiftright,
    struct,
    when,
)

from slopewise.functions.columns import projection_barrier, literal, quoted
from slopewise.functions.numeric import is_finite
from slopewise.operators.least_squares import Design, Factor
from slopewise.operators.order_statistics import column_quantiles
from slopewise.operators.summaries import Summarizer

logger = logging.getLogger(__name__)

# A band extends up to n / 8 rows on each side of the cutoff, capped at this limit. The middle cell has the same cap.
BAND_ROWS = 50_000

# Convergence tolerance: a smaller relative decrease in the determinant is treated as rounding error.
_SETTLED = 1e-13

_CELL_BITS = 12


class SingularCovarianceError(ArithmeticError):
    """Raised when the rows lie in a lower-dimensional subspace, so the Mahalanobis distance is undefined."""


@dataclass(frozen=True, eq=False)
class Ellipsoid:
    """A sample mean and the lower triangular `whitening` matrix that maps the sample covariance to the identity."""

    centre: np.ndarray
    whitening: np.ndarray

    @staticmethod
    def of(factor: Factor) -> Ellipsoid:
        if not factor.has_full_rank:
            raise SingularCovarianceError(
                f"The covariance of {factor.n} rows is singular."
            )
        return Ellipsoid(
            factor.r[0, 1:] / factor.r[0, 0],
            np.linalg.inv(factor.r[1:, 1:] / math.sqrt(factor.n)).T,
        )

    def is_smaller_than(self, other: Ellipsoid) -> bool:
        return (
            2
            * np.log(
                np.abs(self.whitening.diagonal() / other.whitening.diagonal())
            ).sum()
            > _SETTLED
        )

    def squared_distance(self, columns: Sequence[str]) -> Column:
        offsets = [
            f"({quoted(name)} - {literal(mean)})"
            for name, mean in zip(columns, self.centre)
        ]
        rows = (
            zip(weights[: axis + 1], offsets)
            for axis, weights in enumerate(self.whitening)
        )
        axes = (
            " + ".join(f"{literal(weight)} * {offset}" for weight, offset in row)
            for row in rows
        )
        return nanvl(
            expr(" + ".join(f"pow({axis}, 2)" for axis in axes)), lit(math.inf)
        )

    def distances(self, block: np.ndarray) -> np.ndarray:
        """Return Mahalanobis distances. Sums in a fixed order, unlike a matrix product, so equal rows tie exactly."""
        offsets = block - self.centre[:, None]
        return np.sqrt(
            sum(
                sum(map(np.multiply, weights, offsets)) ** 2
                for weights in self.whitening
            )
        )

    def safe_range(
        self, previous: Ellipsoid, inner: float, outer: float
    ) -> tuple[float, float]:
        """Return distance bounds such that rows within `inner` of `previous` fall below and beyond `outer` above."""
        singular_values = np.linalg.svd(
            self.whitening @ np.linalg.inv(previous.whitening), compute_uv=False
        )
        shift = np.linalg.norm(self.whitening @ (previous.centre - self.centre))
        return singular_values[0] * inner + shift, singular_values[-1] * outer - shift


class _CoreSubset(NamedTuple):
    """The rows whose (squared distance from `chosen_by`, key) is at most `last`, and the ellipsoid fitted to them."""

    chosen_by: Ellipsoid
    last: tuple[float, int]
    ellipsoid: Ellipsoid


def robust_distances(
    df: DataFrame, key: str, columns: Sequence[str], median: float
) -> DataFrame:
    """Return `(key, in_core, distance_sq)` for each row with finite `columns`. `key` must be a unique integer.

    The core is the subset of `(n + len(columns) + 1) // 2` rows that the C-steps converge to when initialised from all
    rows, with ties broken by the lower key. `distance_sq` is the squared Mahalanobis distance from the core, scaled to
    the given median. The result is empty if any intermediate covariance is singular, or if there are fewer than
    `2 * (len(columns) + 1)` rows.
    """
    names = tuple(f"value_{index}" for index in range(len(columns)))
    value_exprs = (
        f"coalesce(double({quoted(column)}), 0) AS {name}"
        for column, name in zip(columns, names)
    )
    finite_df = df.filter(is_finite(*columns)).selectExpr(
        f"bigint({quoted(key)}) AS key", *value_exprs
    )
    try:
        core = _run_concentration_steps(finite_df, Design(names[:-1], names[-1]))
    except SingularCovarianceError as exc:
        logger.warning("No robust distances: %s", exc)
        return finite_df.limit(0).selectExpr(
            f"key AS {quoted(key)}", "false AS in_core", "0D AS distance_sq"
        )
    sort_key = struct(core.chosen_by.squared_distance(names), col("key"))
    flagged_df = finite_df.withColumn(
        "in_core", sort_key <= struct(lit(core.last[0]), lit(core.last[1]).cast("long"))
    )
    distances_df = _with_distance(flagged_df, core.ellipsoid, names)
    ((observed_median,),) = column_quantiles(distances_df, ["distance"], [0.5])
    scaled_distance = col("distance") / observed_median * median
    return distances_df.select(
        col("key").alias(key), "in_core", scaled_distance.alias("distance_sq")
    )


def _with_distance(
    df: DataFrame, ellipsoid: Ellipsoid, names: Sequence[str]
) -> DataFrame:
    return df.select(
        "*", projection_barrier(ellipsoid.squared_distance(names).alias("distance"))
    )


def _run_concentration_steps(df: DataFrame, design: Design) -> _CoreSubset:
    total_factor = design.summarizer.total(df)
    n, n_columns = total_factor.n, len(design.columns)
    if n < 2 * (n_columns + 1):
        raise SingularCovarianceError(f"{n} rows are too few for {n_columns} columns.")
    current = Ellipsoid.of(total_factor)
    while True:
        band = _CutoffBand.fetch(
            _with_distance(df, current, design.columns),
            design,
            (n + n_columns + 1) // 2,
            n // 8,
        )
        fitted, cutoff_index = band.step(band.squared_distances)
        if not fitted.is_smaller_than(current):
            return _CoreSubset(
                current,
                (float(band.squared_distances[cutoff_index]), band.keys[cutoff_index]),
                fitted,
            )
        current = band.carry_on(current, fitted)


@dataclass(frozen=True, eq=False)
class _CutoffBand:
    """Rows near the cutoff, sorted by key. The core is `wanted` of these plus the rows summarised in `nearer`."""

    design: Design
    nearer: list[Factor]
    wanted: int
    keys: list[int]
    values: np.ndarray
    squared_distances: np.ndarray

    @staticmethod
    def fetch(
        distances_df: DataFrame, design: Design, size: int, reach: int
    ) -> _CutoffBand:
        below_band, in_band = _build_band_filters(
            distances_df, size, min(reach, BAND_ROWS)
        )
        summarizer = Summarizer(
            (*design.columns, "distance"),
            lambda block: design.factor(block[:-1]),
            Factor,
        )
        inner_factors, keys, block = summarizer.collect_apart(
            distances_df.filter(below_band | in_band), when(below_band, 0), col("key")
        )
        n_remaining = size - sum(factor.n for factor in inner_factors.values())
        return _CutoffBand(
            design,
            list(inner_factors.values()),
            n_remaining,
            keys,
            block[:-1],
            block[-1],
        )

    def step(self, distances: np.ndarray) -> tuple[Ellipsoid, int]:
        """Run one C-step on the band's `distances`. Return the new ellipsoid and the index of the last selected row."""
        selected = np.argsort(distances, kind="stable")[: self.wanted]
        core = Factor.merge(
            [*self.nearer, self.design.factor(self.values[:, np.sort(selected)])]
        )
        return Ellipsoid.of(core), selected[-1]

    def carry_on(self, reference: Ellipsoid, current: Ellipsoid) -> Ellipsoid:
        """Run C-steps on the driver while they are guaranteed to match C-steps on the full dataset."""
        inner, outer = np.sqrt(
            [self.squared_distances.min(), self.squared_distances.max()]
        )
        while True:
            distances, (low, high) = current.distances(self.values), current.safe_range(
                reference, inner, outer
            )
            if (
                not low
                < np.partition(distances, self.wanted - 1)[self.wanted - 1]
                < high
            ):
                return current
            fitted, _ = self.step(distances)
            if not fitted.is_smaller_than(current):
                return current
            current = fitted


def _build_band_filters(
    distances_df: DataFrame, rank: int, reach: int
) -> tuple[Column, Column]:
    """Return filter conditions for the rows below and the rows inside a band around `rank`.

    The histogram cell containing the rank is subdivided until it is small enough: first by distance, then by key once
    all its distances are equal.
    """
    below_band = lit(False)
    in_band = lit(True)
    n_below = 0
    split_col, cell = "distance", floor(log1p("distance") * 256)
    range_exprs = [
        expr(f"array(min({name}), max({name})) AS {name}")
        for name in ("distance", "key")
    ]
    while True:
        histogram_df = (
            distances_df.filter(in_band)
            .groupBy(cell)
            .agg(count("*").alias("size"), *range_exprs)
        )
        cells = sorted(histogram_df.collect(), key=lambda row: row[split_col])
        ends = n_below + np.cumsum([row.size for row in cells])
        starts = np.append(n_below, ends[:-1])
        middle = ends.searchsorted(rank)
        within_limit = cells[middle].size <= BAND_ROWS
        selected = [
            middle,
            *np.flatnonzero(
                within_limit & (starts >= rank - reach) & (ends <= rank + reach)
            ),
        ]
        low = cells[min(selected)][split_col][0]
        high = cells[max(selected)][split_col][1]
        n_below = starts[min(selected)]
        below_band |= in_band & (col(split_col) < low)
        in_band &= col(split_col).between(low, high)
        if within_limit:
            return below_band, in_band
        if split_col == "distance" and low < high:
            cell = floor((col(split_col) - low) / (high - low) * 2**_CELL_BITS)
        else:
            min_key, max_key = cells[middle].key
            split_col, cell = "key", shiftright(
                "key", max((max_key - min_key).bit_length() - _CELL_BITS, 0)
            )
