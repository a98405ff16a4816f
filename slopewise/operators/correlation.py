"""Pearson correlations and simple regressions over pairwise-complete rows.

All pairs are computed in one pass without shuffling rows. The moments are computed with NumPy inside the
tasks: as SQL aggregates, 66 pairs with their own counts, means and ranges take several times as long.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, signum

from slopewise.functions.columns import holds
from slopewise.functions.numeric import is_finite
from slopewise.operators.profile import name_variables, to_long
from slopewise.operators.summaries import Summarizer
from slopewise.sources.tables import local_table

# Minimum absolute correlation for two features to be considered collinear.
COLLINEARITY_THRESHOLD = 0.70

# Number of top features to select by absolute and by signed correlation with the target.
TOP_N_STRONGEST = 6
TOP_N_HIGHEST = 3

# Correlations equal to this many decimal places differ only by rounding error and are ranked as ties.
_TIE_DECIMALS = 12


@dataclass(frozen=True)
class PairMoments:
    """Moments of two columns over the `n` rows where both are finite. Sums of squares and products are mean-centred."""

    col_a: str
    col_b: str
    n: int = 0
    mean_a: float | None = None
    mean_b: float | None = None
    squares_a: float = 0.0
    squares_b: float = 0.0
    products: float = 0.0
    min_a: float | None = None
    max_a: float | None = None
    min_b: float | None = None
    max_b: float | None = None

    @staticmethod
    def of(col_a: str, col_b: str, a: np.ndarray, b: np.ndarray) -> PairMoments:
        if len(a) == 0:
            return PairMoments(col_a, col_b)
        mean_a, mean_b = a.mean(), b.mean()
        da, db = a - mean_a, b - mean_b
        stats = (
            mean_a,
            mean_b,
            da @ da,
            db @ db,
            da @ db,
            a.min(),
            a.max(),
            b.min(),
            b.max(),
        )
        return PairMoments(col_a, col_b, len(a), *map(float, stats))

    @staticmethod
    def merge(parts: Sequence[PairMoments]) -> PairMoments:
        """Merge partial moments by adding the within-group and between-group variation."""
        non_empty = [part for part in parts if part.n]
        if not non_empty:
            return parts[0]
        n = sum(part.n for part in non_empty)
        mean_a = sum(part.n * part.mean_a for part in non_empty) / n
        mean_b = sum(part.n * part.mean_b for part in non_empty) / n
        mean_deltas = [
            (part, part.mean_a - mean_a, part.mean_b - mean_b) for part in non_empty
        ]
        return PairMoments(
            col_a=parts[0].col_a,
            col_b=parts[0].col_b,
            n=n,
            mean_a=mean_a,
            mean_b=mean_b,
            squares_a=sum(
                part.squares_a + part.n * da * da for part, da, _ in mean_deltas
            ),
            squares_b=sum(
                part.squares_b + part.n * db * db for part, _, db in mean_deltas
            ),
            products=sum(
                part.products + part.n * da * db for part, da, db in mean_deltas
            ),
            min_a=min(part.min_a for part in non_empty),
            max_a=max(part.max_a for part in non_empty),
            min_b=min(part.min_b for part in non_empty),
            max_b=max(part.max_b for part in non_empty),
        )

    @property
    def _both_vary(self) -> bool:
        return self.min_a != self.max_a and self.min_b != self.max_b

    @property
    def covariance(self) -> float | None:
        if self.n < 2:
            return None
        return self.products / (self.n - 1) if self._both_vary else 0.0

    @property
    def r(self) -> float | None:
        """The Pearson correlation, or None if there are fewer than two rows or either column is constant."""
        if not (self._both_vary and self.squares_a and self.squares_b):
            return None
        return float(
            np.clip(self.slope * math.sqrt(self.squares_a / self.squares_b), -1.0, 1.0)
        )

    @property
    def slope(self) -> float:
        """The slope of the least-squares line of `col_b` on `col_a`."""
        return self.products / self.squares_a

    @property
    def intercept(self) -> float:
        return self.mean_b - self.slope * self.mean_a


@dataclass(frozen=True)
class _PairSummary:
    """Moments of several column pairs over the same rows."""

    pairs: list[PairMoments]

    @staticmethod
    def merge(summaries: Sequence[_PairSummary]) -> _PairSummary:
        return _PairSummary(
            [
                PairMoments.merge(parts)
                for parts in zip(*(summary.pairs for summary in summaries))
            ]
        )

    def pack(self) -> list[tuple]:
        return [astuple(pair) for pair in self.pairs]

    @staticmethod
    def unpack(packed: list[tuple]) -> _PairSummary:
        return _PairSummary([PairMoments(*fields) for fields in packed])


def _summarize(
    columns: Sequence[str], pairs: Sequence[tuple[str, str]], block: np.ndarray
) -> _PairSummary:
    values = dict(zip(columns, block))
    finite_masks = dict(zip(columns, np.isfinite(block)))
    moments = []
    for a, b in pairs:
        both_finite = finite_masks[a] & finite_masks[b]
        moments.append(
            PairMoments.of(a, b, values[a][both_finite], values[b][both_finite])
        )
    return _PairSummary(moments)


def _summarizer(pairs: list[tuple[str, str]]) -> Summarizer[_PairSummary]:
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    return Summarizer(columns, partial(_summarize, columns, pairs), _PairSummary)


def compute_pair_moments(
    df: DataFrame, pairs: Iterable[tuple[str, str]]
) -> list[PairMoments]:
    """Compute the moments of each column pair, in input order."""
    return _summarizer(list(pairs)).total(df).pairs


def compute_pair_moments_by_key(
    df: DataFrame, pairs: Iterable[tuple[str, str]], key: Column
) -> dict[int, list[PairMoments]]:
    """Compute pair moments grouped by a low-cardinality integer key, in one pass."""
    return {
        key_value: summary.pairs
        for key_value, summary in _summarizer(list(pairs)).collect(df, key).items()
    }


@dataclass(frozen=True)
class Correlations:
    """Pairwise moments of the features and target, and tables derived from them. Ties go to the earlier feature."""

    spark: SparkSession
    features: Sequence[str]
    target: str
    pairs: dict[tuple[str, str], PairMoments]

    @staticmethod
    def of(
        df: DataFrame,
        features: Sequence[str],
        target: str,
        *,
        target_only: bool = False,
    ) -> Correlations:
        """Compute moments for all pairs, or only for feature-target pairs if `target_only` is set."""
        all_pairs = combinations_with_replacement([*features, target], 2)
        moments = compute_pair_moments(
            df, [(name, target) for name in features] if target_only else all_pairs
        )
        return Correlations(
            df.sparkSession,
            features,
            target,
            {(pair.col_a, pair.col_b): pair for pair in moments},
        )

    def matrix(self) -> DataFrame:
        """Return one row per ordered pair. `in_lower` flags the strict lower triangle shown in a heat map."""
        rows = [
            (pair.col_a, pair.col_b, pair.n, pair.r, False)
            for pair in self.pairs.values()
        ]
        lower_triangle = [(b, a, n, r, True) for a, b, n, r, _ in rows if a != b]
        schema = "col_a string, col_b string, n bigint, r double, in_lower boolean"
        return local_table(self.spark, rows + lower_triangle, schema)

    def extents(self) -> DataFrame:
        """Return the count, mean and range of each non-empty variable, taken from the matrix diagonal."""
        diagonal = [
            pair for pair in self.pairs.values() if pair.col_a == pair.col_b and pair.n
        ]
        rows = [
            (pair.col_a, pair.n, pair.mean_a, pair.min_a, pair.max_a)
            for pair in diagonal
        ]
        return local_table(
            self.spark,
            rows,
            "variable string, n bigint, mean double, min double, max double",
        )

    def collinear_pairs(self, threshold: float = COLLINEARITY_THRESHOLD) -> DataFrame:
        """Return the feature pairs whose absolute correlation is at least `threshold`."""
        pairs = (self.pairs[names] for names in combinations(self.features, 2))
        rows = [
            (p.col_a, p.col_b, p.n, p.r)
            for p in pairs
            if p.r is not None and abs(p.r) >= threshold
        ]
        return local_table(
            self.spark, rows, "col_a string, col_b string, n bigint, r double"
        )

    def strongest(self, top_n: int | None = None) -> list[PairMoments]:
        """Return the feature-target pairs with a defined correlation, sorted by descending absolute correlation."""
        return sorted(
            self._with_target(), key=lambda pair: -round(abs(pair.r), _TIE_DECIMALS)
        )[:top_n]

    def target_ranking(self) -> DataFrame:
        """Rank each feature's target correlation by signed value, by absolute value and among negative correlations."""
        signed_ranks = _ranks_by_feature(
            sorted(self._with_target(), key=lambda pair: -round(pair.r, _TIE_DECIMALS))
        )
        abs_ranks = _ranks_by_feature(self.strongest())
        negative_ranks = _ranks_by_feature(
            pair for pair in self.strongest() if pair.r < 0
        )
        rows = [
            (
                name,
                self.pairs[name, self.target].r,
                signed_ranks.get(name),
                abs_ranks.get(name),
                negative_ranks.get(name),
            )
            for name in self.features
        ]
        schema = (
            "feature string, r double, signed_rank int, abs_rank int, negative_rank int"
        )
        return local_table(self.spark, rows, schema).select(
            "feature",
            "r",
            signum("r").cast("int").alias("sign"),
            "signed_rank",
            "abs_rank",
            "negative_rank",
            holds(col("signed_rank") <= TOP_N_HIGHEST).alias(f"is_top{TOP_N_HIGHEST}"),
            holds(col("abs_rank") <= TOP_N_STRONGEST).alias(f"is_top{TOP_N_STRONGEST}"),
        )

    def trend_lines(
        self, top_n: int = TOP_N_STRONGEST, n_points: int = 100
    ) -> DataFrame:
        """Evaluate the target's least-squares line over the range of each of the most correlated features."""
        rows = [
            (
                pair.col_a,
                index,
                pair.r,
                pair.slope,
                pair.intercept,
                x,
                pair.intercept + pair.slope * x,
            )
            for pair in self.strongest(top_n)
            for index, x in enumerate(np.linspace(pair.min_a, pair.max_a, n_points))
        ]
        schema = "feature string, point int, r double, slope double, intercept double, x double, y_hat double"
        return local_table(self.spark, rows, schema)

    def _with_target(self) -> list[PairMoments]:
        pairs = (self.pairs[name, self.target] for name in self.features)
        return [pair for pair in pairs if pair.r is not None]


def _ranks_by_feature(pairs: Iterable[PairMoments]) -> dict[str, int]:
    return {pair.col_a: rank for rank, pair in enumerate(pairs, start=1)}


def top_feature_points(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    top_n: int = TOP_N_STRONGEST,
) -> DataFrame:
    """Return all finite `(x, y)` points for the `top_n` features most correlated with the target."""
    top_features = [
        pair.col_a
        for pair in Correlations.of(df, features, target, target_only=True).strongest(
            top_n
        )
    ]
    long_df = to_long(
        df.filter(is_finite(target) & lit(bool(top_features))),
        top_features or features,
        [key, target],
    )
    points_df = name_variables(
        long_df.dropna(subset="value"), top_features or features, "feature"
    )
    return points_df.select(
        "feature", key, col("value").alias("x"), col(target).alias("y")
    )
