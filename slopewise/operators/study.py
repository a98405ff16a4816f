"""Fit models of every degree on one holdout split. Once the split is computed, all fits share one pass over the data."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from slopewise.functions.numeric import is_finite
from slopewise.model import Model, monomials
from slopewise.operators.least_squares import Design, Factor
from slopewise.operators.split import SEED, TEST_SHARE, Holdout

logger = logging.getLogger(__name__)

# Fits models from a regression factor and returns them keyed by an integer label, such as the degree.
Fitter = Callable[[Factor], dict[int, Model]]


@dataclass(frozen=True)
class Fold:
    """A cross-validation fold covering row positions `[start, stop)` in a training set that begins at `first`."""

    first: int
    start: int
    stop: int

    @property
    def size(self) -> int:
        return self.stop - self.start

    def end_of_others(self, n_rows: int) -> int:
        """Return the exclusive end position of the first `n_rows` training rows outside this fold."""
        end = self.first + n_rows
        return end if end <= self.start else end + self.size


class SplitBoundaries(NamedTuple):
    """The folds, the learning curve training sizes, and the row boundaries for both and for the train/test split."""

    folds: list[Fold]
    curve_sizes: list[int]
    edges: list[int]

    @staticmethod
    def of(holdout: Holdout, n_folds: int, curve_points: int) -> SplitBoundaries:
        fold_edges = holdout.fold_edges(n_folds)
        folds = [
            Fold(holdout.n_test, start, stop)
            for start, stop in zip(fold_edges, fold_edges[1:])
        ]
        max_train_size = holdout.n_train - folds[0].size
        steps = range(1, curve_points + 1) if max_train_size else ()
        curve_sizes = sorted(
            {max(1, step * max_train_size // curve_points) for step in steps}
        )
        curve_edges = [
            fold.end_of_others(size) for fold in folds for size in curve_sizes
        ]
        return SplitBoundaries(
            folds, curve_sizes, sorted({0, *fold_edges, *curve_edges})
        )


@dataclass(frozen=True)
class Segments:
    """Regression factors for the ordered rows split at `edges`, keyed by segment index."""

    design: Design
    edges: list[int]
    factors: dict[int, Factor]
    _spans: dict[tuple[int, int], Factor] = field(default_factory=dict, init=False)

    def between(self, start: int, stop: int) -> Factor:
        """Return the factor for the rows between two edges, extending the longest cached span with the same start."""
        if start == stop:
            return self.design.summarizer.empty()
        if (start, stop) not in self._spans:
            cached_stop = max(
                (end for begin, end in self._spans if begin == start and end < stop),
                default=start,
            )
            remaining = [
                self.factors[index]
                for index in range(
                    self.edges.index(cached_stop), self.edges.index(stop)
                )
            ]
            self._spans[start, stop] = Factor.merge(
                [self._spans[start, cached_stop], *remaining]
                if cached_stop > start
                else remaining
            )
        return self._spans[start, stop]

    def outside(self, fold: Fold, n_rows: int) -> Factor:
        """Return the factor for the first `n_rows` training rows outside `fold`."""
        end = fold.end_of_others(n_rows)
        if end <= fold.start:
            return self.between(fold.first, end)
        return Factor.merge(
            [self.between(fold.first, fold.start), self.between(fold.stop, end)]
        )


def _fit_degrees(design: Design, unit_free: bool, rows: Factor) -> dict[int, Model]:
    return {
        degree: rows.fit(monomials(design.features, degree), unit_free=unit_free)
        for degree in design.degrees
    }


class Study:
    """A train/test split of a labelled table's complete rows, summarised for fitting and scoring.

    The ordered rows are segmented at the boundaries of the train/test split, the `folds` and the
    `curve_points` training sizes, and one factor is computed per segment. Later fits and scores merge
    these factors without rescanning the data. Set `unit_free` when the features are not on a common
    scale. The remaining options are passed to `Holdout`.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        design: Design,
        *,
        folds: int = 1,
        curve_points: int = 0,
        unit_free: bool = False,
        test_share: float = TEST_SHARE,
        seed: int = SEED,
        order: str | None = None,
    ) -> None:
        self.spark = df.sparkSession
        self.design = design
        self.fit_degrees: Fitter = partial(_fit_degrees, design, unit_free)
        self.holdout = holdout = Holdout(
            df.filter(is_finite(*design.columns)), key, test_share, seed, order
        )
        logger.info(
            "Split into %d training and %d test rows", holdout.n_train, holdout.n_test
        )

        self.folds, self.curve_sizes, edges = SplitBoundaries.of(
            holdout, folds, curve_points
        )
        self.pieces = Segments(
            design, edges, holdout.summarize(design.summarizer, edges[1:-1])
        )

    @property
    def test(self) -> Factor:
        return self.pieces.between(0, self.holdout.n_test)

    @property
    def train(self) -> Factor:
        return self.pieces.between(self.holdout.n_test, self.holdout.n)

    @cached_property
    def models(self) -> dict[int, Model]:
        """The models fitted on the full training set, keyed by degree."""
        return self.fit_degrees(self.train)

    @cached_property
    def best_degree(self) -> int | None:
        """The degree with the highest test R² (lowest degree on ties), or None if test R² is undefined."""
        scores = {
            degree: self.test.score(model).r2 for degree, model in self.models.items()
        }
        return None if None in scores.values() else max(scores, key=scores.get)

    @property
    def best_model(self) -> Model:
        """The model for `best_degree`, falling back to the linear model if the test set is too small to score."""
        return self.models[self.best_degree or 1]
