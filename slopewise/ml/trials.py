"""Holdout metrics, cross-validation and learning curves for any unfitted Spark ML estimator.

The split and folds match those of a `Study`, so the metrics are comparable. A study derives all its fits from a single
pass, which only works for ordinary least squares. Here every stage is refitted on each subset, several concurrently.
During fitting, rows are cached in columnar format and sorted by segment, so scans can skip irrelevant batches.
Work shared between refits is computed once, and predictions are only computed for reported metrics.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import partial, reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

from pyspark.ml import Estimator, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from slopewise.functions.aggregates import r2_score, rmse
from slopewise.functions.columns import quoted
from slopewise.functions.numeric import is_finite
from slopewise.ml.refits import Refit, prepare_refits, training_score
from slopewise.operators.evaluation import is_overfit
from slopewise.operators.order_statistics import RowSets
from slopewise.operators.split import FOLDS, HASH, SEED, TEST_SHARE, Holdout
from slopewise.operators.study import SplitBoundaries, Fold
from slopewise.operators.validation import mean_and_std
from slopewise.session import run_concurrently
from slopewise.sources.tables import local_table
from slopewise.sources.workspace import materialize

CONCURRENT_FITS = 8

_SEGMENT_COLUMN = "_piece"

# A subset of the materialized rows, as ranges of row positions.
_Subset = tuple[range, ...]

# A training subset and the subset to evaluate the fitted model on.
_SubsetPair = tuple[_Subset, _Subset]


class FitMetrics(NamedTuple):
    r2: float | None = None
    rmse: float | None = None


class Comparison(NamedTuple):
    """Metrics and flags per estimator (`scores`), and metrics per estimator and fold (`folds`)."""

    scores: DataFrame
    folds: DataFrame


def _get_fold_subsets(fold: Fold, train_size: int) -> _SubsetPair:
    """Return the first `train_size` training rows outside the fold, and the fold's own rows."""
    end = fold.end_of_others(train_size)
    return (range(fold.first, min(end, fold.start)), range(fold.stop, end)), (
        range(fold.start, fold.stop),
    )


def _subset_size(subset: _Subset) -> int:
    return sum(map(len, subset))


def _find_covered_segments(subset: _Subset, edges: Sequence[int]) -> list[int]:
    """Return the indices of the segments between adjacent edges that lie entirely within the subset."""
    return [
        index
        for index, (start, stop) in enumerate(pairwise(edges))
        if any(rows.start <= start and stop <= rows.stop for rows in subset)
    ]


@contextmanager
def _cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame (spilling to disk) and unpersist it on exit, unless it was already cached."""
    if df.storageLevel.useMemory or df.storageLevel.useDisk:
        yield df
        return
    df.persist()
    try:
        df.count()
        yield df
    finally:
        df.unpersist()


class Experiment:
    """Rows with finite `features` and `target`, split and materialized once to evaluate any number of estimators.

    An estimator receives only its training rows, with all their columns. Its model must preserve the input columns
    and add `prediction`. Metrics are null for any subset in which the model drops a row or has no finite prediction
    for one, since skipping hard rows would inflate its score. The remaining options are the same as for `Study`.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        features: Sequence[str],
        target: str,
        *,
        folds: int = FOLDS,
        curve_points: int = 10,
        test_share: float = TEST_SHARE,
        seed: int = SEED,
    ) -> None:
        self._spark = df.sparkSession
        self._target = target
        with _cached(df.filter(is_finite(*features, target))) as complete_df:
            self.holdout = Holdout(complete_df, key, test_share, seed)
            self._cuts = SplitBoundaries.of(self.holdout, folds, curve_points)
            segmented_df = self.holdout.rows.withColumn(
                _SEGMENT_COLUMN, self.holdout.segment(self._cuts.edges[1:-1])
            )
            # Cache pruning skips whole batches, so sorting has no benefit when all rows fit in one batch.
            if self.holdout.n > int(
                self._spark.conf.get("spark.sql.inMemoryColumnarStorage.batchSize")
            ):
                segmented_df = segmented_df.sortWithinPartitions(_SEGMENT_COLUMN)
            self._rows = materialize(segmented_df.drop(HASH))

    def cached(self) -> AbstractContextManager:
        """Return a context manager that keeps the rows cached across multiple calls."""
        return _cached(self._rows)

    def compare(self, estimators: Mapping[str, Estimator]) -> Comparison:
        """Fit and cross-validate each estimator. The best has the highest test R²; ties go to the first."""
        holdout, folds = self.holdout, self._cuts.folds
        train_set = (range(holdout.n_test, holdout.n),)
        test_set = (range(holdout.n_test),)
        pairs = [(train_set, train_set), (train_set, test_set)]
        pairs += [
            _get_fold_subsets(fold, holdout.n_train - fold.size) for fold in folds
        ]
        metrics_by_fit = self._refit(estimators, pairs)
        results = {
            name: [
                metrics_by_fit[name, fit_set][eval_set] for fit_set, eval_set in pairs
            ]
            for name in estimators
        }
        r2_test = {
            name: test.r2
            for name, (_, test, *_) in results.items()
            if test.r2 is not None
        }
        best_name = max(r2_test, key=r2_test.get, default=None)
        score_rows = []
        fold_rows = []
        for name, (train, test, *fold_metrics) in results.items():
            val_scores = [metrics.r2 for metrics in fold_metrics]
            score_rows.append(
                (
                    name,
                    train.r2,
                    test.r2,
                    test.rmse,
                    *mean_and_std(val_scores),
                    name == best_name,
                )
            )
            fold_rows += [
                (name, index, fold.size, val_scores[index])
                for index, fold in enumerate(folds)
            ]
        metric_cols = ("r2_train", "r2_test", "rmse_test", "cv_mean", "cv_std")
        schema = ", ".join(
            [
                "estimator string",
                *(f"{name} double" for name in metric_cols),
                "is_best boolean",
            ]
        )
        scores_df = local_table(self._spark, score_rows, schema).withColumn(
            "gap", col("r2_train") - col("r2_test")
        )
        return Comparison(
            scores_df.select(
                "estimator",
                *metric_cols,
                is_overfit("gap").alias("is_overfit"),
                "is_best",
            ),
            local_table(
                self._spark,
                fold_rows,
                "estimator string, fold int, n_rows bigint, r2 double",
            ),
        )

    def learning_curves(self, estimators: Mapping[str, Estimator]) -> DataFrame:
        """Return training and validation R² across folds for each estimator and training size."""
        pairs_by_size = {
            size: [_get_fold_subsets(fold, size) for fold in self._cuts.folds]
            for size in self._cuts.curve_sizes
        }
        val_pairs = [pair for pairs in pairs_by_size.values() for pair in pairs]
        metrics_by_fit = self._refit(
            estimators, [*((fit_set, fit_set) for fit_set, _ in val_pairs), *val_pairs]
        )
        rows = []
        for name in estimators:
            for size, pairs in pairs_by_size.items():
                train_scores = [
                    metrics_by_fit[name, fit_set][fit_set].r2 for fit_set, _ in pairs
                ]
                val_scores = [
                    metrics_by_fit[name, fit_set][eval_set].r2
                    for fit_set, eval_set in pairs
                ]
                rows.append(
                    (name, size, *mean_and_std(train_scores), *mean_and_std(val_scores))
                )
        metrics_schema = (
            "train_mean double, train_std double, val_mean double, val_std double"
        )
        return local_table(
            self._spark, rows, f"estimator string, train_size bigint, {metrics_schema}"
        )

    def _holds(self, subset: _Subset) -> Column:
        segment_at = self._cuts.edges.index
        conditions = (
            col(_SEGMENT_COLUMN).between(
                segment_at(rows.start), segment_at(rows.stop) - 1
            )
            for rows in subset
            if rows
        )
        return reduce(or_, conditions, lit(False))

    def _refit(
        self, estimators: Mapping[str, Estimator], pairs: Sequence[_SubsetPair]
    ) -> dict[tuple[str, _Subset], dict[_Subset, FitMetrics]]:
        """Fit each estimator on each training subset and score it on the paired evaluation subsets.

        Pairs with identical training rows share one fit, as do all folds that lie beyond a small training size.
        """
        eval_sets = defaultdict(list)
        for fit_set, eval_set in dict.fromkeys(pairs):
            eval_sets[fit_set].append(eval_set)
        with self.cached():
            tasks = {
                (name, fit_set): partial(
                    self._fit_and_score, refit, fit_set, eval_sets[fit_set]
                )
                for name, estimator in estimators.items()
                for fit_set, refit in zip(
                    eval_sets, self._prepared(estimator, list(eval_sets))
                )
            }
            return dict(
                zip(
                    tasks,
                    run_concurrently(
                        self._spark, *tasks.values(), at_most=CONCURRENT_FITS
                    ),
                )
            )

    def _prepared(
        self, estimator: Estimator, subsets: Sequence[_Subset]
    ) -> list[Refit]:
        edges = self._cuts.edges
        fold_edges = self.holdout.fold_edges(len(self._cuts.folds))
        fold_index_expr = " + ".join(
            f"int({_SEGMENT_COLUMN} >= {edges.index(edge)})" for edge in fold_edges[1:]
        )
        return prepare_refits(
            estimator,
            self._rows.filter(col(_SEGMENT_COLUMN) >= edges.index(self.holdout.n_test)),
            RowSets(
                _SEGMENT_COLUMN,
                [_find_covered_segments(subset, edges) for subset in subsets],
            ),
            RowSets(
                fold_index_expr,
                [_find_covered_segments(subset, fold_edges) for subset in subsets],
            ),
        )

    def _fit_and_score(
        self, refit: Refit, fit_set: _Subset, eval_sets: list[_Subset]
    ) -> dict[_Subset, FitMetrics]:
        """Fit one model and score it on each of `eval_sets`, which must be disjoint."""
        model: Transformer = refit.estimator.fit(
            self._rows.filter(self._holds(fit_set) & ~refit.counted).drop(
                _SEGMENT_COLUMN
            )
        )
        train_metrics = training_score(refit.estimator, model, self._target)
        if train_metrics is None or train_metrics.n != _subset_size(fit_set):
            return self._score(model, eval_sets)
        held_out_sets = [subset for subset in eval_sets if subset != fit_set]
        return {
            fit_set: FitMetrics(train_metrics.r2, train_metrics.rmse)
        } | self._score(model, held_out_sets)

    def _score(
        self, model: Transformer, subsets: list[_Subset]
    ) -> dict[_Subset, FitMetrics]:
        conditions = [self._holds(subset) for subset in subsets]
        eval_cols = {
            "_subset": coalesce(
                *(when(condition, index) for index, condition in enumerate(conditions))
            ),
            "_actual": col(quoted(self._target)).cast("double"),
        }
        predictions_df = model.transform(
            self._rows.filter(reduce(or_, conditions))
            .withColumns(eval_cols)
            .drop(_SEGMENT_COLUMN)
        )
        scores_df = predictions_df.groupBy("_subset").agg(
            count_if(is_finite("prediction")),
            r2_score("_actual", "prediction"),
            rmse("_actual", "prediction"),
        )
        metrics_by_subset = {
            (index, n_finite): FitMetrics(*metrics)
            for index, n_finite, *metrics in scores_df.collect()
        }
        return {
            subset: metrics_by_subset.get((index, _subset_size(subset)), FitMetrics())
            for index, subset in enumerate(subsets)
        }
