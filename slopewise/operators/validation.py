"""Cross-validation and learning curves. Models are refitted from a study's factors, with one Spark task per fold."""

from __future__ import annotations

import statistics
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from slopewise.operators.study import Fitter, Study
from slopewise.sources.tables import local_table

_SCORE_ROW_TYPE = pa.struct(
    {
        "fold": pa.int64(),
        "label": pa.int64(),
        "size": pa.int64(),
        "training": pa.float64(),
        "held_out": pa.float64(),
    }
)


class FoldScores(NamedTuple):
    """Per-fold training and validation R² for one model. Undefined scores are None."""

    training: list[float | None]
    held_out: list[float | None]


def mean_and_std(scores: Sequence[float | None]) -> tuple[float | None, float | None]:
    """Return the unweighted mean and population standard deviation, or `(None, None)` if any score is None."""
    return (
        (None, None)
        if None in scores
        else (statistics.fmean(scores), statistics.pstdev(scores))
    )


def _refit(
    study: Study, fit: Fitter, train_sizes: Sequence[int]
) -> dict[tuple[int, int], FoldScores]:
    """Refit the models for each fold and training size, and return their scores keyed by `(label, size)`.

    Each training size is capped at the number of training rows outside the fold. Tasks receive the study's
    factors, whose size depends on the number of terms and segments but not on the row count.
    """
    segments = study.pieces
    folds = study.folds
    n_train = study.holdout.n_train

    def score_fold(fold_index: int) -> Iterator[tuple]:
        fold = folds[fold_index]
        val_factor = segments.between(fold.start, fold.stop)
        for size in train_sizes:
            train_factor = segments.outside(fold, min(size, n_train - fold.size))
            models = fit(train_factor) if train_factor.n else {}
            for label, model in models.items():
                yield fold_index, label, size, train_factor.score(
                    model
                ).r2, val_factor.score(model).r2

    def score_folds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            row
            for batch in batches
            for fold_index in batch["id"].to_pylist()
            for row in score_fold(fold_index)
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _SCORE_ROW_TYPE))

    scores = defaultdict(lambda: FoldScores([None] * len(folds), [None] * len(folds)))
    if len(folds) > 1:
        folds_df = study.spark.range(0, len(folds), numPartitions=len(folds))
        for row in folds_df.mapInArrow(
            score_folds, from_arrow_type(_SCORE_ROW_TYPE)
        ).collect():
            scores[row.label, row.size].training[row.fold] = row.training
            scores[row.label, row.size].held_out[row.fold] = row.held_out
    return scores


def fold_scores(
    study: Study, fit: Fitter, labels: Iterable[int]
) -> dict[int, list[float | None]]:
    """Return the validation R² on each fold after fitting on the other folds, keyed by model label."""
    scores = _refit(study, fit, [study.holdout.n_train])
    return {label: scores[label, study.holdout.n_train].held_out for label in labels}


def cross_validate(study: Study) -> DataFrame:
    """Return the validation R² for each degree and fold, with the mean and standard deviation across folds."""
    rows = [
        (degree, fold_index, fold.size, scores[fold_index], *mean_and_std(scores))
        for degree, scores in fold_scores(
            study, study.fit_degrees, study.design.degrees
        ).items()
        for fold_index, fold in enumerate(study.folds)
    ]
    schema = (
        "degree int, fold int, n_rows bigint, r2 double, cv_mean double, cv_std double"
    )
    return local_table(study.spark, rows, schema)


def learning_curve(study: Study) -> DataFrame:
    """Return training and validation R², aggregated across folds, for each degree and training size."""
    scores = _refit(study, study.fit_degrees, study.curve_sizes)
    rows = [
        (degree, size, *mean_and_std(train_scores), *mean_and_std(val_scores))
        for (degree, size), (train_scores, val_scores) in sorted(scores.items())
    ]
    schema = "degree int, train_size bigint, train_mean double, train_std double, val_mean double, val_std double"
    return local_table(study.spark, rows, schema)
