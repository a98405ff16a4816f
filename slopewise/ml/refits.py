"""Share computation across refits of one pipeline on overlapping row sets.

Each model is the same as if it were fitted on its own rows alone. Stages are matched by exact type because a subclass
may override fitting. Any other estimator is fitted from scratch.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from slopewise.functions.columns import all_of, holds, literal, quoted
from slopewise.ml.preparation import (
    CorrelationSelector,
    IQRClipper,
    IQRClipperModel,
    NumericAssembler,
)
from slopewise.ml.regression import LeastSquares, MonomialExpander
from slopewise.operators.least_squares import Score
from slopewise.operators.order_statistics import RowSets

# These stages preserve every row and its label, and transform each row deterministically.
_DETERMINISTIC_STAGES = {
    NumericAssembler,
    CorrelationSelector,
    IQRClipper,
    IQRClipperModel,
    MonomialExpander,
}


class Refit(NamedTuple):
    """An estimator for one row set. Exclude rows matching `counted` when fitting, as they are already aggregated."""

    estimator: Estimator
    counted: Column


def prepare_refits(
    estimator: Estimator, df: DataFrame, row_sets: RowSets, full_folds: RowSets
) -> list[Refit]:
    """Return a `Refit` for each row set. `full_folds` lists the folds fully contained in each set.

    If the pipeline starts with clipping, the bounds of all sets are computed in shared passes. Most rows fall within
    all of these bounds and are identical in every refit, so least squares aggregates them only once, grouped by fold.
    """
    types = _stage_types(estimator)
    if not row_sets.members or types[:2] != [NumericAssembler, IQRClipper]:
        return [Refit(estimator.copy(), lit(False)) for _ in row_sets.members]
    assembler, clip_estimator, *rest = estimator.getStages()
    clippers = clip_estimator.fit_sets(assembler.transform(df), row_sets)
    if types[2:] != [MonomialExpander, LeastSquares]:
        return [
            Refit(Pipeline(stages=[assembler, clipper, *rest]).copy(), lit(False))
            for clipper in clippers
        ]
    expander, regressor = rest
    within_bounds = _inside_all_fences(assembler.getInputCols(), clippers)
    shared_df = PipelineModel([assembler, clippers[0], expander]).transform(
        df.filter(within_bounds)
    )
    fold = expr(full_folds.piece)
    return [
        Refit(
            Pipeline(stages=[assembler, clipper, expander, preloaded]),
            within_bounds & fold.isin(folds),
        )
        for clipper, preloaded, folds in zip(
            clippers, regressor.started_on(shared_df, full_folds), full_folds.members
        )
    ]


def training_score(
    estimator: Estimator, model: Transformer, label: str
) -> Score | None:
    """Return the score recorded while fitting `model` if re-scoring against `label` would match it, else None."""
    types = _stage_types(estimator)
    if types[-1:] != [LeastSquares] or not _DETERMINISTIC_STAGES.issuperset(types[:-1]):
        return None
    regressor = model.stages[-1]
    return (
        regressor.training_score
        if (regressor.getLabelCol(), regressor.getPredictionCol())
        == (label, "prediction")
        else None
    )


def _stage_types(estimator: Estimator) -> list[type]:
    return (
        [type(stage) for stage in estimator.getStages()]
        if type(estimator) is Pipeline
        else []
    )


def _inside_all_fences(
    columns: Sequence[str], clippers: Sequence[IQRClipperModel]
) -> Column:
    lows = np.max(
        [clipper.getOrDefault("lows") for clipper in clippers], axis=0
    ).tolist()
    highs = np.min(
        [clipper.getOrDefault("highs") for clipper in clippers], axis=0
    ).tolist()
    column_bounds = zip(map(quoted, columns), map(literal, lows), map(literal, highs))
    return holds(
        all_of(
            f"double({name}) >= {low} AND double({name}) <= {high}"
            for name, low, high in column_bounds
        )
    )
