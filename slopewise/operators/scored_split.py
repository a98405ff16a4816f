"""Test residuals and mean absolute errors, computed in a single scoring pass over the labelled table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, when

from slopewise.functions.columns import projection_barrier, labelled_structs
from slopewise.functions.polynomial import predictions
from slopewise.operators.split import HASH
from slopewise.operators.study import Study
from slopewise.sources.workspace import materialize


class ScoredSplit:
    """A study's rows, scored by its models. Test rows are stored individually; training rows are aggregated into one row."""

    def __init__(self, study: Study) -> None:
        self._holdout = holdout = study.holdout
        self._degrees = list(study.models)
        scored = holdout.rows.select(
            *(
                when(holdout.is_test, col(name)).alias(name)
                for name in (holdout.key, HASH)
            ),
            col(study.design.target).cast("double").alias("actual"),
            projection_barrier(
                predictions(list(study.models.values())).alias("_predicted")
            ),
        )
        agg_exprs = ["max(actual) AS actual"]
        for index, degree in enumerate(self._degrees):
            agg_exprs += [
                f"max(_predicted[{index}]) AS _p{degree}",
                f"avg(abs(actual - _predicted[{index}])) AS _e{degree}",
            ]
        self._stored = materialize(
            scored.groupBy(holdout.key, HASH).agg(*map(expr, agg_exprs))
        )

    def test_residuals(self) -> DataFrame:
        """Return `obs_index`, `actual`, `prediction` and `residual` for each `degree` and test row."""
        indexed = self._holdout.numbered(
            self._stored.filter(col(HASH).isNotNull()), "obs_index"
        )
        fields = {
            degree: [f"_p{degree} AS prediction", f"actual - _p{degree} AS residual"]
            for degree in self._degrees
        }
        unpivoted = indexed.select("*", inline(labelled_structs("degree", fields)))
        return unpivoted.select(
            "degree", self._holdout.key, "obs_index", "actual", "prediction", "residual"
        )

    def absolute_errors(self) -> DataFrame:
        """Return `mae_train` and `mae_test` for each degree."""
        fields = {degree: [f"_e{degree} AS error"] for degree in self._degrees}
        unpivoted = self._stored.select(
            col(HASH).isNull().alias("is_train"),
            inline(labelled_structs("degree", fields)),
        )
        return unpivoted.groupBy("degree").agg(
            expr("avg(error) FILTER (WHERE is_train) AS mae_train"),
            expr("avg(error) FILTER (WHERE NOT is_train) AS mae_test"),
        )
