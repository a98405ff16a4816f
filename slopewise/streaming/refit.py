"""Incrementally fit a least-squares model on batches of labelled rows, without retaining the rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from slopewise.functions.numeric import is_finite
from slopewise.operators.least_squares import Design, Factor
from slopewise.sources.model_store import ModelStore
from slopewise.sources.snapshots import SnapshotTable
from slopewise.sources.tables import local_table

_STATE_COLUMNS = "n bigint, r array<array<double>>, ranges map<string, array<double>>"


@dataclass(frozen=True)
class IncrementalFit:
    """A fit of `design` on all batches so far. The only state is their merged `Factor`, stored under `folder`."""

    spark: SparkSession
    folder: str
    design: Design

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch's complete rows into the state, unless it is a replay of the last batch, and save the model."""

        def update_state(state_df: DataFrame) -> DataFrame:
            batch_factor = self.design.summarizer.total(
                batch_df.filter(is_finite(*self.design.columns))
            )
            factor = Factor.merge([self._factor_in(state_df), batch_factor])
            return local_table(
                self.spark,
                [(factor.n, factor.r.tolist(), factor.ranges)],
                _STATE_COLUMNS,
            )

        self._state.apply(str(batch_id), update_state)
        # Save even on replay, since the job may have stopped between committing the state and saving the model.
        factor = self._factor_in(self._state.read())
        if factor.n:
            ModelStore(self.spark, self.folder).save(factor.fit())

    def coefficients(self) -> DataFrame:
        """Return each term's current coefficient with the training R², or no rows if there is no data yet."""
        factor = self._factor_in(self._state.read())
        rows = []
        if factor.n:
            model = factor.fit()
            rows = [
                (term, value, factor.n, factor.score(model).r2)
                for term, value in model.named_coefficients()
            ]
        return local_table(
            self.spark,
            rows,
            "term string, coefficient double, n_train bigint, r2_train double",
        )

    @property
    def _state(self) -> SnapshotTable:
        return SnapshotTable(
            f"{self.folder}/factor",
            local_table(self.spark, [], _STATE_COLUMNS),
            remember_all=False,
        )

    def _factor_in(self, state_df: DataFrame) -> Factor:
        row = state_df.filter("n > 0").first()
        if row is None:
            return self.design.summarizer.empty()
        ranges = {name: tuple(bounds) for name, bounds in row.ranges.items()}
        return Factor(
            self.design.terms, self.design.target, row.n, np.array(row.r), ranges
        )
