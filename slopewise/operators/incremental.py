"""Persisted tables that are updated incrementally, one batch at a time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from slopewise.operators.correlation import (
    PairMoments,
    compute_pair_moments,
    compute_pair_moments_by_key,
)
from slopewise.sources.files import RemotePath
from slopewise.sources.reports import write_table
from slopewise.sources.snapshots import SnapshotTable
from slopewise.sources.tables import local_table
from slopewise.sources.workspace import materialize

_RISK_COLUMNS = "patient_id bigint, submitted_at timestamp, form_id bigint, clinic_id bigint, prediccion double, nivel string"
_MOMENT_COLUMNS = (
    "col_a string, col_b string, n bigint, mean_a double, mean_b double, "
    "squares_a double, squares_b double, products double, min_a double, max_a double, min_b double, max_b double, "
    "covariance double, r double"
)


def _latest_forms(df: DataFrame, *by: str) -> DataFrame:
    latest = F.max(
        struct("submitted_at", "form_id", "clinic_id", "prediccion", "nivel")
    ).alias("latest")
    return (
        df.dropna(subset="patient_id")
        .groupBy("patient_id", *by)
        .agg(latest)
        .select("patient_id", "latest.*", *by)
    )


class LatestRisk:
    """A merge-on-read table of each patient's latest scored form, by submission time and then form id.

    Each batch writes only its own patients to a directory under `changes`, and reads select the latest row per patient,
    so late, replayed or out-of-order batches give the same result. Changes are compacted into `compacted` once they
    reach its row count, which keeps total rewrite cost proportional to the rows ingested.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._changes = f"{path}/changes"
        self._compacted = SnapshotTable(
            f"{path}/compacted", local_table(spark, [], _RISK_COLUMNS)
        )

    def merge(self, batch_id: str, scored_df: DataFrame) -> bool:
        """Upsert a batch by patient, skipping it if already committed. Return whether it was applied."""
        if batch_id in self._merged():
            return False
        write_table(self._changes, batch_id, _latest_forms(scored_df))
        self._commit(batch_id)
        return True

    def merge_in_turn(
        self, scored_df: DataFrame, delivery_id: int, period: Column
    ) -> None:
        """Merge one batch per calendar period, oldest first. The forms are read and scored only once."""
        staged_df = materialize(
            _latest_forms(
                scored_df.withColumn("period", period.cast("string")), "period"
            )
        )
        for period_key in sorted(
            row.period for row in staged_df.select("period").distinct().collect()
        ):
            self.merge(
                f"{delivery_id}-{period_key}",
                staged_df.filter(staged_df.period == period_key),
            )
        self.compact_if_due()

    def compact_if_due(self) -> None:
        if self._pending().count() >= max(self._compacted.read().count(), 1):
            self._compacted.replace(self.read(), self._merged())

    def read(self) -> DataFrame:
        compacted_df = self._compacted.read()
        pending_df = self._pending()
        return (
            _latest_forms(compacted_df.union(pending_df))
            if pending_df.inputFiles()
            else compacted_df
        )

    def _commit(self, batch_id: str) -> None:
        RemotePath(self._spark, f"{self._changes}/_complete/{batch_id}").write_text("")

    def _merged(self) -> list[str]:
        return RemotePath(self._spark, f"{self._changes}/_complete").visible_names()

    def _pending(self) -> DataFrame:
        batch_paths = [
            f"{self._changes}/{batch_id}"
            for batch_id in set(self._merged()) - set(self._compacted.batches())
        ]
        return (
            self._spark.read.schema(_RISK_COLUMNS).parquet(*batch_paths)
            if batch_paths
            else self._compacted.initial
        )


class RunningMoments:
    """Persisted running means, covariances and correlations, with one row per column pair regardless of batch count."""

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]) -> None:
        self._spark = spark
        self._names = list(combinations_with_replacement(columns, 2))
        self._table = SnapshotTable(
            path,
            self._as_table([PairMoments(*column_pair) for column_pair in self._names]),
        )

    def merge(self, batch_id: str, df: DataFrame) -> bool:
        """Merge a batch into the running moments, skipping it if already committed."""
        return self._add(batch_id, compute_pair_moments(df, self._names))

    def merge_in_turn(self, df: DataFrame, delivery_id: int, period: Column) -> None:
        """Compute moments for all numbered calendar periods in one pass, then merge each as a batch, oldest first."""
        for period_key, moments in sorted(
            compute_pair_moments_by_key(df, self._names, period).items()
        ):
            self._add(f"{delivery_id}-{period_key}", moments)

    def read(self) -> DataFrame:
        return self._table.read().select(
            "col_a", "col_b", "n", "mean_a", "mean_b", "covariance", "r"
        )

    def _add(self, batch_id: str, moments: list[PairMoments]) -> bool:
        def merge_moments(existing_df: DataFrame) -> DataFrame:
            existing_moments = {
                row[:2]: PairMoments(*row)
                for row in existing_df.drop("covariance", "r").collect()
            }
            return self._as_table(
                [
                    PairMoments.merge([existing_moments[pair.col_a, pair.col_b], pair])
                    for pair in moments
                ]
            )

        return self._table.apply(batch_id, merge_moments)

    def _as_table(self, moments: list[PairMoments]) -> DataFrame:
        return local_table(
            self._spark,
            [(*astuple(pair), pair.covariance, pair.r) for pair in moments],
            _MOMENT_COLUMNS,
        )
