"""Risk spells: runs of a patient's consecutive forms at the same risk level (gaps and islands).

A window partitioned by patient would sort all of a patient's forms in one task. Instead, forms are range-partitioned and
runs are detected within each partition. Only the few runs at partition boundaries then need to be merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    when,
)

from slopewise.sources.workspace import materialize

_ORDER_COLUMNS = ("submitted_at", "form_id")


def risk_spells(scored_forms: DataFrame) -> DataFrame:
    """Return one row per patient and `spell`, numbered from 1 in order of `submitted_at` and then `form_id`.

    A spell ends when the next one starts, and the last is open-ended. Forms are deduplicated, and those with a null
    `patient_id` are dropped.
    """
    forms = (
        scored_forms.filter("patient_id IS NOT NULL")
        .select("patient_id", *_ORDER_COLUMNS, "nivel", "prediccion")
        .distinct()
    )
    sorted_forms = materialize(
        forms.orderBy("patient_id", *_ORDER_COLUMNS).withColumn(
            "part", spark_partition_id()
        )
    )
    runs = materialize(_find_partition_runs(sorted_forms))
    boundary_runs = _number_runs_across_partitions(runs.filter("at_border"))
    boundary_spells = boundary_runs.groupBy("patient_id", "spell", "nivel").agg(
        min_by("previous_nivel", "part").alias("previous_nivel"),
        F.min("started_at").alias("started_at"),
        max_by("ended_at", "part").alias("ended_at"),
        F.sum("n_forms").alias("n_forms"),
        F.sum("total").alias("total"),
    )
    # Safe to broadcast: at most two rows per partition, for its first and last patient.
    first_spells = broadcast(
        boundary_runs.filter("run = 1").select("patient_id", "part", "spell")
    )
    interior_runs = runs.filter("NOT at_border").join(
        first_spells, ["patient_id", "part"], "left"
    )
    interior_spells = interior_runs.withColumn(
        "spell", expr("coalesce(spell, 1) + run - 1")
    ).select(boundary_spells.columns)
    return (
        interior_spells.union(boundary_spells)
        .withColumn("mean_prediccion", col("total") / col("n_forms"))
        .drop("total")
    )


def _find_partition_runs(sorted_forms: DataFrame) -> DataFrame:
    """Find each patient's runs within each partition. `at_border` flags runs that may continue in another partition."""
    partition_window = Window.partitionBy("patient_id", "part")
    form_window = partition_window.orderBy(*_ORDER_COLUMNS)
    run_window = partition_window.orderBy("run")
    is_run_start = (row_number().over(form_window) == 1) | ~col("nivel").eqNullSafe(
        lag("nivel").over(form_window)
    )
    with_run_ids = sorted_forms.withColumn("opens", is_run_start).withColumn(
        "run", count_if("opens").over(form_window)
    )
    runs = with_run_ids.groupBy("patient_id", "part", "run", "nivel").agg(
        F.min("submitted_at").alias("started_at"),
        count("*").alias("n_forms"),
        F.sum("prediccion").alias("total"),
    )
    # A patient who spans partitions sorts first in one of them, so the broadcast needs at most one row per partition.
    first_patients = sorted_forms.groupBy("part").agg(
        F.min("patient_id").alias("patient_id")
    )
    boundary_patients = broadcast(
        first_patients.select("patient_id", lit(True).alias("spans")).distinct()
    )
    is_first_or_last_run = (col("run") == 1) | lead("run").over(run_window).isNull()
    adjacency_cols = {
        "previous_nivel": lag("nivel").over(run_window),
        "ended_at": lead("started_at").over(run_window),
        "at_border": col("spans").isNotNull() & is_first_or_last_run,
    }
    return (
        runs.join(boundary_patients, "patient_id", "left")
        .withColumns(adjacency_cols)
        .drop("spans")
    )


def _number_runs_across_partitions(boundary_runs: DataFrame) -> DataFrame:
    """Assign `spell` numbers to boundary runs, and fill in `previous_nivel` and `ended_at` from adjacent partitions."""
    patient_window = Window.partitionBy("patient_id").orderBy("part", "run")
    is_first_run = col("run") == 1
    adjacency_cols = {
        "previous_nivel": when(
            is_first_run, lag("nivel").over(patient_window)
        ).otherwise(col("previous_nivel")),
        "ended_at": coalesce("ended_at", lead("started_at").over(patient_window)),
        "goes_on": (row_number().over(patient_window) > 1)
        & col("nivel").eqNullSafe(lag("nivel").over(patient_window)),
    }
    spell_increment = when(is_first_run, (~col("goes_on")).cast("long")).otherwise(
        col("run") - 1
    )
    return boundary_runs.withColumns(adjacency_cols).withColumn(
        "spell", F.sum(spell_increment).over(patient_window)
    )
