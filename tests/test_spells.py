"""Tests for risk spell boundaries and numbering when a patient's forms span partitions. All forms are synthetic."""

import random
from itertools import groupby
from statistics import fmean

import pytest
from pyspark.sql.functions import timestamp_seconds, unix_seconds

from slopewise.operators.spells import risk_spells
from slopewise.sources.tables import local_table
from tests.support.compare import assert_same_rows


def compute_spells(spark, forms):
    forms_df = local_table(
        spark,
        forms,
        "patient_id bigint, second bigint, form_id bigint, nivel string, prediccion double",
    )
    spells_df = risk_spells(
        forms_df.withColumn("submitted_at", timestamp_seconds("second"))
    )
    return spells_df.withColumns(
        {name: unix_seconds(name) for name in ["started_at", "ended_at"]}
    )


def test_handles_timestamp_ties_duplicates_and_null_patient_ids(spark):
    forms = [
        (1, 5, 3, "Alto", 200.0),
        (1, 5, 2, "Bajo", 70.0),
        (1, 9, 1, "Bajo", 40.0),
        (None, 1, 7, "Alto", 180.0),
    ]
    expected = [
        (1, 1, "Bajo", None, 0, 5, 2, 60.0),
        (1, 2, "Alto", "Bajo", 5, 9, 1, 200.0),
        (1, 3, "Bajo", "Alto", 9, None, 1, 40.0),
    ]
    assert_same_rows(
        compute_spells(spark, forms + [(1, 0, 9, "Bajo", 50.0)] * 3), expected
    )


@pytest.mark.parametrize("change", [0.0, 0.004, 0.5, 1.0])
def test_handles_skewed_patient_id_spanning_most_partitions(
    spark, many_partitions, change
):
    rng, forms, is_high = random.Random(5), [], False
    for form_id in range(2_000):
        is_high ^= rng.random() < change
        patient_id = 20 if form_id < 1_500 else rng.randrange(40)
        forms.append(
            (
                patient_id,
                form_id // 700,
                form_id,
                "Alto" if is_high else "Bajo",
                rng.uniform(25, 346),
            )
        )
    expected = []
    for patient_id, patient_forms in groupby(sorted(forms), key=lambda form: form[0]):
        runs = [
            list(run) for _, run in groupby(patient_forms, key=lambda form: form[3])
        ]
        levels = [None, *(run[0][3] for run in runs)]
        starts = [*(run[0][1] for run in runs), None]
        for i, run in enumerate(runs):
            mean = fmean(form[4] for form in run)
            expected.append(
                (
                    patient_id,
                    i + 1,
                    levels[i + 1],
                    levels[i],
                    starts[i],
                    starts[i + 1],
                    len(run),
                    mean,
                )
            )
    assert_same_rows(compute_spells(spark, forms), expected)
