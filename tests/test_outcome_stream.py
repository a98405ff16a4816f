"""The outcome error stream keeps its state small, reads each file once, and spreads a skewed form across tasks."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from slopewise.clinical import FOLLOW_UPS, INTAKE_FORMS, SCORING_RULES
from slopewise.operators.scoring import score_valid_forms
from slopewise.plans import live, live_sql
from slopewise.plans.inputs import load_latest_model
from slopewise.streaming import outcomes as matching
from slopewise.streaming.outcomes import (
    PAGE_BITS,
    STREAM_SETTINGS,
    compute_outcome_errors,
)
from slopewise.streaming.sinks import StreamRun
from tests.support import odd_tables
from tests.support.brute_force import read
from tests.support.compare import assert_matches_sql
from tests.support.odd_tables import DEFAULT_FORM, NEW_YEAR


def form(form_id):
    return {
        "form_id": form_id,
        "submitted_at": NEW_YEAR,
        "received_at": NEW_YEAR,
        **DEFAULT_FORM,
    }


def follow_ups(form_id, follow_up_ids):
    return [
        (i, form_id, NEW_YEAR + timedelta(days=365), 100.0 + i % 50)
        for i in follow_up_ids
    ]


@pytest.fixture(
    params=[{}, {"page_bits": PAGE_BITS}], ids=["small pages", "large pages"]
)
def watched(request, spark, tmp_path):
    """Yield a function that runs the stream and returns its first batch's progress and the row count per task."""

    def run_stream(data_dir):
        scored = score_valid_forms(
            INTAKE_FORMS.read_stream(spark, data_dir),
            load_latest_model(spark, data_dir),
            SCORING_RULES,
        )
        errors = compute_outcome_errors(
            scored, FOLLOW_UPS.read_stream(spark, data_dir), **request.param
        )
        writer = errors.withColumn("task", spark_partition_id()).writeStream.trigger(
            availableNow=True
        )
        query = writer.start(
            str(tmp_path / "out"), checkpointLocation=str(tmp_path / "progress")
        )
        query.awaitTermination()
        return (
            query.recentProgress[0],
            spark.read.parquet(str(tmp_path / "out"))
            .groupBy("task")
            .count()
            .toPandas(),
        )

    for key, value in STREAM_SETTINGS.items():
        spark.conf.set(key, value)
    yield run_stream
    for key in STREAM_SETTINGS:
        spark.conf.unset(key)


def test_state_stays_small_and_follow_ups_are_read_once(watched, given_dir):
    progress, _ = watched(given_dir)
    n_forms, n_follow_ups = (
        len(read(given_dir, name)) for name in ("intake_forms", "follow_ups")
    )
    assert (
        0
        < sum(operator.numRowsTotal for operator in progress.stateOperators)
        <= 1.2 * (n_forms + n_follow_ups)
    )
    assert [
        source.numInputRows
        for source in progress.sources
        if "follow_ups" in source.description
    ] == [n_follow_ups]


def test_skewed_form_is_split_across_tasks(watched, tmp_path):
    data_dir = odd_tables.write_all(
        tmp_path / "in", intake_forms=[form(5)], follow_ups=follow_ups(5, range(8_000))
    )
    _, task_counts = watched(data_dir)
    assert task_counts["count"].sum() == 8_000 and task_counts["count"].max() < 1_500


def test_python_is_called_once_per_page_of_consecutive_forms(
    spark, tmp_path, monkeypatch
):
    call_count = spark.sparkContext.accumulator(0)
    original_func = matching._hand_out
    monkeypatch.setattr(
        matching, "_hand_out", lambda *args: call_count.add(1) or original_func(*args)
    )
    forms = [*map(form, range(-1_024, 1_023)), form(511), form(1_023) | {"bmi": None}]
    boundary_ids = [-1_024, -513, -512, -1, 0, 511, 512, 1_023]
    with_target = [
        row
        for i, form_id in enumerate(boundary_ids)
        for row in follow_ups(form_id, [i, i])
    ]
    without_target = [(100, 0, NEW_YEAR, None), (101, 0, NEW_YEAR, float("nan"))]
    data_dir = odd_tables.write_all(
        tmp_path, intake_forms=forms, follow_ups=with_target + without_target
    )
    errors = live.stream_outcome_errors(spark, data_dir)
    assert (call_count.value, errors.count()) == (4, 7)
    assert_matches_sql(errors, live_sql.STREAM_OUTCOME_ERRORS, data_dir)


def test_resumed_stream_keeps_its_original_page_size(spark, tmp_path):
    data_dir = odd_tables.write_all(
        tmp_path / "in", intake_forms=[form(700)], follow_ups=follow_ups(900, [1])
    )
    scored = score_valid_forms(
        INTAKE_FORMS.read_stream(spark, data_dir),
        load_latest_model(spark, data_dir),
        SCORING_RULES,
    )
    initial_stream = compute_outcome_errors(
        scored, FOLLOW_UPS.read_stream(spark, data_dir), page_bits=6
    )
    StreamRun(spark, str(tmp_path / "out"), settings=STREAM_SETTINGS).append(
        "errors", initial_stream
    )
    odd_tables.add_file(data_dir, "intake_forms", [form(900)])
    odd_tables.add_file(data_dir, "follow_ups", follow_ups(700, [2]))
    errors = live.stream_outcome_errors(spark, data_dir, str(tmp_path / "out"))
    assert errors.count() == 2
    assert_matches_sql(errors, live_sql.STREAM_OUTCOME_ERRORS, data_dir)


def test_unmatched_follow_ups_are_buffered_across_restarts(spark, tmp_path):
    min_id, max_id = -(2**63), 2**63 - 1
    batches = [
        ([form(-1)], follow_ups(min_id, range(300)) + follow_ups(max_id, [300])),
        (
            [form(min_id), form(max_id), form(max_id - 1)],
            follow_ups(min_id, range(200, 290)) + follow_ups(-1, [301]),
        ),
        (
            [form(min_id)],
            follow_ups(min_id, range(400, 700))
            + follow_ups(-1, [301, 302])
            + follow_ups(0, [303]),
        ),
    ]
    data_dir = odd_tables.write_all(tmp_path / "in", intake_forms=[], follow_ups=[])
    for forms, outcomes in batches:
        odd_tables.add_file(data_dir, "intake_forms", forms)
        odd_tables.add_file(data_dir, "follow_ups", outcomes)
        errors = live.stream_outcome_errors(spark, data_dir, str(tmp_path / "out"))
    assert errors.count() == 603
    assert_matches_sql(errors, live_sql.STREAM_OUTCOME_ERRORS, data_dir)
