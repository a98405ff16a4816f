"""Streams and incremental tables produce the same result regardless of batching, replays or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from slopewise.clinical import COHORT, VARIABLES
from slopewise.operators.incremental import LatestRisk, RunningMoments
from slopewise.plans import intake, intake_sql, live, live_sql, profiling, profiling_sql
from slopewise.plans.inputs import load_scored_valid_forms
from slopewise.sources.model_store import ModelStore
from slopewise.sources.snapshots import SnapshotTable
from tests.support import odd_tables
from tests.support.brute_force import cohort_split, fit, r2
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.odd_tables import FEATURES


def run_incrementally(spark, job, tables, base_dir):
    """Split the tables into three batches regardless of time or ID, and run the job after each one arrives."""
    rows = odd_tables.generate_all_rows()
    data_dir = odd_tables.write_all(base_dir / "in", **{name: [] for name in tables})
    for batch_index in range(3):
        for name in tables:
            odd_tables.add_file(data_dir, name, rows[name][batch_index::3])
        result = job(spark, data_dir, str(base_dir / "out"))
    return result


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (live.score_requests_stream, ["api_requests"]),
        (live.stream_daily_level_counts, ["api_requests"]),
        (live.stream_feature_monitor, ["api_requests"]),
        (live.stream_form_scoring, ["intake_forms"]),
        (live.stream_outcome_errors, ["intake_forms", "follow_ups"]),
    ],
)
def test_restarted_stream_matches_batch_query(spark, odd_dir, tmp_path, job, tables):
    result = run_incrementally(spark, job, tables, tmp_path)
    assert_matches_sql(result, getattr(live_sql, job.__name__.upper()), odd_dir)


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, odd_dir, tmp_path
):
    requests = odd_tables.generate_all_rows()["api_requests"]
    original_conf = spark.conf.getAll
    data_dir = odd_tables.write_all(tmp_path / "in", api_requests=requests[::2])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            live.stream_daily_level_counts,
            spark,
            data_dir,
            str(tmp_path / "out"),
            "1 second",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                odd_tables.add_file(data_dir, "api_requests", requests[1::2])
                query.processAllAvailable()
            finally:
                query.stop()
    assert_matches_sql(future.result(), live_sql.STREAM_DAILY_LEVEL_COUNTS, odd_dir)
    assert spark.conf.getAll == original_conf


def test_replayed_batch_is_not_double_counted(spark, odd_dir, tmp_path, stop_after):
    stop_after(SnapshotTable, "replace", call=1)
    with pytest.raises(Exception, match="stopped by the test"):
        live.stream_daily_level_counts(spark, odd_dir, str(tmp_path))
    result = live.stream_daily_level_counts(spark, odd_dir, str(tmp_path))
    assert_matches_sql(result, live_sql.STREAM_DAILY_LEVEL_COUNTS, odd_dir)


def assert_fits_all_rows(spark, result, data_dir, output_dir):
    cohort = cohort_split(data_dir).rows
    x = cohort[FEATURES].to_numpy()
    y = cohort.target.to_numpy()
    model = fit(x, y)
    coefficients = list(zip(["intercept", *FEATURES], model.weights))
    assert_same_rows(
        result,
        [
            (term, value, len(y), r2(y, model.predict(x)))
            for term, value in coefficients
        ],
    )
    assert_same_rows(
        ModelStore(spark, str(output_dir)).load().named_coefficients(), coefficients
    )


def test_incremental_fit_matches_batch_fit(spark, odd_dir, tmp_path):
    result = run_incrementally(spark, live.stream_refit_linear, ["cohort"], tmp_path)
    assert_fits_all_rows(spark, result, odd_dir, tmp_path / "out")


def test_incremental_fit_does_not_double_count_rows_after_restart(
    spark, given_dir, tmp_path, stop_after
):
    stop_after(SnapshotTable, "apply", call=1)
    with pytest.raises(Exception, match="stopped by the test"):
        live.stream_refit_linear(spark, given_dir, str(tmp_path))
    assert_fits_all_rows(
        spark,
        live.stream_refit_linear(spark, given_dir, str(tmp_path)),
        given_dir,
        tmp_path,
    )


@pytest.mark.parametrize(
    ("job", "sql", "commit", "batches"),
    [
        (
            intake.upsert_patient_risk,
            intake_sql.UPSERT_PATIENT_RISK,
            (LatestRisk, "_commit"),
            5,
        ),
        (
            profiling.incremental_profile_merge,
            profiling_sql.INCREMENTAL_PROFILE_MERGE,
            (SnapshotTable, "_write"),
            4,
        ),
    ],
    ids=["patient risk", "moments"],
)
def test_interrupted_merge_resumes_from_next_batch(
    spark, odd_dir, tmp_path, stop_after, job, sql, commit, batches
):
    commit_calls = stop_after(*commit, call=2)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job(spark, odd_dir, str(tmp_path))
    assert_matches_sql(job(spark, odd_dir, str(tmp_path)), sql, odd_dir)
    assert len(commit_calls) == batches


def test_quarter_with_late_arriving_rows_is_merged_again(spark, odd_dir, tmp_path):
    result = run_incrementally(
        spark, intake.upsert_patient_risk, ["intake_forms"], tmp_path
    )
    assert_matches_sql(result, intake_sql.UPSERT_PATIENT_RISK, odd_dir)


def test_year_with_late_arriving_rows_is_counted_once(spark, odd_dir, tmp_path):
    result = run_incrementally(
        spark, profiling.incremental_profile_merge, ["cohort"], tmp_path
    )
    assert_matches_sql(result, profiling_sql.INCREMENTAL_PROFILE_MERGE, odd_dir)


def test_merge_is_idempotent_and_independent_of_batching(spark, odd_dir, tmp_path):
    risk_table = LatestRisk(spark, str(tmp_path / "risk"))
    moments = RunningMoments(spark, str(tmp_path / "moments"), VARIABLES)
    forms = load_scored_valid_forms(spark, odd_dir)
    cohort = COHORT.read(spark, odd_dir)
    for bucket in (1, 0, 1):
        risk_table.merge(
            str(bucket), forms.filter(f"pmod(hash(form_id), 2) = {bucket}")
        )
        moments.merge(str(bucket), cohort.filter(f"pmod(hash(row_id), 2) = {bucket}"))
    assert_matches_sql(
        risk_table.read().drop("submitted_at"), intake_sql.UPSERT_PATIENT_RISK, odd_dir
    )
    assert_matches_sql(moments.read(), profiling_sql.INCREMENTAL_PROFILE_MERGE, odd_dir)
