"""Tests for scoring job outputs, model sharing between jobs and restart behavior."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from slopewise.model import Model
from slopewise.plans import (
    follow_up,
    follow_up_sql,
    intake,
    intake_sql,
    live,
    service,
    service_sql,
)
from slopewise.sources import model_store
from slopewise.sources.model_store import ModelStore
from tests.support import odd_tables
from tests.support.brute_force import DEGREES, Split, cohort_split, r2, read, rmse
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    assert_within_rank_error,
    run_sql,
)
from tests.support.odd_tables import FEATURES

VALID_FORMS_SQL = f"FROM ({intake_sql.NORMALIZE_FORMS}) JOIN ({intake_sql.VALIDATE_FORMS}) USING (form_id) WHERE is_valid"
SCORED_REQUESTS_SQL = f"""FROM ({service_sql.SCORE_REQUESTS_BATCH})
              JOIN (SELECT DISTINCT * FROM ({service_sql.PARSE_REQUESTS})) USING (request_id)"""


def frame(sql, data_dir):
    columns, rows = run_sql(sql, data_dir)
    return pd.DataFrame(rows, columns=columns)


def levels(scores):
    return np.array(["Bajo", "Moderado", "Alto", "Muy Alto"])[
        np.digitize(scores, [100, 175, 250])
    ]


def read_json_lines(directory):
    lines = [
        line
        for path in Path(directory).glob("*.json")
        for line in path.read_text("utf-8").splitlines()
    ]
    return sorted(map(json.loads, lines), key=lambda record: record["request_id"])


def expected_responses(data_dir):
    return [
        {key: row[key] for key in ("request_id", "prediccion", "nivel", "descripcion")}
        | {"datos_recibidos": {name: row[name] for name in FEATURES}}
        for row in frame(
            f"{SCORED_REQUESTS_SQL} WHERE is_valid ORDER BY request_id", data_dir
        ).to_dict("records")
    ]


def test_batch_scoring_overwrites_responses_and_quarantine_on_rerun(
    spark, given_dir, odd_dir, tmp_path
):
    for data_dir in (given_dir, odd_dir):
        service.score_requests_batch(spark, data_dir, str(tmp_path))
    assert read_json_lines(tmp_path / "responses") == expected_responses(odd_dir)
    rejected_sql = f"""SELECT request_id, body, errors {SCORED_REQUESTS_SQL}
                  JOIN (SELECT DISTINCT * FROM api_requests) USING (request_id) WHERE NOT is_valid"""
    quarantine_df = spark.read.parquet(str(tmp_path / "answers" / "route=quarantine"))
    assert_same_rows(
        quarantine_df.select("request_id", "body", "errors"),
        run_sql(rejected_sql, odd_dir)[1],
    )


def test_formatted_responses_round_trip(spark, data_dir, tmp_path):
    expected = {record["request_id"]: record for record in expected_responses(data_dir)}
    rows = service.format_responses(spark, data_dir, str(tmp_path)).collect()
    assert read_json_lines(tmp_path / "responses") == list(expected.values())
    assert len(rows) == len(expected)
    for row in rows:
        assert {"request_id": row.request_id, **json.loads(row.response)} == expected[
            row.request_id
        ]
        assert (row.prediccion, row.nivel) == tuple(
            expected[row.request_id][key] for key in ("prediccion", "nivel")
        )


@pytest.mark.parametrize(
    ("job", "table", "verdicts"),
    [
        (
            service.validate_requests,
            "requests",
            f"SELECT request_id, errors FROM ({service_sql.SCORE_REQUESTS_BATCH})",
        ),
        (
            intake.validate_forms,
            "forms",
            f"SELECT form_id, errors FROM ({intake_sql.VALIDATE_FORMS})",
        ),
        (
            intake.score_forms_local,
            "answers",
            f"SELECT form_id, errors FROM ({intake_sql.VALIDATE_FORMS})",
        ),
    ],
    ids=["requests", "forms", "scored forms"],
)
def test_each_row_is_written_to_exactly_one_route_partition(
    spark, odd_dir, tmp_path, job, table, verdicts
):
    job(spark, odd_dir, str(tmp_path))
    columns, rows = run_sql(verdicts, odd_dir)
    for route, has_errors in [("accepted", False), ("quarantine", True)]:
        partition_df = spark.read.parquet(
            str(tmp_path / table / f"route={route}")
        ).select(*columns)
        assert_same_rows(
            partition_df, [row for row in rows if bool(row[1]) == has_errors]
        )


def test_scored_forms_include_raw_values_normalized_values_and_categories(
    spark, odd_dir, tmp_path
):
    intake.score_forms_local(spark, odd_dir, str(tmp_path))
    output_df = spark.read.parquet(str(tmp_path / "answers")).distinct()
    raw_values_sql = f"SELECT DISTINCT form_id, {', '.join(FEATURES)} FROM intake_forms"
    assert_same_rows(
        output_df.select("form_id", "entered.*"), run_sql(raw_values_sql, odd_dir)[1]
    )
    for sql in (intake_sql.NORMALIZE_FORMS, intake_sql.CLINICAL_CATEGORIES):
        columns, rows = run_sql(sql, odd_dir)
        assert_same_rows(output_df.select(*columns), rows)


def test_first_start_trains_and_restarts_load_without_training_data(
    spark, data_dir, tmp_path
):
    split = cohort_split(data_dir)
    coefficients = list(zip(["intercept", *FEATURES], split.fits[1].weights))
    first_run_df = service.load_or_train_model(spark, data_dir, str(tmp_path))
    sources = {1: "trained", 2: "loaded"}
    assert_same_rows(
        first_run_df,
        [
            (start, term, sources[start], value, len(split.y))
            for start in sources
            for term, value in coefficients
        ],
    )
    rerun_df = service.load_or_train_model(
        spark, str(tmp_path / "no-tables"), str(tmp_path)
    )
    assert {row.source for row in rerun_df.collect()} == {"loaded"}
    assert_same_rows(rerun_df.drop("source"), first_run_df.drop("source"), 0)


def test_form_scoring_does_not_save_fallback_model(spark, data_dir, tmp_path):
    forms_pdf = frame(VALID_FORMS_SQL, data_dir)
    scores = (
        cohort_split(data_dir)
        .fits[1]
        .predict(forms_pdf[FEATURES].to_numpy())
        .clip(25, 346)
    )
    result_df = intake.score_forms_fallback_model(spark, data_dir, str(tmp_path))
    assert_same_rows(result_df, zip(forms_pdf.form_id, scores, levels(scores)))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "job",
    [
        service.score_requests_batch,
        live.score_requests_stream,
        live.stream_form_scoring,
        intake.score_forms_local,
        intake.score_forms_validated,
        intake.score_forms_fallback_model,
    ],
)
def test_scoring_jobs_use_previously_saved_model(spark, odd_dir, tmp_path, job):
    ModelStore(spark, str(tmp_path)).save(Model(123.0, {("age",): 0.0}))
    scored_df = job(spark, odd_dir, model_dir=str(tmp_path))
    assert {row.prediccion for row in scored_df.collect()} - {None} == {123}


@pytest.mark.parametrize(
    "job", [service.predict_saved_models, service.replay_requests_as_of]
)
def test_large_registry_is_applied_in_multiple_passes(spark, odd_dir, monkeypatch, job):
    monkeypatch.setattr(model_store, "MODELS_PER_PASS", 2)
    assert_matches_sql(
        job(spark, odd_dir), getattr(service_sql, job.__name__.upper()), odd_dir
    )


def expected_release(data_dir):
    split = cohort_split(data_dir)
    requests_pdf = frame(f"{SCORED_REQUESTS_SQL} WHERE is_valid", data_dir)
    scores = (
        split.fits[split.best_degree]
        .predict(requests_pdf[FEATURES].to_numpy())
        .round(2)
    )
    return list(
        zip(
            requests_pdf.request_id,
            [split.best_degree] * len(scores),
            scores,
            levels(scores),
        )
    )


def test_rerun_after_completed_release_starts_new_release(
    spark, given_dir, odd_dir, tmp_path
):
    for data_dir in (given_dir, odd_dir):
        assert_same_rows(
            service.train_then_serve(spark, data_dir, str(tmp_path)),
            expected_release(data_dir),
        )
    assert spark.read.parquet(str(tmp_path / "model")).count() == 1


def test_release_interrupted_after_save_resumes_without_retraining(
    spark, odd_dir, tmp_path
):
    rows = odd_tables.generate_all_rows()
    output_dir = str(tmp_path / "release")
    odd_tables.add_file(tmp_path / "only-cohort", "cohort", rows["cohort"])
    odd_tables.add_file(
        tmp_path / "only-requests", "api_requests", rows["api_requests"]
    )
    with pytest.raises(AnalysisException, match="api_requests"):
        service.train_then_serve(spark, str(tmp_path / "only-cohort"), output_dir)
    resumed_df = service.train_then_serve(
        spark, str(tmp_path / "only-requests"), output_dir
    )
    assert_same_rows(resumed_df, expected_release(odd_dir))


def test_retraining_saves_only_if_candidate_outperforms_served_model(
    spark, data_dir, tmp_path
):
    outcomes_sql = f"SELECT form_id, target FROM ({follow_up_sql.ATTACH_TARGET}) WHERE target NOTNULL"
    labelled_pdf = frame(
        f"SELECT DISTINCT * FROM ({VALID_FORMS_SQL}) JOIN ({outcomes_sql}) USING (form_id)",
        data_dir,
    )
    split = Split(labelled_pdf, "form_id")
    served_model = read(data_dir, "saved_models").sort_values("model_id").iloc[-1]
    terms = (
        term["coefficient"] * split.test[term["factors"]].prod(axis=1)
        for term in served_model.terms
    )
    candidates = {"served": served_model.intercept + sum(terms)} | {
        f"degree_{d}": split.predictions(d) for d in DEGREES
    }
    y = split.y_test
    best = max(candidates, key=lambda name: r2(y, candidates[name]))
    expected = [
        (name, len(y), r2(y, y_pred), rmse(y, y_pred), name == best)
        for name, y_pred in candidates.items()
    ]

    assert_same_rows(
        follow_up.retrain_on_follow_ups(spark, data_dir, str(tmp_path)), expected, 1e-6
    )
    output_df = spark.read.parquet(str(tmp_path / "labelled"))
    assert_same_rows(output_df, labelled_pdf[output_df.columns].itertuples(index=False))
    assert ModelStore(spark, str(tmp_path)).is_empty() == (best == "served")


def test_approx_patients_per_level(spark, data_dir):
    exact_pdf = frame(
        f"""SELECT period, nivel, count(*) AS n_rows, count(DISTINCT patient_id) AS n_true FROM (
                SELECT *, unnest(['all', strftime(make_timestamp(epoch_us(submitted_at)), '%Y-%m')]) AS period
                FROM intake_forms JOIN (SELECT DISTINCT * FROM ({intake_sql.SCORE_FORMS_LOCAL})) USING (form_id))
            WHERE is_valid AND patient_id NOTNULL GROUP BY ALL""",
        data_dir,
    )
    approx_pdf = intake.approx_patients_per_level(spark, data_dir).toPandas()
    joined_pdf = approx_pdf.merge(exact_pdf)
    assert len(joined_pdf) == len(exact_pdf) == len(approx_pdf)
    assert (
        (joined_pdf.n_patients - joined_pdf.n_true).abs()
        <= np.maximum(2, 0.05 * joined_pdf.n_true)
    ).all()


def test_approx_request_quartiles_are_within_rank_error(spark, data_dir):
    valid_pdf = frame(
        f"""SELECT date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS month, {", ".join(FEATURES)}
            {SCORED_REQUESTS_SQL} JOIN (SELECT DISTINCT * FROM api_requests) USING (request_id) WHERE is_valid""",
        data_dir,
    )
    rows = service.approx_request_quartiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (month, name) for month in set(valid_pdf.month) for name in FEATURES
    )
    for row in rows:
        values = valid_pdf[row.feature][valid_pdf.month == row.month]
        assert (row.n, row.min, row.max) == (len(values), values.min(), values.max())
        for estimate, probability in [(row.q25, 0.25), (row.q50, 0.5), (row.q75, 0.75)]:
            assert_within_rank_error(estimate, values, probability)
