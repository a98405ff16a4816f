"""Accepted and quarantined output of the scoring jobs, checked against hand-computed results for synthetic records."""

import json
from datetime import timedelta

from slopewise.plans import intake, live
from tests.support import odd_tables
from tests.support.odd_tables import DEFAULT_FORM, FEATURES, NEW_YEAR

# Predicts 150 + 1000 * bmi. A BMI of 30.8 is one standard deviation above the mean, or 0.0476 after scaling.
MODEL = (1, NEW_YEAR, 10, 150.0, [{"factors": ["bmi"], "coefficient": 1000.0}])


def form(form_id, **overrides):
    return (form_id, 1, 1, NEW_YEAR, NEW_YEAR, *(DEFAULT_FORM | overrides).values())


FORMS = [
    form(1, bmi=30.8),
    form(2, age=17, sex="mujer"),
    form(2, age=17, sex="mujer"),
    form(3, bmi=48.4),
]


def run_and_read_answers(spark, base_dir, job, columns, **tables):
    job(
        spark,
        odd_tables.write_all(base_dir / "in", saved_models=[MODEL], **tables),
        str(base_dir / "out"),
    )
    return sorted(
        spark.read.parquet(str(base_dir / "out" / "answers"))
        .selectExpr(*columns)
        .collect()
    )


def test_service_quarantines_forms_that_fail_either_rule_set(spark, tmp_path):
    columns = ["form_id", "route", "status", "errors", "bmi", "prediccion"]
    assert run_and_read_answers(
        spark, tmp_path, intake.score_forms_validated, columns, intake_forms=FORMS
    ) == [
        (1, "accepted", "scored", "", 0.0476, 197.6),
        *[(2, "quarantine", "invalid", "age,sex", 0.0, None)] * 2,
        (3, "quarantine", "rejected", "bmi", 0.238, None),
    ]


def test_form_stream_quarantines_invalid_form_once_with_raw_input(spark, tmp_path):
    columns = ["form_id", "route", "errors", "entered.sex", "round(prediccion, 9)"]
    assert run_and_read_answers(
        spark, tmp_path, live.stream_form_scoring, columns, intake_forms=FORMS
    ) == [
        (1, "accepted", "", None, 197.6),
        (2, "quarantine", "age,sex", "mujer", None),
        (3, "accepted", "", None, 346.0),
    ]


def test_request_stream_echoes_valid_requests_and_quarantines_invalid_ones(
    spark, tmp_path
):
    valid_payload = dict.fromkeys(FEATURES, 0.01)
    bodies = [json.dumps(valid_payload), json.dumps(valid_payload | {"bp": 0.21}), "["]
    requests = [
        (request_id, 1, NEW_YEAR, NEW_YEAR, body)
        for request_id, body in enumerate(bodies)
    ]
    columns = ["request_id", "route", "errors", "datos_recibidos", "prediccion"]
    assert run_and_read_answers(
        spark, tmp_path, live.score_requests_stream, columns, api_requests=requests
    ) == [
        (0, "accepted", "", (0.01,) * 10, 160.0),
        (1, "quarantine", "bp", None, None),
        (2, "quarantine", "body", None, None),
    ]


def test_follow_ups_match_valid_forms_within_450_days_after_submission(spark, tmp_path):
    cutoff = NEW_YEAR + timedelta(days=450)
    second = timedelta(seconds=1)
    matched = [(1, 3, NEW_YEAR, 300.0), (2, 3, cutoff, 350.0), (2, 3, cutoff, 350.0)]
    unmatched = [
        (3, 3, cutoff + second, 1.0),
        (4, 3, NEW_YEAR - second, 1.0),
        (5, 3, cutoff, None),
        (6, 2, cutoff, 1.0),
    ]
    data_dir = odd_tables.write_all(
        tmp_path,
        saved_models=[MODEL],
        intake_forms=FORMS,
        follow_ups=matched + unmatched,
    )
    errors = live.stream_outcome_errors(spark, data_dir)
    assert sorted(errors.collect()) == [
        (1, 3, 346.0, 300.0, -46.0),
        (2, 3, 346.0, 350.0, 4.0),
    ]
