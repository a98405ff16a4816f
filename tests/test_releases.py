"""Model promotion from training to serving and monitoring, including recovery from interrupted runs."""

import json

import numpy as np
import pytest

from slopewise.model import Model
from slopewise.plans import follow_up, follow_up_sql, live, service
from slopewise.sources.model_store import ModelStore
from tests.support.brute_force import cohort_split, read
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import FEATURES
from tests.test_serving_jobs import (
    SCORED_REQUESTS_SQL,
    VALID_FORMS_SQL,
    expected_release,
    frame,
)


def test_restart_after_model_save_does_not_refit(spark, odd_dir, tmp_path, stop_after):
    store = ModelStore(spark, str(tmp_path))
    store.save(Model(1.0, {("age",): 0.0}))
    save_calls = stop_after(ModelStore, "save", call=1)
    with pytest.raises(RuntimeError, match="stopped by the test"):
        service.train_then_serve(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        service.train_then_serve(spark, odd_dir, str(tmp_path)),
        expected_release(odd_dir),
    )
    assert (len(save_calls), store.newest_id()) == (1, 2)


def test_stream_trains_missing_model_and_writes_accepted_and_quarantined_requests(
    spark, odd_dir, tmp_path
):
    live.score_requests_stream(spark, odd_dir, str(tmp_path), model_dir=str(tmp_path))
    assert service.model_info(spark, odd_dir, str(tmp_path)).select(
        "model_id", "kind"
    ).collect() == [(1, "linear")]
    bodies = read(odd_dir, "api_requests").set_index("request_id").body.to_dict()
    rows = spark.read.parquet(str(tmp_path / "answers")).collect()
    assert {row.route for row in rows} == {"accepted", "quarantine"}
    for row in rows:
        if row.route == "accepted":
            assert list(row.datos_recibidos) == [
                float(json.loads(bodies[row.request_id])[name]) for name in FEATURES
            ]
        else:
            assert row.errors and (row.body, row.datos_recibidos) == (
                bodies[row.request_id],
                None,
            )


def test_fallback_model_scores_backfill_and_best_model_scores_live_requests(
    spark, odd_dir, tmp_path
):
    split = cohort_split(odd_dir)
    valid_requests = frame(
        f"""SELECT request_id, {", ".join(FEATURES)}, received_at < '2024-07-01 00:00:00+00'::TIMESTAMPTZ AS early
            {SCORED_REQUESTS_SQL} JOIN (SELECT DISTINCT * FROM api_requests) USING (request_id) WHERE is_valid""",
        odd_dir,
    )
    expected = []
    for request_id, *values, is_backfill in valid_requests.itertuples(index=False):
        model_id, degree = (1, 1) if is_backfill else (2, split.best_degree)
        score = split.fits[degree].predict(np.array([values]))[0].round(2)
        expected.append((request_id, model_id, degree, score, *values))
    assert {row[1] for row in expected} == {1, 2}
    for _ in range(2):
        responses_df = service.backfill_then_go_live(spark, odd_dir, str(tmp_path))
        assert_same_rows(responses_df.drop("nivel", "descripcion"), expected)


def test_deployment_adds_one_model_and_evaluates_all_models(
    spark, odd_dir, tmp_path, stop_after
):
    stop_after(ModelStore, "save", call=1)
    with pytest.raises(RuntimeError, match="stopped by the test"):
        follow_up.deploy_and_monitor_model(spark, odd_dir, str(tmp_path))
    *previous, new = sorted(
        follow_up.deploy_and_monitor_model(spark, odd_dir, str(tmp_path)).collect()
    )
    assert [(row.model_id, row.is_served) for row in previous] == [
        (-1, False),
        (3, False),
        (8, False),
        (2**40, False),
    ]

    outcomes_sql = f"SELECT form_id, target FROM ({follow_up_sql.ATTACH_TARGET}) WHERE target NOTNULL"
    forms = frame(
        f"SELECT DISTINCT * FROM ({VALID_FORMS_SQL}) JOIN ({outcomes_sql}) USING (form_id)",
        odd_dir,
    )
    split = cohort_split(odd_dir)
    errors = forms.target - split.fits[split.best_degree].predict(
        forms[FEATURES].to_numpy()
    ).clip(25, 346)
    assert (new.model_id, new.degree, new.is_served, new.n_outcomes) == (
        2**40 + 1,
        split.best_degree,
        True,
        len(forms),
    )
    assert new[-3:] == pytest.approx(
        (errors.mean(), (errors**2).mean() ** 0.5, errors.abs().mean())
    )
    assert spark.read.parquet(str(tmp_path / "level_confusion")).groupBy().sum(
        "n"
    ).first()[0] == len(forms)
