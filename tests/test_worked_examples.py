"""Test report and streaming jobs against hand-calculated results for small synthetic datasets."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from itertools import product
from math import nan, sqrt

import pytest

from slopewise.plans import follow_up, intake, live, service
from tests.support import odd_tables
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import DEFAULT_FORM, FEATURES, NEW_YEAR, body

DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
LEVELS = ["Bajo", "Moderado", "Alto", "Muy Alto"]
OTHER_FEATURES = [name for name in FEATURES if name != "bmi"]


def day(offset):
    return NEW_YEAR + timedelta(days=offset)


def model(model_id, saved_at, intercept):
    return (
        model_id,
        saved_at,
        10,
        intercept,
        [{"factors": ["bmi"], "coefficient": 1000.0}],
    )


def form(
    form_id,
    patient_id,
    clinic_id=1,
    submitted_at=NEW_YEAR,
    received_at=NEW_YEAR,
    **overrides,
):
    return (
        form_id,
        patient_id,
        clinic_id,
        submitted_at,
        received_at,
        *(DEFAULT_FORM | overrides).values(),
    )


TABLES = {
    "saved_models": [
        model(1, day(10), 100.0),
        model(2, day(10), 120.0),
        model(3, day(40), 150.0),
    ],
    # Forms 1 to 4 have BMI z-scores of 1, 0, 5 and -1, and predictions of 197.6, 150, 346 and 102.4.
    "intake_forms": [
        *[form(1, 1, bmi=30.8)] * 2,
        form(2, 1, clinic_id=None),
        form(
            3,
            1,
            submitted_at=NEW_YEAR - timedelta(seconds=1),
            received_at=day(130),
            bmi=48.4,
        ),
        form(4, None, bmi=22.0),
        form(5, 2, age=17, sex=None, bmi=nan),
        form(6, 3, s6=None),
    ],
    # The latest target is 200 for form 1 (higher ID breaks the tie) and 175 for form 2 (later date).
    "follow_ups": [
        (1, 1, day(365), 100.0),
        *[(2, 1, day(365), 200.0)] * 2,
        (3, 1, day(366), None),
        (4, 2, day(366), 175.0),
        (5, 2, day(365), 99.9),
        (6, 5, day(365), 250.0),
        (7, 99, day(365), nan),
    ],
    # Requests 1 to 3 are valid, with predictions of 160, 175 and 120.
    "api_requests": [
        *[(1, 1, day(0), day(0), body())] * 2,
        (2, 2, None, day(10), body(bmi="0.025")),
        (3, None, day(0), day(40), body(bmi="-0.03")),
        (4, 1, day(0), day(0), "["),
        (5, 1, day(0), day(0), body(bp="0.3", s6="null")),
    ],
    # BMI has mean 0.01 and standard deviation 0.1; the other features are constant.
    "cohort": [
        {
            "row_id": row_id,
            "enrolled_at": NEW_YEAR,
            **dict.fromkeys(FEATURES, 0.0),
            "bmi": bmi,
        }
        for row_id, bmi in enumerate([-0.09, 0.01, 0.11, nan])
    ],
    "clinics": [(1, "Uno", "Norte"), (2, "Dos", "Norte")],
    "risk_levels": [("Bajo", "service text", "form text", "#00ff00", "🟢")],
}

JOBS = [
    live.stream_daily_level_counts,
    live.stream_feature_monitor,
    intake.upsert_patient_risk,
    intake.fill_form_defaults,
    intake.form_field_report,
    intake.normalization_audit,
    follow_up.attach_target,
    follow_up.risk_advice,
    follow_up.outcome_by_category,
    follow_up.outcome_accuracy_by_month,
    follow_up.risk_level_confusion,
    service.request_rejection_report,
    service.request_feature_drift,
    service.risk_mix_by_clinic,
    service.model_change_impact,
    service.replay_requests_as_of,
]


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    """Yield a getter for a job's rows (all or selected columns). Jobs run concurrently, as each leaves most cores idle."""
    data_dir = odd_tables.write_all(tmp_path_factory.mktemp("worked"), **TABLES)
    with ThreadPoolExecutor(5) as pool:
        futures = {
            job: pool.submit(
                lambda job: job(spark, data_dir).toArrow().to_pylist(), job
            )
            for job in JOBS
        }
        yield lambda job, *columns: [
            tuple(row[name] for name in columns or row) for row in futures[job].result()
        ]


def test_attach_target_uses_latest_finite_target(result):
    expected = [
        (1, 200.0, 3),
        (2, 175.0, 2),
        (3, None, 0),
        (4, None, 0),
        (5, 250.0, 1),
        (6, None, 0),
    ]
    assert_same_rows(
        result(follow_up.attach_target, "form_id", "target", "n_follow_ups"), expected
    )


def test_risk_advice_uses_default_icon_for_unmatched_levels(result):
    unmatched = {1: "Moderado", 2: "Alto", 3: None, 4: "Alto", 6: "Muy Alto", 7: None}
    expected = [
        (key, mode, level, None, None, "⚪")
        for key, level in unmatched.items()
        for mode in ("api", "local")
    ]
    expected += [
        (5, "api", "Bajo", "service text", "#00ff00", "🟢"),
        (5, "local", "Bajo", "form text", "#00ff00", "🟢"),
    ]
    assert_same_rows(result(follow_up.risk_advice), expected)


def test_outcome_by_category_aggregates_all_grouping_sets(result):
    stats_by_bmi = {
        "Obesidad": (1, 200.0, 200.0, None),
        "Sobrepeso": (1, 175.0, 175.0, None),
        "all": (2, 187.5, 187.5, 25 / sqrt(2)),
    }
    groups = product(stats_by_bmi, ["Normal", "all"], ["Normal", "all"])
    assert_same_rows(
        result(follow_up.outcome_by_category),
        [(*group, *stats_by_bmi[group[0]]) for group in groups],
    )


def test_accuracy_metrics_are_null_for_month_without_outcomes(result):
    sse = 2.4**2 + 25**2
    january = (JANUARY, 3, 2, 13.7, sqrt(sse / 2), 13.7, 1 - sse / (2 * 12.5**2))
    assert_same_rows(
        result(follow_up.outcome_accuracy_by_month),
        [(DECEMBER, 1, 0, None, None, None, None), january],
    )


def test_confusion_matrix_shares_are_null_for_absent_levels(result):
    expected = []
    for predicted, observed in product(LEVELS, LEVELS):
        was_predicted = predicted in ("Moderado", "Alto")
        was_observed = observed == "Alto"
        n = int(was_predicted and was_observed)
        expected.append(
            (
                predicted,
                observed,
                n,
                n / 1 if was_predicted else None,
                n / 2 if was_observed else None,
            )
        )
    assert_same_rows(result(follow_up.risk_level_confusion), expected)


def test_rejection_report_deduplicates_retries_and_breaks_ties_by_field_order(result):
    expected = [
        (1, JANUARY, 4, 3, 2, 1, 2 / 3, "bp"),
        (2, JANUARY, 1, 1, 0, 0, 0.0, None),
        (None, FEBRUARY, 1, 1, 0, 0, 0.0, None),
    ]
    assert_same_rows(result(service.request_rejection_report), expected)


def test_feature_drift_is_null_for_zero_variance_baseline(result):
    expected = [
        (JANUARY, "bmi", 2, 0.0175, 0.075, 2 / 3),
        (FEBRUARY, "bmi", 1, -0.03, -0.4, 1.0),
    ]
    for month, n in [(JANUARY, 2), (FEBRUARY, 1)]:
        expected += [(month, name, n, 0.01, None, None) for name in OTHER_FEATURES]
    assert_same_rows(result(service.request_feature_drift), expected)


def test_risk_mix_distinguishes_null_clinic_from_subtotal(result):
    expected = [
        ("clinic", "Norte", 1, "Moderado", 1, 1.0, 160.0),
        ("clinic", "Norte", 2, "Alto", 1, 1.0, 175.0),
        ("clinic", None, None, "Moderado", 1, 1.0, 120.0),
        ("district", "Norte", None, "Moderado", 1, 0.5, 160.0),
        ("district", "Norte", None, "Alto", 1, 0.5, 175.0),
        ("district", None, None, "Moderado", 1, 1.0, 120.0),
        ("all", None, None, "Moderado", 2, 2 / 3, 140.0),
        ("all", None, None, "Alto", 1, 1 / 3, 175.0),
    ]
    assert_same_rows(result(service.risk_mix_by_clinic), expected)


def test_model_change_impact_compares_latest_and_previous_models(result):
    transitions = [("Moderado", "Moderado"), ("Moderado", "Alto"), ("Bajo", "Moderado")]
    assert_same_rows(
        result(service.model_change_impact),
        [(*transition, 1, 30.0, 30.0) for transition in transitions],
    )


def test_replay_uses_model_as_of_arrival_and_breaks_ties_by_highest_id(result):
    expected = [
        (1, None, None, None),
        (2, 2, 145.0, "Moderado"),
        (3, 3, 120.0, "Moderado"),
    ]
    assert_same_rows(result(service.replay_requests_as_of), expected)


def test_defaults_replace_missing_but_not_invalid_values(result):
    expected = [
        (form_id, 49, "Mujer", bmi, 91, 0, "")
        for form_id, bmi in enumerate([30.8, 26.4, 48.4, 22.0], 1)
    ]
    expected += [
        (5, 17, "Mujer", 26.4, 91, 2, "age"),
        (6, 49, "Mujer", 26.4, 91, 1, ""),
    ]
    filled = result(
        intake.fill_form_defaults,
        "form_id",
        "age",
        "sex",
        "bmi",
        "s6",
        "n_filled",
        "errors",
    )
    assert_same_rows(filled, expected)


def test_field_report_validates_each_field_independently(result):
    counts = dict.fromkeys(FEATURES, (0, 0, 6))
    counts |= {"age": (0, 1, 5), "sex": (1, 0, 5), "bmi": (1, 0, 2), "s6": (1, 0, 5)}
    report = result(
        intake.form_field_report,
        "variable",
        "n_forms",
        "n_missing",
        "n_invalid",
        "n_default",
    )
    assert_same_rows(
        report, [(name, 6, *field_counts) for name, field_counts in counts.items()]
    )


def test_normalization_audit_uses_distinct_valid_forms(result):
    std_ratio = sqrt((1 + 0 + 25 + 1) / 4 - 1.25**2)
    expected = [
        ("bmi", 4, 31.9, 4.4 * std_ratio, 1.25, std_ratio, 1),
        ("age", 4, 49.0, 0.0, 0.5 / 13.1, 0.0, 0),
    ]
    assert_same_rows(
        [row for row in result(intake.normalization_audit) if row[0] in ("age", "bmi")],
        expected,
    )


def test_upsert_does_not_overwrite_newer_form_with_late_arrival(result):
    assert_same_rows(
        result(intake.upsert_patient_risk), [(1, 2, None, 150.0, "Moderado")]
    )


def test_daily_counts_group_late_requests_by_event_time(result):
    first_day = [(JANUARY, "Moderado", 2, 140.0), (JANUARY, "rejected", 2, None)]
    assert_same_rows(
        result(live.stream_daily_level_counts),
        [*first_day, (date(2024, 1, 11), "Alto", 1, 175.0)],
    )


def test_feature_monitor_counts_retries_in_four_thursday_aligned_sliding_windows(
    result,
):
    feature_stats = [
        ("bmi", 3, -0.01 / 3, -0.4 / 3, False),
        *((name, 3, 0.01, None, False) for name in OTHER_FEATURES),
    ]
    expected = [
        (date(2023, 12, start), *row)
        for start in (7, 14, 21, 28)
        for row in feature_stats
    ]
    assert_same_rows(result(live.stream_feature_monitor), expected)


def test_interaction_contribution_is_split_equally_between_features(spark, tmp_path):
    terms = [
        {"factors": ["bmi"], "coefficient": 1000.0},
        {"factors": ["sex", "bmi"], "coefficient": 10_000.0},
    ]
    forms = [form(1, 1, sex="Hombre", bmi=30.8)] * 2 + [form(2, 2, age=17)]
    data_dir = odd_tables.write_all(
        tmp_path, saved_models=[(1, NEW_YEAR, 10, 150.0, terms)], intake_forms=forms
    )
    interaction_share = 10_000 * 0.051 * 0.0476 / 2
    contributions = dict.fromkeys(FEATURES, 0.0) | {
        "sex": interaction_share,
        "bmi": 47.6 + interaction_share,
    }
    assert_same_rows(
        intake.score_contributions(spark, data_dir),
        [(1, *item) for item in contributions.items()],
    )
