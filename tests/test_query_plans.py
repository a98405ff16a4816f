"""Physical plan checks for performance problems that timings on small tables would not reveal."""

import re

import pytest

from slopewise.clinical import API_REQUESTS, INTAKE_FORM, INTAKE_FORMS, SCORING_RULES
from slopewise.operators import forms, requests, scoring
from slopewise.plans import follow_up, intake, profiling, service, training
from slopewise.plans.inputs import (
    load_risk_advice,
    load_latest_model,
    load_scored_valid_forms,
)

# HotSpot does not JIT-compile larger methods, and interpreting them is 10 to 30 times slower.
MAX_JIT_METHOD_BYTES = 8_000


@pytest.fixture(autouse=True)
def static_plans(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def answered_requests(spark, data_dir):
    model = load_latest_model(spark, data_dir)
    advice = load_risk_advice(spark, data_dir)
    return scoring.process_requests(
        API_REQUESTS.read(spark, data_dir), model, SCORING_RULES, advice
    )


def forms_in_local_mode(spark, data_dir):
    categorized_df = forms.categorize(INTAKE_FORMS.read(spark, data_dir), INTAKE_FORM)
    scored_df = scoring.score_forms_locally(
        categorized_df, load_latest_model(spark, data_dir), SCORING_RULES
    )
    return load_risk_advice(spark, data_dir).attach(scored_df, "local")


def forms_by_service(spark, data_dir):
    model = load_latest_model(spark, data_dir)
    advice = load_risk_advice(spark, data_dir)
    return scoring.score_forms_via_service(
        INTAKE_FORMS.read(spark, data_dir), model, SCORING_RULES, advice
    )


SCORING_QUERIES = [answered_requests, forms_in_local_mode, forms_by_service]


@pytest.mark.parametrize("job", [forms_in_local_mode, forms_by_service])
def test_form_scoring_has_no_shuffle_or_python_udf(spark, given_dir, job):
    assert not re.search("Exchange|Python", get_executed_plan(job(spark, given_dir)))


def split_plan_branches(df):
    """Split the plan at the first file scan into the fast path and the fallback for ambiguous request bodies."""
    return re.split("FileScan.*", get_executed_plan(df), maxsplit=1)


def parsed_requests(spark, data_dir):
    return requests.parse_requests(
        API_REQUESTS.read(spark, data_dir), SCORING_RULES.request.features
    )


@pytest.mark.parametrize("job", [answered_requests, parsed_requests])
def test_requests_avoid_shuffle_and_use_python_only_in_fallback(spark, given_dir, job):
    fast_path_plan, fallback_plan = split_plan_branches(job(spark, given_dir))
    assert not re.search("Exchange|Python", fast_path_plan)
    nodes = re.findall(
        "Exchange|Python|Filter _is_doubtful|Filter .*octet_length", fallback_plan
    )
    assert [node[:8] for node in nodes] == ["Python", "Filter _", "Filter ("]


@pytest.mark.parametrize(
    "job",
    [
        follow_up.attach_target,
        intake.fill_form_defaults,
        intake.record_summary,
        intake.form_field_report,
        intake.score_contributions,
        service.replay_requests_as_of,
    ],
)
def test_deduplicates_without_sorting_or_reading_unused_columns(spark, given_dir, job):
    assert not re.search(
        r"SortAggregate.*first\(|clinic_id", get_executed_plan(job(spark, given_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        *SCORING_QUERIES,
        profiling.histograms,
        training.polynomial_features,
        service.model_change_impact,
        service.request_feature_drift,
        intake.scoring_path_disagreement,
        follow_up.outcome_accuracy_by_month,
    ],
)
def test_codegen_methods_stay_within_jit_size_limit(spark, given_dir, job):
    stages = job(spark, given_dir)._jdf.queryExecution().debug().codegenToSeq()
    sizes = [
        stages.apply(index)._3().maxMethodCodeSize() for index in range(stages.size())
    ]
    assert 0 < max(sizes) <= MAX_JIT_METHOD_BYTES


def test_filter_does_not_duplicate_json_parsing(spark, given_dir):
    df = answered_requests(spark, given_dir)
    assert [
        plan.count("from_json(")
        for plan in split_plan_branches(df.filter("is_valid AND nivel = 'Alto'"))
    ] == [2, 2]


def test_form_validation_filters_are_pushed_down(spark, given_dir):
    assert re.search(
        r"PushedFilters: \[IsNotNull\(age\)",
        get_executed_plan(load_scored_valid_forms(spark, given_dir)),
    )


def test_scans_prune_unused_columns(spark, given_dir):
    plan = get_executed_plan(intake.clinical_categories(spark, given_dir))
    assert "ReadSchema: struct<form_id:bigint,bmi:double,bp:bigint,s6:bigint>" in plan


def test_joining_forms_to_outcomes_adds_no_shuffle(spark, given_dir):
    assert (
        get_executed_plan(follow_up.outcome_accuracy_by_month(spark, given_dir)).count(
            "hashpartitioning(form_id"
        )
        == 2
    )


@pytest.mark.parametrize(
    "job",
    [
        training.train_test_split,
        profiling.profile_by_clinic,
        service.risk_mix_by_clinic,
    ],
)
def test_plan_has_no_single_partition_or_cross_join(spark, given_dir, job):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop", get_executed_plan(job(spark, given_dir))
    )
