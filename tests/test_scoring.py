"""Tests for request parsing and record scoring. Malformed request bodies are synthetic."""

import json
import random
import re
from itertools import product

import pytest

from slopewise.clinical import (
    FEATURES,
    INTAKE_FORM,
    RISK_BANDS,
    RISK_LEVELS,
    SCORING_RULES,
    VARIABLE_NOTES,
)
from slopewise.model import Model
from slopewise.operators import forms, scoring
from slopewise.operators.requests import parse_requests, validate_requests
from slopewise.sources.tables import local_table
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import DEFAULT_FORM, body

DECIMAL_PATTERN = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")
FORM_SCHEMA = (
    "form_id bigint, age bigint, sex string, bmi double, bp bigint, "
    "s1 bigint, s2 bigint, s3 bigint, s4 double, s5 double, s6 bigint"
)


def parse_with_python(text):
    def reject_constant(constant):
        raise ValueError(constant)

    def to_float(value):
        is_decimal = isinstance(value, str) and DECIMAL_PATTERN.fullmatch(value)
        return float(value) if is_decimal or isinstance(value, (float, bool)) else None

    try:
        document = json.loads(text, parse_constant=reject_constant, parse_int=float)
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return (True, *[None] * 10)
    return (False, *(to_float(document.get(name)) for name in FEATURES))


def assert_matches_python_parser(spark, bodies):
    parsed_df = parse_requests(
        local_table(spark, [(text,) for text in set(bodies)], "body string"), FEATURES
    )
    assert_same_rows(
        parsed_df, [(text, *parse_with_python(text)) for text in set(bodies)], 0
    )


def test_parsing_edge_cases_matches_strict_json_parser(spark):
    numbers = [
        "1e999",
        "-1e999",
        '"1e999"',
        "1e-999",
        "9" * 30,
        "9" * 400,
        "0." + "1" * 60,
    ]
    numbers += [
        "-0",
        "01",
        "+1",
        ".5",
        "1.",
        "true",
        "false",
        '"true"',
        '"\\u20030.1\\u00a0"',
    ]
    texts = [
        '"\\u0030.1"',
        '"0.1\\n"',
        '"\\t0.1"',
        '"٣"',
        '"0.1\t"',
        '"\\x"',
        '"\\"Infinity\\""',
        "-Infinity",
        "/**/1",
    ]
    other_bodies = [
        body() + suffix for suffix in (",{}", "],[{}", "\x00", " \t\r\n")
    ] + ["﻿" + body(), '{"\\u0061ge": 0.1}']
    assert_matches_python_parser(
        spark,
        [
            *(body(age=value) for value in numbers + texts),
            *other_bodies,
            body(_damage='"x"'),
        ],
    )


def test_parsing_fuzzed_bodies_matches_strict_json_parser(spark):
    rng = random.Random(11)
    originals = [
        body(),
        body(sex='"0.05"', bp="null", old='{"age": [1, "}"]}', note='"a\\"b"'),
    ]

    def mutate(text):
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *"{}[]\",:\\' \t\n0.-eEn"])
                + text[pos + rng.randint(0, 2) :]
            )
        return text

    assert_matches_python_parser(
        spark, [mutate(rng.choice(originals)) for _ in range(8_000)]
    )


def test_malicious_body_does_not_affect_other_rows(spark):
    colliding_keys = ("".join(parts) for parts in product(["Ab", "BA"], repeat=11))
    malicious_bodies = [
        body(age="[" * 100_000).encode(),
        body(age="[" * 5_000 + "]" * 5_000).encode(),
        body(age="9" * 50_000).encode(),
        body(age='"' + "9" * 500_000 + 'x"').encode(),
        body(age='{"half": "\\ud800"}').encode(),
        body(age="null", **dict.fromkeys(colliding_keys, "{}")).encode(),
        b'{"age": "\xff\xfe\xc3"}',
        b"\xfe\xff\x00{\x00}",
    ]
    requests_df = local_table(
        spark, [(raw,) for raw in [*malicious_bodies, body().encode()]], "raw binary"
    )
    validated_df = validate_requests(
        requests_df.repartition(1).selectExpr("string(raw) AS body"),
        SCORING_RULES.request,
    )
    assert_same_rows(
        validated_df.select("is_valid"), [(False,)] * len(malicious_bodies) + [(True,)]
    )


def make_forms_df(spark, *overrides):
    rows = [
        (form_id, *(DEFAULT_FORM | override).values())
        for form_id, override in enumerate(overrides)
    ]
    return local_table(spark, rows, FORM_SCHEMA)


def make_constant_model(value):
    return Model(value, {("age",): 0.0})


def test_normalizes_default_form(spark):
    expected = (
        0.00182,
        -0.044,
        0.0,
        0.00138,
        -0.00014,
        -0.00063,
        0.00074,
        0.00111,
        -0.00366,
        -0.00124,
    )
    assert forms.normalize(make_forms_df(spark, {}), INTAKE_FORM).select(
        *FEATURES
    ).collect() == [expected]


def test_normalizing_large_value_does_not_overflow(spark):
    normalized_df = forms.normalize(make_forms_df(spark, {"bmi": 1e308}), INTAKE_FORM)
    assert normalized_df.first().bmi == pytest.approx(1e308 / 4.4 * 0.0476)


@pytest.mark.parametrize(
    ("predicted", "expected"),
    [
        (99.996, [("level", 99.996, "Bajo", 100.0, "Moderado")]),
        (400.0, [("clamped", 346.0, "Muy Alto", 400.0, "Muy Alto")]),
        (10.0, [("clamped", 25.0, "Bajo", 10.0, "Bajo")]),
        (120.004, []),
    ],
)
def test_detects_mismatches_between_service_rounding_and_local_clamping(
    spark, predicted, expected
):
    mismatches_df = scoring.find_scoring_mismatches(
        make_forms_df(spark, {}), make_constant_model(predicted), SCORING_RULES
    )
    assert mismatches_df.drop("form_id").collect() == expected


def test_service_rejects_some_valid_forms(spark):
    empty_advice = scoring.Advice.load(
        local_table(spark, [], RISK_LEVELS.columns), RISK_BANDS
    )
    forms_df = make_forms_df(spark, {"s6": 139}, {"s6": 140, "bmi": 50.0}, {"s6": 201})
    responses_df = scoring.score_forms_via_service(
        forms_df, make_constant_model(120.0), SCORING_RULES, empty_advice
    )
    assert responses_df.select(
        "status", "errors", "prediccion", "descripcion", "emoji"
    ).collect() == [
        ("scored", "", 120.0, None, "⚪"),
        ("rejected", "bmi,s6", None, None, None),
        ("invalid", "s6", None, None, None),
    ]


def test_summary_uses_shortest_representation_of_entered_values(spark):
    rng = random.Random(3)
    ranges = {"bmi": (15, 50), "s4": (1, 10), "s5": (3.5, 6.5)}
    overrides = [
        {name: round(rng.uniform(*bounds), i % 18) for name, bounds in ranges.items()}
        for i in range(3_000)
    ]
    empty_notes_df = local_table(spark, [], VARIABLE_NOTES.columns)
    summary_df = forms.record_summary(
        make_forms_df(spark, *overrides), INTAKE_FORM, empty_notes_df
    )
    input_forms = [DEFAULT_FORM | override for override in overrides]
    expected = [
        (form_id, name, str(value))
        for form_id, form in enumerate(input_forms)
        for name, value in form.items()
    ]
    assert_same_rows(summary_df.drop("normalized"), expected)
