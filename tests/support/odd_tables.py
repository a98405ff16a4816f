"""Small test tables covering edge cases. All patients, requests and malformed strings are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from itertools import combinations_with_replacement, count
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

FEATURES = ["age", "sex", "bmi", "bp", "s1", "s2", "s3", "s4", "s5", "s6"]
DEFAULT_FORM = dict(zip(FEATURES, [49, "Mujer", 26.4, 95, 189, 115, 50, 4.1, 4.6, 91]))
NEW_YEAR = datetime(2024, 1, 1, tzinfo=timezone.utc)

_ID = pa.int64()
_NUMBER = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_TERMS = pa.list_(pa.struct({"factors": pa.list_(_TEXT), "coefficient": _NUMBER}))
_FORM_FIELDS = {name: pa.scalar(value).type for name, value in DEFAULT_FORM.items()}

SCHEMAS = {
    "cohort": {
        "row_id": _ID,
        "clinic_id": _ID,
        "enrolled_at": _TIME,
        **dict.fromkeys([*FEATURES, "target"], _NUMBER),
    },
    "api_requests": {
        "request_id": _ID,
        "clinic_id": _ID,
        "sent_at": _TIME,
        "received_at": _TIME,
        "body": _TEXT,
    },
    "intake_forms": {
        **dict.fromkeys(["form_id", "patient_id", "clinic_id"], _ID),
        **dict.fromkeys(["submitted_at", "received_at"], _TIME),
        **_FORM_FIELDS,
    },
    "follow_ups": {
        "follow_up_id": _ID,
        "form_id": _ID,
        "recorded_at": _TIME,
        "target": _NUMBER,
    },
    "saved_models": {
        "model_id": _ID,
        "saved_at": _TIME,
        "n_train": _ID,
        "intercept": _NUMBER,
        "terms": _TERMS,
    },
    "clinics": {"clinic_id": _ID, "clinic_name": _TEXT, "district": _TEXT},
    "variable_notes": dict.fromkeys(["variable", "description", "unit"], _TEXT),
    "risk_levels": dict.fromkeys(
        ["nivel", "api_text", "local_text", "color", "emoji"], _TEXT
    ),
    "lineitem": {
        "l_orderkey": _ID,
        **dict.fromkeys(
            ["l_quantity", "l_extendedprice", "l_discount", "l_tax"], _NUMBER
        ),
    },
}


def add_file(data_dir, table_name, rows):
    """Append a Parquet file to a table. Columns are reversed to check that readers do not depend on their order."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [
        row if isinstance(row, dict) else dict(zip(SCHEMAS[table_name], row))
        for row in rows
    ]
    schema = pa.schema(reversed(SCHEMAS[table_name].items()))
    # Write to a temporary file, then rename it so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def _random_choice(rng, options):
    return options[rng.integers(len(options))]


def _random_clinic_id(rng):
    """Sample a nullable clinic ID. ID 1 is a hot key, and ID 9 has no match in the clinics table."""
    return _random_choice(rng, [1, 1, 1, 1, 2, 2, 3, 4, 9, None])


def cohort(rng):
    rows = []
    for row_id in range(-20, 1580, 2):
        x = dict(zip(FEATURES, rng.normal(0, 0.0476, 10).tolist()))
        x |= {
            "sex": _random_choice(rng, [-0.044, 0.051]),
            "age": round(x["age"], 2),
            "s2": 0.9 * x["s1"] + 0.3 * x["s2"],
        }
        signal = (
            150
            + 600 * x["bmi"]
            + 400 * x["s5"]
            - 300 * x["s3"]
            + 9000 * x["bmi"] * x["bp"]
        )
        enrolled_at = NEW_YEAR - timedelta(
            days=_random_choice(rng, [0, 365, int(rng.integers(900))]),
            seconds=_random_choice(rng, [0, 1]),
        )
        target = float(round(signal + 20 * rng.standard_t(4)))
        rows.append(
            {
                "row_id": row_id,
                "clinic_id": _random_clinic_id(rng),
                "enrolled_at": enrolled_at,
                **x,
                "target": target,
            }
        )
    for row in rows[::16]:
        row[_random_choice(rng, [*FEATURES, "target"])] = _random_choice(
            rng, [None, nan, inf, -inf]
        )
    rows[1]["target"], rows[2]["s4"] = 900.0, 0.6
    id_counter = count(5_000)
    rows += [rows[3] | {"row_id": next(id_counter), "clinic_id": 5} for _ in range(300)]
    rows += [rows[4] | {"row_id": next(id_counter), "clinic_id": 6}]
    rows += [
        rows[5 + index] | {"row_id": next(id_counter), "clinic_id": 7, "bmi": None}
        for index in range(3)
    ]
    return [*rows, rows[9] | {"row_id": 2**63 - 1}]


def body(**overrides):
    """Build a JSON request body from valid defaults, inserting `overrides` as raw JSON text."""
    values = dict.fromkeys(FEATURES, "0.01") | overrides
    return "{" + ", ".join(f'"{name}": {text}' for name, text in values.items()) + "}"


def _make_edge_case_bodies():
    valid_body = body()
    values = [
        "0.2",
        "-0.2",
        "0.20001",
        "-0.20001",
        "0",
        "1E-2",
        "49",
        "null",
        "true",
        "[0.1]",
        '{"v": 0.1}',
        "NaN",
    ]
    string_values = [
        "0.1",
        " +.5e-1 ",
        "-1.",
        "",
        "NaN",
        "Infinity",
        "0,1",
        "0.1d",
        "0x1p-4",
        "Mujer",
    ]
    suffixes = [
        ",}",
        "",
        "} x",
        "}{}",
        "}]",
        "}\n",
        ', "age": 0.1}',
        ', "age": "x"}',
        ', "age": null}',
        ', "AGE": 9}',
    ]
    suffixes += [
        ', "old": {"age": 61, "tags": ["a", null]}}',
        ', "note": "a \\"} in ' + "long " * 5_000 + 'text"}',
    ]
    return [
        *(body(bmi=value) for value in [*values, *map(json.dumps, string_values)]),
        *(valid_body[:-1] + suffix for suffix in suffixes),
        *(
            None,
            "",
            " ",
            "null",
            "0.1",
            "{}",
            f"[{valid_body}]",
            f'{{"data": {valid_body}}}',
            f"\n {valid_body}",
        ),
        *(
            valid_body.replace('"', "'"),
            valid_body.replace('"s3"', '"s3 "'),
            valid_body.replace(", ", ",\n\t"),
            body(age="3", s6='"?"'),
        ),
    ]


def api_requests(rng):
    typical_bodies = [
        json.dumps(dict(zip(FEATURES, rng.normal(0.01, 0.07, 10).round(5).tolist())))
        for _ in range(150)
    ]
    rows = []
    for request_id, text in enumerate(typical_bodies + _make_edge_case_bodies()):
        received_at = NEW_YEAR + timedelta(
            days=_random_choice(rng, [0, 3, 31, 60, 91, 200]),
            seconds=_random_choice(rng, [-1, 0, 40_000]),
        )
        sent_at = _random_choice(
            rng,
            [
                None,
                received_at,
                received_at - timedelta(days=20),
                received_at + timedelta(hours=5),
            ],
        )
        rows.append((request_id, _random_clinic_id(rng), sent_at, received_at, text))
    return rows + [rows[0]] * 100 + rows[::9]


def intake_forms(rng):
    def make_typical_form():
        int_ranges = {
            "age": (18, 81),
            "bp": (60, 141),
            "s1": (100, 301),
            "s2": (50, 251),
            "s3": (20, 101),
            "s6": (60, 150),
        }
        float_ranges = {"bmi": (15, 50), "s4": (1, 10), "s5": (3.5, 6.5)}
        return {
            **{name: int(rng.integers(*bounds)) for name, bounds in int_ranges.items()},
            **{
                name: round(rng.uniform(*bounds), _random_choice(rng, [1, 2]))
                for name, bounds in float_ranges.items()
            },
            "sex": _random_choice(rng, ["Mujer", "Hombre"]),
        }

    edge_cases = {
        "age": [17, 18, 80, 81, None, -(2**63)],
        "sex": ["hombre", "Mujer ", "", None, "pasted " * 500],
        "bmi": [14.9, 15.0, 18.4, 18.5, 25.0, 30.0, 50.0, nan, inf, -inf, None],
        "bp": [69, 70, 100, 101, 120, 121, -999, None],
        "s5": [3.5, 6.5, nan],
        "s6": [99, 100, 125, 126, 139, 140, None],
    }
    forms = [make_typical_form() for _ in range(200)] + [
        DEFAULT_FORM,
        dict.fromkeys(FEATURES),
    ]
    forms += [
        DEFAULT_FORM | {name: value}
        for name, options in edge_cases.items()
        for value in options
    ]
    rows = []
    for form_id, fields in enumerate(forms):
        submitted_at = NEW_YEAR + timedelta(
            days=_random_choice(rng, [0, 31, 91, 100, 182]),
            seconds=_random_choice(rng, [-1, 0]),
        )
        patient_id = _random_choice(rng, [7, None, int(rng.integers(40))])
        ids = {
            "form_id": form_id,
            "patient_id": patient_id,
            "clinic_id": _random_clinic_id(rng),
        }
        received_at = submitted_at + timedelta(days=_random_choice(rng, [0, 0, 120]))
        rows.append(
            {**ids, "submitted_at": submitted_at, "received_at": received_at, **fields}
        )
    return rows + [rows[0]] * 120 + rows[::9]


def follow_ups(rng, forms):
    delays = [
        timedelta(days=days, microseconds=micros)
        for days in (0, 365, 450)
        for micros in (-1, 0, 0, 1)
    ]
    rows = []
    for follow_up_id in range(360):
        form = forms[1] if follow_up_id < 120 else _random_choice(rng, forms[:240])
        typical_target = float(rng.integers(20, 350))
        target = _random_choice(
            rng, [typical_target] * 12 + [None, nan, inf, 100.0, 175.0, 250.0]
        )
        rows.append(
            (
                follow_up_id,
                form["form_id"],
                form["submitted_at"] + _random_choice(rng, delays),
                target,
            )
        )
    return [*rows, *rows[::9], (999, 123_456, NEW_YEAR, 80.0)]


def saved_models(rng):
    def make_terms(degree, features=FEATURES):
        terms = [
            factors
            for size in range(1, degree + 1)
            for factors in combinations_with_replacement(features, size)
        ]
        return [
            {"factors": terms[i], "coefficient": rng.normal(0, 400)}
            for i in rng.permutation(len(terms))
        ]

    february = NEW_YEAR + timedelta(days=31)
    march = NEW_YEAR + timedelta(days=60)
    return [
        (3, march, 10, 150.0, make_terms(1, ["sex", "s5"])),
        (2**40, february, 30, 160.0, make_terms(3)),
        (8, march, 20, 140.0, make_terms(2)),
        (
            -1,
            march + timedelta(days=100),
            0,
            99.996,
            [{"factors": ["bmi", "bmi", "s5"], "coefficient": 0.0}],
        ),
    ]


def lineitem(rng):
    def make_line_item():
        quantity = float(rng.integers(1, 51))
        price = _random_choice(
            rng, [quantity * rng.uniform(900, 2_000)] * 30 + [None, nan]
        )
        return (
            int(rng.integers(300)),
            quantity,
            price,
            int(rng.integers(11)) / 100,
            int(rng.integers(9)) / 1e6,
        )

    rows = [make_line_item() for _ in range(1_200)]
    return rows + rows[::20]


def generate_all_rows():
    rng = np.random.default_rng(7)
    forms = intake_forms(rng)
    tables = {
        "cohort": cohort(rng),
        "api_requests": api_requests(rng),
        "intake_forms": forms,
        "follow_ups": follow_ups(rng, forms),
        "saved_models": saved_models(rng),
        "lineitem": lineitem(rng),
        "clinics": [
            (1, "Uno", "Norte"),
            (2, "Uno", "Norte"),
            (3, None, "Sur"),
            (4, " Dos ", None),
            (8, "X", "Este"),
        ],
        "variable_notes": [
            ("age", "Age", "años"),
            ("bmi", '"Mass"', "kg/m²"),
            ("s4", "Ratio", None),
            ("BP", "?", "x"),
        ],
        "risk_levels": [
            (
                level,
                f'Nivel "{level}" según el servicio',
                f"**{level}** en la ficha",
                "#123456",
                "🟢",
            )
            for level in ["Bajo", "Moderado", "alto", "Muy Alto"]
        ],
    }
    return {
        name: [rows[index] for index in rng.permutation(len(rows))]
        for name, rows in tables.items()
    }


def write_all(data_dir, **overrides):
    """Write each table as three Parquet files. `overrides` maps table names to replacement rows."""
    for name, rows in (generate_all_rows() | overrides).items():
        for part in range(3):
            add_file(data_dir, name, rows[part::3])
    return str(data_dir)
