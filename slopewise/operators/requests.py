"""Parse and validate JSON scoring requests without a shuffle.

Typical bodies, well-formed or malformed, are parsed natively in Spark. The rare ones that may exceed the limits of
Spark's parser fall back to Python in a separate branch, whose scan filters out short bodies before parsing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    expr,
    from_json,
    inline,
    isnan,
    isnull,
    lit,
    try_parse_json,
    when,
)

from slopewise.functions.columns import (
    all_of,
    projection_barrier,
    failed_condition_names,
    holds,
    labelled_structs,
    literal,
    quoted,
)
from slopewise.functions.numeric import in_range
from slopewise.functions.unbounded_json import extract_json_fields

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_damage",
}

# `from_json` ignores trailing content after the first value. A body is a single value if it parses as one
# element when wrapped in an array and does not close that array itself.
_IS_SINGLE_JSON_VALUE = "json_array_length('[' || body || ']') = 1 AND json_array_length('[' || body || ',0]') = 2"

# Spark's built-in cast would also accept 'NaN', 'inf', '1d' and hexadecimal numbers.
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Shorter bodies cannot hit the parser's limits on nesting depth, number length, key length or key collisions.
_MAY_EXCEED_LIMITS = "octet_length(body) >= 500"

# Extracting more fields than this at once generates a method too large for the JVM to compile.
_FIELDS_PER_METHOD = 5


@dataclass(frozen=True)
class RequestRules:
    """Validation rules requiring every feature to be a number between `low` and `high`, inclusive."""

    features: tuple[str, ...]
    low: float
    high: float

    @property
    def accepts(self) -> Column:
        return all_of(self._conditions.values())

    @property
    def errors(self) -> Column:
        return failed_condition_names(self._conditions)

    @property
    def _conditions(self) -> dict[str, str]:
        return {name: in_range(name, self.low, self.high) for name in self.features}


def _parse_json_object(features: Sequence[str], field_type: str) -> Column:
    fields = ", ".join(f"{quoted(name)} {field_type}" for name in features)
    return from_json("body", f"{fields}, _damage string", _STRICT_JSON_OPTIONS)


def _is_well_formed(parsed_col: str) -> str:
    return f"({parsed_col} IS NOT NULL AND {parsed_col}._damage IS NULL)"


def _extract_feature_value(feature: str, lenient: bool) -> Column:
    """Extract a feature as a double. A number that overflows parses as the string "Infinity", so it comes from `_numbers`."""
    number = f"_numbers.{quoted(feature)}"
    text = f"_texts.{quoted(feature)}"
    padding = r"\p{IsWhite_Space}" if lenient else " "
    decimal_regex = literal(rf"\A{padding}*({_DECIMAL_PATTERN}){padding}*\z")
    decimal_text = f"regexp_extract({text}, {decimal_regex})" if lenient else text
    return expr(
        f"""
        CASE WHEN _is_plain THEN {number}
             WHEN NOT {_is_well_formed("_texts")} OR {text} IS NULL THEN NULL
             WHEN {text} RLIKE {decimal_regex} THEN double({decimal_text})
             ELSE coalesce(if(endswith({text}, 'Infinity"'), {number}, NULL), double('NaN')) END"""
    )


def _coerce_booleans(features: Sequence[str]) -> Column:
    """Replace JSON booleans in `_texts` with 1 and 0. Only their VARIANT type distinguishes them from strings."""
    field_template = "if(schema_of_variant(_typed.{0}) = 'BOOLEAN', if(_texts.{0} = 'true', '1', '0'), _texts.{0}) AS {0}"
    fields = (field_template.format(quoted(name)) for name in features)
    return expr(
        f"if(_typed IS NULL, _texts, struct({', '.join(fields)}, _texts._damage AS _damage))"
    )


def _parse_natively(
    requests: DataFrame, features: Sequence[str], lenient: bool
) -> DataFrame:
    """Add `_numbers`, `_is_plain`, `_texts`, and an `_is_doubtful` flag for rows that Spark may have misparsed.

    Most bodies contain plain numbers and end at their only closing brace. Those are parsed directly as
    doubles, which is twice as fast. Only the rest are parsed as strings, to be checked field by field.
    """
    parsed = (
        requests.withColumn("_numbers", _parse_json_object(features, "double"))
        .withColumn(
            "_is_plain",
            expr(_is_well_formed("_numbers") + " AND instr(body, '}') = length(body)"),
        )
        .withColumn(
            "_texts",
            when(
                expr(f"NOT _is_plain AND {_IS_SINGLE_JSON_VALUE}"),
                _parse_json_object(features, "string"),
            ),
        )
    )
    texts, needs_reparse = col("_texts"), expr(
        f"NOT _is_plain AND NOT {_is_well_formed('_texts')} AND {_MAY_EXCEED_LIMITS}"
    )
    if lenient:
        has_boolean = arrays_overlap(
            array(*(texts[name] for name in features)), lit(["false", "true"])
        )
        variant_fields = ", ".join(f"{quoted(name)}: variant" for name in features)
        parsed = parsed.withColumn(
            "_typed",
            when(has_boolean, try_parse_json("body").cast(f"struct<{variant_fields}>")),
        )
        # A VARIANT cannot represent an object with duplicate keys.
        texts, needs_reparse = _coerce_booleans(features), needs_reparse | (
            has_boolean & isnull("_typed")
        )
    projection = projection_barrier(
        texts.alias("_texts"), holds(needs_reparse).alias("_is_doubtful")
    )
    return parsed.select(*requests.columns, "_numbers", "_is_plain", projection)


def _reparse_in_python(
    requests: DataFrame, features: Sequence[str], lenient: bool
) -> DataFrame:
    """Return the rows that `_parse_natively` flags as `_is_doubtful`, with `_texts` reparsed in Python."""
    candidates = requests.filter(
        f"{_MAY_EXCEED_LIMITS} OR {lenient} AND body RLIKE 'true|false'"
    )
    fields = extract_json_fields(
        col("body"), features, ("0", "1") if lenient else ("false", "true")
    )
    texts = coalesce(fields.withField("_damage", lit(None).cast("string")), "_texts")
    return (
        _parse_natively(candidates, features, lenient)
        .filter("_is_doubtful")
        .withColumn("_texts", texts)
    )


def _decode(
    requests: DataFrame, features: Sequence[str], lenient: bool = False
) -> DataFrame:
    """Add `parse_error` and the feature columns: null if absent or null, NaN if present but non-numeric."""
    natively_parsed = _parse_natively(requests, features, lenient).filter(
        "NOT _is_doubtful"
    )
    parsed = natively_parsed.union(_reparse_in_python(requests, features, lenient))
    for start in range(0, len(features), _FIELDS_PER_METHOD):
        feature_exprs = (
            _extract_feature_value(name, lenient).alias(name)
            for name in features[start : start + _FIELDS_PER_METHOD]
        )
        parsed = parsed.select("*", projection_barrier(*feature_exprs))
    parse_error = expr(
        f"NOT _is_plain AND NOT {_is_well_formed('_texts')} AS parse_error"
    )
    return parsed.select(*requests.columns, parse_error, *features)


def parse_requests(requests: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add each feature of the JSON `body` as a number or null, and set `parse_error` if it is not a JSON object.

    Keys match exactly and at the top level only; duplicate keys use the last value. Quoted decimals parse as numbers.
    Parsing is more lenient than validation: true and false become 1 and 0, and any whitespace may pad a decimal.
    """
    return _decode(requests, features, lenient=True).replace(
        float("nan"), None, list(features)
    )


def validate_requests(requests: DataFrame, rules: RequestRules) -> DataFrame:
    """Add the features, `parse_error`, `is_valid` and `errors` ('body' or a comma-separated list of failing features).

    Only invalid requests retain their `body`, for auditing; valid ones are fully described by their features.
    """
    errors = when(col("parse_error"), "body").otherwise(rules.errors)
    validated = _decode(requests, rules.features).withColumns(
        {"is_valid": holds(rules.accepts), "errors": errors}
    )
    return validated.withColumn("body", expr("if(is_valid, NULL, body)"))


def valid_requests(requests: DataFrame, rules: RequestRules) -> DataFrame:
    """Return only the valid requests, with the same schema as `validate_requests`."""
    return validate_requests(requests, rules).filter("is_valid")


def field_errors(validated: DataFrame, rules: RequestRules) -> DataFrame:
    """Return one row per distinct request and failing `field`, with the `reason` and any offending `value`."""
    fields = {"body": ["double(NULL) AS value"]} | {
        name: [f"{quoted(name)} AS value"] for name in rules.features
    }
    value = col("value")
    is_body = col("field") == "body"
    reason = (
        when(is_body, "malformed")
        .when(value.isNull(), "missing")
        .when(isnan(value), "not_a_number")
        .when(value < rules.low, "too_low")
        .when(value > rules.high, "too_high")
    )
    return (
        validated.filter("NOT is_valid")
        .dropDuplicates(["request_id"])
        .select("request_id", "parse_error", inline(labelled_structs("field", fields)))
        .filter((is_body == col("parse_error")) & reason.isNotNull())
        .select(
            "request_id",
            "field",
            reason.alias("reason"),
            when(~isnan(value), value).alias("value"),
        )
    )
