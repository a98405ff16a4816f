"""Validation, default values and normalisation for forms entered in raw units."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, concat_ws, count, count_if, expr, inline

from slopewise.functions.aggregates import population_std
from slopewise.functions.bands import Bands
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
from slopewise.operators.profile import annotate_columns
from slopewise.sources.tables import local_table


@dataclass(frozen=True)
class ModelScale:
    """Scaling parameters: standardised values are multiplied by `spread` and rounded to `places` decimals."""

    spread: float
    places: int


@dataclass(frozen=True)
class Measurement:
    """A numeric field with an inclusive valid range, a default, and a fixed mean and standard deviation.

    As with `Choice`, its methods return SQL expression strings, which `Form` combines into columns.
    """

    name: str
    low: float
    high: float
    default: float
    mean: float
    std: float

    def is_allowed(self) -> str:
        return in_range(self.name, self.low, self.high)

    def is_blank(self) -> str:
        return f"{quoted(self.name)} IS NULL OR isnan({quoted(self.name)})"

    def normalized(self, scale: ModelScale) -> str:
        """Return SQL that converts the value to the model scale. Non-finite values become null.

        Rounding uses floating point because Spark's `round` builds a decimal for every value. Very large
        values skip rounding: it could overflow, and they have no fractional part.
        """
        value = f"double({quoted(self.name)})"
        scaled = f"({value} - {literal(self.mean)}) / {literal(self.std)} * {literal(scale.spread)}"
        return f"""
            CASE WHEN abs({value}) < 1e100 THEN rint({scaled} * 1e{scale.places}) / 1e{scale.places}
                 WHEN abs({value}) < double('Infinity') THEN {scaled} END"""


@dataclass(frozen=True)
class Choice:
    """A categorical field whose labels are matched exactly and encoded as values on the model scale."""

    name: str
    codes: Mapping[str, float]
    default: str

    def is_allowed(self) -> str:
        return f"{quoted(self.name)} IN ({', '.join(map(literal, self.codes))})"

    def is_blank(self) -> str:
        return f"{quoted(self.name)} IS NULL"

    def normalized(self, scale: ModelScale) -> str:
        """Return SQL that encodes the label. Unknown labels get the default's code, and nulls are preserved."""
        when_clauses = " ".join(
            f"WHEN {literal(label)} THEN {literal(code)}"
            for label, code in self.codes.items()
        )
        code = f"CASE {quoted(self.name)} {when_clauses} ELSE {literal(self.codes[self.default])} END"
        return f"if({self.is_blank()}, NULL, double({code}))"


@dataclass(frozen=True)
class Form:
    """A form definition. `fields` is in feature order; `categories` maps each category to a field and its bands."""

    fields: tuple[Measurement | Choice, ...]
    scale: ModelScale
    categories: Mapping[str, tuple[str, Bands]]

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields)

    @property
    def accepts(self) -> Column:
        return all_of(field.is_allowed() for field in self.fields)


def deduplicate_forms(forms_df: DataFrame) -> DataFrame:
    """Deduplicate by `form_id`. Duplicates match in every column, and each task drops its own before the shuffle."""
    return forms_df.dropDuplicates(["form_id"])


def deduplicate_entries(forms_df: DataFrame, form: Form) -> DataFrame:
    """Select distinct form ids and fields. Strings are hashed as grouping keys; as aggregates they would force a sort."""
    return forms_df.select("form_id", *form.names).distinct()


def validate_forms(forms_df: DataFrame, form: Form) -> DataFrame:
    """Add `is_valid` and `errors`, a comma-separated list of the invalid fields in field order."""
    errors = failed_condition_names(
        {field.name: field.is_allowed() for field in form.fields}
    )
    return forms_df.withColumns({"is_valid": holds(form.accepts), "errors": errors})


def fill_defaults(forms_df: DataFrame, form: Form) -> DataFrame:
    """Fill null and NaN fields with their defaults and count them in `n_filled`. Invalid values are left unchanged."""
    filled_cols = {
        field.name: expr(
            f"if({field.is_blank()}, {literal(field.default)}, {quoted(field.name)})"
        )
        for field in form.fields
    }
    missing_count = expr(
        " + ".join(f"int({field.is_blank()})" for field in form.fields)
    )
    return forms_df.withColumns({**filled_cols, "n_filled": missing_count})


def normalize(forms_df: DataFrame, form: Form) -> DataFrame:
    """Convert each field to the model scale, without validation or clipping."""
    normalized_cols = (
        expr(f"{field.normalized(form.scale)} AS {quoted(field.name)}")
        for field in form.fields
    )
    return forms_df.select(
        *(name for name in forms_df.columns if name not in form.names),
        projection_barrier(*normalized_cols),
    )


def categorize(forms_df: DataFrame, form: Form) -> DataFrame:
    """Add the form's category labels by binning the raw values."""
    return forms_df.withColumns(
        {
            category: bands.label(name)
            for category, (name, bands) in form.categories.items()
        }
    )


def record_summary(
    forms_df: DataFrame, form: Form, metadata_df: DataFrame
) -> DataFrame:
    """Return one row per form and field, containing the raw value with its unit and the normalised value."""
    field_exprs = {
        field.name: [
            f"string({quoted(field.name)}) AS text",
            f"{field.normalized(form.scale)} AS normalized",
        ]
        for field in form.fields
    }
    unpivoted_df = forms_df.select(
        "form_id", inline(labelled_structs("variable", field_exprs))
    )
    return annotate_columns(unpivoted_df, metadata_df, form.names).select(
        "form_id",
        "variable",
        concat_ws(" ", "text", "unit").alias("entered"),
        "normalized",
    )


def field_report(forms_df: DataFrame, form: Form) -> DataFrame:
    """Count missing, invalid and default values per field across the deduplicated forms."""
    count_exprs = {
        field.name: [
            f"count_if({field.is_blank()}) AS n_missing",
            f"count_if(NOT ({field.is_blank()} OR {field.is_allowed()})) AS n_invalid",
            f"count_if({quoted(field.name)} = {literal(field.default)}) AS n_default",
        ]
        for field in form.fields
    }
    field_counts = labelled_structs("variable", count_exprs)
    totals_df = deduplicate_entries(forms_df, form).agg(
        count("*").alias("n_forms"), field_counts.alias("fields")
    )
    return totals_df.select("n_forms", inline("fields"))


def audit_normalization(
    forms_df: DataFrame, form: Form, low: float, high: float
) -> DataFrame:
    """Compare each measurement's observed mean and standard deviation with its fixed reference values.

    `n_beyond` counts the forms whose normalised value lies outside `[low, high]`.
    """
    measurements = [field for field in form.fields if isinstance(field, Measurement)]
    field_exprs = {
        field.name: [
            f"double({quoted(field.name)}) AS value",
            f"{field.normalized(form.scale)} AS normalized",
        ]
        for field in measurements
    }
    observed_df = (
        forms_df.select(inline(labelled_structs("feature", field_exprs)))
        .groupBy("feature")
        .agg(
            count("*").alias("n"),
            avg("value").alias("mean"),
            population_std("value").alias("std"),
            count_if(~col("normalized").between(low, high)).alias("n_beyond"),
        )
    )
    reference_rows = [(field.name, field.mean, field.std) for field in measurements]
    reference_df = local_table(
        forms_df.sparkSession,
        reference_rows,
        "feature string, fixed_mean double, fixed_std double",
    )
    return reference_df.join(observed_df, "feature", "left").selectExpr(
        "feature",
        "coalesce(n, 0) AS n",
        "mean",
        "std",
        "(mean - fixed_mean) / fixed_std AS shift",
        "std / fixed_std AS std_ratio",
        "coalesce(n_beyond, 0) AS n_beyond",
    )
