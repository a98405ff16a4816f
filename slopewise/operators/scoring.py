"""Service and local scoring modes, which map a record to a score `prediccion` and a risk level `nivel`.

The service rejects out-of-range values, rounds the prediction and then bins it. Local mode
accepts any valid form, clamps the prediction and bins it unrounded. Scoring needs no shuffles or
joins, so the same functions work for batch and streaming.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnull,
    lit,
    size,
    struct,
    unix_micros,
    when,
)

from slopewise.functions.bands import Bands
from slopewise.functions.columns import (
    projection_barrier,
    constant_array,
    lookup_constant,
)
from slopewise.functions.numeric import clamp
from slopewise.functions.polynomial import predict_with_selected_model
from slopewise.model import Model
from slopewise.operators.forms import Form, deduplicate_forms, normalize, validate_forms
from slopewise.operators.predict import predict
from slopewise.operators.requests import RequestRules, validate_requests
from slopewise.sources.model_store import SavedModel, iter_model_history

UNKNOWN_LEVEL_EMOJI = "⚪"


@dataclass(frozen=True)
class ScoringRules:
    """Validation rules for requests and forms, and settings for converting a prediction to a score and risk level."""

    request: RequestRules
    form: Form
    levels: Bands
    service_places: int
    local_range: tuple[float, float]

    def service_score(self, prediction_col: str) -> Column:
        return F.round(prediction_col, self.service_places)

    def local_score(self, prediction_col: str) -> Column:
        return clamp(prediction_col, *self.local_range)

    def with_level(self, scored: DataFrame) -> DataFrame:
        return scored.withColumn("nivel", self.levels.label("prediccion"))


@dataclass(frozen=True)
class Advice:
    """The messages, colour and icon of each risk level."""

    by_level: Mapping[str, Row]

    @staticmethod
    def load(advice_df: DataFrame, levels: Bands) -> Advice:
        """Load advice for the known risk levels from a lookup table with the unique key `nivel`."""
        return Advice(
            {
                row.nivel: row
                for row in advice_df.filter(col("nivel").isin(*levels.labels)).collect()
            }
        )

    def attach(
        self, df: DataFrame, mode: Column | str, default_emoji: str | None = None
    ) -> DataFrame:
        """Add `descripcion`, `color` and `emoji` for each row's `nivel`. `mode` selects the 'api' or 'local' message."""
        message = when(lit(mode) == "api", self._entry("api_text")).otherwise(
            self._entry("local_text")
        )
        emoji = coalesce(self._entry("emoji"), lit(default_emoji))
        return df.withColumns(
            {"descripcion": message, "color": self._entry("color"), "emoji": emoji}
        )

    def _entry(self, column: str) -> Column:
        if not self.by_level:
            return lit(None).cast("string")
        return lookup_constant(
            {level: row[column] for level, row in self.by_level.items()}, "nivel"
        )


def score_requests(
    validated: DataFrame, model: Model, rules: ScoringRules
) -> DataFrame:
    """Add the service's `prediccion` and `nivel`, both null where `is_valid` is false."""
    score = when(col("is_valid"), rules.service_score("prediccion"))
    return rules.with_level(
        predict(validated, model, "prediccion").withColumn("prediccion", score)
    )


def process_requests(
    requests: DataFrame, model: Model, rules: ScoringRules, advice: Advice
) -> DataFrame:
    """Parse, validate and score raw requests, then add advice messages. A malformed body only fails its own row."""
    scored = score_requests(validate_requests(requests, rules.request), model, rules)
    return advice.attach(scored, "api").drop("color", "emoji")


def _score_as_of(
    valid_requests: DataFrame, history: Sequence[SavedModel], rules: ScoringRules
) -> DataFrame:
    saved_at = constant_array(entry.saved_at for entry in history)
    active_model_index = (
        size(
            F.filter(
                saved_at, lambda timestamp: timestamp <= unix_micros("received_at")
            )
        )
        - 1
    )
    score_cols = {
        "model_id": get(
            constant_array(entry.model_id for entry in history), "_index"
        ).cast("long"),
        "prediccion": rules.service_score(
            predict_with_selected_model([entry.model for entry in history], "_index")
        ),
    }
    return (
        valid_requests.withColumn("_index", active_model_index)
        .withColumns(score_cols)
        .drop("_index")
    )


def score_requests_as_of(
    valid_requests: DataFrame, registry: DataFrame, rules: ScoringRules
) -> DataFrame:
    """Score valid requests with the model active at `received_at`; requests that predate the first model get nulls.

    The models' effective timestamps are embedded as literals, which avoids a range join.
    """
    first_batch, *later_batches = iter_model_history(registry)
    scored_dfs = []
    for model_batch in reversed(later_batches):
        in_batch_range = unix_micros("received_at") >= model_batch[0].saved_at
        scored_dfs.append(
            _score_as_of(valid_requests.filter(in_batch_range), model_batch, rules)
        )
        valid_requests = valid_requests.filter(~in_batch_range)
    return rules.with_level(
        reduce(
            DataFrame.union,
            scored_dfs,
            _score_as_of(valid_requests, first_batch, rules),
        )
    )


def response(features: Sequence[str]) -> Column:
    """Build the service response struct from a row's score, risk level, advice message and input features."""
    return struct(
        "prediccion", "nivel", "descripcion", struct(*features).alias("datos_recibidos")
    )


def nest_request_features(responses: DataFrame, features: Sequence[str]) -> DataFrame:
    """Nest the features in `datos_recibidos` to match the response schema. The struct is null for rejected requests."""
    return responses.withColumn(
        "datos_recibidos", when(col("is_valid"), struct(*features))
    ).drop(*features)


def _validate_and_normalize(forms: DataFrame, form: Form) -> DataFrame:
    return normalize(
        validate_forms(forms, form).withColumn("entered", struct(*form.names)), form
    )


def score_forms_locally(
    forms: DataFrame, model: Model, rules: ScoringRules
) -> DataFrame:
    """Validate, normalise and score forms in local mode; invalid forms get nulls.

    Fields are overwritten with their normalised values, and the originals are kept in the struct `entered`.
    """
    score = when(col("is_valid"), rules.local_score("prediccion"))
    return rules.with_level(
        predict(
            _validate_and_normalize(forms, rules.form), model, "prediccion"
        ).withColumn("prediccion", score)
    )


def score_valid_forms(forms: DataFrame, model: Model, rules: ScoringRules) -> DataFrame:
    """Score only the valid forms in local mode. The validation predicates are pushed down to the scan."""
    return score_forms_locally(forms.filter(rules.form.accepts), model, rules)


def score_forms_via_service(
    forms: DataFrame, model: Model, rules: ScoringRules, advice: Advice
) -> DataFrame:
    """Validate and normalise forms, then score them in service mode.

    `status` is 'invalid' if form validation fails, 'rejected' if service validation fails, and 'scored' otherwise.
    `errors` lists the fields that failed the corresponding validation.
    """
    passes_form = col("is_valid")
    passes_service = col("service_errors") == ""
    validation_cols = {
        "status": when(~passes_form, "invalid")
        .when(passes_service, "scored")
        .otherwise("rejected"),
        "errors": when(passes_form, col("service_errors")).otherwise(col("errors")),
        "is_valid": passes_form & passes_service,
    }
    validated = _validate_and_normalize(forms, rules.form).select(
        "*", projection_barrier(rules.request.errors.alias("service_errors"))
    )
    scored = score_requests(
        validated.withColumns(validation_cols).drop("service_errors"), model, rules
    )
    with_advice = advice.attach(scored, "api", UNKNOWN_LEVEL_EMOJI).drop("color")
    return with_advice.withColumn("emoji", when(col("is_valid"), col("emoji")))


def find_scoring_mismatches(
    forms: DataFrame, model: Model, rules: ScoringRules
) -> DataFrame:
    """Return the distinct valid forms where the two modes differ by more than rounding, with the first matching `reason`."""
    valid_forms = normalize(forms.filter(rules.form.accepts), rules.form)
    predicted = predict(
        valid_forms.withColumn("is_accepted", rules.request.accepts), model, "predicted"
    )
    local_score = rules.local_score("predicted")
    service_score = when(col("is_accepted"), rules.service_score("predicted"))
    scored = predicted.select(
        "form_id",
        "predicted",
        projection_barrier(local_score.alias("local"), service_score.alias("service")),
    )
    local_level = rules.levels.label("local")
    service_level = rules.levels.label("service")
    reason = (
        when(isnull("service"), "rejected")
        .when(local_level != service_level, "level")
        .when(col("local") != col("predicted"), "clamped")
    )
    return deduplicate_forms(scored.filter(reason.isNotNull())).select(
        "form_id",
        reason.alias("reason"),
        col("local").alias("local_prediccion"),
        local_level.alias("local_nivel"),
        col("service").alias("api_prediccion"),
        service_level.alias("api_nivel"),
    )
