"""Feature preparation and model inference. None of these transformations shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, isnull, posexplode

from slopewise.functions.columns import projection_barrier, constant_array, quoted
from slopewise.functions.numeric import finite_or_null, is_finite
from slopewise.functions.polynomial import (
    MAX_NATIVE_TERMS,
    prediction,
    predictions,
    term_values,
)
from slopewise.model import Model, monomials
from slopewise.sources.model_store import iter_model_history


def non_finite_to_null(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Select `key` and `columns`, replace NaN and infinite values with null, and add a per-row `n_missing` count."""
    cleaned = df.select(key, *(finite_or_null(name).alias(name) for name in columns))
    return cleaned.withColumn(
        "n_missing", sum(isnull(name).cast("int") for name in columns)
    )


def assemble_features(
    df: DataFrame, key: str, features: Sequence[str], target: str
) -> DataFrame:
    """Assemble each complete row into a `features` array, in the given order, and a `label`."""
    complete_rows = df.filter(is_finite(*features, target))
    return complete_rows.select(
        key, array(*features).alias("features"), col(target).alias("label")
    )


def polynomial_features(
    df: DataFrame, key: str, features: Sequence[str], degree: int
) -> DataFrame:
    """Expand rows with finite features into a `terms` array of all monomials up to `degree`."""
    # These rows have no nulls; fillna marks the columns non-nullable, keeping null checks out of the long generated code.
    expanded = df.filter(is_finite(*features)).fillna(0.0, list(features))
    terms = monomials(features, degree)
    chunk_cols = []
    for start in range(0, len(terms), MAX_NATIVE_TERMS):
        chunk_cols.append(f"_terms_from_{start}")
        expanded = expanded.select(
            "*",
            projection_barrier(
                term_values(terms[start : start + MAX_NATIVE_TERMS]).alias(
                    chunk_cols[-1]
                )
            ),
        )
    return expanded.select(key, concat(*chunk_cols).alias("terms"))


def _columns_except(df: DataFrame, *excluded: str) -> list[str]:
    return [quoted(name) for name in df.columns if name not in excluded]


def predict(df: DataFrame, model: Model, output_col: str = "prediction") -> DataFrame:
    """Add the model's prediction as `output_col`, without rounding or clamping."""
    return df.select(
        *_columns_except(df, output_col),
        projection_barrier(prediction(model).alias(output_col)),
    )


def predict_each(
    df: DataFrame, models: Mapping[int | str, Model], model_col: str
) -> DataFrame:
    """Return one row per input row and model, with the model's key in `model_col` and its `prediction`."""
    exploded_predictions = posexplode(predictions(list(models.values()))).alias(
        model_col, "prediction"
    )
    scored = df.select(
        *_columns_except(df, model_col, "prediction"), exploded_predictions
    )
    return scored.withColumn(model_col, constant_array(models)[col(model_col)])


def feature_contributions(
    df: DataFrame, model: Model, features: Sequence[str]
) -> DataFrame:
    """Return one row per input row and `feature`, with its `contribution` to the prediction relative to the intercept."""
    contribution_models = {feature: model.share_of(feature) for feature in features}
    return predict_each(df, contribution_models, "feature").withColumnRenamed(
        "prediction", "contribution"
    )


def predict_saved(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per input row and model in the registry, with its `model_id` and `prediction`."""
    model_batches = (
        {entry.model_id: entry.model for entry in batch}
        for batch in iter_model_history(registry)
    )
    scored = reduce(
        DataFrame.union,
        (predict_each(df, models, "model_id") for models in model_batches),
    )
    return scored.withColumn("model_id", col("model_id").cast("long"))
