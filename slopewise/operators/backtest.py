"""Backtest monthly retraining: fit on the labels available at the start of each month and evaluate on that month.

One pass summarises rows by the month their label becomes available, and each month's fits merge those factors.
A second pass scores each row with its month's models, so the number of passes is independent of the number of months.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    lit,
    posexplode,
    timestamp_micros,
    unix_date,
    unix_micros,
)

from slopewise.functions.aggregates import bias, mae, r2_score, rmse
from slopewise.functions.columns import lookup_constant, quoted
from slopewise.functions.dates import SECONDS_PER_DAY, utc_month
from slopewise.functions.numeric import is_finite
from slopewise.functions.polynomial import predict_with_selected_model
from slopewise.model import Model, monomials
from slopewise.operators.least_squares import Design, Factor


def backtest_by_month(
    df: DataFrame, design: Design, timestamp_col: str, label_delay_days: int
) -> DataFrame:
    """Return `n_train`, `n_test`, `bias`, `rmse`, `mae` and `r2` per `degree` and UTC `month` of `timestamp_col`.

    Only complete rows are used. A label becomes available `label_delay_days` after its row's timestamp and is used for
    months that start strictly later. Metrics are null unless there are more training rows than the degree has terms.
    """
    event_time = col(quoted(timestamp_col))
    label_time = timestamp_micros(
        unix_micros(event_time) + label_delay_days * SECONDS_PER_DAY * 1_000_000
    )
    complete_df = df.filter(
        is_finite(*design.columns) & event_time.isNotNull()
    ).withColumn("_month", unix_date(utc_month(event_time)))
    months = sorted(
        month for (month,) in complete_df.select("_month").distinct().collect()
    )
    factors = design.summarizer.collect(complete_df, unix_date(utc_month(label_time)))
    n_train = {}
    models_by_degree = {degree: {} for degree in design.degrees}
    for month, train_factor in _iter_training_factors(months, design, factors):
        n_train[month] = train_factor.n
        for degree, models in models_by_degree.items():
            if train_factor.n > len(terms := monomials(design.features, degree)):
                models[month] = train_factor.fit(terms)

    prediction_cols = []
    for degree, models in models_by_degree.items():
        complete_df = complete_df.withColumn(
            f"_choice_{degree}",
            _look_up_by_month({month: index for index, month in enumerate(models)}),
        )
        prediction_cols.append(
            _predict_or_null(list(models.values()), f"_choice_{degree}")
        )
    predictions_df = complete_df.select(
        "_month",
        col(quoted(design.target)).alias("actual"),
        posexplode(array(*prediction_cols)),
    )
    metrics = {"bias": bias, "rmse": rmse, "mae": mae, "r2": r2_score}
    metric_exprs = (
        metric("actual", "col").alias(name) for name, metric in metrics.items()
    )
    return (
        predictions_df.groupBy("_month", "pos")
        .agg(count("*").alias("n_test"), *metric_exprs)
        .select(
            date_from_unix_date("_month").alias("month"),
            (col("pos") + 1).alias("degree"),
            _look_up_by_month(n_train).cast("long").alias("n_train"),
            "n_test",
            *metrics,
        )
    )


def _iter_training_factors(
    months: list[int], design: Design, factors: dict[int, Factor]
) -> Iterator[tuple[int, Factor]]:
    """Yield each month with the merged factor of all rows labelled in earlier months. `months` must be ascending."""
    train_factor = design.summarizer.empty()
    for month in months:
        train_factor = Factor.merge(
            [
                train_factor,
                *(
                    factors.pop(label_month)
                    for label_month in sorted(factors)
                    if label_month < month
                ),
            ]
        )
        yield month, train_factor


def _look_up_by_month(values_by_month: dict[int, int]) -> Column:
    return (
        lookup_constant(values_by_month, "_month")
        if values_by_month
        else lit(None).cast("int")
    )


def _predict_or_null(models: list[Model], model_index_col: str) -> Column:
    return (
        predict_with_selected_model(models, model_index_col)
        if models
        else lit(None).cast("double")
    )
