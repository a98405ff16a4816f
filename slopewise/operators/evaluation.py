"""Evaluation metrics and comparison tables for the models in a study."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from slopewise.functions.aggregates import bias, mae, r2_score, rmse
from slopewise.functions.bands import Band, Bands
from slopewise.functions.polynomial import evaluate
from slopewise.model import Model
from slopewise.operators.least_squares import Factor
from slopewise.operators.predict import predict_each
from slopewise.operators.study import Study
from slopewise.operators.validation import fold_scores, mean_and_std
from slopewise.sources.tables import local_table

# Thresholds for the train/test R² gap. At exactly 0.1, both `is_overfit` and `generalizes` are false.
OVERFIT_GAP = 0.10
GAP_BANDS = Bands(
    (Band("excellent", 0.05), Band("mild", 0.15, inclusive=True)), top="severe"
)


def is_overfit(gap: str) -> Column:
    return col(gap) > OVERFIT_GAP


def generalizes(gap: str) -> Column:
    return col(gap) < OVERFIT_GAP


def compare_models(study: Study, *, cross_validated: bool = True) -> DataFrame:
    """Return unrounded metrics and overfitting flags per degree. CV columns are null without cross-validation or folds."""
    cv_scores = (
        fold_scores(study, study.fit_degrees, study.design.degrees)
        if cross_validated
        else {}
    )
    rows = []
    for degree, model in study.models.items():
        train = study.train.score(model)
        test = study.test.score(model)
        scores = (
            train.r2,
            test.r2,
            train.rmse,
            test.rmse,
            *mean_and_std(cv_scores.get(degree, [None])),
        )
        rows.append(
            (
                degree,
                len(model.coefficients),
                train.n,
                test.n,
                *scores,
                degree == study.best_degree,
            )
        )
    schema = (
        "degree int, n_terms int, n_train bigint, n_test bigint, r2_train double, r2_test double, "
        "rmse_train double, rmse_test double, cv_mean double, cv_std double, is_best boolean"
    )
    derived_cols = {
        "gap_band": GAP_BANDS.label("gap"),
        "is_overfit": is_overfit("gap"),
        "generalizes": generalizes("gap"),
        "pct_explained": 100 * col("r2_test"),
    }
    metrics_df = local_table(study.spark, rows, schema)
    return metrics_df.withColumn("gap", col("r2_train") - col("r2_test")).withColumns(
        derived_cols
    )


def absolute_errors(study: Study) -> DataFrame:
    """Compute `mae_train` and `mae_test` per degree. Unlike squared errors, these require a scan of the data."""
    holdout_df = study.holdout.rows.withColumn("_is_test", study.holdout.is_test)
    abs_error = F.abs(col(study.design.target) - col("prediction"))
    return (
        predict_each(holdout_df, study.models, "degree")
        .groupBy("degree")
        .agg(
            avg(when(~col("_is_test"), abs_error)).alias("mae_train"),
            avg(when(col("_is_test"), abs_error)).alias("mae_test"),
        )
    )


def error_metrics(
    df: DataFrame, by: Sequence[str], actual_col: str, predicted_col: str
) -> DataFrame:
    """Compute count, bias, RMSE, MAE and R² per group, skipping rows where either value is missing."""
    return (
        df.dropna(subset=[actual_col, predicted_col])
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            bias(actual_col, predicted_col).alias("bias"),
            rmse(actual_col, predicted_col).alias("rmse"),
            mae(actual_col, predicted_col).alias("mae"),
            r2_score(actual_col, predicted_col).alias("r2"),
        )
    )


def flag_best_metrics(metrics_df: DataFrame) -> DataFrame:
    """Round the test metrics for display and flag the best value of each, including ties."""
    rounded_df = metrics_df.withColumns(
        {"r2_test": F.round("r2_test", 4), "rmse_test": F.round("rmse_test", 2)}
    )
    max_r2, min_rmse = rounded_df.agg(F.max("r2_test"), F.min("rmse_test")).first()
    flag_cols = {
        "best_r2": col("r2_test") == max_r2,
        "best_rmse": col("rmse_test") == min_rmse,
    }
    return rounded_df.withColumns(flag_cols).fillna(False, list(flag_cols))


def compare_candidates(
    study: Study, candidates: Mapping[str, Model]
) -> tuple[DataFrame, str | None]:
    """Return each candidate's test metrics and the name of the one with the highest R² (the first on ties)."""
    scores = {name: study.test.score(model) for name, model in candidates.items()}
    best_name = (
        max(scores, key=lambda name: scores[name].r2) if study.test.n >= 2 else None
    )
    rows = [
        (name, score.n, score.r2, score.rmse, name == best_name)
        for name, score in scores.items()
    ]
    schema = "candidate string, n_test bigint, r2_test double, rmse_test double, is_best boolean"
    return local_table(study.spark, rows, schema), best_name


def coefficients(study: Study) -> DataFrame:
    """Return the coefficients for each degree, along with the rank of its design matrix."""
    rows = []
    for degree, model in study.models.items():
        rank = study.train.rank(list(model.coefficients))
        rows += [
            (degree, term, value, rank) for term, value in model.named_coefficients()
        ]
    return local_table(
        study.spark,
        rows,
        "degree int, term string, coefficient double, design_rank int",
    )


def coefficient_ranking(study: Study) -> DataFrame:
    """Rank the linear model's coefficients by descending magnitude, breaking ties by feature order."""
    model = study.models[1]
    sorted_coefficients = sorted(
        model.coefficients.items(), key=lambda item: -abs(item[1])
    )
    rows = [
        (feature, rank, value, "↑" if value > 0 else "↓", model.intercept)
        for rank, ((feature,), value) in enumerate(sorted_coefficients, start=1)
    ]
    schema = "feature string, rank int, coefficient double, direction string, intercept double"
    return local_table(study.spark, rows, schema)


def response_curve(study: Study, feature: str, num_points: int = 200) -> DataFrame:
    """Evaluate each model over the range of one feature, holding the others at their means.

    The range and means come from the combined train and test sets. The curve describes a single
    representative record; it is not an average of per-row predictions.
    """
    models = study.models
    combined_factor = Factor.merge([study.test, study.train])
    grid = np.linspace(*combined_factor.ranges[feature], num_points)
    feature_values = {
        name: combined_factor.mean(name) for name in study.design.features
    } | {feature: grid}
    rows = [
        (degree, point, x, prediction)
        for degree, model in models.items()
        for point, (x, prediction) in enumerate(
            zip(grid, evaluate(model, feature_values))
        )
    ]
    return local_table(
        study.spark, rows, "degree int, point int, x double, prediction double"
    )
