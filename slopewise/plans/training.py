"""Training jobs that split the labelled table, fit models of degree 1 to 3 and save the best one."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from slopewise.clinical import (
    COHORT,
    CUBIC_DESIGN,
    ENROLMENTS,
    FEATURES,
    LINEAR_DESIGN,
    MODEL_NAMES,
    TARGET,
)
from slopewise.functions.columns import lookup_constant
from slopewise.functions.numeric import is_finite
from slopewise.ml.chains import describe_pipeline, save_pipeline
from slopewise.ml.preparation import CorrelationSelector, IQRClipper, NumericAssembler
from slopewise.ml.regression import (
    LeastSquares,
    MeanRegressor,
    MonomialExpander,
    PolynomialRegression,
)
from slopewise.ml.trials import Experiment
from slopewise.operators import (
    evaluation,
    grouped_fit,
    predict,
    profile,
    robust,
    selection,
    split,
    validation,
)
from slopewise.operators.backtest import backtest_by_month
from slopewise.operators.least_squares import Design
from slopewise.operators.quantile_fit import quantile_report
from slopewise.operators.residuals import actual_vs_predicted
from slopewise.operators.split import FOLDS, Holdout
from slopewise.operators.study import Study
from slopewise.plans.inputs import build_cohort_study, load_complete_cohort
from slopewise.session import run_concurrently
from slopewise.sources.model_store import ModelStore
from slopewise.sources.reports import write_table, write_tables
from slopewise.sources.tables import Table, local_table
from slopewise.sources.workspace import materialize, resolve_output_folder

logger = logging.getLogger(__name__)

CURVE_FEATURE = "bmi"
RIDGE_EXPONENTS = range(-10, -3)
MIN_CLINIC_ROWS = 30
MIN_TRIAL_ROWS = 10
QUANTILE_PERCENTS = (10, 50, 90)

# The target is progression one year after enrolment, so labels are unavailable until then.
LABEL_DELAY_DAYS = 365

ORDER_LINES = Table(
    "lineitem",
    "l_orderkey bigint, l_quantity double, l_extendedprice double, l_discount double, l_tax double",
)
ORDER_REVENUE = Design(("n_lines", "quantity", "discount", "tax"), "revenue", degree=3)


def _holdout(spark: SparkSession, data_dir: str) -> Holdout:
    return Holdout(load_complete_cohort(spark, data_dir), "row_id")


def train_select_save_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, cross-validate and compare the three models, save the best, and return the comparison.

    Writes the `model`, `comparison`, `row_counts`, `linear_coefficients`,
    `actual_vs_predicted` and `response_curves` tables.
    """
    folder = resolve_output_folder(spark, output_dir, "training")
    cohort_df = COHORT.read(spark, data_dir)
    study = Study(cohort_df, "row_id", CUBIC_DESIGN, folds=FOLDS)
    counts = (
        study.holdout.n_train,
        study.holdout.n_test,
        cohort_df.count() - study.holdout.n,
    )
    logger.info("Training on %d rows and testing on %d; %d are incomplete", *counts)
    metric_cols = (
        "r2_train",
        "r2_test",
        "rmse_train",
        "rmse_test",
        "cv_mean",
        "cv_std",
        "gap",
    )
    tables = write_tables(
        folder,
        comparison=evaluation.compare_models(study).select(
            "degree", "n_terms", *metric_cols, "is_overfit", "is_best"
        ),
        row_counts=local_table(
            spark, [counts], "n_train bigint, n_test bigint, n_incomplete bigint"
        ),
        linear_coefficients=evaluation.coefficient_ranking(study),
        actual_vs_predicted=actual_vs_predicted(study),
        response_curves=evaluation.response_curve(study, CURVE_FEATURE),
    )
    ModelStore(spark, folder).save(study.best_model)
    return tables["comparison"]


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all evaluation metrics for the three models, rounded for display."""
    study = build_cohort_study(spark, data_dir, folds=FOLDS)
    metrics_df = evaluation.compare_models(study).join(
        evaluation.absolute_errors(study), "degree"
    )
    return metrics_df.select(
        "degree",
        lookup_constant(MODEL_NAMES, "degree").alias("model"),
        *(
            F.round(name, 4).alias(name)
            for name in ("r2_train", "r2_test", "cv_mean", "cv_std", "gap")
        ),
        *(
            F.round(name, 2).alias(name)
            for name in ("rmse_train", "rmse_test", "mae_train", "mae_test")
        ),
    )


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model with the highest test R-squared and its supporting metrics, without saving it."""
    best_df = evaluation.compare_models(build_cohort_study(spark, data_dir)).filter(
        "is_best"
    )
    model_name = lookup_constant(MODEL_NAMES, "degree").alias("model")
    return best_df.select(
        "degree",
        model_name,
        "r2_test",
        "pct_explained",
        "rmse_test",
        "gap",
        "generalizes",
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a feature vector and label for each complete row, and log the number of rows dropped."""
    cohort_df = COHORT.read(spark, data_dir)
    shape = profile.table_shape(cohort_df, FEATURES, TARGET).first()
    n_dropped = shape.n_rows - shape.n_complete_rows
    log_level = logging.WARNING if n_dropped else logging.INFO
    logger.log(
        log_level, "Left out %d of %d rows as incomplete", n_dropped, shape.n_rows
    )
    return predict.assemble_features(cohort_df, "row_id", FEATURES, TARGET)


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each row's features into 285 polynomial and interaction terms, up to degree 3."""
    return predict.polynomial_features(
        COHORT.read(spark, data_dir), "row_id", FEATURES, CUBIC_DESIGN.degree
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete row's assignment and position in an exact, deterministic 80/20 train/test split."""
    return split.train_test_split(_holdout(spark, data_dir)).select(
        "row_id", "split", "pos"
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, percentages and target statistics for the training and test sets."""
    return split.split_summary(_holdout(spark, data_dir), FEATURES, TARGET)


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's position and its assignment to one of five contiguous folds."""
    return split.kfold_assign(_holdout(spark, data_dir)).select("row_id", "pos", "fold")


def coefficient_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the linear baseline's coefficients by magnitude and report the direction of each effect."""
    return evaluation.coefficient_ranking(
        build_cohort_study(spark, data_dir, LINEAR_DESIGN)
    )


def fit_polynomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and number of linearly independent terms for the quadratic and cubic models."""
    return evaluation.coefficients(build_cohort_study(spark, data_dir)).filter(
        "degree > 1"
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's per-fold R-squared from five-fold cross-validation on the training set."""
    return validation.cross_validate(build_cohort_study(spark, data_dir, folds=FOLDS))


def response_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's predictions as BMI varies, holding the other features at their means."""
    return evaluation.response_curve(build_cohort_study(spark, data_dir), CURVE_FEATURE)


def response_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test set's BMI and target values for plotting with the response curves."""
    return _holdout(spark, data_dir).test.select(
        "row_id", col(CURVE_FEATURE).alias("x"), col(TARGET).alias("y")
    )


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by forward selection to show how many a linear model needs."""
    return selection.forward_selection(
        build_cohort_study(spark, data_dir, LINEAR_DESIGN)
    )


def ridge_penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the cubic model with increasing ridge penalties and flag the best by cross-validation score."""
    return selection.ridge_sweep(
        build_cohort_study(spark, data_dir, folds=FOLDS), RIDGE_EXPONENTS
    )


def robust_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare OLS coefficients with those from Huber regression, which downweights outliers."""
    study = build_cohort_study(spark, data_dir, LINEAR_DESIGN)
    fit = robust.fit_huber(study)
    huber_coefs = dict(fit.model.named_coefficients())
    rows = [
        (term, ols_coef, huber_coefs[term], fit.delta, fit.passes)
        for term, ols_coef in study.models[1].named_coefficients()
    ]
    schema = "term string, ols_coefficient double, robust_coefficient double, delta double, n_iterations int"
    return local_table(spark, rows, schema)


def fit_per_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model for each clinic with enough rows to identify deviations from the pooled model."""
    return grouped_fit.fit_by_group(
        ENROLMENTS.read(spark, data_dir), "clinic_id", LINEAR_DESIGN, MIN_CLINIC_ROWS
    )


def order_revenue_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three models on unscaled order data, predicting revenue (in thousands) from line items."""
    line_items_df = ORDER_LINES.read(spark, data_dir)
    orders_df = (
        line_items_df.filter(
            is_finite("l_quantity", "l_extendedprice", "l_discount", "l_tax")
        )
        .groupBy("l_orderkey")
        .agg(
            count("*").cast("double").alias("n_lines"),
            F.sum("l_quantity").alias("quantity"),
            avg("l_discount").alias("discount"),
            avg("l_tax").alias("tax"),
            (F.sum("l_extendedprice") / 1000).alias("revenue"),
        )
    )
    study = Study(materialize(orders_df), "l_orderkey", ORDER_REVENUE, unit_free=True)
    metrics_df = evaluation.compare_models(study).join(
        evaluation.absolute_errors(study), "degree"
    )
    metric_cols = (
        "r2_train",
        "r2_test",
        "rmse_train",
        "rmse_test",
        "mae_train",
        "mae_test",
    )
    return metrics_df.select("degree", "n_terms", "n_train", "n_test", *metric_cols)


def fit_and_reload_model_chains(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload each model as a Spark ML pipeline, and describe the reloaded stages.

    Writes `chain_1` to `chain_3` (readable with `PipelineModel.load`) and the reloaded pipelines' `coefficients`,
    `test_predictions` and `stages` tables. Returns `stages`.
    """
    folder = resolve_output_folder(spark, output_dir, "chains")
    holdout = _holdout(spark, data_dir)
    estimator = PolynomialRegression(inputCols=FEATURES, labelCol=TARGET)
    train_df = holdout.train
    test_df = holdout.test

    def fit_and_reload(degree: int) -> PipelineModel:
        return save_pipeline(
            spark,
            folder,
            f"chain_{degree}",
            estimator.fit(train_df, {estimator.degree: degree}),
        )

    degrees = CUBIC_DESIGN.degrees if holdout.n_train else ()
    stage_rows, coefficient_rows = [], []
    prediction_dfs = [
        local_table(
            spark, [], "degree int, row_id bigint, actual double, prediction double"
        )
    ]
    for degree, pipeline in zip(
        degrees,
        run_concurrently(
            spark, *(partial(fit_and_reload, degree) for degree in degrees)
        ),
    ):
        model, stage_summaries = pipeline.stages[-1].as_model(), describe_pipeline(
            pipeline, test_df
        )
        path = " → ".join(stage.name for stage in stage_summaries)
        stage_rows += [
            (degree, position, *stage, path, model.n_train)
            for position, stage in enumerate(stage_summaries)
        ]
        coefficient_rows += [(degree, *term) for term in model.named_coefficients()]
        prediction_dfs.append(
            pipeline.transform(test_df).select(
                lit(degree), "row_id", TARGET, "prediction"
            )
        )
    tables = write_tables(
        folder,
        coefficients=local_table(
            spark, coefficient_rows, "degree int, term string, coefficient double"
        ),
        test_predictions=reduce(DataFrame.union, prediction_dfs),
    )
    metrics_df = evaluation.error_metrics(
        tables["test_predictions"], ["degree"], "actual", "prediction"
    )
    scores_df = metrics_df.selectExpr("degree", "r2 AS r2_test", "rmse AS rmse_test")
    schema = "degree int, position int, stage string, n_inputs int, n_outputs int, chain string, n_train bigint"
    return write_table(
        folder,
        "stages",
        local_table(spark, stage_rows, schema).join(scores_df, "degree", "left"),
    )


def _prepared_polynomial(preprocessor: Estimator, degree: int) -> Pipeline:
    return Pipeline(
        stages=[
            NumericAssembler(inputCols=FEATURES, outputCol="features"),
            preprocessor.setParams(inputCol="features", outputCol="prepared"),
            MonomialExpander(inputCol="prepared", outputCol="terms", degree=degree),
            LeastSquares(featuresCol="terms", labelCol=TARGET),
        ]
    )


def compare_custom_estimators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate a baseline and two pipelines with fitted preprocessing on the same holdout and cross-validation splits.

    Writes `comparison`, `fold_scores` and the best estimator's `learning_curve`. Returns `comparison`.
    """
    folder = resolve_output_folder(spark, output_dir, "estimators")
    experiment = Experiment(COHORT.read(spark, data_dir), "row_id", FEATURES, TARGET)
    estimators = {
        "mean": MeanRegressor(labelCol=TARGET),
        "selected_quadratic": _prepared_polynomial(
            CorrelationSelector(labelCol=TARGET), degree=2
        ),
        "clipped_cubic": _prepared_polynomial(IQRClipper(), degree=3),
    }
    with experiment.cached():
        scores_df, fold_scores_df = experiment.compare(
            estimators if experiment.holdout.n_train >= MIN_TRIAL_ROWS else {}
        )
        best_estimators = {
            row.estimator: estimators[row.estimator]
            for row in scores_df.filter("is_best").collect()
        }
        learning_curve_df = experiment.learning_curves(best_estimators)
    tables = write_tables(
        folder,
        comparison=scores_df,
        fold_scores=fold_scores_df,
        learning_curve=learning_curve_df,
    )
    return tables["comparison"]


def quantile_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear models for the 10th, 50th and 90th percentiles of progression to give prediction intervals."""
    return quantile_report(
        build_cohort_study(spark, data_dir, LINEAR_DESIGN), QUANTILE_PERCENTS
    )


def backtest_monthly_retraining(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the three models monthly on labels available at the time, and write each month's errors to `report`."""
    report_df = backtest_by_month(
        ENROLMENTS.read(spark, data_dir), CUBIC_DESIGN, "enrolled_at", LABEL_DELAY_DAYS
    )
    return write_table(
        resolve_output_folder(spark, output_dir, "backtest"), "report", report_df
    )
