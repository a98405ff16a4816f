"""Model diagnostics: error metrics, residual distributions and learning curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit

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
from slopewise.operators import (
    bootstrap,
    evaluation,
    importance,
    influence,
    residuals,
    uncertainty,
    validation,
)
from slopewise.operators.correlation import Correlations
from slopewise.operators.local_effects import accumulated_effects
from slopewise.operators.normality import moment_normality
from slopewise.operators.predict import predict_saved
from slopewise.operators.profile import histogram
from slopewise.operators.scored_split import ScoredSplit
from slopewise.operators.split import FOLDS, HASH
from slopewise.operators.study import Study
from slopewise.plans.inputs import (
    build_cohort_study,
    load_complete_cohort,
    load_model_registry,
)
from slopewise.session import run_concurrently
from slopewise.sources.reports import write_table, write_tables
from slopewise.sources.workspace import materialize, resolve_output_folder

RESIDUAL_BINS = {degree: 20 for degree in MODEL_NAMES}
CURVE_POINTS = 10
INTERVAL_LEVELS = (50, 80, 95)


def _test_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the test residuals for diagnostics that scan them more than once."""
    return materialize(
        residuals.holdout_residuals(build_cohort_study(spark, data_dir)).drop("actual")
    )


def _ranked_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return residuals.rank_residuals(
        _test_residuals(spark, data_dir), "degree", "row_id"
    )


def _residual_densities(errors: DataFrame) -> DataFrame:
    return histogram(errors, "degree", "residual", RESIDUAL_BINS).drop("mean")


def _write_residual_diagnostics(folder: str, study: Study) -> DataFrame:
    """Write the residuals and derived diagnostics, and return the normality tests joined with the absolute errors."""
    scored = ScoredSplit(study)
    test_residuals = materialize(scored.test_residuals())
    ranked = residuals.rank_residuals(test_residuals, "degree", "row_id")
    points = residuals.qq_points(ranked, "degree")
    tables = write_tables(
        folder,
        residuals=test_residuals.orderBy("degree", "obs_index"),
        residual_densities=_residual_densities(test_residuals),
        normal_curves=residuals.normal_curve(test_residuals, "degree"),
        qq_points=points,
        qq_lines=residuals.qq_fit(points, "degree"),
        normality_tests=residuals.shapiro_wilk(ranked, "degree"),
    )
    return tables["normality_tests"].join(scored.absolute_errors(), "degree")


def evaluate_models_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the three models, write their diagnostics, and return the metrics with the best model flagged.

    The output tables are `metrics`, `residuals`, `residual_densities`, `normal_curves`, `qq_points`,
    `qq_lines`, `normality_tests` and `learning_curves`.
    """
    folder = resolve_output_folder(spark, output_dir, "evaluation")
    study = build_cohort_study(spark, data_dir, folds=FOLDS, curve_points=CURVE_POINTS)
    comparison = evaluation.compare_models(study, cross_validated=False)
    diagnostics, _ = run_concurrently(
        spark,
        lambda: _write_residual_diagnostics(folder, study),
        lambda: write_table(
            folder, "learning_curves", validation.learning_curve(study)
        ),
    )
    score_cols = (
        "r2_train",
        "r2_test",
        "rmse_train",
        "rmse_test",
        "mae_train",
        "mae_test",
    )
    diagnostic_cols = (
        "gap",
        "gap_band",
        "generalizes",
        "pct_explained",
        col("is_normal").alias("residuals_normal"),
    )
    metrics = comparison.join(diagnostics, "degree")
    return write_table(
        folder,
        "metrics",
        metrics.select("degree", *score_cols, *diagnostic_cols, "is_best"),
    )


def model_comparison_board(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the three models' rounded test scores, with the best value of each metric flagged.

    The output tables are `scores`, `actual_vs_predicted` and `target_correlations`.
    """
    cohort = COHORT.read(spark, data_dir)
    study, correlations = run_concurrently(
        spark,
        lambda: Study(cohort, "row_id", CUBIC_DESIGN),
        lambda: Correlations.of(cohort, FEATURES, TARGET, target_only=True),
    )
    scores = evaluation.compare_models(study).select(
        "degree",
        lookup_constant(MODEL_NAMES, "degree").alias("model"),
        "r2_test",
        "rmse_test",
    )
    tables = write_tables(
        resolve_output_folder(spark, output_dir, "board"),
        scores=evaluation.flag_best_metrics(scores),
        actual_vs_predicted=residuals.actual_vs_predicted(study),
        target_correlations=correlations.target_ranking().orderBy(
            asc_nulls_last("signed_rank")
        ),
    )
    return tables["scores"]


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's training and validation R² at ten training sizes, using five-fold cross-validation."""
    return validation.learning_curve(
        build_cohort_study(spark, data_dir, folds=FOLDS, curve_points=CURVE_POINTS)
    )


def holdout_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's prediction and residual for each test row, with the row's index in the test set."""
    return residuals.holdout_residuals(
        build_cohort_study(spark, data_dir), numbered=True
    ).drop("actual")


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's actual and predicted test values, with the endpoints of the identity line."""
    return residuals.actual_vs_predicted(build_cohort_study(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin density histogram of each model's test residuals."""
    return _residual_densities(_test_residuals(spark, data_dir))


def residual_normal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a normal density curve to each model's test residuals, for use as a histogram overlay."""
    return residuals.normal_curve(
        residuals.holdout_residuals(build_cohort_study(spark, data_dir)), "degree"
    )


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's sorted test residuals with their theoretical normal quantiles."""
    return residuals.qq_points(_ranked_residuals(spark, data_dir), "degree")


def qq_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a line to each model's Q-Q points. An r close to 1 indicates approximately normal residuals."""
    return residuals.qq_fit(qq_points(spark, data_dir), "degree")


def shapiro_wilk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk normality test on each model's test residuals."""
    return residuals.shapiro_wilk(_ranked_residuals(spark, data_dir), "degree")


def residual_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Durbin-Watson statistic and lag-1 autocorrelation of test residuals, in test and enrolment order."""
    study = Study(ENROLMENTS.read(spark, data_dir), "row_id", CUBIC_DESIGN)
    test_residuals = materialize(
        residuals.holdout_residuals(study, keep=[HASH, "enrolled_at"]).drop(
            "actual", "prediction"
        )
    )
    by_test_order, by_enrolment = (
        residuals.serial_correlation(
            test_residuals, "degree", [column, "row_id"]
        ).withColumn("ordering", lit(ordering))
        for ordering, column in [("test", HASH), ("enrolled", "enrolled_at")]
    )
    return by_test_order.unionByName(by_enrolment).select(
        "degree", "ordering", "n", "durbin_watson", "lag1"
    )


def residual_spread_by_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise test residuals by prediction decile.

    This reveals nonlinearity and heteroscedasticity that overplotting hides in a large scatter plot.
    """
    return residuals.spread_by_prediction(
        _test_residuals(spark, data_dir), "degree", "row_id"
    )


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's prediction intervals and their empirical coverage on the test set."""
    return residuals.prediction_intervals(
        build_cohort_study(spark, data_dir), INTERVAL_LEVELS
    )


def influential_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's most influential training rows by Cook's distance."""
    return influence.influential_rows(
        build_cohort_study(spark, data_dir, LINEAR_DESIGN)
    )


def bootstrap_model_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the test set to estimate each model's R² confidence interval and win rate."""
    return bootstrap.bootstrap_model_choice(build_cohort_study(spark, data_dir))


def coefficient_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard errors and t-tests for the linear coefficients, plus standard errors clustered by clinic."""
    study = Study(ENROLMENTS.read(spark, data_dir), "row_id", LINEAR_DESIGN)
    coefficient_stats = uncertainty.coefficient_uncertainty(study, "clinic_id")
    return coefficient_stats.withColumnRenamed("cluster_std_error", "clinic_std_error")


def permutation_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each saved model's feature importance as the expected increase in error when a feature is permuted."""
    registry = load_model_registry(spark, data_dir, model_dir)
    return importance.permutation_importance(
        COHORT.read(spark, data_dir), registry, FEATURES, TARGET
    )


def error_metrics_by_clinic(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute bias, RMSE, MAE and R² for each saved model and clinic."""
    complete_rows = ENROLMENTS.read(spark, data_dir).filter(
        is_finite(*FEATURES, TARGET)
    )
    predictions = predict_saved(
        complete_rows, load_model_registry(spark, data_dir, model_dir)
    )
    return evaluation.error_metrics(
        predictions, ["model_id", "clinic_id"], TARGET, "prediction"
    )


def approx_qq_points(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute 99 approximate Q-Q points for each saved model's residuals, for tables too large to rank or plot."""
    predictions = predict_saved(
        load_complete_cohort(spark, data_dir),
        load_model_registry(spark, data_dir, model_dir),
    )
    residuals_df = predictions.withColumn("residual", col(TARGET) - col("prediction"))
    return residuals.approx_residual_qq_points(residuals_df, "model_id")


def residual_moment_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model's test residuals for normality with a skewness and kurtosis test, which has no row limit."""
    results = moment_normality(
        residuals.holdout_residuals(build_cohort_study(spark, data_dir)),
        "degree",
        "residual",
    )
    return results.withColumn("p_value", F.round("p_value", 4))


def accumulated_local_effects(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute accumulated local effects (ALE) for each saved model and feature.

    Each local effect uses only the patients whose observed feature value falls in that interval.
    """
    return accumulated_effects(
        COHORT.read(spark, data_dir),
        FEATURES,
        load_model_registry(spark, data_dir, model_dir),
    )
