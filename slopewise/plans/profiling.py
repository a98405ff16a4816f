"""Jobs that profile the labelled cohort table before model training."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from slopewise.clinical import (
    COHORT,
    ENROLMENTS,
    FEATURES,
    TARGET,
    VARIABLE_NOTES,
    VARIABLES,
)
from slopewise.functions.dates import utc_date
from slopewise.operators import correlation, influence, profile
from slopewise.operators.concordance import PAIR_COUNT_COLUMNS, kendall_tau
from slopewise.operators.correlation import Correlations
from slopewise.operators.incremental import RunningMoments
from slopewise.operators.joint_outliers import robust_distances
from slopewise.operators.predict import non_finite_to_null
from slopewise.operators.split import uniform_sample
from slopewise.plans.inputs import load_complete_cohort
from slopewise.session import run_concurrently
from slopewise.sources.reports import write_tables
from slopewise.sources.workspace import materialize, resolve_output_folder
from slopewise.streaming.editions import Edition

HISTOGRAM_BINS = {name: 25 for name in FEATURES} | {TARGET: 30}
SCATTER_ROWS = 500

# Exclude sex: half of the patients share one value, which would make the core subset's covariance singular. The
# distances are the median and 97.5th percentile of chi-squared with nine degrees of freedom, one per remaining feature.
MEASUREMENTS = tuple(name for name in FEATURES if name != "sex")
TYPICAL_DISTANCE = 8.3428
OUTLYING_DISTANCE = 19.0228

_STATISTICS = ("mean", "std", "min", "q25", "q50", "q75", "max")
_BOX_NAMES = {"q25": "q1", "q50": "median", "q75": "q3"}


def _round_statistics(stats_df: DataFrame) -> DataFrame:
    return stats_df.withColumns({name: F.round(name, 4) for name in _STATISTICS})


def _select_box_plot_stats(stats_df: DataFrame) -> DataFrame:
    return stats_df.withColumnsRenamed(_BOX_NAMES).select(
        "variable",
        "n",
        "q1",
        "median",
        "q3",
        "fence_lo",
        "fence_hi",
        "whisker_lo",
        "whisker_hi",
        "n_outliers",
    )


def _with_target(spark: SparkSession, data_dir: str) -> Correlations:
    return Correlations.of(
        COHORT.read(spark, data_dir), FEATURES, TARGET, target_only=True
    )


def _write_correlation_tables(report_dir: str, cohort: DataFrame) -> DataFrame:
    """Write the tables that depend on pairwise moments and return the features ranked by target correlation."""
    correlations = Correlations.of(cohort, FEATURES, TARGET)
    ranking_df = correlations.target_ranking()
    write_tables(
        report_dir,
        histograms=profile.column_histograms(
            cohort, HISTOGRAM_BINS, correlations.extents()
        ).drop("density"),
        correlation_matrix=correlations.matrix(),
        target_correlations=ranking_df,
        trend_lines=correlations.trend_lines(),
        collinear_pairs=correlations.collinear_pairs(),
    )
    return ranking_df


def profile_cohort_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full cohort profiling report and return its summary, with one row per variable.

    The output tables are `summary`, `histograms`, `box_stats`, `correlation_matrix`, `target_correlations`,
    `trend_lines` and `collinear_pairs`.
    """
    cohort = COHORT.read(spark, data_dir)
    notes_df = VARIABLE_NOTES.read(spark, data_dir)
    report_dir = resolve_output_folder(spark, output_dir, "profile")
    stats_df, ranking_df = run_concurrently(
        spark,
        lambda: materialize(profile.describe(cohort, VARIABLES)),
        lambda: _write_correlation_tables(report_dir, cohort),
    )
    summary_df = (
        profile.annotate_columns(_round_statistics(stats_df), notes_df, VARIABLES)
        .join(
            ranking_df.select(
                col("feature").alias("variable"), col("r").alias("r_target")
            ),
            "variable",
            "left",
        )
        .select(
            "variable",
            "description",
            "n_rows",
            "n",
            "n_missing",
            *_STATISTICS,
            "n_outliers",
            "r_target",
        )
    )
    return write_tables(
        report_dir, summary=summary_df, box_stats=_select_box_plot_stats(stats_df)
    )["summary"]


def load_labeled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cohort, replace non-finite values with null and count the missing values in each row."""
    return non_finite_to_null(COHORT.read(spark, data_dir), "row_id", VARIABLES)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, complete rows and features in the cohort."""
    return profile.table_shape(COHORT.read(spark, data_dir), FEATURES, TARGET)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, NaN and infinite values per variable, along with table-level totals."""
    return profile.null_counts(COHORT.read(spark, data_dir), FEATURES, TARGET)


def describe_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variable's summary statistics, rounded to four decimal places, with its description and unit."""
    stats_df = _round_statistics(
        profile.describe(COHORT.read(spark, data_dir), VARIABLES)
    )
    annotated_df = profile.annotate_columns(
        stats_df, VARIABLE_NOTES.read(spark, data_dir), VARIABLES
    )
    return annotated_df.select("variable", "description", "unit", "n", *_STATISTICS)


def target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the target, reading only that column."""
    stats_df = profile.describe(COHORT.read(spark, data_dir), [TARGET])
    return stats_df.select("n", "min", "max", "mean", col("q50").alias("median"), "std")


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms with 30 bins for the target and 25 for each feature."""
    return profile.column_histograms(COHORT.read(spark, data_dir), HISTOGRAM_BINS).drop(
        "density"
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, IQR fences, whiskers and outlier counts for each variable."""
    return _select_box_plot_stats(
        profile.describe(COHORT.read(spark, data_dir), VARIABLES)
    )


def approx_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers per variable using IQR fences from approximate quartiles. Counts are exact for those fences."""
    stats_df = profile.describe(COHORT.read(spark, data_dir), VARIABLES, exact=False)
    return _select_box_plot_stats(stats_df).drop("median", "whisker_lo", "whisker_hi")


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature values outside the IQR fences. These are for review only and are never removed from training."""
    outliers_df = profile.iqr_outliers(COHORT.read(spark, data_dir), "row_id", FEATURES)
    return outliers_df.withColumnRenamed("variable", "feature")


def profile_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics and outlier counts per clinic and variable."""
    stats_df = profile.describe(
        ENROLMENTS.read(spark, data_dir), VARIABLES, by=["clinic_id"]
    )
    return stats_df.select(
        "clinic_id", "variable", "n", "n_missing", *_STATISTICS, "n_outliers"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix using pairwise-complete observations."""
    return Correlations.of(COHORT.read(spark, data_dir), FEATURES, TARGET).matrix()


def collinear_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return highly correlated feature pairs, whose regression coefficients are hard to interpret."""
    return Correlations.of(
        COHORT.read(spark, data_dir), FEATURES, TARGET
    ).collinear_pairs()


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute variance inflation factors (VIF) to detect multicollinearity that pairwise correlations miss."""
    return influence.variance_inflation(COHORT.read(spark, data_dir), FEATURES)


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by signed, absolute and negative correlation with the target."""
    return _with_target(spark, data_dir).target_ranking()


def trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend of the target against each of the six features most correlated with it."""
    return _with_target(spark, data_dir).trend_lines()


def top_feature_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scatter plot points for the six features most correlated with the target."""
    return correlation.top_feature_points(
        COHORT.read(spark, data_dir), "row_id", FEATURES, TARGET
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of complete rows, small enough to plot at any table size."""
    return uniform_sample(
        load_complete_cohort(spark, data_dir).select("row_id", *VARIABLES),
        "row_id",
        SCATTER_ROWS,
    )


def incremental_profile_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update means, covariances and correlations in the `moments` table, one enrolment year at a time.

    Reruns read only new files. The table is rebuilt if a processed file was modified or deleted.
    """
    table_dir = f"{resolve_output_folder(spark, output_dir, 'profile')}/moments"
    edition = Edition.open(spark, ENROLMENTS, data_dir, table_dir)
    moments = RunningMoments(spark, edition.folder, VARIABLES)
    edition.catch_up(
        partial(moments.merge_in_turn, period=year(utc_date("enrolled_at")))
    )
    return moments.read()


def joint_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's robust distance and flag multivariate outliers, which per-feature checks can miss."""
    distances_df = robust_distances(
        COHORT.read(spark, data_dir), "row_id", MEASUREMENTS, TYPICAL_DISTANCE
    )
    return distances_df.withColumn("is_outlier", col("distance_sq") > OUTLYING_DISTANCE)


def kendall_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Kendall's tau-b, which is robust to heavy tails and monotonic nonlinearity."""
    tau_df = kendall_tau(COHORT.read(spark, data_dir), VARIABLES)
    return tau_df.withColumns(
        {name: col(name).cast("long") for name in PAIR_COUNT_COLUMNS}
    )
