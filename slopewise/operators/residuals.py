"""Residual diagnostics: distribution, normality, serial correlation and heteroscedasticity.

The functions take one row per model and observation, with the model identified by the column `by`.
A model's residuals are never shuffled into a single task, regardless of data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    explode,
    expm1,
    expr,
    first,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    min_by,
    posexplode,
    regr_intercept,
    regr_slope,
    sequence,
    signum,
    spark_partition_id,
    stddev_pop,
    try_divide,
    udf,
    var_pop,
    when,
)

from slopewise.functions.aggregates import population_std
from slopewise.functions.columns import labelled_structs
from slopewise.functions.normal import normal_pdf, with_normal_quantile
from slopewise.functions.shapiro import CALIBRATED_SIZES, shapiro_wilk_from_sums
from slopewise.model import Model
from slopewise.operators.groups import GroupFigures
from slopewise.operators.predict import predict_each
from slopewise.operators.quantiles import exact_quantiles, approx_quantiles
from slopewise.operators.ranking import with_rank
from slopewise.operators.study import Study
from slopewise.sources.workspace import materialize

NORMALITY_ALPHA = 0.05


def holdout_residuals(
    study: Study, keep: Sequence[str] = (), *, numbered: bool = False
) -> DataFrame:
    """Return `actual`, `prediction` and their difference `residual` for each `degree` and test row.

    `keep` lists extra columns to pass through. `numbered` adds each row's position in the test set as
    `obs_index`, which requires a shuffle. An empty training set yields no model, so the result is empty.
    """
    holdout = study.holdout
    test_df = holdout.numbered(holdout.test, "obs_index") if numbered else holdout.test
    labelled = test_df.withColumn("actual", col(study.design.target).cast("double"))
    models = (
        study.models
        if holdout.n_train
        else dict.fromkeys(study.design.degrees, Model(0.0, {}))
    )
    return predict_each(
        labelled.filter(lit(holdout.n_train > 0)), models, "degree"
    ).select(
        "degree",
        holdout.key,
        *(["obs_index"] if numbered else []),
        *keep,
        "actual",
        "prediction",
        (col("actual") - col("prediction")).alias("residual"),
    )


def actual_vs_predicted(study: Study) -> DataFrame:
    """Return actual and predicted test values per degree, with the identity line's endpoints `lo` and `hi`."""
    pairs = materialize(holdout_residuals(study).drop("residual"))
    bounds = pairs.groupBy("degree").agg(
        count("*").alias("n"),
        F.min(least("actual", "prediction")).alias("lo"),
        F.max(greatest("actual", "prediction")).alias("hi"),
    )
    return GroupFigures(bounds, ["degree"]).attach(pairs).drop("n")


def prediction_intervals(study: Study, levels: Sequence[int]) -> DataFrame:
    """Compute the central interval of the training residuals and its test coverage per degree and percentage level.

    Adding `lower` and `upper` to a prediction gives its interval, without assuming normal errors.
    A `coverage` well below the nominal level indicates that the model is overconfident.
    """
    holdout = study.holdout
    residual = (col(study.design.target) - col("prediction")).alias("residual")
    predicted = predict_each(
        holdout.rows.withColumn("is_test", holdout.is_test), study.models, "degree"
    )
    residuals = materialize(predicted.select("degree", "is_test", residual))
    lower_probs = {f"lower_{level}": (100 - level) / 200 for level in levels}
    upper_probs = {f"upper_{level}": (100 + level) / 200 for level in levels}
    quantiles = exact_quantiles(
        residuals.filter("NOT is_test"),
        ["degree"],
        "residual",
        lower_probs | upper_probs,
    )
    bound_exprs = {
        level: [f"lower_{level} AS lower", f"upper_{level} AS upper"]
        for level in levels
    }
    intervals = GroupFigures(
        quantiles.select("degree", "n", inline(labelled_structs("level", bound_exprs))),
        ["degree"],
    )
    return (
        intervals.attach(residuals.filter("is_test"))
        .groupBy("degree", "level", "lower", "upper")
        .agg(expr("100 * avg(int(residual BETWEEN lower AND upper))").alias("coverage"))
    )


def normal_curve(residuals: DataFrame, by: str, n_points: int = 100) -> DataFrame:
    """Evaluate the normal PDF over the residuals' range, using their mean and population standard deviation."""
    stats = residuals.groupBy(by).agg(
        avg("residual").alias("mu"),
        population_std("residual").alias("sigma"),
        F.min("residual").alias("low"),
        F.max("residual").alias("high"),
    )
    grid = stats.withColumn("point", explode(sequence(lit(0), lit(n_points - 1))))
    x = col("low") + col("point") * (col("high") - col("low")) / (n_points - 1)
    density = normal_pdf(x, col("mu"), col("sigma"))
    return grid.select(by, "point", "mu", "sigma", x.alias("x"), density.alias("pdf"))


def rank_residuals(residuals: DataFrame, by: str, key: str) -> DataFrame:
    """Return each model's residuals with their ascending `rank` and total count `n`."""
    return with_rank(residuals.select(by, key, "residual"), by, ["residual", key])


def _rank_from_nearest_end() -> Column:
    """Return the smaller of the ascending and descending ranks."""
    return least(col("rank"), col("n") + 1 - col("rank"))


def _side_of_median() -> Column:
    return signum(2 * col("rank") - col("n") - 1)


def qq_points(ranked: DataFrame, by: str) -> DataFrame:
    """Pair ranked residuals with the normal quantiles at Filliben's (1975) order-statistic medians."""
    n = col("n")
    tail_prob = when(
        _rank_from_nearest_end() == 1, -expm1(log(lit(0.5)) / n)
    ).otherwise((_rank_from_nearest_end() - 0.3175) / (n + 0.365))
    points = with_normal_quantile(ranked, "theoretical", tail_prob, _side_of_median())
    return points.select(by, "rank", "theoretical", col("residual").alias("observed"))


def qq_fit(points: DataFrame, by: str) -> DataFrame:
    """Fit a least-squares line to each model's Q-Q points and compute their correlation."""
    slope = regr_slope("observed", "theoretical")
    r = try_divide(slope * stddev_pop("theoretical"), population_std("observed"))
    return points.groupBy(by).agg(
        count("*").alias("n"),
        slope.alias("slope"),
        regr_intercept("observed", "theoretical").alias("intercept"),
        r.alias("r"),
    )


def shapiro_wilk(
    ranked: DataFrame, by: str, alpha: float = NORMALITY_ALPHA
) -> DataFrame:
    """Run the Shapiro-Wilk test on each model's ranked residuals, without sampling.

    `p_reliable` indicates whether the sample size is in the range for which the p-value is calibrated.
    """
    scored = with_normal_quantile(
        ranked,
        "score",
        (_rank_from_nearest_end() - 0.375) / (col("n") + 0.25),
        _side_of_median(),
    )
    n = count("*")
    score = col("score")
    signed_residual = _side_of_median() * col("residual")
    sums = scored.groupBy(by).agg(
        n.alias("n"),
        (n * F.pow(population_std("residual"), 2)).alias("squares"),
        F.sum(score * score).alias("score_squares"),
        (n * covar_pop(score, "residual")).alias("products"),
        array(
            *(
                F.sum(
                    when(_rank_from_nearest_end() == depth, signed_residual).otherwise(
                        0.0
                    )
                )
                for depth in (1, 2)
            )
        ).alias("end_ranges"),
    )
    shapiro_udf = udf(shapiro_wilk_from_sums, "w double, p double", useArrow=True)
    results = sums.withColumn(
        "test", shapiro_udf("n", "squares", "score_squares", "products", "end_ranges")
    )
    return results.select(
        by,
        "n",
        "test.w",
        F.round("test.p", 4).alias("p_value"),
        (col("test.p") > alpha).alias("is_normal"),
        col("n").between(*CALIBRATED_SIZES).alias("p_reliable"),
    )


def approx_residual_qq_points(residuals: DataFrame, by: str) -> DataFrame:
    """Compute Q-Q points from the approximate 1st to 99th percentiles of each model's residuals, in one pass."""
    quantiles = approx_quantiles(
        residuals, [by], "residual", [pct / 100 for pct in range(1, 100)]
    )
    points = quantiles.select(
        by, "n", posexplode("quantiles").alias("index", "observed")
    )
    pct = col("index") + 1
    points = with_normal_quantile(
        points, "theoretical", least(pct, 100 - pct) / 100, pct - 50
    )
    return points.select(by, pct.alias("pct"), "n", "theoretical", "observed")


def serial_correlation(
    residuals: DataFrame, by: str, order_cols: Sequence[str]
) -> DataFrame:
    """Compute the Durbin-Watson statistic and lag-1 autocorrelation of residuals sorted by the unique key `order_cols`.

    Residuals are range-partitioned and aggregated in parallel. Adjacent pairs that cross a partition
    boundary are then added using each partition's first and last residuals.
    """
    residual = col("residual")
    series = residuals.select(by, *order_cols, residual)
    partitioned = series.repartitionByRange(*order_cols).withColumn(
        "part", spark_partition_id()
    )
    partition_window = Window.partitionBy(by, "part").orderBy(*order_cols)
    with_neighbours = partitioned.withColumns(
        {
            "before": lag(residual).over(partition_window),
            "after": lead(residual).over(partition_window),
        }
    )
    partition_stats = with_neighbours.groupBy(by, "part").agg(
        count("*").alias("size"),
        avg(residual).alias("mean"),
        var_pop(residual).alias("variance"),
        F.sum(F.pow(residual - col("before"), 2)).alias("steps"),
        F.max(when(isnull("before"), residual)).alias("first"),
        F.max(when(isnull("after"), residual)).alias("last"),
    )
    model_window = Window.partitionBy(by)
    size = col("size")
    partition_stats = partition_stats.withColumns(
        {
            "centre": F.sum(size * col("mean")).over(model_window)
            / F.sum(size).over(model_window),
            "seam": F.pow(
                col("first") - lag("last").over(model_window.orderBy("part")), 2
            ),
        }
    ).fillna({"steps": 0.0, "seam": 0.0})
    n = F.sum(size)
    sum_sq_diffs = F.sum(col("steps") + col("seam"))
    sum_sq_residuals = F.sum(size * (col("variance") + F.pow("mean", 2)))
    sum_sq_deviations = F.sum(
        size * (col("variance") + F.pow(col("mean") - col("centre"), 2))
    )
    endpoint_sq_deviations = sum(
        F.pow(endpoint - first("centre"), 2)
        for endpoint in (min_by("first", "part"), max_by("last", "part"))
    )
    # Expanding the squared differences gives the lag-1 cross products without a second pass for the mean.
    sum_lag_products = sum_sq_deviations - (endpoint_sq_deviations + sum_sq_diffs) / 2
    return partition_stats.groupBy(by).agg(
        n.alias("n"),
        when(n > 1, try_divide(sum_sq_diffs, sum_sq_residuals)).alias("durbin_watson"),
        when(sum_sq_diffs > 0, try_divide(sum_lag_products, sum_sq_deviations)).alias(
            "lag1"
        ),
    )


def spread_by_prediction(residuals: DataFrame, by: str, key: str) -> DataFrame:
    """Compute the residual mean and standard deviation for each exact decile of a model's predictions."""
    ranked = with_rank(
        residuals.select(by, key, "prediction", "residual"), by, ["prediction", key]
    )
    return ranked.groupBy(
        by, expr("int(10 * (rank - 1) div n + 1)").alias("decile")
    ).agg(
        count("*").alias("n"),
        avg("prediction").alias("mean_prediction"),
        avg("residual").alias("mean_residual"),
        population_std("residual").alias("std_residual"),
    )
