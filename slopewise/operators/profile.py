"""Summary statistics, outliers and histograms of numeric columns.

Null, NaN and infinite values are treated as missing and are skipped per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from slopewise.functions.aggregates import sample_std
from slopewise.functions.columns import (
    constant_array,
    labelled_structs,
    lookup_constant,
    quoted,
)
from slopewise.functions.numeric import bin_index, finite_or_null, is_finite
from slopewise.operators.groups import GroupFigures, group_aliases
from slopewise.operators.quantiles import exact_quantiles, approx_quantiles
from slopewise.sources.tables import local_table

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Distance from the quartiles to the outlier fences, in interquartile ranges.
IQR_MULTIPLIER = 1.5


def to_long(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and column, with the column index as `variable` and its `value` or null.

    Grouping and joining on an index is twice as fast as on a name; `name_variables` restores the names.
    """
    values_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    unpivoted = df.select(
        *id_cols, expr(f"posexplode(array({values_sql})) AS (variable, value)")
    )
    return unpivoted.withColumn("value", finite_or_null("value"))


def name_variables(
    df: DataFrame, columns: Sequence[str], output_col: str = "variable"
) -> DataFrame:
    """Map the indices in `variable` back to column names and rename it to `output_col`."""
    return df.withColumn(
        "variable", constant_array(columns)[col("variable")]
    ).withColumnRenamed("variable", output_col)


def table_shape(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Count the rows, the complete rows (no missing feature or target) and the features."""
    return df.agg(*_shape_aggregates(features, target))


def _shape_aggregates(features: Sequence[str], target: str) -> list[Column]:
    return [
        count("*").alias("n_rows"),
        count_if(is_finite(*features, target)).alias("n_complete_rows"),
        lit(len(features)).alias("n_features"),
    ]


def null_counts(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Count null, NaN and infinite values per variable, along with the overall total and the table shape."""
    count_exprs = {
        name: [
            f"count_if({quoted(name)} IS NULL) AS n_null",
            f"count_if(isnan({quoted(name)})) AS n_nan",
            f"count_if(abs({quoted(name)}) = double('Infinity')) AS n_infinite",
        ]
        for name in [*features, target]
    }
    shape = struct(*_shape_aggregates(features, target))
    counts = df.agg(
        labelled_structs("variable", count_exprs).alias("kinds"), shape.alias("shape")
    )
    return counts.select("*", inline("kinds")).selectExpr(
        "variable",
        "n_null",
        "n_nan",
        "n_infinite",
        "n_null + n_nan + n_infinite AS n_missing",
        "aggregate(kinds, 0L, (n, cells) -> n + cells.n_null + cells.n_nan + cells.n_infinite) AS total_missing",
        "shape.*",
    )


def basic_statistics(values: DataFrame, by: str = "variable") -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of `value` per group in one pass."""
    return values.groupBy(by).agg(*_basic_aggregates())


def _basic_aggregates() -> list[Column]:
    return [
        count("value").alias("n"),
        avg("value").alias("mean"),
        sample_std("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ]


def approx_quartiles(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max of `value` per group in one pass."""
    quartiles = (
        col("quantiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    )
    return approx_quantiles(values, by, "value", list(QUARTILES.values())).select(
        *by, "n", "min", *quartiles, "max"
    )


def _compute_fences(
    values: DataFrame, by: Sequence[str], iqr_multiplier: float, exact: bool
) -> GroupFigures:
    quartiles = (
        exact_quantiles(values, by, "value", QUARTILES)
        if exact
        else approx_quartiles(values, by)
    )
    margin = iqr_multiplier * (col("q75") - col("q25"))
    fences = (col("q25") - margin).alias("fence_lo"), (col("q75") + margin).alias(
        "fence_hi"
    )
    return GroupFigures(quartiles.select(*by, "n", *QUARTILES, *fences), by)


def describe(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    *,
    iqr_multiplier: float = IQR_MULTIPLIER,
    exact: bool = True,
) -> DataFrame:
    """Compute counts, moments, quartiles and box-plot statistics for each column, overall or per group.

    An outlier lies strictly outside the fences. A whisker is the most extreme value inside its fence,
    but never ends inside the box. With `exact=False` the quartiles come from a sketch, which saves a
    pass or two; everything else is still exact for the fences that are returned.
    """
    aliases = group_aliases(by)
    keys = [*aliases, "variable"]
    values = to_long(
        df.withColumns({alias: col(name) for alias, name in aliases.items()}),
        columns,
        list(aliases),
    )
    fences = _compute_fences(values, keys, iqr_multiplier, exact)
    weighted = values.withColumn("weight", lit(1))
    if not by:
        # Add a zero-weight placeholder row per column so that every column is reported even if the input is empty.
        placeholders = [(index, None, 0) for index in range(len(columns))]
        weighted = weighted.union(
            local_table(df.sparkSession, placeholders, weighted.schema)
        )
    value = col("value")
    low = col("fence_lo")
    high = col("fence_hi")
    stats = (
        fences.attach(weighted, "left")
        .groupBy(*keys)
        .agg(
            F.sum("weight").alias("n_rows"),
            *_basic_aggregates(),
            F.min(when(value >= low, value)).alias("whisker_lo"),
            F.max(when(value <= high, value)).alias("whisker_hi"),
            count_if((value < low) | (value > high)).alias("n_outliers"),
        )
    )
    return name_variables(fences.attach(stats, "left"), columns).select(
        *(col(alias).alias(name) for alias, name in aliases.items()),
        "variable",
        "n_rows",
        "n",
        (col("n_rows") - col("n")).alias("n_missing"),
        *("mean", "std", "min", *QUARTILES, "max", "fence_lo", "fence_hi"),
        least("whisker_lo", "q25").alias("whisker_lo"),
        greatest("whisker_hi", "q75").alias("whisker_hi"),
        "n_outliers",
    )


def iqr_outliers(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return every value strictly outside its column's IQR fences, with `side` set to 'low' or 'high'."""
    values = to_long(df, columns, [key])
    value = col("value")
    side = when(value < col("fence_lo"), "low").when(value > col("fence_hi"), "high")
    flagged = (
        _compute_fences(values, ["variable"], iqr_multiplier, exact=True)
        .attach(values)
        .withColumn("side", side)
    )
    return name_variables(flagged.filter(isnotnull("side")), columns).select(
        "variable", key, "value", "side"
    )


def histogram(
    df: DataFrame,
    by: str,
    value_col: str,
    bins: Mapping[int | str, int],
    stats: DataFrame | None = None,
) -> DataFrame:
    """Compute an equal-width histogram over each group's range. `bins` maps each group to its number of bins.

    A bin covers `lo <= value < hi`, and the last one includes `hi`. A constant group spans its value +/- 0.5.
    Every bin, even an empty one, has its count `n`, its `density` and the `mean` of the whole group. Passing
    precomputed `n`, `mean`, `min` and `max` per group as `stats` saves one of the two passes.
    """
    values = df.filter(is_finite(value_col)).select(by, col(value_col).alias("value"))
    if stats is None:
        stats = basic_statistics(values, by)
    padding = when(col("min") == col("max"), 0.5).otherwise(0.0)
    range_exprs = {
        "start": col("min") - padding,
        "end": col("max") + padding,
        "bins": lookup_constant(bins, by),
    }
    start = col("start")
    width = col("width")
    index = col("bin")
    last_index = col("bins") - 1
    bin_specs = GroupFigures(
        stats.withColumns(range_exprs).withColumn(
            "width", (col("end") - start) / col("bins")
        ),
        [by],
    )
    assigned_bin = least(
        bin_index("value", "start", "width", max(bins.values())), last_index
    )
    counts = bin_specs.attach(values).groupBy(by, assigned_bin.alias("bin")).count()
    all_bins = bin_specs.frame.withColumnRenamed("n", "total").withColumn(
        "bin", explode(sequence(lit(0), last_index))
    )
    return (
        all_bins.join(counts, [by, "bin"], "left")
        .fillna({"count": 0})
        .select(
            by,
            "bin",
            (start + index * width).alias("lo"),
            when(index == last_index, col("end"))
            .otherwise(start + (index + 1) * width)
            .alias("hi"),
            col("count").alias("n"),
            try_divide(col("count") / col("total"), width).alias("density"),
            "mean",
        )
    )


def column_histograms(
    df: DataFrame, bins: Mapping[str, int], stats: DataFrame | None = None
) -> DataFrame:
    """Compute a `histogram` for each column in `bins`, with the column name in `variable`."""
    columns = list(bins)
    if stats is not None:
        stats = stats.withColumn(
            "variable",
            lookup_constant(
                {name: columns.index(name) for name in columns}, "variable"
            ),
        )
    histograms = histogram(
        to_long(df, columns), "variable", "value", dict(enumerate(bins.values())), stats
    )
    return name_variables(histograms, columns)


def annotate_columns(
    profile: DataFrame, data_dictionary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Left-join the data dictionary on `variable`. Its keys are unique, so `columns` bounds the broadcast size."""
    return profile.join(
        broadcast(data_dictionary.filter(col("variable").isin(*columns))),
        "variable",
        "left",
    )
