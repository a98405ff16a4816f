"""Model jobs scan their input the expected number of times, and skipping a pass does not change the results."""

import numpy as np
import pytest
from pyspark.sql.functions import count, lit

from slopewise.operators import groups, split
from slopewise.operators.least_squares import Design
from slopewise.operators.split import Holdout
from slopewise.plans import diagnostics, training
from slopewise.sources.tables import Table, local_table
from tests.support.brute_force import read
from tests.test_split import lined_up


def counted(df, row_counter):
    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


@pytest.mark.parametrize(
    ("job", "passes"),
    [(training.fit_polynomial, 2), (diagnostics.evaluate_models_report, 3)],
)
def test_labelled_table_scan_count(spark, given_dir, monkeypatch, job, passes):
    row_counter = spark.sparkContext.accumulator(0)
    original_read = Table.read
    monkeypatch.setattr(
        Table, "read", lambda *args: counted(original_read(*args), row_counter)
    )
    job(spark, given_dir).collect()
    assert row_counter.value == passes * len(read(given_dir, "cohort"))


def test_group_stats_too_large_to_broadcast_are_computed_once(spark, monkeypatch):
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", 3)
    row_counter = spark.sparkContext.accumulator(0)
    stats_df = (
        counted(spark.range(0, 50, numPartitions=1), row_counter)
        .groupBy("id")
        .agg(count("*").alias("n"))
    )
    assert (
        groups.GroupFigures(stats_df, ["id"]).frame.count() == row_counter.value == 50
    )


@pytest.mark.parametrize(
    "most_fetched", [split.MAX_FETCHED_HASHES, 1], ids=["set apart", "looked up"]
)
def test_each_segment_summary_covers_exactly_its_rows(spark, monkeypatch, most_fetched):
    monkeypatch.setattr(split, "MAX_FETCHED_HASHES", most_fetched)
    split_points = [1, 2, 6_000, 17_777, 29_999]
    ordered_keys = lined_up(30_000)
    holdout = Holdout(
        spark.range(0, 30_000, numPartitions=3).withColumn("y", lit(1.0)), "id"
    )
    factors = holdout.summarize(Design(("id",), "y").summarizer, split_points)
    for segment, keys in enumerate(np.split(ordered_keys, split_points)):
        assert (factors[segment].n, factors[segment].mean("id")) == (
            len(keys),
            pytest.approx(keys.mean(), rel=1e-11),
        )
    assert {row.id for row in holdout.test.collect()} == set(ordered_keys[:6_000])


def test_duplicate_key_at_split_point_raises(spark):
    holdout = Holdout(
        local_table(spark, [(1, 1.0)] * 10, "id int, y double").coalesce(1), "id"
    )
    with pytest.raises(ValueError, match="not unique"):
        holdout.summarize(Design(("id",), "y").summarizer, [2])
