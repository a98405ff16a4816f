"""Tests for the hash-based train/test split: exact sizes, reproducibility and the large-table code path."""

import hashlib
import random
from collections import Counter

import pytest

from slopewise.operators import split
from slopewise.operators.split import (
    Holdout,
    kfold_assign,
    train_test_split,
    uniform_sample,
)
from slopewise.sources.tables import local_table


def lined_up(n, seed=42):
    return sorted(
        range(n), key=lambda key: hashlib.md5(f"{seed}:{key}".encode()).hexdigest()
    )


@pytest.mark.parametrize(
    ("n", "n_test", "partitions"),
    [(1, 1, 1), (5, 1, 2), (6, 2, 9), (15, 3, 1), (442, 89, 5)],
)
def test_split_sizes_are_exact_regardless_of_partitioning(spark, n, n_test, partitions):
    split_df = train_test_split(
        Holdout(spark.range(0, n, numPartitions=partitions), "id")
    ).select("split", "pos", "id")
    ordered_keys = lined_up(n)
    splits = {"test": ordered_keys[:n_test], "train": ordered_keys[n_test:]}
    assert sorted(split_df.collect()) == [
        (name, pos, key)
        for name, keys in splits.items()
        for pos, key in enumerate(keys)
    ]


def test_finer_buckets_on_large_cluster_produce_same_split(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "600")
    holdout = Holdout(session.range(0, 1_000, numPartitions=2), "id")
    assert {row.id for row in holdout.test.collect()} == set(lined_up(1_000)[:200])
    assert sorted(
        holdout.numbered(holdout.rows, "pos").select("pos", "id").collect()
    ) == [*enumerate(lined_up(1_000))]


def test_supports_custom_test_fraction_and_seed(spark):
    holdout = Holdout(spark.range(100), "id", test_share=0.07, seed=7)
    assert {row.id for row in holdout.test.collect()} == set(lined_up(100, seed=7)[:7])


def test_order_column_reproduces_external_split(spark):
    shuffled_ids = random.Random(1).sample(range(442), 442)
    holdout = Holdout(
        local_table(spark, enumerate(shuffled_ids), "place int, id int"),
        "id",
        order="place",
    )
    rows = train_test_split(holdout).orderBy("split", "pos").collect()
    assert [row.id for row in rows] == shuffled_ids
    assert [row.split for row in rows] == ["test"] * 89 + ["train"] * 353


def test_kfold_assigns_remainder_rows_to_first_folds(spark):
    folds = [
        row.fold
        for row in kfold_assign(Holdout(spark.range(442), "id"))
        .orderBy("pos")
        .collect()
    ]
    assert folds == sorted(folds)
    assert list(Counter(folds).values()) == [71, 71, 71, 70, 70]


def test_split_boundaries_are_exact_when_buckets_exceed_fetch_limit(spark, monkeypatch):
    monkeypatch.setattr(split, "MAX_FETCHED_HASHES", 1)
    cutoffs = [1, 2, 6_000, 17_777, 29_999]
    holdout = Holdout(spark.range(30_000), "id")
    segments = dict(holdout.rows.select("id", holdout.segment(cutoffs)).collect())
    assert [segments[key] for key in lined_up(30_000)] == [
        sum(cutoff <= pos for cutoff in cutoffs) for pos in range(30_000)
    ]


@pytest.mark.parametrize(
    ("keys", "complaint"), [([1, None], "holds nulls"), ([1] * 10, "not unique")]
)
def test_rejects_null_or_duplicate_keys(spark, keys, complaint):
    with pytest.raises(ValueError, match=complaint):
        Holdout(
            local_table(spark, [(key,) for key in keys], "id int"), "id"
        ).test.count()


@pytest.mark.parametrize(
    ("n", "partitions"), [(5_000, 1), (5_000, 16), (40, 16), (3, 2), (0, 1)]
)
def test_sample_selects_lowest_hashes_regardless_of_partition_size(
    spark, n, partitions
):
    sample_df = uniform_sample(spark.range(0, n, numPartitions=partitions), "id", 10)
    assert sorted(row.id for row in sample_df.collect()) == sorted(
        lined_up(n, seed="sample-42")[:10]
    )
