import math

import numpy as np
import pytest

from slopewise.llm import neighbours
from slopewise.llm.neighbours import (
    PartitionIndex,
    nearest_neighbours,
    get_valid_vectors,
)
from slopewise.llm.router import partition_graph, l2_normalize, build_knn_graph
from tests.llm.support import frame, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def knn_by_brute_force(vectors, query_ids, k):
    for query_id in query_ids:
        scores = {
            vec_id: np.cumsum(np.multiply(vectors[query_id], vector))[-1]
            for vec_id, vector in vectors.items()
        }
        nearest_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest_ids, start=1)
        )


def make_clustered_vectors(count):
    rng = np.random.default_rng(1)
    return rng.normal(size=(20, 16))[rng.integers(20, size=count)] + 0.3 * rng.normal(
        size=(count, 16)
    )


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = l2_normalize(make_clustered_vectors(1_000))
    graph = build_knn_graph(points, 10)
    labels = partition_graph(points, graph, 10, seed=1)
    assert np.bincount(labels).max() <= 105
    assert (labels[graph] == labels[:, None]).mean() > 0.8


@pytest.mark.parametrize(
    ("partition_rows", "sample_rows", "fewest_levels"),
    [(2_000, 1_000, 1), (150, 256, 2)],
)
def test_few_probes_reach_target_recall_on_held_out_queries(
    spark, monkeypatch, partition_rows, sample_rows, fewest_levels
):
    monkeypatch.setattr(neighbours, "PARTITION_COMPONENTS", 16 * partition_rows)
    vectors = dict(enumerate(make_clustered_vectors(2_000).tolist()))
    vectors_df = get_valid_vectors(
        frame(spark, vectors.items(), VECTORS_SCHEMA), "vec_id", "embedding"
    )
    index = PartitionIndex.build(vectors_df, 16, sample_rows)
    partition_sizes = [
        size for _, size in index.rows.groupBy("partition").count().collect()
    ]
    assert (
        sum(partition_sizes) == 2_000
        and max(partition_sizes) <= partition_rows
        and len(index.levels) >= fewest_levels
    )
    threshold = index.calibrate(vectors_df.filter("id % 5 = 1"), k=10).floor
    queries_df = vectors_df.filter("id % 40 = 0")
    assert (
        index.visits(queries_df, 10, threshold).count() / 50 <= len(partition_sizes) / 3
    )
    result_df = index.search(queries_df, 10, threshold).select(
        "query_id", "vec_id", "score"
    )
    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in knn_by_brute_force(
            vectors, range(0, 2_000, 40), 10
        )
    }
    assert len(expected & set(map(tuple, result_df.collect()))) >= 0.9 * len(expected)


def test_returns_k_neighbours_regardless_of_probe_threshold(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PARTITION_COMPONENTS", 16 * 120)
    vectors_df = get_valid_vectors(
        frame(spark, enumerate(make_clustered_vectors(600).tolist()), VECTORS_SCHEMA),
        "vec_id",
        "embedding",
    )
    result_df = PartitionIndex.build(vectors_df, 16, sample_rows=128).search(
        vectors_df.filter("id % 50 = 0"), 200, floor=0.0
    )
    assert dict(result_df.groupBy("query_id").count().collect()) == dict.fromkeys(
        range(0, 600, 50), 200
    )


@pytest.mark.parametrize("components", [neighbours.PARTITION_COMPONENTS, 16 * 8])
def test_breaks_ties_by_id_for_heavily_duplicated_vectors(
    spark, monkeypatch, components
):
    monkeypatch.setattr(neighbours, "PARTITION_COMPONENTS", components)
    vectors = {
        i: [3.0] * 16 if i % 3 == 0 else vector
        for i, vector in enumerate(make_clustered_vectors(600).tolist())
    }
    vectors_df = frame(spark, vectors.items(), VECTORS_SCHEMA)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), k=5, target_recall=1
    )
    assert sorted(map(tuple, result_df.collect())) == list(
        knn_by_brute_force(vectors, range(0, 600, 50), 5)
    )


def test_skips_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_vectors = {1: [1.0, 0.0], 2: [-1.0, 0.5], 3: [1e30, 1e-30], 4: [1.0, 0.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_vectors.items(),
        (1, [1.0, 0.0]),
        (2, [5.0, 5.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    vectors_df = with_conflicting_columns(
        frame(spark, rows, VECTORS_SCHEMA), "id", "vector", "partition", "score"
    )
    assert sorted(
        map(tuple, nearest_neighbours(vectors_df, vectors_df, k=20).collect())
    ) == list(knn_by_brute_force(valid_vectors, valid_vectors, 20))


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_neighbours_without_other_rows(spark, rows):
    assert (
        nearest_neighbours(
            frame(spark, rows, VECTORS_SCHEMA),
            frame(spark, [(1, [1.0])], VECTORS_SCHEMA),
            k=3,
        ).collect()
        == []
    )


def test_queries_only_match_vectors_of_same_dimension(spark):
    vectors_df = frame(
        spark,
        [
            *((i, [1.0, i]) for i in range(3)),
            (20, [1.0, 2.0, 3.0]),
            (21, [1.0, 1.0, 1.0]),
        ],
        VECTORS_SCHEMA,
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), k=1
    )
    assert sorted(result_df.collect()) == [(0, 1, 1, 1.0), (20, 1, 21, 6.0)]
