"""Test hard negative mining against brute-force inner products of every anchor with every row."""

import math

import numpy as np
import pytest

from slopewise.llm import hard_negatives, jobs, jobs_sql
from slopewise.llm.bit_planes import inner_products, pack_planes, subset_sums
from slopewise.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.llm.support import frame, sorted_rows, with_conflicting_columns
from tests.support.compare import assert_matches_sql

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def mine_by_brute_force(rows, anchors, config):
    def rank_candidates(anchor, same_label):
        candidates = [
            row
            for row in rows
            if row[0] != anchor[0] and (row[2] == anchor[2]) == same_label
        ]
        quantized = [
            [math.floor(config.scale * x) for x in row[1]]
            for row in (anchor, *candidates)
        ]
        scores = [
            sum(a * b for a, b in zip(quantized[0], vector)) for vector in quantized[1:]
        ]
        return sorted(
            zip((row[0] for row in candidates), scores),
            key=lambda pair: (-pair[1], pair[0]),
        )

    for anchor in anchors:
        negatives = rank_candidates(anchor, False)
        for pos_id, pos_score in rank_candidates(anchor, True)[: config.positives]:
            band = [
                pair
                for pair in negatives
                if config.low_pct * pos_score
                <= 100 * pair[1]
                <= config.high_pct * pos_score
            ]
            for rank, (neg_id, neg_score) in enumerate(
                band[: config.negatives], start=1
            ):
                yield anchor[0], pos_id, rank, neg_id, pos_score, neg_score


@pytest.mark.parametrize("limit", [1, 2, 256, 2**29])
def test_lookup_table_inner_products_are_exact(limit):
    rng = np.random.default_rng(limit)
    anchors, candidates = (
        rng.integers(-limit, limit, (n_rows, 24), endpoint=True)
        for n_rows in (7, 1_100)
    )
    candidates[:3] = [[-limit], [limit], [0]]
    assert np.array_equal(
        inner_products(subset_sums(anchors), pack_planes(candidates)),
        anchors @ candidates.T,
    )


@pytest.mark.parametrize(
    "mining",
    [
        MiningConfig(),
        MiningConfig(positives=2, negatives=3, low_pct=50, high_pct=100, scale=2),
    ],
)
def test_matches_brute_force_with_small_tiles_ties_and_duplicate_vectors(
    spark, monkeypatch, mining
):
    monkeypatch.setattr(hard_negatives, "SHELF_COMPONENTS", 1_000)
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", 900)
    rng = np.random.default_rng(1)
    vectors = rng.normal(0.2, 1, (450, 11))
    vectors[::3] = vectors[0]
    rows = [
        (i - 9, vector.tolist(), int(rng.choice([0, 0, 1, 2])))
        for i, vector in enumerate(vectors)
    ]
    actual = mine_hard_negatives(
        frame(spark, rows, VECTORS_SCHEMA),
        frame(spark, rows[::2], VECTORS_SCHEMA),
        mining=mining,
    )
    assert (
        sorted_rows(actual.collect())
        == sorted_rows(mine_by_brute_force(rows, rows[::2], mining))
        != []
    )


def test_score_band_bounds_are_inclusive(spark):
    rows = [
        (0, [1.0], 0),
        (1, [100.0], 0),
        (2, [-100.0], 0),
        *((x, [float(x)], 1) for x in (-50, 29, 30, 90, 91)),
    ]
    actual = mine_hard_negatives(
        frame(spark, rows, VECTORS_SCHEMA),
        frame(spark, rows[:1], VECTORS_SCHEMA),
        mining=MiningConfig(scale=1),
    )
    assert sorted_rows(actual.collect()) == [
        (0, 1, 1, 90, 100, 90),
        (0, 1, 2, 30, 100, 30),
    ]


def test_handles_edge_case_rows(spark):
    valid = [
        (1, [1.0, 1.0], 0),
        (2, [1.0, 0.5], 0),
        (3, [0.5], 1),
        (4, [0.0], 0),
        (5, [], 1),
        (6, [0.25] * 5_000, 2),
    ]
    invalid = [
        (7, None, 1),
        (8, [0.5, None], 1),
        (9, [math.nan], 1),
        (10, [-math.inf], 1),
        (11, [0.5], None),
    ]
    bad_id_rows = [(None, [0.5], 1), *valid, (3, [0.75], 1)]
    df = with_conflicting_columns(
        frame(spark, valid + invalid + bad_id_rows, VECTORS_SCHEMA),
        "id",
        "vector",
        "rank",
        "shelf",
    )
    expected = sorted_rows(mine_by_brute_force(valid, valid, MiningConfig()))
    assert sorted_rows(mine_hard_negatives(df, df).collect()) == expected != []


def test_rejects_scores_that_overflow_int64(spark):
    df = frame(spark, [(1, [1e9], 0), (2, [1e9], 0)], VECTORS_SCHEMA)
    with pytest.raises(ValueError, match="64 bits"):
        mine_hard_negatives(df, df)


def test_empty_input_returns_no_rows(spark):
    empty_df = frame(spark, [], VECTORS_SCHEMA)
    one_row_df = frame(spark, [(1, [1.0], 0)], VECTORS_SCHEMA)
    assert (
        mine_hard_negatives(empty_df, one_row_df).collect()
        == mine_hard_negatives(one_row_df, empty_df).collect()
        == []
    )


def test_contrastive_triples_match_reference_sql(spark, given_dir):
    assert_matches_sql(
        jobs.contrastive_triples(spark, given_dir),
        jobs_sql.CONTRASTIVE_TRIPLES,
        given_dir,
    )
