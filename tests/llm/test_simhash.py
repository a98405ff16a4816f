import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from slopewise.llm import components, golay, simhash
from slopewise.llm.components import connected_components
from tests.llm.support import frame, random_text, sorted_rows, with_conflicting_columns


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    fingerprint = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )
    return to_signed_int64(fingerprint)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def components_by_brute_force(fingerprints, max_distance=3):
    clusters = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(clusters, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance and clusters[
            left
        ] is not clusters[right]:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return clusters


def test_golay_code_partitions_23_bit_words_evenly():
    codeword_indices = np.concatenate(
        [
            golay.nearby_indices(batch)[:, 0]
            for batch in np.split(np.arange(1 << 23), 64)
        ]
    )
    assert np.bincount(codeword_indices).tolist() == [2048] * 4096


def test_fingerprints_within_hamming_distance_three_share_a_key():
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(4)
        for bits in combinations(range(64), weight)
    ]
    flip_masks = np.array(patterns, np.uint64).view(np.int64)
    for fingerprint in (0, -1, *np.random.default_rng(1).integers(-(2**63), 2**63, 3)):
        keys = simhash.segment_keys(fingerprint ^ flip_masks)
        rows, columns = np.nonzero(keys >= 0)
        matching_rows = rows[np.isin(keys[rows, columns], keys[0])]
        assert len(np.unique(matching_rows)) == len(flip_masks)


def test_unrelated_fingerprints_have_few_key_collisions():
    keys = simhash.segment_keys(
        np.random.default_rng(2).integers(-(2**63), 2**63, 10_000)
    )
    valid_keys = keys[keys >= 0]
    assert len(valid_keys) < 60 * len(keys)
    assert len(valid_keys) - len(np.unique(valid_keys)) < 20


@pytest.mark.parametrize("distance", [1, 3])
def test_clusters_match_brute_force_when_buckets_are_tiled(
    spark, monkeypatch, many_partitions, distance
):
    monkeypatch.setattr(simhash, "PART_SIZE", 8)
    rng, fingerprints = random.Random(3), []
    for _ in range(12):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(50):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
            )
            fingerprints.append(rng.choice(fingerprints[-5:]) ^ flip_mask)
    fingerprints = [to_signed_int64(fingerprint) for fingerprint in fingerprints]
    expected = {
        (fingerprint, min(cluster))
        for fingerprint, cluster in components_by_brute_force(
            fingerprints, distance
        ).items()
    }
    result_df = simhash.cluster_fingerprints(
        frame(spark, zip(fingerprints), "fingerprint long"), distance
    )
    assert sorted_rows(result_df.collect()) == sorted_rows(
        pair for pair in expected if pair[0] != pair[1]
    )


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(4).sample(range(1000), 200)
    edges = [
        *zip(nodes, nodes[1:]),
        (5000, 5000),
        (5000, None),
        (2001, 2000),
        (2001, 2000),
    ]
    root_by_node = dict(
        connected_components(frame(spark, edges, "a long, b long")).collect()
    )
    assert root_by_node == {
        **{node: min(nodes) for node in nodes if node != min(nodes)},
        2001: 2000,
    }


EDGE_CASE_DOCS = [
    (9, None),
    (8, ""),
    (10, " \t\n"),
    (1, "One"),
    (2, "ÉCOLE  Two"),
    (3, "École\ttwo"),
    (4, "école two"),
    (6, random_text(1, 20_000)),
    (5, random_text(1, 20_000) + " more"),
    (7, "the same row twice"),
    (7, "the same row twice"),
    (7, "another text under that id"),
    (None, "one"),
    (None, "a text without any id"),
]


def test_edge_case_fingerprints_and_components_match_brute_force(spark):
    fingerprints = [reference_fingerprint(text) for _, text in EDGE_CASE_DOCS]
    clusters = components_by_brute_force(fingerprints)
    doc_fingerprints = [
        (doc_id, fingerprint)
        for (doc_id, _), fingerprint in zip(EDGE_CASE_DOCS, fingerprints)
    ]
    expected = [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other_fingerprint in doc_fingerprints
                    if other_fingerprint in clusters[fingerprint] and other_id
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]
    docs_df = with_conflicting_columns(
        frame(spark, EDGE_CASE_DOCS), "fingerprint", "root", "key", "component_id"
    )
    assert sorted_rows(simhash.near_duplicates(docs_df).collect()) == sorted_rows(
        expected
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    docs_df = with_conflicting_columns(
        frame(spark, EDGE_CASE_DOCS), "key", "row", "copy"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_rows(row[:2] for row in deduplicated_df.collect()) == sorted_rows(
        EDGE_CASE_DOCS[i] for i in (1, 3, 4, 6, 8, 9, 11, 13)
    )


def capture_executed_plans(transform, spark, monkeypatch):
    """Return the concatenated executed plans of each materialized edge DataFrame and the result."""
    intermediate_dfs = []
    original_materialize = components.materialize
    monkeypatch.setattr(
        components,
        "materialize",
        lambda df: intermediate_dfs.append(df) or original_materialize(df),
    )
    result_df = transform(frame(spark, EDGE_CASE_DOCS))
    result_df.collect()
    return "".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in [*intermediate_dfs, result_df]
    )


def test_drop_near_duplicates_does_not_broadcast(spark, monkeypatch):
    plans = capture_executed_plans(simhash.drop_near_duplicates, spark, monkeypatch)
    assert "_deal_keys" in plans and "Broadcast" not in plans


def test_near_duplicates_does_not_broadcast(spark, monkeypatch):
    plans = capture_executed_plans(simhash.near_duplicates, spark, monkeypatch)
    assert "_deal_keys" in plans and "Broadcast" not in plans


def test_empty_input_returns_no_clusters(spark):
    assert simhash.near_duplicates(frame(spark, [])).collect() == []


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError):
        simhash.cluster_fingerprints(
            frame(spark, [], "fingerprint long"), max_distance=4
        )
