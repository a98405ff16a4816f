"""Executor-side functions for `neighbours`: process a block of vectors against one router or one partition chunk.

A partition id encodes its path in the tree: the parent's id, followed by `BRANCH_BITS` bits for the branch index.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slopewise.llm.arrays import ranks_in_runs
from slopewise.llm.router import Router

ROOT_PARTITION = 1
BRANCH_BITS = 6
NUM_BRANCHES = 1 << BRANCH_BITS

ROUTER_SCHEMA = "id long, partition long, weights array<double>, biases array<double>"
ASSIGNMENT_SCHEMA = "id long, vector array<double>, partition long"
ROUTED_SCHEMA = f"{ASSIGNMENT_SCHEMA}, log_p double, needed boolean, split boolean"
LOG_PROB_SCHEMA = "id long, vec_id long, log_p double"
SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double, partition long"

_MIN_SAMPLE_ROWS_PER_BRANCH = 32
_SCORE_BATCH_SIZE = 1 << 21


def fit(sample_rows: int, sample: pa.Table) -> pa.Table:
    """Fit a router for a partition of `n` rows on those with the lowest `draw`, and return a `ROUTER_SCHEMA` row."""
    points = _to_matrix(
        sample.sort_by([("draw", "ascending"), ("id", "ascending")]).slice(
            0, sample_rows
        )
    )
    n_branches = min(
        NUM_BRANCHES,
        math.isqrt(sample["n"][0].as_py()),
        len(points) // _MIN_SAMPLE_ROWS_PER_BRANCH,
    )
    router = Router.fit(points, max(n_branches, 1))
    partition_id = sample["partition"][:1]
    return pa.table(
        {
            "id": partition_id,
            "partition": partition_id,
            "weights": [router.weights.ravel()],
            "biases": [router.biases],
        }
    )


def place(rows: pa.Table, parent: pa.Table) -> pa.Table:
    """Assign each row to its most probable child partition."""
    child_partitions = _first_child_partition(parent) + _load_router(parent).home(
        _to_matrix(rows)
    )
    return pa.table(
        {"id": rows["id"], "vector": rows["vector"], "partition": child_partitions}
    )


def descend(k: int, floor: float, queries: pa.Table, parent: pa.Table) -> pa.Table:
    """Route each query to the non-empty child partitions whose cumulative log probability is at least `floor`.

    A query flagged `needed` must find `k` other rows regardless of `floor`, so the flag propagates to its most
    probable children.
    """
    log_p = queries["log_p"].to_numpy()[:, None] + _load_router(
        parent
    ).log_probabilities(_to_matrix(queries))
    sizes = np.zeros(log_p.shape[1], np.int64)
    is_split = np.zeros(log_p.shape[1], bool)
    for child in parent["children"][0].as_py():
        branch = child["partition"] % NUM_BRANCHES
        sizes[branch], is_split[branch] = child["n"], child["split"]
    ranked_branches = np.argsort(-log_p, axis=1, kind="stable")
    log_p = np.take_along_axis(log_p, ranked_branches, axis=1)
    ranked_sizes = sizes[ranked_branches]
    is_needed = queries["needed"].to_numpy()[:, None] & (
        np.cumsum(ranked_sizes, axis=1) - ranked_sizes <= k
    )
    should_probe = (is_needed | (log_p >= floor)) & (ranked_sizes > 0)
    routed_queries = queries.take(np.nonzero(should_probe)[0])
    return pa.table(
        {
            "id": routed_queries["id"],
            "vector": routed_queries["vector"],
            "partition": _first_child_partition(parent) + ranked_branches[should_probe],
            "log_p": log_p[should_probe],
            "needed": is_needed[should_probe],
            "split": is_split[ranked_branches[should_probe]],
        }
    )


def weigh(steps: pa.Table, parent: pa.Table) -> pa.Table:
    """Compute the log probability of routing each query to its `child` partition."""
    log_p = _load_router(parent).log_probabilities(_to_matrix(steps))
    child_log_p = log_p[np.arange(len(log_p)), steps["child"].to_numpy() % NUM_BRANCHES]
    return pa.table(
        {"id": steps["id"], "vec_id": steps["vec_id"], "log_p": child_log_p}
    )


def rerank(k: int, block: pa.Table, shelf: pa.Table) -> pa.Table:
    """Return the top `k` neighbours of each query in `block` from the partition chunk `shelf`."""
    shelf = _limit_duplicate_vectors(shelf, k + 1)
    batch_size = max(_SCORE_BATCH_SIZE // shelf.num_rows, 1)
    return pa.concat_tables(
        _top_k_neighbours(k, block.slice(start, batch_size), shelf)
        for start in range(0, block.num_rows, batch_size)
    )


def _top_k_neighbours(k: int, block: pa.Table, shelf: pa.Table) -> pa.Table:
    queries = _to_matrix(block)
    vectors = _to_matrix(shelf)
    query_ids = block["id"].to_numpy()
    vec_ids = shelf["id"].to_numpy()
    query_idx, vec_idx = _top_k_candidates(
        k, queries, vectors, query_ids[:, None] != vec_ids
    )
    # Rounding in a matrix product varies by position. Sum in a fixed order so identical vectors get identical scores.
    scores = sum(
        query_dim[query_idx] * vec_dim[vec_idx]
        for query_dim, vec_dim in zip(queries.T, vectors.T)
    )
    order = np.lexsort([vec_ids[vec_idx], -scores, query_idx])
    top_k = order[ranks_in_runs(query_idx[order]) < k]
    results = {
        "query_id": query_ids[query_idx[top_k]],
        "vec_id": vec_ids[vec_idx[top_k]],
        "score": scores[top_k],
    }
    return pa.table({**results, "partition": shelf["partition"].take(vec_idx[top_k])})


def _top_k_candidates(
    k: int, queries: np.ndarray, vectors: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the allowed (query, vector) index pairs that score in the query's top `k`, up to rounding error."""
    tolerance = (
        4
        * np.finfo(float).eps
        * queries.shape[1]
        * (np.abs(queries) @ np.abs(vectors).max(axis=0))
    )
    scores = np.where(allowed, queries @ vectors.T, -np.inf)
    effective_k = min(k, len(vectors))
    threshold = np.partition(scores, -effective_k, axis=1)[:, -effective_k] - tolerance
    return np.nonzero(allowed & (scores >= threshold[:, None]))


def _limit_duplicate_vectors(shelf: pa.Table, max_copies: int) -> pa.Table:
    """Keep at most `max_copies` of each vector. Duplicates always tie, so only the smallest ids can make the top k."""
    shelf = shelf.sort_by("id")
    vectors = _to_matrix(shelf)
    group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )[1]
    order = np.argsort(group_ids, kind="stable")
    return shelf.take(order[ranks_in_runs(group_ids[order]) < max_copies])


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(rows.num_rows, -1)


def _load_router(parent: pa.Table) -> Router:
    weights, biases = (
        pc.list_flatten(parent[name]).to_numpy() for name in ("weights", "biases")
    )
    return Router(weights.reshape(-1, len(biases)), biases)


def _first_child_partition(parent: pa.Table) -> int:
    return parent["partition"][0].as_py() << BRANCH_BITS
