"""Hard negative mining for contrastive training: find rows of another label that score just below a positive.

Vectors are quantized to integers, so scores are exact and reproducible across machines. The search runs in bounded
*tiles*, each pairing a block of anchors with a shard of candidates (the `shelf` column). Both sides are
hash-partitioned by id, so neither a large label nor a heavily duplicated vector causes skew. Each tile emits only its
top-k rows, in one pass for the positives and another for the negatives.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    floor,
    pmod,
    row_number,
    struct,
    transform,
    xxhash64,
)

from slopewise.functions.columns import quoted
from slopewise.llm.bit_planes import GROUP, inner_products, pack_planes, subset_sums
from slopewise.llm.frames import as_long_id, as_text
from slopewise.sources.workspace import materialize

# Approximate number of vector components per tile, for the candidate shard and the anchor block respectively.
SHELF_COMPONENTS = 1 << 21
BLOCK_COMPONENTS = 1 << 18

_ANCHORS_AT_ONCE = 64

_POSITIVES = ("anchor_id", "positive_id", "positive_score")
_NEGATIVES = (*_POSITIVES, "negative_id", "negative_score")


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings: up to `positives` positives per anchor and `negatives` negatives per positive.

    A negative must score `low_pct` to `high_pct` percent of its positive's score. Each vector component x is
    quantized to `floor(scale * x)`.
    """

    positives: int = 5
    negatives: int = 10
    low_pct: int = 30
    high_pct: int = 90
    scale: int = 256

    def band(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive lower and upper bounds on a negative's score."""
        return (
            -(-self.low_pct * positive_score // 100),
            self.high_pct * positive_score // 100,
        )


DEFAULT_MINING = MiningConfig()


def mine_hard_negatives(
    candidates: DataFrame,
    anchors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    mining: MiningConfig = DEFAULT_MINING,
) -> DataFrame:
    """Return triplets as `(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)` rows.

    Candidates are ranked from 1 by descending integer inner product with the anchor, with ties broken by smaller id.
    The positives are the top candidates with the anchor's label, excluding the anchor itself. Each positive's negatives
    are the top candidates of any other label within its score band, so a positive that scores below zero has none.
    Both inputs use the same columns.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the smallest `(label, vector)`. Other columns are ignored, and the
    result is empty if either input is. Raises `ValueError` if scores could overflow 64 bits.
    """
    columns = (id_column, vector_column, label_column)
    tiles = _TiledSearch.of(
        *(
            materialize(_quantize_vectors(df, *columns, mining.scale))
            for df in (anchors, candidates)
        )
    )
    matches = tiles.search(
        tiles.anchors, partial(_select_positives, mining), _POSITIVES, same_label=True
    )
    positives = _top_k_per_group(
        matches, ["anchor_id"], "positive", mining.positives
    ).groupBy(col("anchor_id").alias("id"))
    paired_anchors = tiles.anchors.join(
        positives.agg(collect_list(struct(*_POSITIVES[1:])).alias("positives")), "id"
    )
    matches = tiles.search(
        paired_anchors, partial(_select_negatives, mining), _NEGATIVES, same_label=False
    )
    negatives = _top_k_per_group(
        matches, ["anchor_id", "positive_id"], "negative", mining.negatives
    )
    return negatives.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _quantize_vectors(
    df: DataFrame, id_column: str, vector_column: str, label_column: str, scale: int
) -> DataFrame:
    """Drop invalid rows, quantize the vectors and deduplicate to one `(id, label, vector)` row per id."""
    vector = col(quoted(vector_column)).cast("array<double>")
    typed_df = df.select(as_long_id(id_column), as_text(label_column), vector).toDF(
        "id", "label", "vector"
    )
    valid_df = typed_df.dropna().filter("forall(vector, x -> abs(x) < double('inf'))")
    row = struct(
        "label", transform("vector", lambda x: floor(x * scale)).alias("vector")
    )
    return valid_df.groupBy("id").agg(F.min(row).alias("row")).select("id", "row.*")


def _top_k_per_group(df: DataFrame, keys: list[str], prefix: str, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc(f"{prefix}_score"), f"{prefix}_id")
    )
    return df.withColumn("rank", rank).filter(col("rank") <= k)


class _Ranking(NamedTuple):
    """One anchor's candidates, sorted from worst to best: by ascending score, then by descending id."""

    ids: np.ndarray
    scores: np.ndarray

    def within(self, low: int, high: int) -> _Ranking:
        in_range = slice(
            self.scores.searchsorted(low), self.scores.searchsorted(high, "right")
        )
        return _Ranking(self.ids[in_range], self.scores[in_range])

    def best(self, k: int) -> Iterator[tuple[int, int]]:
        return zip(self.ids[::-1][:k].tolist(), self.scores[::-1][:k].tolist())


# Maps an anchor and its ranking of one candidate shard to output rows of integers.
_CandidateSelector = Callable[[dict, _Ranking], Iterator[tuple]]


def _select_positives(
    mining: MiningConfig, anchor: dict, ranking: _Ranking
) -> Iterator[tuple]:
    return ((anchor["id"], *positive) for positive in ranking.best(mining.positives))


def _select_negatives(
    mining: MiningConfig, anchor: dict, ranking: _Ranking
) -> Iterator[tuple]:
    for positive in anchor["positives"]:
        for negative in ranking.within(*mining.band(positive["positive_score"])).best(
            mining.negatives
        ):
            yield anchor["id"], *positive.values(), *negative


@dataclass(frozen=True, eq=False)
class _TiledSearch:
    anchors: DataFrame
    candidates: DataFrame
    blocks: int
    shelves: int

    @classmethod
    def of(cls, anchors: DataFrame, candidates: DataFrame) -> _TiledSearch:
        """Size the tile grid from both inputs. Small inputs still get at least one tile per core."""
        norm_expr = "sqrt(aggregate(vector, 0D, (total, x) -> total + pow(x, 2)))"
        agg_exprs = (
            f"coalesce(sum(greatest(size(vector), {GROUP})), 1) AS size",
            f"coalesce(max({norm_expr}), 0) AS norm",
        )
        anchor_stats, candidate_stats = (
            df.selectExpr(*agg_exprs).first() for df in (anchors, candidates)
        )
        if anchor_stats.norm * candidate_stats.norm >= 2.0**63:
            raise ValueError(
                "The scores of these vectors may not fit 64 bits; choose a smaller scale."
            )
        n_blocks = math.ceil(anchor_stats.size / BLOCK_COMPONENTS)
        n_cores = anchors.sparkSession.sparkContext.defaultParallelism
        return cls(
            anchors,
            candidates,
            n_blocks,
            math.ceil(max(candidate_stats.size / SHELF_COMPONENTS, n_cores / n_blocks)),
        )

    def search(
        self,
        anchors: DataFrame,
        selector: _CandidateSelector,
        names: tuple[str, ...],
        *,
        same_label: bool,
    ) -> DataFrame:
        """Apply `selector` per anchor and shard, to candidates with the anchor's label or else to those without it."""
        tiled_anchors = anchors.select(
            pmod(xxhash64("id"), self.blocks).alias("anchor_block"),
            expr(f"explode(sequence(0L, {self.shelves - 1})) AS anchor_shelf"),
            struct("*").alias("anchor"),
        )
        tiled_candidates = self.candidates.select(
            expr(f"explode(sequence(0L, {self.blocks - 1})) AS block"),
            pmod(xxhash64("id"), self.shelves).alias("shelf"),
            "*",
        )

        def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
            rankings = _rank_candidates(
                pa.Table.from_struct_array(block["anchor"].combine_chunks()),
                shard,
                same_label,
            )
            selected_rows = [
                row for anchor, ranking in rankings for row in selector(anchor, ranking)
            ]
            return pa.table(
                list(np.array(selected_rows, np.int64).reshape(-1, len(names)).T), names
            )

        tiles = tiled_anchors.groupBy("anchor_block", "anchor_shelf").cogroup(
            tiled_candidates.groupBy("block", "shelf")
        )
        return tiles.applyInArrow(
            search_tile, ", ".join(f"{name} long" for name in names)
        )


def _rank_candidates(
    block: pa.Table, shard: pa.Table, same_label: bool
) -> Iterator[tuple[dict, _Ranking]]:
    """Yield each anchor with its ranking of the shard's candidates.

    Anchors are sorted by label so that the search for positives can skip most candidates.
    """
    if not (block.num_rows and shard.num_rows):
        return
    block, shard = block.sort_by("label"), shard.sort_by([("id", "descending")])
    max_dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (block, shard)
    )
    width = GROUP * max(math.ceil(max_dim / GROUP), 1)
    ids = shard["id"].to_numpy()
    planes = pack_planes(_pad_vectors(shard["vector"], width))
    distinct_labels = pc.unique(block["label"])
    candidate_labels = (
        pc.index_in(shard["label"], distinct_labels).fill_null(-1).to_numpy()
    )
    for batch in block.to_batches(_ANCHORS_AT_ONCE):
        anchor_labels = pc.index_in(batch["label"], distinct_labels).to_numpy()
        row_indices = (
            np.flatnonzero(np.isin(candidate_labels, anchor_labels))
            if same_label
            else slice(None)
        )
        scored_ids = ids[row_indices]
        scored_labels = candidate_labels[row_indices]
        scores = inner_products(
            subset_sums(_pad_vectors(batch["vector"], width)), planes[:, :, row_indices]
        )
        for anchor, label, anchor_scores in zip(
            batch.drop_columns("vector").to_pylist(), anchor_labels, scores
        ):
            eligible = np.flatnonzero(
                ((scored_labels == label) == same_label) & (scored_ids != anchor["id"])
            )
            sorted_indices = eligible[
                np.argsort(anchor_scores[eligible], kind="stable")
            ]
            yield anchor, _Ranking(
                scored_ids[sorted_indices], anchor_scores[sorted_indices]
            )


def _pad_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
