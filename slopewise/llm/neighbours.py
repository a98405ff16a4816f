"""Approximate nearest neighbour search by inner product, over a tree of learned partitions.

A `Router` splits the table into partitions, and each oversized partition gets its own router, fitted on an executor.
Partition sizes therefore stay bounded, and the tree gains a level whenever the table grows 64-fold. The routers are
also stored in a DataFrame, so driver memory does not grow with the row count.

A partition's probability is the product of the branch probabilities on its path from the root. A query probes all
partitions above a log probability threshold (`floor`), and their rows are scored exactly. The threshold is calibrated
against brute-force search.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from slopewise.functions.columns import quoted
from slopewise.llm import partition_tasks as tasks
from slopewise.llm.frames import BROADCAST_BYTES, as_long_id
from slopewise.llm.partition_tasks import BRANCH_BITS, NUM_BRANCHES, ROOT_PARTITION
from slopewise.sources.tables import local_table
from slopewise.sources.workspace import materialize

logger = logging.getLogger(__name__)

SAMPLE_ROWS = 16_384
CALIBRATION_QUERIES = 512
TARGET_RECALL = 0.95

# Partitions with more vector components are split. A task holds about this many each for indexed rows and for queries.
PARTITION_COMPONENTS = 1 << 20

# Maximum tree depth that can be encoded in a partition id.
_MAX_LEVELS = 62 // BRANCH_BITS
# Tolerance subtracted from the measured threshold, because matrix products round differently from batch to batch.
_FLOOR_SLACK = 1e-9


class ProbeCalibration(NamedTuple):
    """The minimum log probability for probing a partition, and the recall it achieved on a sample of queries."""

    floor: float
    recall: float


_EVERYWHERE = ProbeCalibration(-math.inf, 1.0)


def nearest_neighbours(
    df: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    target_recall: float = TARGET_RECALL,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for the `k` nearest rows found per query, or all rows if fewer exist.

    The score is the inner product in double precision. Ranks start at 1, ties go to the smaller id, and a query never
    matches its own id. Rows and queries are dropped if their id is null, or if their vector is null, zero or contains a
    null or non-finite value. Queries are compared only with rows of the same dimension, using one index per dimension.
    Rows are deduplicated by id, keeping the smallest vector. Other columns are ignored, and the result is empty if
    either input is empty.
    """
    vectors, valid_queries = (
        materialize(get_valid_vectors(side, id_column, vector_column))
        for side in (df, queries)
    )
    results = [
        local_table(
            df.sparkSession, [], "query_id long, rank int, vec_id long, score double"
        )
    ]
    for (dim,) in valid_queries.select(size("vector")).distinct().collect():
        index = PartitionIndex.build(vectors, dim, sample_rows)
        floor, recall = index.calibrate(valid_queries, k, target_recall)
        logger.info(
            "Visiting partitions of probability %.2g or more, for a recall of %.3f",
            math.exp(floor),
            recall,
        )
        results.append(index.search(valid_queries, k, floor).drop("partition"))
    return reduce(DataFrame.union, results)


def get_valid_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Return one `(id, vector)` row per non-null id, keeping its smallest finite, non-zero vector."""
    vectors = df.select(
        as_long_id(id_column), col(quoted(vector_column)).cast("array<double>")
    ).toDF("id", "vector")
    is_valid = "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    return vectors.filter(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))


@dataclass(frozen=True, eq=False)
class PartitionIndex:
    """An index over vectors of dimension `length`, with `rows` as `(id, vector, partition)` and routers by level.

    Input vectors and queries must come from `get_valid_vectors`.
    """

    rows: DataFrame
    levels: list[DataFrame]
    length: int
    tiling: _TiledJoin

    @classmethod
    def build(
        cls, vectors: DataFrame, dim: int, sample_rows: int = SAMPLE_ROWS
    ) -> PartitionIndex:
        """Index all vectors of dimension `dim`, fitting each router on at most `sample_rows` rows sampled by id hash.

        A partition with over 75% of its parent's rows is not split further, because no router can separate duplicates.
        """
        max_rows = max(PARTITION_COMPONENTS // dim, 1)
        pending = _assign_root_partition(vectors, dim)
        finalized, levels = [], []
        to_split = materialize(_get_partition_sizes(pending))
        tiling = _TiledJoin(max_rows, 0)
        while n_to_split := to_split.count():
            tiling = _TiledJoin(max_rows, tiling.partitions + NUM_BRANCHES * n_to_split)
            if levels:
                finalized.append(tiling.join(pending, to_split, "left_anti"))
                pending = tiling.join(pending, to_split, "left_semi")
            routers = materialize(
                _fit_routers(tiling.join(pending, to_split), sample_rows)
            )
            pending = materialize(
                tiling.apply(pending, routers, tasks.place, tasks.ASSIGNMENT_SCHEMA)
            )
            children = _group_partitions_by_parent(
                pending, max_rows, may_split=len(levels) + 1 < _MAX_LEVELS
            )
            levels.append(materialize(routers.join(children, "partition")))
            to_split = (
                levels[-1].select(inline("children")).filter("split").drop("split")
            )
        return cls(
            reduce(DataFrame.unionByName, finalized, pending), levels, dim, tiling
        )

    def calibrate(
        self, queries: DataFrame, k: int, target_recall: float = TARGET_RECALL
    ) -> ProbeCalibration:
        """Find the highest log probability threshold that meets `target_recall`.

        The ground truth is a brute-force search for up to `CALIBRATION_QUERIES` queries.
        """
        if not 0 < target_recall <= 1:
            raise ValueError("A recall lies above 0 and does not exceed 1.")
        if not self.levels:
            return _EVERYWHERE
        same_dim_queries = queries.filter(size("vector") == self.length)
        sample = materialize(
            same_dim_queries.orderBy(xxhash64("id"), "id").limit(CALIBRATION_QUERIES)
        )
        ground_truth = materialize(self.search(sample, k, _EVERYWHERE.floor))
        if ground_truth.isEmpty():
            return _EVERYWHERE
        ancestors = array(
            *(
                shiftright("partition", BRANCH_BITS * height)
                for height in range(len(self.levels))
            )
        )
        edges = ground_truth.select(
            col("query_id").alias("id"), "vec_id", explode(ancestors).alias("child")
        )
        edges = edges.filter(col("child") >= NUM_BRANCHES).withColumn(
            "partition", shiftright("child", BRANCH_BITS)
        )
        routers = reduce(DataFrame.union, self.levels)
        scored = self.tiling.apply(
            edges.join(broadcast(sample), "id"),
            routers,
            tasks.weigh,
            tasks.LOG_PROB_SCHEMA,
        )
        log_probs = (
            scored.groupBy("id", "vec_id")
            .agg(F.sum("log_p").alias("log_p"))
            .toArrow()["log_p"]
            .to_numpy()
        )
        floor = (
            np.sort(log_probs)[-math.ceil(target_recall * len(log_probs))]
            - _FLOOR_SLACK
        )
        return ProbeCalibration(float(floor), float(np.mean(log_probs >= floor)))

    def visits(self, queries: DataFrame, k: int, floor: float) -> DataFrame:
        """Return `(id, vector, partition)` probes for partitions above `floor`, plus more if they have too few rows."""
        frontier = _assign_root_partition(queries, self.length).withColumns(
            {"log_p": lit(0.0), "needed": lit(True)}
        )
        leaf_probes = [frontier.limit(0)]
        route = partial(tasks.descend, k, floor)
        # Use smaller tiles because each query can fan out to every branch of a router.
        tiling = replace(
            self.tiling, side_rows=math.ceil(self.tiling.side_rows / NUM_BRANCHES)
        )
        for routers in self.levels:
            routed = materialize(
                tiling.apply(frontier, routers, route, tasks.ROUTED_SCHEMA)
            )
            leaf_probes.append(routed.filter("NOT split").drop("split"))
            frontier = routed.filter("split").drop("split")
        return reduce(DataFrame.unionByName, leaf_probes).select(
            "id", "vector", "partition"
        )

    def search(self, queries: DataFrame, k: int, floor: float) -> DataFrame:
        """Return the top `k` rows per query from the partitions selected by `visits`."""
        if k < 1:
            raise ValueError("At least one neighbour must be asked for.")
        scored = self.tiling.apply(
            self.visits(queries, k, floor),
            self.rows,
            partial(tasks.rerank, k),
            tasks.SEARCH_RESULT_SCHEMA,
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return scored.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "partition"
        ).filter(col("rank") <= k)


def _assign_root_partition(vectors: DataFrame, dim: int) -> DataFrame:
    """Keep the vectors of dimension `dim` and assign them to the root partition.

    Using a plain literal for `partition` would turn joins on that key into nested loop joins.
    """
    partition = when(size("vector") == dim, lit(ROOT_PARTITION).cast("long"))
    return vectors.withColumn("partition", partition).dropna(subset="partition")


def _get_partition_sizes(df: DataFrame) -> DataFrame:
    return df.groupBy("partition").agg(
        count("*").alias("n"), F.min("id").alias("first_id")
    )


def _group_partitions_by_parent(
    df: DataFrame, max_rows: int, *, may_split: bool
) -> DataFrame:
    """Collect each parent partition's `children`, with their row counts and a `split` flag."""
    sizes = _get_partition_sizes(df).withColumn(
        "parent", shiftright("partition", BRANCH_BITS)
    )
    is_separable = col("n") <= 0.75 * F.sum("n").over(Window.partitionBy("parent"))
    children = sizes.withColumn(
        "split", (col("n") > max_rows) & is_separable & lit(may_split)
    ).groupBy("parent")
    return children.agg(
        collect_list(struct("partition", "n", "first_id", "split"))
    ).toDF("partition", "children")


def _fit_routers(rows_with_sizes: DataFrame, sample_rows: int) -> DataFrame:
    """Fit one router per partition. Only the sample is shuffled; it includes the smallest id so it is never empty."""
    hashed = rows_with_sizes.withColumn(
        "draw", pmod(xxhash64("id", "partition"), col("n"))
    )
    samples = hashed.filter(f"draw < {sample_rows} OR id = first_id").groupBy(
        "partition"
    )
    return samples.applyInArrow(
        lambda sample: tasks.fit(sample_rows, sample), tasks.ROUTER_SCHEMA
    )


@dataclass(frozen=True)
class _TiledJoin:
    """Joins two DataFrames on up to `partitions` partition ids, in tiles of about `side_rows` rows per side."""

    side_rows: int
    partitions: int

    def join(
        self, df: DataFrame, partition_stats: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join per-partition statistics, broadcasting them when the partition count is small enough."""
        can_broadcast = 64 * self.partitions <= BROADCAST_BYTES
        return df.join(
            partition_stats.hint("broadcast" if can_broadcast else "merge"),
            "partition",
            how,
        )

    def apply(
        self,
        left_df: DataFrame,
        right_df: DataFrame,
        task: Callable[..., pa.Table],
        columns: str,
    ) -> DataFrame:
        """Apply `task` to every pair of `left_df` and `right_df` buckets in the same partition.

        Rows are salted by id hash to reduce skew from partitions that hold many duplicates or that most queries probe.
        """
        sides = left_df.selectExpr("partition", "true AS asks").union(
            right_df.selectExpr("partition", "false")
        )
        n_left, n_right = (
            ceil(count_if(side) / self.side_rows)
            for side in (col("asks"), ~col("asks"))
        )
        grid = sides.groupBy("partition").agg(
            n_left.alias("blocks"), n_right.alias("shelves")
        )

        def assign_tiles(side: DataFrame, n_buckets: str, n_replicas: str) -> DataFrame:
            rows = self.join(
                side.select("partition", struct("*").alias("row")),
                grid.filter("blocks * shelves > 0"),
            )
            tile_key = (
                "partition",
                f"pmod(xxhash64(row.id), {n_buckets})",
                f"explode(sequence(0, {n_replicas} - 1))",
            )
            return rows.selectExpr(*tile_key, "row")

        def process_tile(lhs: pa.Table, rhs: pa.Table) -> pa.Table:
            if not (lhs.num_rows and rhs.num_rows):
                return pa.table({})
            return task(
                *(
                    pa.Table.from_struct_array(side.columns[-1].combine_chunks())
                    for side in (lhs, rhs)
                )
            )

        left = assign_tiles(left_df, "blocks", "shelves").toDF(
            "asked_partition", "asked_block", "asked_shelf", "asking"
        )
        right = assign_tiles(right_df, "shelves", "blocks").toDF(
            "offered_partition", "shelf", "block", "offered"
        )
        tiles = left.groupBy(*left.columns[:3]).cogroup(
            right.groupBy("offered_partition", "block", "shelf")
        )
        return tiles.applyInArrow(process_tile, columns)
