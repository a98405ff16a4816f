"""A Merkle manifest of a table: one root for all rows, a subroot for each group, and a proof for each row.

Nodes are gathered in aligned *blocks*. A block keeps each level of its part of the tree as one hex string, so a parent
is the hash of a fixed-width substring, and a node's siblings are the substrings on either side of it. The blocks' own
roots are the nodes of the next *tier*. Everything is SQL, and no row holds more than a block, however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    transform,
)

from slopewise.functions.columns import quoted
from slopewise.operators.ranking import with_rank
from slopewise.sources.workspace import materialize

# A block holds the largest full subtree that has at most this many nodes at its bottom.
BLOCK_NODES = 1_024

_DIGITS = 64
_RESULTS = ("leaf", "subroot", "root", "proof")


def leaf_digest(*fields: Column) -> Column:
    """The SHA-256 of the fields as text, each written as `<bytes>:<value>`, or as `-` if it is null."""
    texts = [field.cast("string") for field in fields]
    framed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in framed)), 256)


def build_manifest(
    rows: DataFrame,
    fields: Sequence[str],
    group: str,
    order: str,
    keep: Sequence[str] = (),
    arity: int = 2,
) -> DataFrame:
    """For each row its `group`, `order` and `keep` columns, and its `leaf`, `subroot`, `root` and `proof`.

    A leaf is the `leaf_digest` of the `fields`. The leaves of a group ascend by `order`. While several nodes remain,
    each run of `arity` nodes, and a shorter last run too, becomes the hash of their hex digits. The node that remains
    is the subroot, and the subroots in the order of their groups give the root alike. A proof has a step
    `(left, right)` for each level from the leaf to the root: the digits of the siblings on either side.

    Null is a group and a place of its own, before all others. Rows that tie in `order` ascend by leaf, and repeated
    rows are as many leaves. Texts of any length are hashed whole, and an empty one differs from null. Other columns
    are ignored, a kept one gives way to a result of the same name, and an empty table gives an empty manifest.
    """
    shape = _TreeLayout(arity)
    kept = [
        quoted(name)
        for name in dict.fromkeys([group, order, *keep])
        if name.lower() not in _RESULTS
    ]
    leaves = rows.select(
        struct(col(quoted(group)).alias("value")).alias("tree"),
        col(quoted(order)).alias("place"),
        leaf_digest(*(col(quoted(name)) for name in fields)).alias("digest"),
        struct(*kept).alias("item"),
    )
    groups = shape.grow(leaves)
    summit = shape.grow(
        groups[-1].selectExpr(
            "tree AS place", "top AS digest", "tree AS item", "0 AS tree"
        )
    )
    no_steps = array().cast("array<struct<left: string, right: string>>")
    root = summit[-1].select(
        "tree", "block", no_steps.alias("proof"), col("top").alias("root")
    )
    subroots = shape.descend(summit, root)
    above = subroots.selectExpr(
        "item AS tree", "0L AS block", "proof", "digest AS subroot", "root"
    )
    return (
        shape.descend(groups, above)
        .withColumnRenamed("digest", "leaf")
        .select("item.*", *_RESULTS)
    )


def proof_digest(proof: Column) -> Column:
    """The SHA-256 of all siblings in a proof, level by level and from left to right."""
    return sha2(
        array_join(
            transform(proof, lambda step: concat(step["left"], step["right"])), ""
        ),
        256,
    )


def verify_proofs(manifest: DataFrame, leaf: Column) -> DataFrame:
    """Add the `folded_root` to which each row's proof leads from `leaf`, and as `verified` whether that is the root."""
    folded = aggregate(
        "proof",
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )
    return manifest.withColumn("folded_root", folded).withColumn(
        "verified", expr("folded_root <=> root")
    )


@dataclass(frozen=True)
class _TreeLayout:
    """Trees in which a parent has up to `arity` children, built and walked tier by tier."""

    arity: int

    def __post_init__(self) -> None:
        if not 2 <= self.arity <= BLOCK_NODES:
            raise ValueError(
                f"A parent has from 2 to {BLOCK_NODES} children, not {self.arity}."
            )

    @property
    def spans(self) -> list[int]:
        """For each level of a block, how many of the block's bottom nodes lie under one node."""
        return list(
            takewhile(
                lambda span: span <= BLOCK_NODES,
                (self.arity**level for level in count()),
            )
        )

    def grow(self, leaves: DataFrame) -> list[DataFrame]:
        """The stored tiers of blocks over rows `(tree, place, digest, item)`. The last has one block for each tree."""
        # The number tells repeated rows apart, so that the sort can spread them over partitions.
        stored = materialize(leaves.withColumn("number", monotonically_increasing_id()))
        nodes = with_rank(stored, "tree", ["place", "digest", "number"]).withColumn(
            "index", col("rank") - 1
        )
        tiers = [self._blocks(nodes)]
        while not tiers[-1].filter("n_blocks > 1").isEmpty():
            nodes = tiers[-1].selectExpr(
                "tree",
                "block AS index",
                "n_blocks AS n",
                "top AS digest",
                "block AS item",
            )
            tiers.append(self._blocks(nodes))
        return tiers

    def descend(self, tiers: Sequence[DataFrame], above: DataFrame) -> DataFrame:
        """Hand each top block's row `(tree, block, proof, ...)` down to its leaves, adding the steps on the way."""
        handed = [name for name in above.columns if name not in ("block", "proof")]
        for tier in reversed(tiers):
            members = tier.join(above, ["tree", "block"]).select(
                *handed, "proof", inline(self._members())
            )
            nodes = members.select(
                *handed, "item", "digest", concat("steps", "proof").alias("proof")
            )
            above = nodes.select(*handed, "proof", col("item").alias("block"))
        return nodes

    def _blocks(self, nodes: DataFrame) -> DataFrame:
        """Each block's `items`, `levels` and `top`. Levels are held as bytes, which `substr` need not scan.

        A block that is its whole tree stops at one node. Any other goes on hashing that node up to the full height.
        """
        size, run = self.spans[-1], self.arity * _DIGITS
        level = "element_at(levels, -1)"
        parents = f"transform(sequence(1, length({level}), {run}), at -> sha2(substr({level}, at, {run}), 256))"
        levels = f"""aggregate(
            sequence(2, {len(self.spans)}),
            CAST(array(array_join(members.digest, '')) AS array<binary>),
            (levels, height) -> if(
                n_blocks = 1 AND length({level}) = {_DIGITS},
                levels,
                array_append(levels, binary(array_join({parents}, '')))))"""
        blocks = (
            nodes.groupBy(
                "tree",
                expr(f"index DIV {size} AS block"),
                expr(f"(n - 1) DIV {size} + 1 AS n_blocks"),
            )
            .agg(
                expr("sort_array(collect_list(struct(index, digest, item))) AS members")
            )
            .selectExpr(
                "tree",
                "block",
                "n_blocks",
                "members.item AS items",
                f"{levels} AS levels",
            )
        )
        return materialize(blocks.withColumn("top", expr(f"string({level})")))

    def _members(self) -> Column:
        """Each bottom node of a block with its `steps`: on each level, the digits that flank its ancestor in a run."""
        node = f"(at DIV array({', '.join(map(str, self.spans))})[height])"
        before = f"({node} % {self.arity})"
        after = f"({self.arity - 1} - {node} % {self.arity})"

        def digits(level: str, first: str, nodes: str) -> str:
            return f"string(substr({level}, ({first}) * {_DIGITS} + 1, {nodes} * {_DIGITS}))"

        return expr(f"""transform(items, (item, at) -> named_struct(
            'item', item,
            'digest', {digits("levels[0]", "at", "1")},
            'steps', transform(slice(levels, 1, size(levels) - 1), (level, height) -> named_struct(
                'left', {digits("level", f"{node} - {before}", before)},
                'right', {digits("level", f"{node} + 1", after)}))))""")
