"""Skew-tolerant joins of per-group statistics back onto their source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from slopewise.functions.columns import quoted
from slopewise.sources.workspace import materialize

# Each statistics row holds a key and a few numbers, so this limit is roughly 10 MB.
MAX_BROADCAST_ROWS = 100_000


def group_aliases(by: Sequence[str]) -> dict[str, str]:
    """Map internal aliases to the caller's grouping columns, whose names may collide with an operator's columns."""
    return {f"_by_{index}": name for index, name in enumerate(by)}


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, by: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left column when names collide."""
    right_df = right_df.drop(*(set(left_df.columns) - set(by)))
    key_aliases = {name: f"_group_{name}" for name in by}
    # Plain equality on non-nullable keys lets Spark use an array lookup for integer join keys.
    join_conditions = [
        expr(
            f"{quoted(name)} {'<=>' if left_df.schema[name].nullable else '='} {quoted(alias)}"
        )
        for name, alias in key_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


class GroupFigures:
    """Group statistics (a few rows per group), materialised once and exposed as `frame`.

    The statistics must include a column `n` with the group's row count.
    """

    def __init__(self, stats_df: DataFrame, by: Sequence[str]) -> None:
        self._by = list(by)
        materialized_df = materialize(stats_df)
        head = materialized_df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
        self._fits = head.num_rows <= MAX_BROADCAST_ROWS
        self.frame = (
            stats_df.sparkSession.createDataFrame(head, stats_df.schema)
            if self._fits
            else materialized_df
        )

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the group statistics onto `df` with an inner or left join.

        Statistics within the size limit are broadcast. Above it, only those of the largest groups are
        broadcast; the remaining groups are too small to cause significant skew and use a sort-merge join.
        """
        by = self._by
        if self._fits:
            return _null_safe_join(df, broadcast(self.frame), by, how)
        hot_keys_df = (
            self.frame.orderBy(desc("n"), *by)
            .limit(MAX_BROADCAST_ROWS)
            .select(*by)
            .distinct()
        )
        hot_keys_df = broadcast(materialize(hot_keys_df))
        hot_df = _null_safe_join(
            _null_safe_join(df, hot_keys_df, by, "semi"),
            broadcast(_null_safe_join(self.frame, hot_keys_df, by, "semi")),
            by,
            how,
        )
        remaining_df = _null_safe_join(
            _null_safe_join(df, hot_keys_df, by, "anti"),
            self.frame.hint("merge"),
            by,
            how,
        )
        return hot_df.unionByName(remaining_df)
