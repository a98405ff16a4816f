"""Stateful streaming operators.

None uses an event-time watermark. Retries, late requests and follow-ups can arrive arbitrarily late, and a
watermark would drop or double-count them. The trade-off is that state grows with the number of IDs,
so each operator stores as few columns as possible.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, window

from slopewise.functions.columns import holds
from slopewise.functions.dates import utc_date
from slopewise.operators.groups import GroupFigures
from slopewise.operators.monitoring import shift_from_baseline
from slopewise.operators.profile import name_variables, to_long

# A window has drifted when its mean is more than this many baseline standard deviations from the baseline mean.
DRIFT_THRESHOLD = 0.25


def deduplicate_stream(stream: DataFrame, *key_columns: str) -> DataFrame:
    """Keep the first row for each key, assuming that rows with the same key are identical.

    Streaming deduplication has no map-side combine, so each task deduplicates locally before the
    shuffle. This keeps a retry storm on one key from overloading the state store.
    """
    return deduplicate_within_batches(stream, *key_columns).dropDuplicates(
        list(key_columns)
    )


def deduplicate_within_batches(stream: DataFrame, *key_columns: str) -> DataFrame:
    """Keep the first row for each key within each Arrow batch, without using state."""

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(
                {
                    **{name: batch[name] for name in key_columns},
                    "_row": np.arange(batch.num_rows),
                }
            )
            first_indices = keys.group_by(key_columns, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate, stream.schema)


def daily_level_counts(scored_requests: DataFrame) -> DataFrame:
    """Count distinct requests by UTC send date and level, with rejected requests under the level 'rejected'."""
    responses = scored_requests.select(
        "request_id",
        utc_date(coalesce("sent_at", "received_at")).alias("day"),
        coalesce("nivel", lit("rejected")).alias("nivel"),
        "prediccion",
    )
    grouped = deduplicate_stream(responses, "request_id").groupBy("day", "nivel")
    return grouped.agg(
        count("*").alias("n"), avg("prediccion").alias("mean_prediccion")
    )


def sliding_drift(
    valid_df: DataFrame,
    baseline: GroupFigures,
    features: Sequence[str],
    length: str = "28 days",
    slide: str = "7 days",
) -> DataFrame:
    """Compare each feature's mean with the baseline over sliding windows of `sent_at`.

    Windows are aligned to the Unix epoch, so weekly windows start on Thursdays at 00:00 UTC.
    """
    windows = valid_df.groupBy(window("sent_at", length, slide)).agg(
        count("*").alias("n"), *(avg(name).alias(name) for name in features)
    )
    means = to_long(windows, features, ["window", "n"]).withColumnRenamed(
        "value", "mean"
    )
    shift = shift_from_baseline(col("mean"))
    return name_variables(baseline.attach(means, "left"), features, "feature").select(
        utc_date("window.start").alias("window_start"),
        "feature",
        "n",
        "mean",
        shift.alias("shift"),
        holds(F.abs(shift) > DRIFT_THRESHOLD).alias("drifted"),
    )
