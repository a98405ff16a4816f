"""Stream-stream join of follow-ups and scored forms, which may arrive in either order.

Follow-ups are salted so that a hot form does not skew a single task. Custom state stores each form once and replicates
it to a salt the first time a follow-up with that salt looks it up. Most forms are replicated at most once.

State is keyed by *page*, a range of consecutive form IDs. This bounds the size of a state row for any input and, when
IDs are dense, avoids most state rows and Python calls. A checkpoint is tied to its page size and number of salts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    pmod,
    shiftright,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from slopewise.functions.dates import within_days_after
from slopewise.functions.numeric import is_finite
from slopewise.sources.files import RemotePath
from slopewise.streaming.stateful import deduplicate_within_batches

# A follow-up matches its form only if it is recorded within this many days after the submission.
FOLLOW_UP_DAYS = 450

SALTS = 1_024

# Spark builds several pandas DataFrames for each page in a batch, which costs as much as processing several hundred
# rows. Larger pages would gain little, and every updated page is rewritten in full.
PAGE_BITS = 9

# Fallback for checkpoints that have no `page_bits` file.
_UNNOTED_PAGE_BITS = 6

# Spark rejects a join after custom state because a watermark could drop its rows. This stream has no watermark.
STREAM_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}

# Each lookup in `requests` is encoded as `slot * SALTS + salt`, where `slot` is the form's offset within its page.
_STATE = "slots array<long>, submitted array<long>, scores array<double>, requests array<long>"
_COPY = {"form_id": "long", "salt": "long", "submitted": "long", "prediccion": "double"}


def get_or_init_page_bits(spark: SparkSession, checkpoint: str) -> int:
    """Return the page bits that a checkpoint was created with, recording `PAGE_BITS` for a new checkpoint."""
    page_bits_file = RemotePath(spark, f"{checkpoint}/page_bits")
    if not RemotePath(spark, f"{checkpoint}/metadata").exists():
        page_bits_file.write_text(str(PAGE_BITS))
    return (
        int(page_bits_file.read_text())
        if page_bits_file.exists()
        else _UNNOTED_PAGE_BITS
    )


def compute_outcome_errors(
    scored_forms: DataFrame,
    follow_ups: DataFrame,
    days: int = FOLLOW_UP_DAYS,
    page_bits: int = _UNNOTED_PAGE_BITS,
) -> DataFrame:
    """Join each distinct follow-up to its form's prediction and compute the residual.

    Run the query with `STREAM_SETTINGS`, and take `page_bits` from `get_or_init_page_bits` for its checkpoint.
    """
    page_size = 1 << page_bits
    salted = follow_ups.where(is_finite("target")).withColumn(
        "salt", pmod(xxhash64("follow_up_id"), SALTS)
    )
    # Deduplication needs this shuffle anyway. The lookups reuse it, so the files are read only once.
    repartitioned = deduplicate_within_batches(salted, "follow_up_id").repartition(
        "follow_up_id"
    )
    forms = deduplicate_within_batches(
        scored_forms.select("form_id", "submitted_at", "prediccion"), "form_id"
    ).select(
        shiftright("form_id", page_bits).alias("page"),
        pmod("form_id", page_size).alias("slot"),
        unix_micros("submitted_at").alias("submitted"),
        "prediccion",
    )
    lookups = repartitioned.mapInArrow(
        partial(_build_page_lookups, page_size), "page long, requests array<long>"
    )
    events = forms.unionByName(lookups, allowMissingColumns=True)
    # Fill nulls so that pandas does not convert the integer columns to floats.
    pages = events.fillna(0, ["slot", "submitted"]).groupBy("page")
    replica_schema = ", ".join(map(" ".join, _COPY.items()))
    replicate = partial(_hand_out, page_size)
    replicas = pages.applyInPandasWithState(
        replicate, replica_schema, _STATE, "append", GroupStateTimeout.NoTimeout
    )
    joined = repartitioned.dropDuplicates(["follow_up_id"]).join(
        replicas, ["form_id", "salt"]
    )
    return joined.where(
        within_days_after("recorded_at", timestamp_micros("submitted"), days)
    ).select(
        "follow_up_id",
        "form_id",
        "prediccion",
        "target",
        (col("target") - col("prediccion")).alias("residual"),
    )


def _build_page_lookups(
    page_size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate each Arrow batch of follow-ups into one row of distinct lookups per page, regardless of skew."""
    for batch in batches:
        pages, slots = divmod(batch["form_id"].to_numpy(), page_size)
        lookups = pa.table(
            {"page": pages, "request": slots * SALTS + batch["salt"].to_numpy()}
        )
        by_page = lookups.group_by("page", use_threads=False).aggregate(
            [("request", "distinct")]
        )
        yield from by_page.rename_columns({"request_distinct": "requests"}).select(
            ["page", "requests"]
        ).to_batches()


def _hand_out(
    page_size: int, key: tuple[int], chunks: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a page's state and emit one form replica per lookup, as soon as both the lookup and form have arrived."""
    slots, submitted, scores, stored_lookups = state.getOption or ([], [], [], [])
    forms = dict(zip(slots, zip(submitted, scores)))
    lookups = set(stored_lookups)
    resolved = {lookup for lookup in lookups if lookup // SALTS in forms}
    for chunk in chunks:
        columns = (
            chunk[name].tolist()
            for name in ("slot", "submitted", "prediccion", "requests")
        )
        for slot, *form, incoming_lookups in zip(*columns):
            if incoming_lookups is None:
                forms[slot] = form
            else:
                lookups.update(incoming_lookups.tolist())
    state.update(
        (
            list(forms),
            [form[0] for form in forms.values()],
            [form[1] for form in forms.values()],
            [*lookups],
        )
    )
    pending = (divmod(lookup, SALTS) for lookup in lookups - resolved)
    if replicas := [
        (key[0] * page_size + slot, salt, *forms[slot])
        for slot, salt in pending
        if slot in forms
    ]:
        yield pd.DataFrame(replicas, columns=list(_COPY), dtype=object)
