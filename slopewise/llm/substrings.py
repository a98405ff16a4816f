"""Remove passages duplicated from earlier documents, using fixed-block anchors.

Documents are split into non-overlapping blocks of half a window, so a duplicate window always contains a full block
of its first occurrence. The earliest block for each hash is indexed, and every position in every document probes the
index. Each hit is extended word by word, in both directions, against the indexed block's context.

Comparing only with the earliest block keeps the work linear, however many documents share a passage. Windows around
a hit that differ from that block's context remain pending. The first occurrence of such a window is pending for the
same reason, so grouping pending windows by a 128-bit SHA-256 digest resolves them. Anchors only generate candidates,
so anchor hash collisions do not affect the result.

Texts are shuffled once, into shards reused by four steps: probing, extracting excerpts around matched blocks,
extending hits and removing duplicates. A shard sends each distinct probe once and receives each excerpt once,
regardless of how many of its documents contain it.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from slopewise.llm import anchors
from slopewise.llm.anchors import LOWER_HALF, AnchorScheme
from slopewise.llm.arrays import map_slices
from slopewise.llm.frames import as_long_id, as_text, get_shuffle_partitions
from slopewise.llm.packets import PACKETS, BucketRouting

WINDOW_WORDS = 13

# Bytes of text a task processes at a time. The task needs about twenty times this much memory.
SHARD_BYTES = 4 << 20

# Blocks per section. A shard's hits within one section are sent to it as a single excerpt.
_SECTION_BLOCKS = 16

_METRIC_COLUMNS = ("n_words", "n_removed", "repeats")


def remove_duplicate_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every run of `window` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. All rows and columns are returned, plus
    `n_words`, `n_removed` and `repeats`, which replace input columns of the same names. A repeat is a struct
    `(start, length, source_id, source_start)` with zero-based word offsets; it extends until the two documents
    diverge or an even earlier source matches. Texts with no removals are unchanged. Otherwise, each remaining word
    keeps its trailing whitespace and the result is trimmed.

    Null and empty texts have no words. Rows with the same id, including duplicate rows, are not deduplicated against
    each other. Rows with a null id are neither modified nor used as sources. Texts of any length are searched in
    full, and empty input returns an empty result. Shard size does not affect the result.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    columns = docs.columns
    id_idx = columns.index(id_column)
    text_idx = columns.index(text_column)
    aliases = ("text" if i == text_idx else f"_{i}" for i in range(len(columns)))
    alias_to_name = {
        alias: name
        for alias, name in zip(aliases, columns)
        if name.lower() not in _METRIC_COLUMNS
    }
    passthrough = [column for column in alias_to_name if column != "text"]
    rows = docs.toDF(*(f"_{i}" for i in range(len(columns))))
    rows = rows.select(
        as_long_id(f"_{id_idx}").alias("doc_id"),
        as_text(f"_{text_idx}").alias("text"),
        *passthrough,
    )

    total_bytes = (
        rows.agg(
            F.sum(coalesce(octet_length("text"), lit(0)) + 16 * len(columns))
        ).first()[0]
        or 0
    )
    n_shards = max(math.ceil(total_bytes / shard_bytes), get_shuffle_partitions(docs))
    shard_id = pmod(xxhash64("doc_id", "text"), lit(n_shards))
    packed = map_slices(col("text"), partial(map, anchors.pack_texts), "binary")
    shards = (
        rows.withColumn("shard", shard_id).withColumn("text", packed).groupBy("shard")
    )

    scheme = AnchorScheme(window, BucketRouting.between(n_shards))
    sources = _fetch_source_excerpts(shards, _probe_index(shards, scheme), scheme)
    candidates = shards.cogroup(sources.groupBy("shard")).applyInArrow(
        lambda shard, excerpts: scheme.find_matches(shard, excerpts), anchors.MATCHES
    )
    matches = _resolve_pending_windows(candidates)
    output_schema = StructType(
        [*StructType.fromDDL(anchors.REMOVALS), *rows.select(*passthrough).schema]
    )
    cleaned = shards.cogroup(matches.groupBy("shard")).applyInArrow(
        anchors.remove_matches, output_schema
    )
    return cleaned.select(*alias_to_name, *_METRIC_COLUMNS).toDF(
        *alias_to_name.values(), *_METRIC_COLUMNS
    )


def _probe_index(shards: GroupedData, scheme: AnchorScheme) -> DataFrame:
    """Return, for each `shard`, the locations of the earliest matching blocks in other shards."""
    routing = scheme.routing
    packets = shards.applyInArrow(lambda shard: scheme.publish(shard), PACKETS)
    if routing.tag_bits:
        relays = packets.withColumn(
            "senders", shiftright("shard", routing.tag_bits)
        ).groupBy("bucket", "senders")
        packets = relays.applyInArrow(lambda received: routing.relay(received), PACKETS)
    return packets.groupBy("bucket").applyInArrow(
        lambda bucket: scheme.answer_probes(bucket), anchors.REPLIES
    )


def _fetch_source_excerpts(
    shards: GroupedData, replies: DataFrame, scheme: AnchorScheme
) -> DataFrame:
    """Fetch excerpts around each `shard`'s matched blocks. Each is extracted once, then replicated by a join."""
    section = expr(f"source_place DIV {scheme.block * _SECTION_BLOCKS} AS section")
    bounds = F.min("source_place").alias("first_block"), F.max("source_place").alias(
        "last_block"
    )
    requests = (
        replies.groupBy("shard", "source_shard", section).agg(*bounds).drop("section")
    )
    distinct_requests = requests.drop("shard").distinct()
    excerpts = shards.cogroup(distinct_requests.groupBy("source_shard")).applyInArrow(
        lambda shard, shard_requests: scheme.sources(shard, shard_requests),
        anchors.SOURCES,
    )
    return requests.join(excerpts, distinct_requests.columns)


def _resolve_pending_windows(candidates: DataFrame) -> DataFrame:
    """Return the matches already resolved within a shard, plus pending windows that occur in an earlier document."""
    is_resolved = isnull("digest")
    source = struct("source_id", "source_start")
    earliest = F.min(source).over(
        Window.partitionBy("digest", when(is_resolved, col("shard")))
    )
    resolved = candidates.withColumn(
        "first", when(is_resolved, source).otherwise(earliest)
    )
    return resolved.filter(is_resolved | expr("first.source_id < source_id")).select(
        "shard", "places", "length", "first.*"
    )
