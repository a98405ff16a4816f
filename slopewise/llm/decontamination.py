"""Detect benchmark passages in training documents with spaced seeds, using only built-in Spark functions.

A mask selects which words of a span are hashed, so its seed tolerates substitutions at the other positions. Document
seeds are joined with benchmark seeds, and each hit is verified by comparing the surrounding words.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_or,
    broadcast,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    expr,
    get,
    least,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from slopewise.llm import frames
from slopewise.llm.frames import (
    as_long_id,
    as_text,
    broadcast_if_small,
    document_key,
    estimate_id_bytes,
    to_keyed_rows,
    build_lookup_table,
)
from slopewise.sources.workspace import materialize

# Scripts written without spaces between words. None has a letter below U+0E00, so most text skips the script lookup.
_UNSPACED_SCRIPT_PATTERN = r"[[^\x00-\x{DFF}]&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]"
# Words are runs of letters and digits, so punctuation and formatting do not affect matching. In an unspaced script,
# each character with its combining marks counts as a word.
_WORD_PATTERN = rf"[[\p{{L}}\p{{M}}\p{{N}}]&&[^{_UNSPACED_SCRIPT_PATTERN}]]+|[\p{{L}}\p{{N}}]\p{{M}}*"

# The Bloom filter for a large benchmark has at most 2**_PREFILTER_BITS 64-bit words, which caps its broadcast size.
_PREFILTER_BITS = 20


def _hashed_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed settings. An overlap is `window` aligned positions with at most `substitutions` mismatches.

    Positions past the end of either text count as mismatches. An item shorter than `window` is compared in full with
    proportionally fewer mismatches allowed, rounded down, so the shortest items must match exactly. In a mask, `1`
    marks a hashed word. Masks that could miss an overlap raise `ValueError`.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111101", "1011000111")

    def __post_init__(self) -> None:
        if not self.masks or not all(
            set(mask) <= {"0", "1"} and mask[:1] == mask[-1:] == "1"
            for mask in self.masks
        ):
            raise ValueError("A mask consists of 0 and 1, and starts and ends with 1.")
        placements = [
            {start + pos for pos in _hashed_positions(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {mismatches}."
                )

    @property
    def reach(self) -> int:
        """The maximum number of words a window can start before a seed it contains."""
        return self.window - min(map(len, self.masks))

    def tolerated(self, length: int) -> int:
        """Return the number of mismatches allowed in `length` positions, where `length` is at most `window`."""
        return length * self.substitutions // self.window

    def masks_for(self, length: int) -> tuple[str, ...]:
        """Return masks that detect every overlap of `length` positions. Below `window`, use one contiguous mask."""
        return (
            self.masks
            if length == self.window
            else ("1" * (length // (self.tolerated(length) + 1)),)
        )


@dataclass(frozen=True)
class ChanceMatchThresholds:
    """Thresholds for treating a benchmark item's matches as coincidental.

    The item must have at most `words` words, and occur in more than `documents` documents and more than a `share` of
    the corpus.
    """

    words: int = 7
    documents: int = 5
    share: float = 1e-6


DEFAULT_SEEDS = SpacedSeeds()
DEFAULT_CHANCE_THRESHOLDS = ChanceMatchThresholds()


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    seeds: SpacedSeeds = DEFAULT_SEEDS,
    chance: ChanceMatchThresholds = DEFAULT_CHANCE_THRESHOLDS,
) -> DataFrame:
    """Return one row `(doc_id, item_id, start, stop, n_documents, by_chance)` per document-item alignment.

    `benchmark` has the columns `item_id` and `text`. Matching is case-insensitive. `start` and `stop` are zero-based
    word offsets enclosing the verified seeds. A passage shared by several items is attributed to the smallest
    `item_id`. Null and empty texts never match, duplicate rows count once, and null ids are preserved. Texts are
    never truncated, other columns are ignored, and the result is empty if either input is empty.

    Every item with at least one word is searched for. `n_documents` counts the documents that overlap the item, and
    `by_chance` flags overlaps with items that are too short and common to indicate contamination.
    """
    return (
        _compute_overlaps(docs, benchmark, id_column, text_column, seeds, chance)
        .select("key.doc_id", "*")
        .drop("key")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    seeds: SpacedSeeds = DEFAULT_SEEDS,
    chance: ChanceMatchThresholds = DEFAULT_CHANCE_THRESHOLDS,
) -> DataFrame:
    """Drop rows whose own text overlaps the benchmark, ignoring chance matches. All columns are preserved."""
    overlaps = _compute_overlaps(docs, benchmark, id_column, text_column, seeds, chance)
    contaminated = overlaps.filter("NOT by_chance").select("key").distinct()
    rows = to_keyed_rows(docs, id_column, text_column)
    return rows.join(
        broadcast_if_small(contaminated, 48 + estimate_id_bytes("key.doc_id")),
        "key",
        "left_anti",
    ).select("row.*")


def _compute_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str,
    text_column: str,
    seeds: SpacedSeeds,
    chance: ChanceMatchThresholds,
) -> DataFrame:
    texts = docs.select(
        document_key(docs, id_column, text_column).alias("key"),
        as_text(text_column).alias("text"),
    )
    alignments = _find_verified_hits(texts, benchmark, seeds).groupBy(
        "key", "item_id", "compared", expr("at - item_at")
    )
    spans = materialize(
        alignments.agg(expr("min(at) AS start"), expr("max(at + span) AS stop"))
    )
    spans = spans.withColumn("item", struct("item_id", "compared"))
    with_counts = spans.join(
        build_lookup_table(spans, ["item"], count_distinct("key").alias("n_documents")),
        "item",
    )
    is_common = col("n_documents") > max(chance.documents, chance.share * docs.count())
    by_chance = (is_common & (col("compared") <= chance.words)).alias("by_chance")
    return with_counts.select(
        "key", "item_id", "start", "stop", "n_documents", by_chance
    )


def _extract_seeds(
    texts: DataFrame,
    key: Column,
    text: Column,
    seeds: SpacedSeeds,
    positions_column: str | None = None,
) -> DataFrame:
    """Return a `seed` and its window `context` per mask and word position, limited to `positions_column` if given."""
    padding = array_repeat(lit(None).cast("string"), seeds.reach)
    words = concat(padding, regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0))
    hashes = [
        xxhash64(
            lit(mask_id),
            *(
                get("words", col("at") + (seeds.reach + pos))
                for pos in _hashed_positions(mask)
            ),
        )
        for mask_id, mask in enumerate(seeds.masks)
    ]
    n_words = size("words") - seeds.reach
    return (
        texts.select(
            key.alias("key"), words.alias("words"), *filter(None, [positions_column])
        )
        .select("*", explode(positions_column or sequence(lit(0), n_words)).alias("at"))
        .select("*", posexplode(array(*hashes)).alias("mask", "seed"))
        .withColumns(
            {
                "n_words": n_words,
                "context": F.slice("words", col("at") + 1, seeds.reach + seeds.window),
            }
        )
        .select("key", "at", "mask", "seed", "n_words", "context")
    )


def _build_benchmark_seeds(
    benchmark: DataFrame, seeds: SpacedSeeds
) -> tuple[DataFrame, SpacedSeeds]:
    """Return each item's seeds using the masks for its length, and `seeds` extended with the masks for short items."""
    length = least(
        regexp_count(lower(as_text("text")), lit(_WORD_PATTERN)), lit(seeds.window)
    )
    lengths = sorted(
        {
            seeds.window,
            *(row[0] for row in benchmark.select(length).distinct().collect()),
        }
        - {0}
    )
    masks = tuple(
        dict.fromkeys(mask for n in reversed(lengths) for mask in seeds.masks_for(n))
    )
    length_mask_keys = [
        n * len(masks) + masks.index(mask)
        for n in lengths
        for mask in seeds.masks_for(n)
    ]
    extended_seeds = replace(seeds, masks=masks)
    compared_length = least("n_words", lit(seeds.window))
    item_seeds = (
        _extract_seeds(
            benchmark, as_long_id("item_id"), as_text("text"), extended_seeds
        )
        .withColumn("span", get(lit([len(mask) for mask in masks]), "mask"))
        .filter(
            expr("at + span <= n_words")
            & (compared_length * len(masks) + col("mask")).isin(length_mask_keys)
        )
        .withColumn(
            "needed",
            get(
                lit([n - seeds.tolerated(n) for n in range(seeds.window + 1)]),
                compared_length,
            ),
        )
        .withColumn("compared", compared_length)
    )
    return item_seeds, extended_seeds


def _index(item_seeds: DataFrame) -> DataFrame:
    """Deduplicate benchmark seeds by context, keeping the first occurrence."""
    return (
        item_seeds.groupBy(
            "seed", "span", "needed", "compared", col("context").alias("item_context")
        )
        .agg(expr("min(struct(key AS item_id, at AS item_at)) AS first"))
        .select("seed", "span", "needed", "compared", "item_context", "first.*")
    )


def _hits(
    texts: DataFrame, benchmark_seeds: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return the `_extract_seeds` rows at positions that match the materialized `benchmark_seeds`.

    If the seeds are too large to broadcast, documents are prefiltered with a Bloom filter that sets three bits in one
    word. Candidates are joined without their context, which is fetched only for hits, so no other context is shuffled.
    """
    doc_seeds = _extract_seeds(texts, col("key"), col("text"), seeds)
    if 8 * benchmark_seeds.count() <= frames.BROADCAST_BYTES:
        return doc_seeds.join(broadcast(benchmark_seeds), "seed", "left_semi")
    word = shiftrightunsigned("seed", 64 - _PREFILTER_BITS).alias("word")
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = broadcast(
        benchmark_seeds.groupBy(word).agg(bit_or(bits).alias("set"))
    )
    candidates = (
        doc_seeds.select("key", "at", "seed", word)
        .join(bloom_filter, "word")
        .filter(bits.bitwiseAND(col("set")) == bits)
    )
    hits = candidates.select("key", "at", "seed").join(
        benchmark_seeds.hint("merge"), "seed", "left_semi"
    )
    hit_positions = build_lookup_table(hits, ["key"], collect_set("at").alias("places"))
    matched_texts = texts.join(
        broadcast_if_small(hit_positions, 64 + 4 * size("places")), "key"
    )
    return _extract_seeds(matched_texts, col("key"), col("text"), seeds, "places")


def _find_verified_hits(
    texts: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return the seeds shared by a text and an item, with one row per enclosing window with enough matching words."""
    index_bytes = expr(
        "64 + 16 * size(item_context) + octet_length(array_join(item_context, ''))"
    )
    item_seeds, seeds = _build_benchmark_seeds(benchmark, seeds)
    index = broadcast_if_small(_index(item_seeds), index_bytes)
    match_count_sql = " + ".join(
        f"if(get(context, lag + {i}) = get(item_context, lag + {i}), 1, 0)"
        for i in range(seeds.window)
    )
    return (
        _hits(texts, materialize(item_seeds.select("seed").distinct()), seeds)
        .join(index, "seed")
        .select(
            "*",
            explode(
                sequence(col("span") + seeds.reach - seeds.window, lit(seeds.reach))
            ).alias("lag"),
        )
        .filter(f"{match_count_sql} >= needed")
    )
