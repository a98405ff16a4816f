"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions and are
bit-sliced, so one lookup returns a bitmask of all languages that contain an n-gram. The predicted language is the one
with the most hits after correcting for its filter's expected false positives.

Filter size grows with the training data. Small filters are shipped in the task closure; larger ones stay in a
DataFrame, sharded by blocks of slots, and are joined with the texts' distinct n-grams. Both paths give the same result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    md5,
    shiftright,
    struct,
    unhex,
)

from slopewise.functions.columns import quoted
from slopewise.llm import frames
from slopewise.llm.arrays import (
    to_list_array,
    map_slices,
    counts_to_offsets,
    rolling_hashes,
    iter_slices,
    to_python_strings,
)
from slopewise.llm.frames import as_text, build_lookup_table
from slopewise.sources.tables import local_table
from slopewise.sources.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# The filter size is a power of two, with at least this many bits per n-gram for the language with the most n-grams.
_BITS_PER_GRAM = 8
_MIN_SLOTS = 1 << 21
# Each of the three probes derives its bit index from a different rotation of the n-gram's hash.
_HASH_ROTATION_BITS = 21
_NUM_PROBES = 3
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


@dataclass(frozen=True, eq=False)
class LanguageBloomFilters:
    """Per-language Bloom filters, with `languages` ordered from most to least frequent.

    `masks[byte, slot]` packs the filter bits of eight languages. `blocks` stores the same bits as rows
    `(number, block, bits)` of 64 slots each, where `number` is the language index. `masks` is None if it would exceed
    the broadcast threshold.
    """

    languages: tuple[str, ...]
    masks: np.ndarray | None
    blocks: DataFrame
    n_slots: int
    false_positive_rates: np.ndarray
    gram_size: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        language_column: str = "lang",
        gram_size: int = 4,
        min_ratio: float = 0.25,
    ) -> LanguageBloomFilters:
        """Build the filters from n-gram counts over the full text of every labelled row, including duplicates.

        A language keeps an n-gram, however rare, if its relative frequency there is at least `min_ratio` of the maximum
        across languages, which excludes quoted foreign text. Every n-gram is therefore kept by at least one language,
        and the filters are sized to fit.
        """
        labelled = docs.select(
            as_text(language_column).alias("lang"), as_text(text_column).alias("text")
        ).dropna()
        partial_counts = labelled.mapInArrow(
            partial(_count_ngrams, gram_size), "lang string, gram long, n long"
        )
        counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        totals = (
            counts.groupBy("lang")
            .agg(F.sum("n").alias("total"))
            .orderBy(desc("total"), "lang")
        )
        totals = totals.take(MAX_LANGUAGES + 1)
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(
                f"Column {language_column} names more than {MAX_LANGUAGES} languages."
            )
        selected_grams = materialize(
            counts.join(
                broadcast(
                    local_table(docs.sparkSession, totals, "lang string, total long")
                ),
                "lang",
            )
            .withColumn("rate", col("n") / col("total"))
            .withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
            .filter(col("rate") >= min_ratio * col("highest"))
            .select("lang", "gram")
        )
        max_grams = (
            selected_grams.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
        )
        n_slots = max(_MIN_SLOTS, 1 << (_BITS_PER_GRAM * max_grams - 1).bit_length())
        partial_blocks = selected_grams.mapInArrow(
            partial(_set_bits, n_slots), "lang string, block long, bits long"
        )
        languages = tuple(row.lang for row in totals)
        lang_index = (
            array_position(lit(list(languages)).cast("array<string>"), col("lang")) - 1
        )
        blocks = materialize(
            partial_blocks.groupBy(lang_index.alias("number"), "block").agg(
                bit_or("bits").alias("bits")
            )
        )
        set_bit_counts = dict(
            blocks.groupBy("number").agg(F.sum(bit_count("bits"))).collect()
        )
        fp_rates = np.array(
            [
                (set_bit_counts.get(i, 0) / n_slots) ** _NUM_PROBES
                for i in range(len(languages))
            ]
        )
        n_planes = -(-len(languages) // 8)
        masks = (
            _assemble_masks(blocks.toArrow(), n_planes, n_slots)
            if n_planes * n_slots <= frames.BROADCAST_BYTES
            else None
        )
        return cls(languages, masks, blocks, n_slots, fp_rates, gram_size)

    def identify(
        self, docs: DataFrame, text_column: str = "text", result_column: str = "found"
    ) -> DataFrame:
        """Add a `(language, score)` struct for each full text. The score is the language's share of all corrected hits.

        The result is `und` with score 0 if the text is null or has no letters, or if no languages were fitted. Ties are
        broken in favour of the language with more training text; the same applies to a text with no known n-grams,
        which scores 0. Duplicate rows and all other columns are preserved, except that an existing `result_column` is
        overwritten. Empty input gives an empty result.
        """
        df = docs.select(as_text(text_column).alias("text"), struct("*").alias("row"))
        if self.masks is None:
            df = self._with_joined_hits(df)
            input_col = col("hits")
            predict = self._decide_joined
        else:
            input_col = col("text")
            predict = self._decide_texts
        prediction = map_slices(
            input_col, partial(map, predict), "struct<language: string, score: double>"
        )
        return df.select(
            col("row").withField(quoted(result_column), prediction).alias("row")
        ).select("row.*")

    def __getstate__(self) -> dict:
        """Exclude the `blocks` DataFrame from the state pickled for tasks."""
        return vars(self) | {"blocks": None}

    def _with_joined_hits(self, df: DataFrame) -> DataFrame:
        """Add `hits`, the hit count per language index. Index `len(languages)` holds the total n-gram count."""
        keyed_df = df.withColumn("digest", unhex(md5("text")))
        gram_hashes = map_slices(
            col("text"),
            partial(map, partial(_ngram_hash_lists, self.gram_size)),
            "array<long>",
        )
        grams = (
            keyed_df.select("digest", "text")
            .distinct()
            .withColumn("gram", explode(gram_hashes))
        )
        grams = materialize(grams.groupBy("digest", "gram").count())
        slots = map_slices(
            col("gram"),
            partial(map, partial(_slot_index_lists, self.n_slots)),
            "array<long>",
        )
        probes = grams.select("gram").distinct().withColumn("slot", explode(slots))
        probed_blocks = probes.withColumn("block", shiftright("slot", 6)).join(
            self.blocks.hint("merge"), "block"
        )
        probe_hits = (
            probed_blocks.filter("bit_get(bits, int(slot % 64)) = 1")
            .groupBy("gram", "number")
            .count()
        )
        masks = build_lookup_table(
            probe_hits.filter(col("count") == _NUM_PROBES),
            ["gram"],
            collect_list("number").alias("mask"),
        )
        lang_indices = expr(
            f"explode(array_append(coalesce(mask, array()), {len(self.languages)}L))"
        )
        hits = (
            grams.join(masks, "gram", "left")
            .withColumn("number", lang_indices)
            .groupBy("digest", "number")
        )
        counts = collect_list(struct("number", "n")).alias("hits")
        return keyed_df.join(
            build_lookup_table(hits.agg(F.sum("count").alias("n")), ["digest"], counts),
            "digest",
            "left",
        )

    def _decide_joined(self, hits: pa.ListArray) -> pa.Array:
        lang_indices, hit_counts = (
            field.to_numpy() for field in hits.flatten().flatten()
        )
        counts = np.zeros((len(hits), len(self.languages) + 1))
        counts[pc.list_parent_indices(hits).to_numpy(), lang_indices] = hit_counts
        return self._decide(counts[:, :-1], counts[:, -1])

    def _decide_texts(self, texts: pa.Array) -> pa.Array:
        grams, gram_counts = _hash_ngrams(texts, self.gram_size)
        return self._decide(self._popcounts(grams, gram_counts), gram_counts)

    def _decide(self, popcounts: np.ndarray, gram_counts: np.ndarray) -> pa.Array:
        lang_indices = np.full(len(gram_counts), len(self.languages))
        scores = np.zeros(len(gram_counts))
        if self.languages:
            expected_false_positives = self.false_positive_rates * gram_counts[:, None]
            hits = np.maximum(popcounts - expected_false_positives, 0) / (
                1 - self.false_positive_rates
            )
            lang_indices = np.where(gram_counts > 0, hits.argmax(axis=1), lang_indices)
            np.divide(
                hits.max(axis=1), hits.sum(axis=1), out=scores, where=hits.any(axis=1)
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays([labels, scores], ["language", "score"])

    def _popcounts(self, grams: np.ndarray, gram_counts: np.ndarray) -> np.ndarray:
        """Count how many of each text's n-grams match each language's Bloom filter."""
        slots = _slot_indices(grams, self.masks.shape[1])
        bin_offsets = np.repeat(256 * np.arange(len(gram_counts)), gram_counts)
        columns = [np.zeros((len(gram_counts), 0))]
        for plane in self.masks:
            masks = reduce(np.bitwise_and, (plane.take(slot) for slot in slots))
            columns.append(
                np.bincount(
                    bin_offsets + masks, minlength=256 * len(gram_counts)
                ).reshape(-1, 256)
                @ _BYTE_TO_BITS
            )
        return np.hstack(columns)[:, : len(self.languages)]


def _assemble_masks(blocks: pa.Table, n_planes: int, n_slots: int) -> np.ndarray:
    masks = np.zeros((n_planes, n_slots), np.uint8)
    for lang_index in pc.unique(blocks["number"]).to_pylist():
        lang_blocks = blocks.filter(pc.equal(blocks["number"], lang_index))
        bitset = np.zeros(n_slots // 64, "<i8")
        bitset[lang_blocks["block"].to_numpy()] = lang_blocks["bits"].to_numpy()
        masks[lang_index // 8] |= np.unpackbits(
            bitset.view(np.uint8), bitorder="little"
        ) << (7 - lang_index % 8)
    return masks


def _hash_ngrams(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated n-gram hashes of all texts and the n-gram count per text.

    Letters are lowercased, and each run of non-letters between words collapses to one space. An n-gram ends at each
    letter and at the space after each word. A text's first n-grams are left-padded with spaces.
    """
    padded = [f"{' ' * (size - 1)}{text} " for text in to_python_strings(texts)]
    offsets = counts_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    alphabet = np.flatnonzero(np.bincount(code_points))
    lowercase_table = np.zeros(alphabet[-1] + 1, np.uint32)
    lowercase_table[alphabet] = [
        ord(char.lower()[0]) if char.isalpha() else 0 for char in map(chr, alphabet)
    ]
    letters = lowercase_table.take(code_points)
    is_gram_end = letters > 0
    is_gram_end[1:] |= letters[:-1] > 0
    keep_mask = is_gram_end.copy()
    keep_mask[offsets[:-1, None] + np.arange(size - 1)] = True
    hashes = rolling_hashes(letters[keep_mask], size)[
        is_gram_end[keep_mask][size - 1 :]
    ]
    return hashes, np.add.reduceat(is_gram_end, offsets[:-1], dtype=np.int64)


def _slot_indices(grams: np.ndarray, n_slots: int) -> list[np.ndarray]:
    hashes = grams.view(np.uint64)
    shifts = range(0, _NUM_PROBES * _HASH_ROTATION_BITS, _HASH_ROTATION_BITS)
    return [
        ((hashes >> shift) | (hashes << (-shift % 64))).view(np.int64) & (n_slots - 1)
        for shift in shifts
    ]


def _ngram_hash_lists(size: int, texts: pa.Array) -> pa.Array:
    grams, gram_counts = _hash_ngrams(texts, size)
    return to_list_array(grams.view(np.int64), gram_counts)


def _slot_index_lists(n_slots: int, grams: pa.Array) -> pa.Array:
    return to_list_array(
        np.column_stack(_slot_indices(grams.to_numpy(), n_slots)).ravel(),
        np.full(len(grams), _NUM_PROBES),
    )


def _count_ngrams(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                grams, counts = np.unique(
                    _hash_ngrams(texts, size)[0].view(np.int64), return_counts=True
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(grams)),
                        "gram": grams,
                        "n": counts,
                    }
                )


def _set_bits(
    n_slots: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per n-gram probe: a 64-bit block of the language's filter with only the probed bit set."""
    for batch in batches:
        for slots in _slot_indices(batch["gram"].to_numpy(), n_slots):
            yield pa.record_batch(
                {"lang": batch["lang"], "block": slots >> 6, "bits": 1 << (slots & 63)}
            )
