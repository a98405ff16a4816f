"""Segment names written without spaces, such as host names, into their most probable words."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    left,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from slopewise.llm.arrays import map_slices
from slopewise.llm.frames import broadcast_if_small
from slopewise.sources.workspace import materialize

# Maximum substring length to look up directly. Longer words are joined on a prefix of this length.
_STEM = 24

# An unknown word costs as much as the rarest known word, plus this much per letter (uniform over 26 letters).
_UNKNOWN_LETTER_COST = math.log(26)

_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Lexicon:
    """An in-memory unigram model in which the cost of a word is its negative log probability."""

    costs: Mapping[str, float]
    unknown_cost: float

    @classmethod
    def of_counts(cls, counts: Mapping[str, float]) -> Lexicon:
        total = sum(counts.values())
        costs = {word: math.log(total / count) for word, count in counts.items()}
        return cls(costs, max([1.0, *costs.values()]))

    def split(self, name: str) -> list[str]:
        return [
            word
            for letters in _LETTERS_PATTERN.findall(name)
            for word in self._viterbi(letters)
        ]

    def cost(self, word: str) -> float:
        return self.costs.get(
            word, self.unknown_cost + _UNKNOWN_LETTER_COST * len(word)
        )

    def _viterbi(self, letters: str) -> list[str]:
        """Return the minimum-cost segmentation. Ties go to the one with the longer last word."""
        best = [(0.0, 0)]
        best_unknown = (math.inf, 0)
        word_lengths = set(map(len, self.costs))
        for stop in range(1, len(letters) + 1):
            # Either extend the current unknown word, which has no length limit, or start a new one at this letter.
            cost, start = min(best_unknown, (best[-1][0] + self.unknown_cost, stop - 1))
            best_unknown = cost + _UNKNOWN_LETTER_COST, start
            starts = (stop - length for length in word_lengths if length <= stop)
            best.append(
                min(
                    [
                        best_unknown,
                        *(
                            (best[pos][0] + self.cost(letters[pos:stop]), pos)
                            for pos in starts
                        ),
                    ]
                )
            )
        words, stop = [], len(letters)
        while stop:
            words.append(letters[best[stop][1] : stop])
            stop = best[stop][1]
        return words[::-1]


@dataclass(frozen=True, eq=False)
class WordCounts:
    """A distributed unigram model: a `(word, n)` DataFrame with its total and minimum counts."""

    table: DataFrame
    total: int
    rarest: int

    @classmethod
    def of_table(cls, counts: DataFrame) -> WordCounts:
        table = broadcast_if_small(
            counts.select("word", "n"), 64 + octet_length("word")
        )
        total, min_count = table.agg(F.sum("n"), F.min("n")).first()
        return cls(table, total or 1, min_count or 1)

    @classmethod
    def learn(cls, df: DataFrame, text: Column) -> WordCounts:
        """Count lowercased words, with no frequency or length cutoff. Null texts and empty input add no words."""
        words = df.select(explode(_letter_runs(lower(text))).alias("word"))
        return cls.of_table(words.groupBy("word").agg(F.count("*").alias("n")))

    def with_words(self, df: DataFrame, name: Column, words_column: str) -> DataFrame:
        """Add `words_column` with the words of the lowercase `name`, in order.

        Any non-letter character is a word boundary. A null name gives an empty array.
        """
        # Use a digest as the join key to avoid copying the full name for each of its labels.
        digest = unhex(sha2(name, 256)).alias("digest")
        names = df.select(digest, name.alias("name")).distinct()
        labels = materialize(
            names.select(
                "digest", posexplode(_letter_runs(col("name"))).alias("at", "label")
            )
        )
        row_bytes = expr(
            "96 + 16 * size(words) + 2 * octet_length(array_join(words, ''))"
        )
        words_by_label = broadcast_if_small(
            self._split(labels.select("label").distinct()), row_bytes
        )
        ordered_words = expr(
            "flatten(sort_array(collect_list(struct(at, words))).words) AS words"
        )
        words_by_name = broadcast_if_small(
            labels.join(words_by_label, "label").groupBy("digest").agg(ordered_words),
            row_bytes,
        )
        joined = df.select(digest, struct("*").alias("row")).join(
            words_by_name, "digest", "left"
        )
        return joined.select("row.*", coalesce("words", array()).alias(words_column))

    def _split(self, labels: DataFrame) -> DataFrame:
        """Segment each `label` into `words`. Tasks receive only its substring counts, which is all Viterbi needs.

        Hash collisions are harmless: colliding labels also receive each other's counts, which does not affect results.
        """
        keyed_labels = labels.withColumn("key", xxhash64("label"))
        windows = keyed_labels.selectExpr(
            "key",
            f"explode(regexp_extract_all(label, '(?=(.{{1,{_STEM}}}))')) AS ahead",
        )
        substrings = windows.selectExpr(
            "key",
            "explode(transform(sequence(1, length(ahead)), n -> left(ahead, n))) AS word",
        )
        long_words = self.table.filter(F.length("word") > _STEM).withColumn(
            "ahead", left("word", lit(_STEM))
        )
        long_matches = (
            windows.join(long_words, "ahead")
            .join(keyed_labels, "key")
            .filter("contains(label, word)")
        )
        matches = substrings.join(self.table, "word").unionByName(
            long_matches.select("key", "word", "n")
        )
        counts_by_key = matches.groupBy("key").agg(
            collect_set(struct("word", "n")).alias("known")
        )
        segment_batches = partial(
            map, partial(_segment_labels, self.total, self.rarest)
        )
        words = map_slices(struct("label", "known"), segment_batches, "array<string>")
        return keyed_labels.join(counts_by_key, "key", "left").select(
            "label", words.alias("words")
        )


def _letter_runs(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"\p{L}+"), 0)


def _segment_labels(total: int, rarest: int, labels: pa.StructArray) -> pa.Array:
    unknown_cost = max(1.0, math.log(total / rarest))
    segmentations = []
    for row in labels.to_pylist():
        costs = {
            entry["word"]: math.log(total / entry["n"]) for entry in row["known"] or ()
        }
        segmentations.append(Lexicon(costs, unknown_cost).split(row["label"]))
    return pa.array(segmentations, pa.list_(pa.string()))
