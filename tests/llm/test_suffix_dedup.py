"""Test the suffix array against sorted suffixes, and deduplication against brute-force window counts."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from os.path import commonprefix

import pyarrow.parquet as pq
import pytest

from slopewise.llm import frames, jobs, sample_sort, suffix_dedup
from slopewise.llm.sample_sort import PLACE_BITS, rank_suffixes
from slopewise.llm.suffix_array import compute_lcp_lengths, compute_suffix_ranks
from slopewise.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import frame, random_text, sorted_rows, with_conflicting_columns

SEQUENCES_SCHEMA = "sequence long, symbols array<long>"


def random_sequences(seed):
    rng = random.Random(seed)
    lengths = [*range(8), *(rng.randrange(90) for _ in range(40))]
    sequences = [rng.choices([0, 1, 2], [8, 2, 1], k=length) for length in lengths]
    return [*sequences, *sequences[:20], [0] * 100, [1, 0] * 40, *[[2, 0, 1, 1]] * 30]


def deduplicate_by_brute_force(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[i : i + window] for _, text in texts for i in range(len(text) - window + 1)
    )
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                duplicate_mask[i : i + window] = b"x" * window
        retained = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], retained


def assert_equals_brute_force(df, rows, window):
    result_rows = remove_repeated_bytes(df, min_bytes=window).collect()
    actual = [
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in result_rows
    ]
    assert sorted_rows(actual) == sorted_rows(deduplicate_by_brute_force(rows, window))


@pytest.mark.parametrize("depth", [7, 100])
def test_ranks_suffixes_lexicographically(spark, depth):
    sequences = random_sequences(depth)
    ranked = compute_suffix_ranks(
        frame(spark, enumerate(sequences), SEQUENCES_SCHEMA), depth
    ).collect()
    prefixes = [
        sequences[row.sequence][row.position :][:depth]
        for row in sorted(ranked, key=lambda row: row.rank)
    ]
    assert (
        len({row.rank for row in ranked})
        == len({row[:2] for row in ranked})
        == sum(map(len, sequences))
    )
    assert prefixes == sorted(prefixes)


def test_lcp_lengths_match_brute_force_across_range_partitions(spark, monkeypatch):
    monkeypatch.setattr(sample_sort, "RANGE_ROWS", 20)
    sequences = random_sequences(3)
    max_lcp = defaultdict(int)
    for row in compute_lcp_lengths(
        frame(spark, enumerate(sequences), SEQUENCES_SCHEMA), 9
    ).collect():
        max_lcp[row[:2]] = max(max_lcp[row[:2]], row.before, row.after)
    suffixes = sorted(
        (seq[i:][:9], (seq_id, i))
        for seq_id, seq in enumerate(sequences)
        for i in range(len(seq))
    )
    lcp_lengths = [
        0,
        *(len(commonprefix([a, b])) for (a, _), (b, _) in zip(suffixes, suffixes[1:])),
        0,
    ]
    assert [max_lcp[suffix_key] for _, suffix_key in suffixes] == list(
        map(max, lcp_lengths, lcp_lengths[1:])
    )


def test_ranks_hot_key_without_sorting_it(spark):
    skewed_df = spark.range(6_000).selectExpr(
        "id AS sequence", "0 AS position", "if(id % 3 = 0, 77, id) AS value"
    )
    ranks = {
        row.sequence: row.rank
        for row in rank_suffixes(skewed_df, ["value"], 6_000).collect()
    }
    assert ranks[76] < ranks[0] == ranks[77] == ranks[5_997] < ranks[79]
    range_sizes = Counter(rank >> PLACE_BITS for rank in ranks.values())
    assert (
        max(size for range_id, size in range_sizes.items() if range_id % 2 == 0) < 600
    )


@pytest.mark.parametrize(
    ("window", "broadcast_bytes"),
    [(12, frames.BROADCAST_BYTES), (50, 0), (400, 1 << 20)],
)
def test_repeats_near_minimum_length_match_brute_force(
    spark, monkeypatch, window, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(suffix_dedup, "TILE_WINDOWS", 5 * window)
    rng = random.Random(window)
    source = random_text(0, 6 * window).replace("q", "ñ")

    def make_fragment():
        start = rng.randrange(len(source))
        length = rng.choice([window - 2, window - 1, window, 3 * window])
        periodic_text = rng.choice(["a", "ab", "spam ", random_text(1, 5)]) * window
        return rng.choices(
            [source[start:], periodic_text, random_text(rng.random(), window)],
            [6, 1, 3],
        )[0][:length]

    rows = [
        (doc_id, "".join(make_fragment() for _ in range(rng.randrange(6))))
        for doc_id in range(40)
    ]
    assert_equals_brute_force(frame(spark, rows), rows, window)


def test_suffix_array_leaves_only_boundary_windows_unresolved(spark, monkeypatch):
    unresolved_counts = []
    original_unique_windows = suffix_dedup._unique_windows

    def unique_windows_spy(spans_df, *args):
        unresolved_counts.extend(
            row.stop - row.start
            for row in spans_df.collect()
            if row.state == suffix_dedup._OPEN
        )
        return original_unique_windows(spans_df, *args)

    monkeypatch.setattr(suffix_dedup, "_unique_windows", unique_windows_spy)
    rows = [
        (i, f"{random_text(i, 200)} {random_text(9, 5_000)} {random_text(i + 2, 200)}")
        for i in range(2)
    ]
    assert_equals_brute_force(frame(spark, rows), rows, 400)
    assert 0 < sum(unresolved_counts) < 1_600


def test_edge_cases_match_brute_force(spark):
    passage = random_text(1, 90)
    repeated_text = random_text(2, 90)
    long_text = random_text(3, 140_000)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, "short"),
            (3, "short"),
            (None, passage),
            (4, passage[:399]),
            (5, passage[7:407]),
        ],
        *[
            (6, f"{repeated_text}|{repeated_text}"),
            (7, "x" * 400),
            (8, "y" * 401),
            (9, f"{long_text} {passage}"),
        ],
        *[
            (10, "é" + random_text(4, 70) + "è"),
            (11, "©" + random_text(4, 70) + "é"),
            (12, repeated_text[:200]),
            (13, repeated_text[200:]),
        ],
        *[(14, random_text(5, 80))] * 50,
    ]
    docs_df = with_conflicting_columns(
        frame(spark, rows), "key", "spans", "kept", "offset", "sequence"
    )
    assert_equals_brute_force(docs_df, rows, 400)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(frame(spark, [])).collect() == []


def test_repeated_bytes_job_matches_brute_force(spark, given_dir):
    docs = pq.read_table(f"{given_dir}/documents.parquet").to_pylist()
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in deduplicate_by_brute_force(
            [(doc["doc_id"], doc["text"]) for doc in docs], 400
        )
    ]
    assert sorted_rows(jobs.repeated_bytes(spark, given_dir).collect()) == sorted_rows(
        expected
    )
