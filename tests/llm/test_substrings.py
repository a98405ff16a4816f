import random

import numpy as np
import pyarrow as pa
import pytest

from slopewise.llm import anchors, packets
from slopewise.llm.packets import BLOCK_BITS, PROBE_BITS, BucketRouting
from slopewise.llm.substrings import remove_duplicate_passages
from tests.llm.support import frame, random_text, sorted_rows, with_conflicting_columns


def deduplicate_by_brute_force(docs, window):
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in docs]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        duplicate_starts = [
            start
            for start in starts
            if first_doc_ids[tuple(words[start : start + window])] < doc_id
        ]
        removed = {
            i for start in duplicate_starts for i in range(start, start + window)
        }
        yield doc_id, len(words), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def normalize_rows(rows):
    return sorted_rows(
        (row.doc_id, row.n_words, row.n_removed, (row.text or "").encode().split())
        for row in rows
    )


def make_overlapping_documents(seed):
    """Generate overlapping documents from a small vocabulary, so the same block appears in many contexts."""
    rng, texts = random.Random(seed), []
    for _ in range(150):
        words = rng.choices(["a", "b", "ç"], k=rng.randint(0, 40))
        if texts and rng.random() < 0.6:
            excerpt = rng.choice(texts)[rng.randint(0, 9) :]
            position = rng.randint(0, len(words))
            words[position:position] = excerpt[: rng.randint(5, 30)]
        texts.append(words)
    return [(rng.randint(-50, 200), " ".join(words)) for words in texts]


@pytest.mark.parametrize(
    ("window", "direct_bits"),
    [(13, packets.DIRECT_BITS), (8, packets.DIRECT_BITS), (13, 0)],
)
def test_matches_brute_force_and_reports_valid_sources(
    spark, monkeypatch, window, direct_bits
):
    monkeypatch.setattr(packets, "DIRECT_BITS", direct_bits)
    docs = make_overlapping_documents(window)
    rows = remove_duplicate_passages(frame(spark, docs), window=window).collect()
    assert normalize_rows(rows) == sorted_rows(deduplicate_by_brute_force(docs, window))

    def get_passages(doc_id, start, length):
        return {
            tuple(text.split()[start : start + length])
            for candidate_id, text in docs
            if candidate_id == doc_id
        }

    for row in rows:
        for start, length, source_id, source_start in row.repeats:
            assert source_id < row.doc_id and length >= window
            assert get_passages(row.doc_id, start, length) & get_passages(
                source_id, source_start, length
            )


@pytest.mark.parametrize("window", [1, 2, 5, 20])
def test_long_excerpts_match_brute_force_across_window_sizes(spark, window):
    """The excerpts span several sections of the source document and contain random word substitutions."""
    rng = random.Random(window)
    source = random_text(window, 1_500).split()
    docs = [(20, " ".join(source))]
    for doc_id in range(40):
        excerpt = source[rng.randint(0, 900) :][: rng.randint(1, 600)]
        docs.append(
            (
                doc_id,
                "\n".join(
                    word if rng.random() < 0.97 else rng.choice("xy")
                    for word in excerpt
                ),
            )
        )
    rows = remove_duplicate_passages(
        frame(spark, docs), window=window, shard_bytes=5_000
    ).collect()
    assert normalize_rows(rows) == sorted_rows(deduplicate_by_brute_force(docs, window))


def test_executed_plan_does_not_recompute_udfs(spark):
    deduplicated_df = remove_duplicate_passages(
        frame(spark, make_overlapping_documents(2))
    )
    deduplicated_df.collect()
    plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    operators = ("ArrowEvalPython", "FlatMapGroupsInArrow", "FlatMapCoGroupsInArrow")
    assert [plan.count(operator) for operator in operators] == [1, 2, 3]


def random_anchors(seed, count, first_bucket, last_bucket):
    """Generate `count` sorted probes and `count // 6` blocks across an inclusive bucket range."""
    random_integers = np.random.default_rng(seed).integers
    probes = np.sort(
        random_integers(
            first_bucket << PROBE_BITS, (last_bucket + 1) << PROBE_BITS, count
        )
    )
    hashes = np.sort(
        random_integers(
            first_bucket << BLOCK_BITS, (last_bucket + 1) << BLOCK_BITS, count // 6
        )
    )
    return probes, np.vstack([hashes, random_integers(1 << 62, size=(2, len(hashes)))])


@pytest.mark.parametrize("n_shards", [250, 250_000, 25_000_000])
def test_packet_count_and_bytes_are_bounded_across_shard_counts(n_shards):
    routing = BucketRouting.between(n_shards)
    sent = routing.send(
        n_shards - 1, *random_anchors(1, 500_000, 0, (1 << routing.bucket_bits) - 1)
    )
    assert sent.num_rows <= 500_000 / 50 and sent.nbytes <= 500_000 * 10


def test_relay_preserves_anchors_and_source_shards():
    routing = BucketRouting.between(25_000_000)
    bucket = (1 << routing.bucket_bits) - 1
    sent = {
        shard: random_anchors(shard, 600, bucket - 9, bucket)
        for shard in (24_999_000, 24_999_001, 24_999_999)
    }
    relayed = routing.relay(
        pa.concat_tables(
            routing.send(shard, *payload) for shard, payload in sent.items()
        )
    )
    assert relayed["bucket"].to_pylist() == list(range(bucket - 9, bucket + 1))
    probes, blocks = routing.receive(relayed.slice(9))
    probes[0] |= bucket << PROBE_BITS
    blocks[0] |= bucket << BLOCK_BITS
    all_probes = [
        [probe, shard]
        for shard, payload in sent.items()
        for probe in payload[0].tolist()
    ]
    all_blocks = [
        [*block[:2], shard, block[2]]
        for shard, payload in sent.items()
        for block in payload[1].T.tolist()
    ]
    assert sorted(probes.T.tolist()) == sorted(
        row for row in all_probes if row[0] >> PROBE_BITS == bucket
    )
    assert sorted(blocks.T.tolist()) == sorted(
        row for row in all_blocks if row[0] >> BLOCK_BITS == bucket
    )


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    hash_fn = anchors.rolling_hashes
    monkeypatch.setattr(
        anchors,
        "rolling_hashes",
        lambda values, width: hash_fn(values, width) << np.uint64(60),
    )
    docs = make_overlapping_documents(1)
    assert normalize_rows(
        remove_duplicate_passages(frame(spark, docs)).collect()
    ) == sorted_rows(deduplicate_by_brute_force(docs, 13))


def test_handles_edge_cases_and_reports_maximal_repeats(spark):
    passage = random_text(1, 2_000)
    docs = [
        (1, f"three other words {passage}"),
        (2, f"Kept\tline.\n{passage} also  kept\n"),
        (3, f"{random_text(2, 100_000)} {random_text(1, 13)}"),
        (4, f" {random_text(1, 12)} "),
        (5, None),
        (6, ""),
        (None, passage),
        (7, random_text(3, 20)),
        (7, random_text(3, 20)),
        (8, "la " * 50),
        (9, "la " * 20),
        *((doc_id, random_text(3, 20)) for doc_id in range(100, 400)),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, docs), "shard", "_0", "n_words", "a.b"
    )
    deduplicated_df = remove_duplicate_passages(docs_df, shard_bytes=50_000)
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "shard",
        "_0",
        "a.b",
        "n_words",
        "n_removed",
        "repeats",
    ]
    rows = deduplicated_df.collect()
    assert normalize_rows(rows) == sorted_rows(deduplicate_by_brute_force(docs, 13))
    rows_by_id = {row.doc_id: row for row in rows}
    assert rows_by_id[2].text == "Kept\tline.\nalso  kept"
    assert sorted_rows(rows_by_id[2].repeats) == [(2, 2_000, 1, 3)]
    assert [rows_by_id[doc_id].text for doc_id in (4, 5, 6)] == [docs[3][1], None, ""]
    assert {row.shard for row in rows} == {"own shard"}


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_passages(frame(spark, [])).collect() == []
