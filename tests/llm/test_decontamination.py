import random
import re
from itertools import combinations

import pytest

from slopewise.llm import decontamination, frames
from slopewise.llm.decontamination import SpacedSeeds, drop_contaminated, find_overlaps
from tests.llm.support import (
    frame,
    random_text,
    sorted_rows,
    with_conflicting_columns,
    words,
)

ITEMS_SCHEMA = "item_id long, text string"
ITEM = words(1, 30)


def overlaps_by_brute_force(text, item):
    """Return whether at least 11 words match in any aligned 13-word window, or the same fraction of a shorter item."""
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (part or "").lower()) for part in (text, item)
    )
    min_matches = 11 * min(len(item_words), 13) / 13
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= i + offset < len(doc_words) and doc_words[i + offset] == word
            for i, word in enumerate(item_words)
        ]
        if any(
            sum(matches[start : start + 13]) >= min_matches
            for start in range(len(matches))
        ):
            return True
    return False


def substitute_words(passage, positions):
    return " ".join(
        "swapped" if i in positions else word for i, word in enumerate(passage)
    )


def test_tolerates_two_substitutions_but_not_three(spark):
    cases = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs = [
        (
            i,
            f"{random_text(2, 5)} {substitute_words(ITEM[8:21], positions)} {random_text(3, 5)}",
        )
        for i, positions in enumerate(cases)
    ]
    overlaps = find_overlaps(
        frame(spark, docs), frame(spark, [(7, " ".join(ITEM))], ITEMS_SCHEMA)
    )
    assert sorted(row.doc_id for row in overlaps.collect()) == [
        i for i, positions in enumerate(cases) if len(positions) == 2
    ]


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_matches_brute_force_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(4)
    texts = [
        " ".join(rng.choices("abc", [5, 3, 1], k=rng.randint(11, 30)))
        for _ in range(165)
    ]
    items = list(enumerate(texts[:15]))
    docs = list(enumerate(texts[15:]))
    expected = {
        doc_id
        for doc_id, text in docs
        if any(overlaps_by_brute_force(text, item) for _, item in items)
    }
    assert 20 < len(expected) < 130
    assert {
        row.doc_id
        for row in find_overlaps(
            frame(spark, docs), frame(spark, items, ITEMS_SCHEMA)
        ).collect()
    } == expected


def test_substitution_tolerance_scales_with_item_length(spark):
    items = {length: words(100 + length, length) for length in range(1, 14)}
    cases = [
        (n, positions)
        for n in items
        for count in range(3)
        for positions in combinations(range(n), count)
    ]
    docs = [
        (i, f"{random_text(2, i % 3)} {substitute_words(items[n], positions)} end")
        for i, (n, positions) in enumerate(cases)
    ]
    overlaps = find_overlaps(
        frame(spark, docs),
        frame(spark, [(n, " ".join(item)) for n, item in items.items()], ITEMS_SCHEMA),
    )
    expected = [
        (i, n)
        for i, (n, positions) in enumerate(cases)
        if len(positions) <= (n >= 7) + (n >= 13)
    ]
    assert sorted(row[:2] for row in overlaps.collect()) == expected


@pytest.mark.parametrize("first_letter", "一あก")
def test_unspaced_scripts_are_tokenized_by_character(spark, first_letter):
    # Build synthetic text from consecutive code points.
    text = "".join(chr(ord(first_letter) + i) for i in range(30))
    docs = [
        (1, text),
        (2, f"{text[:8]}x{text[9:12]}y{text[13:]}"),
        (3, text[:15]),
        (4, f"see{text[5:18]}"),
    ]
    overlaps = find_overlaps(
        frame(spark, docs), frame(spark, [(1, text[5:18])], ITEMS_SCHEMA)
    )
    assert sorted(row.doc_id for row in overlaps.collect()) == [1, 2, 4]


def test_handles_edge_case_rows(spark):
    item_text = " ".join(ITEM)
    items = [
        (5, item_text),
        (9, item_text),
        (6, None),
        (7, ""),
        (None, random_text(5, 9)),
        (8, random_text(6, 7)),
    ]
    docs = [
        (1, None),
        (2, ""),
        (3, ",\n".join(ITEM).upper()),
        (4, f"{random_text(7, 100_000)} {item_text}"),
        (None, item_text),
        (6, f"two words {random_text(5, 9)}"),
        (6, f"two words {random_text(5, 9)}"),
        (6, "another text with the same id"),
        (7, random_text(5, 8)),
        (8, random_text(6, 7)),
        (9, random_text(5, 7)),
        (10, random_text(6, 5)),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, docs), "key", "row", "seed", "item_id", "words"
    )
    benchmark_df = frame(spark, items, ITEMS_SCHEMA)
    assert sorted_rows(
        row[:4] for row in find_overlaps(docs_df, benchmark_df).collect()
    ) == sorted_rows(
        [
            (3, 5, 0, 30),
            (4, 5, 100_000, 100_030),
            (None, 5, 0, 30),
            (6, None, 2, 11),
            (7, None, 0, 8),
            (8, 8, 0, 7),
        ]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert sorted_rows(row[:3] for row in clean_df.collect()) == sorted_rows(
        (*docs[i], "own key") for i in (0, 1, 7, 10, 11)
    )


def test_handles_empty_inputs(spark):
    docs = [(1, " ".join(ITEM))]
    items = [(1, " ".join(ITEM))]
    assert (
        find_overlaps(frame(spark, []), frame(spark, items, ITEMS_SCHEMA)).collect()
        == []
    )
    assert (
        sorted_rows(
            drop_contaminated(
                frame(spark, docs), frame(spark, [], ITEMS_SCHEMA)
            ).collect()
        )
        == docs
    )


@pytest.mark.parametrize("masks", [("1111101",), ("0111",), ("1x1",), ()])
def test_rejects_masks_that_could_miss_an_overlap(masks):
    with pytest.raises(ValueError):
        SpacedSeeds(masks=masks)


def test_common_short_item_is_reported_without_dropping_documents(spark):
    items = frame(
        spark, [(1, "The"), (2, "Zugzwang"), (3, " ".join(ITEM))], ITEMS_SCHEMA
    )
    suffixes = ["zugzwang"] * 2 + [" ".join(ITEM)] * 10 + [""] * 18
    docs = frame(
        spark,
        [
            (i, f"{random_text(i + 9, 9)} the {suffix}")
            for i, suffix in enumerate(suffixes)
        ],
    )
    overlap_counts = (
        find_overlaps(docs, items)
        .groupBy("item_id", "n_documents", "by_chance")
        .count()
    )
    assert sorted(overlap_counts.collect()) == [
        (1, 30, True, 30),
        (2, 2, False, 2),
        (3, 10, False, 10),
    ]
    assert sorted(
        row.doc_id for row in drop_contaminated(docs, items).collect()
    ) == list(range(12, 30))


def test_seeds_over_broadcast_threshold_are_semi_joined_without_context(
    spark, monkeypatch
):
    materialized_dfs = []
    materialize = frames.materialize
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(
        frames, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    texts = frame(spark, [(1, random_text(1, 40))], "key long, text string")
    seeds = frame(spark, [(5,)], "seed long")
    assert decontamination._hits(texts, seeds, SpacedSeeds()).collect() == []
    (plan,) = (
        df._jdf.queryExecution().optimizedPlan().toString() for df in materialized_dfs
    )
    assert "LeftSemi" in plan and "context" not in plan
