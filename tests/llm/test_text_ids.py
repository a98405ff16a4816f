"""Tests for corpora keyed by URL instead of a numeric ID. All URLs are synthetic."""

from slopewise.llm import (
    decontamination,
    extraction,
    licenses,
    pieces,
    quality,
    settings,
    simhash,
    suffix_dedup,
)
from slopewise.llm.piece_model import PieceModel
from tests.llm.support import frame, random_text, words

STRING_ID_SCHEMA = "doc_id string, text string"
FIRST, COPY, OTHER = (f"https://example.test/{name}" for name in "abc")
DOCS = [
    (COPY, random_text(1, 80)),
    (FIRST, random_text(1, 80)),
    (OTHER, random_text(2, 80)),
]


def test_near_duplicates_use_smallest_url_as_component_id(spark):
    components_df = simhash.near_duplicates(
        frame(spark, DOCS, STRING_ID_SCHEMA)
    ).select("doc_id", "component_id")
    assert dict(components_df.collect()) == {FIRST: FIRST, COPY: FIRST, OTHER: OTHER}


def test_drops_contaminated_documents(spark):
    benchmark_df = frame(spark, [(1, random_text(1, 30))], "item_id long, text string")
    assert (
        decontamination.drop_contaminated(
            frame(spark, DOCS, STRING_ID_SCHEMA), benchmark_df
        ).collect()
        == DOCS[2:]
    )


def test_repeated_bytes_are_removed(spark):
    deduplicated_df = suffix_dedup.remove_repeated_bytes(
        frame(spark, DOCS, STRING_ID_SCHEMA)
    ).select("doc_id", "kept")
    assert dict(deduplicated_df.collect()) == {
        FIRST: b"",
        COPY: b"",
        OTHER: random_text(2, 80).encode(),
    }


def test_quality_model_trains_on_labels_keyed_by_url(spark):
    docs = [
        (f"{FIRST}/{i}", (" " if i % 2 else " ### ").join(words(i, 80)))
        for i in range(60)
    ]
    labels_df = frame(
        spark,
        [(url, i % 2) for i, (url, _) in enumerate(docs)],
        "doc_id string, quality int",
    )
    docs_df = frame(spark, docs, STRING_ID_SCHEMA)
    filtered_df = quality.drop_low_quality(
        docs_df, quality.fit_quality(docs_df, labels_df), settings.MIN_QUALITY
    )
    assert sorted(filtered_df.collect()) == sorted(docs[1::2])


def test_extraction_license_scan_and_tokenization_preserve_url_ids(spark):
    pages_df = frame(
        spark,
        [(FIRST, FIRST, "<article>A text.</article>")],
        "page_id string, url string, html string",
    )
    assert extraction.extract_main_text(pages_df).collect() == [
        (FIRST, FIRST, "A text.")
    ]
    schema = f"{STRING_ID_SCHEMA}, repository string, path string"
    files_df = frame(spark, [(FIRST, "SPDX-License-Identifier: MIT", "r", "a")], schema)
    assert licenses.scan_licenses(files_df).select("doc_id", "license").collect() == [
        (FIRST, "MIT")
    ]
    tokens_df = pieces.Tokenizer(
        spark, PieceModel.load(settings.TOKENIZER_FILE)
    ).tokenize(files_df)
    assert tokens_df.select("doc_id", "round_trip").collect() == [(FIRST, True)]
