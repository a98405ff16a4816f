import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from slopewise.llm import frames
from slopewise.llm.language import LanguageBloomFilters
from tests.llm.support import frame, with_conflicting_columns

# Ten synthetic languages, so that a bitmask needs two bytes. All but the last share an alphabet.
SYLLABLES = {
    **{
        f"l{i}": [
            "".join(random.Random(20 * i + n).choices("aeikmnost", k=3))
            for n in range(12)
        ]
        for i in range(9)
    },
    "greek": ["αβ", "γδε", "ζη", "θικ"],
}
LABELLED_SCHEMA = "text string, lang string"


def generate_text(language, seed, num_words=60):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (generate_text(language, seed), language)
        for language in SYLLABLES
        for seed in range(20)
    ]
    rows += [
        (generate_text("l0", 99, 3_000), "l0"),
        (generate_text("l1", 5, 10), "l0"),
        (None, "l1"),
        ("", "l2"),
        ("orphan", None),
    ]
    return LanguageBloomFilters.fit(
        with_conflicting_columns(
            frame(spark, rows, LABELLED_SCHEMA), "gram", "n", "total"
        )
    )


def identify(spark, filters, texts):
    result_df = filters.identify(
        with_conflicting_columns(frame(spark, enumerate(texts)), "found", "row", "hits")
    )
    return [tuple(row.found) for row in sorted(result_df.drop("text").collect())]


def test_held_out_texts_are_identified(spark, filters):
    languages = [language for language in SYLLABLES for _ in range(10)]
    predictions = identify(
        spark,
        filters,
        [generate_text(language, 100 + i, 15) for i, language in enumerate(languages)],
    )
    assert [language for language, _ in predictions] == languages
    assert all(0.3 < score <= 1 for _, score in predictions)


def test_edge_case_texts(spark, filters):
    mixed_language_text = (
        f"{generate_text('l3', 1, 20_000)} {generate_text('l4', 2, 200_000)}"
    )
    texts = [None, "", "12 + 3 = 15 …", "ΑΒΓΔΕ!", "αβγδε", "я", mixed_language_text]
    predictions = identify(spark, filters, texts)
    assert predictions[:6] == [
        ("und", 0),
        ("und", 0),
        ("und", 0),
        ("greek", 1),
        ("greek", 1),
        ("l0", 0),
    ]
    assert predictions[6][0] == "l4"


def test_corrects_for_false_positives_of_saturated_filter(spark, filters):
    masks = filters.masks.copy()
    rates = filters.false_positive_rates.copy()
    masks[0] |= (np.random.default_rng(1).random(masks.shape[1]) < 0.9).astype(
        np.uint8
    ) << 7
    partly_unseen_texts = [
        f"{generate_text('l5', 1, 2_000)} {' '.join(chr(0x4E00 + i) for i in range(5_000))}"
    ]
    assert (
        identify(spark, replace(filters, masks=masks), partly_unseen_texts)[0][0]
        == "l0"
    )
    rates[0] = 0.9**3
    assert (
        identify(
            spark,
            replace(filters, masks=masks, false_positive_rates=rates),
            partly_unseen_texts,
        )[0][0]
        == "l5"
    )


def test_filters_grow_to_retain_rare_ngrams_of_large_alphabet(spark):
    # Random characters simulate a language in which almost every n-gram is unique.
    large_alphabet_text = "".join(
        map(chr, random.Random(1).choices(range(0x4E00, 0x6000), k=600_000))
    )
    filters = LanguageBloomFilters.fit(
        frame(
            spark,
            [(large_alphabet_text, "wide"), (generate_text("l0", 1, 120_000), "l0")],
            LABELLED_SCHEMA,
        )
    )
    assert (
        identify(
            spark,
            filters,
            [large_alphabet_text[i : i + 6] for i in range(0, 600_000, 6_000)],
        )
        == [("wide", 1)] * 100
    )
    assert filters.false_positive_rates.max() < 0.04


def test_empty_tables(spark, filters):
    assert identify(spark, filters, []) == []
    assert identify(
        spark,
        LanguageBloomFilters.fit(frame(spark, [], LABELLED_SCHEMA)),
        ["some text"],
    ) == [("und", 0)]


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_broadcast_and_sharded_filters_match_exact_ngram_sets(
    spark, monkeypatch, broadcast_bytes
):
    def extract_ngrams(text):
        padded = f"   {text} "
        return [padded[i : i + 4] for i in range(len(text) + 1)]

    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    training_texts = {
        f"l{i}": f"both {generate_text(f'l{i}', 1, 500 - 100 * i)}" for i in range(3)
    }
    ngram_counts = {
        language: Counter(extract_ngrams(text))
        for language, text in training_texts.items()
    }

    def identify_exact(text):
        rates = np.array(
            [
                [counts[ngram] / counts.total() for counts in ngram_counts.values()]
                for ngram in extract_ngrams(text)
            ]
        )
        hits = ((rates > 0) & (rates >= 0.25 * rates.max(axis=1, keepdims=True))).sum(
            axis=0
        )
        return list(training_texts)[hits.argmax()], pytest.approx(
            hits.max() / hits.sum()
        )

    texts = [
        "both",
        "both",
        *(
            f"{generate_text(f'l{i % 3}', i, 9)} {generate_text(f'l{i % 5}', i, 7)}"
            for i in range(20)
        ),
    ]
    filters = LanguageBloomFilters.fit(
        frame(spark, [row[::-1] for row in training_texts.items()], LABELLED_SCHEMA)
    )
    assert (filters.masks is None) == (broadcast_bytes == 0) and identify_exact(
        "both"
    ) == ("l0", 1 / 3)
    assert identify(spark, filters, [*texts, None, "42"]) == [
        *map(identify_exact, texts),
        ("und", 0),
        ("und", 0),
    ]
