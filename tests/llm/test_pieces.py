import gc
import random
import struct
import tracemalloc

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from slopewise.llm import viterbi
from slopewise.llm.piece_model import (
    BPE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from slopewise.llm.pieces import Tokenizer
from slopewise.llm.settings import TOKENIZER_FILE
from slopewise.llm.viterbi import StreamingViterbi
from tests.llm.support import frame, random_text, with_conflicting_columns


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model.serialized)


@pytest.fixture(scope="module")
def search(model):
    return StreamingViterbi(model)


def make_synthetic_model(model_type, seed):
    """Build a serialized SentencePiece model with random pieces and scores (including ties) and no byte pieces."""

    def encode_field(field_number, payload):
        return bytes([8 * field_number + 2, len(payload)]) + payload

    rng = random.Random(seed)
    texts = sorted(
        {
            *"ab▁",
            *("".join(rng.choices("aab▁", k=rng.randint(2, 4))) for _ in range(30)),
        }
    )
    pieces = [
        ("<unk>", 0, UNKNOWN),
        ("<s>", 0, CONTROL),
        ("</s>", 0, CONTROL),
        ("<x>", 0, USER_DEFINED),
    ]
    pieces += [(text, -rng.randint(1, 12), NORMAL) for text in texts]
    entries = (
        encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 21, score, 24, piece_type),
        )
        for text, score, piece_type in pieces
    )
    return (
        b"".join(entries)
        + encode_field(2, bytes([24, model_type]))
        + encode_field(3, encode_field(1, b"identity"))
    )


@given(
    st.text()
    | st.text("ab e\n▁=-.日本")
    | st.lists(st.sampled_from(["the", "ing", " ", "   ", "<s>"])).map("".join)
)
@settings(deadline=None, max_examples=500)
def test_token_ids_match_sentencepiece(search, library, text):
    assert search.encode(library.normalize(text)).tolist() == library.encode(text)


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
@pytest.mark.parametrize("seed", range(5))
def test_synthetic_models_match_sentencepiece_with_small_cache(monkeypatch, kind, seed):
    monkeypatch.setattr(viterbi, "REMEMBERED", 200)
    serialized = make_synthetic_model(kind, seed)
    rng = random.Random(seed)
    processor = sentencepiece.SentencePieceProcessor(model_proto=serialized)
    encoder = StreamingViterbi(PieceModel.parse(serialized))
    texts = [
        "".join(rng.choices([*"aaabb  ?", "<x>"], k=rng.randint(0, 40)))
        for _ in range(200)
    ]
    for text in [*texts, "a" * 5_001 + "b"]:
        assert encoder.encode(processor.normalize(text)).tolist() == processor.encode(
            text
        )


def test_window_stays_bounded_and_ids_are_committed_incrementally(search, library):
    text = random_text(1, 500).replace(" ", "") + "=" * 500
    window, committed = search.empty_window, b""
    for char in library.normalize(text):
        window, ids = window[char]
        committed += ids
        assert (
            len(window.survivors) <= 16 and len(window.survivors[-1][0].pieces()) <= 8
        )
    ids = memoryview(committed).cast("i").tolist()
    expected = library.encode(text)
    assert ids == expected[: len(ids)] and len(expected) - len(ids) <= 8


def test_word_is_searched_once_regardless_of_surrounding_punctuation(
    monkeypatch, model, library
):
    encoder = StreamingViterbi(model)
    searched_words = []
    original_search = encoder._search
    monkeypatch.setattr(
        encoder,
        "_search",
        lambda text: searched_words.append(text) or original_search(text),
    )
    text = "slope slope. slope, slope! slope?\n slope\n"
    assert encoder.encode(library.normalize(text)).tolist() == library.encode(text)
    assert [word for word in searched_words if "slope" in word] == ["▁slope"]


def test_memory_stays_bounded_on_unseen_words_with_gc_disabled(
    monkeypatch, model, library
):
    monkeypatch.setattr(viterbi, "REMEMBERED", 200)
    encoder = StreamingViterbi(model)
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdefghijklmnop  ", k=200)) for _ in range(100)]
    gc.disable()
    tracemalloc.start()
    try:
        assert all(
            encoder.encode(library.normalize(text)).tolist() == library.encode(text)
            for text in texts
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
        gc.enable()
    assert peak_bytes < 1_500_000


def test_edge_case_rows(spark, model, library):
    texts = [
        "",
        " ",
        "  two  spaces\n\ttab ",
        "𝔘nknown \x00 ☃",
        random_text(2, 50_000),
        "z" * 200_000,
        "twice",
        "twice",
    ]
    docs_df = with_conflicting_columns(
        frame(spark, [(None, text) for text in [None, "a▁b", *texts]]), "ids", "checked"
    )
    null_row, space_marker_row, *rows = (
        Tokenizer(spark, model).tokenize(docs_df).collect()
    )
    assert (
        null_row.ids,
        null_row.n_tokens,
        null_row.round_trip,
        space_marker_row.round_trip,
    ) == (None, 0, True, False)
    assert [(row.ids, row.n_tokens, row.round_trip) for row in rows] == [
        (ids, len(ids), True) for ids in library.encode(texts)
    ]


def test_decode_matches_sentencepiece_for_arbitrary_ids(spark, model, library):
    rng = random.Random(3)
    id_sequences = [
        [1, *rng.choices([*range(120, 300), 0, 2], k=rng.randint(0, 12))]
        for _ in range(300)
    ]
    ids_df = frame(
        spark, zip([*id_sequences, None, [], [None, -1, 99_999]]), "ids array<int>"
    )
    texts = [
        row[0]
        for row in ids_df.select(Tokenizer(spark, model).decode(col("ids"))).collect()
    ]
    assert texts == [*library.decode(id_sequences), None, "", library.decode([0, 0, 0])]


def test_encode_decode_round_trip_and_empty_input(spark, model):
    tokenizer = Tokenizer(spark, model)
    assert (
        frame(spark, [(1, "Größe ☃")])
        .select(tokenizer.decode(tokenizer.encode(col("text"))))
        .first()[0]
        == "Größe ☃"
    )
    assert tokenizer.tokenize(frame(spark, [])).collect() == []


def test_rejects_word_model():
    with pytest.raises(ValueError):
        PieceModel.parse(make_synthetic_model(3, seed=1))
