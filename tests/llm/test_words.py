import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from slopewise.llm import arrays
from slopewise.llm.words import TokenizedTexts

TEXTS = st.lists(
    st.none() | st.text("ab é\t\n\r\x0b\x0c\x1c\xa0", max_size=30),
    min_size=1,
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = TokenizedTexts(pa.array(["left out", *texts], pa.string())[1:])
    expected = [(text or "").encode().split() for text in texts]
    indices = np.arange(len(words))
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert list(words.phrases(indices, indices + 1)) == sum(expected, [])
    assert [
        text.encode().split() for text in words.texts_of(indices >= 0).to_pylist()
    ] == expected


def test_word_hash_is_independent_of_position():
    hashes = TokenizedTexts(
        pa.array(["cat category categorically\ncat", "categorically cat"])
    ).rough_hashes()
    assert hashes[0] == hashes[3] == hashes[5] and hashes[2] == hashes[4]
    assert len(set(hashes)) == 3


def test_slices_respect_size_limit_and_preserve_rows_in_order():
    texts = pa.array(
        ["x" * 400_000, None, "y" * 3_000_000, "", "z" * 700_000, "w" * 700_000]
    )
    chunks = list(arrays.iter_slices(texts))
    assert pa.concat_arrays(chunks).equals(texts)
    assert all(
        len(chunk) == 1 or chunk.nbytes <= arrays.SLICE_BYTES for chunk in chunks
    )
