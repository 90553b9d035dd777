"""Test the array helpers against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gradewood.llm.hash_index import HashIndex
from gradewood.llm.packets import pack, unpack
from gradewood.llm.words import Words, mix64, window_hashes
from tests.llm.corpora import split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aaab\x00é\U0001f377 \n\x0b", max_size=40), min_size=2
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenised = Words.of(pa.array(texts, pa.string())[1:])
    words = [word for text in texts[1:] for word in split_words(text)]
    assert tokenised.counts.tolist() == [len(split_words(text)) for text in texts[1:]]
    assert [tokenised.passage(i, i + 1).decode() for i in range(len(words))] == words
    hashes = tokenised.hashes().tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@settings(deadline=None, database=None)
@given(st.text("ab", max_size=60), st.integers(1, 6))
def test_window_hash_depends_on_content_not_position(letters, width):
    hashes = window_hashes(
        Words.of(pa.array([" ".join(letters)])).hashes(), width
    ).tolist()
    windows = [
        letters[start : start + width] for start in range(len(letters) - width + 1)
    ]
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_pack_unpack_round_trip():
    records = np.array(
        [([1, 2**32 - 1], -0.5), ([0, 7], 1e300)], [("a", "<u4", 2), ("b", "<f8")]
    )
    for subset in (records, records[:1], records[:0]):
        assert unpack(pack(subset), subset.dtype).tobytes() == subset.tobytes()


def test_hash_index_finds_exactly_the_indexed_hashes():
    hashes = mix64(np.arange(100_000))
    for size in (0, 1, 65_535):
        expected = np.where(np.arange(len(hashes)) < size, np.arange(len(hashes)), -1)
        assert (HashIndex(hashes[:size]).find(hashes) == expected).all()
