import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import arrays
from shelfcast.llm.texts import split_words
from tests.llm.documents import words_of

TEXTS_STRATEGY = st.lists(st.none() | st.text(" \t\n\x0b\x1c\xa0ab€\x00"), max_size=6)


@given(TEXTS_STRATEGY)
def test_split_words_splits_on_ascii_whitespace(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    values = [word.decode().removesuffix(" ") for word in words.values.to_pylist()]
    assert values == [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]


@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 5, 2**20, 2**32 - 1])] * 3)))
def test_argsort_is_stable_and_lexicographic(rows):
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    assert arrays.stable_argsort(*columns).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )


@given(st.lists(st.text("a\x00", min_size=1, max_size=20)))
def test_segment_hashes_depend_only_on_content(words):
    hashes = arrays.hash_segments(
        *arrays.flatten_bytes(pa.array(words, pa.string()))
    ).tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@given(TEXTS_STRATEGY)
def test_chunks_cover_every_row_once(texts):
    column = pa.array(texts, pa.string())
    assert [
        text for chunk in arrays.chunk_slices(column, 4) for text in texts[chunk]
    ] == texts
