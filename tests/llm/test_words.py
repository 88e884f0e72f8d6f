import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from coverlift.llm.batches import ROW_OVERHEAD_BYTES, slice_by_bytes, iter_word_chunks
from coverlift.llm.suffix_arrays import build_suffix_array
from coverlift.llm.words import split_words
from tests.llm.corpora import words_of

property_test_settings = settings(deadline=None, database=None, derandomize=True)


def is_same_grouping(left, right) -> bool:
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@property_test_settings
@given(
    st.lists(st.text("ab\x00é😀 \n\x1c", max_size=40), max_size=6), st.integers(1, 4)
)
def test_shingles_respect_text_boundaries_and_hashes_do_not_collide(texts, width):
    words = split_words(pa.array(["skipped", *texts])[1:])
    word_lists = list(map(words_of, texts))
    assert list(words.counts) == list(map(len, word_lists))
    shingles = [
        tuple(tokens[i : i + width])
        for tokens in word_lists
        for i in range(len(tokens) - width + 1)
    ]
    assert is_same_grouping(shingles, words.shingles(width)[1].tolist())


@property_test_settings
@given(st.lists(st.integers(0, 2), max_size=50), st.integers(1, 9))
def test_suffix_array_is_sorted_and_intervals_group_equal_prefixes(tokens, depth):
    suffix_array, is_interval_start = build_suffix_array(
        np.array(tokens, np.uint64), depth
    )
    prefixes = [tuple(tokens[start : start + depth]) for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(tokens))) and prefixes == sorted(
        prefixes
    )
    assert is_same_grouping(prefixes, np.cumsum(is_interval_start).tolist())


@property_test_settings
@given(
    st.lists(st.text("abé \n", max_size=60), min_size=1, max_size=4),
    st.integers(1, 4),
    st.integers(1, 600),
)
def test_each_shingle_is_in_exactly_one_chunk(texts, width, max_bytes):
    def iter_shingles(chunks):
        for row_slice, word_offset, words in chunks:
            starts, hashes = words.shingles(width)
            text_indices = words.texts[starts]
            yield from zip(
                row_slice.start + text_indices,
                word_offset + starts - words.bounds[text_indices],
                hashes,
            )

    single_chunk = (slice(0, len(texts)), 0, split_words(pa.array(texts)))
    assert list(
        iter_shingles(iter_word_chunks(pa.array(texts), width - 1, max_bytes))
    ) == list(iter_shingles([single_chunk]))


def test_slices_cover_batch_with_at_most_one_long_text_each():
    texts = pa.array(["x" * 5000, None, "y" * 5000, *["z"] * 20])
    chunks = [
        texts[row_slice].to_pylist()
        for row_slice in slice_by_bytes(texts, 4 * ROW_OVERHEAD_BYTES)
    ]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(
        len(chunk) <= 4 and len("".join(filter(None, chunk))) < 6000 for chunk in chunks
    )
