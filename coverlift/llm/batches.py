"""Helpers for running NumPy code over DataFrame rows in size-bounded slices."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlift.llm.words import Words, split_words
from coverlift.session import in_tasks

SLICE_BYTES = 1 << 20
# Added to the size of every row, which also caps the row count of a slice of very short texts.
ROW_OVERHEAD_BYTES = 256
_WORD_END = re.compile(rb"\s|\Z")


class WordChunk(NamedTuple):
    """The words of a slice of ``rows`` in a batch, or of part of one row's text starting at word offset ``skipped``."""

    rows: slice
    skipped: int
    words: Words


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a batch at row boundaries, so that each slice holds one text plus at most ``max_bytes``."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def iter_word_chunks(
    texts: pa.Array,
    overlap: int,
    max_bytes: int = SLICE_BYTES,
    tokenize: Callable[[pa.Array], Words] = split_words,
) -> Iterator[WordChunk]:
    """Yield the words of non-null texts in order, in chunks of about ``max_bytes``.

    Longer texts are split at whitespace, and each of their chunks repeats the last ``overlap`` words of the
    previous one, so every n-gram of ``overlap + 1`` words falls in exactly one chunk. ``tokenize`` must end
    words at whitespace and preserve byte offsets.
    """
    for rows in slice_by_bytes(texts, max_bytes):
        data = texts[rows.start].as_buffer()
        if len(data) > max_bytes:
            start = end = word_offset = 0
            while end < len(data):
                end = _WORD_END.search(data, end + max_bytes).start()
                words = tokenize(pa.array([data[start:end].to_pybytes()], pa.string()))
                yield WordChunk(slice(rows.start, rows.start + 1), word_offset, words)
                stride = max(len(words) - overlap, 0)
                start = (
                    start + int(words.starts[stride]) if stride < len(words) else end
                )
                word_offset = word_offset + stride
            rows = slice(rows.start + 1, rows.stop)
        if rows.start < rows.stop:
            yield WordChunk(rows, 0, tokenize(texts[rows]))


def iter_chunk_overlaps(
    chunks: Iterable[WordChunk],
) -> Iterator[tuple[slice, int, Words]]:
    """Yield each chunk's rows, the number of leading words it shares with the previous chunk, and its words."""
    previous_end_by_row = {}
    for rows, word_offset, words in chunks:
        yield rows, previous_end_by_row.get(rows.start, 0) - word_offset, words
        previous_end_by_row = {rows.start: word_offset + len(words)}


def text_udf(
    func: Callable[..., pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of whole texts, treating nulls as empty strings.

    Additional columns are sliced the same way and passed to ``func``. The UDF is marked non-deterministic
    only to stop Spark from evaluating it a second time when its result is used in a filter.
    """

    def apply_to_slices(texts: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        columns = (texts.fill_null(""), *extra_columns)
        slices = slice_by_bytes(texts, max_bytes)
        results = pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in slices]
        )
        # Python workers are reused and would otherwise hold their peak memory through all later stages.
        pa.default_memory_pool().release_unused()
        return results

    return F.arrow_udf(in_tasks(apply_to_slices), return_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Flat-map ``func`` over the record batches of ``df``, streaming the output one batch at a time."""

    def apply_to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from func(batch)
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(in_tasks(apply_to_batches), schema)


def to_struct_array(fields: Mapping[str, np.ndarray | pa.Array]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    parent_indices: np.ndarray, n_lists: int, values: pa.Array
) -> pa.ListArray:
    """Group ``values`` into lists. ``parent_indices`` holds each value's list index and must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32), values
    )
