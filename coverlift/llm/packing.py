"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

`tokenize_into_pieces` tokenizes and splits documents, `pack_pieces` assigns each piece a sequence and offset,
and `assemble_sequences` concatenates the token ids. Only the length histogram is collected to the driver. The
packing plan built from it has one slot per piece, ordered by length, so a piece's rank determines its slot.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlift.llm.batches import to_list_array, to_struct_array
from coverlift.llm.frames import unwrap_row, wrap_row
from coverlift.llm.patterns import PackingPattern, build_packing_plan
from coverlift.llm.tokenizing import make_tokenizer_udf
from coverlift.llm.word_memory import ID_BYTES
from coverlift.llm.words import expand_counts
from coverlift.operators.ordering import with_global_rank
from coverlift.session import in_tasks
from coverlift.sources.scratch import stored

MAX_SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT_ID = 1
_PIECES_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: binary>>"


def _split_into_pieces(
    capacity: int, end_id: int, ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    doc_lengths = np.diff(offsets) + 1
    doc_indices, piece_indices = expand_counts(-(-doc_lengths // capacity))
    starts = piece_indices * capacity
    lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
    byte_offsets = (np.concatenate([[0], np.cumsum(lengths)]) * ID_BYTES).astype(
        np.int32
    )
    piece_ids = pa.Array.from_buffers(
        pa.binary(),
        len(piece_indices),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
    )
    fields = {
        "piece": piece_indices.astype(np.int32),
        "start": starts,
        "length": lengths,
        "ids": piece_ids,
    }
    return to_list_array(doc_indices, len(doc_lengths), to_struct_array(fields))


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``capacity``; the last may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian unsigned
    32-bit integers). Null or empty text produces only ``end_id``. Every row is treated as a document, even
    if its id is null or duplicated. Other columns are ignored.
    """
    pieces_udf = make_tokenizer_udf(
        docs.sparkSession,
        tokenizer_path,
        partial(_split_into_pieces, capacity, end_id),
        _PIECES_SCHEMA,
    )
    return docs.select("doc_id", pieces_udf("text").alias("pieces")).select(
        "doc_id", F.inline("pieces")
    )


def _build_slot_runs(plan: list[PackingPattern]) -> np.ndarray:
    """Build a run for each length in each pattern: (length, first sequence, offset, pieces per sequence, first rank)."""
    runs, sequence_id = [], 0
    for contents, repeats in plan:
        offset = 0
        for length, n_pieces in contents:
            runs.append((length, sequence_id, offset, n_pieces, n_pieces * repeats))
            offset += length * n_pieces
        sequence_id += repeats
    table = np.array(sorted(runs), np.int64).reshape(-1, 5).T.copy()
    table[4] = np.cumsum(table[4]) - table[4]
    return table


def _assign_slots(runs: np.ndarray, ranks: np.ndarray) -> pa.Array:
    length, first_sequence, offset, n_pieces, first_rank = runs[
        :, np.searchsorted(runs[4], ranks, "right") - 1
    ]
    repeat_index, slot_index = np.divmod(ranks - first_rank, n_pieces)
    return to_struct_array(
        {
            "sequence_id": first_sequence + repeat_index,
            "offset": offset + slot_index * length,
        }
    )


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` between 1 and ``capacity``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are
    assigned in row-hash order, so the result is independent of partitioning. Duplicate rows each get
    their own slot. Other columns are preserved, unless they share a name with an added column. Empty
    input returns an empty DataFrame. A null or out-of-range length raises `ValueError`.
    """
    wrapped_df = pieces.select(wrap_row(), "length")
    indexed_df = stored(
        wrapped_df.selectExpr(
            "*", "xxhash64(row) AS draw", "monotonically_increasing_id() AS number"
        )
    )

    histogram = np.zeros(capacity + 1, np.int64)
    length_or_zero = F.expr(f"if(length BETWEEN 1 AND {capacity}, length, 0)")
    for length, count in indexed_df.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    broadcast_runs = pieces.sparkSession.sparkContext.broadcast(
        _build_slot_runs(build_packing_plan(histogram))
    )

    @F.arrow_udf("sequence_id long, offset long")
    @in_tasks
    def lookup_slot(ranks: pa.Array) -> pa.Array:
        return _assign_slots(broadcast_runs.value, ranks.to_numpy() - 1)

    ranked_df = with_global_rank(
        indexed_df.drop("row"), ["length", "draw", "number"], "rank", "size"
    )
    slots_df = ranked_df.select("number", lookup_slot("rank").alias("slot")).select(
        "number", "slot.*"
    )
    return unwrap_row(indexed_df.join(slots_df, "number"), "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed `tokenize_into_pieces` output into one row per sequence: ``sequence_id``, ``doc_ids``, ``offsets``, ``ids``."""
    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list((offset, doc_id, ids))) AS parts")
    )
    return grouped_df.selectExpr(
        "sequence_id",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
        "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part)) AS ids",
    )
