"""Test encoding, token counts and sequence packing against the reference tokenizer applied to whole texts."""

import math
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from coverlift.llm import patterns, tokenizing
from coverlift.llm.packing import pack_pieces, assemble_sequences, tokenize_into_pieces
from coverlift.llm.token_counts import (
    truncation_stats,
    length_histogram,
    length_quantiles,
)
from coverlift.llm.tokenizing import Encoder, get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

WORD_BPE = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\r\t.,!)'\"1  ́\u0085ΣİǅÉ中😀\x00\x1c",
    " ",
    " ",
    "ab",
    "The",
    "s",
    "<|endoftext|>",
]


@cache
def tools(name):
    path = get_tokenizer_path(name)
    return Tokenizer.from_file(path), Encoder(Path(path).read_text(encoding="utf-8"))


def encode_token_ids(text, name=WORD_BPE):
    return tools(name)[0].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=5)
)
def test_per_word_encoding_matches_whole_text_encoding(name, texts):
    encoder = tools(name)[1]
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert encoder.by_words
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encode_token_ids(text, name) for text in texts
    ]


def test_encodes_whole_texts_when_tokenizer_does_not_split_punctuation():
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "end.": 1}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    assert Encoder(tokenizer.to_str()).encode(pa.array(["the end."]))[0].tolist() == [
        0,
        1,
    ]


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_long_texts_without_whitespace_are_encoded_in_bounded_chunks(
    chance, monkeypatch, name
):
    monkeypatch.setattr(tokenizing, "CHARACTERS_PER_CALL", 2048)
    encoder = tools(name)[1]
    monkeypatch.setattr(
        encoder, "_tokenizer", tokenizer_spy := Mock(wraps=encoder._tokenizer)
    )
    alphabets = [
        "今天的气很好，。",
        "acgt",
        "aZ09+/=",
        ["Ab", "'s", "É", "😀", "<|endoftext|>"],
    ]
    unspaced_texts = [
        "".join(chance.choices(alphabet, k=20_000)) for alphabet in alphabets
    ]
    long_words = " ".join("".join(chance.choices("acgt", k=1500)) for _ in range(20))
    texts = [
        *unspaced_texts,
        f"It says {unspaced_texts[1]}, and\n{unspaced_texts[0]} too.",
        long_words,
    ]

    ids, offsets = encoder.encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encode_token_ids(text, name) for text in texts
    ]
    assert (
        max(len("".join(call.args[0])) for call in tokenizer_spy.method_calls) <= 2048
    )


def test_encodes_long_word_with_incomplete_byte_vocabulary(monkeypatch):
    monkeypatch.setattr(tokenizing, "CHARACTERS_PER_CALL", 16)
    tokenizer = Tokenizer(models.BPE({"a": 0, "b": 1, "ab": 2}, [("a", "b")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    assert Encoder(tokenizer.to_str()).encode(pa.array(["ab" * 50 + "a"]))[
        0
    ].tolist() == [2] * 50 + [0]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    texts = [generate_text(rng, int(rng.lognormvariate(2.5, 1))) for _ in range(600)]
    rows = list(enumerate([*texts, "a " * 127, "a " * 128, generate_text(rng, 30_000)]))
    return rows + rows[:1] * 100 + [(None, text) for text in EDGE_CASE_TEXTS]


def test_histogram_quantiles_and_truncation_stats_match_numpy(spark, rows, as_if_large):
    lengths = np.array([len(encode_token_ids(text)) for _, text in rows])
    histogram_df = length_histogram(
        documents(spark, rows), get_tokenizer_path(WORD_BPE)
    )
    assert sorted(histogram_df.collect()) == [
        (
            n,
            sum(lengths == n),
            sum(lengths >= n),
            sum(lengths[lengths >= n]),
            np.mean(lengths <= n),
        )
        + (np.minimum(lengths, n).sum(), len(lengths), lengths.sum())
        for n in np.unique(lengths)
    ]
    probabilities = [0.0, 0.25, 0.5, 0.99, 1.0]
    limits = [0, 1, 127, 1000, 10**9]
    assert dict(length_quantiles(histogram_df, probabilities).collect()) == {
        p: np.quantile(lengths, p, method="inverted_cdf") for p in probabilities
    }
    assert sorted(truncation_stats(histogram_df, limits).collect()) == [
        (
            n,
            sum(lengths > n),
            np.maximum(lengths - n, 0).sum(),
            np.minimum(lengths, n).sum(),
        )
        for n in limits
    ]


def test_packs_each_piece_once_contiguously_with_little_padding(
    spark, rows, as_if_large
):
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), get_tokenizer_path(WORD_BPE), 128),
        128,
    )
    pieces = packed_df.orderBy("offset").collect()
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*encode_token_ids(text), 1], "<u4")
        expected.update(
            (doc_id, start // 128, start, ids[start : start + 128].tobytes())
            for start in range(0, len(ids), 128)
        )
    assert (
        Counter((row.doc_id, row.piece, row.start, bytes(row.ids)) for row in pieces)
        == expected
    )

    sequences = defaultdict(bytes)
    for row in pieces:
        assert (
            4 * row.offset == len(sequences[row.sequence_id])
            and row.offset + row.length <= 128
        )
        sequences[row.sequence_id] += row.ids
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
        == sequences
    )
    assert len(sequences) <= math.ceil(sum(row.length for row in pieces) / 128) + 1


def test_packing_is_independent_of_partitioning_and_preserves_columns(spark):
    pieces_df = with_conflicting_columns(
        spark.range(300).selectExpr("id", "id % 9 + 1 AS length")
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert row_multiset(packed_df.drop("sequence_id", "offset")) == row_multiset(
        pieces_df
    )
    assert row_multiset(pack_pieces(pieces_df.repartition(3), 10)) == row_multiset(
        packed_df
    )
    with pytest.raises(ValueError, match="length"):
        pack_pieces(pieces_df, 8)


def test_empty_corpus_returns_empty_histogram_and_no_pieces(spark):
    docs = documents(spark, [])
    path = get_tokenizer_path(WORD_BPE)
    assert (
        length_histogram(docs, path).isEmpty()
        and pack_pieces(tokenize_into_pieces(docs, path)).isEmpty()
    )


def test_least_squares_finds_optimal_packing_that_best_fit_misses():
    histogram = np.bincount(
        [51, 26, 23] * 6000 + [27, 27, 23, 23] * 3000, minlength=101
    )
    assert (
        sum(
            pattern.repeats
            for pattern in patterns.pack_best_fit_decreasing(histogram.tolist())
        )
        == 11_000
    )
    assert (
        sum(pattern.repeats for pattern in patterns.build_packing_plan(histogram))
        == 9_000
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=25)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**11]), min_size=1, max_size=40))
def test_packing_plan_covers_histogram_exactly(counts):
    packed_counts = [0] * len(counts)
    for contents, repeats in patterns.build_packing_plan(np.array([0, *counts])):
        assert repeats > 0 and sum(
            length * n_pieces for length, n_pieces in contents
        ) <= len(counts)
        for length, n_pieces in contents:
            packed_counts[length - 1] += n_pieces * repeats
    assert packed_counts == counts
