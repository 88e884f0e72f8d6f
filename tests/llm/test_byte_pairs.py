import json
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coverlift.llm import byte_pairs, merge_trees
from coverlift.llm.byte_pairs import BpeCodec, with_decoded_text, with_token_ids
from coverlift.llm.merge_trees import MergeTable, apply_merges
from coverlift.llm.tokenizing import get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, row_multiset, documents, generate_text

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_STRINGS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    "é",
    "İ",
    "ΟΣ",
    "가",
]
EDGE_CASE_STRINGS += [*" \n\t\r\x85\xa0 \x1c.,!\"'<1aZяß̸", "  ", "the"]


@cache
def codec_and_library(name):
    return BpeCodec(
        Path(get_tokenizer_path(name)).read_text("utf-8")
    ), Tokenizer.from_file(get_tokenizer_path(name))


def assert_matches_library(name, texts):
    codec, reference = codec_and_library(name)
    expected = [
        encoding.ids
        for encoding in reference.encode_batch_fast(texts, add_special_tokens=False)
    ]
    packed = codec.encode(pa.array(texts, pa.string()))
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in packed.to_pylist()
    ] == expected
    assert codec.decode(packed).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize("stretch", [1, 2, 7, 31, merge_trees.STRETCH])
@pytest.mark.parametrize("words_in_step", [1, 10**9])
def test_merge_trees_match_naive_bpe(chance, monkeypatch, words_in_step, stretch):
    monkeypatch.setattr(merge_trees, "MIN_WORDS_IN_STEP", words_in_step)
    monkeypatch.setattr(merge_trees, "STRETCH", stretch)
    tokens, pairs = ["a", "b"], []
    while len(pairs) < 25:
        pair = tuple(chance.choices(tokens[:8], k=2))
        if pair not in pairs:
            pairs.append(pair)
            tokens = list(dict.fromkeys([*tokens, "".join(pair)]))
    # Shuffle so that a merge can produce a pair with a lower rank than its own.
    chance.shuffle(pairs)

    def naive_bpe(parts):
        while candidates := [
            (pairs.index(pair), pos)
            for pos, pair in enumerate(pairwise(parts))
            if pair in pairs
        ]:
            pos = min(candidates)[1]
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts

    words = [
        chance.choices("ab", k=size) for size in [*range(70), *range(18), 128, 300] * 3
    ]
    words += [
        list(prefix + unit * 60)
        for prefix in ("", "a", "b", "bb")
        for unit in ("a", "b", "ab", "aab")
    ]
    merges = MergeTable(pairs, {token: id_ for id_, token in enumerate(tokens)})
    ids, offsets = apply_merges(
        np.array(list(map(tokens.index, sum(words, [])))),
        np.cumsum([0, *map(len, words)]),
        merges,
    )
    assert [
        [tokens[id_] for id_ in ids[start:end]] for start, end in pairwise(offsets)
    ] == list(map(naive_bpe, words))


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=3), max_size=20
        ).map("".join),
        max_size=5,
    )
)
def test_encode_and_decode_match_tokenizers_library(name, texts):
    assert_matches_library(name, texts)


@pytest.mark.parametrize("name", VOCABULARIES)
@pytest.mark.parametrize("characters", [1, 2, 5, 40])
def test_chunk_boundaries_do_not_change_tokens(chance, monkeypatch, name, characters):
    monkeypatch.setattr(byte_pairs, "CHARACTERS_PER_SPLIT", characters)
    fragments = [
        *EDGE_CASE_STRINGS,
        *"今天，。9/\u1100\u1161\u11a8\u0301\u0323",
        "'re",
        "WORD" * 20,
        " " * 70,
        "\u0301" * 70,
    ]
    assert_matches_library(
        name, ["".join(chance.choices(fragments, k=size)) for size in range(120)]
    )


@pytest.mark.parametrize("name", VOCABULARIES)
def test_long_inputs_and_unicode_ranges_match_library(chance, name):
    unicode_text = "".join(
        f"{chr(code_point)}a "
        for code_point in [*range(0xD800), *range(0x1F000, 0x1FB00)]
    )
    long_word = "".join(chance.choices("thean", k=70_000))
    assert_matches_library(
        name,
        [
            unicode_text,
            long_word,
            "=" * 5000,
            *(generate_text(chance, 9000, lang) for lang in ("bb", "cc")),
        ],
    )


@pytest.mark.parametrize("name", VOCABULARIES)
def test_tree_width_is_bounded_for_long_words_even_when_prefix_shifts_tokens(
    chance, monkeypatch, name
):
    original_plant, widths = merge_trees._plant, set()

    def spy_plant(symbols, merges):
        widths.add(symbols.shape[1])
        return original_plant(symbols, merges)

    monkeypatch.setattr(merge_trees, "_plant", spy_plant)
    letter_runs = [
        prefix + unit * 9000
        for prefix in ("", "b")
        for unit in ("a", "ha", "lol", "я", "中文")
    ]
    punctuation_runs = [
        "+" + "=" * 30_000,
        "".join(chance.choices("=-", [50, 1], k=30_000)),
    ]
    assert_matches_library(
        name,
        [*letter_runs, *punctuation_runs, "".join(chance.choices("acgt", k=200_000))],
    )
    assert max(widths) <= 4 * (merge_trees.STRETCH + 1)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_decoding_arbitrary_ids_matches_library(chance, name):
    codec, reference = codec_and_library(name)
    id_lists = [
        [chance.randrange(chance.choice([256, 60_000, 2**32])) for _ in range(size)]
        for size in range(60)
    ]
    packed = pa.array([np.array(ids, "<u4").tobytes() for ids in id_lists])
    assert codec.decode(packed).to_pylist() == reference.decode_batch(
        id_lists, skip_special_tokens=False
    )


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(Path(get_tokenizer_path(VOCABULARIES[1])).read_text("utf-8"))
    with pytest.raises(ValueError, match="dropout"):
        BpeCodec(json.dumps(config | {"model": config["model"] | {"dropout": 0.1}}))
    with pytest.raises(ValueError, match="blanks"):
        BpeCodec(
            json.dumps(
                config
                | {"pre_tokenizer": config["pre_tokenizer"] | {"use_regex": False}}
            )
        )


def test_lossless_vocabulary_round_trips_text_and_preserves_columns(spark, chance):
    path = get_tokenizer_path(VOCABULARIES[1])
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_STRINGS,
        generate_text(chance, 400_000, "bb"),
    ]
    docs = documents(spark, [(None, text) for text in texts])
    decoded_df = with_decoded_text(with_token_ids(docs, path), path)
    valid_df = decoded_df.where(
        "decoded = coalesce(text, '') AND 4 * n_tokens = length(ids)"
    )
    assert row_multiset(valid_df.drop("ids", "n_tokens", "decoded")) == row_multiset(
        docs.drop("ids", "n_tokens", "decoded")
    )
    assert with_decoded_text(with_token_ids(docs.limit(0), path), path).isEmpty()
    assert with_decoded_text(
        spark.sql("SELECT binary(NULL) AS ids"), path
    ).collect() == [(None, "")]
