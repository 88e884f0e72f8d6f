"""Encode text to token ids and decode it back using byte-level byte-pair encoding (BPE).

The vocabulary is loaded from a ``tokenizers`` file, and the ids match that library's output. The library is
only used to normalise and pre-tokenize non-plain words, since that depends on its Unicode tables. All merges
are applied by `merge_trees`, and each worker caches the words it has encoded. Encoding requires no shuffle.
"""

import json
import re
from functools import lru_cache
from unicodedata import combining

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coverlift.llm.batches import text_udf
from coverlift.llm.frames import unwrap_row, wrap_row
from coverlift.llm.merge_trees import MergeTable, apply_merges
from coverlift.llm.word_memory import (
    SLICE_BYTES,
    WordCache,
    pack_ids,
    supports_word_caching,
    unpack_ids,
)
from coverlift.llm.words import to_utf8_buffer

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), 0x100)
)
# Lowercase Latin and Cyrillic letters. Words made only of these need no normalisation or pre-tokenization.
_PLAIN_LETTERS = "[a-zß-öø-ÿа-я]"
# Approximate input size per pre-tokenizer call, as the library uses over 100 bytes of memory per input byte.
CHARACTERS_PER_SPLIT = 1 << 14
_LOOKAHEAD = 64


class UnsupportedTokenizer(ValueError):
    """Raised when the tokenizer file does not define a plain byte-level BPE tokenizer."""


def _token_to_bytes(spelling: str) -> bytes:
    return spelling.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _find_unsupported_features(config: dict) -> list[str]:
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    token_options = ("lstrip", "rstrip", "single_word", "normalized")
    checks = {
        "a model other than BPE": model["type"] != "BPE",
        "symbols other than bytes": "ByteLevel"
        not in json.dumps(config["pre_tokenizer"]),
        "a decoder other than ByteLevel": decoder["type"] != "ByteLevel",
        "options on added tokens": any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        ),
        **{
            option: model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        },
    }
    return [feature for feature, is_used in checks.items() if is_used]


class BpeCodec:
    """Encoder and decoder for one BPE vocabulary. Truncation, padding and post-processing are never applied."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        if unsupported := _find_unsupported_features(config):
            raise UnsupportedTokenizer(
                f"this tokenizer needs what is not supported: {', '.join(unsupported)}"
            )
        model = config["model"]
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._merges = MergeTable(
            [
                pair.split(" ") if isinstance(pair, str) else pair
                for pair in model["merges"]
            ],
            vocab,
        )
        alphabet = [
            chr(code_point)
            for code_point in sorted(_UNICODE_TO_BYTE, key=_UNICODE_TO_BYTE.get)
        ]
        if any(
            char + ending not in vocab for char in alphabet for ending in ("", suffix)
        ):
            raise UnsupportedTokenizer(
                "this vocabulary does not have a token for every byte"
            )
        self._inner, self._final = (
            np.int32([vocab[char + ending] for char in alphabet])
            for ending in ("", suffix)
        )

        self._memory = WordCache(self._word_ids)
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        probe = " " + "".join(
            re.findall(_PLAIN_LETTERS, "".join(map(chr, range(0x500))))
        )
        self._drops_blank = self._split(probe) == [probe[1:].encode()]
        if not (
            supports_word_caching(tokenizer)
            and (self._drops_blank or self._split(probe) == [probe.encode()])
        ):
            raise UnsupportedTokenizer(
                "this tokenizer does not split texts into words at their blanks"
            )

        # Without a decoder, tokens are output as they appear in the vocabulary, separated by spaces.
        to_bytes, self._separator = (
            (_token_to_bytes, b"") if config["decoder"] else (str.encode, b" ")
        )
        tokens_by_id = {
            id_: to_bytes(token)
            for token, id_ in vocab.items()
            if token not in self._added
        }
        tokens_by_id |= {id_: token.encode() for token, id_ in self._added.items()}
        self._tokens = pa.array(
            [tokens_by_id.get(id_) for id_ in range(max(tokens_by_id) + 2)], pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token ids, packed as little-endian unsigned 32-bit integers."""
        segments, segment_bounds = self._around_added_tokens(texts)
        ids, offsets = self._memory.encode(segments)
        return pack_ids(ids, offsets[segment_bounds]).cast(pa.binary())

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of ids to text, keeping special tokens and skipping out-of-vocabulary ids."""
        ids, offsets = unpack_ids(packed_ids.cast(pa.large_binary()))
        tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        offsets = offsets - np.searchsorted(np.flatnonzero(tokens.is_null()), offsets)
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens.drop_null()), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _around_added_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts before and after each added token, returning the segments and each text's segment offsets."""
        pattern = "|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
        if not pattern or not pc.match_substring_regex(texts, pattern).true_count:
            return texts, np.arange(len(texts) + 1)
        segments = pa.array(
            [re.split(f"({pattern})", text) for text in texts.to_pylist()]
        )
        return segments.flatten(), segments.offsets.to_numpy()

    def _split(self, word: str) -> list[bytes]:
        return [
            _token_to_bytes(piece)
            for piece, _ in self._pre_tokenize(self._normalise(word))
        ]

    def _split_in_parts(self, word: str) -> list[bytes]:
        """Apply `_split` in chunks to a string of any length without spaces, such as Chinese text or encoded data."""
        pieces, pending, start = [], [], 0
        while start < len(word):
            start, chunk_pieces, is_continued = self._next_part(word, start)
            if pending and len(chunk_pieces) > is_continued:
                chunk_pieces[0], pending = b"".join([*pending, chunk_pieces[0]]), []
            if is_continued:
                pending.append(chunk_pieces.pop())
            pieces += chunk_pieces
        return pieces

    def _next_part(self, word: str, start: int) -> tuple[int, list[bytes], bool]:
        """Return the end of the chunk at ``start``, its pieces, and whether the last one continues in the next chunk.

        A boundary is safe if pre-tokenizing the chunk together with the lookahead gives the same pieces as
        pre-tokenizing them separately, or only merges the two pieces on either side of the boundary.
        """
        end = initial_end = start + CHARACTERS_PER_SPLIT
        while end < len(word):
            if not combining(word[end]):
                lookahead = word[end : end + _LOOKAHEAD]
                left, right, combined = map(
                    self._split,
                    (word[start:end], lookahead, word[start:end] + lookahead),
                )
                if combined == left + right:
                    return end, left, False
                if (
                    left
                    and right
                    and combined == [*left[:-1], left[-1] + right[0], *right[1:]]
                ):
                    return end, left, True
            end += 1 + (end - initial_end) // 4
        return end, self._split(word[start:]), False

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Encode distinct words to packed token ids. Each word may include a space or punctuation."""
        is_plain = pc.match_substring_regex(words, f"^ ?{_PLAIN_LETTERS}+$").to_numpy(
            zero_copy_only=False
        )
        is_added = pc.is_in(words, pa.array(list(self._added), words.type)).to_numpy(
            zero_copy_only=False
        )
        plain_idx, other_idx, added_idx = map(
            np.flatnonzero, (is_plain & ~is_added, ~is_plain & ~is_added, is_added)
        )
        plain_words = pc.ascii_ltrim(
            words.take(plain_idx), " " if self._drops_blank else ""
        ).view(pa.large_binary())
        pieces = pa.array(
            map(self._split_in_parts, words.take(other_idx).to_pylist()),
            pa.list_(pa.large_binary()),
        )

        data, offsets = to_utf8_buffer(
            pa.concat_arrays([plain_words, pieces.flatten()]).view(pa.large_string())
        )
        symbols = self._inner[data]
        symbols[offsets[1:] - 1] = self._final[data[offsets[1:] - 1]]
        ids, offsets = apply_merges(symbols, offsets, self._merges)

        word_starts = offsets[
            np.append(
                np.arange(len(plain_idx)),
                len(plain_idx) + pieces.offsets.to_numpy()[:-1],
            )
        ]
        added_ids = np.array(
            [self._added[token] for token in words.take(added_idx).to_pylist()],
            ids.dtype,
        )
        packed_ids = pack_ids(
            np.append(ids, added_ids),
            np.append(word_starts, len(ids) + np.arange(len(added_idx) + 1)),
        )
        return packed_ids.take(
            np.argsort(np.concatenate([plain_idx, other_idx, added_idx]), kind="stable")
        )


# Python workers are reused across tasks, so cache the parsed vocabulary per worker.
@lru_cache(maxsize=1)
def _codec(definition: str) -> BpeCodec:
    return BpeCodec(definition)


def _apply_codec(
    method, df: DataFrame, tokenizer_path: str, column: str, return_type: str
) -> Column:
    """Apply a codec method to ``column``.

    The tokenizer file is read and validated on the driver and then broadcast, so executors need no local copy.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition_bc = df.sparkSession.sparkContext.broadcast(
            definition := file.read()
        )
    _codec(definition)
    return text_udf(
        lambda values: method(_codec(definition_bc.value), values),
        return_type,
        SLICE_BYTES,
    )(column)


def with_token_ids(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``ids``, the token ids of ``text`` packed as little-endian unsigned 32-bit integers, and ``n_tokens``.

    No special tokens are inserted, but any that appear literally in the text are encoded to their ids. Null and
    empty texts have no tokens. Long texts and words are encoded in chunks and never truncated. The output
    depends only on each row's text, so duplicate rows get identical results and empty input gives empty output.
    Other columns are preserved unless their names clash with the added ones. Raises `UnsupportedTokenizer` if
    the tokenizer is not plain byte-level BPE.
    """
    encoded_df = docs.select(
        wrap_row(),
        _apply_codec(BpeCodec.encode, docs, tokenizer_path, "text", "binary").alias(
            "ids"
        ),
    )
    return unwrap_row(
        encoded_df.withColumn("n_tokens", F.expr("length(ids) div 4")),
        "ids",
        "n_tokens",
    )


def with_decoded_text(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text decoded from the ``ids`` of `with_token_ids`. Null ``ids`` give an empty string.

    The round trip is lossless only if the tokenizer neither normalises text nor drops whitespace. Invalid UTF-8
    bytes are replaced with U+FFFD. Other columns are preserved unless their names clash with the added one.
    """
    decoded_col = _apply_codec(
        BpeCodec.decode, df, tokenizer_path, "ids", "string"
    ).alias("decoded")
    return unwrap_row(df.select(wrap_row(), decoded_col), "decoded")
