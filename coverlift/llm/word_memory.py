"""Word-level tokenization with a cache of previously encoded words.

Most tokenizers start by splitting the text into words. For those, each distinct word is encoded once
and cached, which produces the same ids many times faster than encoding each text in full.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from coverlift.llm.words import to_utf8_buffer

ID_BYTES = 4
SLICE_BYTES = 2 << 20
REMEMBERED_WORDS = 500_000
REMEMBERED_BYTES = 32 << 20


def _byte_mask(byte_values) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_WHITESPACE = _byte_mask(b" \t\n\r")
# Control characters, space, and the UTF-8 lead bytes of all other Unicode whitespace.
_MAY_BE_WHITESPACE = _byte_mask([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = _byte_mask([*range(0x41, 0x5B), *range(0x61, 0x7B)])
_IS_PUNCTUATION = _byte_mask(b'.,;:!?")#$%&*')
# Word caching is disabled unless the tokenizer splits this text identically as a whole and word by word.
_PROBE_TEXT = 'It\'s one of  the 1,200 000 (or so).\n\nÉté:\t"ok" \n    in the end .\r\nNew York!\n- 中文 x; '


def split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words, and return it with the offsets that delimit each text.

    Each word includes one preceding whitespace character. Punctuation after a letter starts a new word.
    """
    data, offsets = to_utf8_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[1:-1] < 0x40) + 1
    is_boundary[candidates] = (
        _IS_WHITESPACE[data[candidates]] & ~_MAY_BE_WHITESPACE[data[candidates + 1]]
        | _IS_PUNCTUATION[data[candidates]] & _IS_LETTER[data[candidates - 1]]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Pack the ids between consecutive ``offsets`` into binary values of little-endian unsigned 32-bit integers."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * ID_BYTES),
        pa.py_buffer(np.ascontiguousarray(ids, "<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_ids(packed: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of `pack_ids` into ids and offsets."""
    data, offsets = to_utf8_buffer(packed.view(pa.large_string()))
    return data.view(np.uint32), offsets // ID_BYTES


def supports_word_caching(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer handles words from `split_into_words` identically in isolation and in context."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    added_tokens_intact = len(
        split_into_words(
            pa.array([token.content for token in added_tokens], pa.string())
        )[0]
    ) == len(added_tokens)
    if (
        pre_tokenizer is None
        or not added_tokens_intact
        or any(token.lstrip or token.rstrip for token in added_tokens)
    ):
        return False

    def pre_tokenize(text):
        normalized = normalizer.normalize_str(text) if normalizer else text
        return [part for part, _ in pre_tokenizer.pre_tokenize_str(normalized)]

    return pre_tokenize(_PROBE_TEXT) == [
        part
        for word in split_into_words(pa.array([_PROBE_TEXT]))[0]
        for part in pre_tokenize(word.as_py())
    ]


class WordCache:
    """Encodes texts word by word, calling ``encode_words`` to get the packed ids for cache misses."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array]):
        self._word_ids = encode_words
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text in it."""
        words, text_offsets = split_into_words(texts)
        dict_array = words.dictionary_encode()
        encoded, row_indices = self._look_up(dict_array.dictionary)
        ids, word_offsets = unpack_ids(
            encoded.take(row_indices).take(dict_array.indices)
        )
        return ids, word_offsets[text_offsets]

    def _look_up(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the cached ids followed by the newly encoded ids, and the row index of each of the distinct ``words``."""
        match_indices = pc.index_in(self._known_words, words)
        row_indices = np.full(len(words), -1)
        row_indices[match_indices.drop_null().to_numpy()] = np.flatnonzero(
            match_indices.is_valid()
        )
        misses = np.flatnonzero(row_indices < 0)
        row_indices[misses] = len(self._known_words) + np.arange(len(misses))
        encoded = pa.concat_arrays(
            [self._known_ids, self._word_ids(words.take(misses))]
        )
        # Frequent words appear early, so a full cache stops growing instead of evicting entries.
        if (
            len(self._known_words) < REMEMBERED_WORDS
            and encoded.nbytes < REMEMBERED_BYTES
        ):
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, words.take(misses)]),
                encoded,
            )
        return encoded, row_indices
