"""Encode full texts to token ids using any tokenizer file supported by the ``tokenizers`` library.

Where `word_memory` caching applies, each distinct word is encoded only once. The library needs over 100 bytes
of memory per input byte, so long spans without whitespace are routed to `byte_pairs`, which produces the same
ids in chunks. Such spans are passed to the library whole only if the tokenizer is not plain byte-level BPE.
"""

import os
from array import array
from collections.abc import Callable
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from coverlift.llm.batches import text_udf
from coverlift.llm.byte_pairs import BpeCodec, UnsupportedTokenizer
from coverlift.llm.word_memory import (
    ID_BYTES,
    SLICE_BYTES,
    WordCache,
    supports_word_caching,
    unpack_ids,
)

# Input size limits per tokenizer call. They bound memory usage and do not affect the resulting ids.
WORDS_PER_CALL, CHARACTERS_PER_CALL = 256, 1 << 17


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts without special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = WordCache(
            lambda words: self._word_ids(words.to_numpy(zero_copy_only=False))
        )
        self.by_words = supports_word_caching(self._tokenizer)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                id_
                for token, id_ in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text in it."""
        if not self.by_words:
            return unpack_ids(
                pa.array(map(self._ids, texts.to_pylist()), pa.large_binary())
            )
        return self._memory.encode(texts)

    @cached_property
    def _codec(self) -> BpeCodec | None:
        try:
            return BpeCodec(self._definition)
        except UnsupportedTokenizer:
            return None

    def _ids(self, text: str) -> bytes:
        if len(text) > CHARACTERS_PER_CALL and self._codec:
            return self._codec.encode(pa.array([text]))[0].as_py()
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _word_ids(self, words: np.ndarray) -> pa.Array:
        """Encode words in batches where end-of-word tokens mark their boundaries, and individually otherwise."""
        encoded = np.full(len(words), None)
        if self._ends_word.any():
            max_word_length = CHARACTERS_PER_CALL // WORDS_PER_CALL
            batchable = np.flatnonzero(
                [
                    len(word) <= max_word_length
                    and word[0] <= " "
                    and word[1:].isalpha()
                    for word in words
                ]
            )
            for batch in np.array_split(
                batchable, len(batchable) // WORDS_PER_CALL + 1
            ):
                (encoding,) = self._tokenizer.encode_batch_fast(
                    [" ".join(words[batch])], add_special_tokens=False
                )
                ids = np.array(encoding.ids, np.uint32)
                packed, end_offsets = (
                    ids.tobytes(),
                    (np.flatnonzero(self._ends_word[ids]) + 1) * ID_BYTES,
                )
                if len(end_offsets) == len(batch):
                    encoded[batch] = np.array(
                        [
                            packed[start:end]
                            for start, end in pairwise([0, *end_offsets.tolist()])
                        ],
                        object,
                    )
        for i in np.flatnonzero(np.equal(encoded, None)):
            encoded[i] = self._ids(words[i])
        return pa.array(encoded, pa.large_binary())


# Python workers are reused, so the encoder and its word cache persist across tasks.
@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def make_tokenizer_udf(
    spark: SparkSession,
    tokenizer_path: str,
    shape: Callable[[np.ndarray, np.ndarray], pa.Array],
    returns: str,
) -> Callable[..., Column]:
    """Build a UDF that tokenizes texts and calls ``shape`` with the token ids and per-text offsets.

    The tokenizer file is read on the driver and broadcast, so executors need no local copy. Its size scales with the vocabulary.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    return text_udf(
        lambda texts: shape(*_get_encoder(definition.value).encode(texts)),
        returns,
        SLICE_BYTES,
    )
