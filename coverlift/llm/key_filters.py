"""A Bloom filter over hashed keys, built with Spark and queried with NumPy.

It uses two bytes per key, has no false negatives, and has a false positive rate of about 1 in 200. The upper
half of a key selects a 64-bit word, and the lower half selects four bits within that word.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_BITS = 48
KEYS_PER_WORD = 4
_HALF_KEY_BITS = KEY_BITS // 2
_SHIFTS = range(0, _HALF_KEY_BITS, 6)


def build_bloom_filter(keys: DataFrame, key_count: int) -> np.ndarray:
    """Build a Bloom filter from the ``key_count`` values in the ``key`` column, which are `KEY_BITS`-bit hashes."""
    bloom_filter = np.zeros(key_count // KEYS_PER_WORD + 1, np.int64)
    word_expr = f"int(shiftright(shiftright(key, {_HALF_KEY_BITS}) * {len(bloom_filter)}, {_HALF_KEY_BITS})) AS word"
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _SHIFTS
    )
    word_masks = (
        keys.groupBy(F.expr(word_expr))
        .agg(F.expr(f"bit_or({mask_expr}) AS bits"))
        .toArrow()
    )
    bloom_filter[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return bloom_filter


def might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ``keys`` that may be in the filter."""
    bitmasks = np.zeros_like(keys)
    for shift in _SHIFTS:
        bitmasks |= 1 << (keys >> shift & 63)
    return (
        bloom_filter[(keys >> _HALF_KEY_BITS) * len(bloom_filter) >> _HALF_KEY_BITS]
        & bitmasks
        == bitmasks
    )
