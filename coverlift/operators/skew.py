"""Joins that handle data skew by salting.

An employer's holding or a group agreement can account for a large part of a table. Adaptive query
execution (AQE) splits a skewed partition only when both join sides come directly from a shuffle,
which is not the case when one side is aggregated on the join key. Skewed keys are therefore detected
in a sample and salted. The sample affects only partitioning, never the join result.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10
# A key is skewed when it has at least this fraction of an average shuffle partition's rows.
SKEW_PARTITION_FRACTION = 0.5
# Any key beyond this limit holds under 0.01% of the rows and is left to AQE.
MAX_SKEWED_KEYS = 10_000
# A skewed key gets this many salts for each partition's worth of rows it has.
SALTS_PER_PARTITION = 16
MAX_BROADCAST_ROWS = 500_000
MAX_LISTED_KEYS = 1_000
KEYS_PER_BLOOM_WORD = 4
MAX_BLOOM_WORDS = 1_000_000

# Maps the hash of each skewed key to its number of salts.
SkewedKeys = Mapping[int, int]


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _key_hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def find_skewed_keys_per_join(
    df: DataFrame, key_sets: Sequence[Sequence[str]], num_partitions: int | None = None
) -> list[SkewedKeys]:
    """Like `find_skewed_keys`, but for several sets of join keys in a single pass over ``df``."""
    counts = (
        df.sample(SAMPLE_FRACTION, seed=0)
        .selectExpr(
            f"posexplode(array({', '.join(map(_key_hash_expr, key_sets))})) AS (join_no, fingerprint)"
        )
        .groupingSets(
            [["join_no", "fingerprint"], ["join_no"]], "join_no", "fingerprint"
        )
        .count()
        .where(f"count >= {MIN_SAMPLED_ROWS}")
        .orderBy(F.desc("count"))
        .limit((MAX_SKEWED_KEYS + 1) * len(key_sets))
    )
    counts_by_join = [{} for _ in key_sets]
    for join_no, key_hash, count in counts.collect():
        counts_by_join[join_no][key_hash] = count

    def compute_salt_counts(key_counts: dict) -> SkewedKeys:
        rows_per_partition = key_counts.pop(None, 0) / (
            num_partitions or _get_shuffle_partitions(df)
        )
        return {
            key_hash: math.ceil(SALTS_PER_PARTITION * count / rows_per_partition)
            for key_hash, count in key_counts.items()
            if count >= SKEW_PARTITION_FRACTION * rows_per_partition
        }

    return list(map(compute_salt_counts, counts_by_join))


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> SkewedKeys:
    """Sample ``df`` to find the keys frequent enough to overload a single task.

    Pass ``num_partitions`` when the shuffle's partition count differs from the session's.
    """
    return find_skewed_keys_per_join(df, [keys], num_partitions)[0]


def split_by_skew(
    df: DataFrame, keys: Sequence[str], spread_by: str, num_partitions: int
) -> list[DataFrame]:
    """Split ``df`` into one or two DataFrames with disjoint keys that can be aggregated independently.

    Non-skewed keys are hash partitioned into ``num_partitions`` and need no further shuffle. Skewed keys form a
    second DataFrame, spread over as many partitions as they fill, so only their partial aggregates are reshuffled.
    """
    skewed_keys = find_skewed_keys(df, keys, num_partitions)
    if not skewed_keys:
        return [df.repartition(num_partitions, *keys)]
    is_skewed = F.expr(_key_hash_expr(keys)).isin(list(skewed_keys))
    num_skewed_partitions = math.ceil(sum(skewed_keys.values()) / SALTS_PER_PARTITION)
    return [
        df.where(~is_skewed).repartition(num_partitions, *keys),
        df.where(is_skewed).repartition(num_skewed_partitions, spread_by),
    ]


def _salt_count_expr(keys: Sequence[str], crowded: SkewedKeys) -> str:
    """Build the SQL for a key's salt count, rounded up to a power of 4 to keep the CASE branches few."""
    tiers = defaultdict(list)
    for key_hash, num_salts in crowded.items():
        tiers[4 ** math.ceil(math.log(num_salts, 4))].append(f"{key_hash}L")
    hash_expr = _key_hash_expr(keys)
    cases = (
        f"WHEN {hash_expr} IN ({', '.join(hashes)}) THEN {num_salts}"
        for num_salts, hashes in tiers.items()
    )
    return f"CASE {' '.join(cases)} ELSE 1 END"


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    if any(dict(left.dtypes)[key] != dict(right.dtypes)[key] for key in keys):
        raise TypeError(
            f"join keys {list(keys)} must have the same types on both sides"
        )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: str,
    crowded: SkewedKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with few rows per key, salting skewed keys to spread them over tasks.

    Args:
        keys: The join keys, which must have the same types on both sides.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        spread_by: A column of ``df`` that varies within a key. The salt hashes it with the input
            partition ID, so exact duplicates are spread too and a retried task assigns the same salts.
        crowded: Precomputed skewed keys from `find_skewed_keys`, for callers that can derive them
            from a cheaper source than ``df``.
    """
    _require_same_types(df, lookup_df, keys)
    if crowded is None:
        crowded = find_skewed_keys(df, keys)
    if not crowded:
        return df.join(lookup_df, list(keys), how)

    num_salts = _salt_count_expr(keys, crowded)
    salted = df.selectExpr(
        "*", f"pmod(hash({spread_by}, spark_partition_id()), {num_salts}) AS _salt"
    )
    replicated = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def salted_inner_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: tuple[str, str]
) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on either or both sides.

    Each side salts its own skewed keys and is replicated across the other side's salts, so every matching
    pair is joined under exactly one salt combination. ``spread_by`` names a column of each
    side that varies within a key. The ``keys`` must have the same types on both sides.
    """
    _require_same_types(left, right, keys)
    skew_by_side = find_skewed_keys(left, keys), find_skewed_keys(right, keys)
    # Salt counts multiply across sides, so a key skewed on both needs only the square root of each.
    skewed_on_both = skew_by_side[0].keys() & skew_by_side[1].keys()
    sides, join_keys = [left, right], list(keys)
    for i, skewed_keys in enumerate(skew_by_side):
        if skewed_keys:
            num_salts = _salt_count_expr(
                keys,
                {
                    key: math.isqrt(n) if key in skewed_on_both else n
                    for key, n in skewed_keys.items()
                },
            )
            sides[i] = sides[i].selectExpr(
                "*", f"pmod(hash({spread_by[i]}), {num_salts}) AS _salt{i}"
            )
            sides[1 - i] = sides[1 - i].selectExpr(
                "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt{i}"
            )
            join_keys.append(f"_salt{i}")
    return sides[0].join(sides[1], join_keys).drop("_salt0", "_salt1")


def broadcast_join_if_small(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, spread_by: str
) -> DataFrame:
    """Broadcast join a narrow lookup table if its row count allows; otherwise use `salted_lookup_join`."""
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_lookup_join(df, lookup_df, keys, how, spread_by)


def _apply_bloom_filter(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Filter ``df`` to ``keys`` with a broadcast Bloom filter of 64-bit words. May keep a few false positives."""
    hash_expr = _key_hash_expr(keys.columns)
    word_index = f"pmod(shiftright({hash_expr}, 18), {min(key_count // KEYS_PER_BLOOM_WORD + 1, MAX_BLOOM_WORDS)})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return df.join(
        F.broadcast(bloom_filter),
        F.expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0"),
        "left_semi",
    )


def filter_by_keys(
    df: DataFrame, keys: DataFrame, spread_by: str, crowded: SkewedKeys | None = None
) -> DataFrame:
    """Keep the rows of ``df`` that match ``keys``, a single-column DataFrame of distinct values.

    A small key set becomes a pushed-down IN predicate, enabling data skipping on a table sorted by the key.
    If there are too many keys to broadcast, a Bloom filter reduces the rows shuffled for the exact join.
    Passing the skewed keys of ``df`` as ``crowded`` saves that join a sampling pass.
    """
    (column,) = keys.columns
    key_count = keys.count()
    keys = keys.where(f"{column} IS NOT NULL")
    if key_count <= MAX_LISTED_KEYS:
        return df.where(F.col(column).isin([key for (key,) in keys.collect()]))
    if key_count <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(keys), column, "left_semi")
    return salted_lookup_join(
        _apply_bloom_filter(df, keys, key_count),
        keys,
        [column],
        "left_semi",
        spread_by,
        crowded,
    )
