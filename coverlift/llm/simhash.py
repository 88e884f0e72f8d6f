"""Cluster near-duplicate documents using 64-bit SimHash fingerprints and multi-index hashing.

Two fingerprints within Hamming distance r differ by at most r // 2 bits in one of their halves (Norouzi,
Punjani and Fleet, 2012). Each half is therefore indexed in a hash table, every value within that radius of
a half is probed, and the resulting candidates are verified against the full distance.

Fingerprints are deduplicated before indexing. Buckets that are still oversized are recursively re-indexed on
the bits in which their members can differ, so no lookup returns more than `MAX_BUCKET_SIZE` entries.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from coverlift.llm.batches import text_udf
from coverlift.llm.frames import document_key, unwrap_row, wrap_row
from coverlift.operators.components import component_roots
from coverlift.operators.skew import salted_lookup_join, broadcast_join_if_small
from coverlift.session import in_tasks
from coverlift.sources.scratch import truncate_lineage

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
HASH_SEED = 42
# Three halvings leave 8 free bits, which limits a bucket to this many distinct fingerprints.
MAX_BUCKET_SIZE = 256
_SHINGLES_PER_BATCH = 50_000


def _compute_fingerprint(text: bytes, width: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(min(width, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _compute_fingerprints(width: int, texts: pa.Array) -> pa.Array:
    packed = b"".join(
        _compute_fingerprint(text, width)
        for text in texts.cast(pa.large_binary()).to_pylist()
    )
    return pa.array(np.frombuffer(packed, "<i8"))


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text as a bigint, setting each bit that is set in most of its shingles' XXH64 hashes.

    The text is split on ASCII whitespace and only A-Z are lowercased. Repeated shingles count every time.
    A text shorter than one shingle is treated as a single shingle; null or blank text hashes to 0.
    """
    return text_udf(partial(_compute_fingerprints, shingle_words), "long")(text)


def _bucket_by_half(
    df: DataFrame, half_bits: int, radius: int, downwards: bool = False
) -> DataFrame:
    """Hash each half of ``rest``, with up to ``radius`` bits flipped, into ``bucket``; keep the other as ``rest``."""
    flip_masks = [
        sum(1 << bit for bit in positions)
        for n in range(radius + 1)
        for positions in combinations(range(half_bits), n)
    ]
    low = f"rest & {(1 << half_bits) - 1}L"
    high = f"shiftrightunsigned(rest, {half_bits})"
    halves = df.selectExpr(
        "fingerprint",
        "bucket",
        f"stack(2, 0, {low}, {high}, 1, {high}, {low}) AS (side, half, rest)",
    )
    flipped = halves.selectExpr(
        "*", f"explode(array({', '.join(f'{mask}L' for mask in flip_masks)})) AS flips"
    )
    if downwards:
        flipped = flipped.where("half ^ flips <= half")
    return flipped.selectExpr(
        "fingerprint", "xxhash64(bucket, side, half ^ flips) AS bucket", "rest"
    )


def find_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return rows of ``fingerprint`` and ``near``, an array of other fingerprints within ``max_distance``.

    Input fingerprints must be distinct. Every matching pair appears at least once, in either direction.
    """
    entries = probes = fingerprints.selectExpr(
        "fingerprint", "0L AS bucket", "fingerprint AS rest"
    )
    candidate_dfs = []
    for half_bits in (32, 16, 8):
        entries = _bucket_by_half(entries, half_bits, 0)
        # Matching is symmetric, so when two halves differ only the larger needs to probe for the smaller.
        probes = _bucket_by_half(
            probes, half_bits, max_distance // 2, downwards=half_bits == 32
        )
        bucket_sizes = entries.groupBy("bucket").count()
        oversized = truncate_lineage(
            bucket_sizes.where(f"count > {MAX_BUCKET_SIZE} AND {half_bits} > 8").select(
                "bucket"
            )
        )
        indexable = entries.join(oversized, "bucket", "left_anti")
        index_df = indexable.groupBy("bucket").agg(
            F.collect_list("fingerprint").alias("members")
        )
        candidate_dfs.append(
            salted_lookup_join(
                probes.drop("rest"), index_df, ["bucket"], "inner", "fingerprint"
            )
        )
        if oversized.isEmpty():
            break
        entries, probes = (
            truncate_lineage(df.join(oversized, "bucket", "left_semi"))
            for df in (entries, probes)
        )
    near_expr = f"filter(members, other -> bit_count(other ^ fingerprint) BETWEEN 1 AND {max_distance}) AS near"
    return (
        reduce(DataFrame.union, candidate_dfs)
        .selectExpr("fingerprint", near_expr)
        .where("size(near) > 0")
    )


def _spanning_forest_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch of matches to one edge per fingerprint, preserving its connected components."""
    for batch in batches:
        sources = np.repeat(
            batch["fingerprint"].to_numpy(), batch["near"].value_lengths().to_numpy()
        )
        nodes, edges = np.unique(
            np.stack([sources, batch["near"].flatten().to_numpy()]), return_inverse=True
        )
        roots = np.arange(len(nodes))
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            edges = roots[edges]
        yield pa.record_batch({"a": nodes, "b": nodes[roots]})


def _add_cluster_ids(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``leader``, the minimum ``key`` in each connected component of similar fingerprints."""
    distinct_df = truncate_lineage(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("leader"))
    )
    edges = find_similar_fingerprints(distinct_df, max_distance).mapInArrow(
        in_tasks(_spanning_forest_edges), "a long, b long"
    )
    # Materialize the edges first: a retried task may emit different edges for the same components.
    roots = component_roots(truncate_lineage(edges))
    members = truncate_lineage(
        roots.withColumnRenamed("node", "fingerprint").join(distinct_df, "fingerprint")
    )
    min_keys = members.groupBy("root").agg(F.min("leader").alias("reached"))
    labeled = salted_lookup_join(
        members.drop("leader"), min_keys, ["root"], "inner", "fingerprint"
    )
    clusters = distinct_df.join(labeled, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(reached, leader) AS leader"
    )
    return salted_lookup_join(fingerprints, clusters, ["fingerprint"], "inner", "key")


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = docs.select(
        document_key(), fingerprint("text", shingle_words).alias("fingerprint")
    )
    return _add_cluster_ids(truncate_lineage(fingerprints), max_distance)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the lowest id transitively connected by fingerprints at most ``max_distance`` bits
    apart, or null if every id in the cluster is null. Blank texts share fingerprint 0 and are clustered like
    any other. Long texts are not truncated. Duplicate rows are preserved, and sharing an id does not connect
    documents. Other columns are ignored, and empty input returns an empty result.
    """
    clustered = _cluster_documents(docs, shingle_words, max_distance)
    return clustered.selectExpr(
        "key.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per `near_duplicate_groups` cluster, preserving all columns.

    The row with the lowest id is kept, with nulls ordered last. Ties are broken by a hash of the text,
    then by a hash of the row.
    """
    key_counts = (
        _cluster_documents(docs, shingle_words, max_distance)
        .groupBy("key", F.expr("key = leader AS stays"))
        .count()
    )
    duplicate_keys = truncate_lineage(key_counts.where("NOT stays OR count > 1"))
    keyed_rows = docs.select(wrap_row(), document_key())
    deduplicated = broadcast_join_if_small(
        keyed_rows, duplicate_keys.select("key"), ["key"], "left_anti", "key"
    )
    tied_keys = duplicate_keys.where("stays").select("key")
    if not tied_keys.isEmpty():
        tied_rows = broadcast_join_if_small(
            keyed_rows, tied_keys, ["key"], "left_semi", "key"
        )
        deduplicated = deduplicated.unionByName(
            tied_rows.groupBy("key").agg(
                F.expr("min_by(row, xxhash64(to_json(row))) AS row")
            )
        )
    return unwrap_row(deduplicated)
