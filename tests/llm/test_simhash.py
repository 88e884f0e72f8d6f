import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from coverlift.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_fingerprints,
)
from coverlift.operators.frames import create_summary_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    generate_text,
    words_of,
)


def reference_simhash(text):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.fixture
def rows(chance):
    """Generate texts by successive one-word edits, so connected components are chains rather than cliques."""
    texts = [generate_text(chance, 60_000), *EDGE_CASE_TEXTS]
    for _ in range(4):
        words = generate_text(chance, 900).split()
        for _ in range(25):
            words[chance.randrange(len(words))] = "EDIT"
            texts.append(" ".join(words))
    rows = list(
        zip(
            chance.sample(range(-200, 200), len(texts) + 50),
            texts + texts[-1:] * 50,
            strict=True,
        )
    )
    return (
        rows
        + rows[4:30]
        + [
            (None, texts[-1]),
            (None, "no id"),
            (None, "no id"),
            (rows[0][0], "a shared id"),
        ]
    )


def test_groups_and_deduplicated_rows_match_brute_force(spark, rows, tiny_batches):
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = {fp: {fp} for fp in fingerprints}
    for fp in groups:
        merged = set().union(
            *(groups[other] for other in groups if (fp ^ other).bit_count() <= 3)
        )
        groups.update(dict.fromkeys(merged, merged))
    assert any((fp ^ other).bit_count() > 3 for fp in groups for other in groups[fp])

    def get_component_id(fp):
        ids = [
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in groups[fp] and doc_id is not None
        ]
        return min(ids, default=None)

    docs = documents(spark, rows)
    actual = Counter(
        (row[0], row[1] % 2**64, row[2])
        for row in near_duplicate_groups(docs).collect()
    )
    assert actual == Counter(
        (doc_id, fp, get_component_id(fp))
        for (doc_id, _), fp in zip(rows, fingerprints)
    )

    deduped = row_multiset(drop_near_duplicates(docs))
    assert deduped <= row_multiset(docs) and all(
        row[0] == get_component_id(reference_simhash(row[1])) for row in deduped
    )
    assert sorted(
        min(groups[reference_simhash(row[1])]) for row in deduped.elements()
    ) == sorted({*map(min, groups.values())})


@pytest.mark.parametrize("radius", [1, 3])
def test_finds_all_similar_pairs_in_skewed_buckets(spark, chance, as_if_large, radius):
    base_fingerprint = chance.getrandbits(64) | 1 << 63
    masks = [*range(400), *(chance.getrandbits(32) << 32 for _ in range(400))]
    masks += [
        mask ^ sum(1 << bit for bit in chance.sample(range(64), chance.randint(1, 4)))
        for mask in masks
    ]
    fingerprints = np.unique(
        np.array([base_fingerprint ^ mask for mask in masks], np.uint64)
    )
    distances = np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    signed = fingerprints.view(np.int64)
    expected = {
        frozenset(pair)
        for pair in signed[
            np.argwhere((distances > 0) & (distances <= radius))
        ].tolist()
    }

    actual = find_similar_fingerprints(
        create_summary_df(spark, zip(signed.tolist()), "fingerprint bigint"), radius
    ).collect()
    assert {
        frozenset((row.fingerprint, other)) for row in actual for other in row.near
    } == expected


def test_deduplicates_corpus_skewed_by_one_repeated_row(
    spark, chance, too_large_to_broadcast
):
    texts = [generate_text(chance, 20) for _ in range(2000)]
    deduped_df = drop_near_duplicates(
        documents(spark, [*enumerate(texts * 2), *[(7, texts[7])] * 2000])
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(2000))


def test_empty_corpus_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
