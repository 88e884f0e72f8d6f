import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from coverlift.llm import decontamination
from coverlift.llm.decontamination import (
    BenchmarkIndex,
    MatchSettings,
    NormalisedTexts,
    drop_contaminated,
    with_benchmark_matches,
)
from coverlift.operators.frames import union_by_name, create_summary_df
from coverlift.sources.scratch import stored
from tests.llm.corpora import EDGE_CASE_TEXTS, row_multiset, documents, generate_text


def build_item_index(items, **settings):
    return BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": items}),
        MatchSettings(**settings),
    )


def similarity(window, item):
    def total_bytes(shingles):
        return sum(
            len("".join(shingle).encode()) * count
            for shingle, count in shingles.items()
        )

    shingle_size = min(max(len(item) // 10, 2), 5)
    window_shingles, item_shingles = (
        Counter(zip(*(words[offset:] for offset in range(shingle_size))))
        for words in (window, item)
    )
    return total_bytes(window_shingles & item_shingles) / max(
        total_bytes(window_shingles), total_bytes(item_shingles)
    )


def reference_simhash(words):
    hashes = NormalisedTexts(pa.array([" ".join(words)])).words.hashes.tolist()
    votes = [
        sum(
            len(word) * (2 * (word_hash >> bit & 1) - 1)
            for word, word_hash in zip(words, hashes)
        )
        for bit in range(64)
    ]
    return sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)


@pytest.mark.parametrize("radius", [0, 3, 9, 14, 17])
def test_index_finds_all_fingerprints_within_hamming_radius(chance, radius):
    index = build_item_index(
        [generate_text(chance, 12 + i % 2) for i in range(40)], radius=radius
    )
    flip_masks = [
        sum(1 << bit for bit in chance.sample(range(64), chance.randint(0, radius + 2)))
        for _ in range(400)
    ]
    probes = np.tile(index.fingerprints, 10) ^ np.array(flip_masks, np.uint64)
    is_neighbour = (
        np.bitwise_count(probes[:, None] ^ index.fingerprints) <= radius
    ) & (index.sizes == 12)
    assert is_neighbour.any() and np.array_equal(
        index.within_radius(probes, 12), np.nonzero(is_neighbour)
    )


@pytest.mark.parametrize("radius", [9, MatchSettings().radius])
def test_search_matches_brute_force_sliding_window(chance, radius):
    items = [
        re.findall(r"\w+", generate_text(chance, size))
        for size in (3, 5, 9, 20, 30, 30, 45, 70)
    ] + [["la", "di"] * 6]
    texts = []
    for _ in range(120):
        leak = list(chance.choice(items))
        for _ in range(chance.randint(0, 2)):
            pos = chance.randrange(len(leak))
            leak[pos : pos + chance.randint(0, 1)] = ["edited"] * chance.randint(0, 1)
        prefix, suffix = (
            generate_text(chance, chance.choice([0, 0, 1, 20])) for _ in range(2)
        )
        texts.append(" ".join([prefix, *leak[: chance.choice([None, -1])], suffix]))

    results = (
        build_item_index([" ".join(item) for item in items], radius=radius)
        .search(pa.array(texts))
        .to_pylist()
    )
    for text, matches in zip(texts, results, strict=True):
        words, expected = re.findall(r"\w+", text), {}
        for item_id, item in enumerate(items):
            for window in (
                words[start : start + len(item)] for start in range(len(words))
            ):
                score = similarity(window, item)
                if (
                    score >= 0.8
                    and (
                        reference_simhash(window) ^ reference_simhash(item)
                    ).bit_count()
                    <= radius
                ):
                    expected[item_id] = max(score, expected.get(item_id, 0))
        assert {
            match["item_id"]: match["similarity"] for match in matches
        } == pytest.approx(expected)
    assert {match["similarity"] == 1 for matches in results for match in matches} == {
        True,
        False,
    }


def test_default_radius_has_high_recall_on_truncated_items(chance):
    items = [
        re.findall(r"\w+", generate_text(chance, chance.randint(20, 80)))
        for _ in range(300)
    ]
    leaks = [
        re.findall(r"\w+", generate_text(chance, len(item) // 7))
        + item[len(item) // 7 :]
        for item in items
    ]
    results = (
        build_item_index([" ".join(item) for item in items])
        .search(pa.array(map(" ".join, leaks)))
        .to_pylist()
    )
    detected = [
        bool(matches)
        for matches, leak, item in zip(results, leaks, items)
        if similarity(leak, item) >= 0.8
    ]
    assert len(detected) > 200 and np.mean(detected) >= 0.95


@pytest.mark.parametrize("replaced, put_in", [(1, 1), (0, 1), (1, 0)])
def test_detects_items_with_single_word_edits_without_false_positives(
    chance, replaced, put_in
):
    items = [
        re.findall(r"\w+", generate_text(chance, chance.randint(14, 80)))
        for _ in range(300)
    ]
    index = build_item_index([" ".join(item) for item in items])
    leaks = []
    for item in items:
        pos = chance.randrange(len(item))
        leaks.append(
            " ".join([*item[:pos], *["edited"] * put_in, *item[pos + replaced :]])
        )
    assert (
        np.mean(
            [bool(matches) for matches in index.search(pa.array(leaks)).to_pylist()]
        )
        >= 0.95
    )
    assert not any(
        index.search(
            pa.array([generate_text(chance, 500) for _ in range(300)])
        ).to_pylist()
    )


def test_handles_short_items_unspaced_scripts_and_texts_shorter_than_item():
    question = "法国的首都是哪一座城市"
    sentence = "one two three four five six seven eight"
    index = build_item_index(
        ["Who wrote the Iliad?", f"{question}？", sentence, "Paris"]
    )
    cases = {
        "Ask: who wrote the ILIAD, and when?": [(0, 1, 4)],
        f"请问{question}呢": [(1, 2, 11)],
        sentence.removesuffix(" eight"): [(2, 0, 7)],
        "Paris.": [(3, 0, 1)],
        "who wrote the Odyssey in Paris 法国的城市": [],
    }
    results = index.search(pa.array(list(cases))).to_pylist()
    assert [
        [tuple(match.values())[:3] for match in matches] for matches in results
    ] == list(cases.values())


@pytest.fixture
def leaky(spark, chance):
    items = [
        generate_text(chance, 30),
        generate_text(chance, 300, "cc"),
        "too short",
        "",
        None,
    ]
    benchmark = create_summary_df(
        spark, enumerate([*items, items[0]]), "item_id bigint, text string"
    )
    item_words = items[0].split()
    rows = [
        (
            1,
            f"{generate_text(chance, 200_000)} «{items[0].upper().replace(' ', ' – ')}»",
        ),
        (2, f"{items[1]}\n{items[0]} {items[0]}"),
        (10, " ".join(item_words[:15])),
        (11, " ".join(item_words[15:]) + " too short"),
    ]
    return (
        documents(spark, rows + rows[1:] + [(None, text) for text in EDGE_CASE_TEXTS]),
        benchmark,
    )


@pytest.mark.parametrize("max_index_bytes", [1500, 1 << 20])
def test_finds_items_regardless_of_position_case_and_number_of_passes(
    leaky, max_index_bytes
):
    matches_df = with_benchmark_matches(
        *leaky, max_index_bytes=max_index_bytes
    ).selectExpr("doc_id", "inline(matches)")
    assert row_multiset(matches_df) == {
        (1, 0, 200_000, 30, 1): 1,
        (2, 0, 300, 30, 1): 2,
        (2, 1, 0, 300, 1): 2,
    }


def test_additional_passes_materialize_matches_without_text(leaky, monkeypatch):
    stored_dfs = []

    def spy_stored(df):
        stored_dfs.append(stored(df))
        return stored_dfs[-1]

    monkeypatch.setattr(decontamination, "stored", spy_stored)
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", 0)
    assert (
        row_multiset(
            with_benchmark_matches(*leaky, max_index_bytes=700).selectExpr(
                "inline(matches)"
            )
        ).total()
        == 5
    )
    assert (
        union_by_name(stored_dfs).columns == ["digest", "match"]
        and 0 < union_by_name(stored_dfs).count() <= 5
    )


def test_drop_contaminated_preserves_clean_rows(leaky):
    docs, benchmark = leaky
    assert row_multiset(drop_contaminated(docs, benchmark)) == row_multiset(
        docs.where("doc_id IS NULL OR doc_id >= 10")
    )
    assert row_multiset(drop_contaminated(docs, benchmark.limit(0))) == row_multiset(
        docs
    )
    assert row_multiset(
        drop_contaminated(docs, benchmark.where("item_id IN (2, 3, 4)"))
    ) == row_multiset(docs)
    assert drop_contaminated(docs.limit(0), benchmark).isEmpty()
