import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from coverlift.llm import collocations as mining
from coverlift.llm.batches import map_batches
from coverlift.llm.collocations import CollocationSettings, find_collocations
from coverlift.llm.key_filters import KEY_BITS, build_bloom_filter, might_contain
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


def brute_force_collocations(rows, settings):
    counts_by_lang = defaultdict(Counter)
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for size in range(1, settings.max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(size)))
                )

    for lang, freq in sorted(counts_by_lang.items()):
        candidates = {
            " ".join(words): words
            for words in freq
            if len(words) > 1 and freq[words] >= settings.min_count
        }
        scored = []
        for phrase, words in candidates.items():
            enclosing_counts = [
                freq[other]
                for text, other in candidates.items()
                if text != phrase and f" {phrase} " in f" {text} "
            ]
            if (
                100 * max(enclosing_counts, default=0)
                < settings.nested_percent * freq[words]
            ):
                splits = (
                    (split, freq[words[:split]], freq[words[split:]])
                    for split in range(1, len(words))
                )
                score, *split = min(
                    (2_000_000 * freq[words] // (head + tail), split, head, tail)
                    for split, head, tail in splits
                )
                scored.append((-score, -freq[words], phrase.encode(), *split))
        total = sum(count for words, count in freq.items() if len(words) == 1)
        for rank, (score, count, phrase, split, head, tail) in enumerate(
            sorted(scored), 1
        ):
            yield lang, rank, phrase.decode(), -count, head, tail, total, -score, split


def collect_collocations(spark, rows, settings=CollocationSettings()):
    return sorted(
        map(tuple, find_collocations(documents(spark, rows), settings).collect())
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_both_semi_join_strategies_match_brute_force(
    spark, chance, request, monkeypatch, tiny_batches, broadcast
):
    if not broadcast:
        monkeypatch.setattr(mining, "MAX_BROADCAST_PHRASES", 0)
        request.getfixturevalue("too_large_to_broadcast")
    words = [
        "the",
        "The",
        "of",
        "É",
        "é",
        "😀",
        "￮",
        "x\x00\x1c\xa0y",
        "new york city",
        "a\tb  c d e",
    ]

    def random_text(size):
        separators = chance.choices(
            [" ", "\t", ". ", ",", "\v", "?!"], [20, 2, 1, 1, 1, 1], k=size
        )
        return "".join(
            word + separator
            for word, separator in zip(
                chance.choices(words, range(10, 0, -1), k=size), separators
            )
        )

    rows = [
        (
            doc_id,
            random_text(chance.randint(0, 60)),
            chance.choice(["aa", "und", None, ""]),
        )
        for doc_id in range(300)
    ]
    rows += [
        *rows[:20],
        *((None, text, "bb") for text in EDGE_CASE_TEXTS),
        (1, "la " * 1_000_000, "aa"),
    ]
    settings = CollocationSettings(min_count=4)
    actual = collect_collocations(spark, rows, settings)
    assert actual == list(brute_force_collocations(rows, settings))
    assert {len(row[2].split(" ")) for row in actual} == {
        2,
        3,
        4,
    } and "new york" not in {row[2] for row in actual}


def test_block_boundaries_do_not_drop_or_duplicate_phrases(spark, chance):
    fragments = ["a ", "B ", "c\t", "new york city hall ", ". ", "\n", " " * 50]
    rows = [
        (doc_id, "".join(chance.choices(fragments, [9, 9, 9, 3, 2, 1, 1], k=150)), "aa")
        for doc_id in range(6)
    ]
    settings = CollocationSettings(min_count=3, block_bytes=16)
    assert collect_collocations(spark, rows, settings) == list(
        brute_force_collocations(rows, settings)
    )


def test_count_and_nesting_thresholds_are_exact_despite_key_collisions(
    spark, monkeypatch
):
    def all_keys(relation, min_count):
        return original_frequent_keys(relation, 1)

    original_frequent_keys = mining._Relation.frequent_keys
    monkeypatch.setattr(mining._Relation, "frequent_keys", all_keys)
    texts = {
        "aa": "x y z. " * 32 + "x y. " * 8 + "y z. " * 9,
        "bb": "p q, " * 29 + "r s; " * 30,
    }
    assert collect_collocations(
        spark, [(None, text, lang) for lang, text in texts.items()]
    ) == [
        ("aa", 1, "y z", 41, 49, 41, 130, 911111, 1),
        ("aa", 2, "x y z", 32, 40, 41, 130, 790123, 1),
        ("bb", 1, "r s", 30, 30, 30, 118, 1000000, 1),
    ]


@pytest.fixture
def large_batches(spark):
    """Use Spark's default Arrow batch size limit, as in a session created outside this library."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "64m")
    yield
    spark.conf.set(conf_key, original_value)


def test_batch_size_is_bounded_for_task_with_many_blocks(
    spark, monkeypatch, large_batches
):
    def spy_saved(relation):
        blocks = original_saved(relation)
        sizes_df = map_batches(
            blocks,
            lambda batch: [pa.record_batch({"size": [batch.nbytes]})],
            "size long",
        )
        batch_sizes.extend(size for (size,) in sizes_df.collect())
        return blocks

    original_saved = mining._Relation.saved
    batch_sizes = []
    original_conf = spark.conf.getAll
    monkeypatch.setattr(mining._Relation, "saved", spy_saved)
    docs = spark.range(40, numPartitions=1).selectExpr(
        "'aa' AS lang", "repeat('a b ', 50000 + int(id)) AS text"
    )
    phrases_df = mining.find_frequent_phrases(
        docs, CollocationSettings(max_words=1, block_bytes=1 << 18)
    )
    assert phrases_df.where("phrase = 'a'").first()["count"] == sum(
        range(50_000, 50_040)
    )
    assert sum(batch_sizes) > 30e6 and max(batch_sizes) < 10e6
    assert spark.conf.getAll == original_conf


def test_bloom_filter_is_compact_with_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).selectExpr(
        "id", f"shiftrightunsigned(xxhash64(id), {64 - KEY_BITS}) AS key"
    )
    bloom_filter = build_bloom_filter(keys_df.where("id < 20000"), 20_000)
    hits = might_contain(bloom_filter, keys_df.toArrow()["key"].to_numpy())
    assert (
        bloom_filter.nbytes < 41_000
        and hits[:20_000].all()
        and hits[20_000:].mean() < 0.01
    )


def test_empty_input_returns_no_phrases(spark):
    assert collect_collocations(spark, []) == []
