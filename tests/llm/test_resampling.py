import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from coverlift.llm import brackets, resampling
from coverlift.llm.brackets import find_score_bracket, find_cutoff_row
from coverlift.llm.resampling import ResamplingSettings, rank_by_importance, resample
from tests.llm.corpora import EDGE_CASE_TEXTS, row_multiset, documents, generate_text


def brute_force_resample(rows, targets, settings):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text):
        words = tokenize(text)
        sizes = range(1, settings.max_ngram + 1)
        ngrams = (
            b" ".join(words[i : i + size])
            for size in sizes
            for i in range(len(words) - size + 1)
        )
        return [zlib.crc32(ngram) % settings.buckets for ngram in ngrams]

    corpus_counts, target_counts = (
        Counter(b for text in texts for b in hash_ngrams(text))
        for texts in ([r[1] for r in rows], targets)
    )
    corpus_total = corpus_counts.total() + settings.buckets
    target_total = target_counts.total() + settings.buckets
    scored = []
    for doc_id, text in rows:
        ratios = [
            (target_counts[b] + 1)
            * corpus_total
            / ((corpus_counts[b] + 1) * target_total)
            for b in hash_ngrams(text)
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios)
        id_hash = int(
            hashlib.sha256(
                f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored.append(
            [
                doc_id,
                len(tokenize(text)),
                len(ratios),
                weight,
                weight + gumbel_noise,
                None,
            ]
        )
    eligible = [row for row in scored if row[1] >= settings.min_words]
    eligible.sort(key=lambda row: (-row[4], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: len(eligible) * settings.percent // 100], 1):
        row[5] = rank
    return Counter(map(tuple, scored))


@pytest.mark.parametrize(
    "settings", [ResamplingSettings(), ResamplingSettings(3, 97, 0, 55, 7)], ids=str
)
def test_weights_scores_and_ranks_match_brute_force(spark, chance, settings):
    rows = [
        (
            i - 9,
            generate_text(chance, chance.randint(15, 40), chance.choice(["aa", "bb"])),
        )
        for i in range(200)
    ]
    rows += [
        (None, text)
        for text in [
            *EDGE_CASE_TEXTS,
            "It's A_b-C ÉÀ `x` {y}" * 9,
            generate_text(chance, 200_000),
        ]
    ]
    targets = [*(generate_text(chance, 50, "bb") for _ in range(200)), *EDGE_CASE_TEXTS]
    # The cutoff falls within these duplicate rows.
    rows += [(7, " ".join(targets[:3]))] * 300
    ranked_df = rank_by_importance(
        documents(spark, rows), documents(spark, enumerate(targets)), settings
    )
    assert row_multiset(ranked_df) == brute_force_resample(rows, targets, settings)


@pytest.mark.parametrize("max_ngram", [1, 2, 4])
def test_chunking_does_not_drop_or_duplicate_features(chance, monkeypatch, max_ngram):
    def count_features():
        chunks = resampling._features(texts, ResamplingSettings(max_ngram))
        return Counter(
            (length, *feature)
            for length, *columns in chunks
            for feature in zip(*columns, strict=True)
        )

    texts = pa.array(
        [
            generate_text(chance, 200),
            *EDGE_CASE_TEXTS[1:],
            "a-b-c-d-e-f" + " - " * 20 + "G",
            generate_text(chance, 50, "cc"),
        ]
    )
    expected = count_features()
    monkeypatch.setattr(resampling, "SLICE_BYTES", 9)
    assert count_features() == expected


def test_sample_matches_target_language_and_preserves_columns(
    spark, chance, too_large_to_broadcast
):
    languages = ["aa", "bb", "cc"] * 50
    docs = documents(
        spark,
        [
            (doc_id, generate_text(chance, 60, lang), lang)
            for doc_id, lang in enumerate(languages)
        ],
    )
    sampled_df = resample(
        docs, documents(spark, [(1, generate_text(chance, 3000, "cc"))])
    )
    assert (
        sampled_df.columns == docs.columns
        and [row.lang for row in sampled_df.collect()] == ["cc"] * 15
    )


def test_tiny_corpus_samples_no_rows_and_empty_target_is_uniform(spark, chance):
    rows = [(doc_id, generate_text(chance, 30)) for doc_id in range(9)]
    empty_df = documents(spark, [])
    assert row_multiset(
        rank_by_importance(documents(spark, rows), empty_df)
    ) == brute_force_resample(rows, [], ResamplingSettings())
    assert rank_by_importance(empty_df, empty_df).isEmpty()


def test_score_bracket_is_narrow_and_widens_when_sketch_is_inaccurate(
    spark, monkeypatch
):
    scores_df = spark.range(100_000).selectExpr("id * 7919 % 100000 AS score")
    low, high, n_above = find_score_bracket(scores_df, 12_345, 100_000)
    assert low <= 87_655 <= high <= low + 60 and n_above == 99_999 - high

    monkeypatch.setattr(brackets, "SKETCH_ERROR", 0.05)
    low, high, n_above = find_score_bracket(scores_df, 12_345, 100_000, reach=1e-6)
    assert low <= 87_655 <= high and high - low > 60 and n_above == 99_999 - high


@pytest.mark.parametrize("count", [1, 400, 1000])
def test_cutoff_is_exact_when_most_scores_tie(spark, count):
    scores_df = spark.range(1000).selectExpr(
        "if(id % 4 = 0, id - 500, 0) AS score", "id"
    )
    assert (
        find_cutoff_row(scores_df, count, 1000, ["id"])
        == sorted(scores_df.collect(), key=lambda row: (-row.score, row.id))[count - 1]
    )
