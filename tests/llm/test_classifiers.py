"""Tests for language identification and the quality classifier."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from coverlift.llm import language_id, quality_classifier
from coverlift.llm.attention import NetworkSettings, train
from coverlift.llm.language_id import fit_language_model, with_language
from coverlift.llm.quality_classifier import (
    ClassifierSettings,
    fit_quality_classifier,
    with_quality_score,
)
from coverlift.llm.words import hash_texts
from coverlift.operators.frames import create_summary_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    row_multiset,
    documents,
    generate_text,
)


def test_predicts_language_of_held_out_documents_from_full_text(spark, chance):
    def generate_rows(count):
        return [
            (doc_id, generate_text(chance, 12, lang), lang)
            for doc_id in range(count)
            for lang in SYLLABLES
        ]

    invalid_rows = [
        (None, generate_text(chance, 50), None),
        (None, "123", "digits"),
        (None, None, "nothing"),
    ]
    model = fit_language_model(documents(spark, generate_rows(20) + invalid_rows))
    assert model.languages == tuple(SYLLABLES)
    long_row = (
        1,
        f"{generate_text(chance, 20_000, 'aa')} {generate_text(chance, 150_000, 'bb').upper()}",
        "bb",
    )
    non_alpha_rows = [(None, text, "und") for text in (None, "", " \n", "12 % 😀")]
    predictions = with_language(
        documents(spark, [*generate_rows(50), long_row, *non_alpha_rows] * 2), model
    ).collect()
    assert all(count % 2 == 0 for count in Counter(predictions).values())
    assert all(
        row.lang_pred == row.lang and row.prediction == "own" for row in predictions
    )
    assert all(
        row.score == 0 if row.lang == "und" else 0.99 < row.score <= 1
        for row in predictions
    )


def test_posteriors_match_reference_naive_bayes(spark):
    def ngrams(text):
        return Counter(
            f" {text} "[i : i + n] for n in (1, 2, 3) for i in range(len(text) + 3 - n)
        )

    train_counts = {"x": ngrams("abab") + ngrams("abab"), "y": ngrams("bac a")}
    vocab = train_counts["x"] | train_counts["y"]
    query_ngrams = [gram for gram in ngrams("ba").elements() if gram in vocab]
    x, y = (
        math.prod(
            (counts[gram] + 0.1) / (counts.total() + 0.1 * len(vocab))
            for gram in query_ngrams
        )
        for counts in train_counts.values()
    )
    model = fit_language_model(
        documents(spark, [(1, "abab", "x"), (1, "ABAB", "x"), (2, "bac-a", "y")])
    )
    (prediction,) = model.predict(pa.array(["ba"])).to_pylist()
    assert prediction == {
        "lang_pred": "y",
        "score": pytest.approx(y / (2 * x + y), rel=1e-6),
    }


def test_chunk_boundaries_do_not_change_ngram_counts(chance, monkeypatch):
    def collect_counts():
        totals = Counter()
        for chunk in language_id.count_ngrams(texts, 16):
            totals.update(
                {
                    (row, bucket): count
                    for row, bucket, count in zip(*chunk, strict=True)
                }
            )
        return totals

    texts = pa.array(
        [generate_text(chance, 30), "", "İ😀", generate_text(chance, 9, "cc")]
    )
    expected = collect_counts()
    monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", 7)
    assert collect_counts() == expected


@pytest.mark.parametrize("bucket_bits", [4, 16, 26])
def test_ngrams_are_attributed_to_correct_row_for_any_bucket_count(bucket_bits):
    lengths = np.arange(300)
    totals = np.zeros(300, int)
    for rows, buckets, counts in language_id.count_ngrams(
        pa.array(["é" * n for n in lengths]), bucket_bits
    ):
        np.add.at(totals, rows, counts)
        assert buckets.max() < 1 << bucket_bits
    assert np.array_equal(totals, 3 * lengths + 3)


def test_ties_empty_tables_and_too_many_languages(spark):
    tied_df = documents(spark, [(1, "same", "b"), (2, "same", "a")])
    for train_df, expected in ((tied_df, ("a", 0.5)), (tied_df.limit(0), ("und", 0))):
        model = fit_language_model(train_df)
        assert row_multiset(
            with_language(tied_df, model).select("lang_pred", "score")
        ) == {expected: 2}
    assert with_language(tied_df.limit(0), model).isEmpty()
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(tied_df, bucket_bits=26)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    instances = rng.normal(size=(9, 4))
    sizes = np.array([1, 3, 5])
    labels = np.array([1, 0, 0.5])
    network = train(
        instances, sizes, labels, NetworkSettings(3, 2, steps=20, learning_rate=0.1)
    )

    def loss():
        scores = network.forward(instances, sizes).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for weights, gradients in zip(
        network, network.gradient(instances, sizes, labels), strict=True
    ):
        for idx in np.ndindex(weights.shape):
            base_loss = loss()
            weights[idx] += 1e-7
            assert (loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[idx], abs=1e-5
            )


def test_scores_match_per_passage_reference(chance, monkeypatch):
    monkeypatch.setattr(quality_classifier, "PASSAGES_AT_ONCE", 3)
    noise = np.random.default_rng(0).random((8, quality_classifier.N_FEATURES))
    network = train(noise, np.array([3, 5]), np.array([0, 1]), NetworkSettings(steps=3))

    def extract_features(passage):
        words = passage.split()
        buckets = Counter(hash_texts(pa.array(words, pa.string())) % 256)
        frequencies = [passage.count(byte) / len(passage) for byte in range(256)]
        frequencies += [buckets[bucket] / max(len(words), 1) for bucket in range(256)]
        duplicate_ratio = (len(words) - len(set(words))) / max(len(words), 1)
        return [
            *np.sqrt(frequencies),
            math.log1p(len(words)) / 5,
            duplicate_ratio,
            math.log(len(passage) / (len(words) + 1)) / 2,
        ]

    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(f" {generate_text(chance, size, 'cc')} " for size in (10, 11, 95)),
        "x" * 1_500_000 + " y",
    ]
    results = (
        quality_classifier.QualityClassifier(network, 10)
        .score(pa.array(texts))
        .to_pylist()
    )
    for text, result in zip(texts, results, strict=True):
        words = re.findall(rb"\s*\S+\s*", f"{text}\n".encode()) or [
            f"{text}\n".encode()
        ]
        passages = [b""] * math.ceil(len(words) / 10)
        for i, word in enumerate(words):
            passages[i * len(passages) // len(words)] += word
        encoded = [
            np.tanh(extract_features(passage) @ network.encoder + network.encoder_bias)
            for passage in passages
        ]
        gated = [
            np.tanh(vector @ network.content) / (1 + np.exp(-vector @ network.gate))
            for vector in encoded
        ]
        weights = np.exp([vector @ network.attention for vector in gated])
        logit = (
            np.average(encoded, axis=0, weights=weights) @ network.head
            + network.head_bias
        )
        assert result["attention"] == pytest.approx(weights / weights.sum(), rel=1e-4)
        assert result["score"] == pytest.approx(
            1 / (1 + np.exp(-logit.item())), rel=1e-4
        )


def test_attention_locates_bad_passage_in_held_out_documents(spark, chance):
    rows, bad_passage_by_doc = [], {}
    for doc_id in range(300):
        passages = [
            generate_text(chance, 32)
            for _ in range(chance.randint(2, 12) if doc_id < 299 else 400)
        ]
        if doc_id % 2:
            bad_passage_by_doc[doc_id] = idx = chance.randrange(len(passages))
            passages[idx] = passages[idx].replace(" ", "$$ ")
        rows.append((doc_id, " ".join(passages)))
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(200)] + [
        (0, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    labels = create_summary_df(spark, labels, "doc_id bigint, quality int")

    docs = documents(spark, rows + rows[:5])
    settings = ClassifierSettings(passage_words=32, max_training_docs=150)
    classifier = fit_quality_classifier(docs, labels, settings)
    for row in with_quality_score(docs.where("doc_id >= 200"), classifier).collect():
        assert (row.score >= 0.7) == (row.doc_id not in bad_passage_by_doc) and sum(
            row.attention
        ) == pytest.approx(1)
        assert (
            row.doc_id not in bad_passage_by_doc
            or np.argmax(row.attention) == bad_passage_by_doc[row.doc_id]
        )
    refitted = fit_quality_classifier(docs.repartition(3), labels, settings)
    assert np.array_equal(refitted.network.head, classifier.network.head)

    edge_case_scores = dict(
        with_quality_score(documents(spark, enumerate(EDGE_CASE_TEXTS)), classifier)
        .select("text", "score")
        .collect()
    )
    assert edge_case_scores[None] == edge_case_scores[""] and all(
        0 <= score <= 1 for score in edge_case_scores.values()
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    classifier = fit_quality_classifier(
        docs, create_summary_df(spark, [], "doc_id bigint, quality int")
    )
    assert row_multiset(
        with_quality_score(docs, classifier).select("score", "found")
    ) == {(0.5, "own"): len(EDGE_CASE_TEXTS)}
    assert with_quality_score(docs.limit(0), classifier).isEmpty()
