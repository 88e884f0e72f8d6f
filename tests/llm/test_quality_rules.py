import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from coverlift.llm.quality_rules import filter_by_quality, evaluate_quality
from coverlift.llm.robust import (
    McdSettings,
    chi_square_cdf,
    chi_square_quantile,
    fit_mcd,
)
from coverlift.operators.frames import create_summary_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    generate_text,
    words_of,
)


def counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def rows():
    """Ids below 1000 are inliers for their source. Tabular text is normal in one source and an outlier in the other."""
    rng = random.Random(1)

    def random_text():
        return generate_text(rng, rng.randint(60, 300))

    rows = [(i, random_text(), "aa", "blogs") for i in range(60)]
    rows += [
        (100 + i, random_text().replace(" ", " | "), "aa", "tables") for i in range(40)
    ]
    rows += [
        (200, random_text(), "aa", "rare"),
        (201, random_text(), None, None),
        (202, generate_text(rng, 60_000), "aa", "blogs"),
    ]
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace(" ", "!!! "),
    ]
    rows += [
        (1000 + i, corruptions[i % 3](random_text()), "aa", "blogs") for i in range(30)
    ]
    rows += [
        (1100, random_text().upper(), "bb", None),
        (1101, "again and " * 40),
        (1102, generate_text(rng, 49)),
    ]
    rows.insert(
        0, (1200, f"{generate_text(rng, 150_000)}\n" * 2 + generate_text(rng, 1000))
    )
    rows += [(2000 + i, *rows[-5][1:]) for i in range(300)]
    return rows + rows[1:4] + [(None, text) for text in EDGE_CASE_TEXTS]


@pytest.fixture(scope="module")
def verdicts(spark, rows):
    return evaluate_quality(documents(spark, rows)).collect()


def test_statistics_match_reference_counts(rows, verdicts):
    assert Counter(row[:7] for row in verdicts) == Counter(
        (row[0], *counts(row[1])) for row in rows
    )


def test_rejects_outliers_per_source_even_when_heavily_duplicated(verdicts):
    assert [
        row.doc_id
        for row in verdicts
        if row.kept != (row.doc_id is not None and row.doc_id < 1000)
    ] == []
    assert all((row.distance is None) == row.base_failed for row in verdicts)


def reference_mcd(points, ridge):
    """Run concentration steps from two initial estimates and return the centre and scatter of the better fit."""
    support_size = math.ceil(0.6 * len(points))
    consistency_factor = 0.6 / chi_square_cdf(chi_square_quantile(0.6, 7), 9)
    classical_estimate = (points.mean(axis=0), np.cov(points.T, bias=True) + ridge)
    fits = []
    for centre, scatter in [
        classical_estimate,
        (np.median(points.round(2), axis=0), np.eye(7)),
    ]:
        log_dets = [math.inf]
        while len(log_dets) < 2 or log_dets[-2] - log_dets[-1] >= 0.02:
            bins = np.floor(
                100
                * np.log1p(
                    (
                        (points - centre) @ np.linalg.inv(scatter) * (points - centre)
                    ).sum(1)
                )
            )
            weights = [
                np.clip(
                    (support_size - (bins < bin_id).sum()) / (bins == bin_id).sum(),
                    0,
                    1,
                )
                for bin_id in bins
            ]
            centre = np.average(points, axis=0, weights=weights)
            scatter = (
                consistency_factor * np.cov(points.T, aweights=weights, bias=True)
                + ridge
            )
            log_dets.append(np.linalg.slogdet(scatter).logabsdet)
        fits.append((log_dets[-1], centre, scatter))
    return min(fits, key=lambda fit: fit[0])[1:]


def apply_matrix_function(func, matrix):
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return eigenvectors @ np.diag(func(eigenvalues)) @ eigenvectors.T


def test_distances_and_kept_flags_match_reference_mcd(rows, verdicts):
    input_pdf = (
        pd.DataFrame(rows, columns=["doc_id", "text", "lang", "source"])
        .drop_duplicates("doc_id")
        .fillna("none")
    )
    docs = (
        pd.DataFrame(row.asDict() for row in verdicts if not row.base_failed)
        .astype({"doc_id": object})
        .merge(input_pdf)
    )
    is_first = ~docs.duplicated(["text", "lang", "source"]).to_numpy()
    lengths = docs[["word_chars"] * 5 + ["n_lines", "n_words"]].to_numpy()
    feature_counts = docs[
        [
            "n_symbols",
            "n_punctuation",
            "n_capitals",
            "n_digits",
            "n_dup_lines",
            "n_repeat_words",
        ]
    ]
    points = np.column_stack(
        [
            np.log(docs.word_chars / docs.n_words),
            np.sqrt(feature_counts / lengths[:, 1:]),
        ]
    )

    def median(values):
        return np.quantile(values[is_first], 0.5, axis=0, method="inverted_cdf")

    median_lengths = np.exp(median(np.log(lengths).round(4)))
    deviations = abs(points.round(4) - median(points.round(4)))
    spread = 1.482602218505602 * median(deviations)
    floor = 1.5 * (deviations[is_first] == 0).mean(axis=0) / median_lengths**0.5
    points = points / (spread + floor)
    ridge = np.diag((0.1 * spread + floor) / (spread + floor)) ** 2
    for (lang, source), group in docs.groupby(["lang", "source"]):
        centre, scatter = reference_mcd(points[is_first], ridge)
        for in_scope in (
            docs.lang == lang,
            (docs.lang == lang) & (docs.source == source),
        ):
            scope_points = points[is_first & in_scope]
            (scope_centre, scope_scatter), weight = (
                reference_mcd(scope_points, ridge),
                len(scope_points) ** 2,
            )
            centre = (weight * scope_centre + 8**2 * centre) / (weight + 8**2)
            weighted_log_sum = weight * apply_matrix_function(
                np.log, scope_scatter
            ) + 50**2 * apply_matrix_function(np.log, scatter)
            scatter = apply_matrix_function(np.exp, weighted_log_sum / (weight + 50**2))
        residuals = points[group.index] - centre
        squared_distances = (residuals @ np.linalg.inv(scatter) * residuals).sum(
            axis=1
        ) * np.minimum(group.n_words / median_lengths[-1], 1)
        assert list(group.distance**2) == pytest.approx(
            list(squared_distances), rel=1e-4
        )
        assert list(group.kept) == list(
            squared_distances <= chi_square_quantile(1 - 1e-7, 7)
        )


def test_shrinkage_decreases_smoothly_with_source_size(spark, chance):
    tabular_texts = [generate_text(chance, 150).replace(" ", " | ") for _ in range(60)]
    sizes = [2, 10, 15, 20, 29, 30, 60]
    rows = [(0, generate_text(chance, 150), "aa", "blogs") for _ in range(500)]
    rows += [
        (size, text, "aa", f"{size} tables")
        for size in sizes
        for text in tabular_texts[:size]
    ]
    by_size = (
        evaluate_quality(documents(spark, rows))
        .toPandas()
        .groupby("doc_id")[["kept", "distance"]]
        .mean()
    )
    assert by_size.distance[sizes].is_monotonic_decreasing and list(
        by_size.kept[[0, 2, 60]]
    ) == [1, 0, 1]
    assert list(by_size.loc[29]) == pytest.approx(list(by_size.loc[30]), rel=0.1)


def test_rejects_multivariate_outlier_with_typical_marginals(spark, chance):
    def make_text(n_periods, n_capitals):
        words = generate_text(chance, 400).replace(".", "").replace(",", "").split()
        punctuated = (word + "." * (i < n_periods) for i, word in enumerate(words))
        return " ".join(
            word.capitalize() if i < n_capitals else word
            for i, word in enumerate(punctuated)
        )

    count_pairs = [
        (n_sentences, n_sentences + chance.randint(-2, 2))
        for n_sentences in chance.choices(range(20, 80), k=200)
    ]
    rows = [
        (doc_id, make_text(*pair), "aa", "blogs")
        for doc_id, pair in enumerate([*count_pairs, (35, 65)])
    ]
    assert [
        row.doc_id
        for row in evaluate_quality(documents(spark, rows)).where("NOT kept").collect()
    ] == [200]


def test_filter_keeps_inliers_and_preserves_columns(
    spark, rows, too_large_to_broadcast
):
    docs = documents(spark, rows)
    filtered_df = filter_by_quality(docs.repartition(3))
    assert filtered_df.columns == docs.columns and row_multiset(
        filtered_df
    ) == row_multiset(docs.where("doc_id < 1000"))


@pytest.mark.parametrize("texts", [[], [None, "short"]])
def test_handles_corpus_with_no_valid_documents(spark, texts):
    assert [
        row.kept
        for row in evaluate_quality(documents(spark, enumerate(texts))).collect()
    ] == [False] * len(texts)


def test_mcd_fits_minimum_determinant_subset(spark):
    rng = np.random.default_rng(3)
    points = np.vstack(
        [rng.normal(size=(9, 2)) @ [[1, 0.9], [0, 0.2]], rng.normal([4, -4], 1, (5, 2))]
    )
    best_subset = min(
        combinations(points, 9),
        key=lambda subset: np.linalg.det(np.cov(np.transpose(subset))),
    )
    rows = [("cloud", *point) for point in points.tolist()] + [
        ("one point", 1.0, 2.0)
    ] * 3
    points_df = create_summary_df(spark, rows, "scope string, x0 double, x1 double")
    cloud_fit, single_point_fit = (
        fit_mcd(points_df, 2, McdSettings(min_spread=1e-3)).orderBy("scope").collect()
    )

    assert [cloud_fit.centre0, cloud_fit.centre1] == pytest.approx(
        np.mean(best_subset, axis=0)
    )
    precision = np.linalg.inv(np.cov(np.transpose(best_subset)))
    assert cloud_fit.weight0_1 / cloud_fit.weight0_0 == pytest.approx(
        2 * precision[0, 1] / precision[0, 0], rel=1e-3
    )
    assert single_point_fit[1:4] == pytest.approx((4 * math.log(1e-3), 1, 2))


def test_chi_square_quantiles():
    assert chi_square_quantile(0.975, 7) == pytest.approx(16.0128, abs=1e-4)
    assert chi_square_quantile(1 - 1e-7, 2) == pytest.approx(-2 * math.log(1e-7))
