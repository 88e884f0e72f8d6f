import pytest

from coverlift.llm import repeated_passages
from coverlift.llm.repeated_passages import PassageSettings, remove_repeated_passages
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, words_of


def assert_matches_brute_force(spark, texts, settings):
    actual = (
        remove_repeated_passages(documents(spark, [*enumerate(texts)] * 2), settings)
        .orderBy("doc_id")
        .collect()
    )
    seen, window_size = set(), settings.min_words
    for text, row in zip(texts, actual, strict=True):
        words = words_of(text)
        windows = [
            " ".join(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        removed_indices = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(window_size)
        }
        seen.update(windows)
        assert words_of(row.text) == [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        assert (row.n_words, row.n_removed_words) == (len(words), len(removed_indices))
        for start, end in reversed(row.removed):
            text = text[:start] + text[end:]
        assert text == row.text
    return actual


def test_removes_fifty_word_passages_from_all_but_first_document(spark, chance):
    passage = generate_text(chance, 50, "cc")
    short_passage = generate_text(chance, 49)
    long_text = generate_text(chance, 40_000)
    texts = [
        f"{long_text} {passage} {short_passage}",
        *EDGE_CASE_TEXTS,
        "la " * 200,
        "la " * 60,
        long_text[len(long_text) // 2 :],
    ]
    for i in range(100):
        repeated = (
            passage,
            short_passage,
            passage.rsplit(maxsplit=1)[0],
            passage.replace(" ", "\n"),
        )[i % 4]
        texts.append(
            f"{generate_text(chance, i)} 😀{i} {repeated} é{i} {generate_text(chance, i % 7)}"
        )
    actual = assert_matches_brute_force(spark, texts, PassageSettings())
    assert [row.n_removed_words for row in actual[-100:]] == [50, 0, 0, 50] * 25


@pytest.mark.parametrize(
    "settings",
    [
        PassageSettings(10, 3, 10**6),
        PassageSettings(10, 2, 2),
        PassageSettings(9, 9, 2),
    ],
    ids=str,
)
def test_finds_all_repeated_windows_among_partial_matches(
    spark, chance, tiny_batches, settings
):
    texts = [" ".join(chance.choices("ab", k=chance.randint(0, 40))) for _ in range(50)]
    actual = assert_matches_brute_force(spark, texts, settings)
    assert any(0 < row.n_removed_words < row.n_words for row in actual)


@pytest.mark.parametrize(
    "settings",
    [PassageSettings(12, 3, 2, 60), PassageSettings(12, 5, 10**6, 10**6)],
    ids=str,
)
def test_deduplicates_periodic_texts_regardless_of_chunking(
    spark, chance, monkeypatch, settings
):
    monkeypatch.setattr(repeated_passages, "MAX_BROADCAST_KEYS", 0)

    def generate_periodic_words():
        return chance.choices(
            ["é ", "b\n", "c  "], k=chance.choice([1, 2, 3, 7, 13])
        ) * chance.randint(1, 14)

    texts = [
        "".join(
            word
            for _ in range(chance.randint(1, 5))
            for word in generate_periodic_words()
        )
        for _ in range(40)
    ]
    actual = assert_matches_brute_force(
        spark, [*texts, " " * 200 + "x" * 200 + " " + texts[0]], settings
    )
    assert any(0 < row.n_removed_words < row.n_words for row in actual)


def test_texts_without_shared_passages_are_unchanged(spark, chance):
    shared = generate_text(chance, 60)
    self_repeating = generate_text(chance, 60) * 2
    docs = documents(
        spark,
        [
            (1, shared),
            (2, shared),
            (3, self_repeating),
            (4, None),
            (5, "twin"),
            (5, "twin"),
        ],
    )
    actual = (
        remove_repeated_passages(docs).select("doc_id", "text", "n_words").collect()
    )
    assert sorted(actual) == [
        (1, shared, 60),
        (2, "", 60),
        (3, self_repeating, 119),
        (4, None, 0),
        (5, "twin", 1),
    ]


@pytest.mark.slow
def test_deduplicates_20mb_texts_of_one_repeated_word(spark):
    docs = spark.range(2).selectExpr(
        "id AS doc_id",
        "concat('first', id, repeat(' la', 7000000), ' last', id) AS text",
    )
    result_df = remove_repeated_passages(docs).selectExpr(
        "doc_id", "n_removed_words", "length(text)", "right(text, 12)"
    )
    assert sorted(result_df.collect()) == [
        (0, 0, 21_000_012, " la la last0"),
        (1, 7_000_000, 12, "first1 last1"),
    ]


def test_null_ids_sort_last_and_empty_corpus_returns_no_rows(spark, chance):
    text = generate_text(chance, 60)
    docs = documents(spark, [(None, text), (7, text)])
    assert dict(remove_repeated_passages(docs).select("doc_id", "text").collect()) == {
        None: "",
        7: text,
    }
    assert remove_repeated_passages(docs.limit(0)).isEmpty()
