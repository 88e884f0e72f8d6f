"""Test the jobs with production settings on the sample tables, and the pipeline on synthetic data."""

import hashlib
import html
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_hexdigest

import corpus_pipeline
from coverlift.llm import queries
from coverlift.llm.feistel import Feistel
from coverlift.llm.pseudonyms import pseudonymise_text
from coverlift.llm.tokenizing import get_tokenizer_path
from tests.comparing import assert_tables_equal, run_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture
def joined(spark, small_dir):
    """Return a function that runs a job and left-joins a sample table to the result on the table's first column."""

    def run_and_join(job, table_name):
        result_pdf = job(spark, small_dir).toPandas()
        input_pdf = pd.read_parquet(f"{small_dir}/{table_name}.parquet")
        return input_pdf.merge(
            result_pdf,
            "left",
            input_pdf.columns[0],
            suffixes=("_given", ""),
            validate="1:1",
        )

    return run_and_join


OUTPUT_SCHEMAS = {
    queries.quality_outliers: """doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint,
        n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean, distance double""",
    queries.benchmark_contamination: "doc_id bigint, contaminated boolean, n_items int, similarity double",
    queries.pseudonymised_documents: "doc_id bigint, text string, n_replaced int",
    queries.token_length_histogram: "n_tokens bigint, n_docs bigint",
    queries.page_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.packed_pieces: """doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint,
        sequence_id bigint, offset bigint""",
    queries.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.predicted_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.deduplicated_passages: "doc_id bigint, text string, n_words bigint, n_removed_words bigint",
    queries.phrase_collocations: """lang string, rank bigint, phrase string, a bigint, l bigint, r bigint,
        n bigint, score bigint""",
    queries.token_round_trips: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.importance_sample: "doc_id bigint, n_features bigint, weight bigint, score bigint, rank bigint",
}


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    """Write all four tables with edge-case texts and extra columns with conflicting names."""
    data_dir = tmp_path_factory.mktemp("odd")
    docs = documents(spark, enumerate([*EDGE_CASE_TEXTS, "so be it. " * 30]))
    docs = docs.selectExpr(
        "*",
        "doc_id AS item_id",
        "doc_id AS page_id",
        "lang AS url",
        "text AS html",
        "1 AS quality",
    )
    for table_name in ("documents", "benchmark", "pages", "labels"):
        docs.write.parquet(f"{data_dir}/{table_name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", OUTPUT_SCHEMAS)
def test_job_returns_expected_schema_on_edge_cases(spark, odd_dir, job):
    result_df = job(spark, odd_dir)
    expected = [tuple(column.split()) for column in OUTPUT_SCHEMAS[job].split(",")]
    assert result_df.dtypes[: len(expected)] == expected and result_df.collect()


def test_fingerprints_have_sixteen_hex_digits(spark, odd_dir):
    actual = dict(
        queries.simhash_groups(spark, odd_dir).select("doc_id", "fingerprint").collect()
    )
    assert [actual[0], actual[3], actual[4]] == [
        "0" * 16,
        xxh64_hexdigest(b"one", 42),
        xxh64_hexdigest(b"two words", 42),
    ]


def test_pseudonymised_documents_include_key_fingerprint(spark, odd_dir):
    assert (
        queries.pseudonymised_documents(spark, odd_dir).first().key_fingerprint
        == "public"
    )
    spark.conf.set(queries.PSEUDONYM_KEY_CONF, "a key made up for the test")
    custom_key_df = queries.pseudonymised_documents(spark, odd_dir)
    spark.conf.unset(queries.PSEUDONYM_KEY_CONF)
    assert re.fullmatch("[0-9a-f]{12}", custom_key_df.first().key_fingerprint)


def test_language_accuracy_on_held_out_set(joined):
    pdf = joined(queries.predicted_languages, "documents")
    assert list(pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in pdf.doc_id
    ]
    assert (pdf.lang_pred == pdf.lang)[pdf.held_out].mean() >= 0.98


def test_quality_accuracy_on_held_out_set(joined):
    pdf = joined(queries.quality_scores, "labels")
    assert list(pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in pdf.doc_id
    ]
    assert (pdf.predicted == pdf.quality)[pdf.held_out].mean() >= 0.95


def test_outliers_match_low_quality_labels(joined):
    pdf = joined(queries.quality_outliers, "labels").query("not base_failed")
    assert (pdf.kept == (pdf.quality == 1)).mean() >= 0.99


def test_extracts_article_text_from_pages(joined):
    for row in joined(queries.page_texts, "pages").itertuples():
        blocks = re.split(
            "<[^>]*>", re.search("<article>.*</article>", row.html, re.DOTALL)[0]
        )
        assert row.text == "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert row.n_chars == len(row.text)


def test_flags_documents_containing_benchmark_items(joined, small_dir):
    pdf = joined(queries.benchmark_contamination, "documents")
    items = pd.read_parquet(f"{small_dir}/benchmark.parquet").text.str.lower()
    contains_item = [
        any(item in text for item in items) for text in pdf.text.str.lower()
    ]
    assert any(contains_item) and list(pdf.contaminated) == contains_item


@pytest.mark.parametrize(
    "job", [queries.phrase_collocations, queries.importance_sample]
)
def test_job_matches_reference_sql(spark, small_dir, job):
    assert_tables_equal(
        job(spark, small_dir),
        run_sql(queries.get_sql_definition(job.__name__), small_dir),
    )


def test_digests_match_tokenizers_library(joined):
    pdf = joined(queries.token_round_trips, "documents")
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER_FILE))
    for row, encoding in zip(
        pdf.itertuples(), tokenizer.encode_batch(pdf.text.tolist()), strict=True
    ):
        decoded = tokenizer.decode(encoding.ids, skip_special_tokens=False)
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (np.array(encoding.ids, "<u4"), decoded.encode())
        ]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [
            len(encoding),
            *digests,
        ]


def test_pipeline_pseudonymises_and_packs_only_clean_documents(spark, chance, tmp_path):
    benchmark_item, clean_texts = generate_text(chance, 25), [
        generate_text(chance, chance.randint(80, 900)) for _ in range(40)
    ]
    # The email address is synthetic.
    clean_texts += [
        generate_text(chance, 5000),
        f"{generate_text(chance, 200)} ann@example.com",
    ]
    dirty_texts = [
        clean_texts[0],
        clean_texts[40].replace(" ", " EDIT ", 1),
        f"{generate_text(chance, 99)} {benchmark_item}",
        generate_text(chance, 99).upper(),
    ]
    rows = [
        (doc_id, text, "aa", "web")
        for doc_id, text in enumerate([*clean_texts, *dirty_texts, *EDGE_CASE_TEXTS])
    ]
    documents(spark, rows + rows[:2]).write.parquet(f"{tmp_path}/documents.parquet")
    pd.DataFrame({"item_id": [1], "text": [benchmark_item]}).to_parquet(
        tmp_path / "benchmark.parquet"
    )

    pieces = (
        corpus_pipeline.run(spark, str(tmp_path))
        .toPandas()
        .sort_values(["doc_id", "piece"])
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER_FILE))
    cipher = Feistel(queries.get_pseudonym_key(spark))
    expected = [
        [*tokenizer.encode(pseudonymise_text(text, cipher)[0]).ids, 1]
        for text in clean_texts
    ]
    actual = {
        doc_id: np.frombuffer(b"".join(ids), "<u4").tolist()
        for doc_id, ids in pieces.groupby("doc_id").ids
    }
    assert actual == dict(enumerate(expected))
    assert list(pieces.ids_crc32) == list(map(zlib.crc32, pieces.ids))


def test_pipeline_preserves_schema_on_empty_corpus(spark, small_dir):
    docs = documents(spark, [])
    *filter_stages, (_, final_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = stage(spark, docs, small_dir)
        assert filtered_df.dtypes == docs.dtypes and filtered_df.isEmpty()
    assert final_stage(spark, docs, small_dir).isEmpty()
