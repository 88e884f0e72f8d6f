"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text),
``labels`` (doc_id, quality) and ``pages`` (page_id, url, html).
"""

import logging
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlift.llm.byte_pairs import with_decoded_text, with_token_ids
from coverlift.llm.collocations import find_collocations
from coverlift.llm.decontamination import with_benchmark_matches
from coverlift.llm.html_text import extract_main_text
from coverlift.llm.language_id import fit_language_model, with_language
from coverlift.llm.packing import pack_pieces, tokenize_into_pieces
from coverlift.llm.pseudonyms import key_fingerprint, with_pseudonyms
from coverlift.llm.quality_classifier import fit_quality_classifier, with_quality_score
from coverlift.llm.quality_rules import evaluate_quality
from coverlift.llm.repeated_passages import remove_repeated_passages
from coverlift.llm.resampling import rank_by_importance
from coverlift.llm.simhash import near_duplicate_groups
from coverlift.llm.token_counts import length_histogram
from coverlift.llm.tokenizing import get_tokenizer_path

TOKENIZER_FILE = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.7
PHRASES_PER_LANGUAGE = 2000
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.coverlift.pseudonym.secret"
_PUBLIC_DEMO_KEY = "public key for trial runs"

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def get_sql_definition(job_name: str) -> str:
    """Return the equivalent DuckDB SQL for a job. Only a few jobs have a SQL definition."""
    return (files(__package__) / "sql" / f"{job_name}.sql").read_text(encoding="utf-8")


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymisation key. If unset, log a warning and use the public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if key is None:
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms", PSEUDONYM_KEY_CONF
        )
    return (_PUBLIC_DEMO_KEY if key is None else key).encode()


def key_fingerprint_column(key: bytes) -> Column:
    """Build the ``key_fingerprint`` column. It is ``public`` for the demo key, whose pseudonyms anyone can reverse."""
    return F.lit(
        "public" if key == _PUBLIC_DEMO_KEY.encode() else key_fingerprint(key)
    ).alias("key_fingerprint")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` modulo ``num_folds`` equals ``fold``. Null ids belong to no fold."""
    return F.expr(f"crc32(string(doc_id)) % {num_folds} <=> {fold}")


def quality_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers for its language and source."""
    return evaluate_quality(read_table(spark, sf_dir, "documents"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and list the matching items and their positions."""
    matched = with_benchmark_matches(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return matched.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "size(matches) AS n_items",
        "coalesce(array_max(matches.similarity), 0) AS similarity",
        "matches",
    )


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and return each text with its replacement positions and the key fingerprint."""
    key = get_pseudonym_key(spark)
    pseudonymised = with_pseudonyms(read_table(spark, sf_dir, "documents"), key)
    return pseudonymised.select(
        "doc_id",
        "text",
        F.size("replaced").alias("n_replaced"),
        "replaced",
        key_fingerprint_column(key),
    )


def token_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a histogram of document token counts, with totals, quantiles and retention at each length cutoff."""
    return length_histogram(
        read_table(spark, sf_dir, "documents"), get_tokenizer_path(TOKENIZER_FILE)
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        read_table(spark, sf_dir, "documents"), get_tokenizer_path(TOKENIZER_FILE)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a quality classifier, holding out a quarter of the labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, 4)
    classifier = fit_quality_classifier(
        docs, read_table(spark, sf_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return with_quality_score(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(0, 5)
    predictions = with_language(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents"))


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top collocations per language, with counts of the phrase (a), its parts (l, r) and all words (n)."""
    top_phrases = find_collocations(read_table(spark, sf_dir, "documents")).where(
        F.col("rank") <= PHRASES_PER_LANGUAGE
    )
    count_exprs = ["count AS a", "head_count AS l", "tail_count AS r", "all_words AS n"]
    return top_phrases.selectExpr("lang", "rank", "phrase", *count_exprs, "score")


def token_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenizer_path = get_tokenizer_path(TOKENIZER_FILE)
    encoded = with_token_ids(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), tokenizer_path
    )
    decoded = with_decoded_text(encoded.drop("text"), tokenizer_path)
    return decoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def importance_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark, and its rank if it is in the 10% sample."""
    docs, target = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return rank_by_importance(docs, target).drop("n_words")
