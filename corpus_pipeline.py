"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the source table directory. All
stages except the last return a DataFrame with the ``documents`` schema.

Every stage processes long texts without truncation, returns empty output for empty input, and accepts extra
columns with any name. The first four stages pass extra columns through unchanged; the last ignores them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlift.llm.decontamination import drop_contaminated
from coverlift.llm.packing import pack_pieces, tokenize_into_pieces
from coverlift.llm.pseudonyms import pseudonymise
from coverlift.llm.quality_rules import filter_by_quality
from coverlift.llm.queries import (
    TOKENIZER_FILE,
    key_fingerprint_column,
    get_pseudonym_key,
    read_table,
)
from coverlift.llm.simhash import drop_near_duplicates
from coverlift.llm.tokenizing import get_tokenizer_path
from coverlift.sources.scratch import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, highly repetitive, or outliers for their language and source.

    Null and empty texts count as too short. A null language or source forms its own group. Duplicate rows
    count once in the estimated statistics and are either all kept or all dropped.
    """
    return filter_by_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by SimHash, keeping the lowest id in each near-duplicate cluster.

    Null texts and texts with no words have fingerprint 0. Null ids sort last, and exact duplicate rows
    are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Only the text is checked. Null and empty texts are kept, and an empty benchmark drops nothing.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and update ``n_chars`` to match the new text.

    All rows are kept, including duplicates. A null text or ``n_chars`` stays null.
    """
    return pseudonymise(docs, get_pseudonym_key(spark))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    A null or empty text yields only the EOS token, and duplicate rows are packed separately.
    ``key_fingerprint`` identifies the pseudonymisation key.
    """
    packed_df = pack_pieces(
        tokenize_into_pieces(docs, get_tokenizer_path(TOKENIZER_FILE))
    )
    return packed_df.select(
        "*",
        F.crc32("ids").alias("ids_crc32"),
        key_fingerprint_column(get_pseudonym_key(spark)),
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
