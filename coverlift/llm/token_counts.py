"""Exact token statistics for a corpus, computed from a histogram of document lengths.

The corpus is tokenized once and aggregated by length. Totals, quantiles and truncation statistics
are then derived from suffix sums over the histogram, without rescanning the texts.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlift.llm.tokenizing import make_tokenizer_udf
from coverlift.operators.ordering import sort_within_groups


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return one row per distinct document length ``n_tokens``, with cumulative statistics.

    - ``n_docs``: number of documents of exactly this length;
    - ``docs_from``, ``tokens_from``: document and token counts for documents of at least this length;
    - ``share_up_to``: fraction of documents of at most this length;
    - ``truncated_tokens``: tokens remaining if every document is truncated to this length;
    - ``total_docs``, ``total_tokens``: corpus totals.

    No special tokens are added. Null and empty texts have length 0, duplicate rows are all counted,
    and very long texts are tokenized in full, in chunks (see `tokenizing`). Other columns are ignored,
    and an empty corpus returns no rows.
    """
    count_tokens = make_tokenizer_udf(
        docs.sparkSession,
        tokenizer_path,
        lambda _, offsets: pa.array(np.diff(offsets)),
        "long",
    )
    counts = (
        docs.select(count_tokens("text").alias("n_tokens")).groupBy("n_tokens").count()
    )
    length_totals = counts.selectExpr(
        "n_tokens", "-n_tokens AS place", "count AS docs", "count * n_tokens AS tokens"
    )
    suffix_sums = (
        sort_within_groups(length_totals, [], ["place"])
        .with_running_totals("docs", "tokens")
        .rows()
    )
    return suffix_sums.selectExpr(
        "n_tokens",
        "docs AS n_docs",
        "docs_through AS docs_from",
        "tokens_through AS tokens_from",
        "(docs_total - docs_through + docs) / docs_total AS share_up_to",
        "tokens_total - tokens_through + n_tokens * docs_through AS truncated_tokens",
        "docs_total AS total_docs",
        "tokens_total AS total_tokens",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability ``share``, return the smallest ``n_tokens`` that covers that fraction of documents."""
    exploded = histogram.withColumn(
        "share", F.explode(F.lit(list(probabilities)).cast("array<double>"))
    )
    return (
        exploded.where("share_up_to >= share")
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncation_stats(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut``, ``tokens_lost`` and the remaining ``truncated_tokens`` for each ``context_limit``."""
    exploded = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    # Suffix sums decrease with length, so the max selects those of the first length above the limit.
    over_limit = exploded.groupBy("context_limit", "total_tokens").agg(
        F.expr("max(if(n_tokens > context_limit, docs_from, 0)) AS docs_cut"),
        F.expr("max(if(n_tokens > context_limit, tokens_from, 0)) AS tokens_from"),
    )
    return over_limit.selectExpr(
        "context_limit",
        "docs_cut",
        "tokens_from - context_limit * docs_cut AS tokens_lost",
        "total_tokens - tokens_lost AS truncated_tokens",
    )
