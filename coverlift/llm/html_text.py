"""Extract the main text of web pages by removing boilerplate repeated across pages of the same host.

The token streams of a host's pages are concatenated into a suffix array. An interval of suffixes that share
a prefix of ``min_tokens`` tokens and come from enough distinct pages is boilerplate, as is any block mostly
covered by such substrings. `unique_runs` then selects the article from the remaining blocks.

Large hosts are split into shards of bounded size, each with its own suffix array. A shard reports the
substrings that reach half of its proportional share of the page threshold. Unreported counts therefore sum to
less than half of the threshold, so a substring can only be boilerplate if its reported counts exceed the other
half. These few candidates are recounted in every shard, so the result is identical to that of a single suffix
array for the whole host.
"""

from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlift.llm.batches import ROW_OVERHEAD_BYTES, text_udf
from coverlift.llm.html_blocks import Element, parse_page
from coverlift.llm.suffix_arrays import build_suffix_array
from coverlift.llm.unique_runs import Block, select_article_blocks
from coverlift.llm.words import Words, coverage_mask, find_sorted, split_words
from coverlift.operators.skew import broadcast_join_if_small
from coverlift.session import in_tasks
from coverlift.sources.scratch import truncate_lineage

_SHARD_KEYS = ("host", "shard")
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_PARSED_PAGE_TYPE = pa.struct(
    {"stream": pa.binary(), "stream_bytes": pa.int64(), "outline": pa.list_(pa.int32())}
)


@dataclass(frozen=True)
class BoilerplateSettings:
    """Settings for boilerplate detection.

    Attributes:
        min_tokens: Minimum length of a repeated substring. Tokens are words and block tags.
        min_covered: Fraction of a block's tokens that repeated substrings must cover for the block to count
            as repeated. An ``h1`` headline must be fully covered.
        shared_share: Fraction of the host's pages, with a minimum of two pages, on which a substring must
            appear to count as boilerplate.
        template_share, template_pages: The higher fraction and the minimum page count required to remove a
            substring from inside an article, where it could be a quotation.
        shard_bytes: Target HTML size per suffix array. This bounds memory and does not affect the result.
    """

    min_tokens: int = 8
    min_covered: float = 0.6
    shared_share: float = 0.02
    template_share: float = 0.6
    template_pages: int = 5
    shard_bytes: int = 1 << 20


def _parse_pages(htmls: pa.Array) -> pa.Array:
    """Parse each page into a stream and outline. The stream is compressed, as it is shuffled and read three times."""

    def serialise_page(stream: str, outline: list[Element]) -> tuple:
        return (
            pa.compress(data := stream.encode(), "zstd", asbytes=True),
            len(data),
            list(chain(*outline)),
        )

    return pa.array(
        [serialise_page(*parse_page(html)) for html in htmls.to_pylist()],
        _PARSED_PAGE_TYPE,
    )


def _tokens(pages: pa.Table) -> Words:
    compressed = zip(
        pages["stream"].to_pylist(), pages["stream_bytes"].to_pylist(), strict=True
    )
    return split_words(
        pa.array(
            [pa.decompress(*stream, "zstd", asbytes=True) for stream in compressed],
            pa.string(),
        )
    )


def _count_distinct_pages(
    substring_ids: np.ndarray, pages: np.ndarray, n_substrings: int
) -> np.ndarray:
    """Count the distinct pages on which each substring occurs."""
    pairs = np.sort(substring_ids << 32 | pages)
    return np.bincount(
        pairs[np.diff(pairs, prepend=-1) != 0] >> 32, minlength=n_substrings
    )


def _build_substring_table(
    pages: pa.Table, hashes: np.ndarray, counts: np.ndarray
) -> pa.Table:
    host_columns = pages.select(["host", "host_pages", "shards"]).take(
        np.zeros(len(hashes), np.int64)
    )
    return host_columns.append_column(
        "substring", [hashes.view(np.int64)]
    ).append_column("pages", [counts])


def _find_shard_candidates(pages: pa.Table, settings: BoilerplateSettings) -> pa.Table:
    """Use a suffix array to find the substrings that reach half of this shard's share of the page threshold."""
    tokens = _tokens(pages)
    suffix_array, is_interval_start = build_suffix_array(
        tokens.hashes, settings.min_tokens
    )
    interval_ids = np.empty(len(suffix_array), np.int64)
    interval_ids[suffix_array] = np.cumsum(is_interval_start) - 1
    starts, hashes = tokens.shingles(settings.min_tokens)
    counts = _count_distinct_pages(
        interval_ids[starts], tokens.texts[starts], len(suffix_array)
    )[interval_ids[starts]]

    host_pages = pages["host_pages"][0].as_py()
    min_pages = max(2, settings.shared_share * host_pages)
    is_frequent = (2 * counts * host_pages >= min_pages * len(pages)) & (
        counts + host_pages - len(pages) >= min_pages
    )
    hashes, first_indices = np.unique(hashes[is_frequent], return_index=True)
    return _build_substring_table(pages, hashes, counts[is_frequent][first_indices])


def _find_occurrences(
    tokens: Words, substrings: pa.Table, settings: BoilerplateSettings
) -> tuple[np.ndarray, ...]:
    """Return the starting token position and the ``substrings`` row index of every occurrence."""
    target_hashes = substrings["substring"].to_numpy().view(np.uint64)
    order = np.argsort(target_hashes)
    starts, hashes = tokens.shingles(settings.min_tokens)
    match_indices = find_sorted(target_hashes[order], hashes)
    return starts[match_indices >= 0], order[match_indices[match_indices >= 0]]


def _count_shard_candidates(
    pages: pa.Table, candidates: pa.Table, settings: BoilerplateSettings
) -> pa.Table:
    if pages["shards"][:1].to_pylist() == [1]:
        return _build_substring_table(
            pages, candidates["substring"].to_numpy(), candidates["pages"].to_numpy()
        )
    tokens = _tokens(pages)
    starts, row_indices = _find_occurrences(tokens, candidates, settings)
    counts = _count_distinct_pages(row_indices, tokens.texts[starts], len(candidates))
    return _build_substring_table(
        pages, candidates["substring"].to_numpy()[counts > 0], counts[counts > 0]
    )


def _extract_shard_text(
    pages: pa.Table, repeated: pa.Table, settings: BoilerplateSettings
) -> pa.Table:
    tokens = _tokens(pages)
    block_starts = np.flatnonzero(tokens.data[tokens.starts - 1] == ord("\n"))
    block_sizes = np.diff(block_starts, append=len(tokens))
    lines = [
        line.partition(" ")
        for line in tokens.data.tobytes().decode().split("\n")
        if line
    ]
    tags = [tag for tag, _, _ in lines]

    positions, row_indices = _find_occurrences(tokens, repeated, settings)
    page_counts = repeated["pages"].to_numpy()[row_indices]
    meets_template_share = (
        page_counts
        >= settings.template_share
        * pages["host_pages"].to_numpy()[tokens.texts[positions]]
    )
    min_covered_tokens = block_sizes * np.where(
        [tag == "h1" for tag in tags], 1, settings.min_covered
    )
    repetition_levels = sum(
        np.add.reduceat(
            coverage_mask(starts, starts + settings.min_tokens, len(tokens)),
            block_starts,
        )
        >= min_covered_tokens
        for starts in (
            positions,
            positions[meets_template_share],
            positions[meets_template_share & (page_counts >= settings.template_pages)],
        )
    )
    blocks = list(map(Block, tags, block_sizes.tolist(), repetition_levels.tolist()))

    texts = []
    for (start, end), flat_outline in zip(
        pairwise(np.searchsorted(block_starts, tokens.bounds)),
        pages["outline"].to_pylist(),
    ):
        outline = list(
            map(Element, flat_outline[0::3], flat_outline[1::3], flat_outline[2::3])
        )
        article_indices = select_article_blocks(
            blocks[start:end], outline, settings.min_tokens
        )
        texts.append("\n\n".join(lines[start + index][2] for index in article_indices))
    return pages.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )


class _ShardedPages:
    """Parsed pages partitioned by host and shard. All passes over them reuse a single shuffle."""

    def __init__(self, pages: DataFrame, settings: BoilerplateSettings):
        host = F.coalesce(
            F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit("")
        ).alias("host")
        host_bytes = F.sum(
            F.greatest(F.octet_length("html"), F.lit(ROW_OVERHEAD_BYTES))
        )
        n_shards = F.least(
            F.ceil(host_bytes / settings.shard_bytes), F.count("*")
        ).alias("shards")
        host_stats = truncate_lineage(
            pages.groupBy(host).agg(F.count("*").alias("host_pages"), n_shards)
        )
        parsed = text_udf(
            _parse_pages, "stream binary, stream_bytes long, outline array<int>"
        )("html").alias("parsed")
        pages_with_stats = broadcast_join_if_small(
            pages.select("page_id", "url", host, parsed),
            host_stats,
            ["host"],
            "inner",
            "page_id",
        )
        shard_expr = (
            "pmod(xxhash64(page_id, url, spark_partition_id()), shards) AS shard"
        )
        self.rows = pages_with_stats.selectExpr(
            "* EXCEPT (parsed)", "parsed.*", shard_expr
        )
        self.settings = settings

    def with_all(self, substrings: DataFrame, func, schema) -> DataFrame:
        """Cogroup each shard's pages with all of their host's ``substrings`` and apply ``func``."""
        replicated = substrings.selectExpr(
            "host", "explode(sequence(0L, shards - 1)) AS shard", "substring", "pages"
        )
        cogrouped = self.rows.groupBy(*_SHARD_KEYS).cogroup(
            replicated.groupBy(*_SHARD_KEYS)
        )
        settings = self.settings
        return cogrouped.applyInArrow(
            lambda pages, host_substrings: func(pages, host_substrings, settings),
            schema,
        )

    def repeated(self) -> DataFrame:
        settings = self.settings
        counts_schema = (
            "host string, host_pages long, shards long, substring long, pages long"
        )
        min_pages_expr = f"greatest(2, {settings.shared_share}D * host_pages)"

        def sum_page_counts(shard_counts: DataFrame) -> DataFrame:
            return shard_counts.groupBy(
                "host", "host_pages", "shards", "substring"
            ).agg(F.sum("pages").alias("pages"))

        find_candidates = in_tasks(
            lambda pages: _find_shard_candidates(pages, settings)
        )
        candidates = sum_page_counts(
            self.rows.groupBy(*_SHARD_KEYS).applyInArrow(find_candidates, counts_schema)
        ).where(f"2 * pages > {min_pages_expr}")
        return sum_page_counts(
            self.with_all(candidates, _count_shard_candidates, counts_schema)
        ).where(f"pages >= {min_pages_expr}")


def find_repeated_substrings(
    pages: DataFrame, settings: BoilerplateSettings = BoilerplateSettings()
) -> DataFrame:
    """Return each host's boilerplate: the hash of every repeated ``substring`` and its count of ``pages``."""
    return (
        _ShardedPages(pages, settings).repeated().select("host", "substring", "pages")
    )


def extract_main_text(
    pages: DataFrame, settings: BoilerplateSettings = BoilerplateSettings()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from ``html`` for each row of ``pages``.

    The text is the article's blocks in page order, joined by two newlines, with HTML entities decoded and
    whitespace collapsed in each block. It is empty if the HTML is null or has no article. Pages are parsed in
    full regardless of length or nesting depth. Ties between runs of blocks go to the one that ends first.
    Pages whose URL has no host are grouped as a single host. Duplicate rows count as separate pages and get
    identical text. Other columns are ignored, and empty input produces empty output.
    """
    sharded_pages = _ShardedPages(pages, settings)
    output_schema = pages.select(
        "page_id", "url", F.lit(None).cast("string").alias("text")
    ).schema
    return sharded_pages.with_all(
        sharded_pages.repeated(), _extract_shard_text, output_schema
    )
