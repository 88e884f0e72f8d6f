"""Select the blocks that form a page's article, given how often each block repeats across its host.

Repeated boilerplate has zero weight, regardless of position or markup. The remaining blocks are grouped into
runs, one per marked element and one for the rest of the page, and the article is located around the longest.
Markup covers the cases that repetition cannot: it decides between unique runs of similar length and excludes
non-repeating boilerplate (``FURNITURE``), such as user comments or ads that change on every page.
"""

from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

from coverlift.llm.html_blocks import (
    ARTICLE,
    FRAME,
    FURNITURE,
    LINKS,
    MAIN,
    PLAIN,
    SUSPECT,
    Element,
)

# Repetition levels within a host: not repeated, on some pages, on most pages of a small sample, or of a large enough one.
UNIQUE, SHARED, COMMON, TEMPLATE = range(4)
# Per-token weight when scoring a run. SHARED text still counts because it may be a republished article.
REPETITION_WEIGHTS = {UNIQUE: 4, SHARED: 1, COMMON: 0, TEMPLATE: 0}
# Factor by which an enclosing marked element boosts or penalizes a run's score.
MARKUP_FACTOR = 3
_PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())


class Block(NamedTuple):
    tag: str
    tokens: int
    repetition: int

    @property
    def is_headline(self) -> bool:
        return self.tag == "h1" and self.repetition < TEMPLATE


def _make_range_sum(values: Iterable[int]) -> Callable[[Element], int]:
    """Return a function that sums the per-block ``values`` within a given element."""
    prefix_sums = [0, *accumulate(values)]
    return lambda element: prefix_sums[element.end] - prefix_sums[element.first]


def _count_enclosing_elements(elements: Iterable[Element], n_blocks: int) -> list[int]:
    """Count how many of the ``elements`` contain each block."""
    deltas = [0] * (n_blocks + 1)
    for first, end, _ in elements:
        deltas[first] += 1
        deltas[end] -= 1
    return list(accumulate(deltas[:-1]))


class _Page:
    def __init__(
        self, blocks: Sequence[Block], outline: Sequence[Element], min_tokens: int
    ):
        self.blocks = blocks
        self.outline = outline
        self.min_tokens = min_tokens
        self.in_article, self.in_main = self.marked(ARTICLE), self.marked(MAIN)
        self.headline = next(
            (i for i, block in enumerate(blocks) if block.is_headline), -1
        )
        self.is_out = self._furniture()

    def marked(self, *marks: int) -> list[int]:
        return _count_enclosing_elements(
            (element for element in self.outline if element.mark in marks),
            len(self.blocks),
        )

    def _furniture(self) -> list[bool]:
        """Flag each block that is a navigation menu or lies inside a ``FURNITURE`` element.

        An element containing ``<main>``, or the headline and most of the unique text, is assumed to be an unclosed tag and ignored.
        """
        unique_tokens = _make_range_sum(
            block.tokens * (block.repetition == UNIQUE) for block in self.blocks
        )
        page = Element(0, len(self.blocks), PLAIN)
        boilerplate = []
        last_main_start = -1
        for element in self.outline:
            if element.mark == MAIN:
                last_main_start = element.first
            elif element.mark == FURNITURE and last_main_start < element.first:
                if not (
                    element.first <= self.headline < element.end
                    and 2 * unique_tokens(element) > unique_tokens(page)
                ):
                    boilerplate.append(element)
        block_contexts = zip(
            self.blocks,
            _count_enclosing_elements(boilerplate, len(self.blocks)),
            self.in_article,
        )
        return [
            in_boilerplate > 0 or block.tag == LINKS and not in_article
            for block, in_boilerplate, in_article in block_contexts
        ]

    def runs(self) -> list[list[int]]:
        """Group the indices of non-excluded blocks by their innermost marked element."""
        runs, unassigned, next_index = [], [], 0
        for first, end, _ in [
            *(element for element in self.outline if element.mark != PLAIN),
            (0, len(self.blocks), PLAIN),
        ]:
            unassigned += (i for i in range(next_index, end) if not self.is_out[i])
            next_index, run = max(next_index, end), []
            while unassigned and unassigned[-1] >= first:
                run.append(unassigned.pop())
            runs.append(run[::-1])
        return [run for run in runs if run]

    def longest_run(self) -> list[int]:
        """Return the highest-scoring run. Repeated text is only a fallback, for pages fully duplicated on their host."""
        penalties = self.marked(FRAME, SUSPECT)

        def is_content(i: int) -> bool:
            block = self.blocks[i]
            return (
                not penalties[i]
                or self.in_article[i] > 0
                or block.tag in _PROSE_TAGS
                or block.tokens >= self.min_tokens
            )

        def score_run(run: list[int]) -> tuple:
            first = run[0]
            blocks = [self.blocks[i] for i in run]
            factor = MARKUP_FACTOR ** (
                (self.in_article[first] > 0)
                + (self.in_main[first] > 0)
                - penalties[first]
            )
            weighted_length = sum(
                block.tokens * REPETITION_WEIGHTS[block.repetition] for block in blocks
            )
            is_titled_article = self.in_article[first] > 0 and any(
                block.is_headline for block in blocks
            )
            return (
                is_titled_article,
                factor * weighted_length,
                factor * sum(block.tokens for block in blocks),
            )

        return max(
            (run for run in self.runs() if any(map(is_content, run))),
            key=score_run,
            default=[],
        )

    def article(self) -> list[int]:
        blocks, run = self.blocks, self.longest_run()
        if not run:
            return []
        # A block is page content if it is repeated no more than the run's paragraphs and its highest-weighted block.
        top_index = max(
            run,
            key=lambda i: (
                blocks[i].tokens * REPETITION_WEIGHTS[blocks[i].repetition],
                blocks[i].tokens,
            ),
        )
        max_repetition = min(
            blocks[i].repetition for i in run if i == top_index or blocks[i].tag == "p"
        )
        is_content = [
            block.repetition <= max_repetition and not is_excluded
            for block, is_excluded in zip(blocks, self.is_out)
        ]
        count_prose = _make_range_sum(
            is_content[i] and block.tag in _PROSE_TAGS for i, block in enumerate(blocks)
        )

        peripheral = [
            element
            for element in self.outline
            if element.mark in (FRAME, SUSPECT)
            and not element.first <= run[0] < element.end
        ]
        is_peripheral = _count_enclosing_elements(peripheral, len(blocks))
        is_dropped = _count_enclosing_elements(
            (
                element
                for element in peripheral
                if element.mark == FRAME or not count_prose(element)
            ),
            len(blocks),
        )
        in_extent = self._extent(
            [i for i in range(len(blocks)) if is_content[i] and not is_peripheral[i]],
            run[0],
        )
        selected = [
            i
            for i in range(len(blocks))
            if in_extent[i] and not (is_dropped[i] or self.is_out[i])
        ]
        return (
            selected if max_repetition == TEMPLATE else self._without_template(selected)
        )

    def _extent(self, content_indices: list[int], anchor: int) -> list[int]:
        """Flag each block that lies within the article's boundaries.

        Uses the ``ARTICLE`` elements that contain content blocks, or else the smallest element that covers all prose
        and long content blocks. A ``MAIN`` element or the whole page is trimmed to the span of its content blocks.
        """
        blocks = self.blocks
        if self.in_article[anchor]:
            count_content = _make_range_sum(
                map(set(content_indices).__contains__, range(len(blocks)))
            )
            return _count_enclosing_elements(
                (
                    element
                    for element in self.outline
                    if element.mark == ARTICLE and count_content(element)
                ),
                len(blocks),
            )
        if self.in_main[anchor]:
            content_indices = [i for i in content_indices if self.in_main[i]]
            return [
                content_indices[0] <= i <= content_indices[-1]
                for i in range(len(blocks))
            ]
        prose_tokens = sum(
            blocks[i].tokens for i in content_indices if blocks[i].tag in _PROSE_TAGS
        )
        max_tokens = max(prose_tokens, *(blocks[i].tokens for i in content_indices))
        core_indices = [
            i
            for i in content_indices
            if blocks[i].tag in _PROSE_TAGS or 2 * blocks[i].tokens >= max_tokens
        ]
        enclosing = (
            element
            for element in self.outline
            if element.first <= core_indices[0] and core_indices[-1] < element.end
        )
        first, end, _ = next(enclosing, (0, len(blocks), PLAIN))
        if end - first == len(blocks):
            first, end = content_indices[0], content_indices[-1] + 1
        return [first <= i < end for i in range(len(blocks))]

    def _without_template(self, indices: list[int]) -> list[int]:
        """Drop ``TEMPLATE`` spans of at least ``min_tokens``, keeping shorter ones (headings) and less repeated text (quotations)."""
        retained = []
        for is_template, span in groupby(
            indices, lambda i: self.blocks[i].repetition == TEMPLATE
        ):
            span = list(span)
            if (
                not is_template
                or sum(self.blocks[i].tokens for i in span) < self.min_tokens
            ):
                retained += span
        return retained


def select_article_blocks(
    blocks: Sequence[Block], outline: Sequence[Element], min_tokens: int
) -> list[int]:
    """Return the sorted indices of the article's blocks. ``min_tokens`` is the minimum length of a repeated substring."""
    return _Page(blocks, outline, min_tokens).article()
