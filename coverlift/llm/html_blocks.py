"""Parse a web page into a token stream and an outline of the elements that contain its text blocks.

The stream has one line per text block, prefixed with the block's tag. The outline classifies each element
from the page's markup alone; `unique_runs` later decides whether to trust that classification.
"""

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Element labels. FURNITURE is boilerplate that never contains the article. FRAME is a layout container, such
# as a form or sidebar, that may wrap the article but is not part of it. SUSPECT merely has a boilerplate
# keyword in its name, e.g. "related-work".
PLAIN, ARTICLE, MAIN, SUSPECT, FRAME, FURNITURE = range(6)
# Replaces the tag prefix of a block that is mostly link text.
LINKS = "a"

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
          |(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*>|\Z)
          |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
          |[!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# HTML tag sets: elements that never contain the article, block-level elements, and void elements.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer label menu nav object select svg template".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table td
    th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li td th tr".split())
# Keywords in class, id and role attributes: third-party content, general boilerplate, layout regions, and
# filler words that only qualify the others.
_AD_AND_COMMENT_WORDS = frozenset(
    "ad ads advert advertisement adverts comment comments replies sponsored".split()
)
_BOILERPLATE_WORDS = _AD_AND_COMMENT_WORDS.union(
    """breadcrumb breadcrumbs complementary consent contentinfo cookie cookies newsletter notice promo related
    share social sponsor subscribe""".split()
)
_LAYOUT_WORDS = frozenset(
    "banner dialog footer masthead menu modal nav navbar navigation popup sidebar".split()
)
_FILLER_WORDS = frozenset(
    """area articles bar block body bottom box buttons container inner item items links list main page post
    posts primary reader section site slot stories text thread top unit user widget wrap wrapper""".split()
)
_CONTENT_NAMES = frozenset("article content entry main main-content post story".split())
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\b(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""
)
# Modifier classes like "has-sidebar" or "tag-cookies" describe an element's content, not its role in the page.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?:\b|_)(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden\b|display\s*:\s*none|aria-hidden=.?true"""
)


class Element(NamedTuple):
    """An element spanning the blocks from ``first`` to ``end`` (exclusive), labelled with ``mark``."""

    first: int
    end: int
    mark: int


def _classify_name(attribute: str, name: str) -> int:
    words = set(re.findall("[a-z]+", name)) - _FILLER_WORDS
    if not words & (_BOILERPLATE_WORDS | _LAYOUT_WORDS):
        return PLAIN
    # An id is weak evidence: it is often generated from a section heading, such as "Cookies" or "Navigation".
    if (
        not words <= _BOILERPLATE_WORDS | _LAYOUT_WORDS
        or attribute == "id"
        and not words & _AD_AND_COMMENT_WORDS
    ):
        return SUSPECT
    return FRAME if words <= _LAYOUT_WORDS else FURNITURE


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str, in_content: bool) -> int:
    attributes = attributes.lower()
    labels_by_name = {
        name: _classify_name(attribute, name)
        for attribute, value in sorted(
            _NAME_ATTRIBUTE_PATTERN.findall(attributes), reverse=True
        )
        if attribute != "id" or tag in _BLOCK_TAGS and not re.fullmatch("h[1-6]", tag)
        for name in re.findall(r"""[^\s"']+""", _MODIFIER_CLASS_PATTERN.sub("", value))
    }
    if tag in ("html", "body", "main"):
        return MAIN if tag == "main" else PLAIN
    if tag in _BOILERPLATE_TAGS or _HIDDEN_PATTERN.search(attributes):
        return FURNITURE
    name_label = max(labels_by_name.values(), default=PLAIN)
    if labels_by_name.keys() & _CONTENT_NAMES:
        name_label = min(name_label, SUSPECT)
    if (tag == "article" or "articlebody" in labels_by_name) and name_label <= SUSPECT:
        return ARTICLE
    is_site_header = not in_content and (
        tag == "header"
        or tag == "div"
        and any("header" in name for name in labels_by_name)
    )
    return max(
        name_label, FRAME if tag == "form" else SUSPECT if is_site_header else PLAIN
    )


def parse_page(html: str) -> tuple[str, list[Element]]:
    """Return the page's token stream, with HTML entities decoded and whitespace collapsed, and its outline.

    The outline lists non-PLAIN elements and elements with multiple blocks, at any depth, children first.
    Malformed markup is tolerated: an end tag closes any elements left open inside it, and an unmatched
    end tag is ignored.
    """
    lines, outline, text_parts, link_chars = [], [], [], 0
    # One entry per open element: (tag, label, first block index, whether it is inline boilerplate).
    stack, open_counts = [("", PLAIN, 0, False)], Counter()
    block_tag, skip_text = "body", False

    def flush_block():
        nonlocal link_chars
        if block_text := " ".join("".join(text_parts).split()):
            lines.append(
                f"{LINKS if 3 * link_chars > 2 * len(block_text) else block_tag} {block_text}"
            )
        text_parts.clear()
        link_chars = 0

    def close_element(name):
        while open_counts[name]:
            closed_tag, label, first_block, _ = stack.pop()
            open_counts[closed_tag] -= 1
            if len(lines) - first_block > (label == PLAIN) and closed_tag not in (
                "html",
                "body",
            ):
                outline.append(Element(first_block, len(lines), label))
            if closed_tag == name:
                break

    for text, _, is_end_tag, name, attributes in zip(
        *[iter([*_MARKUP_PATTERN.split(html), None, "/", "html", ""])] * 5
    ):
        if text and not skip_text:
            text_parts.append(unescape(text))
            link_chars += len(text.strip()) if open_counts["a"] else 0
        if name is None:
            continue
        name = name.lower()
        is_block = name in _BLOCK_TAGS
        if name == "br":
            text_parts.append(" ")
        elif text_parts and is_block:
            flush_block()
        if is_end_tag:
            close_element(name)
        elif name not in _VOID_TAGS and (
            is_block or name == "a" or not attributes.endswith("/")
        ):
            if (
                is_block
                and block_tag == "p"
                or name == block_tag
                and name in _CLOSED_BY_SIBLING
            ):
                close_element(block_tag)
            # Inside code blocks, classes such as "comment" are only syntax highlighting.
            ignore_attributes = name == "a" or open_counts["pre"] or open_counts["code"]
            label = _classify_element(
                name,
                "" if ignore_attributes else attributes,
                open_counts["article"] + open_counts["main"] > 0,
            )
            first_block = len(lines) + (
                label != PLAIN and any(map(str.strip, text_parts))
            )
            # Inline boilerplate, such as a button, is skipped without splitting the enclosing paragraph.
            stack.append(
                (
                    name,
                    label,
                    first_block,
                    not is_block and (skip_text or label >= FRAME),
                )
            )
            open_counts[name] += 1
        tag, _, _, skip_text = stack[-1]
        if is_block:
            block_tag = tag if tag in _BLOCK_TAGS else "div"
    while len(stack) > 1:
        close_element(stack[-1][0])
    return "\n".join(lines), outline
