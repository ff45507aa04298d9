"""Tokenize HTML into a balanced stream of block tags and text, tolerating malformed markup."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

OPEN, TEXT, CLOSE = "open", "text", "close"

# Elements that start a new block. Other elements are treated as inline.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section select summary table tbody
    td tfoot th thead tr ul""".split()
)
HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
# Maps each start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    **dict.fromkeys([*HEADING_TAGS, "p"], HEADING_TAGS),
}
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*+>?
            | (script|style|title|template|noscript|textarea|iframe|svg)(?![\w-]){_ATTRIBUTES_PATTERN}(?<!/)>
              (?:[^<]++|<(?!/\1))*+[^>]*+>?
            | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_LABEL_ATTRIBUTE_RE = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_ATTRIBUTE_RE = re.compile(
    r"""\shidden(?![\w-])|aria-hidden=.?true|display:\s*none""", re.IGNORECASE
)
# Classes such as "has-sidebar" describe the surrounding layout rather than the element itself.
_LAYOUT_CLASS_RE = re.compile(r"\b(?:has|with|without|no)[-_][\w-]+", re.IGNORECASE)
_IDENTIFIER_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def tokenize_html(page: str) -> Iterator[tuple[str, str, int]]:
    """Yield ``(OPEN, label, 0)``, ``(TEXT, text, link_chars)`` and ``(CLOSE, tag, 0)`` tokens in document order.

    A label is the tag name followed by the words in its class, id and role. Text tokens are never
    empty, and have character references decoded and whitespace collapsed. ``link_chars`` counts
    the characters inside links. Scripts, styles, the title and comments are dropped.
    """
    open_tags: list[str] = []
    for text, link_chars, closing_slash, tag, attributes in _iter_blocks(page):
        if text:
            yield TEXT, text, link_chars
        if tag not in _BLOCK_TAGS:
            continue
        if not closing_slash:
            while open_tags and (
                open_tags[-1] == "p" or open_tags[-1] in _IMPLIED_END_TAGS.get(tag, ())
            ):
                yield CLOSE, open_tags.pop(), 0
            open_tags.append(tag)
            yield OPEN, _build_label(tag, attributes) if attributes else tag, 0
        elif tag in reversed(open_tags):
            while (closed_tag := open_tags.pop()) != tag:
                yield CLOSE, closed_tag, 0
            yield CLOSE, tag, 0
    while open_tags:
        yield CLOSE, open_tags.pop(), 0


def _iter_blocks(page: str) -> Iterator[tuple[str, int, str, str, str]]:
    """Yield each block's text and link character count, plus the slash, name and attributes of the tag that ends it."""
    parts = iter([*_MARKUP_RE.split(page), None, "", "hr", ""])
    fragments: list[str] = []
    in_link, after_break, link_chars = False, False, 0
    for fragment, _, closing_slash, tag, attributes in zip(*[parts] * 5):
        if fragment:
            fragments.append(html.unescape(fragment))
            link_chars += in_link * len(fragment.strip())
            after_break = after_break and fragment.isspace()
        tag = tag.lower() if tag else ""
        if tag in _BLOCK_TAGS or tag == "hr" or (tag == "br" and after_break):
            text = " ".join("".join(fragments).split())
            yield text, min(link_chars, len(text)), closing_slash, tag, attributes
            fragments = []
            in_link = in_link and not closing_slash
            after_break = False
            link_chars = 0
        elif tag == "br":
            fragments.append(" ")
            after_break = True
        elif tag == "a":
            in_link = not closing_slash and "href" in attributes.lower()


def _build_label(tag: str, attributes: str) -> str:
    identifiers = _LAYOUT_CLASS_RE.sub(
        "", " ".join(_LABEL_ATTRIBUTE_RE.findall(attributes))
    )
    words = [word.lower() for word in _IDENTIFIER_WORD_RE.findall(identifiers)]
    if _HIDDEN_ATTRIBUTE_RE.search(_LABEL_ATTRIBUTE_RE.sub("", attributes)):
        words.append("hidden")
    return " ".join([tag, *dict.fromkeys(words)])
