"""Identify the wrapper slots that contain a page's main content."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from liftline.llm.html_tokens import HEADING_TAGS
from liftline.llm.wrappers import GROUP, SLOT, Node

# Tag names and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs button comment comments complementary
    consent contentinfo cookie cookies dialog disqus footer form header hidden masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies select share sidebar social sponsor
    sponsored subscribe widget""".split()
)
_CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_BODY_TEXT_TAGS = HEADING_TAGS - {"h1"} | {"p", "pre", "blockquote", SLOT}
# Share of its parent's prose a container must exceed to be selected; lower if it has a headline or <article> tag.
_MAIN_SHARE, _MARKED_SHARE = 0.6, 0.2
_MAX_LINK_DENSITY = 0.6
# Weight applied to the prose score of repeated records, such as user comments and teasers.
_RECORD_WEIGHT = 0.2
# Below this many prose characters per page, a headline's element is a title bar rather than the article container.
_TITLE_BAR_CHARACTERS = 200


class _Region(NamedTuple):
    """A node with boilerplate removed: this page's blocks, a prose score across all pages, and article signals."""

    node: Node
    parts: list[_Region]
    blocks: list[int]
    prose: float
    headline: _Region | None = None
    has_article: bool = False


def find_main_blocks(wrapper: Node) -> list[int]:
    """Return the sorted indices of the matched page's text blocks that belong to its article.

    Boilerplate, static template text and slots with high link density are removed first. The search
    then descends from the root into the container marked as the article, or else the one with most of
    the prose, stopping if that would drop body text. A headline preceding the container is retained.
    """
    region = _build_element_region(wrapper, False, frozenset())
    headline = None
    while (
        region
        and region.node.tag != "article"
        and (dominant_child := _find_dominant_region(region))
    ):
        for sibling in region.parts[: region.parts.index(dominant_child)]:
            headline = (
                sibling.headline
                if sibling.headline and sibling.headline.blocks
                else headline
            )
        region = dominant_child
    return (
        sorted(
            region.blocks
            + (headline.blocks if headline and not region.headline else [])
        )
        if region
        else []
    )


def _build_element_region(
    node: Node, in_article: bool, template_digests: frozenset[int]
) -> _Region | None:
    tag, *label_words = node.label.split(" ")
    merged_digests = (
        template_digests
        if template_digests.issuperset(node.template)
        else template_digests.union(node.template)
    )
    context = in_article or tag == "article", merged_digests
    parts = [
        (
            _build_slot_region(child, tag, *context)
            if child.texts
            else _build_element_region(child, *context)
        )
        for child in _flatten_groups(node)
    ]
    parts = list(filter(None, parts))
    if not parts:
        return None
    headline = next((part.headline for part in parts if part.headline), None)
    has_article = (tag == "article" and not node.repeated) or any(
        part.has_article for part in parts
    )
    is_record = (
        node.repeated and len(node.children) > 1 and tag != "section" and not headline
    )
    prose_score = sum(part.prose for part in parts) * (
        _RECORD_WEIGHT if is_record else 1
    )
    if tag in _BOILERPLATE_WORDS or not _BOILERPLATE_WORDS.isdisjoint(label_words):
        if not headline:
            return None
        # A form or layout class may wrap the whole page. For a title bar, keep only a page-specific headline.
        if not has_article and prose_score < _TITLE_BAR_CHARACTERS * node.seen:
            is_title = in_article or not headline.node.constants
            return _Region(node, [], headline.blocks, 0, headline) if is_title else None
    return _Region(
        node,
        parts,
        [block for part in parts for block in part.blocks],
        prose_score,
        headline,
        has_article,
    )


def _flatten_groups(node: Node) -> Iterator[Node]:
    for child in node.children:
        if child.label == GROUP:
            yield from (
                member._replace(repeated=member.repeated or member.seen > node.seen)
                for member in child.children
            )
        else:
            yield child


def _build_slot_region(
    node: Node, parent_tag: str, in_article: bool, template_digests: frozenset[int]
) -> _Region | None:
    total_chars, link_chars, blocks = node.texts
    if parent_tag == "h1" and (in_article or not node.template):
        title = _Region(node, [], [block_idx for block_idx, _ in blocks], 0)
        return title._replace(headline=title)
    is_menu = link_chars > _MAX_LINK_DENSITY * total_chars and not (
        in_article and parent_tag in _BODY_TEXT_TAGS
    )
    if is_menu or node.template:
        return None
    return _Region(
        node,
        [],
        [block_idx for block_idx, digest in blocks if digest not in template_digests],
        total_chars - link_chars,
    )


def _find_dominant_region(region: _Region) -> _Region | None:
    parts = [part for part in region.parts if part.blocks]
    containers = [part for part in parts if part.node.tag in _CONTAINER_TAGS]
    total_prose = sum(part.prose for part in parts)
    article_candidates = [
        part
        for part in containers
        if bool(part.headline)
        + part.has_article
        + (part.prose > _MARKED_SHARE * total_prose)
        >= 2
    ]
    if article_candidates:
        best = max(
            article_candidates,
            key=lambda part: (bool(part.headline), part.has_article, part.prose),
        )
        return (
            best if best.has_article or not _has_content_siblings(best, parts) else None
        )
    best = max(containers, key=lambda part: part.prose, default=None)
    if (
        best is None
        or best.prose <= _MAIN_SHARE * total_prose
        or _has_content_siblings(best, parts)
    ):
        return None
    return best


def _has_content_siblings(container: _Region, parts: list[_Region]) -> bool:
    """Return whether any sibling is body text or has the same non-generic label as the container."""
    label = container.node.label
    return any(
        part.node.tag in _BODY_TEXT_TAGS
        or (part.node.label == label and label not in ("div", "td", "tr"))
        for part in parts
        if part is not container
    )
