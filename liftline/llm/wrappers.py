"""Wrappers as union-free regular expressions, inferred by alignment (Crescenzi, Mecca and Merialdo, 2001).

An expression consists of tags, text slots, and optional or repeated groups. A parsed page is an
expression that matches only that page. ``generalise`` aligns two expressions and resolves each mismatch:
differing texts become a slot, recurring nodes of the same shape become a repeated group, and nodes
present on only one side become optional. Blocks that can appear in any order are modelled as a repeated
group of optional members, so no union is needed. Slots track statistics of the texts they have matched.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import groupby
from operator import add
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from liftline.llm.html_tokens import OPEN, TEXT, tokenize_html

PAGE, GROUP, SLOT = "#page", "#group", "#text"

# A text is part of the template if it appears in every occurrence of a node, on at least this many distinct pages.
_MAX_SAMPLE_PAGES = 4
_MAX_DEPTH = 100

_Shape = tuple[str, frozenset[str]]


class SlotTexts(NamedTuple):
    """Statistics of a slot's matched texts. ``blocks`` holds each text's index and digest during extraction."""

    characters: int
    linked: int
    blocks: tuple[tuple[int, int], ...] = ()


class ConstantTexts(NamedTuple):
    """Digests of the texts present in every occurrence of a node, and of a sample of the pages containing them."""

    digests: Sequence[int]
    witnesses: Sequence[int]


class Node(NamedTuple):
    """An element, group or slot, with its quantifier and occurrence count (``seen``)."""

    label: str
    children: tuple[Node, ...] = ()
    texts: SlotTexts | None = None
    constants: ConstantTexts | None = None
    seen: int = 1
    optional: bool = False
    repeated: bool = False

    def __str__(self) -> str:
        inner = "".join(map(str, self.children))
        body = {SLOT: SLOT, GROUP: inner, PAGE: inner}.get(
            self.label, f"<{self.label}>{inner}</{self.tag}>"
        )
        quantifier = ["", "+", "?", "*"][2 * self.optional + self.repeated]
        return f"({body}){quantifier}" if quantifier else body

    @property
    def tag(self) -> str:
        """The element's tag name."""
        return self.label.partition(" ")[0]

    @property
    def template(self) -> Sequence[int]:
        """The digests of texts that are constant across enough distinct pages to count as template text."""
        return (
            self.constants.digests
            if self.constants and len(self.constants.witnesses) == _MAX_SAMPLE_PAGES
            else ()
        )

    def walk(self) -> Iterator[Node]:
        """Yield this node and all of its descendants."""
        stack = [self]
        while stack:
            node = stack.pop()
            stack += node.children
            yield node


def parse(html: str, numbered: bool = False) -> tuple[Node, list[str]]:
    """Parse a page into its expression and texts. Elements deeper than 100 levels are flattened into their ancestor.

    An element with multiple children records all descendant texts, because template text may share a
    repeated slot with the article. Each digest covers the text, its links and its ancestor tags, so a menu
    entry does not cause the same words to be removed from an article.
    """
    tokens = list(tokenize_html(html))
    texts = [value for kind, value, _ in tokens if kind == TEXT]
    page_digests = (zlib.crc32(max(texts, key=len, default="").encode()),)
    stack: list[tuple[str, list[Node], int]] = [(PAGE, [], 0)]
    path_hashes = [0]
    digests: list[int] = []

    def build_element(label: str, children: list[Node], start: int) -> Node:
        if len(children) < 2:
            return Node(label, tuple(children))
        return Node(
            label, tuple(children), None, ConstantTexts(digests[start:], page_digests)
        )

    for kind, value, linked in tokens:
        if kind == TEXT:
            digest = xxh3_64_intdigest(value.encode(), path_hashes[-1] ^ linked)
            matched = SlotTexts(
                len(value), linked, ((len(digests), digest),) * numbered
            )
            stack[min(len(stack) - 1, _MAX_DEPTH)][1].append(
                Node(SLOT, (), matched, ConstantTexts((digest,), page_digests))
            )
            digests.append(digest)
        elif kind == OPEN:
            stack.append((value, [], len(digests)))
            path_hashes.append(
                xxh3_64_intdigest(value.partition(" ")[0].encode(), path_hashes[-1])
            )
        else:
            path_hashes.pop()
            if (closed := stack.pop())[1]:
                stack[-1][1].append(build_element(*closed))
    return build_element(*stack[0]), texts


def generalise(a: Node, b: Node) -> Node:
    """Merge two nodes with the same label into an expression that matches everything either one matches."""
    if a.texts:
        children = ()
        texts = SlotTexts._make(map(add, a.texts, b.texts))
    elif a.label == GROUP:
        children, texts = _merge_by_shape([a, b]), None
    elif len(a.children) == len(b.children) and all(
        x.label == y.label for x, y in zip(a.children, b.children)
    ):
        children = tuple(map(generalise, a.children, b.children))
        texts = None
    else:
        children = _resolve_tag_mismatch(a.children, b.children)
        texts = None
    constants = (
        a.constants and b.constants and _intersect_constants(a.constants, b.constants)
    )
    seen = a.seen + b.seen
    return Node(
        a.label,
        children,
        texts,
        constants,
        seen,
        a.optional or b.optional,
        a.repeated or b.repeated,
    )


def restored(fields: Sequence) -> Node:
    """Deserialise a node from its nested-list JSON representation."""
    label, children, texts, constants, *rest = fields
    children = tuple(map(restored, children))
    return Node(
        label,
        children,
        texts and SlotTexts(*texts[:2]),
        constants and ConstantTexts(*constants),
        *rest,
    )


def _intersect_constants(a: ConstantTexts, b: ConstantTexts) -> ConstantTexts | None:
    digests = sorted(set(a.digests).intersection(b.digests))
    return (
        ConstantTexts(digests, sorted({*a.witnesses, *b.witnesses})[:_MAX_SAMPLE_PAGES])
        if digests
        else None
    )


def _resolve_tag_mismatch(a: Sequence[Node], b: Sequence[Node]) -> tuple[Node, ...]:
    """Resolve a tag mismatch by collapsing repeats, then marking unmatched nodes as optional."""
    a, b = _collapse_repeats(a), _collapse_repeats(b)
    a, b = _align_groups(a, b), _align_groups(b, a)
    merged, start_a, start_b = [], 0, 0
    for idx_a, idx_b in [*_align_nodes(a, b), (len(a), len(b))]:
        merged += [
            node._replace(optional=True)
            for node in (*a[start_a:idx_a], *b[start_b:idx_b])
        ]
        merged += map(generalise, a[idx_a : idx_a + 1], b[idx_b : idx_b + 1])
        start_a, start_b = idx_a + 1, idx_b + 1
    return tuple(merged)


def _collapse_repeats(nodes: Sequence[Node]) -> list[Node]:
    """Collapse adjacent nodes of the same shape into a repeated node, and spans of recurring shapes into groups."""
    runs = [_merge_nodes(list(run)) for _, run in groupby(nodes, _shape)]
    shapes = [_shapes_within(node) for node in runs]
    last_index = {
        shape: idx for idx, run_shapes in enumerate(shapes) for shape in run_shapes
    }
    collapsed, start, end = [], 0, 0
    for idx, run_shapes in enumerate(shapes):
        end = max([end, idx, *(last_index[shape] for shape in run_shapes)])
        if idx == end:
            collapsed.append(
                _make_group(runs[start : end + 1]) if start < end else runs[idx]
            )
            start = idx + 1
    return collapsed


def _align_groups(nodes: Sequence[Node], other_nodes: Sequence[Node]) -> Sequence[Node]:
    """Wrap spans that match a single repetition of a group in ``other_nodes``, so that both sides can be aligned."""
    for shapes in (
        _shapes_within(other) for other in other_nodes if other.label == GROUP
    ):
        spans = groupby(nodes, lambda node: not shapes.isdisjoint(_shapes_within(node)))
        nodes = [
            node
            for in_group, span in spans
            for node in ([_make_group(list(span))] if in_group else span)
        ]
    return nodes


def _make_group(nodes: Sequence[Node]) -> Node:
    if len(nodes) == 1 and nodes[0].label == GROUP:
        return nodes[0]
    seen = sum(node.seen for node in nodes)
    optional = all(node.optional for node in nodes)
    return Node(
        GROUP, _merge_by_shape(nodes), seen=seen, optional=optional, repeated=True
    )


def _merge_by_shape(nodes: Sequence[Node]) -> tuple[Node, ...]:
    """Merge nodes into one per shape. All become optional unless they always occur together in the same order."""
    nodes = [
        member
        for node in nodes
        for member in (node.children if node.label == GROUP else [node])
    ]
    shapes = [_shape(node) for node in nodes]
    members: dict[_Shape, Node] = {}
    for shape, node in zip(shapes, nodes):
        members[shape] = generalise(members[shape], node) if shape in members else node
    is_periodic = shapes == list(members) * (len(shapes) // max(len(members), 1))
    return tuple(
        node if is_periodic else node._replace(optional=True)
        for node in members.values()
    )


def _merge_nodes(nodes: Sequence[Node]) -> Node:
    mid = len(nodes) // 2
    return (
        generalise(_merge_nodes(nodes[:mid]), _merge_nodes(nodes[mid:]))._replace(
            repeated=True
        )
        if mid
        else nodes[0]
    )


def _shape(node: Node) -> _Shape:
    """Return the key used to compare nodes structurally: the node's label and the set of its child labels."""
    return node.label, frozenset([child.label for child in node.children])


def _shapes_within(node: Node) -> set[_Shape]:
    return set(map(_shape, node.children)) if node.label == GROUP else {_shape(node)}


def _align_nodes(a: Sequence[Node], b: Sequence[Node]) -> list[tuple[int, int]]:
    """Return the index pairs of matching nodes in order, matching by shape first and then by label."""
    labels_a = [node.label for node in a]
    labels_b = [node.label for node in b]
    if labels_a == labels_b:
        return [(idx, idx) for idx in range(len(a))]
    shapes = (list(map(_shape, nodes)) for nodes in (a, b))
    pairs = []
    for _, start_a, end_a, start_b, end_b in SequenceMatcher(
        None, *shapes
    ).get_opcodes():
        matches = SequenceMatcher(
            None, labels_a[start_a:end_a], labels_b[start_b:end_b]
        ).get_matching_blocks()
        pairs += [
            (start_a + idx_a + n, start_b + idx_b + n)
            for idx_a, idx_b, size in matches
            for n in range(size)
        ]
    return pairs
