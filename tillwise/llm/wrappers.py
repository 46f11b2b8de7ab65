"""Wrapper induction: infer union-free regular expressions over HTML tags by aligning pages.

A pattern is a text slot, an element or a group of patterns, and may be optional or repeated; there is no
alternation (Crescenzi, Mecca and Merialdo, 2001). Each page starts as a pattern with no optional nodes. A mismatch
between two patterns becomes a repeated group if it repeats its siblings, and an optional one otherwise. A wrapper
is the pattern of a whole site, and each of its nodes aggregates statistics from the pages aligned with it.
"""

import json
import zlib
from collections.abc import Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

from tillwise.llm.html_tokens import (
    CLOSE,
    BOILERPLATE_PREFIX,
    HEADINGS,
    PROSE_TAGS,
    TEXT,
    TextBlock,
)

GROUP = "()"
_MAX_GROUP_LENGTH = 4


class Evidence(NamedTuple):
    """Statistics for one pattern node. Equal min and max checksums mean that all texts (or pages) were the same."""

    pages: int = 1
    instances: int = 1
    chars: int = 0
    link_chars: int = 0
    least_text: int = 0
    least_page: int = 0
    greatest_text: int = 0
    greatest_page: int = 0

    def plus(self, other: "Evidence") -> "Evidence":
        sums = map(int.__add__, self[:4], other[:4])
        return Evidence(
            *sums, *map(min, self[4:6], other[4:6]), *map(max, self[6:], other[6:])
        )


class Pattern:
    """A tree node labelled ``TEXT``, ``GROUP`` or by element. A page's text slots hold block indices in ``blocks``."""

    def __init__(
        self,
        label: str,
        children=(),
        optional=False,
        repeated=False,
        evidence=None,
        blocks=(),
    ):
        self.label = label
        self.children = list(children)
        self.optional = optional
        self.repeated = repeated
        self.evidence: Evidence | None = evidence
        self.blocks, self.instances = list(blocks), 1

    def __str__(self) -> str:
        inner = " ".join(map(str, self.children))
        body = (
            self.label
            if self.label == TEXT
            else f"({inner})" if self.label == GROUP else f"{self.label}[{inner}]"
        )
        return body + ("", "?", "+", "*")[self.optional + 2 * self.repeated]

    def walk(self) -> list["Pattern"]:
        """Return this node and its descendants in breadth-first order."""
        nodes = [self]
        for node in nodes:
            nodes += node.children
        return nodes

    def outline(self) -> str | tuple:
        """Return a structural signature for matching nodes. For generic elements it includes the child labels."""
        if self.label == GROUP:
            return tuple(child.outline() for child in self.children)
        if (
            self.label in PROSE_TAGS
            or self.label == TEXT
            or "." in self.label
            or self.label.startswith(BOILERPLATE_PREFIX)
        ):
            return self.label
        return self.label, frozenset(child.label for child in self.children)

    def to_json(self) -> str:
        def encode_node(node: Pattern) -> list:
            return [
                node.label,
                list(map(encode_node, node.children)),
                node.optional,
                node.repeated,
                node.evidence,
            ]

        return json.dumps(encode_node(self), separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> "Pattern":
        def decode_node(
            label: str, children: list, optional: bool, repeated: bool, evidence: list
        ) -> Pattern:
            return cls(
                label,
                [decode_node(*child) for child in children],
                optional,
                repeated,
                Evidence(*evidence),
            )

        return decode_node(*json.loads(text))


def build_page_pattern(tokens: list[str], blocks: list[TextBlock]) -> Pattern:
    """Build the pattern for one page, collapsing consecutive repeats into repeated nodes."""
    stack, n_blocks = [Pattern("html")], 0
    for token in tokens:
        if token == TEXT:
            stack[-1].children.append(Pattern(TEXT, blocks=[n_blocks]))
            n_blocks += 1
        elif token != CLOSE:
            stack.append(Pattern(token))
        elif (element := stack.pop()).children:
            element.children = _collapse_repeats(element.children)
            stack[-1].children.append(element)
    page = stack[0]
    page.children = _collapse_repeats(page.children)

    # Duplicate pages differ in adverts and dates, so fingerprint only the headings and the longest block.
    nodes = page.walk()
    heading_indices = [
        i
        for node in nodes
        if node.label in HEADINGS
        for slot in node.children
        for i in slot.blocks
    ]
    longest_text = max((block.text for block in blocks), key=len, default="")
    fingerprint = _checksum(
        "".join([blocks[i].text for i in heading_indices]) + longest_text
    )
    for node in nodes:
        text = "".join([blocks[i].text for i in node.blocks])
        link_chars = sum([blocks[i].link_chars for i in node.blocks])
        checksum = _checksum(text)
        node.evidence = Evidence(
            1,
            node.instances,
            len(text),
            link_chars,
            checksum,
            fingerprint,
            checksum,
            fingerprint,
        )
    return page


def generalise(pattern: Pattern, other: Pattern) -> Pattern:
    """Merge ``other`` into ``pattern`` in place so it matches both, and return it. ``other`` must not be reused."""
    if pattern.label != TEXT:
        children = []
        for child, other_child in _align_children(pattern, other):
            if child and other_child:
                children.append(generalise(child, other_child))
            else:
                children.append(child or other_child)
                children[-1].optional = True
        pattern.children = children
    pattern.optional |= other.optional
    pattern.repeated |= other.repeated
    pattern.instances += other.instances
    pattern.blocks += other.blocks
    if pattern.evidence:
        pattern.evidence = pattern.evidence.plus(other.evidence)
    return pattern


def copy_wrapper_stats(page: Pattern, wrapper: Pattern) -> None:
    """Copy statistics from wrapper nodes to the matching page nodes. Unmatched nodes are left unchanged."""
    page.evidence, page.repeated = wrapper.evidence, page.repeated or wrapper.repeated
    if page.children:
        for page_child, wrapper_child in _align_children(page, wrapper):
            if page_child and wrapper_child:
                copy_wrapper_stats(page_child, wrapper_child)


def prune(wrapper: Pattern, max_parts: int) -> Pattern:
    """Drop the optional nodes seen on the fewest pages until at most ``max_parts`` remain or none is optional."""
    nodes = wrapper.walk()
    if len(nodes) > max_parts:
        cutoff = sorted(node.evidence.pages for node in nodes)[-max_parts - 1]
        for node in nodes:
            node.children = [
                child
                for child in node.children
                if not child.optional or child.evidence.pages > cutoff
            ]
    return wrapper


def _checksum(text: str) -> int:
    return zlib.crc32(text.encode(errors="replace"))


def _collapse_repeats(nodes: list[Pattern]) -> list[Pattern]:
    """Collapse consecutive repeats of a node, or of a short node sequence, into one repeated node."""
    for size in range(1, _MAX_GROUP_LENGTH + 1):
        if len(nodes) < 2 * size:
            break
        signatures = [node.outline() for node in nodes]
        collapsed = []
        start = 0
        while start < len(nodes):
            stop = start + size
            while signatures[stop : stop + size] == signatures[start : start + size]:
                stop += size
            if stop == start + size:
                collapsed.append(nodes[start])
                start += 1
                continue
            for i in range(start + size, stop):
                generalise(nodes[start + (i - start) % size], nodes[i])
            collapsed.append(
                nodes[start]
                if size == 1
                else Pattern(GROUP, nodes[start : start + size])
            )
            collapsed[-1].repeated, start = True, stop
        nodes = collapsed
    return nodes


def _align_children(
    left: Pattern, right: Pattern
) -> Iterator[tuple[Pattern | None, Pattern | None]]:
    """Align the children of two patterns in order, pairing unmatched children with None."""
    if [child.label for child in left.children] == [
        child.label for child in right.children
    ]:
        return zip(left.children, right.children, strict=True)
    keys = (Pattern.outline, lambda pattern: pattern.label)
    return _match_common_runs(
        _regroup(left.children, right.children),
        _regroup(right.children, left.children),
        keys,
    )


def _match_common_runs(
    left: list[Pattern], right: list[Pattern], keys: tuple
) -> Iterator[tuple]:
    """Match the longest common runs by the first key function, then recurse on the gaps with the remaining keys."""
    if not (keys and left and right):
        yield from ((node, None) for node in left)
        yield from ((None, node) for node in right)
        return
    matcher = SequenceMatcher(None, list(map(keys[0], left)), list(map(keys[0], right)))
    for op, start, stop, other_start, other_stop in matcher.get_opcodes():
        run = left[start:stop]
        other_run = right[other_start:other_stop]
        yield from (
            zip(run, other_run, strict=True)
            if op == "equal"
            else _match_common_runs(run, other_run, keys[1:])
        )


def _regroup(nodes: list[Pattern], other_nodes: list[Pattern]) -> list[Pattern]:
    """Wrap each run in ``nodes`` that matches a group in ``other_nodes`` in a group node so the two can be aligned."""
    for group_signature in dict.fromkeys(
        other.outline() for other in other_nodes if other.label == GROUP
    ):
        signatures = tuple(node.outline() for node in nodes)
        grouped = []
        start = 0
        while start < len(nodes):
            size = (
                len(group_signature)
                if signatures[start : start + len(group_signature)] == group_signature
                else 1
            )
            first = nodes[start]
            evidence = first.evidence and Evidence(
                first.evidence.pages, first.evidence.instances
            )
            grouped.append(
                Pattern(GROUP, nodes[start : start + size], evidence=evidence)
                if size > 1
                else first
            )
            start += max(size, 1)
        nodes = grouped
    return nodes
