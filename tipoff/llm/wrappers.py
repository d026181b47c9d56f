"""Wrapper induction: locate the article and its boilerplate for each page layout of a host.

Each layout is represented by a *pivot* page, whose nodes are called *slots*. Pages aligned with
the pivot vote on each slot with their text length, their link text length, and whether their text
matches the pivot's.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from tipoff.llm.dom import HEADINGS, Node
from tipoff.llm.markup_rules import MENU_LINK_SHARE, is_menu, iter_content_nodes
from tipoff.llm.tree_matching import align_trees

# Minimum Jaccard similarity of DOM paths for a page to match a layout.
LAYOUT_SIMILARITY = 0.5
# Similarity gain over the existing pivots that a new pivot must exceed.
PIVOT_GAIN = 0.2
# The article is the title's lowest ancestor with at least this fraction of the non-template text.
ARTICLE_SHARE = 0.25
ROOT = 0


class SlotVotes(NamedTuple):
    """Per-slot text lengths and counts of pages that fill it, match it, or mark it boilerplate."""

    pages: int = 0
    repeats: int = 0
    marked: int = 0
    chars: int = 0
    link_chars: int = 0


class Wrapper(NamedTuple):
    """Extraction rules for a layout: the ``article`` slot and the boilerplate slots within it.

    ``constant`` slots hold template text, ``menus`` hold navigation, and ``beside`` slots precede
    or follow the main content.
    """

    article: int
    constant: Sequence[int]
    menus: Sequence[int]
    beside: Sequence[int]

    def content(self, page: Node, slots: Sequence[Node]) -> list[Node]:
        """Return the article's content nodes, falling back to markup rules for unmatched nodes."""
        node_by_slot = {slot: node for node, slot in align_trees(page, slots[ROOT])}
        if (article := node_by_slot.get(slots[self.article])) is None:
            return []

        def iter_matches(slot_indices: Sequence[int]) -> Iterator[tuple[Node, Node]]:
            return (
                (node_by_slot[slots[i]], slots[i])
                for i in slot_indices
                if slots[i] in node_by_slot
            )

        template = [
            node
            for node, slot in iter_matches(self.constant)
            if node.digest == slot.digest
        ]
        template += [node for node, _ in iter_matches(self.menus) if is_menu(node)]
        template += [
            node for node, slot in iter_matches(self.beside) if node.label == slot.label
        ]
        excluded = {descendant for node in template for descendant in node.walk()}
        nodes = iter_content_nodes(article, page, in_article=article is not page)
        return [node for node in nodes if node not in excluded]


def layout_similarity(paths: frozenset[int], other_paths: frozenset[int]) -> float:
    """Return the Jaccard similarity of two pages' DOM paths."""
    return len(paths & other_paths) / max(len(paths | other_paths), 1)


def choose_pivots(
    trees: Sequence[Node], page_counts: Sequence[int], min_pages: int
) -> list[int]:
    """Return the index of one representative tree per layout, weighting trees by ``page_counts``.

    Pivots are added greedily while a candidate improves similarity by more than ``PIVOT_GAIN``
    for at least ``min_pages`` pages.
    """
    paths = [tree.paths() for tree in trees]
    similarity = np.array([[layout_similarity(a, b) for b in paths] for a in paths])
    similarity[similarity < LAYOUT_SIMILARITY] = 0
    pivots, best = [], np.zeros(len(trees))
    while (
        is_eligible := (similarity - best > PIVOT_GAIN) @ page_counts >= min_pages
    ).any():
        pivots.append(
            int((np.maximum(similarity - best, 0) @ page_counts * is_eligible).argmax())
        )
        best = np.maximum(best, similarity[pivots[-1]])
    return pivots


def compute_page_votes(page: Node, slots: Sequence[Node]) -> dict[int, SlotVotes]:
    """Align a page with the pivot and return its votes, keyed by slot index.

    A page whose headings and longest text match the pivot is treated as a duplicate, so its
    matching text does not count as evidence of a template.
    """
    node_by_slot = {slot: node for node, slot in align_trees(page, slots[ROOT])}
    repeated = {
        node for slot, node in node_by_slot.items() if node.digest == slot.digest != 0
    }
    leaves = [node for node in iter_content_nodes(page, page) if node.digest]
    signature_nodes = [node for node in leaves if node.tag in HEADINGS]
    signature_nodes += sorted(leaves, key=lambda node: node.chars)[-1:]
    if repeated.issuperset(signature_nodes):
        repeated = set()
    content_nodes = set(iter_content_nodes(page, page, in_article=True))
    return {
        index: SlotVotes(
            1,
            int(node in repeated),
            int(node not in content_nodes),
            node.chars,
            node.link_chars,
        )
        for index, node in enumerate(map(node_by_slot.get, slots))
        if node
    }


def learn_wrapper(
    slots: Sequence[Node],
    vote_totals: Mapping[int, SlotVotes],
    min_fraction: float,
    min_votes: int,
) -> Wrapper | None:
    """Learn a wrapper from a layout's aggregated votes, or return None if it has no body text."""
    votes = {
        slot: vote_totals.get(index, SlotVotes()) for index, slot in enumerate(slots)
    }
    min_repeats = max(min_fraction * (vote_totals[ROOT].pages - 1), min_votes)
    constant = {slot for slot in slots if votes[slot].repeats >= min_repeats}

    # Count body text characters, excluding constant text, links, headings and marked boilerplate.
    body_chars: dict[Node, float] = {}
    for slot in reversed(slots):
        stats = votes[slot]
        excluded_chars = sum(
            votes[c].chars - votes[c].link_chars - body_chars[c] for c in slot.children
        )
        is_body = (
            slot not in constant
            and slot.tag not in HEADINGS
            and 2 * stats.marked < stats.pages
        )
        body_chars[slot] = is_body * (stats.chars - stats.link_chars - excluded_chars)
    if body_chars[slots[ROOT]] <= 0:
        return None

    variable_slots = (
        s for s in slots if s not in constant and 2 * votes[s].marked < votes[s].pages
    )
    title = min(
        (s for s in variable_slots if s.tag in HEADINGS),
        key=lambda s: s.tag,
        default=None,
    )
    article, peripheral_slots = _find_article_slot(slots, body_chars, title)
    descendants = set(article.walk()) - {article}
    descendants -= {
        slot
        for slot in descendants
        if slot.tag in HEADINGS and article is not slots[ROOT]
    }
    menus = {
        s for s in descendants if votes[s].link_chars > MENU_LINK_SHARE * votes[s].chars
    }
    slot_groups = constant & descendants, menus, peripheral_slots
    slot_indices = (
        [i for i, slot in enumerate(slots) if slot in group] for group in slot_groups
    )
    return Wrapper(slots.index(article), *slot_indices)


def _find_article_slot(
    slots: Sequence[Node], body_chars: Mapping[Node, float], title: Node | None
) -> tuple[Node, set[Node]]:
    """Return the article slot and, if it is the root, any children outside the main content."""
    article = root = slots[ROOT]
    if title is None:
        while candidates := [
            c
            for c in article.children
            if c.children and 2 * body_chars[c] > body_chars[root]
        ]:
            article = candidates[0]
        return article, set()

    parents = {child: slot for slot in slots for child in slot.children}
    while body_chars[parents[title]] < ARTICLE_SHARE * body_chars[root]:
        title = parents[title]
    if parents[title] is not root:
        return parents[title], set()
    sections = root.children
    body = max(root.children, key=body_chars.get)
    content_indices = [
        index
        for index, section in enumerate(sections)
        if section is title
        or section.shape == body.shape
        or body_chars[section] >= ARTICLE_SHARE * body_chars[body]
    ]
    return root, {*sections[: content_indices[0]], *sections[content_indices[-1] + 1 :]}
