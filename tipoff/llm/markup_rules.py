"""Markup heuristics for extracting the article from a single page when no wrapper matches."""

from __future__ import annotations

from collections.abc import Iterator

from tipoff.llm.dom import HEADINGS, Node

# Outside an article or main landmark, nodes above this link density are treated as menus.
MENU_LINK_SHARE = 0.6

_LANDMARKS = ("article", "main")


def is_menu(node: Node) -> bool:
    """Return whether the node is a non-heading whose link density exceeds the menu threshold."""
    return node.tag not in HEADINGS and node.link_chars > MENU_LINK_SHARE * node.chars


def iter_content_nodes(
    root: Node, page: Node, in_article: bool = False
) -> Iterator[Node]:
    """Yield ``root`` and its descendants, skipping hidden, boilerplate and menu subtrees.

    An element containing the title and most of the ``page`` is kept even if marked as boilerplate.
    """
    stack = [(root, root.role in _LANDMARKS)]
    while stack:
        node, in_landmark = stack.pop()
        yield node
        for child in reversed(node.children):
            is_site_header = child.role == "header" and not (in_article or in_landmark)
            if (
                child.role == "furniture"
                or is_site_header
                or (is_menu(child) and not in_landmark)
            ):
                is_content = (
                    child.role in _LANDMARKS
                    or child.has_title
                    and 2 * child.chars > page.chars
                )
            else:
                is_content = child.role != "hidden"
            if is_content:
                stack.append((child, in_landmark or child.role in _LANDMARKS))


def find_article_nodes(page: Node) -> list[Node]:
    """Return the content nodes that make up the page's article.

    Tries article landmarks, then the main landmark, then the region around the title, and falls
    back to the whole page. If the selection has no title, the nearest preceding one is included.
    """
    nodes = list(iter_content_nodes(page, page))
    char_counts, nodes_with_title = {}, set()
    for node in reversed(nodes):
        content_children = [child for child in node.children if child in char_counts]
        char_counts[node] = (
            sum(map(char_counts.get, content_children)) if node.children else node.chars
        )
        if node.tag == "h1" or nodes_with_title.intersection(content_children):
            nodes_with_title.add(node)

    article_nodes = {
        node
        for region in _find_content_regions(page, char_counts, nodes_with_title)
        for node in region.walk()
    }
    if not nodes_with_title & article_nodes:
        preceding_nodes = nodes[
            : next(idx for idx, node in enumerate(nodes) if node in article_nodes)
        ]
        article_nodes.update(
            *[node.walk() for node in preceding_nodes if node.tag == "h1"][-1:]
        )
    return [node for node in nodes if node in article_nodes]


def _find_content_regions(
    page: Node, char_counts: dict[Node, int], nodes_with_title: set[Node]
) -> list[Node]:
    for role in _LANDMARKS:
        outer_nodes = page.walk(
            lambda node, role=role: node in char_counts and node.role != role
        )
        landmarks = [
            c
            for node in outer_nodes
            for c in node.children
            if c.role == role and c in char_counts
        ]
        if landmarks_with_title := [
            node for node in landmarks if node in nodes_with_title
        ]:
            return landmarks_with_title
        if 3 * sum(map(char_counts.get, landmarks)) > char_counts[page]:
            return landmarks
    region = page
    while subregions := [
        c
        for c in region.children
        if c in nodes_with_title and 2 * char_counts[c] > char_counts[page]
    ]:
        if not subregions[0].children:
            break
        region = subregions[0]
    return [region]
