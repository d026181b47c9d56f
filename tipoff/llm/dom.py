"""Block-level DOM trees for web pages. All operations are iterative, so depth is unlimited."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest

HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table td th tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Inline elements whose content is not prose.
CONTROL_TAGS = frozenset("audio button canvas object select svg template video".split())
# Tags, roles and class or id keywords that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies responses search share sidebar social
    sponsor sponsored subscribe widget""".split()
)
HEADER_WORDS = frozenset(("header", "masthead"))
# A class or id matches only if its other words are all listed here, so "no-ads" and
# "binary-search" do not match.
QUALIFYING_WORDS = frozenset(
    """area article articles bar block bottom box buttons container form global inner item items
    left links list main outer page panel post posts primary reader right secondary section signup
    site slot thread top unit user wrap wrapper""".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1[^>]*>|\Z)
           | (/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)>?
           | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"\s(?:class|id|role|style|hidden)\b", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True, eq=False)
class Node:
    """A block element with ``children``, or a leaf with ``blocks`` of text.

    Consecutive text-only siblings with the same tag, label and role, such as an article's
    paragraphs, are merged into one leaf. ``shape`` hashes the subtree's structure, and ``digest``
    hashes a leaf's text. ``chars``, ``link_chars`` and ``size`` count the characters, link
    characters and nodes in the whole subtree.
    """

    tag: str
    label: str = ""
    role: str = ""
    chars: int = 0
    link_chars: int = 0
    digest: int = 0
    children: list[Node] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    shape: int = 0
    size: int = 1
    has_title: bool = False

    def walk(
        self, should_visit: Callable[[Node], bool] | None = None
    ) -> Iterator[Node]:
        """Yield this node and its descendants in document order, pruned by ``should_visit``."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(filter(should_visit, reversed(node.children)))

    def paths(self) -> frozenset[int]:
        """Return the hash of each distinct path of tags and labels below this node."""
        path_hashes, stack = set(), [(self, 0)]
        while stack:
            node, parent_hash = stack.pop()
            for child in node.children:
                child_hash = xxh3_64_intdigest(
                    f"{child.tag} {child.label}".encode(), parent_hash
                )
                path_hashes.add(child_hash)
                stack.append((child, child_hash))
        return frozenset(path_hashes)

    def outline(self) -> list[list]:
        """Serialise the nodes in document order, replacing each text with its length and digest."""
        return [
            [n.tag, n.label, n.role, n.chars, n.link_chars, n.digest, len(n.children)]
            for n in self.walk()
        ]

    @classmethod
    def from_outline(cls, outline: list[list]) -> Node:
        """Rebuild a tree from its ``outline``."""
        stack: list[Node] = []
        for *fields, n_children in reversed(outline):
            stack.append(
                cls(*fields, children=[stack.pop() for _ in range(n_children)])
            )
            stack[-1].seal()
        return stack[0]

    def seal(self) -> None:
        """Compute the shape, sizes and digest. Must be called on the children first."""
        self.shape = hash(
            (self.tag, self.label, *(child.shape for child in self.children))
        )
        self.has_title = self.tag == "h1" or self.role == "main"
        if self.blocks:
            self.chars = sum(map(len, self.blocks))
            self.digest = xxh3_64_intdigest("\n".join(self.blocks).encode())
        elif self.children:
            stats = zip(
                *((c.chars, c.link_chars, c.size, c.has_title) for c in self.children)
            )
            self.chars, self.link_chars, n_descendants, n_titles = map(sum, stats)
            self.size, self.has_title = (
                n_descendants + 1,
                self.has_title or n_titles > 0,
            )


def parse(html: str) -> Node:
    """Parse a page's visible text into a tree. Accepts any string, as a browser does."""
    builder, position = _TreeBuilder(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        _, is_end, tag, attributes = markup.groups()
        if is_end:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.add_text(html[position:])
    return builder.finish()


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, str]:
    """Return an element's label (the words in its class, id and role) and its inferred role."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    identifiers = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    word_sets = [
        set(map(str.lower, _NAME_WORD.findall(name))) for name in identifiers.split()
    ]
    label = " ".join(sorted(set().union(*word_sets)))
    style = values.get("style", "").lower()
    if tag in CONTROL_TAGS or "hidden" in values or _HIDDEN_STYLE.search(style):
        return label, "hidden"
    for landmark in ("article", "main"):
        if landmark in (tag, values.get("role", "").lower()):
            return label, landmark
    keywords = [
        words - QUALIFYING_WORDS
        for words in word_sets
        if tag != "a" and tag not in HEADINGS
    ]
    if tag in BOILERPLATE_TAGS or any(
        words and words <= BOILERPLATE_WORDS for words in keywords
    ):
        return label, "furniture"
    is_header = tag == "header" or any(
        words and words <= HEADER_WORDS for words in keywords
    )
    return label, "header" if is_header else ""


class _TreeBuilder:
    """Builds a node tree from tags and text, automatically closing unclosed elements."""

    def __init__(self) -> None:
        self.path = [Node("#page")]
        self.open_blocks: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0
        self.in_link = False
        # The inline element being skipped: its tag, nesting level and enclosing block's depth.
        self.skipped_tag = ""
        self.skipped_nesting = 0
        self.skipped_depth = 0

    def add_text(self, text: str) -> None:
        if not self.skipped_nesting:
            self.pieces.append(unescape(text))
            self.link_chars += len(self.pieces[-1].strip()) if self.in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        label, role = _classify_element(
            tag, attributes if _RELEVANT_ATTRIBUTE.search(attributes) else ""
        )
        if tag in BLOCK_TAGS:
            self._end_block()
            while self.path[-1].tag == "p" or self.path[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            if tag not in VOID_TAGS:
                self.path.append(Node(tag, label, role))
                self.open_blocks[tag] += 1
        elif tag == "br":
            self.pieces.append(" ")
        elif tag in VOID_TAGS or (role and attributes.endswith("/")):
            return
        elif self.skipped_nesting:
            self.skipped_nesting += tag == self.skipped_tag
        elif role in ("hidden", "furniture") and not self.open_blocks["pre"]:
            self.skipped_tag, self.skipped_nesting, self.skipped_depth = (
                tag,
                1,
                len(self.path),
            )
        elif tag == "a":
            self.in_link = True

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            remaining_open = max(self.open_blocks[tag] - 1, 0)
            while self.open_blocks[tag] > remaining_open:
                self._close()
        elif self.skipped_nesting:
            self.skipped_nesting -= tag == self.skipped_tag
        elif tag == "a":
            self.in_link = False

    def finish(self) -> Node:
        self._end_block()
        while len(self.path) > 1:
            self._close()
        for node in reversed(list(self.path[0].walk())):
            node.seal()
        return self.path[0]

    def _end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self._append(Node("#text", blocks=[text], link_chars=self.link_chars))
            self.pieces, self.link_chars = [], 0

    def _close(self) -> None:
        node = self.path.pop()
        self.open_blocks[node.tag] -= 1
        self.in_link = False
        if len(self.path) < self.skipped_depth:
            self.skipped_nesting = 0
        if len(node.children) == 1 and node.children[0].tag == "#text":
            text_node = node.children.pop()
            node.blocks, node.link_chars = text_node.blocks, text_node.link_chars
        if node.blocks or node.children:
            self._append(node)

    def _append(self, node: Node) -> None:
        siblings = self.path[-1].children
        last = (
            siblings[-1] if siblings and node.blocks and siblings[-1].blocks else None
        )
        if last and (last.tag, last.label, last.role) == (
            node.tag,
            node.label,
            node.role,
        ):
            last.blocks += node.blocks
            last.link_chars += node.link_chars
        else:
            siblings.append(node)
