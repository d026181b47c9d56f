"""Main-text extraction by wrapper induction.

A host's pages are grouped by DOM structure, and the most representative page of each layout becomes
its pivot. Every page is aligned with its most similar pivot and votes on that pivot's slots. The
aggregated votes determine a wrapper: which slots are constant boilerplate and which one holds the
article. Pages are only compared with pivots, so this scales to hosts of any size. Induction uses
page outlines, which contain no text, so it never shuffles page content.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import lru_cache, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipoff.llm.batches import make_row_udf
from tipoff.llm.dom import Node, parse
from tipoff.llm.frames import (
    materialise_lookup_table,
    temp_column_name,
    utf8_bytes,
    text_or_empty,
    with_struct_fields,
)
from tipoff.llm.markup_rules import find_article_nodes
from tipoff.llm.wrappers import (
    LAYOUT_SIMILARITY,
    ROOT,
    SlotVotes,
    Wrapper,
    compute_page_votes,
    choose_pivots,
    learn_wrapper,
    layout_similarity,
)
from tipoff.sources.scratch import materialize

_SLOT_VOTES_SCHEMA = (
    f"array<struct<layout int, slot int, {' long, '.join(SlotVotes._fields)} long>>"
)
_WRAPPER_SCHEMA = (
    "article int, constant array<int>, menus array<int>, beside array<int>"
)


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Extract the article from ``html``, adding ``text``, ``n_chars`` (code points) and ``by_wrapper``.

    ``wrappers`` are induced from ``pages`` if not provided. Character references are decoded,
    whitespace within a block is collapsed, and blocks are joined by two newlines. A page that
    matches no wrapper for its host (e.g. its ``url`` is null) falls back to markup heuristics.
    Ties between wrappers go to the more common layout.

    Null pages and pages without an article yield empty text. Pages are never truncated by length or
    depth. IDs are not used, each input row yields one output row, and empty input yields empty
    output. Existing columns with the three output names are overwritten.
    """
    wrappers = induce_wrappers(pages) if wrappers is None else wrappers
    name = temp_column_name(pages)
    lookup_df = materialise_lookup_table(wrappers).select(F.struct("*").alias(name))
    schema = "text string, n_chars long, by_wrapper boolean"
    article = make_row_udf(pages.sparkSession, _extract_page_text, schema)(
        utf8_bytes("html"), F.col(name).layouts
    )
    return with_struct_fields(
        pages.join(lookup_df, _extract_host() == F.col(name).host, "left"), article
    ).drop(name)


def induce_wrappers(
    pages: DataFrame,
    min_share: float = 0.6,
    min_votes: int = 2,
    max_pivot_candidates: int = 32,
) -> DataFrame:
    """Return each ``host`` that has wrappers, with its ``layouts`` (``pivot`` outline and ``wrapper``).

    A layout requires more than ``min_votes`` distinct pages. A slot is constant if its text matches
    the pivot's on that many pages and on ``min_share`` of the non-pivot pages. Pivots are selected
    from a host's ``max_pivot_candidates`` most frequent structures, but all of its pages vote.
    """
    spark = pages.sparkSession
    html_df = pages.select(
        _extract_host().alias("host"), utf8_bytes("html").alias("html")
    ).filter("host != ''")
    outline_struct = make_row_udf(
        spark, _outline_and_fingerprint, "outline string, structure long"
    )(F.col("html"))
    outlines_df = materialize(
        with_struct_fields(html_df, outline_struct).drop("html").distinct()
    )
    pivots_df = materialise_lookup_table(
        _select_host_pivots(outlines_df, min_votes + 1, max_pivot_candidates)
    )

    slot_votes = make_row_udf(spark, _compute_slot_votes, _SLOT_VOTES_SCHEMA)(
        utf8_bytes("outline"), F.col("pivots")
    )
    vote_totals_df = (
        outlines_df.join(pivots_df, "host")
        .select("host", F.inline_outer(slot_votes))
        .groupBy("host", "layout", "slot")
        .agg(F.array(*map(F.sum, SlotVotes._fields)).alias("votes"))
        .groupBy("host", "layout")
        .agg(F.collect_list(F.struct("slot", "votes")).alias("tally"))
        .dropna()
        .join(pivots_df, "host")
        .withColumn("pivot", F.col("pivots")[F.col("layout")])
    )
    learn_udf = make_row_udf(
        spark,
        partial(_learn_layout_wrapper, min_share, min_votes),
        f"struct<{_WRAPPER_SCHEMA}>",
    )
    wrappers_df = vote_totals_df.withColumn(
        "wrapper", learn_udf(utf8_bytes("pivot"), F.col("tally"))
    )
    layout = F.when(
        F.col("wrapper.article").isNotNull(), F.struct("layout", "pivot", "wrapper")
    )
    hosts_df = wrappers_df.groupBy("host").agg(
        F.sort_array(F.collect_list(layout)).alias("layouts")
    )
    return hosts_df.filter(F.size("layouts") > 0)


def _select_host_pivots(
    outlines_df: DataFrame, min_pages: int, max_candidates: int
) -> DataFrame:
    """Select each host's pivot outlines, representing each structure by its shortest outline."""
    shortest_outline = F.min(F.struct(F.length("outline"), "outline"))["outline"]
    frequency_window = Window.partitionBy("host").orderBy(F.desc("pages"), "structure")
    candidates_df = (
        outlines_df.groupBy("host", "structure")
        .agg(F.count("*").alias("pages"), shortest_outline.alias("outline"))
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= max_candidates)
        .groupBy("host")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "pages", "outline"))).alias(
                "all"
            )
        )
    )
    pivots_udf = make_row_udf(
        outlines_df.sparkSession,
        partial(_choose_pivot_outlines, min_pages),
        "array<string>",
    )
    return candidates_df.select(
        "host", pivots_udf(F.to_json("all").cast("binary")).alias("pivots")
    )


def _extract_host() -> Column:
    host_pattern = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
    return F.lower(F.regexp_extract(text_or_empty("url"), host_pattern, 1))


def _parse_html_bytes(html: bytes) -> Node:
    return parse(html.decode("utf-8-sig", errors="replace"))


def _outline_and_fingerprint(html: bytes) -> tuple[str, int]:
    page = _parse_html_bytes(html)
    return json.dumps(page.outline(), separators=(",", ":")), sum(page.paths()) % 2**63


def _choose_pivot_outlines(min_pages: int, structures: bytes) -> list[str]:
    outlines, page_counts = zip(
        *((entry["outline"], entry["pages"]) for entry in json.loads(structures))
    )
    trees = [Node.from_outline(json.loads(outline)) for outline in outlines]
    return [outlines[index] for index in choose_pivots(trees, page_counts, min_pages)]


@lru_cache(maxsize=128)
def _parse_pivot(outline: str | bytes) -> tuple[list[Node], frozenset[int]]:
    """Parse a pivot outline into its slots and paths."""
    tree = Node.from_outline(json.loads(outline))
    return list(tree.walk()), tree.paths()


def _match_layout(page: Node, pivots: Sequence[str]) -> int | None:
    paths = page.paths()
    similarities = [
        layout_similarity(paths, _parse_pivot(pivot)[1]) for pivot in pivots
    ]
    return (
        similarities.index(max(similarities))
        if max(similarities, default=0) >= LAYOUT_SIMILARITY
        else None
    )


def _compute_slot_votes(outline: bytes, pivots: list[str]) -> list[tuple]:
    page = Node.from_outline(json.loads(outline))
    if (layout := _match_layout(page, pivots)) is None:
        return []
    votes = compute_page_votes(page, _parse_pivot(pivots[layout])[0])
    return [(layout, slot, *slot_votes) for slot, slot_votes in votes.items()]


def _learn_layout_wrapper(
    min_share: float, min_votes: int, pivot: bytes, tally: list[dict]
) -> Wrapper | None:
    votes = {entry["slot"]: SlotVotes(*entry["votes"]) for entry in tally}
    if votes[ROOT].pages <= min_votes:
        return None
    return learn_wrapper(_parse_pivot(pivot)[0], votes, min_share, min_votes)


def _extract_page_text(
    html: bytes, layouts: list[dict] | None
) -> tuple[str, int, bool]:
    page, blocks = _parse_html_bytes(html), []
    if (
        layout := _match_layout(page, [entry["pivot"] for entry in layouts or ()])
    ) is not None:
        wrapper = Wrapper(**layouts[layout]["wrapper"])
        slots = _parse_pivot(layouts[layout]["pivot"])[0]
        blocks = [
            block for node in wrapper.content(page, slots) for block in node.blocks
        ]
    text = "\n\n".join(
        blocks or (block for node in find_article_nodes(page) for block in node.blocks)
    )
    return text, len(text), bool(blocks)
