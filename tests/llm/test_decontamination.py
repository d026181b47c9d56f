"""Tests for benchmark decontamination. All benchmark items and edits are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    COMMON_EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tipoff.llm import decontamination
from tipoff.llm.cgk import Walk, bounded_distance, infix_distance
from tipoff.llm.decontamination import (
    drop_contaminated,
    find_benchmark_items,
    flag_contaminated,
    normalise,
)
from tipoff.llm.item_index import ItemIndex

BENCHMARK_SCHEMA = "item_id long, text string"
SCANNED = {}
IN_BLOCKS = {"block_bytes": 2000}
JOINED = {"max_scans": 0}


def item_edit_distance(item, text):
    return infix_distance(item.encode(), b" " + normalise(text.encode()) + b" ")


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        num_deleted, inserted = rng.choice([(1, ""), (0, "x"), (1, "y")])
        text = text[:position] + inserted + text[position + num_deleted :]
    return text


@pytest.mark.parametrize("way", [SCANNED, IN_BLOCKS, JOINED])
def test_recall_against_brute_force_at_max_edit_rate(documents, way):
    rng = random.Random(1)
    items = [generate_text(rng, rng.randint(6, 60)) for _ in range(20)]
    copies = [apply_random_edits(rng, item, len(item) // 10) for item in items * 15]
    copies += [apply_random_edits(rng, item, len(item) // 3) for item in items]
    texts = [
        f"{generate_text(rng, rng.randint(0, 20))} {copy} {generate_text(rng, 5)}"
        for copy in copies
    ]
    expected = {
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := item_edit_distance(item, text)) <= len(item) // 10
    }
    docs = documents(enumerate(texts))
    benchmark = documents(enumerate(items), BENCHMARK_SCHEMA)
    matches_df = find_benchmark_items(docs, benchmark, **way)
    actual = set(map(tuple, matches_df.drop("text_hash").collect()))
    assert actual <= expected and len(expected) >= 290
    assert len(actual) >= 0.9 * len(expected)


@pytest.mark.parametrize("way", [SCANNED, JOINED])
def test_detects_exact_copies_at_any_offset(documents, way):
    rng = random.Random(2)
    items = [
        generate_text(rng, 60)[:size].strip() + "q"
        for size in (16, 20, 34, 35, 69, 70, 200)
    ]
    texts = ["z" * offset + item for item in items for offset in range(33)]
    docs = documents(enumerate(texts))
    benchmark = documents(enumerate(items), BENCHMARK_SCHEMA)
    assert drop_contaminated(docs, benchmark, **way).collect() == []


@pytest.mark.parametrize("way", [SCANNED, JOINED])
def test_handles_edge_cases_in_documents_and_benchmark(documents, either_join, way):
    rng = random.Random(3)
    item = "Été, " + generate_text(rng, 25)
    benchmark = [
        (1, item),
        (1, item),
        (2, item + "?"),
        (3, None),
        (4, "one"),
        (None, "la " * 30),
    ]
    long_text = f"{generate_text(rng, 200_000)} {item.upper().replace(' ', '!! ')}"
    rows = [
        *enumerate(COMMON_EDGE_CASE_TEXTS),
        (20, long_text),
        (21, item),
        (21, item),
        (21, "clean"),
    ]
    rows += [(None, item), (None, "clean"), (22, "la " * 3000)]
    docs = with_conflicting_columns(documents(rows))
    result_df = flag_contaminated(docs, documents(benchmark, BENCHMARK_SCHEMA), **way)
    flagged_df = result_df.filter("contaminated").orderBy("doc_id")[
        "doc_id", "item_ids", "edit_distance"
    ]
    null_id_row, *other_rows = ((i, [1, 2], 0) for i in (None, 20, 21, 21))
    assert flagged_df.collect() == [null_id_row, (5, [4], 0), *other_rows, (22, [], 0)]
    assert result_df.count() == len(rows)
    assert_columns_preserved(result_df)


@pytest.mark.parametrize("way", [SCANNED, JOINED])
def test_empty_tables(documents, way):
    docs = documents([(1, "a" * 40)])
    benchmark = documents([(1, "a" * 40)], BENCHMARK_SCHEMA)
    assert flag_contaminated(documents([]), benchmark, **way).collect() == []
    assert (
        drop_contaminated(docs, documents([], BENCHMARK_SCHEMA), **way).collect()
        == docs.collect()
    )


def test_walk_keys_match_scalar_cgk_embedding():
    rng = np.random.default_rng(4)
    walk = Walk.random(32, rng)
    windows = rng.integers(256, size=(32, 200), dtype=np.uint8)

    def compute_key(window):
        position = key = 0
        for moves, codes in zip(walk.moves, walk.codes):
            if position < len(window):
                key += codes[window[position]]
                position += moves[window[position]]
        return key

    assert walk.keys(windows).tolist() == list(map(compute_key, windows.T))


@settings(database=None)
@given(st.text("abc", min_size=1, max_size=70), st.text("abc", max_size=90))
def test_infix_distance_matches_dynamic_programming_reference(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (text_char != pattern_char),
                )
            )
    assert infix_distance(pattern.encode(), text.encode()) == min(row)
    assert bounded_distance(pattern.encode(), text.encode(), min(row)) == min(row)


def collect_matches(documents, texts, items, **options):
    docs = documents(enumerate(texts))
    benchmark = documents(enumerate(items), BENCHMARK_SCHEMA)
    return sorted(
        find_benchmark_items(docs, benchmark, **options).drop("text_hash").collect()
    )


def test_scan_and_join_strategies_return_same_fuzzy_matches(documents):
    rng = random.Random(5)
    items = [generate_text(rng, rng.randint(4, 50)) for _ in range(30)]
    texts = [
        f"{generate_text(rng, 9)} {apply_random_edits(rng, item, len(item) // 10)}"
        for item in items * 20
    ]
    scan_matches, *other_matches = (
        collect_matches(documents, texts, items, target_recall=0.6, **options)
        for options in (SCANNED, IN_BLOCKS, JOINED)
    )
    assert (
        other_matches == [scan_matches, scan_matches] and 200 < len(scan_matches) < 550
    )


@pytest.mark.parametrize("way", [SCANNED, JOINED])
def test_short_items_match_on_word_boundaries(documents, way):
    texts = [
        "What is 17 * 23?",
        "so: WHAT is 17*23, a or b",
        "somewhat is 17 23",
        "what is 17 230",
    ]
    matches = collect_matches(documents, texts, ["What is 17 * 23?", "B", "?!"], **way)
    assert matches == [(0, 0, 0), (1, 0, 0), (1, 1, 0)]


@pytest.mark.parametrize(
    ("rate", "recall", "way"), [(0.1, 1.0, JOINED), (0.35, 0.99, SCANNED)]
)
def test_unreachable_target_recall_falls_back_to_exact_search(
    documents, rate, recall, way
):
    rng = random.Random(6)
    items = [generate_text(rng, 14) for _ in range(5)]
    texts = [
        f"{generate_text(rng, 5)} {apply_random_edits(rng, item, int(rate * len(item)))}"
        for item in items * 12
    ]
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := item_edit_distance(item, text)) <= rate * len(item)
    ]
    options = {"max_edit_rate": rate, "target_recall": recall, **way}
    assert (
        collect_matches(documents, texts, items, **options) == expected
        and len(expected) >= 55
    )


@pytest.mark.parametrize("way", [SCANNED, JOINED])
def test_shared_instruction_prefix_does_not_inflate_candidate_pairs(
    documents, monkeypatch, way
):
    rng, indexes = random.Random(7), []
    instruction = "read the following question with care and choose the one best answer"
    items = [
        f"{instruction} {generate_text(rng, rng.randint(12, 25))}" for _ in range(400)
    ]
    clean_texts = [
        f"{generate_text(rng, 30)} {instruction} {generate_text(rng, 30)}"
        for _ in range(20)
    ]
    copies = [
        f"{generate_text(rng, 6)} {apply_random_edits(rng, item, len(item) // 11)}"
        for item in items[:200]
    ]

    def capture_index(*args):
        indexes.append(ItemIndex(*args))
        return indexes[-1]

    monkeypatch.setattr(decontamination, "ItemIndex", capture_index)
    matches = collect_matches(documents, copies + clean_texts, items, **way)
    assert (
        all(doc_id == item_id for doc_id, item_id, _ in matches) and len(matches) >= 180
    )
    num_candidates = sum(
        len(index.candidates([text.encode() for text in clean_texts]))
        for index in indexes
    )
    assert num_candidates < 0.03 * len(items) * len(clean_texts)
