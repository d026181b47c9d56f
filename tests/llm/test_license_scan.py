"""License scan tests. All documents and edits to license wording are synthetic."""

import random
import re

import pytest

from tests.llm.texts import (
    COMMON_EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tipoff.llm import frames
from tipoff.llm.license_scan import scan_licenses
from tipoff.llm.license_templates import BASE_PHRASES, NAMES, NOTICES, Template
from tipoff.sources.scratch import materialize


def words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def edit_distance(pattern, tokens, anywhere=False):
    row = [0 if anywhere else pos for pos in range(len(tokens) + 1)]
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for pos, token in enumerate(tokens):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[pos + 1] + 1,
                    prev_row[pos] + (pattern_token != token),
                )
            )
    return min(row) if anywhere else row[-1]


def collect_license_scan(documents, texts, **options):
    return (
        scan_licenses(documents(enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )


def test_finds_all_base_phrase_occurrences(documents, either_join):
    rng = random.Random(1)
    fragments = (
        "cc|CC|by|BY|all rights|Reserved|general_public|license|licenſe|é|2|nc".split(
            "|"
        )
    )
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice([" ", "-", "\n", ""]) for _ in range(40)
        )
        for _ in range(200)
    ]
    texts += [
        *COMMON_EDGE_CASE_TEXTS,
        "cc by",
        "cc by " * 3000,
        generate_text(rng, 200_000) + " ALL RIGHTS RESERVED",
    ]
    for row in collect_license_scan(documents, texts):
        tokens = words(row.text)
        expected = sorted(
            (pos, phrase.label)
            for phrase in BASE_PHRASES
            for pattern in [words(phrase.text)]
            for pos in range(len(tokens))
            if tokens[pos : pos + len(pattern)] == pattern
        )
        assert [
            (span.start, span.label) for span in row.spans if span.is_base
        ] == expected
        assert row.n_words == len(tokens) and {label for _, label in expected} <= set(
            row.labels
        )


def test_distinguishes_similar_templates(documents):
    templates = (*NAMES, *NOTICES)
    rows = collect_license_scan(
        documents, [f"Read this. {template.text} The end." for template in templates]
    )
    for row, template in zip(rows, templates, strict=True):
        expected = (2, 2 + len(words(template.text)), template.label, 1.0, False)
        assert [span for span in row.spans if not span.is_base] == [expected]
        assert row.score == 1


def test_fuzzy_notice_matching_agrees_with_brute_force(documents):
    rng = random.Random(2)
    unrelated_notices = [
        notice for notice in NOTICES if notice.label in ("mit", "gpl", "isc", "mpl")
    ]
    cases = []
    for template in unrelated_notices * 60:
        tokens = [word.decode() for word in words(template.text)]
        for _ in range(rng.randint(1, len(tokens) // 3)):
            pos = rng.randrange(len(tokens))
            tokens[pos : pos + rng.randint(0, 1)] = ["changed"] * rng.randint(0, 1)
        cases.append(
            (
                template,
                " ".join(
                    [
                        generate_text(rng, rng.randint(0, 9)),
                        *tokens,
                        generate_text(rng, 3),
                    ]
                ),
            )
        )
    n_expected = n_detected = 0
    rows = collect_license_scan(
        documents, [text for _, text in cases], templates=unrelated_notices
    )
    for row, (template, text) in zip(rows, cases, strict=True):
        pattern = words(template.text)
        n_expected += edit_distance(pattern, words(text), anywhere=True) <= 0.2 * len(
            pattern
        )
        n_detected += len(row.spans)
        assert len(row.spans) <= 1
        for span in row.spans:
            distance = edit_distance(pattern, words(text)[span.start : span.end])
            assert span.label == template.label and distance <= 0.2 * len(pattern)
            assert row.score == pytest.approx(1 - distance / len(pattern))
    assert 0.98 * n_expected <= n_detected <= n_expected < len(cases)


def test_matches_notice_when_inserted_name_shifts_alignment_diagonal(documents):
    template = Template(
        "own", "a b c d e f g h i j k l m n o p q r s t", tolerance=0.15
    )
    text = "x a b c d e f g h i j Some Name Here k l m n o p q r s t x " + template.text
    (row,) = collect_license_scan(documents, [text], templates=[template])
    assert row.spans == [(1, 24, "own", 0.85, False), (25, 45, "own", 1.0, False)]


def test_handles_edge_case_rows_and_conflicting_columns(documents, either_join):
    rows = [(None, "MIT license"), (None, None), (1, "CC BY-NC"), (1, "clean")]
    rows += [(2, "All rights reserved")] * 50
    result = scan_licenses(with_conflicting_columns(documents(rows)))
    actual = {
        row.text: (row.labels, len(row.spans), row.score) for row in result.collect()
    }
    assert actual == {
        "MIT license": (["mit"], 1, 1),
        None: ([], 0, 0),
        "CC BY-NC": (["cc-by", "cc-by-nc"], 2, 1),
        "clean": ([], 0, 0),
        "All rights reserved": (["reserved"], 1, 1),
    }
    assert result.count() == len(rows)
    assert_columns_preserved(result, replaced=("n_words", "spans", "score"))
    assert scan_licenses(documents([])).collect() == []


def test_all_steps_use_native_operators(documents, monkeypatch):
    steps = []
    monkeypatch.setattr(
        frames, "materialize", lambda df: steps.append(df) or materialize(df)
    )
    steps.append(scan_licenses(documents([(1, "cc by")])))
    plans = " ".join(
        step._jdf.queryExecution().executedPlan().toString() for step in steps
    )
    assert len(steps) > 3 and not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", plans
    )


@pytest.mark.parametrize(
    "templates", [[], [Template("none", "?!")], [Template("any", "a b", 1.0)]]
)
def test_rejects_invalid_templates(documents, templates):
    with pytest.raises(ValueError):
        scan_licenses(documents([]), templates)
