import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from tests.llm.texts import (
    COMMON_EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tipoff.llm.frames import row_key, utf8_bytes
from tipoff.llm.substring_dedup import (
    _pack_leaves,
    plan_prefixes,
    remove_repeated_passages,
)
from tipoff.ml.tasks import ship_package


def brute_force(rows, window):
    tokenized_docs = [(text or "").encode().split() for _, text in rows]
    ngrams = [
        [b" ".join(t[i : i + window]) for i in range(len(t) - window + 1)]
        for t in tokenized_docs
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for (doc_id, _), words, doc_ngrams in zip(rows, tokenized_docs, ngrams):
        removed = {
            i + j
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        deduped_text = b" ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        yield doc_id, deduped_text, len(words), len(removed)


def edge_case_rows():
    rng = random.Random(1)
    passage = generate_text(rng, 120).split()

    def sample_excerpt():
        start = rng.randrange(60)
        return rng.choice([" ", "\n", " \t"]).join(
            passage[start : start + rng.randint(30, 45)]
        )

    texts = [
        f"{generate_text(rng, rng.randint(0, 40))} {sample_excerpt()} {generate_text(rng, 9)}"
        for _ in range(60)
    ]
    repeated = generate_text(rng, 35)
    duplicate_text = generate_text(rng, 80)
    texts += [
        f"{repeated} x {repeated}",
        "la " * 35,
        "lu " * 36,
        "a b c " * 500,
        generate_text(rng, 20_000),
    ]
    texts += [" ".join(rng.choices("ab", k=300)) for _ in range(5)] + [
        duplicate_text
    ] * 30
    rows = list(enumerate(texts + COMMON_EDGE_CASE_TEXTS))
    same_id_text = generate_text(rng, 50)
    return rows + [
        (500, same_id_text),
        (500, same_id_text),
        (500, generate_text(rng, 50)),
        (None, duplicate_text),
        (None, "z"),
    ]


@pytest.mark.parametrize(
    "window, group_bytes", [(35, 1 << 24), (35, 2000), (9, 3000), (1, 9000)]
)
def test_matches_brute_force_for_any_group_size(documents, window, group_bytes):
    rows = edge_case_rows()
    result = remove_repeated_passages(documents(rows), window, group_bytes).collect()
    actual = [
        (r.doc_id, b" ".join(r.text.encode().split()), r.n_words, r.n_removed)
        for r in result
    ]
    assert Counter(actual) == Counter(brute_force(rows, window))


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(
    documents, either_join
):
    rows = [
        (1, " x\na b c d\ty\n\nz a b c"),
        (2, "b c d e f g"),
        (3, "e f g"),
        (4, "a  b\n"),
    ]
    result_df = remove_repeated_passages(
        with_conflicting_columns(documents(rows)), window_words=3
    )
    actual = [
        (row.text, row.repeated_spans) for row in result_df.orderBy("doc_id").collect()
    ]
    assert actual == [
        (" x\ny\n\nz ", [(1, 5), (7, 10)]),
        ("", [(0, 6)]),
        ("", [(0, 3)]),
        ("a  b\n", []),
    ]
    assert_columns_preserved(result_df, replaced=("n_words",))


def test_passage_in_every_document_does_not_skew_group_sizes(spark, documents):
    rng = random.Random(2)
    passage = generate_text(rng, 20)
    rows = [
        (i, f"the {generate_text(rng, 30)} {passage} {generate_text(rng, 30)}")
        for i in range(3000)
    ]
    texts_df = documents(rows).select(*row_key(), utf8_bytes().alias("body"))
    ship_package(spark)
    plan = plan_prefixes(texts_df, 35, group_bytes=20_000)
    packed_leaves = _pack_leaves(
        pa.concat_batches(texts_df.toArrow().to_batches()), plan, 35
    )
    sizes = [
        len(zstandard.decompress(payload))
        for payload in packed_leaves["stretches"].to_pylist()
    ]
    assert len(plan.heavy) and max(sizes) < 2.5 * np.mean(sizes)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "a b")]])
def test_removes_nothing_from_empty_null_or_short_input(documents, rows):
    result = remove_repeated_passages(documents(rows)).collect()
    assert [row.n_removed for row in result] == [0] * len(rows)
