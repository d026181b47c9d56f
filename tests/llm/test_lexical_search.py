import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import (
    COMMON_EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tipoff.llm.lexical_search import TILE_TERMS, Bm25, ItemTile, rank_documents

ITEMS_SCHEMA = "item_id long, text string"


def terms(text):
    return Counter(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force(docs, items, top_k, k1=12, b=25):
    docs = [
        (doc_id, doc_tf, doc_tf.total())
        for doc_id, text in docs
        if (doc_tf := terms(text))
    ]
    n = len(docs)
    total_length = sum(length for *_, length in docs)
    doc_freq = Counter(term for _, doc_tf, _ in docs for term in doc_tf)
    idf = {
        t: math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1)))
        for t, d in doc_freq.items()
    }
    result = Counter()
    for item_id, text in set(items):
        query_tf, hits = terms(text), []
        for doc_id, doc_tf, length in docs:
            norm = 100 - b + b * length * n // total_length
            score = sum(
                query_tf[t]
                * idf[t]
                * (10**9 * doc_tf[t] // (1000 * doc_tf[t] + k1 * norm))
                for t in query_tf.keys() & doc_tf.keys()
            )
            hits += [(-score, doc_id is None, doc_id or 0, doc_id)] * (score > 0)
        top_hits = enumerate(sorted(hits, key=lambda hit: hit[:3])[:top_k], 1)
        result.update((item_id, rank, hit[3], -hit[0]) for rank, hit in top_hits)
    return result


@pytest.mark.parametrize("block_bytes", [1 << 20, 2500])
def test_rankings_match_brute_force(documents, block_bytes):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(1, 60)) for _ in range(1400)] + [
        "Tied, TIED 42 é"
    ] * 700
    docs = list(
        enumerate([*texts, *COMMON_EDGE_CASE_TEXTS, generate_text(rng, 400_000)], -1500)
    )
    docs += [
        docs[0],
        docs[0],
        (None, "tied tied 42 é"),
        (None, "lonely"),
        (7, "lonely"),
    ]
    rng.shuffle(docs)
    items = [(i, generate_text(rng, rng.randint(1, 9))) for i in range(150)]
    items += [
        *enumerate(COMMON_EDGE_CASE_TEXTS, 200),
        (300, "tied É"),
        (None, "lonely"),
        (0, "unknown"),
    ]
    items += [items[0], (1, texts[0])]
    input_dfs = (
        with_conflicting_columns(documents(docs)),
        documents(items, ITEMS_SCHEMA),
    )
    result = rank_documents(*input_dfs, top_k=7, block_bytes=block_bytes)
    assert result.dtypes == list(
        zip(result.columns, ["bigint", "int", "bigint", "bigint"])
    )
    assert Counter(map(tuple, result.collect())) == brute_force(docs, items, 7)


def test_long_item_scores_are_exact_beyond_double_precision(documents):
    rng = random.Random(2)
    docs = [
        (0, "rare " * 999 + generate_text(rng, 5000)),
        *((i, generate_text(rng, 9)) for i in range(1, 3000)),
    ]
    items = [(1, "rare " * 1_500_001 + generate_text(rng, 9000)), (2, "ta")]
    result = rank_documents(
        documents(docs), documents(items, ITEMS_SCHEMA), 3, Bm25(9, 1), 1 << 30
    )
    assert Counter(map(tuple, result.collect())) == brute_force(docs, items, 3, 9, 1)
    assert max(row.score for row in result.collect()) > 2**53


def test_tile_product_is_exact_at_maximum_impacts():
    rng = np.random.default_rng(3)
    n_terms = 2 * TILE_TERMS + 5
    weights = rng.integers(2**29, size=(3, n_terms))
    impacts = rng.integers(999_990, 1_000_001, size=(4, n_terms))
    tile = ItemTile(*np.indices(weights.shape).reshape(2, -1), weights.ravel())
    scores = tile.scores(4, *np.indices(impacts.shape).reshape(2, -1), impacts.ravel())
    assert (scores == weights @ impacts.T).all()


def test_length_norms_do_not_overflow_on_large_corpus():
    assert Bm25().length_norms(np.array([10**8]), 10**11, 10**14).tolist() == [
        75 + 25 * 10**5
    ]


def test_handles_empty_inputs_and_rejects_invalid_top_k(documents):
    docs = documents([(1, "word")])
    items = documents([(1, "word")], ITEMS_SCHEMA)
    assert rank_documents(documents([]), items).collect() == []
    assert rank_documents(documents([(None, None)]), items).collect() == []
    assert rank_documents(docs, documents([], ITEMS_SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        rank_documents(docs, items, top_k=0)
