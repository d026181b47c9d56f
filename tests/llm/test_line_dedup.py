import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    COMMON_EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tipoff.llm import bloom
from tipoff.llm.line_dedup import drop_repeated_lines, find_candidate_duplicate_lines


def brute_force(rows, min_chars, min_documents, choose_doc_id):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        is_duplicate = (
            len(normalize(line)) >= min_chars and len(doc_ids) >= min_documents
        )
        return not is_duplicate or doc_id == choose_doc_id(doc_ids - {None})

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def edge_case_rows():
    rng = random.Random(1)
    shared_lines = [generate_text(rng, 4) for _ in range(40)] + [
        "é" * 11,
        "É" * 12,
        "é" * 12,
        "",
    ]

    def generate_line():
        line = rng.choice(shared_lines) if rng.random() < 0.5 else generate_text(rng, 5)
        return (
            rng.choice(["", " ", "\t\x0b", "\xa0"])
            + rng.choice([line, line.title()])
            + "\r"
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 9))) for _ in range(80)
    ]
    long_text = "\n".join([shared_lines[0], "x"] * 20_000)
    rows = list(
        enumerate(
            [*texts, *COMMON_EDGE_CASE_TEXTS, long_text, shared_lines[0]], start=-5
        )
    )
    return (
        rows
        + rows[:3]
        + [(7, texts[0]), (None, texts[1]), (None, texts[2]), (None, None)]
    )


@pytest.mark.parametrize("keep, choose", [("first", min), ("last", max)])
def test_matches_brute_force_on_edge_cases(documents, either_join, keep, choose):
    rows = edge_case_rows()
    result = drop_repeated_lines(
        documents(rows), min_chars=12, min_documents=3, keep=keep
    )
    expected = Counter(brute_force(rows, 12, 3, choose))
    assert Counter(map(tuple, result.collect())) == expected
    assert sum(row[3] > 0 for row in expected) > 30


def test_duplicate_rows_count_as_one_document(documents):
    result = drop_repeated_lines(documents([(1, "x" * 50)] * 9 + [(2, "x" * 50)]))
    assert {row.n_dropped for row in result.collect()} == {0}


def test_duplicate_candidates_have_few_false_positives(documents, either_join):
    rng = random.Random(2)
    rows = [
        (i, "\n".join([generate_text(rng, 9) for _ in range(10)] + ["s" * 9]))
        for i in range(500)
    ]
    key_counts = Counter(
        row.key for row in find_candidate_duplicate_lines(documents(rows), 9).collect()
    )
    assert key_counts.pop(b"s" * 9) == 500
    assert len(key_counts) < 50


def test_bloom_filter_has_no_false_negatives_across_partitions_and_batches(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    hashes = spark.range(0, 1300, numPartitions=5).select(
        "id", F.xxhash64(F.col("id") % 1000)
    )
    hashes = hashes.toDF("id", "hash")
    candidates = bloom.filter_candidate_duplicates(
        hashes, bloom.build_duplicate_filter(hashes, 600), 600
    )
    assert {*range(300), *range(1000, 1300)} <= {row.id for row in candidates.collect()}


def test_handles_empty_input_and_conflicting_columns(documents, either_join):
    assert drop_repeated_lines(documents([])).collect() == []
    docs = with_conflicting_columns(documents([(i, "x" * 50) for i in range(5)]))
    result = drop_repeated_lines(docs)
    assert sorted(row.n_dropped for row in result.collect()) == [0, 1, 1, 1, 1]
    assert_columns_preserved(result, replaced=("n_lines",))
