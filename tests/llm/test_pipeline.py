import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.texts import generate_text, with_conflicting_columns
from tipoff.llm.queries import tokenizer_path
from tipoff.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RANDOM = random.Random(1)
NOTICE = generate_text(RANDOM, 15)
ITEM = generate_text(RANDOM, 30)
COPIED = generate_text(RANDOM, 4000)


def build_corpus():
    """Build synthetic documents: IDs 0-39 are clean, and the rest each exercise a pipeline stage."""
    rng = random.Random(2)
    texts = [
        (i, generate_text(rng, 60) + (f"\n{NOTICE}" if i < 6 else ""))
        for i in range(40)
    ]
    texts += [
        (50, None),
        (51, ""),
        (52, "123 456"),
        (60, COPIED),
        (61, COPIED + " more"),
    ]
    texts += [
        (70, f"{generate_text(rng, 20)} {ITEM.upper()}"),
        (None, generate_text(rng, 60)),
        texts[9],
    ]
    return [(i, text, "aa" if i else None, None, len(text or "")) for i, text in texts]


@pytest.fixture
def input_dir(documents, tmp_path):
    benchmark = documents([(1, ITEM)], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_produces_expected_output(spark, documents, input_dir):
    docs = input_df = with_conflicting_columns(
        documents(build_corpus(), DOCUMENTS_SCHEMA)
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, input_dir))
        stage_outputs[name] = docs.orderBy("doc_id").collect()

    def get_ids(name):
        return [row.doc_id for row in stage_outputs[name]]

    assert (
        get_ids("language_id")
        == get_ids("line_dedup")
        == [None, *sorted([*range(40), 9]), 60, 61, 70]
    )
    assert [
        row.doc_id for row in stage_outputs["line_dedup"] if NOTICE in row.text
    ] == [5]
    assert all(row.n_chars == len(row.text) for row in stage_outputs["line_dedup"])
    assert get_ids("simhash_near_dedup") == [None, *range(40), 60, 70]
    assert (
        get_ids("benchmark_decontamination")
        == get_ids("bpe_encoding")
        == [None, *range(40), 60]
    )
    tokenizer = Tokenizer.from_file(tokenizer_path())
    token_counts = [
        len(tokenizer.encode(row.text))
        for row in stage_outputs["benchmark_decontamination"]
    ]
    assert [row.n_tokens for row in stage_outputs["bpe_encoding"]] == token_counts


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_all_null_row(spark, documents, input_dir, name, stage):
    result = stage(
        spark, documents([(None,) * 5], DOCUMENTS_SCHEMA), input_dir
    ).collect()
    assert len(result) == (name != "language_id")


def test_long_text_is_not_truncated_and_text_emptied_by_dedup_has_no_tokens(
    spark, documents, input_dir
):
    rng = random.Random(3)
    long_text = "\n".join(generate_text(rng, 100) for _ in range(1500))
    texts = [NOTICE, long_text, f"{generate_text(rng, 150_000)} {ITEM}"]
    texts += [f"{generate_text(rng, 60)}\n{NOTICE}" for _ in range(5)]
    rows = [(i, text, "aa", "source", len(text)) for i, text in enumerate(texts)]
    documents(rows, DOCUMENTS_SCHEMA).write.parquet(f"{input_dir}/documents.parquet")
    token_counts = dict(
        corpus_pipeline.run(spark, input_dir).select("doc_id", "n_tokens").collect()
    )
    assert sorted(token_counts) == [0, 1, 3, 4, 5, 6, 7] and token_counts[0] == 0
    assert token_counts[1] == len(
        Tokenizer.from_file(tokenizer_path()).encode(long_text)
    )


def test_empty_corpus_returns_no_rows(spark, documents, input_dir):
    documents([], DOCUMENTS_SCHEMA).write.parquet(f"{input_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, input_dir).collect() == []
