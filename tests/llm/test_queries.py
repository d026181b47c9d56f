"""Integration tests that run the corpus jobs on the sample tables."""

import hashlib
import html
import re
import struct
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.compare import assert_matches_sql
from tipoff.llm import queries, queries_sql
from tipoff.llm.html_extraction import extract_main_text


def table(sample_dir, name):
    return pd.read_parquet(f"{sample_dir}/{name}.parquet")


def join_output_with_input(job, spark, sample_dir, name="documents"):
    """Run the job and join its output to the input table, asserting a one-to-one row match."""
    input_pdf = table(sample_dir, name)
    output_pdf = job(spark, sample_dir).toPandas()
    joined_pdf = input_pdf.merge(
        output_pdf, on=input_pdf.columns[0], suffixes=("", "_out"), validate="1:1"
    )
    assert len(joined_pdf) == len(input_pdf) == len(output_pdf)
    return joined_pdf


@pytest.mark.parametrize(
    "job, sql",
    [
        (queries.line_dedup_digests, queries_sql.LINE_DEDUP_DIGESTS),
        (queries.substring_dedup_digests, queries_sql.SUBSTRING_DEDUP_DIGESTS),
        (queries.quality_verdicts, queries_sql.BASE_QUALITY_MEASURES),
        (queries.source_divergence, queries_sql.SOURCE_DIVERGENCE),
        (queries.license_findings, queries_sql.BASE_LICENSE_PHRASES),
        (queries.benchmark_search, queries_sql.BENCHMARK_SEARCH),
    ],
    ids=["lines", "substrings", "quality", "divergence", "licenses", "search"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    result = job(spark, sample_dir).drop(
        "kept", "failure_bits", "policy_version", "labels"
    )
    result = result.drop("score") if job is queries.license_findings else result
    assert_matches_sql(result, sql, sample_dir)


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    pdf = join_output_with_input(queries.language_predictions, spark, sample_dir)
    assert list(pdf.held_out) == [
        zlib.crc32(str(i).encode()) % 5 == 0 for i in pdf.doc_id
    ]
    assert (pdf.lang == pdf.lang_pred)[pdf.held_out].mean() >= 0.98
    assert pdf.score.between(0, 1).all()


def test_pseudonymisation_replaces_all_contact_details(spark, sample_dir):
    pdf = join_output_with_input(queries.pseudonymised_documents, spark, sample_dir)
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|[0-9a-f]{40}"
    )
    matches = [
        (value, row)
        for row in pdf.itertuples()
        for value in pii_pattern.findall(row.text)
    ]
    assert len(matches) > 20 and not any(
        value in row.text_out for value, row in matches
    )
    assert (pdf.text.str.len() == pdf.text_out.str.len()).all()
    assert ((pdf.text == pdf.text_out) == (pdf.n_replaced == 0)).all()


@pytest.mark.parametrize("job", [queries.importance_sample, queries.quality_verdicts])
def test_filters_agree_with_quality_labels(spark, sample_dir, job):
    pdf = join_output_with_input(job, spark, sample_dir).merge(
        table(sample_dir, "labels")
    )
    retention_rate = pdf.groupby("quality").kept.mean()
    assert retention_rate[1] > 0.95 and retention_rate[0] < 0.2


def test_ablation_baseline_matches_quality_verdicts(spark, sample_dir):
    report = queries.quality_rule_ablations(spark, sample_dir).where(
        "policy_version = 2"
    )
    n_kept = queries.quality_verdicts(spark, sample_dir).where("kept").count()
    assert {row.n_kept for row in report.collect()} == {n_kept}


def test_page_texts_match_article_content(spark, sample_dir):
    for page in join_output_with_input(
        queries.page_texts, spark, sample_dir, "pages"
    ).itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block))
            for block in article.split("<p>")
        )
        expected = "\n\n".join(
            " ".join(block.split()) for block in blocks if block.strip()
        )
        assert (page.text, page.n_chars) == (expected, len(expected))


def test_wrappers_extract_same_articles_without_semantic_tags(spark, sample_dir):
    pages = queries.read_table(spark, sample_dir, "pages")
    non_semantic_html = F.regexp_replace(
        "html", r"<(/?)(?:nav|article|footer|div)\b[^>]*>", "<$1div>"
    )
    expected = dict(
        queries.page_texts(spark, sample_dir).select("page_id", "text").collect()
    )
    wrapper_results = (
        extract_main_text(pages.withColumn("html", non_semantic_html))
        .where("by_wrapper")
        .collect()
    )
    assert len(wrapper_results) > 0.75 * len(expected)
    assert all(page.text == expected[page.page_id] for page in wrapper_results)


def test_simhash_classes_match_near_duplicate_connected_components(spark, sample_dir):
    pdf = join_output_with_input(queries.simhash_classes, spark, sample_dir)
    hashes = np.array(
        [int(fingerprint, 16) for fingerprint in pdf.fingerprint], np.uint64
    )
    adjacency = np.bitwise_count(hashes[:, None] ^ hashes) <= 2
    component_ids = pdf.doc_id.to_numpy()
    for _ in range(20):
        component_ids = np.where(adjacency, component_ids, component_ids.max()).min(
            axis=1
        )
    assert pdf.component_id.tolist() == component_ids.tolist() != pdf.doc_id.tolist()
    assert pdf.groupby("text").fingerprint.nunique().max() == 1


def test_token_digests_match_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    for row in join_output_with_input(
        queries.token_digests, spark, sample_dir
    ).itertuples():
        ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        packed, decoded = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        digests = [hashlib.sha256(content).hexdigest() for content in (packed, decoded)]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [
            len(ids),
            *digests,
        ]


def test_flags_documents_containing_benchmark_items(spark, sample_dir):
    pdf = join_output_with_input(queries.benchmark_contamination, spark, sample_dir)
    items = table(sample_dir, "benchmark").text.str.casefold()
    match_counts = [
        sum(item in text for item in items) for text in pdf.text.str.casefold()
    ]
    assert list(pdf.n_items) == match_counts and sum(match_counts) > 10
    assert (pdf.contaminated == (pdf.n_items > 0)).all()
