"""Jobs that run the corpus operators on full input tables with production parameters."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm import bpe, importance, quality_rules
from tipoff.llm.decontamination import flag_contaminated
from tipoff.llm.frames import prefiltered_join
from tipoff.llm.html_extraction import extract_main_text
from tipoff.llm.language_id import fit_language_model, identify_languages
from tipoff.llm.lexical_search import rank_documents
from tipoff.llm.license_scan import scan_licenses
from tipoff.llm.line_dedup import drop_repeated_lines
from tipoff.llm.pseudonyms import pseudonymise
from tipoff.llm.simhash import cluster_near_duplicates
from tipoff.llm.source_divergence import audit_sources
from tipoff.llm.substring_dedup import remove_repeated_passages
from tipoff.sources.folders import Folder
from tipoff.sources.scratch import materialize

logger = logging.getLogger(__name__)

LINE_DEDUP = {"min_chars": 40, "min_documents": 5, "keep": "last"}
SIMHASH = {"shingle_words": 3, "max_distance": 2}
PASSAGE_WORDS = 35
TOKENIZER_FILE = "word_bpe_49k.json"

PSEUDONYM_KEY_SETTING = "spark.tipoff.pseudonyms.secret"
_EXAMPLE_KEY = "a public example key"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet((Folder(spark, str(data_dir)) / f"{table}.parquet").path)


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production vocabulary path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split excluded from language ID training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def line_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines; return each document's line counts and a hash of the remaining text."""
    deduplicated = drop_repeated_lines(
        read_table(spark, data_dir, "documents"), **LINE_DEDUP
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout split."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise PII in each document using the key configured in ``PSEUDONYM_KEY_SETTING``.

    If it is unset, a public example key is used and ``key_is_public`` is true in every row.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        logger.warning(
            "%s is unset, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    pseudonymised = pseudonymise(
        read_table(spark, data_dir, "documents"), key or _EXAMPLE_KEY
    )
    pii_kinds = F.array_join(F.array_sort(F.array_distinct("replacements.kind")), ",")
    is_public = F.lit(not key).alias("key_is_public")
    return pseudonymised.select(
        "doc_id", "text", "n_replaced", pii_kinds.alias("kinds"), is_public
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it was sampled.

    The target set is the documents labelled high quality and not toxic. The sampling fraction is
    the fraction of labels that are high quality, or 1.0 if there are no labels.
    """
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    is_target = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    target_ids = labels.filter(is_target).select("doc_id").distinct()
    log_ratios = importance.fit_log_ratios(
        prefiltered_join(docs, target_ids, "doc_id"), docs
    )
    high_quality_fraction = labels.agg(
        F.avg((F.col("quality") == 1).cast("int"))
    ).first()[0]
    return importance.resample(
        docs,
        log_ratios,
        1.0 if high_quality_fraction is None else high_quality_fraction,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failure bits and ``kept`` flag under the standard policy."""
    return quality_rules.apply_policy(
        _materialize_quality_metrics(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality_rules.fails_policy(quality_rules.BASE).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words filtered out by each rule of each quality policy."""
    return quality_rules.compute_rule_ablations(
        _materialize_quality_metrics(spark, data_dir)
    )


def substring_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages; return per-document word counts and a hash of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), PASSAGE_WORDS
    )
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"), **SIMHASH)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode_and_decode(docs, tokenizer_path(tokenizer_dir)).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the item count and edit distance."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("item_ids").cast("long").alias("n_items"),
        "edit_distance",
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source distances and each source's top 50 distinctive terms, per language."""
    return audit_sources(read_table(spark, data_dir, "documents"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the count and positions of base phrase matches."""
    base_spans = F.filter("spans", lambda span: span["is_base"])
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["start"]).cast("long").alias("first_word"),
        F.array_max(base_spans["start"]).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base_spans["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return rank_documents(docs, benchmark)


def _materialize_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return materialize(quality_rules.compute_quality_metrics(docs))
