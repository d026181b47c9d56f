"""License text detection by n-gram diagonal voting, using only built-in Spark functions.

Each word n-gram (length k) in a document is hashed and joined to the matching template n-grams.
Each match votes for a *diagonal*: the word offset at which the template would start. An exact copy
puts all its votes on one diagonal, while each inserted or deleted word shifts later matches by one,
so votes from neighbouring diagonals are merged. Candidate spans with enough votes are verified
against the template by word-level edit distance, so hash collisions cannot cause false positives.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipoff.llm.frames import (
    ROW_KEY,
    join_by_row_key,
    bind,
    materialise_lookup_table,
    row_key,
    temp_column_name,
    text_or_empty,
)
from tipoff.llm.license_templates import TEMPLATES, Template

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GRAM_WORDS = 3

_SPAN_FIELDS = ("start", "end", "label", "similarity", "is_base")
# Words are encoded as single characters from this offset, which starts a contiguous range of about
# a million code points.
_FIRST_SYMBOL = 0x10000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = GRAM_WORDS,
) -> DataFrame:
    """Add ``n_words``, ``spans`` (see ``find_license_spans``), ``labels`` and ``score`` columns.

    Spans are in text order, labels are distinct and sorted, and the score is the highest
    similarity. Text with no license, including null or empty text, gets empty spans and labels and
    a score of 0. Text is never truncated. Each input row yields exactly one output row, including
    duplicates and rows with null ids, so empty input gives empty output. Existing columns with the
    four output names are overwritten, and all others pass through.
    """
    spans_by_doc = (
        find_license_spans(docs, templates, ngram_size)
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_list(F.struct(*_SPAN_FIELDS))).alias("spans"))
    )
    temp_col = temp_column_name(docs)
    spans = F.coalesce(F.col(temp_col)["spans"], F.array())
    summary_cols = {
        "n_words": F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long"),
        "spans": spans,
        "labels": F.array_sort(F.array_distinct(spans["label"])),
        "score": F.coalesce(F.array_max(spans["similarity"]), F.lit(0.0)),
    }
    return (
        join_by_row_key(docs, spans_by_doc, temp_col)
        .withColumns(summary_cols)
        .drop(temp_col)
    )


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = GRAM_WORDS,
) -> DataFrame:
    """Return one row per distinct document and span that matches a template.

    Each row has ``ROW_KEY``, the zero-based word offsets ``start`` and ``end`` (exclusive), the
    template's ``label`` and ``is_base``, and ``similarity`` (1 - word edits / template words).
    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.

    Every exact match is a candidate. Fuzzy matches may have edits up to the template's tolerance,
    capped so that at least one n-gram of ``ngram_size`` words stays intact. When non-base spans
    overlap by more than half of the shorter one, the span with the highest template word count
    minus twice its edit distance is kept. Ties go to the earlier template, then the earlier span.
    """
    if (
        ngram_size < 1
        or not templates
        or not all(0 <= t.tolerance < 1 for t in templates)
    ):
        raise ValueError(
            "Expected templates with tolerances below 1, and a positive gram length"
        )
    patterns = materialise_lookup_table(
        _build_template_patterns(docs.sparkSession, templates, ngram_size)
    )
    limit_aggs = (
        F.collect_set("k"),
        F.max("edits"),
        F.max(F.col("size") + F.col("edits")),
    )
    ngram_sizes, max_edits, max_span = patterns.agg(*limit_aggs).first()
    if 0 in ngram_sizes:
        raise ValueError("Every template needs at least one word")
    texts = docs.select(F.col("doc_id"), text_or_empty().alias("text"))
    candidates = _merge_adjacent_diagonals(
        _match_ngrams_by_diagonal(texts, patterns, sorted(ngram_sizes)), max_edits
    )
    return _resolve_overlapping_spans(
        _verify_candidates(texts, candidates, patterns), max_span
    )


def _words(text: Column) -> Column:
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)


def _ngram_hashes(words: Column, k: int) -> Column:
    """Return the hash of each n-gram of ``k`` words."""
    start_words = F.slice(words, 1, F.greatest(F.size(words) - k + 1, F.lit(0)))
    return F.transform(
        start_words,
        lambda w, idx: F.xxhash64(w, *(words[idx + i] for i in range(1, k))),
    )


def _encode_words_as_chars(words: Column, vocabulary: Column) -> Column:
    """Encode each word as one character; all out-of-vocabulary words share the same one."""

    def to_hex_code_point(word: Column) -> Column:
        return F.lpad(F.hex(_FIRST_SYMBOL + F.array_position(vocabulary, word)), 8, "0")

    return F.decode(
        F.unhex(F.concat_ws("", F.transform(words, to_hex_code_point))), "UTF-32"
    )


def _build_template_patterns(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    """Return each ``template``'s ``words``, ``size``, n-gram length ``k`` and allowed ``edits``."""
    template_structs = (
        F.struct(
            *(F.lit(value).alias(name) for name, value in template._asdict().items())
        )
        for template in templates
    )
    size, k = F.col("size"), F.col("k")
    tolerated_edits = F.floor(F.round(F.col("tolerance") * size, 6))
    return (
        spark.range(1)
        .select(F.posexplode(F.array(*template_structs)).alias("template", "row"))
        .select("template", "row.*", _words(F.col("row.text")).alias("words"))
        .withColumn("size", F.size("words"))
        .withColumn("k", F.least(size, F.lit(ngram_size)))
        .withColumn(
            "edits",
            F.least(tolerated_edits, F.floor(F.try_divide(size - k, k))).cast("int"),
        )
        .drop("text", "tolerance")
    )


def _match_ngrams_by_diagonal(
    texts: DataFrame, patterns: DataFrame, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Collect matching n-grams' template ``offsets`` per document, template and ``diagonal``."""
    words = F.col("words")
    template_ngrams = F.coalesce(
        *(F.when(F.col("k") == k, _ngram_hashes(words, k)) for k in ngram_sizes)
    )
    template_cols = ["template", "size", "k", "edits"]
    ngram_index = materialise_lookup_table(
        patterns.select(
            *template_cols, F.posexplode(template_ngrams).alias("offset", "gram")
        )
    )
    doc_ngrams = bind(
        _words(F.col("text")),
        lambda w: F.array(*(_ngram_hashes(w, k) for k in ngram_sizes)),
    )
    return (
        texts.select(*row_key(), "text")
        .select(*ROW_KEY, F.explode_outer(doc_ngrams).alias("grams"))
        .select(*ROW_KEY, F.posexplode_outer("grams").alias("place", "gram"))
        .join(ngram_index, "gram")
        .groupBy(
            *ROW_KEY,
            *template_cols,
            (F.col("place") - F.col("offset")).alias("diagonal"),
        )
        .agg(F.collect_set("offset").alias("offsets"))
    )


def _merge_adjacent_diagonals(votes: DataFrame, max_edits: int) -> DataFrame:
    """Group the ``diagonals`` around each local vote maximum, keeping groups with enough votes.

    An edit breaks at most ``k`` n-grams, which gives a lower bound on the votes of a valid match.
    Edits near either end leave no votes on their own diagonals, so inexact matches are widened to
    include the adjacent diagonals.
    """
    diagonal_window = Window.partitionBy(*ROW_KEY, "template").orderBy("diagonal")
    ranked_diagonal = F.struct(-F.size("offsets"), "diagonal", "offsets")
    neighbours = F.filter(
        F.collect_list(ranked_diagonal).over(
            diagonal_window.rangeBetween(-max_edits, max_edits)
        ),
        lambda other: F.abs(other["diagonal"] - F.col("diagonal")) <= F.col("edits"),
    )
    total_votes = F.size(F.array_distinct(F.flatten("near.offsets")))
    padding = F.expr("if(size(offsets) > size - k, 0, least(edits, k - 1))")
    padded_diagonals = F.flatten(
        F.transform("near.diagonal", lambda d: F.sequence(d - padding, d + padding))
    )
    return (
        votes.withColumn("near", neighbours)
        .filter(F.array_min("near")["diagonal"] == F.col("diagonal"))
        .filter(total_votes >= F.expr("size - k + 1 - k * edits"))
        .select(
            *ROW_KEY,
            "template",
            "size",
            F.array_distinct(padded_diagonals).alias("diagonals"),
        )
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, patterns: DataFrame
) -> DataFrame:
    """Return each candidate's span with the lowest edit distance, if within the allowed edits.

    A match may start on any of the candidate's diagonals and end on any other.
    """
    candidates_by_doc = candidates.groupBy(*ROW_KEY).agg(
        F.collect_list(F.struct("template", "size", "diagonals")).alias("candidates")
    )

    def extract_passage(words: Column, candidate: Column) -> Column:
        diagonals = candidate["diagonals"]
        origin = F.greatest(F.array_min(diagonals), F.lit(0))
        passage = F.slice(
            words, origin + 1, F.array_max(diagonals) + candidate["size"] - origin
        )
        with_origin = candidate.dropFields("size").withField("origin", origin)
        return with_origin.withField("passage", passage)

    passages = bind(
        _words(F.col("text")),
        lambda words: F.transform(
            "found.candidates", lambda candidate: extract_passage(words, candidate)
        ),
    )

    def score_span(start_diagonal: Column, end_diagonal: Column) -> Column:
        origin = F.col("origin")
        start = F.greatest(start_diagonal, F.lit(0))
        end = F.least(end_diagonal + F.col("size"), origin + F.size("passage"))
        distance = F.levenshtein(
            F.substr("spelled", start - origin + 1, end - start), "wanted"
        )
        return F.struct(
            distance.alias("distance"), start.alias("start"), end.alias("end")
        )

    spans = F.transform(
        "diagonals", lambda a: F.transform("diagonals", lambda b: score_span(a, b))
    )
    return (
        join_by_row_key(texts, candidates_by_doc, "found")
        .filter(F.col("found").isNotNull())
        .select("found.doc_id", "found.text_hash", F.inline_outer(passages))
        .distinct()
        .join(patterns, "template")
        .withColumn("spelled", _encode_words_as_chars(F.col("passage"), F.col("words")))
        .withColumn("wanted", _encode_words_as_chars(F.col("words"), F.col("words")))
        .select("*", F.inline(F.array(F.array_min(F.flatten(spans)))))
        .filter(F.col("distance") <= F.col("edits"))
        .withColumn("similarity", 1 - F.col("distance") / F.col("size"))
    )


def _resolve_overlapping_spans(spans: DataFrame, max_span: int) -> DataFrame:
    start, end = F.col("start"), F.col("end")
    rank_key = F.struct(
        (2 * F.col("distance") - F.col("size")).alias("cost"), "template", start, end
    )
    overlap_window = (
        Window.partitionBy(*ROW_KEY).orderBy(start).rangeBetween(-max_span, max_span)
    )

    def is_superseded_by(other: Column) -> Column:
        overlap = F.least(end, other["end"]) - F.greatest(start, other["start"])
        return (2 * overlap > F.least(end - start, other["end"] - other["start"])) & (
            other < rank_key
        )

    return (
        spans.withColumn(
            "rivals",
            F.collect_list(F.when(~F.col("is_base"), rank_key)).over(overlap_window),
        )
        .filter(F.col("is_base") | ~F.exists("rivals", is_superseded_by))
        .select(*ROW_KEY, *_SPAN_FIELDS)
    )
