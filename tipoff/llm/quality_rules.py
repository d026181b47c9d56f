"""Heuristic quality rules, stored as metrics so that policies can change without a rescan.

``compute_quality_metrics`` scans each text once and records its metrics and one failure bit per
rule. A policy is a bitmask over those bits. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.llm.frames import bind, text_or_empty, with_struct_fields

WINDOW_WORDS = 5

# Each rule's failure condition, as a SQL predicate over the metrics. A rule's position determines
# its bit in persisted metrics tables, so new rules must be appended at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "100 * n_letterless_words > 30 * n_words",
    "shouting": "100 * n_capital_runs > 40 * n_words",
    "mostly_bullets": "n_lines > 2 AND 100 * n_bullet_lines > 90 * n_lines",
    "trailing_ellipses": "n_lines > 2 AND 100 * n_ellipsis_lines > 30 * n_lines",
    "short": "n_words < 50",
    "very_long": "n_words > 100000",
}
RULE_BITS = {rule: 1 << position for position, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document is kept if it passes all of them."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of the failure bits that reject a document."""
        return sum(RULE_BITS[rule] for rule in set(self.rules))


BASE = Policy(1, ("too_few_words", "repeated_windows"))
STANDARD = Policy(
    2,
    (
        *BASE.rules,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "shouting",
        "mostly_bullets",
        "trailing_ellipses",
    ),
)
STRICT = Policy(3, (*STANDARD.rules, "short", "very_long"))
POLICIES = (BASE, STANDARD, STRICT)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with its quality metrics and ``failure_bits``, without a shuffle.

    Words are split on ASCII whitespace, and blank lines are ignored. Null or empty text scores
    zero on every metric, so it fails both minimum word count rules. Each row is evaluated
    independently, regardless of id and without truncation, so duplicate rows get identical metrics
    and empty input gives empty output. Existing columns with the output names are overwritten.
    """
    text = text_or_empty()
    words = F.array_remove(F.split(text, r"\s+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    metrics = bind(words, lambda ws: bind(lines, lambda ls: _measure(text, ws, ls)))
    failure_bits_sql = " | ".join(
        f"if({predicate}, {RULE_BITS[rule]}L, 0L)" for rule, predicate in RULES.items()
    )
    return (
        with_struct_fields(docs, metrics)
        .drop("text")
        .withColumn("failure_bits", F.expr(failure_bits_sql))
    )


def fails_policy(policy: Policy) -> Column:
    """Return a predicate that is true when a metrics row fails any rule in ``policy``."""
    return F.col("failure_bits").bitwiseAND(policy.mask) != 0


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``kept`` flag and ``policy_version``, overwriting those columns if they exist."""
    return metrics.withColumns(
        {"kept": ~fails_policy(policy), "policy_version": F.lit(policy.version)}
    )


def compute_rule_ablations(
    metrics: DataFrame, policies: Iterable[Policy] = POLICIES
) -> DataFrame:
    """Compute the effect of removing each rule from each policy. Empty input gives no rows.

    ``n_failed`` documents fail the rule. Of those, ``n_regained`` (with ``words_regained`` words)
    fail no other rule in the policy, and would be added to ``n_kept`` if the rule were removed.
    ``implied_bits`` is the bitmask of the policy's other rules that all failing documents also fail.
    """
    failure_counts = metrics.groupBy("failure_bits").agg(
        F.count("*").alias("n_texts"), F.sum("n_words").alias("n_words")
    )
    policy_rules = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule).alias("rule"),
            F.lit(policy.mask).cast("long").alias("mask"),
            F.lit(RULE_BITS[rule]).cast("long").alias("bit"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    failed_bits = F.col("failure_bits").bitwiseAND(F.col("mask"))
    rule_bit = F.col("bit")
    fails_rule = failed_bits.bitwiseAND(rule_bit) != 0

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        failure_counts.select("*", F.inline(F.array(*policy_rules)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("n_texts", failed_bits == 0).alias("n_kept"),
            sum_if("n_texts", fails_rule).alias("n_failed"),
            sum_if("n_texts", failed_bits == rule_bit).alias("n_regained"),
            sum_if("n_words", failed_bits == rule_bit).alias("words_regained"),
            F.bit_and(F.when(fails_rule, failed_bits.bitwiseXOR(rule_bit))).alias(
                "implied_bits"
            ),
        )
    )


def _measure(text: Column, words: Column, lines: Column) -> Column:
    def count_matches(items: Column, pattern: str) -> Column:
        return F.size(F.filter(items, lambda item: item.rlike(pattern)))

    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "n_lines": F.size(lines),
        "n_letterless_words": F.size(words) - count_matches(words, r"\p{L}"),
        "n_capital_runs": F.regexp_count(text, F.lit(r"\p{Lu}{2,}")),
        "n_bullet_lines": count_matches(lines, r"^\s*[-*•]\s"),
        "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
    }
    return F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(F.replace(line, F.lit("\r")))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_words_in_repeated_windows(words: Column) -> Column:
    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1)),
        lambda start: F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS)),
    )

    def count_repeated_words(ngrams: Column) -> Column:
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            bind(_repeated_window_starts(ngrams), _count_covered_words)
        )

    return F.when(
        F.size(words) > WINDOW_WORDS, bind(windows, count_repeated_words)
    ).otherwise(0)


def _repeated_window_starts(windows: Column) -> Column:
    """Find duplicate windows by sorting and comparing neighbours; return their sorted positions."""
    indexed_windows = F.transform(
        windows,
        lambda window, position: F.struct(window.alias("w"), position.alias("at")),
    )

    def find_duplicate_positions(sorted_windows: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_window = F.get(sorted_windows, index - 1)["w"]
            next_window = F.get(sorted_windows, index + 1)["w"]
            return item["w"].eqNullSafe(prev_window) | item["w"].eqNullSafe(next_window)

        return F.filter(sorted_windows, is_duplicate)["at"]

    return F.sort_array(bind(F.sort_array(indexed_windows), find_duplicate_positions))


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = F.transform(
        starts,
        lambda start, index: F.least(
            start - F.get(starts, index - 1), F.lit(WINDOW_WORDS)
        ),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)
