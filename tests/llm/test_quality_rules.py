import random
import re
from collections import Counter

from tests.llm.texts import (
    COMMON_EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tipoff.llm.quality_rules import (
    RULE_BITS,
    POLICIES,
    Policy,
    compute_rule_ablations,
    apply_policy,
    compute_quality_metrics,
)

BASE_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force(text):
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def rule_violation_texts():
    """Return synthetic low-quality texts, keyed by the rule each is designed to violate."""
    rng = random.Random(2)
    lines = [generate_text(rng, 12) for _ in range(8)]
    return {
        "too_few_words": "tane rimo",
        "repeated_windows": " ".join(lines[:3] * 2),
        "many_symbols": generate_text(rng, 60).replace(" ", "# "),
        "repeated_lines": "\nmore\n".join(lines),
        "odd_word_length": " ".join(
            generate_text(rng, 12).replace(" ", "") for _ in range(60)
        ),
        "few_letters": generate_text(rng, 40)
        + " "
        + " ".join(map(str, range(100, 140))),
        "shouting": generate_text(rng, 60).upper(),
        "mostly_bullets": "\n".join(f"- {line}" for line in lines),
        "trailing_ellipses": "\r\n".join(f"{line}..." for line in lines),
        "short": generate_text(rng, 30),
        "very_long": generate_text(rng, 100_001),
    }


def test_metrics_match_brute_force_on_edge_cases(documents):
    rng = random.Random(1)
    fragments = ["a", "b", "é#", "<😀>", " ", " ", " ", "\n", "\r", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(100)]
    texts += [" ".join(rng.choices("ab", k=size)) for size in (*range(4, 30), 150_000)]
    rows = [
        *enumerate(texts + COMMON_EDGE_CASE_TEXTS),
        (0, texts[0]),
        (None, "a a a a a a"),
    ]
    metrics_df = compute_quality_metrics(documents(rows)).select(
        "doc_id", *BASE_MEASURES
    )
    expected = Counter((doc_id, *brute_force(text or "")) for doc_id, text in rows)
    assert Counter(map(tuple, metrics_df.collect())) == expected


def test_each_rule_sets_its_own_failure_bit(documents):
    texts = rule_violation_texts() | {
        "clean": generate_text(random.Random(3), 200),
        "null": None,
    }
    metrics_df = compute_quality_metrics(
        documents(texts.items(), "name string, text string")
    )
    too_short_mask = RULE_BITS["too_few_words"] | RULE_BITS["short"]
    expected = RULE_BITS | {
        "too_few_words": too_short_mask,
        "null": too_short_mask,
        "clean": 0,
    }
    assert dict(metrics_df.select("name", "failure_bits").collect()) == expected


def test_ablations_match_reapplied_policies(documents):
    rng = random.Random(4)
    rows = [
        (sum(bit for bit in RULE_BITS.values() if rng.random() < 1 / 8), 7)
        for _ in range(500)
    ]
    metrics_df = documents(rows, "failure_bits long, n_words long")
    report = {row[:2]: row for row in compute_rule_ablations(metrics_df).collect()}
    for policy in POLICIES:
        n_kept = apply_policy(metrics_df, policy).where("kept").count()
        for rule in policy.rules:
            ablated_policy = Policy(0, tuple(set(policy.rules) - {rule}))
            n_recovered = (
                sum(not bits & ablated_policy.mask for bits, _ in rows) - n_kept
            )
            n_failed = sum(bool(bits & RULE_BITS[rule]) for bits, _ in rows)
            assert report[policy.version, rule][2:] == (
                n_kept,
                n_failed,
                n_recovered,
                7 * n_recovered,
                0,
            )


def test_plan_is_native_and_columns_are_preserved(documents):
    result = apply_policy(
        compute_quality_metrics(with_conflicting_columns(documents([(1, "a")])))
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert_columns_preserved(
        result, replaced=("n_words", "n_lines", "kept", "failure_bits")
    )
    assert (
        compute_rule_ablations(compute_quality_metrics(documents([]))).collect() == []
    )
