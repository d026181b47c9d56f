import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    COMMON_EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tipoff.llm import sieve, source_divergence
from tipoff.llm.source_divergence import audit_sources, collapse_copies

DOCUMENTS_SCHEMA = "text string, lang string, source string"


def brute_force(rows, min_documents, smoothing=5, top_terms=50):
    """Compute the audit of ``(text, lang, source, n_copies)`` rows from dense term distributions."""
    counts_by_source = defaultdict(Counter)
    doc_freq = defaultdict(Counter)
    for text, lang, source, n_copies in rows:
        terms = re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        counts_by_source[lang or "", source or ""].update(
            {t: n * n_copies for t, n in Counter(terms).items()}
        )
        doc_freq[lang or ""].update(dict.fromkeys(terms, n_copies))

    def to_distribution(lang, term_counts):
        smoothed = {
            t: term_counts[t] + smoothing
            for t, n in doc_freq[lang].items()
            if n >= min_documents
        }
        total = sum(smoothed.values())
        return {term: 1 + 10**9 * count // total for term, count in smoothed.items()}

    result = []
    for (lang, source), term_counts in counts_by_source.items():
        lang_counts = {
            key[1]: counts for key, counts in counts_by_source.items() if key[0] == lang
        }
        source_dist, lang_dist = to_distribution(lang, term_counts), to_distribution(
            lang, sum(lang_counts.values(), Counter())
        )
        distances = {
            other_source.encode(): sum(
                abs(source_dist[term] - q)
                for term, q in to_distribution(lang, counts).items()
            )
            for other_source, counts in lang_counts.items()
            if other_source != source
        }
        terms = {
            t: p - lang_dist[t]
            for t, p in source_dist.items()
            if term_counts[t] and p > lang_dist[t]
        }
        for part, scores, limit in (
            ("pair", distances, None),
            ("term", terms, top_terms),
        ):
            ranked = enumerate(
                sorted(scores, key=lambda item: (-scores[item], item))[:limit], 1
            )
            result += [
                (lang, source, part, item.decode(), scores[item], rank)
                for rank, item in ranked
            ]
    return sorted(result)


def build_corpus():
    """Build rows with per-source vocabularies, edge cases and one text in a third of the rows."""
    rng = random.Random(1)
    syllables_by_source = {
        "news": "ta ne ri",
        "blog": "ta ne É",
        "wiki": "TA mo é",
        None: "ta 😀 ﬁ",
    }
    rows = [
        (
            generate_text(rng, rng.randint(1, 40), syllables_by_source[source]),
            rng.choice(["aa", "bb", None]),
            source,
        )
        for source in rng.choices(list(syllables_by_source), k=300)
    ]
    rows += [
        ("Copied, copied: ta2ne", rng.choice("ab") * 2, rng.choice("xy"))
        for _ in range(150)
    ]
    rows += [(text, "aa", "odd") for text in COMMON_EDGE_CASE_TEXTS] + [
        (generate_text(rng, 300_000), "bb", "long")
    ]
    return rows + [
        (None, "aa", "mute"),
        ("", "", ""),
        ("few", "cc", "x"),
        ("words", "cc", "y"),
    ]


def test_audit_matches_brute_force(documents, either_join):
    result = audit_sources(
        with_conflicting_columns(documents(build_corpus(), DOCUMENTS_SCHEMA)),
        3,
        top_terms=9,
    )
    expected = brute_force([(*row, 1) for row in build_corpus()], 3, top_terms=9)
    assert sorted(map(tuple, result.collect())) == expected
    assert ("cc", "x", "pair", "y", 0, 1) in expected


def test_small_buckets_and_saturated_prefilter_do_not_change_results(
    documents, monkeypatch
):
    monkeypatch.setattr(source_divergence, "CELLS_PER_BUCKET", 40)
    monkeypatch.setattr(sieve, "MAX_BITS", 0)
    result = audit_sources(
        documents(build_corpus(), DOCUMENTS_SCHEMA).repartition(7), 2, smoothing=1
    )
    assert sorted(map(tuple, result.collect())) == brute_force(
        [(*r, 1) for r in build_corpus()], 2, 1
    )


def test_deduplicates_texts_per_language(documents):
    docs = documents(build_corpus(), DOCUMENTS_SCHEMA).fillna("")
    deduplicated_df = collapse_copies(
        docs.withColumn("body", F.col("text").cast("binary")).drop("text")
    )
    actual = [
        (row.body.decode(), row.lang, *entry)
        for row in deduplicated_df.collect()
        for entry in row[2]
    ]
    assert sorted(actual) == sorted(
        (*row, n) for row, n in Counter(docs.collect()).items()
    )
    assert deduplicated_df.count() == docs.select("text", "lang").distinct().count()


def test_counts_are_exact_on_large_corpus(documents, monkeypatch):
    def collapse_and_scale_counts(df):
        scaled_counts = F.transform(
            "copies", lambda entry: entry.withField("n", entry["n"] * (10**15 + 1))
        )
        return collapse_copies(df).withColumn("copies", scaled_counts)

    monkeypatch.setattr(source_divergence, "collapse_copies", collapse_and_scale_counts)
    rows = [("a a b", "aa", "x"), ("a c c c", "aa", "y")]
    result = audit_sources(documents(rows, DOCUMENTS_SCHEMA)).collect()
    assert sorted(map(tuple, result)) == brute_force(
        [(*row, 10**15 + 1) for row in rows], 30
    )


def test_handles_empty_inputs_and_rejects_invalid_smoothing(documents):
    assert audit_sources(documents([], DOCUMENTS_SCHEMA)).collect() == []
    assert (
        audit_sources(documents([(None, None, None)], DOCUMENTS_SCHEMA)).collect() == []
    )
    with pytest.raises(ValueError):
        audit_sources(documents([], DOCUMENTS_SCHEMA), smoothing=0)
