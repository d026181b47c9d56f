"""Pseudonymisation tests. All numbers, addresses and keys are synthetic."""

import hashlib
import ipaddress
import random
import re
import struct
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.texts import (
    COMMON_EDGE_CASE_TEXTS,
    assert_columns_preserved,
    with_conflicting_columns,
)
from tipoff.llm.pii_formats import DAY_FIRST_DATE
from tipoff.llm.pseudonyms import feistel_permute, pseudonymise, depseudonymise

KEY = "test key"


def passes_luhn(value):
    digits = map(int, reversed(re.sub(r"\D", "", value)))
    return sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0


def passes_mod_97(value):
    compact = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


VALUES = [
    ("card", "4111111111111111", passes_luhn),
    ("card", "5500 0000 0000 0004", passes_luhn),
    ("card", "3782-822463-10005", passes_luhn),
    ("iban", "GB82 WEST 1234 5698 7654 32", passes_mod_97),
    ("iban", "DE89370400440532013000", passes_mod_97),
    ("phone", "+1 (202) 555-0143", lambda pseudonym: pseudonym.startswith("+1 (")),
    ("phone", "202.555.0199", bool),
    ("phone", "+44 20 7946 0958", lambda pseudonym: pseudonym.startswith("+44 ")),
    (
        "ssn",
        "078-05-1120",
        re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch,
    ),
    ("ip", "192.0.2.17", ipaddress.ip_address),
    ("date", "2020-02-29", date.fromisoformat),
    ("date", "31.12.1999", lambda pseudonym: datetime.strptime(pseudonym, "%d.%m.%Y")),
    ("date", "12/31/2099", lambda pseudonym: datetime.strptime(pseudonym, "%m/%d/%Y")),
    ("date", "25/12/1987", lambda pseudonym: datetime.strptime(pseudonym, "%d/%m/%Y")),
    ("date", "3/5/1987", lambda pseudonym: datetime.strptime(pseudonym, "%m/%d/%Y")),
    ("date", "5.3.1987", lambda pseudonym: datetime.strptime(pseudonym, "%d.%m.%Y")),
    (
        "email",
        "Ann.Lee42@mail3.example.com",
        lambda pseudonym: pseudonym.endswith("@mail3.example.com"),
    ),
]
LOOKALIKES = (
    "4111111111111112 GB83WEST12345698765432 666-12-3456 1.2.3.256 1.2.3.4.5 v1.2.3.4 2021-02-29 "
    "1899-12-31 13/13/2000 x4111111111111111 a@b 3.14159 CC BY 4.0."
)


def layout(value):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", value)))


def collect_pseudonymised(documents, texts, key=KEY, **options):
    return (
        pseudonymise(documents(enumerate(texts)), key, **options)
        .orderBy("doc_id")
        .collect()
    )


def test_pseudonyms_are_valid_and_preserve_format(documents):
    rows = collect_pseudonymised(
        documents, [f"see ({value}), é." for _, value, _ in VALUES]
    )
    for row, (kind, value, is_valid) in zip(rows, VALUES, strict=True):
        ((detected_kind, pseudonym),) = row.replacements
        assert (detected_kind, row.text, row.n_replaced) == (
            kind,
            f"see ({pseudonym}), é.",
            1,
        )
        assert (
            pseudonym != value
            and layout(pseudonym) == layout(value)
            and is_valid(pseudonym)
        )


def test_pseudonyms_are_consistent_across_formats_and_differ_across_keys(documents):
    texts = [
        "4111111111111111 +1 (202) 555-0143 ann@example.com 1999-12-31T23:59",
        "4111-1111-1111-1111, 202-555-0143, ANN@example.com, 31.12.1999",
    ]
    first, second = (
        [pseudonym for _, pseudonym in row.replacements]
        for row in collect_pseudonymised(documents, texts)
    )
    assert first[0] == second[0].replace("-", "")
    assert re.sub(r"\D", "", first[1]) == "1" + second[1].replace("-", "")
    assert first[2] == second[2].lower()
    assert first[3].split("-") == second[3].split(".")[::-1]
    (rekeyed,) = collect_pseudonymised(documents, texts[:1], key="another test key")
    assert not set(first) & {pseudonym for _, pseudonym in rekeyed.replacements}


def test_iban_match_uses_country_specific_length(documents):
    ibans = [
        "BE68 5390 0754 7034",
        "AT611904300234573201",
        "ES91 2100 0418 4502 0005 1332",
    ]
    cases = [
        (iban, suffix)
        for iban in ibans
        for suffix in (" BIC", " 100 EUR", " BANK", ".")
    ]
    for row, (iban, suffix) in zip(
        collect_pseudonymised(documents, map("".join, cases)), cases, strict=True
    ):
        ((kind, pseudonym),) = row.replacements
        assert (kind, row.text) == ("iban", pseudonym + suffix)
        assert (
            pseudonym != iban
            and layout(pseudonym) == layout(iban)
            and passes_mod_97(pseudonym)
        )


def test_month_name_and_numeric_dates_get_consistent_pseudonyms(documents):
    date_formats = [
        "%Y-%m-%d",
        "%B %d, %Y",
        "%d %B %Y",
        "%b %d, %Y",
        "%B %d, %Y",
        "%m/%d/%Y",
    ]
    text = "1987-03-05, March 5, 1987 or 5 March 1987, but not February 30, 1987 or May 1987"
    text += "; also Mar 5, 1987, March 05, 1987 and 3/5/1987"
    pseudonymised_df = pseudonymise(documents([(1, text)]), KEY)
    pseudonyms = [pseudonym for _, pseudonym in pseudonymised_df.first().replacements]
    (parsed_date,) = {
        datetime.strptime(*pair) for pair in zip(pseudonyms, date_formats, strict=True)
    }
    assert parsed_date != datetime(1987, 3, 5)
    assert depseudonymise(pseudonymised_df, KEY).first().text == text


def test_depseudonymise_restores_original_texts(documents):
    all_pii_text = " and ".join(value for _, value, _ in VALUES)
    long_text = "word " * 200_000 + " ".join(
        f"10.{i % 256}.{i // 256}.1" for i in range(2000)
    )
    rows = [
        *enumerate([all_pii_text, long_text]),
        (None, all_pii_text),
        (0, all_pii_text),
    ]
    pseudonymised_df = pseudonymise(documents(rows), KEY)
    assert [row.n_replaced for row in pseudonymised_df.collect()] == [
        len(VALUES),
        2000,
        *[len(VALUES)] * 2,
    ]
    assert [row[:2] for row in depseudonymise(pseudonymised_df, KEY).collect()] == rows


def test_lookalikes_and_edge_case_texts_are_unchanged(documents):
    texts = [LOOKALIKES, *COMMON_EDGE_CASE_TEXTS]
    assert [row[1:] for row in collect_pseudonymised(documents, texts)] == [
        (text, 0, []) for text in texts
    ]


def test_replaces_only_selected_formats(documents):
    (row,) = collect_pseudonymised(
        documents, ["25/12/2020 192.0.2.1"], formats=[DAY_FIRST_DATE]
    )
    assert row.text.endswith(" 192.0.2.1") and row.n_replaced == 1
    assert datetime.strptime(row.text[:10], "%d/%m/%Y") != datetime(2020, 12, 25)


def test_feistel_network_permutes_mixed_radix_domain(spark):
    digits = F.expr(
        "array(struct(int(id % 7) AS digit, 7 AS radix), struct(int(id div 7 % 10) AS digit, "
        "10 AS radix), struct(int(id div 70) AS digit, 3 AS radix))"
    )
    rows = (
        spark.range(210).select(feistel_permute(digits, KEY, F.lit("test"))).collect()
    )
    domain = [[a, b, c] for c in range(3) for b in range(10) for a in range(7)]
    assert sorted(row[0] for row in rows) == sorted(domain)
    assert sum(row[0] == point for row, point in zip(rows, domain)) < 8


def test_plan_is_native_and_columns_are_preserved(documents):
    result = pseudonymise(with_conflicting_columns(documents([(1, "192.0.2.1")])), KEY)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan) and KEY not in plan
    assert_columns_preserved(result)
    assert pseudonymise(documents([]), KEY).collect() == []
    with pytest.raises(ValueError):
        pseudonymise(documents([]), "")


def test_pseudonyms_are_independent_of_surrounding_text(documents):
    values = [
        "4111 1111 1111 1111",
        "+44 20 7946 0958",
        "+45 12 34 56 78",
        "25/12/1987",
    ]
    values += ["0123456789abcdef" * 2 + "0f0f0f0f", "0123456789ABCDEF" * 4]
    templates = ["{}", "in 2024 {} paid", "{} 24 hours", "{} 2025", 'token = "{}"']
    texts = [template.format(value) for value in values for template in templates]
    pseudonymised_df = pseudonymise(documents(enumerate(texts)), KEY)
    actual = [row.text for row in pseudonymised_df.orderBy("doc_id").collect()]
    assert actual == [
        template.format(pseudonym)
        for pseudonym in actual[:: len(templates)]
        for template in templates
    ]
    assert not set(actual) & set(texts)
    assert [
        row.text
        for row in depseudonymise(pseudonymised_df, KEY).orderBy("doc_id").collect()
    ] == texts


def reference_feistel(digits, radices, kind):
    secret = hashlib.sha256(KEY.encode()).hexdigest()
    for round_index in range(10):
        message = "|".join(
            map(
                str,
                (secret, kind, round_index, radices, digits[1 - round_index % 2 :: 2]),
            )
        )
        seed = xxh64_intdigest(
            hashlib.sha256(message.encode()).hexdigest().encode(), 42
        )
        for pos in range(round_index % 2, len(digits), 2):
            shift = xxh64_intdigest(struct.pack("<i", pos), seed)
            digits[pos] = (digits[pos] + shift - (shift >> 63 << 64)) % radices[pos]
    return digits


def reference_pseudonyms(kind, values, domains):
    """Return pseudonyms for ``values``. Each value must belong to its corresponding domain."""
    ranks = [domain.index(value) for value, domain in zip(values, domains)]
    permuted_ranks = reference_feistel(ranks, list(map(len, domains)), kind)
    return [domain[rank] for rank, domain in zip(permuted_ranks, domains)]


def reference_card_pseudonym(groups):
    prefixes = [f"{number % 1000:03}" for number in range(200, 1200)]
    domains = [
        prefixes[:500] if group[0] in "23456" else prefixes[500:] for group in groups
    ]
    domains[0] = [prefix for prefix in prefixes if prefix[0] == groups[0][0]]
    new_groups = []
    for prefix, group in zip(
        reference_pseudonyms("card", [group[:3] for group in groups], domains), groups
    ):
        padding = next(
            f"000{digit}" for digit in range(10) if passes_luhn(f"000{digit}{group}")
        )
        new_groups += [
            prefix + digit
            for digit in "0123456789"
            if passes_luhn(padding + prefix + digit)
        ]
    return new_groups


def reference_word_pseudonym(word):
    if (
        re.fullmatch(r"\d+\.\d+\.\d+\.\d+", word)
        and max(map(int, word.split("."))) < 256
    ):
        octets = list(map(int, word.split(".")))
        domains = [
            [n for n in range(256) if len(str(n)) == len(str(octet))]
            for octet in octets
        ]
        return ".".join(map(str, reference_pseudonyms("ip", octets, domains)))
    try:
        parsed = datetime.strptime(word, "%d.%m.%Y")
    except ValueError:
        return word

    def classify(month, day):
        return day > 9, day > 12, month > 9, month == 5

    year_dates = (date.fromordinal(ordinal) for ordinal in range(1, 366))
    day_domain = [
        (d.month, d.day)
        for d in year_dates
        if classify(d.month, d.day) == classify(parsed.month, parsed.day)
    ]
    values = [parsed.year, (parsed.month, parsed.day)]
    domains = [range(2099, 1899, -1), day_domain]
    new_year, (new_month, new_day) = reference_pseudonyms("date", values, domains)
    return f"{new_day}.{new_month}.{new_year}"


def test_matches_reference_implementation_on_generated_texts(documents):
    rng, texts, expected = random.Random(1), [], []
    for _ in range(120):
        words = [str(rng.randrange(1000, 10_000)) for _ in range(30)] + ["paid", "é"]
        words.append(".".join(str(rng.randrange(300)) for _ in range(4)))
        words.append(
            f"{rng.randint(1, 31)}.{rng.randint(1, 12)}.{rng.randrange(1901, 2099, 2)}"
        )
        rng.shuffle(words)
        texts.append(" ".join(words))
        expected_words = []
        while window := words[len(expected_words) : len(expected_words) + 4]:
            is_card = re.fullmatch(r"[2-6]\d{15}", "".join(window)) and passes_luhn(
                "".join(window)
            )
            expected_words += (
                reference_card_pseudonym(window)
                if is_card
                else [reference_word_pseudonym(window[0])]
            )
        expected.append(" ".join(expected_words))
    pseudonymised_df = pseudonymise(documents(enumerate(texts)), KEY)
    assert [
        row.text for row in pseudonymised_df.orderBy("doc_id").collect()
    ] == expected
    assert [
        row.text
        for row in depseudonymise(pseudonymised_df, KEY).orderBy("doc_id").collect()
    ] == texts
