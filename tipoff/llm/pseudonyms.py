"""Format-preserving PII pseudonymisation using a keyed Feistel network.

Uses only built-in Spark functions and needs no shuffle: the permutation depends only on the key,
so equal values get equal pseudonyms. Anyone with the key can reverse it, and a digest equivalent
to the key appears in query plans, so protect event logs as you would the key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.llm.frames import bind, text_or_empty, with_struct_fields
from tipoff.llm.pii_formats import FORMATS, Format, alphanumeric_chars, interleave

FEISTEL_STEPS = 10

# A match must not be part of a longer word or dotted number. A date may be followed by a time.
_START_BOUNDARY = r"(?<![0-9A-Za-z])(?<!\d\.)"
_END_BOUNDARY = r"(?:(?=T\d\d:)|(?![0-9A-Za-z]|\.\d))"


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[Format] = FORMATS
) -> DataFrame:
    """Replace each valid PII value in ``text`` with another valid value of the same format.

    Adds ``n_replaced`` and ``replacements``, which lists each ``kind`` and new ``value`` in text
    order. Length and formatting are preserved, except in dates with month names.
    A value gets the same pseudonym regardless of spacing, date field order or surrounding text.
    Candidates are matched at every position and then validated, so an invalid match is left
    unchanged and cannot hide a valid one that it overlaps. When valid matches overlap, the earliest
    is replaced, using the first format in which it is valid.

    Null text stays null. Rows are processed independently, regardless of id and without truncation,
    so duplicate rows get identical results and empty input gives empty output. Existing
    ``n_replaced`` and ``replacements`` columns are overwritten.
    """
    return with_struct_fields(docs, _replace_identifiers(key, formats, direction=1))


def depseudonymise(
    docs: DataFrame, key: str, formats: Sequence[Format] = FORMATS
) -> DataFrame:
    """Reverse ``pseudonymise``, given the same key and formats.

    This can fail only when a pseudonym happens to make an overlapping invalid match of another
    kind valid, such as an invalid IBAN that contains a card number.
    """
    return with_struct_fields(docs, _replace_identifiers(key, formats, direction=-1))


def feistel_permute(
    places: Column, key: str, tweak: Column, direction: int = 1
) -> Column:
    """Apply a keyed permutation to a ``(digit, radix)`` array, or invert it with ``direction=-1``.

    The two halves are the even and odd positions. Each round adds a keyed hash of one half to the
    other, digit by digit. This is a bijection on any domain, so no cycle walking is needed.
    """
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    radices = places["radix"]

    def apply_round(digits: Column, round_idx: Column) -> Column:
        def in_active_half(idx: Column) -> Column:
            return (idx + round_idx) % 2 == 0

        def add_digest(digest: Column) -> Column:
            def shift_digit(digit: Column, idx: Column) -> Column:
                shift = F.pmod(F.xxhash64(digest, idx), radices[idx]).cast("int")
                shifted = F.pmod(digit + direction * shift, radices[idx])
                return F.when(in_active_half(idx), shifted).otherwise(digit)

            return F.transform(digits, shift_digit)

        other_half = F.filter(digits, lambda _, idx: ~in_active_half(idx))
        hash_inputs = (F.lit(key_digest), tweak, round_idx, radices, other_half)
        return bind(
            F.sha2(
                F.concat_ws("|", *(part.cast("string") for part in hash_inputs)), 256
            ),
            add_digest,
        )

    rounds = F.lit(list(range(FEISTEL_STEPS))[::direction])
    return F.aggregate(rounds, places["digit"].cast("array<int>"), apply_round)


def _replace_identifiers(key: str, formats: Sequence[Format], direction: int) -> Column:
    if not key or not formats:
        raise ValueError("A key and at least one format are needed")
    candidate_pattern = f"{_START_BOUNDARY}(?=((?:{'|'.join(fmt.pattern for fmt in formats)}){_END_BOUNDARY}))"

    def build_replacement(value: Column, format_idx: Column) -> Column:
        def select_by_format(get_expr: Callable[[Format], Column]) -> Column:
            return F.coalesce(
                *(
                    F.when(format_idx == idx, get_expr(fmt))
                    for idx, fmt in enumerate(formats)
                )
            )

        kind = select_by_format(lambda fmt: F.lit(fmt.kind))
        places = select_by_format(lambda fmt: fmt.places(value))
        digits = bind(
            places,
            lambda bound_places: feistel_permute(bound_places, key, kind, direction),
        )
        symbols = bind(
            digits,
            lambda new_digits: select_by_format(
                lambda fmt: fmt.spell(value, new_digits)
            ),
        )
        has_fixed_layout = select_by_format(lambda fmt: F.lit(fmt.fixed_layout))
        new_value = bind(
            symbols,
            lambda s: F.when(has_fixed_layout, _restore_formatting(value, s)).otherwise(
                s
            ),
        )
        return F.struct(kind.alias("kind"), new_value.alias("value"))

    def classify_candidate(value: Column, segment: Column) -> Column:
        format_idx = _first_valid_format_index(value, formats)
        return F.struct(
            value.alias("value"), segment.alias("piece"), format_idx.alias("number")
        )

    def rewrite_segment(candidate: Column, overlap: Column) -> Column:
        """Return the candidate's replacement, if selected, and the rest of its text segment."""
        replacement = F.when(
            _is_selected_match(candidate, overlap),
            build_replacement(candidate["value"], candidate["number"]),
        )
        remainder = F.substr(
            candidate["piece"], _consumed_length(candidate, overlap) + 1
        )
        return F.struct(replacement.alias("new"), remainder.alias("rest"))

    def build_result(prefix: Column, parts: Column) -> Column:
        replacements = F.array_compact(parts["new"])
        new_text = F.concat(prefix, interleave(parts["new"]["value"], parts["rest"]))
        return F.struct(
            F.when(F.size(replacements) > 0, new_text)
            .otherwise(F.col("text"))
            .alias("text"),
            F.size(replacements).cast("long").alias("n_replaced"),
            replacements.alias("replacements"),
        )

    def replace_in_segments(segments: Column) -> Column:
        """Rewrite the text segments: a leading prefix, then one starting at each candidate."""
        values = F.regexp_extract_all(search_text, F.lit(candidate_pattern), 1)
        classified = F.zip_with(
            values, F.slice(segments, 2, F.size(segments) - 1), classify_candidate
        )
        parts = bind(
            classified,
            lambda candidates: F.zip_with(
                candidates, _overlap_lengths(candidates), rewrite_segment
            ),
        )
        return bind(
            parts,
            lambda bound_parts: build_result(
                F.substr(segments[0], F.lit(2)), bound_parts
            ),
        )

    # Every format contains a digit or "@", so prefilter on those, which is far cheaper than the full
    # regex. The leading space ensures a prefix segment even when the text starts with a candidate.
    search_text = F.concat_ws(
        "", F.lit(" "), F.when(text_or_empty().rlike("[0-9@]"), text_or_empty())
    )
    return bind(F.split(search_text, candidate_pattern), replace_in_segments)


def _is_selected_match(candidate: Column, overlap: Column) -> Column:
    return candidate["number"].isNotNull() & (overlap == 0)


def _consumed_length(candidate: Column, overlap: Column) -> Column:
    """Return the number of characters from the candidate's start covered by a selected match."""
    return F.when(
        _is_selected_match(candidate, overlap), F.length(candidate["value"])
    ).otherwise(overlap)


def _overlap_lengths(candidates: Column) -> Column:
    """Return, for each candidate, how far an earlier selected match extends past its start.

    Lengths are accumulated in a string, which is far cheaper to append to than an array.
    """

    def accumulate_overlap(acc: Column, candidate: Column) -> Column:
        next_overlap = F.greatest(
            _consumed_length(candidate, acc["reach"]) - F.length(candidate["piece"]),
            F.lit(0),
        )
        overlaps_str = F.concat_ws(" ", acc["listed"], acc["reach"].cast("string"))
        return F.struct(next_overlap.alias("reach"), overlaps_str.alias("listed"))

    initial_acc = F.struct(F.lit(0), F.lit("")).cast(
        "struct<reach: int, listed: string>"
    )
    overlaps_str = F.aggregate(candidates, initial_acc, accumulate_overlap)["listed"]
    return F.regexp_extract_all(overlaps_str, F.lit(r"\d+"), 0).cast("array<int>")


def _first_valid_format_index(value: Column, formats: Sequence[Format]) -> Column:
    """Return the index of the first format in which ``value`` is valid, or null."""
    return F.coalesce(
        *(
            F.when(
                value.rlike(f"^(?:{fmt.pattern})$"), F.when(fmt.is_valid(value), idx)
            )
            for idx, fmt in enumerate(formats)
        )
    )


def _restore_formatting(value: Column, symbols: Column) -> Column:
    cased_symbols = F.zip_with(
        alphanumeric_chars(value),
        alphanumeric_chars(symbols),
        lambda old, new: F.when(old.between("A", "Z"), F.upper(new)).otherwise(new),
    )
    return interleave(F.split(value, "[0-9A-Za-z]"), cased_symbols)
