"""PII format definitions: how each format is matched, validated, encoded and rendered.

A value is encoded as mixed-radix *places*, each a ``(digit, radix)`` pair, such that any choice of
digits renders a valid value of the same shape. Its *symbols* are its lower-cased ASCII letters and
digits; any characters between them are formatting and are preserved.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tipoff.llm.frames import bind

# Only dates within this year range are permuted.
FIRST_YEAR, YEARS, LEAP_YEARS = 1900, 200, 49

# Country codes by IBAN length (ISO 13616).
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}
MONTHS = (
    "January February March April May June July August September October November December"
).split()

_LEAP_DAY = 229
_DATE_FIELD = "[0-9A-Za-z]+"
_PHONE_DIGIT = r"(?:(?:[ -]| ?\(|\)[ -]?)?\d)"


@dataclass(frozen=True)
class Format:
    """One text format of a PII type. ``spell`` renders symbols from a value and its new digits.

    If ``fixed_layout`` is false, ``spell`` returns the fully formatted new value instead.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    places: Callable[[Column], Column]
    spell: Callable[[Column, Column], Column]
    fixed_layout: bool = True


def alphanumeric_chars(value: Column) -> Column:
    """Return the ASCII letters and digits of ``value`` as an array."""
    return F.regexp_extract_all(value, F.lit("[0-9A-Za-z]"), 0)


def interleave(separators: Column, values: Column) -> Column:
    """Concatenate alternating elements of two string arrays, starting with the first separator."""
    return F.concat_ws(
        "",
        F.zip_with(separators, values, lambda sep, value: F.concat_ws("", sep, value)),
    )


def _normalise_alphanumeric(value: Column) -> Column:
    return F.lower(F.regexp_replace(value, "[^0-9A-Za-z]", ""))


def _split_numbers(value: Column) -> Column:
    return F.split(value, r"\D").cast("array<int>")


def _place(digit: Column, radix: Column | int) -> Column:
    return F.struct(
        digit.cast("int").alias("digit"), F.lit(radix).cast("int").alias("radix")
    )


def _zero_pad(number: Column, width: Column | int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _base_char_code(symbol: Column) -> Column:
    return F.when(symbol <= "9", ord("0")).otherwise(ord("a"))


def _make_per_char_format(
    kind: str,
    pattern: str,
    is_valid: Callable[[Column], Column],
    extract_sensitive: Callable[[Column], Column],
    rebuild_value: Callable[[Column, Column], Column],
) -> Format:
    """Build a format that replaces sensitive digits with digits and letters with letters."""

    def encode(value: Column) -> Column:
        return F.transform(
            alphanumeric_chars(extract_sensitive(value)),
            lambda s: _place(
                F.ascii(s) - _base_char_code(s), F.when(s <= "9", 10).otherwise(26)
            ),
        )

    def render(value: Column, digits: Column) -> Column:
        new_symbols = F.zip_with(
            alphanumeric_chars(extract_sensitive(value)),
            digits,
            lambda s, d: F.char(_base_char_code(s) + d),
        )
        return bind(
            F.concat_ws("", new_symbols), lambda symbols: rebuild_value(value, symbols)
        )

    return Format(kind, pattern, is_valid, encode, render)


def _luhn_sum(digits: Column) -> Column:
    terms = F.transform(
        alphanumeric_chars(F.reverse(digits)).cast("array<int>"),
        lambda d, idx: F.when(idx % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9),
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term)


def _complete_card(value: Column, account: Column) -> Column:
    payload = F.concat(F.left(value, F.lit(4)), account)
    return F.concat(
        payload, F.pmod(-_luhn_sum(F.concat(payload, F.lit("0"))), 10).cast("string")
    )


def _card_groups(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d{4}"), 0)


def _card_group_places(value: Column) -> Column:
    """Encode each four-digit group so it keeps its Luhn sum and whether it can start a card.

    This prevents adjacent digit groups from forming a new valid number with part of the pseudonym.
    """
    return F.transform(
        _card_groups(value),
        lambda group, idx: _place(
            _card_group_rank(group) % _card_group_radix(idx), _card_group_radix(idx)
        ),
    )


def _render_card_groups(value: Column, digits: Column) -> Column:
    def render_group(group: Column, idx: Column) -> Column:
        rank = _card_group_rank(group)
        payload = _zero_pad(
            (rank - rank % _card_group_radix(idx) + digits[idx] + 200) % 1000, 3
        )
        check_digit = F.pmod(
            _luhn_sum(group) - _luhn_sum(F.concat(payload, F.lit("0"))), 10
        )
        return F.concat(payload, check_digit.cast("string"))

    return F.concat_ws("", F.transform(_card_groups(value), render_group))


def _card_group_rank(group: Column) -> Column:
    """Return the first three digits, offset so that valid card prefixes rank below 500."""
    return F.pmod(F.left(group, F.lit(3)).cast("int") - 200, 1000)


def _card_group_radix(idx: Column) -> Column:
    """Return the group's radix, which is smaller for the first to preserve the network digit."""
    return F.when(idx == 0, 100).otherwise(500)


def _render_hex(value: Column, digits: Column) -> Column:
    hex_string = F.concat_ws("", F.transform(digits, F.hex))
    return F.when(value.rlike("[A-F]"), hex_string).otherwise(F.lower(hex_string))


def _iban_pattern() -> str:
    """Build the IBAN regex, trying known lengths first to exclude trailing words like EUR."""
    country_patterns = (
        rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, countries in IBAN_LENGTHS.items()
    )
    fallback_pattern = r".{4}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?"
    return rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(country_patterns)}|{fallback_pattern})"


def _iban_remainder(country: Column, check_digits: Column, account: Column) -> Column:
    return F.aggregate(
        alphanumeric_chars(F.concat(account, country, check_digits)),
        F.lit(0),
        lambda acc, s: (
            acc * F.when(s <= "9", 10).otherwise(100) + F.conv(s, 36, 10).cast("int")
        )
        % 97,
    )


def _iban_account(value: Column) -> Column:
    return F.substr(_normalise_alphanumeric(value), F.lit(5))


def _complete_iban(value: Column, account: Column) -> Column:
    country = F.lower(F.left(value, F.lit(2)))
    check_digits = 98 - _iban_remainder(country, F.lit("00"), account)
    return F.concat(country, _zero_pad(check_digits, 2), account)


def _dialling_prefix_length(value: Column) -> Column:
    """Return the number of leading digits to preserve as the phone number's dialling prefix."""
    has_country_code = value.startswith("+") | (
        F.length(_normalise_alphanumeric(value)) > 10
    )
    return F.when(value.rlike(r"^\+[2-9]"), 3).when(has_country_code, 1).otherwise(0)


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000")


def _social_security_places(value: Column) -> Column:
    area, group, serial = (_split_numbers(value)[index] for index in range(3))
    area_rank = area - 1 - (area > 666).cast("int")
    return F.array(
        _place(area_rank, 898), _place(serial - 1, 9999), _place(group - 1, 99)
    )


def _render_social_security(_: Column, digits: Column) -> Column:
    area = digits[0] + 1 + (digits[0] >= 665).cast("int")
    return F.concat(
        _zero_pad(area, 3), _zero_pad(digits[2] + 1, 2), _zero_pad(digits[1] + 1, 4)
    )


def _lowest_octet(octet: Column) -> Column:
    return F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)


def _ip_address_places(value: Column) -> Column:
    """Encode each octet so that its number of digits is preserved."""
    return F.transform(
        _split_numbers(value),
        lambda o: _place(
            o - _lowest_octet(o), F.when(o < 10, 10).when(o < 100, 90).otherwise(156)
        ),
    )


def _render_ip_address(value: Column, digits: Column) -> Column:
    octets = F.zip_with(
        _split_numbers(value), digits, lambda octet, d: _lowest_octet(octet) + d
    )
    return F.concat_ws("", octets.cast("array<string>"))


def _day_classes() -> list[list[int]]:
    """Group the days of the year, as ``100 * month + day``, into formatting equivalence classes.

    Days in a class have the same digit counts, and agree on whether day and month could be swapped
    and whether the month name has an abbreviation. A date and its pseudonym therefore parse alike.
    """
    classes: dict[tuple, list[int]] = {}
    for day in (date(2000, 1, 1) + timedelta(days) for days in range(366)):
        day_code = 100 * day.month + day.day
        class_key = (
            day.day > 9,
            day.day > 12,
            day.month > 9,
            day.month == 5,
            day_code == _LEAP_DAY,
        )
        classes.setdefault(class_key, []).append(day_code)
    return list(classes.values())


def _make_date_format(pattern: str, field_order: str) -> Format:
    """Build a date format with year, month and day in ``field_order``.

    ``pattern`` may contain a ``{month}`` placeholder for month names.
    """
    month_abbrs = [name[:3] for name in MONTHS]

    def extract_fields(value: Column) -> Column:
        return F.regexp_extract_all(value, F.lit(_DATE_FIELD), 0)

    def parse_date(value: Column) -> Column:
        def to_numeric_field(field: Column) -> Column:
            month_number = F.find_in_set(
                F.left(field, F.lit(3)), F.lit(",".join(month_abbrs))
            )
            return F.when(month_number > 0, month_number.cast("string")).otherwise(
                field
            )

        return bind(
            F.transform(extract_fields(value), to_numeric_field),
            lambda fields: F.concat_ws(
                "-", *(fields[field_order.index(field)] for field in "yMd")
            ),
        ).try_cast("date")

    def with_day_class(value: Column, func: Callable[..., Column]) -> Column:
        """Call ``func`` with the date's year, day code, day class and year step (4 on leap days)."""
        classes = F.from_json(F.lit(str(_day_classes())), "array<array<int>>")

        def apply(day: Column) -> Column:
            day_code = 100 * F.month(day) + F.day(day)
            day_class = F.filter(
                classes, lambda codes: F.array_contains(codes, day_code)
            )[0]
            return func(
                F.year(day),
                day_code,
                day_class,
                F.when(day_code == _LEAP_DAY, 4).otherwise(1),
            )

        return bind(parse_date(value), apply)

    def encode(
        year: Column, day_code: Column, day_class: Column, year_step: Column
    ) -> Column:
        n_years = F.when(year_step == 1, YEARS).otherwise(LEAP_YEARS)
        return F.array(
            _place((FIRST_YEAR + YEARS - year) / year_step - 1, n_years),
            _place(F.array_position(day_class, day_code) - 1, F.size(day_class)),
        )

    def render(value: Column, digits: Column) -> Column:
        def decode_fields(
            _: Column, __: Column, day_class: Column, year_step: Column
        ) -> Column:
            year = FIRST_YEAR + YEARS - (digits[0] + 1) * year_step
            day_code = day_class[digits[1]]
            parts = {
                "y": year,
                "M": F.floor(day_code / 100).cast("int"),
                "d": day_code % 100,
            }
            return F.array(*map(parts.get, field_order))

        def format_field(original: Column, number: Column) -> Column:
            month_name = F.lit(MONTHS)[number - 1]
            return (
                F.when(original < "A", _zero_pad(number, F.length(original)))
                .when(F.length(original) == 3, F.left(month_name, F.lit(3)))
                .otherwise(month_name)
            )

        formatted_fields = F.zip_with(
            extract_fields(value), with_day_class(value, decode_fields), format_field
        )
        return interleave(F.split(value, _DATE_FIELD), formatted_fields)

    return Format(
        "date",
        pattern.replace(
            "{month}", rf"(?:{'|'.join(MONTHS)}|(?:{'|'.join(month_abbrs)})\.?)"
        ),
        lambda value: F.year(parse_date(value)).between(
            FIRST_YEAR, FIRST_YEAR + YEARS - 1
        ),
        lambda value: with_day_class(value, encode),
        render,
        fixed_layout=False,
    )


EMAIL = _make_per_char_format(
    "email",
    r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@[A-Za-z\d-]{1,63}(?:\.[A-Za-z\d-]{1,63}){1,8}",
    lambda value: value.rlike(r"[0-9A-Za-z].*@.*\.[A-Za-z]{2,}$"),
    lambda value: _normalise_alphanumeric(F.substring_index(value, "@", 1)),
    lambda value, local_part: F.concat(
        local_part, _normalise_alphanumeric(F.substring_index(value, "@", -1))
    ),
)
IBAN = _make_per_char_format(
    "iban",
    _iban_pattern(),
    lambda value: _complete_iban(value, _iban_account(value))
    == _normalise_alphanumeric(value),
    _iban_account,
    _complete_iban,
)
CARD = Format(
    "card",
    r"[2-6]\d{15}|[2-6]\d{3}(?:[ -]\d{4}){3}",
    lambda value: _luhn_sum(value) % 10 == 0,
    _card_group_places,
    _render_card_groups,
)
CARD_OF_OTHER_LENGTH = _make_per_char_format(
    "card",
    r"[2-6](?:\d{12,14}|\d{16,18}|\d{3}[ -]\d{6}[ -]\d{4,5})",
    CARD.is_valid,
    lambda value: F.regexp_replace(_normalise_alphanumeric(value), "^....|.$", ""),
    _complete_card,
)
# An international number ends at the group that brings it to 11 digits (10 for Denmark, Norway and
# Singapore), so the match does not consume an unrelated number that follows it.
PHONE = _make_per_char_format(
    "phone",
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    rf"|\+(?:45|47|65){_PHONE_DIGIT}{{8}}"
    rf"|\+[1-9](?:{_PHONE_DIGIT}{{10}}\d{{0,4}}|{_PHONE_DIGIT}{{7,9}})",
    lambda value: F.length(_normalise_alphanumeric(value)).between(8, 15),
    lambda value: F.substr(
        _normalise_alphanumeric(value), _dialling_prefix_length(value) + 1
    ),
    lambda value, number: F.concat(
        F.left(_normalise_alphanumeric(value), _dialling_prefix_length(value)), number
    ),
)
SOCIAL_SECURITY_NUMBER = Format(
    "ssn",
    r"\d{3}-\d\d-\d{4}",
    _is_social_security_number,
    _social_security_places,
    _render_social_security,
)
IP_ADDRESS = Format(
    "ip",
    r"(?:0|[1-9]\d{0,2})(?:\.(?:0|[1-9]\d{0,2})){3}",
    lambda value: F.array_max(_split_numbers(value)) <= 255,
    _ip_address_places,
    _render_ip_address,
)
HEX_SECRET = Format(
    "secret",
    "[0-9a-f]{32,128}|[0-9A-F]{32,128}",
    lambda value: value.rlike(r"\d") & value.rlike(r"\D"),
    lambda value: F.transform(
        alphanumeric_chars(value), lambda s: _place(F.conv(s, 16, 10), 16)
    ),
    _render_hex,
    fixed_layout=False,
)
ISO_DATE = _make_date_format(r"\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?", "yMd")
MONTH_FIRST_DATE = _make_date_format(
    r"(?:\d\d?/\d\d?/|\d\d?-\d\d?-|{month} \d\d?,? )\d{4}", "Mdy"
)
DAY_FIRST_DATE = _make_date_format(
    r"\d\d?(?:/\d\d?/|-\d\d?-|\.\d\d?\.| {month},? )\d{4}", "dMy"
)

FORMATS = (
    EMAIL,
    HEX_SECRET,
    IBAN,
    CARD,
    CARD_OF_OTHER_LENGTH,
    PHONE,
    SOCIAL_SECURITY_NUMBER,
    IP_ADDRESS,
    ISO_DATE,
    MONTH_FIRST_DATE,
    DAY_FIRST_DATE,
)
