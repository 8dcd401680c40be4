"""Format-preserving pseudonymisation of PII, implemented entirely in native Spark expressions.

A regex finds candidates, a validation step filters out false positives, and a keyed permutation
maps each valid value to another valid value of the same format. For a given key, equal values get
the same pseudonym across documents and runs, regardless of spacing, so they can still be counted
and joined on. No lookup table or shuffle is needed.

========= ============================= ============================================
PII type  Valid if                      Preserved
========= ============================= ============================================
email     it has a local part and host  the domain, punctuation, character classes
iban      the mod-97 checksum is 1      the country, letters and spacing
date      a real date from 1900 to 2099 the format, and whether the day exceeds 12
ssn       no part is a reserved number  the hyphens
ipv4      no octet exceeds 255          the number of digits in each octet
phone     it has 8 to 15 digits         the country code and punctuation
card      it passes the Luhn check      the first digit and spacing
========= ============================= ============================================
"""

from __future__ import annotations

import string
from calendar import isleap, monthrange
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repovitals.functions.arrays import let
from repovitals.llm.columns import (
    interleave,
    replace_matches,
    sanitized_text,
    with_rewritten_text,
)
from repovitals.llm.feistel import FeistelCipher

# Each character of an email address is replaced with one from the same alphabet.
_LOWERCASE_ALPHABETS = (
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)
# Inclusive code point ranges of caseless scripts: Hebrew, Arabic (two ranges), Devanagari, Thai,
# Hiragana, Katakana, Chinese characters and Hangul.
_CASELESS_RANGES = (
    (0x05D0, 0x05EA),
    (0x0621, 0x063A),
    (0x0641, 0x064A),
    (0x0905, 0x0939),
    (0x0E01, 0x0E2E),
    (0x3041, 0x3096),
    (0x30A1, 0x30FA),
    (0x4E00, 0x9FA5),
    (0xAC00, 0xD7A3),
)
_ALPHABETS = (
    string.digits,
    *_LOWERCASE_ALPHABETS,
    *map(str.upper, _LOWERCASE_ALPHABETS),
    *("".join(map(chr, range(first, last + 1))) for first, last in _CASELESS_RANGES),
)

# Dates are permuted within two classes: those that stay valid with day and month swapped, and the
# rest. A slash-separated date therefore parses under the same day/month orders as the original.
# Each class is a list of grids (years x month-days), with month-days encoded as month * 100 + day.
# Its dates are indexed by two digits in the given radices, which leaves at most one index unused.
_YEARS = list(range(1900, 2100))
_NON_LEAP_MONTH_DAYS = [
    100 * month + day + 1
    for month in range(1, 13)
    for day in range(monthrange(1, month)[1])
]
_DATE_CLASSES = {
    (160, 180): [(_YEARS, [day for day in _NON_LEAP_MONTH_DAYS if day % 100 <= 12])],
    (177, 250): [
        (_YEARS, [day for day in _NON_LEAP_MONTH_DAYS if day % 100 > 12]),
        (list(filter(isleap, _YEARS)), [229]),
    ],
}
# Order matters: a date is parsed with the first format whose prefix pattern matches.
_DATE_FORMATS = {
    "yyyy-MM-dd": r"\d{4}",
    "dd.MM.yyyy": r"\d\d\.\d\d",
    "d.M.yyyy": r"\d+\.",
    "dd/MM/yyyy": r"(?:1[3-9]|[23]\d)/\d\d",
    "d/M/yyyy": r"(?:1[3-9]|[23]\d)/",
    "MM/dd/yyyy": r"\d\d/\d\d",
    "M/d/yyyy": r"\d+/",
    "d MMMM yyyy": r"\d",
    "MMMM d, yyyy": "",
}
_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"

# Lists the one- and two-digit country calling codes; all others have three digits.
_COUNTRY_CODE_PATTERN = (
    r"^\+([17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
)
# Calling codes keyed by national number length, for countries where that length is fixed.
_PHONE_LENGTHS = {
    8: "45 47 65 852",
    9: "27 31 33 34 40 41 48 56 61 351 380 420 421",
    10: "1 7 30 44 52 57 90 91",
}
# Issuer prefixes of the major card networks.
_CARD_ISSUER_PATTERN = "^(?:2[2-7]|[3-6])"
# Country codes keyed by IBAN length, according to the IBAN registry.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT",
}


def pseudonymise(
    docs: DataFrame, key: str, kinds: Sequence[str] | None = None
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms. ``kinds`` defaults to all :data:`PII_TYPES`.

    Adds ``n_candidates``, ``n_findings`` and ``findings``, which holds the ``kind`` and character
    span ``[start, end)`` of each replaced value in the original text. Anyone with the key, or with
    access to the query plan, can reverse the replacement.

    Null text stays null and, like empty text, has no findings. Rows are processed independently,
    so duplicate rows get the same result.
    """
    return _permute_pii(docs, FeistelCipher(key), kinds)


def restore(docs: DataFrame, key: str, kinds: Sequence[str] | None = None) -> DataFrame:
    """Reverse :func:`pseudonymise`.

    Three cases may not round-trip: a date without zero padding, an email address with a letter
    outside the supported alphabets, and a card number directly after another four-digit group.
    """
    return _permute_pii(docs, FeistelCipher(key, reverse=True), kinds)


def _permute_pii(
    docs: DataFrame, cipher: FeistelCipher, kinds: Sequence[str] | None
) -> DataFrame:
    if not cipher.key:
        raise ValueError("the key must not be empty")
    if kinds is not None and (not kinds or set(kinds) - set(PII_TYPES)):
        raise ValueError(f"kinds must be some of {list(PII_TYPES)}, not {kinds}")
    selected_types = {
        name: pii_type
        for name, pii_type in PII_TYPES.items()
        if kinds is None or name in kinds
    }

    def evaluate_candidate(value: Column, *_: Column) -> Column:
        def build_result(name: str, pii_type: PiiType) -> Column:
            replacement = pii_type.pseudonym(cipher, value).alias("replacement")
            is_match = value.rlike(f"^(?:{pii_type.pattern})$")
            return F.when(is_match, F.struct(replacement, F.lit(name).alias("kind")))

        return F.coalesce(
            *(build_result(name, pii_type) for name, pii_type in selected_types.items())
        )

    pattern = "|".join(pii_type.pattern for pii_type in selected_types.values())
    replaced = replace_matches(
        sanitized_text(),
        pattern,
        evaluate_candidate,
        "kind",
        r"[\d@]",
        _split_card_numbers,
    )
    return with_rewritten_text(docs, replaced)


def _pseudonymise_email(cipher: FeistelCipher, value: Column) -> Column:
    local_part = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)
    return F.concat(
        _permute_preserving_format(cipher, local_part, F.lower(domain), _ALPHABETS),
        F.lit("@"),
        domain,
    )


def _pseudonymise_iban(cipher: FeistelCipher, value: Column) -> Column:
    def mod97(text: Column) -> Column:
        char_values = F.transform(
            F.split(text, ""), lambda char: F.conv(char, 36, 10).cast("int")
        )
        return F.aggregate(
            char_values,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )

    def build_iban(account: Column) -> Column:
        check_digits = 98 - mod97(
            F.concat(F.replace(account, F.lit(" ")), country, F.lit("00"))
        )
        return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)

    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))
    permuted = _replace_digits(
        account, _permute_preserving_format(cipher, _extract_digits(account), country)
    )
    return F.when(build_iban(account) == value, let(permuted, build_iban))


def _pseudonymise_date(cipher: FeistelCipher, value: Column) -> Column:
    def permute_date(date: Column) -> Column:
        return F.coalesce(
            *(
                _permute_date_in_class(cipher, date, *date_class)
                for date_class in _DATE_CLASSES.items()
            )
        )

    def permute_with_format(date_format: Column) -> Column:
        date = F.call_function("try_to_date", value, date_format)
        return F.call_function("date_format", let(date, permute_date), date_format)

    matching_formats = (
        F.when(value.rlike(f"^{prefix}"), fmt) for fmt, prefix in _DATE_FORMATS.items()
    )
    return let(F.coalesce(*matching_formats), permute_with_format)


def _permute_date_in_class(
    cipher: FeistelCipher,
    date: Column,
    radices: tuple[int, int],
    grids: list[tuple[list[int], list[int]]],
) -> Column:
    """Permute a date within one date class, or return null if it is not in that class."""
    *offsets, class_size = accumulate(
        (len(years) * len(month_days) for years, month_days in grids), initial=0
    )

    def encode_in_grid(offset: int, years: list[int], month_days: list[int]) -> Column:
        year_index = F.array_position(_numbers(years), F.year(date)) - 1
        day_index = (
            F.array_position(_numbers(month_days), 100 * F.month(date) + F.day(date))
            - 1
        )
        return F.when(
            (year_index >= 0) & (day_index >= 0),
            offset + year_index * len(month_days) + day_index,
        )

    def decode_in_grid(
        offset: int, years: list[int], month_days: list[int], index: Column
    ) -> Column:
        year = F.get(
            _numbers(years), F.floor((index - offset) / len(month_days)).cast("int")
        )
        month_day = F.get(
            _numbers(month_days), ((index - offset) % len(month_days)).cast("int")
        )
        return F.make_date(year, (month_day / 100).cast("int"), month_day % 100)

    def cycle_walk(index: Column, step: Column) -> Column:
        """Permute on the first step, and again only if the result is the unused index."""
        digits = F.array(F.floor(index / radices[1]), index % radices[1])
        permuted = cipher.permute(digits, _numbers(radices), F.lit("date"))
        next_index = let(permuted, lambda digits: digits[0] * radices[1] + digits[1])
        return F.when(
            index.isNotNull() & (step == 1) | (index == class_size), next_index
        ).otherwise(index)

    def index_to_date(index: Column) -> Column:
        return F.coalesce(
            *(
                decode_in_grid(offset, *grid, index)
                for offset, grid in zip(offsets, grids)
            )
        )

    initial_index = F.coalesce(
        *(encode_in_grid(offset, *grid) for offset, grid in zip(offsets, grids))
    )
    return F.aggregate(_numbers([1, 2]), initial_index, cycle_walk, index_to_date)


def _pseudonymise_ssn(cipher: FeistelCipher, value: Column) -> Column:
    def format_ssn(digits: Column) -> Column:
        new_area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", new_area, digits[1] + 1, digits[2] + 1)

    area, group, serial = (F.split(value, "-")[part].cast("int") for part in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    digits = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return F.when(
        is_valid,
        let(cipher.permute(digits, F.lit([898, 99, 9999]), F.lit("ssn")), format_ssn),
    )


def _pseudonymise_ipv4(cipher: FeistelCipher, value: Column) -> Column:
    def lookup_by_length(*choices: int) -> Column:
        return F.transform(
            parts, lambda part: F.get(F.lit(list(choices)), F.length(part) - 1)
        )

    parts = F.split(value, r"\.")
    octets = parts.cast("array<int>")
    lower_bounds = lookup_by_length(0, 10, 100)
    digits = F.zip_with(octets, lower_bounds, lambda octet, low: octet - low)
    permuted = cipher.permute(digits, lookup_by_length(10, 90, 156), F.lit("ipv4"))
    new_parts = F.zip_with(
        permuted, lower_bounds, lambda digit, low: (digit + low).cast("string")
    )
    return F.when(F.array_max(octets) <= 255, F.array_join(new_parts, "."))


def _pseudonymise_phone(cipher: FeistelCipher, value: Column) -> Column:
    digits = _extract_digits(value)
    country_code = F.regexp_extract(
        F.regexp_replace(value, r"[^+\d]", ""), _COUNTRY_CODE_PATTERN, 1
    )
    national_number = _permute_preserving_format(
        cipher, F.substr(digits, F.length(country_code) + 1), F.lit("phone")
    )
    return F.when(
        F.length(digits).between(8, 15),
        _replace_digits(value, F.concat(country_code, national_number)),
    )


def _pseudonymise_card(cipher: FeistelCipher, value: Column) -> Column:
    digits = _extract_digits(value)
    network = F.substring(digits, 1, 1)
    account = F.substr(digits, F.lit(2), F.length(digits) - 2)

    def append_check_digit(payload: Column) -> Column:
        check_digit = F.pmod(-_luhn_sum(F.concat(payload, F.lit("0"))), 10)
        return F.concat(payload, check_digit.cast("string"))

    permuted = let(
        F.concat(network, _permute_preserving_format(cipher, account, network)),
        append_check_digit,
    )
    is_valid = (F.length(digits) <= 19) & (_luhn_sum(digits) % 10 == 0)
    return F.when(is_valid, _replace_digits(value, permuted))


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
    return F.aggregate(
        F.transform(reversed_digits, weight_digit), F.lit(0), lambda acc, x: acc + x
    )


def _split_card_numbers(match: Column) -> Column:
    """Split a run of more than four digit groups into card numbers and the surrounding text.

    Scans greedily from left to right, trying each unconsumed group that has an issuer prefix as
    the start of a card number.
    """

    def split_tokens(tokens: Column) -> Column:
        def join_tokens(start: Column, stop: Column) -> Column:
            count = F.coalesce(stop, F.size(tokens)) - start
            return F.array_join(F.slice(tokens, start + 1, count), "")

        def is_card_start(index: Column) -> Column:
            card = join_tokens(index, index + 7)
            return card.rlike(_CARD_ISSUER_PATTERN) & (
                _luhn_sum(_extract_digits(card)) % 10 == 0
            )

        def add_boundaries(boundaries: Column, index: Column) -> Column:
            is_unconsumed = index >= F.element_at(boundaries, -1)
            return F.when(
                is_unconsumed, F.concat(boundaries, F.array(index, index + 7))
            ).otherwise(boundaries)

        def build_segments(boundaries: Column) -> Column:
            return F.transform(
                boundaries,
                lambda start, i: join_tokens(start, F.get(boundaries, i + 1)),
            )

        card_starts = F.filter(
            F.sequence(F.lit(0), F.size(tokens) - 7, F.lit(2)), is_card_start
        )
        return F.array_remove(
            F.aggregate(card_starts, F.array(F.lit(0)), add_boundaries, build_segments),
            "",
        )

    segments = let(F.regexp_extract_all(match, F.lit(r"\d{4}|."), 0), split_tokens)
    return F.when(match.rlike(r"^\d{4}(?:[ -]\d{4}){4}"), segments).otherwise(
        F.array(match)
    )


def _permute_preserving_format(
    cipher: FeistelCipher,
    text: Column,
    tweak: Column,
    known_alphabets: Sequence[str] = (string.digits,),
) -> Column:
    """Encrypt a string so that each character stays within its own alphabet.

    Punctuation is preserved. A letter outside ``known_alphabets`` is first mapped to a-z.
    """

    def get_alphabet(char: Column) -> Column:
        punctuation = F.when(F.lit(string.punctuation).contains(char), char)
        matching_alphabets = (
            F.when(F.lit(alphabet).contains(char), alphabet)
            for alphabet in known_alphabets
        )
        return F.coalesce(
            punctuation, *matching_alphabets, F.lit(string.ascii_lowercase)
        )

    def char_to_digit(alphabet: Column, char: Column) -> Column:
        index = F.when(alphabet.contains(char), F.instr(alphabet, char) - 1)
        return index.otherwise(F.ascii(char) % 26)

    def permute_chars(alphabets: Column) -> Column:
        digits = F.zip_with(alphabets, chars, char_to_digit)
        permuted = cipher.permute(digits, F.transform(alphabets, F.length), tweak)
        new_chars = F.zip_with(
            alphabets, permuted, lambda a, d: F.substring(a, d.cast("int") + 1, 1)
        )
        return F.array_join(new_chars, "")

    chars = F.regexp_extract_all(text, F.lit("."), 0)
    return let(F.transform(chars, get_alphabet), permute_chars)


def _numbers(values: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})")


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _replace_digits(value: Column, digits: Column) -> Column:
    return interleave(F.split(value, r"\d"), F.split(digits, ""))


def _standalone_number_pattern(*patterns: str) -> str:
    """Build a regex matching any of the patterns, except within a longer word, number or decimal."""
    return (
        r"(?=[\d+(A-Z])(?<!\w|\d\.)(?:"
        + "|".join(patterns)
        + r")(?:(?=T\d\d:)|(?!\w|\.\d))"
    )


def _patterns_by_length(
    template: str, prefixes_by_length: dict[int, str], fixed: int = 0
) -> list[str]:
    """Build one regex per length, filling the template with its prefixes and ``length - fixed``."""
    return [
        template % (prefixes.replace(" ", "|"), length - fixed)
        for length, prefixes in prefixes_by_length.items()
    ]


class PiiType(NamedTuple):
    """A PII type's detection regex and pseudonym function, which returns null for invalid values."""

    pattern: str
    pseudonym: Callable[[FeistelCipher, Column], Column]


PII_TYPES = {
    "email": PiiType(
        r"(?<![\p{L}\d])[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
        _pseudonymise_email,
    ),
    "iban": PiiType(
        r"(?=[A-Z]{2}\d\d)"
        + _standalone_number_pattern(
            *_patterns_by_length(
                r"(?:%s)\d\d(?: ?[A-Z\d]){%d}", _IBAN_LENGTHS, fixed=4
            ),
            r"[A-Z]{2}\d\d[A-Z\d]{11,30}",
            r"[A-Z]{2}\d\d(?: [A-Z\d]{4}){2,7}(?: \d[A-Z\d]{0,2})?",
        ),
        _pseudonymise_iban,
    ),
    "date": PiiType(
        _standalone_number_pattern(
            r"\d{4}-\d\d-\d\d",
            r"\d\d?\.\d\d?\.\d{4}",
            r"\d\d?/\d\d?/\d{4}",
            _MONTH_PATTERN + r" [1-9]\d?, \d{4}",
            r"[1-9]\d? " + _MONTH_PATTERN + r" \d{4}",
        ),
        _pseudonymise_date,
    ),
    "ssn": PiiType(_standalone_number_pattern(r"\d{3}-\d\d-\d{4}"), _pseudonymise_ssn),
    "ipv4": PiiType(
        _standalone_number_pattern(r"(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})"),
        _pseudonymise_ipv4,
    ),
    "phone": PiiType(
        _standalone_number_pattern(
            r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
            r"\d{3} \d{3} \d{4}(?!(?: \d{4}){3})",
            *_patterns_by_length(r"\+(?:%s)(?:[ -]?\d){%d}", _PHONE_LENGTHS),
            # Once the number is long enough, exclude a short digit group that follows a long one.
            r"\+[1-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ -]?\d){6,8}"
            r"(?:(?!(?<=\d{4}) \d\d?\b)[ -]?\d){0,4}",
        ),
        _pseudonymise_phone,
    ),
    "card": PiiType(
        _standalone_number_pattern(
            r"\d{13,19}",
            r"\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{4}(?!\w|\.\d|-\d\d-))*+",
            r"\d{4}[ -]\d{6}[ -]\d{5}",
        ),
        _pseudonymise_card,
    ),
}
