"""Parse Python list literals in string columns, such as ``['a', "it's"]``, into typed arrays.

The text is never evaluated as code and never leaves the JVM. A regular expression validates each
value, and ``split`` or ``from_json`` parses it. Nearly all values use single quotes, no escapes
and standard spacing, and take a fast path; only the rest incur the cost of being converted to
JSON first.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# All quantifiers are possessive, so matching a megabyte of text takes linear time and cannot
# overflow the stack. Named escapes (\N{...}) are not supported and make a value malformed.
_WHITESPACE = r"[ \t\r\n]*+"
_HEX = "[0-9A-Fa-f]"
_ESCAPE = (
    rf"\\(?:x{_HEX}{{2}}|(?:u|U000{_HEX}|U0010){_HEX}{{4}}|[0-7]{{1,3}}|[^xuUN\r])"
)
QUOTED_STRING_PATTERN = (
    rf"""(?:'(?:[^'\\\r\n]++|{_ESCAPE})*+'|"(?:[^"\\\r\n]++|{_ESCAPE})*+")"""
)
_INTEGER = r"-?(?:0|[1-9][0-9]*+)"
_KEYWORD = "(?:None|True|False)"

_VALUE_PATTERNS = {"string": QUOTED_STRING_PATTERN, "bigint": _INTEGER}
_SIMPLE_VALUE_PATTERNS = {
    "string": r"'[^'\\\r\n]*+'",
    "bigint": r"(?:0|[1-9]\d{0,17}+)",
}

# Placeholders for the input column and a single quote in the SQL templates below.
_CELL_PLACEHOLDER = "`cell`"
_QUOTE = "chr(39)"


@dataclass(frozen=True)
class ListFormat:
    """The format of a list literal. Use :data:`STRING_LIST` or :func:`record_list` to get one.

    ``pattern`` matches well-formed values and is valid in both Java and Python. ``shortcuts`` holds
    the fast paths as (SQL condition, SQL parse expression) pairs, cheapest first.
    """

    data_type: str
    pattern: str
    shortcuts: tuple[tuple[str, str], ...]

    def decode(self, column: str) -> Column:
        """Parse the column into an array, preserving order; null for null or malformed input."""
        cases = " ".join(
            f"WHEN {condition} THEN {parse_sql}"
            for condition, parse_sql in self.shortcuts
        )
        return _apply_sql_template(
            f"CASE {cases} ELSE {_general_decode_sql(self)} END", column
        )

    def is_unreadable(self, column: str) -> Column:
        """Return true where the column does not parse in this format; false where it is null."""
        cases = " ".join(
            f"WHEN {condition} THEN false" for condition, _ in self.shortcuts
        )
        parse_failed = (
            f"{_CELL_PLACEHOLDER} IS NOT NULL AND {_general_decode_sql(self)} IS NULL"
        )
        return _apply_sql_template(f"CASE {cases} ELSE {parse_failed} END", column)


def record_list(**fields: str) -> ListFormat:
    """Build the format for a list of dictionaries with the given ``string`` or ``bigint`` fields.

    A ``None`` or missing field is parsed as null, and undeclared fields are ignored.
    A type mismatch in a declared field makes the whole value malformed.
    """
    data_type = f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in fields.items())}>>"
    key_patterns = {name: f"(?:'{name}'|\"{name}\")" for name in fields}
    colon = f"{_WHITESPACE}:{_WHITESPACE}"
    declared = [
        f"{key_patterns[name]}{colon}(?:{_VALUE_PATTERNS[dtype]}|None)"
        for name, dtype in fields.items()
    ]
    undeclared = f"(?!{'|'.join(key_patterns.values())}){QUOTED_STRING_PATTERN}{colon}(?:{QUOTED_STRING_PATTERN}|{_INTEGER}|{_KEYWORD})"
    pattern = _list_pattern(
        _delimited_pattern("{", "|".join([*declared, undeclared]), "}")
    )

    simple_fields = ", ".join(
        f"'{name}': {_SIMPLE_VALUE_PATTERNS[dtype]}" for name, dtype in fields.items()
    )
    if list(fields.values()) == ["string"]:
        values_sql = _split_simple_list_sql(f"{{'{next(iter(fields))}': '", "'}")
        parse_sql = f"cast(arrays_zip({values_sql}) AS {data_type})"
    else:
        parse_sql = _from_json_sql(_CELL_PLACEHOLDER, data_type)
    return ListFormat(
        data_type,
        pattern,
        ((_is_simple_list_sql(rf"\{{{simple_fields}\}}"), parse_sql),),
    )


def _build_string_list_format() -> ListFormat:
    """Build the string list format, with a regex-free fast path for the common one-element case."""
    inner_sql = _strip_ends_sql("['", "']")
    is_single = " AND ".join(
        [
            f"{_CELL_PLACEHOLDER} LIKE '[' || {_QUOTE} || '%' || {_QUOTE} || ']'",
            *(
                f"NOT contains({_CELL_PLACEHOLDER}, chr({ord(char)}))"
                for char in ",\\\r\n"
            ),
            f"NOT contains({inner_sql}, {_QUOTE})",
        ]
    )
    single_case = (is_single, f"array({inner_sql})")
    simple_case = (
        _is_simple_list_sql(_SIMPLE_VALUE_PATTERNS["string"]),
        _split_simple_list_sql("'", "'"),
    )
    return ListFormat(
        "array<string>",
        _list_pattern(QUOTED_STRING_PATTERN),
        (single_case, simple_case),
    )


def _apply_sql_template(sql: str, column: str) -> Column:
    return F.expr(sql.replace(_CELL_PLACEHOLDER, f"`{column}`"))


def _regex_literal(regex: str) -> str:
    """Format a regex as a raw SQL literal, hex-escaping the single quotes it cannot contain."""
    return "r'" + regex.replace("'", r"\x27") + "'"


def _is_simple_list_sql(element_pattern: str) -> str:
    """Build SQL that checks for a non-empty list of matching elements with standard spacing."""
    full_pattern = rf"\A\[{element_pattern}(?:, {element_pattern})*+\]\z"
    return f"regexp_like({_CELL_PLACEHOLDER}, {_regex_literal(full_pattern)})"


def _strip_ends_sql(prefix: str, suffix: str) -> str:
    return f"substr({_CELL_PLACEHOLDER}, {len(prefix) + 1}, length({_CELL_PLACEHOLDER}) - {len(prefix + suffix)})"


def _split_simple_list_sql(prefix: str, suffix: str) -> str:
    """Build SQL that extracts each string between ``prefix`` and ``suffix`` in a simple list."""
    delimiter = _regex_literal(re.escape(f"{suffix}, {prefix}"))
    return f"split({_strip_ends_sql('[' + prefix, suffix + ']')}, {delimiter})"


def _delimited_pattern(opening: str, item: str, closing: str) -> str:
    """Build a pattern for comma-separated items in brackets; a trailing comma is allowed."""
    opening = re.escape(opening)
    closing = re.escape(closing)
    return f"{opening}{_WHITESPACE}(?:(?:{item}){_WHITESPACE}(?:,{_WHITESPACE}|(?={closing})))*+{closing}"


def _list_pattern(element_pattern: str) -> str:
    return f"{_WHITESPACE}{_delimited_pattern('[', element_pattern, ']')}{_WHITESPACE}"


def _from_json_sql(json_sql: str, data_type: str) -> str:
    options = "map('allowSingleQuotes', 'true', 'allowUnquotedControlChars', 'true')"
    return f"from_json({json_sql}, '{data_type}', {options})"


def _general_decode_sql(list_format: ListFormat) -> str:
    """Build SQL that validates a value, converts it to JSON and parses it with ``from_json``.

    Keywords inside strings are left unchanged. Booleans become null like ``None``, since they can
    only appear in ignored fields. Escapes that JSON does not support become UTF-16 escapes, and a
    backslash that starts no valid escape is preserved.
    """
    valid_regex = _regex_literal(rf"\A{list_format.pattern}\z")
    trailing_comma_regex = _regex_literal(
        rf"""\G((?:[^'",]++|{QUOTED_STRING_PATTERN}|,(?!{_WHITESPACE}[\]}}]))*+),"""
    )
    keyword_regex = _regex_literal(
        rf"""\G((?:[^'"NTF]++|{QUOTED_STRING_PATTERN})*+){_KEYWORD}"""
    )
    token_regex = _regex_literal(rf"[^\\]++|{_ESCAPE}")
    normalized_sql = f"regexp_replace(regexp_replace({_CELL_PLACEHOLDER}, {trailing_comma_regex}, '$1'), {keyword_regex}, '$1null')"
    json_sql = rf"""array_join(transform(regexp_extract_all({normalized_sql}, {token_regex}, 0), piece -> CASE
        WHEN regexp_like(piece, r'^(?:[^\\]|\\[\\\x27"bfnrtu])') THEN piece
        WHEN startswith(piece, r'\x') THEN r'\u00' || substr(piece, 3)
        WHEN startswith(piece, r'\U') THEN regexp_replace(
            hex(encode(decode(unhex('0000FEFF' || substr(piece, 3)), 'UTF-32'), 'UTF-16BE')),
            '....', r'\\u$0')
        WHEN regexp_like(piece, '[0-7]') THEN r'\u' || lpad(conv(substr(piece, 2), 8, 16), 4, '0')
        WHEN piece = r'\a' THEN r'\u0007'
        WHEN piece = r'\v' THEN r'\u000B'
        WHEN regexp_like(piece, r'\n') THEN ''
        ELSE left(piece, 1) || piece
    END), '')"""
    return _from_json_sql(
        f"CASE WHEN regexp_like({_CELL_PLACEHOLDER}, {valid_regex}) THEN {json_sql} END",
        list_format.data_type,
    )


STRING_LIST = _build_string_list_format()
