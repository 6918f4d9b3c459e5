"""Strict parsers for log text. Spark's built-in casts trim whitespace and are too permissive."""

from __future__ import annotations

import re

from clickmill.functions.sql import literal

INTEGER_PATTERN = "[+-]?[0-9]+"
NUMBER_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
LENIENT_NUMBER_PATTERN = r"\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*"

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOATING_TYPES = ("float", "double")


def matches(text: str, pattern: str) -> str:
    """Check whether the entire text matches a regular expression."""
    anchored_pattern = rf"(?s)\A(?:{pattern})\z"
    return f"rlike({text}, {literal(anchored_pattern)})"


def is_blank(line: str) -> str:
    """Check whether a line is empty or contains only spaces and tabs."""
    return matches(line, r"[ \t]*+")


def parse(text: str, sql_type: str, number_pattern: str = NUMBER_PATTERN) -> str:
    """Parse text as ``sql_type``, returning null if it is empty, malformed or out of range."""
    if sql_type == "string":
        return f"nullif({text}, '')"
    value = f"try_cast({text} AS {sql_type})"
    if sql_type in INTEGER_TYPES:
        return f"if({matches(text, INTEGER_PATTERN)}, {value}, NULL)"
    if sql_type in FLOATING_TYPES:
        is_finite = f"abs({value}) < {sql_type}('inf')"
        return f"if({matches(text, number_pattern)} AND {is_finite}, {value}, NULL)"
    return value


def split_plain(line: str, delimiter: str) -> str:
    """Split a line into fields without quote handling; a trailing delimiter adds an empty field."""
    return f"split({line}, {literal(re.escape(delimiter))}, -1)"


def is_well_quoted(line: str, delimiter: str) -> str:
    """Check whether every field either has no quotes or is quoted with inner quotes doubled."""
    field_regex = _field_pattern(delimiter)
    return matches(
        line, f"(?:{field_regex})(?:{re.escape(delimiter)}(?:{field_regex}))*+"
    )


def split_quoted(line: str, delimiter: str) -> str:
    """Split a correctly quoted line into fields, preserving their quotes."""
    pattern = rf"\G({_field_pattern(delimiter)}){re.escape(delimiter)}"
    return f"regexp_extract_all(concat({line}, {literal(delimiter)}), {literal(pattern)}, 1)"


def unquote(field: str) -> str:
    """Strip the enclosing quotes and unescape inner quotes if a field is double-quoted."""
    unescaped = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if(startswith({field}, '"'), {unescaped}, {field})"""


def _field_pattern(delimiter: str) -> str:
    if len(delimiter) != 1 or delimiter == '"':
        raise ValueError(
            "the delimiter must be one character other than a double quote"
        )
    return f'"[^"]*+(?:""[^"]*+)*+"|[^"{re.escape(delimiter)}]*+'
