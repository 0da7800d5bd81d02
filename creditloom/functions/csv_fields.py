"""Strict CSV line parsing.

Spark's built-in CSV reader repairs unclosed quotes and short records, and parses ``12,500.00`` or
`` 7 `` as numbers. Lenders need such lines quarantined, so these expressions validate the exact format.
"""

from __future__ import annotations

from creditloom.functions.numeric import finite_or_null
from creditloom.functions.sqltext import is_in, literal

# Strings that represent missing and infinite values in source files.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "null")
INFINITY_MARKERS = ("inf", "-inf")

# Possessive quantifiers keep matching linear in the length of the line.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_record(line: str) -> str:
    """Split a line into an array of unquoted fields; null if the quoting is malformed."""
    fields = (
        f"regexp_extract_all(concat({line}, ','), {literal(f'({_FIELD_PATTERN}),')}, 1)"
    )
    unquote = """IF(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
    return (
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',') """
        f"WHEN {line} RLIKE {literal(_RECORD_PATTERN)} THEN transform({fields}, f -> {unquote}) END"
    )


def is_missing_field(field: str) -> str:
    """Check whether the field is a missing-value marker."""
    return is_in(field, MISSING_MARKERS)


def is_infinity(field: str) -> str:
    """Check whether the field is an infinity marker."""
    return is_in(field, INFINITY_MARKERS)


def parse_integer(field: str, sql_type: str = "BIGINT") -> str:
    """Parse an optional sign and digits as an integer; null if the field is malformed or overflows the type."""
    return f"IF({field} RLIKE {literal(_INTEGER_PATTERN)}, try_cast({field} AS {sql_type}), NULL)"


def parse_decimal(field: str, sql_type: str = "DOUBLE") -> str:
    """Parse a number with optional fraction and exponent; null if the field is malformed or not finite."""
    return f"IF({field} RLIKE {literal(_DECIMAL_PATTERN)}, {finite_or_null(f'try_cast({field} AS {sql_type})')}, NULL)"


def infer_field_type(field: str) -> str:
    """Infer the field's type as the first match among 'missing', 'whole', 'decimal' and 'text'."""
    return (
        f"CASE WHEN {is_missing_field(field)} THEN 'missing' WHEN {parse_integer(field)} IS NOT NULL THEN 'whole' "
        f"WHEN {field} RLIKE {literal(_DECIMAL_PATTERN)} OR {is_infinity(field)} THEN 'decimal' ELSE 'text' END"
    )
