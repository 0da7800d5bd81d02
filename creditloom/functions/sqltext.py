"""Helpers for safely embedding data-derived identifiers and values in Spark SQL."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping

Scalar = bool | int | float | str | None

# Characters that would end a string literal, start an escape or start a ${variable} substitution.
_SPECIAL_CHARS_PATTERN = re.compile(r"['\\$\x00-\x1f]")


def quote(name: str) -> str:
    """Backtick-quote a column name, which may contain dots, spaces or any other character."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Format a value as a Spark SQL literal that round-trips exactly."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + _SPECIAL_CHARS_PATTERN.sub(
                lambda match: f"\\u{ord(match.group()):04x}", value
            )
            + "'"
        )
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def array_literal(values: Iterable[Scalar], element_type: str) -> str:
    """Build an array literal that keeps its type even when it is empty or all null."""
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<{element_type}>)"


def literal_at_index(values: Iterable[Scalar], element_type: str, position: str) -> str:
    """Look up a literal by zero-based index; null if the index is out of bounds."""
    return f"get({array_literal(values, element_type)}, {position})"


def category_index(value: str, categories: Iterable[str]) -> str:
    """Return the zero-based index of a string in ``categories``; null if it is null or unknown."""
    return f"int(nullif(array_position({array_literal(categories, 'STRING')}, {value}), 0) - 1)"


def is_in(value: str, choices: Iterable[Scalar]) -> str:
    """Build an IN predicate over a non-empty list of literals; null for a null value."""
    return f"({value} IN ({', '.join(map(literal, choices))}))"


def inline_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Explode each input row into several rows, each specified as a mapping of column name to expression."""
    structs = (
        ", ".join(f"{literal(name)}, {value}" for name, value in row.items())
        for row in rows
    )
    return (
        f"inline(array({', '.join(f'named_struct({fields})' for fields in structs)}))"
    )
