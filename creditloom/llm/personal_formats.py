"""Patterns, validation and format-preserving permutations for the supported kinds of PII.

Each kind's handler takes a matched value and returns another valid value of the same length and
format, or None if the value fails validation and is therefore not PII of that kind.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from string import ascii_lowercase, digits
from typing import Any

Permutation = Callable[[Sequence[Any], Sequence[Sequence[Any]], str], list[Any]]
# A parsed [year, month, day], and a formatter that renders another date in the same layout (None if it does not fit).
DateLayout = tuple[list[int], Callable[[date], str | None]]

# Valid IPv4 octet values, keyed by number of digits.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers for US Social Security numbers.
_SSN_FIELD_RANGES = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# English month names, and the days whose ordinal does not end in "th".
_MONTHS = "January February March April May June July August September October November December".split()
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}

_MONTH_PATTERN = f"(?i:{'|'.join(f'{name}|{name[:3]}' for name in _MONTHS)})"
_DAY_PATTERN = r"\d\d?(?:st|nd|rd|th)?"
_DATE_PARTS_PATTERN = re.compile(
    rf"(?P<year>\d{{4}})|(?P<day>{_DAY_PATTERN})|(?P<month>{_MONTH_PATTERN})"
)
_DATE_PATTERNS = (
    r"\d{4}-\d\d-\d\d",
    r"\d{4}/\d\d?/\d\d?",
    r"\d\d?/\d\d?/\d{4}",
    r"\d\d?\.\d\d?\.\d{4}",
    r"\d\d-\d\d-\d{4}",
    rf"{_MONTH_PATTERN}\.? {_DAY_PATTERN},? \d{{4}}",
    rf"{_DAY_PATTERN}(?: of |[ -]){_MONTH_PATTERN}[.,]?[ -]\d{{4}}",
)


def _extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def _replace_digits(template: str, new_digits: Iterable[str]) -> str:
    replacements = iter(new_digits)
    return re.sub(r"[0-9]", lambda _: next(replacements), template)


def _permute_digits(number: str, permute: Permutation, tweak: str) -> str:
    return "".join(permute(number, [digits] * len(number), tweak))


def luhn_check_digit(payload: str) -> str:
    """Compute the Luhn check digit to append to a partial card number."""
    weighted_digits = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted_digits) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two mod-97 check digits that follow an IBAN's country code."""
    return f"{98 - int(''.join(str(int(char, 36)) for char in f'{account}{country}00')) % 97:02d}"


def _permute_card(value: str, permute: Permutation) -> str | None:
    """Permute a card number, preserving the first digit (the network) and recomputing the check digit."""
    number = _extract_digits(value)
    if number[0] == "0" or luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute_digits(number[1:-1], permute, f"card {number[0]}")
    return _replace_digits(value, payload + luhn_check_digit(payload))


def _permute_iban(value: str, permute: Permutation) -> str | None:
    """Permute an IBAN's digits, preserving the country code and other letters and recomputing the check digits."""
    country = value[:2]
    account = value[4:].replace(" ", "")
    if iban_check_digits(country, account) != value[2:4]:
        return None
    number = _permute_digits(_extract_digits(account), permute, f"iban {country}")
    return _replace_digits(
        value, iban_check_digits(country, _replace_digits(account, number)) + number
    )


def _permute_ssn(value: str, permute: Permutation) -> str | None:
    fields = [int(field) for field in value.split("-")]
    if any(
        field not in valid_range
        for field, valid_range in zip(fields, _SSN_FIELD_RANGES, strict=True)
    ):
        return None
    return "{:03d}-{:02d}-{:04d}".format(*permute(fields, _SSN_FIELD_RANGES, "ssn"))


def _permute_phone(value: str, permute: Permutation) -> str | None:
    """Permute North American numbers identically with or without +1. Other numbers keep their first two digits."""
    number = _extract_digits(value)
    prefix_length = (
        len(number) - 10 if value.startswith("+1") or not value.startswith("+") else 2
    )
    return _replace_digits(
        value,
        number[:prefix_length]
        + _permute_digits(number[prefix_length:], permute, "phone"),
    )


def _permute_ipv4(value: str, permute: Permutation) -> str | None:
    octets, ranges = zip(
        *((int(octet), _OCTET_RANGES[len(octet)]) for octet in value.split(".")),
        strict=True,
    )
    if any(
        octet not in valid_range
        for octet, valid_range in zip(octets, ranges, strict=True)
    ):
        return None
    return ".".join(map(str, permute(octets, ranges, "ipv4")))


def _permute_date(value: str, permute: Permutation) -> str | None:
    """Map a date from 1900 to 2099 to the same pseudonym in every layout that can represent it.

    If the pseudonym does not fit the layout (e.g. a single-digit day), use cycle walking: reapply
    the permutation until it fits. This keeps each layout's mapping one-to-one.
    """
    fields, format_date = (
        _parse_month_name_date if any(map(str.isalpha, value)) else _parse_numeric_date
    )(value)
    try:
        date_value = date(*fields)
    except ValueError:
        return None
    if date_value.toordinal() not in _DATE_ORDINALS or format_date(date_value) != value:
        return None
    while True:
        date_value = date.fromordinal(
            *permute([date_value.toordinal()], [_DATE_ORDINALS], "date")
        )
        if pseudonym := format_date(date_value):
            return pseudonym


def _parse_numeric_date(value: str) -> DateLayout:
    """Parse a numeric date. Unless the year leads, slashes mean month-first where possible; otherwise use day-first."""
    separator = re.search(r"[-./]", value)[0]
    fields = value.split(separator)
    must_be_day_first = separator == "/" and len(fields[0]) == 2 and int(fields[0]) > 12
    order = (
        "Ymd"
        if len(fields[0]) == 4
        else "mdY" if separator == "/" and not must_be_day_first else "dmY"
    )

    def format_date(date_value: date) -> str | None:
        parts = {"Y": date_value.year, "m": date_value.month, "d": date_value.day}
        formatted = separator.join(
            str(parts[part]).zfill(len(field))
            for part, field in zip(order, fields, strict=True)
        )
        return (
            formatted
            if len(formatted) == len(value)
            and (date_value.day > 12 or not must_be_day_first)
            else None
        )

    return [int(fields[order.index(part)]) for part in "Ymd"], format_date


def _parse_month_name_date(value: str) -> DateLayout:
    """Parse a date with a month name, preserving its length and case. Three letters always mean an abbreviation."""
    old_parts = {
        match.lastgroup: match[0] for match in _DATE_PARTS_PATTERN.finditer(value)
    }
    apply_case = (
        str.upper
        if old_parts["month"].isupper()
        else str.lower if old_parts["month"].islower() else str.title
    )

    def format_date(date_value: date) -> str | None:
        ordinal = f"{date_value.day}{_ORDINAL_SUFFIXES.get(date_value.day, 'th')}"
        new_parts = {
            "year": str(date_value.year),
            "month": apply_case(
                _MONTHS[date_value.month - 1][
                    : 3 if len(old_parts["month"]) == 3 else None
                ]
            ),
            "day": (
                str(date_value.day).zfill(len(old_parts["day"]))
                if old_parts["day"].isdigit()
                else ordinal
            ),
        }
        fits_layout = all(
            len(new_parts[part]) == len(old_parts[part]) for part in old_parts
        )
        return (
            _DATE_PARTS_PATTERN.sub(lambda match: new_parts[match.lastgroup], value)
            if fits_layout
            else None
        )

    month = [name[:3] for name in _MONTHS].index(old_parts["month"][:3].title()) + 1
    return [
        int(old_parts["year"]),
        month,
        int(_extract_digits(old_parts["day"])),
    ], format_date


def _permute_email(value: str, permute: Permutation) -> str | None:
    """Permute the local part's ASCII letters and digits case-insensitively, then restore the original case."""
    local_part, domain = value.split("@")
    chars = [char.lower() for char in re.findall(r"[0-9A-Za-z]", local_part)]
    alphabets = [digits if char in digits else ascii_lowercase for char in chars]
    replacements = iter(permute(chars, alphabets, f"email {domain.lower()}"))
    new_local_part = re.sub(
        r"[0-9A-Za-z]",
        lambda match: (
            next(replacements).upper() if match[0].isupper() else next(replacements)
        ),
        local_part,
    )
    return f"{new_local_part}@{domain}" if chars else None


# The regex and handler for each kind of PII. If several match at the same position, the first takes precedence.
PII_FORMATS: dict[str, tuple[str, Callable[[str, Permutation], str | None]]] = {
    "email": (
        r"(?u:[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8})[A-Za-z]{2,24}",
        _permute_email,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        _permute_iban,
    ),
    "ipv4": (r"\d{1,3}(?:\.\d{1,3}){3}", _permute_ipv4),
    "date": ("|".join(_DATE_PATTERNS), _permute_date),
    "ssn": (r"\d{3}-\d\d-\d{4}", _permute_ssn),
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+1(?:[ .-]?\d){10}|\+[2-9](?:[ -]?\d){7,14}",
        _permute_phone,
    ),
    "card": (
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _permute_card,
    ),
}
