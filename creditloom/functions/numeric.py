"""Numeric expressions that use null as the only representation of a missing value."""

from __future__ import annotations

from creditloom.functions.sqltext import literal

DAYS_PER_YEAR = 365.25


def is_finite(value: str) -> str:
    """Check that a value is neither infinite nor NaN (Spark sorts NaN above infinity); null for null input."""
    return f"(abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def safe_ratio(numerator: str, denominator: str) -> str:
    """Divide two values, returning null if the denominator is zero or the result is not finite."""
    return finite_or_null(f"try_divide(double({numerator}), {denominator})")


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide two counts, returning 0 if the denominator is zero."""
    return f"coalesce(try_divide(double({numerator}), {denominator}), 0D)"


def percent(part: str, total: str) -> str:
    """Compute a percentage from 0 to 100; null if the total is zero."""
    return f"try_divide(100D * ({part}), {total})"


def min_max_scale(value: str, low: float, high: float) -> str:
    """Scale linearly so that ``low`` maps to 0 and ``high`` to 1, without clipping."""
    return f"((double({value}) - {literal(float(low))}) / {literal(float(high - low))})"


def years_to_day_offset(years: str) -> str:
    """Convert elapsed years to a negative offset in whole days; 0 if ``years`` is null or not positive."""
    return f"IF({years} > 0, -floor({years} * {literal(DAYS_PER_YEAR)}), 0)"


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1D / (1D + exp(-({log_odds}))))"


def equal_width_bin(value: str, low: str, high: str, n_bins: int) -> str:
    """Return the zero-based bin index of a value between ``low`` and ``high``. The last bin includes ``high``."""
    bin_index = f"int(least(floor({n_bins} * ({value} - {low}) / ({high} - {low})), {n_bins - 1}))"
    return f"CASE WHEN {value} >= {high} THEN {n_bins - 1} WHEN {value} IS NOT NULL THEN {bin_index} END"


def bin_edge(bin_index: str, low: str, high: str, n_bins: int) -> str:
    """Return the lower edge of an equal-width bin."""
    return f"({low} + ({bin_index}) * ({high} - {low}) / {n_bins})"
