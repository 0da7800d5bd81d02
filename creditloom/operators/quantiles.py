"""Compute exact quantiles of many columns without sorting or shuffling their values.

Spark's ``percentile`` collects all distinct values of a column in one task. Here each scan counts
values in equal-width buckets and keeps only the buckets that contain a target rank, until each has
a single distinct value. A scan covers all columns and narrows the search by a factor of about 4,000,
so billions of rows take three or four scans, and only bucket counts are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from creditloom.functions.sqltext import literal, literal_at_index, quote
from creditloom.operators.columns import aggregate, value_or_null, unpivot_numeric
from creditloom.operators.ordering import running_sum

QUARTILES = (0.25, 0.5, 0.75)

CELLS_PER_SCAN = 4096
# A bucket with at most this many values is grouped by exact value in the next scan.
SMALL_CELL = 50_000


@dataclass(frozen=True)
class NumericSummary:
    """Summary statistics of a column's finite values. If there are none, all but the count are None."""

    n_values: int = 0
    low: float | None = None
    high: float | None = None
    mean: float | None = None
    variance: float | None = None
    quantiles: tuple[float | None, ...] = ()

    @property
    def is_constant(self) -> bool:
        """Whether there are fewer than two distinct values."""
        return self.low == self.high

    @property
    def sample_std(self) -> float | None:
        """The sample standard deviation (ddof=1), derived from the population ``variance``."""
        return (
            math.sqrt(self.variance * self.n_values / (self.n_values - 1))
            if self.n_values > 1
            else None
        )


@dataclass(frozen=True)
class _QuantileBucket:
    """A bucket of ``size`` values of one series in ``[low, high]``. ``before`` counts the values below ``low``."""

    series: int
    n_series: int
    low: float
    high: float
    before: int
    size: int


def summarize_expressions(
    df: DataFrame, expressions: Sequence[str], probabilities: Sequence[float] = ()
) -> list[NumericSummary]:
    """Compute the count, range, moments and exact, linearly interpolated quantiles of each SQL expression.

    Quantiles require several scans, so pass a stored or checkpointed table when giving ``probabilities``.
    """
    return add_quantiles(
        df, expressions, _compute_moments(df, expressions), probabilities
    )


def add_quantiles(
    df: DataFrame,
    expressions: Sequence[str],
    summaries: Sequence[NumericSummary],
    probabilities: Sequence[float],
) -> list[NumericSummary]:
    """Add quantiles to summaries that already contain each expression's count and range."""
    if not probabilities:
        return list(summaries)
    buckets = [
        _QuantileBucket(i, s.n_values, s.low, s.high, 0, s.n_values)
        for i, s in enumerate(summaries)
        if s.n_values
    ]
    while unresolved := [bucket for bucket in buckets if bucket.low < bucket.high]:
        buckets = [
            bucket for bucket in buckets if bucket.low == bucket.high
        ] + _refine_buckets(df, expressions, unresolved, probabilities)
    return [
        replace(
            summary,
            quantiles=_interpolate_quantiles(
                [bucket for bucket in buckets if bucket.series == i], probabilities
            ),
        )
        for i, summary in enumerate(summaries)
    ]


def summarize_columns(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float] = ()
) -> dict[str, NumericSummary]:
    """Run ``summarize_expressions`` on the given columns and return the summaries keyed by column name."""
    return dict(
        zip(
            columns,
            summarize_expressions(df, [quote(name) for name in columns], probabilities),
            strict=True,
        )
    )


def _compute_moments(df: DataFrame, expressions: Sequence[str]) -> list[NumericSummary]:
    summaries = [NumericSummary()] * len(expressions)
    if expressions:
        agg_exprs = (
            "count(*)",
            "min(value)",
            "max(value)",
            "avg(value)",
            "var_pop(value)",
        )
        series_stats = aggregate(
            unpivot_numeric(df, expressions), ["position"], *agg_exprs
        )
        for position, n_values, low, high, mean, variance in series_stats.collect():
            moments = (low, 0.0) if low == high else (mean, variance)
            summaries[position] = NumericSummary(n_values, low, high, *moments)
    return summaries


def _refine_buckets(
    df: DataFrame,
    expressions: Sequence[str],
    buckets: list[_QuantileBucket],
    probabilities: Sequence[float],
) -> list[_QuantileBucket]:
    """Split all buckets in one scan and return the sub-buckets that contain a target rank."""

    def lookup_by_bucket(values, sql_type: str = "DOUBLE") -> str:
        return literal_at_index(values, sql_type, "position")

    low = lookup_by_bucket(bucket.low for bucket in buckets)
    high = lookup_by_bucket(bucket.high for bucket in buckets)
    # Halve the values to avoid overflowing the width when a bucket spans most of the double range.
    scale = lookup_by_bucket(
        0.5 if math.isinf(bucket.high - bucket.low) else 1.0 for bucket in buckets
    )
    normalized_value = (
        f"(value * {scale} - {low} * {scale}) / ({high} * {scale} - {low} * {scale})"
    )
    is_small = lookup_by_bucket(
        (bucket.size <= SMALL_CELL for bucket in buckets), "BOOLEAN"
    )
    bucketed = (
        unpivot_numeric(df, (expressions[bucket.series] for bucket in buckets))
        .filter(f"value >= {low} AND value <= {high}")
        .selectExpr(
            "*",
            f"IF({is_small}, value, floor({normalized_value} * {CELLS_PER_SCAN})) AS part",
        )
    )
    sub_buckets = aggregate(
        bucketed,
        ["position", "part"],
        "min(value) AS low",
        "max(value) AS high",
        "count(*) AS size",
    )

    offset = lookup_by_bucket((bucket.before for bucket in buckets), "BIGINT")
    start_rank_expr = (
        f"{offset} + {running_sum('size', ['position'], 'part')} - size AS before"
    )
    target_ranks = (
        f"{literal(float(p))} * {lookup_by_bucket(bucket.n_series - 1 for bucket in buckets)}"
        for p in probabilities
    )
    has_target_rank = " OR ".join(
        f"(before <= ceil({rank}) AND floor({rank}) < before + size)"
        for rank in target_ranks
    )
    rows = (
        sub_buckets.selectExpr("position", "low", "high", start_rank_expr, "size")
        .filter(has_target_rank)
        .collect()
    )
    return [
        replace(
            buckets[row.position],
            low=row.low,
            high=row.high,
            before=row.before,
            size=row.size,
        )
        for row in rows
    ]


def _interpolate_quantiles(
    buckets: list[_QuantileBucket], probabilities: Sequence[float]
) -> tuple[float | None, ...]:
    """Interpolate the quantiles of one series from its single-valued buckets."""

    def get_value_at(rank: int) -> float:
        return next(
            bucket.low
            for bucket in buckets
            if bucket.before <= rank < bucket.before + bucket.size
        )

    def interpolate(rank: float) -> float:
        lower = get_value_at(math.floor(rank))
        upper = get_value_at(math.ceil(rank))
        weight = rank % 1
        return min(max(lower * (1 - weight) + upper * weight, lower), upper)

    return tuple(
        interpolate(p * (buckets[0].n_series - 1)) if buckets else None
        for p in probabilities
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute exact counts and range, and approximate ``quantiles``, for each column in a single scan.

    The relative rank error is at most ``1 / accuracy``.
    """
    probability_literals = ", ".join(literal(float(p)) for p in probabilities)
    values = df.selectExpr(
        *(
            f"double({value_or_null(df, name)}) AS v{i}"
            for i, name in enumerate(columns)
        )
    )
    summary_exprs = ", ".join(
        f"""struct({literal(name)} AS column_name, count(*) - count(v{i}) AS n_missing, count(v{i}) AS n_values,
                   min(v{i}) AS min_value, max(v{i}) AS max_value,
                   percentile_approx(v{i}, array({probability_literals}), {accuracy}) AS quantiles)"""
        for i, name in enumerate(columns)
    )
    return values.selectExpr(f"array({summary_exprs}) AS columns").selectExpr(
        "inline(columns)"
    )
