"""Sorting, row numbering and running totals that avoid moving a large table or group into one partition."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from creditloom.functions.sqltext import is_in, quote
from creditloom.operators.columns import aggregate
from creditloom.runtime import checkpoint

RANGE_PARTITION_ID = "_slice"


def over(by: Sequence[str] = (), order: str = "") -> str:
    """Build a SQL window clause from partition columns and an optional ORDER BY expression."""
    partition_clause = f"PARTITION BY {', '.join(map(quote, by))}" if by else ""
    return (
        f"OVER ({partition_clause} ORDER BY {order})"
        if order
        else f"OVER ({partition_clause})"
    )


def running_sum(expression: str, by: Sequence[str], order: str) -> str:
    """Build a SQL expression for the cumulative sum up to and including the current row."""
    return f"sum({expression}) {over(by, f'{order} ROWS UNBOUNDED PRECEDING')}"


def add_range_partition_id(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Repartition into ranges of similar size and add the partition ID ``_slice``, which follows the sort order.

    Spark samples the range boundaries, so partitions may differ between evaluations. Checkpoint the
    result before using it twice in a plan.
    """
    return df.repartitionByRange(*map(quote, order)).selectExpr(
        "*", f"spark_partition_id() AS {RANGE_PARTITION_ID}"
    )


def add_running_totals(
    df: DataFrame,
    value_columns: Sequence[str],
    order: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_x``, ``total_x`` and ``next_x`` for each value column ``x``, in ascending order per group.

    Rows must be unique on ``by`` and ``order``, and ``by`` must not be null. Each range partition sums
    its own rows and adds the totals of the preceding partitions, so one group can span the whole cluster.
    """
    partitioned = checkpoint(add_range_partition_id(df, [*by, *order]))
    partition_keys = [*by, RANGE_PARTITION_ID]
    row_order = ", ".join(map(quote, order))
    partition_aggs = []
    offset_exprs = []
    row_exprs = []
    for name in value_columns:
        partition_aggs += [
            f"sum({name}) AS sum_{name}",
            f"min_by({name}, struct({row_order})) AS first_{name}",
        ]
        offset_exprs += [
            f"{running_sum(f'sum_{name}', by, RANGE_PARTITION_ID)} - sum_{name} AS before_{name}",
            f"sum(sum_{name}) {over(by)} AS total_{name}",
            f"lead(first_{name}) {over(by, RANGE_PARTITION_ID)} AS after_{name}",
        ]
        row_exprs += [
            f"before_{name} + {running_sum(name, partition_keys, row_order)} AS running_{name}",
            f"total_{name}",
            f"coalesce(lead({name}) {over(partition_keys, row_order)}, after_{name}) AS next_{name}",
        ]
    offsets = aggregate(partitioned, partition_keys, *partition_aggs).selectExpr(
        *map(quote, partition_keys), *offset_exprs
    )
    return partitioned.join(offsets, partition_keys, "left").selectExpr(
        *map(quote, df.columns), *row_exprs
    )


def add_row_numbers(
    df: DataFrame,
    output_column: str,
    order: Sequence[str],
    by: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers within each group, without requiring a group to fit in one partition."""
    counted = add_running_totals(df.selectExpr("*", "1 AS _row"), ["_row"], order, by)
    return counted.selectExpr(
        *map(quote, df.columns), f"running__row + {start - 1} AS {quote(output_column)}"
    )


def top_k(df: DataFrame, by: str, tie_breaker: str, k: int | None = None) -> DataFrame:
    """Return the top ``k`` rows in descending order of ``by``, or all rows if ``k`` is None. Nulls sort last."""
    ordered = df.orderBy(desc(quote(by)), quote(tie_breaker))
    return ordered if k is None else ordered.limit(k)


def get_rows_at_positions(
    df: DataFrame, key: str, positions: Collection[int]
) -> DataFrame:
    """Return the rows at ``positions`` in key order, with a zero-based ``row_no``. Intended for small positions."""
    head = df.orderBy(quote(key)).limit(max(positions) + 1)
    numbered = head.selectExpr(
        f"bigint(row_number() {over(order=quote(key))} - 1) AS row_no", "*"
    )
    return numbered.filter(is_in("row_no", positions))


def preview(df: DataFrame, key: str, n: int = 5, offset: int = 0) -> DataFrame:
    """Return ``n`` rows starting at ``offset``, sorted by key so the result is deterministic."""
    return df.orderBy(quote(key)).offset(offset).limit(n)
