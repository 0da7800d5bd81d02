"""Column-level data profiling. Profiles have one row per column, regardless of the input size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.functions.numeric import percent
from creditloom.functions.sqltext import literal_at_index
from creditloom.operators.categories import summarize_texts
from creditloom.operators.columns import (
    classify_data_type,
    numeric_columns,
    value_or_null,
    text_columns,
)
from creditloom.operators.quantiles import QUARTILES, summarize_columns
from creditloom.runtime import create_local_dataframe, run_concurrently

_DESCRIBE_SCHEMA = """
    column_name STRING, n_values BIGINT, mean_value DOUBLE, std_value DOUBLE,
    min_value DOUBLE, q1 DOUBLE, median_value DOUBLE, q3 DOUBLE, max_value DOUBLE"""


def table_overview(df: DataFrame) -> DataFrame:
    """Return each column's position, type category and non-missing count in a single scan."""
    count_exprs = ", ".join(f"count({value_or_null(df, name)})" for name in df.columns)
    counts = df.selectExpr("count(*) AS n_rows", f"array({count_exprs}) AS present")
    return counts.selectExpr(
        "n_rows", "posexplode(present) AS (position, n_present)"
    ).selectExpr(
        f"{literal_at_index(df.columns, 'STRING', 'position')} AS column_name",
        "position + 1 AS column_no",
        f"{literal_at_index((classify_data_type(field.dataType) for field in df.schema), 'STRING', 'position')} AS kind",
        "n_rows",
        "n_present",
    )


def column_missing_stats(df: DataFrame) -> DataFrame:
    """Return ``table_overview`` with each column's ``n_missing`` and ``missing_pct``."""
    return table_overview(df).selectExpr(
        "*",
        "n_rows - n_present AS n_missing",
        f"{percent('n_rows - n_present', 'n_rows')} AS missing_pct",
    )


def missing_summary(df: DataFrame, only_missing: bool = True) -> DataFrame:
    """Rank columns by descending missing value count, breaking ties by name."""
    missing_stats = (
        column_missing_stats(df).filter("n_missing > 0")
        if only_missing
        else column_missing_stats(df)
    )
    rank_expr = (
        "row_number() OVER (ORDER BY n_missing DESC, column_name) AS missing_rank"
    )
    return missing_stats.selectExpr(
        "column_name", "n_missing", "missing_pct", rank_expr
    )


def missingness_overview(df: DataFrame) -> DataFrame:
    """Return a one-row summary of missing values across all columns, including complete columns."""
    return column_missing_stats(df).selectExpr(
        "int(count(*)) AS n_columns",
        "int(count_if(n_missing > 0)) AS n_columns_with_gaps",
        "sum(n_missing) AS n_missing_cells",
        "avg(missing_pct) AS mean_pct",
        "stddev_samp(missing_pct) AS std_pct",
        "min(missing_pct) AS min_pct",
        "percentile(missing_pct, 0.25) AS q1_pct",
        "percentile(missing_pct, 0.5) AS median_pct",
        "percentile(missing_pct, 0.75) AS q3_pct",
        "max(missing_pct) AS max_pct",
    )


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute the count, mean, sample standard deviation, range and exact quartiles of numeric columns."""
    summaries = summarize_columns(
        df, numeric_columns(df) if columns is None else columns, QUARTILES
    )
    rows = [
        (name, s.n_values, s.mean, s.sample_std, s.low, *s.quantiles, s.high)
        for name, s in summaries.items()
    ]
    return create_local_dataframe(df.sparkSession, rows, _DESCRIBE_SCHEMA)


def column_summary(df: DataFrame) -> DataFrame:
    """Return counts per column, plus the range and mean of numeric columns and the cardinality of string columns.

    All columns must be numeric or string.
    """
    n_rows, numeric_summaries, text_summaries = run_concurrently(
        df.sparkSession,
        df.count,
        lambda: summarize_columns(df, numeric_columns(df)),
        lambda: summarize_texts(df, text_columns(df)),
    )
    stats = {
        name: (s.n_values, n_rows - s.n_values, s.low, s.mean, s.high, None)
        for name, s in numeric_summaries.items()
    }
    stats |= {
        name: (s.n_values, n_rows - s.n_values, None, None, None, s.n_distinct)
        for name, s in text_summaries.items()
    }
    schema = """
        column_name STRING, column_no INT, n_values BIGINT, n_missing BIGINT,
        min_value DOUBLE, mean_value DOUBLE, max_value DOUBLE, n_categories BIGINT"""
    return create_local_dataframe(
        df.sparkSession,
        ((name, i, *stats[name]) for i, name in enumerate(df.columns, 1)),
        schema,
    )
