"""Data quality checks that validate the table grain that downstream joins rely on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.errors import DataCheckError
from creditloom.functions.sqltext import quote
from creditloom.names import KEY
from creditloom.operators.columns import aggregate, require_columns
from creditloom.operators.profile import missing_summary


def _count_rows_per_key(df: DataFrame, key: str) -> DataFrame:
    require_columns(df.columns, [key])
    return aggregate(df.selectExpr(f"{quote(key)} AS key"), ["key"], "count(*) AS n")


def key_uniqueness_report(df: DataFrame, key: str) -> DataFrame:
    """Return a one-row report on whether the key is unique and non-null, with null and duplicate key counts."""
    counts_df = _count_rows_per_key(df, key).selectExpr(
        "coalesce(sum(n), 0) AS n_rows",
        "coalesce(sum(n) FILTER (WHERE key IS NULL), 0) AS n_null_keys",
        "count(key) AS n_distinct_keys",
        "count_if(key IS NOT NULL AND n > 1) AS n_repeated_keys",
    )
    return counts_df.selectExpr("*", "n_distinct_keys = n_rows AS passed")


def key_fanout(df: DataFrame, key: str = KEY) -> DataFrame:
    """Return a one-row report with the mean and maximum number of rows per applicant."""
    return _count_rows_per_key(df, key).selectExpr(
        "coalesce(sum(n), 0) AS n_rows",
        "count(key) AS n_applicants",
        "try_divide(sum(n), count(key)) AS mean_rows_per_applicant",
        "max(n) FILTER (WHERE key IS NOT NULL) AS max_rows_per_applicant",
    )


def approx_key_fanout(
    df: DataFrame, loan_key: str, key: str = KEY, precision: int = 15
) -> DataFrame:
    """Estimate distinct applicants and loans in a single scan that shuffles only HyperLogLog sketches.

    The relative standard error is about ``1.04 / sqrt(2 ** precision)``, so 0.6% by default.
    """

    def approx_distinct_expr(column: str) -> str:
        return f"coalesce(hll_sketch_estimate(hll_sketch_agg({quote(column)}, {precision})), 0)"

    counts_df = df.selectExpr(
        "count(*) AS n_rows",
        f"{approx_distinct_expr(key)} AS approx_applicants",
        f"{approx_distinct_expr(loan_key)} AS approx_loans",
    )
    return counts_df.selectExpr(
        "*", "try_divide(n_rows, approx_applicants) AS rows_per_applicant"
    )


def verify_table(
    df: DataFrame,
    table_name: str,
    key: str = KEY,
    required: Sequence[str] = (),
    expected_rows: int | None = None,
) -> int:
    """Raise unless the required columns exist, the key is unique and non-null, and the row count is as expected.

    Returns the row count.
    """
    require_columns(df.columns, [key, *required], table_name)
    report = key_uniqueness_report(df, key).first()
    if not report.passed:
        raise DataCheckError(
            f"{table_name} must have one row per {key}, but {report.n_repeated_keys} key(s) repeat "
            f"and {report.n_null_keys} row(s) have none."
        )
    if expected_rows is not None and report.n_rows != expected_rows:
        raise DataCheckError(
            f"{table_name} has {report.n_rows} rows instead of {expected_rows}."
        )
    return report.n_rows


def verify_no_missing_values(df: DataFrame, table_name: str) -> None:
    """Raise ``DataCheckError`` if any column has missing values."""
    incomplete_columns = [
        row.column_name for row in missing_summary(df).select("column_name").collect()
    ]
    if incomplete_columns:
        raise DataCheckError(
            f"{table_name} still has missing values in: {', '.join(incomplete_columns)}"
        )
