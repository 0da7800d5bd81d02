"""Sparse column removal and missing value imputation. Missing means null, NaN or infinite."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.sqltext import literal, quote
from creditloom.operators.categories import TextSummary, summarize_texts
from creditloom.operators.columns import (
    drop_columns,
    feature_columns,
    numeric_features,
    value_or_null,
    replace_columns,
    text_columns,
)
from creditloom.operators.profile import column_missing_stats
from creditloom.operators.quantiles import (
    NumericSummary,
    add_quantiles,
    summarize_expressions,
)
from creditloom.runtime import create_local_dataframe, run_concurrently

# Columns with more than this percentage of missing values are too sparse to impute.
MAX_MISSING_PCT = 40

FillValue = float | str | None
_Summaries = Mapping[str, NumericSummary | TextSummary]


def _summarize(df: DataFrame, columns: Sequence[str]) -> tuple[int, _Summaries]:
    """Return the row count and each column's single-pass statistics, which exclude the median."""
    text_cols = [name for name in text_columns(df) if name in columns]
    numeric_cols = [name for name in columns if name not in text_cols]
    # A constant is never missing, so its non-null count equals the row count.
    (constant_summary, *numeric_summaries), text_summaries = run_concurrently(
        df.sparkSession,
        lambda: summarize_expressions(df, ["0", *map(quote, numeric_cols)]),
        lambda: summarize_texts(df, text_cols),
    )
    summaries = dict(zip(numeric_cols, numeric_summaries, strict=True)) | text_summaries
    return constant_summary.n_values, {name: summaries[name] for name in columns}


def _compute_medians_and_modes(
    df: DataFrame, summaries: _Summaries
) -> dict[str, FillValue]:
    numeric_cols = [
        name
        for name, summary in summaries.items()
        if isinstance(summary, NumericSummary)
    ]
    quantile_summaries = add_quantiles(
        df,
        [quote(name) for name in numeric_cols],
        [summaries[name] for name in numeric_cols],
        [0.5],
    )
    medians = {
        name: summary.quantiles[0]
        for name, summary in zip(numeric_cols, quantile_summaries, strict=True)
    }
    return {
        name: medians[name] if name in medians else summary.mode
        for name, summary in summaries.items()
    }


def compute_imputation_values(
    df: DataFrame, columns: Sequence[str] | None = None
) -> dict[str, FillValue]:
    """Compute each numeric column's exact median and each string column's mode; None if all values are missing."""
    _, summaries = _summarize(df, feature_columns(df) if columns is None else columns)
    return _compute_medians_and_modes(df, summaries)


def imputation_values_to_df(
    spark: SparkSession, values: Mapping[str, FillValue]
) -> DataFrame:
    """Convert imputation values to a DataFrame with separate columns for numeric and string values."""
    rows = [
        (name, None, value) if isinstance(value, str) else (name, value, None)
        for name, value in values.items()
    ]
    return create_local_dataframe(
        spark, rows, "feature STRING, number_default DOUBLE, text_default STRING"
    )


def fill_missing(
    df: DataFrame, fill_values: Mapping[str, FillValue], keep_types: bool = False
) -> DataFrame:
    """Fill missing values in the given columns.

    Numeric columns are cast to double, since a median can be fractional. Use ``keep_types`` when the
    fill values fit their column types; it avoids precision loss on large integers.
    """
    text_cols = set(text_columns(df))

    def fill_expr(name: str) -> str:
        sql_type = (
            df.schema[name].dataType.simpleString()
            if keep_types or name in text_cols
            else "double"
        )
        return f"coalesce(CAST({value_or_null(df, name)} AS {sql_type}), CAST({literal(fill_values[name])} AS {sql_type}))"

    return replace_columns(
        df, {name: fill_expr(name) for name in df.columns if name in fill_values}
    )


def impute_median(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Impute missing numeric values with the column's exact median."""
    return fill_missing(
        df,
        compute_imputation_values(
            df, numeric_features(df) if columns is None else columns
        ),
    )


def impute_mode(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Impute missing string values with the column's most frequent value."""
    return fill_missing(
        df,
        compute_imputation_values(df, text_columns(df) if columns is None else columns),
    )


def impute_constant(
    df: DataFrame, columns: Sequence[str] | None = None, value: str = "Missing"
) -> DataFrame:
    """Impute missing string values with a constant so they form a separate category."""
    return fill_missing(
        df, dict.fromkeys(text_columns(df) if columns is None else columns, value)
    )


def find_sparse_columns(df: DataFrame, max_pct: float = MAX_MISSING_PCT) -> list[str]:
    """Return the columns with more than ``max_pct`` percent missing values, in schema order."""
    sparse_columns_df = (
        column_missing_stats(df)
        .filter(f"missing_pct > {literal(max_pct)}")
        .select("column_no", "column_name")
    )
    return [name for _, name in sorted(sparse_columns_df.collect())]


def drop_sparse_columns(df: DataFrame, max_pct: float = MAX_MISSING_PCT) -> DataFrame:
    """Drop the columns returned by ``find_sparse_columns``."""
    return drop_columns(df, find_sparse_columns(df, max_pct))


@dataclass(frozen=True)
class CleaningModel:
    """Columns to drop and imputation values, fitted on training applications and applicable to any others."""

    dropped: list[str]
    fills: dict[str, FillValue]

    @classmethod
    def fit(
        cls,
        applications_df: DataFrame,
        max_missing_pct: float = MAX_MISSING_PCT,
        reusable: bool = True,
    ) -> CleaningModel:
        """Identify sparse features and compute fill values for the rest, excluding the key and label.

        With ``reusable=False``, columns without missing values get no fill value, so the model is not suited to new data.
        """
        n_rows, summaries = _summarize(
            applications_df, feature_columns(applications_df)
        )
        retained_summaries = {
            name: s
            for name, s in summaries.items()
            if 100 * (n_rows - s.n_values) <= max_missing_pct * n_rows
        }
        to_impute = {
            name: s
            for name, s in retained_summaries.items()
            if reusable or s.n_values < n_rows
        }
        dropped_cols = [name for name in summaries if name not in retained_summaries]
        return cls(
            dropped_cols,
            dict.fromkeys(retained_summaries)
            | _compute_medians_and_modes(applications_df, to_impute),
        )

    def apply(self, applications_df: DataFrame) -> DataFrame:
        """Drop the sparse columns and impute missing values, using only row-level transformations."""
        return fill_missing(
            drop_columns(applications_df, self.dropped, strict=False), self.fills
        )

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with a ``dropped`` flag and, if retained, its fill value."""
        retained_df = imputation_values_to_df(spark, self.fills).selectExpr(
            "*", "false AS dropped"
        )
        dropped_df = imputation_values_to_df(
            spark, dict.fromkeys(self.dropped)
        ).selectExpr("*", "true AS dropped")
        return retained_df.union(dropped_df).toDF(
            "column_name", "number_fill", "text_fill", "dropped"
        )
