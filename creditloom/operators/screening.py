"""Feature screening: detect constant, mostly missing and collinear features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditloom.operators.columns import drop_columns, feature_columns, numeric_features
from creditloom.operators.correlation import correlated_pairs
from creditloom.operators.profile import column_missing_stats
from creditloom.operators.quantiles import summarize_columns
from creditloom.runtime import create_local_dataframe, run_concurrently

SPARSITY_THRESHOLD_PCT = 70
COLLINEARITY_THRESHOLD = 0.85

_SCREENING_REPORT_SCHEMA = """
    feature STRING, is_numeric BOOLEAN, missing_pct DOUBLE,
    is_sparse BOOLEAN, is_constant BOOLEAN, is_collinear BOOLEAN"""


def constant_columns(df: DataFrame, threshold: float = 0.0) -> list[str]:
    """Return numeric features with fewer than two distinct values or a variance at or below a positive threshold."""
    summaries = summarize_columns(df, numeric_features(df))
    return [
        name
        for name, s in summaries.items()
        if s.is_constant or (threshold > 0 and s.variance <= threshold)
    ]


def drop_constant(df: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Drop the columns identified by ``constant_columns``."""
    return drop_columns(df, constant_columns(df, threshold))


def collinear_columns(
    df: DataFrame, threshold: float = COLLINEARITY_THRESHOLD
) -> list[str]:
    """Return numeric features correlated above the threshold with any preceding feature, flagged or not."""
    features = numeric_features(df)
    collinear_df = (
        correlated_pairs(df, features, threshold).select("column_b").distinct()
    )
    flagged = {row.column_b for row in collinear_df.collect()}
    return [name for name in features if name in flagged]


def screening_report(
    df: DataFrame,
    sparsity_threshold_pct: float = SPARSITY_THRESHOLD_PCT,
    collinearity_threshold: float = COLLINEARITY_THRESHOLD,
) -> DataFrame:
    """Return sparse, constant and collinear flags per feature. ``kept`` is false only for constant features."""
    missing_pct, constant_cols, collinear_cols = run_concurrently(
        df.sparkSession,
        lambda: dict(
            column_missing_stats(df).select("column_name", "missing_pct").collect()
        ),
        lambda: constant_columns(df),
        lambda: collinear_columns(df, collinearity_threshold),
    )
    numeric_cols = numeric_features(df)
    sparse_cols = [
        name for name, pct in missing_pct.items() if (pct or 0) > sparsity_threshold_pct
    ]
    rows = [
        (
            name,
            name in numeric_cols,
            missing_pct[name],
            name in sparse_cols,
            name in constant_cols,
            name in collinear_cols,
        )
        for name in feature_columns(df)
    ]
    return create_local_dataframe(
        df.sparkSession, rows, _SCREENING_REPORT_SCHEMA
    ).selectExpr("*", "NOT is_constant AS kept")
