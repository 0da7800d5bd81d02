"""Value counts and vocabularies for string columns. Values are matched exactly, and nulls are ignored."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from creditloom.functions.numeric import percent
from creditloom.functions.sqltext import quote
from creditloom.names import LABEL
from creditloom.operators.columns import aggregate, unpivot_text
from creditloom.operators.ordering import add_row_numbers, over
from creditloom.runtime import collect_bounded

# Maximum number of categories, across all features, that can be shipped to executors with a model.
MAX_MODEL_CATEGORIES = 100_000


@dataclass(frozen=True)
class TextSummary:
    """Statistics for a string column's non-null values. Ties for ``mode`` go to the value that sorts first."""

    n_values: int = 0
    n_distinct: int = 0
    mode: str | None = None


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per ``column_name`` and ``category`` for all columns in a single scan."""
    unpivoted_df = unpivot_text(df, columns).filter("category IS NOT NULL")
    return aggregate(unpivoted_df, ["column_name", "category"], "count(*) AS n_rows")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``category_counts`` with each category's percentage of its column's non-null values."""
    counts_df = category_counts(df, columns)
    column_totals_df = aggregate(counts_df, ["column_name"], "sum(n_rows) AS n_values")
    joined_df = counts_df.join(
        column_totals_df.hint("broadcast"), "column_name", "left"
    )
    return joined_df.selectExpr(
        *counts_df.columns, f"{percent('n_rows', 'n_values')} AS pct"
    )


def class_balance(
    df: DataFrame, label: str = LABEL, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count and share of each class, overall or within groups such as dataset splits."""
    counts_df = aggregate(
        df.filter(f"{quote(label)} IS NOT NULL"),
        [*by, label],
        "count(*) AS n_applications",
    )
    shares_df = counts_df.selectExpr(
        "*", f"n_applications / sum(n_applications) {over(by)} AS share"
    )
    return shares_df.selectExpr("*", "100 * share AS pct")


def target_rate(
    df: DataFrame, segment_columns: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Compute the default rate per value of each segment column, ranked highest first within the column."""
    unpivoted_df = unpivot_text(df, segment_columns, keep=[label]).filter(
        "category IS NOT NULL"
    )
    counts_df = aggregate(
        unpivoted_df,
        ["column_name", "category"],
        "count(*) AS n_applications",
        f"count_if({quote(label)} = 1) AS n_defaults",
    )
    rates_df = counts_df.selectExpr(
        "*", f"{percent('n_defaults', 'n_applications')} AS rate", "-rate AS safety"
    )
    return add_row_numbers(
        rates_df, "risk_rank", order=["safety", "category"], by=["column_name"]
    ).selectExpr(
        "column_name AS segment_column",
        "category AS segment_value",
        "n_applications",
        "n_defaults",
        "rate AS default_rate_pct",
        "int(risk_rank) AS risk_rank",
    )


def summarize_texts(df: DataFrame, columns: Sequence[str]) -> dict[str, TextSummary]:
    """Compute each string column's non-null count, distinct count and mode, at any cardinality."""
    summaries = dict.fromkeys(columns, TextSummary())
    if columns:
        agg_exprs = (
            "sum(n_rows)",
            "count(*)",
            "min_by(category, struct(-n_rows, category))",
        )
        for name, *values in aggregate(
            category_counts(df, columns), ["column_name"], *agg_exprs
        ).collect():
            summaries[name] = TextSummary(*values)
    return summaries


def build_category_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each ``feature``'s categories from 0 in code point order. Supports vocabularies of any size."""
    categories_df = category_counts(df, columns).selectExpr(
        "column_name AS feature", "category"
    )
    indexed_df = add_row_numbers(
        categories_df, "category_no", order=["category"], by=["feature"], start=0
    )
    return indexed_df.selectExpr(
        "feature", "category", "int(category_no) AS category_no"
    )


def collect_model_categories(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    """Collect each column's sorted categories to the driver so they can be stored in a model."""
    categories = {name: [] for name in columns}
    if columns:
        categories_df = category_counts(df, columns).select("column_name", "category")
        for name, category in sorted(
            collect_bounded(
                categories_df, MAX_MODEL_CATEGORIES, "categories for one model"
            )
        ):
            categories[name].append(category)
    return categories
