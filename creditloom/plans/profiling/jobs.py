"""Jobs that profile the raw tables: shape, keys, missing values, categories and default rates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.sqltext import literal
from creditloom.names import KEY, LABEL, REQUEST_KEY
from creditloom.operators import categories, checks, profile
from creditloom.operators.cleaning import MAX_MISSING_PCT
from creditloom.operators.columns import (
    aggregate,
    nullify_non_finite,
    numeric_columns,
    replace_columns,
    union_with_source_name,
)
from creditloom.operators.history import bureau_features
from creditloom.operators.joins import join_features, coverage_matrix
from creditloom.operators.ordering import get_rows_at_positions
from creditloom.operators.quantiles import QUARTILES, approx_quantiles
from creditloom.runtime import run_concurrently
from creditloom.sources.schemas import APPLICATION_TABLES, HISTORY_TABLES, LOAN_KEYS
from creditloom.sources.tables import load, load_all

SEGMENT_COLUMNS = ("name_contract_type", "code_gender", "name_income_type")
UNKNOWN_GENDER = "XNA"

# The key column that is expected to be unique in each table.
UNIQUE_KEYS = {
    "application_train": KEY,
    "application_test": KEY,
    "bureau": "sk_id_bureau",
    "previous_application": "sk_id_prev",
    "loan_requests": REQUEST_KEY,
}

# History columns that are pivoted into count features.
PIVOT_COLUMNS = {
    "bureau": ("credit_active", "credit_type"),
    "previous_application": ("name_contract_status", "name_contract_type"),
}


def application_sanity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the training applications in one row: shape, key uniqueness, default rate and missing values."""
    applications = load(spark, data_dir, "application_train")
    n_keys, default_rate = applications.selectExpr(
        f"count(DISTINCT {KEY})", f"avg(int({LABEL} <=> 1))"
    ).first()
    return profile.column_missing_stats(applications).selectExpr(
        "max(n_rows) AS n_rows",
        "int(count(*)) AS n_columns",
        *(
            f"int(count_if(kind = '{kind}')) AS n_{kind}_columns"
            for kind in ("integer", "float", "text")
        ),
        f"bigint({n_keys}) AS n_distinct_keys",
        f"max(n_rows) = {n_keys} AS key_is_unique",
        f"double({literal(default_rate)}) AS default_share",
        "sum(n_missing) AS n_missing_cells",
        "avg(missing_pct) AS mean_missing_pct",
        "max(missing_pct) AS max_missing_pct",
    )


def preview_applications(
    spark: SparkSession, data_dir: str, positions: tuple[int, ...] = (0, 1, 2, 3, 4, 42)
) -> DataFrame:
    """Fetch training applications by their position in key order, for a preview or spot check."""
    return nullify_non_finite(
        get_rows_at_positions(
            load(spark, data_dir, "application_train"), KEY, positions
        )
    )


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every column of the application and history tables with its type and non-missing count."""
    tables = load_all(spark, data_dir, APPLICATION_TABLES + HISTORY_TABLES)
    return union_with_source_name(
        {name: profile.table_overview(df) for name, df in tables.items()}, "table_name"
    )


def check_table_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key uniqueness for each table. A failed check does not fail the job."""
    reports = {
        name: checks.key_uniqueness_report(df, UNIQUE_KEYS[name]).selectExpr(
            f"'{UNIQUE_KEYS[name]}' AS key_column", "*"
        )
        for name, df in load_all(spark, data_dir, list(UNIQUE_KEYS)).items()
    }
    return union_with_source_name(reports, "table_name")


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for every numeric application and bureau column."""
    tables = load_all(spark, data_dir, ["application_train", "bureau"])
    summaries = run_concurrently(
        spark, *(partial(profile.describe, df) for df in tables.values())
    )
    return union_with_source_name(
        dict(zip(tables, summaries, strict=True)), "table_name"
    )


def approx_history_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of the numeric non-ID history columns in a single pass (rank error at most 0.01%)."""
    quantile_stats = {
        name: approx_quantiles(
            df,
            [c for c in numeric_columns(df) if not c.startswith("sk_id_")],
            QUARTILES,
        )
        for name, df in load_all(spark, data_dir, HISTORY_TABLES).items()
    }
    return union_with_source_name(quantile_stats, "table_name").selectExpr(
        "table_name",
        "column_name",
        "n_values",
        "min_value",
        "quantiles[0] AS q1",
        "quantiles[1] AS median_value",
        "quantiles[2] AS q3",
        "max_value",
    )


def missing_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the application columns that have missing values, and flag those that cleaning would drop."""
    summary = profile.missing_summary(load(spark, data_dir, "application_train"))
    return summary.selectExpr("*", f"missing_pct > {MAX_MISSING_PCT} AS too_sparse")


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repaid (0) and defaulted (1) loans to show the class imbalance."""
    return categories.class_balance(load(spark, data_dir, "application_train"))


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank contract types, genders and income types by default rate, omitting the unknown gender segment."""
    applications = load(spark, data_dir, "application_train")
    cleaned_df = replace_columns(
        applications, {"code_gender": f"nullif(code_gender, '{UNKNOWN_GENDER}')"}
    )
    return categories.target_rate(cleaned_df, SEGMENT_COLUMNS)


def default_and_debt_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the default rate and credit bureau debt by income type."""
    applications, bureau = load_all(
        spark, data_dir, ["application_train", "bureau"]
    ).values()
    return aggregate(
        join_features(
            applications.filter("name_income_type IS NOT NULL"),
            [bureau_features(bureau)],
        ),
        ["name_income_type"],
        "count(*) AS n_applicants",
        f"100 * avg({LABEL}) AS default_rate_pct",
        "count(bureau_credit_count) AS n_with_bureau",
        "coalesce(sum(bureau_debt_sum), 0D) AS total_debt",
        "avg(bureau_debt_credit_ratio) AS mean_debt_credit_ratio",
    )


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the statuses and product types in the history tables, including inconsistent spellings."""
    tables = load_all(spark, data_dir, list(PIVOT_COLUMNS))
    counts = {
        name: categories.value_counts(df, PIVOT_COLUMNS[name])
        for name, df in tables.items()
    }
    return union_with_source_name(counts, "table_name")


def history_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and maximum number of rows per applicant in each history table."""
    tables = load_all(spark, data_dir, HISTORY_TABLES)
    return union_with_source_name(
        {name: checks.key_fanout(df) for name, df in tables.items()}, "table_name"
    )


def approx_history_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct applicant and loan counts for each history table without shuffling its keys."""
    tables = load_all(spark, data_dir, HISTORY_TABLES)
    estimates = {
        name: checks.approx_key_fanout(df, LOAN_KEYS[name])
        for name, df in tables.items()
    }
    return union_with_source_name(estimates, "table_name")


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of training and test applicants present in each history table."""
    return coverage_matrix(
        load_all(spark, data_dir, APPLICATION_TABLES),
        load_all(spark, data_dir, HISTORY_TABLES),
    )
