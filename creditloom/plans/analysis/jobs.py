"""Jobs that analyze the feature table: missing values, distributions, correlations and feature screening.

Each job builds the feature table from the raw tables, unless ``features_dir`` points to a saved one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.names import LABEL
from creditloom.operators import correlation
from creditloom.operators.columns import drop_columns, numeric_features
from creditloom.operators.distributions import box_stats, histogram
from creditloom.operators.profile import describe, missing_summary, missingness_overview
from creditloom.operators.screening import screening_report
from creditloom.plans.inputs import get_feature_table, get_materialized_features
from creditloom.sources.output import JobOutput

# The first five features whose names refer to days past due or overdue amounts.
ARREARS_FEATURES = (
    "bureau_overdue_max",
    "bureau_overdue_mean",
    "bureau_days_overdue_max",
    "pos_avg_dpd",
    "pos_max_dpd",
)


def feature_missingness_overview(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Return a one-row summary of missing values across the columns of the feature table."""
    return missingness_overview(get_feature_table(spark, data_dir, features_dir))


def feature_missing_summary(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Rank the features that still have missing values after cleaning, which indicate limited credit history."""
    return missing_summary(get_feature_table(spark, data_dir, features_dir))


def describe_features(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Compute the count, mean, dispersion and exact quartiles of every numeric feature, including engineered ones."""
    features = get_materialized_features(spark, data_dir, features_dir)
    return describe(features, numeric_features(features))


def feature_histograms(
    spark: SparkSession, data_dir: str, bins: int = 40, features_dir: str | None = None
) -> DataFrame:
    """Compute an equal-width histogram for every numeric feature."""
    features = get_materialized_features(spark, data_dir, features_dir)
    return histogram(features, numeric_features(features), bins)


def delinquency_box_stats(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Compare arrears between repaid and defaulted applicants by quartiles, whiskers and outliers."""
    return box_stats(
        get_materialized_features(spark, data_dir, features_dir, ARREARS_FEATURES),
        ARREARS_FEATURES,
        LABEL,
    )


def correlation_matrix(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Compute correlations between all numeric columns of the feature table, using pairwise-complete rows."""
    return correlation.correlation_matrix(
        get_feature_table(spark, data_dir, features_dir)
    )


def top_target_correlations(
    spark: SparkSession, data_dir: str, k: int = 10, features_dir: str | None = None
) -> DataFrame:
    """Return the numeric columns most positively correlated with default."""
    return correlation.target_correlation(
        get_feature_table(spark, data_dir, features_dir), k=k
    )


def correlated_feature_pairs(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.8,
    features_dir: str | None = None,
) -> DataFrame:
    """List the feature pairs correlated above ``threshold``."""
    features = get_feature_table(spark, data_dir, features_dir)
    pairs = correlation.correlated_pairs(
        features, numeric_features(features), threshold
    )
    return pairs.withColumnsRenamed({"column_a": "feature_a", "column_b": "feature_b"})


def screen_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Flag constant, mostly missing and collinear features.

    Writes ``screened_features``, the feature table with constant features dropped. The others are only flagged.
    """
    features = get_materialized_features(spark, data_dir, features_dir)
    report = screening_report(features)
    constant_cols = [row.feature for row in report.filter("is_constant").collect()]
    JobOutput(spark, out_dir).save(
        "screened_features", drop_columns(features, constant_cols)
    )
    return report
