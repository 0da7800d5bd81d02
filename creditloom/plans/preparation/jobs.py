"""Jobs that prepare applications for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.names import KEY, LABEL, SPLIT
from creditloom.operators import categories, encoding, sampling
from creditloom.operators.cleaning import (
    drop_sparse_columns,
    fill_missing,
    impute_constant,
    compute_imputation_values,
)
from creditloom.operators.columns import (
    numeric_features,
    select_columns,
    text_columns,
    union_with_source_name,
)
from creditloom.operators.quantiles import approx_quantiles
from creditloom.sources.output import JobOutput
from creditloom.sources.schemas import APPLICATION_TABLES
from creditloom.sources.tables import load, load_all


def label_encode_applications(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label-encode each string column in code point order, treating missing values as the category 'Missing'.

    Writes the mapping to ``category_codes``.
    """
    applications = load(spark, data_dir, "application_train")
    string_cols = text_columns(applications)
    imputed_df = impute_constant(select_columns(applications, [KEY, *string_cols]))
    category_codes = JobOutput(spark, out_dir).save(
        "category_codes", categories.build_category_vocabulary(imputed_df, string_cols)
    )
    return encoding.label_encode(imputed_df, category_codes, string_cols)


def one_hot_new_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new applicant's active one-hot indicator per string column, using the training categories."""
    train_df, test_df = load_all(spark, data_dir, APPLICATION_TABLES).values()
    return encoding.one_hot_encode_sparse(test_df, train_df, text_columns(train_df))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deterministically ordered vocabulary for the string features left after dropping sparse columns."""
    applications = load(spark, data_dir, "application_train")
    categorical_df = drop_sparse_columns(
        select_columns(applications, [KEY, *text_columns(applications)])
    )
    return categories.build_category_vocabulary(
        categorical_df, text_columns(categorical_df)
    )


def standardize_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardize the numeric columns of training and test applications using training statistics."""
    tables = load_all(spark, data_dir, APPLICATION_TABLES)
    train_df = tables["application_train"]
    numeric_cols = numeric_features(train_df)
    medians = compute_imputation_values(train_df, numeric_cols)
    scaler = encoding.ScalerModel.fit(fill_missing(train_df, medians), numeric_cols)
    combined_df = union_with_source_name(
        {name: select_columns(df, [KEY, *numeric_cols]) for name, df in tables.items()},
        "source_table",
    )
    return scaler.apply(fill_missing(combined_df, medians))


def approx_median_imputation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing numeric values with single-pass approximate medians (rank error at most 0.01%).

    Writes ``filled_applications``, and returns each column's counts and fill value.
    """
    output = JobOutput(spark, out_dir)
    applications = load(spark, data_dir, "application_train")
    quantile_stats = approx_quantiles(
        applications, numeric_features(applications), [0.5]
    )
    fill_values_df = output.save(
        "fill_values",
        quantile_stats.selectExpr(
            "column_name", "n_missing", "n_values", "quantiles[0] AS fill_value"
        ),
    )
    medians = dict(fill_values_df.select("column_name", "fill_value").collect())
    output.save(
        "filled_applications", fill_missing(applications, medians, keep_types=True)
    )
    return fill_values_df


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_size: float = sampling.TEST_SIZE,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Split the applicants into training and test sets of exact size, stratified by label."""
    applications = load(spark, data_dir, "application_train")
    return sampling.stratified_split(
        applications, test_size=test_size, seed=seed
    ).select(KEY, LABEL, SPLIT)


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repaid and defaulted loans in each split to confirm that the class distributions match."""
    return categories.class_balance(stratified_split(spark, data_dir), by=[SPLIT])


def sample_applicants(
    spark: SparkSession,
    data_dir: str,
    n: int = sampling.SAMPLE_SIZE,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Draw a reproducible random sample of applicants for expensive analyses."""
    sample = sampling.sample_rows(
        load(spark, data_dir, "application_train"), n=n, seed=seed
    )
    return sample.select(KEY, LABEL, "name_contract_type", "days_birth")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign balanced class weights so that defaulted and repaid loans have equal total weight in training."""
    return sampling.class_weights(
        load(spark, data_dir, "application_train").select(KEY, LABEL)
    )
