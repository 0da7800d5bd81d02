"""Shared job inputs: the feature table, saved models, raw CSV lines and validated loan requests.

In every job, ``features_dir`` points to a saved feature table to read instead of building it from
the raw tables. ``model_dir`` points to a trained model to use instead of one in ``model_trees``.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from creditloom.errors import ModelNotFoundError
from creditloom.models.trees import TreeEnsemble
from creditloom.models.underwriter import Underwriter
from creditloom.names import KEY, LABEL
from creditloom.operators import history
from creditloom.operators.cleaning import (
    CleaningModel,
    FillValue,
    compute_imputation_values,
)
from creditloom.operators.columns import select_by_name
from creditloom.operators.loan_form import (
    CategoryMatcher,
    RequestEncoder,
    distinct_requests,
    validate_requests,
)
from creditloom.runtime import checkpoint, run_concurrently
from creditloom.sources.deliveries import read_lines
from creditloom.sources.tables import load, load_all, read_table

# Saved model names: "intake" uses raw application columns, "full" uses the feature table.
INTAKE_MODEL = "intake"
FULL_MODEL = "full"

PAYMENT_TABLES = ("installments_payments", "pos_cash_balance", "credit_card_balance")


def _select_features(df: DataFrame, features: Collection[str] | None) -> DataFrame:
    return df if features is None else select_by_name(df, names=[KEY, LABEL, *features])


def _build_history_features(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return run_concurrently(
        spark,
        lambda: history.bureau_features(load(spark, data_dir, "bureau")),
        lambda: history.previous_application_features(
            load(spark, data_dir, "previous_application")
        ),
        lambda: history.payment_features(
            *load_all(spark, data_dir, PAYMENT_TABLES).values()
        ),
    )


def get_feature_table(
    spark: SparkSession,
    data_dir: str,
    features_dir: str | None = None,
    only: Collection[str] | None = None,
    applicants: str = "application_train",
) -> DataFrame:
    """Return one row per applicant with the cleaned application columns and all history features.

    The cleaning model is always fitted on the training applications. ``only`` lists the features the
    caller needs, which avoids computing medians for the rest. The result is lazy; to scan it more
    than once, use ``get_materialized_features``.
    """
    if features_dir:
        return _select_features(read_table(spark, features_dir), only)

    def clean_applications() -> DataFrame:
        train_df = _select_features(load(spark, data_dir, "application_train"), only)
        if applicants == "application_train":
            return CleaningModel.fit(train_df, reusable=False).apply(train_df)
        return CleaningModel.fit(train_df).apply(
            _select_features(load(spark, data_dir, applicants), only)
        )

    applications, history_features = run_concurrently(
        spark, clean_applications, lambda: _build_history_features(spark, data_dir)
    )
    return _select_features(
        history.assemble_features(applications, *history_features), only
    )


def get_materialized_features(
    spark: SparkSession,
    data_dir: str,
    features_dir: str | None = None,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Return the feature table for repeated scans, checkpointing it unless it is read from ``features_dir``."""
    features = get_feature_table(spark, data_dir, features_dir, only)
    return features if features_dir else checkpoint(features)


def fit_request_encoder(
    spark: SparkSession,
    data_dir: str,
    features_dir: str | None = None,
    only: Collection[str] | None = None,
) -> RequestEncoder:
    """Learn the feature table's default values and categories without joining its application columns.

    Imputing a column with its median or mode does not change that statistic, so an application
    feature's default value is simply its imputation value.
    """
    if features_dir:
        return RequestEncoder.fit(
            get_feature_table(spark, data_dir, features_dir, only)
        )
    applications = _select_features(load(spark, data_dir, "application_train"), only)

    def compute_history_fill_values() -> dict[str, FillValue]:
        features = history.assemble_features(
            applications.select(KEY), *_build_history_features(spark, data_dir)
        )
        return compute_imputation_values(
            checkpoint(_select_features(features, only).drop(KEY))
        )

    cleaning_model, history_fill_values, matcher = run_concurrently(
        spark,
        lambda: CleaningModel.fit(applications),
        compute_history_fill_values,
        lambda: CategoryMatcher.fit(applications),
    )
    return RequestEncoder(cleaning_model.fills | history_fill_values, matcher)


def load_saved_model(
    spark: SparkSession, data_dir: str, name: str, model_dir: str | None = None
) -> TreeEnsemble:
    """Load the model in ``model_dir`` if given, otherwise the named model from the ``model_trees`` table."""
    if model_dir:
        return TreeEnsemble.load(spark, model_dir)
    try:
        return TreeEnsemble.from_table(load(spark, data_dir, "model_trees"), name)
    except FileNotFoundError as error:
        raise ModelNotFoundError(
            f"There is no saved model named {name!r}: {error}"
        ) from error


def load_model_and_applicants(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    features_dir: str | None = None,
) -> tuple[TreeEnsemble, DataFrame]:
    """Load the intake model and raw training applications, or the model in ``model_dir`` and the feature table."""
    model = load_saved_model(spark, data_dir, INTAKE_MODEL, model_dir)
    if model_dir:
        return model, get_materialized_features(spark, data_dir, features_dir)
    if features_dir:
        raise ValueError(
            "The intake model reads raw applications; features_dir needs a model_dir here."
        )
    return model, load(spark, data_dir, "application_train")


def score_training_applications(
    spark: SparkSession, data_dir: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Score all training applications with the intake model, retaining the label and ``extra_cols``."""
    model, applications = load_model_and_applicants(spark, data_dir)
    return model.score(applications, [LABEL, *extra_cols])


def load_underwriter(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    features_dir: str | None = None,
) -> Underwriter:
    """Load a trained model with its saved encoder, or the full model with an encoder fitted on the feature table."""
    if model_dir:
        return Underwriter.load(spark, model_dir)
    model = load_saved_model(spark, data_dir, FULL_MODEL)
    return Underwriter(
        model, fit_request_encoder(spark, data_dir, features_dir, only=model.features)
    )


def load_raw_lines(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Load raw CSV lines from ``csv_path`` if given, otherwise from the ``bureau_csv`` table."""
    return (
        read_lines(spark, csv_path) if csv_path else load(spark, data_dir, "bureau_csv")
    )


def load_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated loan requests with their validation results."""
    return validate_requests(distinct_requests(load(spark, data_dir, "loan_requests")))
