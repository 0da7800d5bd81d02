"""Jobs that clean applications and aggregate applicant histories into features."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.sqltext import quote
from creditloom.names import KEY, LABEL
from creditloom.operators import history
from creditloom.operators.checks import verify_table
from creditloom.operators.columns import unpivot_columns, text_columns
from creditloom.operators.joins import join_coverage
from creditloom.operators.profile import column_missing_stats, column_summary
from creditloom.operators.rollup import count_pivot
from creditloom.plans.features import stages
from creditloom.plans.features.refresh import IncrementalBureauFeatures
from creditloom.plans.inputs import load_raw_lines, get_feature_table
from creditloom.runtime import checkpoint, create_local_dataframe, run_concurrently
from creditloom.sources.output import JobOutput
from creditloom.sources.tables import load, load_all

_STAGE_REPORT_SCHEMA = """
    stage_name STRING, n_rows BIGINT, n_applicants BIGINT, n_columns INT, n_null_cells BIGINT, reused BOOLEAN"""


def clean_applications(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop application columns that are over 40% missing, and impute the rest with the median or mode.

    Writes ``clean_applications`` and a report of dropped and imputed columns. Dropped columns are
    returned as all null, so that the result's schema does not depend on the data.
    """
    raw = load(spark, data_dir, "application_train")
    cleaned = stages.CLEANING.run(data_dir, JobOutput(spark, out_dir))
    retained_cols = set(cleaned.columns)
    string_cols = set(text_columns(raw))
    null_exprs = {
        name: "string(NULL)" if name in string_cols else "double(NULL)"
        for name in raw.columns
        if name not in retained_cols
    }
    return cleaned.selectExpr(
        *(
            f"{null_exprs.get(name, quote(name))} AS {quote(name)}"
            for name in raw.columns
        )
    )


def bureau_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate credit bureau records per applicant, then write and validate ``bureau_features``."""
    return stages.BUREAU.run(data_dir, JobOutput(spark, out_dir))


def previous_application_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate previous applications per applicant, then write and validate ``previous_application_features``."""
    return stages.PREVIOUS.run(data_dir, JobOutput(spark, out_dir))


def payment_balance_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine installment, point-of-sale and credit card features per payer, and write ``payment_balance_features``."""
    return stages.PAYMENTS.run(data_dir, JobOutput(spark, out_dir))


def assemble_training_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the feature table directly from the raw tables, then write and validate ``training_features``."""
    features, n_applications = run_concurrently(
        spark,
        lambda: JobOutput(spark, out_dir).save(
            "training_features", get_feature_table(spark, data_dir)
        ),
        lambda: load(spark, data_dir, "application_train").count(),
    )
    verify_table(
        features, "The feature table", required=[LABEL], expected_rows=n_applications
    )
    return features


def export_features_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the feature table from raw tables, typically CSV files, and export it to ``training_features_csv``.

    The exported CSV files are read back and validated. Returns a summary of each column.
    """
    features = checkpoint(
        JobOutput(spark, out_dir).save_csv(
            "training_features_csv", get_feature_table(spark, data_dir)
        )
    )
    n_applications = load(spark, data_dir, "application_train").count()
    verify_table(
        features, "The feature table", required=[LABEL], expected_rows=n_applications
    )
    return column_summary(features)


def feature_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the feature table in five persisted stages, reusing those completed by a previous run.

    Returns one row per stage summarizing its output table.
    """
    output = JobOutput(spark, out_dir)
    reused = stages.build_features(spark, data_dir, output.folder)

    def summarize_stage(stage: str) -> tuple:
        table = output.read(stage)
        n_rows, n_nulls = (
            column_missing_stats(table)
            .selectExpr("max(n_rows)", "sum(n_missing)")
            .first()
        )
        return (
            stage,
            n_rows,
            table.select(KEY).distinct().count(),
            len(table.columns),
            n_nulls,
            reused[stage],
        )

    return create_local_dataframe(
        spark,
        run_concurrently(spark, *(partial(summarize_stage, stage) for stage in reused)),
        _STAGE_REPORT_SCHEMA,
    )


def resumable_feature_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate failure recovery: stop ``feature_build`` after its second stage, then resume it."""
    build_dir = JobOutput(spark, out_dir).folder
    stages.build_features(spark, data_dir, build_dir, stop_after=stages.BUREAU)
    return feature_build(spark, data_dir, build_dir)


def refresh_bureau_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Idempotently merge incoming bureau records into the saved bureau features.

    The first run initializes ``refreshed_bureau_features`` from the ``bureau`` table. Incoming
    records are read from the ``bureau_csv`` table, or from the files at ``csv_path``.
    """
    feature_store = IncrementalBureauFeatures(
        spark, JobOutput(spark, out_dir).path("refreshed_bureau_features")
    )
    feature_store.initialize(load(spark, data_dir, "bureau"))
    feature_store.merge(load_raw_lines(spark, data_dir, csv_path))
    features = feature_store.read()
    verify_table(features, "The refreshed bureau features")
    return features


def payment_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many days early or late each payment was."""
    delays = history.add_payment_delay(load(spark, data_dir, "installments_payments"))
    return delays.select(
        KEY, "sk_id_prev", "num_instalment_number", "payment_delay", "late_payment"
    )


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize installment payment amounts and delays per applicant."""
    return history.installment_features(load(spark, data_dir, "installments_payments"))


def pos_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrears for every applicant with a point-of-sale loan, with or without recorded payments."""
    return history.pos_features(load(spark, data_dir, "pos_cash_balance"))


def card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize balances and arrears for every card holder, with or without recorded payments."""
    return history.card_features(load(spark, data_dir, "credit_card_balance"))


def contract_status_pivot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each applicant's previous applications by the contract statuses found in the data.

    Writes ``contract_status_counts`` with a column per status, and returns a row per applicant and status.
    """
    pivot = count_pivot(
        load(spark, data_dir, "previous_application"),
        KEY,
        "name_contract_status",
        "prev_",
    )
    wide_df = JobOutput(spark, out_dir).save("contract_status_counts", pivot)
    return unpivot_columns(
        wide_df, wide_df.columns[1:], ("feature", "n_rows"), "BIGINT", keep=[KEY]
    )


def new_applicants_with_bureau(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich new applicants with bureau features and counts per credit type, filling missing values with zero.

    Writes the wide table ``new_applicants_with_bureau`` and a coverage report, and returns a row per
    applicant and feature.
    """
    output = JobOutput(spark, out_dir)
    bureau, applicants = load_all(
        spark, data_dir, ["bureau", "application_test"]
    ).values()
    wide_df = output.save(
        "new_applicants_with_bureau",
        history.bureau_features_extended(bureau, applicants),
    )
    output.report(bureau_coverage=join_coverage(wide_df, "has_history"))
    feature_cols = [
        name
        for name in wide_df.columns
        if name not in {*applicants.columns, "has_history"}
    ]
    long_df = unpivot_columns(
        wide_df,
        feature_cols,
        ("feature", "feature_value"),
        "DOUBLE",
        keep=[KEY, "has_history"],
    )
    return long_df.select(KEY, "feature", "feature_value", "has_history")
