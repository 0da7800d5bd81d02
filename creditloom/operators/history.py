"""Applicant features from credit bureau records, previous applications, installment payments and balances."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditloom.functions.numeric import finite_or_null
from creditloom.names import KEY
from creditloom.operators.joins import join_features, fill_nulls_by_prefix
from creditloom.operators.rollup import (
    Measure,
    Rollup,
    category_count_measures,
    collect_pivot_values,
    build_measures,
)
from creditloom.runtime import run_concurrently

# Categories that get a count feature. Fixed lists keep the schema stable if the data has unexpected spellings.
CREDIT_STATUSES = ("Active", "Bad debt", "Closed", "Sold")
CONTRACT_STATUSES = ("Approved", "Canceled", "Refused", "Unused offer")
CONTRACT_TYPES = ("Cash loans", "Consumer loans", "Revolving loans", "XNA")

BUREAU = Rollup(
    KEY,
    [
        Measure("bureau_credit_count", "count", "sk_id_bureau"),
        *build_measures(
            "bureau_credit_sum", "amt_credit_sum", "mean", "sum", "max", "min"
        ),
        *build_measures("bureau_debt", "amt_credit_sum_debt", "sum", "mean", "max"),
        *build_measures("bureau_overdue", "amt_credit_max_overdue", "max", "mean"),
        *build_measures("bureau_days_overdue", "credit_day_overdue", "max"),
        *build_measures("bureau_days_credit", "days_credit", "mean", "min", "max"),
        *build_measures("bureau_prolong", "cnt_credit_prolong", "sum"),
        *build_measures("bureau_annuity", "amt_annuity", "mean", "sum"),
        *category_count_measures("credit_active", "bureau_", CREDIT_STATUSES),
    ],
    {
        "bureau_debt_credit_ratio": ("bureau_debt_sum", "bureau_credit_sum_sum"),
        "bureau_active_ratio": ("bureau_active", "bureau_credit_count"),
    },
)

PREVIOUS_APPLICATIONS = Rollup(
    KEY,
    [
        Measure("prev_app_count", "count", "sk_id_prev"),
        *build_measures("prev_credit", "amt_credit", "mean", "sum", "max", "min"),
        *build_measures("prev_application", "amt_application", "mean", "sum"),
        *build_measures("prev_annuity", "amt_annuity", "mean", "max"),
        *build_measures("prev_down_payment", "amt_down_payment", "mean", "max"),
        *build_measures("prev_cnt_payment", "cnt_payment", "mean", "sum"),
        *category_count_measures("name_contract_status", "prev_", CONTRACT_STATUSES),
        *category_count_measures("name_contract_type", "prev_type_", CONTRACT_TYPES),
    ],
    {
        "prev_approval_ratio": ("prev_approved", "prev_app_count"),
        "prev_refused_ratio": ("prev_refused", "prev_app_count"),
        "prev_credit_application_ratio": ("prev_credit_sum", "prev_application_sum"),
    },
)

INSTALLMENTS = Rollup(
    KEY,
    [
        Measure("inst_count", "count", "sk_id_prev"),
        Measure("late_payment_rate", "mean", "late_payment"),
        Measure("avg_payment_delay", "mean", "payment_delay"),
        Measure("max_payment_delay", "max", "payment_delay"),
        Measure("total_paid", "sum", "amt_payment"),
    ],
)

POINT_OF_SALE = Rollup(
    KEY,
    [
        Measure("pos_loan_count", "distinct", "sk_id_prev"),
        Measure("pos_avg_dpd", "mean", "sk_dpd"),
        Measure("pos_max_dpd", "max", "sk_dpd"),
        Measure("pos_avg_dpd_def", "mean", "sk_dpd_def"),
    ],
)

CARDS = Rollup(
    KEY,
    [
        Measure("cc_loan_count", "distinct", "sk_id_prev"),
        Measure("cc_avg_balance", "mean", "amt_balance"),
        Measure("cc_max_balance", "max", "amt_balance"),
        Measure("cc_avg_dpd", "mean", "sk_dpd"),
        Measure("cc_max_dpd", "max", "sk_dpd"),
    ],
)


def bureau_features(bureau: DataFrame) -> DataFrame:
    """Aggregate credit bureau records into amounts, arrears, status counts and ratios per applicant."""
    return BUREAU.apply(bureau)


def bureau_features_extended(bureau: DataFrame, applications: DataFrame) -> DataFrame:
    """Add zero-filled bureau features, a count per credit type and ``has_history`` to the applications.

    The active credit ratio is only meaningful if the data contains both active and closed credits,
    so it is omitted otherwise.
    """
    credit_types, has_active_and_closed = run_concurrently(
        bureau.sparkSession,
        lambda: collect_pivot_values(bureau, "credit_type"),
        lambda: bureau.selectExpr(
            "any(credit_active = 'Active') AND any(credit_active = 'Closed')"
        ).first()[0],
    )
    rollup = Rollup(
        KEY,
        [
            *BUREAU.measures,
            *category_count_measures(
                "credit_type", "bureau_type_", credit_types, remove=","
            ),
        ],
        {
            name: pair
            for name, pair in BUREAU.ratios.items()
            if has_active_and_closed or name != "bureau_active_ratio"
        },
    )
    joined = join_features(applications, [rollup.apply(bureau)])
    return fill_nulls_by_prefix(
        joined.selectExpr("*", "bureau_credit_count IS NOT NULL AS has_history"),
        "bureau_",
    )


def previous_application_features(previous: DataFrame) -> DataFrame:
    """Aggregate previous loan applications into amounts, status counts and ratios per applicant."""
    return PREVIOUS_APPLICATIONS.apply(previous)


def add_payment_delay(payments: DataFrame) -> DataFrame:
    """Add the signed ``payment_delay`` in days and a ``late_payment`` flag, which is 0 if the delay is null."""
    with_delay = payments.selectExpr(
        "*",
        f"{finite_or_null('days_entry_payment - days_instalment')} AS payment_delay",
    )
    return with_delay.selectExpr("*", "IF(payment_delay > 0, 1, 0) AS late_payment")


def installment_features(payments: DataFrame) -> DataFrame:
    """Aggregate payment amounts and delays per applicant. Also supports streaming DataFrames."""
    return INSTALLMENTS.apply(add_payment_delay(payments))


def pos_features(pos_balances: DataFrame) -> DataFrame:
    """Aggregate point-of-sale and cash loan counts and days past due per applicant."""
    return POINT_OF_SALE.apply(pos_balances)


def card_features(card_balances: DataFrame) -> DataFrame:
    """Aggregate credit card counts, balances and days past due per applicant."""
    return CARDS.apply(card_balances)


def payment_features(
    payments: DataFrame, pos_balances: DataFrame, card_balances: DataFrame
) -> DataFrame:
    """Join installment, point-of-sale and card features. Only applicants with recorded payments are included."""
    return join_features(
        installment_features(payments),
        [pos_features(pos_balances), card_features(card_balances)],
    )


def assemble_features(
    applications: DataFrame, bureau: DataFrame, previous: DataFrame, payment: DataFrame
) -> DataFrame:
    """Left-join the three feature tables to the cleaned applications. Features stay null where history is missing."""
    return join_features(applications, [bureau, previous, payment])
