"""Jobs that score applicants with the saved models and evaluate model performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.credit import risk_band
from creditloom.functions.numeric import finite_or_null
from creditloom.functions.sqltext import inline_rows, literal
from creditloom.models.underwriter import ALLOWED_THRESHOLD_PCTS
from creditloom.names import KEY, LABEL, PROBABILITY
from creditloom.operators import ranking, thresholds
from creditloom.operators.columns import aggregate, unpivot_numeric
from creditloom.operators.distributions import histogram
from creditloom.operators.fairness import approval_parity
from creditloom.plans.inputs import (
    FULL_MODEL,
    INTAKE_MODEL,
    get_feature_table,
    load_saved_model,
    score_training_applications,
)
from creditloom.plans.profiling.jobs import SEGMENT_COLUMNS
from creditloom.runtime import checkpoint, create_local_dataframe
from creditloom.sources.output import JobOutput
from creditloom.sources.tables import load

EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")
# Columns used to profile prediction errors: income, loan amount, annuity, age and employment tenure.
PROFILE_COLUMNS = (
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "days_birth",
    "days_employed",
)


def score_new_applicants(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score new applicants with the full model, using their history and the imputation values from training.

    Writes ``applicant_scores``. Set ``model_dir`` to use a newly trained model instead.
    """
    model = load_saved_model(spark, data_dir, FULL_MODEL, model_dir)
    applicants = get_feature_table(
        spark, data_dir, only=model.features, applicants="application_test"
    )
    return JobOutput(spark, out_dir).save(
        "applicant_scores", thresholds.classify(model.score(applicants, [KEY]))
    )


def borderline_applicants(
    spark: SparkSession,
    data_dir: str,
    threshold_pct: int = 50,
    model_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """List applicants for review whose full-model score is within two percentage points of the threshold."""
    model = load_saved_model(spark, data_dir, FULL_MODEL, model_dir)
    scored = model.score(
        get_feature_table(spark, data_dir, features_dir, only=model.features),
        [KEY, LABEL],
    )
    return thresholds.borderline_cases(scored, [threshold_pct]).select(
        KEY, LABEL, PROBABILITY
    )


def external_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standalone ROC-AUC of each external score. A lower score means higher risk."""
    applications = load(spark, data_dir, "application_train")
    risk_scores = unpivot_numeric(
        applications, (f"-{name}" for name in EXTERNAL_SCORES), keep=[LABEL]
    )
    score_names = create_local_dataframe(
        spark, enumerate(EXTERNAL_SCORES), "position INT, score_name STRING"
    )
    return score_names.join(
        ranking.roc_auc(risk_scores, ["position"], score="value"), "position", "left"
    ).selectExpr(
        "score_name",
        "coalesce(n_applicants, 0) AS n_scored",
        "coalesce(n_defaults, 0) AS n_defaults",
        "auc",
    )


def model_auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intake model's exact ROC-AUC overall and by contract type, gender and income type."""
    segments = {"all": "'all'"} | {name: name for name in SEGMENT_COLUMNS}
    segments_expr = inline_rows(
        {"segment_column": literal(name), "segment_value": value}
        for name, value in segments.items()
    )
    segment_scores = score_training_applications(
        spark, data_dir, SEGMENT_COLUMNS
    ).selectExpr(LABEL, PROBABILITY, segments_expr)
    return ranking.roc_auc(
        segment_scores.filter("segment_value IS NOT NULL"),
        ["segment_column", "segment_value"],
    )


def approx_model_auc(
    spark: SparkSession, data_dir: str, tolerance: float = 0.001
) -> DataFrame:
    """Approximate the intake model's ROC-AUC within ``tolerance``, without sorting the scores."""
    estimate = ranking.approx_roc_auc(
        score_training_applications(spark, data_dir), tolerance=tolerance
    )
    return estimate.withColumnRenamed("auc", "approx_auc")


def learning_curve(spark: SparkSession, data_dir: str, patience: int = 50) -> DataFrame:
    """Compute the intake model's ROC-AUC per boosting round, and find the early stopping round."""
    applications = load(spark, data_dir, "application_train")
    return ranking.early_stopping(
        load_saved_model(spark, data_dir, INTAKE_MODEL).auc_by_round(applications),
        patience,
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intake model's exact ROC curve over every distinct probability."""
    return ranking.roc_curve(score_training_applications(spark, data_dir))


def roc_operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the points on the intake model's ROC curve nearest to the 10%, 30% and 50% thresholds."""
    return ranking.nearest_roc_points(roc_curve(spark, data_dir))


def classification_report(
    spark: SparkSession, data_dir: str, threshold_pct: int = 50
) -> DataFrame:
    """Report the intake model's per-class and average precision, recall and F1."""
    return thresholds.classification_report(
        score_training_applications(spark, data_dir), threshold_pct
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intake model's confusion matrix, precision, recall and accuracy at thresholds from 10% to 80%."""
    return thresholds.threshold_sweep(score_training_applications(spark, data_dir))


def threshold_cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of lost business and approved defaults at thresholds from 10% to 85%, and flag the minimum."""
    return thresholds.cost_curve(
        score_training_applications(spark, data_dir, ["amt_credit"]),
        f"avg({finite_or_null('amt_credit')})",
    )


def error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the intake model's correct and incorrect predictions by income, loan amount, age and tenure."""
    predictions = thresholds.prediction_types(
        score_training_applications(spark, data_dir, PROFILE_COLUMNS)
    )
    return thresholds.error_profile(predictions, PROFILE_COLUMNS)


def probability_histogram(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Compute a histogram of the intake model's predicted default probabilities."""
    scores = checkpoint(
        score_training_applications(spark, data_dir).select(PROBABILITY)
    )
    counts = histogram(scores, [PROBABILITY], bins, match_edges=True)
    return counts.drop("feature").withColumnRenamed("n_values", "n_applicants")


def risk_band_default_rates(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Back-test the risk bands by comparing the full model's mean risk score with the observed default rate."""
    model = load_saved_model(spark, data_dir, FULL_MODEL, model_dir)
    features = get_feature_table(
        spark, data_dir, features_dir, only=[*model.features, "amt_credit"]
    )
    credit_expr = "amt_credit" if "amt_credit" in features.columns else "double(NULL)"
    scored = model.score(
        features.selectExpr("*", f"{credit_expr} AS credit"), [LABEL, "credit"]
    )
    return aggregate(
        scored.selectExpr("*", f"{risk_band(PROBABILITY)} AS risk_band"),
        ["risk_band"],
        "count(*) AS n_applicants",
        f"count_if({LABEL} = 1) AS n_defaults",
        f"100 * avg({LABEL}) AS default_rate_pct",
        f"100 * avg({PROBABILITY}) AS mean_risk_score",
        "sum(credit) AS total_credit",
    )


def audit_gender_fairness(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Compare the full model's approval and error rates between genders, at every threshold from 5% to 50%.

    Gender is read from the raw table, since cleaning would impute missing values with the mode.
    Applicants whose gender is missing or unknown are excluded.
    """
    model = load_saved_model(spark, data_dir, FULL_MODEL, model_dir)
    scored = model.score(
        get_feature_table(spark, data_dir, features_dir, only=model.features),
        [KEY, LABEL],
    )
    genders = (
        load(spark, data_dir, "application_train")
        .filter("code_gender != 'XNA'")
        .select(KEY, "code_gender")
    )
    return approval_parity(
        scored.join(genders, KEY), "code_gender", ALLOWED_THRESHOLD_PCTS
    )
