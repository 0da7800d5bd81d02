"""Jobs that train credit default models on 80% of the applicants and evaluate them on the rest.

Boosted models also use the test set for early stopping, which slightly inflates their test ROC-AUC;
``tune_boosted_model`` uses a separate validation set instead. ``exclude`` omits features, such as gender,
from a model, and ``features_dir`` points to a saved feature table to use as input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, Row, SparkSession

from creditloom.errors import DataCheckError
from creditloom.functions.credit import feature_family
from creditloom.functions.sqltext import literal
from creditloom.models.boosting import PRESETS, BoostedModel, BoostSettings, fit_boosted
from creditloom.models.linear import (
    LinearModel,
    fit_logistic_balanced,
    fit_logistic_baseline,
)
from creditloom.models.underwriter import save_request_encoder
from creditloom.names import KEY, LABEL, PROBABILITY, SPLIT
from creditloom.operators import importance, ranking, thresholds
from creditloom.operators.attribution import attribution_importance
from creditloom.operators.checks import verify_table
from creditloom.operators.columns import feature_columns, union_with_source_name
from creditloom.operators.loan_form import RequestEncoder
from creditloom.operators.sampling import (
    held_out_rows,
    sample_rows,
    stratified_split,
    training_rows,
)
from creditloom.plans.evaluation.jobs import PROFILE_COLUMNS
from creditloom.plans.inputs import get_materialized_features
from creditloom.runtime import create_local_dataframe, run_concurrently
from creditloom.sources.output import JobOutput
from creditloom.sources.tables import load

# Test ROC-AUC of the lender's original logistic model, and the target for any new model.
BASELINE_AUC = 0.747
GOAL_AUC = 0.75

Model = LinearModel | BoostedModel

_TUNING_REPORT_SCHEMA = """
    max_depth INT, rate_pct INT, n_fit BIGINT, n_validation BIGINT, n_test BIGINT,
    best_round INT, validation_auc DOUBLE, is_best BOOLEAN, test_auc DOUBLE"""


def _validate_and_split(table: DataFrame) -> DataFrame:
    """Return a stratified split, validating that the table has a label and one row per applicant."""
    _, split_df = run_concurrently(
        table.sparkSession,
        lambda: verify_table(table, "The training table", required=[LABEL]),
        lambda: stratified_split(table),
    )
    return split_df


def _split_features(
    spark: SparkSession, data_dir: str, features_dir: str | None
) -> DataFrame:
    return _validate_and_split(get_materialized_features(spark, data_dir, features_dir))


def _fit_boosted_on_split(
    split_df: DataFrame,
    settings: BoostSettings,
    exclude: Sequence[str],
    name: str = "boosted",
    **options,
) -> BoostedModel:
    return fit_boosted(
        training_rows(split_df),
        held_out_rows(split_df),
        settings,
        exclude,
        name,
        **options,
    )


def _save_and_reload(model: Model, output: JobOutput, name: str) -> Model:
    """Save and reload the model, so that all downstream results come from the persisted version."""
    path = output.path(f"models/{name}")
    model.save(output.spark, path)
    reloaded = type(model).load(output.spark, path)
    if reloaded != model:
        raise DataCheckError(
            f"The model in {path} differs from the one that was saved."
        )
    return reloaded


def _score(model: Model, split_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return model.score(split_df, [KEY, LABEL, SPLIT, *keep]).drop("log_odds")


def _auc(model: Model, df: DataFrame) -> float | None:
    return ranking.roc_auc(model.score(df, [LABEL])).first().auc


def _evaluate_and_save(
    model: Model, split_df: DataFrame, output: JobOutput, name: str, **run_metadata
) -> DataFrame:
    """Save the model, its scores and the run metadata. Return the scores with their ``split_auc``."""
    scores = output.save(
        f"{name}_scores", _score(_save_and_reload(model, output, name), split_df)
    )
    metrics_by_split = {
        row[SPLIT]: row for row in ranking.roc_auc(scores, [SPLIT]).collect()
    }
    for split_name, row in metrics_by_split.items():
        run_metadata |= {
            f"n_{split_name}": row.n_applicants,
            f"{split_name}_auc": row.auc,
        }
    output.record(f"{name}_run", run_metadata)
    when_clauses = " ".join(
        f"WHEN {literal(split_name)} THEN {literal(row.auc)}"
        for split_name, row in metrics_by_split.items()
    )
    return scores.selectExpr(
        "*", f"double(CASE {SPLIT} {when_clauses} END) AS split_auc"
    )


def _evaluate_and_save_logistic(
    model: LinearModel, split_df: DataFrame, output: JobOutput, name: str
) -> DataFrame:
    scores = _evaluate_and_save(
        model, split_df, output, name, n_features=len(model.numbers) + len(model.texts)
    )
    test_scores = held_out_rows(scores)
    reports = {
        f"{name}_confusion_matrix": thresholds.confusion_matrix(
            test_scores, [50], inclusive=False
        ),
        f"{name}_classification_report": thresholds.classification_report(
            test_scores, inclusive=False
        ),
    }
    output.report(**reports)
    predictions = thresholds.classify(scores, inclusive=False)
    return predictions.select(KEY, LABEL, SPLIT, PROBABILITY, "predicted", "split_auc")


def _evaluate_and_save_boosted(
    model: BoostedModel, split_df: DataFrame, output: JobOutput, name: str
) -> DataFrame:
    run_metadata = {
        "settings": asdict(model.settings),
        "n_features": len(model.features),
        "best_round": model.best_round,
    }
    scores, _ = run_concurrently(
        output.spark,
        lambda: _evaluate_and_save(model, split_df, output, name, **run_metadata),
        lambda: output.report(
            **{
                f"{name}_top_gain": _compute_gain_importance(
                    output.spark, model
                ).filter("gain_rank <= 20")
            }
        ),
    )
    return scores.selectExpr(
        KEY, LABEL, SPLIT, PROBABILITY, f"{model.best_round} AS best_round", "split_auc"
    )


def _compute_gain_importance(spark: SparkSession, model: BoostedModel) -> DataFrame:
    importance_df = importance.tree_importance(model.ensemble.to_table(spark)).drop(
        "model_name"
    )
    return importance.cumulative_importance(
        importance.for_features(importance_df, model.features)
    )


def train_logistic_baseline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Train the baseline logistic model on application columns only, and score every applicant.

    Saves ``models/baseline``, and reports the confusion matrix and per-class metrics on the test set.
    """
    split_df = _validate_and_split(load(spark, data_dir, "application_train"))
    return _evaluate_and_save_logistic(
        fit_logistic_baseline(split_df, exclude),
        split_df,
        JobOutput(spark, out_dir),
        "baseline",
    )


def train_logistic_balanced(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exclude: Sequence[str] = (),
    features_dir: str | None = None,
) -> DataFrame:
    """Train a class-balanced logistic model on the feature table, and score every applicant.

    Saves ``models/balanced`` with its fill values and categories, and reports per-class metrics on the test set.
    """
    split_df = _split_features(spark, data_dir, features_dir)
    model = fit_logistic_balanced(training_rows(split_df), exclude)
    return _evaluate_and_save_logistic(
        model, split_df, JobOutput(spark, out_dir), "balanced"
    )


def logistic_coefficient_ranking(
    spark: SparkSession,
    data_dir: str,
    exclude: Sequence[str] = (),
    features_dir: str | None = None,
) -> DataFrame:
    """Rank the balanced logistic model's terms by the change in log-odds per unit of the unscaled term."""
    model = fit_logistic_balanced(
        training_rows(_split_features(spark, data_dir, features_dir)), exclude
    )
    return model.coefficient_ranking(spark).selectExpr(
        "*", "coefficient_rank <= 15 AS in_top_15"
    )


def train_boosted_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exclude: Sequence[str] = (),
    settings: BoostSettings = PRESETS["main"],
    features_dir: str | None = None,
) -> DataFrame:
    """Train the main boosted model with early stopping, score every applicant and compare with the baseline.

    Saves ``models/boosted``, which can be used as any job's ``model_dir``, and reports the run metadata
    and the top 20 features by gain.
    """
    output = JobOutput(spark, out_dir)
    split_df = _split_features(spark, data_dir, features_dir)
    model, encoder = run_concurrently(
        spark,
        lambda: _fit_boosted_on_split(split_df, settings, exclude),
        lambda: RequestEncoder.fit(split_df),
    )
    scores = _evaluate_and_save_boosted(model, split_df, output, "boosted")
    save_request_encoder(spark, encoder, output.path("models/boosted"))
    return scores.selectExpr("*", f"split_auc - {literal(BASELINE_AUC)} AS auc_lift")


def train_boosted_weighted(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exclude: Sequence[str] = (),
    settings: BoostSettings = PRESETS["deep"],
    features_dir: str | None = None,
) -> DataFrame:
    """Train a deeper model on numeric features, upweighting defaulted loans to improve recall.

    Saves ``models/weighted``.
    """
    split_df = _split_features(spark, data_dir, features_dir)
    return _evaluate_and_save_boosted(
        _fit_boosted_on_split(split_df, settings, exclude, "weighted"),
        split_df,
        JobOutput(spark, out_dir),
        "weighted",
    )


def evaluate_boosted_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exclude: Sequence[str] = (),
    settings: BoostSettings = PRESETS["main"],
    features_dir: str | None = None,
) -> DataFrame:
    """Train the main boosted model and evaluate its ROC-AUC, error types and business cost on the test set.

    Reports the ROC curve and its operating points, per-class metrics, the threshold sweep, the cost
    curve and an error profile. Costs use the average loan amount across all applicants.
    """
    output = JobOutput(spark, out_dir)
    split_df = _split_features(spark, data_dir, features_dir)
    profile_cols = [name for name in PROFILE_COLUMNS if name in split_df.columns]
    scores = _score(
        _fit_boosted_on_split(split_df, settings, exclude), split_df, profile_cols
    )
    predictions = output.save("evaluated_scores", thresholds.prediction_types(scores))
    test_scores = held_out_rows(predictions)

    def report_roc_curve() -> None:
        curve = output.save("reports/roc_curve", ranking.roc_curve(test_scores))
        output.report(roc_points=ranking.nearest_roc_points(curve))

    def find_min_cost_threshold() -> Row:
        avg_loan_amount = (
            predictions.selectExpr("avg(amt_credit)").first()[0]
            if "amt_credit" in profile_cols
            else None
        )
        costs = output.save(
            "reports/cost_curve",
            thresholds.cost_curve(test_scores, literal(avg_loan_amount)),
        )
        return thresholds.optimal_threshold(costs).first()

    report_errors = partial(
        output.report,
        classification_report=thresholds.classification_report(test_scores),
        threshold_sweep=thresholds.threshold_sweep(test_scores),
        error_profile=thresholds.error_profile(test_scores, profile_cols),
    )
    test_metrics, best_threshold, *_ = run_concurrently(
        spark,
        ranking.roc_auc(test_scores).first,
        find_min_cost_threshold,
        report_roc_curve,
        report_errors,
    )
    return predictions.drop(*profile_cols).selectExpr(
        "*",
        f"double({literal(test_metrics.auc)}) AS test_auc",
        f"{best_threshold.threshold_pct} AS best_threshold_pct",
        f"double({literal(best_threshold.total_cost_millions)}) AS best_cost_millions",
    )


def feature_importance_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exclude: Sequence[str] = (),
    settings: BoostSettings = PRESETS["importance"],
    features_dir: str | None = None,
) -> DataFrame:
    """Train a boosted model without subsampling, and rank all features by gain (loss reduction from their splits).

    Reports the top 20 by gain and by split count, how many features cover 90% and 95% of the total gain,
    and each feature family's share of it.
    """
    output = JobOutput(spark, out_dir)
    model = _fit_boosted_on_split(
        _split_features(spark, data_dir, features_dir), settings, exclude
    )
    gains = output.save("feature_gains", _compute_gain_importance(spark, model))
    output.report(
        top_by_gain=gains.filter("gain_rank <= 20"),
        top_by_splits=gains.filter("split_rank <= 20"),
        gain_coverage=importance.features_for_coverage(gains)
        .select("n_for_90", "n_for_95")
        .distinct(),
        gain_by_family=importance.importance_by_family(gains),
    )
    family_expr = f"{feature_family('feature')} AS family"
    return gains.selectExpr(
        "feature",
        family_expr,
        "gain",
        "n_splits",
        "gain_rank",
        "gain_pct",
        "cumulative_pct",
    )


def compare_trained_models(
    spark: SparkSession,
    data_dir: str,
    exclude: Sequence[str] = (),
    settings: BoostSettings = PRESETS["main"],
    features_dir: str | None = None,
) -> DataFrame:
    """Train baseline, balanced and boosted models on one split to measure lift from history features and boosting."""
    # The split depends only on keys and labels, so both tables get the same train/test assignment.
    applications_df, features_df = run_concurrently(
        spark,
        lambda: _validate_and_split(load(spark, data_dir, "application_train")),
        lambda: _split_features(spark, data_dir, features_dir),
    )
    baseline, balanced, boosted = run_concurrently(
        spark,
        lambda: fit_logistic_baseline(applications_df, exclude),
        lambda: fit_logistic_balanced(training_rows(features_df), exclude),
        lambda: _fit_boosted_on_split(features_df, settings, exclude),
    )
    candidates = {
        "baseline": (baseline, applications_df),
        "balanced": (balanced, features_df),
        "boosted": (boosted, features_df),
    }
    scores = union_with_source_name(
        {name: _score(model, table) for name, (model, table) in candidates.items()},
        "model_name",
    )
    metadata_rows = [
        (
            name,
            len(feature_columns(table, exclude)),
            boosted.best_round if model is boosted else None,
        )
        for name, (model, table) in candidates.items()
    ]
    metadata_df = create_local_dataframe(
        spark, metadata_rows, "model_name STRING, n_features INT, best_round INT"
    )
    return metadata_df.join(
        ranking.model_report(scores, "baseline"), "model_name"
    ).selectExpr(
        "model_name",
        "n_features",
        "n_train",
        "n_test",
        "train_auc",
        "test_auc",
        "best_round",
        "auc_lift",
        "auc_lift_pct",
        f"coalesce(test_auc >= {literal(GOAL_AUC)}, false) AS meets_goal",
    )


def prune_and_retrain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exclude: Sequence[str] = (),
    deep: BoostSettings = PRESETS["deep"],
    shallow: BoostSettings = PRESETS["shallow"],
    features_dir: str | None = None,
) -> DataFrame:
    """Drop a weighted model's least important 30% of numeric features, and train two models on the rest.

    Saves ``models/deep`` and ``models/shallow``, the selected feature names in ``kept_features``, and each model's
    attributions for the same sample of applicants. Returns the pruning results with all three test ROC-AUCs.
    """
    output = JobOutput(spark, out_dir)
    split_df = _split_features(spark, data_dir, features_dir)
    initial_model, training_sample, attribution_sample = run_concurrently(
        spark,
        lambda: _fit_boosted_on_split(split_df, deep, exclude, "initial"),
        lambda: sample_rows(training_rows(split_df)),
        lambda: sample_rows(split_df),
    )
    importance_df = attribution_importance(
        initial_model.ensemble.explain(training_sample, keep=[])
    ).drop("n_rows")
    pruning_df = importance.prune_by_importance(
        importance.for_features(importance_df, initial_model.features)
    )
    pruning_df = output.save("feature_pruning", pruning_df)
    selected_features = importance.kept_features(pruning_df, initial_model.features)
    output.save_list("kept_features", "feature", selected_features)

    def compute_test_auc_literal(model: BoostedModel) -> str:
        return f"double({literal(_auc(model, held_out_rows(split_df)))})"

    def retrain(name: str, settings: BoostSettings) -> str:
        dropped_features = feature_columns(split_df, exclude=selected_features)
        model = _save_and_reload(
            _fit_boosted_on_split(
                split_df, settings, dropped_features, name, alongside_others=True
            ),
            output,
            name,
        )
        output.save(
            f"{name}_attributions",
            model.ensemble.explain(attribution_sample).wide([KEY], selected_features),
        )
        return f"{compute_test_auc_literal(model)} AS auc_{name}"

    auc_exprs = run_concurrently(
        spark,
        lambda: f"{compute_test_auc_literal(initial_model)} AS auc_initial",
        lambda: retrain("deep", deep),
        lambda: retrain("shallow", shallow),
    )
    return pruning_df.selectExpr("feature", "mean_abs_attribution", "kept", *auc_exprs)


def tune_boosted_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exclude: Sequence[str] = (),
    settings: BoostSettings = PRESETS["main"],
    depths: Sequence[int] = (5, 6),
    rate_pcts: Sequence[int] = (5, 10),
    features_dir: str | None = None,
) -> DataFrame:
    """Grid-search tree depth and learning rate, evaluating only the best model on the test set.

    Holds out 20% of the training rows as a validation set for early stopping and model selection; ties go to
    the lower depth, then the lower learning rate. Saves the best model with its settings as ``models/tuned``.
    """
    output = JobOutput(spark, out_dir)
    split_df = _split_features(spark, data_dir, features_dir)
    inner_split_df = stratified_split(training_rows(split_df).drop(SPLIT))
    subsets = train_df, validation_df, test_df = (
        training_rows(inner_split_df),
        held_out_rows(inner_split_df),
        held_out_rows(split_df),
    )

    def run_trial(depth: int, rate_pct: int) -> tuple[BoostedModel, float | None]:
        trial_settings = replace(
            settings, max_depth=depth, learning_rate=rate_pct / 100
        )
        model = fit_boosted(
            train_df,
            validation_df,
            trial_settings,
            exclude,
            "tuned",
            alongside_others=True,
        )
        return model, _auc(model, validation_df)

    param_grid = sorted(set(product(depths, rate_pcts)))
    encoder, row_counts, *trials = run_concurrently(
        spark,
        lambda: RequestEncoder.fit(split_df),
        lambda: [subset.count() for subset in subsets],
        *(partial(run_trial, *params) for params in param_grid),
    )
    best_model, _ = max(trials, key=lambda trial: trial[1] or 0.0)
    test_auc = _auc(_save_and_reload(best_model, output, "tuned"), test_df)
    save_request_encoder(spark, encoder, output.path("models/tuned"))
    report_rows = (
        (
            *params,
            *row_counts,
            model.best_round,
            auc,
            model is best_model,
            test_auc if model is best_model else None,
        )
        for params, (model, auc) in zip(param_grid, trials, strict=True)
    )
    return create_local_dataframe(spark, report_rows, _TUNING_REPORT_SCHEMA)
