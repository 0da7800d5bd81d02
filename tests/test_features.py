import math
import shutil

import pyarrow.parquet as pq
import pytest

from creditloom.catalog import JOBS
from creditloom.errors import DataCheckError
from creditloom.operators import history
from creditloom.operators.checks import verify_no_missing_values, verify_table
from creditloom.operators.columns import numeric_features, text_columns
from creditloom.operators.joins import join_features, join_coverage
from creditloom.operators.rollup import (
    Measure,
    Rollup,
    aggregate_by_key,
    count_pivot,
    count_distinct_by_key,
    build_measures,
)
from creditloom.plans.features import jobs, stages
from creditloom.plans.features.refresh import IncrementalBureauFeatures
from creditloom.sources.schemas import HISTORY_TABLES, SCHEMAS
from creditloom.sources.tables import write_table
from creditloom.sources.tables import load
from tests.support import (
    assert_same_table,
    copy_tables,
    collect_sorted_rows,
    run_duckdb_statement,
)


def test_key_without_valid_values_has_zero_sum_and_null_mean(table):
    df = table(
        "id INT, x DOUBLE",
        (1, None),
        (1, math.nan),
        (2, 1.0),
        (2, 1.0),
        (2, math.inf),
        (None, 9.0),
    )
    measures = build_measures("x", "x", "count", "sum", "mean", "min", "max")
    assert collect_sorted_rows(aggregate_by_key(df, "id", measures)) == [
        (1, 0, 0, None, None, None),
        (2, 2, 2, 1, 1, 1),
    ]
    assert collect_sorted_rows(count_distinct_by_key(df, "id", "x")) == [(1, 0), (2, 1)]


def test_count_pivot_normalizes_categories_and_skips_nulls(table):
    df = table(
        "id INT, s STRING",
        (1, "Bad debt"),
        (1, "ÉTÉ.x"),
        (2, "été.x"),
        (2, "ÉTÉ.x"),
        (3, None),
    )
    pivot = count_pivot(df, "id", "s", "n_")
    assert pivot.columns == ["id", "n_bad_debt", "n_été.x"]
    assert collect_sorted_rows(pivot) == [(1, 1, 1), (2, 0, 2)]
    assert collect_sorted_rows(count_pivot(df.where("id = 3"), "id", "s", "n_")) == []


def test_merged_partial_aggregates_match_full_aggregation(spark, tiny_dir):
    bureau = load(spark, tiny_dir, "bureau")
    partials = [
        history.BUREAU.partial(bureau.where(f"(days_credit < -500) IS {negation} TRUE"))
        for negation in ("", "NOT")
    ]
    merged = history.BUREAU.finish(history.BUREAU.merge(partials[0].union(partials[1])))
    assert_same_table(merged, history.bureau_features(bureau))


def test_partial_aggregation_rejects_distinct_counts(table):
    with pytest.raises(ValueError, match="cannot be merged"):
        Rollup("id", [Measure("n", "distinct", "x")]).partial(table("id INT, x INT"))


def test_payment_features_treat_unknown_delay_as_not_late_and_require_installments(
    table,
):
    payment_days = (-2.0, 0.0, 5.0, math.nan)
    payments = table(
        SCHEMAS["installments_payments"],
        *((1, 7, 1, 0.0, day, None) for day in payment_days),
    )
    pos = table(SCHEMAS["pos_cash_balance"], (1, None, -1, 4, None), (2, 8, -1, 9, 9))
    features = history.payment_features(
        payments, pos, table(SCHEMAS["credit_card_balance"])
    )
    assert collect_sorted_rows(features) == [
        (1, 4, 0.25, 1, 5, 0, 0, 4, 4, None, *[None] * 5)
    ]


def test_extended_bureau_features_fill_nulls_only_in_bureau_columns(table):
    bureau = table(SCHEMAS["bureau"], (1, None, "Active", "Loan, other", *[None] * 7))
    features = history.bureau_features_extended(
        bureau, table("sk_id_curr BIGINT, income DOUBLE", (1, None), (2, 5.0))
    )
    assert "bureau_active_ratio" not in features.columns
    actual = features.select(
        "sk_id_curr",
        "income",
        "bureau_debt_max",
        "bureau_type_loan_other",
        "has_history",
    )
    assert collect_sorted_rows(actual) == [(1, None, 0, 1, True), (2, 5, 0, 0, False)]
    assert collect_sorted_rows(join_coverage(features, "has_history")) == [(2, 1, 50)]


def test_join_features_rejects_duplicate_column_names(table):
    with pytest.raises(DataCheckError, match="amount"):
        join_features(table("id INT, amount INT"), [table("id INT, amount INT")], "id")


@pytest.mark.parametrize(
    ("keys", "expected_rows"), [([1, 1], None), ([1, None], None), ([1, 2], 3)]
)
def test_verify_table_rejects_invalid_keys_or_wrong_row_count(
    table, keys, expected_rows
):
    with pytest.raises(DataCheckError):
        verify_table(
            table("id INT", *([key] for key in keys)),
            "t",
            "id",
            expected_rows=expected_rows,
        )


def test_verify_no_missing_values_rejects_nan(table):
    with pytest.raises(DataCheckError, match="in: x"):
        verify_no_missing_values(table("id INT, x DOUBLE", (1, math.nan)), "t")


def test_feature_table_matches_reference_sql(spark, tiny_dir):
    features = jobs.assemble_training_features(spark, tiny_dir)
    expected_cells = (
        run_duckdb_statement(tiny_dir, "feature_cells").sort_by("column_no").to_pylist()
    )
    assert features.columns == [
        "sk_id_curr",
        "target",
        *dict.fromkeys(cell["feature"] for cell in expected_cells),
    ]
    rows_by_id = {row.sk_id_curr: row.asDict() for row in features.collect()}
    assert len(expected_cells) == len(rows_by_id) * len(
        numeric_features(features) + text_columns(features)
    )
    for cell in expected_cells:
        assert rows_by_id[cell["id"]][cell["feature"]] == pytest.approx(
            cell["number" if cell["is_numeric"] else "text"]
        )


def test_resumed_build_reruns_only_incomplete_or_stale_stages(
    spark, tiny_dir, tmp_path
):
    data_dir = copy_tables(tiny_dir, tmp_path / "raw")
    output_dir = tmp_path / "out"
    report = jobs.resumable_feature_build(spark, data_dir, str(output_dir)).collect()
    assert [row.reused for row in report] == [True, True, False, False, False]
    for row in report:
        saved = pq.read_table(output_dir / row.stage_name)
        assert (row.n_rows, row.n_applicants, row.n_columns) == (
            saved.num_rows,
            saved.num_rows,
            saved.num_columns,
        )
        assert row.n_null_cells == sum(column.null_count for column in saved.columns)
    expected = jobs.assemble_training_features(spark, data_dir)
    assert_same_table(pq.read_table(output_dir / stages.ASSEMBLY.name), expected)

    (output_dir / stages.PREVIOUS.name / "_finished.json").unlink()
    next((output_dir / stages.PREVIOUS.name).glob("part-*")).write_bytes(b"cut short")
    pq.write_table(
        pq.read_table(f"{tiny_dir}/bureau.parquet"),
        f"{data_dir}/bureau.parquet",
        compression="none",
    )
    assert list(stages.build_features(spark, data_dir, str(output_dir)).values()) == [
        True,
        False,
        False,
        True,
        False,
    ]
    assert_same_table(pq.read_table(output_dir / stages.ASSEMBLY.name), expected)
    assert all(stages.build_features(spark, data_dir, str(output_dir)).values())


def test_stage_failing_validation_writes_no_completion_marker(
    spark, tiny_dir, tmp_path
):
    data_dir = copy_tables(
        tiny_dir,
        tmp_path / "raw",
        application_train=lambda table: table.take([0, 0, 1]),
    )
    with pytest.raises(DataCheckError):
        stages.build_features(spark, data_dir, str(tmp_path / "out"))
    assert not list(tmp_path.glob("out/*/_finished.json"))


def test_delivery_is_merged_exactly_once_across_failures_and_retries(
    spark, table, tmp_path, monkeypatch
):
    def make_delivery(*lines):
        return table(SCHEMAS["bureau_csv"], *lines)

    def read_state():
        features = IncrementalBureauFeatures(spark, str(tmp_path)).read()
        return collect_sorted_rows(
            features.select(
                "sk_id_curr",
                "bureau_credit_count",
                "bureau_credit_sum_mean",
                "change_kind",
            )
        )

    store = IncrementalBureauFeatures(spark, str(tmp_path))
    store.initialize(
        table(
            SCHEMAS["bureau"],
            *((key, 1, *[None] * 5, 10.0, *[None] * 3) for key in (1, 2)),
        )
    )
    first_batch = [
        ("a.csv", 2, "2,1,,,,,,30,,,"),
        ("a.csv", 3, "3,1,,,,,,,,,"),
        ("a.csv", 4, "cut,short"),
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store.totals, "write_batch", lambda *_: 1 / 0)
        store.merge(make_delivery(*first_batch))
    assert read_state() == [(1, 1, 10, "unchanged"), (2, 1, 10, "unchanged")]

    for _ in range(2):
        store.merge(make_delivery(*first_batch))
        assert read_state() == [
            (1, 1, 10, "unchanged"),
            (2, 2, 20, "updated"),
            (3, 1, None, "inserted"),
        ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "totals/batch-1")).select("sk_id_curr")
    ) == [(2,), (3,)]

    store.merge(make_delivery(*first_batch, ("b.csv", 2, "3,1,,,,,,6,,,")))
    assert read_state() == [
        (1, 1, 10, "unchanged"),
        (2, 2, 20, "unchanged"),
        (3, 2, 6, "updated"),
    ]
    assert collect_sorted_rows(store.rejects.read()) == [
        ("a.csv", 4, "cut,short", "wrong field count", 1)
    ]


def test_refresh_is_idempotent_across_delivery_paths(spark, table, tmp_path):
    table(SCHEMAS["bureau"]).write.parquet(str(tmp_path / "bureau.parquet"))
    for delivery_dir in ("monday", "sent again/later"):
        (tmp_path / delivery_dir).mkdir(parents=True)
        for name in ("a.csv", "b.csv"):
            (tmp_path / delivery_dir / name).write_text("header\n2,1,,,,,,30,,,\n")
    for delivery_path in (
        "monday",
        "sent again/later",
        "sent again/later/a.csv",
        "monday/*.csv",
    ):
        features = jobs.refresh_bureau_features(
            spark, str(tmp_path), str(tmp_path / "out"), str(tmp_path / delivery_path)
        )
        assert collect_sorted_rows(
            features.select("sk_id_curr", "bureau_credit_count")
        ) == [(2, 2)]


@pytest.fixture(scope="module")
def without_histories(spark, tiny_dir, tmp_path_factory):
    """Return a directory with the saved feature table, models and requests, but no application or history tables."""
    data_dir = tmp_path_factory.mktemp("saved")
    jobs.assemble_training_features(spark, tiny_dir, str(data_dir))
    for name in ("model_trees", "loan_requests"):
        shutil.copy(f"{tiny_dir}/{name}.parquet", data_dir)
    return str(data_dir)


@pytest.mark.parametrize("job", ["describe_features", "risk_band_default_rates"])
def test_job_returns_same_result_from_saved_feature_table(
    spark, tiny_dir, without_histories, job
):
    actual = JOBS[job](
        spark, without_histories, features_dir=f"{without_histories}/training_features"
    )
    assert_same_table(actual, JOBS[job](spark, tiny_dir))


def test_exports_features_as_csv_from_raw_csv_inputs(spark, tiny_dir, tmp_path):
    for name in ("application_train", *HISTORY_TABLES):
        write_table(
            spark.read.parquet(f"{tiny_dir}/{name}.parquet"),
            str(tmp_path / f"{name.upper()}.csv"),
            "csv",
        )
    summary = (
        jobs.export_features_csv(spark, str(tmp_path), str(tmp_path / "out"))
        .toPandas()
        .set_index("column_name")
    )
    expected = jobs.assemble_training_features(spark, tiny_dir).toPandas()
    numeric_pdf = expected.select_dtypes("number")
    text_pdf = expected.select_dtypes(exclude="number")
    assert (
        summary.sort_values("column_no").n_missing.to_dict()
        == expected.isna().sum().to_dict()
    )
    assert summary.mean_value.dropna().to_dict() == pytest.approx(
        numeric_pdf.mean().dropna().to_dict()
    )
    assert summary.n_categories.dropna().to_dict() == text_pdf.nunique().to_dict()
    assert list(tmp_path.glob("out/training_features_csv/part-*.csv"))
