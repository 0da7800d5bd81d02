import math

import pytest

from creditloom import runtime
from creditloom.catalog import JOBS
from creditloom.operators import cleaning, encoding, sampling
from creditloom.operators.categories import (
    build_category_vocabulary,
    collect_model_categories,
)
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def gappy(table):
    return table(
        "sk_id_curr INT, n BIGINT, t STRING, at_limit DOUBLE, sparse DOUBLE",
        (1, 1, "b", 1.0, 1.0),
        (2, 2, "a", 5.0, 1.0),
        (3, 3, "b", 9.0, math.inf),
        (4, 4, "a", math.nan, None),
        (5, None, None, None, None),
    )


def test_cleaning_keeps_column_at_missing_threshold_and_breaks_mode_ties_by_sort_order(
    spark, gappy
):
    model = cleaning.CleaningModel.fit(gappy)
    assert model == cleaning.CleaningModel(
        ["sparse"], {"n": 2.5, "t": "a", "at_limit": 5.0}
    )
    cleaned = model.apply(gappy)
    assert collect_sorted_rows(cleaned)[3:] == [(4, 4, "a", 5), (5, 2.5, "a", 5)]
    assert collect_sorted_rows(
        cleaning.CleaningModel.fit(cleaned).apply(cleaned)
    ) == collect_sorted_rows(cleaned)
    assert collect_sorted_rows(model.report(spark))[2:] == [
        ("sparse", None, None, True),
        ("t", None, "a", False),
    ]


def test_individual_cleaning_steps(gappy):
    assert cleaning.find_sparse_columns(gappy, 20) == ["at_limit", "sparse"]
    assert collect_sorted_rows(cleaning.impute_median(gappy))[-1] == (
        5,
        2.5,
        None,
        5,
        1,
    )
    assert collect_sorted_rows(cleaning.impute_mode(gappy))[-1] == (
        5,
        None,
        "a",
        None,
        None,
    )
    assert collect_sorted_rows(cleaning.impute_constant(gappy))[-1] == (
        5,
        None,
        "Missing",
        None,
        None,
    )


def test_label_encoding_does_not_broadcast_large_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 100_000)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = session.range(30_000).selectExpr(
        "greatest(id - 10000, 0) AS place", "lpad(place, 6, '0') AS employer"
    )
    encoded = encoding.label_encode(
        df, build_category_vocabulary(df, ["employer"]), ["employer"]
    )
    assert collect_sorted_rows(
        encoded.selectExpr("count(*)", "count_if(employer = place)")
    ) == [(30_000, 30_000)]
    assert "Broadcast" not in get_physical_plan(encoded)


def test_one_hot_encodes_unknown_and_null_categories_as_zeros(table, gappy):
    encoded = encoding.one_hot_encode(
        table("id INT, t STRING", (1, "b"), (2, "B"), (3, None)),
        collect_model_categories(gappy, ["t"]),
    )
    assert encoded.columns == ["id", "t_a", "t_b"]
    assert collect_sorted_rows(encoded) == [(1, 0, 1), (2, 0, 0), (3, 0, 0)]


@pytest.mark.parametrize("n_categories", [3, 1000])
def test_map_categories_gives_same_result_with_lookup_and_join(table, n_categories):
    df = table("id INT, t STRING", (1, "c2"), (2, "C2"), (3, None))
    mapped = encoding.map_categories(
        df, {"t": {f"c{i}": i / 4 for i in range(n_categories)}}
    )
    assert collect_sorted_rows(mapped) == [(1, 0.5), (2, None), (3, None)]


def test_approx_median_imputation_preserves_bigint_precision(spark, table, tmp_path):
    records = (1, 0, 2**53 + 1), (2, 0, 4), (3, 1, 3), (4, 1, None)
    applications = table("sk_id_curr BIGINT, target INT, n BIGINT", *records)
    applications.write.parquet(str(tmp_path / "application_train.parquet"))
    JOBS["approx_median_imputation"](spark, str(tmp_path), str(tmp_path / "out"))
    assert [
        n
        for *_, n in collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "out/filled_applications"))
        )
    ] == [2**53 + 1, 4, 3, 4]


def test_scaler_uses_population_stddev_of_training_rows(table):
    schema = "x INT, same DOUBLE, none DOUBLE"
    scaler = encoding.ScalerModel.fit(
        table(schema, (1, 0.1, None), (3, 0.1, None)), ["x", "same", "none"]
    )
    assert collect_sorted_rows(
        scaler.apply(table(schema, (1, 0.1, 5.0), (7, 2.1, 5.0)))
    ) == [(-1, 0, None), (5, 2, None)]


@pytest.mark.parametrize(
    ("n_repaid", "n_defaults", "in_test"),
    [
        (9203, 800, [(0, 1841), (1, 160)]),
        (14, 1, [(0, 3)]),
        (0, 1, [(1, 1)]),
        (0, 0, []),
    ],
)
def test_stratified_split_has_exact_sizes(spark, n_repaid, n_defaults, in_test):
    df = spark.range(n_repaid + n_defaults).selectExpr(
        "id - 5 AS sk_id_curr", f"int(id < {n_defaults}) AS target"
    )
    split = sampling.stratified_split(df)
    assert (
        collect_sorted_rows(sampling.held_out_rows(split).groupBy("target").count())
        == in_test
    )
    assert sampling.training_rows(split).count() == n_repaid + n_defaults - sum(
        n for _, n in in_test
    )


def test_stratified_split_depends_only_on_keys_labels_and_seed(spark, monkeypatch):
    df = spark.range(20_000).selectExpr(
        "id AS sk_id_curr", "int(id % 12 = 0) AS target"
    )

    def collect_test_keys(input_df, **options):
        return {
            row.sk_id_curr
            for row in sampling.held_out_rows(
                sampling.stratified_split(input_df, **options)
            ).collect()
        }

    baseline_keys = collect_test_keys(df)
    assert sum(key < 10_000 for key in baseline_keys) == pytest.approx(2000, rel=0.06)
    assert len(baseline_keys & collect_test_keys(df, seed=1)) == pytest.approx(
        800, rel=0.15
    )
    monkeypatch.setattr(sampling, "SMALL_RANGE", 21)
    monkeypatch.setattr(sampling, "BITS_PER_SCAN", 4)
    assert (
        collect_test_keys(df.repartition(7).sortWithinPartitions("target"))
        == baseline_keys
    )


def test_sample_selects_rows_with_lowest_key_hashes(spark):
    df = spark.range(20_000).selectExpr("id AS sk_id_curr", "0 AS target")
    sorted_by_hash = df.selectExpr(
        "*", "xxhash64(42, 'sample', sk_id_curr) AS ticket"
    ).orderBy("ticket")
    assert collect_sorted_rows(
        sampling.sample_rows(df.repartition(3))
    ) == collect_sorted_rows(sorted_by_hash.limit(5000).drop("ticket"))
    assert sampling.sample_rows(df.where("sk_id_curr < 9")).count() == 9
    n_test_rows = sampling.held_out_rows(
        sampling.sample_rows(sampling.stratified_split(df))
    ).count()
    assert n_test_rows == pytest.approx(1000, rel=0.1)


def test_split_and_sample_jobs_preserve_default_rate(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    split = JOBS["stratified_split"](spark, data_dir).toPandas()
    sample = JOBS["sample_applicants"](spark, data_dir).toPandas()
    test_set = split[split.split_name == "test"]
    assert (len(test_set), sample.sk_id_curr.nunique(), len(sample)) == (
        math.ceil(len(split) / 5),
        5000,
        5000,
    )
    assert test_set.target.mean() == pytest.approx(
        split.target.mean(), abs=1 / len(test_set)
    )
    assert sample.target.mean() == pytest.approx(split.target.mean(), abs=0.02)
