"""Test physical plans, simulating tables that are too large to broadcast."""

import re
import shutil

import pytest

from creditloom.catalog import JOBS
from creditloom.operators import history, ordering, ranking
from creditloom.plans import inputs
from creditloom.sources.tables import load, spread
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def large(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return session


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def test_rollup_with_pivots_shuffles_once_after_partial_aggregation(large, tiny_dir):
    features = history.previous_application_features(
        load(large, tiny_dir, "previous_application")
    )
    assert count_shuffles(features) == 1
    assert re.search(
        r"Exchange hashpartitioning\(sk_id_curr.*\n.*HashAggregate.*partial_",
        get_physical_plan(features),
    )


def test_feature_joins_reuse_rollup_partitioning(large, tiny_dir):
    features = inputs.get_feature_table(large, tiny_dir)
    n_tables, n_distinct_counts = 6, 2
    assert count_shuffles(features) == n_tables + n_distinct_counts
    assert not re.search(
        "Broadcast|Cartesian|Python|Arrow|SinglePartition", get_physical_plan(features)
    )


def test_exact_auc_shuffles_scores_twice_and_auc_bounds_shuffle_only_bins(large):
    scored = large.range(100).selectExpr(
        "int(id % 2) AS target", "sin(id) AS probability"
    )
    downstream_plan, _, upstream_plan = get_physical_plan(
        ranking.roc_auc(scored)
    ).partition("MapInArrow")
    assert re.findall(r"Exchange (\w+)", upstream_plan) == [
        "rangepartitioning",
        "hashpartitioning",
    ]
    assert re.findall(r"Exchange (\w+)", downstream_plan) == ["SinglePartition"]
    bounds_plan = get_physical_plan(ranking.roc_auc_bounds(scored, score="probability"))
    assert re.findall(r"Exchange (\w+(?:\(bin)?)", bounds_plan) == [
        "SinglePartition",
        "hashpartitioning(bin",
    ]


def test_report_scans_use_column_pruning_and_predicate_pushdown(large, tiny_dir):
    plan = get_physical_plan(JOBS["default_and_debt_by_income"](large, tiny_dir))
    assert sorted(
        re.findall(r"(\w+):", columns)
        for columns in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ) == [
        ["sk_id_curr", "sk_id_bureau", "amt_credit_sum", "amt_credit_sum_debt"],
        ["sk_id_curr", "target", "name_income_type"],
    ]
    assert "PushedFilters: [IsNotNull(name_income_type)]" in plan


@pytest.mark.parametrize(
    "job",
    [
        "stratified_split",
        "sample_applicants",
        "class_weights",
        "label_encode_applications",
        "standardize_applications",
    ],
)
def test_preparation_jobs_do_not_shuffle_applicants(large, tiny_dir, job):
    assert count_shuffles(JOBS[job](large, tiny_dir)) == 0


def test_spread_repartitions_only_large_tables_with_too_few_files(
    spark, data_root, tiny_dir, tmp_path
):
    data_dir = tmp_path / "with space, 100%"
    data_dir.mkdir()
    shutil.copy(data_root / "sf0.1/application_train.parquet", data_dir)
    single_file_df = load(spark, str(data_dir), "application_train")
    n_cores = spark.sparkContext.defaultParallelism
    single_file_df.repartition(n_cores).write.parquet(
        str(tmp_path / "application_train.parquet")
    )
    assert count_shuffles(spread(single_file_df)) == (n_cores > 1)
    assert count_shuffles(spread(load(spark, str(tmp_path), "application_train"))) == 0
    assert count_shuffles(spread(load(spark, tiny_dir, "application_train"))) == 0


def test_range_partitioning_balances_skewed_group_with_clustered_scores(spark):
    df = spark.range(40_000).selectExpr(
        "IF(id < 38000, 'hot', 'cold') AS g", "0.5 + id * 1e-13 AS score"
    )
    sizes = [
        n
        for _, n in collect_sorted_rows(
            ordering.add_range_partition_id(df, ["g", "score"])
            .groupBy(ordering.RANGE_PARTITION_ID)
            .count()
        )
    ]
    assert len(sizes) == 8 and max(sizes) < 10_000
