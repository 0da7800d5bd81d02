import random

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from creditloom.llm.sharding import (
    assign_shards,
    jump_hash,
    shard_for_key,
    write_shards,
)
from tests.llm.corpora import assert_rows_preserved
from tests.support import get_physical_plan, collect_sorted_rows


def reference_jump_hash(key, n_buckets):
    bucket, next_bucket = -1, 0
    while next_bucket < n_buckets:
        bucket = next_bucket
        key = (key * 2862933555777941757 + 1) % 2**64
        next_bucket = int((bucket + 1) * (2**31 / ((key >> 33) + 1)))
    return bucket


def assert_slots_are_contiguous(sharded):
    for _, slots in sharded.select("shard", "slot").toPandas().groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_jump_hash_matches_reference_implementation(table):
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(random.Random(n).randrange(-(2**63), 2**63) for n in range(300)),
    ]
    bucket_counts = [1, 2, 24, 1000, 2**31 - 1]
    actual = table("key BIGINT", *zip(keys)).select(
        "key", *(jump_hash(col("key"), n) for n in bucket_counts)
    )
    assert collect_sorted_rows(actual) == sorted(
        (key, *(reference_jump_hash(key, n) for n in bucket_counts)) for key in keys
    )
    with pytest.raises(ValueError):
        jump_hash(lit(1), 0)


def test_adding_shard_rebalances_by_moving_keys_only_to_new_shard(spark):
    assignments = (
        spark.range(50_000)
        .select(
            shard_for_key("id", 24).alias("old"), shard_for_key("id", 25).alias("new")
        )
        .toPandas()
    )
    assert set(assignments.new[assignments.old != assignments.new]) == {24}
    assert assignments.new.value_counts().between(1800, 2200).all()


def test_hot_key_splitting_preserves_slot_assignment(spark):
    doc_id_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS doc_id"
    df = spark.range(15_000).selectExpr(doc_id_expr, "IF(id % 3 = 0, 0, id) AS x")
    baseline_df = assign_shards(df, 5)
    split_df = assign_shards(df.repartition(3), 5, crowd=100)
    assert_slots_are_contiguous(split_df)
    assert collect_sorted_rows(split_df) == collect_sorted_rows(baseline_df)
    assert "Union" in get_physical_plan(split_df) and "Union" not in get_physical_plan(
        baseline_df
    )


def test_assigns_all_edge_case_rows_without_python_udfs(odd_documents):
    sharded = assign_shards(odd_documents.withColumn("Shard", lit("stale")), 3)
    assert not any(
        keyword in get_physical_plan(sharded)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )
    assert_rows_preserved(sharded, odd_documents, "shard", "slot")
    assert_slots_are_contiguous(sharded)
    assert sharded.select("doc_id", "shard").distinct().count() == 7
    assert assign_shards(odd_documents.limit(0), 3).count() == 0


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(spark.range(500), 2, key="id"), str(tmp_path / "out"))
    slots_by_shard = [
        pd.read_parquet(tmp_path / f"out/shard={shard}").slot.tolist()
        for shard in range(2)
    ]
    assert sum(map(len, slots_by_shard)) == 500 and all(
        slots == list(range(len(slots))) for slots in slots_by_shard
    )
