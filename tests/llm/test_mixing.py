import random
from collections import Counter

import pytest

from creditloom.llm.mixing import (
    MixConfig,
    expand_plan_to_rows,
    plan_mix,
    apply_mix_plan,
)
from tests.llm.corpora import DOCUMENT_SCHEMA, count_row_occurrences
from tests.support import collect_sorted_rows

RECIPE = MixConfig((3, 1, 2), budget=1.5)


def reference_targets(sizes, weights, budget):
    """Compute per-source targets, redistributing the excess until none exceeds twice its source's size."""
    capped = set()
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(
            2 * sizes[name] for name in capped
        )
        uncapped_weight = sum(
            weight for name, weight in weights.items() if name not in capped
        )
        targets = {
            name: (
                2 * sizes[name]
                if name in capped
                else remaining_budget * weights[name] / uncapped_weight
            )
            for name in sizes
        }
        if not (
            over_cap := {name for name in sizes if targets[name] > 2 * sizes[name]}
        ):
            return targets
        capped |= over_cap


def test_each_source_meets_capped_target_within_half_max_document_size(table):
    rng = random.Random(1)
    names = ["B", "a", "a1", "é", "￮", "𝔘", None]
    sources = rng.choices(names, [30, 1, 9, 2, 12, 5, 7], k=1500)
    records = [
        (doc_id, "w\v" * rng.randint(1, 80), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    plan = plan_mix(table(DOCUMENT_SCHEMA, *records), RECIPE, fan_in=12)

    sizes = Counter()
    sampled_sizes = Counter()
    targets = {}
    for _, text, _, source in records:
        sizes[source] += len(text.split())
    for row in plan.collect():
        sampled_sizes[row.source] += row.copies * row["size"]
        targets[row.source] = row.target
        assert abs(row.copies - row.target / row.source_size) < 1
    assert targets == pytest.approx(
        reference_targets(sizes, dict(zip(names, [3, 1, 2] * 3)), 1.5)
    )
    assert all(abs(sampled_sizes[name] - targets[name]) <= 40 for name in names)
    assert collect_sorted_rows(
        plan_mix(
            table(DOCUMENT_SCHEMA, *records[::-1]).repartition(3), RECIPE, fan_in=12
        )
    ) == collect_sorted_rows(plan)


def test_sampling_rate_is_independent_of_document_length(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat('w ', 1 + id % 2 * 49) AS text", "'s' AS source"
    )
    plan = plan_mix(docs, MixConfig({"s": 1}, budget=0.3))
    assert dict(plan.groupBy("size").avg("copies").collect()) == pytest.approx(
        {1: 0.3, 50: 0.3}, abs=0.015
    )


def test_distributes_copies_across_duplicate_rows_and_excludes_unlisted_sources(spark):
    docs = spark.range(10_000).selectExpr(
        "1 AS doc_id", "'a b' AS text", "IF(id < 9000, NULL, 'other') AS source"
    )
    plan = plan_mix(docs, MixConfig({None: 1}, budget=1.2))
    counts = expand_plan_to_rows(plan).groupBy("source", "copies").count()
    assert collect_sorted_rows(counts) == [
        (None, 1, 6000),
        (None, 2, 3000),
        ("other", 0, 1000),
    ]
    assert collect_sorted_rows(
        apply_mix_plan(docs, plan).groupBy(*docs.columns).count()
    ) == [(1, "a b", None, 12_000)]


def test_mix_preserves_edge_case_rows_and_drops_blank_documents(odd_documents):
    plan = plan_mix(odd_documents, MixConfig((1,), budget=5))
    assert expand_plan_to_rows(plan).count() == odd_documents.count()
    non_blank_docs = odd_documents.filter("length(text) > 3")
    assert count_row_occurrences(
        apply_mix_plan(odd_documents, plan)
    ) == count_row_occurrences(non_blank_docs) + count_row_occurrences(non_blank_docs)


def test_empty_corpus_returns_empty_mix(documents):
    assert apply_mix_plan(documents(), plan_mix(documents(), RECIPE)).count() == 0
    with pytest.raises(ValueError):
        MixConfig((1, -1))
