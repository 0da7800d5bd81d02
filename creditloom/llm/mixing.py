"""Mix sources to target weights with pivotal sampling (Deville and Tillé, 1998), using built-in SQL functions.

If a source must supply 1.3 times its word count, each document gets one copy and a 30% probability of a
second. Independent sampling would hit the target only in expectation. Instead, documents are paired and
their size-weighted probability mass is transferred until one of them is rounded. This dependent rounding
preserves both each document's inclusion probability and the source's total. The unresolved document moves
on to the next pair in a tree reduction with about ``fan_in`` documents per node, so a source of any size
is distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from creditloom.llm.rows import (
    column,
    deduplicate_by_key,
    pack_rows,
    replicate_rows,
    row_key,
    uniform,
    unpack_rows,
)
from creditloom.operators.ordering import add_row_numbers, add_running_totals
from creditloom.runtime import broadcast_if_small, create_local_dataframe, materialize

_SOURCE_COLUMNS = ["source", "source_size", "target"]
_ENTRY_COLUMNS = ["key", "size", "n_rows", "copies", "mass"]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix.

    ``weights`` is either a mapping from source to weight (unlisted sources are excluded) or a sequence
    cycled over the sources in code point order, nulls last. The target size is ``budget`` times the
    corpus word count. No document is used more than ``max_epochs`` times; any resulting shortfall in
    a source is redistributed among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "A recipe needs weights, no negative weight or budget, and at least one epoch."
            )


def word_count(text_column: str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(
        regexp_count(column(text_column), lit(r"[^\x20\x09-\x0D]+")), lit(0)
    ).cast("long")


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    fan_in: int = 128,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix, without shuffling the text.

    Duplicate rows are grouped into one entry: ``key`` identifies them and contains their ``id``, ``n_rows``
    counts them, and ``copies`` is their total. Each entry also has its ``size`` in words, its ``source``,
    and that source's ``source_size`` and ``target``. Null is treated as a regular source.

    The last unresolved document of each source is rounded to the nearest copy count, so a source misses its
    target by at most half a document. Null and blank texts add no words and get no copies. Sampling is
    based on row hashes, so the result is deterministic and independent of partitioning.
    """
    if fan_in < 2:
        raise ValueError("A node of the tree needs at least two children.")
    doc_sizes = docs.select(
        row_key(docs, id_column).alias("key"),
        struct(column(source_column).cast("string").alias("name")).alias("source"),
        word_count(text_column).alias("size"),
    )
    entries = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("n_rows")),
        "mix-entries",
    )
    totals = F.sum(col("size") * col("n_rows")).alias("source_size"), count("*").alias(
        "n_entries"
    )
    sources = materialize(
        _with_source_weights(entries.groupBy("source").agg(*totals), config.weights),
        "mix-sources",
    )
    n_words, max_entries = (
        value or 0
        for value in sources.agg(F.sum("source_size"), F.max("n_entries")).first()
    )
    targets = _with_targets(sources, config.budget * n_words, config.max_epochs)

    expected_copies = expr("IF(size > 0, target / source_size * n_rows, 0)")
    leaf_id = pmod(xxhash64("key.content", lit(config.seed)), "n_entries")
    allocations = entries.join(broadcast_if_small(targets), "source").withColumns(
        {
            "copies": floor(expected_copies),
            "mass": (expected_copies - floor(expected_copies)) * col("size"),
            "node": leaf_id,
        }
    )
    rounded = _apply_pivotal_sampling(
        allocations.select(*_SOURCE_COLUMNS, "node", *_ENTRY_COLUMNS),
        max_entries,
        fan_in,
        config.seed,
    )
    return materialize(rounded.withColumn("source", col("source.name")), "mix-plan")


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [({"name": name}, float(weight)) for name, weight in weights.items()]
        weight_lookup = create_local_dataframe(
            sources.sparkSession, rows, "source STRUCT<name: STRING>, weight DOUBLE"
        )
        return sources.join(weight_lookup, "source", "left").fillna(0.0, "weight")
    with_sort_keys = sources.selectExpr(
        "*", "source.name IS NULL AS unnamed", "source.name AS name"
    )
    ranked = add_row_numbers(with_sort_keys, "place", ["unnamed", "name"], start=0)
    weight_array = array(*(lit(float(weight)) for weight in weights))
    return ranked.select(
        *sources.columns,
        weight_array[(col("place") % len(weights)).cast("int")].alias("weight"),
    )


def _with_targets(sources: DataFrame, n_words: float, max_epochs: int) -> DataFrame:
    """Allocate the word budget by weight, up to each source's cap (water-filling).

    Sources saturate in order of cap / weight. For each source, assuming that all earlier ones are saturated
    gives a rate of words per unit weight for the rest. The maximum of these rates is the correct one.
    """
    capped = sources.withColumn("cap", col("source_size") * max_epochs)
    active_sources = capped.filter("weight > 0").selectExpr(
        "source", "weight", "cap", "cap / weight AS full_at"
    )
    cumulative = add_running_totals(
        active_sources, ["cap", "weight"], ["full_at", "source"]
    )
    remaining_words = lit(float(n_words)) - (col("running_cap") - col("cap"))
    rate = (
        cumulative.agg(
            F.max(remaining_words / expr("total_weight - running_weight + weight"))
        ).first()[0]
        or 0.0
    )
    return capped.withColumn(
        "target", least(col("cap").cast("double"), col("weight") * rate)
    )


def _apply_pivotal_sampling(
    entries: DataFrame, max_entries: int, fan_in: int, seed: int
) -> DataFrame:
    """Round each entry's ``mass`` (its size times the probability of an extra copy) to zero or one extra copy."""
    resolved, level = [], 0
    while fan_in**level < max_entries:
        resolved.append(entries.filter("mass = 0"))
        random_draw = uniform(col("key.content"), lit(seed), lit(level))
        candidate = struct(
            col("key.content").alias("turn"), *_ENTRY_COLUMNS, random_draw.alias("coin")
        )
        parent = expr(f"node DIV {fan_in}").alias("node")
        nodes = entries.filter("mass > 0").groupBy(*_SOURCE_COLUMNS, parent)
        candidates = nodes.agg(sort_array(collect_list(candidate)).alias("players"))
        entries = candidates.select(
            *_SOURCE_COLUMNS, "node", inline(_reduce_pivotal_candidates(col("players")))
        ).drop("turn", "coin")
        level += 1
    final_level = entries.withColumn("copies", expr("copies + int(2 * mass > size)"))
    return reduce(DataFrame.unionByName, resolved, final_level).drop("node", "mass")


def _reduce_pivotal_candidates(candidates: Column) -> Column:
    """Apply the pivotal step to a node's candidates in order, leaving at most one with nonzero mass."""
    initial_state = struct(
        candidates[0].alias("holder"), F.slice(candidates, 1, 0).alias("settled")
    )
    remaining = F.slice(candidates, 2, size(candidates))
    return aggregate(
        remaining,
        initial_state,
        _pivotal_step,
        lambda game: array_append(game.settled, game.holder),
    )


def _pivotal_step(game: Column, challenger: Column) -> Column:
    """Randomly transfer mass between two candidates to resolve one, preserving both expected values.

    ``game`` is the accumulator, holding the current pivot and the resolved entries. ``challenger`` is
    the next candidate.
    """
    pivot = game.holder
    total_mass = pivot.mass + challenger.mass

    def build_state(
        resolved: Column, next_pivot: Column, remaining_mass: Column
    ) -> Column:
        all_resolved = array_append(game.settled, resolved.withField("mass", lit(0.0)))
        return struct(
            next_pivot.withField("mass", remaining_mass).alias("holder"),
            all_resolved.alias("settled"),
        )

    def transfer_mass(receiver: Column, donor: Column) -> Column:
        rounded_up = build_state(
            receiver.withField("copies", receiver.copies + 1),
            donor,
            total_mass - receiver["size"],
        )
        return when(total_mass >= receiver["size"], rounded_up).otherwise(
            build_state(donor, receiver, total_mass)
        )

    max_mass = least(pivot["size"], total_mass)
    min_mass = greatest(lit(0.0), total_mass - challenger["size"])
    pivot_receives = challenger.coin * (max_mass - min_mass) < pivot.mass - min_mass
    return when(pivot_receives, transfer_mass(pivot, challenger)).otherwise(
        transfer_mass(challenger, pivot)
    )


def expand_plan_to_rows(plan: DataFrame) -> DataFrame:
    """Expand a plan to one row per input row, splitting copies as evenly as possible among duplicates."""
    rows = replicate_rows(plan, "n_rows", plan.agg(F.max("n_rows")).first()[0] or 0)
    return rows.withColumn(
        "copies", expr("copies DIV n_rows + int(copy < copies % n_rows)")
    ).drop("n_rows", "copy")


def apply_mix_plan(
    docs: DataFrame, plan: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Replicate each document, unchanged, by its planned copy count. ``plan`` must be built from the same ``docs``."""
    max_rows, max_copies = (
        value or 0 for value in plan.agg(F.max("n_rows"), F.max("copies")).first()
    )
    rows = pack_rows(docs, key=row_key(docs, id_column))
    deduplicated = deduplicate_by_key(rows, "key") if max_rows > 1 else rows
    selected = deduplicated.join(
        broadcast_if_small(plan.filter("copies > 0").select("key", "copies")), "key"
    )
    return unpack_rows(replicate_rows(selected, "copies", max_copies))
