"""Exact-size splits and samples, and class weights.

Rows are selected by the lowest seeded 64-bit hash of their key. Bucketing the hashes by their
leading bits finds the cutoff hash in two or three scans of the key column. Selection is then a
filter: rows are never sorted or shuffled, and their order or partitioning does not matter.
Keys must be unique; distinct integer keys never produce a hash collision.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping
from fractions import Fraction

from pyspark.sql import DataFrame

from creditloom.functions.sqltext import Scalar, literal, quote
from creditloom.names import KEY, LABEL, SPLIT
from creditloom.operators.columns import aggregate
from creditloom.runtime import collect_bounded

SEED = 42
TEST_SIZE = 0.2
SAMPLE_SIZE = 5000

BITS_PER_SCAN = 10
# A bucket with at most this many hashes is resolved to individual hashes in the next scan.
SMALL_RANGE = 4096
MAX_CLASSES = 100

ClassCounts = Mapping[Scalar, int]


def _count_hash_buckets(
    hashes: DataFrame, shift: int
) -> dict[Scalar, list[tuple[int, int]]]:
    """Return the (hash prefix, count) pairs for each class, in ascending prefix order."""
    prefixes = hashes.selectExpr("stratum", f"shiftright(ticket, {shift}) AS bits")
    counts = aggregate(prefixes, ["stratum", "bits"], "count(*) AS n")
    buckets = defaultdict(list)
    for stratum, prefix, n in collect_bounded(
        counts, MAX_CLASSES * SMALL_RANGE, "ticket ranges; use fewer classes"
    ):
        buckets[stratum].append((prefix, n))
    return {
        stratum: sorted(bucket_counts) for stratum, bucket_counts in buckets.items()
    }


def _find_bucket_for_rank(
    buckets: list[tuple[int, int]], rank: int
) -> tuple[int, int, int]:
    """Return the prefix and size of the bucket containing ``rank``, and the rank within that bucket."""
    for prefix, size in buckets:
        if rank <= size:
            return prefix, size, rank
        rank -= size
    raise RuntimeError("The table changed while rows were being drawn from it.")


def _build_sample_predicate(
    df: DataFrame,
    hash_expr: str,
    stratum_expr: str,
    quota_fn: Callable[[ClassCounts], ClassCounts],
) -> str:
    """Build a SQL predicate that selects exactly each class's quota of rows."""
    hashes = df.selectExpr(f"{stratum_expr} AS stratum", f"{hash_expr} AS ticket")
    shift = 64 - BITS_PER_SCAN
    buckets = _count_hash_buckets(hashes, shift)
    class_counts = {
        stratum: sum(n for _, n in bucket_counts)
        for stratum, bucket_counts in buckets.items()
    }
    cutoffs = {
        stratum: _find_bucket_for_rank(buckets[stratum], quota)
        for stratum, quota in quota_fn(class_counts).items()
        if quota
    }
    while cutoffs and shift:
        in_cutoff_bucket = " OR ".join(
            f"(stratum <=> {literal(stratum)} AND shiftright(ticket, {shift}) = {prefix})"
            for stratum, (prefix, _, _) in cutoffs.items()
        )
        shift = (
            0
            if all(size <= SMALL_RANGE for _, size, _ in cutoffs.values())
            else max(shift - BITS_PER_SCAN, 0)
        )
        buckets = _count_hash_buckets(hashes.filter(in_cutoff_bucket), shift)
        cutoffs = {
            stratum: _find_bucket_for_rank(buckets[stratum], rank)
            for stratum, (_, _, rank) in cutoffs.items()
        }
    predicates = (
        f"({stratum_expr} <=> {literal(stratum)} AND {hash_expr} <= {max_hash})"
        for stratum, (max_hash, _, _) in cutoffs.items()
    )
    return " OR ".join(predicates) or "false"


def proportional_quotas(class_counts: ClassCounts, total: int) -> dict[Scalar, int]:
    """Allocate ``total`` in proportion to the class counts using the largest remainder method."""
    n_rows = sum(class_counts.values())
    quotas = {stratum: size * total // n_rows for stratum, size in class_counts.items()}
    by_remainder = sorted(
        class_counts,
        key=lambda stratum: (-(class_counts[stratum] * total % n_rows), str(stratum)),
    )
    for stratum in by_remainder[: total - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    key: str = KEY,
    label: str = LABEL,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split_name``: 'test' for ``test_size`` of the rows, rounded up and stratified by label, else 'train'."""
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}")

    def compute_quotas(class_counts: ClassCounts) -> ClassCounts:
        return proportional_quotas(
            class_counts,
            math.ceil(Fraction(str(test_size)) * sum(class_counts.values())),
        )

    is_test = _build_sample_predicate(
        df, f"xxhash64({seed}, 'split', {quote(key)})", quote(label), compute_quotas
    )
    return df.selectExpr("*", f"IF({is_test}, 'test', 'train') AS {SPLIT}")


def training_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return split_df.filter(f"{SPLIT} = 'train'")


def held_out_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return split_df.filter(f"{SPLIT} = 'test'")


def sample_rows(
    df: DataFrame, key: str = KEY, n: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``n`` rows, or all if there are fewer, without replacement and independently of splits."""

    def compute_quotas(class_counts: ClassCounts) -> ClassCounts:
        return {stratum: min(n, size) for stratum, size in class_counts.items()}

    return df.filter(
        _build_sample_predicate(
            df, f"xxhash64({seed}, 'sample', {quote(key)})", "'all'", compute_quotas
        )
    )


def count_classes(df: DataFrame, label: str = LABEL) -> tuple[int, int]:
    """Return the counts of repaid and defaulted rows."""
    return tuple(
        df.selectExpr(
            f"count_if({quote(label)} = 0)", f"count_if({quote(label)} = 1)"
        ).first()
    )


def balanced_weight(n_repaid: int, n_defaults: int, label: str = LABEL) -> str:
    """Return a SQL row weight expression that gives each class half the total weight, with a mean weight of 1."""
    return f"{n_repaid + n_defaults}D / (2D * IF({quote(label)} = 1, {n_defaults}, {n_repaid}))"


def positive_weight(n_repaid: int, n_defaults: int, label: str = LABEL) -> str:
    """Return a SQL row weight expression that weights repaid loans 1 and scales defaults to the same total."""
    return f"IF({quote(label)} = 1, try_divide({n_repaid}D, {n_defaults}), 1D)"


def class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Add the ``balanced_weight`` and ``positive_weight`` columns."""
    class_counts = count_classes(df, label)
    return df.selectExpr(
        "*",
        f"{balanced_weight(*class_counts, label)} AS balanced_weight",
        f"{positive_weight(*class_counts, label)} AS positive_weight",
    )
