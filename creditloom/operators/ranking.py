"""Evaluate how well a score ranks defaults above repaid loans: ROC-AUC, ROC curves and early stopping.

Rows are first aggregated by distinct score, so ties cannot cause skew. The counts are then
range-partitioned, so no group has to be sorted in a single task. Rows without a finite score are
excluded.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from creditloom.functions.numeric import is_finite, percent
from creditloom.functions.sqltext import array_literal, literal, quote
from creditloom.names import LABEL, PROBABILITY, SPLIT
from creditloom.operators import score_tallies
from creditloom.operators.columns import aggregate
from creditloom.operators.ordering import (
    RANGE_PARTITION_ID,
    add_range_partition_id,
    running_sum,
    add_running_totals,
)
from creditloom.runtime import broadcast_if_small, checkpoint, create_local_dataframe

# Serialize the module with the task closure, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(score_tallies)

# Width, in log-odds, of the histogram bins used to bound ROC-AUC, and the number of sub-bins per refined bin.
BIN_WIDTH = 0.001
_SUB_BINS = 256

_CLASS_COUNT_EXPRS = ("count_if(label = 1) AS pos", "count_if(label = 0) AS neg")
_AUC_EXPRS = (
    "coalesce(pos + neg, 0) AS n_applicants",
    "coalesce(pos, 0) AS n_defaults",
    "try_divide(won, double(pos) * neg) AS auc",
)
_AUC_BOUND_EXPRS = (
    "try_divide(won - doubt, double(pos) * neg) AS min_auc",
    "try_divide(won + doubt, double(pos) * neg) AS max_auc",
)


def _scores(
    predictions: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    scores = predictions.selectExpr(
        *map(quote, by), f"double({quote(score)}) AS score", f"{quote(label)} AS label"
    )
    return scores.filter(f"{is_finite('score')} AND label IN (0, 1)")


def _merge_score_ranges(
    score_ranges: DataFrame, by: Sequence[str], order: str, *extra_aggs: str
) -> DataFrame:
    """Merge adjacent score ranges into one row per group.

    ``won`` counts concordant pairs, in which the positive (default) scores higher: those within each
    range, plus each range's positives paired with the negatives of all lower ranges.
    """
    ranked = score_ranges.selectExpr(
        "*", f"{running_sum('neg', by, order)} - neg AS neg_below"
    )
    return aggregate(
        ranked,
        by,
        "sum(won + double(pos) * neg_below) AS won",
        "sum(pos) AS pos",
        "sum(neg) AS neg",
        *extra_aggs,
    )


def _merge_within_partitions(score_ranges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge score ranges as ``_merge_score_ranges`` does, but within each partition.

    A single streaming pass avoids the extra shuffle that a window function would require.
    """
    hash_args = ", ".join(
        ["0", *(f"{quote(name)}, isnull({quote(name)})" for name in by)]
    )
    ordered = score_ranges.sortWithinPartitions(*map(quote, by), "score").selectExpr(
        "*", f"xxhash64({hash_args}) AS _group"
    )

    def merge_by_group(table: pa.Table) -> pa.Table:
        groups, concordant, pos, neg = (
            table[name].to_numpy() for name in ("_group", "won", "pos", "neg")
        )
        group_starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
        neg_below = np.cumsum(neg) - neg
        neg_below -= np.repeat(
            neg_below[group_starts], np.diff(group_starts, append=len(neg))
        )
        counts = {
            "won": concordant + pos * neg_below.astype(float),
            "pos": pos,
            "neg": neg,
        }
        first_rows = dict(
            zip(table.column_names, table.take(group_starts).columns, strict=True)
        )
        return pa.table(
            first_rows
            | {
                name: np.add.reduceat(values, group_starts)
                for name, values in counts.items()
            }
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if partials := [
            merge_by_group(pa.table(batch)) for batch in batches if batch.num_rows
        ]:
            yield from merge_by_group(pa.concat_tables(partials)).to_batches()

    return ordered.mapInArrow(merge_partition, ordered.schema)


def roc_auc(
    predictions: DataFrame,
    by: Sequence[str] = (),
    score: str = PROBABILITY,
    label: str = LABEL,
) -> DataFrame:
    """Compute the exact ROC-AUC per group, counting ties as 0.5. The AUC is null if either class is absent."""
    score_counts = aggregate(
        _scores(predictions, score, label, by), [*by, "score"], *_CLASS_COUNT_EXPRS
    )
    partitioned = add_range_partition_id(score_counts, [*by, "score"]).selectExpr(
        "*", "0.5D * pos * neg AS won"
    )
    return _merge_score_ranges(
        _merge_within_partitions(partitioned, by), by, RANGE_PARTITION_ID
    ).selectExpr(*map(quote, by), *_AUC_EXPRS)


def _bin_scores(scores: DataFrame, bin_width: float) -> DataFrame:
    return scores.selectExpr("*", f"floor(score / {literal(bin_width)}) AS bin")


def _build_histogram(binned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return aggregate(
        binned,
        [*by, "bin"],
        *_CLASS_COUNT_EXPRS,
        "min(score) AS low",
        "max(score) AS high",
    )


def _compute_auc_with_bounds(bins: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate ROC-AUC and its error bounds from a histogram.

    Pairs within a bin count as 0.5. Only bins with multiple distinct scores contribute uncertainty.
    """
    uncertainty_expr = "sum(IF(low < high, won, 0)) AS doubt"
    return _merge_score_ranges(
        bins.selectExpr("*", "0.5D * pos * neg AS won"), by, "low", uncertainty_expr
    ).selectExpr(*map(quote, by), *_AUC_EXPRS, *_AUC_BOUND_EXPRS)


def roc_auc_bounds(
    predictions: DataFrame,
    by: Sequence[str] = (),
    score: str = "log_odds",
    label: str = LABEL,
    bin_width: float = BIN_WIDTH,
) -> DataFrame:
    """Compute ``min_auc`` and ``max_auc`` bounds on the exact ROC-AUC per group. Only histograms are shuffled."""
    return _compute_auc_with_bounds(
        _build_histogram(
            _bin_scores(_scores(predictions, score, label, by), bin_width), by
        ),
        by,
    )


def roc_auc_from_counts(score_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ROC-AUC from ``score_tallies`` counts. If binned, ``min_auc`` and ``max_auc`` bound the exact value."""
    keys = [*by, "slice_no"]
    count_pairs = score_tallies.count_pairs
    counts_schema = StructType.fromDDL(
        "pos BIGINT, neg BIGINT, won DOUBLE, doubt DOUBLE"
    )

    def count_range_pairs(table: pa.Table) -> pa.Table:
        pair_counts = {name: [value] for name, value in count_pairs(table).items()}
        return pa.table({name: table[name].take([0]) for name in keys} | pair_counts)

    schema = StructType([*(score_counts.schema[name] for name in keys), *counts_schema])
    score_ranges = score_counts.groupBy(*map(quote, keys)).applyInArrow(
        count_range_pairs, schema
    )
    return _merge_score_ranges(
        score_ranges, by, "slice_no", "sum(doubt) AS doubt"
    ).selectExpr(*map(quote, by), *_AUC_EXPRS, *_AUC_BOUND_EXPRS)


def approx_roc_auc(
    predictions: DataFrame,
    score: str = "log_odds",
    label: str = LABEL,
    bin_width: float = BIN_WIDTH,
    tolerance: float = 0.001,
) -> DataFrame:
    """Approximate ROC-AUC within a guaranteed tolerance, using a score histogram instead of a sort.

    If scores are so concentrated that the bounds are too wide, another scan subdivides only the
    densest bins, of which there are at most ``1 / tolerance``.
    """
    binned = _bin_scores(_scores(predictions, score, label), bin_width)
    bins = checkpoint(_build_histogram(binned))
    while (
        estimate := _compute_auc_with_bounds(bins).first()
    ).auc is not None and estimate.max_auc - estimate.auc > tolerance:
        n_pairs = estimate.n_defaults * (estimate.n_applicants - estimate.n_defaults)
        needs_refinement = f"(low < high AND double(pos) * neg > {literal(float(tolerance**2 * n_pairs))})"
        sub_bin_expr = f"xxhash64(bin, floor((score / 2 - low / 2) / (high / 2 - low / 2) * {_SUB_BINS})) AS bin"
        binned = binned.join(
            broadcast_if_small(bins.filter(needs_refinement)), "bin"
        ).selectExpr("score", "label", sub_bin_expr)
        bins = checkpoint(
            bins.filter(f"NOT {needs_refinement}").unionByName(_build_histogram(binned))
        )
    return create_local_dataframe(
        predictions.sparkSession,
        [estimate[:3]],
        "n_applicants BIGINT, n_defaults BIGINT, auc DOUBLE",
    )


def roc_curve(
    predictions: DataFrame,
    score: str = PROBABILITY,
    label: str = LABEL,
    drop_intermediate: bool = True,
) -> DataFrame:
    """Compute the ROC curve with one point per distinct score, plus the origin with a null threshold.

    ``drop_intermediate`` removes interior points whose TP and FP increments equal those of the next point.
    """
    score_counts = aggregate(
        _scores(predictions, score, label), ["score"], *_CLASS_COUNT_EXPRS
    ).selectExpr("*", "-score AS leniency")
    points = add_running_totals(score_counts, ["pos", "neg"], order=["leniency"])
    is_first = "running_pos = pos AND running_neg = neg"
    if drop_intermediate:
        points = points.filter(
            f"({is_first}) OR NOT (next_pos <=> pos AND next_neg <=> neg)"
        )
    point_expr = "struct(running_neg AS fp, running_pos AS tp, score AS threshold)"
    origin_expr = "struct(0L AS fp, 0L AS tp, double(NULL) AS threshold)"
    return points.selectExpr(
        f"inline(IF({is_first}, array({origin_expr}, {point_expr}), array({point_expr})))",
        "total_neg",
        "total_pos",
    ).selectExpr(
        "fp",
        "tp",
        "threshold",
        "try_divide(fp, total_neg) AS fpr",
        "try_divide(tp, total_pos) AS tpr",
    )


def nearest_roc_points(
    curve: DataFrame, threshold_pcts: Sequence[int] = (10, 30, 50)
) -> DataFrame:
    """Return the ``roc_curve`` point nearest each target threshold, preferring the higher threshold on a tie."""
    candidates = curve.filter("threshold IS NOT NULL").selectExpr(
        "*", f"explode({array_literal(threshold_pcts, 'INT')}) AS wanted_pct"
    )
    nearest_expr = "min_by(struct(threshold, fpr, tpr), struct(abs(threshold - wanted_pct / 100), -threshold)) AS point"
    return aggregate(candidates, ["wanted_pct"], nearest_expr).select(
        "wanted_pct", "point.*"
    )


def early_stopping(auc_by_round: DataFrame, patience: int) -> DataFrame:
    """Track the best boosting round so far, stopping after ``patience`` rounds without improvement."""
    best_expr = (
        "max(struct(auc, -round_no AS earliness)) OVER (ORDER BY round_no) AS best"
    )
    with_best = (
        auc_by_round.filter("auc IS NOT NULL")
        .selectExpr("round_no", "auc", best_expr)
        .selectExpr(
            "round_no", "auc", "-best.earliness AS best_round", "best.auc AS best_auc"
        )
    )
    last_round_expr = f"min(IF(round_no - best_round >= {patience}, round_no, NULL)) OVER () AS last_round"
    return (
        with_best.selectExpr("*", last_round_expr)
        .filter("last_round IS NULL OR round_no <= last_round")
        .drop("last_round")
    )


def model_report(predictions: DataFrame, baseline: str | float) -> DataFrame:
    """Report train and test row counts, ROC-AUC and the lift over a baseline for each ``model_name``.

    The baseline is either the name of one of the models or a known ROC-AUC.
    """
    per_split = roc_auc(predictions, ["model_name", SPLIT])
    per_model = aggregate(
        per_split,
        ["model_name"],
        *(
            f"sum(IF({SPLIT} = '{split}', n_applicants, 0)) AS n_{split}"
            for split in ("train", "test")
        ),
        *(
            f"max(IF({SPLIT} = '{split}', auc, NULL)) AS {split}_auc"
            for split in ("train", "test")
        ),
    )
    baseline_expr = literal(baseline)
    if isinstance(baseline, str):
        baseline_expr = f"max(IF(model_name = {baseline_expr}, test_auc, NULL)) OVER ()"
    lift_expr = f"test_auc - {baseline_expr}"
    return per_model.selectExpr(
        "*",
        f"{lift_expr} AS auc_lift",
        f"{percent(lift_expr, baseline_expr)} AS auc_lift_pct",
    )
