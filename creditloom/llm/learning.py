"""Shared training utilities: labels, partition aggregation, local logistic regression and isotonic calibration."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, crc32, floor, spark_partition_id

from creditloom.llm.rows import column

_FAN_IN = 16
_LOGISTIC_TOLERANCE = 1e-9
_CALIBRATION_BINS = 4096
# Weight of the scaled margin in the score, so documents on a flat calibration segment can still be ranked.
_TIE_BREAK = 0.01


def in_fold(n_folds: int, fold: int, id_column: str = "doc_id") -> Column:
    """Return whether the CRC-32 of the id as a string, modulo ``n_folds``, equals ``fold``; null for a null id."""
    return crc32(column(id_column).cast("string").cast("binary")) % n_folds == fold


def aggregate_labels(labels: DataFrame, label_column: str, id_column: str) -> DataFrame:
    """Return the mean binary ``label`` per ``id``, ignoring null ids and labels other than 0 or 1."""
    id_labels = labels.select(
        column(id_column).alias("id"),
        column(label_column).cast("double").alias("label"),
    )
    return (
        id_labels.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length numeric lists to a matrix with one row per list."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().reshape(len(combined), -1)


def sum_over_partitions(
    df: DataFrame,
    n_partitions: int,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition and return the flattened element-wise sum of the results.

    All results must be the same size. Tree aggregation ensures that each task reads only a few partial
    sums and that only one is collected to the driver.
    """

    def to_batches(array: np.ndarray) -> list[pa.RecordBatch]:
        return [pa.record_batch({"total": [array.astype(np.float64).tobytes()]})]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if partial_sums := [
            np.frombuffer(value.as_buffer())
            for batch in batches
            for value in batch["total"]
        ]:
            yield from to_batches(sum(partial_sums))

    sums = df.mapInArrow(
        lambda batches: iter(to_batches(partition_fn(batches))), "total BINARY"
    )
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        repartitioned = sums.withColumn("origin", spark_partition_id()).repartitionById(
            n_partitions, col("origin")
        )
        sums = repartitioned.sortWithinPartitions("origin").mapInArrow(
            merge, "total BINARY"
        )
    return sum(np.frombuffer(row.total) for row in sums.collect())


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    prior_mean: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit a weighted logistic regression on aggregated rows, with L2 regularization towards ``prior_mean``.

    Minimizes the weighted log loss plus ``penalty`` times half the squared distance from ``prior_mean``.
    Updates use an upper bound on the Hessian (Böhning and Lindsay, 1988), so they never overshoot.
    """
    hessian_bound = features.T * weights @ features / 4 + penalty * np.eye(
        len(prior_mean)
    )
    inverse_hessian = np.linalg.pinv(hessian_bound, hermitian=True)
    coefficients = prior_mean
    step = np.inf
    while np.abs(step).max() > _LOGISTIC_TOLERANCE:
        errors = 1 / (1 + np.exp(-features @ coefficients)) - labels
        step = inverse_hessian @ (
            features.T @ (weights * errors) + penalty * (coefficients - prior_mean)
        )
        coefficients = coefficients - step
    return coefficients


@dataclass(frozen=True)
class Calibration:
    """An increasing piecewise-linear map from margin to probability. Margins are scaled to (-1, 1) with softsign."""

    knots: list[float]
    probabilities: list[float]

    def __call__(self, margins: np.ndarray | float) -> np.ndarray:
        scaled = margins / (1 + np.abs(margins))
        return (1 - _TIE_BREAK) * np.interp(
            scaled, self.knots, self.probabilities
        ) + _TIE_BREAK * (scaled + 1) / 2


def fit_isotonic(examples: DataFrame) -> Calibration:
    """Fit an isotonic regression of ``label`` on ``margin``, weighted by ``weight``.

    Spark aggregates the rows into narrow bins, which are merged with the pool adjacent violators algorithm.
    The calibration extends to 0 and 1 beyond the observed margins; for empty input, a margin of 0 maps to 0.5.
    """
    scaled = examples.selectExpr("margin / (1 + abs(margin)) AS x", "label", "weight")
    aggregations = (
        F.min("x"),
        F.max("x"),
        F.sum(col("weight") * col("label")),
        F.sum("weight"),
    )
    bins = (
        scaled.groupBy(floor(col("x") * _CALIBRATION_BINS / 2))
        .agg(*aggregations)
        .collect()
    )
    pools: list[tuple[float, float, float, float]] = []
    for _, low, high, positive_weight, weight in sorted(bins):
        while pools and pools[-1][2] * weight >= positive_weight * pools[-1][3]:
            low, _, prev_positive_weight, prev_weight = pools.pop()
            positive_weight, weight = (
                positive_weight + prev_positive_weight,
                weight + prev_weight,
            )
        pools.append((low, high, positive_weight, weight))
    knot_probs = {
        knot: positive_weight / weight
        for low, high, positive_weight, weight in pools
        for knot in (low, high)
    }
    return Calibration([-1.0, *knot_probs, 1.0], [0.0, *knot_probs.values(), 1.0])
