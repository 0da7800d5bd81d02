"""Compute per-partition moments for every pair of columns, using pairwise-complete rows.

A hundred columns produce about five thousand pairs. That many SQL aggregates would not compile, and
exploding the pairs would multiply the row count by five thousand. Matrix products compute them cheaply.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SCHEMA = "a INT, b INT, n BIGINT, mean_a DOUBLE, mean_b DOUBLE, spread_a DOUBLE, spread_b DOUBLE, co_spread DOUBLE"

# A ``spread`` below this fraction of the raw sum of squares has lost too much precision to cancellation.
_CANCELLATION_THRESHOLD = 1e-4


class Moments(NamedTuple):
    """Square matrices in which entry (a, b) describes column a over the rows where both a and b are finite.

    ``spread`` is the sum of squared deviations from the mean, and ``co_spread`` is the sum of products of deviations.
    """

    n: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    co_spread: np.ndarray


def compute_batch_moments(values: np.ndarray) -> Moments:
    """Compute pairwise moments of a (columns, rows) matrix. ``spread`` is exactly 0 for a constant column."""
    finite = np.isfinite(values)
    shift = np.where(
        finite.any(axis=1), values[np.arange(len(values)), finite.argmax(axis=1)], 0
    )[:, None]
    shifted = np.where(finite, values - shift, 0)
    mask = finite.astype(float)
    n = mask @ mask.T
    sums = shifted @ mask.T
    sum_squares = shifted**2 @ mask.T
    shifted_mean = sums / np.maximum(n, 1)
    moments = Moments(
        n,
        shift + shifted_mean,
        sum_squares - sums * shifted_mean,
        shifted @ shifted.T - sums * shifted_mean.T,
    )

    imprecise = moments.spread < _CANCELLATION_THRESHOLD * sum_squares
    for a, b in np.argwhere(np.triu(imprecise | imprecise.T)):
        pair = values[[a, b]][:, finite[a] & finite[b]]
        shifted_pair = pair - pair[:, :1]
        centered = shifted_pair - shifted_pair.mean(axis=1, keepdims=True)
        moments.mean[[a, b], [b, a]] = pair[:, 0] + shifted_pair.mean(axis=1)
        moments.spread[[a, b], [b, a]] = (centered**2).sum(axis=1)
        moments.co_spread[[a, b], [b, a]] = centered[0] @ centered[1]
    return moments


def merge(left: Moments, right: Moments) -> Moments:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    n = left.n + right.n
    delta = right.mean - left.mean
    right_weight = right.n / np.maximum(n, 1)
    return Moments(
        n,
        np.where(left.n > 0, left.mean + delta * right_weight, right.mean),
        left.spread + right.spread + left.n * right_weight * delta * delta,
        left.co_spread + right.co_spread + left.n * right_weight * delta * delta.T,
    )


def task_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition of double columns to one row of moments per pair of column indices ``a <= b``."""
    acc = None
    for batch in batches:
        if batch.num_rows:
            moments = compute_batch_moments(
                np.stack(
                    [column.to_numpy(zero_copy_only=False) for column in batch.columns]
                )
            )
            acc = moments if acc is None else merge(acc, moments)
    if acc is not None:
        a, b = (indices.astype(np.int32) for indices in np.triu_indices(len(acc.n)))
        yield pa.record_batch(
            {
                "a": a,
                "b": b,
                "n": acc.n[a, b].astype(np.int64),
                "mean_a": acc.mean[a, b],
                "mean_b": acc.mean[b, a],
                "spread_a": acc.spread[a, b],
                "spread_b": acc.spread[b, a],
                "co_spread": acc.co_spread[a, b],
            }
        )
