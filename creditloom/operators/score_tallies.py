"""Executor-side helpers for ranking scores at scale: pack score counts into arrays and count pairs from them.

Each packed record holds the distinct scores and their counts for one class in one slice of the score range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PACKED_COUNTS_SCHEMA = "slice_no DOUBLE, label INT, scores BINARY, counts BINARY"


def tallies(
    scores: np.ndarray, labels: np.ndarray, bin_width: float | None, slice_width: float
) -> Iterator[dict]:
    """Yield packed counts of finite scores per class and slice, flooring scores to bins if ``bin_width`` is set."""
    if bin_width:
        scores = np.floor(scores / bin_width)
        slice_width /= bin_width
    for label in (0, 1):
        distinct_scores, counts = np.unique(
            scores[(labels == label) & np.isfinite(scores)], return_counts=True
        )
        slices, starts = np.unique(
            np.floor(distinct_scores / slice_width), return_index=True
        )
        for slice_no, start, end in zip(
            slices, starts, [*starts[1:], None], strict=False
        ):
            packed = {
                "scores": distinct_scores[start:end].tobytes(),
                "counts": counts[start:end].astype(np.int32).tobytes(),
            }
            yield {"slice_no": slice_no, "label": label, **packed}


def count_pairs(one_slice: pa.Table) -> dict[str, float]:
    """Return the class counts and Mann-Whitney U statistic for one slice.

    ``won`` counts the pairs in which a default scores higher than a repaid loan, with ties counted
    as half. ``doubt`` is the contribution of those ties.
    """
    scores, counts = (
        b"".join(one_slice[name].to_pylist()) for name in ("scores", "counts")
    )
    counts = np.frombuffer(counts, np.int32)
    labels = np.repeat(
        one_slice["label"].to_numpy(),
        [len(packed.as_buffer()) // 8 for packed in one_slice["scores"]],
    )
    _, rank = np.unique(np.frombuffer(scores), return_inverse=True)
    pos = np.bincount(rank, counts * labels)
    neg = np.bincount(rank, counts * (1 - labels))
    tie_correction = np.sum(pos * neg) / 2
    return {
        "pos": int(pos.sum()),
        "neg": int(neg.sum()),
        "won": np.sum(pos * np.cumsum(neg)) - tie_correction,
        "doubt": tie_correction,
    }
