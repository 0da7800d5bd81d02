"""Hamming-distance search over 64-bit fingerprints, using an inverted index of their bytes.

Fingerprints that differ in at most d bits have the same byte in at least 8 - d of the eight
positions. Each fingerprint is therefore indexed by (position, byte). Pairs within a posting list are
candidates, and only those with at least 8 - d matching bytes are verified by exact Hamming distance.

Two optimizations keep this well below quadratic cost without missing a pair. The j-th matching byte
lies within the first d + j positions, so later positions need no posting lists of their own (prefix
filtering). A long list can also be intersected with the lists of later positions, which requires a
further matching byte of all its candidates before any pair is generated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, ceil, count, lit, posexplode

from creditloom.llm.components import merge_roots
from creditloom.llm.rows import get_shuffle_partitions
from creditloom.runtime import broadcast_if_small, materialize

_N_BYTES = 8
_SHORT_POSTING_LIST_SIZE = 32
_BUCKET_COLUMNS = ["lead", "bucket"]


def _byte_mask(positions: tuple[int, ...]) -> int:
    return int.from_bytes(
        bytes(255 * (i in positions) for i in range(_N_BYTES)), "little", signed=True
    )


def _iter_same_key_pairs(
    indices: np.ndarray, keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs with equal keys, in batches no larger than the input. ``keys`` must be sorted."""
    left, offset = np.arange(len(keys)), 0
    while len(left):
        offset += 1
        left = left[left + offset < len(keys)]
        left = left[keys[left] == keys[left + offset]]
        yield indices[left], indices[left + offset]


def _iter_candidate_pairs(
    fingerprints: np.ndarray,
    indices: np.ndarray,
    positions: tuple[int, ...],
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a superset of the pairs within ``max_distance`` whose first matching bytes are at ``positions``."""
    keys = fingerprints[indices] & _byte_mask(positions)
    order = np.argsort(keys)
    indices, keys = indices[order], keys[order]
    in_long_list = (
        keys.searchsorted(keys, "right") - keys.searchsorted(keys)
        > _SHORT_POSTING_LIST_SIZE
    )
    if in_long_list.any() and len(positions) < _N_BYTES - max_distance:
        for next_pos in range(positions[-1] + 1, max_distance + len(positions) + 1):
            yield from _iter_candidate_pairs(
                fingerprints,
                indices[in_long_list],
                (*positions, next_pos),
                max_distance,
            )
        indices = indices[~in_long_list]
        keys = keys[~in_long_list]
    yield from _iter_same_key_pairs(indices, keys)


def _build_spanning_edges(
    fingerprints: np.ndarray, positions: tuple[int, ...], max_distance: int
) -> pa.Table:
    """Return an edge from each non-root fingerprint to the smallest one in its local connected component."""
    fingerprints, roots = np.sort(fingerprints), np.arange(len(fingerprints))
    for left, right in _iter_candidate_pairs(
        fingerprints, roots.copy(), positions, max_distance
    ):
        diff_bits = fingerprints[left] ^ fingerprints[right]
        n_matching_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(n_matching_bytes >= _N_BYTES - max_distance)
        verified = candidates[
            np.bitwise_count(diff_bits[candidates].view(np.uint64)) <= max_distance
        ]
        merge_roots(roots, left[verified], right[verified])
    is_non_root = fingerprints[roots] != fingerprints
    return pa.table(
        {
            "fingerprint": fingerprints[is_non_root],
            "partner": fingerprints[roots[is_non_root]],
        }
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = 2048
) -> DataFrame:
    """Build (``fingerprint``, ``partner``) edges with the same connectivity as all pairs within ``max_distance`` bits.

    ``fingerprints`` is a materialized DataFrame of distinct ``fingerprint`` values. Posting lists are
    shuffled in buckets of about ``bucket_rows`` fingerprints. Larger inputs intersect more byte
    positions before the shuffle, which keeps bucket sizes stable. Each bucket emits a spanning
    forest rather than all its pairs, so the output is linear even for very large clusters.
    """
    if not 0 <= max_distance < _N_BYTES:
        raise ValueError(
            "The distance must be 0 to 7 bits, so that close fingerprints share a byte."
        )
    n_buckets = max(math.ceil(fingerprints.count() / bucket_rows), 1)
    n_key_bytes = min(
        max(math.ceil(math.log(n_buckets, 256)), 1), _N_BYTES - max_distance
    )
    key_positions = list(combinations(range(max_distance + n_key_bytes), n_key_bytes))
    masks = array(
        *(lit(_byte_mask(positions)).cast("long") for positions in key_positions)
    )
    postings = fingerprints.select(
        "fingerprint", posexplode(masks).alias("lead", "mask")
    ).selectExpr(
        "fingerprint",
        "lead",
        f"pmod(xxhash64(fingerprint & mask), {n_buckets}) AS bucket",
    )

    def build_tile_edges(tile: pa.Table) -> pa.Table:
        return _build_spanning_edges(
            tile["fingerprint"].to_numpy(),
            key_positions[tile["lead"][0].as_py()],
            max_distance,
        )

    tiles = _split_skewed_buckets(postings, 2 * bucket_rows).repartition(
        get_shuffle_partitions(fingerprints), *_BUCKET_COLUMNS, "tile"
    )
    return tiles.groupBy(*_BUCKET_COLUMNS, "tile").applyInArrow(
        build_tile_edges, "fingerprint BIGINT, partner BIGINT"
    )


def _split_skewed_buckets(postings: DataFrame, block_rows: int) -> DataFrame:
    """Split buckets skewed by near duplicates into blocks, and assign a ``tile`` to each pair of blocks."""
    sizes = postings.groupBy(*_BUCKET_COLUMNS).agg(
        ceil(count("*") / block_rows).alias("n_blocks")
    )
    skewed_buckets = broadcast_if_small(
        materialize(sizes.filter("n_blocks > 2"), "overfull-buckets")
    )
    blocks = postings.join(skewed_buckets, _BUCKET_COLUMNS, "left").selectExpr(
        "*", "pmod(xxhash64(fingerprint), n_blocks) AS block"
    )
    other_blocks = "array_remove(sequence(0, n_blocks - 1), block)"
    tile_ids = f"transform({other_blocks}, other -> least(block, other) * n_blocks + greatest(block, other))"
    return blocks.selectExpr(
        "fingerprint",
        *_BUCKET_COLUMNS,
        f"explode(coalesce({tile_ids}, array(0L))) AS tile",
    )
