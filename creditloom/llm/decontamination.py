"""Detect benchmark contamination in training documents using winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    inline,
    size,
    struct,
    xxhash64,
)

from creditloom.llm.rows import column, pack_rows, unpack_rows
from creditloom.llm.texts import (
    apply_row_udf,
    tokenize_words,
    to_utf8_bytes,
    hash_words,
)
from creditloom.llm.winnowing import (
    ItemIndex,
    fingerprint_passages,
    window_fingerprints,
)
from creditloom.runtime import broadcast_if_small, materialize

# In each Python worker, the index takes about seven times the size of the benchmark items in memory.
MAX_BROADCAST_BYTES = 8 * 2**20

_OVERLAP_SCHEMA = "n_words BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, item_ids ARRAY<STRING>"
_PASSAGES_SCHEMA = "ARRAY<STRUCT<fingerprint: BIGINT, length: INT, passage: BINARY>>"
_BYTES_PER_ITEM = 16
_BITMAP_FILTER_BYTES = 16 * 2**20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_column: str = "text",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_words``, the word ``spans`` that overlap benchmark items, and the matching ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Text is tokenized with ``tokenize_words``. A match
    is ``window`` consecutive words of an item, or the whole item if it is shorter; there are no false
    positives or negatives. Spans are zero-based, end-exclusive word offsets, merged when they overlap
    or are adjacent. Item ids are deduplicated and sorted as strings.

    Null and empty texts have no words and never match. An item with a null id contributes spans but is
    omitted from ``item_ids``. Long texts are never truncated.

    A benchmark of up to ``max_broadcast_bytes`` is broadcast to avoid a shuffle. A larger one is
    joined to the documents on fingerprint, with the same result.
    """
    overlaps = _find_overlaps(docs, benchmark, window, text_column, max_broadcast_bytes)
    return unpack_rows(
        overlaps.select("row", "overlap.*"), "n_words", "spans", "item_ids"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_column: str = "text",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop documents that ``find_contamination`` would flag and return the rest unchanged."""
    overlaps = _find_overlaps(docs, benchmark, window, text_column, max_broadcast_bytes)
    return unpack_rows(overlaps.filter(size("overlap.spans") == 0))


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int, text_column: str, max_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("A window needs at least one word.")
    packed_docs = pack_rows(docs, text=to_utf8_bytes(text_column))
    items = benchmark.select(
        column("item_id").cast("string").alias("item_id"),
        to_utf8_bytes("text").alias("text"),
    )
    item_bytes = (
        f"length(text) + coalesce(octet_length(item_id), 0) + {_BYTES_PER_ITEM}"
    )
    if (items.selectExpr(f"sum({item_bytes})").first()[0] or 0) > max_bytes:
        return _find_overlaps_by_join(packed_docs, items, window)
    index = ItemIndex(
        ((item_id, bytes(text)) for item_id, text in items.collect()), window
    )
    return packed_docs.select(
        "row",
        apply_row_udf(index.overlap, _OVERLAP_SCHEMA, col("text")).alias("overlap"),
    )


def _find_overlaps_by_join(
    packed_docs: DataFrame, items: DataFrame, window: int
) -> DataFrame:
    """Join documents to short candidate benchmark passages on fingerprint, then verify the candidates."""
    passages_col = apply_row_udf(
        lambda text: fingerprint_passages(text, window), _PASSAGES_SCHEMA, col("text")
    )
    passages = materialize(
        items.select("item_id", inline(passages_col)).distinct(), "benchmark-passages"
    )
    lengths = passages.agg(collect_set("length")).first()[0]
    might_contain = _build_bitmap_filter(passages)

    def compute_fingerprints(text: bytes) -> np.ndarray:
        hashes = hash_words(tokenize_words(text))
        fingerprints_per_length = [
            window_fingerprints(hashes, length) for length in lengths
        ]
        fingerprints = np.unique(
            np.concatenate([hashes[:0], *fingerprints_per_length])
        ).view(np.int64)
        return fingerprints[might_contain(fingerprints)]

    def compute_overlap(text: bytes, candidates: list[dict] | None) -> tuple:
        return ItemIndex(
            ((match["item_id"], match["passage"]) for match in candidates or ()), window
        ).overlap(text)

    # Hash collisions on the join key are safe: they only add candidates, which are then verified.
    keyed_docs = packed_docs.withColumn("text_hash", xxhash64("text"))
    fingerprint = explode(
        apply_row_udf(compute_fingerprints, "ARRAY<BIGINT>", col("text"))
    ).alias("fingerprint")
    matches = keyed_docs.select("text_hash", fingerprint).join(passages, "fingerprint")
    candidates = matches.groupBy("text_hash").agg(
        collect_set(struct("item_id", "passage")).alias("candidates")
    )
    joined = keyed_docs.join(
        broadcast_if_small(materialize(candidates, "benchmark-candidates")),
        "text_hash",
        "left",
    )
    return joined.select(
        "row",
        apply_row_udf(
            compute_overlap, _OVERLAP_SCHEMA, col("text"), col("candidates")
        ).alias("overlap"),
    )


def _build_bitmap_filter(passages: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a fixed-size bitmap filter that prunes non-benchmark fingerprints before the shuffle.

    The filter has no false negatives and few false positives.
    """
    bitmap = np.zeros(_BITMAP_FILTER_BYTES // 8, np.int64)
    positions = passages.selectExpr(
        f"pmod(shiftright(fingerprint, 6), {len(bitmap)}) AS slot",
        "fingerprint & 63 AS bit",
    )
    slot_masks = (
        positions.groupBy("slot")
        .agg(expr("bit_or(shiftleft(1L, int(bit))) AS bits"))
        .toArrow()
    )
    bitmap[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return (
        lambda fingerprints: (
            bitmap[(fingerprints >> 6) % len(bitmap)] >> (fingerprints & 63)
        )
        % 2
        == 1
    )
