"""Near-duplicate detection by SimHash fingerprints (Charikar, 2002).

The text column is read once and never shuffled. Fingerprints are deduplicated before the similarity
search, so exact duplicates do not add to its cost.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct
from xxhash import xxh64_digest

from creditloom.llm.byte_index import build_fingerprint_edges
from creditloom.llm.components import connected_components
from creditloom.llm.rows import deduplicate_by_key, pack_rows, row_key, unpack_rows
from creditloom.llm.texts import apply_row_udf, to_utf8_bytes
from creditloom.runtime import broadcast_if_small, materialize

# Matches the seed of Spark's xxhash64, so shingle hashes can be reproduced in SQL.
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def simhash(text: bytes, shingle_words: int) -> int:
    """Return a signed 64-bit fingerprint: the bitwise majority vote of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle is counted.
    Text shorter than ``shingle_words`` words is a single shingle, and text without words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_digest, map(b" ".join, zip(*shifted, strict=False)), repeat(_HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while batch := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are linked if the Hamming distance between their full-text ``simhash`` fingerprints is at
    most ``max_distance``; all such pairs are found. Null and blank texts have fingerprint 0 and so
    form one group. Grouping depends only on the text, regardless of duplicate or null ids. A
    group whose ids are all null has a null ``component_id``. Other columns are not returned.
    """
    membership_df = _compute_group_membership(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return membership_df.select(
        col("key.id").alias(id_column),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by ``find_near_duplicate_groups``.

    The row with the smallest id is kept, nulls last. Ties are broken by row hash.
    """
    membership_df = _compute_group_membership(
        docs, shingle_words, max_distance, id_column, text_column
    )
    duplicates_df = materialize(
        membership_df.filter("has_copies").select("key", "leader"), "near-duplicates"
    )
    drop_keys_df = broadcast_if_small(
        duplicates_df.filter("key != leader").select("key")
    )
    retained_df = pack_rows(docs, key=row_key(docs, id_column)).join(
        drop_keys_df, "key", "left_anti"
    )
    duplicate_keys_df = (
        duplicates_df.filter("key = leader").groupBy("key").count().filter("count > 1")
    )
    return unpack_rows(
        retained_df
        if duplicate_keys_df.isEmpty()
        else deduplicate_by_key(retained_df, "key")
    )


def _compute_group_membership(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint``, canonical row key (``leader``) and ``has_copies`` flag."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    fingerprint = apply_row_udf(
        lambda text: simhash(text, shingle_words), "BIGINT", to_utf8_bytes(text_column)
    )
    fingerprints_df = materialize(
        docs.select(
            row_key(docs, id_column).alias("key"), fingerprint.alias("fingerprint")
        ),
        "fingerprints",
    )
    min_key = F.min(struct(isnull("key.id").alias("nameless"), "key")).alias("first")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(min_key, count("*").alias("n_rows")),
        "distinct-fingerprints",
    )

    components_df = connected_components(
        build_fingerprint_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")

    def add_component_root(df: DataFrame) -> DataFrame:
        return df.join(components_df, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )

    groups_df = (
        add_component_root(distinct_df)
        .groupBy("root")
        .agg(F.min("first").key.alias("leader"), F.sum("n_rows").alias("n_rows"))
    )
    canonical_keys_df = materialize(
        groups_df.filter("n_rows > 1").select("root", "leader"), "group-leaders"
    )
    return (
        add_component_root(fingerprints_df)
        .join(canonical_keys_df, "root", "left")
        .selectExpr(
            "key",
            "fingerprint",
            "coalesce(leader, key) AS leader",
            "leader IS NOT NULL AS has_copies",
        )
    )
