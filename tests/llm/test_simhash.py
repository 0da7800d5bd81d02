import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from creditloom.llm.byte_index import build_fingerprint_edges
from creditloom.llm.components import connected_components
from creditloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    generate_prose,
    count_row_occurrences,
)
from tests.support import collect_sorted_rows


def reference_simhash(text):
    words = text.encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_roots(edges):
    """Map each non-root node to its root, the smallest node in its connected component."""
    components = {}
    for u, v in edges:
        if v not in components.get(u, ()):
            merged = components.get(u, {u}) | components.get(v, {v})
            components |= dict.fromkeys(merged, merged)
    return {
        node: min(component)
        for node, component in components.items()
        if node > min(component)
    }


@given(st.text("aAbÉé \t\v\x1c\xa0", max_size=40))
def test_simhash_matches_reference_implementation(text):
    assert simhash(text.encode(), 4) % 2**64 == reference_simhash(text)


def test_simhash_handles_long_text_and_matches_spark_xxhash64(spark):
    assert simhash(LONG_TEXT.encode(), 4) % 2**64 == reference_simhash(LONG_TEXT)
    assert (
        simhash(b"One  two\n", 4) == spark.sql("SELECT xxhash64('one two')").first()[0]
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(4, 2048), (4, 40), (1, 4), (7, 2048)]
)
def test_index_components_match_all_pairs_comparison(table, max_distance, bucket_rows):
    """Small buckets trigger tiling for the dense cluster; very small buckets also trigger multi-byte keys."""
    rng = random.Random(3)

    def flip_random_bits(centre, n_bits):
        return centre ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [rng.getrandbits(64) for _ in range(400)]
    boundary_cases = [
        flip_random_bits(centre, max_distance + offset)
        for centre in centres
        for offset in (0, 1)
    ]
    dense_cluster = [
        flip_random_bits(2**63, rng.randint(1, 6))
        for _ in range(min(15 * bucket_rows, 600))
    ]
    unsigned = np.unique(np.array(centres + boundary_cases + dense_cluster, np.uint64))
    fingerprints = unsigned.view(np.int64)
    expected_edges = fingerprints[
        np.argwhere(np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance)
    ]
    edges = build_fingerprint_edges(
        table("fingerprint BIGINT", *zip(fingerprints.tolist())),
        max_distance,
        bucket_rows,
    )
    assert reference_component_roots(edges.collect()) == reference_component_roots(
        expected_edges.tolist()
    )


def test_connected_components_on_long_path_star_and_self_loop(table):
    path = random.Random(1).sample(range(-30, 30), 60)
    edges = [
        *zip(path, path[1:]),
        *((2**63 - 1, leaf) for leaf in range(100, 400)),
        (50, 50),
    ]
    assert dict(
        connected_components(table("a BIGINT, b BIGINT", *edges)).collect()
    ) == reference_component_roots(edges)


def test_groups_only_near_duplicates_under_smallest_id(table):
    text = generate_prose(1, 3000)
    texts = {
        None: text,
        9: text.upper(),
        4: text + " one more",
        7: generate_prose(2, 3000),
        2: None,
        3: " ",
    }
    docs = table(
        DOCUMENT_SCHEMA, *((doc_id, text, None, None) for doc_id, text in texts.items())
    )
    groups = find_near_duplicate_groups(docs).select("doc_id", "component_id")
    assert collect_sorted_rows(groups) == [
        (None, 4),
        (2, 2),
        (3, 2),
        (4, 4),
        (7, 7),
        (9, 4),
    ]


def test_deduplication_keeps_one_row_per_group_with_duplicate_or_null_ids(
    odd_documents,
):
    deduplicated = drop_near_duplicates(odd_documents)
    assert deduplicated.columns == odd_documents.columns and count_row_occurrences(
        deduplicated
    ) <= count_row_occurrences(odd_documents)
    assert collect_sorted_rows(deduplicated.select("doc_id")) == [
        (None,),
        (-(2**63),),
        (1,),
        (4,),
        (5,),
        (5,),
    ]
    assert deduplicated.select("text").distinct().count() == 6


def test_empty_corpus_has_no_groups(documents):
    assert find_near_duplicate_groups(documents()).count() == 0
