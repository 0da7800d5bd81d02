import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from creditloom.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    drop_contaminated,
    find_contamination,
)
from creditloom.llm.winnowing import ItemIndex, fingerprint_passages
from tests.llm.corpora import (
    LONG_TEXT,
    assert_rows_preserved,
    generate_prose,
    count_row_occurrences,
)
from tests.support import get_physical_plan

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def brute_force_matches(text, items, window):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            re.sub("[A-Z]", lambda m: m[0].lower(), text or ""),
        )

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        length = min(window, len(item := tokenize(item)))
        ngrams = {
            tuple(item[start : start + length])
            for start in range(len(item) - length + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + length]) in ngrams:
                matched_positions |= set(range(start, start + length))
                matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(map(str, matched_ids - {None}))


def expand_spans(n_words, spans, item_ids):
    assert all(first[1] < second[0] for first, second in zip(spans, spans[1:]))
    return (
        n_words,
        [position for start, end in spans for position in range(start, end)],
        item_ids,
    )


texts = st.lists(st.sampled_from(["a ", "A_", "b, ", "é ", "É\n"]), max_size=30).map(
    "".join
)


@given(texts, st.lists(texts, max_size=4), st.integers(1, 10))
def test_ngram_overlap_matches_brute_force(text, items, window):
    text += items[0][5:] if items else ""
    index = ItemIndex(
        [(str(item_id), item.encode()) for item_id, item in enumerate(items)], window
    )
    assert expand_spans(*index.overlap(text.encode())) == brute_force_matches(
        text, enumerate(items), window
    )


def test_winnowing_retains_less_than_half_of_hashes():
    assert 300 < len(fingerprint_passages(generate_prose(1, 1000).encode(), 10)) < 450


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_broadcast_and_shuffle_paths_match_brute_force(
    table, odd_documents, max_broadcast_bytes
):
    shared_words = generate_prose(5, 40).split()
    items = [
        (10, "prefix " + " ".join(shared_words[3:13]).upper() + " suffix"),
        (9, " ".join(shared_words[8:30])),
        (9, " ".join(shared_words[8:30])),
        (11, "only nine: " + " ".join(generate_prose(6, 40).split()[:9])),
        (12, " ".join(LONG_TEXT.split()[-10:])),
        (None, "𝔘 é"),
        (13, None),
        (14, "?!"),
    ]
    args = (
        odd_documents,
        table(BENCHMARK_SCHEMA, *items),
        10,
        "text",
        max_broadcast_bytes,
    )
    result_df = find_contamination(*args)
    assert ("Exchange" in get_physical_plan(result_df)) == (max_broadcast_bytes == 0)
    assert_rows_preserved(result_df, odd_documents, "n_words", "spans", "item_ids")
    for row in result_df.collect():
        assert expand_spans(
            row.n_words, row.spans, row.item_ids
        ) == brute_force_matches(row.text, items, 10)
    clean_counts = count_row_occurrences(drop_contaminated(*args))
    assert (
        clean_counts
        == count_row_occurrences(
            result_df.filter("size(spans) = 0"), odd_documents.columns
        )
        and clean_counts.total() == 6
    )


def test_empty_tables(table, documents):
    assert drop_contaminated(documents("a b"), table(BENCHMARK_SCHEMA)).count() == 1
    assert (
        drop_contaminated(
            documents("a b"), table(BENCHMARK_SCHEMA, (1, None)), max_broadcast_bytes=0
        ).count()
        == 1
    )
    assert (
        find_contamination(documents(), table(BENCHMARK_SCHEMA, (1, "a b"))).count()
        == 0
    )
