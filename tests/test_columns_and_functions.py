import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.errors import MissingColumnError
from creditloom.functions import numeric
from creditloom.functions.sqltext import literal, literal_at_index, category_index
from creditloom.operators import columns
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def evaluate(spark):
    return lambda *expressions: list(
        spark.range(1, numPartitions=1).selectExpr(*expressions).first()
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    values=st.lists(
        st.text() | st.floats(allow_nan=False) | st.integers(-(2**63), 2**63 - 1),
        min_size=20,
    )
)
def test_sql_literals_round_trip(evaluate, values):
    assert evaluate(*map(literal, values)) == values


def test_literal_escaping_prevents_sql_injection(evaluate):
    # Synthetic malicious inputs.
    texts = ["' OR 1=1 --", "\\", "\\u0041", "${env:HOME}", "a\nb\x00", "%_\\%"]
    assert evaluate(*map(literal, texts)) == texts


def test_lookups_return_null_for_missing_entries(evaluate):
    assert evaluate(
        literal_at_index("ab", "STRING", "1"),
        literal_at_index("ab", "STRING", "2"),
        literal_at_index([], "INT", "0"),
    ) == ["b", None, None]
    assert evaluate(
        *(category_index(value, ["", "a"]) for value in ("''", "'a'", "'A'"))
    ) == [0, 1, None]


def test_ratios_handle_division_by_zero_and_overflow(evaluate):
    pairs = [("5", "0"), ("0", "0"), ("1e308", "1e-308"), ("NULL", "1"), ("1", "4")]
    assert evaluate(*(numeric.safe_ratio(*pair) for pair in pairs)) == [
        None,
        None,
        None,
        None,
        0.25,
    ]
    assert evaluate(numeric.ratio_or_zero("0", "0"), numeric.percent("1", "0")) == [
        0,
        None,
    ]


def test_converts_form_inputs_to_feature_units(evaluate):
    assert evaluate(
        *map(numeric.years_to_day_offset, ["42", "8D", "0.5D", "0", "-1"])
    ) == [-15340, -2922, -182, 0, 0]
    assert evaluate(
        *(numeric.min_max_scale(score, 300, 850) for score in ("300", "720", "905"))
    ) == [0, 420 / 550, 1.1]


def test_selects_columns_by_type_and_name(table):
    df = table(
        "sk_id_curr BIGINT, `pos.dpd` DOUBLE, kind STRING, flagged BOOLEAN, overdue INT, cc_dpd INT"
    )
    assert columns.select_by_type(df, "numeric").columns == [
        "sk_id_curr",
        "pos.dpd",
        "overdue",
        "cc_dpd",
    ]
    assert columns.select_by_type(df, "text").columns == ["kind"]
    assert columns.select_by_type(df, "non-numeric").columns == ["kind", "flagged"]
    assert columns.select_by_name(df, contains=["dpd", "overdue"], limit=2).columns == [
        "pos.dpd",
        "overdue",
    ]
    assert columns.select_by_name(
        df, prefix="cc_", names=["kind", "absent"]
    ).columns == ["kind", "cc_dpd"]
    assert columns.feature_columns(df, exclude=["overdue"]) == [
        "pos.dpd",
        "kind",
        "cc_dpd",
    ]


def test_drop_columns_raises_on_missing_column_only_in_strict_mode(table):
    df = table("a INT, b INT")
    assert columns.drop_columns(df, ["a", "absent"], strict=False).columns == ["b"]
    with pytest.raises(MissingColumnError, match="absent"):
        columns.drop_columns(df, ["a", "absent"])


def test_exclude_value_preserves_nulls(table):
    assert collect_sorted_rows(
        columns.exclude_value(table("g STRING", ["M"], ["XNA"], [None]), "g", "XNA")
    ) == [(None,), ("M",)]


def test_nullify_non_finite_only_affects_numeric_columns(table):
    df = table(
        "x DOUBLE, t STRING",
        (math.nan, "NaN"),
        (math.inf, "inf"),
        (-math.inf, ""),
        (1e308, None),
    )
    assert collect_sorted_rows(columns.nullify_non_finite(df)) == [
        (None, ""),
        (None, "NaN"),
        (None, "inf"),
        (1e308, None),
    ]
