"""Test helpers for comparing tables and generating edge-case datasets from the sample tables."""

import io
import math
import random
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from creditloom.sources.schemas import APPLICATION_TABLES, HISTORY_TABLES, SCHEMAS
from creditloom.statements import build_statement


def run_duckdb_statement(data_dir, name):
    """Run one of the library's SQL statements in DuckDB."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(build_statement(name)))


def _sort_key(row):
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_keys), [
        round(value, 7) for value in row if isinstance(value, float)
    ]


def _to_sorted_tuples(table, column_names):
    table = table if isinstance(table, pa.Table) else table.toArrow()
    columns = (
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in table[name].to_pylist()
        ]
        for name in column_names
    )
    return sorted(zip(*columns), key=_sort_key)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_table(actual, expected):
    """Assert that two Spark or Arrow tables match within floating-point tolerance, ignoring row order."""
    column_names = list(expected.schema.names)
    assert list(actual.schema.names) == column_names
    actual_rows = _to_sorted_tuples(actual, column_names)
    expected_rows = _to_sorted_tuples(expected, column_names)
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        differences = {
            name: (a, b)
            for name, a, b in zip(column_names, left, right)
            if not _values_match(a, b)
        }
        assert not differences, f"in the row that starts with {right[:3]}"


def collect_sorted_rows(df):
    """Collect a small DataFrame as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def pairwise_auc(labels, scores):
    """Compute ROC-AUC over all positive-negative pairs, or return None if either class is absent."""
    positives, negatives = (
        np.asarray(scores)[np.asarray(labels) == label] for label in (1, 0)
    )
    n_pairs = len(positives) * len(negatives)
    return (
        sum(
            np.sum(score > negatives) + np.sum(score == negatives) / 2
            for score in positives
        )
        / n_pairs
        if n_pairs
        else None
    )


def copy_tables(source, target, **transforms):
    """Copy the raw tables, applying any Arrow table transforms passed by table name."""
    Path(target).mkdir(exist_ok=True)
    for name in SCHEMAS:
        table = pq.read_table(f"{source}/{name}.parquet")
        pq.write_table(
            transforms.get(name, lambda x: x)(table), f"{target}/{name}.parquet"
        )
    return str(target)


# Synthetic strings and raw CSV lines, deliberately corrupted for the tests.
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " ",
    "Missing",
    "NaN",
    "it's ${x} `a.b`",
    'q"\\,\r\n',
    "𝔘ß",
    "\uffee",
    "Approved",
    "gov",
]
EDGE_CASE_CSV_LINES = [
    '5,6,Active,"open,-1,0,0,1,1,1,1',
    '5,6,"Active"x,Car loan,-1,0,0,1,1,1,1',
    '"+5","NA"," Active ","a ""b"", c",-0,007,,inf,-inf,NaN,-1.5E-3',
    "5,9223372036854775808,Active,Car loan,-1,0,0,1,1,1,1",
    "5,6,inf,null,inf,0,0,1,1,1,1",
    "5, 6,Active,Car loan,-1,0,0,1,1,1,1",
    "5,6,Active,Car loan,-1,0,0,1d,1,1,1",
    "5,٦,Active,Car loan,-1,0,0,1,1,1,1",
    "5,6,Active,Car loan,-1,0,0,1e999,1,1,1",
    ",,,,,,,,,,",
    "7,,,,,,,,,,",
    " ",
]


def write_edge_case_dataset(source, target):
    """Write a copy of the dataset with nulls, non-finite numbers, and edge-case strings and IDs.

    About a third of the history rows share one hot key, and the credit card table is empty.
    """
    rng = random.Random(7)
    edge_cases_by_type = {
        pa.float64(): [None, math.nan, math.inf, -math.inf, 0.0, -0.0],
        pa.string(): EDGE_CASE_TEXTS,
    }
    hot_key = pq.read_table(f"{source}/application_train.parquet")["sk_id_curr"][
        3
    ].as_py()

    def inject_edge_cases(table, hot_key_fraction=0.0):
        records = table.to_pylist()
        for record in records:
            for field in list(table.schema)[1:]:
                if field.name != "target" and rng.random() < 0.06:
                    record[field.name] = rng.choice(
                        edge_cases_by_type.get(field.type, [None])
                    )
            key = hot_key if rng.random() < hot_key_fraction else record["sk_id_curr"]
            record["sk_id_curr"] = key * 2**33 * (-1) ** key
            # Cleaning will drop these columns: the all-null ones, and ext_source_3, which the model and the form use.
            record |= {
                name: None for name in ("flag_phone", "wall_material") if name in record
            }
            if "ext_source_3" in record and rng.random() < 0.5:
                record["ext_source_3"] = math.nan
        rng.shuffle(records)
        return pa.Table.from_pylist(records, table.schema)

    def append_edge_case_lines(table):
        template_row = table.slice(0, 1).to_pylist()[0]
        new_rows = [
            template_row | {"line_id": -n, "line_no": 10**6 + n, "raw_line": line}
            for n, line in enumerate(EDGE_CASE_CSV_LINES, 1)
        ]
        return pa.concat_tables([table, pa.Table.from_pylist(new_rows, table.schema)])

    transforms = dict.fromkeys(APPLICATION_TABLES, inject_edge_cases) | dict.fromkeys(
        HISTORY_TABLES, lambda table: inject_edge_cases(table, 1 / 3)
    )
    transforms |= {
        "bureau_csv": append_edge_case_lines,
        "credit_card_balance": lambda table: table.slice(0, 0),
    }
    return copy_tables(source, target, **transforms)


def write_minimal_dataset(source, target):
    """Write a copy of the dataset with a single, non-defaulting applicant.

    The history, test application and loan request tables are empty, and the bureau CSV has no data rows.
    """
    transforms = dict.fromkeys(
        [*HISTORY_TABLES, "application_test", "loan_requests"],
        lambda table: table.slice(0, 0),
    )
    transforms["application_train"] = lambda table: table.filter(
        pc.field("target") == 0
    ).slice(0, 1)
    transforms["bureau_csv"] = lambda table: table.filter(pc.field("line_no") == 1)
    return copy_tables(source, target, **transforms)
