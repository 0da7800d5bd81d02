import math
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from creditloom import runtime
from creditloom.catalog import JOBS
from creditloom.errors import DataCheckError, MissingColumnError, TooLargeError
from creditloom.operators.columns import nullify_non_finite
from creditloom.sources import csv_files, deliveries, files
from creditloom.sources.output import JobOutput
from creditloom.sources.schemas import SCHEMAS
from creditloom.sources.tables import load, read_table, write_table
from tests.support import (
    EDGE_CASE_CSV_LINES,
    assert_same_table,
    copy_tables,
    collect_sorted_rows,
    run_duckdb_statement,
)


def test_csv_round_trip_preserves_values(spark, table, tmp_path):
    # Synthetic edge-case values that CSV writers often corrupt.
    texts = [
        'a,"b"',
        "back\\slash\\",
        '\\"',
        "x\ny",
        "x\r\ny",
        "x\r",
        " both ",
        " ",
        "\t",
        "协作社𝔘",
        "#no",
        "null",
        '""',
    ]
    numbers = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, 1e21]
    records = [
        (text, 2**63 - 1 - i, numbers[i % 4], text) for i, text in enumerate(texts)
    ]
    df = table("t STRING, id BIGINT, x DOUBLE, u STRING", *records)
    output = JobOutput(spark, str(tmp_path))
    output.save_csv("export", df)
    assert collect_sorted_rows(output.save_csv("export", df)) == collect_sorted_rows(df)


def test_csv_writes_missing_values_as_empty_fields(table, tmp_path):
    df = table("id INT, t STRING, x DOUBLE", (1, "", math.nan), (2, None, -math.inf))
    write_table(df.coalesce(1), str(tmp_path / "t"), "csv")
    assert next((tmp_path / "t").glob("part-*")).read_text() == "id,t,x\n1,,\n2,,\n"


def test_read_table_infers_csv_schema(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes(b"id,x,t\r\n1,inf,a\r\n2,2.5,\r\n3,,c\r\n")
    inferred = read_table(spark, str(tmp_path / "t.csv"), "csv")
    assert collect_sorted_rows(inferred) == [
        (1, math.inf, "a"),
        (2, 2.5, None),
        (3, None, "c"),
    ]


def test_write_table_does_not_overwrite_unrelated_files(table, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_table(table("id INT", [1]), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_load_accepts_csv_with_uppercase_headers_and_extra_columns(
    spark, tiny_dir, tmp_path
):
    bureau = nullify_non_finite(load(spark, tiny_dir, "bureau"))
    reordered = bureau.selectExpr("'EUR' AS currency", *reversed(bureau.columns))
    write_table(
        reordered.toDF(*map(str.upper, reordered.columns)),
        str(tmp_path / "bureau.csv"),
        "csv",
    )
    assert_same_table(
        load(spark, str(tmp_path), "bureau").select(bureau.columns), bureau
    )


def test_csv_columns_are_resolved_from_each_file_header(spark, tmp_path):
    csv_dir = tmp_path / "POS_CASH_balance.csv"
    csv_dir.mkdir()
    (csv_dir / "a.csv").write_text(
        "SK_ID_CURR,SK_ID_PREV,MONTHS_BALANCE,SK_DPD,SK_DPD_DEF\n1,100,-1,NA,0\n"
    )
    (csv_dir / "b [1].csv").write_text(
        "\ufeffsk_id_prev,sk_id_curr,months_balance,sk_dpd,sk_dpd_def\r\n200,2,-2,3,\r\n"
    )
    expected = [(1, 100, -1, None, 0), (2, 200, -2, 3, None)]
    assert (
        collect_sorted_rows(load(spark, str(tmp_path), "pos_cash_balance")) == expected
    )
    assert collect_sorted_rows(
        read_table(spark, str(csv_dir), "csv", "sk_id_curr INT, sk_id_prev INT")
    ) == [(1, 100), (2, 200)]

    (csv_dir / "c.csv").write_text(
        "sk_id_curr,months_balance,sk_dpd,sk_dpd_def\n3,-1,0,0\n"
    )
    with pytest.raises(MissingColumnError, match="c.csv .*sk_id_prev"):
        load(spark, str(tmp_path), "pos_cash_balance")


def test_csv_type_mismatch_raises(spark, tmp_path):
    (tmp_path / "t.csv").write_text("id\n1\nseven\n")
    with pytest.raises(
        SparkRuntimeException, match="id holds a value that is no int: seven"
    ):
        read_table(spark, str(tmp_path / "t.csv"), "csv", "id INT").collect()


def test_application_csv_is_cached_until_source_changes(spark, tmp_path, monkeypatch):
    calls, read_fields = [], csv_files.read_fields
    monkeypatch.setattr(
        csv_files,
        "read_fields",
        lambda *args, **kwargs: calls.append(args) or read_fields(*args, **kwargs),
    )
    text = 'SK_ID_CURR,TARGET,AGE,RATING,JOB\n1,0,40,1,"a\r\nb"\n2,1,N/A,0.5,7\n'
    (tmp_path / "application_train.csv").write_text(text)
    dfs = runtime.run_concurrently(
        spark, *[lambda: load(spark, str(tmp_path), "application_train")] * 3
    )
    assert len(calls) == 1 and all(
        path.endswith(".parquet") for path in dfs[2].inputFiles()
    )
    assert [sql_type for _, sql_type in dfs[0].dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
        "string",
    ]
    assert collect_sorted_rows(dfs[0]) == [
        (1, 0, 40, 1, "a\r\nb"),
        (2, 1, None, 0.5, "7"),
    ]

    (tmp_path / "application_train.csv").write_text(text + "3,0,1,1,x\n")
    assert load(spark, str(tmp_path), "application_train").count() == 3


@pytest.mark.parametrize(
    ("job", "name", "column"),
    [
        ("application_sanity_check", "application_train", "target"),
        ("check_table_keys", "bureau", "sk_id_bureau"),
    ],
)
def test_job_raises_on_missing_column(spark, tiny_dir, tmp_path, job, name, column):
    data_dir = copy_tables(
        tiny_dir, tmp_path, **{name: lambda table: table.drop_columns(column)}
    )
    with pytest.raises(MissingColumnError, match=f"{name} .*{column}"):
        JOBS[job](spark, data_dir)


def test_parse_lines_validates_each_line_independently(table):
    lines = table(
        SCHEMAS["bureau_csv"],
        *(
            ("f", line_no, line)
            for line_no, line in enumerate(["header", "", *EDGE_CASE_CSV_LINES], 1)
        ),
    )
    parsed = deliveries.parse_lines(lines, SCHEMAS["bureau"], "sk_id_curr")
    assert collect_sorted_rows(deliveries.accepted_rows(parsed)) == [
        (5, None, " Active ", 'a "b", c', 0, 7, None, None, None, None, -0.0015),
        (7, *[None] * 10),
    ]
    rejected = collect_sorted_rows(deliveries.rejected_lines(parsed))
    assert [line for _, _, line, _ in rejected] == [
        line for i, line in enumerate(EDGE_CASE_CSV_LINES) if i not in (2, 10)
    ]
    assert [reason for *_, reason in rejected] == [
        "broken quotes",
        "broken quotes",
        "unreadable sk_id_bureau",
        "unreadable days_credit",
        "unreadable sk_id_bureau",
        "unreadable amt_credit_sum",
        "unreadable sk_id_bureau",
        "unreadable amt_credit_sum",
        "no sk_id_curr",
        "wrong field count",
    ]


def test_long_lines_are_parsed_without_truncation(table):
    text = 'say "x", ' * 30_000
    quoted = '"' + text.replace('"', '""') + '"'
    lines = table(
        SCHEMAS["bureau_csv"], ("f", 2, f"1,{quoted}"), ("f", 3, '"",' * 100_000)
    )
    parsed = deliveries.parse_lines(lines, "id INT, note STRING", "id")
    assert collect_sorted_rows(deliveries.accepted_rows(parsed)) == [(1, text)]
    assert deliveries.rejected_lines(parsed).count() == 1


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 3001))
    )
    (tmp_path / "b.csv").write_text("1\n2\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    lines = deliveries.read_lines(session, str(tmp_path))
    assert collect_sorted_rows(
        lines.selectExpr("count(*)", "count_if(line_no = bigint(raw_line))")
    ) == [(3002, 3002)]


def test_ingests_delivery_directly_from_csv_files(spark, tiny_dir, tmp_path):
    for name, lines in (
        pd.read_parquet(f"{tiny_dir}/bureau_csv.parquet")
        .sort_values("line_no")
        .groupby("file_name")
    ):
        (tmp_path / name).write_text("\r\n".join(lines.raw_line), encoding="utf-8")
    ingested = JOBS["ingest_bureau_csv"](spark, "unused", csv_path=str(tmp_path))
    assert_same_table(ingested, run_duckdb_statement(tiny_dir, "ingest_bureau_csv"))


def test_type_inference_rejects_mismatched_headers(table):
    with pytest.raises(DataCheckError):
        deliveries.infer_column_types(
            table(SCHEMAS["bureau_csv"], ("a", 1, "x,y"), ("b", 1, "y,x"))
        )


def test_truncated_completion_marker_is_ignored(spark, tmp_path):
    (tmp_path / "_finished.json").write_text('{"run": ')
    assert files.read_completion_marker(spark, str(tmp_path)) is None


def test_intermediate_tables_use_configured_checkpoint_dir(spark, table):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed = runtime.checkpoint(table("id INT", [1]))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert collect_sorted_rows(checkpointed) == [(1,)]
    assert JobOutput(spark).folder.startswith(str(checkpoint_dir))


def test_cluster_session_does_not_fall_back_to_local_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.ensure_shared_dir(cluster_session)


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(TooLargeError):
        runtime.collect_bounded(spark.range(4), 3, "rows")
