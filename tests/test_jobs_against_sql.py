"""Compare each job's output with its reference SQL statement, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from creditloom.catalog import JOBS
from creditloom.statements import has_statement
from tests.support import (
    assert_same_table,
    write_edge_case_dataset,
    run_duckdb_statement,
    write_minimal_dataset,
)


def pytest_generate_tests(metafunc):
    metafunc.parametrize("job", [name for name in JOBS if has_statement(name)])
    metafunc.parametrize("tables", metafunc.config.getoption("tables").split(","))


@pytest.fixture(scope="module")
def outcomes(request, spark, data_root, tiny_dir, tmp_path_factory):
    """Yield futures for the Spark and DuckDB results of each selected test case.

    Cases run concurrently because a single small job leaves most cores idle.
    """
    generated_dirs = {
        "rough": write_edge_case_dataset(tiny_dir, tmp_path_factory.mktemp("rough")),
        "bare": write_minimal_dataset(tiny_dir, tmp_path_factory.mktemp("bare")),
    }

    def run_case(job, tables):
        data_dir = generated_dirs.get(tables, str(data_root / tables))
        return JOBS[job](spark, data_dir).toArrow(), run_duckdb_statement(data_dir, job)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["tables"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


def test_job_matches_reference_sql(outcomes, job, tables):
    assert_same_table(*outcomes[job, tables].result())
