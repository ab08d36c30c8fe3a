"""Compare every job that has reference SQL against DuckDB on sample, dirty and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from itertools import product

import pyarrow as pa
import pytest

from beatcast.cli import JOBS
from tests.comparing import assert_tables_equal, run_sql

SQL_BY_JOB = {
    name: sql
    for name, job in JOBS.items()
    if find_spec(f"{job.__module__}_sql")
    if (sql := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None))
}

COMPARISON_CASES = list(product(("sample_dir", "dirty_dir", "empty_dir"), SQL_BY_JOB))


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Compute Spark and DuckDB results for the selected cases concurrently, since each leaves most cores idle."""

    def run_case(data_dir: str, name: str) -> tuple[pa.Table, pa.Table]:
        return JOBS[name](spark, data_dir).toArrow(), run_sql(
            SQL_BY_JOB[name], data_dir
        )

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [(params["tables"], params["name"]) for params in selected_params]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (fixture_name, name): pool.submit(
                run_case, request.getfixturevalue(fixture_name), name
            )
            for fixture_name, name in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), COMPARISON_CASES)
def test_job_matches_reference_sql(results, tables, name):
    actual, expected = results[tables, name].result()
    assert len(expected) > 0 or tables != "dirty_dir"
    assert_tables_equal(actual, expected)
