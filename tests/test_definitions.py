"""Check that each job with a SQL definition matches its rows, column names and types exactly."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from inspect import signature
from pathlib import Path
from uuid import uuid4

import pytest

from gessolake.commands import PACKAGES, discover_commands
from gessolake.definitions import get_sql_definition, definition_file
from tests.plan_rules import assert_scalable
from tests.support import CASES, assert_same_table, run_sql

JOBS_WITH_SQL = {
    name: job
    for name, job in discover_commands().items()
    if definition_file(job).exists()
}


def both_results(job, spark, dataset):
    # Concurrent test cases must not share a database.
    job_kwargs = (
        {"database": f"case_{uuid4().hex}"}
        if "database" in signature(job).parameters
        else {}
    )
    return assert_scalable(job(spark, dataset, **job_kwargs)).toArrow(), run_sql(
        dataset, get_sql_definition(job)
    )


@pytest.fixture(scope="module")
def results(request):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == test_result_equals_definition.__name__
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (params["case"], params["name"]): pool.submit(
            both_results,
            JOBS_WITH_SQL[params["name"]],
            *map(request.getfixturevalue, CASES[params["case"]]),
        )
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("case", CASES)
def test_result_equals_definition(results, case, name):
    assert_same_table(*results.pop((case, name)).result())


def test_every_sql_definition_has_a_job():
    sql_files = {
        file
        for name in PACKAGES
        for file in Path(*import_module(name).__path__).rglob("*.sql")
    }
    assert sql_files == set(map(definition_file, JOBS_WITH_SQL.values()))
