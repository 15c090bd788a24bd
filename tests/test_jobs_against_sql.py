"""Compare each job that can be expressed in SQL against its reference query, run in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from darkhours.cli import discover_jobs
from darkhours.plans import statements
from tests import awkward
from tests.builders import write_tables
from tests.compare import assert_same_rows, run_reference_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = sorted(set(JOBS) & set(statements.list_query_names()))


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, tmp_path_factory) -> Path:
    if request.param == "sample":
        return request.getfixturevalue("data_root") / "sf0.001"
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    empty_data_dir = tmp_path_factory.mktemp("empty")
    tables = awkward.generate_tables()
    write_tables(
        empty_data_dir,
        {name: tables[name] if "model" in name else [] for name in tables},
    )
    return empty_data_dir


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Run the selected jobs concurrently, since each is too small to saturate a machine."""
    callspecs = (
        item.callspec for item in request.session.items if hasattr(item, "callspec")
    )
    selected_jobs = sorted(
        {spec.params["stated_job"] for spec in callspecs if "stated_job" in spec.params}
    )

    def run_job(name: str):
        return JOBS[name](spark, str(data_dir)).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("stated_job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, data_dir, stated_job):
    assert_same_rows(
        results[stated_job].result(), run_reference_sql(stated_job, data_dir)
    )
