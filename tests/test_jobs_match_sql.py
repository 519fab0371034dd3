"""Run every catalog job on sample, edge-case and empty tables, and compare it with its reference SQL, if any."""

from __future__ import annotations

import importlib
import importlib.util
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import get_physical_plan, create_session_without_broadcast
from tests.comparison import assert_matches_sql
from tests.odd_tables import generate_edge_case_tables, write_tables
from tillstone.queries.catalog import JOBS
from tillstone.sources.store import SnapshotNotFoundError

TIMESTAMP_DEPENDENT_COLUMNS = {"recency_days", "r_score", "rfm_score", "segment"}
SNAPSHOT_READER_JOBS = {"snapshot_history", "snapshot_latest", "feature_validation"}


def get_reference_sql(job: str) -> str | None:
    """Return the job's SQL constant from its sibling `_sql` module, or None if there is no such module."""
    module_name = f"{JOBS[job].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), job.upper())
        if importlib.util.find_spec(module_name)
        else None
    )


def check(spark: SparkSession, job: str, data_dir: Path) -> None:
    result = JOBS[job](spark, str(data_dir))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in get_physical_plan(result)
    if reference_sql := get_reference_sql(job):
        assert_matches_sql(result, reference_sql, data_dir)
    else:
        table = result.toArrow()
        assert {
            name for name in table.column_names if table[name].null_count
        } <= TIMESTAMP_DEPENDENT_COLUMNS


@pytest.fixture(scope="module")
def checks(
    request, spark, data_root, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since single-threaded query planning dominates on tables this small."""
    data_dirs = {
        "sample": data_root / "sf0.001",
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}, files=1),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {}
        for case in selected_cases:
            job, tables = case["job"], case["tables"]
            session = (
                create_session_without_broadcast(spark)
                if tables == "odd"
                else spark.newSession()
            )
            futures[job, tables] = pool.submit(check, session, job, data_dirs[tables])
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("job", JOBS)
def test_job(checks, job, tables):
    if tables == "empty" and job in SNAPSHOT_READER_JOBS:
        with pytest.raises(SnapshotNotFoundError):
            checks[job, tables].result()
    else:
        checks[job, tables].result()
