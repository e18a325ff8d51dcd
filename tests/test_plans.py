"""Plan shape: headline jobs stay on the JVM and never form a Cartesian product."""

import os

import pytest

from routeforge import jobs

HEADLINE = ["lookup_fares", "compress_fare_segments", "rank_bm25", "search_route_prefix", "validate_canonical"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HEADLINE)
def test_no_python_and_no_cartesian(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, f"{name}: {bad}"


def test_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.lookup_fares(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    scans = [line for line in text.splitlines() if "journey_requests" in line and "ReadSchema" in line]
    assert scans and all("channel" not in s for s in scans)


def test_serving_jobs_read_only_the_tables_they_need(spark, data_root, tmp_path):
    import os

    from routeforge import jobs

    needs = {
        "rekey_operators": ["operator_records"],
        "find_routes": ["operator_records", "route_records"],
        "lookup_fares": ["route_records", "fare_records", "journey_requests"],
    }
    for name, tables in needs.items():
        folder = tmp_path / name
        folder.mkdir()
        for table in tables:
            os.symlink(os.path.join(data_root, "sf0.001", f"{table}.parquet"), folder / f"{table}.parquet")
        assert getattr(jobs, name)(spark, str(folder)).count() > 0
