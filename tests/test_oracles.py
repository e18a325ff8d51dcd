"""Jobs compared with the DuckDB statements that state their results."""

import glob
import os

import duckdb
import pytest

from routeforge import jobs
from routeforge.oracles import ORACLES

JOBS = {
    "normalize_operators": jobs.normalize_operators,
    "pick_canonical_names": jobs.pick_canonical_names_job,
    "find_unknown_route_refs": jobs.find_unknown_route_refs_job,
    "normalize_calendars": jobs.normalize_calendars_job,
    "build_file_manifest": jobs.build_file_manifest,
    "approx_top_requested_routes": jobs.approx_top_requested_routes,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_job_equals_oracle(spark, data_root, name, scale):
    root = os.path.join(data_root, scale)
    con = duckdb.connect()
    for f in glob.glob(os.path.join(root, "*.parquet")):
        con.execute(f"create view {os.path.basename(f)[:-8]} as select * from '{f}'")
    got = sorted(repr(tuple(_norm(x) for x in r)) for r in JOBS[name](spark, root).collect())
    want = sorted(repr(tuple(_norm(x) for x in r)) for r in con.execute(ORACLES[name]).fetchall())
    assert got == want


def test_segments_equal_sql_compression(spark, data_root):
    from routeforge.oracles import COMPRESS_FARE_SEGMENTS_FROM_PAIRS
    from routeforge.plans.fares import Fares
    from routeforge.plans.network import Network
    from routeforge.sources.tables import Feed

    fares = Fares(Network(Feed(spark, os.path.join(data_root, "sf0.001"))))
    pairs = fares.min_fare_per_pair().toPandas()
    con = duckdb.connect()
    con.register("pairs", pairs)
    want = sorted(tuple(int(x) for x in r) for r in con.execute(COMPRESS_FARE_SEGMENTS_FROM_PAIRS).fetchall())
    got = sorted(tuple(int(x) for x in r) for r in fares.fare_segments().collect())
    assert got == want
    from routeforge.plans.fares import expand_fare_segments

    expanded = expand_fare_segments(fares.fare_segments())
    assert expanded.exceptAll(fares.min_fare_per_pair().select(*expanded.columns)).count() == 0
    assert fares.min_fare_per_pair().select(*expanded.columns).exceptAll(expanded).count() == 0
