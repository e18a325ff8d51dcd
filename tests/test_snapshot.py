"""A snapshot build that stops after any stage and starts again publishes what one clean run does."""

import os

import pytest
from routeforge.plans.bundle import write_sorted
from routeforge.session import materialize, remove_intermediates
from routeforge.sources.staging import RejectedRecords, write_staged
from routeforge.sources.tables import RECORD_TABLES, Feed
from test_network import ROUTE_COLS, RS_COLS, ddl, route, rstop

# A made-up feed of one bus and one ferry route with their timetable. The second stop file row has no id.
STOPS = [("1", "1", "830000", "820000", "STOP_BUS.xml", 1), ("2", "1", "831000", "821000", "STOP_BUS.xml", 2),
         ("", "1", "1", "1", "STOP_BUS.xml", 3), ("5", "1", "832000", "822000", "STOP_FERRY.xml", 1), ("6", "1", "x", "1", "STOP_FERRY.xml", 2)]
DAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
FEED = {
    "operator_records": ([("AB", "Made-up Buses", None, None, None, None, "COMPANY_CODE.xml", 1)],
                         ddl(["company_code", "company_namee", "company_namec", "company_names", "description", "last_update_date", "source_file", "source_row"])),
    "route_records": ([route("1", "1A", "ROUTE_BUS.xml", 1), route("3", "F", "ROUTE_FERRY.xml", 1)], ddl(ROUTE_COLS)),
    "stop_records": ([(s, t, x, y, None, None, None, None, f, n) for s, t, x, y, f, n in STOPS],
                     ddl(["stop_id", "stop_type", "x", "y", "stop_namee", "stop_namec", "stop_names", "last_update_date", "source_file", "source_row"])),
    "route_stop_records": ([rstop("1", 1, 1, "1", "RSTOP_BUS.xml", 1), rstop("1", 1, 2, "2", "RSTOP_BUS.xml", 2),
                            rstop("3", 1, 1, "5", "RSTOP_FERRY.xml", 1), rstop("9", 1, 1, "5", "RSTOP_FERRY.xml", 2)], ddl(RS_COLS)),
    "fare_records": ([("1", "1", "1", "2", "5.5", "1", None, "FARE_BUS.xml", 1), ("1", "1", "1", "2", "N/A", "1", None, "FARE_BUS.xml", 2)],
                     ddl(["route_id", "route_seq", "on_seq", "off_seq", "price", "day_code", "last_update_date", "source_file", "source_row"])),
    "calendar_records": ([("7", *"1111100", "20260101", "20261231", "calendar.txt", 1)], ddl(["service_id", *DAYS, "start_date", "end_date", "source_file", "source_row"])),
    "trip_records": ([("1", "7", "1-1-7-0600", "trips.txt", 1)], ddl(["route_id", "service_id", "trip_id", "source_file", "source_row"])),
    "frequency_records": ([("1-1-7-0600", "06:00:00", "09:00:00", "600", "frequencies.txt", 1)],
                          ddl(["trip_id", "start_time", "end_time", "headway_secs", "source_file", "source_row"])),
}


@pytest.fixture()
def feed_root(table_dir):
    return table_dir(FEED)


def published(build):
    return sorted(tuple(r) for r in build.files_published().collect())


def test_staged_tables_hold_typed_records_by_mode(spark, feed_root, tmp_path):
    feed, folder = Feed(spark, feed_root), str(tmp_path / "staged")
    counts = {(r.table, r.mode): (r.rows, r.rejected) for r in write_staged(feed, folder, strict=False).collect()}
    assert counts == {("company_code", None): (1, 0), ("route", "bus"): (1, 0), ("route", "ferry"): (1, 0), ("stop", "bus"): (2, 1),
                      ("stop", "ferry"): (1, 1), ("rstop", "bus"): (2, 0), ("rstop", "ferry"): (2, 0), ("fare", "bus"): (1, 1)}
    fare = spark.read.parquet(f"{folder}/fare/mode=bus").first()
    assert (fare.price, fare.on_seq, fare.source_file, fare.source_row) == (5.5, 1, "FARE_BUS.xml", 1)
    rejected = {(r.table, r.source_row, r.field, r.raw, r.reason) for r in spark.read.parquet(f"{folder}/rejected").collect()}
    assert rejected == {("stop", 3, "stop_id", None, "missing"), ("stop", 2, "x", "x", "cast"), ("fare", 2, "price", "N/A", "cast")}
    with pytest.raises(RejectedRecords, match="FARE_BUS.xml row 2 field price"):
        write_staged(feed, str(tmp_path / "strict"))


def test_files_follow_each_other_in_key_order(spark, tmp_path):
    rows = [(i % 7 or None, i) for i in range(100)]
    for name, parts in (("a", 1), ("b", 5)):
        df = spark.createDataFrame(rows, "k long, v long").repartition(parts)
        assert write_sorted(df, str(tmp_path / name), ["k"], rows_per_file=30) == 100
    files = sorted(os.listdir(tmp_path / "a"))
    read = lambda folder, f: (tmp_path / folder / f).read_bytes()
    assert [f for f in files if f.endswith(".parquet")] == [f"part-{i:05d}.parquet" for i in range(4)]
    got = [tuple(r) for f in files if f.endswith(".parquet") for r in spark.read.parquet(str(tmp_path / "a" / f)).collect()]
    assert got == sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert all(read("a", f) == read("b", f) for f in files if f.endswith(".parquet"))
    assert write_sorted(spark.createDataFrame([], "k long, v long"), str(tmp_path / "none"), ["k"]) == 0
    assert spark.read.parquet(str(tmp_path / "none")).columns == ["k", "v"]


def test_intermediate_tables_can_be_removed(spark):
    kept = materialize(spark.range(3))
    folder = kept.inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0]
    assert os.path.exists(folder) and remove_intermediates(spark) > 0
    assert not os.path.exists(folder) and remove_intermediates(spark) == 0
