"""Loads, fare gaps, vehicles, transfers and the exported feed, against plain loops and written-out rows."""

import csv
import math
import random
from collections import Counter
from datetime import datetime
from glob import glob

import pytest
from small_feed import FEED

from routeforge import jobs
from routeforge.operators.nearby import pairs_within

# Made-up requests: mode, route, direction, first and last stop, hour. Route 1 has three stops one way and two the other.
ASKED = [
    ("bus", "001", 1, 1, 3, 8), ("BUS", "1", 1, 1, 2, 9), ("bus", "1", 1, 1, 2, 9), ("bus", "1", 1, 2, 3, 7), ("bus", "1", 2, 1, 2, 23),
    ("bus", "1", 2, 1, 3, 9), ("bus", "1", 1, 0, 2, 9), ("bus", "1", 1, 2, 2, 9), ("bus", "1", None, 1, 2, 9), ("bus", "1", 1, 1, None, 9),
    ("bus", "404", 1, 1, 2, 9), ("ferry", "3", 1, 1, 2, 0), ("ferry", "3", 2, 1, 2, 0),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("feed")
    rows = [(i, m, r, d, a, b, datetime(2026, 3, 2 + i % 5, hour, 30)) for i, (m, r, d, a, b, hour) in enumerate(ASKED)]
    requests = (rows + rows[:3], "request_id long, mode string, route_id string, route_seq int, origin_seq int, destination_seq int, requested_at timestamp_ntz")
    for name, (rows, ddl) in {**FEED, "journey_requests": requests}.items():
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_loads_equal_a_plain_loop(spark, root):
    patterns = {("bus", "1", 1): (1, 1, 3), ("bus", "1", 2): (1, 2, 2), ("bus", "2", 1): (2, 3, 2), ("ferry", "3", 1): (4, 5, 2)}
    want = {}
    for (mode, route, direction), (route_id, pattern, stops) in patterns.items():
        for seq in range(1, stops):
            hours = Counter(
                hour for m, r, d, a, b, hour in ASKED
                if (m.lower(), r.lstrip("0"), d) == (mode, route, direction) and b is not None and 1 <= a <= seq < b <= stops
            )
            peak = max(hours.values(), default=0)
            want[route_id, direction, seq] = (pattern, sum(hours.values()), min((h for h in hours if hours[h] == peak), default=None), peak)
    got = {tuple(r[:3]): tuple(r[3:]) for r in jobs.route_load_profile(spark, root).collect()}
    assert got == want and want[1, 1, 1] == (1, 3, 9, 2)


def test_fares_of_the_own_direction(spark, root):
    # One way the first two stops cost 490, back 300; nobody can pay for three stops back but at the other way's fare.
    got = {r.route_id: tuple(r[1:]) for r in jobs.direction_fare_gaps(spark, root).collect()}
    assert got == {1: (5, 2, 380, 1), 4: (2, 0, 0, 1)}


def test_vehicles_equal_a_plain_loop(spark, root):
    # Both ways of route 1 take 25 minutes: every 8 minutes from 6 to 9, and every 15 from 7 to 25 o'clock.
    starts = [*range(6 * 3600, 9 * 3600, 480), *range(7 * 3600, 25 * 3600, 900)]
    in_use = {t: sum(s <= t < s + 25 * 60 for s in starts) for t in starts}
    peak = max(in_use.values())
    first = min(t for t in starts if in_use[t] == peak)
    clock = f"{first // 3600:02}:{first // 60 % 60:02}:{first % 60:02}"
    got = sorted(tuple(r) for r in jobs.peak_fleet_by_operator(spark, root, "2026-03-04").collect())
    assert [(operator, day.isoformat()) for operator, day, *_ in got] == [(1, f"2026-03-{d:02}") for d in (4, 5, 6, 9, 10)]
    assert {tuple(r[2:]) for r in got} == {(len(starts), peak, clock)}


@pytest.mark.parametrize("distance", [0, 3.5, 40])
def test_close_pairs_equal_a_plain_loop(spark, distance):
    draw = random.Random(5)
    points = [(i, draw.randrange(-60, 60), draw.randrange(-60, 60)) for i in range(150)] + [(200, 7, 7), (201, 7, 7), (202, 7, 7)]
    want = {(a, b): math.hypot(x - u, y - v) for a, x, y in points for b, u, v in points if a < b and math.hypot(x - u, y - v) <= distance}
    got = pairs_within(spark.createDataFrame(points, "id long, x long, y long"), distance).collect()
    assert len(got) == len(want) and {(r.a, r.b): r.distance for r in got} == pytest.approx(want)


def test_transfers_between_places(spark, root):
    assert jobs.find_walking_transfers(spark, root).count() == 0
    ((a, b, metres),) = jobs.find_walking_transfers(spark, root, 600).collect()
    assert (a, b) == (1, 2) and metres == pytest.approx(math.hypot(306, 430))


def test_exported_feed(spark, root, tmp_path):
    folder = str(tmp_path / "gtfs")
    counts = {r.file: r.records for r in jobs.export_gtfs_feed(spark, root, folder, agency_url="https://buses.example/").collect()}
    files = {}
    for name in counts:
        text = "".join(open(part, encoding="utf-8", newline="").read() for part in sorted(glob(f"{folder}/{name}/part-*")))
        files[name[:-4]] = list(csv.DictReader(text.splitlines(keepends=True)))
        assert len(files[name[:-4]]) == counts[name]
    trip = "1-10-06:00:00-09:00:00"
    days = dict(zip("monday tuesday wednesday thursday friday saturday sunday".split(), "1111100"))
    assert files["agency"] == [{"agency_id": "1", "agency_name": "Acme  Buses", "agency_url": "https://buses.example/", "agency_timezone": "Asia/Hong_Kong"}]
    assert [(r["stop_id"], r["stop_name"], r["stop_lat"][:5]) for r in files["stops"]] == [("1", "Pier  Road", "22.31"), ("2", "Market", "22.31")]
    assert files["routes"] == [{"route_id": "1", "agency_id": "1", "route_short_name": "1A", "route_long_name": "Pier - Hill", "route_type": "3"}]
    assert files["trips"] == [{"route_id": "1", "service_id": "10", "trip_id": trip, "trip_headsign": "Hill", "direction_id": "0"}]
    assert files["calendar"] == [{"service_id": "10", **days, "start_date": "20260101", "end_date": "20261231"}]
    assert files["frequencies"] == [{"trip_id": trip, "start_time": "06:00:00", "end_time": "09:00:00", "headway_secs": "480"}]
    assert [tuple(r.values()) for r in files["stop_times"]] == [(trip, "06:00:00", "06:00:00", "1", "1"), (trip, "06:25:00", "06:25:00", "2", "2")]
    # the way back has one stop with a position
    assert [(r.pattern_id, r.reason) for r in spark.read.parquet(f"{folder}/left_out").collect()] == [(2, "stops")]
