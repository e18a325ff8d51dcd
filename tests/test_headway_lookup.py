"""Headways at a requested time, against a plain loop over made-up bands, calendars and requests."""

from datetime import date, datetime, timedelta
from itertools import product

from routeforge.plans.headways import WEEKDAYS, headway_slots, headways_at

BANDS = [
    (1, 10, "06:00:00", "09:30:00", 600), (1, 10, "09:00:00", "11:00:00", 300), (1, 11, "06:00:00", "24:00:00", 900),
    (1, 10, "23:30:00", "25:15:00", 1200),  # over midnight
    (2, 12, "20:00:00", "50:00:00", 700),  # into the day after the next
    (2, 10, "07:00:00", "07:00:00", 60), (2, 10, "soon", "08:00:00", 60), (2, 10, None, "08:00:00", 60),
    (2, 10, "06:00:00", "08:00:00", 0), (2, 10, "06:00:00", "08:00:00", None), (2, 99, "06:00:00", "08:00:00", 60),
    (2, 13, "06:00:00", "08:00:00", 60), (2, 14, "06:00:00", "08:00:00", 60), (3, 10, "00:00:00", "00:00:01", 5),
]
CALENDARS = [
    (10, 20260302, 20260306, 1, 1, 1, 1, 1, 0, 0), (11, 20260228, 20260315, 0, 0, 0, 0, 0, 1, 1),
    (12, 20260306, 20260306, None, None, None, None, 1, None, None), (13, None, 20260306, 1, 1, 1, 1, 1, 1, 1),
    (14, 20261399, 20260306, 1, 1, 1, 1, 1, 1, 1),
]


def seconds(text):
    parts = (text or "").split(":")
    return int(parts[0]) * 3600 + int(parts[1]) * 60 + int(parts[2]) if len(parts) == 3 else None


def running(pattern, at):
    found = []
    for (p, service, start, end, headway), (s, first, last, *days) in product(BANDS, CALENDARS):
        since, until = seconds(start), seconds(end)
        if p != pattern or s != service or None in (since, until, headway, first) or headway <= 0 or first > 20261231:
            continue
        for back in range(4):
            day = at.date() - timedelta(back)
            if int(first) <= int(day.strftime("%Y%m%d")) <= last and days[day.weekday()]:
                midnight = datetime.combine(day, datetime.min.time())
                if midnight + timedelta(seconds=since) <= at < midnight + timedelta(seconds=until):
                    found.append(headway)
    return min(found, default=None)


def test_headways_equal_a_plain_loop(spark):
    bands = spark.createDataFrame(BANDS, "pattern_id long, service_id long, start_time string, end_time string, headway_secs long")
    calendars = spark.createDataFrame(CALENDARS, "service_id long, start_date int, end_date int, " + ", ".join(f"{d} tinyint" for d in WEEKDAYS))
    start = datetime(2026, 2, 27)
    times = [start + timedelta(minutes=15 * i, seconds=i % 2 * -1) for i in range(4 * 24 * 14)]
    asked = [(i, pattern, at) for i, (pattern, at) in enumerate(product((1, 2, 3, None), times))]
    requests = spark.createDataFrame(asked, "request_id long, pattern_id long, requested_at timestamp_ntz")
    got = {r.request_id: r.headway_secs for r in headways_at(requests, headway_slots(bands, calendars)).collect()}
    assert got == {i: running(pattern, at) for i, pattern, at in asked}
    assert {600, 300, 900, 1200, 700, 5, None} <= set(got.values())
