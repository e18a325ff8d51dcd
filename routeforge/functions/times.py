"""GTFS time-of-day text, which may pass 24:00:00."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeforge.functions.text import col_

_HMS = r"^\s*([0-9]+):([0-9]{2}):([0-9]{2})\s*$"


def seconds_of_day(c) -> Column:
    """Seconds after midnight of ``H:MM:SS`` text; NULL when unreadable."""
    s = col_(c)
    ok = s.rlike(_HMS)
    h = F.regexp_extract(s, _HMS, 1).try_cast("bigint")
    m = F.regexp_extract(s, _HMS, 2).try_cast("bigint")
    sec = F.regexp_extract(s, _HMS, 3).try_cast("bigint")
    return F.when(ok, h * 3600 + m * 60 + sec)


def clock_text(seconds: Column) -> Column:
    """``HH:MM:SS`` of seconds after midnight; hours may pass 24."""
    parts = [F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60]
    return F.when(seconds.isNotNull(), F.format_string("%02d:%02d:%02d", *[p.cast("bigint") for p in parts]))
