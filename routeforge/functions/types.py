"""Type inference for text values, as an aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeforge.functions.text import strip_ws

_WHOLE = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?Z?)?$"


def narrowest_type(c) -> Column:
    """The first of bigint, double, date, timestamp and string that fits every value of a group.

    White space around a value and blank values don't count; a group without
    any other value gives NULL. Each task keeps a few flags per group.
    """
    v = F.nullif(strip_ws(c), F.lit(""))
    real_day = F.substring(v, 1, 10).try_cast("date").isNotNull()
    fits = {
        "bigint": v.rlike(_WHOLE) & v.try_cast("bigint").isNotNull(),
        "double": v.rlike(_NUMBER),
        "date": v.rlike(_DATE) & real_day,
        "timestamp": v.rlike(_TIMESTAMP) & real_day,
        "string": v.isNotNull(),
    }
    return F.coalesce(*[F.when(F.bool_and(F.when(v.isNotNull(), fit)), F.lit(name)) for name, fit in fits.items()])
