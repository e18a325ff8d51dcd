"""Integer codes of the serving model's enumerations.

Codes count from 1 in the listed order; NULL or an unknown value is 0.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeforge.functions.text import col_

# Transport modes in code order 1..8.
MODES = ["bus", "gmb", "mtr", "lightrail", "mtr_bus", "ferry", "tram", "peak_tram"]
# Place types in code order 1..8.
PLACE_TYPES = [
    "stop", "station", "station_complex", "pier", "platform", "entrance_exit", "interchange", "other",
]
# Service types in code order 1..6.
SERVICE_TYPES = ["regular", "night", "express", "holiday", "limited", "special"]


def encode(c, values: list[str]) -> Column:
    """Code of ``c`` in ``values`` (1-based), 0 for NULL or unknown."""
    mapping = F.create_map(*chain.from_iterable((F.lit(v), F.lit(i + 1)) for i, v in enumerate(values)))
    return F.coalesce(F.try_element_at(mapping, col_(c)), F.lit(0)).cast("int")


def mode_id(c) -> Column:
    return encode(c, MODES)


def place_type_id(c) -> Column:
    return encode(c, PLACE_TYPES)


def service_type_id(c) -> Column:
    return encode(c, SERVICE_TYPES)
