"""Typed reads of text feed values.

Strict casts recognise a value by pattern first, so that a value which
Spark would coerce (``1.50`` as int, ``1e3`` as int) is rejected instead.
A blank value is NULL and never fails.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeforge.functions.text import clean, strip_ws

INT_RE = r"^[+-]?[0-9]+$"
DOUBLE_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?Z?$"


def strict_int(c, type_: str = "int") -> Column:
    """Integer of an optional sign and ASCII digits, else NULL."""
    return _read_int(strip_ws(c), type_)


def _read_int(v: Column, type_: str = "int") -> Column:
    return F.when(v.rlike(INT_RE), v.try_cast(type_))


def strict_double(c) -> Column:
    return _read_double(strip_ws(c))


def _read_double(v: Column) -> Column:
    return F.when(v.rlike(DOUBLE_RE), v.try_cast("double"))


def strict_timestamp(c) -> Column:
    """ISO 8601 date-time with optional fraction and trailing Z, as timestamp_ntz."""
    return _read_timestamp(strip_ws(c))


def _read_timestamp(v: Column) -> Column:
    return F.when(v.rlike(TIMESTAMP_RE), F.rtrim(v, F.lit("Z")).try_cast("timestamp_ntz"))


READ = {"int": _read_int, "double": _read_double, "timestamp": _read_timestamp}


def strict_cast(c, kind: str) -> Column:
    return READ[kind](strip_ws(c))


# Texts that read as their type as they stand, and of plain text those that aren't blank. Others may do so too.
PLAIN_RE = {
    "int": r"[+-]?[0-9]{1,9}",
    "double": r"[+-]?[0-9]+(?:\.[0-9]*)?",
    "timestamp": r"[12][0-9]{3}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
                 r"(?:T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?",
    None: r"[!-~]+",
}


def all_plain(kinds: dict[str, str | None], required: list[str]) -> Column:
    """True when every column surely reads as its kind, and the required ones have a value.

    One match over the joined texts, to spare most records the checks of each value.
    """
    pattern = r"\n".join(PLAIN_RE[kind] if c in required else f"(?:{PLAIN_RE[kind]})?" for c, kind in kinds.items())
    return F.concat_ws("\n", *[F.coalesce(F.col(c), F.lit("")) for c in kinds]).rlike(rf"\A{pattern}\z")


def read_valid(c: str, kind: str) -> Column:
    """A value that is known to read as ``kind`` or to be blank; only one that fails as it stands is stripped."""
    def read(v):
        return F.rtrim(v, F.lit("Z")).try_cast("timestamp_ntz") if kind == "timestamp" else v.try_cast(kind)

    return F.coalesce(read(F.col(c)), read(strip_ws(c)))


def any_fails(values: Column, kind: str) -> Column:
    """True when a non-blank text in an array of stripped texts does not read as ``kind``."""
    return F.exists(values, lambda v: v.isNotNull() & (v != "") & READ[kind](v).isNull())


def cast_fails(c, kind: str) -> Column:
    """True when a non-blank value does not read as ``kind``."""
    return clean(c).isNotNull() & strict_cast(c, kind).isNull()


def lenient_int(c, type_: str = "int") -> Column:
    """Integer allowing surrounding white space and a sign; anything else NULL."""
    return _read_int(strip_ws(c), type_)
