"""Natural keys of the canonical model and the feed's mode naming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeforge.functions.text import col_, strip_ws

# Mode aliases: the peak tram's files are named *_PTRAM.
MODE_ALIASES = {"ptram": "peak_tram"}


def canonical_mode(c) -> Column:
    """Lower-cased mode name with aliases applied."""
    m = F.lower(strip_ws(col_(c)))
    for alias, name in MODE_ALIASES.items():
        m = F.regexp_replace(m, rf"\A{alias}\z", name)
    return m


# The file stem from its first underscore on: either a dot follows some underscore, or the name has no dot.
_MODE_RE = r"(?s)\A(?:.*[/\\])?(?=[^/\\]*_[^/\\]*\.|[^/\\.]*\z)[^/\\_]*(_[^/\\]*?)(?:\.[^/\\.]*)?\z"


def file_name(c) -> Column:
    """Last path segment of a file path (``/`` or ``\\`` separated)."""
    return F.substring_index(F.substring_index(col_(c), "/", -1), "\\", -1)


def mode_from_file(c) -> Column:
    """Mode of a per-mode feed file: the text after the first underscore of
    the file stem, lower-cased (``ROUTE_PTRAM.xml`` gives ``peak_tram``).
    This runs on every record, so the path is read by one expression that is evaluated once."""
    rest = F.nullif(F.regexp_extract(col_(c), _MODE_RE, 1), F.lit(""))
    return canonical_mode(F.substring(rest, 2, 1 << 20))


def operator_key(code) -> Column:
    """``operator:`` plus the stripped, upper-cased company code."""
    return F.concat(F.lit("operator:"), F.upper(strip_ws(col_(code))))


def mode_key(mode, ident) -> Column:
    """``mode:id`` with the id stripped; NULL when either part is NULL."""
    return F.concat(col_(mode), F.lit(":"), strip_ws(col_(ident)))


def norm_route_id(c) -> Column:
    """Stripped id; an all-digit id loses its leading zeros (``000`` is ``0``)."""
    s = strip_ws(col_(c))
    return F.when(s.rlike(r"^[0-9]+$"), F.regexp_replace(s, r"^0+(?=.)", "")).otherwise(s)


def leading_int(c) -> Column:
    """Integer value of the leading ASCII digits, NULL when there are none."""
    digits = F.regexp_extract(strip_ws(col_(c)), r"^([0-9]+)", 1)
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def text_after_last(c, sep: str = ":") -> Column:
    return F.substring_index(col_(c), sep, -1)
