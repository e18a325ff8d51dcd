"""Range compression of per-position values and lookups into the ranges.

``compress_ranges`` is a gaps-and-islands pass: within a group, rows taken
in ascending position start a new range at the first row, at a gap in the
positions, or at a change of value. ``expand_ranges`` is its exact inverse.
``lookup_in_ranges`` is a range join over fixed blocks of positions: rows and
ranges meet by equal keys and an equal block, which also splits a busy key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compress_ranges(
    df: DataFrame, group: list[str], pos: str, value: str,
    start: str = "range_from", end: str = "range_to",
) -> DataFrame:
    """One row per maximal run of consecutive positions with one value."""
    w = Window.partitionBy(*group).orderBy(pos)
    prev_pos = F.lag(pos).over(w)
    prev_val = F.lag(value).over(w)
    starts = (
        prev_pos.isNull()
        | (F.col(pos) != prev_pos + 1)
        | ~F.col(value).eqNullSafe(prev_val)
    )
    running = Window.partitionBy(*group).orderBy(pos).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = df.select(*group, pos, value, starts.cast("int").alias("_start")).withColumn(
        "_island", F.sum("_start").over(running)
    )
    return marked.groupBy(*group, "_island").agg(
        F.min(pos).alias(start), F.max(pos).alias(end), F.first(value).alias(value)
    ).drop("_island")


def expand_ranges(df: DataFrame, start: str, end: str, pos: str) -> DataFrame:
    """One row per position of every range (inclusive)."""
    rest = [c for c in df.columns if c not in (start, end)]
    return df.select(*rest, F.explode(F.sequence(F.col(start), F.col(end))).alias(pos))


def lookup_in_ranges(
    left: DataFrame, ranges: DataFrame, keys: list[tuple[str, str]], pos: str,
    start: str, end: str, how: str = "left", block: int = 16,
) -> DataFrame:
    """Join each left row to the range of equal keys containing ``pos``.

    ``keys`` pairs left and right column names. The ranges of one key must
    not overlap (true of ``compress_ranges`` output), so each left row
    meets at most one range and no regrouping is needed. A range is repeated
    once for each block of ``block`` positions that it touches.
    """
    at = lambda c: F.floor(F.col(c) / block)
    r = ranges.withColumn("_range_block", F.explode(F.sequence(at(start), at(end)))).alias("_r")
    l_ = left.withColumn("_pos_block", at(pos)).alias("_l")
    cond = [F.col(f"_l.{a}") == F.col(f"_r.{b}") for a, b in [*keys, ("_pos_block", "_range_block")]]
    cond.append(F.col(f"_l.{pos}").between(F.col(f"_r.{start}"), F.col(f"_r.{end}")))
    return l_.join(r, cond, how).drop("_pos_block", "_range_block")
