"""Drops lines that many documents share, such as menus and notices, and keeps each in its first document.

All of it is Spark's built-in functions. Every line is reduced to a hash of
128 bits, so that documents are compared by small rows of fixed size. A line
that a large part of all documents holds is looked up in a broadcast table
of at most ``MAX_FREQUENT`` rows, so no task gets all of its copies.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeforge.session import materialize

SPACE = " \t\n\v\f\r"
#: A line is frequent if it makes up more than one part in this many of all shared lines; so there are fewer than this.
MAX_FREQUENT = 10_000


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other letter as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def without_lines(text: Column, dropped: Column) -> Column:
    """``text`` without the lines at the ascending positions ``dropped``: the stretches between them, joined."""

    def join_stretches(lines: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda p: p + 1))
        ends = F.concat(dropped, F.array(F.size(lines)))
        return F.array_join(F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, b - a))), "\n")

    return with_value(F.split(text, "\n"), join_stretches)


def drop_shared_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Every document without the lines that ``min_docs`` documents or more share, except in the first of them.

    ``docs`` needs doc_id and text; other columns are ignored. Lines are equal
    if they differ only in white space at their ends and in the case of A-Z;
    those of fewer than ``min_chars`` characters always stay. The first
    document is that of the least doc_id, which keeps all its copies.

    Returns one row per row of ``docs``: doc_id, n_lines (before), n_dropped,
    text (what stays). A null or empty text is one empty line. Rows that
    share a doc_id are one document, each cleaned for itself; rows without a
    doc_id count for nothing and stay whole.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    same_text = F.xxhash64("text")  # tells rows apart that share a doc_id
    keys = F.transform(F.split("text", "\n"), lambda line: lower_ascii(F.btrim(line, F.lit(SPACE))))
    lines = materialize(
        texts.where("doc_id IS NOT NULL")
        .select("doc_id", same_text.alias("row"), F.posexplode(keys).alias("pos", "key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", "row", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    shared = materialize(
        lines.groupBy("h1", "h2")
        .agg(F.count_distinct("doc_id").alias("n"), F.min("doc_id").alias("first"))
        .where(F.col("n") >= min_docs)
    )
    total = shared.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") > total / MAX_FREQUENT
    found = lines.join(F.broadcast(shared.where(frequent).select("h1", "h2", F.col("first").alias("often"))), ["h1", "h2"], "left")
    others = found.where("often IS NULL").drop("often").join(shared.where(~frequent).select("h1", "h2", "first"), ["h1", "h2"])
    dropped = materialize(
        found.where("often < doc_id").select("doc_id", "row", "pos")
        .unionByName(others.where("first < doc_id").select("doc_id", "row", "pos"))
        .groupBy("doc_id", "row")
        .agg(F.sort_array(F.collect_set("pos")).alias("dropped"))
    )
    return texts.withColumn("row", same_text).join(dropped, ["doc_id", "row"], "left").select(
        "doc_id",
        (F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col("dropped"))).alias("text"),
    )
