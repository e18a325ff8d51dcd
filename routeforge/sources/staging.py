"""Typed staging of the feed's XML record kinds and GTFS text tables.

Every raw value is stripped of Unicode white space and a blank value is
NULL. XML kinds use strict casts: a record is rejected when a declared
cast fails or a required field is missing. GTFS tables use lenient casts:
a value that does not cast becomes NULL and the row stays.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeforge.functions.casts import all_plain, any_fails, cast_fails, lenient_int, read_valid
from routeforge.functions.keys import mode_from_file
from routeforge.functions.text import clean, is_blank, strip_all
from routeforge.sources.tables import LINEAGE, Feed


@dataclass(frozen=True)
class RecordKind:
    name: str
    table: str
    required: list[str]
    casts: dict[str, str] = field(default_factory=dict)
    per_mode: bool = True


_TS = {"last_update_date": "timestamp"}

# The five XML record kinds: staged name, record table, required fields, declared casts.
RECORD_KINDS = {
    "company_code": RecordKind("company_code", "operator_records", ["company_code"], dict(_TS), per_mode=False),
    "route": RecordKind(
        "route", "route_records", ["route_id", "company_code"],
        {"route_type": "int", "special_type": "int", "journey_time": "int", "full_fare": "double", **_TS},
    ),
    "stop": RecordKind("stop", "stop_records", ["stop_id"], {"stop_type": "int", "x": "int", "y": "int", **_TS}),
    "rstop": RecordKind(
        "rstop", "route_stop_records", ["route_id", "route_seq", "stop_seq", "stop_id"],
        {"route_seq": "int", "stop_seq": "int", "stop_pick_drop": "int", **_TS},
    ),
    "fare": RecordKind(
        "fare", "fare_records", ["route_id", "route_seq", "on_seq", "off_seq", "price"],
        {"route_seq": "int", "on_seq": "int", "off_seq": "int", "price": "double", "day_code": "int", **_TS},
    ),
}

_SPARK_TYPES = {"int": "int", "double": "double", "timestamp": "timestamp_ntz"}


class RejectedRecords(Exception):
    """Raised by a strict parse that met a rejected record."""


def _present(df: DataFrame, cols: list[str]) -> list[str]:
    return [c for c in cols if c in df.columns]


def missing_array(kind: RecordKind, df: DataFrame) -> Column:
    """Sorted names of the required fields that are absent, NULL or blank."""
    flags = [
        F.when(is_blank(c), F.lit(c)) if c in df.columns else F.lit(c)
        for c in sorted(kind.required)
    ]
    return F.array_compact(F.array(*flags))


def failed_casts_array(kind: RecordKind, df: DataFrame) -> Column:
    """Structs (field, raw) of the values that fail their declared cast."""
    items = [
        F.when(cast_fails(c, t), F.struct(F.lit(c).alias("field"), clean(c).alias("raw")))
        for c, t in kind.casts.items()
        if c in df.columns
    ]
    if not items:
        return F.array().cast("array<struct<field:string,raw:string>>")
    return F.array_compact(F.array(*items))


def record_mode(kind: RecordKind) -> Column:
    return mode_from_file("source_file") if kind.per_mode else F.lit(None).cast("string")


def rejected_records(kind: RecordKind, records: DataFrame) -> DataFrame:
    """The rejected records with ``_missing`` and ``_bad``, which tell why, and a ``mode`` column."""
    records = records.where(is_rejected(kind, records))
    out = records.withColumn("_missing", missing_array(kind, records)).withColumn(
        "_bad", failed_casts_array(kind, records)
    )
    return out.withColumn("mode", record_mode(kind))


def _by_type(kind: RecordKind, df: DataFrame) -> dict[str | None, list[str]]:
    """The record's fields by declared type; None for plain text."""
    groups: dict[str | None, list[str]] = {}
    for c in df.columns:
        if c not in LINEAGE and not c.startswith("_") and c != "mode":
            groups.setdefault(kind.casts.get(c), []).append(c)
    return groups


def is_rejected(kind: RecordKind, df: DataFrame) -> Column:
    """True for a record that lacks a required field or has a value that fails its cast."""
    present = _present(df, kind.required)
    out = F.lit(len(present) < len(kind.required))
    if present:
        out = out | F.exists(strip_all(present), lambda v: v.isNull() | (v == ""))
    for type_, fields in _by_type(kind, df).items():
        if type_:
            out = out | any_fails(strip_all(fields), type_)
    if len(present) == len(kind.required):
        checked = {c: kind.casts.get(c) for c in df.columns if c in kind.casts or c in kind.required}
        out = ~all_plain(checked, kind.required) & out
    return out


def typed(kind: RecordKind, records: DataFrame) -> DataFrame:
    """Records that pass parse with every text value cleaned and declared fields cast; lineage kept."""
    values = {}
    for type_, fields in _by_type(kind, records).items():
        if type_:
            values |= {c: read_valid(c, type_).alias(c) for c in fields}
        else:
            texts = F.transform(strip_all(fields), lambda v: F.nullif(v, F.lit("")))
            values |= {c: texts[i].alias(c) for i, c in enumerate(fields)}
    return records.select(*[values.get(c, F.col(c)) for c in records.columns])


def staged(feed: Feed, name: str) -> DataFrame:
    """The typed staged table of one kind: records that pass parse, repeats counted once."""
    kind = RECORD_KINDS[name]
    records = feed.records(kind.table)
    kept = records.where(~is_rejected(kind, records))
    return typed(kind, kept.withColumn("mode", record_mode(kind)))


def cast_failures(feed: Feed) -> DataFrame:
    """One row per value that fails its declared type."""
    parts = []
    for name, kind in RECORD_KINDS.items():
        ann = rejected_records(kind, feed.records(kind.table))
        parts.append(
            ann.select(
                F.lit(name).alias("table"), "source_file", F.col("source_row").cast("bigint"),
                F.explode("_bad").alias("b"),
            ).select("table", "source_file", "source_row", "b.field", "b.raw")
        )
    return _union(parts)


def missing_fields(feed: Feed) -> DataFrame:
    """One row per record with at least one missing required field."""
    parts = []
    for name, kind in RECORD_KINDS.items():
        ann = rejected_records(kind, feed.records(kind.table))
        parts.append(
            ann.where(F.size("_missing") > 0).select(
                F.lit(name).alias("table"), "source_file",
                F.col("source_row").cast("bigint"), F.col("_missing").alias("missing"),
            )
        )
    return _union(parts)


def write_staged(feed: Feed, folder: str, strict: bool = True) -> DataFrame:
    """Write one typed table per record kind, by mode, and the rejected values under ``rejected``.

    Returns kept and rejected records per table and mode. With ``strict`` any
    rejected record fails the job before a table is written, naming table,
    file, row and field of the first one (by file and row).
    """
    spark = feed.spark
    quarantine(feed).write.parquet(f"{folder}/rejected")
    rejected = spark.read.parquet(f"{folder}/rejected")
    if strict:
        first = rejected.orderBy("source_file", "source_row", "field").limit(1).collect()
        if first:
            r = first[0]
            raise RejectedRecords(f"rejected record in {r['table']}: file {r['source_file']} row {r['source_row']} field {r['field']} ({r['reason']})")
    mode = F.when(F.col("table") != "company_code", mode_from_file("source_file"))
    lost = rejected.select("table", "source_file", "source_row").distinct().groupBy("table", mode.alias("mode")).agg(F.count(F.lit(1)).alias("rejected"))
    parts = [lost.select("table", "mode", F.lit(0).cast("bigint").alias("rows"), "rejected")]
    for name, kind in RECORD_KINDS.items():
        rows, path = staged(feed, name), f"{folder}/{name}"
        rows.write.partitionBy(*["mode"] * kind.per_mode).parquet(path)
        kept = spark.read.schema(rows.schema).parquet(path).groupBy("mode").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(kept.select(F.lit(name).alias("table"), "mode", "rows", F.lit(0).cast("bigint").alias("rejected")))
    return _union(parts).groupBy("table", "mode").agg(F.sum("rows").alias("rows"), F.sum("rejected").alias("rejected"))


def quarantine(feed: Feed) -> DataFrame:
    """Rejected records with file, row, field, raw value and reason."""
    casts = cast_failures(feed).withColumn("reason", F.lit("cast"))
    missing = missing_fields(feed).select(
        "table", "source_file", "source_row", F.explode("missing").alias("field"),
    ).withColumn("raw", F.lit(None).cast("string")).withColumn("reason", F.lit("missing"))
    return casts.unionByName(missing)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- GTFS text tables -------------------------------------------------------

@dataclass(frozen=True)
class GtfsTable:
    name: str
    table: str
    required: list[str]
    casts: dict[str, str]


# The three GTFS tables: staged name, record table, required columns, lenient casts.
GTFS_TABLES = {
    "calendar": GtfsTable(
        "calendar", "calendar_records", ["service_id", "start_date", "end_date"],
        {"service_id": "bigint", **{d: "tinyint" for d in (
            "monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")},
         "start_date": "int", "end_date": "int"},
    ),
    "trips": GtfsTable("trips", "trip_records", ["route_id", "service_id", "trip_id"],
                       {"route_id": "bigint", "service_id": "bigint"}),
    "frequencies": GtfsTable(
        "frequencies", "frequency_records", ["trip_id", "start_time", "end_time", "headway_secs"],
        {"headway_secs": "int"},
    ),
}


class MissingColumns(Exception):
    """A GTFS table lacks a required column."""


def gtfs_typed(feed: Feed, name: str) -> DataFrame:
    """Typed GTFS table with lenient casts and a ``_nulled`` flag per row."""
    spec = GTFS_TABLES[name]
    raw = feed.records(spec.table)
    absent = [c for c in spec.required if c not in raw.columns]
    if absent:
        raise MissingColumns(f"{name}: missing required column(s) {', '.join(absent)}")
    cols, nulled = [], []
    for c in raw.columns:
        if c in spec.casts:
            v = lenient_int(c, spec.casts[c])
            cols.append(v.alias(c))
            nulled.append(~is_blank(c) & v.isNull())
        else:
            cols.append(F.col(c))
    flag = F.lit(False)
    for n in nulled:
        flag = flag | n
    return raw.select(*cols, flag.alias("_nulled"))


def write_headways(feed: Feed, folder: str) -> DataFrame:
    """Write the typed GTFS tables; returns rows per table and those where a value that didn't cast became NULL."""
    parts = []
    for name in GTFS_TABLES:
        gtfs_typed(feed, name).withColumnRenamed("_nulled", "has_nulled").write.parquet(f"{folder}/{name}")
        parts.append(feed.spark.read.parquet(f"{folder}/{name}").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if("has_nulled").alias("nulled")
        ).select(F.lit(name).alias("table"), "rows", "nulled"))
    return _union(parts)
