"""The feed's file drops: classification, record counting, XML field rows,
manifests and manifest verification.

File contents arrive as a binary column, one row per file. Names, kinds,
sizes, hashes and CSV line counts are built-in column expressions. XML and
CSV are parsed inside tasks by small ``mapInPandas`` helpers around the
standard library's parsers; XML files are spread over tasks by path.
"""

from __future__ import annotations

import csv
import io
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeforge.functions.casts import strict_int
from routeforge.functions.keys import canonical_mode, file_name
from routeforge.functions.types import narrowest_type
from routeforge.session import materialize
from routeforge.sources.staging import RECORD_KINDS, missing_array
from routeforge.sources.tables import Feed

XML_PREFIXES = ["STOP", "ROUTE", "RSTOP", "FARE"]
GTFS_FILES = ["CALENDAR.TXT", "TRIPS.TXT", "FREQUENCIES.TXT"]


def snapshot_files(files: DataFrame, snapshot: str | None = None, pick: str = "max") -> DataFrame:
    """Files of one snapshot; by default the greatest (or least) snapshot."""
    if snapshot is not None:
        return files.where(F.col("snapshot") == snapshot)
    agg = F.max("snapshot") if pick == "max" else F.min("snapshot")
    chosen = files.agg(agg.alias("snapshot"))
    return files.join(F.broadcast(chosen), "snapshot", "left_semi")


def classify(files: DataFrame) -> DataFrame:
    """Adds name, kind, mode and record_tag from each path."""
    name = file_name("path")
    up = F.upper(name)
    stem = F.regexp_replace(up, r"\.XML$", "")
    mode_re = r"^(" + "|".join(XML_PREFIXES) + r")_(.+)$"
    is_mode_xml = up.endswith(".XML") & stem.rlike(mode_re)
    kind = (
        F.when(up == "DATA_LAST_UPDATED_DATE.CSV", "freshness_csv")
        .when(up == "COMPANY_CODE.XML", "company_code_xml")
        .when(up.isin(*GTFS_FILES), "gtfs_txt")
        .when(is_mode_xml, "mode_xml")
        .when(up.endswith(".XML"), "error")
        .otherwise("ignored")
    )
    mode = F.when(is_mode_xml & (up != "COMPANY_CODE.XML"), canonical_mode(F.regexp_extract(stem, mode_re, 2)))
    tag = F.when(up == "COMPANY_CODE.XML", "COMPANY_CODE").when(is_mode_xml, F.regexp_extract(stem, mode_re, 1))
    return files.withColumn("name", name).withColumn("kind", kind).withColumn("mode", mode).withColumn(
        "record_tag", tag
    )


def csv_data_lines(content: Column) -> Column:
    """Non-blank lines after the header of a text file."""
    # A cast, unlike a decode, lets text with invalid bytes pass.
    lines = F.split(content.cast("string"), r"\r?\n")
    nonblank = F.size(F.filter(lines, lambda x: F.trim(x) != ""))
    return F.greatest(nonblank - 1, F.lit(0)).cast("bigint")


def _spread(df: DataFrame) -> DataFrame:
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, "_k")


def _keyed(files: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Classified files with ``_k``, one text key over the identifying columns."""
    return classify(files).withColumn("_k", F.concat_ws("\u0001", *[F.col(k) for k in keys]))


def xml_values(files: DataFrame, keys: tuple[str, ...] = ("path",)) -> DataFrame:
    """One row per record and child tag of the recognised XML files, and one with ``record_no`` 0 per well-formed file."""

    def parse(batches):
        """Field values of each file's records, after one row without a record that tells that the file is well-formed."""
        for pdf in batches:
            for key, path, tag, content in zip(pdf["_k"], pdf["path"], pdf["record_tag"], pdf["content"]):
                try:
                    root = ET.fromstring(bytes(content))
                except ET.ParseError:
                    continue
                out, number = [(key, path, tag, 0, None, None)], 0
                for record in root.iter(tag):
                    if len(record):
                        number += 1
                        values = {child.tag: (child.text or "").strip() or None for child in record}
                        out += [(key, path, tag, number, field, value) for field, value in values.items()]
                yield pd.DataFrame(out, columns=["_k", "path", "record_tag", "record_no", "field", "value"])

    c = _keyed(files, keys)
    xml = c.where(F.col("kind").isin("mode_xml", "company_code_xml")).select("_k", "path", "record_tag", "content")
    rows = _spread(xml).mapInPandas(
        parse, "_k string, path string, record_tag string, record_no bigint, field string, value string"
    )
    extra = [k for k in keys if k != "path"]
    if extra:
        rows = rows.join(c.select("_k", *extra), "_k")
    return rows.select(*extra, "path", "record_tag", "record_no", "field", "value")


def xml_field_rows(files: DataFrame, keys: tuple[str, ...] = ("path",)) -> DataFrame:
    """One row per record and child tag of the recognised XML files; extra
    identifying columns in ``keys`` (such as a snapshot) are carried along."""
    return xml_values(files, keys).where("record_no > 0")


def write_records(files: DataFrame, folder: str, keys: tuple[str, ...] = ("path",)) -> DataFrame:
    """Write the records of all recognised files as field values, and report per file what was read.

    XML records lie under ``xml``, by record tag, and those of text files
    under ``text``, each with path and record number. GTFS files that lack a
    required column are listed under ``errors``. The report has name, kind,
    mode, records and status (ok, ignored or error).
    """
    spark, extra = files.sparkSession, [k for k in keys if k != "path"]
    xml = xml_values(files, keys)
    xml.write.partitionBy(*extra, "record_tag").parquet(f"{folder}/xml")
    text = materialize(csv_values(files, keys))
    text.where("record_no > 0").write.parquet(f"{folder}/text")
    text.where("record_no = 0").select(*keys, F.col("field").alias("column")).write.parquet(f"{folder}/errors")
    read = spark.read.schema(xml.schema).parquet(f"{folder}/xml").groupBy(*keys).agg(F.max("record_no").alias("records"))
    c = classify(files.dropDuplicates(list(keys)))
    lines = c.where(F.col("kind").isin("freshness_csv", "gtfs_txt")).select(*keys, csv_data_lines(F.col("content")).alias("records"))
    is_xml = F.col("kind").isin("mode_xml", "company_code_xml")
    status = F.when(F.col("kind").isin("ignored", "error"), F.col("kind")).when(is_xml & F.col("records").isNull(), "error").otherwise("ok")
    return c.select(*keys, "name", "kind", "mode").join(read.unionByName(lines), list(keys), "left").select(
        *extra, "path", "name", "kind", "mode", "records", status.alias("status")
    )


# The columns that each GTFS file must have.
GTFS_COLUMNS = {
    "CALENDAR.TXT": ["service_id", "start_date", "end_date"],
    "TRIPS.TXT": ["route_id", "service_id", "trip_id"],
    "FREQUENCIES.TXT": ["trip_id", "start_time", "end_time", "headway_secs"],
}


def csv_values(files: DataFrame, keys: tuple[str, ...] = ("path",), read_incomplete: bool = False) -> DataFrame:
    """One row per record and field of the recognised text files.

    A GTFS file that lacks a required column gives one row for each such
    column, with ``record_no`` 0 and the column as ``field``; its records are
    read only with ``read_incomplete``. Invalid bytes become replacement
    characters in their own value and spoil nothing else.
    """
    required, rows_per_batch, columns = GTFS_COLUMNS, 100_000, [*keys, "record_no", "field", "value"]

    def parse(batches):
        csv.field_size_limit(2**31 - 1)
        for pdf in batches:
            for *file, name, content in zip(*(pdf[c] for c in (*keys, "name", "content"))):
                text = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", errors="replace", newline="")
                lines = csv.reader(text)
                header = next(lines, [])
                absent = [c for c in required.get(name.upper(), []) if c not in header]
                out = [(*file, 0, c, None) for c in absent]
                records = (line for line in lines if line) if read_incomplete or not absent else ()
                for no, line in enumerate(records, 1):
                    record = dict.fromkeys(header) | dict(zip(header, line))
                    out += [(*file, no, field, value or None) for field, value in record.items()]
                    if len(out) >= rows_per_batch:
                        yield pd.DataFrame(out, columns=columns)
                        out = []
                yield pd.DataFrame(out, columns=columns)

    text_files = classify(files.dropDuplicates(list(keys))).where(F.col("kind").isin("freshness_csv", "gtfs_txt"))
    return text_files.select(*keys, "name", "content").mapInPandas(
        parse, ", ".join(f"{k} string" for k in keys) + ", record_no bigint, field string, value string"
    )


def csv_field_rows(files: DataFrame) -> DataFrame:
    """One row per record and field of the text files that have all required columns."""
    return csv_values(files).where("record_no > 0")


# The fields that identify a record, per staged table.
RECORD_FIELDS = {
    "company_code": ["COMPANY_CODE"], "stop": ["STOP_ID"], "route": ["ROUTE_ID"],
    "rstop": ["ROUTE_ID", "ROUTE_SEQ", "STOP_SEQ"],
    "fare": ["ROUTE_ID", "ROUTE_SEQ", "ON_SEQ", "OFF_SEQ", "DAY_CODE"],
    "calendar": ["service_id"], "trips": ["trip_id"], "frequencies": ["trip_id", "start_time", "end_time"],
}


def keyed_values(files: DataFrame) -> DataFrame:
    """Distinct (table, mode, record_key, field, value) of all records of the XML and GTFS files."""
    xml = xml_field_rows(files).withColumn("table", F.lower("record_tag")).drop("record_tag")
    gtfs = csv_field_rows(files).withColumn("table", F.lower(F.regexp_extract(file_name("path"), r"^([^.]*)\.[tT]", 1)))
    rows = xml.unionByName(gtfs.where(F.col("table") != ""))
    key = F.when(F.lit(False), "")
    for table, fields in RECORD_FIELDS.items():
        parts = [F.coalesce(F.max(F.when(F.col("field") == f, F.col("value"))), F.lit("")) for f in fields]
        key = key.when(F.first("table") == table, F.concat_ws("|", *parts))
    keys = rows.groupBy("path", "table", "record_no").agg(key.alias("record_key"))
    modes = classify(files).select("path", "mode").distinct()
    return rows.join(keys, ["path", "table", "record_no"]).join(modes, "path").select(
        "table", "mode", "record_key", "field", "value"
    ).distinct()


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Records added, removed or changed between two sets of files, with the fields that differ.

    Records that share a key count together; order, paths and exact repeats don't matter.
    """
    sides = keyed_values(old).withColumn("side", F.lit(1)).unionByName(keyed_values(new).withColumn("side", F.lit(2)))
    record = ["table", "mode", "record_key"]
    # A value in both sides has the sum 3. Missing values only tell that the record is there.
    values = sides.groupBy(*record, "field", "value").agg(F.sum("side").alias("sides"))
    differs = F.col("value").isNotNull() & (F.col("sides") != 3)
    found = values.groupBy(*record).agg(
        F.bit_or("sides").alias("sides"), F.array_sort(F.collect_set(F.when(differs, F.col("field")))).alias("fields")
    )
    status = F.when(F.col("sides") == 1, "removed").when(F.col("sides") == 2, "added").when(F.size("fields") > 0, "changed")
    return found.withColumn("status", status).where("status IS NOT NULL").select(
        *record, "status", F.when(F.col("status") == "changed", F.col("fields")).alias("fields")
    )


def typed_values(files: DataFrame) -> DataFrame:
    """(table, mode, field, value) of every record of all recognised files, incomplete ones included."""
    once = files.dropDuplicates(["path"])
    rows = xml_values(once).drop("record_tag").unionByName(csv_values(once, read_incomplete=True)).where("record_no > 0")
    table = (
        F.when(F.col("kind") == "freshness_csv", "data_last_updated")
        .when(F.col("kind") == "gtfs_txt", F.regexp_extract(F.lower("name"), r"^([^.]*)", 1))
        .otherwise(F.lower("record_tag"))
    )
    return classify(rows).select(table.alias("table"), "mode", "field", "value")


def compare_schemas(old: DataFrame, new: DataFrame) -> DataFrame:
    """The fields of two sets of files with the narrowest type that fits all their values on each side.

    ``status`` is added, removed, changed (another type, or values on one side
    only) or same. Both sides are typed in one aggregation.
    """
    sides = typed_values(old).withColumn("side", F.lit("old")).unionByName(typed_values(new).withColumn("side", F.lit("new")))
    on = lambda side: F.col("side") == side
    fields = sides.groupBy("table", "mode", "field").agg(
        F.bool_or(on("old")).alias("before"), F.bool_or(on("new")).alias("after"),
        narrowest_type(F.when(on("old"), F.col("value"))).alias("old_type"), narrowest_type(F.when(on("new"), F.col("value"))).alias("new_type"),
    )
    status = F.when(~F.col("before"), "added").when(~F.col("after"), "removed").when(
        F.col("old_type").eqNullSafe(F.col("new_type")), "same").otherwise("changed")
    return fields.select("table", "mode", "field", status.alias("status"), "old_type", "new_type")


def content_type(path: Column) -> Column:
    return (
        F.when(path.endswith(".json"), "application/json")
        .when(path.endswith(".txt"), "text/plain")
        .when(path.endswith(".sqlite"), "application/x-sqlite3")
    )


def manifest(files: DataFrame) -> DataFrame:
    """Size, SHA-256, content type and checksum line per file."""
    sha = F.sha2(F.col("content"), 256)
    return files.select(
        "path", F.length("content").cast("bigint").alias("bytes"), sha.alias("sha256"),
        content_type(F.col("path")).alias("content_type"),
        F.concat(sha, F.lit("  "), F.col("path")).alias("line"),
    )


def unsafe_path(path: Column) -> Column:
    return path.startswith("/") | path.contains("\\") | path.rlike(r"(^|/)\.\.(/|$)")


def verify(old_manifest: DataFrame, new_files: DataFrame) -> DataFrame:
    """Compare new files with an old manifest: unsafe, missing, unlisted, changed or ok."""
    old = old_manifest.select("path", F.col("bytes").alias("old_bytes"), F.col("sha256").alias("old_sha256"))
    new = manifest(new_files).select("path", F.col("bytes").alias("new_bytes"), F.col("sha256").alias("new_sha256"))
    j = old.join(new, "path", "full_outer")
    status = (
        F.when(unsafe_path(F.col("path")), "unsafe")
        .when(F.col("new_sha256").isNull(), "missing")
        .when(F.col("old_sha256").isNull(), "unlisted")
        .when((F.col("old_bytes") != F.col("new_bytes")) | (F.col("old_sha256") != F.col("new_sha256")), "changed")
        .otherwise("ok")
    )
    j = j.withColumn("status", status)
    severity = F.when(F.col("status").isin("unsafe", "missing", "changed"), "error").when(
        F.col("status") == "unlisted", "warn"
    )
    return j.select("path", "status", severity.alias("severity"), "old_sha256", "new_sha256")


# The fields of the XML records that the network is built from, by record table.
NETWORK_FIELDS = {
    "operator_records": ("COMPANY_CODE", ["company_code", "company_namee", "company_namec", "company_names"]),
    "stop_records": ("STOP", ["stop_id", "stop_type", "x", "y"]),
    "route_records": ("ROUTE", [
        "route_id", "company_code", "district", "route_namee", "special_type", "journey_time", "loc_start_namee", "loc_start_namec",
        "loc_start_names", "loc_end_namee", "loc_end_namec", "loc_end_names",
    ]),
    "route_stop_records": ("RSTOP", ["route_id", "route_seq", "stop_seq", "stop_id", "stop_namee", "stop_namec", "stop_names"]),
}


class FileFeed(Feed):
    """The feed's network tables, read from the XML files of one snapshot instead of record tables.

    Each record's path and number are its lineage. Records that lack a
    required field, or whose sequence numbers aren't integers, are left out.
    """

    def __init__(self, files: DataFrame):
        super().__init__(files.sparkSession, "")
        self.files = files.dropDuplicates(["path"])
        self._values = None

    def raw(self, name: str) -> DataFrame:
        if self._values is None:
            self._values = materialize(xml_field_rows(self.files))
        tag, fields = NETWORK_FIELDS[name]
        values = self._values.where(F.col("record_tag") == tag)
        value_of = [F.max(F.when(F.col("field") == f.upper(), F.col("value"))).alias(f) for f in fields]
        rows = values.groupBy(F.col("path").alias("source_file"), F.col("record_no").alias("source_row")).agg(*value_of)
        (kind,) = [k for k in RECORD_KINDS.values() if k.table == name]
        for field in fields:
            if field.endswith("_seq"):
                rows = rows.where(strict_int(field, "bigint").isNotNull())
        return rows.where(F.size(missing_array(kind, rows)) == 0).select(*fields, "source_file", "source_row")
