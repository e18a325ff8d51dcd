"""Bundle assembly, serving build and publishing.

Tables are written in key order as files whose names and bytes follow from
the rows alone, so that a rebuild of the same inputs publishes equal files.
A version folder is put together elsewhere and renamed into place when it is
complete.
"""

from __future__ import annotations

import hashlib
import json
import math
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeforge.operators.ids import number_rows
from routeforge.plans import validation as v
from routeforge.plans.acceptance import ORDER, split_rows
from routeforge.plans.fares import Fares
from routeforge.plans.headways import Headways
from routeforge.plans.network import Network
from routeforge.plans.serving import Serving
from routeforge.session import materialize
from routeforge.sources.feed_files import content_type


class BundleCheckFailed(Exception):
    """Keys or row rules of the bundle failed before writing."""


class VerdictFailed(Exception):
    """The validation verdict forbids publishing."""


# Sort keys of the bundle tables.
TABLE_KEYS = {
    "operators": ["operator_id"], "places": ["place_id"], "routes": ["route_id"],
    "route_patterns": ["pattern_id"], "pattern_stops": ["pattern_id", "seq"],
    "fare_products": ["fare_product_id"], "fare_rules": ["fare_rule_id"],
    "fare_amounts": ["fare_rule_id", "fare_product_id"], "service_calendars": ["service_id"],
    "headway_trips": ["trip_id"],
    "headway_frequencies": ["upstream_route_id", "route_seq", "service_id", "start_time", "end_time"],
    "service_exceptions": ["service_id", "date"],
    "pattern_headways": ["pattern_id", "service_id", "start_time", "end_time"],
    "fare_segments": ["route_id", "fare_product_id", "origin_seq", "dest_from_seq"],
    "search_docs": ["doc_id"], "search_postings": ["term", "doc_id", "field"],
}
SERVICE_TABLES = ["service_calendars", "headway_trips", "headway_frequencies", "service_exceptions"]


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def write_sorted(df: DataFrame, path: str, keys: list[str], rows_per_file: int = 1_000_000) -> int:
    """Write ``df`` under ``path`` as part-NNNNN.parquet files in key order, NULLs last; returns the row count.

    Every file but the last holds ``rows_per_file`` rows and goes on where the
    one before ends. So the files depend on the rows alone, and equal tables
    give equal bytes. Readers that take a file whole, such as checksums, rely
    on files of that size fitting in memory.
    """
    spark = df.sparkSession
    order = [F.col(c).asc_nulls_last() for c in keys + [c for c in df.columns if c not in keys]]
    rows = materialize(df)
    n_rows = rows.count()
    n_files = max(1, math.ceil(n_rows / rows_per_file))
    numbered = number_rows(rows, order, "_file") if n_files > 1 else rows.withColumn("_file", F.lit(0))
    tmp = f"{path}.__writing-{uuid.uuid4().hex[:8]}"
    (
        numbered.withColumn("_file", F.floor(F.col("_file") / rows_per_file).cast("int"))
        .repartition(n_files, "_file").sortWithinPartitions("_file", *order)
        .write.option("compression", "zstd").partitionBy("_file").parquet(tmp)
    )
    fs, tmp_p, jvm = file_system(spark, tmp)
    dest = jvm.org.apache.hadoop.fs.Path(path)
    fs.mkdirs(dest)
    for folder in fs.listStatus(tmp_p):
        if folder.isDirectory():
            number = int(folder.getPath().getName().split("=")[1])
            (part,) = [f.getPath() for f in fs.listStatus(folder.getPath()) if f.getPath().getName().endswith(".parquet")]
            fs.rename(part, jvm.org.apache.hadoop.fs.Path(dest, f"part-{number:05d}.parquet"))
    if n_rows == 0:
        rows.coalesce(1).write.option("compression", "zstd").parquet(f"{tmp}/empty")
        (part,) = [f.getPath() for f in fs.listStatus(jvm.org.apache.hadoop.fs.Path(tmp_p, "empty")) if f.getPath().getName().endswith(".parquet")]
        fs.rename(part, jvm.org.apache.hadoop.fs.Path(dest, "part-00000.parquet"))
    fs.delete(tmp_p, True)
    return n_rows


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p, _ = file_system(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def assemble(sources: dict[str, dict[str, DataFrame]]) -> dict[str, DataFrame]:
    """Merge per-source table sets; a table produced by two sources is an error."""
    out: dict[str, DataFrame] = {}
    for tables in sources.values():
        for name, df in tables.items():
            if name in out:
                raise BundleCheckFailed(f"table {name} is produced by two sources")
            out[name] = df
    return out


def check_bundle(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Foreign keys and row rules; any ERROR fails before anything is written."""
    fk = v.check_foreign_keys(spark, tables).where(F.col("severity") == "ERROR").select("code").limit(1).collect()
    if fk:
        raise BundleCheckFailed(f"commit_bundle: foreign key check {fk[0]['code']} failed")
    bad = v.constraint_rules(tables).limit(1).collect()
    if bad:
        raise BundleCheckFailed(f"commit_bundle: row rule {bad[0]['rules'][0]} failed for {bad[0]['table']} {bad[0]['row_key']}")


def commit_bundle(sources: dict[str, dict[str, DataFrame]], out: str, records: str, headway_mode: str = "full",
                  on_violation: str = "fail", rows_per_file: int = 1_000_000) -> dict[str, int]:
    """Check the canonical tables of all sources and write them as one bundle; returns rows per table.

    ``full`` adds the headways of patterns, ``partial`` then leaves out trips
    and frequencies, and ``none`` leaves out every service table. A broken
    rule fails the job, or with ``quarantine`` sets aside the rows that break
    it; those and the headway resolution counts are written under ``records``.
    """
    tables = assemble(sources)
    spark = tables["operators"].sparkSession
    if on_violation == "quarantine":
        tables |= split_rows({name: tables[name] for name in ORDER}, records)[0]
    if headway_mode == "none":
        tables = {name: df for name, df in tables.items() if name not in SERVICE_TABLES}
    else:
        headways = Headways(tables["headway_frequencies"], tables["routes"], tables["route_patterns"])
        headways.stats().write.parquet(f"{records}/headway_stats")
        tables = assemble({"canonical": tables, "resolved": {"pattern_headways": headways.pattern_headways()}})
    check_bundle(spark, tables)
    if headway_mode == "partial":
        tables = {name: df for name, df in tables.items() if name not in ("headway_trips", "headway_frequencies")}
    return {
        name: write_sorted(df, f"{out}/{name}", TABLE_KEYS[name], rows_per_file) for name, df in tables.items()
    }


def serving_tables(net: Network, fares: Fares | None = None) -> dict[str, DataFrame]:
    s = Serving(net, fares)
    return {
        "operators": s.operators().drop("operator_key"),
        "places": s.places(),
        "routes": s.routes().drop("operator_code", "mode"),
        "route_patterns": s.route_patterns(),
        "pattern_stops": s.pattern_stops(),
        "fare_products": s.fare_products(),
        "fare_segments": s.fare_segments(),
        "search_docs": s.search_docs(),
        "search_postings": s.search_postings(),
    }


def build_serving(net: Network, out: str, rows_per_file: int = 1_000_000, fares: Fares | None = None) -> DataFrame:
    """Write the serving tables; returns table, rows, bytes and build time."""
    spark = net.feed.spark
    rows = []
    for name, df in serving_tables(net, fares).items():
        t0 = time.time()
        n = write_sorted(df, f"{out}/{name}", TABLE_KEYS.get(name, [df.columns[0]]), rows_per_file)
        fs, p, _ = file_system(spark, f"{out}/{name}")
        size = fs.getContentSummary(p).getLength()
        rows.append((name, n, int(size), int((time.time() - t0) * 1000)))
    return spark.createDataFrame(rows, "table string, rows bigint, bytes bigint, build_ms bigint")


def file_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Relative path, size, SHA-256 and content type of every file under ``folder``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    prefix = folder.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("path"), r"^.*?" + prefix.split("://")[-1].replace(".", r"\."), "")
    return files.select(
        rel.alias("path"), F.col("length").cast("bigint").alias("bytes"),
        F.sha2(F.col("content"), 256).alias("sha256"), content_type(rel).alias("content_type"),
    )


def publish(spark: SparkSession, verdict: DataFrame, staged: str, dest_root: str, version: str,
            fail_on_warn: bool = False, refuse_on_failed_validation: bool = True) -> DataFrame:
    """Gate on the verdict, add it with a manifest and checksums, and rename the folder into place.

    Returns path, size, SHA-256 and content type of every published file but
    the manifest. The driver sees one row per file, never their content.
    """
    rows = [r.asDict() for r in verdict.orderBy("source").collect()]
    overall = next(r for r in rows if r["source"] == "overall")
    if refuse_on_failed_validation and (overall["errors"] > 0 or (fail_on_warn and overall["warnings"] > 0)):
        raise VerdictFailed("publish_bundle: validation verdict failed; nothing published")
    fs, src, jvm = file_system(spark, staged)
    final = jvm.org.apache.hadoop.fs.Path(f"{dest_root}/{version}")
    if fs.exists(final):
        raise FileExistsError(f"version {version} is already published")
    listing = [tuple(r) for r in file_listing(spark, staged).collect()]

    def add(name: str, text: str, kind: str) -> None:
        write_text(spark, f"{staged}/{name}", text)
        data = text.encode()
        listing.append((name, len(data), hashlib.sha256(data).hexdigest(), kind))

    add("verdict.json", json.dumps(rows, separators=(",", ":")), "application/json")
    fields = ("path", "bytes", "sha256", "content_type")
    files = [dict(zip(fields, row)) for row in sorted(listing)]
    add("manifest.json", json.dumps({"version": version, "files": files}, separators=(",", ":")), "application/json")
    add("checksums.txt", "".join(f"{sha}  {path}\n" for path, _, sha, _ in sorted(listing)), "text/plain")
    fs.mkdirs(final.getParent())
    if not fs.rename(src, final):
        raise OSError(f"could not publish {version}")
    return spark.createDataFrame(
        [row for row in listing if row[0] != "manifest.json"], "path string, bytes bigint, sha256 string, content_type string"
    )

