"""Streaming jobs over landed tables. Each reads its source as a stream,
keeps its progress in a checkpoint folder (so a restart neither loses nor
repeats input) and writes to an output folder; the returned DataFrame is
the final result read back from that output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeforge.plans.fares import Fares, quote_requests
from routeforge.plans.network import Network
from routeforge.plans.queries import request_route
from routeforge.plans.serving import SEARCH_FIELDS, Serving
from routeforge.session import scratch_path, short_lived_intermediates
from routeforge.sources.tables import Feed
from routeforge.streaming.common import first_arrivals, read_output, run_to_end, table_stream, work_dir


def stream_fare_quotes(
    spark: SparkSession, root: str, path: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Quote each journey request once as it arrives, whatever its age, from the fixed fare segments."""
    base = work_dir(spark, "stream_fare_quotes", path)
    net = Network(Feed(spark, root))
    fares = Fares(net)

    def quote(batch: DataFrame, batch_id: int) -> None:
        fresh = first_arrivals(batch, batch_id, f"{base}/handled")
        quote_requests(fresh, net, fares, dedupe=False).select(
            "request_id", "route_id", "fare_product_id", "amount_cents"
        ).write.mode("overwrite").parquet(f"{base}/quotes/batch_id={batch_id}")
        fresh.unpersist()

    src = table_stream(spark, f"{root}/journey_requests.parquet", max_files_per_trigger)
    run_to_end(src.writeStream.foreachBatch(quote).option("checkpointLocation", f"{base}/checkpoint"))
    ddl = "request_id bigint, route_id bigint, fare_product_id bigint, amount_cents bigint"
    return read_output(spark, f"{base}/quotes", ddl).drop("batch_id")


def stream_request_volume(
    spark: SparkSession, root: str, path: str | None = None, lateness: str = "2 hours",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly distinct requests per route; those received later than ``lateness`` are counted apart and listed.

    Whether a request is late follows from its own two times, not from what
    arrived before it, so files may come in any order. A watermark would drop
    punctual requests of an older file that lands after a newer one.
    """
    base = work_dir(spark, "stream_request_volume", path)
    late = (F.col("received_at") - F.col("requested_at")) > F.expr(f"INTERVAL {lateness}")

    def count(batch: DataFrame, batch_id: int) -> None:
        fresh = first_arrivals(batch, batch_id, f"{base}/handled")
        fresh.where(late).write.mode("overwrite").parquet(f"{base}/late/batch_id={batch_id}")
        fresh.groupBy("route", F.date_trunc("hour", "requested_at").alias("window_start")).agg(
            F.count_if(~late).alias("on_time"), F.count_if(late).alias("late")
        ).write.mode("overwrite").parquet(f"{base}/volume/batch_id={batch_id}")
        fresh.unpersist()

    src = table_stream(spark, f"{root}/journey_requests.parquet", max_files_per_trigger).select(
        "request_id", request_route().alias("route"), "requested_at", "received_at"
    )
    run_to_end(src.writeStream.foreachBatch(count).option("checkpointLocation", f"{base}/checkpoint"))
    volume = read_output(spark, f"{base}/volume", "route string, window_start timestamp_ntz, on_time bigint, late bigint")
    return volume.groupBy("route", F.col("window_start").cast("timestamp").alias("window_start")).agg(
        F.sum("on_time").alias("on_time"), F.sum("late").alias("late")
    )


def stream_search_requests(spark: SparkSession, root: str, path: str | None = None, k: int = 10,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Answer each text search once with its ``k`` best documents, whatever its age."""
    base = work_dir(spark, "stream_search_requests", path)
    serving = Serving(Network(Feed(spark, root)))
    # The index is fixed while the stream runs: materialize it once.
    docs = serving.search_docs().checkpoint()
    postings = serving.search_postings().checkpoint()
    from routeforge.operators.search import doc_lengths, search

    lengths = doc_lengths(docs, "doc_id", SEARCH_FIELDS).checkpoint()
    doc_meta = docs.select("doc_id", "kind", "ref_id", "mode_id", "operator_id")
    out = f"{base}/answers"

    def answer(batch: DataFrame, batch_id: int) -> None:
        fresh = first_arrivals(batch, batch_id, f"{base}/handled")
        with short_lived_intermediates(spark):
            ranked = search(fresh, postings, doc_meta, lengths, k=k).select(
                "request_id", "rank", "doc_id", "kind", "ref_id", "mode_id", "operator_id", "score"
            )
            ranked.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        fresh.unpersist()

    src = table_stream(spark, f"{root}/search_requests.parquet", max_files_per_trigger)
    run_to_end(src.writeStream.foreachBatch(answer).option("checkpointLocation", f"{base}/checkpoint"))
    ddl = "request_id bigint, rank int, doc_id bigint, kind string, ref_id bigint, mode_id int, operator_id bigint, score double"
    return read_output(spark, out, ddl).select(*[c.split()[0] for c in ddl.split(", ")])


def stream_ingest_feed_files(spark: SparkSession, root: str, path: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Classify and parse each landed (snapshot, path) once, append its records, and report per file.

    The files handled are kept as a table by snapshot, of which a batch reads
    only its own snapshots. A replayed batch writes its records to a new folder
    and then its report, which alone tells where a batch's records lie.
    """
    from routeforge.sources import feed_files as ff

    base = work_dir(spark, "stream_ingest_feed_files", path)
    keys, reports = ["snapshot", "path"], f"{base}/reports"
    ddl = ("snapshot string, path string, name string, kind string, mode string, records bigint, status string, "
           "records_folder string, batch_id bigint")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        snapshots = [r[0] for r in batch.select("snapshot").distinct().collect()]
        handled = read_output(spark, reports, ddl).where((F.col("batch_id") < batch_id) & F.col("snapshot").isin(snapshots))
        fresh = batch.dropDuplicates(keys).join(handled.select(*keys), keys, "left_anti").persist()
        folder = scratch_path(spark, "records")
        with short_lived_intermediates(spark):
            report = ff.write_records(fresh, folder, tuple(keys)).withColumn("records_folder", F.lit(folder))
            report.write.mode("overwrite").partitionBy("snapshot").parquet(f"{reports}/batch_id={batch_id}")
        fresh.unpersist()

    src = table_stream(spark, f"{root}/feed_files.parquet", max_files_per_trigger)
    run_to_end(src.writeStream.foreachBatch(ingest).option("checkpointLocation", f"{base}/checkpoint"))
    return read_output(spark, reports, ddl).select(*keys, "name", "kind", "mode", "records", "status")
