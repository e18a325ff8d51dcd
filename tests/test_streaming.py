"""Streaming jobs, run to the end of their input, equal their batch definitions."""

import os

from pyspark.sql import functions as F

from routeforge import jobs
from routeforge.plans.queries import request_route
from routeforge.streaming import jobs as streaming


def test_request_volume_equals_batch_counts(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    req = spark.read.parquet(os.path.join(root, "journey_requests.parquet"))
    late = (F.col("received_at") - F.col("requested_at")) > F.expr("INTERVAL 2 hours")
    batch = req.select(
        "request_id", request_route().alias("route"), F.date_trunc("hour", "requested_at").alias("w"), late.alias("l")
    ).groupBy("route", "w").agg(
        F.count_distinct(F.when(~F.col("l"), F.col("request_id"))).alias("on_time"),
        F.count_distinct(F.when(F.col("l"), F.col("request_id"))).alias("late"),
    ).select("route", F.col("w").cast("timestamp").alias("window_start"), "on_time", "late")
    stream = jobs.stream_request_volume(spark, root)
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_streamed_search_equals_top_ten(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    stream = jobs.stream_search_requests(spark, root)
    batch = jobs.rank_bm25(spark, root).where(F.col("rank") <= 10)
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_streamed_ingest_reports_each_snapshot(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    stream = jobs.stream_ingest_feed_files(spark, root)
    files = spark.read.parquet(os.path.join(root, "feed_files.parquet"))
    for (snap,) in files.select("snapshot").distinct().collect():
        batch = jobs.ingest_feed_files(spark, root, snapshot=snap)
        got = stream.where(F.col("snapshot") == snap).drop("snapshot")
        assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def _split_by_time(spark, root, out, table, other_tables):
    """A feed folder whose request log comes as two files, the later requests first, with some copies in both."""
    for name in other_tables:
        os.symlink(os.path.join(root, f"{name}.parquet"), out / f"{name}.parquet")
    rows = spark.read.parquet(os.path.join(root, f"{table}.parquet"))
    middle = rows.selectExpr("percentile_approx(cast(received_at as timestamp), 0.5)").first()[0]
    late = F.col("received_at") >= F.lit(middle)
    copies = rows.where("request_id % 7 = 0")
    return rows.where(late).unionByName(copies), rows.where(~late).unionByName(copies)


def test_searches_are_answered_once_after_a_restart_and_out_of_time_order(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    tables = ["operator_records", "route_records", "stop_records", "route_stop_records"]
    first, second = _split_by_time(spark, root, tmp_path, "search_requests", tables)
    table, work = str(tmp_path / "search_requests.parquet"), str(tmp_path / "work")
    first.coalesce(1).write.parquet(table)
    streaming.stream_search_requests(spark, str(tmp_path), work)
    second.coalesce(1).write.mode("append").parquet(table)
    stream = streaming.stream_search_requests(spark, str(tmp_path), work)
    batch = jobs.rank_bm25(spark, root).where(F.col("rank") <= 10)
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_quotes_are_given_once_after_a_restart_and_out_of_time_order(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    tables = ["operator_records", "route_records", "fare_records"]
    first, second = _split_by_time(spark, root, tmp_path, "journey_requests", tables)
    table, work = str(tmp_path / "journey_requests.parquet"), str(tmp_path / "work")
    first.coalesce(1).write.parquet(table)
    streaming.stream_fare_quotes(spark, str(tmp_path), work)
    second.coalesce(1).write.mode("append").parquet(table)
    stream = streaming.stream_fare_quotes(spark, str(tmp_path), work)
    batch = jobs.lookup_fares(spark, root)
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_volume_counts_every_request_after_a_restart_and_out_of_time_order(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    first, second = _split_by_time(spark, root, tmp_path, "journey_requests", [])
    table, work = str(tmp_path / "journey_requests.parquet"), str(tmp_path / "work")
    first.coalesce(1).write.parquet(table)
    streaming.stream_request_volume(spark, str(tmp_path), work)
    second.coalesce(1).write.mode("append").parquet(table)
    stream = streaming.stream_request_volume(spark, str(tmp_path), work)
    whole = jobs.stream_request_volume(spark, root)
    assert stream.exceptAll(whole).count() == 0 and whole.exceptAll(stream).count() == 0
    listed = spark.read.parquet(f"{work}/late")
    assert listed.count() == whole.agg(F.sum("late")).first()[0] > 0


def test_files_are_read_once_after_a_restart(spark, data_root, tmp_path):
    files = spark.read.parquet(os.path.join(data_root, "sf0.001", "feed_files.parquet"))
    table, work = str(tmp_path / "feed_files.parquet"), str(tmp_path / "work")
    files.where("path LIKE '%BUS%'").coalesce(1).write.parquet(table)
    streaming.stream_ingest_feed_files(spark, str(tmp_path), work)
    files.coalesce(1).write.mode("append").parquet(table)
    stream = streaming.stream_ingest_feed_files(spark, str(tmp_path), work)
    whole = jobs.stream_ingest_feed_files(spark, os.path.join(data_root, "sf0.001"))
    assert stream.exceptAll(whole).count() == 0 and whole.exceptAll(stream).count() == 0
