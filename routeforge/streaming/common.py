"""Shared plumbing for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeforge.session import scratch_path


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (file or folder) read as a stream of landed files."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        # A file source watches a folder: watch the parent, admit only this file name.
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_output(spark: SparkSession, path: str, schema) -> DataFrame:
    """An output folder, or no rows if no batch has written to it yet; any other fault is raised."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def first_arrivals(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """The batch's requests that no earlier batch has handled, each once, whatever their age.

    The ids handled are kept under ``path`` by batch and by the day of
    ``received_at``, which all copies of a request share, so only the batch's
    own days are read. A batch replayed after a restart ignores what it wrote
    itself and so gives the same requests again.
    """
    spark = batch.sparkSession
    day = F.to_date("received_at")
    once = batch.dropDuplicates(["request_id"]).withColumn("_day", day)
    days = [r[0] for r in batch.select(day).distinct().collect()]
    seen = read_output(spark, path, "request_id bigint, batch_id bigint, _day date").where(
        (F.col("batch_id") < batch_id) & (F.col("_day").isin(days) | F.col("_day").isNull())
    )
    fresh = once.join(seen.select("request_id"), "request_id", "left_anti").persist()
    fresh.select("request_id", "_day").write.mode("overwrite").partitionBy("_day").parquet(f"{path}/batch_id={batch_id}")
    return fresh.drop("_day")


def work_dir(spark: SparkSession, name: str, path: str | None) -> str:
    return path or scratch_path(spark, name)


def run_to_end(writer) -> None:
    """Start a query that processes everything available, then stops."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
