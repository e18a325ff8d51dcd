"""Reading the feed's record tables.

Each table is one Parquet dataset named after the table under a root
folder. All feed values are text; ``source_file`` and ``source_row``
identify a record, and rows equal in both are copies of one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORD_TABLES = [
    "operator_records",
    "route_records",
    "stop_records",
    "route_stop_records",
    "fare_records",
    "calendar_records",
    "trip_records",
    "frequency_records",
]
LINEAGE = ["source_file", "source_row"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def dedupe_records(df: DataFrame) -> DataFrame:
    """One row per record.

    Rows equal in the lineage columns are whole copies of one record, so a
    plain ``distinct`` (a hash aggregate with map-side combine) gives the
    same rows as de-duplicating on the lineage key, without the sort-based
    ``first`` aggregation that string columns would otherwise need.
    """
    return df.distinct()


class Feed:
    """Lazy access to the tables under one root; each read is a plain scan."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def records(self, name: str) -> DataFrame:
        """A record table with repeated records counted once."""
        return dedupe_records(self.raw(name))
