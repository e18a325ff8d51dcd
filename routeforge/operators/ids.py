"""Gap-free integer ids ranked by a text key, without a single-partition window.

A global ``row_number`` would run in one task. Instead the distinct keys
are range-partitioned, sorted and written with their place in the partition
(range bounds are sampled, so the partition membership must be fixed before
it is counted), rows per partition are counted, the running offsets (one row
per partition, so a size bounded by the partition count) are broadcast, and
each key gets its place plus the offset of the partitions before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeforge.session import materialize


def assign_dense_ids(
    df: DataFrame,
    key: str,
    id_col: str = "id",
    by: list[str] | tuple[str, ...] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Distinct non-NULL ``key`` values (per ``by`` group) numbered 1..N in
    ascending binary order. Returns ``by + [key, id_col]``."""
    spark = df.sparkSession
    by = list(by)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = df.select(*by, key).where(F.col(key).isNotNull()).distinct()
    ranged = _in_ranges(keys, [F.col(c).asc_nulls_last() for c in by + [key]], n)
    # A range may hold the end of one group and the start of the next, which then counts from there.
    counts = ranged.groupBy(*by, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    spec = Window.partitionBy(*by) if by else Window
    before = spec.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *by, "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_offset")
    )
    return ranged.join(F.broadcast(offsets), by + ["_part"]).select(
        *by, key, (F.col("_row") + F.col("_offset")).cast("bigint").alias(id_col)
    )


def _in_ranges(df: DataFrame, order: list[F.Column], *n: int) -> DataFrame:
    """``df`` written in ranges of ``order``, with each row's range ``_part`` and place in it ``_row``, from 0.

    Both are read from the running id that Spark gives the sorted rows of a
    partition: its number, then 33 bits that count the rows.
    """
    ranged = df.repartitionByRange(*n, *order).sortWithinPartitions(*order)
    at = F.col("_at")
    return materialize(ranged.withColumn("_at", F.monotonically_increasing_id())).withColumns(
        {"_part": F.shiftright(at, 33), "_row": at.bitwiseAND(F.lit((1 << 33) - 1))}
    ).drop("_at")


def number_rows(df: DataFrame, order: list[F.Column], name: str) -> DataFrame:
    """``df`` with every row's place in ``order``, from 0, as column ``name``.

    As for ids, rows are cut into ranges, sorted and counted there.
    """
    cut = _in_ranges(df, order)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    # one row per range of the shuffle, whatever the number of rows
    return cut.join(F.broadcast(starts), "_part").withColumn(name, F.col("_start") + F.col("_row")).drop(
        "_part", "_start", "_row"
    )
