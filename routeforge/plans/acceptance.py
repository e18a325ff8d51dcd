"""Set aside the rows that would stop a release, so that the rest can be published.

A row is rejected when it breaks a rule of its own (a missing key value, a
row rule), when an earlier row holds its key, or when it refers to a row that
isn't accepted. Accepted rows stay as they are and keep their ids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeforge.operators.quality import resolve_column
from routeforge.plans import validation as v

#: Every table after those it refers to. Stops and patterns depend on each other and come together.
ORDER = ("operators", "places", "routes", "route_patterns", "pattern_stops", "fare_products", "fare_rules",
         "fare_amounts", "service_calendars", "headway_trips", "headway_frequencies")


def judge_rows(name: str, df: DataFrame) -> DataFrame:
    """``df`` with ``_rule``: the rule of its own that a row breaks, or that its key was taken; else NULL."""
    columns = df.columns
    rows = v.count_visits(df) if name == "pattern_stops" else df
    needed = [resolve_column(df, ref) for ref in v.NOT_NULL[name]]
    broken = [F.when(F.col(c).isNull(), F.lit(f"{name}.{c} is null")) for c in needed]
    broken += [F.when(~rule, F.lit(rule_name)) for rule_name, rule in v.row_rules().get(name, {}).items()]
    rows = rows.select(*columns, F.coalesce(*broken, F.lit(None).cast("string")).alias("_rule"))
    first = [c for c in ("amount_cents", "source_file", "source_row") if c in columns and (c != "amount_cents" or name == "fare_amounts")]
    order = first + [c for c in columns if c not in first]
    for key in v.UNIQUE[name]:
        cols = [resolve_column(df, ref) for ref in key]
        exempt = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols], F.col("_rule").isNotNull())
        # Rows without a whole key don't compete; a hash spreads them over the tasks.
        spread = F.when(exempt, F.xxhash64(*columns))
        place = F.row_number().over(Window.partitionBy(*cols, "_spread").orderBy(*order))
        taken = F.when(~exempt & (F.col("_place") > 1), F.lit(f"{name}.{','.join(cols)} is taken"))
        rows = rows.withColumn("_spread", spread).withColumn("_place", place).select(
            *columns, F.coalesce("_rule", taken).alias("_rule")
        )
    return rows


def refuse(rows: DataFrame, column: str, allowed: DataFrame, rule: str) -> DataFrame:
    """Mark the rows whose ``column`` holds a value that is not among those of ``allowed``, a single column."""
    known = allowed.distinct().toDF("_value").withColumn("_known", F.lit(True))
    lost = F.col(column).isNotNull() & F.col("_known").isNull()
    return rows.join(known, F.col(column) == F.col("_value"), "left").select(
        *[c for c in rows.columns if c != "_rule"], F.coalesce("_rule", F.when(lost, F.lit(rule))).alias("_rule")
    )


def split_rows(tables: dict[str, DataFrame], folder: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Accepted and rejected rows of every table, written apart; the rejected ones have the ``rule`` they broke.

    A pattern with a rejected stop is rejected, and then all its stops are.
    No other table refers to patterns or stops, so one pass in the order of
    the references leaves nothing to reject.
    """
    spark = tables["operators"].sparkSession
    judged: dict[str, DataFrame] = {}

    def accepted(name):
        return judged[name].where("accepted").drop("accepted", "rule")

    def store(name, rows):
        path = f"{folder}/judged/{name}"
        rows = rows.withColumnRenamed("_rule", "rule").withColumn("accepted", F.col("rule").isNull())
        rows.write.partitionBy("accepted").parquet(path)
        # Without rows there are no files to tell the columns.
        judged[name] = spark.read.schema(rows.schema).parquet(path)

    def check_references(name, rows, skip=()):
        for fk in v.FOREIGN_KEYS:
            if fk.child_table == name and fk.severity == "ERROR" and fk.parent_table not in skip:
                rows = refuse(rows, fk.child_column, accepted(fk.parent_table).select(fk.parent_column), fk.code)
        return rows

    for name in ORDER:
        rows = check_references(name, judge_rows(name, tables[name]))
        if name == "route_patterns":
            stops = check_references("pattern_stops", judge_rows("pattern_stops", tables["pattern_stops"]), skip=(name,))
            spoilt = stops.where("_rule IS NOT NULL").select(F.col("pattern_id").alias("_spoilt")).distinct()
            rows = rows.join(spoilt, F.col("pattern_id") == F.col("_spoilt"), "left").withColumn(
                "_rule", F.coalesce("_rule", F.when(F.col("_spoilt").isNotNull(), "PATTERN_HAS_REJECTED_STOP"))
            ).drop("_spoilt")
        store(name, rows)
    return {name: accepted(name) for name in judged}, {
        name: df.where("NOT accepted").drop("accepted") for name, df in judged.items()
    }
