"""Declarative data-quality checks. Each returns offending rows or issue rows;
a check whose table or column is absent is skipped (``check_schema``
reports the absence). All column checks of a table run in one pass."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ISSUE_SCHEMA = "table string, column string, code string, severity string"


def _union(parts: list[DataFrame], empty: DataFrame) -> DataFrame:
    out = empty
    for p in parts:
        out = out.unionByName(p)
    return out


def resolve_column(df: DataFrame, ref) -> str | None:
    """A column reference may list aliases; the first present wins."""
    names = (ref,) if isinstance(ref, str) else tuple(ref)
    for n in names:
        if n in df.columns:
            return n
    return None


def check_not_null(spark: SparkSession, tables: dict[str, DataFrame], spec: dict[str, list]) -> DataFrame:
    """(table, column, code KEY_COLUMN_NULL, severity ERROR, nulls) per column with NULLs."""
    parts = []
    for table, cols in spec.items():
        df = tables.get(table)
        if df is None:
            continue
        present = [c for c in (resolve_column(df, r) for r in cols) if c]
        if not present:
            continue
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present])
        stacked = counts.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("nulls")) for c in present])).alias("x")
        )
        parts.append(
            stacked.select(
                F.lit(table).alias("table"), "x.column", F.lit("KEY_COLUMN_NULL").alias("code"),
                F.lit("ERROR").alias("severity"), F.col("x.nulls").cast("bigint").alias("nulls"),
            ).where(F.col("nulls") > 0)
        )
    return _union(parts, spark.createDataFrame([], ISSUE_SCHEMA + ", nulls bigint"))


def duplicate_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Key values occurring more than once; keys with a NULL part are not counted."""
    nonnull = df
    for c in cols:
        nonnull = nonnull.where(F.col(c).isNotNull())
    return nonnull.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def check_unique(spark: SparkSession, tables: dict[str, DataFrame], spec: dict[str, list]) -> DataFrame:
    """(table, key_columns, key_value, rows, severity) per repeated key value."""
    parts = []
    for table, keys in spec.items():
        df = tables.get(table)
        if df is None:
            continue
        for key in keys:
            cols = [resolve_column(df, r) for r in key]
            if not all(cols):
                continue
            d = duplicate_keys(df, cols)
            parts.append(
                d.select(
                    F.lit(table).alias("table"), F.lit(",".join(cols)).alias("key_columns"),
                    F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("key_value"),
                    F.col("rows").cast("bigint"), F.lit("ERROR").alias("severity"),
                )
            )
    return _union(
        parts, spark.createDataFrame([], "table string, key_columns string, key_value string, rows bigint, severity string")
    )


@dataclass(frozen=True)
class ForeignKey:
    code: str
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str
    severity: str = "ERROR"


def missing_parents(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-NULL child values without a parent, with the number of child rows holding each."""
    vals = child.where(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("_v")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    parents = parent.select(F.col(parent_col).alias("_v")).distinct()
    return vals.join(parents, "_v", "left_anti")


def check_foreign_keys(spark: SparkSession, tables: dict[str, DataFrame], fks: list[ForeignKey]) -> DataFrame:
    parts = []
    for fk in fks:
        child, parent = tables.get(fk.child_table), tables.get(fk.parent_table)
        if child is None or parent is None:
            continue
        if fk.child_column not in child.columns or fk.parent_column not in parent.columns:
            continue
        m = missing_parents(child, fk.child_column, parent, fk.parent_column)
        parts.append(
            m.select(
                F.lit(fk.code).alias("code"), F.lit(fk.severity).alias("severity"),
                F.lit(fk.child_table).alias("child_table"), F.lit(fk.child_column).alias("child_column"),
                F.col("_v").cast("string").alias("value"), F.col("rows").cast("bigint"),
            )
        )
    return _union(
        parts,
        spark.createDataFrame(
            [], "code string, severity string, child_table string, child_column string, value string, rows bigint"
        ),
    )


def check_schema(
    spark: SparkSession, tables: dict[str, DataFrame], required: dict[str, list], core: list[str]
) -> DataFrame:
    """Missing tables and columns (metadata only; no data is read)."""
    rows = []
    if not any(t in tables for t in core):
        rows.append(("*", None, "NORMALIZED_TABLES_NOT_FOUND", "ERROR"))
    else:
        for table, cols in required.items():
            df = tables.get(table)
            if df is None:
                rows.append((table, None, "TABLE_MISSING", "ERROR"))
                continue
            for ref in cols:
                if resolve_column(df, ref) is None:
                    name = ref if isinstance(ref, str) else ref[0]
                    rows.append((table, name, "SCHEMA_MISSING_COLUMNS", "ERROR"))
    return spark.createDataFrame(rows, ISSUE_SCHEMA)


def check_constraints(df: DataFrame, table: str, key_cols: list[str], rules: dict[str, F.Column]) -> DataFrame:
    """Rows failing at least one rule: (table, row_key, rules ascending).

    A rule is a boolean column that must not be false; NULL passes, as in SQL.
    """
    names = sorted(rules)
    failed = F.array_compact(F.array(*[F.when(~F.coalesce(rules[n], F.lit(True)), F.lit(n)) for n in names]))
    out = df.select(
        F.lit(table).alias("table"),
        F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key_cols]).alias("row_key"),
        failed.alias("rules"),
    )
    return out.where(F.size("rules") > 0)


def sample_rows(df: DataFrame, order: list[str], n: int, payload: list[str]) -> DataFrame:
    """First ``n`` rows by ``order`` (NULLs first) as JSON samples with rank 1..k.

    The limit is the feature here: a bounded sample of offending rows.
    """
    from pyspark.sql import Window

    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    top = df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.to_json(F.struct(*[F.col(c) for c in payload])).alias("sample"),
    )
