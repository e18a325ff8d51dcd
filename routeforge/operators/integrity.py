"""Table profiles: row count, column names and a schema hash."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def schema_hash(df: DataFrame) -> str:
    """SHA-256 of the JSON array of {name, nullable, type} per column (compact)."""
    cols = [{"name": f.name, "nullable": f.nullable, "type": f.dataType.simpleString()} for f in df.schema.fields]
    return hashlib.sha256(json.dumps(cols, separators=(",", ":"), ensure_ascii=False).encode("utf-8")).hexdigest()


def profile(name: str, df: DataFrame) -> DataFrame:
    """One row: table, rows, columns, schema_hash. Only the count reads data."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit(name).alias("table"), "rows",
        F.array(*[F.lit(c) for c in df.columns]).alias("columns"),
        F.lit(schema_hash(df)).alias("schema_hash"),
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        p = profile(name, df)
        out = p if out is None else out.unionByName(p)
    return out
