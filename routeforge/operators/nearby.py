"""Pairs of points that lie close to each other on a plane."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A cell meets itself and four of its neighbours; the other four meet it.
NEIGHBOURS = [(0, 0), (0, 1), (1, -1), (1, 0), (1, 1)]


def pairs_within(points: DataFrame, distance: float) -> DataFrame:
    """Every pair of rows of ``points`` (id, x, y; ids unique) at most ``distance`` apart: a, b, distance; a < b.

    The plane is cut into square cells as wide as the distance, so two such
    points lie in the same cell or in cells that touch, and meet there by
    equal keys. Only points of neighbouring cells are compared.
    """
    width = max(float(distance), 1.0)
    at = points.select("id", F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y"))
    at = at.withColumns({"cx": F.floor(F.col("x") / width), "cy": F.floor(F.col("y") / width)})
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in NEIGHBOURS])
    near = at.withColumn("o", F.explode(offsets)).select(
        (F.col("cx") + F.col("o.dx")).alias("cx"), (F.col("cy") + F.col("o.dy")).alias("cy"),
        F.col("id").alias("id2"), F.col("x").alias("x2"), F.col("y").alias("y2"),
        ((F.col("o.dx") == 0) & (F.col("o.dy") == 0)).alias("same_cell"),
    )
    apart = F.sqrt((F.col("x") - F.col("x2")) ** 2 + (F.col("y") - F.col("y2")) ** 2)
    return at.join(near, ["cx", "cy"]).where(~F.col("same_cell") | (F.col("id") < F.col("id2"))).where(apart <= F.lit(float(distance))).select(
        F.least("id", "id2").alias("a"), F.greatest("id", "id2").alias("b"), apart.alias("distance")
    )
