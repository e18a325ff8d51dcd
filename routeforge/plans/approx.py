"""Approximate aggregates over the journey-request log: distinct stop pairs
(HyperLogLog++), fare quantiles (Greenwald-Khanna via percentile_approx)
and heavy-hitter routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeforge.functions.keys import canonical_mode
from routeforge.plans.fares import quote_requests
from routeforge.plans.queries import request_route
from routeforge.plans.serving import Serving


def approx_distinct_journey_pairs(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    pair = F.struct(F.col("origin_seq"), F.col("destination_seq"))
    return requests.groupBy(request_route().alias("route")).agg(
        F.approx_count_distinct(pair, rsd).cast("bigint").alias("estimate")
    )


def approx_fare_quantiles(s: Serving, requests: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    q = quote_requests(requests, s.net, s.fares).where(F.col("amount_cents").isNotNull())
    g = q.groupBy(canonical_mode("mode").alias("mode")).agg(
        F.percentile_approx("amount_cents", list(qs), accuracy).alias("v")
    )
    qarr = F.array(*[F.lit(float(x)) for x in qs])
    return g.select("mode", F.explode(F.arrays_zip(qarr.alias("q"), F.col("v").alias("value"))).alias("z")).select(
        "mode", F.col("z.q").alias("q"), F.col("z.value").cast("bigint").alias("value")
    )


def top_requested_routes(requests: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Routes drawing at least ``min_share`` of all rows.

    Per-route counts are combined map-side, so each task holds one counter
    per route it sees (memory bounded by the number of routes, never by the
    number of requests); the total is one scalar.
    """
    counts = requests.groupBy(request_route().alias("route")).agg(F.count(F.lit(1)).alias("n"))
    total = requests.count()
    return counts.select("route", (F.col("n") / F.lit(float(max(total, 1)))).alias("share")).where(
        F.col("share") >= min_share
    )
