"""What riders ask for against what the network offers: loads of route stretches, and fares quoted too low."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeforge.functions.keys import canonical_mode, norm_route_id
from routeforge.plans.fares import Fares, quote_requests, route_of_requests
from routeforge.plans.headways import pick_longest_pattern
from routeforge.plans.network import Network

HOURS = [f"h{hour}" for hour in range(24)]


def route_load_profile(requests: DataFrame, net: Network) -> DataFrame:
    """Requested journeys over each stretch between neighbouring stops, and the hour with most of them.

    Each route direction stands for its longest pattern. Requests (each
    request_id once) that don't lead from one of its stops to a later one are
    left out. They are counted per journey and hour before they meet the
    network. A journey then adds one at its first stop and takes one away at
    its last, so the running sum over a pattern's stops is the load, and no
    journey is laid out stop by stop.
    """
    asked = requests.dropDuplicates(["request_id"]).where("1 <= origin_seq AND origin_seq < destination_seq").groupBy(
        canonical_mode("mode").alias("mode"), norm_route_id("route_id").alias("route_id_norm"), F.col("route_seq").cast("bigint").alias("route_seq"),
        "origin_seq", "destination_seq", F.hour("requested_at").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("journeys"))
    longest = pick_longest_pattern(net.route_patterns("quarantine"))
    ridden = asked.join(route_of_requests(net), ["mode", "route_id_norm"]).join(longest, ["route_id", "route_seq"]).where("destination_seq <= stop_count")
    on_off = F.explode(F.array(
        F.struct(F.col("origin_seq").cast("bigint").alias("seq"), F.col("journeys").alias("change")),
        F.struct(F.col("destination_seq").cast("bigint").alias("seq"), (-F.col("journeys")).alias("change")),
    ))
    changes = ridden.select("pattern_id", "hour", on_off.alias("at")).groupBy("pattern_id", F.col("at.seq").alias("seq")).agg(
        *[F.sum(F.when(F.col("hour") == hour, F.col("at.change")).otherwise(0)).alias(name) for hour, name in enumerate(HOURS)]
    )
    stretches = longest.where("stop_count > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("stop_count") - 1)).alias("seq"))
    so_far = Window.partitionBy("pattern_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    loads = stretches.join(changes, ["pattern_id", "seq"], "left").select(
        "route_id", "route_seq", "seq", "pattern_id", F.array(*[F.coalesce(F.sum(name).over(so_far), F.lit(0)) for name in HOURS]).alias("by_hour")
    ).withColumn("peak_journeys", F.array_max("by_hour"))
    return loads.select(
        "route_id", "route_seq", "seq", "pattern_id",
        F.aggregate("by_hour", F.lit(0).cast("bigint"), lambda total, hour: total + hour).alias("journeys"),
        F.when(F.col("peak_journeys") > 0, F.array_position("by_hour", F.col("peak_journeys")) - 1).cast("int").alias("peak_hour"), "peak_journeys",
    )


def direction_fare_gaps(requests: DataFrame, net: Network, fares: Fares) -> DataFrame:
    """Per route: requests quoted below the fare of their own direction, the money lost, and quotes borrowed from another direction.

    Serving fares keep the cheaper of both directions. Quotes are counted per
    route, direction and stop pair before they meet the fares.
    """
    asked = ["route_id", "route_seq", "origin_seq", "destination_seq"]
    quotes = quote_requests(requests, net, fares).where("amount_cents IS NOT NULL AND route_seq IS NOT NULL")
    counted = quotes.groupBy(*asked, "amount_cents").agg(F.count(F.lit(1)).alias("n"))
    own = fares.default_fare_per_direction().select(*asked, F.col("amount_cents").alias("own_cents"))
    gap = F.greatest(F.col("own_cents") - F.col("amount_cents"), F.lit(0))  # an unknown own fare gives 0
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return counted.join(own, asked, "left").groupBy("route_id").agg(
        total("n").alias("quoted"), total(F.when(gap > 0, F.col("n"))).alias("undercharged"), total(gap * F.col("n")).alias("lost_cents"),
        total(F.when(F.col("own_cents").isNull(), F.col("n"))).alias("borrowed"),
    )
