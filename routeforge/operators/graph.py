"""Graph jobs on edge tables: connected components, least boardings and cheapest journeys.

All iterate joins and aggregations and cut lineage with a reliable
checkpoint each round, so a long chain of rounds never grows the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeforge.session import checkpoint_root, materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every node: (node, component = least node id in it, size).

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    contract every component into a star around its least node in a
    logarithmic number of rounds, even for long paths such as a route.
    ``nodes`` has column ``node``; ``edges`` has ``a`` and ``b``.
    """
    checkpoint_root(nodes.sparkSession)
    e = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where(
        F.col("a") != F.col("b")
    ).distinct().checkpoint()

    def both(df):
        return df.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            df.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )

    def large_star(df):
        d = both(df)
        m = d.groupBy("u").agg(F.min("v").alias("m"))
        out = d.join(m, "u").where(F.col("v") > F.col("u")).select(
            F.col("v").alias("x"), F.least(F.col("u"), F.col("m")).alias("y")
        )
        return out.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).where(
            F.col("a") != F.col("b")
        ).distinct()

    def small_star(df):
        d = both(df).where(F.col("v") < F.col("u"))
        m = d.groupBy("u").agg(F.min("v").alias("m"))
        spokes = d.join(m, "u").select(F.col("v").alias("x"), F.col("m").alias("y"))
        hubs = m.select(F.col("u").alias("x"), F.col("m").alias("y"))
        out = spokes.unionByName(hubs)
        return out.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).where(
            F.col("a") != F.col("b")
        ).distinct()

    changed = 1
    while changed:
        nxt = small_star(large_star(e)).checkpoint()
        changed = nxt.join(e, ["a", "b"], "left_anti").limit(1).count() + e.join(nxt, ["a", "b"], "left_anti").limit(1).count()
        e = nxt
    label = both(e).groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("node"), F.least("u", "m").alias("component")
    )
    all_nodes = nodes.select("node").unionByName(e.select(F.col("a").alias("node"))).unionByName(
        e.select(F.col("b").alias("node"))
    ).distinct()
    comp = all_nodes.join(label, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("node", "component", F.col("size").cast("bigint"))


def least_boardings(stops: DataFrame, origin, max_boardings: int = 4) -> DataFrame:
    """Least boardings from ``origin`` to every reachable place.

    ``stops`` has (pattern_id, seq, place_id). Boarding a pattern at a
    stop reaches every later stop of it; transfers happen at one place.
    Each round boards every pattern at its earliest stop among the places
    reached in the previous round, so no pair of stops is ever enumerated.
    """
    spark = stops.sparkSession
    checkpoint_root(spark)
    stops = stops.select("pattern_id", "seq", "place_id")
    reached = spark.createDataFrame([(origin, 0)], "place_id bigint, boardings int")
    frontier = reached.select("place_id")
    for b in range(1, max_boardings + 1):
        board = stops.join(frontier, "place_id").groupBy("pattern_id").agg(F.min("seq").alias("_from"))
        new = (
            stops.join(board, "pattern_id").where(F.col("seq") > F.col("_from")).select("place_id").distinct()
            .join(reached, "place_id", "left_anti")
        )
        new = new.select("place_id", F.lit(b).alias("boardings")).checkpoint()
        if new.limit(1).count() == 0:
            break
        reached = reached.unionByName(new).checkpoint()
        frontier = new.select("place_id")
    return reached


def covering_blocks(since, until) -> F.Column:
    """Aligned blocks of 1, 2, 4, ... positions that together cover ``since`` to ``until``, both included.

    An array of (size, block): block ``b`` of a size covers positions ``b * size`` to ``b * size + size - 1``.
    At each size at most the first and the last block of what is left stick out and are taken.
    """
    left = F.struct(since.cast("long").alias("a"), until.cast("long").alias("b"), F.array().cast("array<struct<size:long,block:long>>").alias("taken"))

    def narrow(state, level):
        size = F.pow(F.lit(2), level).cast("long")
        a, b = state["a"], state["b"]
        first, last = (a <= b) & (a % 2 == 1), (a <= b) & (b % 2 == 0)
        take = lambda use, block: F.when(use, F.array(F.struct(size.alias("size"), block.alias("block")))).otherwise(F.array())
        return F.struct(
            F.shiftright(a + 1, 1).alias("a"), (F.shiftright(b + 1, 1) - 1).alias("b"),
            F.concat(state["taken"], take(first, a), take(last, b)).alias("taken"),
        )

    levels = F.sequence(F.lit(0), F.length(F.bin(until.cast("long"))))
    return F.aggregate(levels, left, narrow, lambda state: state["taken"])


def cheapest_journeys(stops: DataFrame, fares: DataFrame, origin) -> DataFrame:
    """Least cost from ``origin`` to every place that rides can reach, and the fewest rides among those of that cost.

    ``stops`` has (pattern_id, route_id, seq, place_id); ``fares`` has
    (route_id, origin_seq, dest_from_seq, dest_to_seq, amount_cents): a ride
    from the stop at ``origin_seq`` to any later stop in the range. Journeys
    change rides at one place. A fare without an amount, or with one below 0,
    gives no ride.

    Pairs of stops are never listed. A fare's range is cut into a few aligned
    blocks, a place pays its way into blocks, and every stop belongs to one
    block of each size. Each round starts from the places that the last one
    improved, keeps the best way into each block, and ends when none improves.
    """
    checkpoint_root(stops.sparkSession)
    line = ["pattern_id", "size", "block"]
    longest = stops.groupBy("pattern_id").agg(F.max("seq").alias("last_seq"))
    boards = stops.join(fares.where("amount_cents >= 0"), (stops["route_id"] == fares["route_id"]) & (stops["seq"] == fares["origin_seq"]))
    boards = boards.join(longest, "pattern_id").select(
        "place_id", "pattern_id", "amount_cents",
        F.greatest("dest_from_seq", F.col("seq") + 1).alias("since"), F.least("dest_to_seq", "last_seq").alias("until"),
    ).where("since <= until")
    enter = materialize(
        boards.select("place_id", "pattern_id", "amount_cents", F.inline(covering_blocks(F.col("since"), F.col("until"))))
        .groupBy("place_id", *line).agg(F.min("amount_cents").alias("amount_cents"))
    )
    sizes = F.transform(F.sequence(F.lit(0), F.length(F.bin("seq"))), lambda level: F.pow(F.lit(2), level).cast("long"))
    leave = materialize(
        stops.select("pattern_id", "place_id", "seq", F.explode(sizes).alias("size"))
        .select("pattern_id", "size", F.floor(F.col("seq") / F.col("size")).alias("block"), "place_id").distinct()
        .join(enter.select(*line).distinct(), line, "left_semi")
    )
    cost = "struct<amount_cents:bigint,rides:int>"
    best = stops.sparkSession.createDataFrame([(origin, (0, 0))], f"place_id bigint, cost {cost}")
    improved = best
    while True:
        ride = F.struct((F.col("cost.amount_cents") + F.col("amount_cents")).alias("amount_cents"), (F.col("cost.rides") + 1).alias("rides"))
        into = enter.join(improved, "place_id").groupBy(*line).agg(F.min(ride).alias("cost"))
        reached = leave.join(into, line).groupBy("place_id").agg(F.min("cost").alias("new"))
        improved = reached.join(best, "place_id", "left").where("cost IS NULL OR new < cost").select("place_id", F.col("new").cast(cost).alias("cost"))
        improved = materialize(improved)
        if improved.isEmpty():
            return best.select("place_id", "cost.amount_cents", "cost.rides")
        best = materialize(best.join(improved, "place_id", "left_anti").unionByName(improved))
