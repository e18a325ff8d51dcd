"""Cheapest journeys against Dijkstra's algorithm on made-up networks."""

import heapq
import random

from pyspark.sql import functions as F

from routeforge.operators.graph import cheapest_journeys, covering_blocks

STOPS = "pattern_id long, route_id long, seq long, place_id long"
FARES = "route_id long, origin_seq long, dest_from_seq long, dest_to_seq long, amount_cents long"


def dijkstra(stops, fares, origin):
    rides = {}
    for pattern, route, i, place in stops:
        for r, start, since, until, amount in fares:
            if r == route and start == i and amount is not None and amount >= 0:
                for p, _, j, to in stops:
                    if p == pattern and j > i and since <= j <= until:
                        rides.setdefault(place, []).append((amount, to))
    done, queue = {}, [(0, 0, origin)]
    while queue:
        amount, count, place = heapq.heappop(queue)
        if place not in done:
            done[place] = (amount, count)
            for more, to in rides.get(place, []):
                heapq.heappush(queue, (amount + more, count + 1, to))
    return sorted((place, *cost) for place, cost in done.items())


def journeys(spark, stops, fares, origin):
    out = cheapest_journeys(spark.createDataFrame(stops, STOPS), spark.createDataFrame(fares, FARES), origin)
    return sorted(tuple(r) for r in out.collect())


def test_a_cheaper_journey_may_take_more_rides(spark):
    stops = [(1, 1, 1, 10), (1, 1, 2, 20), (2, 2, 1, 10), (2, 2, 2, 30), (3, 3, 1, 30), (3, 3, 2, 20), (4, 4, 1, 20), (4, 4, 2, 40), (5, 5, 1, 50), (5, 5, 2, 10)]
    fares = [(1, 1, 2, 2, 900), (2, 1, 2, 2, 300), (3, 1, 2, 2, 300), (4, 1, 2, 2, None), (5, 1, 2, 2, 100)]
    assert journeys(spark, stops, fares, 10) == [(10, 0, 0), (20, 600, 2), (30, 300, 1)]


def test_journeys_equal_dijkstra(spark):
    draw = random.Random(4)
    stops, fares = [], []
    for route in range(1, 9):
        length = draw.randint(2, 23)
        for pattern in (2 * route, 2 * route + 1):
            stops += [(pattern, route, seq, draw.randint(1, 45)) for seq in range(1, length + 1)]
        for start in range(1, length):
            at = start - 1  # some ranges begin before the boarding stop or end after the last one
            while at < length:
                until = at + draw.randint(0, 9)
                if draw.random() < 0.8:
                    fares.append((route, start, at, until, draw.choice([0, 100, 250, 400, 1000, -5])))
                at = until + 1
    for origin in (stops[0][3], stops[40][3]):
        expected = dijkstra(stops, fares, origin)
        assert len(expected) > 10 and journeys(spark, stops, fares, origin) == expected


def test_blocks_cover_a_range_once(spark):
    ranges = spark.range(1, 40).select(F.col("id").alias("a")).join(spark.range(1, 40).select(F.col("id").alias("b")), F.expr("a <= b"))
    for a, b, blocks in ranges.select("a", "b", covering_blocks(F.col("a"), F.col("b"))).collect():
        assert sorted(i for size, n in blocks for i in range(size * n, size * n + size)) == list(range(a, b + 1))
        assert len(blocks) <= 12
