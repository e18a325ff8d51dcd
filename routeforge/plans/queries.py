"""Serving queries and analytics over the serving model.

Parameterized lookups (routes by short name, their stops and fares) and
network-level summaries. Every query is a plan over whole tables; limits
appear only where a top-k report is the feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeforge.functions.keys import canonical_mode, norm_route_id
from routeforge.functions.times import seconds_of_day
from routeforge.plans.fares import Fares, quote_requests, route_of_requests
from routeforge.plans.headways import WEEKDAYS, Headways, headway_slots, headways_at, normalize_calendars
from routeforge.plans.network import Network
from routeforge.plans.serving import Serving


#: Stands for "no mode asked for" in join keys; real codes start at 0.
ANY_MODE = -1


def _served_matching(s: Serving, route_short_name: str, operator_code: str | None) -> DataFrame:
    r = s.routes().where(F.col("route_short_name") == F.lit(route_short_name))
    if operator_code is not None:
        r = r.where(F.col("operator_code") == F.lit(operator_code))
    return r


def find_routes(s: Serving, route_short_name: str = "88X") -> DataFrame:
    r = _served_matching(s, route_short_name, None)
    return r.select(
        "route_id", "operator_code", "route_short_name", "origin_text_tc", "destination_text_tc",
        "journey_time_minutes",
    )


def list_route_stops(s: Serving, route_short_name: str = "88X", operator_code: str | None = None) -> DataFrame:
    r = _served_matching(s, route_short_name, operator_code).select("route_id")
    pats = s.net.route_patterns("quarantine").join(r, "route_id", "left_semi").select(
        "pattern_id", "route_seq", "direction_id"
    )
    stops = s.net.pattern_stops(only_routed=False).join(pats, "pattern_id")
    places = s.places().select("place_id", "name_tc")
    return stops.join(places, "place_id").select("pattern_id", "route_seq", "direction_id", "seq", "place_id", "name_tc")


def list_route_fares(
    s: Serving, route_short_name: str = "88X", operator_code: str | None = None, limit: int = 200
) -> DataFrame:
    """First ``limit`` segments in key order (a bounded report)."""
    r = _served_matching(s, route_short_name, operator_code).select("route_id")
    seg = s.fare_segments().join(r, "route_id", "left_semi")
    order = ["route_id", "fare_product_id", "origin_seq", "dest_from_seq"]
    top = seg.orderBy(*order).limit(limit)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "route_id", "fare_product_id", "origin_seq",
        "dest_from_seq", "dest_to_seq", "amount_cents",
    )


def _ascii_lower(c):
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def search_route_prefix(s: Serving, requests: DataFrame, k: int = 50) -> DataFrame:
    """Served routes whose short name starts with the request text (ASCII case
    ignored), exact match first, then shorter, then by name and id; top ``k``.

    Every prefix of every name, the empty one too, keeps its best ``k`` routes
    per mode and over all modes, and names keep theirs, so requests find their
    answer by equal keys and no letter gathers all routes. Each distinct text
    and mode is answered once.
    """
    once = requests.dropDuplicates(["request_id"]).where(F.col("query_text").isNotNull()).select(
        "request_id", F.col("query_text").alias("q"), F.coalesce("mode_id", F.lit(ANY_MODE)).alias("q_mode")
    )
    asked = once.select("q", "q_mode").distinct()
    routes = s.routes().where(F.col("route_short_name").isNotNull()).select(
        "route_id", "route_short_name", "mode_id", "operator_id", _ascii_lower(F.col("route_short_name")).alias("_low"),
        F.explode(F.array_distinct(F.array(F.lit(ANY_MODE), F.coalesce("mode_id", F.lit(ANY_MODE))))).alias("q_mode"),
    )
    found = ["route_id", "route_short_name", "mode_id", "operator_id"]
    order = [F.length("route_short_name").asc(), F.col("route_short_name").asc(), F.col("route_id").asc()]

    def best(keyed: DataFrame, key: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(key, "q_mode").orderBy(*order))
        return keyed.withColumn("_r", place).where(F.col("_r") <= k).select(key, "q_mode", *found)

    lengths = F.sequence(F.lit(0), F.length("_low"))
    prefixes = best(routes.withColumn("_prefix", F.explode(F.transform(lengths, lambda n: F.substring("_low", F.lit(1), n)))), "_prefix")
    names = best(routes.withColumn("q", F.col("route_short_name")), "q")
    starting = asked.withColumn("_prefix", _ascii_lower(F.col("q"))).join(prefixes, ["_prefix", "q_mode"])
    equal = asked.join(names, ["q", "q_mode"])
    hits = starting.select("q", "q_mode", *found).unionByName(equal.select("q", "q_mode", *found)).distinct()
    exact_first = Window.partitionBy("q", "q_mode").orderBy((F.col("route_short_name") != F.col("q")).asc(), *order)
    answers = hits.withColumn("rank", F.row_number().over(exact_first).cast("int")).where(F.col("rank") <= k)
    return once.join(answers, ["q", "q_mode"]).select("request_id", "rank", *found)


def network_summary_by_operator(s: Serving) -> DataFrame:
    routes = s.routes().select("route_id", "operator_id", "operator_code", "mode_id")
    pats = s.route_patterns().select("pattern_id", "route_id")
    stops = s.pattern_stops().where(F.col("place_id").isNotNull()).select("pattern_id", "place_id")
    seg = s.fare_segments().groupBy("route_id").agg(F.count(F.lit(1)).alias("_segs"))
    per_route = routes.join(seg, "route_id", "left").join(
        pats.groupBy("route_id").agg(F.count(F.lit(1)).alias("_pats")), "route_id", "left"
    )
    base = per_route.groupBy("operator_id", "operator_code", "mode_id").agg(
        F.count_distinct("route_id").alias("routes"),
        F.coalesce(F.sum("_pats"), F.lit(0)).cast("bigint").alias("patterns"),
        F.coalesce(F.sum("_segs"), F.lit(0)).cast("bigint").alias("segments"),
        F.count_if(F.col("_segs").isNull()).cast("bigint").alias("routes_without_fares"),
    )
    places = (
        routes.join(pats, "route_id").join(stops, "pattern_id")
        .groupBy("operator_id", "mode_id").agg(F.count_distinct("place_id").alias("places"))
    )
    return base.join(places, ["operator_id", "mode_id"], "left").select(
        "operator_id", "operator_code", "mode_id", F.col("routes").cast("bigint"), "patterns",
        F.coalesce("places", F.lit(0)).cast("bigint").alias("places"), "segments", "routes_without_fares",
    )


def daily_departures_per_pattern(s: Serving, headways: Headways | None = None) -> DataFrame:
    hw = (headways or Headways.of(s.net)).pattern_headways()
    start, end = seconds_of_day("start_time"), seconds_of_day("end_time")
    deps = F.when(
        start.isNotNull() & end.isNotNull() & (end > start) & (F.col("headway_secs") > 0),
        F.ceil((end - start) / F.col("headway_secs")),
    ).otherwise(F.lit(0)).cast("bigint")
    bands = hw.withColumn("_deps", deps)
    g = bands.groupBy("pattern_id", "service_id").agg(
        F.sum("_deps").cast("bigint").alias("departures"),
        F.min(F.when(F.col("_deps") > 0, F.col("start_time"))).alias("first_departure"),
    )
    cal = normalize_calendars(s.net.feed)
    days = None
    for d in WEEKDAYS:
        one = F.when(F.col(d) == 1, 1).otherwise(0)
        days = one if days is None else days + one
    cal = cal.select("service_id", days.cast("int").alias("active_days"))
    return g.join(cal, "service_id", "left").select(
        "pattern_id", "service_id", "departures", "first_departure", "active_days"
    )


def stop_interchange_ranking(s: Serving, k: int = 100) -> DataFrame:
    stops = s.net.pattern_stops(only_routed=False).where(F.col("place_id").isNotNull()).select("pattern_id", "place_id")
    pats = s.net.route_patterns("quarantine").select("pattern_id", "route_id")
    served = s.routes().select("route_id")
    j = stops.join(pats, "pattern_id").join(served, "route_id")
    g = j.groupBy("place_id").agg(
        F.count_distinct("route_id").alias("routes"), F.count_distinct("pattern_id").alias("patterns")
    )
    order = [F.col("routes").desc(), F.col("patterns").desc(), F.col("place_id").asc()]
    top = g.orderBy(*order).limit(k)
    names = s.places().select("place_id", "name_en")
    w = Window.orderBy(*order)
    return top.join(names, "place_id", "left").select(
        F.row_number().over(w).cast("int").alias("rank"), "place_id", "name_en",
        F.col("routes").cast("bigint"), F.col("patterns").cast("bigint"),
    )


def fare_quotes_by_route_day(s: Serving, requests: DataFrame) -> DataFrame:
    q = quote_requests(requests, s.net, s.fares)
    g = q.groupBy("route_id", F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count("amount_cents").alias("quoted"),
        F.sum("amount_cents").alias("amount_cents"),
    )
    return g.select(
        "route_id", "day", F.col("requests").cast("bigint"), F.col("quoted").cast("bigint"),
        (F.col("requests") - F.col("quoted")).cast("bigint").alias("unquoted"),
        F.col("amount_cents").cast("bigint"),
    )


def fare_segment_coverage(requests: DataFrame, net: Network, fares: Fares) -> DataFrame:
    """Share of the requests of each route that find a fare, and how many board where the route has none."""
    quotes = quote_requests(requests, net, fares).select("request_id", "route_id", "amount_cents", "origin_seq")
    boarding = fares.min_fare_per_pair().select("route_id", "origin_seq").distinct().withColumn("_priced", F.lit(True))
    g = quotes.join(boarding, ["route_id", "origin_seq"], "left").groupBy("route_id").agg(
        F.count(F.lit(1)).alias("requests"), F.count("amount_cents").alias("covered"),
        F.count_if(F.col("_priced").isNull()).alias("missing_boarding"),
    )
    return g.withColumn("coverage", F.col("covered") / F.col("requests"))


def request_route(mode_col: str = "mode", route_col: str = "route_id") -> F.Column:
    """Route of a request: canonical mode, ':' and the zero-stripped route id."""
    return F.concat(canonical_mode(mode_col), F.lit(":"), norm_route_id(route_col))


def lookup_headways(requests: DataFrame, net: Network) -> DataFrame:
    """The headway at the requested time of each journey request (request_id once).

    The pattern is the longest of the requested route and direction. Any
    missing piece gives a NULL headway.
    """
    asked = requests.dropDuplicates(["request_id"]).select(
        "request_id", canonical_mode("mode").alias("mode"), norm_route_id("route_id").alias("route_id_norm"),
        F.col("route_seq").cast("bigint").alias("route_seq"), "requested_at",
    )
    headways = Headways.of(net)
    on_route = asked.join(route_of_requests(net), ["mode", "route_id_norm"], "left")
    on_pattern = on_route.join(headways.longest.select("route_id", "route_seq", "pattern_id"), ["route_id", "route_seq"], "left")
    slots = headway_slots(headways.pattern_headways(), normalize_calendars(net.feed))
    return headways_at(on_pattern, slots).select("request_id", "route_id", "pattern_id", "headway_secs")
