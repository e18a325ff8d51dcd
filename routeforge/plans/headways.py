"""Headways: service calendars, trips read from trip ids, frequency bands
attached to trips and collapsed, and their resolution onto route patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeforge.functions.keys import leading_int
from routeforge.functions.text import strip_ws
from routeforge.functions.times import seconds_of_day
from routeforge.plans.network import Network
from routeforge.sources.staging import gtfs_typed
from routeforge.sources.tables import Feed

WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
SOURCE = "headway_gtfs"


def normalize_calendars(feed: Feed) -> DataFrame:
    """One calendar per service id: the record with the least source_row."""
    c = gtfs_typed(feed, "calendar").where(F.col("service_id").isNotNull())
    attrs = F.struct("start_date", "end_date", *WEEKDAYS)
    return c.groupBy("service_id").agg(
        F.min_by(attrs, F.struct("source_row", "source_file")).alias("c")
    ).select("service_id", "c.*")


_BOUND_RE = r"^\s*\d+[_-]([^_-]+)[_-]\d+[_-]"
_DEPART_RE = r"^\s*\d+[_-][^_-]+[_-]\d+[_-]([^_-]+)"


def _part(t, sep: str, n: int, need: int):
    parts = F.split(t, sep)
    return F.when(F.size(parts) >= need, F.get(parts, n - 1))


def parse_trip_ids(feed: Feed) -> DataFrame:
    """Headway trips: upstream route, direction and first departure from each trip id."""
    trips = gtfs_typed(feed, "trips")
    t = strip_ws("trip_id")
    bound = F.coalesce(
        _part(t, "_", 2, 2), _part(t, "-", 2, 2), F.nullif(F.regexp_extract(t, _BOUND_RE, 1), F.lit(""))
    )
    dep = F.coalesce(
        _part(t, "_", 4, 4), _part(t, "-", 4, 4), F.nullif(F.regexp_extract(t, _DEPART_RE, 1), F.lit(""))
    )
    b = F.upper(strip_ws(bound))
    route_seq = (
        F.when(b.rlike(r"^[0-9]+$"), b.try_cast("bigint"))
        .when(b.isin("O", "OUT", "OUTBOUND", "OB"), F.lit(1).cast("bigint"))
        .when(b.isin("I", "IN", "INBOUND", "IB"), F.lit(2).cast("bigint"))
    )
    departure = (
        F.when((dep.isNull()) | (dep == ""), F.lit(None).cast("string"))
        .when(dep.contains(":"), dep)
        .when(dep.rlike(r"^[0-9]{6}$"), F.concat_ws(":", F.substring(dep, 1, 2), F.substring(dep, 3, 2), F.substring(dep, 5, 2)))
        .when(dep.rlike(r"^[0-9]{4}$"), F.concat(F.substring(dep, 1, 2), F.lit(":"), F.substring(dep, 3, 2), F.lit(":00")))
        .otherwise(dep)
    )
    rows = trips.select(
        "trip_id", F.col("route_id").alias("upstream_route_id"), route_seq.alias("route_seq"),
        "service_id", departure.alias("departure_time"), "source_row",
    )
    # Least service_id (NULLs last: struct ordering puts NULL fields first,
    # hence the is-null flag), then least source_row.
    order = F.struct(F.col("service_id").isNull().alias("sn"), "service_id", "source_row")
    return rows.where(F.col("trip_id").isNotNull()).groupBy("trip_id").agg(
        F.min_by(F.struct("upstream_route_id", "route_seq", "service_id", "departure_time"), order).alias("t")
    ).select("trip_id", "t.*")


def attach_frequencies_to_trips(feed: Feed) -> DataFrame:
    freq = gtfs_typed(feed, "frequencies")
    trips = parse_trip_ids(feed).select(
        "trip_id", "upstream_route_id", "route_seq", "service_id", F.lit(True).alias("_found")
    )
    j = freq.join(trips, "trip_id", "left")
    return j.select(
        F.col("source_row").cast("bigint").alias("source_row"), "trip_id", "upstream_route_id", "route_seq",
        "service_id", "start_time", "end_time", "headway_secs",
        F.when(F.col("_found"), "resolved").otherwise("missing_trip").alias("status"),
    )


def collapse_frequencies(feed: Feed) -> DataFrame:
    """Least headway and least sample trip per route, bound, service and band.
    Grouping treats NULL as a value of its own, as group-by does."""
    r = attach_frequencies_to_trips(feed).where(F.col("status") == "resolved")
    keys = ["upstream_route_id", "route_seq", "service_id", "start_time", "end_time"]
    return r.groupBy(*keys).agg(
        F.min("headway_secs").cast("bigint").alias("headway_secs"), F.min("trip_id").alias("sample_trip_id")
    )


def resolve_upstream_routes(routes: DataFrame) -> DataFrame:
    """Numeric upstream ids to canonical routes; ids naming several routes are ambiguous."""
    r = routes.select(leading_int("upstream_route_id").alias("upstream_route_id"), "route_id").where(
        F.col("upstream_route_id").isNotNull()
    )
    g = r.groupBy("upstream_route_id").agg(
        F.count_distinct("route_id").alias("n_routes"), F.min("route_id").alias("_rid")
    )
    return g.select(
        "upstream_route_id", F.when(F.col("n_routes") <= 1, F.col("_rid")).alias("route_id"),
        F.col("n_routes").cast("bigint").alias("n_routes"),
        F.when(F.col("n_routes") > 1, "ambiguous").otherwise("unique").alias("status"),
    )


def pick_longest_pattern(patterns: DataFrame) -> DataFrame:
    """Per route and direction: the pattern with most stops, ties to the least id."""
    p = patterns.select("route_id", "route_seq", "pattern_id", "stop_count")
    best = F.min(F.struct((-F.col("stop_count")).alias("neg"), "pattern_id"))
    return p.groupBy("route_id", "route_seq").agg(best.alias("b")).select(
        "route_id", "route_seq", F.col("b.pattern_id").alias("pattern_id"),
        (-F.col("b.neg")).cast("bigint").alias("stop_count"),
    )


class Headways:
    """Headway resolution of one feed onto its network's patterns."""

    KEYS = ["upstream_route_id", "route_seq", "service_id", "start_time", "end_time"]

    def __init__(self, collapsed: DataFrame, routes: DataFrame, patterns: DataFrame):
        self.collapsed = collapsed
        self.upstream = resolve_upstream_routes(routes)
        self.longest = pick_longest_pattern(patterns)

    @classmethod
    def of(cls, net: Network) -> Headways:
        return cls(collapse_frequencies(net.feed), net.routes(), net.route_patterns("quarantine"))

    def marked(self) -> DataFrame:
        """Collapsed rows with the markers used to explain and count them."""
        up = self.upstream.select(
            "upstream_route_id", F.col("route_id").alias("_route_id"), F.col("status").alias("_ustatus")
        )
        lp = self.longest.select(
            F.col("route_id").alias("_route_id"), F.col("route_seq").alias("_lp_seq"),
            F.col("pattern_id"),
        )
        j = self.collapsed.join(up, "upstream_route_id", "left")
        j = j.join(lp, (j["_route_id"] == lp["_route_id"]) & (j["route_seq"] == lp["_lp_seq"]), "left").drop(
            lp["_route_id"]
        )
        unique = F.col("_ustatus") == "unique"
        return j.withColumn("_unique", F.coalesce(unique, F.lit(False))).withColumn(
            "_ambiguous", F.coalesce(F.col("_ustatus") == "ambiguous", F.lit(False))
        )

    def pattern_headways(self) -> DataFrame:
        m = self.marked().where(F.col("route_seq").isNotNull() & F.col("_unique") & F.col("pattern_id").isNotNull())
        return m.groupBy("pattern_id", "service_id", "start_time", "end_time").agg(
            F.min("headway_secs").alias("headway_secs"), F.min("sample_trip_id").alias("sample_trip_id")
        )

    def unresolved(self) -> DataFrame:
        m = self.marked()
        reason = (
            F.when(F.col("route_seq").isNull(), "missing_route_seq")
            .when(F.col("_ambiguous"), "ambiguous_upstream_route_id")
            .when(F.col("upstream_route_id").isNotNull() & ~F.col("_unique"), "missing_upstream_route_id")
            .when(F.col("pattern_id").isNull(), "missing_pattern")
        )
        return m.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
            *self.KEYS, "headway_secs", "sample_trip_id", "reason"
        )

    def stats(self) -> DataFrame:
        """One summary row; ``inserted`` counts distinct resolved pattern bands."""
        m = self.marked()
        resolved = F.col("route_seq").isNotNull() & F.col("_unique") & F.col("pattern_id").isNotNull()
        band = F.struct("pattern_id", "service_id", "start_time", "end_time")
        return m.agg(
            F.count_distinct(F.when(resolved, band)).alias("inserted"),
            F.count_if(~F.col("_unique")).alias("missing_route"),
            F.count_if(F.col("_ambiguous")).alias("ambiguous_route"),
            F.count_if(F.col("route_seq").isNull()).alias("missing_route_seq"),
            F.count_if(F.col("_unique") & F.col("route_seq").isNotNull() & F.col("pattern_id").isNull()).alias(
                "missing_pattern"
            ),
        ).select(
            *[F.col(c).cast("bigint") for c in ("inserted", "missing_route", "ambiguous_route", "missing_route_seq", "missing_pattern")]
        )


DAY = 86_400


def service_days(calendars: DataFrame) -> DataFrame:
    """When each service runs: first_day and last_day (NULL unless real dates), and weekdays (0 is Monday)."""
    date = lambda c: F.try_to_date(F.col(c).cast("string"), "yyyyMMdd")
    runs = F.array_compact(F.array(*[F.when(F.col(day) == 1, F.lit(i)) for i, day in enumerate(WEEKDAYS)]))
    return calendars.select("service_id", date("start_date").alias("first_day"), date("end_date").alias("last_day"), runs.alias("weekdays"))


def headway_slots(bands: DataFrame, calendars: DataFrame) -> DataFrame:
    """Every band laid onto the weekdays and clock hours that it covers: what runs on a pattern at an hour.

    ``bands`` are pattern headways. One row per pattern, weekday (0 is Monday)
    and hour with its ``bands``, each with the seconds of that day it covers
    (``since`` included, ``until`` excluded) and the first and last such day.
    The part of a band past 24:00:00 lies on the days after. Bands without a
    positive headway, readable times or a calendar with dates cover nothing.
    """
    timed = bands.where("headway_secs > 0").select(
        "pattern_id", "service_id", "headway_secs", seconds_of_day("start_time").alias("since"), seconds_of_day("end_time").alias("until")
    ).where("since < until")
    hours = timed.join(service_days(calendars), "service_id").where("first_day <= last_day").select(
        "*", F.explode(F.sequence(F.floor(F.col("since") / 3600), F.floor((F.col("until") - 1) / 3600))).alias("clock")
    ).withColumn("later", F.floor(F.col("clock") / 24).cast("int"))  # days after the one that the service runs on
    return hours.select("*", F.explode("weekdays").alias("runs_on")).groupBy(
        "pattern_id", ((F.col("runs_on") + F.col("later")) % 7).alias("weekday"), (F.col("clock") % 24).cast("int").alias("hour")
    ).agg(F.collect_set(F.struct(
        (F.col("since") - F.col("later") * DAY).alias("since"), (F.col("until") - F.col("later") * DAY).alias("until"),
        F.date_add("first_day", F.col("later")).alias("first_day"), F.date_add("last_day", F.col("later")).alias("last_day"),
        "headway_secs",
    )).alias("bands"))


def headways_at(requests: DataFrame, slots: DataFrame, at: str = "requested_at") -> DataFrame:
    """``requests`` with ``headway_secs``, the least among the bands that run on their pattern at the time ``at``.

    Requests meet their slot by equal keys, so each stays one row, and those
    of a busy route are spread over its hours and weekdays.
    """
    day, second = F.to_date(at), F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)
    timed = requests.withColumns({"weekday": F.weekday(at), "hour": F.hour(at), "_day": day, "_second": second})
    covers = lambda b: (b["since"] <= F.col("_second")) & (F.col("_second") < b["until"]) & F.col("_day").between(b["first_day"], b["last_day"])
    running = F.transform(F.filter("bands", covers), lambda b: b["headway_secs"])
    return timed.join(slots, ["pattern_id", "weekday", "hour"], "left").withColumn("headway_secs", F.array_min(running)).drop(
        "weekday", "hour", "_day", "_second", "bands"
    )
