"""The timetable that headway bands imply: vehicles on the road, and its export as a GTFS feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeforge.functions.times import clock_text, seconds_of_day
from routeforge.plans.headways import WEEKDAYS, Headways, normalize_calendars, service_days
from routeforge.plans.layers import count_rows
from routeforge.plans.serving import Serving
from routeforge.session import materialize


def peak_fleet(s: Serving, first_date: str) -> DataFrame:
    """Departures, most vehicles in use at once and the first such moment, per operator and date of a week.

    A departure takes a vehicle for the route's journey time. Departures and
    returns are added up per second of a service's day, before services are
    laid onto dates, so an operator's day has at most one row per second.
    Bands of routes that aren't served or have no journey time are left out.
    """
    bands = Headways.of(s.net).pattern_headways().where("headway_secs > 0").select(
        "pattern_id", "service_id", "headway_secs", seconds_of_day("start_time").alias("since"), seconds_of_day("end_time").alias("until")
    ).where("since < until")
    routes = s.routes().where("journey_time_minutes > 0").select("route_id", "operator_id", "journey_time_minutes")
    patterns = s.net.route_patterns("quarantine").select("pattern_id", "route_id").join(routes, "route_id")
    departures = bands.join(patterns, "pattern_id").select(
        "operator_id", "service_id", "journey_time_minutes", F.explode(F.sequence("since", F.col("until") - 1, "headway_secs")).alias("at")
    )
    moves = departures.select("operator_id", "service_id", F.explode(F.array(
        F.struct(F.col("at").alias("second"), F.lit(1).alias("change"), F.lit(1).alias("departures")),
        F.struct((F.col("at") + 60 * F.col("journey_time_minutes")).alias("second"), F.lit(-1).alias("change"), F.lit(0).alias("departures")),
    )).alias("m")).select("operator_id", "service_id", "m.*")
    totals = [F.sum("change").alias("change"), F.sum("departures").alias("departures")]
    start = F.lit(first_date).cast("date")
    dates = service_days(normalize_calendars(s.net.feed)).select("*", F.explode(F.sequence(start, F.date_add(start, 6))).alias("date")).where(
        F.col("date").between(F.col("first_day"), F.col("last_day")) & F.array_contains("weekdays", F.weekday("date"))
    ).select("service_id", "date")
    per_day = moves.groupBy("operator_id", "service_id", "second").agg(*totals).join(dates, "service_id").groupBy("operator_id", "date", "second").agg(*totals)
    so_far = Window.partitionBy("operator_id", "date").orderBy("second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_use = per_day.withColumn("vehicles", F.sum("change").over(so_far))
    busiest = F.max(F.struct("vehicles", (-F.col("second")).alias("before")))
    return in_use.groupBy("operator_id", "date").agg(F.sum("departures").alias("departures"), busiest.alias("peak")).select(
        "operator_id", "date", "departures", F.col("peak.vehicles").alias("peak_vehicles"), clock_text(-F.col("peak.before")).alias("peak_time")
    )


# Route types of the GTFS standard, by mode.
ROUTE_TYPES = {"bus": 3, "gmb": 3, "mtr_bus": 3, "mtr": 1, "lightrail": 0, "tram": 0, "ferry": 4, "peak_tram": 7}

_CLOCK = r"^[0-9]{2,}:[0-5][0-9]:[0-5][0-9]$"


class GtfsFeed:
    """The network and its headways as tables of a GTFS feed.

    Each pattern headway that can be exported gives one trip and one
    frequency. ``left_out`` holds the others, each with its first reason:
    headway, times, service, route, journey_time or stops. The tables hold
    only what exported trips use.
    """

    def __init__(self, s: Serving, agency_url: str, timezone: str):
        self.s, self.agency_url, self.timezone = s, agency_url, timezone
        places = s.first_places().where("hk80_x > 0 AND hk80_y > 0").select("place_id", "name_en", "name_tc", "lat", "lon")
        order = Window.partitionBy("pattern_id")
        self.calls = materialize(s.net.pattern_stops().join(places, "place_id").select(
            "pattern_id", "seq", "place_id", "name_en", "name_tc", "lat", "lon",
            (F.row_number().over(order.orderBy("seq")) - 1).alias("call"), F.count(F.lit(1)).over(order).alias("calls"),
        ))
        bands = materialize(self._bands())
        self.left_out = bands.where("reason IS NOT NULL").select("pattern_id", "service_id", "start_time", "end_time", "headway_secs", "reason")
        self.bands = bands.where("reason IS NULL")

    def _bands(self) -> DataFrame:
        """Pattern headways with what trips need and the first reason against an export."""
        services = service_days(normalize_calendars(self.s.net.feed)).where("first_day <= last_day").select("service_id", F.lit(True).alias("_runs"))
        patterns = self.s.net.route_patterns("quarantine").select("pattern_id", "route_id", "direction_id", "headsign_en", "headsign_tc")
        routes = self.s.routes().select("route_id", "operator_id", "journey_time_minutes")
        stops = self.calls.where("call = 1").select("pattern_id", F.lit(True).alias("_stops"))
        found = Headways.of(self.s.net).pattern_headways().join(services, "service_id", "left").join(patterns, "pattern_id", "left").join(
            routes, "route_id", "left").join(stops, "pattern_id", "left")
        timed = F.col("start_time").rlike(_CLOCK) & F.col("end_time").rlike(_CLOCK) & (seconds_of_day("start_time") < seconds_of_day("end_time"))
        needs = {
            "headway": F.col("headway_secs") > 0, "times": timed, "service": F.col("_runs"), "route": F.col("operator_id").isNotNull(),
            "journey_time": F.col("journey_time_minutes") > 0, "stops": F.col("_stops"),
        }
        reason = F.coalesce(*[F.when(~F.coalesce(met, F.lit(False)), F.lit(name)) for name, met in needs.items()])
        trip = F.concat_ws("-", "pattern_id", "service_id", "start_time", "end_time")
        return found.select("*", reason.alias("reason"), trip.alias("trip_id")).drop("_runs", "_stops")

    def tables(self) -> dict[str, tuple[DataFrame, list[str]]]:
        """Each file's records and the fields that order them."""
        used = lambda df, key: df.join(self.bands.select(key).distinct(), key, "left_semi")
        text = lambda c: F.col(c).cast("string")
        since = seconds_of_day("start_time")
        at = clock_text(since + F.floor(F.col("call") * 60 * F.col("journey_time_minutes") / (F.col("calls") - 1)))
        trips = self.bands.select("pattern_id", "trip_id", "start_time", "journey_time_minutes")
        agency = used(self.s.operators(), "operator_id").select(
            text("operator_id").alias("agency_id"), F.coalesce("operator_name_en", "operator_name_tc", "operator_code").alias("agency_name"),
            F.lit(self.agency_url).alias("agency_url"), F.lit(self.timezone).alias("agency_timezone"),
        )
        stops = used(self.calls, "pattern_id").dropDuplicates(["place_id"]).select(
            text("place_id").alias("stop_id"), F.coalesce("name_en", "name_tc", text("place_id")).alias("stop_name"),
            F.col("lat").alias("stop_lat"), F.col("lon").alias("stop_lon"),
        )
        kind = F.coalesce(*[F.when(F.col("mode") == mode, F.lit(number)) for mode, number in ROUTE_TYPES.items()], F.lit(3))
        routes = used(self.s.routes(), "route_id").select(
            text("route_id").alias("route_id"), text("operator_id").alias("agency_id"),
            F.coalesce("route_short_name", "upstream_route_id").alias("route_short_name"),
            F.concat_ws(" - ", "origin_text_en", "destination_text_en").alias("route_long_name"), kind.alias("route_type"),
        )
        services = service_days(used(normalize_calendars(self.s.net.feed), "service_id"))
        calendar = services.select(
            "service_id", *[F.array_contains("weekdays", i).cast("int").alias(day) for i, day in enumerate(WEEKDAYS)],
            F.date_format("first_day", "yyyyMMdd").alias("start_date"), F.date_format("last_day", "yyyyMMdd").alias("end_date"),
        )
        return {
            "agency.txt": (agency, ["agency_id"]),
            "stops.txt": (stops, ["stop_id"]),
            "routes.txt": (routes, ["route_id"]),
            "trips.txt": (self.bands.select(
                "route_id", "service_id", "trip_id", F.coalesce("headsign_en", "headsign_tc").alias("trip_headsign"),
                F.when(F.col("direction_id") > 0, F.col("direction_id") - 1).alias("direction_id"),
            ), ["trip_id"]),
            "stop_times.txt": (trips.join(self.calls.where("calls > 1"), "pattern_id").select(
                "trip_id", at.alias("arrival_time"), at.alias("departure_time"), text("place_id").alias("stop_id"), F.col("seq").alias("stop_sequence")
            ), ["trip_id", "stop_sequence"]),
            "calendar.txt": (calendar, ["service_id"]),
            "frequencies.txt": (self.bands.select("trip_id", "start_time", "end_time", "headway_secs"), ["trip_id"]),
        }


def write_csv_text(df: DataFrame, path: str, order: list[str]) -> None:
    """Write rows as comma-separated text in the given order, the field names first.

    ``path`` becomes a folder of parts. Only the first part has the field
    names, so the parts joined in the order of their names are one file.
    """
    quoted = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    rows = df.select(F.lit(1).alias("_part"), *[F.col(c).alias(f"_{i}") for i, c in enumerate(order)], F.to_csv(F.struct(*df.columns), quoted).alias("value"))
    names = df.sparkSession.range(1).select(F.lit(0).alias("_part"), F.lit(",".join(df.columns)).alias("value"))
    rows.unionByName(names, allowMissingColumns=True).orderBy("_part", *[f"_{i}" for i in range(len(order))]).select("value").write.text(path)


def export_gtfs(feed: GtfsFeed, folder: str) -> DataFrame:
    """Write the GTFS files, and the bands left out as ``left_out``; returns the records of each file."""
    written = {}
    for name, (table, order) in feed.tables().items():
        written[name] = materialize(table)
        write_csv_text(written[name], f"{folder}/{name}", order)
    feed.left_out.write.parquet(f"{folder}/left_out")
    return count_rows(written).select(F.col("table").alias("file"), F.col("rows").alias("records"))
