"""Canonical network: operators, places, routes, route patterns and pattern stops.

All modes are processed in one plan with ``mode`` as a column; ids are
dense ranks of the text keys over all modes together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeforge.functions.casts import strict_int
from routeforge.functions.geo import add_wgs84
from routeforge.functions.keys import mode_from_file, mode_key, operator_key
from routeforge.functions.text import clean, strip_ws
from routeforge.operators.ids import assign_dense_ids
from routeforge.session import materialize
from routeforge.sources.tables import Feed

SOURCE = "routes_fares_xml"


class OrphanPatterns(Exception):
    """Route patterns whose route is absent from the route records."""


class UnknownRouteRefs(Exception):
    """Route-stop records name routes that the route file lacks (strict mode)."""


def normalize_operators(feed: Feed) -> DataFrame:
    """One operator per normalized company code; names from its first record."""
    ops = feed.records("operator_records").select(
        operator_key("company_code").alias("operator_id"),
        F.struct(
            clean("company_namee").alias("operator_name_en"),
            clean("company_namec").alias("operator_name_tc"),
            clean("company_names").alias("operator_name_sc"),
        ).alias("names"),
        F.struct("source_file", "source_row").alias("_order"),
    )
    return ops.groupBy("operator_id").agg(F.min_by("names", "_order").alias("n")).select(
        "operator_id", "n.*"
    )


def route_stop_rows(feed: Feed) -> DataFrame:
    """Route-stop records with mode, stripped ids and integer sequences."""
    rs = feed.records("route_stop_records")
    return rs.select(
        mode_from_file("source_file").alias("mode"),
        strip_ws("route_id").alias("route_id"),
        strict_int("route_seq", "bigint").alias("route_seq"),
        strict_int("stop_seq", "bigint").alias("stop_seq"),
        strip_ws("stop_id").alias("stop_id"),
        "stop_namee", "stop_namec", "stop_names", "source_file",
        F.col("source_row").cast("bigint").alias("source_row"),
    ).withColumn("route_key", mode_key("mode", "route_id")).withColumn(
        "place_key", mode_key("mode", "stop_id")
    )


def pick_canonical_names(feed: Feed) -> DataFrame:
    """Per mode and stop id, the least cleaned name in each language."""
    rs = feed.records("route_stop_records").select(
        mode_from_file("source_file").alias("mode"),
        strip_ws("stop_id").alias("stop_id"),
        clean("stop_namee").alias("en"),
        clean("stop_namec").alias("tc"),
        clean("stop_names").alias("sc"),
    )
    return rs.groupBy("mode", "stop_id").agg(
        F.min("en").alias("name_en"), F.min("tc").alias("name_tc"), F.min("sc").alias("name_sc")
    )


def place_type_of(mode) -> F.Column:
    m = F.col(mode) if isinstance(mode, str) else mode
    return F.when(m == "ferry", "pier").when(m == "peak_tram", "station").otherwise("stop")


def grid_to_wgs84(feed: Feed) -> DataFrame:
    """Grid coordinates of every stop record as integers and WGS 84 degrees."""
    stops = feed.records("stop_records").select(
        "source_file", F.col("source_row").cast("bigint").alias("source_row"),
        strict_int("x", "bigint").alias("x"), strict_int("y", "bigint").alias("y"),
    )
    return add_wgs84(stops, "x", "y")


def normalize_places(feed: Feed) -> DataFrame:
    """One canonical place row per stop record."""
    stops = feed.records("stop_records").select(
        "source_file", F.col("source_row").cast("bigint").alias("source_row"),
        mode_from_file("source_file").alias("mode"),
        strip_ws("stop_id").alias("stop_id"),
        strict_int("x", "bigint").alias("hk80_x"), strict_int("y", "bigint").alias("hk80_y"),
    )
    names = pick_canonical_names(feed)
    places = stops.join(names, ["mode", "stop_id"], "left")
    places = add_wgs84(places, "hk80_x", "hk80_y")
    return places.select(
        "source_file", "source_row",
        mode_key("mode", "stop_id").alias("place_key"),
        place_type_of("mode").alias("place_type"),
        F.col("mode").alias("primary_mode"),
        "name_en", "name_tc", "name_sc",
        F.col("name_en").alias("display_name_en"),
        F.col("name_tc").alias("display_name_tc"),
        F.col("name_sc").alias("display_name_sc"),
        "hk80_x", "hk80_y", "lat", "lon",
        F.lit(None).cast("bigint").alias("parent_place_id"),
    )


def normalize_routes(feed: Feed) -> DataFrame:
    """One canonical route row per route record."""
    r = feed.records("route_records")
    mode = mode_from_file("source_file")
    return r.select(
        "source_file", F.col("source_row").cast("bigint").alias("source_row"),
        mode_key(mode, "route_id").alias("route_key"),
        strip_ws("route_id").alias("upstream_route_id"),
        mode.alias("mode"),
        operator_key("company_code").alias("operator_id"),
        clean("route_namee").alias("route_short_name"),
        clean("loc_start_namee").alias("origin_text_en"),
        clean("loc_start_namec").alias("origin_text_tc"),
        clean("loc_start_names").alias("origin_text_sc"),
        clean("loc_end_namee").alias("destination_text_en"),
        clean("loc_end_namec").alias("destination_text_tc"),
        clean("loc_end_names").alias("destination_text_sc"),
        clean("district").alias("service_area_code"),
        strict_int("journey_time", "bigint").alias("journey_time_minutes"),
        strict_int("special_type", "int").alias("_special_type"),
    )


def first_route_per_key(routes: DataFrame) -> DataFrame:
    """Each route key's attributes from its record first by source_row."""
    attrs = [c for c in routes.columns if c not in ("route_key", "source_file", "source_row")]
    return routes.groupBy("route_key").agg(
        F.min_by(F.struct(*attrs), F.struct("source_row", "source_file")).alias("r")
    ).select("route_key", "r.*")


def _patterns_core(feed: Feed) -> DataFrame:
    """One row per route key and direction with its ordered stop array."""
    rs = route_stop_rows(feed).where(F.col("route_seq").isNotNull() & F.col("stop_seq").isNotNull())
    grouped = rs.groupBy("mode", "route_key", "route_seq").agg(
        F.array_sort(F.collect_list(F.struct("stop_seq", "place_key", "source_row"))).alias("stops"),
        F.count(F.lit(1)).alias("stop_count"),
        F.min("source_file").alias("source_file"),
        F.min("source_row").alias("source_row"),
    )
    keys = F.transform("stops", lambda s: s["place_key"])
    fp = F.substring(F.sha2(F.array_join(keys, "|"), 256), 1, 6)
    return grouped.withColumn("place_keys", keys).withColumn(
        "pattern_key", F.concat_ws(":", "route_key", F.col("route_seq").cast("string"), fp)
    ).withColumn(
        "is_circular", (F.size(F.array_distinct("place_keys")) < F.size("place_keys")).cast("tinyint")
    )


def derive_patterns(feed: Feed, routes: DataFrame | None = None) -> DataFrame:
    """Stop patterns with fingerprint key, direction, headsign, service type and
    shape flags; ``route_exists`` tells whether the route record is present.
    Keeps the ordered ``place_keys`` array for resequencing."""
    routes = normalize_routes(feed) if routes is None else routes
    attrs = first_route_per_key(routes).select(
        "route_key", "route_short_name", "origin_text_en", "origin_text_tc", "origin_text_sc",
        "destination_text_en", "destination_text_tc", "destination_text_sc", "_special_type",
        F.lit(True).alias("route_exists"),
    )
    p = _patterns_core(feed).join(attrs, "route_key", "left")
    direction = F.when(F.col("route_seq") == 1, 1).when(F.col("route_seq") == 2, 2).otherwise(0)
    short = F.upper(F.col("route_short_name"))
    road = F.col("mode").isin("bus", "gmb")

    def headsign(lang):
        return (
            F.when(F.col("direction_id") == 1, F.col(f"destination_text_{lang}"))
            .when(F.col("direction_id") == 2, F.col(f"origin_text_{lang}"))
        )

    p = p.withColumn("direction_id", direction.cast("tinyint"))
    return p.select(
        "pattern_key", "route_key", "mode", "route_seq", "direction_id",
        headsign("en").alias("headsign_en"), headsign("tc").alias("headsign_tc"),
        headsign("sc").alias("headsign_sc"),
        F.when(road & short.startswith("N"), "night")
        .when(road & (short.startswith("X") | short.endswith("X")), "express")
        .when(F.col("_special_type").isin(1, 3), "special")
        .otherwise("regular").alias("service_type"),
        ((F.col("mode") == "gmb") & (F.col("stop_count") <= 2)).cast("tinyint").alias("sequence_incomplete"),
        "is_circular", "stop_count", "source_file", "source_row",
        F.coalesce("route_exists", F.lit(False)).alias("route_exists"),
        "place_keys",
    )


def resequence_stops(patterns: DataFrame) -> DataFrame:
    """Pattern-stop rows numbered 1..N in stop order (from the ordered array)."""
    return patterns.select(
        "pattern_key", F.col("is_circular").alias("allow_repeat"),
        F.posexplode("place_keys").alias("pos", "place_key"),
    ).select(
        "pattern_key", (F.col("pos") + 1).cast("bigint").alias("seq"), "place_key", "allow_repeat"
    )


def find_unknown_route_refs(feed: Feed) -> DataFrame:
    """Distinct route keys named by route-stop records but absent from route records."""
    refs = route_stop_rows(feed).select("mode", "route_key").distinct()
    known = normalize_routes(feed).select("route_key").distinct()
    return refs.join(known, "route_key", "left_anti").select("mode", "route_key")


class Network:
    """The canonical network of one feed, built lazily and shared between jobs."""

    def __init__(self, feed: Feed):
        self.feed = feed
        self._ids: dict[str, DataFrame] = {}
        self._patterns = None
        self._routes = None
        self._places = None

    @property
    def operators(self) -> DataFrame:
        return normalize_operators(self.feed)

    @property
    def routes_raw(self) -> DataFrame:
        if self._routes is None:
            self._routes = materialize(normalize_routes(self.feed))
        return self._routes

    @property
    def places_raw(self) -> DataFrame:
        if self._places is None:
            self._places = materialize(normalize_places(self.feed))
        return self._places

    @property
    def patterns_raw(self) -> DataFrame:
        if self._patterns is None:
            self._patterns = materialize(derive_patterns(self.feed, self.routes_raw))
        return self._patterns

    def kind_ids(self, kind: str) -> DataFrame:
        """Dense ids of one kind's keys: (kind, key, id). Each kind reads its own tables only."""
        if kind not in self._ids:
            keys = {
                "place": lambda: self.places_raw.select(F.col("place_key").alias("key")),
                "route": lambda: self.routes_raw.select(F.col("route_key").alias("key")),
                "pattern": lambda: self.patterns_raw.select(F.col("pattern_key").alias("key")),
            }[kind]()
            self._ids[kind] = assign_dense_ids(keys.withColumn("kind", F.lit(kind)), "key", "id", by=["kind"])
        return self._ids[kind]

    @property
    def ids(self) -> DataFrame:
        """Dense ids of place, route and pattern keys: (kind, key, id)."""
        place, route, pattern = map(self.kind_ids, ("place", "route", "pattern"))
        return place.unionByName(route).unionByName(pattern)

    def id_map(self, kind: str, key_name: str, id_name: str) -> DataFrame:
        return self.kind_ids(kind).select(F.col("key").alias(key_name), F.col("id").alias(id_name))

    # canonical tables -----------------------------------------------------

    def places(self) -> DataFrame:
        return self.places_raw.join(self.id_map("place", "place_key", "place_id"), "place_key", "left")

    def routes(self) -> DataFrame:
        return self.routes_raw.join(self.id_map("route", "route_key", "route_id"), "route_key", "left")

    def patterns(self) -> DataFrame:
        """All derived patterns with pattern_id and (NULL when orphaned) route_id."""
        return self.patterns_raw.join(
            self.id_map("pattern", "pattern_key", "pattern_id"), "pattern_key", "left"
        ).join(self.id_map("route", "route_key", "route_id"), "route_key", "left")

    def route_patterns(self, orphan_patterns: str = "quarantine") -> DataFrame:
        p = self.patterns()
        if orphan_patterns == "fail":
            bad = p.where(~F.col("route_exists")).select("pattern_key").limit(1).collect()
            if bad:
                raise OrphanPatterns(f"pattern {bad[0]['pattern_key']} has no route")
        return p.where(F.col("route_exists"))

    def patterns_unresolved_route(self) -> DataFrame:
        return self.patterns().where(~F.col("route_exists"))

    def pattern_stops_keyed(self) -> DataFrame:
        """Resequenced stops of every derived pattern, with text keys."""
        return resequence_stops(self.patterns_raw)

    def pattern_stops(self, only_routed: bool = True) -> DataFrame:
        """pattern_id, seq, place_id (NULL when no stop record has the key), allow_repeat."""
        pats = self.patterns_raw
        if only_routed:
            pats = pats.where(F.col("route_exists"))
        stops = resequence_stops(pats)
        return (
            stops.join(self.id_map("pattern", "pattern_key", "pattern_id"), "pattern_key", "left")
            .join(self.id_map("place", "place_key", "place_id"), "place_key", "left")
            .select("pattern_id", "seq", "place_id", "place_key", "allow_repeat", "pattern_key")
        )

    def source_maps(self) -> DataFrame:
        """Crosswalk of places, routes and patterns to their upstream records."""
        places = self.places_raw.select(
            F.lit("place").alias("kind"), F.col("primary_mode").alias("mode"),
            F.regexp_extract("place_key", r"^[^:]*:(.*)$", 1).alias("source_id"),
            F.lit(None).cast("bigint").alias("route_seq"), "source_file", "source_row",
            F.col("place_key").alias("key"),
        )
        routes = self.routes_raw.select(
            F.lit("route").alias("kind"), "mode", F.col("upstream_route_id").alias("source_id"),
            F.lit(None).cast("bigint").alias("route_seq"), "source_file", "source_row",
            F.col("route_key").alias("key"),
        )
        patterns = self.patterns_raw.select(
            F.lit("pattern").alias("kind"), "mode", F.col("route_key").alias("source_id"),
            "route_seq", "source_file", "source_row", F.col("pattern_key").alias("key"),
        )
        maps = places.unionByName(routes).unionByName(patterns)
        return maps.join(self.ids, ["kind", "key"], "left").select(
            "kind", F.lit(SOURCE).alias("source"), "mode", "source_id", "route_seq",
            "source_file", "source_row", "key", "id",
        )


def map_ids(old: Network, new: Network) -> DataFrame:
    """The ids of places, routes and patterns in two networks by key; NULL where one of them lacks the key."""
    before, after = (net.ids.withColumnRenamed("id", name) for net, name in ((old, "old_id"), (new, "new_id")))
    return before.join(after, ["kind", "key"], "full_outer").select("kind", "key", "old_id", "new_id")
