"""The written canonical layer: declared columns, tables stored once, and read back by every later step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routeforge.plans.fares import Fares
from routeforge.plans.headways import (
    attach_frequencies_to_trips, collapse_frequencies, normalize_calendars, parse_trip_ids,
)
from routeforge.plans.network import Network
from routeforge.session import materialize, scratch_path

_LINEAGE = "source_file string, source_row bigint"
_PATTERN = (
    "pattern_id bigint, route_id bigint, pattern_key string, mode string, route_seq bigint, direction_id tinyint, "
    "headsign_en string, headsign_tc string, headsign_sc string, service_type string, sequence_incomplete tinyint, "
    f"is_circular tinyint, stop_count bigint, {_LINEAGE}"
)
_RULE = (
    "fare_rule_id bigint, rule_key string, operator_id string, mode string, route_id bigint, origin_seq bigint, "
    f"destination_seq bigint, {_LINEAGE}"
)
_AMOUNT = f"fare_rule_id bigint, fare_product_id bigint, amount_cents bigint, is_default tinyint, {_LINEAGE}"
_MAP = f"source string, mode string, source_id string, route_seq bigint, {_LINEAGE}, key string, id bigint"

# The columns of every written table, in order.
COLUMNS = {
    "operators": "operator_id string, operator_name_en string, operator_name_tc string, operator_name_sc string",
    "places": "place_id bigint, place_key string, place_type string, primary_mode string, name_en string, "
              "name_tc string, name_sc string, display_name_en string, display_name_tc string, display_name_sc string, "
              f"hk80_x bigint, hk80_y bigint, lat double, lon double, parent_place_id bigint, {_LINEAGE}",
    "routes": "route_id bigint, route_key string, upstream_route_id string, mode string, operator_id string, "
              "route_short_name string, origin_text_en string, origin_text_tc string, origin_text_sc string, "
              "destination_text_en string, destination_text_tc string, destination_text_sc string, "
              f"service_area_code string, journey_time_minutes bigint, {_LINEAGE}",
    "route_patterns": _PATTERN,
    "pattern_stops": "pattern_id bigint, seq bigint, place_id bigint, allow_repeat tinyint",
    "fare_products": "fare_product_id bigint, product_key string, mode string",
    "fare_rules": _RULE,
    "fare_amounts": _AMOUNT,
    "service_calendars": "service_id bigint, start_date int, end_date int, monday tinyint, tuesday tinyint, "
                         "wednesday tinyint, thursday tinyint, friday tinyint, saturday tinyint, sunday tinyint",
    "headway_trips": "trip_id string, upstream_route_id bigint, route_seq bigint, service_id bigint, "
                     "departure_time string",
    "headway_frequencies": "upstream_route_id bigint, route_seq bigint, service_id bigint, start_time string, "
                           "end_time string, headway_secs bigint, sample_trip_id string",
    "service_exceptions": "service_id bigint, date int, exception_type int",
    "map_place_source": _MAP,
    "map_route_source": _MAP,
    "map_pattern_source": _MAP,
    "patterns_unresolved_route": _PATTERN,
    "fare_orphans": "source string, mode string, source_route_id string, route_id_norm string, route_seq bigint, "
                    f"origin_seq bigint, destination_seq bigint, price double, {_LINEAGE}, reason string",
    "fare_rules_unresolved_route": _RULE,
    "fare_amounts_unresolved_ids": _AMOUNT,
    "frequencies_unresolved_trip": "source_row bigint, trip_id string, start_time string, end_time string, "
                                   "headway_secs int, reason string",
}

# The columns that each written table is sorted by; the others are sorted by their first column.
SORT_KEYS = {
    "pattern_stops": ["pattern_id", "seq"],
    "fare_amounts": ["fare_rule_id", "fare_product_id"],
    "headway_frequencies": ["upstream_route_id", "route_seq", "service_id", "start_time", "end_time"],
    "service_exceptions": ["service_id", "date"],
    "map_place_source": ["id", "source_file", "source_row"],
    "map_route_source": ["id", "source_file", "source_row"],
    "map_pattern_source": ["id", "source_file", "source_row"],
    "fare_orphans": ["source_file", "source_row"],
}

NETWORK = ("operators", "places", "routes", "route_patterns", "pattern_stops", "map_place_source",
           "map_route_source", "map_pattern_source", "patterns_unresolved_route")
FARES = ("fare_products", "fare_rules", "fare_amounts", "fare_orphans", "fare_rules_unresolved_route",
         "fare_amounts_unresolved_ids")
SERVICE = ("service_calendars", "headway_trips", "headway_frequencies", "frequencies_unresolved_trip",
           "service_exceptions")
#: The tables that quality rules apply to.
CHECKED = (*NETWORK[:5], *FARES[:3], *SERVICE[:3])


class SchemaMismatch(ValueError):
    """A table lacks a declared column, has another one, or holds it in another type."""


def conform(name: str, df: DataFrame) -> DataFrame:
    """``df`` with exactly the declared columns of table ``name``, in their order."""
    want = T.StructType.fromDDL(COLUMNS[name])
    missing = [c for c in want.names if c not in df.columns]
    extra = [c for c in df.columns if c not in want.names]
    if missing or extra:
        raise SchemaMismatch(f"{name}: missing columns {missing}, undeclared columns {extra}")
    wrong = [f.name for f in want if df.schema[f.name].dataType != f.dataType]
    if wrong:
        raise SchemaMismatch(f"{name}: columns {wrong} have another type than declared")
    return df.select(*want.names)


class Canonical:
    """The canonical tables of one feed; each is written when first asked for, then read from its file."""

    def __init__(self, net: Network, fares: Fares | None = None, folder: str | None = None,
                 orphan_patterns: str = "fail"):
        self.net = net
        self.fares = fares or Fares(net)
        self.folder = folder or scratch_path(net.feed.spark, "canonical")
        self.orphan_patterns = orphan_patterns
        self._written: dict[str, DataFrame] = {}

    def _map(self, kind: str) -> DataFrame:
        return self.net.source_maps().where(F.col("kind") == kind).drop("kind")

    def plan(self, name: str) -> DataFrame:
        """What a table holds, before it is written."""
        net, fares, feed = self.net, self.fares, self.net.feed
        pattern_extras = ("place_keys", "route_exists", "route_key")
        return {
            "operators": lambda: net.operators,
            "places": net.places,
            "routes": lambda: net.routes().drop("_special_type"),
            "route_patterns": lambda: net.route_patterns(self.orphan_patterns).drop(*pattern_extras),
            "pattern_stops": lambda: net.pattern_stops().drop("place_key", "pattern_key"),
            "map_place_source": lambda: self._map("place"),
            "map_route_source": lambda: self._map("route"),
            "map_pattern_source": lambda: self._map("pattern"),
            "patterns_unresolved_route": lambda: net.patterns_unresolved_route().drop(*pattern_extras),
            "fare_products": fares.fare_products,
            "fare_rules": fares.fare_rules,
            "fare_amounts": fares.fare_amounts,
            "fare_orphans": fares.orphans,
            "fare_rules_unresolved_route": lambda: self.table("fare_rules").where("route_id IS NULL"),
            "fare_amounts_unresolved_ids": lambda: self.table("fare_amounts").where(
                "fare_rule_id IS NULL OR fare_product_id IS NULL"
            ),
            "service_calendars": lambda: normalize_calendars(feed),
            "headway_trips": lambda: parse_trip_ids(feed),
            "headway_frequencies": lambda: collapse_frequencies(feed),
            "frequencies_unresolved_trip": lambda: attach_frequencies_to_trips(feed).where(
                "status = 'missing_trip'"
            ).select("source_row", "trip_id", "start_time", "end_time", "headway_secs", F.col("status").alias("reason")),
            "service_exceptions": lambda: feed.spark.createDataFrame([], COLUMNS["service_exceptions"]),
        }[name]()

    def table(self, name: str) -> DataFrame:
        if name not in self._written:
            path = f"{self.folder}/{name}"
            df = conform(name, self.plan(name))
            if name not in FARES[1:]:  # those are plain selections from the fares, which are written already
                df = materialize(df)  # sorting reads its input twice, so the joins and casts behind it are written first
            df.sort(*[F.col(c).asc_nulls_last() for c in SORT_KEYS.get(name, df.columns[:1])]).write.parquet(path)
            self._written[name] = df.sparkSession.read.parquet(path)
        return self._written[name]

    def tables(self, names: tuple[str, ...] = CHECKED) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in names}


def count_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each written table, which Parquet footers tell without reading the data."""
    out = None
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        out = row if out is None else out.unionByName(row)
    return out
