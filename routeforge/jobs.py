"""Runnable jobs over a folder of feed tables.

Each job takes a ``SparkSession`` and the root folder holding the feed's
Parquet tables and returns a DataFrame; nothing is collected. Jobs that
write files put them in a fresh folder under the session's shared
checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeforge.plans.fares import Fares, expand_fare_segments, fare_orphans, quote_requests
from routeforge.plans.headways import (
    Headways, attach_frequencies_to_trips, collapse_frequencies, normalize_calendars, parse_trip_ids,
)
from routeforge.plans.layers import CHECKED, FARES, NETWORK, SERVICE, Canonical, count_rows
from routeforge.plans.network import (
    Network, UnknownRouteRefs, find_unknown_route_refs, grid_to_wgs84, pick_canonical_names,
)
from routeforge.plans.serving import Serving
from routeforge.plans import validation as v
from routeforge.session import materialize, scratch_path
from routeforge.sources import staging
from routeforge.sources.tables import Feed


def _net(spark, root) -> Network:
    return Network(Feed(spark, root))


# --- parse ------------------------------------------------------------------

def parse_routes_fares_feed(spark: SparkSession, root: str, strict: bool = True) -> DataFrame:
    """Write the typed tables of the XML records; returns kept and rejected records per table and mode."""
    return staging.write_staged(Feed(spark, root), scratch_path(spark, "staged"), strict)


def parse_and_quarantine_feed(spark: SparkSession, root: str) -> DataFrame:
    """The same for a feed with faults: rejected records are set aside."""
    return parse_routes_fares_feed(spark, root, strict=False)


def parse_headway_feed(spark: SparkSession, root: str) -> DataFrame:
    """Write the typed GTFS tables; returns their rows and those with a value that was set to NULL."""
    return staging.write_headways(Feed(spark, root), scratch_path(spark, "staged-headway"))


def cast_strict(spark: SparkSession, root: str) -> DataFrame:
    """Every feed value that fails its declared type."""
    return staging.cast_failures(Feed(spark, root))


def find_missing_fields(spark: SparkSession, root: str) -> DataFrame:
    """Records missing required fields, naming all of them."""
    return staging.missing_fields(Feed(spark, root))


# --- network ----------------------------------------------------------------

def normalize_operators(spark, root):
    return _net(spark, root).operators


def pick_canonical_names_job(spark, root):
    return pick_canonical_names(Feed(spark, root))


def normalize_places(spark, root):
    return _net(spark, root).places_raw


def project_grid_to_wgs84(spark, root):
    return grid_to_wgs84(Feed(spark, root))


def normalize_routes(spark, root):
    return _net(spark, root).routes_raw.drop("_special_type")


def derive_patterns(spark, root):
    return _net(spark, root).patterns_raw.drop("place_keys", "route_exists", "mode")


def resequence_stops(spark, root):
    return _net(spark, root).pattern_stops_keyed()


def assign_dense_ids(spark, root):
    return _net(spark, root).ids


def build_source_maps(spark, root):
    return _net(spark, root).source_maps()


def find_unknown_route_refs_job(spark, root):
    return find_unknown_route_refs(Feed(spark, root))


def resolve_surrogate_ids(spark, root, strict: bool = False):
    net = _net(spark, root)
    ps = net.pattern_stops(only_routed=False)
    if strict:
        bad = ps.where(F.col("place_id").isNull()).select("place_key").limit(1).collect()
        if bad:
            raise ValueError(f"pattern stop with unknown place {bad[0]['place_key']}")
    return ps.select("pattern_id", "seq", "place_id", "place_key", "allow_repeat")


def normalize_network(spark, root, orphan_patterns: str = "quarantine", strict: bool = False):
    """Write the canonical network tables and source maps; returns the rows of each."""
    net = _net(spark, root)
    if strict:
        bad = find_unknown_route_refs(net.feed).limit(1).collect()
        if bad:
            raise UnknownRouteRefs(f"route-stop records name unknown route {bad[0]['route_key']}")
    return count_rows(Canonical(net, orphan_patterns=orphan_patterns).tables(NETWORK))


# --- fares --------------------------------------------------------------------

def match_fares_to_routes(spark, root):
    return fare_orphans(_net(spark, root))


def build_fare_tables(spark, root):
    return Fares(_net(spark, root)).rows.drop("route_seq")


def normalize_fares(spark, root, strict: bool = False):
    """Write fare products, rules, amounts and the fares set aside; returns the rows of each."""
    net = _net(spark, root)
    return count_rows(Canonical(net, Fares(net, strict=strict)).tables(FARES))


def choose_default_fare(spark, root):
    return Fares(_net(spark, root)).choose_default_fare()


def min_fare_per_pair(spark, root):
    return Fares(_net(spark, root)).min_fare_per_pair()


def compress_fare_segments(spark, root):
    return Fares(_net(spark, root)).fare_segments()


def expand_fare_segments_job(spark, root):
    return expand_fare_segments(Fares(_net(spark, root)).fare_segments())


def lookup_fares(spark, root):
    net = _net(spark, root)
    q = quote_requests(net.feed.raw("journey_requests"), net, Fares(net))
    return q.select("request_id", "route_id", "fare_product_id", "amount_cents")


# --- headways -----------------------------------------------------------------

def normalize_calendars_job(spark, root):
    return normalize_calendars(Feed(spark, root))


def parse_trip_ids_job(spark, root):
    return parse_trip_ids(Feed(spark, root))


def attach_frequencies_to_trips_job(spark, root):
    return attach_frequencies_to_trips(Feed(spark, root))


def collapse_frequencies_job(spark, root):
    return collapse_frequencies(Feed(spark, root))


def normalize_headways(spark, root):
    """Write calendars, trips and frequency bands, and the bands without a trip; returns the rows of each."""
    return count_rows(Canonical(_net(spark, root)).tables(SERVICE))


def resolve_upstream_routes(spark, root):
    from routeforge.plans.headways import resolve_upstream_routes as f

    return f(_net(spark, root).routes())


def pick_longest_pattern(spark, root):
    from routeforge.plans.headways import pick_longest_pattern as f

    return f(_net(spark, root).route_patterns("quarantine"))


def resolve_pattern_headways(spark, root):
    return Headways.of(_net(spark, root)).pattern_headways()


def explain_unresolved_headways(spark, root):
    return Headways.of(_net(spark, root)).unresolved()


def headway_resolution_stats(spark, root):
    return Headways.of(_net(spark, root)).stats()


def lookup_headways(spark, root):
    """How often the route and direction of every journey request runs at the requested time."""
    from routeforge.plans.queries import lookup_headways as f

    net = _net(spark, root)
    return f(net.feed.raw("journey_requests"), net)


def peak_fleet_by_operator(spark, root, first_date: str = "2026-03-02"):
    """How many vehicles each operator needs at once, for the seven dates from ``first_date`` on."""
    from routeforge.plans.timetable import peak_fleet

    return peak_fleet(Serving(_net(spark, root)), first_date)


def export_gtfs_feed(
    spark, root, folder: str | None = None, agency_url: str = "https://example.org/", timezone: str = "Asia/Hong_Kong"
):
    """Write network and headways as a GTFS feed under ``folder``; returns the records of each file."""
    from routeforge.plans.timetable import GtfsFeed, export_gtfs

    return export_gtfs(GtfsFeed(Serving(_net(spark, root)), agency_url, timezone), folder or scratch_path(spark, "gtfs"))


# --- serving ----------------------------------------------------------------

def rekey_operators(spark, root):
    return Serving(_net(spark, root)).operators().drop("operator_key")


def encode_enums(spark, root):
    return Serving(_net(spark, root)).places()


def build_search_docs(spark, root):
    return Serving(_net(spark, root)).search_docs()


def build_search_index(spark, root):
    return Serving(_net(spark, root)).search_postings()


def match_search(spark, root):
    net = _net(spark, root)
    return Serving(net).search(net.feed.raw("search_requests"), score=False)


def rank_bm25(spark, root):
    net = _net(spark, root)
    r = Serving(net).search(net.feed.raw("search_requests"), k=100)
    return r.select("request_id", "rank", "doc_id", "kind", "ref_id", "mode_id", "operator_id", "score")


# --- validation ---------------------------------------------------------------

def _canon(spark, root) -> Canonical:
    return Canonical(_net(spark, root), orphan_patterns="quarantine")


def check_not_null(spark, root):
    return v.check_not_null(spark, _canon(spark, root).tables())


def check_unique(spark, root):
    return v.check_unique(spark, _canon(spark, root).tables())


def check_foreign_keys(spark, root):
    return v.check_foreign_keys(spark, _canon(spark, root).tables())


def check_schema(spark, root):
    return v.check_schema(spark, _canon(spark, root).tables())


def check_sequences(spark, root, base: int = 1):
    return v.check_sequences(_net(spark, root), base)


def check_group_sizes(spark, root, min_stops: int = 2, max_stops: int = 200):
    return v.check_group_sizes(_net(spark, root).patterns_raw, min_stops, max_stops)


def check_fare_coverage(spark, root):
    net = _net(spark, root)
    return v.check_fare_coverage(net, Fares(net))


def check_unresolved(spark, root, allow_unresolved_fares: bool = True):
    net = _net(spark, root)
    missing = attach_frequencies_to_trips(net.feed).where(F.col("status") == "missing_trip")
    return v.check_unresolved(net, fare_orphans(net), missing, allow_unresolved_fares)


def check_constraints(spark, root):
    tables = _canon(spark, root).tables(tuple(t for t in CHECKED if t in v.ROW_KEYS))
    headways = Headways(tables["headway_frequencies"], tables["routes"], tables["route_patterns"])
    return v.constraint_rules(tables | {"pattern_headways": headways.pattern_headways()})


def _issues(canon: Canonical, folder: str, n: int = 100, allow_unresolved_fares: bool = True) -> DataFrame:
    kept = canon.tables(("patterns_unresolved_route", "fare_orphans"))
    return v.issues(canon.tables(), folder, kept, n, allow_unresolved_fares)


def validation_report(spark, root, n: int = 100):
    """Every issue with the number of offending rows and up to ``n`` of them."""
    return _issues(_canon(spark, root), scratch_path(spark, "validation"), n)


def validate_canonical(spark, root, fail_on_warn: bool = False):
    """Write the issues and the verdict per source and overall; returns the verdict."""
    folder = scratch_path(spark, "validation")
    v.verdict(_issues(_canon(spark, root), folder), fail_on_warn).write.parquet(f"{folder}/verdict")
    return spark.read.parquet(f"{folder}/verdict")


# --- serving queries and analytics ----------------------------------------------

def _serving(spark, root) -> Serving:
    return Serving(_net(spark, root))


def search_route_prefix(spark, root, k: int = 50):
    from routeforge.plans.queries import search_route_prefix as f

    s = _serving(spark, root)
    return f(s, s.net.feed.raw("search_requests"), k)


def find_routes(spark, root, route_short_name: str = "88X"):
    from routeforge.plans.queries import find_routes as f

    return f(_serving(spark, root), route_short_name)


def list_route_stops(spark, root, route_short_name: str = "88X", operator_code: str | None = None):
    from routeforge.plans.queries import list_route_stops as f

    return f(_serving(spark, root), route_short_name, operator_code)


def list_route_fares(spark, root, route_short_name: str = "88X", operator_code: str | None = None):
    from routeforge.plans.queries import list_route_fares as f

    return f(_serving(spark, root), route_short_name, operator_code)


def enrich_violations(spark, root):
    return v.enrich_violations(_net(spark, root))


def sample_violations(spark, root, n: int = 100):
    return v.sample_violations(_net(spark, root), n)


def network_summary_by_operator(spark, root):
    from routeforge.plans.queries import network_summary_by_operator as f

    return f(_serving(spark, root))


def daily_departures_per_pattern(spark, root):
    from routeforge.plans.queries import daily_departures_per_pattern as f

    return f(_serving(spark, root))


def stop_interchange_ranking(spark, root, k: int = 100):
    from routeforge.plans.queries import stop_interchange_ranking as f

    return f(_serving(spark, root), k)


def fare_quotes_by_route_day(spark, root):
    from routeforge.plans.queries import fare_quotes_by_route_day as f

    s = _serving(spark, root)
    return f(s, s.net.feed.raw("journey_requests"))


def fare_segment_coverage(spark, root):
    from routeforge.plans.queries import fare_segment_coverage as f

    net = _net(spark, root)
    return f(net.feed.raw("journey_requests"), net, Fares(net))


def route_load_profile(spark, root):
    """Requested journeys over every stretch of each route direction, and their busiest hour."""
    from routeforge.plans.demand import route_load_profile as f

    net = _net(spark, root)
    return f(net.feed.raw("journey_requests"), net)


def direction_fare_gaps(spark, root):
    """Routes whose riders are quoted less than the fare of their direction, and the money lost."""
    from routeforge.plans.demand import direction_fare_gaps as f

    net = _net(spark, root)
    return f(net.feed.raw("journey_requests"), net, Fares(net))


def find_walking_transfers(spark, root, max_metres: float = 200):
    """Pairs of places within walking distance, by straight line on the survey grid."""
    from routeforge.operators.nearby import pairs_within

    places = _serving(spark, root).first_places().where("hk80_x > 0 AND hk80_y > 0")
    pairs = pairs_within(places.select(F.col("place_id").alias("id"), F.col("hk80_x").alias("x"), F.col("hk80_y").alias("y")), max_metres)
    return pairs.toDF("place_id", "other_place_id", "metres")


def approx_distinct_journey_pairs(spark, root):
    from routeforge.plans.approx import approx_distinct_journey_pairs as f

    return f(Feed(spark, root).raw("journey_requests"))


def approx_fare_quantiles(spark, root):
    from routeforge.plans.approx import approx_fare_quantiles as f

    s = _serving(spark, root)
    return f(s, s.net.feed.raw("journey_requests"))


def approx_top_requested_routes(spark, root, min_share: float = 0.01):
    from routeforge.plans.approx import top_requested_routes as f

    return f(Feed(spark, root).raw("journey_requests"), min_share)


def served_stops(s: Serving) -> DataFrame:
    """Pattern stops with a place, on patterns of served routes."""
    pats = s.net.route_patterns("quarantine").select("pattern_id", "route_id").join(
        s.routes().select("route_id"), "route_id"
    )
    return s.net.pattern_stops(only_routed=False).where(F.col("place_id").isNotNull()).join(pats, "pattern_id")


def busiest_place(s: Serving) -> int | None:
    """The place where most served routes stop, if there is any."""
    from routeforge.plans.queries import stop_interchange_ranking as rank

    top = rank(s, 1).select("place_id").collect()
    return top[0]["place_id"] if top else None


def min_boardings_from_place(spark, root, origin: int | None = None, max_boardings: int = 4):
    from routeforge.operators.graph import least_boardings

    s = _serving(spark, root)
    origin = busiest_place(s) if origin is None else origin
    if origin is None:
        return spark.createDataFrame([], "place_id bigint, boardings int")
    return least_boardings(served_stops(s), origin, max_boardings)


def cheapest_journeys_from_place(spark, root, origin: int | None = None):
    """The cheapest fare from one place, by default the busiest, to every place that paid rides can reach."""
    from routeforge.operators.graph import cheapest_journeys

    s = _serving(spark, root)
    origin = busiest_place(s) if origin is None else origin
    if origin is None:
        return spark.createDataFrame([], "place_id bigint, amount_cents bigint, rides int")
    return cheapest_journeys(materialize(served_stops(s)), Fares(s.net).fare_segments(), origin)


def stop_network_components(spark, root):
    from pyspark.sql import Window as W

    from routeforge.operators.graph import connected_components

    s = _serving(spark, root)
    stops = s.net.pattern_stops(only_routed=False).select("pattern_id", "seq", "place_id")
    nxt = F.lead("place_id").over(W.partitionBy("pattern_id").orderBy("seq"))
    nseq = F.lead("seq").over(W.partitionBy("pattern_id").orderBy("seq"))
    edges = stops.select("place_id", nxt.alias("b"), "seq", nseq.alias("nseq")).where(
        F.col("place_id").isNotNull() & F.col("b").isNotNull() & (F.col("nseq") == F.col("seq") + 1)
    ).select(F.col("place_id").alias("a"), "b")
    nodes = s.places().select(F.col("place_id").alias("node"))
    cc = connected_components(nodes, edges)
    return cc.select(F.col("node").alias("place_id"), F.col("component").alias("component_id"), "size")


def stop_zone_clusters(spark, root, k: int = 8):
    from routeforge.plans.models import stop_zone_clusters as f

    return f(_serving(spark, root), k)


def fare_price_model(spark, root):
    from routeforge.plans.models import fare_price_model as f

    return f(_serving(spark, root))


def request_demand_forecast(spark, root):
    from routeforge.plans.models import request_demand_forecast as f

    return f(Feed(spark, root).raw("journey_requests"))


# --- feed files ------------------------------------------------------------------

def ingest_feed_files(spark, root, snapshot: str | None = None):
    """Write the records of all recognised files of a snapshot; returns what was read per file."""
    from routeforge.sources import feed_files as ff

    return ff.write_records(ff.snapshot_files(Feed(spark, root).raw("feed_files"), snapshot), scratch_path(spark, "ingested"))


def ingest_xml_records(spark, root, snapshot: str | None = None):
    from routeforge.sources import feed_files as ff

    return ff.xml_field_rows(ff.snapshot_files(Feed(spark, root).raw("feed_files"), snapshot))


def ingest_csv_records(spark, root, snapshot: str | None = None, errors: str | None = None):
    """Field values of a snapshot's text files; required columns that files lack are listed under ``errors``."""
    from routeforge.sources import feed_files as ff

    values = materialize(ff.csv_values(ff.snapshot_files(Feed(spark, root).raw("feed_files"), snapshot)))
    missing = values.where("record_no = 0").select("path", F.col("field").alias("column"))
    missing.write.parquet(errors or scratch_path(spark, "csv-errors"))
    return values.where("record_no > 0")


def map_ids_across_snapshots(spark, root, old: str | None = None, new: str | None = None):
    """Which place, route and pattern ids of an older snapshot are which in a newer one."""
    from routeforge.plans.network import map_ids
    from routeforge.sources import feed_files as ff

    files = Feed(spark, root).raw("feed_files")
    sides = ff.snapshot_files(files, old, pick="min"), ff.snapshot_files(files, new, pick="max")
    return map_ids(*(Network(ff.FileFeed(side)) for side in sides))


def diff_feed_snapshots(spark, root, old: str | None = None, new: str | None = None):
    from routeforge.sources import feed_files as ff

    files = Feed(spark, root).raw("feed_files")
    return ff.diff_snapshots(ff.snapshot_files(files, old, pick="min"), ff.snapshot_files(files, new, pick="max"))


def compare_feed_schemas(spark, root, old: str | None = None, new: str | None = None):
    """Fields that appeared, vanished or changed type between two snapshots."""
    from routeforge.sources import feed_files as ff

    files = Feed(spark, root).raw("feed_files")
    return ff.compare_schemas(ff.snapshot_files(files, old, pick="min"), ff.snapshot_files(files, new, pick="max"))


def build_file_manifest(spark, root, snapshot: str | None = None):
    from routeforge.sources import feed_files as ff

    return ff.manifest(ff.snapshot_files(Feed(spark, root).raw("feed_files"), snapshot))


def verify_file_manifest(spark, root, old: str | None = None, new: str | None = None):
    from routeforge.sources import feed_files as ff

    files = Feed(spark, root).raw("feed_files")
    old_m = ff.manifest(ff.snapshot_files(files, old, pick="min"))
    return ff.verify(old_m, ff.snapshot_files(files, new, pick="max"))


PROFILED = [
    "operator_records", "route_records", "stop_records", "route_stop_records", "fare_records",
    "calendar_records", "trip_records", "frequency_records", "feed_files", "journey_requests", "search_requests",
]


def profile_tables(spark, root):
    from routeforge.operators.integrity import profile_tables as f

    feed = Feed(spark, root)
    return f({t: feed.raw(t) for t in PROFILED})


# --- streaming ---------------------------------------------------------------------

def stream_fare_quotes(spark, root):
    from routeforge.streaming.jobs import stream_fare_quotes as f

    return f(spark, root)


def stream_request_volume(spark, root):
    from routeforge.streaming.jobs import stream_request_volume as f

    return f(spark, root)


def stream_search_requests(spark, root):
    from routeforge.streaming.jobs import stream_search_requests as f

    return f(spark, root)


def stream_ingest_feed_files(spark, root):
    from routeforge.streaming.jobs import stream_ingest_feed_files as f

    return f(spark, root)


# --- bundles -----------------------------------------------------------------------

BUNDLED = (*CHECKED, "service_exceptions")


def commit_bundle(spark, root, headway_mode: str = "full", on_violation: str = "quarantine"):
    """Write the checked bundle, broken rows set aside; returns the rows of each table."""
    from routeforge.plans.bundle import commit_bundle as f

    folder = scratch_path(spark, "commit_bundle")
    counts = f({"feed": _canon(spark, root).tables(BUNDLED)}, f"{folder}/bundle", f"{folder}/records", headway_mode, on_violation)
    return spark.createDataFrame(list(counts.items()), "table string, rows bigint")


def publish_accepted_rows(spark, root, version: str = "2026-03-02"):
    """Set aside the rows that break an error rule, and check and publish the rest."""
    from routeforge.plans.acceptance import split_rows
    from routeforge.plans.bundle import commit_bundle as commit, publish

    folder = scratch_path(spark, "accepted_rows")
    tables = _canon(spark, root).tables(BUNDLED)
    accepted, rejected = split_rows({name: tables[name] for name in CHECKED}, f"{folder}/records")
    verdict = v.verdict(v.issues(accepted, f"{folder}/records"))
    sources = {"feed": accepted | {"service_exceptions": tables["service_exceptions"]}}
    commit(sources, f"{folder}/bundle", f"{folder}/records")
    publish(spark, verdict, f"{folder}/bundle", f"{folder}/published", version)
    kept = count_rows(accepted).withColumnRenamed("rows", "accepted")
    out = kept.join(count_rows(rejected).withColumnRenamed("rows", "quarantined"), "table")
    return out.select("table", (F.col("accepted") + F.col("quarantined")).alias("rows"), "accepted", "quarantined")


def build_serving_bundle(spark, root):
    from routeforge.plans.bundle import build_serving

    return build_serving(_net(spark, root), scratch_path(spark, "serving_bundle")).select("table", "rows")


def publish_bundle(spark, root, version: str = "2026-03-02", fail_on_warn: bool = False,
                   refuse_on_failed_validation: bool = False):
    """Publish the bundle of accepted rows with the verdict on all rows; returns the published files."""
    from routeforge.plans.bundle import commit_bundle as commit, publish

    folder, canon = scratch_path(spark, "publish_bundle"), _canon(spark, root)
    verdict = v.verdict(_issues(canon, f"{folder}/records"), fail_on_warn)
    commit({"feed": canon.tables(BUNDLED)}, f"{folder}/bundle", f"{folder}/records", on_violation="quarantine")
    return publish(spark, verdict, f"{folder}/bundle", f"{folder}/published", version, fail_on_warn, refuse_on_failed_validation)


#: Settings of a build that sets faulty rows aside and goes on.
TOLERANT = {"strict": False, "orphan_patterns": "quarantine", "on_violation": "quarantine", "refuse_on_failed_validation": False}


def run_snapshot_build(spark, root, version: str = "2026-03-02"):
    """Run every stage for one version, faulty rows set aside; returns the status of each."""
    from routeforge.plans.snapshot import SnapshotBuild

    return SnapshotBuild(spark, root, scratch_path(spark, "snapshot_build"), version, **TOLERANT).run()


def rebuild_snapshot_after_stop(spark, root, version: str = "2026-03-02", stop_after: str = "commit"):
    """Build a version up to a stage and start again from what is there; returns the published files."""
    from routeforge.plans.snapshot import SnapshotBuild

    folder, feed = scratch_path(spark, "snapshot_rebuild"), Feed(spark, root)
    files = feed.raw("feed_files").where(F.col("snapshot") == version)
    SnapshotBuild(spark, root, folder, version, files, **TOLERANT).run(until=stop_after)
    again = SnapshotBuild(spark, root, folder, version, files, **TOLERANT)
    again.run()
    return again.files_published()
