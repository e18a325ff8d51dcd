"""Jobs over a small made-up feed, with the expected rows written out. Each row or its absence rests on a rule."""

import pytest
from small_feed import FEED

from routeforge import jobs
from routeforge.plans.layers import FARES, Canonical
from routeforge.plans.network import Network
from routeforge.sources.tables import Feed

BAND, ALL_DAY = ("06:00:00", "09:00:00"), ("07:00:00", "25:00:00")
ROUTES = {"route_short_name": "1A"}
# Per job: the columns to compare, the rows, and arguments.
EXPECTED = {
    # names come from the route-stop records; a coordinate needs both axes
    "normalize_places": ("place_key place_type primary_mode name_en name_tc hk80_x hk80_y", [
        ("bus:1", "stop", "bus", "Pier  Road", "碼頭道", 836694, 819070), ("bus:2", "stop", "bus", "Market", None, 837000, 819500),
        ("bus:3", "stop", "bus", "Hill", None, 0, None), ("bus:3", "stop", "bus", "Hill", None, 838000, 820000),
        ("ferry:1", "pier", "ferry", "Pier", None, 830000, 815000), ("ferry:", "pier", "ferry", None, None, None, None),
    ]),
    "normalize_routes": ("route_key upstream_route_id operator_id route_short_name destination_text_tc journey_time_minutes", [
        ("bus:1", "1", "operator:AB", "1A", "山", 25), ("bus:2", "2", "operator:AB", "N2", None, None), ("bus:7", "7", "operator:AB", "7", None, None),
        ("ferry:3", "3", "operator:FX", "F", None, None), ("gmb:7", "7", "operator:ZZ", "7M", None, None),
    ]),
    # stops without a record keep their row and get no id
    "resolve_surrogate_ids": ("pattern_id seq place_id place_key allow_repeat", [
        (1, 1, 1, "bus:1", 0), (1, 2, 2, "bus:2", 0), (1, 3, 3, "bus:3", 0), (2, 1, 3, "bus:3", 0), (2, 2, 1, "bus:1", 0), (3, 1, 1, "bus:1", 0),
        (3, 2, None, "bus:99", 0), (4, 1, 1, "bus:1", 0), (5, 1, 5, "ferry:1", 1), (5, 2, 5, "ferry:1", 1), (6, 1, None, "gmb:4", 0),
    ]),
    "build_source_maps": ("kind source_id route_seq source_file source_row id", [
        *[("place", s, None, "STOP_BUS.xml", n, i) for s, n, i in (("1", 1, 1), ("2", 2, 2), ("3", 3, 3), ("3", 4, 3))],
        ("place", "", None, "STOP_FERRY.xml", 2, 4), ("place", "1", None, "STOP_FERRY.xml", 1, 5),
        *[("route", s, None, "ROUTE_BUS.xml", n, n) for s, n in (("1", 1), ("2", 2), ("7", 3))],
        ("route", "3", None, "ROUTE_FERRY.xml", 1, 4), ("route", "7", None, "ROUTE_GMB.xml", 1, 5),
        *[("pattern", r, d, "RSTOP_BUS.xml", n, i) for r, d, n, i in (("bus:1", 1, 1, 1), ("bus:1", 2, 4, 2), ("bus:2", 1, 6, 3), ("bus:8", 1, 8, 4))],
        ("pattern", "ferry:3", 1, "RSTOP_FERRY.xml", 1, 5), ("pattern", "gmb:7", 1, "RSTOP_GMB.xml", 1, 6),
    ]),
    # zeros before an id don't count; route 8 has no record, and a price that isn't one never gets here
    "match_fares_to_routes": ("source_route_id price source_row reason", [("8", 9.0, 5, "missing_route")]),
    "build_fare_tables": ("rule_key operator_id product_key amount_cents is_default source_row", [
        ("bus:1:1:1:2", "operator:AB", "hk:fare_product:bus:default", 550, 1, 1), ("bus:1:1:1:2", "operator:AB", "hk:fare_product:bus:default", 490, 1, 2),
        ("bus:1:1:1:3", "operator:AB", "hk:fare_product:bus:default", 490, 1, 3), ("bus:1:2:1:2", "operator:AB", "hk:fare_product:bus:default", 300, 1, 4),
        ("ferry:3:1:1:2", "operator:FX", "hk:fare_product:ferry:default", 2000, 1, 1),
    ]),
    # the cheaper of two day codes
    "choose_default_fare": ("fare_rule_id route_id origin_seq destination_seq fare_product_id amount_cents", [
        (1, 1, 1, 2, 1, 490), (2, 1, 1, 3, 1, 490), (3, 1, 1, 2, 1, 300), (4, 4, 1, 2, 2, 2000),
    ]),
    # the cheaper of both directions
    "min_fare_per_pair": ("route_id fare_product_id origin_seq destination_seq amount_cents", [(1, 1, 1, 2, 300), (1, 1, 1, 3, 490), (4, 2, 1, 2, 2000)]),
    "attach_frequencies_to_trips_job": ("source_row upstream_route_id route_seq service_id status", [
        (1, 1, 1, 10, "resolved"), (2, 1, 1, 10, "resolved"), (3, 1, 2, 10, "resolved"), (4, 7, 1, 10, "resolved"), (5, 50, 1, 10, "resolved"),
        (6, 1, None, 10, "resolved"), (7, 2, 2, 10, "resolved"), (8, None, None, None, "missing_trip"),
    ]),
    "collapse_frequencies_job": ("upstream_route_id route_seq start_time end_time headway_secs sample_trip_id", [
        (1, 1, *BAND, 480, "1-1-10-0615"), (1, 2, *ALL_DAY, 900, "1_2_10_0700"), (1, None, *BAND, 300, "1-X-10-0600"),
        (2, 2, *BAND, 300, "2-2-10-0600"), (7, 1, *BAND, 300, "7-1-10-0600"), (50, 1, *BAND, 300, "50-1-10-0600"),
    ]),
    # bus 7 and minibus 7 share an id
    "resolve_upstream_routes": ("upstream_route_id route_id n_routes status", [(1, 1, 1, "unique"), (2, 2, 1, "unique"), (3, 4, 1, "unique"), (7, None, 2, "ambiguous")]),
    "pick_longest_pattern": ("route_id route_seq pattern_id stop_count", [(1, 1, 1, 3), (1, 2, 2, 2), (2, 1, 3, 2), (4, 1, 5, 2), (5, 1, 6, 1)]),
    "resolve_pattern_headways": ("pattern_id service_id start_time end_time headway_secs", [(1, 10, *BAND, 480), (2, 10, *ALL_DAY, 900)]),
    "explain_unresolved_headways": ("upstream_route_id route_seq reason", [
        (1, None, "missing_route_seq"), (2, 2, "missing_pattern"), (7, 1, "ambiguous_upstream_route_id"), (50, 1, "missing_upstream_route_id"),
    ]),
    "headway_resolution_stats": ("inserted missing_route ambiguous_route missing_route_seq missing_pattern", [(2, 2, 1, 1, 1)]),
    # the first record of a code names the operator
    "rekey_operators": ("operator_id operator_code operator_name_en", [(1, "AB", "Acme  Buses"), (2, "FX", "Far Ferries")]),
    "encode_enums": ("place_id place_type_id primary_mode_id lat_e7 lon_e7", [
        (1, 1, 1, 223106042, 1141810088), (2, 1, 1, 223144873, 1141839789), (3, 1, 1, None, None), (4, 4, 6, None, None), (5, 4, 6, 222738383, 1141160571),
    ]),
    # routes of an unknown operator aren't served
    "build_search_docs": ("doc_id kind ref_id mode_id operator_id code en tc", [
        (1, "p", 1, 1, None, "", "Pier Road", "碼 頭 道"), (2, "p", 2, 1, None, "", "Market", ""), (3, "p", 3, 1, None, "", "Hill", ""), (4, "p", 4, 6, None, "", "", ""),
        (5, "p", 5, 6, None, "", "Pier", ""), (6, "r", 1, 1, 1, "1A", "1A Pier Hill", "碼 頭 山"), (7, "r", 2, 1, 1, "N2", "N2 Hill", ""),
        (8, "r", 3, 1, 1, "7", "7", ""), (9, "r", 4, 6, 2, "F", "F", ""),
    ]),
    "find_routes": ("route_id operator_code destination_text_tc journey_time_minutes", [(1, "AB", "山", 25)], ROUTES),
    "list_route_stops": ("pattern_id direction_id seq place_id", [(1, 1, 1, 1), (1, 1, 2, 2), (1, 1, 3, 3), (2, 2, 1, 3), (2, 2, 2, 1)], ROUTES),
    "list_route_fares": ("rank origin_seq dest_from_seq dest_to_seq amount_cents", [(1, 1, 2, 2, 300), (2, 1, 3, 3, 490)], ROUTES),
    "check_not_null": ("table column nulls severity", [("pattern_stops", "place_id", 2, "ERROR")]),
    "check_unique": ("table key_columns key_value rows", [
        ("places", "place_id", "3", 2), ("places", "place_key", "bus:3", 2), ("fare_rules", "fare_rule_id", "1", 2), ("fare_rules", "rule_key", "bus:1:1:1:2", 2),
        ("fare_amounts", "fare_rule_id,fare_product_id", "1|1", 2),
    ]),
    "check_foreign_keys": ("code child_table value rows", [("ROUTE_MISSING_OPERATOR", "routes", "operator:ZZ", 1)]),
    "check_schema": ("table column code", []),
    "check_group_sizes": ("stop_count code severity", [(1, "PATTERN_TOO_SHORT", "WARN")] * 2),
    "check_fare_coverage": ("route_key code", [(r, "ROUTE_MISSING_FARES") for r in ("bus:2", "bus:7", "gmb:7")]),
    "check_unresolved": ("table rows gated", [("fare_orphans", 1, False), ("frequencies_unresolved_trip", 1, False)]),
    "sample_violations": ("table rank sample", [
        ("places", n - 2, f'{{"key":"bus:3","source_file":"STOP_BUS.xml","source_row":{n}}}') for n in (3, 4)
    ]),
    "enrich_violations": ("kind id key entries _src_file _src_row", [("place", 3, "bus:3", 2, "STOP_BUS.xml", 3)]),
    "cast_strict": ("table source_row field raw", [("fare", 6, "price", "free"), ("route", 1, "journey_time", "x")]),
    "find_missing_fields": ("table source_file source_row missing", [("stop", "STOP_FERRY.xml", 2, ["stop_id"])]),
    "validate_canonical": ("source errors warnings passed", [("routes_fares_xml", 7, 2, False), ("headway_gtfs", 0, 0, True), ("overall", 7, 2, False)]),
    "daily_departures_per_pattern": ("pattern_id departures active_days", [(1, 23, 5), (2, 72, 5)]),
}


@pytest.fixture(scope="module")
def feed_root(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("feed")
    for name, (rows, ddl) in FEED.items():
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.mark.parametrize("name", EXPECTED)
def test_rows(spark, feed_root, name):
    columns, rows, *options = EXPECTED[name]
    got = getattr(jobs, name)(spark, feed_root, **(options[0] if options else {})).select(*columns.split()).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, rows))


def test_the_grid_origin_in_degrees(spark, feed_root):
    # The grid's origin lies at 22°18'43.68" N, 114°10'42.80" E on its own datum: 5.5" less and 8.8" more on WGS 84.
    at = jobs.project_grid_to_wgs84(spark, feed_root).where("x = 836694").first()
    assert at.lat == pytest.approx(22 + 18 / 60 + 38.18 / 3600, abs=2e-6)
    assert at.lon == pytest.approx(114 + 10 / 60 + 51.60 / 3600, abs=1e-5)


def test_fares_are_parsed_once_for_all_their_tables(spark, table_dir):
    class CountingFeed(Feed):
        reads = 0

        def records(self, name):
            self.reads += name == "fare_records"
            return super().records(name)

    feed = CountingFeed(spark, table_dir(FEED))
    tables = Canonical(Network(feed)).tables(FARES)
    assert (tables["fare_rules"].count(), tables["fare_orphans"].count(), feed.reads) == (5, 1, 1)
