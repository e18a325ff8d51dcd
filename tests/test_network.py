from pyspark.sql import functions as F

from routeforge.plans.headways import parse_trip_ids
from routeforge.plans.network import Network
from routeforge.plans.validation import check_sequences
from routeforge.sources.tables import Feed

ROUTE_COLS = [
    "route_id", "company_code", "district", "route_namee", "route_namec", "route_names", "route_type",
    "service_mode", "special_type", "journey_time", "loc_start_namee", "loc_start_namec", "loc_start_names",
    "loc_end_namee", "loc_end_namec", "loc_end_names", "hyperlink_e", "hyperlink_c", "hyperlink_s", "full_fare",
    "last_update_date", "source_file", "source_row",
]
RS_COLS = ["route_id", "route_seq", "stop_seq", "stop_id", "stop_namec", "stop_names", "stop_namee",
           "stop_pick_drop", "last_update_date", "source_file", "source_row"]


def ddl(cols):
    return ", ".join(f"{c} {'bigint' if c == 'source_row' else 'string'}" for c in cols)


def route(rid, name, file, row, special=""):
    vals = dict(route_id=rid, company_code="AB", route_namee=name, special_type=special, journey_time="10",
                loc_start_namee="From", loc_end_namee="To", source_file=file, source_row=row)
    return tuple(vals.get(c) for c in ROUTE_COLS)


def rstop(rid, seq, stop_seq, stop, file, row):
    vals = dict(route_id=rid, route_seq=str(seq), stop_seq=str(stop_seq), stop_id=stop, stop_namee=f"S{stop}",
                source_file=file, source_row=row)
    return tuple(vals.get(c) for c in RS_COLS)


def small_feed(spark, table_dir):
    routes = [
        route("1", "N1X", "ROUTE_BUS.xml", 1), route("2", "x1", "ROUTE_BUS.xml", 2),
        route("3", "N1", "ROUTE_FERRY.xml", 1), route("4", "9", "ROUTE_FERRY.xml", 2, special="3"),
    ]
    rs = [
        rstop("1", 1, 1, "1", "RSTOP_BUS.xml", 1), rstop("1", 1, 2, "2", "RSTOP_BUS.xml", 2),
        rstop("1", 1, 3, "3", "RSTOP_BUS.xml", 3),
        # a, b, b, c: a repeated stop makes the pattern circular
        rstop("2", 1, 0, "1", "RSTOP_BUS.xml", 4), rstop("2", 1, 1, "2", "RSTOP_BUS.xml", 5),
        rstop("2", 1, 1, "2", "RSTOP_BUS.xml", 6), rstop("2", 1, 3, "3", "RSTOP_BUS.xml", 7),
        rstop("3", 2, 1, "5", "RSTOP_FERRY.xml", 1), rstop("3", 2, 2, "6", "RSTOP_FERRY.xml", 2),
        rstop("4", 1, 1, "5", "RSTOP_FERRY.xml", 3), rstop("4", 1, 2, "6", "RSTOP_FERRY.xml", 4),
    ]
    root = table_dir({
        "route_records": (routes, ddl(ROUTE_COLS)),
        "route_stop_records": (rs, ddl(RS_COLS)),
        "stop_records": ([("1", "836694", "819069", "STOP_BUS.xml", 1)],
                         "stop_id string, x string, y string, source_file string, source_row bigint"),
        "operator_records": ([("AB", "A B Co", None, None, "COMPANY_CODE.xml", 1)],
                             "company_code string, company_namee string, company_namec string, company_names string, source_file string, source_row bigint"),
        "trip_records": ([("1001", "2", "1001_1_2_0630", "trips.txt", 1), ("1001", "2", "1001-IB-2-251000", "trips.txt", 2),
                          ("1001", "2", "1001_1-2-0630", "trips.txt", 3)],
                         "route_id string, service_id string, trip_id string, source_file string, source_row bigint"),
    })
    return Feed(spark, root)


def test_patterns_fingerprint_shape_and_service_type(spark, table_dir):
    net = Network(small_feed(spark, table_dir))
    p = {r.route_key: r for r in net.patterns_raw.collect()}
    assert p["bus:1"].pattern_key == "bus:1:1:c1dd2d"
    assert p["bus:1"].service_type == "night"
    assert p["bus:2"].service_type == "express"
    assert p["bus:2"].is_circular == 1
    assert p["ferry:3"].service_type == "regular"
    assert p["ferry:3"].direction_id == 2 and p["ferry:3"].headsign_en == "From"
    assert p["ferry:4"].service_type == "special"


def test_resequenced_stops_are_gap_free(spark, table_dir):
    net = Network(small_feed(spark, table_dir))
    rows = net.pattern_stops_keyed().where(F.col("pattern_key").startswith("bus:2:")).orderBy("seq").collect()
    assert [(r.seq, r.place_key) for r in rows] == [(1, "bus:1"), (2, "bus:2"), (3, "bus:2"), (4, "bus:3")]


def test_sequence_checks(spark, table_dir):
    net = Network(small_feed(spark, table_dir))
    got = {r.route_key: r for r in check_sequences(net).collect()}
    assert got["bus:2"].base_mismatch and got["bus:2"].gaps_or_dupes and got["bus:2"].commit_rule
    assert "bus:1" not in got


def test_trip_ids(spark, table_dir):
    trips = {r.trip_id: r for r in parse_trip_ids(small_feed(spark, table_dir)).collect()}
    assert (trips["1001_1_2_0630"].route_seq, trips["1001_1_2_0630"].departure_time) == (1, "06:30:00")
    assert (trips["1001-IB-2-251000"].route_seq, trips["1001-IB-2-251000"].departure_time) == (2, "25:10:00")
    assert (trips["1001_1-2-0630"].route_seq, trips["1001_1-2-0630"].departure_time) == (None, "06:30:00")
