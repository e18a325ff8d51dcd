from routeforge import jobs
from routeforge.functions.types import narrowest_type
from routeforge.plans.network import Network, map_ids
from routeforge.sources import feed_files as ff


def test_manifest_of_known_content(spark):
    files = spark.createDataFrame([("a/abc.txt", bytearray(b"abc"))], "path string, content binary")
    r = ff.manifest(files).first()
    assert r.bytes == 3
    assert r.sha256 == "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    assert r.content_type == "text/plain"
    assert r.line == r.sha256 + "  a/abc.txt"


def test_classify_and_count(spark, tmp_path):
    # Made-up feed files for the test, including a malformed XML file.
    xml = b"<dataroot><STOP><STOP_ID> 7 </STOP_ID><X>1</X></STOP><STOP/><STOP><STOP_ID>8&amp;</STOP_ID></STOP></dataroot>"
    rows = [
        ("d/STOP_PTRAM.xml", bytearray(xml)), ("d/stop_gmb.XML", bytearray(b"<dataroot><STOP>")),
        ("d/NOTICE_BUS.xml", bytearray(b"<a/>")), ("d/readme.txt", bytearray(b"hi")),
        ("d/DATA_LAST_UPDATED_DATE.csv", bytearray(b"A,B\nx,1\ny,\n\n")),
    ]
    rep = {r.path: r for r in ff.write_records(spark.createDataFrame(rows, "path string, content binary"), str(tmp_path / "records")).collect()}
    assert (rep["d/STOP_PTRAM.xml"].kind, rep["d/STOP_PTRAM.xml"].mode, rep["d/STOP_PTRAM.xml"].records) == ("mode_xml", "peak_tram", 2)
    assert rep["d/stop_gmb.XML"].status == "error"
    assert rep["d/NOTICE_BUS.xml"].kind == "error"
    assert rep["d/readme.txt"].status == "ignored" and rep["d/readme.txt"].records is None
    assert rep["d/DATA_LAST_UPDATED_DATE.csv"].records == 2
    fields = sorted((r.record_no, r.field, r.value) for r in ff.xml_field_rows(spark.createDataFrame(rows[:1], "path string, content binary")).collect())
    assert fields == [(1, "STOP_ID", "7"), (1, "X", "1"), (2, "STOP_ID", "8&")]


def test_unsafe_and_changed_paths(spark):
    old = spark.createDataFrame([("a.txt", 1, "x"), ("gone.txt", 1, "y")], "path string, bytes long, sha256 string")
    new = spark.createDataFrame([("a.txt", bytearray(b"z")), ("../up.txt", bytearray(b"z")), ("new.txt", bytearray(b"q"))],
                                "path string, content binary")
    got = {r.path: (r.status, r.severity) for r in ff.verify(old, new).collect()}
    assert got == {"a.txt": ("changed", "error"), "gone.txt": ("missing", "error"),
                   "../up.txt": ("unsafe", "error"), "new.txt": ("unlisted", "warn")}


def test_text_files_into_values(spark, tmp_path):
    # Made-up files: quotes, a repeated field, short and long lines, invalid bytes, and one without a required column.
    rows = [
        ("g/trips.txt", b'\xef\xbb\xbfroute_id,service_id,trip_id\n\n 1,"a,""b""\nc",x\n2\n3,4,\xff,9\n'),
        ("g/calendar.txt", b"service_id,start_date\n1,2\n"), ("g/frequencies.txt", b""),
        ("d/DATA_LAST_UPDATED_DATE.csv", b"A,A\n1,2\n"),
    ]
    files = spark.createDataFrame([(p, bytearray(c)) for p, c in rows], "path string, content binary")
    got = {(r.path[2:7], r.record_no, r.field): r.value for r in ff.csv_field_rows(files).collect()}
    assert got.pop(("trips", 3, "trip_id")) is not None
    assert got == {
        ("trips", 1, "route_id"): " 1", ("trips", 1, "service_id"): 'a,"b"\nc', ("trips", 1, "trip_id"): "x",
        ("trips", 2, "route_id"): "2", ("trips", 2, "service_id"): None, ("trips", 2, "trip_id"): None,
        ("trips", 3, "route_id"): "3", ("trips", 3, "service_id"): "4", ("DATA_", 1, "A"): "2",
    }
    report = ff.write_records(files, str(tmp_path / "records")).collect()
    missing = {(r.path, r.column) for r in spark.read.parquet(str(tmp_path / "records/errors")).collect()}
    assert ("g/calendar.txt", "end_date") in missing and len(missing) == 5
    assert len(report) == 4 and all(r.status == "ok" for r in report)
    assert spark.read.parquet(str(tmp_path / "records/text")).count() == len(got) + 1


def test_snapshots_differ_in_records_not_in_order(spark):
    # Made-up snapshots: one trip changes its route, one goes, one comes.
    def snapshot(text):
        return spark.createDataFrame([("g/trips.txt", bytearray(b"route_id,service_id,trip_id\n" + text))], "path string, content binary")

    old, new = snapshot(b"1,1,a\n1,1,b\n1,1,c\n"), snapshot(b"1,1,d\n1,1,c\n2,1,a\n1,1,c\n")
    got = {r.record_key: (r.status, r.fields) for r in ff.diff_snapshots(old, new).collect()}
    assert got == {"a": ("changed", ["route_id"]), "b": ("removed", None), "d": ("added", None)}


def test_ids_of_two_snapshots_by_key(spark):
    # Made-up snapshots: stop 2 goes, stop 4 comes, and route 1 calls there instead. Stops 9 and "" break a rule.
    def snapshot(stops, calls):
        record = lambda tag, **fields: f"<{tag}>" + "".join(f"<{k}>{v}</{k}>" for k, v in fields.items()) + f"</{tag}>"
        files = {
            "b/STOP_BUS.xml": [record("STOP", STOP_ID=s, X="830000", Y="820000", NEW="?") for s in stops],
            "b/ROUTE_BUS.xml": [record("ROUTE", ROUTE_ID=r, COMPANY_CODE="AB") for r in "12"] + [record("ROUTE", ROUTE_ID="3")],
            "b/RSTOP_BUS.xml": [record("RSTOP", ROUTE_ID=r, ROUTE_SEQ=1, STOP_SEQ=n, STOP_ID=s) for r, n, s in calls],
        }
        rows = [(path, bytearray(f"<all>{''.join(records)}</all>".encode())) for path, records in files.items()]
        return Network(ff.FileFeed(spark.createDataFrame(rows + rows[:1], "path string, content binary")))

    same = [("2", 1, "1"), ("2", 2, "3"), ("2", "x", "9")]
    old = snapshot(["1", "2", "3", ""], [("1", 1, "1"), ("1", 2, "2"), *same])
    new = snapshot(["1", "3", "4"], [("1", 1, "1"), ("1", 2, "4"), *same])
    got = {(r.kind, r.key): (r.old_id, r.new_id) for r in map_ids(old, new).collect()}
    patterns = sorted((key, ids) for (kind, key), ids in got.items() if kind == "pattern")
    assert {key: ids for key, ids in got.items() if key[0] != "pattern"} == {
        ("place", "bus:1"): (1, 1), ("place", "bus:2"): (2, None), ("place", "bus:3"): (3, 2), ("place", "bus:4"): (None, 3),
        ("route", "bus:1"): (1, 1), ("route", "bus:2"): (2, 2),
    }
    assert [key[:7] for key, _ in patterns] == ["bus:1:1", "bus:1:1", "bus:2:1"]
    assert {ids for _, ids in patterns} == {(1, None), (None, 1), (2, 2)}


def test_missing_columns_are_listed(spark, table_dir, tmp_path):
    rows = [("v1", "g/trips.txt", bytearray(b"trip_id\n1\n")), ("v1", "d/DATA_LAST_UPDATED_DATE.csv", bytearray(b"A\n1\n"))]
    root, errors = table_dir({"feed_files": (rows, "snapshot string, path string, content binary")}), str(tmp_path / "errors")
    assert [(r.path, r.field, r.value) for r in jobs.ingest_csv_records(spark, root, errors=errors).collect()] == [("d/DATA_LAST_UPDATED_DATE.csv", "A", "1")]
    assert {(r.path, r.column) for r in spark.read.parquet(errors).collect()} == {("g/trips.txt", "route_id"), ("g/trips.txt", "service_id")}


def test_narrowest_types(spark):
    groups = {
        "bigint": ["1", " -20 ", "+9223372036854775807", "", None], "double": ["1", "2.50", "9223372036854775808"], "date": ["2024-02-29", "2026-03-02"],
        "timestamp": ["2026-03-02", "2026-03-02T23:59", "2026-03-02 00:00:01Z"],
        "string": ["1", "2", "3", "2026-03-02"], None: ["", " ", None],
    }
    spoilt = {"30 February": ["2026-02-30"], "hour 24": ["2026-03-02 24:00"], "point": ["1."], "exponent": ["1e5"]}
    rows = [(str(name), value) for name, values in {**groups, **spoilt}.items() for value in values]
    found = spark.createDataFrame(rows, "name string, value string").groupBy("name").agg(narrowest_type("value").alias("type")).collect()
    assert {r.name: r.type for r in found} == {**{str(name): name for name in groups}, **dict.fromkeys(spoilt, "string")}


def test_schemas_of_two_snapshots(spark):
    # Made-up snapshots: headways get a unit, a fare field goes, another comes and one loses its values. The timetable lacks columns.
    def snapshot(fare, headway):
        rows = [("f/FARE_PTRAM.xml", f"<a><FARE><ID>1</ID>{fare}</FARE><FARE/></a>"), ("g/frequencies.txt", f"trip_id,headway_secs\nx,{headway}\n"),
                ("f/DATA_LAST_UPDATED_DATE.csv", "UPDATED\n2026-03-02\n")]
        return spark.createDataFrame([(p, bytearray(text.encode())) for p, text in rows + rows[:1]], "path string, content binary")

    old, new = snapshot("<PRICE>5.5</PRICE><NOTE>a</NOTE>", "600"), snapshot("<NOTE/><Price>5</Price>", "600s")
    got = {tuple(r[:3]): tuple(r[3:]) for r in ff.compare_schemas(old, new).collect()}
    assert got == {
        ("fare", "peak_tram", "ID"): ("same", "bigint", "bigint"), ("fare", "peak_tram", "PRICE"): ("removed", "double", None),
        ("fare", "peak_tram", "Price"): ("added", None, "bigint"), ("fare", "peak_tram", "NOTE"): ("changed", "string", None),
        ("frequencies", None, "trip_id"): ("same", "string", "string"), ("frequencies", None, "headway_secs"): ("changed", "bigint", "string"),
        ("data_last_updated", None, "UPDATED"): ("same", "date", "date"),
    }
