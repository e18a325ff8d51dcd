from pyspark.sql import functions as F

from routeforge.functions.casts import all_plain, read_valid, strict_cast
from routeforge.functions.keys import leading_int, mode_from_file, norm_route_id
from routeforge.functions.text import WHITE_SPACE, clean, fold_term, normalize_search_text, segment_cjk, strip_all


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


def test_zero_stripping_of_route_ids(spark):
    assert [one(spark, norm_route_id, v) for v in ["007", "000", "07A", " 0012 "]] == ["7", "0", "07A", "12"]


def test_leading_digits_of_upstream_ids(spark):
    assert [one(spark, leading_int, v) for v in ["007", "12A", "A12"]] == [7, 12, None]


def test_prices_to_cents_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (1.005,)], "p double")
    got = [r[0] for r in df.select(F.bround(F.col("p") * 100.0).cast("long")).collect()]
    assert got == [12, 14, 100]


def test_clean_strips_unicode_white_space(spark):
    assert one(spark, clean, "　 Lok Road\t") == "Lok Road"
    assert one(spark, clean, "   ") is None


def test_segment_cjk(spark):
    assert one(spark, segment_cjk, "A1機場 B") == "A1機 場 B"
    assert one(spark, segment_cjk, "機場T2") == "機 場 T2"
    assert one(spark, segment_cjk, None) == ""


def test_search_text(spark):
    assert one(spark, normalize_search_text, " Central (Pier 5),  Star ") == "Central Pier 5 Star"


def test_fold_term(spark):
    assert one(spark, fold_term, "Ñandú") == "nandu"
    assert one(spark, fold_term, "Straße") == "straße"
    assert one(spark, fold_term, "Øre") == "øre"


def test_mode_from_file(spark):
    assert one(spark, mode_from_file, "ROUTE_PTRAM.xml") == "peak_tram"
    assert one(spark, mode_from_file, "batch-1/stop_gmb.XML") == "gmb"
    assert one(spark, mode_from_file, "COMPANY.xml") is None
    assert one(spark, mode_from_file, "a_b\\FARE_x_y.z.xml") == "x_y.z"
    assert one(spark, mode_from_file, "a.b_c") is None


def test_stripping_several_columns_equals_plain_stripping(spark):
    texts = ["", "a", "~!", "\x7f", "é", "é b", "碼頭", "、", "\u2fff", None]
    rows = [(t, t and t + ws, t and ws + t) for t in texts for ws in WHITE_SPACE]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = [r[0] for r in df.select(strip_all(["a", "b", "c"])).collect()]
    assert got == [[t and t.strip() for t in row] for row in rows]


def test_values_that_pass_the_quick_check_read_as_their_type(spark):
    texts = [
        "", "1", "+2", "1.5", "1.", ".", " 4", "5\u3000", "\x016", "2147483648", "999999999", "1e3", "1d", "NaN", "1\n", "é", None,
        "2026-01-31", "2026-02-30", "2026-04-31", "2026-01-02T24:00:00", "2026-01-02T03:04:05", "2026-01-02T03:04:05.5Z ",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    for kind in ("int", "double", "timestamp"):
        found = df.select("v", all_plain({"v": kind}, ["v"]).alias("plain"), strict_cast("v", kind).alias("strict"), read_valid("v", kind).alias("read")).collect()
        assert any(r.plain for r in found) and all(r.strict is not None for r in found if r.plain)
        assert all(r.read == r.strict for r in found if r.strict is not None)
