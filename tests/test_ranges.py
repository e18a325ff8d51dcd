from pyspark.sql import functions as F

from routeforge.operators.ranges import compress_ranges, expand_ranges, lookup_in_ranges

GROUP = ["route_id", "fare_product_id", "origin_seq"]


def test_two_thousand_fares_compress_to_two_segments(spark):
    rows = [(1, 1, 1, d, 500 if d <= 1000 else 700) for d in range(2, 2002)]
    df = spark.createDataFrame(rows, "route_id long, fare_product_id long, origin_seq long, destination_seq long, amount_cents long")
    seg = compress_ranges(df, GROUP, "destination_seq", "amount_cents", "dest_from_seq", "dest_to_seq")
    got = sorted((r.dest_from_seq, r.dest_to_seq, r.amount_cents) for r in seg.collect())
    assert got == [(2, 1000, 500), (1001, 2001, 700)]
    back = expand_ranges(seg, "dest_from_seq", "dest_to_seq", "destination_seq")
    assert back.select(*df.columns).exceptAll(df).count() == 0
    assert df.exceptAll(back.select(*df.columns)).count() == 0


def test_gaps_and_amount_changes_start_segments(spark):
    rows = [(1, 1, 1, 2, 500), (1, 1, 1, 3, 500), (1, 1, 1, 5, 500), (1, 1, 1, 6, 700)]
    df = spark.createDataFrame(rows, "route_id long, fare_product_id long, origin_seq long, destination_seq long, amount_cents long")
    seg = compress_ranges(df, GROUP, "destination_seq", "amount_cents", "f", "t")
    assert sorted((r.f, r.t, r.amount_cents) for r in seg.collect()) == [(2, 3, 500), (5, 5, 500), (6, 6, 700)]


def test_lookup_every_fare_from_segments(spark):
    rows = [(1, 1, 1, d, 500 if d <= 1000 else 700) for d in range(2, 2002)]
    df = spark.createDataFrame(rows, "route_id long, fare_product_id long, origin_seq long, destination_seq long, amount_cents long")
    seg = compress_ranges(df, GROUP, "destination_seq", "amount_cents", "f", "t").select(
        F.col("route_id").alias("r"), F.col("fare_product_id").alias("p"), F.col("origin_seq").alias("o"), "f", "t",
        F.col("amount_cents").alias("quoted"),
    )
    j = lookup_in_ranges(df, seg, [("route_id", "r"), ("fare_product_id", "p"), ("origin_seq", "o")], "destination_seq", "f", "t")
    assert j.where(F.col("quoted") != F.col("amount_cents")).count() == 0
    assert j.where(F.col("quoted").isNull()).count() == 0
    assert j.count() == 2000
