"""Learned jobs: geographic fare zones (k-means), a fare-amount model
(gradient-boosted trees) and an hourly demand forecast (seasonal average).
All training and scoring run as Spark jobs."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeforge.functions import enums
from routeforge.plans.headways import pick_longest_pattern
from routeforge.plans.queries import request_route
from routeforge.plans.serving import Serving

# The area for which the HK1980 grid is defined, in degrees.
GRID_LAT, GRID_LON = (22.0, 22.7), (113.7, 114.6)


def stop_zone_clusters(s: Serving, k: int = 8, seed: int = 7) -> DataFrame:
    """Places grouped into ``k`` zones by k-means on their coordinates.

    A place without coordinates, or with some outside the area of the feed's
    grid (a grid value of 0 stands for "unknown"), has a null zone.
    """
    lat, lon = F.col("lat_e7") / 1e7, F.col("lon_e7") / 1e7
    known = F.coalesce(lat.between(*GRID_LAT) & lon.between(*GRID_LON), F.lit(False))
    everywhere = s.places().select("place_id", F.when(known, lat).alias("lat"), F.when(known, lon).alias("lon"))
    places = everywhere.where("lat is not null")
    feats = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(places)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="zone").fit(feats)
    centers = model.clusterCenters()
    spark = places.sparkSession
    cdf = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centers)], "zone int, center_lat double, center_lon double"
    )
    out = model.transform(feats).select("place_id", F.col("zone").cast("int"), "lat", "lon")
    unknown = everywhere.where("lat is null").select("place_id", F.lit(None).cast("int").alias("zone"), "lat", "lon")
    return out.unionByName(unknown).join(F.broadcast(cdf), "zone", "left").select(
        "place_id", "zone", "lat", "lon", "center_lat", "center_lon"
    )


def fare_examples(s: Serving) -> DataFrame:
    """Cheapest fares per pair with the model's features."""
    pairs = s.fares.min_fare_per_pair()
    modes = s.net.routes().select("route_id", "mode").dropDuplicates(["route_id"])
    length = pick_longest_pattern(s.net.route_patterns("quarantine")).groupBy("route_id").agg(F.max("stop_count").alias("route_len"))
    return (
        pairs.join(modes, "route_id", "left").join(length, "route_id", "left")
        .withColumn("mode_id", enums.mode_id("mode").cast("double"))
        .withColumn("hops", (F.col("destination_seq") - F.col("origin_seq")).cast("double"))
        .withColumn("origin", F.col("origin_seq").cast("double"))
        .withColumn("route_len", F.coalesce(F.col("route_len"), F.lit(0)).cast("double"))
        .withColumn("label", F.col("amount_cents").cast("double"))
        .withColumn("held_out", ((F.col("route_id") + F.col("origin_seq")) % 5) == 0)
    )


def fare_price_model(s: Serving, max_iter: int = 60, max_depth: int = 6, seed: int = 11) -> DataFrame:
    """Train on the examples not held out; predict the held-out ones."""
    ex = fare_examples(s)
    assembler = VectorAssembler(inputCols=["mode_id", "hops", "origin", "route_len"], outputCol="features")
    gbt = GBTRegressor(
        featuresCol="features", labelCol="label", predictionCol="predicted_cents", maxIter=max_iter,
        maxDepth=max_depth, lossType="absolute", seed=seed, maxBins=64,
    )
    model = Pipeline(stages=[assembler, gbt]).fit(ex.where(~F.col("held_out")))
    pred = model.transform(ex.where(F.col("held_out")))
    return pred.select("route_id", "fare_product_id", "origin_seq", "destination_seq", "predicted_cents")


def fare_baseline_mae(s: Serving, predictions: DataFrame) -> DataFrame:
    """Mean absolute error of the model and of the per-(mode, hops) mean baseline."""
    ex = fare_examples(s)
    train = ex.where(~F.col("held_out"))
    by_mh = train.groupBy("mode_id", "hops").agg(F.avg("label").alias("b1"))
    by_m = train.groupBy("mode_id").agg(F.avg("label").alias("b2"))
    test = ex.where(F.col("held_out")).join(by_mh, ["mode_id", "hops"], "left").join(by_m, "mode_id", "left")
    test = test.join(predictions, ["route_id", "fare_product_id", "origin_seq", "destination_seq"])
    return test.agg(
        F.avg(F.abs(F.col("predicted_cents") - F.col("label"))).alias("model_mae"),
        F.avg(F.abs(F.coalesce("b1", "b2") - F.col("label"))).alias("baseline_mae"),
    )


def hourly_counts(requests: DataFrame) -> DataFrame:
    """Distinct request ids per route and hour of requested_at."""
    return requests.groupBy(request_route().alias("route"), F.date_trunc("hour", "requested_at").alias("hour")).agg(
        F.count_distinct("request_id").alias("n")
    )


def request_demand_forecast(
    requests: DataFrame, split: str = "2026-03-25 00:00:00", end: str = "2026-04-01 00:00:00",
    min_requests: int = 24, weeks: int | None = None,
) -> DataFrame:
    """Hourly forecast per route for [split, end) from the hours before split.

    The forecast of an hour is the mean count of the same hour of the week
    over the last ``weeks`` training weeks (by default all of them), hours
    without requests counting 0.
    """
    counts = hourly_counts(requests)
    split_ts = F.to_timestamp_ntz(F.lit(split))
    end_ts = F.to_timestamp_ntz(F.lit(end))
    train = counts.where(F.col("hour") < split_ts)
    # the span of the training hours is two values, whatever the number of rows
    first = train.agg(F.min("hour")).first()[0]
    if weeks is None:
        weeks = train.agg(F.ceil(F.date_diff(split_ts, F.min("hour")) / 7)).first()[0] or 1
    routes = train.groupBy("route").agg(F.sum("n").alias("total")).where(F.col("total") >= min_requests).select("route")
    grid = routes.select(
        "route",
        F.explode(F.sequence(split_ts, end_ts - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("hour"),
    )
    lags = grid.select(
        "route", "hour", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("w")
    ).withColumn("past", F.col("hour") - F.make_dt_interval(F.col("w") * 7))
    # The same hour w weeks back may itself fall in the forecast window; only
    # training hours are used.
    lags = lags.where((F.col("past") < split_ts) & (F.col("past") >= F.lit(first)))
    hist = lags.join(
        train.select("route", F.col("hour").alias("past"), "n"), ["route", "past"], "left"
    ).withColumn("n", F.coalesce("n", F.lit(0)))
    return hist.groupBy("route", "hour").agg(F.avg("n").alias("forecast")).select(
        "route", F.col("hour").cast("timestamp").alias("hour"), F.greatest(F.col("forecast"), F.lit(0.0)).alias("forecast")
    )


def forecast_errors(requests: DataFrame, forecast: DataFrame) -> DataFrame:
    """Summed absolute error of the forecast and of the same-hour-last-week baseline."""
    counts = hourly_counts(requests)
    actual = forecast.join(counts, ["route", "hour"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    prev = counts.select("route", (F.col("hour") + F.expr("INTERVAL 7 DAYS")).alias("hour"), F.col("n").alias("prev"))
    j = actual.join(prev, ["route", "hour"], "left").withColumn("prev", F.coalesce("prev", F.lit(0)))
    return j.agg(
        F.sum(F.abs(F.col("forecast") - F.col("n"))).alias("model_error"),
        F.sum(F.abs(F.col("prev") - F.col("n"))).alias("baseline_error"),
    )


