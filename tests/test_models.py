"""Learned and approximate jobs against their baselines and exact counts."""

import os

from pyspark.sql import functions as F

from routeforge import jobs
from routeforge.plans import approx, models
from routeforge.plans.network import Network
from routeforge.plans.queries import request_route
from routeforge.plans.serving import Serving
from routeforge.sources.tables import Feed


def test_fare_model_beats_group_mean_baseline(spark, data_root):
    s = Serving(Network(Feed(spark, os.path.join(data_root, "sf0.01"))))
    r = models.fare_baseline_mae(s, models.fare_price_model(s)).first()
    assert r.model_mae <= r.baseline_mae


def test_forecast_beats_same_hour_last_week(spark, data_root):
    req = Feed(spark, os.path.join(data_root, "sf0.01")).raw("journey_requests")
    r = models.forecast_errors(req, models.request_demand_forecast(req)).first()
    assert r.model_error <= r.baseline_error


def test_distinct_pairs_within_error(spark, data_root):
    req = Feed(spark, os.path.join(data_root, "sf0.01")).raw("journey_requests")
    est = approx.approx_distinct_journey_pairs(req)
    exact = req.groupBy(request_route().alias("route")).agg(
        F.count_distinct(F.struct("origin_seq", "destination_seq")).alias("exact")
    )
    j = est.join(exact, "route")
    diff = F.abs(F.col("estimate") - F.col("exact"))
    ok = (diff <= 0.05 * F.col("exact")) | ((F.col("exact") < 40) & (diff <= 2))
    assert j.where(~ok).count() == 0
    assert j.count() == exact.count()


def test_places_without_a_real_position_have_no_zone(spark, data_root):
    zones = jobs.stop_zone_clusters(spark, os.path.join(data_root, "sf0.001")).collect()
    assert any(r.zone is None for r in zones)
    assert all((r.zone is None) == (r.lat is None) for r in zones)
    assert all(22 < r.center_lat < 22.7 and 113.7 < r.center_lon < 114.6 for r in zones if r.zone is not None)
