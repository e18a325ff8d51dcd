"""Fares: section fares matched to routes, canonical fare tables, default
fare per rule, cheapest fare per stop pair, range-compressed segments and
fare quotes for journey requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeforge.functions.keys import canonical_mode, norm_route_id
from routeforge.functions.text import strip_ws
from routeforge.operators.ids import assign_dense_ids
from routeforge.operators.ranges import compress_ranges, expand_ranges, lookup_in_ranges
from routeforge.plans.network import SOURCE, Network
from routeforge.session import materialize
from routeforge.sources.staging import staged


class FareOrphans(Exception):
    """Fares whose route is unknown, in strict mode."""


def product_key(mode) -> F.Column:
    return F.concat(F.lit("hk:fare_product:"), F.col(mode) if isinstance(mode, str) else mode, F.lit(":default"))


def route_lookup(routes: DataFrame) -> DataFrame:
    """Per mode and normalized route id, the route with the least route key."""
    r = routes.select(
        "mode", norm_route_id("upstream_route_id").alias("route_id_norm"), "route_key", "operator_id",
        "source_file", "source_row",
    )
    return r.groupBy("mode", "route_id_norm").agg(
        F.min_by(F.struct("route_key", "operator_id"), F.struct("route_key", "source_file", "source_row")).alias("r")
    ).select("mode", "route_id_norm", "r.route_key", "r.operator_id")


def typed_fares(net: Network) -> DataFrame:
    """Section fares that pass parse, with the normalized route id."""
    f = staged(net.feed, "fare")
    return f.select(
        "mode", F.col("route_id").alias("source_route_id"),
        norm_route_id("route_id").alias("route_id_norm"),
        F.col("route_seq").cast("bigint").alias("route_seq"),
        F.col("on_seq").cast("bigint").alias("origin_seq"),
        F.col("off_seq").cast("bigint").alias("destination_seq"),
        "price", "day_code", "source_file", F.col("source_row").cast("bigint").alias("source_row"),
    )


def matched_fares(net: Network) -> DataFrame:
    """Every parsed fare joined to its route (route_key NULL when unmatched)."""
    return typed_fares(net).join(route_lookup(net.routes_raw), ["mode", "route_id_norm"], "left")


def orphans_of(matched: DataFrame) -> DataFrame:
    return matched.where(F.col("route_key").isNull()).select(
        F.lit(SOURCE).alias("source"), "mode", "source_route_id", "route_id_norm", "route_seq",
        "origin_seq", "destination_seq", "price", "source_file", "source_row",
        F.lit("missing_route").alias("reason"),
    )


def fare_orphans(net: Network) -> DataFrame:
    return orphans_of(matched_fares(net))


def build_fare_tables(matched: DataFrame) -> DataFrame:
    """One rule-and-amount row per matched fare record (text keys)."""
    return matched.where(F.col("route_key").isNotNull()).select(
        "source_file", "source_row", "rule_key", "operator_id", "mode", "route_key", "route_seq", "origin_seq",
        "destination_seq", product_key("mode").alias("product_key"),
        F.bround(F.col("price") * 100.0).cast("bigint").alias("amount_cents"),
        F.lit(1).cast("tinyint").alias("is_default"),
    )


class Fares:
    """Canonical and serving fare tables of one network."""

    def __init__(self, net: Network, strict: bool = False):
        self.net = net
        self.strict = strict
        self._matched = None
        self._numbered = None
        self._ids: dict[str, DataFrame] = {}

    @property
    def matched(self) -> DataFrame:
        """Every parsed fare with its route; parsed and joined on first use, since many jobs need none."""
        if self._matched is None:
            rule = F.concat_ws(":", "route_key", *[F.col(c).cast("string") for c in ("route_seq", "origin_seq", "destination_seq")])
            self._matched = materialize(matched_fares(self.net).drop("day_code").withColumn("rule_key", rule))
            if self.strict:
                bad = self.orphans().select("source_file", "source_row").limit(1).collect()
                if bad:
                    raise FareOrphans(f"fare {bad[0]['source_file']} row {bad[0]['source_row']} has no route")
        return self._matched

    @property
    def rows(self) -> DataFrame:
        return build_fare_tables(self.matched)

    def orphans(self) -> DataFrame:
        """The fares whose route is unknown."""
        return orphans_of(self.matched)

    def _id(self, key: str, name: str) -> DataFrame:
        """Dense ids of the products or rules; each is numbered only for the jobs that return it."""
        if key not in self._ids:
            self._ids[key] = assign_dense_ids(self.rows, key, name)
        return self._ids[key]

    def fare_products(self) -> DataFrame:
        p = self.rows.select("product_key", "mode").distinct()
        return p.join(self._id("product_key", "fare_product_id"), "product_key").select(
            "fare_product_id", "product_key", "mode"
        )

    def _with_product_and_route(self) -> DataFrame:
        # one product per mode, so the products fit a broadcast whatever the number of fares
        return self.rows.join(F.broadcast(self._id("product_key", "fare_product_id")), "product_key", "left").join(
            self.net.id_map("route", "route_key", "route_id"), "route_key", "left"
        )

    def with_ids(self) -> DataFrame:
        """Matched fare rows with fare_rule_id, fare_product_id and route_id; joined once for rules and amounts."""
        if self._numbered is None:
            self._numbered = materialize(self._with_product_and_route().join(self._id("rule_key", "fare_rule_id"), "rule_key", "left"))
        return self._numbered

    def fare_rules(self) -> DataFrame:
        """One rule row per matched fare record; day-code variants share a rule key."""
        return self.with_ids().select(
            "fare_rule_id", "rule_key", "operator_id", "mode", "route_id", "origin_seq", "destination_seq",
            "source_file", "source_row",
        )

    def fare_amounts(self) -> DataFrame:
        return self.with_ids().select(
            "fare_rule_id", "fare_product_id", "amount_cents", "is_default", "source_file", "source_row"
        )

    def rules_unresolved_route(self) -> DataFrame:
        return self.fare_rules().where(F.col("route_id").isNull())

    def amounts_unresolved_ids(self) -> DataFrame:
        return self.fare_amounts().where(F.col("fare_rule_id").isNull() | F.col("fare_product_id").isNull())

    @staticmethod
    def _defaults(rows: DataFrame, rule: str) -> DataFrame:
        """Per rule: least default product (else least product), least amount.

        One shuffle on (route_id, origin_seq) serves this choice, the minimum
        per pair and the segment window, since each groups by a superset.
        """
        a = rows.where(F.col("route_id").isNotNull()).repartition("route_id", "origin_seq")
        pick = F.min(F.struct((-F.col("is_default")).alias("nd"), "fare_product_id", "amount_cents"))
        return a.groupBy("route_id", "origin_seq", rule, "destination_seq").agg(pick.alias("p")).select(
            rule, "route_id", "origin_seq", "destination_seq",
            F.col("p.fare_product_id").alias("fare_product_id"), F.col("p.amount_cents").alias("amount_cents"),
        )

    def choose_default_fare(self) -> DataFrame:
        return self._defaults(self.with_ids(), "fare_rule_id")

    def default_fare_per_direction(self) -> DataFrame:
        """The default fare of each rule, named by route, direction and stop pair in place of its id."""
        return self._defaults(self._with_product_and_route(), "route_seq")

    def min_fare_per_pair(self) -> DataFrame:
        """Cheapest default fare per route, product, origin and destination (both directions merged)."""
        d = self.default_fare_per_direction().where(F.col("origin_seq").isNotNull() & F.col("destination_seq").isNotNull())
        return d.groupBy("route_id", "fare_product_id", "origin_seq", "destination_seq").agg(
            F.min("amount_cents").alias("amount_cents")
        )

    def fare_segments(self) -> DataFrame:
        seg = compress_ranges(
            self.min_fare_per_pair(), ["route_id", "fare_product_id", "origin_seq"], "destination_seq",
            "amount_cents", "dest_from_seq", "dest_to_seq",
        )
        return seg.select(
            "route_id", "fare_product_id", "origin_seq", "dest_from_seq", "dest_to_seq", "amount_cents",
            F.lit(1).cast("tinyint").alias("is_default"),
        )


def expand_fare_segments(segments: DataFrame) -> DataFrame:
    e = expand_ranges(segments.drop("is_default"), "dest_from_seq", "dest_to_seq", "destination_seq")
    return e.select("route_id", "fare_product_id", "origin_seq", "destination_seq", "amount_cents")


def route_of_requests(net: Network) -> DataFrame:
    """The route that riders mean by a mode and a zero-stripped route id: mode, route_id_norm, route_id."""
    return route_lookup(net.routes_raw).join(net.id_map("route", "route_key", "route_id"), "route_key").select(
        "mode", "route_id_norm", "route_id"
    )


def quote_requests(requests: DataFrame, net: Network, fares: Fares, dedupe: bool = True) -> DataFrame:
    """Fare quote of each journey request (request_id once) from the fare segments.

    The route is the mode's route with the same zero-stripped id (least
    route key), the product the mode's default product, and the amount that
    of the segment of that route, product and origin containing the
    destination. Any missing piece gives a NULL amount.
    """
    req = (requests.dropDuplicates(["request_id"]) if dedupe else requests).select(
        "request_id", canonical_mode("mode").alias("mode"),
        norm_route_id("route_id").alias("route_id_norm"),
        F.col("origin_seq").cast("bigint").alias("origin_seq"),
        F.col("destination_seq").cast("bigint").alias("destination_seq"),
        *[c for c in ("route_seq", "requested_at", "received_at") if c in requests.columns],
    )
    products = fares.fare_products().select("mode", "fare_product_id")
    routed = req.join(route_of_requests(net), ["mode", "route_id_norm"], "left").join(
        F.broadcast(products), "mode", "left"  # one row per mode
    )
    seg = fares.fare_segments().select(
        F.col("route_id").alias("s_route"), F.col("fare_product_id").alias("s_product"),
        F.col("origin_seq").alias("s_origin"), "dest_from_seq", "dest_to_seq", "amount_cents",
    )
    joined = lookup_in_ranges(
        routed, seg, [("route_id", "s_route"), ("fare_product_id", "s_product"), ("origin_seq", "s_origin")],
        "destination_seq", "dest_from_seq", "dest_to_seq",
    )
    return joined.select(
        "request_id", "route_id", "fare_product_id", "origin_seq", "destination_seq", "amount_cents", "mode",
        *[c for c in ("route_seq", "requested_at", "received_at") if c in requests.columns],
    )
