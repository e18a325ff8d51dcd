"""Serving model: integer-coded copies of the canonical tables, compressed
fare segments and the search corpus with its index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeforge.functions import enums
from routeforge.functions.keys import text_after_last
from routeforge.functions.text import normalize_search_text, segment_cjk
from routeforge.operators.ids import assign_dense_ids
from routeforge.operators.search import build_postings, doc_lengths, search
from routeforge.plans.fares import Fares
from routeforge.plans.network import Network
from routeforge.session import materialize

SEARCH_FIELDS = ["code", "en", "tc", "sc"]


class Serving:
    def __init__(self, net: Network, fares: Fares | None = None):
        self.net = net
        self.fares = fares or Fares(net)
        self._op_ids = None
        self._docs = None

    def operators(self) -> DataFrame:
        """Operators numbered 1..N by text id, with the code after the last colon."""
        if self._op_ids is None:
            self._op_ids = assign_dense_ids(self.net.operators, "operator_id", "sid")
        ops = self.net.operators.join(self._op_ids, "operator_id")
        return ops.select(
            F.col("sid").alias("operator_id"), text_after_last("operator_id").alias("operator_code"),
            "operator_name_en", "operator_name_tc", "operator_name_sc", F.col("operator_id").alias("operator_key"),
        )

    def first_places(self) -> DataFrame:
        """One place per place id, from its first record by file and row."""
        attrs = F.struct("place_type", "primary_mode", "name_en", "name_tc", "name_sc", "hk80_x", "hk80_y", "lat", "lon", "parent_place_id")
        first = self.net.places().groupBy("place_id").agg(F.min_by(attrs, F.struct("source_file", "source_row")).alias("a"))
        return first.select("place_id", "a.*")

    def places(self) -> DataFrame:
        """The places with integer codes and coordinates."""
        return self.first_places().select(
            "place_id",
            enums.place_type_id("place_type").alias("place_type_id"),
            enums.mode_id("primary_mode").alias("primary_mode_id"),
            "name_en", "name_tc", "name_sc",
            F.round(F.col("lat") * 1e7).cast("bigint").alias("lat_e7"),
            F.round(F.col("lon") * 1e7).cast("bigint").alias("lon_e7"),
            "parent_place_id",
        )

    def routes(self) -> DataFrame:
        """Served routes: one per route id, whose operator exists."""
        r = self.net.routes()
        attrs = F.struct(
            "mode", "operator_id", "route_short_name", "origin_text_en", "origin_text_tc", "origin_text_sc",
            "destination_text_en", "destination_text_tc", "destination_text_sc", "journey_time_minutes",
            "upstream_route_id",
        )
        first = r.groupBy("route_id").agg(F.min_by(attrs, F.struct("source_file", "source_row")).alias("a")).select(
            "route_id", "a.*"
        )
        ops = self.operators().select(F.col("operator_key"), F.col("operator_id").alias("sid"), "operator_code")
        served = first.join(ops, first["operator_id"] == ops["operator_key"])
        return served.select(
            "route_id", F.col("sid").alias("operator_id"), enums.mode_id("mode").alias("mode_id"),
            "route_short_name", "origin_text_en", "origin_text_tc", "origin_text_sc",
            "destination_text_en", "destination_text_tc", "destination_text_sc", "journey_time_minutes",
            "upstream_route_id", "operator_code", "mode",
        )

    def route_patterns(self) -> DataFrame:
        p = self.net.route_patterns("quarantine")
        return p.select(
            "pattern_id", "route_id", "route_seq", "direction_id",
            enums.service_type_id("service_type").alias("service_type_id"),
            "sequence_incomplete", "is_circular",
        )

    def pattern_stops(self) -> DataFrame:
        return self.net.pattern_stops().select("pattern_id", "seq", "place_id", "allow_repeat")

    def fare_products(self) -> DataFrame:
        return self.fares.fare_products().select("fare_product_id", enums.mode_id("mode").alias("mode_id"))

    def fare_segments(self) -> DataFrame:
        return self.fares.fare_segments()

    # search -----------------------------------------------------------------

    def search_docs(self) -> DataFrame:
        """Places (doc ids 1..P in place id order), then served routes in route id order."""
        if self._docs is None:
            places = self.places()
            routes = self.routes()
            n_places = places.agg(F.max("place_id")).first()[0] or 0
            route_rank = assign_dense_ids(routes, "route_id", "_r")
            p = places.select(
                F.col("place_id").alias("doc_id"), F.lit("p").alias("kind"), F.col("place_id").alias("ref_id"),
                F.col("primary_mode_id").alias("mode_id"), F.lit(None).cast("bigint").alias("operator_id"),
                F.lit("").alias("code"), normalize_search_text("name_en").alias("en"),
                segment_cjk("name_tc").alias("tc"), segment_cjk("name_sc").alias("sc"),
            )
            r = routes.join(route_rank, "route_id")

            def joined(*cols):
                return F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in cols])

            rr = r.select(
                (F.col("_r") + F.lit(n_places)).alias("doc_id"), F.lit("r").alias("kind"),
                F.col("route_id").alias("ref_id"), "mode_id", "operator_id",
                F.coalesce("route_short_name", F.lit("")).alias("code"),
                normalize_search_text(joined("route_short_name", "origin_text_en", "destination_text_en")).alias("en"),
                segment_cjk(joined("origin_text_tc", "destination_text_tc")).alias("tc"),
                segment_cjk(joined("origin_text_sc", "destination_text_sc")).alias("sc"),
            )
            self._docs = p.unionByName(rr)
        return self._docs

    def search_postings(self) -> DataFrame:
        return build_postings(self.search_docs(), "doc_id", SEARCH_FIELDS)

    def search(self, requests: DataFrame, k: int | None = 100, score: bool = True, **kw) -> DataFrame:
        """Match (and rank) documents for each request."""
        docs = materialize(self.search_docs())
        return search(
            requests.dropDuplicates(["request_id"]), build_postings(docs, "doc_id", SEARCH_FIELDS),
            docs.select("doc_id", "kind", "ref_id", "mode_id", "operator_id"),
            doc_lengths(docs, "doc_id", SEARCH_FIELDS), k=k, score=score, **kw,
        )
