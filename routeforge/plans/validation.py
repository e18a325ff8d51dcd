"""Validation of the canonical tables against declarative rule sets, and
the verdict per source and overall that gates publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeforge.functions import enums
from routeforge.operators import quality as q
from routeforge.plans.fares import Fares
from routeforge.plans.headways import WEEKDAYS
from routeforge.plans.network import Network

ROUTES_FARES = "routes_fares_xml"
HEADWAY = "headway_gtfs"

# Which source owns which canonical table.
OWNERS = {
    ROUTES_FARES: ["operators", "places", "routes", "route_patterns", "pattern_stops",
                   "fare_products", "fare_rules", "fare_amounts"],
    HEADWAY: ["service_calendars", "headway_trips", "headway_frequencies"],
}
CORE = ["operators", "places", "routes", "route_patterns", "pattern_stops"]

# Columns that must not be NULL, per canonical table.
NOT_NULL = {
    "operators": ["operator_id"],
    "places": ["place_id", ("place_key", "stop_key")],
    "routes": ["route_id", "route_key", "mode", "operator_id", "upstream_route_id"],
    "route_patterns": ["pattern_id", "route_id"],
    "pattern_stops": ["pattern_id", "seq", "place_id"],
    "fare_products": ["fare_product_id"],
    "fare_rules": ["fare_rule_id"],
    "fare_amounts": ["fare_rule_id", "fare_product_id"],
    "service_calendars": ["service_id"],
    "headway_trips": ["trip_id", "upstream_route_id", "service_id"],
    "headway_frequencies": ["upstream_route_id", "service_id", "start_time", "end_time", "headway_secs"],
}

# Keys that must be unique, per canonical table.
UNIQUE = {
    "operators": [["operator_id"]],
    "places": [["place_id"], [("place_key", "stop_key")]],
    "routes": [["route_id"], ["route_key"], ["mode", "upstream_route_id"]],
    "route_patterns": [["pattern_id"], ["pattern_key"]],
    "pattern_stops": [["pattern_id", "seq"]],
    "fare_products": [["fare_product_id"]],
    "fare_rules": [["fare_rule_id"], ["rule_key"]],
    "fare_amounts": [["fare_rule_id", "fare_product_id"]],
    "service_calendars": [["service_id"]],
    "headway_trips": [["trip_id"]],
    "headway_frequencies": [["upstream_route_id", "route_seq", "service_id", "start_time", "end_time"]],
}

# Foreign keys: code, child table and column, parent table and column, severity.
FOREIGN_KEYS = [
    q.ForeignKey("ROUTE_MISSING_OPERATOR", "routes", "operator_id", "operators", "operator_id"),
    q.ForeignKey("PATTERN_MISSING_ROUTE", "route_patterns", "route_id", "routes", "route_id"),
    q.ForeignKey("PATTERN_STOP_MISSING_PATTERN", "pattern_stops", "pattern_id", "route_patterns", "pattern_id"),
    q.ForeignKey("PATTERN_STOP_MISSING_PLACE", "pattern_stops", "place_id", "places", "place_id"),
    q.ForeignKey("FARE_AMOUNT_MISSING_RULE", "fare_amounts", "fare_rule_id", "fare_rules", "fare_rule_id"),
    q.ForeignKey("FARE_AMOUNT_MISSING_PRODUCT", "fare_amounts", "fare_product_id", "fare_products", "fare_product_id"),
    q.ForeignKey("FARE_RULE_MISSING_ROUTE", "fare_rules", "route_id", "routes", "route_id"),
    q.ForeignKey("TRIP_MISSING_SERVICE", "headway_trips", "service_id", "service_calendars", "service_id"),
    q.ForeignKey("FREQ_MISSING_SERVICE", "headway_frequencies", "service_id", "service_calendars", "service_id"),
    q.ForeignKey("FREQ_SAMPLE_TRIP_MISSING", "headway_frequencies", "sample_trip_id", "headway_trips", "trip_id", "WARN"),
]


def required_columns() -> dict[str, list]:
    """Required columns: the not-null and unique-key columns of each table."""
    out: dict[str, list] = {}
    for t in NOT_NULL:
        refs = list(NOT_NULL[t])
        for key in UNIQUE.get(t, []):
            for r in key:
                if r not in refs:
                    refs.append(r)
        out[t] = refs
    return out


def check_not_null(spark, tables):
    return q.check_not_null(spark, tables, NOT_NULL)


def check_unique(spark, tables):
    return q.check_unique(spark, tables, UNIQUE)


def check_foreign_keys(spark, tables):
    return q.check_foreign_keys(spark, tables, FOREIGN_KEYS)


def check_schema(spark, tables):
    return q.check_schema(spark, tables, required_columns(), CORE)


def group_size_code(min_stops: int = 2, max_stops: int = 200) -> F.Column:
    return F.when(F.col("stop_count") < min_stops, "PATTERN_TOO_SHORT").when(
        F.col("stop_count") > max_stops, "PATTERN_TOO_LONG"
    )


def check_group_sizes(patterns: DataFrame, min_stops: int = 2, max_stops: int = 200) -> DataFrame:
    """WARN for patterns under ``min_stops`` or over ``max_stops`` stops."""
    code = group_size_code(min_stops, max_stops)
    return patterns.select("pattern_key", "stop_count", code.alias("code"), F.lit("WARN").alias("severity")).where(
        F.col("code").isNotNull()
    )


def check_fare_coverage(net: Network, fares: Fares) -> DataFrame:
    """WARN for route keys without any fare rule."""
    routes = net.routes_raw.select("route_key").distinct()
    ruled = fares.rows.select("route_key").distinct()
    return routes.join(ruled, "route_key", "left_anti").select(
        "route_key", F.lit("ROUTE_MISSING_FARES").alias("code"), F.lit("WARN").alias("severity")
    )


def check_unresolved(net: Network, fares_orphans: DataFrame, missing_trip: DataFrame, allow_unresolved_fares: bool = True):
    spark = net.feed.spark
    parts = [("fare_orphans", fares_orphans, not allow_unresolved_fares), ("frequencies_unresolved_trip", missing_trip, False)]
    out = None
    for name, df, gated in parts:
        row = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.col("rows").cast("bigint"), F.lit(gated).alias("gated"),
            F.when(F.lit(gated) & (F.col("rows") > 0), "UNRESOLVED_NONEMPTY").alias("code"),
            F.when(F.lit(gated) & (F.col("rows") > 0), "ERROR").alias("severity"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def check_sequences(net: Network, base: int = 1) -> DataFrame:
    """Delivered stop sequence numbers per route direction: base, gaps, commit rule."""
    from routeforge.plans.network import route_stop_rows

    rs = route_stop_rows(net.feed).where(F.col("route_seq").isNotNull() & F.col("stop_seq").isNotNull())
    g = rs.groupBy("mode", "route_key", "route_seq").agg(
        F.count(F.lit(1)).alias("n"), F.min("stop_seq").alias("min_seq"), F.max("stop_seq").alias("max_seq"),
        F.count_distinct("stop_seq").alias("distinct_seq"),
    )
    out = g.select(
        "mode", "route_key", "route_seq", "n", "min_seq", "max_seq", F.col("distinct_seq").cast("bigint"),
        (F.col("min_seq") != base).alias("base_mismatch"),
        (F.col("distinct_seq") != F.col("max_seq") - F.col("min_seq") + 1).alias("gaps_or_dupes"),
        ((F.col("min_seq") != 1) | (F.col("max_seq") != F.col("n"))).alias("commit_rule"),
    )
    return out.where(F.col("base_mismatch") | F.col("gaps_or_dupes") | F.col("commit_rule"))


def _flag(c: str) -> F.Column:
    return F.col(c).isin(0, 1)


def row_rules() -> dict[str, dict[str, F.Column]]:
    """Named rules that each row of a table must not break; NULL passes."""
    rules = {
        "places": {"place_type": F.col("place_type").isin(*enums.PLACE_TYPES),
                   "primary_mode": F.col("primary_mode").isin(*enums.MODES)},
        "routes": {"mode": F.col("mode").isin(*enums.MODES)},
        "route_patterns": {"direction_id": F.col("direction_id").between(0, 4),
                           "service_type": F.col("service_type").isin(*enums.SERVICE_TYPES),
                           "sequence_incomplete": _flag("sequence_incomplete"), "is_circular": _flag("is_circular")},
        "pattern_stops": {"seq": F.col("seq") >= 1, "allow_repeat": _flag("allow_repeat")},
        "fare_products": {"mode": F.col("mode").isin(*enums.MODES)},
        "fare_rules": {"mode": F.col("mode").isin(*enums.MODES), "origin_seq": F.col("origin_seq") >= 1,
                       "destination_seq": F.col("destination_seq") >= 1},
        "fare_amounts": {"amount_cents": F.col("amount_cents") >= 0, "is_default": _flag("is_default")},
        "service_calendars": {day: _flag(day) for day in WEEKDAYS},
        "headway_frequencies": {"headway_secs": F.col("headway_secs") > 0},
        "pattern_headways": {"headway_secs": F.col("headway_secs") > 0},
    }
    named = {table: {f"{table}.{c}": rule for c, rule in cols.items()} for table, cols in rules.items()}
    named["pattern_stops"]["no_repeat"] = ~((F.col("allow_repeat") == 0) & (F.col("_times") > 1))
    return named


# The columns that name a row in a report of broken row rules.
ROW_KEYS = {
    "places": ["place_id"], "routes": ["route_id"], "route_patterns": ["pattern_id"],
    "pattern_stops": ["pattern_id", "seq"], "fare_products": ["fare_product_id"], "fare_rules": ["fare_rule_id"],
    "fare_amounts": ["fare_rule_id", "fare_product_id"], "service_calendars": ["service_id"],
    "headway_frequencies": ["upstream_route_id", "route_seq", "service_id", "start_time", "end_time"],
    "pattern_headways": ["pattern_id", "service_id", "start_time", "end_time"],
}


def count_visits(stops: DataFrame) -> DataFrame:
    """Pattern stops with ``_times``, how often the pattern calls at the place (NULL without a place)."""
    times = F.count(F.lit(1)).over(Window.partitionBy("pattern_id", "place_id"))
    return stops.withColumn("_times", F.when(F.col("place_id").isNotNull(), times))


def constraint_rules(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of the given tables that break a row rule, with the names of all rules they break."""
    out = None
    for table, rules in row_rules().items():
        if table not in tables:
            continue
        df = count_visits(tables[table]) if table == "pattern_stops" else tables[table]
        part = q.check_constraints(df, table, ROW_KEYS[table], rules)
        out = part if out is None else out.unionByName(part)
    # Several rows of one table may share a key (repeated keys are reported
    # by check_unique); merge their failed rules into one row per key.
    names = F.array_sort(F.array_distinct(F.flatten(F.collect_set("rules"))))
    return out.groupBy("table", "row_key").agg(names.alias("rules"))


# Codes of repeated keys, per table in the order of ``UNIQUE``.
UNIQUE_CODES = {
    "operators": ["OPERATOR_ID"], "places": ["PLACE_ID", "PLACE_KEY"],
    "routes": ["ROUTE_ID", "ROUTE_KEY", "UPSTREAM_ROUTE_ID"], "route_patterns": ["PATTERN_ID", "PATTERN_KEY"],
    "pattern_stops": ["PATTERN_STOP_SEQ"], "fare_products": ["FARE_PRODUCT_ID"],
    "fare_rules": ["FARE_RULE_ID", "FARE_RULE_KEY"], "fare_amounts": ["FARE_AMOUNT_PK"],
    "service_calendars": ["SERVICE_ID"], "headway_trips": ["TRIP_ID"], "headway_frequencies": ["HEADWAY_FREQ_KEY"],
}
_ISSUE = ["severity", "code", "table", "columns"]


def offending_rows(tables: dict[str, DataFrame], quarantined: dict[str, DataFrame] | None = None,
                   allow_unresolved_fares: bool = True) -> DataFrame:
    """Every row that a quality rule objects to, as JSON, with the rule's severity, code, table and columns.

    ``quarantined`` may hold ``patterns_unresolved_route``, whose sizes are
    checked too, and ``fare_orphans``, an error unless allowed.
    """
    quarantined = quarantined or {}
    parts = []

    def add(df, severity, code, table, columns):
        row = F.to_json(F.struct(*[F.col(c) for c in df.columns if not c.startswith("_")]))
        parts.append(df.select(F.lit(severity).alias("severity"), (code if isinstance(code, F.Column) else F.lit(code)).alias("code"),
                               F.lit(table).alias("table"),
                               (columns if isinstance(columns, F.Column) else F.lit(columns).cast("string")).alias("columns"),
                               row.alias("sample")))

    for table, refs in NOT_NULL.items():
        names = [c for c in (q.resolve_column(tables[table], r) for r in refs) if c]
        empty = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in names]))
        add(tables[table].withColumn("_column", F.explode(empty)), "ERROR", "KEY_COLUMN_NULL", table, F.col("_column"))
    for table, keys in UNIQUE.items():
        for key, code in zip(keys, UNIQUE_CODES[table]):
            cols = [q.resolve_column(tables[table], r) for r in key]
            repeated = q.duplicate_keys(tables[table], cols).select(*cols)
            add(tables[table].join(repeated, cols, "left_semi"), "ERROR", f"{code}_NOT_UNIQUE", table, ",".join(cols))
    for fk in FOREIGN_KEYS:
        parents = tables[fk.parent_table].select(F.col(fk.parent_column).alias(fk.child_column)).distinct()
        orphans = tables[fk.child_table].where(F.col(fk.child_column).isNotNull()).join(parents, fk.child_column, "left_anti")
        add(orphans, fk.severity, fk.code, fk.child_table, fk.child_column)
    patterns = tables["route_patterns"]
    if "patterns_unresolved_route" in quarantined:
        patterns = patterns.unionByName(quarantined["patterns_unresolved_route"])
    odd = patterns.withColumn("_code", group_size_code()).where("_code IS NOT NULL")
    add(odd, "WARN", F.col("_code"), "pattern_stops", "pattern_id")
    unpriced = tables["routes"].dropDuplicates(["route_id"]).join(tables["fare_rules"].select("route_id").distinct(), "route_id", "left_anti")
    add(unpriced, "WARN", "ROUTE_MISSING_FARES", "routes", "route_id")
    if not allow_unresolved_fares and "fare_orphans" in quarantined:
        add(quarantined["fare_orphans"], "ERROR", "UNRESOLVED_NONEMPTY", "fare_orphans", None)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def issues(tables: dict[str, DataFrame], folder: str, quarantined: dict[str, DataFrame] | None = None,
           n: int = 100, allow_unresolved_fares: bool = True) -> DataFrame:
    """One row per failing rule, with the number of offending rows and up to ``n`` of them.

    All offending rows are written under ``folder`` first, so that the tables
    are read once and whoever mends the data can see every row.
    """
    spark = next(iter(tables.values())).sparkSession
    offending_rows(tables, quarantined, allow_unresolved_fares).write.parquet(f"{folder}/offending_rows")
    rows = spark.read.parquet(f"{folder}/offending_rows")
    counts = rows.groupBy(*_ISSUE).agg(F.count(F.lit(1)).alias("rows"))
    # Each task keeps its own first n rows of an issue before the shuffle.
    first = F.row_number().over(Window.partitionBy(*_ISSUE).orderBy("sample"))
    samples = rows.withColumn("_n", first).where(F.col("_n") <= n).groupBy(*_ISSUE).agg(
        F.array_sort(F.collect_list("sample")).alias("samples")
    )
    same = [F.col(f"c.{c}").eqNullSafe(F.col(f"s.{c}")) for c in _ISSUE]
    found = counts.alias("c").join(samples.alias("s"), same, "left").select(
        *[f"c.{c}" for c in _ISSUE], "rows", F.coalesce("samples", F.array().cast("array<string>")).alias("samples")
    )
    absent = check_schema(spark, tables).select(
        "severity", "code", "table", F.col("column").alias("columns"), F.lit(1).cast("bigint").alias("rows"),
        F.array().cast("array<string>").alias("samples"),
    )
    service = F.col("table").isin(*OWNERS[HEADWAY])
    found.unionByName(absent).select(
        F.when(service, HEADWAY).otherwise(ROUTES_FARES).alias("source"), "*"
    ).write.parquet(f"{folder}/issues")
    return spark.read.parquet(f"{folder}/issues")


def verdict(issue_rows: DataFrame, fail_on_warn: bool = False) -> DataFrame:
    """Issue counts by severity and pass/fail per source, plus ``overall``."""
    spark = issue_rows.sparkSession
    sources = spark.createDataFrame([(ROUTES_FARES,), (HEADWAY,)], "source string")
    per = sources.join(
        issue_rows.groupBy("source").agg(
            F.count_if(F.col("severity") == "ERROR").alias("errors"),
            F.count_if(F.col("severity") == "WARN").alias("warnings"),
        ),
        "source", "left",
    ).select("source", F.coalesce("errors", F.lit(0)).cast("bigint").alias("errors"),
             F.coalesce("warnings", F.lit(0)).cast("bigint").alias("warnings"))
    ok = (F.col("errors") == 0) & (F.lit(not fail_on_warn) | (F.col("warnings") == 0))
    per = per.withColumn("passed", ok)
    overall = per.agg(
        F.sum("errors").cast("bigint").alias("errors"), F.sum("warnings").cast("bigint").alias("warnings"),
        F.bool_and("passed").alias("passed"),
    ).select(F.lit("overall").alias("source"), "errors", "warnings", "passed")
    return per.unionByName(overall)


def enrich_violations(net: Network, hint_columns: tuple[str, ...] = ("source", "source_file", "source_row")) -> DataFrame:
    """Repeated route and place keys with the first source record of each id."""
    maps = net.source_maps().where(F.col("kind").isin("route", "place"))
    hint = F.struct(*[F.col(c) for c in hint_columns])
    g = maps.groupBy("kind", "id", "key").agg(
        F.count(F.lit(1)).alias("entries"),
        F.min_by(hint, F.struct("source_file", "source_row")).alias("h"),
    ).where(F.col("entries") > 1)
    names = {"source": "_src_source", "source_file": "_src_file", "source_row": "_src_row"}
    return g.select(
        "kind", "id", "key", F.col("entries").cast("bigint"),
        *[F.col(f"h.{c}").alias(names.get(c, f"_src_{c}")) for c in hint_columns],
    )


def sample_violations(net: Network, n: int = 100) -> DataFrame:
    """The first ``n`` rows holding a repeated route key or place key, as JSON samples."""
    parts = []
    for table, df, key in (("routes", net.routes_raw, "route_key"), ("places", net.places_raw, "place_key")):
        rows = df.select(F.col(key).alias("key"), "source_file", "source_row")
        dup = q.duplicate_keys(rows, ["key"]).select("key")
        offending = rows.join(dup, "key", "left_semi")
        s = q.sample_rows(offending, ["key", "source_file", "source_row"], n, ["key", "source_file", "source_row"])
        parts.append(s.select(F.lit(table).alias("table"), "rank", "sample"))
    return parts[0].unionByName(parts[1])
