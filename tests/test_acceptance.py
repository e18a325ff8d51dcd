"""Setting aside broken rows: small canonical tables with one planted fault each."""

import pytest
from pyspark.sql import functions as F

from routeforge.plans.acceptance import ORDER, split_rows
from routeforge.plans.layers import COLUMNS, SchemaMismatch, conform

# A made-up network. Rows give the leading columns; the rest are NULL.
ROWS = {
    "operators": [("A",)],
    "places": [(1, "bus:1", "stop", "bus"), (2, "bus:2", "stop", "bus"), (2, "bus:2", "stop", "bus"), (3, "bus:3", "moon", "bus")],
    "routes": [(1, "bus:1", "1", "bus", "A"), (2, "bus:2", "2", "bus", "gone")],
    # Pattern 2 calls at a place that breaks a rule; pattern 3 belongs to a rejected route.
    "route_patterns": [(1, 1, "p1"), (2, 1, "p2"), (3, 2, "p3")],
    "pattern_stops": [(1, 1, 1, 0), (1, 2, 2, 0), (2, 1, 1, 0), (2, 2, 3, 0), (3, 1, 1, 0)],
    "fare_products": [(1, "default", "bus")],
    "fare_rules": [(1, "r1", "A", "bus", 1, 1, 2), (2, "r2", "A", "bus", 1, 0, 2)],
    "fare_amounts": [(1, 1, 500, 1), (1, 1, 300, 1), (2, 1, 100, 1)],
    "service_calendars": [(7, 20260101, 20261231)],
    "headway_trips": [("t1", 1, 1, 7), ("t2", 1, 1, 8)],
    "headway_frequencies": [(1, 1, 7, "06:00:00", "07:00:00", 600), (1, 1, 7, "07:00:00", "08:00:00", -5)],
}
ACCEPTED = {"operators": 1, "places": 2, "routes": 1, "route_patterns": 1, "pattern_stops": 2, "fare_products": 1,
            "fare_rules": 1, "fare_amounts": 1, "service_calendars": 1, "headway_trips": 1, "headway_frequencies": 1}


def canonical(spark):
    out = {}
    for name, rows in ROWS.items():
        width = len(COLUMNS[name].split(","))
        out[name] = spark.createDataFrame([row + (None,) * (width - len(row)) for row in rows], COLUMNS[name])
    return out


def test_broken_rows_and_what_refers_to_them_are_set_aside(spark, tmp_path):
    tables = canonical(spark)
    accepted, rejected = split_rows(tables, str(tmp_path / "first"))
    assert {name: accepted[name].count() for name in ORDER} == ACCEPTED
    assert {name: accepted[name].count() + rejected[name].count() for name in ORDER} == {n: len(r) for n, r in ROWS.items()}
    assert [r.amount_cents for r in accepted["fare_amounts"].collect()] == [300]
    rules = {(r.pattern_id, r.rule) for r in rejected["route_patterns"].select("pattern_id", "rule").collect()}
    assert rules == {(2, "PATTERN_HAS_REJECTED_STOP"), (3, "PATTERN_MISSING_ROUTE")}
    again = split_rows(accepted, str(tmp_path / "second"))[1]
    assert all(df.isEmpty() for df in again.values())


def test_tables_must_have_the_declared_columns(spark):
    operators = canonical(spark)["operators"]
    assert conform("operators", operators).columns == operators.columns
    for wrong in (operators.drop("operator_name_en"), operators.withColumn("more", F.lit(1)),
                  operators.withColumn("operator_id", F.lit(1))):
        with pytest.raises(SchemaMismatch):
            conform("operators", wrong)
