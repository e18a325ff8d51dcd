"""routeforge: a Spark-native batch pipeline for public-transport open data.

The library turns raw feed records (per-mode XML route, stop, route-stop and
section-fare records, operator codes, and a frequency-based GTFS timetable)
into a canonical network model, checks it against declarative quality rules,
and derives compact serving tables: range-compressed fares, integer-coded
enums and a full-text search index. Every step is a DataFrame -> DataFrame
operator; nothing data-sized passes through the driver.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
