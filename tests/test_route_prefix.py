"""Prefix search of routes against a plain loop over all requests and routes."""

from types import SimpleNamespace

from routeforge.plans.queries import search_route_prefix

ROUTES = [
    (1, "12S", 1, 7), (2, "12s", 1, 7), (3, "12", 2, 7), (4, "1", 1, 8), (5, None, 1, 8), (6, "", 2, 8),
    (7, "12S", 2, 9), (8, "x%", None, 9), (9, "120", 1, 9), (10, "12s", 2, 9),
]
REQUESTS = [
    (1, "12s", None), (1, "12s", None), (2, "12S", 1), (3, "1", None), (4, "", None), (5, "", 2), (6, None, None),
    (7, "X%", None), (8, "x", 1), (9, "9", None), (10, "12s", None), (11, "12", 2),
]


def expected(k):
    out = []
    for request, text, mode in set(REQUESTS):
        if text is None:
            continue
        hits = [r for r in ROUTES if r[1] is not None and r[1].lower().startswith(text.lower()) and mode in (None, r[2])]
        hits.sort(key=lambda r: (r[1] != text, len(r[1]), r[1], r[0]))
        out += [(request, rank, *r) for rank, r in enumerate(hits[:k], 1)]
    return sorted(out, key=lambda r: r[:2])


def test_prefix_search_equals_plain_loop(spark):
    routes = spark.createDataFrame(ROUTES, "route_id bigint, route_short_name string, mode_id int, operator_id bigint")
    requests = spark.createDataFrame(REQUESTS, "request_id bigint, query_text string, mode_id int")
    for k in (2, 50):
        found = search_route_prefix(SimpleNamespace(routes=lambda: routes), requests, k).collect()
        assert sorted(map(tuple, found), key=lambda r: r[:2]) == expected(k)
