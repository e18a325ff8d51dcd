import random
import sqlite3
from itertools import product

import pytest
from pyspark.sql import functions as F

from routeforge.functions.text import segment_cjk
from routeforge.operators import search as operator
from routeforge.operators.search import build_postings, doc_lengths, search

FIELDS = ["code", "en", "tc", "sc"]
DOCS = [
    (1, "p", "", "Test Station", "測 試 站", "测 试 站"),
    (2, "r", "X1", "X1 West Kowloon Kai Tak Cruise", "高 鐵 西 九 龍 站 啟 德", "高 铁 西"),
    (3, "r", "69", "69 Central Kowloon", "", ""),
    (4, "p", "", "Café Central Ñandú", "", ""),
]


def corpus(spark):
    return spark.createDataFrame(DOCS, "doc_id long, kind string, code string, en string, tc string, sc string")


def run(spark, queries):
    docs = corpus(spark)
    req = spark.createDataFrame(queries, "request_id long, query_text string, kind string")
    return search(req, build_postings(docs, "doc_id", FIELDS), docs.select("doc_id", "kind"),
                  doc_lengths(docs, "doc_id", FIELDS), k=100)


def test_prefix_kind_and_cjk_queries(spark):
    got = run(spark, [(1, "69*", "r"), (2, "測試站", "p"), (3, "kowloon", "p"), (4, "cafe nandu", None), (5, "x", "x")])
    pairs = sorted((r.request_id, r.doc_id) for r in got.collect())
    assert pairs == [(1, 3), (2, 1), (4, 4)]


def test_scores_match_sqlite_fts5(spark):
    con = sqlite3.connect(":memory:")
    try:
        con.execute("create virtual table t using fts5(code, en, tc, sc, tokenize='unicode61 remove_diacritics 2')")
    except sqlite3.OperationalError:
        pytest.skip("FTS5 is not available")
    for d in DOCS:
        con.execute("insert into t(rowid, code, en, tc, sc) values (?,?,?,?,?)", (d[0], *d[2:]))
    queries = ["kowloon", "central", "kow*", "69 central"]
    got = run(spark, [(i, q, None) for i, q in enumerate(queries)]).collect()
    ours = {(r.request_id, r.doc_id): r.score for r in got}
    for i, q in enumerate(queries):
        fts_q = " ".join(q.split())
        for rowid, score in con.execute("select rowid, bm25(t, 8.0, 4.0, 2.0, 2.0) from t where t match ?", (fts_q,)):
            assert ours[(i, rowid)] == pytest.approx(score, rel=1e-9, abs=1e-12)


def test_segmented_query(spark):
    df = spark.createDataFrame([("測試站",)], "q string")
    assert df.select(segment_cjk(F.col("q"))).first()[0] == "測 試 站"


def test_matches_equal_a_plain_loop(spark):
    # Made-up words: "a" is in nearly all texts, "z" in one. Queries repeat words, mix prefixes and name words nobody has.
    draw = random.Random(3)
    words = ["a"] * 12 + ["ab", "b", "bc", "c", "cab"]
    texts = {i: [draw.choice(words) for _ in range(draw.randint(1, 6))] for i in range(60)} | {60: ["a", "z"]}
    queries = ["a", "a b", "b a", "a*", "b* a c*", "z a", "a a", "a nobody", "cab ab a", "nobody", ""]
    docs = spark.createDataFrame([(i, "pr"[i % 2], " ".join(t)) for i, t in texts.items()], "doc_id long, kind string, en string")
    asked = [(n, q, kind) for n, (q, kind) in enumerate(product(queries, (None, "p")))]
    requests = spark.createDataFrame(asked, "request_id long, query_text string, kind string")
    got = search(requests, build_postings(docs, "doc_id", ["en"]), docs.select("doc_id", "kind"), doc_lengths(docs, "doc_id", ["en"]), k=None).collect()
    fits = lambda term, word: word.startswith(term[:-1]) if term.endswith("*") else word == term
    want = {
        (n, i) for n, q, kind in asked for i, text in texts.items()
        if q and kind in (None, "pr"[i % 2]) and all(any(fits(term, word) for word in text) for term in q.split())
    }
    assert len(got) == len(want) and {(r.request_id, r.doc_id) for r in got} == want


def _word_requests(spark):
    # Made-up texts: every document holds "a", every other one also "b"; lengths repeat, so many scores are equal.
    docs = spark.createDataFrame(
        [(i, "pr"[i % 3 == 0], "a " * (1 + i % 4) + "b" * (i % 2)) for i in range(90)], "doc_id long, kind string, en string")
    asked = [(n, ["a", "a b", "b*"][n % 3], [None, "p", "r"][n % 4 % 3]) for n in range(24)]
    requests = spark.createDataFrame(asked, "request_id long, query_text string, kind string")
    return requests, build_postings(docs, "doc_id", ["en"]), docs.select("doc_id", "kind"), doc_lengths(docs, "doc_id", ["en"])


def test_matches_are_not_shuffled(spark):
    plan = search(*_word_requests(spark), score=False)._jdf.queryExecution().executedPlan().toString()
    after_matching = plan.split("MapInArrow")[0]
    assert "Exchange" not in after_matching and "Join" not in after_matching


def test_best_of_small_blocks_equal_the_best_of_all(spark, monkeypatch):
    given = _word_requests(spark)
    every = {(r.request_id, r.rank): (r.doc_id, r.score) for r in search(*given, k=None).collect()}
    monkeypatch.setattr(operator, "BLOCK_DOCS", {False: 7, True: 7})
    monkeypatch.setattr(operator, "PART_REQUESTS", 5)
    monkeypatch.setattr(operator, "BATCH_MATCHES", 3)
    best = {(r.request_id, r.rank): (r.doc_id, r.score) for r in search(*given, k=4).collect()}
    assert len(best) == 24 * 4 and best == {key: found for key, found in every.items() if key[1] <= 4}
    matches = [tuple(r) for r in search(*given, score=False).collect()]
    assert sorted(matches) == sorted((request, doc) for (request, _), (doc, _) in every.items())


def test_a_block_sends_only_its_best_documents(spark):
    # Half of the requests ask for any kind and so reach the blocks of both; the others reach one.
    given = _word_requests(spark)
    assert operator._match(*given, operator.DEFAULT_WEIGHTS, k=2, best_first=True, score=True).count() == 12 * 2 * 2 + 12 * 2
