"""Very long texts and empty tables, which every operator must take."""

import numpy as np
import pytest

from routeforge.llm import chat, decontaminate, hosts, jaccard, lexical, licenses, linededup, linequality, linerules


@pytest.fixture(scope="module")
def long_texts():
    """A passage, a text of 300,000 words in one line that holds it near its end, and the same text in short lines."""
    draw = np.random.default_rng(2)
    letters = np.array(list("abcdefghijklmnopqrst"))
    words = ["".join(w) for w in letters[draw.integers(0, 20, (300_000, 6))]]
    passage = " ".join(words[290_000:290_060])
    return passage, " ".join(words), "\n".join(" ".join(words[i : i + 12]) for i in range(0, len(words), 12))


def test_long_texts(spark, long_texts, tmp_path):
    passage, line, lines = long_texts
    rows = [(1, line), (2, f"{lines}\nLicensed under the MIT License."), (3, passage), (4, "x" * 2_000_000), (5, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2).cache()
    items = spark.createDataFrame([(7, passage)], "item_id long, text string")

    assert {r.doc_id: r.n_words for r in linerules.apply_line_rules(docs, with_text=False).collect()} == {1: 300_000, 2: 300_005, 3: 60, 4: 1, 5: 60}
    groups = {r.doc_id: r.component_id for r in jaccard.group_similar(docs, str(tmp_path / "similar")).collect()}
    assert groups == {1: 1, 2: 1, 3: 3, 4: 4, 5: 3}
    found = {(r.doc_id, r.start) for r in decontaminate.find_passages(docs, items).collect()}
    assert found == {(1, 290_000), (2, 290_000), (3, 0), (5, 0)}
    ranked = [r.doc_id for r in lexical.rank_documents(docs, items, str(tmp_path / "ranked")).orderBy("rank").collect()]
    assert ranked[:2] == [3, 5] and set(ranked) == {1, 2, 3, 5}
    assert {r.doc_id: r.n_dropped for r in linededup.drop_shared_lines(docs).collect()} == {1: 0, 2: 0, 3: 0, 4: 0, 5: 1}
    assert {r.doc_id for r in licenses.scan_licenses(docs, licenses.known_digests(spark)).where("license IS NULL").collect()} == {1, 2, 3, 4, 5}


def test_empty_tables(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(turns)
    assert windows.count() == 0 and chat.summarize_windows(windows).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string")
    assert hosts.filter_urls(pages, spark.createDataFrame([("http://a.org/", True)], "url string, good boolean")).count() == 0
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert licenses.scan_licenses(docs, licenses.known_digests(spark)).count() == 0
    field = linequality.train_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert linequality.score_quality(docs, field).count() == 0
    assert linededup.drop_shared_lines(docs).count() == 0


def test_hosts_of_one_page_each(spark):
    outcomes = spark.createDataFrame([(f"http://h{i}.org/", i % 4 > 0) for i in range(40)], "url string, good boolean")
    pages = spark.createDataFrame([(1, "http://h1.org/"), (2, "http://h0.org/"), (3, "http://new.org/")], "page_id long, url string")
    shares = {r.page_id: r.good_share for r in hosts.filter_urls(pages, outcomes).collect()}
    assert 0.7 < shares[2] < shares[3] < shares[1] < 0.8
