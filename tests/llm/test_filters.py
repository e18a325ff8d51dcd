"""Line rules, the line field, licences and URL reputation on small made-up rows."""

import re
from pathlib import Path

import numpy as np

from routeforge.llm import hosts, licenses, linequality, linerules

PROSE = """The river runs slowly past the old mill and on to the sea.
Two boats lay there in spring, when ice still held the far bank.
A miller once kept bees behind his house, and sold dark honey at fairs.
Nobody remembers which year floods took both wheels away.
Children now fish from what is left of its stone wall."""


def test_counts_by_hand():
    found = linerules.judge("a b c a b c\na#\xa0|\na#\xa0|\n\t\n", linerules.LineRules())
    assert (found["n_words"], found["word_chars"], found["n_symbols"], found["n_dup_lines"]) == (8, 14, 4, 1)
    assert found["n_repeat_words"] == 6  # "a b c" twice
    assert found["base_failed"] and not found["kept"]


def test_repeat_words_equal_brute_force():
    draw = np.random.default_rng(5)
    for n in (0, 1, 2, 3, 40, 200):
        words = draw.integers(0, 5, n).tolist()
        windows = [tuple(words[i : i + 3]) for i in range(n - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert linerules.count_repeat_words(words) == len(covered)


def test_failing_lines_go_and_good_prose_stays(spark):
    menu = "Home | News | Sport | Shop"
    junk = "\n".join(f"{w} | item | link | more | menu" for w in ("one", "two", "three") * 40)
    rows = [(1, f"{menu}\n{PROSE}\nAll rights reserved."), (2, f"{PROSE}\n{junk}"), (3, None), (4, ""), (5, "SHOUT! " * 80), (1, PROSE)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, kept int")
    out = linerules.apply_line_rules(docs).collect()
    assert sorted((r.doc_id, r.kept) for r in out) == [(1, True), (1, True), (2, False), (3, False), (4, False), (5, False)]
    assert {r.cleaned for r in out if r.doc_id == 1} == {PROSE}


def test_texts_made_of_notices_are_rejected():
    notices = "\n".join(f"Copyright {1990 + i} by the {w} club of this town" for i, w in enumerate("chess rowing garden bridge walking singing running sewing".split()))
    found = linerules.judge(f"{notices}\nTwo boats lay there in spring.", linerules.LineRules())
    assert not found["base_failed"] and found["lost_share"] > 0.4 and not found["kept"]


def test_junk_late_in_long_texts_is_learned(spark):
    draw = np.random.default_rng(3)
    word = lambda: "".join(draw.choice(list("abcdefgh"), 5))
    good = lambda n: "\n".join(" ".join(word() for _ in range(8)) + "." for _ in range(n))
    junk = lambda n: "\n".join(" | ".join(word() for _ in range(8)) for _ in range(n))
    docs = spark.createDataFrame([(i, good(220) if i % 2 else f"{good(200)}\n{junk(200)}") for i in range(12)], "doc_id long, text string")
    field = linequality.train_quality(docs, spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id long, quality int"))
    low, high = field.scores([junk(5), good(5)])
    assert low < 0.3 and high > 0.7


def test_line_field_tells_junk_from_prose_on_unseen_texts(spark):
    draw = np.random.default_rng(2)
    word = lambda: "".join(draw.choice(list("abcdefgh"), 5))
    good = lambda: "\n".join(" ".join(word() for _ in range(12)) + "." for _ in range(5))
    bad = lambda: "\n".join(" | ".join(word() for _ in range(12)) for _ in range(5))
    rows = [(i, good() if i % 2 else bad()) for i in range(80)]
    docs = spark.createDataFrame([*rows, (100, None), (101, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (3, None)], "doc_id long, quality int")
    field = linequality.train_quality(docs, labels)
    out = {r.doc_id: r for r in linequality.score_quality(docs, field).collect()}
    assert all(out[i].predicted == i % 2 for i in range(40, 80))
    assert all(0 <= r.score <= 1 for r in out.values()) and out[100].predicted == 0


def test_marginals_equal_enumeration():
    draw = np.random.default_rng(4)
    field = linequality.LineField(draw.normal(size=3), draw.normal(size=(2, 2)))
    x, counts = draw.normal(size=(7, 3)), np.array([4, 0, 1, 2])
    got, _ = field.marginals(x, counts)
    at = 0
    for n in counts:
        weights = {}
        for path in np.ndindex(*[2] * n):
            score = sum(x[at + i] @ field.weights * y for i, y in enumerate(path)) + sum(field.links[a, b] for a, b in zip(path, path[1:]))
            weights[path] = np.exp(score)
        for i in range(n):
            assert np.isclose(got[at + i], sum(w for p, w in weights.items() if p[i]) / sum(weights.values()))
        at += n


def test_no_labels_at_all(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    field = linequality.train_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert 0 <= linequality.score_quality(docs, field).first().score <= 1


def test_licences_by_canonical_text(spark):
    mit = "Copyright (c) 2020 A. Name\n\n" + licenses.MIT.upper().replace(",", " ,").replace("\n", "\n\n")
    rows = [(1, mit), (2, f"{PROSE}\n  released under the MIT licence!"), (3, None), (4, "..."), (5, PROSE), (1, mit)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, license string")
    out = sorted((r.doc_id, r.license, tuple(r.notices)) for r in licenses.scan_licenses(docs, licenses.known_digests(spark)).collect())
    assert out == [(1, "MIT", ()), (1, "MIT", ()), (2, None, ("MIT",)), (3, None, ()), (4, None, ()), (5, None, ())]


def test_statements_of_copyright_differ_and_sentences_about_it_stay(spark):
    # made-up holders
    lines = ["Copyright Acme Inc. and contributors", "Copyright A. Name 2020", "Portions Copyright (c) 2020 A. Name", "(c) 2020 A. Name", "© 2020, A. Name", "copyright: the"]
    rows = [(i, f"{line}\n{licenses.MIT}") for i, line in enumerate(lines)]
    folder = Path(licenses.__file__).parent / "license_texts"
    wrap = lambda text: re.sub(r"(?<!name of) (copyright)(?! \(c\))", r"\n\1", text, flags=re.IGNORECASE)
    broken = [(f.stem.partition("_")[0], wrap(f.read_text())) for f in sorted(folder.iterdir())]
    rows += [(100 + i, text) for i, (_, text) in enumerate(broken)]
    found = {r.doc_id: r.license for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_digests(spark)).collect()}
    assert [found[i] for i in range(len(lines))] == ["MIT"] * 5 + [None]
    assert [found[100 + i] for i in range(len(broken))] == [name for name, _ in broken]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert licenses.scan_licenses(docs, licenses.known_digests(spark)).count() == 0
    assert linerules.apply_line_rules(docs).count() == 0


def test_whole_licences_with_and_without_titles(spark):
    folder = Path(licenses.__file__).parent / "license_texts"
    whole = {f.stem.partition("_")[0]: f.read_text() for f in sorted(folder.iterdir())}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} <= set(whole)
    apache, gpl, bsd = whole["Apache-2.0"], whole["GPL-2.0"], whole["BSD-2-Clause"]
    rows = [*whole.items(), ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2020 A. Name"))]
    rows += [("Apache-2.0", apache[: apache.index("APPENDIX")]), ("GPL-2.0", gpl[gpl.index("Copyright") :])]
    rows += [("BSD-2-Clause", bsd[bsd.index("Redistribution") :].replace("1.", "*").replace("2.", "*")), (None, gpl[: len(gpl) // 2])]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r.license for r in licenses.scan_licenses(docs, licenses.known_digests(spark)).collect()}
    assert [found[i] for i in range(len(rows))] == [name for name, _ in rows]


def test_url_rules_and_reputation(spark):
    rules = [hosts.Rule("allow", "com/"), hosts.Rule("block", "example.com/en/"), hosts.Rule("allow", "www.example.com/en/")]
    urls = ["http://WWW.Example.com/en/x?q", "https://m.example.com/en/#a", "http://example.com", "http://notexample.com/en/", "no url", None, "http://bad.org/", "http://good.org/a", "http://new.bad.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("http://bad.org/", False)] * 40 + [("http://good.org/", True)] * 40 + [(None, True)], "url string, good boolean")
    out = {r.page_id: r for r in hosts.filter_urls(pages, outcomes, rules).collect()}
    assert len(out) == len(urls)
    assert [(out[i].host, out[i].path, out[i].rule, out[i].verdict) for i in range(4)] == [
        ("www.example.com", "/en/x", "www.example.com/en/", "allow"), ("m.example.com", "/en/", "example.com/en/", "block"),
        ("example.com", "", None, out[2].verdict), ("notexample.com", "/en/", "com/", "allow"),
    ]
    assert (out[4].host, out[5].host, out[5].rule) == ("", "", None)
    assert [out[i].verdict for i in (6, 7, 8)] == ["block", "allow", "block"]


def test_urls_pass_without_outcomes(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert hosts.filter_urls(pages, spark.createDataFrame([], "url string, good boolean")).first().verdict == "allow"


def test_reputation_by_hand(spark):
    # made-up hosts: the ports of one count together, and an unknown suffix takes the share of all pages
    outcomes = [("http://a.org:80/", False)] * 30 + [("http://a.org:8080/", False)] * 30 + [("http://b.org/", True)] * 20 + [("http://c.net/", True)] * 18
    pages = spark.createDataFrame([(1, "http://a.org:99/"), (2, "http://x.fr/"), (3, "http://b.org")], "page_id long, url string")
    out = {r.page_id: r for r in hosts.filter_urls(pages, spark.createDataFrame(outcomes, "url string, good boolean")).collect()}
    assert (out[1].host, out[1].verdict, out[3].verdict) == ("a.org:99", "block", "allow")
    assert out[2].good_share == (38 + 1) / (98 + 2) and out[2].verdict == "block"  # 0.47 at most
    assert out[1].good_share < 0.1 and out[3].good_share > 0.8
