"""Ranked search, shared lines and the row tree on small made-up rows, against plain loops."""

import re
from collections import Counter
from hashlib import sha256

import numpy as np

from routeforge.llm import lexical, linededup, merkle

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked(docs, items, k):
    terms = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    lengths = [c.total() for _, c in terms]
    n_docs, all_terms, df = sum(n > 0 for n in lengths), sum(lengths), Counter(t for _, c in terms for t in c)
    out = []
    for item, text in set(items):
        wanted, scores = TERM.findall((text or "").translate(LOWER)), []
        for (doc, held), n in zip(terms, lengths):
            m = 75 + 25 * n * n_docs // max(all_terms, 1)
            score = sum(lexical.term_weight(n_docs, df[t]) * (10**9 * held[t] // (1000 * held[t] + 12 * m)) for t in wanted)
            if score:
                scores.append((-score, doc is None, doc or 0))
        out += [(item, r + 1, None if none else doc, -s) for r, (s, none, doc) in enumerate(sorted(scores)[:k])]
    return sorted(map(str, out))


def search_rows():
    draw = np.random.default_rng(3)
    words = ["zug", "Éa", "éa", "x1", *(f"w{i}" for i in range(60))]
    texts = [" ".join(draw.choice(words, draw.integers(1, 40)) if i % 9 else ["w1"] * 30) for i in range(300)]
    docs = [(1000 - i, t) for i, t in enumerate(texts)] + [(i, "w1, W2; zug") for i in range(40)]
    docs += [(5000, None), (5001, ""), (5002, " \n."), (5003, "w7 " * 5000), (None, "w3 w4"), (7, "w3 w4"), (7, "w3 w4")]
    items = [(1, "w1 w2 w2 zug"), (2, "W3-W4 éa ÉA"), (2, "w5"), (3, None), (4, ""), (5, "unknown"), (1, "w1 w2 w2 zug"), (6, " ".join(words))]
    return docs, items


def test_ranking_equals_scoring_all(spark, tmp_path, monkeypatch):
    docs, items = search_rows()
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int")
    expected = ranked(docs, items, 20)
    got = lexical.rank_documents(table, asked, str(tmp_path / "whole")).collect()
    assert sorted(str(tuple(r)) for r in got) == expected
    monkeypatch.setattr(lexical, "ITEMS_PER_PASS", 2)
    again = lexical.rank_documents(table, asked, str(tmp_path / "passes")).collect()
    assert sorted(str(tuple(r)) for r in again) == expected


def test_blocks_of_documents_share_their_best():
    draw = np.random.default_rng(5)
    cells = draw.random((30, 500)) < 0.2
    values = np.where(cells, draw.integers(1, 9, cells.shape), 0)
    rows, weights = np.array([0, 3, 29]), np.array([5, 1, 7])
    best = lexical.Best(10)
    for start in range(0, 500, 100):
        r, c = np.nonzero(values[:, start : start + 100])
        lexical.search(lexical.Treap(r, c, values[r, c + start]), np.arange(start, start + 100), rows, weights, best)
    scores = weights @ values[rows]
    order = np.lexsort((np.arange(500), -scores))[:10]
    assert best.ids.tolist() == order.tolist() and best.scores.tolist() == scores[order].tolist()


def test_ranking_without_documents_or_items(spark, tmp_path):
    docs, items = "doc_id long, text string", "item_id long, text string"
    assert lexical.rank_documents(spark.createDataFrame([], docs), spark.createDataFrame([(1, "a")], items), str(tmp_path / "a")).count() == 0
    assert lexical.rank_documents(spark.createDataFrame([(1, "a")], docs), spark.createDataFrame([], items), str(tmp_path / "b")).count() == 0


def kept_lines(docs, min_docs=2):
    space = " \t\n\v\f\r"
    holders = {}
    for doc, text in docs:
        for line in (text or "").split("\n"):
            if doc is not None:
                holders.setdefault(line.strip(space).translate(LOWER), set()).add(doc)
    out = []
    for doc, text in docs:
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            key = line.strip(space).translate(LOWER)
            if doc is None or len(key) < 10 or len(holders[key]) < min_docs or min(holders[key]) == doc:
                kept.append(line)
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(map(str, out))


def test_shared_lines_equal_brute_force(spark, monkeypatch):
    menu, foot = "Home | About | News", "  ÀLL rights reserved\t"
    docs = [(i, f"{menu}\nown text of page {i}\n\n{foot.upper() if i % 2 else foot}\nshort") for i in range(60)]
    docs += [(70, None), (71, ""), (72, "\n"), (73, f"{menu}\n{menu}"), (74, menu), (None, menu), (75, "à" * 9), (76, "à" * 9), (77, "À" * 10), (78, "À" * 10)]
    docs += [(80, f"{menu}\na line of its own"), (80, f"a line of its own\n{menu}"), (81, "only in one\nonly in one"), (82, "\n".join([menu, "x"] * 3000))]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, pos string")
    for most in (linededup.MAX_FREQUENT, 3):  # with few frequent lines, and with most found by the shuffled join
        monkeypatch.setattr(linededup, "MAX_FREQUENT", most)
        got = linededup.drop_shared_lines(table).collect()
        assert sorted(str(tuple(r)) for r in got) == kept_lines(docs)
    assert sorted(str(tuple(r)) for r in linededup.drop_shared_lines(table, min_docs=30).collect()) == kept_lines(docs, 30)
    assert linededup.drop_shared_lines(table.limit(0)).count() == 0


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def rows_of_tree(rows):
    """Per row the leaf, group root, root and the root with the received text, from trees built anew for each row."""
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda row, text: digest(*map(value, (*row[:4], text)))

    def top(nodes):
        while len(nodes) > 1:
            nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        return nodes[0]

    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4]))):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {g: [leaf(r, r[4]) for r in groups[g]] for g in names}
    roots = [top(leaves[g]) for g in names]
    out = []
    for at, group in enumerate(names):
        for i, row in enumerate(groups[group]):
            claimed = leaves[group][:i] + [leaf(row, row[5])] + leaves[group][i + 1 :]
            folded = top(roots[:at] + [top(claimed)] + roots[at + 1 :])
            out.append((row[0], leaves[group][i], roots[at], top(roots), folded, folded == top(roots)))
    return sorted(map(str, out))


def test_tree_equals_one_built_anew(spark):
    rows = [(i, "s", "en" if i % 10 else "zh", i, f"text {i}", f"text {i}" if i % 4 else "changed") for i in range(150)]
    rows += [(500, None, None, None, None, None), (501, "s", None, 1, "", None), (502, "s", "é", 2, "ü" * 5000, "ü" * 5000)]
    rows += [(3, "s", "en", 3, "text 3", "text 3"), (3, "s", "en", 3, "other", "other"), (None, "s", "en", 3, "no id", "no id")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, got string, root string")
    for levels in (1, 2, merkle.LEVELS):
        proved = merkle.prove_rows(docs, {"text": "got"}, levels=levels)
        got = proved.select("doc_id", "leaf", "subroot", "root", "folded_root", "verified").collect()
        assert sorted(str(tuple(r)) for r in got) == rows_of_tree(rows)
    assert merkle.prove_rows(docs.limit(0)).count() == 0


def test_path_alone_proves_a_row(spark):
    docs = spark.createDataFrame([(i, None, "ab"[i % 2], 1, "t") for i in range(40)], "doc_id long, source string, lang string, n_chars long, text string")
    for row in merkle.prove_rows(docs).collect():
        at = row.leaf
        for step in row.path:
            at = digest(step.left, at, step.right)
        assert at == row.root and row.verified
