"""Ranks whole documents for texts by their words (BM25 in whole numbers), best first and without scoring them all.

Documents are taken in blocks. A block's cells, one per searched term and
document that holds it, lie in a K2-treap: a tree that cuts the grid of terms
and documents into quarters, keeps four bits a node for the quarters in use,
and the highest impact below it. A search goes down the rows of all its terms
at once. Each step halves a range of documents; the sum of the terms' highest
impacts bounds every score in the range, and ranges that can't reach the best
documents found so far are never opened.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeforge.llm.batches import slices, utf8

#: Searched texts that share one pass over the documents.
ITEMS_PER_PASS = 10_000
#: Cells of a block, and its documents, which bound a task's memory.
BLOCK_CELLS, BLOCK_DOCS = 1 << 20, 1 << 16
PIECE = 1 << 20
NO_ID = np.iinfo(np.int64).max
#: Letters, digits and every byte beyond ASCII as they are, A-Z in lower case, anything else a blank.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
ONES = np.array([n.bit_count() for n in range(16)], np.int32)


def split_terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists that cover about ``PIECE`` bytes each."""
    text, start = text.translate(WORD_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def impacts(tf: np.ndarray, n_terms: np.ndarray, n_docs: int, all_terms: int) -> np.ndarray:
    """How much a term's occurrences count in documents of given lengths: BM25 with k1 = 1.2 and b = 0.25, in millionths."""
    length = 75 + 25 * n_terms * n_docs // all_terms  # percent
    return 1_000_000_000 * tf // (1000 * tf + 12 * length)


def term_weight(n_docs: int, df: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))


class Treap:
    """The cells (row, column, impact) of a grid. Nodes are numbered level by level from the root, which is 0."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.height = max(1, int(max(rows.max(), columns.max())).bit_length())
        code = np.zeros(len(rows), np.int64)
        for bit in range(self.height):
            code |= ((rows.astype(np.int64) >> bit & 1) << (2 * bit + 1)) | ((columns.astype(np.int64) >> bit & 1) << (2 * bit))
        order = np.argsort(code)
        code, values = code[order], values[order]
        quarters, highest = [], [values]
        for _ in range(self.height):
            used, code = np.uint8(1) << (code & 3).astype(np.uint8), code >> 2
            first = np.flatnonzero(np.diff(code, prepend=-1))
            quarters.append(np.bitwise_or.reduceat(used, first))
            values, code = np.maximum.reduceat(values, first), code[first]
            highest.append(values)
        self.quarters, self.highest = np.concatenate(quarters[::-1]), np.concatenate(highest[::-1])
        # the children of all nodes follow each other, so a count of the quarters before finds them
        self.first_child = 1 + np.cumsum(ONES[self.quarters]) - ONES[self.quarters]

    def children(self, nodes: np.ndarray, quarter: np.ndarray) -> np.ndarray:
        """The nodes' children in the given quarters, -1 where there is none."""
        used = self.quarters[nodes]  # -1 finds a wrong node here, which the last line takes out
        child = self.first_child[nodes] + ONES[used & ((1 << quarter) - 1)]
        return np.where((nodes >= 0) & (used >> quarter & 1 > 0), child, -1)


class Best:
    """The ``k`` highest scores so far, equal ones by ascending id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]

    def reachable(self, bounds: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Whether ranges with these highest scores and least ids can still add a document."""
        if len(self.ids) < self.k:
            return bounds > 0
        return (bounds > self.scores[-1]) | ((bounds == self.scores[-1]) & (ids < self.ids[-1]))


def search(treap: Treap, ids: np.ndarray, rows: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Add to ``best`` the documents with the highest sums of weight times impact over ``rows``.

    ``ids`` are those of the columns, ascending.
    """
    here = np.zeros((1, len(rows)), np.int64)  # per open range, the node on each row's path
    start, left = np.zeros(1, np.int64), np.full(1, treap.height)  # first column, levels left
    bound, take = np.array([weights.sum() * treap.highest[0]]), 8
    while len(start):
        order = np.lexsort((start, -bound))
        now, later = order[:take], order[take:]
        take *= 2
        left_now = left[now] - 1
        row_bit = rows[None, :] >> left_now[:, None] & 1
        opened = [(here[later], start[later], left[later], bound[later])]
        for half in (0, 1):
            nodes = treap.children(here[now], 2 * row_bit + half)
            bounds = np.where(nodes >= 0, treap.highest[nodes], 0) @ weights
            columns = start[now] + (half << left_now)
            found = (left_now == 0) & (bounds > 0)
            best.add(bounds[found], ids[columns[found]])
            more = (left_now > 0) & (bounds > 0)
            opened.append((nodes[more], columns[more], left_now[more], bounds[more]))
        here, start, left, bound = map(np.concatenate, zip(*opened))
        keep = best.reachable(bound, ids[start])
        here, start, left, bound = here[keep], start[keep], left[keep], bound[keep]


def count_terms(docs: DataFrame, terms: frozenset[bytes]) -> dict[bytes, tuple[int, int]]:
    """Documents that hold each of ``terms``; under the empty term, all documents with a term and all terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df, n_docs, n_terms = Counter(), 0, 0
        for batch in slices(batches, "text"):
            for text in utf8(batch.column("text")):
                held, length = set(), 0
                for piece in split_terms(text):
                    held |= terms.intersection(piece)
                    length += len(piece)
                df.update(held)
                n_docs, n_terms = n_docs + (length > 0), n_terms + length
        df[b""] = n_docs
        yield pa.RecordBatch.from_pydict({"term": list(df), "df": list(df.values()), "n": [0 if t else n_terms for t in df]})

    sums = docs.select("text").mapInArrow(count, "term binary, df long, n long").groupBy("term").agg(F.sum("df"), F.sum("n"))
    return {bytes(term): (df, n) for term, df, n in sums.collect()}


def _rank_pass(docs: DataFrame, items: list[tuple], k: int) -> DataFrame:
    """The best documents of each task for some searched texts: item, item_id, doc_id, score."""
    counts = [Counter(t for piece in split_terms((text or "").encode()) for t in piece) for _, text in items]
    df = count_terms(docs, frozenset().union(*counts))
    n_docs, all_terms = df.pop(b"", (0, 0))
    row_of = {term: row for row, term in enumerate(sorted(df, key=lambda t: (-df[t][0], t)))}
    queries = []
    for number, ((item_id, _), terms) in enumerate(zip(items, counts)):
        known = {row_of[t]: n * term_weight(n_docs, df[t][0]) for t, n in terms.items() if t in row_of}
        if known:
            queries.append((number, item_id, np.array(list(known), np.int64), np.array(list(known.values()), np.int64)))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        rows, tfs, ids, widths, lengths = array("q"), array("q"), array("q"), array("q"), array("q")

        def search_block() -> None:
            if rows:
                order = np.argsort(np.array(ids), kind="stable")
                column = np.empty(len(order), np.int64)
                column[order] = np.arange(len(order))
                values = impacts(np.array(tfs), np.repeat(np.array(lengths), widths), n_docs, all_terms)
                treap = Treap(np.array(rows), np.repeat(column, widths), values)
                for (_, _, terms, weights), found in zip(queries, best):
                    search(treap, np.array(ids)[order], terms, weights, found)
            for buffer in (rows, tfs, ids, widths, lengths):
                del buffer[:]

        for batch in slices(batches, "text"):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                tf, length = Counter(), 0
                for piece in split_terms(text):
                    tf.update(map(row_of.get, piece))
                    length += len(piece)
                tf.pop(None, 0)
                if tf:
                    rows.extend(tf.keys())
                    tfs.extend(tf.values())
                    ids.append(NO_ID if doc_id is None else doc_id)
                    widths.append(len(tf))
                    lengths.append(length)
                if len(rows) >= BLOCK_CELLS or len(ids) >= BLOCK_DOCS:
                    search_block()
        search_block()
        for (number, item_id, _, _), found in zip(queries, best):
            yield pa.RecordBatch.from_pydict({
                "item": pa.array([number] * len(found.ids), pa.int64()), "item_id": pa.array([item_id] * len(found.ids), pa.int64()),
                "doc_id": pa.array([None if i == NO_ID else i for i in found.ids.tolist()], pa.int64()),
                "score": pa.array(found.scores, pa.int64()),
            })

    return docs.select("doc_id", "text").mapInArrow(rank, "item long, item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, path: str, k: int = 20) -> DataFrame:
    """The ``k`` documents that score highest for each searched text, written under ``path`` and read back.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns
    are ignored. Terms are runs of letters and digits, where every character
    beyond ASCII counts as a letter; only A-Z is lower-cased. Any number of
    items is answered, ``ITEMS_PER_PASS`` in one pass over the documents.

    Returns item_id, rank (from 1), doc_id and score. Equal scores lie in the
    order of doc_id, rows without one last. Documents that score 0 are left
    out, so an item without a known term has no rows. Null texts have no
    terms. Repeated documents are ranked each for itself; equal items are
    answered once, and items that share only their item_id each get a ranking.
    """
    spark = docs.sparkSession
    queries = items.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator()
    parts = []
    for number, rows in enumerate(batched(queries, ITEMS_PER_PASS)):
        found = _rank_pass(docs, [tuple(row) for row in rows], k)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        parts.append(f"{path}/{number}")
        ranked.select("item_id", "rank", "doc_id", "score").write.parquet(parts[-1])
    schema = "item_id long, rank int, doc_id long, score long"
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)
