"""Finds benchmark passages in documents, edited ones included.

A passage is found if some stretch of a document turns into the benchmark
item by few word edits. Edit distance is hard to index, so windows of an
item's size are embedded by a random walk (CGK): it copies the window's words
one after the other and moves on or stays put by a coin that depends on step
and word. Two windows at a small edit distance fall into step again after
each edit, so their embeddings differ in few places. Sampling some places of
several walks gives keys that close windows share with high probability, and
every pair that shares a key is checked by its exact edit distance.

Only windows that share a short run of words with an item are embedded: with
k edits, one of the k + 1 stretches between them is unchanged, so no other
window can be close enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeforge.llm.batches import slices, utf8, worker_object
from routeforge.llm.wordcodes import ODD, WordCodes, run_codes

MARKS = b".,;:!?\"'`()[]{}<>#*$%&|_-"
MIX = np.uint64(0xD6E8FEB86659FD93)
LONGEST_RUN = 3
#: Places are sampled from this first share of a walk: the further on, the more edits lie behind.
SAMPLED = 0.3
MATCH_SCHEMA = "doc_id long, item_id long, start long, edits long, item_words long"


def edits_within(item: np.ndarray, text: np.ndarray) -> int:
    """Least word edits that turn some stretch of ``text`` into ``item``."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item):
        new = np.minimum(row + 1, np.concatenate([[i + 1], row[:-1] + (text != word)]))
        row = np.minimum.accumulate(new - steps) + steps
    return int(row.min())


class ItemIndex:
    """Keys of a block of benchmark items, and the search for them in texts."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float, walks: int, samples: int, seed: int = 7):
        codes = WordCodes(MARKS)
        found = [(i, codes.of((text or "").encode())) for i, text in items]
        self.ids, self.words = zip(*[x for x in found if len(x[1])]) if any(len(x[1]) for x in found) else ((), ())
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.limits = (self.sizes * max_edits).astype(np.int64)
        draw = np.random.default_rng(seed)
        self.walks = draw.integers(1, 1 << 63, walks, np.uint64) | np.uint64(1)
        self.places = SAMPLED * draw.random((walks * 2, samples))
        self._index_runs()
        flat = np.concatenate([*self.words, np.zeros(1, np.uint64)]) if self.ids else np.zeros(1, np.uint64)
        starts = np.cumsum(self.sizes) - self.sizes
        keys = self.keys(flat, starts, self.sizes, starts + self.sizes)
        owner = np.tile(np.arange(len(self.ids)), len(self.places))
        order = np.argsort(keys.ravel(), kind="stable")
        self.sorted_keys, self.owners = keys.ravel()[order], owner[order]

    def _index_runs(self) -> None:
        """Runs of words that a close window must share, with the window each implies."""
        shortest = np.minimum(LONGEST_RUN, -(-(self.sizes - self.limits) // (self.limits + 1)))
        self.runs = {}
        for length in sorted(set(shortest.tolist())):
            parts = []
            for i in np.flatnonzero(shortest == length):
                runs = run_codes(self.words[i], length)
                parts.append(np.stack([runs, np.arange(len(runs)).astype(np.uint64), np.full(len(runs), self.sizes[i], np.uint64)]))
            table = np.unique(np.concatenate(parts, 1), axis=1)
            seen = np.zeros(1 << 20, bool)
            seen[table[0] >> np.uint64(44)] = True
            self.runs[length] = (seen, table[0], table[1].astype(np.int64), table[2].astype(np.int64))

    def keys(self, words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Sampled embeddings of windows: one row of keys for each sampling, two samplings a walk.

        Beyond ``ends``, where the text stops, a window reads as blank.
        """
        out = []
        steps = int(2 * SAMPLED * sizes.max(initial=0)) + 1
        for number, walk in enumerate(self.walks):
            at, copied = np.zeros(len(starts), np.int64), np.zeros((steps, len(starts)), np.uint64)
            for step in range(steps):
                place = starts + at
                word = np.where((at < sizes) & (place < ends), words[np.minimum(place, len(words) - 1)], np.uint64(0))
                copied[step] = word
                coin = (word ^ np.uint64(int(walk) * (2 * step + 1) % (1 << 64))) * MIX
                at += (coin >> np.uint64(63)).astype(np.int64)
            for sampling in (2 * number, 2 * number + 1):
                key = sizes.astype(np.uint64) * ODD + np.uint64(sampling)
                for share in self.places[sampling]:
                    key = (key ^ copied[(share * 2 * sizes).astype(np.int64), np.arange(len(starts))]) * MIX
                    key ^= key >> np.uint64(31)
                out.append(key)
        return np.stack(out)

    def search(self, words: np.ndarray, counts: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Matches in texts laid end to end: text, item, first word of the best window, edits."""
        if not len(words) or not self.ids:
            return []
        last = np.cumsum(counts)
        windows = []
        for length, (seen, runs, offsets, sizes) in self.runs.items():
            codes = run_codes(words, length)
            hits = np.flatnonzero(seen[codes >> np.uint64(44)])
            first, after = np.searchsorted(runs, codes[hits], "left"), np.searchsorted(runs, codes[hits], "right")
            many = after - first
            entry = np.repeat(first - (np.cumsum(many) - many), many) + np.arange(many.sum())
            place = np.repeat(hits, many)
            text = np.searchsorted(last, place, "right")
            start = np.maximum(place - offsets[entry], last[text] - counts[text])
            windows.append(np.stack([start, sizes[entry], text]))
        start, size, text = np.unique(np.concatenate(windows, 1), axis=1)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for part in range(0, len(start), 50_000):
            s, n, t = start[part : part + 50_000], size[part : part + 50_000], text[part : part + 50_000]
            keys = self.keys(words, s, n, last[t])
            first, after = np.searchsorted(self.sorted_keys, keys, "left"), np.searchsorted(self.sorted_keys, keys, "right")
            pairs = set()
            for sampling, window in zip(*np.nonzero(after > first)):
                pairs.update((int(window), int(i)) for i in self.owners[first[sampling, window] : after[sampling, window]])
            for window, item in sorted(pairs):
                where = (int(t[window]), item)
                if best.get(where, (1, 0))[0] == 0:
                    continue
                slack = int(self.limits[item])
                begin = max(int(s[window]) - slack, int(last[where[0]] - counts[where[0]]))
                edits = edits_within(self.words[item], words[begin : min(int(s[window] + n[window]) + slack, int(last[where[0]]))])
                if edits <= slack and edits < best.get(where, (slack + 1, 0))[0]:
                    best[where] = (edits, int(s[window] - last[where[0]] + counts[where[0]]))
        return [(t, i, place, edits) for (t, i), (edits, place) in sorted(best.items())]


def find_passages(docs: DataFrame, items: DataFrame, max_edits: float = 0.2, walks: int = 24, samples: int = 3, block: int = 20_000) -> DataFrame:
    """Find every item (item_id, text) in the whole text of every row of ``docs``.

    Returns one row per document and item found: doc_id, item_id, start (the
    first word, from 0), edits and item_words; at most ``max_edits`` of an
    item's words may be edited. Case and marks around words don't count. Null
    and empty texts hold nothing, and items without words are never found.
    Repeated rows repeat their matches; other columns aren't read.

    Items are the stated queries. They go to the tasks in blocks of at most
    ``block`` items, each with a pass over the documents, so memory is bounded
    however many there are. With 24 samplings of 4 places, an item with a
    tenth of its words edited is found with probability above 0.99.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), docs["text"].alias("text"))
    listed = items.selectExpr("cast(item_id as long) item_id", "text").where("text is not null").distinct()
    blocks = max(1, -(-listed.count() // block))
    found = []
    for number in range(blocks):
        part = listed.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == number).orderBy("item_id", "text").collect()
        shared = spark.sparkContext.broadcast(ItemIndex([(r.item_id, r.text) for r in part], max_edits, walks, samples))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index, codes = shared.value, worker_object(WordCodes, MARKS)
            for batch in slices(batches, "text"):
                texts = [codes.of(text) for text in utf8(batch.column("text"))]
                counts = np.array([len(x) for x in texts], np.int64)
                matches = index.search(np.concatenate([*texts, np.zeros(0, np.uint64)]), counts)
                ids = batch.column("doc_id").to_pylist()
                rows = [(ids[t], index.ids[i], start, edits, len(index.words[i])) for t, i, start, edits in matches]
                columns = zip(*rows) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "start", "edits", "item_words"])

        found.append(rows.mapInArrow(run, MATCH_SCHEMA))
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Keep the rows of ``docs`` that hold none of the items, with all their columns; options as in ``find_passages``."""
    key = F.xxhash64("text")
    found = find_passages(docs.select(key.alias("doc_id"), "text"), items, **options).select(F.col("doc_id").alias("__key")).distinct()
    return docs.join(found, key == F.col("__key"), "left_anti")
