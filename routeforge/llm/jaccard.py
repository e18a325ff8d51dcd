"""Groups texts whose sets of word runs are alike, by joins of signature trees.

Two texts link if the Jaccard similarity of their sets reaches a threshold.
Texts that may link meet in groups, and each group is joined by a signature
tree: a leaf holds one set as a bitmap, a node the OR of its children's
bitmaps and the range of their sizes. The tree is joined with itself from the
top: a pair of nodes is dropped as soon as the bits they share can't make the
overlap that their sizes ask for, and pairs of leaves that remain are counted
exactly. Texts known to be connected aren't compared again, so a group of
near copies costs about one comparison a text and not one a pair.

Texts meet in a group if one of 27 bands of three minimum hashes agrees. A
pair right at a similarity of 0.75 meets with probability 1 - 4e-7, and closer
pairs more surely still. Groups too large for one task are cut into blocks
that share a few texts; only if that leaves a group unconnected are its
blocks joined pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeforge.llm.batches import slices, utf8, worker_object
from routeforge.llm.wordcodes import WordCodes, run_codes
from routeforge.operators.graph import connected_components

BANDS, ROWS = 27, 3
FIRST_BANDS = 5
BLOCK_WORDS = 1 << 19
SHARED_TEXTS = 16


def word_run_sets(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``length`` words of each text as sorted codes, end to end, and their numbers.

    A shorter text is one run; a text without words has none.
    """
    codes = worker_object(WordCodes)
    words = [codes.of(text) for text in texts]
    counts = np.array([len(w) for w in words], np.int64)
    runs = run_codes(np.concatenate([*words, np.zeros(length, np.uint64)]), length)
    out, at = [], 0
    for found, n in zip(words, counts):
        if n >= length:
            part = np.sort(runs[at : at + n - length + 1])
            out.append(part[np.concatenate([[True], part[1:] != part[:-1]])])
        else:
            out.append(run_codes(found, int(n)) if n else found)
        at += n
    return np.concatenate([*out, np.zeros(0, np.uint64)]), np.array([len(x) for x in out], np.int64)


def band_keys(runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One row of ``BANDS`` keys for each set that isn't empty."""
    starts = (np.cumsum(counts) - counts)[counts > 0]
    draw = np.random.default_rng(11)
    factors = draw.integers(1, 1 << 32, BANDS * ROWS, np.uint32) | np.uint32(1)
    salts = draw.integers(1, 1 << 32, BANDS * ROWS, np.uint32)
    high, low = (runs >> np.uint64(32)).astype(np.uint32), runs.astype(np.uint32)
    keys = np.zeros((len(starts), BANDS), np.uint64)
    for i in range(BANDS * ROWS):
        least = np.minimum.reduceat((high ^ salts[i]) * factors[i] ^ low, starts) if len(starts) else np.zeros(0, np.uint32)
        band = i // ROWS
        keys[:, band] = (keys[:, band] ^ least ^ np.uint64(band << 32)) * np.uint64(0x9E3779B97F4A7C15)
        keys[:, band] ^= keys[:, band] >> np.uint64(32)
    return keys.view(np.int64)


class Unions:
    """Connected sets of numbers from 0 up."""

    def __init__(self, labels: np.ndarray):
        first: dict[int, int] = {}
        self.parent = [first.setdefault(int(x), i) for i, x in enumerate(labels)]

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, a: int, b: int) -> None:
        self.parent[self.root(b)] = self.root(a)


class SignatureTree:
    """Sets under nodes with OR-combined bitmaps, size ranges and the most runs hidden behind shared bits."""

    FANOUT = 4

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets], np.int64)
        bits = 1 << min(15, max(9, int(16 * sizes.max()).bit_length()))
        leaves = np.zeros((len(sets), bits // 8), np.uint8)
        for row, runs in zip(leaves, sets):
            place = runs % np.uint64(bits)
            np.bitwise_or.at(row, (place >> np.uint64(3)).astype(np.int64), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))
        leaves = leaves.view(np.uint64)
        hidden = sizes - np.bitwise_count(leaves).sum(1, dtype=np.int64)
        # leaves first; each level up combines FANOUT neighbours
        self.levels = [(leaves, sizes, sizes, hidden)]
        while len(self.levels[-1][0]) > 1:
            maps, least, most, hidden = self.levels[-1]
            cuts = np.arange(0, len(maps), self.FANOUT)
            self.levels.append((np.bitwise_or.reduceat(maps, cuts), np.minimum.reduceat(least, cuts), np.maximum.reduceat(most, cuts), np.maximum.reduceat(hidden, cuts)))

    def close_pairs(self, percent: int, chunk: int = 4096) -> Iterator[np.ndarray]:
        """Pairs of leaves (a < b) that may reach a similarity of ``percent``, from a joint walk down the tree."""
        stack = [(len(self.levels) - 1, np.zeros((1, 2), np.int64))]
        while stack:
            level, pairs = stack.pop()
            if len(pairs) > chunk:
                stack += [(level, pairs[i : i + chunk]) for i in range(0, len(pairs), chunk)][::-1]
                continue
            maps, least, most, hidden = self.levels[level]
            a, b = pairs.T
            shared = np.bitwise_count(maps[a] & maps[b]).sum(1, dtype=np.int64) + np.minimum(hidden[a], hidden[b])
            shared = np.minimum(shared, np.minimum(most[a], most[b]))
            # overlap >= percent of the union means (100 + percent) * overlap >= percent * (sum of sizes)
            keep = (100 + percent) * shared >= percent * (least[a] + least[b])
            keep &= (100 * most[a] >= percent * least[b]) & (100 * most[b] >= percent * least[a])
            pairs = pairs[keep | (a == b)] if level else pairs[keep & (a != b)]
            if not level:
                yield pairs
            elif len(pairs):
                child = np.arange(self.FANOUT)
                left = np.repeat(pairs[:, :1] * self.FANOUT + child, self.FANOUT, 1).ravel()
                right = np.tile(pairs[:, 1:] * self.FANOUT + child, (1, self.FANOUT)).ravel()
                inside = (left <= right) & (right < len(self.levels[level - 1][0]))
                stack.append((level - 1, np.stack([left[inside], right[inside]], 1)))


def group_links(nodes: np.ndarray, labels: np.ndarray, texts: list[bytes], length: int, percent: int) -> list[tuple[int, int]]:
    """Links that connect what is connected in a group; texts of equal label are connected already."""
    runs, counts = word_run_sets(texts, length)
    ends = np.cumsum(counts)
    # near copies share their least runs, so they become neighbours in the tree
    firsts = runs[np.minimum(ends - counts, max(len(runs) - 1, 0))] if len(runs) else ends
    order = np.lexsort([counts, firsts])
    sets = [runs[ends[i] - counts[i] : ends[i]] for i in order]
    nodes, joined, links = nodes[order], Unions(labels[order]), []
    for pairs in SignatureTree(sets).close_pairs(percent):
        for a, b in pairs.tolist():
            if joined.root(a) != joined.root(b):
                both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    joined.join(a, b)
                    links.append((int(nodes[a]), int(nodes[b])))
    return links


def read_sets(docs: DataFrame, length: int) -> DataFrame:
    """For each row its id, number of runs, a digest of its set, a hash of its text, and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            runs, counts = word_run_sets(utf8(batch.column("text")), length)
            ends, keys = np.cumsum(counts), iter(band_keys(runs, counts))
            digests = [xxhash.xxh3_128_digest(runs[end - n : end].tobytes()) if n else None for end, n in zip(ends, counts)]
            columns = [batch.column("doc_id"), pa.array(counts), pa.array(digests, pa.binary()), batch.column("text_key"), pa.array([next(keys) if n else None for n in counts], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "text_key", "bands"])

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    return rows.mapInArrow(run, "doc_id long, n_shingles long, digest binary, text_key long, bands array<long>")


def find_links(members: DataFrame, texts: DataFrame, length: int, percent: int, pairwise: bool) -> DataFrame:
    """Join each group of ``members`` (bucket, node, label, n) that holds more than one label.

    Large groups are cut into blocks. Every block gets the group's first few
    nodes as well, or, if ``pairwise``, every pair of blocks is joined.
    """
    labels = members.groupBy("bucket").agg(
        F.min("label").alias("least"), F.max("label").alias("most"), F.min("node").alias("first"),
        F.ceil(F.sum("n") / BLOCK_WORDS).alias("blocks"), F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("print"),
    ).where("least <> most" + " and blocks > 1" * pairwise)
    # groups of the same members need to be joined once
    open_groups = labels.groupBy("print", "size", "first").agg(F.min("bucket").alias("bucket"), F.max("blocks").alias("blocks")).select("bucket", "blocks", "size")
    block = F.pmod(F.xxhash64("node", "bucket"), F.col("blocks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    if pairwise:
        places = F.transform(every, lambda i: F.least(i, block) * F.col("blocks") + F.greatest(i, block))
    else:
        shared = F.pmod(F.xxhash64("bucket", "node", F.lit(1)), F.col("size")) < SHARED_TEXTS
        places = F.when(shared, every).otherwise(F.array(block))
    placed = members.join(open_groups, "bucket").select("node", "label", "bucket", F.explode(places).alias("place"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close(held: list) -> Iterator[pa.RecordBatch]:
            nodes, labels, found = (np.array([r[0] for r in held]), np.array([r[1] for r in held]), [r[2] for r in held])
            links = group_links(nodes, labels, found, length, percent)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])

        key, held = None, []
        for batch in batches:
            for bucket, place, node, label, text in zip(*(batch.column(c).to_pylist() for c in ("bucket", "place", "node", "label")), utf8(batch.column("text"))):
                if key != (bucket, place):
                    if len(held) > 1:
                        yield from close(held)
                    key, held = (bucket, place), []
                held.append((node, label, text))
        if len(held) > 1:
            yield from close(held)

    grouped = placed.join(texts, "node").repartition("bucket", "place").sortWithinPartitions("bucket", "place")
    return grouped.select("bucket", "place", "node", "label", "text").mapInArrow(run, "a long, b long").distinct()


def group_similar(docs: DataFrame, scratch: str, length: int = 5, percent: int = 75) -> DataFrame:
    """Group the rows of ``docs`` by links between texts of at least ``percent`` similarity.

    Returns doc_id, n_shingles (distinct runs of ``length`` words; a shorter
    text is one run), component_id (the smallest doc_id reached by links, its
    own included) and text_key (xxhash64 of the text). Words are set apart by ASCII white space, with A-Z in
    lower case. Null texts and texts without words have no runs and link with
    nothing. Repeated rows stay repeated; rows with a null doc_id take part
    but never name a group, unless all its rows have none. Other columns
    aren't read. ``scratch`` is a new folder that all executors share.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), docs["text"].alias("text"))

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    rows = kept(read_sets(docs, length), "sets")
    # texts of equal sets are one node, whatever their number
    same = rows.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("least_id"), F.coalesce(F.min_by("text_key", "doc_id"), F.max("text_key")).alias("text_key"), F.max("n_shingles").alias("n"))
    nodes = kept(same.withColumn("node", F.monotonically_increasing_id()), "nodes")
    bands = rows.select("digest", F.posexplode("bands").alias("band", "bucket")).distinct().join(nodes.select("digest", "node", "n"), "digest").drop("digest")
    crowded = bands.groupBy("bucket").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a <> b").select("bucket")
    members = kept(bands.join(crowded, "bucket"), "members")
    wanted = nodes.join(members.select("node").distinct(), "node", "left_semi").select("node", "text_key", F.col("least_id").alias("doc_id"))
    found = docs.withColumn("text_key", F.xxhash64("text")).alias("d").join(wanted.alias("w"), F.expr("d.text_key = w.text_key and d.doc_id <=> w.doc_id"))
    texts = kept(found.select("node", "text"), "texts")

    labelled = members.withColumn("label", F.col("node"))
    links: DataFrame | None = None
    steps: list[tuple[str, Column, bool]] = [("few", F.col("band") < FIRST_BANDS, False), ("all", F.lit(True), False), ("pairs", F.lit(True), True)]
    groups = None
    for name, chosen, pairwise in steps:
        new = kept(find_links(labelled.where(chosen), texts, length, percent, pairwise), f"links-{name}")
        links = new if links is None else links.unionAll(new)
        if new.isEmpty():
            continue
        ends = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        groups = kept(connected_components(ends, links).select("node", F.col("component").alias("group")), f"groups-{name}")
        labelled = members.join(groups, "node", "left").withColumn("label", F.coalesce("group", "node")).drop("group")

    if groups is None:
        named = nodes.select("digest", F.col("least_id").alias("named"))
    else:
        grouped = nodes.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
        names = grouped.groupBy("group").agg(F.min("least_id").alias("named"))
        named = grouped.join(names, "group").select("digest", "named")
    return rows.join(named, "digest", "left").select("doc_id", "n_shingles", F.coalesce("named", "doc_id").alias("component_id"), "text_key")


def keep_one(docs: DataFrame, scratch: str, length: int = 5, percent: int = 75) -> DataFrame:
    """Keep one row of each group of similar texts, that of the smallest doc_id, with all its columns.

    Of repeated rows one stays. Texts without words are in no group and stay,
    but for repeated rows.
    """
    rows = group_similar(docs, scratch, length, percent)
    group = F.when(F.col("n_shingles") == 0, F.xxhash64("doc_id", "text_key")).otherwise(F.coalesce("component_id", "text_key"))
    chosen = rows.groupBy(group.alias("group"), (F.col("n_shingles") == 0).alias("empty")).agg(
        F.min("doc_id").alias("__id"), F.coalesce(F.min_by("text_key", "doc_id"), F.min("text_key")).alias("__key")
    ).select("__id", "__key")
    keyed = docs.withColumn("__text_key", F.xxhash64("text"))
    found = keyed.join(chosen, (F.col("__text_key") == F.col("__key")) & F.col("doc_id").eqNullSafe(F.col("__id")))
    return found.dropDuplicates(["__id", "__key"]).select(*docs.columns)
