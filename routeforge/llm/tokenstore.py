"""A store of token ids with random access to every token.

Ids are kept as directly addressable codes. An id is cut into 8-bit chunks;
the lowest chunks of all ids form the first level, and a bitmap says which
ids go on in the next level. A rank directory over each bitmap counts the
set bits before every 512th position, so the place of a token's next chunk
is found by one lookup and a short bit count, and any token or range is read
without decoding what lies before it.

Layout of a segment (little-endian)::

    "DAC1"  u32 levels  u64 ids in level 0 .. u64 ids in the last level
    per level: chunk bytes, then, except for the last level,
               bitmap (one bit per id, lowest bit first, padded to 64 bytes),
               u32 rank directory (one entry per 64 bytes of bitmap)

A store is a Parquet table with one row per segment, so that Spark writes it
with its usual commit protocol to any file system, and readers pick segments
by document or position before they load a payload.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeforge.llm.batches import slices, utf8, worker_object

MAGIC = b"DAC1"
LINE = 64
SEGMENT_IDS = 1 << 20
SEGMENT_SCHEMA = "shard int, segment int, shard_start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, payload binary"


def pack(ids: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ids as one segment."""
    rest, sizes, parts = ids.astype(np.uint32), [], []
    while True:
        sizes.append(len(rest))
        parts.append(rest.astype(np.uint8).tobytes())
        more = rest > 255
        if not more.any():
            break
        bits = np.packbits(more, bitorder="little")
        bits = np.concatenate([bits, np.zeros(-len(bits) % LINE, np.uint8)])
        ones = np.bitwise_count(bits).reshape(-1, LINE).sum(1, dtype=np.uint32)
        parts += [bits.tobytes(), (np.cumsum(ones, dtype=np.uint32) - ones).tobytes()]
        rest = rest[more] >> 8
    return MAGIC + struct.pack(f"<I{len(sizes)}Q", len(sizes), *sizes) + b"".join(parts)


class Segment:
    """Random access to a packed segment; nothing is decoded on opening."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a token segment")
        (levels,) = struct.unpack_from("<I", data, 4)
        sizes = struct.unpack_from(f"<{levels}Q", data, 8)
        at = 8 + 8 * levels
        self.levels = []
        for depth, size in enumerate(sizes):
            chunks = np.frombuffer(data, np.uint8, size, at)
            at += size
            bits = ranks = None
            if depth < levels - 1:
                lines = -(-size // (8 * LINE))
                bits = np.frombuffer(data, np.uint8, lines * LINE, at)
                ranks = np.frombuffer(data, "<u4", lines, at + lines * LINE)
                at += lines * (LINE + 4)
            self.levels.append((chunks, bits, ranks))

    def __len__(self) -> int:
        return len(self.levels[0][0])

    @staticmethod
    def _rank(bits: np.ndarray, ranks: np.ndarray, i: int) -> int:
        """Set bits before position i."""
        line, byte = i // (8 * LINE), i // 8
        if line == len(ranks):  # the end of a full last line
            return int(ranks[-1]) + int(np.bitwise_count(bits[-LINE:]).sum()) if line else 0
        count = int(ranks[line]) + int(np.bitwise_count(bits[line * LINE : byte]).sum())
        return count + (int(bits[byte]) & ((1 << i % 8) - 1)).bit_count() if i % 8 else count

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"{start}:{stop} of {len(self)} ids")
        out = np.zeros(stop - start, np.uint32)
        here = None  # positions in out that the current level adds to
        for depth, (chunks, bits, ranks) in enumerate(self.levels):
            piece = chunks[start:stop].astype(np.uint32) << (8 * depth)
            if here is None:
                out |= piece
            else:
                out[here] |= piece
            if bits is None or start == stop:
                break
            more = np.unpackbits(bits[start // 8 : -(-stop // 8)], bitorder="little")[start % 8 :][: stop - start].view(bool)
            here = np.flatnonzero(more) if here is None else here[more]
            start = self._rank(bits, ranks, start)
            stop = start + len(here)
        return out

    def __getitem__(self, i: int) -> int:
        return int(self.read(i, i + 1)[0])


class WordCache:
    """Whole-text ids from the ``tokenizers`` library, one library call per distinct word.

    Right for files that drop white space, since no rule of theirs reaches
    across it: a text's ids are those of its words in a row.
    """

    def __init__(self, path: str, size: int = 700_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self._library, self._size, self._known = Tokenizer.from_file(path), size, {}
        self._library.no_truncation()
        self._library.no_padding()
        if self._library.encode(" \n a \t ", add_special_tokens=False).ids != self._library.encode("a", add_special_tokens=False).ids:
            raise ValueError(f"{path} keeps white space")
        self._lowers = self._library.encode("Ab", add_special_tokens=False).ids == self._library.encode("ab", add_special_tokens=False).ids

    def encode(self, texts: list[bytes]) -> list[bytes]:
        known = self._known
        if len(known) > self._size:
            known.clear()
        # one entry serves both cases; texts that may hold a special token are left alone, as its case counts
        words = [(text.lower() if self._lowers and b"<" not in text else text).split() for text in texts]
        new = list(set().union(*words).difference(known))
        for word, found in zip(new, self._library.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)):
            known[word] = np.array(found.ids, "<u4").tobytes()
        return [b"".join(map(known.__getitem__, x)) for x in words]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, segment_ids: int = SEGMENT_IDS) -> None:
    """Tokenise whole texts in ascending doc_id order and write them as a store under ``path``.

    Every document ends in ``end_id``; null and empty texts hold only that.
    Null doc_ids come first, rows of equal doc_id follow by text, and repeated
    rows are kept. Documents are dealt by ranges of doc_id, so each task holds
    one segment at a time however long the table is.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = worker_object(WordCache, tokenizer)
        shard, segment, start = TaskContext.get().partitionId(), 0, 0
        doc_ids: list = []
        texts: list[bytes] = []

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            return pa.RecordBatch.from_pydict(
                {
                    "shard": pa.array([shard], pa.int32()),
                    "segment": pa.array([segment], pa.int32()),
                    "shard_start": pa.array([start]),
                    "n_tokens": pa.array([len(ids)]),
                    "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                    "doc_tokens": pa.array([[len(x) // 4 for x in texts]], pa.list_(pa.int64())),
                    "payload": pa.array([pack(ids)], pa.binary()),
                }
            )

        held = 0
        for batch in slices(batches, "text", 4 << 20):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), library.encode(utf8(batch.column("text")))):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                held += len(ids) // 4 + 1
                if held >= segment_ids:
                    yield close()
                    segment, start, held, doc_ids, texts = segment + 1, start + held, 0, [], []
        if texts:
            yield close()

    rows = docs.selectExpr("cast(doc_id as long) doc_id", "text", "xxhash64(text) tie")
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    ordered.mapInArrow(run, SEGMENT_SCHEMA).write.parquet(path)


def with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a store with ``start``, the number of ids before each in the whole store.

    Only the counts are read to add up the shards, one row for each task that
    wrote; that small table is joined to the segments.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = segments.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return segments.join(F.broadcast(shards), "shard").withColumn("start", F.expr("offset + shard_start"))


def read_documents(spark: SparkSession, path: str, columns: dict[str, tuple[str, Callable[[np.ndarray], object]]]) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens, and ``columns`` computed from its ids.

    ``columns`` maps a name to its SQL type and a function of the ids.
    """
    schema = "doc_id long, start long, n_tokens long" + "".join(f", {name} {kind}" for name, (kind, _) in columns.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "payload", 1):
            for row in batch.to_pylist():
                segment, at = Segment(row["payload"]), 0
                out: dict[str, list] = {name: [] for name in ("doc_id", "start", "n_tokens", *columns)}
                for doc_id, n in zip(row["doc_ids"], row["doc_tokens"]):
                    ids = segment.read(at, at + n)
                    for name, value in (("doc_id", doc_id), ("start", row["start"] + at), ("n_tokens", n)):
                        out[name].append(value)
                    for name, (_, of) in columns.items():
                        out[name].append(of(ids))
                    at += n
                kinds = dict.fromkeys(("doc_id", "start", "n_tokens"), pa.int64())
                yield pa.RecordBatch.from_pydict({k: pa.array(v, kinds.get(k)) for k, v in out.items()})

    return with_offsets(spark, path).select("start", "doc_ids", "doc_tokens", "payload").mapInArrow(run, schema)


def crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
