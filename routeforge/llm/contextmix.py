"""Language-model scores by logistic mixing of hashed-context bit predictors.

A text is predicted word by word, and each word as the twelve bits of its
code. Several predictors guess the next bit from counts kept under a hash of
no, one or two words before and of the bits so far. Their guesses are mixed in
the logistic domain by weights that a gate picks by how much the longer
contexts have been seen. While a text is scored, its own errors go on moving
the weights, so the mixture adapts to every document.

Words that share a code share its probability by how often each was seen.
Words that were never seen come as often as those that were seen once, and
are spelled letter by letter, by the same predictors with letters in place of
words.

How often each word was seen is a table that grows with the corpus and is
joined to the texts. The predictors' counts have a fixed number of slots,
``SLOT_BITS``: every text is counted whole, and contexts that meet in a slot
share it. Every task that trains or scores holds those slots in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeforge.llm.batches import slices, utf8

#: Predictors: by none, one and two words before, or by one, two and three letters.
ORDERS = 3
#: Each predictor has two to this power slots; a slot takes 4 bytes in the counts and 2 in the model.
SLOT_BITS = 20
#: Bits of a word's code and of a letter.
WORD_BITS, LETTER_BITS = 10, 8
GATES = 16
#: The end of a text, as a word.
END = b""
#: Size of a step of a text's own weights.
RATE = 0.3
BLOCK_SCHEMA = "block long, doc_ids array<long>, train array<boolean>, sizes array<long>, bytes array<long>, words array<string>, counts array<long>, tokens binary"


class Numbers(dict):
    """Numbers words in the order in which they first come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


def pack_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Pack rows (doc_id, text, train) into blocks of about ``block_bytes`` of text.

    A block holds each document's words as numbers into its own word list, and
    how often its training documents use each word. A longer text has a block
    of its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = 0
        held: dict[str, list] = {"doc_ids": [], "train": [], "bytes": [], "tokens": []}
        numbers, size = Numbers(), 0

        def close() -> pa.RecordBatch:
            tokens = np.concatenate(held["tokens"])
            sizes = np.array([len(x) for x in held["tokens"]])
            counts = np.bincount(tokens[np.repeat(np.array(held["train"]), sizes)], minlength=len(numbers))
            row = {
                "block": pa.array([TaskContext.get().partitionId() << 24 | made]),
                "doc_ids": pa.array([held["doc_ids"]], pa.list_(pa.int64())),
                "train": pa.array([held["train"]]),
                "sizes": pa.array([sizes], pa.list_(pa.int64())),
                "bytes": pa.array([held["bytes"]], pa.list_(pa.int64())),
                "words": pa.array([[w.decode() for w in numbers]], pa.list_(pa.string())),
                "counts": pa.array([counts], pa.list_(pa.int64())),
                "tokens": pa.array([tokens.astype("<u4").tobytes()], pa.binary()),
            }
            return pa.RecordBatch.from_pydict(row)

        for batch in slices(batches, "text", block_bytes):
            for doc_id, train, text in zip(batch.column("doc_id").to_pylist(), batch.column("train").to_pylist(), utf8(batch.column("text"))):
                words = text.lower().split()  # on bytes, both know ASCII only
                held["tokens"].append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                for name, value in (("doc_ids", doc_id), ("train", train), ("bytes", len(text))):
                    held[name].append(value)
                size += len(text) + 100
                if size >= block_bytes:
                    yield close()
                    made, size, numbers = made + 1, 0, Numbers()
                    held = {name: [] for name in held}
        if held["tokens"]:
            yield close()

    return docs.mapInArrow(run, BLOCK_SCHEMA)


@dataclass(frozen=True)
class Symbols:
    """Words or letters in a row: a hash of each, its place in its text, how many bits of it are predicted, and from what."""

    hashes: np.ndarray
    place: np.ndarray
    bits: int
    least: int  # symbols before that the first predictor goes by

    @staticmethod
    def of_words(hashes: np.ndarray, sizes: np.ndarray) -> Symbols:
        """The words of texts of the given ``sizes``, their ends included."""
        return Symbols(hashes.astype(np.uint32), np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes), WORD_BITS, 0)

    @staticmethod
    def of_letters(words: list[bytes]) -> Symbols:
        """The letters of words, each closed by a blank."""
        letters = np.frombuffer(b" ".join([*words, b""]), np.uint8).astype(np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        return Symbols(letters, np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes), LETTER_BITS, 1)

    def contexts(self) -> np.ndarray:
        """A hash of what comes before each symbol, one row for each predictor."""
        found = [np.full(len(self.hashes), self.bits, np.uint32)]
        for order in range(1, self.least + ORDERS):
            before = np.zeros(len(self.hashes), np.uint32)
            before[order:] = self.hashes[:-order] + np.uint32(1)
            before[self.place < order] = 0
            mixed = (found[-1] ^ before) * np.uint32(0x9E3779B1) + np.uint32(order)
            found.append(mixed ^ mixed >> np.uint32(15))
        return np.stack(found[self.least :])

    def each_bit(self, contexts: np.ndarray, at: np.ndarray | slice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each bit of the symbols ``at``: its value, and its slots by its contexts and the bits so far."""
        code = self.hashes[at] & np.uint32((1 << self.bits) - 1) | np.uint32(1 << self.bits)
        first, contexts = (np.arange(ORDERS, dtype=np.uint32) << np.uint32(SLOT_BITS))[:, None], contexts[:, at]
        for left in range(self.bits - 1, -1, -1):
            slots = contexts ^ (code >> np.uint32(left + 1)) * np.uint32(0xC2B2AE3D)
            slots *= np.uint32(0x85EBCA77)
            slots >>= np.uint32(32 - SLOT_BITS)
            slots |= first
            yield code >> np.uint32(left) & np.uint32(1), slots


@dataclass(frozen=True)
class Model:
    """What the predictors guess in every slot, and mixing weights for each gate.

    A slot holds its guess in the logistic domain, in steps of 1/256, and in
    its last two bits how often it was seen.
    """

    slots: np.ndarray
    weights: np.ndarray

    @staticmethod
    def of_counts(counts: np.ndarray, weights: np.ndarray | None = None) -> Model:
        zeros, ones = counts[0::2].astype(np.float32), counts[1::2].astype(np.float32)
        seen = zeros + ones
        guess = np.rint(256 * np.log((ones + np.float32(0.1)) / (zeros + np.float32(0.1)))).astype(np.int16)
        if weights is None:
            weights = np.zeros((GATES, ORDERS + 1), np.float32)
            weights[:, 0] = 1
        return Model(guess * np.int16(4) + ((seen > 0).astype(np.int16) + (seen > 3) + (seen > 15)), weights)

    def guesses(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each predictor's guess with a constant, and the gate."""
        found = self.slots.take(slots)
        inputs = np.ones((ORDERS + 1, slots.shape[1]), np.float32)
        np.multiply(found >> 2, np.float32(1 / 256), out=inputs[:ORDERS])
        return inputs, ((found[-2] & 3) * 4 + (found[-1] & 3)).astype(np.intp)

    def learn(self, symbols: Symbols, counts: np.ndarray, rate: float = 0.05, group: int = 1 << 14) -> np.ndarray:
        """Weights that took a step after every group of symbols' bits, against the errors in all of them.

        All bits are then added to ``counts``.
        """
        weights, contexts = self.weights.copy(), symbols.contexts()
        for at in range(0, len(symbols.hashes), group):
            for bit, slots in symbols.each_bit(contexts, slice(at, at + group)):
                inputs, gate = self.guesses(slots)
                mixed = np.einsum("ij,ij->j", weights.T.take(gate, axis=1), inputs)
                error = bit.astype(np.float32) - 1 / (1 + np.exp(-np.clip(mixed, -30, 30)))
                number = np.maximum(np.bincount(gate, minlength=GATES), 1)
                inputs *= error
                for i in range(ORDERS + 1):
                    weights[:, i] += rate * np.bincount(gate, inputs[i], GATES) / number
                np.add.at(counts, (slots * np.uint32(2) + bit).ravel(), np.uint32(1))
        return weights

    def score(self, symbols: Symbols, coded: np.ndarray | None = None) -> np.ndarray:
        """Natural logarithm of the probability of each text's codes, or of those that are ``coded``.

        All texts advance together by stretches that grow from 16 symbols on;
        after each, a text's weights take a step against its own errors.
        """
        contexts, owner = symbols.contexts(), np.cumsum(symbols.place == 0) - 1
        stretch = np.sqrt(symbols.place // 16).astype(np.int64)
        order, ends = np.argsort(stretch, kind="stable"), np.cumsum(np.bincount(stretch))
        texts = owner[-1] + 1 if len(owner) else 0
        total, shift = np.zeros(texts), np.zeros((ORDERS + 1, texts), np.float32)
        for start, end in zip([0, *ends], ends):
            now = order[start:end]
            starts = np.flatnonzero(np.diff(owner[now], prepend=-1))
            running, sizes = owner[now][starts], np.diff(starts, append=len(now))
            counts = np.float32(1) if coded is None else coded[now].astype(np.float32)
            own = np.repeat(shift[:, running], sizes, axis=1)
            chance, slopes = np.ones(len(now)), np.zeros((ORDERS + 1, len(now)), np.float32)
            for bit, slots in symbols.each_bit(contexts, now):
                inputs, gate = self.guesses(slots)
                side = np.float32(1) - np.float32(2) * bit.astype(np.float32)
                mixed = np.einsum("ij,ij->j", self.weights.T.take(gate, axis=1) + own, inputs)
                right = 1 / (1 + np.exp(np.clip(mixed * side, -30, 30)))  # the probability given to the bit that came
                chance *= right
                inputs *= (right - 1) * side
                slopes += inputs
            total[running] += np.add.reduceat(np.log(chance) * counts, starts)
            slope = np.add.reduceat(slopes * counts, starts, axis=1)
            shift[:, running] += RATE * slope / (symbols.bits * sizes)
        return total


class Learner:
    """Counts bits and refines weights in one pass: each part of the texts is first predicted, then counted."""

    def __init__(self):
        self.counts = np.zeros(2 * ORDERS << SLOT_BITS, np.uint32)
        self.words, self.letters = Model.of_counts(self.counts[:0]).weights, Model.of_counts(self.counts[:0]).weights
        self.seen = 0

    def add(self, texts: list[list[bytes]]) -> None:
        """Learn texts, given as words."""
        running = [word for text in texts for word in (*text, END)]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        words = Symbols.of_words(np.fromiter(map(crc32, running), np.uint32, len(running)), sizes)
        self.words = Model.of_counts(self.counts, self.words).learn(words, self.counts)
        self.seen += len(running)

    def spell(self, words: list[bytes]) -> None:
        """Learn how words are spelled that are as rare as new ones; more and more of them at a time."""
        start, size = 0, 256
        while start < len(words):
            some = Symbols.of_letters(words[start : start + size])
            self.letters = Model.of_counts(self.counts, self.letters).learn(some, self.counts)
            start, size = start + size, min(2 * size, 1 << 15)


def chunks(texts: Iterable[bytes], size: int) -> Iterator[list[bytes]]:
    """Cut a list of texts into lists of about ``size`` bytes."""
    held, total = [], 0
    for text in texts:
        held.append(text)
        total += len(text)
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held


@dataclass(frozen=True)
class LanguageModel:
    """The predictors with the weights for words and for letters, the tokens seen of each word code, and the share of new words."""

    slots: np.ndarray
    words: np.ndarray
    letters: np.ndarray
    tokens: np.ndarray
    new: float

    def score(self, words: list[bytes], seen: np.ndarray, tokens: np.ndarray, sizes: np.ndarray, part: int = 1 << 17) -> np.ndarray:
        """Natural logarithm of the probability of texts of ``sizes`` words, which are ``tokens``: places in ``words``.

        ``seen`` tells how often training met each word.
        """
        hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
        code = (hashes & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64)
        share = np.log1p(-self.new) + np.log(np.maximum(seen, 1) / np.maximum(self.tokens[code], 1))
        unseen, speller = np.flatnonzero(seen == 0), Model(self.slots, self.letters)
        for at in range(0, len(unseen), part):
            some = unseen[at : at + part]
            share[some] = np.log(self.new) + speller.score(Symbols.of_letters([words[i] for i in some]))
        model, ends, out, first = Model(self.slots, self.words), np.cumsum(sizes), [], 0
        while first < len(sizes):
            start = ends[first] - sizes[first]
            last = max(first + 1, int(np.searchsorted(ends, start + part, "right")))
            now = tokens[start : ends[last - 1]]
            owner = np.repeat(np.arange(last - first), sizes[first:last])
            codes = model.score(Symbols.of_words(hashes[now], sizes[first:last]), seen[now] > 0)
            out.append(codes + np.bincount(owner, share[now], last - first))
            first = last
        return np.concatenate(out) if out else np.zeros(0)


def learn(texts: DataFrame, lexicon: DataFrame, ends: int) -> LanguageModel:
    """Learn from all rows (text), whose words ``lexicon`` counts (word, n), with ``ends`` ends.

    One task for each core learns by itself; their counts are summed piece by
    piece and their weights averaged. Words that were seen once teach how new
    ones are spelled.
    """
    context, piece = texts.sparkSession.sparkContext, 1 << 18

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = None
        for batch in slices(batches, "text"):
            learner, once = learner or Learner(), batch.column("once")
            for part in chunks(utf8(batch.filter(pc.invert(once)).column("text")), 4 << 20):
                learner.add([text.lower().split() for text in part])
            learner.spell(utf8(batch.filter(once).column("text")))
        if learner:
            weights = np.stack([learner.words, learner.letters]).astype(np.float64) * max(learner.seen, 1)
            yield pa.RecordBatch.from_pydict({"piece": [-1], "counts": [np.append(weights.ravel(), max(learner.seen, 1)).tobytes()]})
            for at in range(0, len(learner.counts), piece):
                yield pa.RecordBatch.from_pydict({"piece": [at // piece], "counts": [np.minimum(learner.counts[at : at + piece], 65535).astype(np.uint16).tobytes()]})

    def add(found: pa.Table) -> pa.Table:
        kind = np.float64 if found["piece"][0].as_py() < 0 else np.uint16
        total = sum(np.frombuffer(x.as_buffer(), kind).astype(np.float64) for x in found["counts"])
        return pa.table({"piece": found["piece"][:1], "counts": [total.tobytes() if kind is np.float64 else np.minimum(total, 65535).astype(np.uint16).tobytes()]})

    counts = np.zeros(2 * ORDERS << SLOT_BITS, np.uint16)
    weights = np.stack([Model.of_counts(counts[:0]).weights] * 2)
    once = lexicon.where("n = 1").select(F.col("word").alias("text"), F.lit(True).alias("once"))
    rows = texts.withColumn("once", F.lit(False)).unionByName(once)
    parts = rows.coalesce(context.defaultParallelism).mapInArrow(count, "piece long, counts binary")
    for row in parts.groupBy("piece").applyInArrow(add, "piece long, counts binary").toLocalIterator():
        if row.piece < 0:
            *sums, seen = np.frombuffer(row.counts, np.float64)
            weights = (np.array(sums) / seen).astype(np.float32).reshape(weights.shape)
        else:
            counts[row.piece * piece : (row.piece + 1) * piece] = np.frombuffer(row.counts, np.uint16)
    # one row for each code
    code = F.crc32(F.col("word").cast("binary")).bitwiseAND((1 << WORD_BITS) - 1)
    tokens, once = np.zeros(1 << WORD_BITS), 0
    for at, n, new in lexicon.where("n > 0").groupBy(code).agg(F.sum("n"), F.count_if(F.col("n") == 1)).collect():
        tokens[at], once = n, once + new
    tokens[crc32(END) & ((1 << WORD_BITS) - 1)] += ends
    return LanguageModel(Model.of_counts(counts).slots, *weights, tokens, (once + 1) / (tokens.sum() + 2))


def score_block(tokens: np.ndarray, sizes: np.ndarray, counts: np.ndarray, ends: int, total: int, distinct: int) -> dict[str, np.ndarray]:
    """Known tokens and add-one scores of a block's texts; ``counts`` are those of the block's words."""
    texts = len(sizes)
    owner, n = np.repeat(np.arange(texts), sizes), counts[tokens]
    smooth = total + distinct + 1
    base = np.bincount(owner, np.log10((n + 1) / smooth), texts) + np.log10((ends + 1) / smooth)
    return {"n_known": np.bincount(owner, n > 0, texts).astype(np.int64) + (ends > 0), "base_score": base}


def score_texts(docs: DataFrame, train: Column, scratch: str, block_bytes: int = 16 << 20) -> DataFrame:
    """Score every row of ``docs`` by a model of those rows for which ``train`` holds.

    Returns doc_id, held_out (not trained on), n_tokens (words and one end),
    n_known (tokens found in the training texts), train_tokens, base_score
    (add-one word frequencies), score (the model's base-10 logarithm of the
    text's probability) and bits_per_byte (null for empty texts). Null texts
    count as empty, a null ``train`` as false; repeated rows are scored and
    counted each time. Other columns aren't read. ``scratch`` is a new folder
    that all executors share, for intermediate tables.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), docs["text"].alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    # By default a writer looks at its memory after a hundred rows, which here may be gigabytes; readers load a row group whole.
    sizes = {"parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1, "parquet.block.size": 2 * block_bytes}
    pack_blocks(rows, block_bytes).write.options(**sizes).parquet(f"{scratch}/blocks")
    blocks = spark.read.parquet(f"{scratch}/blocks")
    listed = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "x")).select("block", "place", "x.words", "x.counts")
    listed.groupBy(F.col("words").alias("word")).agg(F.sum("counts").alias("n")).write.parquet(f"{scratch}/lexicon")
    lexicon = spark.read.parquet(f"{scratch}/lexicon")
    words, known = lexicon.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    texts = blocks.select(F.sum(F.size(F.filter("train", lambda x: x)))).first()[0] or 0
    total, distinct = words + texts, known + (texts > 0)

    shared = spark.sparkContext.broadcast(learn(rows.where("train").select("text"), lexicon, texts))
    figures = listed.select("block", "place", F.col("words").alias("word")).join(lexicon, "word").select("block", "place", "n")

    def run(block: pa.Table, figures: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        order = np.argsort(figures["place"].to_numpy())
        sizes, held = np.array(row["sizes"], np.int64), np.array(row["bytes"], float)
        tokens = np.frombuffer(row["tokens"], "<u4").astype(np.int64)
        seen = figures["n"].to_numpy()[order]
        found = score_block(tokens, sizes, seen, texts, total, distinct)
        ended = np.insert(tokens, np.cumsum(sizes), len(seen))
        words = [*(w.encode() for w in row["words"]), END]
        found["score"] = shared.value.score(words, np.append(seen, texts), ended, sizes + 1) / np.log(10)
        bits = np.where(held > 0, -found["score"] * np.log2(10) / np.maximum(held, 1), np.nan)
        return pa.table(
            {
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "held_out": pa.array([not x for x in row["train"]]),
                "n_tokens": pa.array(sizes + 1),
                "n_known": pa.array(found["n_known"]),
                "train_tokens": pa.array(np.full(len(sizes), total, np.int64)),
                "base_score": pa.array(found["base_score"]),
                "score": pa.array(found["score"]),
                "bits_per_byte": pa.array(bits, from_pandas=True),
            }
        )

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    packed = spark.read.parquet(f"{scratch}/blocks").select("block", "doc_ids", "train", "sizes", "bytes", "words", "tokens")
    return packed.groupBy("block").cogroup(figures.groupBy("block")).applyInArrow(run, schema)
