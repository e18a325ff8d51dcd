"""Exact byte-pair encoding by dynamic programming over prefixes.

Greedy merging has a property that makes it a shortest walk instead of a
merge loop: every prefix of a word ends in exactly one last token, and two
neighbouring tokens are right if and only if merging their joined text would
leave the border between them alone. So one pass of a suffix automaton over
a word lists the vocabulary entries that end at each position, a pair test
picks the only one that fits the prefix before it, and back-pointers give the
ids. The ids equal those of the ``tokenizers`` library for the same file.

Words are encoded once per task and looked up afterwards.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from routeforge.llm.batches import slices, utf8, worker_object

DEFAULT_FILE = "word_bpe_49k.json"
#: Added to the code of a word's last character, which tells "th" inside a word from "th" at its end.
FINAL = 0x1000
NEVER = 1 << 60
#: Characters that composition leaves alone and that lower-case one by one in every Unicode version.
PLAIN = re.compile("[!-~\u00a1-\u012f\u0131-\u024f]+")


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies use for each byte value."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PairRules:
    """Merge ranks, and the test whether two tokens may stand side by side.

    While a joined text is merged, the left token's last piece grows along
    its right edge and the right token's first piece along its left edge. The
    border between them vanishes if at some moment the two edge pieces have a
    merge that ranks before the next merge of either piece.
    """

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]]):
        """``merges`` maps a pair of tokens to (rank, merged token)."""
        self.ranks = {pair: rank for pair, (rank, _) in merges.items()}
        self.parts = {token: (rank, *pair) for pair, (rank, token) in merges.items()}
        self._edges: tuple[dict, dict] = ({}, {})

    def edge(self, token: int, right: bool) -> list[tuple[int, int]]:
        """Pieces on one edge of a token as it is built, each with the rank of the merge that uses it up."""
        known = self._edges[right]
        if token not in known:
            if token in self.parts:
                rank, first, second = self.parts[token]
                below = self.edge(second if right else first, right)
                known[token] = [*below[:-1], (below[-1][0], rank), (token, NEVER)]
            else:
                known[token] = [(token, NEVER)]
        return known[token]

    def fit(self, left: int, right: int) -> bool:
        return self._border_stays(self.edge(left, True), self.edge(right, False))

    def _border_stays(self, lefts: list[tuple[int, int]], rights: list[tuple[int, int]]) -> bool:
        i = j = 0
        while True:
            (a, a_used), (b, b_used) = lefts[i], rights[j]
            merge = self.ranks.get((a, b), NEVER)
            # of equal ranks the leftmost merge comes first
            if merge < a_used and merge <= b_used and merge < NEVER:
                return False
            if a_used == b_used == NEVER:
                return True
            if a_used <= b_used:
                i += 1
            else:
                j += 1


class PrefixEncoder:
    """Encodes text with a ``tokenizers`` BPE file that ends words in a suffix and drops white space."""

    def __init__(self, path: str, cache_size: int = 300_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix"):
            raise ValueError(f"{path}: only BPE with an end-of-word suffix is supported")
        library = Tokenizer.from_file(path)
        self._normalize, self._split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self._plain = self._plain_pattern(spec)
        self._letters = {b: letter for b, letter in byte_letters().items() if letter != chr(b)}
        self._suffix = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in spec["added_tokens"]):
            raise ValueError(f"{path}: added tokens must match plainly and hold no white space")
        self._special = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self.tokens = np.full(max([*self.vocab.values(), *self.added.values()]) + 1, "", object)
        for token, i in [*self.vocab.items(), *self.added.items()]:
            self.tokens[i] = token

        merges = {}
        for rank, pair in enumerate(model["merges"]):
            first, second = pair if isinstance(pair, list) else pair.split(" ")
            merges[self.vocab[first], self.vocab[second]] = (rank, self.vocab[first + second])
        self.pairs = PairRules(merges)
        self._automaton = ahocorasick.Automaton()
        for token, i in self.vocab.items():
            marked = self._marked(token)
            # a token that merging never builds from its own text can't end a prefix
            if len(marked) == 1 or i in self.pairs.parts and self.pairs.fit(*self.pairs.parts[i][1:]) is False:
                self._automaton.add_word(marked, (i, len(marked)))
        self._automaton.make_automaton()
        self._size = cache_size
        self._words: dict[bytes, bytes] = {}
        self._pieces: dict[str, bytes] = {}
        self._fits: dict[int, bool] = {}

    @staticmethod
    def _plain_pattern(spec: dict) -> regex.Pattern | None:
        """The file's own split pattern, for words that need no library call to normalise."""
        kinds = [n["type"] for n in spec["normalizer"].get("normalizers", [])]
        first, *rest = spec["pre_tokenizer"].get("pretokenizers", [{}])
        usual = kinds == ["NFC", "Replace", "Lowercase"] and first.get("type") == "Split" and first["invert"] and first["behavior"] == "Removed"
        return regex.compile(first["pattern"]["Regex"]) if usual and [r["type"] for r in rest] == ["ByteLevel"] and not rest[0]["use_regex"] else None

    def _marked(self, token: str) -> str:
        if token.endswith(self._suffix) and len(token) > len(self._suffix):
            token = token[: -len(self._suffix)]
            return token[:-1] + chr(ord(token[-1]) + FINAL)
        return token

    def encode_piece(self, piece: str) -> list[int]:
        """The ids of one pre-split piece, written in the vocabulary's byte letters."""
        n = len(piece)
        last, length = [-1] * (n + 1), [0] * (n + 1)
        fits = self._fits
        for end, (token, size) in self._automaton.iter(piece[:-1] + chr(ord(piece[-1]) + FINAL)):
            end += 1
            if last[end] >= 0:
                continue
            if size < end:
                before = last[end - size]
                if before < 0:
                    continue
                pair = before << 32 | token
                fit = fits.get(pair)
                if fit is None:
                    fit = fits[pair] = self.pairs.fit(before, token)
                if not fit:
                    continue
            last[end], length[end] = token, size
        ids = []
        while n:
            ids.append(last[n])
            n -= length[n]
        return ids[::-1]

    def _split_word(self, text: str) -> list[str]:
        if self._plain and PLAIN.fullmatch(text):
            return [x.encode().decode("latin-1").translate(self._letters) for x in self._plain.findall(text.lower())]
        return [piece for piece, _ in self._split(self._normalize(text))]

    def _encode_word(self, word: bytes) -> bytes:
        ids = []
        text = word.decode("utf-8")
        for part in self._special.split(text) if self._special and "<" in text else [text]:
            if part in self.added:
                ids.append(self.added[part].to_bytes(4, "little"))
            elif part:
                for piece in self._split_word(part):
                    known = self._pieces.get(piece)
                    if known is None:
                        known = self._pieces[piece] = b"".join([i.to_bytes(4, "little") for i in self.encode_piece(piece)])
                    ids.append(known)
        return b"".join(ids)

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        for cache in (self._words, self._pieces, self._fits):
            if len(cache) > self._size:
                cache.clear()
        known = self._words
        words = text.split()
        for word in set(words).difference(known):
            known[word] = self._encode_word(word)
        return b"".join(map(known.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids joined by blanks, as the library decodes a file that names no decoder."""
        return " ".join(self.tokens[np.frombuffer(ids, "<u4")].tolist())


def encoder(path: str) -> PrefixEncoder:
    """One encoder for all tasks of a Python worker."""
    return worker_object(PrefixEncoder, path)


def encode_documents(docs: DataFrame, tokenizer: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Encode and decode the whole text of every row.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian
    unsigned 32-bit integers), decoded_sha256 (of the decoded text in UTF-8)
    and, on request, the ids. Null and empty texts have no tokens; a null
    doc_id stays null and repeated rows stay repeated. Other columns are not
    read.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer or default_tokenizer())
        for batch in slices(batches, "text"):
            ids = [bpe.encode(text) for text in utf8(batch.column("text"))]
            columns = [
                batch.column("doc_id"),
                pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                pa.array([hashlib.sha256(bpe.decode(x).encode()).hexdigest() for x in ids]),
            ]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if keep_ids:
                columns, names = [*columns, pa.array(ids, pa.binary())], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, schema)
