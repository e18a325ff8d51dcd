"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from features of its own and of the lines
next to it, and neighbouring labels pull on each other, so one odd line in
good prose counts little and a clean line inside junk doesn't save it. The
forward-backward algorithm gives each line's probability of being good; their
mean, weighted by length, is brought to the scale of label frequencies and is
the document's quality.

The field is fitted on a bounded sample of labelled documents, whose lines
take the document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routeforge.llm.batches import slices

SPACE = " \t\n\v\f\r"
#: Features of one line, in the order of ``line_features``.
FEATURES = ("words", "symbols", "marks", "separators", "capitals", "repeats", "digits", "word length", "sentence end")


def line_features(line: str) -> list[float]:
    """Numbers from 0 to about 1 that say how a line is written, not what it says."""
    words = line.split()
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    symbols = sum(map(line.count, "#*$%&<>~^{}\\"))
    capitals = sum(map(str.isupper, words)) if line != line.lower() else 0
    digits = sum(map(line.count, "0123456789"))
    return [
        min(n, 40) / 40,
        min(symbols / n, 1.0),
        min((line.count("!") + line.count("?")) / n, 1.0),
        min((line.count("|") + line.count("»") + line.count("•")) / n * 2, 1.0),
        capitals / n,
        1 - len(set(words)) / n if n > 4 else 0.0,
        digits / len(line),
        min(len(line) / n, 20) / 20,
        1.0 if line.rstrip()[-1] in ".!?…。\"'»”)" else 0.0,
    ]


def document_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and lengths of all lines with words, and the number of lines of each text.

    A line equal to an earlier one of its text is a line like any other.
    """
    rows, sizes, counts = [], [], []
    for text in texts:
        lines = [x for x in (text or "").split("\n") if x.strip()]
        rows += map(line_features, lines)
        sizes += map(len, lines)
        counts.append(len(lines))
    return np.array(rows, float).reshape(-1, len(FEATURES)), np.array(sizes, float), np.array(counts, int)


def with_neighbours(x: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Features of each line, the line before and the line after (zeros at the ends), and a constant."""
    before, after = np.zeros_like(x), np.zeros_like(x)
    before[1:], after[:-1] = x[:-1], x[1:]
    ends = np.cumsum(counts[counts > 0])
    if len(ends):
        before[ends - np.diff(ends, prepend=0)] = 0
        after[ends - 1] = 0
    return np.hstack([x, before, after, np.ones((len(x), 1))])


@dataclass(frozen=True)
class LineField:
    """Weights of the label "good" over "bad" for a line, scores of neighbouring labels, and the scale of documents."""

    weights: np.ndarray
    links: np.ndarray
    slope: float = 1.0
    middle: float = 0.5

    def marginals(self, x: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of "good" for each line, and expected counts of neighbouring labels.

        All texts advance together, one line at a time, the longest first, so
        that those still running are always at the front.
        """
        good = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
        local = np.stack([1 - good, good], 1)
        links = np.exp(self.links)
        order = np.argsort(-counts, kind="stable")
        starts, sorted_counts = (np.cumsum(counts) - counts)[order], counts[order]
        running = [np.searchsorted(-sorted_counts, -t, side="left") for t in range(1, (counts.max() if len(counts) else 0) + 1)]
        forward, backward = local.copy(), np.ones_like(local)
        pairs = np.zeros((2, 2))
        for t in range(1, len(running)):
            at = starts[: np.searchsorted(-sorted_counts, -(t + 1), side="right")] + t
            forward[at] *= forward[at - 1] @ links
            forward[at] /= forward[at].sum(1, keepdims=True)
        for t in range(len(running) - 1, 0, -1):
            at = starts[: np.searchsorted(-sorted_counts, -(t + 1), side="right")] + t
            ahead = local[at] * backward[at]
            backward[at - 1] = ahead @ links.T
            backward[at - 1] /= backward[at - 1].sum(1, keepdims=True)
            both = forward[at - 1][:, :, None] * links * ahead[:, None, :]
            pairs += (both / both.sum((1, 2), keepdims=True)).sum(0)
        joint = forward * backward
        return joint[:, 1] / joint.sum(1), pairs

    def good_shares(self, x: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Share of each text that lies in good lines, weighted by length; 0 without words."""
        good, _ = self.marginals(with_neighbours(x, counts), counts)
        owner = np.repeat(np.arange(len(counts)), counts)
        total = np.bincount(owner, sizes, len(counts))
        return np.bincount(owner, sizes * good, len(counts)) / np.maximum(total, 1)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Quality of each text from 0 to 1."""
        return 1 / (1 + np.exp(-self.slope * (self.good_shares(*document_features(texts)) - self.middle)))

    def calibrated(self, shares: np.ndarray, labels: np.ndarray, decay: float = 1e-5) -> LineField:
        """Scale document scores so that they say how likely label 1 is (logistic regression, Newton steps)."""
        if len(set(labels.tolist())) < 2:
            return self
        x = np.stack([shares, np.ones_like(shares)], 1)
        w = np.array([4.0, -2.0])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            hessian = (x * (p * (1 - p))[:, None]).T @ x / len(x) + decay * np.eye(2)
            w += np.clip(np.linalg.solve(hessian, x.T @ (labels - p) / len(x) - decay * w), -5, 5)
        return replace(self, slope=float(w[0]), middle=float(-w[1] / w[0])) if w[0] > 0 else self


def fit_field(x: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 150, rate: float = 0.3, decay: float = 1e-3) -> LineField:
    """Maximum likelihood by gradient steps of adaptive size; ``labels`` has 0 or 1 for each text.

    Both labels weigh the same, whatever their number. With no labelled line
    at all, every line is good with probability one half.
    """
    x = with_neighbours(x, counts)
    weights, links = np.zeros(x.shape[1]), np.zeros((2, 2))
    if not len(x):
        return LineField(weights, links)
    y = np.repeat(labels, counts)
    balance = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    # a text's lines all have its label, so observed neighbours are always alike
    alike = np.diag([np.maximum(counts[labels == k] - 1, 0).sum() for k in (0, 1)]).astype(float)
    speed = [np.zeros_like(weights), np.zeros_like(links)]
    for _ in range(steps):
        good, pairs = LineField(weights, links).marginals(x, counts)
        slopes = [x.T @ (balance * (y - good)) - decay * weights, (alike - pairs) / len(y) - 0.1 * links]
        for value, slope, past in zip((weights, links), slopes, speed):
            past += slope**2
            value += rate * slope / np.sqrt(past + 1e-12)
    return LineField(weights, links)


def train_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = 4000) -> LineField:
    """Fit the field on at most ``sample_docs`` labelled documents, with all their lines.

    ``labels`` has doc_id and quality (0 or 1). The sample is the same on
    every run: ids in the order of their hash. Rows without an id or label are
    left out; of labels that disagree, the larger counts. Only line features
    reach the driver.
    """
    rank = F.xxhash64("doc_id")
    chosen = (
        labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(rank, "doc_id").limit(sample_docs)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x, sizes, counts = document_features(batch.column("text").to_pylist())
            x = np.hstack([x, sizes[:, None]])
            parts = [x[end - n : end].astype("<f4").tobytes() for n, end in zip(counts, np.cumsum(counts))]
            yield pa.RecordBatch.from_arrays([batch.column("quality").cast(pa.int32()), pa.array(parts, pa.binary())], ["quality", "x"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
    found = sorted((r.quality, bytes(r.x)) for r in rows.mapInArrow(run, "quality int, x binary").collect())
    parts = [np.frombuffer(part, "<f4").reshape(-1, len(FEATURES) + 1) for _, part in found]
    lines = np.concatenate([np.zeros((0, len(FEATURES) + 1)), *parts])
    x, sizes = lines[:, :-1], lines[:, -1]
    counts, quality = np.array([len(p) for p in parts], int), np.array([q for q, _ in found], int)
    field = fit_field(x, counts, quality)
    return field.calibrated(field.good_shares(x, sizes, counts), quality)


def score_quality(docs: DataFrame, field: LineField, threshold: float = 0.7, keep: tuple[str | Column, ...] = ("doc_id",)) -> DataFrame:
    """Score the whole text of every row of ``docs``.

    Returns the columns in ``keep`` as they are, ``score`` (0 to 1, higher is
    better) and ``predicted`` (1 from ``threshold`` on). Null texts and texts
    without words get the score of an empty text. Repeated rows are scored alike; other columns
    aren't read.
    """
    rows = docs.select(*keep, docs["text"].alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "__text"):
            scores = field.scores(batch.column("__text").to_pylist())
            columns = [pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*batch.schema.names[:-1], "score", "predicted"])

    return rows.mapInArrow(run, T.StructType(rows.schema.fields[:-1]).add("score", "double").add("predicted", "integer"))
