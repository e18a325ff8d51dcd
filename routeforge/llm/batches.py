"""Helpers for operators that run Python inside tasks on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa


T = TypeVar("T")
_held: dict[tuple, object] = {}


def worker_object(make: Callable[..., T], *args: object) -> T:
    """One object that all tasks of a Python worker share, such as an encoder with its cache.

    Workers outlive jobs, so asking for another object lets go of the last.
    """
    key = (make, *args)
    if key not in _held:
        _held.clear()
        _held[key] = make(*args)
    return _held[key]


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``max_bytes`` in each piece.

    Batches are cut by row count upstream, so a batch of very long texts can
    be many times larger than one of short texts; working memory follows the
    piece, not the batch. A single value is never cut.
    """
    for batch in batches:
        rows, size = batch.num_rows, batch.column(column).nbytes
        step = rows if size <= max_bytes else max(1, rows * max_bytes // size)
        for start in range(0, rows, step):
            yield batch.slice(start, step)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes; null counts as empty."""
    return column.cast(pa.binary()).fill_null(b"").to_pylist()
