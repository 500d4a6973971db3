"""Small helpers for functions that run on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def utf8(column: pa.Array) -> list[bytes]:
    """The strings of a column as UTF-8 bytes; null becomes the empty text."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [b"" if value is None else value for value in column.cast(kind).to_pylist()]


def chunks(lengths: list[int], budget: int) -> Iterator[tuple[int, int]]:
    """Cut rows into ranges ``(start, stop)`` of about ``budget`` bytes; a longer row forms its own range."""
    start = held = 0
    for i, n in enumerate(lengths):
        if held and held + n > budget:
            yield start, i
            start, held = i, 0
        held += n
    if start < len(lengths):
        yield start, len(lengths)
