"""Packing token sequences into near-equal windows by multiway differencing.

Texts are encoded, cut into full windows and a rest, and the rests of many
texts are spread over windows by the Karmarkar-Karp method.  Every rest begins
as a partial partition with one filled window.  The two partial partitions
with the greatest imbalance are merged again and again, the fullest windows of
one with the emptiest of the other, until one partition is left.  If one of its
windows exceeds the capacity, the rests are spread over one window more.

Texts are packed in the partition that reads them, so nothing is shuffled, and
a lost task is repeated for itself.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.arrow import chunks, utf8
from tablelearn.llm.vocabularies import byte_level_encoder

# Rests are cut into parts of at most a capacity's share, so that several fill a window.
PARTS = 5
# So many parts are packed together.
GROUP_PARTS = 1024
# Of so many windows one is added at first, since no spread is quite even.
SPARE = 150
CHUNK_BYTES = 1 << 22


def differencing(lengths: Sequence[int], windows: int) -> np.ndarray:
    """Window of each length, with near-equal sums over ``windows`` windows."""
    # A partial partition: sums in ascending order, and for each the node that holds its lengths.
    # Nodes 1 to n are the lengths; later ones join two earlier nodes.
    n = len(lengths)
    heap = []
    for i, length in enumerate(lengths, 1):
        sums, nodes = np.zeros(windows, np.int64), np.zeros(windows, np.int64)
        sums[-1], nodes[-1] = length, i
        heap.append((-length, i, sums, nodes))
    heapq.heapify(heap)
    joined, free = [], n + 1
    while len(heap) > 1:
        (_, _, sums, nodes), (_, turn, others, their) = heapq.heappop(heap), heapq.heappop(heap)
        sums, one, two = sums + others[::-1], nodes, their[::-1]
        both = np.flatnonzero((one > 0) & (two > 0))
        nodes = one + two
        nodes[both] = np.arange(free, free + len(both))
        joined.append((nodes[both], one[both], two[both]))
        free += len(both)
        order = np.argsort(sums, kind="stable")
        sums = sums[order]
        heapq.heappush(heap, (int(sums[0] - sums[-1]), turn, sums, nodes[order]))
    window = np.zeros(free, np.int64)
    if heap:
        window[heap[0][3]] = np.arange(windows)
    for node, one, two in reversed(joined):
        window[one] = window[two] = window[node]
    return window[1:n + 1]


def balanced(lengths: Sequence[int], capacity: int) -> np.ndarray:
    """Window of each length, in as few near-equal windows as differencing keeps within ``capacity``."""
    windows = -(-sum(lengths) // capacity)
    windows += windows // SPARE
    while True:
        found = differencing(lengths, windows)
        fullest = int(np.bincount(found, lengths).max(initial=0))
        if fullest <= capacity:
            return found
        # In near-equal windows the excess of the fullest one tells how many more are needed.
        windows = max(windows + 1, windows * fullest // capacity)


def cuts(total: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a text: full windows, then near-equal parts of the rest."""
    full = total // capacity * capacity
    parts = -(-(total - full) * PARTS // capacity)
    edges = [full + (total - full) * i // parts for i in range(parts + 1)] if parts else []
    return [(start, capacity) for start in range(0, full, capacity)] + [(a, b - a) for a, b in zip(edges, edges[1:])]


def pack_tokens(texts: DataFrame, definition: str, capacity: int, end_id: int = 0, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Token ids of whole texts, each text followed by ``end_id``, placed in windows of ``capacity`` tokens.

    ``definition`` is the content of a byte-level tokenizer's JSON file; its
    special strings inside texts become their ids.  Returns one row per piece:
    ``id``, ``start`` (tokens of the text before it), ``length``, ``ids`` (its
    tokens as little-endian 32-bit integers), ``text_tokens`` (the text's
    tokens with the end), ``window_id``, and ``offset``, its first place in the
    window, without gaps from 0.  A null or empty text has its end alone.
    Repeated rows and null ids are packed like any others.
    """
    shared = texts.sparkSession.sparkContext.broadcast(definition)
    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(shared.value)
        window = TaskContext.get().partitionId() << 32
        held: list[tuple] = []
        ids: list[pa.Array] = []
        for batch in batches:
            documents = utf8(batch.column(1))
            for a, b in chunks([len(d) for d in documents], CHUNK_BYTES):
                pieces, rows = [], []
                for row in range(a, b):
                    tokens = np.append(encoder.encode_to_numpy(documents[row].decode(), allowed_special="all"), end_id).astype("<u4")
                    for start, length in cuts(len(tokens), capacity):
                        piece = (start, length, tokens[start:start + length].tobytes(), len(tokens))
                        if length == capacity:
                            pieces.append((*piece, window, 0))
                            rows.append(row)
                            window += 1
                        else:
                            held.append(piece)
                            ids.append(batch.column(0).slice(row, 1))
                    documents[row] = b""
                if pieces:
                    yield table(batch.column(0).take(pa.array(rows)), pieces)
                if len(held) >= GROUP_PARTS:
                    yield table(pa.concat_arrays(ids), placed(held, window))
                    window += len(held)
                    held, ids = [], []
        if held:
            yield table(pa.concat_arrays(ids), placed(held, window))

    def placed(pieces: list[tuple], first: int) -> list[tuple]:
        """Rests with the window and offset of each; windows count from ``first``."""
        found, filled = [], {}
        for piece, window in zip(pieces, balanced([p[1] for p in pieces], capacity).tolist()):
            offset = filled.get(window, 0)
            filled[window] = offset + piece[1]
            found.append((*piece, first + window, offset))
        return found

    def table(keys: pa.Array, pieces: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(column, kind) for column, kind in zip(zip(*pieces), kinds)]
        return pa.RecordBatch.from_arrays([keys, *columns], names=names)

    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["id", "start", "length", "ids", "text_tokens", "window_id", "offset"]
    zero = F.lit(0).cast("long")
    return rows.mapInArrow(packed, rows.select("id", zero, zero, F.lit(b""), zero, zero, zero).toDF(*names).schema)
