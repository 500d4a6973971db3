"""Many small rows moved through a shuffle as few compressed blocks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "bucket int, block binary"
BUCKETS_PER_PARTITION = 4
# Bytes of text for which one more bucket pays.
BUCKET_BYTES = 4 << 20
# Rows that a task gathers from its buckets before it packs them anew.
GATHERED_ROWS = 1 << 21


def bucket_count(texts: DataFrame, text_col: str = "text") -> int:
    """Buckets into which a shuffle deals what it derives from texts.

    They grow with the texts, up to a few for each partition for which the
    session is set up.  Every task sends a block to every bucket, so more
    buckets than the texts fill would only make more and smaller blocks.
    """
    size = texts.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    most = BUCKETS_PER_PARTITION * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(most, size // BUCKET_BYTES + 1)


def gather(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Join tables that follow each other until they have ``GATHERED_ROWS`` rows, so that they make fewer blocks."""
    held, rows = [], 0
    for table in tables:
        held.append(table)
        rows += table.num_rows
        if rows >= GATHERED_ROWS:
            yield pa.concat_tables(held)
            held, rows = [], 0
    if rows:
        yield pa.concat_tables(held)


def pack(rows: pa.Table, buckets: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One compressed block for each bucket that occurs in ``buckets``, which holds a number for every row.

    Blocks are Parquet; integers are split into their bytes, as the high bytes of places and ids hardly differ.
    """
    order = np.argsort(buckets, kind="stable")
    filled, begins = np.unique(buckets[order], return_index=True)
    rows = rows.take(pa.array(order)).combine_chunks()
    split = {field.name: "BYTE_STREAM_SPLIT" for field in rows.schema if pa.types.is_integer(field.type)}
    blocks = []
    for start, stop in zip(begins, [*begins[1:], len(order)]):
        sink = pa.BufferOutputStream()
        pq.write_table(rows.slice(start, stop - start), sink, compression="zstd", use_dictionary=False, column_encoding=split,
                       write_statistics=False, store_schema=False)
        blocks.append(sink.getvalue().to_pybytes())
    if blocks:
        yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(blocks, pa.binary())], names=["bucket", "block"])


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each bucket, from blocks that are sorted by bucket."""
    blocks = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1)))
    for _, group in groupby(blocks, key=lambda row: row[0]):
        yield pa.concat_tables([pq.read_table(pa.BufferReader(block.as_buffer()), use_threads=False) for _, block in group])
