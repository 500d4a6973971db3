"""Packing texts into training sequences by conflict-constrained best fit.

Texts longer than a sequence are cut into full sequences and a rest.  Pieces
are dealt into shards by a hash; within a shard they are placed longest first.
Open bins are ordered by the room they have left, and each carries a bitmap of
the sources and one of the duplicate clusters inside.  The search starts at
the tightest bin that has room and goes on to its successors until one shares
neither source nor cluster with the piece, or a new bin opens.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pieces of a shard; shards grow in number, not in size.
SHARD_PIECES = 4096
BIN_BITS = 20


def best_fit(pieces: Iterable[tuple[int, object, object]], capacity: int) -> list[int]:
    """Bin number of each piece ``(length, source, cluster)``, taken in the given order.

    No bin holds more than ``capacity``, nor two pieces of one source or of one
    cluster.  A null source or cluster conflicts with nothing.
    """
    sources: dict[object, int] = {}
    clusters: dict[object, int] = {}
    room: list[tuple[int, int]] = []
    inside: list[tuple[int, int]] = []
    placed = []
    for length, source, cluster in pieces:
        source_bit = 0 if source is None else 1 << sources.setdefault(source, len(sources))
        cluster_bit = 0 if cluster is None else 1 << clusters.setdefault(cluster, len(clusters))
        at = bisect_left(room, (length, -1))
        while at < len(room) and (inside[room[at][1]][0] & source_bit or inside[room[at][1]][1] & cluster_bit):
            at += 1
        if at < len(room):
            left, number = room.pop(at)
        else:
            left, number = capacity, len(inside)
            inside.append((0, 0))
        inside[number] = (inside[number][0] | source_bit, inside[number][1] | cluster_bit)
        if left > length:
            insort(room, (left - length, number))
        placed.append(number)
    return placed


def pack(texts: DataFrame, capacity: int, id_col: str = "doc_id", length_col: str = "length",
         source_col: str = "source", cluster_col: str = "cluster") -> DataFrame:
    """Assign all of every text to sequences of ``capacity`` units.

    Returns ``id``, ``piece`` (from 0), ``start`` and ``length`` within the
    text, and ``bin_id``.  Every row of the input is packed, repeated rows
    included.  A text of null or no length has one piece of length 0 without a bin.
    """
    rows = texts.select(F.col(id_col).alias("id"), F.coalesce(F.col(length_col), F.lit(0)).cast("long").alias("total"),
                        F.col(source_col).alias("source"), F.col(cluster_col).alias("cluster"))
    last = F.greatest(F.ceil(F.col("total") / capacity) - 1, F.lit(0))
    pieces = (rows.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), last)))
              .withColumn("start", F.col("piece") * capacity)
              .withColumn("length", F.least(F.col("total") - F.col("start"), F.lit(capacity))).drop("total"))
    empty = pieces.where("length = 0").select("id", "piece", "start", "length", F.lit(None).cast("long").alias("bin_id"))
    pieces = pieces.where("length > 0")
    shards = max(1, -(-pieces.count() // SHARD_PIECES))
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("id", "piece"), F.lit(shards)))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for frame in frames for row in frame.astype(object).where(frame.notna(), None).itertuples(index=False))
        for shard, group in groupby(rows, key=lambda r: r.shard):
            group = list(group)
            bins = best_fit(((r.length, r.source, r.cluster) for r in group), capacity)
            yield pd.DataFrame({"id": [r.id for r in group], "piece": [r.piece for r in group], "start": [r.start for r in group],
                                "length": [r.length for r in group], "bin_id": [shard << BIN_BITS | b for b in bins]})

    order = [F.col("length").desc(), "id", "piece", "source", "cluster"]
    ordered = dealt.repartition("shard").sortWithinPartitions("shard", *order)
    return ordered.mapInPandas(place, empty.schema).union(empty)
