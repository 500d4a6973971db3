"""Exact nearest neighbours of many points among many others.

Equal training points are counted first and then handled as one.  A k-d tree
over a sample deals all of them into small cells.  Most queries find their
neighbours in their own cell: if no other cell reaches into the circle around a
query that these fill, they are final.  The other queries visit the cells that do.
The number of cells grows with the points, so the work for a query hardly does.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.session import checkpoint_dir

# Points that a cell should hold, and levels of the tree at most.
CELL_POINTS = 1024
MOST_LEVELS = 16
# Sampled points for each cell.
SAMPLED = 8
# Queries of a block.
BLOCK = 512
# Distances this close count as equal.
EQUAL = 1e-9
# What rounding may add to a bound.
SLACK = 1e-8


def _distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    total = np.zeros((len(one), len(other)))
    for a, b in zip(one.T, other.T):
        total += (a[:, None] - b[None, :]) ** 2
    return np.sqrt(total)


def _matrix(batch: pa.RecordBatch, columns: int) -> np.ndarray:
    return np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(columns)]).astype(float)


def _enough(distances: np.ndarray, counts: np.ndarray, k: int) -> np.ndarray:
    """For each row of ``distances`` the smallest radius that holds ``k`` training rows; infinite if all hold fewer."""
    if k < distances.shape[1]:
        # The k nearest distinct points hold at least k rows.
        first = np.argpartition(distances, k - 1, axis=1)[:, :k]
        distances, counts = np.take_along_axis(distances, first, axis=1), counts[first]
    else:
        counts = np.broadcast_to(counts, distances.shape)
    order = np.argsort(distances, axis=1, kind="stable")
    held = np.cumsum(np.take_along_axis(counts, order, axis=1), axis=1) >= k
    last = np.take_along_axis(distances, np.take_along_axis(order, held.argmax(axis=1)[:, None], axis=1), axis=1)[:, 0]
    return np.where(held.any(axis=1), last, math.inf)


class Cells:
    """A k-d tree that halves a sample of points along its widest feature, level by level."""

    def __init__(self, sample: np.ndarray, levels: int) -> None:
        self.levels = levels
        self.feature, self.cut = np.zeros(1 << levels, np.int64), np.full(1 << levels, math.inf)
        inside = {1: sample}
        for node in range(1, 1 << levels):
            points = inside.pop(node, sample[:0])
            if len(points) < 2:
                continue
            widest = int((points.max(axis=0) - points.min(axis=0)).argmax())
            values = np.sort(points[:, widest])
            # The greatest value stays above the cut, so that neither side is empty.
            lower = values[:np.searchsorted(values, values[-1])]
            if not len(lower):
                continue
            self.feature[node], self.cut[node] = widest, lower[min(len(values) // 2, len(lower)) - 1]
            above = points[:, widest] > self.cut[node]
            inside[2 * node], inside[2 * node + 1] = points[~above], points[above]

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        node, rows = np.ones(len(points), np.int64), np.arange(len(points))
        for _ in range(self.levels):
            node = 2 * node + (points[rows, self.feature[node]] > self.cut[node])
        return node


def _in_blocks(asked: DataFrame, features: list[str]) -> DataFrame:
    """Queries with a ``cell``, packed by cell into blocks of bounded size."""
    width = len(features)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, cell = _matrix(batch, width), batch.column(width).to_numpy()
            begins = np.flatnonzero(np.diff(cell, prepend=-1))
            blocks = [(cell[start], points[at:min(at + BLOCK, stop)].tobytes())
                      for start, stop in zip(begins, [*begins[1:], len(cell)]) for at in range(start, stop, BLOCK)]
            if blocks:
                cells, held = zip(*blocks)
                yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), pa.array(held, pa.binary())], names=["cell", "asked"])

    ranges = asked.select(*features, "cell").repartitionByRange("cell", *features).sortWithinPartitions("cell")
    return ranges.mapInArrow(packed, "cell long, asked binary")


def nearest_neighbours(train: DataFrame, queries: DataFrame, scaling: Mapping[str, tuple[float, float]], label: str, k: int) -> DataFrame:
    """The ``k`` nearest rows of ``train`` for each distinct query point, with all that are as far away as the last.

    ``scaling`` gives the mean and deviation of every feature; one without a deviation does not
    count.  Returns the features (as doubles), ``distance`` to the k-th nearest row (null
    if there are fewer), ``neighbours`` (how many) and ``positives`` (sum of their
    0/1 ``label``).  Features must not be null.  Without training rows the result is empty.
    """
    checkpoint_dir(train.sparkSession)
    features, width = list(scaling), len(scaling)
    scale = np.array([sd if sd else math.inf for _, sd in scaling.values()])
    numbers = [F.col(f).cast("double").alias(f) for f in features]
    points = train.select(*numbers, label).groupBy(*features).agg(F.count("*").alias("n"), F.sum(label).cast("long").alias("positives")).checkpoint()
    total = points.count()
    if not total:
        return points.select(*features, F.lit(0.0).alias("distance"), F.col("n").alias("neighbours"), "positives")
    levels = min(max(math.ceil(math.log2(total / CELL_POINTS)), 0), MOST_LEVELS)
    share = min(SAMPLED * 2 ** levels / total, 1.0)
    drawn = points.where(F.pmod(F.xxhash64(*features), F.lit(1 << 30)) < math.ceil(share * 2 ** 30)).select(*features).toArrow()
    cells = Cells(np.column_stack([c.to_numpy() for c in drawn.columns]) / scale, levels)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.of(_matrix(batch, width) / scale))], names=[*batch.schema.names, "cell"])

    def placed(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(place, rows.select("*", F.lit(0).cast("long").alias("cell")).schema)

    blocks = placed(points).groupBy("cell").agg(
        F.collect_list(F.array(*features, F.col("n").cast("double"), F.col("positives").cast("double"))).alias("points"),
        *[edge(f).alias(f"{name}_{f}") for name, edge in (("low", F.min), ("high", F.max)) for f in features]).checkpoint()
    boxes = blocks.drop("points").toArrow()
    held, *edges = (c.to_numpy() for c in boxes.columns)
    low, high = (np.column_stack(side) / scale for side in (edges[:width], edges[width:]))

    def reached(asked: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a cell that has a part within the query's radius."""
        most = radius.max()
        close = np.flatnonzero(((low <= asked.max(axis=0) + most) & (high >= asked.min(axis=0) - most)).all(axis=1))
        gap = np.zeros((len(asked), len(close)))
        for x, a, b in zip(asked.T, low[close].T, high[close].T):
            gap += np.maximum(np.maximum(a[None, :] - x[:, None], x[:, None] - b[None, :]), 0.0) ** 2
        query, cell = np.nonzero(np.sqrt(gap) <= radius[:, None])
        return query, held[close[cell]]

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Cell, queries, points, their distances and the radius that holds k rows, for each block."""
        for batch in batches:
            for cell, asked, found in zip(*batch.columns):
                asked = np.frombuffer(asked.as_py(), float).reshape(-1, width)
                found = found.values.flatten().to_numpy().reshape(-1, width + 2)
                away = _distances(asked / scale, found[:, :width] / scale)
                yield cell.as_py(), asked, found, away, _enough(away, found[:, width], k)

    def at_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Neighbours in each query's own cell, and all cells to visit if others can hold some too."""
        for cell, asked, found, away, last in unpacked(batches):
            near = (away <= last[:, None] + EQUAL).astype(float)
            query, visited = reached(asked / scale, last + EQUAL + SLACK)
            begins = np.searchsorted(query, np.arange(len(asked) + 1))
            visits = [None if (own := visited[a:b]).tolist() == [cell] else own for a, b in zip(begins, begins[1:])]
            yield pa.RecordBatch.from_arrays([*map(pa.array, asked.T), pa.array(last, mask=np.isinf(last)), *(pa.array((near @ found[:, width + i]).astype(np.int64)) for i in (0, 1)),
                                              pa.array(visits, pa.list_(pa.int64()))], names=[*features, "distance", "neighbours", "positives", "visits"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nearest points of one cell for each query of a block."""
        for _, asked, found, away, last in unpacked(batches):
            query, point = np.nonzero(away <= last[:, None] + 2 * EQUAL)
            yield pa.RecordBatch.from_arrays([*map(pa.array, asked[query].T), pa.array(away[query, point]),
                                              *(pa.array(found[point, width + i].astype(np.int64)) for i in (0, 1))], names=[*features, "distance", "n", "positives"])

    def meet(asked: DataFrame) -> DataFrame:
        return _in_blocks(asked, features).join(blocks, "cell").select("cell", "asked", "points")

    schema = ", ".join(f"`{f}` double" for f in features) + ", distance double, neighbours long, positives long, visits array<long>"
    home = meet(placed(queries.select(*numbers).distinct())).mapInArrow(at_home, schema).checkpoint()
    visiting = home.where("visits is not null").select(*features, F.explode("visits").alias("cell"))
    near = meet(visiting).mapInArrow(search, points.select(*features, F.lit(0.0).alias("distance"), "n", "positives").schema)
    query = Window.partitionBy(*features)
    up_to = query.orderBy("distance").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = near.withColumn("before", F.sum("n").over(up_to)).withColumn("last", F.min(F.when(F.col("before") >= k, F.col("distance"))).over(query))
    visited = ranked.where(F.col("last").isNull() | (F.col("distance") <= F.col("last") + EQUAL)).groupBy(*features).agg(
        F.first("last").alias("distance"), F.sum("n").alias("neighbours"), F.sum("positives").alias("positives"))
    return home.where("visits is null").drop("visits").unionByName(visited)
