"""Bagged classification trees with a limit on leaves instead of depth.

Trees grow best first: of all open nodes the one whose split lowers the Gini
impurity most is split next, until a tree has its number of leaves.  A narrow
tree can therefore be deep.  Features are cut at quantiles, and one pass over the rows
adds up the histograms of all nodes that any tree needs next.  The split of a
node depends on its histogram alone, so the children of every
promising node are counted ahead, and passes grow with depth, not with leaves.

A row's weight in a tree's bootstrap sample is a Poisson number drawn from the
row's key, so every later step can tell which trees did not see the row.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.hashing import key_hash

BINS = 64
# Shares of a Poisson variable with mean 1 up to 0, 1, 2, ...
POISSON = [0.36787944117144233, 0.7357588823428847, 0.9196986029286058, 0.9810118431238462, 0.9963401531726563, 0.9994058151824183,
           0.9999167588507119, 0.9999897508033253, 0.9999988747974020]
LEAST_GAIN = 1e-9


@dataclass
class Node:
    """Weighted rows and positives of a node, and its best split if it has one; children are 2i and 2i + 1."""

    rows: float
    positives: float
    gain: float = 0.0
    feature: int = -1
    edge: int = -1


@dataclass
class BoundedTree:
    features: list[str]
    edges: list[np.ndarray]
    nodes: dict[int, Node] = field(default_factory=dict)
    inner: set[int] = field(default_factory=set)

    def leaves(self) -> list[int]:
        return [1] if not self.inner else [c for i in self.inner for c in (2 * i, 2 * i + 1) if c not in self.inner]

    def depth(self) -> int:
        return max(self.leaves()).bit_length() - 1

    def expression(self, column: Callable[[str], Column] = F.col, at: int = 1) -> Column:
        """Share of positives in a row's leaf."""
        node = self.nodes[at]
        if at not in self.inner:
            return F.lit(node.positives / node.rows if node.rows else 0.0)
        below = column(self.features[node.feature]) <= float(self.edges[node.feature][node.edge])
        return F.when(below, self.expression(column, 2 * at)).otherwise(self.expression(column, 2 * at + 1))


def bag_weight(key: str, seed: int, tree: int) -> Column:
    """How often a row is in a tree's bootstrap sample; 0 for 37% of the rows."""
    return sum((_draw(key, seed, tree) > share).cast("int") for share in POISSON)


def left_out(key: str, seed: int, tree: int) -> Column:
    """Whether a tree's bootstrap sample misses a row."""
    return _draw(key, seed, tree) <= POISSON[0]


def _draw(key: str, seed: int, tree: int) -> Column:
    return (key_hash(f"{seed}-{tree}", key) + 0.5) / 2 ** 32


def best_split(histogram: np.ndarray, order: Sequence[int], tried: int, least_rows: int) -> Node:
    """Totals of a node and its best split over the first ``tried`` features of ``order``, or over later ones if these have none.

    ``histogram`` has rows and positives by feature and bin.
    """
    rows, positives = histogram[0].sum(axis=0)
    best = Node(rows, positives)
    if rows < least_rows:
        return best
    impurity = lambda n, y: 2 * y * (n - y) / np.maximum(n, 1)
    for place, feature in enumerate(order):
        if place >= tried and best.feature >= 0:
            break
        n, y = np.cumsum(histogram[feature], axis=0)[:-1].T
        gains = np.where((n > 0) & (n < rows), impurity(rows, positives) - impurity(n, y) - impurity(rows - n, positives - y), 0.0)
        edge = int(gains.argmax())
        if gains[edge] > max(best.gain, LEAST_GAIN):
            best = Node(rows, positives, float(gains[edge]), feature, edge)
    return best


def _needed(tree: BoundedTree, most_leaves: int) -> list[int]:
    """Split best first as far as the nodes are known; the nodes to count next, none if the tree is complete."""
    tree.inner, open_nodes = set(), {1}
    while open_nodes <= tree.nodes.keys() and len(open_nodes) < most_leaves:
        best = max(open_nodes, key=lambda i: (tree.nodes[i].gain, -i))
        if tree.nodes[best].feature < 0:
            return []
        tree.inner.add(best)
        open_nodes = open_nodes - {best} | {2 * best, 2 * best + 1}
    unknown = open_nodes - tree.nodes.keys()
    if not unknown:
        return []
    left = most_leaves - len(open_nodes)
    promising = sorted((i for i in open_nodes & tree.nodes.keys() if tree.nodes[i].feature >= 0), key=lambda i: -tree.nodes[i].gain)[:left]
    return sorted(unknown | {c for i in promising for c in (2 * i, 2 * i + 1)})


def fit_bounded_forest(train: DataFrame, label: str, features: Sequence[str], key: str, trees: int, most_leaves: int,
                       least_rows: int, seed: int) -> list[BoundedTree]:
    """Grow ``trees`` trees of at most ``most_leaves`` leaves; nodes under ``least_rows`` rows are not split.

    Each node looks for its split among a random square root of the features.
    Without training rows every tree is one leaf that gives 0.
    """
    features, width = list(features), len(features)
    cuts = train.agg(*[F.percentile_approx(f, [i / BINS for i in range(1, BINS)], 10_000) for f in features]).first()
    edges = [np.unique(np.array(values or [0.0], float)) for values in cuts]
    forest = [BoundedTree(features, edges) for _ in range(trees)]
    held = train.select(*[F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)], F.col(label).cast("double").alias("y"),
                        *[bag_weight(key, seed, t).cast("double").alias(f"w{t}") for t in range(trees)]).persist()
    size = BINS * width * 2

    def count(wanted: list[list[int]]) -> dict[tuple[int, int], np.ndarray]:
        paths = [_splits_above(tree, nodes) for tree, nodes in zip(forest, wanted)]

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = [np.zeros((len(nodes), width, BINS, 2)) for nodes in wanted]
            for batch in batches:
                columns = [c.to_numpy() for c in batch.columns]
                bins = [np.searchsorted(e, x) for e, x in zip(edges, columns)]
                for t, nodes in enumerate(wanted):
                    weight, positive = columns[width + 1 + t], columns[width + 1 + t] * columns[width]
                    at = np.ones(len(weight), np.int64)
                    for node, feature, edge in paths[t]:
                        inside = at == node
                        at[inside] = 2 * node + (bins[feature][inside] > edge)
                    for place, node in enumerate(nodes):
                        inside = at == node
                        for f in range(width):
                            for k, w in enumerate((weight, positive)):
                                sums[t][place, f, :, k] += np.bincount(bins[f][inside], w[inside], BINS)
            rows = [(t, node, total.tobytes()) for t, nodes in enumerate(wanted) for node, total in zip(nodes, sums[t])]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int32(), pa.int64(), pa.binary()))],
                                             names=["tree", "node", "sums"])

        def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals: dict[tuple[int, int], np.ndarray] = {}
            for batch in batches:
                for t, node, sums in zip(*(c.to_pylist() for c in batch.columns)):
                    totals[t, node] = totals.get((t, node), np.zeros(size)) + np.frombuffer(sums)
            rows = [(*where, total.tobytes()) for where, total in totals.items()] or [(0, 0, b"")]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int32(), pa.int64(), pa.binary()))],
                                             names=["tree", "node", "sums"])

        schema = "tree int, node long, sums binary"
        found = held.mapInArrow(add, schema).repartition("tree", "node").mapInArrow(merged, schema).where("node > 0").collect()
        return {(r["tree"], r["node"]): np.frombuffer(r["sums"]).reshape(width, BINS, 2) for r in found}

    while any(wanted := [_needed(tree, most_leaves) for tree in forest]):
        found = count(wanted)
        for t, nodes in enumerate(wanted):
            for node in nodes:
                order = random.Random(f"{seed}-{t}-{node}").sample(range(width), width)
                histogram = found.get((t, node), np.zeros((width, BINS, 2)))
                forest[t].nodes[node] = best_split(histogram, order, max(1, int(width ** 0.5)), least_rows)
    held.unpersist()
    return forest


def _splits_above(tree: BoundedTree, nodes: list[int]) -> list[tuple[int, int, int]]:
    """The splits that lead to the given nodes, from the root down."""
    above = sorted({node >> up for node in nodes for up in range(1, node.bit_length())})
    return [(i, tree.nodes[i].feature, tree.nodes[i].edge) for i in above]
