"""Bagged classification trees on binned features, for many trees and many rows.

A tree that cuts features at a few edges cannot tell rows of the same bins
apart.  The rows are therefore counted once by their bins and class, and every
tree grows on these counts: a bootstrap sample draws a Poisson number for each
row, and the numbers of equal rows add up to one Poisson number of their
count.  Trees grow side by side in Spark tasks.  What they say about
each combination of bins is averaged, and rows look their scores up by their bins.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.models.bounded_trees import LEAST_GAIN
from tablelearn.models.newton_boost import bin_of, candidate_thresholds


def leaf_shares(bins: np.ndarray, counts: np.ndarray, nominal: Sequence[int], seed: Sequence[int], most_depth: int) -> np.ndarray:
    """Share of positives in the leaf of one bagged tree, for each combination of bins.

    ``counts`` holds each combination's negative and positive rows.  A node looks for its
    split among a random square root of the features; levels of ``nominal``
    features are ordered by their share of positives in the node.
    """
    rng, size, width = np.random.default_rng(seed), max(int(bins.max()) + 1, 2), bins.shape[1]
    drawn = rng.poisson(counts).astype(float)
    weights, shares = (drawn.sum(axis=1), drawn[:, 1]), np.zeros(len(bins))
    impurity = lambda n, y: 2 * y * (n - y) / np.maximum(n, 1)
    inside, node = np.arange(len(bins)), np.zeros(len(bins), np.int64)
    for _ in range(most_depth + 1):
        nodes, node = np.unique(node, return_inverse=True)
        # Rows and positives by feature, node and level.
        sums = np.array([[np.bincount(node * size + bins[inside, f], w[inside], len(nodes) * size).reshape(-1, size) for f in range(width)]
                         for w in weights])
        rows, positives = sums[:, 0].sum(axis=-1, keepdims=True)
        shares[inside] = (positives / np.maximum(rows, 1))[node, 0]
        place = np.tile(np.arange(size), (width, len(nodes), 1))
        for f in nominal:
            order = np.argsort(sums[1, f] / np.maximum(sums[0, f], 1), axis=1, kind="stable")
            sums[:, f] = np.take_along_axis(sums[:, f], order[None], axis=2)
            place[f] = np.argsort(order, axis=1)
        n, y = np.cumsum(sums, axis=-1)[..., :-1]
        gains = np.where((n > 0) & (n < rows), impurity(rows, positives) - impurity(n, y) - impurity(rows - n, positives - y), 0.0)
        gains[rng.random((width, len(nodes))).argsort(axis=0) >= np.ceil(width ** 0.5)] = 0.0
        gains = gains.transpose(1, 0, 2).reshape(len(nodes), -1)
        feature, edge = np.divmod(gains.argmax(axis=1), size - 1)
        split = (gains.max(axis=1) > LEAST_GAIN)[node]
        inside, node = inside[split], node[split]
        if not len(inside):
            break
        node = 2 * node + (place[feature[node], node, bins[inside, feature[node]]] > edge[node])
    return shares


def forest_scores(df: DataFrame, label: str, numeric: Sequence[str], nominal: Sequence[str], train: Column, trees: int,
                  most_depth: int, bins: int, seed: int) -> DataFrame:
    """``df`` with ``vote_share``, the share of trees that vote for class 1, and ``probability``, the mean share of positives in their leaves.

    The trees are fitted on the rows for which ``train`` holds.  ``numeric`` features are cut
    at quantiles into at most ``bins`` bins; ``nominal`` ones have the values 0, 1, 2, ...
    """
    edges = candidate_thresholds(df.where(train), numeric, bins)
    places = [f"_b{i}" for i in range(len(nominal) + len(numeric))]
    columns = [F.col(f).cast("int") for f in nominal] + [bin_of(f, e) for f, e in zip(numeric, edges)]
    placed = df.withColumns(dict(zip(places, columns)))
    counts = placed.groupBy(*places).agg(*[F.count_if(train & (F.col(label) == c)).alias(f"_n{c}") for c in (0, 1)])

    def grow(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(places)
        shares = leaf_shares(cells[places].to_numpy(), cells[["_n0", "_n1"]].to_numpy(), range(len(nominal)), [seed, int(cells["_tree"].iloc[0])], most_depth)
        return cells[places].assign(share=shares)

    every = counts.withColumn("_tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
    grown = every.repartition(trees, "_tree").groupBy("_tree").applyInPandas(grow, ", ".join(f"{p} int" for p in places) + ", share double")
    scores = grown.groupBy(*places).agg(F.avg((F.col("share") > 0.5).cast("double")).alias("vote_share"), F.avg("share").alias("probability"))
    return placed.join(scores, places).drop(*places)
