"""What leaving out single rows does to a logistic model's coefficients.

Refitting without each row in turn would cost one fit per row.  Around the full
fit, the score equations without a row are known to second order from two sums
over all rows: the information matrix and the cube of third derivatives.  Each
row then solves its own small system, in which its leverage counts in full.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.models.logistic import LogisticFit

ROUNDS = 25


def _design(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The intercept's ones and the features of a batch that begins with them."""
    return np.column_stack([np.ones(batch.num_rows), *[batch.column(i).to_numpy() for i in range(width - 1)]])


def third_derivatives(rows: DataFrame, fit: LogisticFit) -> np.ndarray:
    """Sum over rows of p (1 - p) (1 - 2 p) times all products of three features."""
    width = len(fit.coef)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width, width))
        for batch in batches:
            x = _design(batch, width)
            p = 1 / (1 + np.exp(-x @ fit.coef))
            total += np.einsum("n,na,nb,nc->abc", p * (1 - p) * (1 - 2 * p), x, x, x, optimize=True)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

    cube = np.zeros(width ** 3)
    for row in rows.mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect():
        cube[row["place"]] = row["value"]
    return cube.reshape(width, width, width)


def coefficient_shifts(df: DataFrame, key: str, label: str, features: Sequence[str], fit: LogisticFit) -> DataFrame:
    """Estimate on all rows minus estimate without the row: ``key`` and ``shifts``, intercept first.

    ``fit`` must be the unpenalised fit with intercept on ``df`` and raw features.
    """
    width, names = len(fit.coef), [f"x{i}" for i in range(len(features))]
    rows = df.select(*[F.col(f).cast("double").alias(n) for f, n in zip(features, names)], F.col(label).cast("double").alias("y"), F.col(key))
    inverse, cube = np.linalg.inv(fit.fisher), third_derivatives(rows.drop(key), fit)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = _design(batch, width), batch.column(width - 1).to_numpy()
            eta, reach = x @ fit.coef, np.einsum("na,ab,nb->n", x, inverse, x)
            shift = np.zeros_like(x)
            for _ in range(ROUNDS):
                # Newton's step for the row's own residual, which moves with the shift.
                p = 1 / (1 + np.exp(-(eta - np.einsum("na,na->n", x, shift))))
                bent = 0.5 * np.einsum("abc,nb,nc->na", cube, shift, shift, optimize=True)
                wanted = (x * (y - p)[:, None] + bent) @ inverse
                step = wanted - shift
                slope = p * (1 - p)
                along = np.einsum("na,na->n", x, step) * slope / np.maximum(1 - slope * reach, 1e-3)
                shift = shift + step + (x @ inverse) * along[:, None]
            edges = np.arange(0, x.size + 1, width, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(width), pa.ListArray.from_arrays(pa.array(edges), pa.array(shift.ravel()))],
                                             names=[key, "shifts"])

    return rows.mapInArrow(solve, df.select(key, F.array(F.lit(0.0)).alias("shifts")).schema)
