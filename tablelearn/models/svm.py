"""Linear support-vector machines.

* ``fit_subgradient``: full-batch subgradient descent on the hinge loss with
  step 1/sqrt(t) and L2 shrinkage, the classic distributed SVM trainer.  Each
  step is one aggregation over the cached training rows; only the weight
  vector travels between the driver and the executors.
* ``fit_linear_svc``: Spark ML's ``LinearSVC`` (OWL-QN on the hinge loss) with
  a cost C translated to Spark's mean-loss penalty, regParam = 1 / (n C).
* ``fit_platt``: a sigmoid fitted to margins (Platt scaling) for probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LinearSVC
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.models.logistic import checkpoint_once, fit_logistic


def margin(features: Sequence[str], w, intercept: float = 0.0) -> Column:
    out = F.lit(float(intercept))
    for f, v in zip(features, w):
        out = out + F.lit(float(v)) * F.col(f).cast("double")
    return out


def fit_subgradient(train: DataFrame, label: str, features: Sequence[str], steps: int,
                    step_size: float = 1.0, reg: float = 0.01) -> np.ndarray:
    """w_{t} = w_{t-1} (1 - reg a_t) - a_t g_t with a_t = step_size / sqrt(t), where
    g_t is the mean over all training rows of -y x for rows with y (w.x) < 1.

    Labels 0/1 are used as y = 2 label - 1.  No intercept, no feature scaling.
    """
    features = list(features)
    data = checkpoint_once(train.select((F.col(label).cast("double") * 2 - 1).alias("_y"),
                                        *[F.col(f).cast("double").alias(f"_x{j}") for j, f in enumerate(features)])).persist()
    n = data.count()
    w = np.zeros(len(features))
    # built once; each step only parses the margin with the current weights
    active = F.col("_y") * F.col("_mw") < 1
    sums = [F.sum(F.when(active, -F.col("_y") * F.col(f"_x{j}")).otherwise(0.0)).alias(f"g{j}")
            for j in range(len(features))]
    for t in range(1, steps + 1):
        margin_sql = " + ".join(f"({float(v)!r}) * _x{j}" for j, v in enumerate(w)) or "0.0"
        row = data.withColumn("_mw", F.expr(margin_sql)).agg(*sums).first()
        g = np.array([row[f"g{j}"] or 0.0 for j in range(len(features))]) / max(n, 1)
        a = step_size / math.sqrt(t)
        w = w * (1.0 - reg * a) - a * g
    data.unpersist()
    return w


def reg_param_for_cost(cost: float, n: int) -> float:
    """Spark's penalty for a cost C: mean hinge loss + (1 / (n C)) / 2 * ||w||^2."""
    return 1.0 / (n * cost)


def fit_linear_svc(train: DataFrame, reg: float, features_col: str = "features", label: str = "survived",
                   max_iter: int = 100, tol: float = 1e-6):
    return LinearSVC(featuresCol=features_col, labelCol=label, regParam=reg, maxIter=max_iter, tol=tol,
                     standardization=True, fitIntercept=True).fit(train)


def fit_platt(scored: DataFrame, margin_col: str, target: str):
    """Sigmoid P(target = 1) = 1 / (1 + exp(-(a m + b))) fitted by maximum likelihood."""
    return fit_logistic(scored, target, [margin_col])
