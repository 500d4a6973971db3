"""Radial-kernel epsilon support-vector regression with random Fourier features.

The Gaussian kernel exp(-gamma ||x - x'||^2) is approximated by
z(x) = sqrt(2 / D) cos(W x + b) with W ~ N(0, 2 gamma) and b ~ U(0, 2 pi)
(Rahimi and Recht, 2007), which turns the kernel machine into a linear one in
D features.  The primal objective

    1/2 ||w||^2 + C * sum_i max(0, |y_i - w.z_i - b| - epsilon)

is minimised by damped Newton steps on a quadratically smoothed version of the
epsilon-insensitive loss whose band shrinks in stages.  Each step needs the
gradient and the D x D Hessian summed over rows: every partition computes its
partial sums with NumPy and Spark adds them up by position, so only one
model-sized vector per partition crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.models.logistic import checkpoint_once

SMOOTHING = (1.0, 0.1, 0.01)


@dataclass
class KernelSVR:
    W: np.ndarray
    b: np.ndarray
    coef: np.ndarray  # intercept first
    center: np.ndarray
    scale: np.ndarray

    def features(self, X: np.ndarray) -> np.ndarray:
        Z = (X - self.center) / self.scale
        return np.sqrt(2.0 / len(self.b)) * np.cos(Z @ self.W.T + self.b)

    def predict_frame(self, df: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
        """``keep`` columns plus ``value``, computed per Arrow batch."""
        model, feats, keep = self, list(features), list(keep)
        schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in df.select(*keep).schema.fields]
                           + ["value double"])

        def score(batches):
            for pdf in batches:
                Z = model.features(pdf[feats].to_numpy(dtype=float))
                out = pdf[keep].copy()
                out["value"] = model.coef[0] + Z @ model.coef[1:]
                yield out

        return df.select(*keep, *[c for c in feats if c not in keep]).mapInPandas(score, schema)


def _partial_sums(df: DataFrame, fn, size: int) -> np.ndarray:
    """Sum of ``fn(pandas batch) -> vector`` over all rows, added up by position."""
    def per_partition(batches):
        acc = np.zeros(size)
        for pdf in batches:
            acc += fn(pdf)
        yield pd.DataFrame({"i": np.arange(size, dtype=np.int64), "v": acc})

    summed = df.mapInPandas(per_partition, "i long, v double").groupBy("i").agg(F.sum("v").alias("v"))
    out = np.zeros(size)
    for r in summed.collect():
        out[r["i"]] = r["v"]
    return out


def fit_kernel_svr(train: DataFrame, label: str, features: Sequence[str], gamma: float, cost: float = 1.0,
                   epsilon: float = 0.1, n_components: int = 200, seed: int = 43,
                   max_iter: int = 15) -> KernelSVR:
    features = list(features)
    stats = train.agg(*[F.avg(f).alias(f"m{j}") for j, f in enumerate(features)],
                      *[F.stddev_samp(f).alias(f"s{j}") for j, f in enumerate(features)]).first()
    center = np.array([stats[f"m{j}"] for j in range(len(features))], dtype=float)
    scale = np.array([stats[f"s{j}"] or 1.0 for j in range(len(features))], dtype=float)
    rng = np.random.default_rng(seed)
    W = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(n_components, len(features)))
    b = rng.uniform(0.0, 2.0 * np.pi, size=n_components)
    model = KernelSVR(W, b, np.zeros(n_components + 1), center, scale)
    data = checkpoint_once(train.select(F.col(label).cast("double").alias("_y"),
                                        *[F.col(f).cast("double").alias(f) for f in features]))
    p = n_components + 1
    pen = np.ones(p)
    pen[0] = 0.0

    def evaluate(coef: np.ndarray, d: float) -> tuple[float, np.ndarray, np.ndarray]:
        def fn(pdf):
            Z = model.features(pdf[features].to_numpy(dtype=float))
            Z1 = np.hstack([np.ones((len(Z), 1)), Z])
            r = pdf["_y"].to_numpy() - Z1 @ coef
            u = np.abs(r) - epsilon
            loss = np.where(u <= 0, 0.0, np.where(u < d, u * u / (2 * d), u - d / 2))
            d1 = np.where(u <= 0, 0.0, np.where(u < d, u / d, 1.0)) * -np.sign(r)
            g = Z1.T @ d1
            # only rows in the curved band bend the loss
            curved = Z1[(u > 0) & (u < d)]
            H = curved.T @ curved / d
            return np.concatenate([[loss.sum()], g, H.ravel()])

        v = _partial_sums(data, fn, 1 + p + p * p)
        obj = 0.5 * float(np.sum(pen * coef ** 2)) + cost * v[0]
        grad = pen * coef + cost * v[1:1 + p]
        hess = np.diag(pen) + cost * v[1 + p:].reshape(p, p)
        return obj, grad, hess

    coef = np.zeros(p)
    for d in SMOOTHING:
        obj, grad, hess = evaluate(coef, d)
        damping = 1e-6
        for _ in range(max_iter):
            delta = np.linalg.solve(hess + (damping + 1e-9) * np.eye(p), grad)
            if np.max(np.abs(delta)) < 1e-7 * (1.0 + np.max(np.abs(coef))):
                break
            cand = coef - delta
            c_obj, c_grad, c_hess = evaluate(cand, d)
            if c_obj <= obj:
                coef, obj, grad, hess = cand, c_obj, c_grad, c_hess
                damping = max(damping / 10.0, 1e-12)
            else:
                damping *= 10.0
    model.coef = coef
    return model
