"""Logistic regression by Newton's method, many models in one pass.

Each Newton step is one aggregation over the data: every row contributes its
gradient and Hessian terms to each model it belongs to, grouped by model.  Tasks
add up their rows in blocks, for all models at once, as products of matrices.
Cross-validation folds, penalty grids and jackknife replicates are fitted
together this way, so k folds times m penalties cost the same number of
passes as a single fit.  Only the gradients and Hessians (a few numbers per
model) reach the driver, where the small linear systems are solved.

Objective per model: mean log loss + (l2 / 2) * ||feature coefficients||^2
+ l1 * sum |feature coefficients|; the intercept is never penalised.  Without
penalties this is maximum likelihood.  With ``l1`` each step minimises the
penalised quadratic by coordinate descent on the same sums, so coefficients
become exactly 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.session import checkpoint_dir


@dataclass
class ModelSpec:
    """One model of a batch: which rows it fits, its penalty and feature scaling."""

    include: Column
    l2: float = 0.0
    center: Sequence[float] | None = None
    scale: Sequence[float] | None = None
    l1: float = 0.0


@dataclass
class LogisticFit:
    coef: np.ndarray  # intercept first when fitted with one
    intercept: bool
    n: int
    loglik: float
    fisher: np.ndarray  # sum-form information matrix at the estimate
    iterations: int
    converged: bool
    center: np.ndarray | None = None
    scale: np.ndarray | None = None
    settings: dict = field(default_factory=dict)  # penalty, iteration limit and tolerance it was fitted with

    def standard_errors(self) -> np.ndarray:
        return np.sqrt(np.diag(np.linalg.inv(self.fisher)))

    def deviance(self) -> float:
        return -2.0 * self.loglik

    def margin(self, features: Sequence[str]) -> Column:
        """Linear predictor on raw feature columns."""
        return linear_predictor(features, self.coef, self.intercept, self.center, self.scale)

    def probability(self, features: Sequence[str]) -> Column:
        return 1.0 / (1.0 + F.exp(-self.margin(features)))


def linear_predictor(features: Sequence[str], coef, intercept: bool, center=None, scale=None) -> Column:
    coef = [float(c) for c in coef]
    eta = F.lit(coef[0]) if intercept else F.lit(0.0)
    ws = coef[1:] if intercept else coef
    for j, (f, w) in enumerate(zip(features, ws)):
        x = F.col(f).cast("double")
        if center is not None:
            x = (x - F.lit(float(center[j]))) / F.lit(float(scale[j]))
        eta = eta + F.lit(w) * x
    return eta


def held_out_margins(df: DataFrame, features: Sequence[str], fold: str, fits: Sequence[Sequence[LogisticFit]]) -> DataFrame:
    """Each row once per setting, with its place ``setting`` and the ``margin`` from the model that did not see the row's fold.

    ``fits`` has one list per fold 0, 1, ..., with one model per setting.  The models are
    looked up as data, so the work per row does not grow with the number of folds.
    """
    def on_raw(fit: LogisticFit) -> list[float]:
        weights = fit.coef[1:] if fit.intercept else fit.coef
        weights = weights if fit.scale is None else weights / fit.scale
        start = fit.coef[0] if fit.intercept else 0.0
        return [float(start if fit.center is None else start - weights @ fit.center), *map(float, weights)]

    models = F.element_at(F.lit([[on_raw(fit) for fit in row] for row in fits]), F.col(fold) + 1)
    terms = [F.col("_w")[0], *[F.col("_w")[j] * F.col(f) for j, f in enumerate(features, 1)]]
    return df.select("*", F.posexplode(models).alias("setting", "_w")).withColumn("margin", sum(terms[1:], terms[0])).drop("_w")


def checkpoint_once(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df`` into the session's shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def lasso_step(weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray) -> np.ndarray:
    """Change (to subtract) that minimises the quadratic model plus ``l1 * |weights|``, by coordinate descent."""
    pull, new = hessian @ weights - gradient, weights.copy()
    for _ in range(10_000):
        before = new.copy()
        for j in range(len(new)):
            rest = pull[j] - hessian[j] @ new + hessian[j, j] * new[j]
            new[j] = math.copysign(max(abs(rest) - l1[j], 0.0), rest) / hessian[j, j]
        if np.max(np.abs(new - before)) < 1e-13:
            break
    return weights - new


# Rows of a block; with hundreds of models its margins still fit a processor's cache.
BLOCK = 1024


def row_sets(models: Sequence[ModelSpec]) -> tuple[list[Column], np.ndarray]:
    """The different ``include`` columns of the models, and which one each model has.

    Models that share one column object share its flag in the data.
    """
    found = {id(m.include): m.include for m in models}
    places = {key: i for i, key in enumerate(found)}
    return list(found.values()), np.array([places[id(m.include)] for m in models])


def _row_terms(loss: str, eta: np.ndarray, y: np.ndarray, smoothing: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(loss, first derivative, second derivative) of each row's loss in the margins eta."""
    if loss == "logistic":
        tail = np.exp(-np.abs(eta))
        prob = np.where(eta > 0, 1.0, tail) / (1.0 + tail)
        return np.maximum(eta, 0.0) + np.log1p(tail) - y * eta, prob - y, prob * (1.0 - prob)
    # smoothed hinge on z = s * eta with s = 2y - 1: quadratic within ``smoothing`` below 1
    sign = y * 2.0 - 1.0
    short = np.maximum(1.0 - sign * eta, 0.0)
    curved = short < smoothing
    value = np.where(curved, short * short / (2 * smoothing), short - smoothing / 2)
    return value, -np.minimum(short / smoothing, 1.0) * sign, (curved & (short > 0)) / smoothing


def fit_logistic_batch(df: DataFrame, label: str, features: Sequence[str], models: Sequence[ModelSpec],
                       intercept: bool = True, max_iter: int = 100, tol: float = 1e-10,
                       loss: str = "logistic", smoothing: float = 1.0, init=None,
                       checkpoint: bool = True) -> list[LogisticFit]:
    """Fit every model of ``models`` on its rows of ``df``; returns one fit per spec.

    ``loss`` is ``"logistic"`` or ``"hinge"`` (a hinge smoothed quadratically
    over a band of width ``smoothing`` below margin 1).  ``df`` should be
    cached by the caller when it is expensive to recompute; each iteration
    reads it once.
    """
    features = list(features)
    p = len(features) + (1 if intercept else 0)
    k = len(models)
    sets, chosen = row_sets(models)
    base = df.select(F.col(label).cast("double").alias("_y"),
                     *[F.col(f).cast("double").alias(f"_x{j}") for j, f in enumerate(features)],
                     *[F.coalesce(c, F.lit(False)).alias(f"_in{i}") for i, c in enumerate(sets)])
    # the optimiser reads these few columns many times: write them once and cut the lineage
    if checkpoint:
        base = checkpoint_once(base).persist()

    centers = [list(m.center) if m.center is not None else [0.0] * len(features) for m in models]
    scales = [list(m.scale) if m.scale is not None else [1.0] * len(features) for m in models]
    l2, l1 = (np.array(v, dtype=float) for v in zip(*((m.l2, m.l1) for m in models)))
    pen = np.ones(p)
    if intercept:
        pen[0] = 0.0
    # keeps the Newton system solvable when no row lies in the hinge's curved band
    floor = 1e-10 if loss != "logistic" else 0.0

    # Rows hold a 1 and the features as the first model scales them; what each model sees is a linear map of these.
    shift, unit = np.array(centers[0]), np.array(scales[0])
    maps = np.zeros((k, p, len(features) + 1))
    if intercept:
        maps[:, 0, 0] = 1.0
    for own, center, scale in zip(maps[:, p - len(features):], centers, scales):
        own[:, 0] = (shift - np.array(center)) / np.array(scale)
        own[:, 1:] = np.diag(unit / np.array(scale))
    upper = np.triu_indices(len(features) + 1)
    sums = ["ll", *[f"g{j}" for j in range(len(features) + 1)], *[f"h{a}_{b}" for a, b in zip(*upper)]]
    schema = "_m int, n long, " + ", ".join(f"{c} double" for c in sums)

    def summed(ids: list[int], weights: np.ndarray):
        """Rows, log likelihood, gradient and Hessian of the models ``ids`` on the scaled rows, one row per model and task."""
        into, member = np.einsum("ij,ijk->ik", weights[ids], maps[ids]).T, chosen[ids]

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n, totals = np.zeros(len(ids), np.int64), np.zeros((len(ids), len(sums)))
            for batch in batches:
                y, *xs = (c.to_numpy(zero_copy_only=False) for c in batch.columns[:1 + len(features)])
                scaled = [(x - c) / u for x, c, u in zip(xs, shift, unit)]
                rows = np.column_stack([np.ones(len(y)), *scaled])
                inside = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1 + len(features):]])
                n += inside.sum(axis=0)[member]
                # rows that miss a value count but add nothing
                known = ~np.isnan(rows).any(axis=1) & ~np.isnan(y)
                y, rows, inside = y[known, None], rows[known], inside[known]
                for at in range(0, len(rows), BLOCK):
                    x, within = rows[at:at + BLOCK], inside[at:at + BLOCK, member]
                    value, slope, bend = (t * within for t in _row_terms(loss, x @ into, y[at:at + BLOCK], smoothing))
                    totals += np.column_stack([-value.sum(axis=0), slope.T @ x, bend.T @ (x[:, upper[0]] * x[:, upper[1]])])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), pa.array(n), *map(pa.array, totals.T)], names=["_m", "n", *sums])

        return base.mapInArrow(add, schema).groupBy("_m").agg(*[F.sum(c).alias(c) for c in ["n", *sums]])

    w_acc = np.zeros((k, p)) if init is None else np.array(init, dtype=float)
    w_cur = w_acc.copy()
    obj_acc = np.full(k, np.inf)
    grad_acc = np.zeros((k, p))
    hess_acc = np.zeros((k, p, p))
    # Levenberg-Marquardt damping: grows after a rejected step, shrinks after an accepted one
    damping = np.full(k, 1e-12 if loss == "logistic" else 1e-6)
    active = np.ones(k, dtype=bool)
    iters = np.zeros(k, dtype=int)
    converged = np.zeros(k, dtype=bool)
    last = {}

    for _ in range(max_iter * 3):
        if not active.any():
            break
        ids = [int(i) for i in np.flatnonzero(active)]
        res = {r["_m"]: r for r in summed(ids, w_cur).collect()}
        for i in ids:
            r = res.get(i)
            if r is None or r["n"] == 0:
                active[i] = False
                continue
            n = r["n"]
            iters[i] += 1
            obj = -r["ll"] / n + 0.5 * l2[i] * float(np.sum(pen * w_cur[i] ** 2)) + l1[i] * float(np.sum(pen * np.abs(w_cur[i])))
            accepted = obj <= obj_acc[i] + 1e-13 * max(1.0, abs(obj))
            if accepted:
                H = np.zeros((len(features) + 1, len(features) + 1))
                for a, b in zip(*upper):
                    H[a, b] = H[b, a] = r[f"h{a}_{b}"]
                H = maps[i] @ H @ maps[i].T
                w_acc[i] = w_cur[i].copy()
                obj_acc[i] = obj
                grad_acc[i] = maps[i] @ np.array([r[f"g{j}"] for j in range(len(features) + 1)]) / n + l2[i] * pen * w_acc[i]
                hess_acc[i] = H / n + l2[i] * np.diag(pen)
                last[i] = (n, r["ll"], H)
                damping[i] = max(damping[i] / 10.0, 1e-12)
            else:
                damping[i] *= 10.0
            system = hess_acc[i] + (damping[i] + floor) * np.eye(p)
            try:
                if l1[i]:
                    delta = lasso_step(w_acc[i], grad_acc[i], system, l1[i] * pen)
                else:
                    delta = np.linalg.solve(system, grad_acc[i])
            except np.linalg.LinAlgError:
                delta = np.linalg.lstsq(system, grad_acc[i], rcond=None)[0]
            if np.max(np.abs(delta)) < tol * (1.0 + np.max(np.abs(w_acc[i]))):
                # the next step changes nothing that matters: take it and stop
                w_acc[i] = w_acc[i] - delta
                converged[i] = True
                active[i] = False
                continue
            if iters[i] >= max_iter:
                active[i] = False
                continue
            w_cur[i] = w_acc[i] - delta

    if checkpoint:
        base.unpersist()
    fits = []
    for i, spec in enumerate(models):
        n, ll, H = last.get(i, (0, float("nan"), np.full((p, p), np.nan)))
        fits.append(LogisticFit(
            coef=w_acc[i].copy(), intercept=intercept, n=int(n), loglik=float(ll), fisher=H,
            iterations=int(iters[i]), converged=bool(converged[i]),
            center=np.array(spec.center) if spec.center is not None else None,
            scale=np.array(spec.scale) if spec.scale is not None else None,
            settings={"penalty": spec.l2, "iterations": max_iter, "tolerance": tol}))
    return fits


# Smoothing schedule of the hinge loss; the last band is narrow enough that
# the solution is the hinge-loss optimum to within the solver's tolerance.
HINGE_SMOOTHING = (2.0, 0.2, 0.02, 0.002)
# Rows on which the solver looks for its starting point.
START_ROWS = 200_000


def fit_hinge_batch(df: DataFrame, label: str, features: Sequence[str], models: Sequence[ModelSpec],
                    intercept: bool = True, max_iter: int = 100, tol: float = 1e-8) -> list[LogisticFit]:
    """Linear SVMs: mean hinge loss + (l2 / 2) ||w||^2, many models per pass.

    Solved by Newton's method on a quadratically smoothed hinge whose band
    shrinks in steps, each stage starting from the previous solution.  Of a large
    table only a sample takes all steps; the last one, which alone decides the
    result, then starts from the sample's solution and sees every row.  Raises
    ``RuntimeError`` if a model has not converged after ``max_iter`` steps of the last stage.
    """
    features = list(features)
    sets, chosen = row_sets(models)
    narrow = checkpoint_once(df.select(
        F.col(label).alias("_label"), *[F.col(f).alias(f"_f{j}") for j, f in enumerate(features)],
        *[c.alias(f"_inc{i}") for i, c in enumerate(sets)])).persist()
    included = [F.col(f"_inc{i}") for i in range(len(sets))]
    specs = [ModelSpec(included[i], m.l2, m.center, m.scale) for i, m in zip(chosen, models)]
    names = [f"_f{j}" for j in range(len(features))]
    rows = narrow.count()
    stages = [(narrow, d) for d in HINGE_SMOOTHING]
    if rows > 2 * START_ROWS:
        start = checkpoint_once(narrow.sample(START_ROWS / rows, seed=1)).persist()
        stages = [(start, d) for d in HINGE_SMOOTHING] + stages[-1:]
    fits = None
    for data, d in stages:
        init = None if fits is None else [f.coef for f in fits]
        fits = fit_logistic_batch(data, "_label", names, specs, intercept=intercept, max_iter=max_iter,
                                  tol=tol, loss="hinge", smoothing=d, init=init, checkpoint=False)
        if data is not stages[-1][0] and d == HINGE_SMOOTHING[-1]:
            data.unpersist()
    narrow.unpersist()
    if not all(f.converged for f in fits):
        raise RuntimeError(f"a linear SVM did not converge in {max_iter} steps")
    return fits


def fit_logistic(df: DataFrame, label: str, features: Sequence[str], l2: float = 0.0, intercept: bool = True,
                 center=None, scale=None, max_iter: int = 100) -> LogisticFit:
    """Fit one logistic model on all rows of ``df``.

    Raises ``RuntimeError`` if it has not converged after ``max_iter`` steps.
    """
    fit = fit_logistic_batch(df, label, features, [ModelSpec(F.lit(True), l2, center, scale)],
                             intercept=intercept, max_iter=max_iter)[0]
    if fit.n and not fit.converged:
        raise RuntimeError(f"the logistic model did not converge in {max_iter} steps")
    return fit


def null_deviance(df: DataFrame, label: str) -> float:
    """Deviance of the intercept-only model (closed form from the label mean)."""
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("double")).alias("s")).first()
    n, s = r["n"], r["s"] or 0.0
    if n == 0 or s in (0, n):
        return 0.0
    q = s / n
    return -2.0 * (s * math.log(q) + (n - s) * math.log(1.0 - q))
