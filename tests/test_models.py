"""Trainers against small NumPy versions of the same optimisation."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.models import logistic as L
from tablelearn.models import naive_bayes as NB
from tablelearn.models import svm as SV
from tablelearn.models.binned_forest import forest_scores


def made_up_rows(n=400, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        a, b = rng.gauss(0, 1), rng.choice([0, 1, 2])
        y = 1 if rng.random() < 1 / (1 + math.exp(-(0.8 * a - 0.6 * b + 0.3))) else 0
        rows.append((i, a, float(b), y))
    return rows


def numpy_logit(X, y, l2=0.0, intercept=True):
    X1 = np.column_stack([np.ones(len(X)), X]) if intercept else X
    w = np.zeros(X1.shape[1])
    pen = np.ones(X1.shape[1])
    if intercept:
        pen[0] = 0
    n = len(y)
    for _ in range(100):
        p = 1 / (1 + np.exp(-X1 @ w))
        g = X1.T @ (p - y) / n + l2 * pen * w
        H = (X1 * (p * (1 - p))[:, None]).T @ X1 / n + l2 * np.diag(pen)
        w -= np.linalg.solve(H, g)
    return w


def test_newton_fit_matches_numpy_and_batch_matches_single(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "id long, a double, b double, y int").cache()
    X = np.array([[r[1], r[2]] for r in rows])
    y = np.array([r[3] for r in rows], dtype=float)
    fit = L.fit_logistic(df, "y", ["a", "b"])
    assert np.allclose(fit.coef, numpy_logit(X, y), atol=1e-8)
    specs = [L.ModelSpec(F.lit(True)), L.ModelSpec(F.col("id") % 2 == 0, l2=0.1)]
    both = L.fit_logistic_batch(df, "y", ["a", "b"], specs)
    assert np.allclose(both[0].coef, fit.coef, atol=1e-8)
    even = np.array([r[0] % 2 == 0 for r in rows])
    assert np.allclose(both[1].coef, numpy_logit(X[even], y[even], l2=0.1), atol=1e-8)
    no_icpt = L.fit_logistic(df, "y", ["a", "b"], intercept=False)
    assert np.allclose(no_icpt.coef, numpy_logit(X, y, intercept=False), atol=1e-8)


def test_gaussian_nb_uses_sample_deviation(spark):
    rows = [(0, 1.0, 0), (1, 2.0, 0), (2, 4.0, 0), (3, 7.0, 1), (4, 9.0, 1)]
    df = spark.createDataFrame(rows, "id long, x double, y int")
    model = NB.fit_gaussian(df, "y", ["x"])
    prior0, mom0 = model.classes[0]
    assert prior0 == pytest.approx(0.6)
    assert mom0["x"][1] == pytest.approx(np.std([1.0, 2.0, 4.0], ddof=1))
    p = df.select(model.probability().alias("p")).toPandas()["p"]
    def dens(x, m, s):
        return math.exp(-0.5 * ((x - m) / s) ** 2) / s
    m1, s1 = 8.0, np.std([7.0, 9.0], ddof=1)
    m0, s0 = np.mean([1, 2, 4]), np.std([1.0, 2.0, 4.0], ddof=1)
    for x, got in zip([r[1] for r in rows], p):
        a, b = 0.4 * dens(x, m1, s1), 0.6 * dens(x, m0, s0)
        assert got == pytest.approx(a / (a + b), rel=1e-9)


def test_subgradient_svm_matches_recurrence(spark):
    rows = made_up_rows(200, 4)
    df = spark.createDataFrame(rows, "id long, a double, b double, y int")
    w = SV.fit_subgradient(df, "y", ["a", "b"], steps=25)
    X = np.array([[r[1], r[2]] for r in rows])
    ys = np.array([2 * r[3] - 1 for r in rows], dtype=float)
    v = np.zeros(2)
    for t in range(1, 26):
        a = 1 / math.sqrt(t)
        act = ys * (X @ v) < 1
        g = -(ys[act, None] * X[act]).sum(axis=0) / len(ys)
        v = v * (1 - 0.01 * a) - a * g
    assert np.allclose(w, v, atol=1e-10)


def test_forest_votes_follow_the_classes(spark):
    rows = [(i, i % 3, float(i % 40), int((i % 3 == 1) != (i % 40 > 19)), i % 5 > 0) for i in range(3000)]
    made = spark.createDataFrame(rows, "id long, kind int, x double, y int, seen boolean")
    scored = forest_scores(made, "y", ["x"], ["kind"], F.col("seen"), trees=20, most_depth=8, bins=8, seed=1)
    found = scored.where("not seen").toPandas()
    assert len(found) == 600 and ((found.vote_share > 0.5) == (found.y == 1)).mean() > 0.9
    assert np.allclose(found.vote_share * 20, (found.vote_share * 20).round())
    assert found.groupby(["kind", "x"]).probability.nunique().max() == 1
