"""Penalty paths, singular directions, nearest neighbours and monthly models against small plain versions."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from tablelearn.models.kernel_svr import SMOOTHING, fit_kernel_svr
from tablelearn.models.logistic import ModelSpec, fit_logistic_batch, held_out_margins, row_sets
from tablelearn.models.neighbours import CELL_POINTS, Cells, nearest_neighbours
from tablelearn.plans import backtest, logit
from tablelearn.plans.passengers import CORE_FEATURES, complete_core
from tests.test_models import made_up_rows


def descend(x: np.ndarray, y: np.ndarray, l1: float) -> np.ndarray:
    """L1-penalised logistic coefficients by many small proximal steps."""
    x = np.column_stack([np.ones(len(x)), x])
    w, step = np.zeros(x.shape[1]), 4 * len(x) / np.linalg.norm(x, 2) ** 2
    for _ in range(20_000):
        w = w - step * x.T @ (1 / (1 + np.exp(-x @ w)) - y) / len(y)
        w[1:] = np.sign(w[1:]) * np.maximum(np.abs(w[1:]) - step * l1, 0)
    return w


def test_l1_fits_match_proximal_descent(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "id int, a double, b double, y int")
    x, y = np.array([r[1:3] for r in rows]), np.array([r[3] for r in rows])
    penalties = [0.001, 0.05, 0.12, 1.0]
    fits = fit_logistic_batch(df, "y", ["a", "b"], [ModelSpec(F.lit(True), l1=p) for p in penalties])
    for fit, penalty in zip(fits, penalties):
        assert fit.converged and np.allclose(fit.coef, descend(x, y, penalty), atol=1e-5)
    assert fits[-1].coef[1:].tolist() == [0, 0] and 0 not in fits[0].coef


def test_lasso_path_obeys_its_laws(spark, root):
    path = logit.lasso_path_job(spark, os.path.join(root, "sf0.001")).toPandas()
    assert len(path) == 17 * 7 and path[path.chosen].k.nunique() == 1
    assert (path[(path["lambda"] > 0.5) & (path.term != "intercept")].coefficient == 0).all()
    assert path.loc[path.chosen, "cv_loss"].iloc[0] == path.cv_loss.min()


def test_singular_directions_match_numpy(spark, root):
    source = os.path.join(root, "sf0.001")
    core = complete_core(spark, source).where("split = 'train'").select(*[F.col(f).cast("double").alias(f) for f in CORE_FEATURES])
    values, vectors = logit.singular_directions(core, CORE_FEATURES)
    _, expected, directions = np.linalg.svd(core.toPandas().to_numpy(), full_matrices=False)
    assert np.allclose(values, expected, rtol=1e-6) and np.allclose(np.abs(np.sum(vectors * directions, axis=1)), 1, atol=1e-6)
    scored = logit.svd_logit_job(spark, source).toPandas()
    assert scored.passenger_id.is_unique and ((scored.probability > 0.5) == scored.prediction).all()


def test_cells_stay_small_however_many_points_there_are():
    # Made-up points: two classes, and fares of which most are low.
    rng = np.random.default_rng(3)
    points = np.column_stack([rng.integers(0, 2, 200_000), rng.normal(size=200_000), rng.exponential(size=200_000) ** 3])
    cells = Cells(points[::25], 8)
    sizes = np.bincount(cells.of(points))
    assert (sizes[256:512] > 0).all() and sizes.max() < 4 * CELL_POINTS


def test_neighbours_with_ties_match_all_distances(spark):
    rng = np.random.default_rng(5)
    points = [(float(a), float(b), 1.0, int(c)) for a, b, c in zip(rng.integers(0, 40, 3000), rng.integers(0, 40, 3000), rng.integers(0, 2, 3000))]
    asked = [(float(a), float(b), 1.0) for a, b in rng.integers(-5, 50, (200, 2))]
    train = spark.createDataFrame(points, "a double, b double, flat double, y int")
    found = {tuple(r)[:2]: tuple(r)[3:] for r in nearest_neighbours(
        train, spark.createDataFrame(asked, "a double, b double, flat double"), {"a": (0, 2.0), "b": (0, 3.0), "flat": (1, 0.0)}, "y", 7).collect()}
    table = np.array(points)
    for a, b, _ in asked:
        away = np.hypot((table[:, 0] - a) / 2, (table[:, 1] - b) / 3)
        last = np.sort(away)[6]
        distance, n, positives = found[a, b]
        assert abs(distance - last) < 1e-9 and (n, positives) == (np.sum(away <= last + 1e-9), table[away <= last + 1e-9, 3].sum())
    few = nearest_neighbours(train.limit(3), train.limit(1), {"a": (0, 1.0)}, "y", 7).first()
    assert few.distance is None and few.neighbours == 3
    assert nearest_neighbours(train.where("false"), train, {"a": (0, 1.0)}, "y", 7).count() == 0


def test_later_records_leave_earlier_models_alone(spark, root, tmp_path):
    manifest = spark.read.parquet(os.path.join(root, "sf0.001", "manifest.parquet"))
    cut = dt.datetime(2026, 3, 1)
    # Made-up corrections, received from March on: every passenger's label is turned round.
    later = manifest.where("survived is not null").withColumns({"survived": 1 - F.col("survived"), "recorded_at": F.greatest(F.col("recorded_at"), F.lit(cut))})
    manifest.unionByName(later.withColumn("recorded_at", F.col("recorded_at") + F.expr("interval 1 hour"))).write.parquet(str(tmp_path / "manifest.parquet"))
    first = {r.month: r for r in backtest.monthly_backtest(spark, os.path.join(root, "sf0.001")).collect()}
    second = {r.month: r for r in backtest.monthly_backtest(spark, str(tmp_path)).collect()}
    for month in (m for m in first if m <= cut.date()):
        a, b = first[month], second[month]
        # The same models give the same predictions, which now count the other way.
        assert a.n_train == b.n_train and (a.tp, a.tn, a.fp, a.fn) == (b.fp, b.fn, b.tp, b.tn)
    assert any(first[m].tp != second[m].fp for m in first if m > cut.date())


def test_models_on_the_same_rows_share_a_flag_and_score_held_out_rows_by_fold(spark):
    df = spark.range(200).selectExpr("id", "cast(id % 7 as double) as a", "cast(id % 2 as int) as fold", "cast(id % 5 > 1 as int) as y")
    others = [F.col("fold") != fold for fold in (0, 1)]
    specs = [ModelSpec(rows, l2, [3.0 + fold], [2.0]) for fold, rows in enumerate(others) for l2 in (0.1, 1.0)]
    assert [len(row_sets(specs)[0]), *row_sets(specs)[1]] == [2, 0, 0, 1, 1]
    fits = fit_logistic_batch(df, "y", ["a"], specs)
    for row in held_out_margins(df, ["a"], "fold", [fits[:2], fits[2:]]).collect():
        fit = fits[2 * row["fold"] + row["setting"]]
        assert abs(row["margin"] - (fit.coef[0] + fit.coef[1] * (row["a"] - fit.center[0]) / 2.0)) < 1e-12


def test_kernel_regression_ends_at_the_least_loss(spark):
    df = spark.range(300).selectExpr("cast(id % 17 as double) as a", "cast(id % 17 > 8 and id % 10 > 0 as int) as y")
    model = fit_kernel_svr(df, "y", ["a"], gamma=0.5, n_components=6)
    rows, d = df.toPandas(), SMOOTHING[-1]
    inputs = np.hstack([np.ones((len(rows), 1)), model.features(rows[["a"]].to_numpy())])

    def loss(coef):
        over = np.maximum(np.abs(rows["y"] - inputs @ coef) - 0.1, 0.0)
        return 0.5 * np.sum(coef[1:] ** 2) + np.where(over < d, over ** 2 / (2 * d), over - d / 2).sum()

    assert all(loss(model.coef) <= loss(model.coef + step) for unit in np.eye(7) for step in (0.05 * unit, -0.05 * unit))
