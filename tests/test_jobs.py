"""Model jobs on the smallest tables: who is scored, how well, and which reports are written."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.functions.hashing import key_hash
from tablelearn.models import logistic
from tablelearn.models.logistic import ModelSpec, fit_hinge_batch
from tablelearn.plans import ingest, logit, passengers, trees
from tablelearn.streaming.jobs import stream_curate_manifest


def test_complexity_table_lists_every_level(spark, root):
    table = trees.cv_complexity_table(spark, os.path.join(root, "sf0.001")).toPandas()
    assert table.cp.is_monotonic_increasing and table.cp[0] == 0 and table.nsplit.is_monotonic_decreasing
    assert table.nsplit.iloc[-1] == 0 and table.rel_error.iloc[-1] == 1 and abs(table.xerror.iloc[-1] - 1) < 0.05


def test_linear_svm_reaches_the_least_hinge_loss(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 2))
    y = (x[:, 0] + 0.5 * x[:, 1] + rng.normal(size=400) > 0).astype(int)
    rows = spark.createDataFrame([(int(b), *map(float, a)) for a, b in zip(x, y)], "y int, a double, b double")
    fit = fit_hinge_batch(rows, "y", ["a", "b"], [ModelSpec(F.lit(True), 0.05)])[0]

    def loss(w):
        return np.maximum(0, 1 - (2 * y - 1) * (w[0] + x @ w[1:])).mean() + 0.025 * (w[1:] ** 2).sum()

    assert all(loss(fit.coef) <= loss(fit.coef + step) + 2e-3 for scale in (0.01, 0.1, 1) for step in rng.normal(0, scale, (200, 3)))


def test_a_sampled_start_leads_to_the_same_linear_svm(spark, monkeypatch):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(6000, 2))
    y = (x[:, 0] - x[:, 1] + rng.normal(size=6000) > 0).astype(int)
    rows = spark.createDataFrame([(int(b), *map(float, a)) for a, b in zip(x, y)], "y int, a double, b double")
    whole = fit_hinge_batch(rows, "y", ["a", "b"], [ModelSpec(F.lit(True), 0.05)])[0]
    monkeypatch.setattr(logistic, "START_ROWS", 1000)
    started = fit_hinge_batch(rows, "y", ["a", "b"], [ModelSpec(F.lit(True), 0.05)])[0]
    assert started.n == 6000 and np.allclose(started.coef, whole.coef, atol=1e-6)


def test_core_table_from_uploaded_lines(spark, tmp_path):
    # Made-up upload lines.
    lines = [ingest.MANIFEST_HEADER.upper(), "", '1,0,3,"Doe, A",Male ,22,1,0,T,7.25,,S\r', ',1,1,B,female,38,1,0,T,71.3,C85,C',
             '3,1,1,B,female,,1,0,T,71.3,C85,C', '4,1,1,B,female,38,1,0,T,"7,25",,C', "5,1,x,B,female,38,1,0,T,7,,C", "6,1", '7,1,1,"B,f,3,1,0,T,7,,C']
    spark.createDataFrame([(i, "f", i, t) for i, t in enumerate(lines)], "line_id long, file_name string, line_no int, line string") \
        .write.parquet(str(tmp_path / "manifest_lines.parquet"))
    core = ingest.core_from_uploads(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted(map(tuple, core.collect())) == [(2, 1, 0, 3, 1, 22.0, 7.25), (3, None, 1, 1, 0, 38.0, 71.3)]
    counts = {r["status"]: r["count"] for r in spark.read.parquet(str(tmp_path / "out" / "counts")).collect()}
    assert counts == {"skipped": 2, "malformed": 4, "incomplete": 1, "kept": 2}


def test_stream_reads_a_folder_and_goes_on(spark, root, tmp_path):
    manifest = spark.read.parquet(os.path.join(root, "sf0.001", "manifest.parquet"))
    for part in (0, 1):
        manifest.where(F.col("passenger_id") % 2 == part).repartition(2).write.mode("append").parquet(str(tmp_path / "manifest.parquet"))
        found = stream_curate_manifest(spark, str(tmp_path), str(tmp_path / "out")).count()
        assert found == manifest.where(F.col("passenger_id") % 2 <= part).select("passenger_id").distinct().count()


def test_coefficients_and_jackknife_match_numpy(spark, root):
    source = os.path.join(root, "sf0.001")
    train = passengers.complete_core(spark, source).where("split = 'train'").withColumn(
        "part", key_hash("jk", "passenger_id") % logit.JACKKNIFE_GROUPS).toPandas()

    def newton(rows):
        x, y = np.column_stack([np.ones(len(rows)), rows[logit.GLM_FEATURES].astype(float)]), rows.survived.to_numpy()
        w = np.zeros(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ w))
            hessian = (x.T * (p * (1 - p))) @ x
            w = w + np.linalg.solve(hessian, x.T @ (y - p))
        return w, np.sqrt(np.diag(np.linalg.inv(hessian)))

    estimate, error = newton(train)
    table = logit.glm_coefficients(spark, source).toPandas()
    assert np.allclose(table.estimate, estimate, rtol=1e-5, atol=1e-7) and np.allclose(table.std_error, error, rtol=1e-4)
    g = logit.JACKKNIFE_GROUPS
    parts = np.array([newton(train[train.part != i])[0] for i in range(g)])
    table = logit.logit_jackknife(spark, source).toPandas()
    assert np.allclose(table.bias, (g - 1) * (parts.mean(axis=0) - estimate), rtol=1e-3, atol=1e-5)
    assert np.allclose(table.std_error, np.sqrt((g - 1) * parts.var(axis=0)), rtol=1e-3, atol=1e-6)


def test_shuffling_the_strongest_feature_costs_most(spark, root):
    table = trees.forest_importance(spark, os.path.join(root, "sf0.001")).toPandas().set_index("feature")
    assert abs(table.impurity.sum() - 1) < 1e-9 and table.permutation.idxmax() == table.impurity.idxmax() == "male"
