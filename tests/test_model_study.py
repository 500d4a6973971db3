"""Stacked models and learning curves obey the laws that define them."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from tablelearn.plans.model_study import BASE_MODELS, CURVE_MODELS, learning_curve_job, stacked_models_job
from tablelearn.plans.passengers import complete_core


def test_stacked_score_is_one_logistic_function_of_the_base_scores(spark, root, tmp_path):
    source = os.path.join(root, "sf0.01")
    scored = stacked_models_job(spark, source, str(tmp_path)).toPandas()
    asked = complete_core(spark, source).where(F.col("split") == "test").select("passenger_id").toPandas()
    assert sorted(scored["passenger_id"]) == sorted(asked["passenger_id"])
    x = np.column_stack([np.ones(len(scored)), scored[BASE_MODELS]])
    odds = np.log(scored["probability"] / (1 - scored["probability"]))
    weights = np.linalg.lstsq(x, odds, rcond=None)[0]
    assert np.abs(x @ weights - odds).max() < 1e-8
    assert ((scored["probability"] > 0.5) == scored["prediction"]).all()
    report = spark.read.parquet(str(tmp_path / "report")).toPandas().set_index("model")
    assert set(report.index) == {*BASE_MODELS, "stacked"}
    assert report.loc["stacked", "auc"] >= report.loc[BASE_MODELS, "auc"].max() - 0.02
    assert abs(report.loc["stacked", "accuracy"] - (scored["prediction"] == scored["label"]).mean()) < 1e-12


def test_learning_curve_compares_all_families_on_the_same_rows(spark, root):
    curve = learning_curve_job(spark, os.path.join(root, "sf0.01")).toPandas()
    assert len(curve) == 20 and set(curve["model"]) == set(CURVE_MODELS)
    assert curve["n_test"].nunique() == 1
    by_share = curve.groupby("share")["n_train"].agg(["min", "max"])
    assert (by_share["min"] == by_share["max"]).all() and by_share["min"].is_monotonic_increasing
    assert (curve.loc[curve["share"] == 1, "auc"] >= 0.75).all()
