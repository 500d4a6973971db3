"""Metric operators on rows built here, against brute force and recorded values."""

from __future__ import annotations

import itertools
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablelearn.operators import metrics as M
from tablelearn.operators.running import deal_ranges, running_totals
from tablelearn.plans.run_reports import CUTOFFS, cutoff_errors

# Recorded matrices (TN, FP, FN, TP) with their accuracy and label AUC.
GOLDEN = [
    ((108, 16, 23, 54), 0.8059701492537313, 0.7861332216170925),
    ((101, 7, 32, 60), 0.805, 0.7936795491143317),
    ((92, 16, 29, 63), 0.775, 0.7683172302737521),
]


def expand(tn, fp, fn, tp):
    return [(0, 0.0)] * tn + [(0, 1.0)] * fp + [(1, 0.0)] * fn + [(1, 1.0)] * tp


@pytest.mark.parametrize("cells,acc,lauc", GOLDEN)
def test_golden_accuracy_and_label_auc(spark, cells, acc, lauc):
    df = spark.createDataFrame([(0, y, p, p) for y, p in expand(*cells)], "g int, label int, prediction double, score double")
    c = M.confusion_counts(df, ["g"])
    row = c.select(M.label_auc(c).alias("lauc"), ((F.col("tp") + F.col("tn")) / F.col("n")).alias("acc")).first()
    assert row["acc"] == pytest.approx(acc, rel=1e-12)
    assert row["lauc"] == pytest.approx(lauc, rel=1e-12)
    tc = M.threshold_counts(df, ["g"], score="score")
    assert M.roc_auc(tc, ["g"]).first()["auc"] == pytest.approx(lauc, rel=1e-12)


def test_golden_pr_area_both_starts(spark):
    df = spark.createDataFrame([(0, y, p) for y, p in expand(108, 16, 23, 54)], "g int, label int, score double")
    row = M.pr_auc(M.threshold_counts(df, ["g"], score="score"), ["g"]).first()
    assert row["pr_auc"] == pytest.approx(0.7134291437063293, rel=1e-12)
    assert row["pr_auc_one"] == pytest.approx(0.793577566711895, rel=1e-12)


def brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if not pos or not neg:
        return None
    total = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return total / (len(pos) * len(neg))


def test_roc_auc_matches_pair_counting_with_ties_and_missing_scores(spark):
    rng = random.Random(7)
    rows = []
    for g in range(4):
        for _ in range(rng.randint(1, 60)):
            s = rng.choice([None, float("nan"), round(rng.random(), 1), rng.random()])
            rows.append((g, rng.randint(0, 1) if g != 3 else 1, s))
    df = spark.createDataFrame(rows, "g int, label int, score double")
    got = {r["g"]: r["auc"] for r in M.roc_auc(M.threshold_counts(df, ["g"]), ["g"]).collect()}
    for g in range(4):
        valid = [(y, s) for gg, y, s in rows if gg == g and s is not None and not math.isnan(s)]
        exp = brute_auc(valid)
        if exp is None:
            assert got.get(g) is None
        else:
            assert got[g] == pytest.approx(exp, rel=1e-12)


def test_roc_auc_invariant_under_increasing_transform_and_flips_when_negated(spark):
    rng = random.Random(3)
    rows = [(0, rng.randint(0, 1), round(rng.gauss(0, 1), 2)) for _ in range(300)]
    df = spark.createDataFrame(rows, "g int, label int, score double")
    auc = lambda d: M.roc_auc(M.threshold_counts(d, ["g"]), ["g"]).first()["auc"]
    base = auc(df)
    assert auc(df.withColumn("score", F.exp(F.col("score") * 3) + 1)) == pytest.approx(base, rel=1e-12)
    assert auc(df.withColumn("score", -F.col("score"))) == pytest.approx(1 - base, rel=1e-12)


def test_running_totals_match_cumulative_sums_across_ranges(spark):
    rng = random.Random(11)
    rows = [(g, float(x), rng.randint(0, 5)) for g in range(3) for x in rng.sample(range(1000), 200)]
    df = spark.createDataFrame(rows, "g int, x double, v int")
    # Small ranges are otherwise put together.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    got = running_totals(df, ["g"], "x", ["v"], descending=True).toPandas()
    ranges = deal_ranges(df, ["x"], ["g"]).select("_bucket").distinct().count()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert ranges > 3
    exp = pd.DataFrame(rows, columns=["g", "x", "v"]).sort_values(["g", "x"], ascending=[True, False])
    exp["cum_v"] = exp.groupby("g")["v"].cumsum()
    merged = got.merge(exp, on=["g", "x", "v"], suffixes=("", "_exp"))
    assert len(merged) == len(rows)
    assert (merged["cum_v"] == merged["cum_v_exp"]).all()


def test_curves_are_monotone_and_end_at_one(spark):
    rng = random.Random(5)
    rows = [(0, rng.randint(0, 1), round(rng.random(), 2)) for _ in range(400)]
    df = spark.createDataFrame(rows, "g int, label int, score double")
    tc = M.threshold_counts(df, ["g"])
    roc = M.roc_points(tc, ["g"]).orderBy("point").toPandas()
    assert roc["fpr"].is_monotonic_increasing and roc["tpr"].is_monotonic_increasing
    assert roc.iloc[-1]["fpr"] == 1.0 and roc.iloc[-1]["tpr"] == 1.0
    pr = M.pr_points(tc, ["g"]).orderBy("point").toPandas()
    assert pr["recall"].is_monotonic_increasing
    assert pr.iloc[0]["precision"] == pr.iloc[1]["precision"]


def test_confusion_report_nulls_for_empty_denominators(spark):
    df = spark.createDataFrame([(0, 1, 1.0), (0, 1, 1.0)], "g int, label int, prediction double")
    row = M.confusion_report(M.confusion_counts(df, ["g"])).first()
    assert row["sensitivity"] == 1.0
    assert row["specificity"] is None
    assert row["balanced_accuracy"] is None


def test_cutoff_errors_compute_a_score_once(spark):
    rows = [(i % 3 % 2, x) for i, x in enumerate([0.0, 0.3, 0.31, 0.305, 0.5, 0.57, 0.69, 0.7, 0.71, 1.0])]
    scored = spark.createDataFrame(rows, "label int, raw double").select(
        F.lit(0).alias("g"), "label", F.when(F.col("raw") < 0, 0.0).otherwise(F.col("raw")).alias("score"))
    found = cutoff_errors(scored, ["g"], "label", "score")
    assert {r["cutoff"]: (r["errors"], r["n"]) for r in found.collect()} == {
        c: (sum((x >= c) != (y == 1) for y, x in rows), len(rows)) for c in CUTOFFS}
    # Within a lambda the score would be computed again for every cut-off.
    assert "lambda" not in found._jdf.queryExecution().optimizedPlan().toString()
