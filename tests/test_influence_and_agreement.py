"""Row influence, bounded forests, agreement of runs and column types against plain versions."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tablelearn.models.bounded_trees import bag_weight, fit_bounded_forest, left_out
from tablelearn.models.influence import coefficient_shifts
from tablelearn.models.logistic import fit_logistic
from tablelearn.plans import ingest, run_reports, trees
from tests.test_models import made_up_rows, numpy_logit


def test_shifts_match_refits_without_each_row(spark):
    rows = made_up_rows(150) + [(150, 4.5, 2.0, 0), (151, -3.8, 0.0, 1)]
    df = spark.createDataFrame(rows, "id int, a double, b double, y int")
    fit = fit_logistic(df, "y", ["a", "b"])
    x, y = np.array([r[1:3] for r in rows]), np.array([r[3] for r in rows])
    whole, errors = numpy_logit(x, y), fit.standard_errors()
    for row in coefficient_shifts(df, "id", "y", ["a", "b"], fit).collect():
        rest = np.arange(len(y)) != row.id
        expected = (whole - numpy_logit(x[rest], y[rest])) / errors
        assert np.abs(np.array(row.shifts) / errors - expected).max() < 0.05 * np.abs(expected).max()


def test_bounded_trees_grow_deep_where_it_pays(spark):
    # Only ever narrower ranges of a tell the classes apart.
    rows = [(i, float(i), float(i % 7), int(i % 512 >= 512 - (512 >> (i // 512 % 8)))) for i in range(4096)]
    df = spark.createDataFrame(rows, "id int, a double, b double, y int")
    forest = fit_bounded_forest(df, "y", ["a", "b"], "id", trees=3, most_leaves=6, least_rows=16, seed=1)
    for tree in forest:
        assert len(tree.leaves()) == 6 and 3 <= tree.depth() <= 5
        assert all(tree.nodes[i].rows >= 16 for i in tree.inner)
        counted = df.select(tree.expression().alias("p")).distinct().count()
        assert counted <= 6
    flat = fit_bounded_forest(df.where("y = 1"), "y", ["a"], "id", trees=1, most_leaves=6, least_rows=16, seed=1)[0]
    assert flat.leaves() == [1] and df.select(flat.expression().alias("p")).first().p == 1
    assert fit_bounded_forest(df.where("false"), "y", ["a"], "id", trees=1, most_leaves=6, least_rows=16, seed=1)[0].leaves() == [1]


def test_left_out_rows_have_no_weight(spark):
    draws = spark.range(2000).select(left_out("id", 43, 1).alias("missed"), (bag_weight("id", 43, 1) == 0).alias("weightless"))
    assert draws.where("missed != weightless").count() == 0 and 600 < draws.where("missed").count() < 880


def test_unseen_rows_judge_the_forest(spark, root):
    table = trees.forest_oob_importance(spark, os.path.join(root, "sf0.001")).toPandas()
    assert len(table) == 20 and (table.groupby("tree")[["n_unseen", "accuracy"]].nunique() == 1).all().all()
    assert np.allclose(table.importance, table.accuracy - table.shuffled_accuracy)
    assert table.groupby("feature").importance.mean().idxmax() == "male"


def test_agreement_matches_all_pairs(spark, root):
    for folder in ("sf0.001", "odd"):
        source = os.path.join(root, folder)
        scores = pd.read_parquet(os.path.join(source, "run_scores.parquet")).drop_duplicates()
        scores = scores[(scores.split == "test") & scores.predicted.notna()].drop_duplicates(["run_id", "passenger_id"], keep=False)
        pairs = scores.merge(scores, on="passenger_id", suffixes=("_1", "_2")).query("run_id_1 < run_id_2")
        one, two = pairs.label_1 == pairs.predicted_1, pairs.label_2 == pairs.predicted_2
        by = [pairs.run_id_1, pairs.run_id_2]
        expected = pd.DataFrame({"n": one, "both_right": one & two, "only_first": one & ~two, "only_second": ~one & two,
                                 "both_wrong": ~one & ~two, "agreement": pairs.predicted_1 == pairs.predicted_2}).groupby(by)
        sums = expected.sum().assign(n=expected.size(), agreement=expected.agreement.mean())
        found = run_reports.run_agreement(spark, source).toPandas().set_index(["first_run_id", "second_run_id"]).sort_index()
        assert len(found) == len(sums) > 0
        for name in sums:
            assert np.allclose(found[name], sums[name]), name


def test_column_types_match_a_plain_reader(spark, root):
    source = os.path.join(root, "odd")
    counts = defaultdict(Counter)
    for r in spark.read.parquet(os.path.join(source, "manifest_lines.parquet")).select("file_name", "line").collect():
        line = r.line[:-1] if r.line.endswith("\r") else r.line
        fields = [f[1:-1].replace('""', '"') if f[:1] == '"' and len(f) > 1 else f for f in re.split(r',(?=(?:[^"]*"[^"]*")*[^"]*$)', line)]
        if not line or line.count('"') % 2 or len(fields) != 12 or fields[0].lower() in ("passengerid", "survived"):
            continue
        for name, value in zip(ingest.MANIFEST_HEADER.split(","), fields):
            kind = ("n_missing" if value in ("", "NA", "null", "None") else "n_integer" if re.fullmatch(r"[+-]?[0-9]+", value)
                    else "n_decimal" if re.fullmatch(r"[+-]?([0-9]+\.[0-9]*|\.[0-9]+)", value) else "n_text")
            counts[r.file_name, name][kind] += 1
    found = {(r.file_name, r.column_name): r for r in ingest.upload_column_types(spark, source).collect()}
    assert found.keys() == counts.keys()
    for key, kinds in counts.items():
        assert all(found[key][kind] == kinds[kind] for kind in ("n_missing", "n_integer", "n_decimal", "n_text"))
        assert found[key].type == next((t for t in ("text", "decimal", "integer") if kinds[f"n_{t}"]), None)
