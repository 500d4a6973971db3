"""Streams stopped and restarted part-way end with the batch result."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tablelearn.functions.hashing import key_hash
from tablelearn.operators.prepare import curate_passengers
from tablelearn.plans import bayes
from tablelearn.sources.tables import read_table
from tablelearn.streaming import jobs
from tests.oracle import assert_same


def _split_into_files(df, folder, name, parts):
    """Write ``df`` as ``parts`` files; later files hold rows recorded earlier too (late data)."""
    os.makedirs(folder, exist_ok=True)
    part = (key_hash("arrival", "passenger_id") % parts).cast("int")
    tagged = df.withColumn("_p", part).cache()
    for p in range(parts):
        tagged.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"_tmp{p}"))
    return [os.path.join(folder, f"_tmp{p}") for p in range(parts)]


def _land(tmp_dirs, folder, name, which):
    """Move the part files of the chosen batches into the watched folder."""
    for i in which:
        for f in os.listdir(tmp_dirs[i]):
            if f.endswith(".parquet"):
                os.rename(os.path.join(tmp_dirs[i], f), os.path.join(folder, f"{name}_{i}.parquet"))


def test_curation_stream_survives_restart(spark, root):
    manifest = read_table(spark, os.path.join(root, "odd"), "manifest")
    work = tempfile.mkdtemp(prefix="stream-test-")
    watched = os.path.join(work, "in")
    staged = _split_into_files(manifest, os.path.join(work, "staging"), "manifest", 4)
    os.makedirs(watched)
    out = os.path.join(work, "out")
    _land(staged, watched, "manifest", [0, 1])
    jobs.curate_stream(spark, watched, "manifest_*.parquet", out, files_per_batch=1)
    _land(staged, watched, "manifest", [2, 3])
    table = jobs.curate_stream(spark, watched, "manifest_*.parquet", out, files_per_batch=1)
    got = jobs.curated_from_log(spark, table)
    assert_same(got, curate_passengers(manifest).toPandas())


def test_score_stream_survives_restart(spark, root):
    source = os.path.join(root, "odd")
    manifest = read_table(spark, source, "manifest")
    work = tempfile.mkdtemp(prefix="stream-test-")
    watched = os.path.join(work, "in")
    staged = _split_into_files(manifest, os.path.join(work, "staging"), "manifest", 3)
    os.makedirs(watched)
    out = os.path.join(work, "out")
    model_path = os.path.join(work, "model")
    jobs.fit_and_save_scorer(spark, source, model_path)
    _land(staged, watched, "manifest", [0])
    jobs.score_stream(spark, watched, "manifest_*.parquet", model_path, out, files_per_batch=1)
    _land(staged, watched, "manifest", [1, 2])
    table = jobs.score_stream(spark, watched, "manifest_*.parquet", model_path, out, files_per_batch=1)
    got = jobs.predictions_from_log(spark, table)
    assert_same(got, bayes.score_unlabelled(spark, source).toPandas())


def test_confusion_stream_counts_repeats_once_across_restarts(spark, root):
    source = os.path.join(root, "odd")
    scores = read_table(spark, source, "run_scores")
    # repeat every row in a later file so duplicates arrive far apart
    doubled = scores.unionByName(scores)
    work = tempfile.mkdtemp(prefix="stream-test-")
    watched = os.path.join(work, "in")
    os.makedirs(watched)
    staged = []
    for i, part in enumerate([scores, scores]):
        d = os.path.join(work, "staging", str(i))
        part.coalesce(1).write.parquet(d)
        staged.append(d)
    out = os.path.join(work, "out")
    _land(staged, watched, "scores", [0])
    jobs.confusion_stream(spark, watched, "scores_*.parquet", out)
    _land(staged, watched, "scores", [1])
    table = jobs.confusion_stream(spark, watched, "scores_*.parquet", out)
    got = jobs.counts_from_log(spark, table)
    d = doubled.distinct().where(F.col("predicted").isNotNull())
    y, p = F.col("label") == 1, F.col("predicted") == 1
    exp = d.groupBy("run_id", "split").agg(
        F.count_if(y & p).alias("tp"), F.count_if(~y & ~p).alias("tn"), F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn")).withColumn(
        "accuracy", (F.col("tp") + F.col("tn")) / (F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")))
    assert_same(got, exp.toPandas())
