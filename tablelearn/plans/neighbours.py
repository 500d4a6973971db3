"""Classification of held-out passengers by their nearest neighbours."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.models.neighbours import nearest_neighbours
from tablelearn.operators import metrics as M
from tablelearn.operators.prepare import fit_standardizer
from tablelearn.plans.logit import holdout_summary
from tablelearn.plans.passengers import CORE_CTE, CORE_FEATURES, KEY, complete_core
from tablelearn.session import work_dir

NEIGHBOURS = 9


def knn_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Share of survivors among each test passenger's nine nearest training passengers, ties included.

    Class, sex, age and fare are standardised with the training rows' figures.
    The predictions, confusion matrix, accuracy and AUC are written.
    """
    out_dir = out_dir or work_dir(spark, "knn_job")
    core = complete_core(spark, source_dir).cache()
    train, test = (core.where(F.col("split") == part) for part in ("train", "test"))
    found = nearest_neighbours(train, test, fit_standardizer(train, CORE_FEATURES), "survived", NEIGHBOURS)
    asked = test.select(KEY, F.col("survived").alias("label"), *[F.col(f).cast("double").alias(f) for f in CORE_FEATURES])
    scored = asked.join(found, CORE_FEATURES).select(KEY, "label", "distance", "neighbours", (F.col("positives") / F.col("neighbours")).alias("probability"))
    path = os.path.join(out_dir, "predictions")
    scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int")).write.parquet(path)
    core.unpersist()
    scored = spark.read.parquet(path)
    holdout_summary(scored, train.count()).write.parquet(os.path.join(out_dir, "report"))
    M.confusion_long(M.confusion_counts(scored.withColumn("_g", F.lit(0)), ["_g"]), ["_g"]).drop("_g", "_total").write.parquet(
        os.path.join(out_dir, "confusion_matrix"))
    return scored


_SQUARES = " + ".join(f"coalesce(pow((t.{f} - r.{f}) / nullif(s_{f}, 0), 2), 0)" for f in CORE_FEATURES)
KNN_JOB_SQL = f"""WITH {CORE_CTE},
sd AS (SELECT {", ".join(f"stddev_samp({f}) AS s_{f}" for f in CORE_FEATURES)} FROM core WHERE split = 'train'),
pairs AS (SELECT t.passenger_id, t.survived AS label, r.survived AS y, sqrt({_SQUARES}) AS d
          FROM core t, core r, sd WHERE t.split = 'test' AND r.split = 'train'),
ninth AS (SELECT passenger_id, d AS distance FROM pairs QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY d) = {NEIGHBOURS})
SELECT passenger_id, any_value(label) AS label, any_value(distance) AS distance, count(*) AS neighbours, avg(y) AS probability,
       (avg(y) > 0.5)::INTEGER AS prediction
FROM pairs JOIN ninth USING (passenger_id) WHERE d <= distance + 1e-9 GROUP BY passenger_id"""
