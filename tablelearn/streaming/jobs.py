"""Streaming jobs over the manifest and the logged scores.

* curated passengers kept up to date as manifest records arrive;
* predictions for unlabelled passengers kept up to date with a fixed model;
* running confusion counts per model run and split.

Every job keeps its state (latest version per passenger, or seen rows and
counts) in a stateful streaming aggregation checkpointed under ``out_dir``,
so a stop and restart resumes where it left off without loss or double
counting.  No watermark is set: late records are always applied, so state is
kept for every key; for large tables use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.models import naive_bayes as NB
from tablelearn.operators import prepare as P
from tablelearn.plans.bayes import SCORE_UNLABELLED_SQL
from tablelearn.plans.passengers import CORE_FEATURES, CURATE_MANIFEST_SQL, complete_core
from tablelearn.plans.run_reports import COUNTS_CTE
from tablelearn.session import is_folder, path_exists, work_dir
from tablelearn.streaming import upsert_log

MANIFEST_ORDER = ["recorded_at"]


def table_stream(spark: SparkSession, folder: str, pattern: str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of ``folder`` whose names match ``pattern``, read as a stream.

    ``pattern`` may also name a table stored as a folder of part files.
    """
    if is_folder(spark, os.path.join(folder, pattern)):
        folder, pattern = os.path.join(folder, pattern), "*.parquet"
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _latest_state(stream: DataFrame) -> DataFrame:
    """Streaming aggregate holding, per passenger, the greatest (recorded_at, row)."""
    others = [c for c in stream.columns if c not in ("passenger_id", "recorded_at")]
    return stream.groupBy("passenger_id").agg(F.max(F.struct("recorded_at", *others)).alias("_v")) \
        .select("passenger_id", "_v.*").select(*stream.columns)


def _run(query, trigger_once: bool = True):
    q = query.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return q


def curate_stream(spark: SparkSession, folder: str, pattern: str, out_dir: str,
                  files_per_batch: int | None = None) -> str:
    """Run the curation stream over whatever is available, then stop; returns the log folder."""
    table = os.path.join(out_dir, "curated_log")
    stream = _latest_state(table_stream(spark, folder, pattern, files_per_batch))

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        cur = P.curate_passengers(batch)
        upsert_log.write_epoch(cur, table, epoch_id)

    _run(stream.writeStream.outputMode("update").option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
         .foreachBatch(upsert))
    return table


def curated_from_log(spark: SparkSession, table: str) -> DataFrame:
    cols = ["passenger_id", "survived", "pclass", "name", "sex", "age", "sibsp", "parch", "ticket", "fare",
            "cabin", "embarked", "sailing_id", "boarded_at", "recorded_at"]
    return upsert_log.current(spark, table, ["passenger_id"], ["recorded_at", *cols[1:-1]]).select(*cols)


def stream_curate_manifest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curated passengers maintained from the manifest read as a stream."""
    out_dir = out_dir or work_dir(spark, "stream_curate_manifest")
    table = curate_stream(spark, source_dir, "manifest.parquet", out_dir)
    return curated_from_log(spark, table)


def fit_and_save_scorer(spark: SparkSession, source_dir: str, model_path: str) -> None:
    model = NB.fit_gaussian(complete_core(spark, source_dir), "survived", CORE_FEATURES)
    model.save(spark, model_path)


def score_stream(spark: SparkSession, folder: str, pattern: str, model_path: str, out_dir: str,
                 files_per_batch: int | None = None) -> str:
    table = os.path.join(out_dir, "predictions_log")
    stream = _latest_state(table_stream(spark, folder, pattern, files_per_batch))

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        model = NB.GaussianNB.load(batch.sparkSession, model_path, CORE_FEATURES)
        cur = P.curate_passengers(batch)
        qualifies = (F.col("survived").isNull() & F.col("pclass").isNotNull() & F.col("sex").isNotNull()
                     & F.col("age").isNotNull() & F.col("fare").isNotNull())
        scored = cur.withColumn("male", (F.col("sex") == "male").cast("int")).select(
            "passenger_id", "recorded_at", (~qualifies).alias("deleted"),
            F.when(qualifies, model.probability()).alias("probability"))
        scored = scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
        upsert_log.write_epoch(scored, table, epoch_id)

    _run(stream.writeStream.outputMode("update").option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
         .foreachBatch(upsert))
    return table


def predictions_from_log(spark: SparkSession, table: str) -> DataFrame:
    cur = upsert_log.current(spark, table, ["passenger_id"], ["recorded_at"], deleted="deleted")
    return cur.select("passenger_id", "probability", "prediction")


def stream_score_manifest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current prediction for every unlabelled passenger, maintained from the
    manifest stream with a Gaussian naive Bayes model fitted and saved first."""
    out_dir = out_dir or work_dir(spark, "stream_score_manifest")
    model_path = os.path.join(out_dir, "model")
    if not path_exists(spark, model_path):
        fit_and_save_scorer(spark, source_dir, model_path)
    table = score_stream(spark, source_dir, "manifest.parquet", model_path, out_dir)
    return predictions_from_log(spark, table)


def confusion_stream(spark: SparkSession, folder: str, pattern: str, out_dir: str,
                     files_per_batch: int | None = None) -> str:
    table = os.path.join(out_dir, "counts_log")
    rows = table_stream(spark, folder, pattern, files_per_batch).dropDuplicates() \
        .where(F.col("predicted").isNotNull())
    y, p = F.col("label") == 1, F.col("predicted") == 1
    counts = rows.groupBy("run_id", "split").agg(
        F.count_if(y & p).alias("tp"), F.count_if(~y & ~p).alias("tn"),
        F.count_if(~y & p).alias("fp"), F.count_if(y & ~p).alias("fn"))

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        upsert_log.write_epoch(batch, table, epoch_id)

    _run(counts.writeStream.outputMode("update").option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
         .foreachBatch(upsert))
    return table


def counts_from_log(spark: SparkSession, table: str) -> DataFrame:
    cur = upsert_log.current(spark, table, ["run_id", "split"], [])
    total = F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")
    return cur.select("run_id", "split", "tp", "tn", "fp", "fn",
                      F.try_divide((F.col("tp") + F.col("tn")).cast("double"), total.cast("double")).alias("accuracy"))


def stream_run_confusion(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running confusion counts and accuracy per run and split from the logged
    scores read as a stream; exact repeats count once however far apart."""
    out_dir = out_dir or work_dir(spark, "stream_run_confusion")
    table = confusion_stream(spark, source_dir, "run_scores.parquet", out_dir)
    return counts_from_log(spark, table)


# Reference SQL: once all input is processed, each stream equals its batch job.
STREAM_CURATE_MANIFEST_SQL = CURATE_MANIFEST_SQL
STREAM_SCORE_MANIFEST_SQL = SCORE_UNLABELLED_SQL
STREAM_RUN_CONFUSION_SQL = f"""WITH {COUNTS_CTE}
SELECT run_id, split, tp, tn, fp, fn, (tp + tn)::DOUBLE / (tp + tn + fp + fn) AS accuracy FROM c"""
