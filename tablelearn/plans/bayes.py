"""Naive Bayes jobs: scoring, persistence, cross-validation and grid search.

Gaussian models use class-share priors and per-class means and sample
deviations; multinomial models use class-share priors and smoothed feature
shares.  Fits for many folds or grid points are one grouped aggregation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.ratios import ratio
from tablelearn.models import naive_bayes as NB
from tablelearn.operators import metrics as M
from tablelearn.operators.split import assign_folds, split_by_share, split_weighted
from tablelearn.plans.passengers import (CORE_FEATURES, CORE_CTE, CURATED_CTE, FULL_NUMERIC_CTE, KEY, _h,
                                         complete_core, curated, full_numeric)
from tablelearn.session import work_dir
from tablelearn.sources import files

ENCODED_FEATURES = ["pclass", "sex", "age", "sibsp", "parch", "fare", "cabin", "embarked"]
FOLDS = 5
# Smoothing values tried by the grid search.
SMOOTHING_GRID = [0.005, 0.05, 0.1]


def _scored(df: DataFrame, prob, label: str = "survived") -> DataFrame:
    out = df.select(KEY, F.col(label).alias("label"), prob.alias("probability"))
    return out.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def score_unlabelled(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Probability and predicted class for unlabelled passengers, from a Gaussian
    naive Bayes model fitted on all complete labelled passengers."""
    out_dir = out_dir or work_dir(spark, "score_unlabelled")
    cur = curated(spark, source_dir, ["survived", "pclass", "sex", "age", "fare"])
    model = NB.fit_gaussian(complete_core(spark, source_dir), "survived", CORE_FEATURES)
    todo = cur.where(F.col("survived").isNull() & F.col("pclass").isNotNull() & F.col("sex").isNotNull()
                     & F.col("age").isNotNull() & F.col("fare").isNotNull()) \
        .withColumn("male", (F.col("sex") == "male").cast("int"))
    out = todo.select(KEY, model.probability().alias("probability")).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int"))
    path = os.path.join(out_dir, "predictions")
    files.write_predictions(out, path, KEY, "prediction")
    return out


def _gnb_sql(train: str, score: str, feats: list[str], label: str = "survived") -> str:
    """Gaussian naive Bayes probability of class 1 in SQL (train/score are relations)."""
    moments = ", ".join(f"avg({f}) AS m_{f}, stddev_samp({f}) AS s_{f}" for f in feats)
    dens = " ".join(f"- ln(p.s_{f}) - 0.5 * pow((x.{f} - p.m_{f}) / p.s_{f}, 2)" for f in feats)
    return f"""prm AS (SELECT {label} AS c, count(*) AS n, {moments} FROM {train} GROUP BY {label}),
tot AS (SELECT sum(n) AS t FROM prm),
lj AS (SELECT x.passenger_id, p.c, ln(p.n / tot.t) {dens} AS l FROM {score} x, prm p, tot),
prob AS (SELECT passenger_id, 1 / (1 + exp(max(l) FILTER (WHERE c = 0) - max(l) FILTER (WHERE c = 1))) AS probability
         FROM lj GROUP BY passenger_id)"""


SCORE_UNLABELLED_SQL = f"""WITH {CORE_CTE},
todo AS (SELECT passenger_id, pclass, (sex = 'male')::INTEGER AS male, age, fare FROM curated
         WHERE survived IS NULL AND pclass IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL AND fare IS NOT NULL),
{_gnb_sql('core', 'todo', CORE_FEATURES)}
SELECT passenger_id, probability, (probability > 0.5)::INTEGER AS prediction FROM prob"""


def persist_reload_model(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score test rows with a Gaussian naive Bayes model before saving and after
    loading it back from its folder; the two must agree exactly."""
    out_dir = out_dir or work_dir(spark, "persist_reload_model")
    core = complete_core(spark, source_dir).cache()
    model = NB.fit_gaussian(core.where(F.col("split") == "train"), "survived", CORE_FEATURES)
    path = os.path.join(out_dir, "model")
    model.save(spark, path)
    reloaded = NB.GaussianNB.load(spark, path, CORE_FEATURES)
    test = core.where(F.col("split") == "test")
    return test.select(
        KEY, F.col("survived").alias("label"),
        model.probability().alias("probability"),
        (model.probability() > 0.5).cast("int").alias("prediction"),
        reloaded.probability().alias("reloaded_probability"),
        (reloaded.probability() > 0.5).cast("int").alias("reloaded_prediction"))


PERSIST_RELOAD_MODEL_SQL = f"""WITH {CORE_CTE},
tr AS (SELECT * FROM core WHERE split = 'train'), te AS (SELECT * FROM core WHERE split = 'test'),
{_gnb_sql('tr', 'te', CORE_FEATURES)}
SELECT te.passenger_id, te.survived AS label, probability, (probability > 0.5)::INTEGER AS prediction,
       probability AS reloaded_probability, (probability > 0.5)::INTEGER AS reloaded_prediction
FROM te JOIN prob USING (passenger_id)"""


def encoded(spark: SparkSession, source_dir: str) -> DataFrame:
    return full_numeric(spark, source_dir)


def nb_gaussian_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gaussian naive Bayes on every column coded as numbers (missing values 0);
    writes the encoded table space-separated and the test confusion matrix."""
    out_dir = out_dir or work_dir(spark, "nb_gaussian_job")
    enc = encoded(spark, source_dir).withColumn("split", split_by_share(KEY, 43, 28)).cache()
    files.write_delimited(enc.select(KEY, "survived", *ENCODED_FEATURES), os.path.join(out_dir, "encoded"))
    model = NB.fit_gaussian(enc.where(F.col("split") == "train"), "survived", ENCODED_FEATURES)
    out = _scored(enc.where(F.col("split") == "test"), model.probability())
    counts = M.confusion_counts(out.withColumn("_g", F.lit(0)), ["_g"])
    M.confusion_long(counts, ["_g"]).drop("_g", "_total").write.parquet(
        os.path.join(out_dir, "confusion_matrix"))
    return out


NB_GAUSSIAN_JOB_SQL = f"""WITH {FULL_NUMERIC_CTE},
sp AS (SELECT *, CASE WHEN {_h(43)} % 100 < 28 THEN 'test' ELSE 'train' END AS split FROM enc),
tr AS (SELECT * FROM sp WHERE split = 'train'), te AS (SELECT * FROM sp WHERE split = 'test'),
{_gnb_sql('tr', 'te', ENCODED_FEATURES)}
SELECT te.passenger_id, te.survived AS label, probability, (probability > 0.5)::INTEGER AS prediction
FROM te JOIN prob USING (passenger_id)"""


def nb_multinomial_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1) on the fully encoded table read back
    by position, with a 60/40 split by H(11, id); writes accuracy, the confusion
    matrix and ROC points."""
    out_dir = out_dir or work_dir(spark, "nb_multinomial_job")
    path = os.path.join(out_dir, "encoded")
    files.write_delimited(encoded(spark, source_dir).select(KEY, "survived", *ENCODED_FEATURES), path, sep=",")
    schema = "passenger_id bigint, survived int, " + ", ".join(
        f"{c} {'double' if c in ('age', 'fare') else 'int'}" for c in ENCODED_FEATURES)
    enc = files.read_csv(spark, path, schema=schema, header=False)
    enc = enc.withColumn("split", split_weighted(KEY, 11, 60)).cache()
    model = NB.fit_multinomial(enc.where(F.col("split") == "train"), "survived", ENCODED_FEATURES, 1.0)
    test = enc.where(F.col("split") == "test")
    out = test.select(KEY, F.col("survived").alias("label"), model.probability().alias("probability"),
                      model.prediction().alias("prediction"))
    g = out.withColumn("_g", F.lit(0))
    counts = M.confusion_counts(g, ["_g"]).cache()
    M.accuracy_from_counts(counts).drop("_g").write.parquet(os.path.join(out_dir, "accuracy"))
    M.confusion_long(counts, ["_g"]).drop("_g", "_total").write.parquet(
        os.path.join(out_dir, "confusion_matrix"))
    M.roc_points(M.threshold_counts(g, ["_g"], score="probability"), ["_g"]).drop("_g").write.parquet(
        os.path.join(out_dir, "roc_points"))
    return out


def _mnb_sql(train: str, score: str, feats: list[str], s: str = "1.0") -> str:
    sums = ", ".join(f"sum({f}) AS t_{f}" for f in feats)
    total = " + ".join(f"t_{f}" for f in feats)
    score_terms = " + ".join(f"x.{f} * ln((p.t_{f} + {s}) / (p.tot + {len(feats)} * {s}))" for f in feats)
    return f"""prm0 AS (SELECT survived AS c, count(*) AS n, {sums} FROM {train} GROUP BY survived),
prm AS (SELECT *, {total} AS tot FROM prm0),
ntot AS (SELECT sum(n) AS t FROM prm),
sc AS (SELECT x.passenger_id, p.c, ln(p.n / ntot.t) + {score_terms} AS l FROM {score} x, prm p, ntot),
prob AS (SELECT passenger_id, max(l) FILTER (WHERE c = 1) AS l1, max(l) FILTER (WHERE c = 0) AS l0 FROM sc
         GROUP BY passenger_id)"""


NB_MULTINOMIAL_JOB_SQL = f"""WITH {FULL_NUMERIC_CTE},
sp AS (SELECT *, CASE WHEN {_h(11)} % 100 < 60 THEN 'train' ELSE 'test' END AS split FROM enc),
tr AS (SELECT * FROM sp WHERE split = 'train'), te AS (SELECT * FROM sp WHERE split = 'test'),
{_mnb_sql('tr', 'te', ENCODED_FEATURES)}
SELECT te.passenger_id, te.survived AS label, 1 / (1 + exp(l0 - l1)) AS probability,
       (l1 > l0)::INTEGER AS prediction
FROM te JOIN prob USING (passenger_id)"""


def _fold_models(train: DataFrame, folds: int) -> DataFrame:
    """Each training row once per model that fits on it (every fold but its own)."""
    member = F.array(*[F.when(F.col("fold") != f, F.lit(f)) for f in range(folds)])
    return train.select("*", F.explode(member).alias("model")).where(F.col("model").isNotNull())


def _per_fold(expressions: dict[int, object]):
    out = None
    for f, e in expressions.items():
        out = F.when(F.col("fold") == f, e) if out is None else out.when(F.col("fold") == f, e)
    return out


def cross_validate_nb(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaussian naive Bayes over five hash folds of the training rows: accuracy
    per held-out fold and pooled (fold NULL).  All five fits are one aggregation."""
    train = complete_core(spark, source_dir).where(F.col("split") == "train") \
        .withColumn("fold", assign_folds(KEY, FOLDS)).cache()
    params = NB.gaussian_params(_fold_models(train, FOLDS), "survived", CORE_FEATURES, by=["model"]).collect()
    models = {f: NB.GaussianNB.from_params([r for r in params if r["model"] == f], CORE_FEATURES)
              for f in range(FOLDS)}
    prob = _per_fold({f: m.probability() for f, m in models.items()})
    scored = train.select("fold", (F.col("survived") == (prob > 0.5).cast("int")).alias("ok"))
    agg = scored.rollup("fold").agg(F.count(F.lit(1)).alias("n"), F.count_if("ok").alias("correct"))
    return agg.select(F.col("fold").cast("int"), "n", "correct", ratio("correct", "n").alias("accuracy"))


def _cv_gnb_sql() -> str:
    parts = []
    for f in range(FOLDS):
        parts.append(f"""f{f} AS (SELECT {f} AS fold, * FROM (WITH tr AS (SELECT * FROM t WHERE fold <> {f}),
  te AS (SELECT * FROM t WHERE fold = {f}),
  {_gnb_sql('tr', 'te', CORE_FEATURES)}
  SELECT te.passenger_id, te.survived, probability FROM te JOIN prob USING (passenger_id)))""")
    union = " UNION ALL ".join(f"SELECT * FROM f{f}" for f in range(FOLDS))
    return f"""WITH {CORE_CTE},
t AS (SELECT *, ({_h('fold')} % {FOLDS})::INTEGER AS fold FROM core WHERE split = 'train'),
{', '.join(parts)},
allf AS ({union})
SELECT fold, count(*) AS n, count(*) FILTER (WHERE survived = (probability > 0.5)::INTEGER) AS correct,
       (count(*) FILTER (WHERE survived = (probability > 0.5)::INTEGER))::DOUBLE / count(*) AS accuracy
FROM allf GROUP BY ROLLUP (fold)"""


CROSS_VALIDATE_NB_SQL = _cv_gnb_sql()


def grid_search_nb_smoothing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Multinomial naive Bayes smoothing chosen from a grid by five-fold mean
    accuracy, then refitted on all training rows and scored on test rows.
    Class feature sums for every fold come from one aggregation; the grid
    only changes how the sums are turned into probabilities."""
    enc = encoded(spark, source_dir).withColumn("split", split_by_share(KEY, 43, 28))
    enc = enc.withColumn("fold", assign_folds(KEY, FOLDS)).cache()
    train = enc.where(F.col("split") == "train")
    sums = NB.multinomial_sums(_fold_models(train, FOLDS), "survived", ENCODED_FEATURES, by=["model"]).collect()
    rows = []
    for s in SMOOTHING_GRID:
        models = {f: NB.MultinomialNB.from_sums([r for r in sums if r["model"] == f], ENCODED_FEATURES, s)
                  for f in range(FOLDS)}
        pred = _per_fold({f: m.prediction() for f, m in models.items()})
        per_fold = train.groupBy("fold").agg(ratio(F.count_if(pred == F.col("survived")), F.count(F.lit(1)))
                                             .alias("acc"))
        rows.append((s, per_fold.agg(F.avg("acc")).first()[0]))
    # equal accuracies can differ in the last bits of a floating average; compare rounded
    best = min(rows, key=lambda r: (-round(r[1], 12), r[0]))[0]
    full = NB.fit_multinomial(train, "survived", ENCODED_FEATURES, best)
    test = enc.where(F.col("split") == "test")
    test_acc = test.agg(ratio(F.count_if(full.prediction() == F.col("survived")), F.count(F.lit(1)))).first()[0]
    return spark.createDataFrame(
        [(float(s), float(a), s == best, float(test_acc) if s == best and test_acc is not None else None)
         for s, a in rows],
        "smoothing double, mean_accuracy double, chosen boolean, test_accuracy double")


def nb_gaussian_params(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class priors and per-class feature means and sample deviations, as rows."""
    train = complete_core(spark, source_dir).where(F.col("split") == "train")
    return NB.gaussian_params(train, "survived", CORE_FEATURES)


NB_GAUSSIAN_PARAMS_SQL = f"""WITH {CORE_CTE},
tr AS (SELECT * FROM core WHERE split = 'train'),
long AS (""" + " UNION ALL ".join(
    f"SELECT survived AS class_value, '{f}' AS feature, {f}::DOUBLE AS x FROM tr" for f in CORE_FEATURES) + """),
c AS (SELECT survived AS class_value, count(*) AS n FROM tr GROUP BY survived),
t AS (SELECT sum(n) AS total FROM c)
SELECT long.class_value, feature, any_value(c.n) AS n, any_value(c.n)::DOUBLE / any_value(t.total) AS prior,
       avg(x) AS mean, stddev_samp(x) AS sd
FROM long JOIN c USING (class_value), t GROUP BY long.class_value, feature"""


def _grid_search_sql() -> str:
    feats = ENCODED_FEATURES
    sums = ", ".join(f"sum(x.{f}) AS t_{f}" for f in feats)
    total = " + ".join(f"t_{f}" for f in feats)
    score = " + ".join(f"x.{f} * ln((m.t_{f} + g.s) / (m.tot + {len(feats)} * g.s))" for f in feats)
    return f"""WITH {FULL_NUMERIC_CTE},
t AS (SELECT *, CASE WHEN {_h(43)} % 100 < 28 THEN 'test' ELSE 'train' END AS split,
             ({_h('fold')} % {FOLDS})::INTEGER AS fold FROM enc),
tr AS (SELECT * FROM t WHERE split = 'train'),
te AS (SELECT * FROM t WHERE split = 'test'),
grid AS (SELECT s::DOUBLE AS s FROM (VALUES (0.005), (0.05), (0.1)) v(s)),
fo AS (SELECT range::INTEGER AS fo FROM range({FOLDS})),
m0 AS (SELECT fo.fo, x.survived AS c, count(*) AS n, {sums} FROM fo JOIN tr x ON x.fold <> fo.fo GROUP BY ALL),
m AS (SELECT *, {total} AS tot, sum(n) OVER (PARTITION BY fo) AS nt FROM m0),
sc AS (SELECT g.s, x.fold, x.passenger_id, x.survived, m.c, ln(m.n / m.nt) + {score} AS l
       FROM tr x JOIN m ON m.fo = x.fold CROSS JOIN grid g),
pr AS (SELECT s, fold, passenger_id, survived,
              (max(l) FILTER (WHERE c = 1) > max(l) FILTER (WHERE c = 0))::INTEGER AS pred FROM sc GROUP BY ALL),
fa AS (SELECT s, fold, avg((pred = survived)::INTEGER) AS acc FROM pr GROUP BY s, fold),
ma AS (SELECT s, avg(acc) AS mean_accuracy FROM fa GROUP BY s),
best AS (SELECT s FROM ma ORDER BY round(mean_accuracy, 12) DESC, s ASC LIMIT 1),
f0 AS (SELECT 0 AS fo, x.survived AS c, count(*) AS n, {sums} FROM tr x GROUP BY ALL),
f1 AS (SELECT *, {total} AS tot, sum(n) OVER () AS nt FROM f0),
tsc AS (SELECT x.passenger_id, x.survived, m.c, ln(m.n / m.nt) + {score} AS l
        FROM te x CROSS JOIN f1 m CROSS JOIN (SELECT s FROM best) g),
tp AS (SELECT passenger_id, survived,
              (max(l) FILTER (WHERE c = 1) > max(l) FILTER (WHERE c = 0))::INTEGER AS pred FROM tsc GROUP BY ALL),
ta AS (SELECT avg((pred = survived)::INTEGER) AS test_accuracy FROM tp)
SELECT ma.s AS smoothing, ma.mean_accuracy, ma.s = best.s AS chosen,
       CASE WHEN ma.s = best.s THEN ta.test_accuracy END AS test_accuracy
FROM ma CROSS JOIN best CROSS JOIN ta"""


GRID_SEARCH_NB_SMOOTHING_SQL = _grid_search_sql()


CLASS_FEATURES = ["male", "age", "log_fare"]


def fill_missing_class(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ticket class of every passenger outside the training rows, predicted from sex,
    age and fare by Gaussian naive Bayes over all classes; most of them have none on record.
    The confusion matrix of those whose class is known is written."""
    out_dir = out_dir or work_dir(spark, "fill_missing_class")
    rows = curated(spark, source_dir, ["pclass", "sex", "age", "fare"]).dropna(subset=["sex", "age", "fare"]).select(
        KEY, "pclass", (F.col("sex") == "male").cast("int").alias("male"), "age",
        F.log1p(F.greatest("fare", F.lit(0.0))).alias("log_fare"), split_by_share(KEY, 43, 28).alias("split"))
    trains = F.col("pclass").isNotNull() & (F.col("split") == "train")
    model = NB.fit_gaussian(rows.where(trains), "pclass", CLASS_FEATURES).without_flat_classes()
    predicted, probability = model.classify()
    path = os.path.join(out_dir, "predictions")
    rows.where(~trains).select(KEY, "pclass", predicted.alias("predicted"), probability.alias("probability")).write.parquet(path)
    filled = spark.read.parquet(path)
    filled.where("pclass is not null").groupBy("pclass", "predicted").count().write.parquet(os.path.join(out_dir, "confusion_matrix"))
    return filled


_CLASS_MOMENTS = ", ".join(f"avg({f}) AS m_{f}, stddev_samp({f}) AS s_{f}" for f in CLASS_FEATURES)
_CLASS_DENSITY = " ".join(f"- ln(s_{f}) - 0.5 * pow(({f} - m_{f}) / s_{f}, 2)" for f in CLASS_FEATURES)
FILL_MISSING_CLASS_SQL = f"""WITH {CURATED_CTE},
d AS (SELECT passenger_id, pclass, (sex = 'male')::INTEGER AS male, age, ln(1 + greatest(fare, 0)) AS log_fare,
             pclass IS NOT NULL AND {_h(43)} % 100 >= 28 AS trains
      FROM curated WHERE sex IS NOT NULL AND age IS NOT NULL AND fare IS NOT NULL),
prm AS (SELECT pclass AS c, count(*) AS n, {_CLASS_MOMENTS} FROM d WHERE trains GROUP BY pclass
        HAVING count(*) > 1 AND {" AND ".join(f"stddev_samp({f}) > 0" for f in CLASS_FEATURES)}),
joint AS (SELECT passenger_id, d.pclass, c, ln(n) {_CLASS_DENSITY} AS l FROM d, prm WHERE NOT trains),
top AS (SELECT passenger_id, pclass, c, l, max(l) OVER (PARTITION BY passenger_id) AS best FROM joint)
SELECT passenger_id, any_value(pclass) AS pclass, min(c) FILTER (WHERE l = best) AS predicted, 1 / sum(exp(l - best)) AS probability
FROM top GROUP BY passenger_id"""
