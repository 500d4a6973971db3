"""Evaluation of logged model runs.

``run_scores`` holds one row per (run, passenger, split) with the label, the
run's score and its predicted class; ``model_runs`` describes each run.
Exact repeats of a score row count once.  Each job below is one
partially-aggregated pass over the scores, grouped by run and split, so all
runs are evaluated together however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.functions import stats
from tablelearn.functions.ratios import ratio
from tablelearn.models.newton_boost import bin_of
from tablelearn.operators import metrics as M
from tablelearn.operators.prepare import latest_versions
from tablelearn.operators.running import running_totals
from tablelearn.sources.tables import read_table

BY = ["run_id", "split"]


def scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct score rows (exact repeats removed)."""
    return read_table(spark, source_dir, "run_scores").distinct()


def _runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "model_runs")


def _counts(spark, source_dir, split: str | None = None) -> DataFrame:
    rs = scores(spark, source_dir)
    if split:
        rs = rs.where(F.col("split") == split)
    return M.confusion_counts(rs, BY, label="label", prediction="predicted")


DISTINCT_SCORES_CTE = "rs AS (SELECT DISTINCT * FROM run_scores)"
COUNTS_CTE = f"""{DISTINCT_SCORES_CTE},
c AS (
  SELECT run_id, split,
         count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn,
         count(*) AS n
  FROM rs WHERE predicted IS NOT NULL GROUP BY run_id, split)"""


def accuracy_by_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correct predictions, accuracy and error rate per run and split."""
    c = _counts(spark, source_dir)
    acc = ratio(F.col("tp") + F.col("tn"), "n")
    return c.select(*BY, "n", (F.col("tp") + F.col("tn")).alias("correct"),
                    acc.alias("accuracy"), (1 - acc).alias("error_rate"))


ACCURACY_BY_RUN_SQL = f"""WITH {DISTINCT_SCORES_CTE}
SELECT run_id, split, count(*) AS n,
       count(*) FILTER (WHERE predicted = label) AS correct,
       (count(*) FILTER (WHERE predicted = label))::DOUBLE / count(*) AS accuracy,
       1 - (count(*) FILTER (WHERE predicted = label))::DOUBLE / count(*) AS error_rate
FROM rs WHERE predicted IS NOT NULL GROUP BY run_id, split"""


def confusion_counts_by_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """TP, TN, FP, FN (class 1 positive) per run and split, in one pass."""
    return _counts(spark, source_dir).select(*BY, "tp", "tn", "fp", "fn")


CONFUSION_COUNTS_BY_RUN_SQL = f"WITH {COUNTS_CTE} SELECT run_id, split, tp, tn, fp, fn FROM c"


def confusion_matrix_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four (label, predicted, n) cells per run and split, empty cells as 0."""
    return M.confusion_long(_counts(spark, source_dir), BY).drop("_total")


CONFUSION_MATRIX_LONG_SQL = f"""WITH {DISTINCT_SCORES_CTE},
g AS (SELECT DISTINCT run_id, split FROM rs WHERE predicted IS NOT NULL),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(label, predicted))
SELECT g.run_id, g.split, cells.label, cells.predicted, count(r.run_id) AS n
FROM g CROSS JOIN cells
LEFT JOIN rs r ON r.run_id = g.run_id AND r.split = g.split AND r.label = cells.label
     AND r.predicted = cells.predicted
GROUP BY g.run_id, g.split, cells.label, cells.predicted"""


def confusion_proportions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each confusion cell as a share of its run and split."""
    long = M.confusion_long(_counts(spark, source_dir), BY)
    return long.select(*BY, "label", "predicted", ratio("n", "_total").alias("share"))


CONFUSION_PROPORTIONS_SQL = f"""WITH {DISTINCT_SCORES_CTE},
g AS (SELECT run_id, split, count(*) AS total FROM rs WHERE predicted IS NOT NULL GROUP BY ALL),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(label, predicted))
SELECT g.run_id, g.split, cells.label, cells.predicted, count(r.run_id)::DOUBLE / any_value(g.total) AS share
FROM g CROSS JOIN cells
LEFT JOIN rs r ON r.run_id = g.run_id AND r.split = g.split AND r.label = cells.label
     AND r.predicted = cells.predicted
GROUP BY g.run_id, g.split, cells.label, cells.predicted"""


REPORT_COLUMNS = ["kappa", "sensitivity", "specificity", "ppv", "npv", "prevalence",
                  "detection_rate", "detection_prevalence", "balanced_accuracy", "f1"]


def confusion_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kappa, sensitivity, specificity, predictive values, prevalence, detection
    measures, balanced accuracy and F1 per run and split."""
    return M.confusion_report(_counts(spark, source_dir)).select(*BY, *REPORT_COLUMNS)


CONFUSION_REPORT_SQL = f"""WITH {COUNTS_CTE},
r AS (SELECT *, (tp + tn)::DOUBLE / n AS po,
        ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp))::DOUBLE / (n * n) AS pe,
        CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END AS sens,
        CASE WHEN tn + fp > 0 THEN tn::DOUBLE / (tn + fp) END AS spec
      FROM c)
SELECT run_id, split,
  CASE WHEN pe <> 1 THEN (po - pe) / (1 - pe) END AS kappa,
  sens AS sensitivity, spec AS specificity,
  CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END AS ppv,
  CASE WHEN tn + fn > 0 THEN tn::DOUBLE / (tn + fn) END AS npv,
  (tp + fn)::DOUBLE / n AS prevalence, tp::DOUBLE / n AS detection_rate,
  (tp + fp)::DOUBLE / n AS detection_prevalence,
  (sens + spec) / 2 AS balanced_accuracy,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM r"""


def accuracy_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy with its exact 95% interval, no-information rate and its one-sided
    binomial test, and McNemar's test, per run and split."""
    return accuracy_tests_of(_counts(spark, source_dir), BY)


def accuracy_tests_of(counts: DataFrame, by: list[str]) -> DataFrame:
    """The tests of :func:`accuracy_tests` for any table of confusion counts."""
    c = counts.withColumn("k", F.col("tp") + F.col("tn"))
    nir = F.greatest(F.col("tp") + F.col("fn"), F.col("tn") + F.col("fp")) / F.col("n")
    disc = F.col("fp") + F.col("fn")
    mcn = F.when(disc > 0, F.pow(F.abs(F.col("fp") - F.col("fn")) - 1, 2) / disc)
    base = c.select(*by, "k", "n", ratio("k", "n").alias("accuracy"), nir.alias("nir"),
                    mcn.alias("mcnemar"))
    return base.select(
        *by, "accuracy",
        stats.ci_low("k", "n").alias("ci_low"),
        stats.ci_high("k", "n").alias("ci_high"),
        "nir",
        stats.binomial_tail("k", "n", "nir").alias("p_nir"),
        "mcnemar",
        F.when(F.col("mcnemar").isNotNull(), stats.chi2_tail_1df(F.coalesce("mcnemar", F.lit(0.0))))
        .alias("mcnemar_p"),
    )


def class_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precision, recall and F1 with each class as positive, per run and split."""
    return M.class_metrics(_counts(spark, source_dir), BY)


CLASS_METRICS_SQL = f"""WITH {COUNTS_CTE},
pc AS (
  SELECT run_id, split, 1 AS class_value,
    CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS precision,
    CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS recall FROM c
  UNION ALL
  SELECT run_id, split, 0,
    CASE WHEN tn + fn > 0 THEN tn::DOUBLE / (tn + fn) ELSE 0 END,
    CASE WHEN tn + fp > 0 THEN tn::DOUBLE / (tn + fp) ELSE 0 END FROM c)
SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM pc"""


def weighted_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Support-weighted precision, recall, F1 and false positive rate per run and split."""
    return M.weighted_metrics(_counts(spark, source_dir)).select(
        *BY, "weighted_precision", "weighted_recall", "weighted_f1", "weighted_fpr")


WEIGHTED_METRICS_SQL = f"""WITH {COUNTS_CTE},
k AS (
  SELECT run_id, split, n, tp + fn AS nc,
    CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS p,
    CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS r,
    CASE WHEN n - (tp + fn) > 0 THEN fp::DOUBLE / (n - (tp + fn)) ELSE 0 END AS fpr FROM c
  UNION ALL
  SELECT run_id, split, n, tn + fp,
    CASE WHEN tn + fn > 0 THEN tn::DOUBLE / (tn + fn) ELSE 0 END,
    CASE WHEN tn + fp > 0 THEN tn::DOUBLE / (tn + fp) ELSE 0 END,
    CASE WHEN n - (tn + fp) > 0 THEN fn::DOUBLE / (n - (tn + fp)) ELSE 0 END FROM c),
m AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f FROM k)
SELECT run_id, split,
  sum(nc::DOUBLE / n * p) AS weighted_precision, sum(nc::DOUBLE / n * r) AS weighted_recall,
  sum(nc::DOUBLE / n * f) AS weighted_f1, sum(nc::DOUBLE / n * fpr) AS weighted_fpr
FROM m GROUP BY run_id, split"""


def label_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC area of the 0/1 predictions (balanced accuracy) per run and split."""
    c = _counts(spark, source_dir)
    return c.select(*BY, M.label_auc(c).alias("label_auc"))


LABEL_AUC_SQL = f"""WITH {COUNTS_CTE}
SELECT run_id, split,
  CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp::DOUBLE / (tp + fn) + tn::DOUBLE / (tn + fp)) / 2 END AS label_auc
FROM c"""


def misclassified_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wrongly classified rows, marked 'fp' (label 0) or 'fn' (label 1)."""
    rs = scores(spark, source_dir).where(F.col("predicted").isNotNull() & (F.col("predicted") != F.col("label")))
    return rs.select("run_id", "passenger_id", "split", "label",
                     F.col("predicted").cast("int").alias("predicted"),
                     F.when(F.col("label") == 0, "fp").when(F.col("label") == 1, "fn").alias("outcome"))


MISCLASSIFIED_ROWS_SQL = f"""WITH {DISTINCT_SCORES_CTE}
SELECT run_id, passenger_id, split, label, predicted::INTEGER AS predicted,
       CASE WHEN label = 0 THEN 'fp' WHEN label = 1 THEN 'fn' END AS outcome
FROM rs WHERE predicted IS NOT NULL AND predicted <> label"""


def _thresholds(spark, source_dir, rs: DataFrame | None = None) -> DataFrame:
    rs = scores(spark, source_dir) if rs is None else rs
    return M.threshold_counts(rs, BY, label="label", score="score")


def threshold_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative TP and FP at every distinct score of each run and split."""
    return _thresholds(spark, source_dir).select(*BY, "threshold", "tp", "fp", "pos", "neg")


VALID_SCORES_CTE = f"""{DISTINCT_SCORES_CTE},
v AS (SELECT * FROM rs WHERE score IS NOT NULL AND NOT isnan(score)),
t AS (SELECT run_id, split, score AS threshold,
             count(*) FILTER (WHERE label = 1) AS p_at, count(*) FILTER (WHERE label = 0) AS n_at
      FROM v GROUP BY ALL),
tc AS (SELECT run_id, split, threshold, p_at, n_at,
         row_number() OVER w AS point,
         (sum(p_at) OVER w)::BIGINT AS tp, (sum(n_at) OVER w)::BIGINT AS fp,
         (sum(p_at) OVER (PARTITION BY run_id, split))::BIGINT AS pos,
         (sum(n_at) OVER (PARTITION BY run_id, split))::BIGINT AS neg
       FROM t
       WINDOW w AS (PARTITION BY run_id, split ORDER BY threshold DESC
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

THRESHOLD_COUNTS_SQL = f"WITH {VALID_SCORES_CTE} SELECT run_id, split, threshold, tp, fp, pos, neg FROM tc"


def threshold_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precision, recall, F1 and F2 at every distinct score of each run and split."""
    return M.threshold_metrics(_thresholds(spark, source_dir)).select(
        *BY, "threshold", "precision", "recall", "f1", "f2")


THRESHOLD_METRICS_SQL = f"""WITH {VALID_SCORES_CTE},
pr AS (SELECT *, tp::DOUBLE / (tp + fp) AS p, CASE WHEN pos > 0 THEN tp::DOUBLE / pos END AS r FROM tc)
SELECT run_id, split, threshold, p AS precision, r AS recall,
  CASE WHEN p IS NULL OR r IS NULL THEN NULL WHEN p + r = 0 THEN 0 ELSE 2 * p * r / (p + r) END AS f1,
  CASE WHEN p IS NULL OR r IS NULL THEN NULL WHEN 4 * p + r = 0 THEN 0 ELSE 5 * p * r / (4 * p + r) END AS f2
FROM pr"""


def roc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC points from (0, 0) through each distinct score to (1, 1)."""
    return M.roc_points(_thresholds(spark, source_dir), BY)


ROC_CURVE_SQL = f"""WITH {VALID_SCORES_CTE},
ok AS (SELECT * FROM tc WHERE pos > 0 AND neg > 0)
SELECT run_id, split, point::INTEGER AS point, threshold, fp::DOUBLE / neg AS fpr, tp::DOUBLE / pos AS tpr FROM ok
UNION ALL
SELECT DISTINCT run_id, split, 0, NULL::DOUBLE, 0.0, 0.0 FROM ok"""


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trapezoid ROC area from scores (ties count half) per run and split."""
    return M.roc_auc(_thresholds(spark, source_dir), BY)


ROC_AUC_SQL = f"""WITH {DISTINCT_SCORES_CTE},
v AS (SELECT * FROM rs WHERE score IS NOT NULL AND NOT isnan(score)),
g AS (SELECT run_id, split, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 0) AS neg FROM v GROUP BY ALL),
pairs AS (SELECT a.run_id, a.split,
             sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS s
          FROM v a JOIN v b ON a.run_id = b.run_id AND a.split = b.split AND a.label = 1 AND b.label = 0
          GROUP BY ALL)
SELECT g.run_id, g.split, pos, neg, CASE WHEN pos > 0 AND neg > 0 THEN s / (pos * neg) END AS auc
FROM g LEFT JOIN pairs USING (run_id, split)"""


def pr_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precision-recall points, starting at recall 0 with the first precision."""
    return M.pr_points(_thresholds(spark, source_dir), BY)


PR_CURVE_SQL = f"""WITH {VALID_SCORES_CTE},
ok AS (SELECT * FROM tc WHERE pos > 0),
pts AS (SELECT run_id, split, point::INTEGER AS point, threshold, tp::DOUBLE / pos AS recall,
               tp::DOUBLE / (tp + fp) AS precision FROM ok)
SELECT * FROM pts
UNION ALL
SELECT run_id, split, 0, NULL::DOUBLE, 0.0, precision FROM pts WHERE point = 1"""


def pr_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trapezoid precision-recall area, starting at the first precision and at 1."""
    return M.pr_auc(_thresholds(spark, source_dir), BY)


PR_AUC_SQL = f"""WITH {VALID_SCORES_CTE},
pts AS (SELECT run_id, split, point, tp::DOUBLE / pos AS r, tp::DOUBLE / (tp + fp) AS p FROM tc WHERE pos > 0),
seq AS (SELECT *, lag(r) OVER w AS r0, lag(p) OVER w AS p0,
               first_value(p) OVER w AS p1
        FROM pts WINDOW w AS (PARTITION BY run_id, split ORDER BY point))
SELECT run_id, split,
  sum(CASE WHEN point = 1 THEN r * p1 ELSE (r - r0) * (p + p0) / 2 END) AS pr_auc,
  sum(CASE WHEN point = 1 THEN r * (1 + p) / 2 ELSE (r - r0) * (p + p0) / 2 END) AS pr_auc_one
FROM seq GROUP BY run_id, split"""


def _scores_of_kind(spark, source_dir, kind: str) -> DataFrame:
    runs = _runs(spark, source_dir).where(F.col("score_kind") == kind).select("run_id")
    return scores(spark, source_dir).join(runs, "run_id", "left_semi")


def one_vs_rest_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per class of each probability-scored run: ROC area of that class's probability."""
    rs = _scores_of_kind(spark, source_dir, "probability").where(M.valid_score("score"))
    both = rs.select(*BY, F.lit(1).alias("class_value"), F.col("score").alias("prob"),
                     (F.col("label") == 1).cast("int").alias("target")).unionByName(
        rs.select(*BY, F.lit(0).alias("class_value"), (1 - F.col("score")).alias("prob"),
                  (F.col("label") == 0).cast("int").alias("target")))
    by = [*BY, "class_value"]
    tc = M.threshold_counts(both, by, label="target", score="prob")
    return M.roc_auc(tc, by).select(*by, "auc")


ONE_VS_REST_AUC_SQL = """WITH rs AS (SELECT DISTINCT s.* FROM run_scores s
             WHERE s.run_id IN (SELECT run_id FROM model_runs WHERE score_kind = 'probability')),
v AS (SELECT run_id, split, 1 AS class_value, score AS prob, (label = 1)::INT AS target FROM rs
      WHERE score IS NOT NULL AND NOT isnan(score)
      UNION ALL
      SELECT run_id, split, 0, 1 - score, (label = 0)::INT FROM rs
      WHERE score IS NOT NULL AND NOT isnan(score)),
g AS (SELECT run_id, split, class_value, count(*) FILTER (WHERE target = 1) AS pos,
             count(*) FILTER (WHERE target = 0) AS neg FROM v GROUP BY ALL),
pairs AS (SELECT a.run_id, a.split, a.class_value,
             sum(CASE WHEN a.prob > b.prob THEN 1.0 WHEN a.prob = b.prob THEN 0.5 ELSE 0.0 END) AS s
          FROM v a JOIN v b ON a.run_id = b.run_id AND a.split = b.split AND a.class_value = b.class_value
               AND a.target = 1 AND b.target = 0
          GROUP BY ALL)
SELECT g.run_id, g.split, g.class_value, CASE WHEN pos > 0 AND neg > 0 THEN s / (pos * neg) END AS auc
FROM g LEFT JOIN pairs USING (run_id, split, class_value)"""

# Candidate cut-offs: 0.30, 0.31, ..., 0.70.
CUTOFFS = [k / 100 for k in range(30, 71)]


def cutoff_errors(scored: DataFrame, by: list[str], label: str, score: str,
                  cutoffs: list[float] = CUTOFFS) -> DataFrame:
    """Errors at each cut-off c (score >= c means 1), for every group in ``by``.

    Each row is placed once among the sorted cut-offs (the number of cut-offs
    at or below its score), so the rows shrink to a histogram with at most
    ``len(cutoffs) + 1`` cells per group before anything is expanded.  A score that
    a model computes is computed once, not once per cut-off.
    """
    arr = F.array(*[F.lit(c) for c in cutoffs])
    hist = scored.groupBy(*by, bin_of(score, cutoffs, reached=True).alias("_idx")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))
    # predicted 1 at cut-off j (0-based) exactly when idx >= j + 1
    expanded = hist.select("*", F.posexplode(arr).alias("_j", "cutoff"))
    err = expanded.groupBy(*by, "cutoff").agg(
        F.sum(F.when(F.col("_idx") > F.col("_j"), F.col("_neg")).otherwise(F.col("_pos"))).alias("errors"),
        F.sum(F.col("_pos") + F.col("_neg")).alias("n"))
    return err.select(*by, "cutoff", F.col("errors").cast("bigint"), F.col("n").cast("bigint"))


def choose_cutoff(errors: DataFrame, by: list[str]) -> DataFrame:
    """Cut-off with the fewest errors per group, the lowest on ties."""
    best = errors.groupBy(*by).agg(F.min(F.struct("errors", "cutoff")).alias("_b"))
    return best.select(*by, F.col("_b.cutoff").alias("cutoff"), F.col("_b.errors").alias("errors"))


def best_cutoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per probability-scored run: the training cut-off in 0.30..0.70 with fewest
    errors (lowest on ties) and the test accuracy it gives."""
    rs = _scores_of_kind(spark, source_dir, "probability").where(M.valid_score("score"))
    errs = cutoff_errors(rs, BY, "label", "score")
    chosen = choose_cutoff(errs.where(F.col("split") == "train"), ["run_id"])
    test = errs.where(F.col("split") == "test").select(
        "run_id", "cutoff", F.col("errors").alias("_te"), F.col("n").alias("test_n"))
    out = chosen.join(test, ["run_id", "cutoff"], "left")
    return out.select(
        "run_id", "cutoff", F.col("errors").alias("train_errors"),
        F.coalesce("test_n", F.lit(0)).cast("bigint").alias("test_n"),
        ratio(F.col("test_n") - F.col("_te"), "test_n").alias("test_accuracy"))


BEST_CUTOFF_SQL = """WITH rs AS (SELECT DISTINCT s.* FROM run_scores s
             WHERE s.run_id IN (SELECT run_id FROM model_runs WHERE score_kind = 'probability')),
v AS (SELECT * FROM rs WHERE score IS NOT NULL AND NOT isnan(score)),
cuts AS (SELECT range::DOUBLE / 100.0 AS cutoff FROM range(30, 71)),
e AS (SELECT v.run_id, cuts.cutoff,
        count(*) FILTER (WHERE v.split = 'train' AND ((v.score >= cuts.cutoff) <> (v.label = 1))) AS train_errors,
        count(*) FILTER (WHERE v.split = 'train') AS train_n,
        count(*) FILTER (WHERE v.split = 'test') AS test_n,
        count(*) FILTER (WHERE v.split = 'test' AND ((v.score >= cuts.cutoff) = (v.label = 1))) AS test_correct
      FROM v CROSS JOIN cuts GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY train_errors, cutoff) AS rk
      FROM e WHERE train_n > 0)
SELECT run_id, cutoff, train_errors, test_n,
       CASE WHEN test_n > 0 THEN test_correct::DOUBLE / test_n END AS test_accuracy
FROM b WHERE rk = 1"""


def apply_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each logged score as a class at the run's cut-off (0 for margins, else 0.5),
    strictly (score > t) and inclusively (score >= t)."""
    runs = _runs(spark, source_dir).select(
        "run_id", F.when(F.col("score_kind") == "margin", 0.0).otherwise(0.5).alias("_t"))
    rs = scores(spark, source_dir).join(runs, "run_id")
    ok = M.valid_score("score")
    return rs.select(
        "run_id", "passenger_id", "split", "score",
        F.when(ok, (F.col("score") > F.col("_t")).cast("int")).alias("strict"),
        F.when(ok, (F.col("score") >= F.col("_t")).cast("int")).alias("inclusive"))


APPLY_THRESHOLD_SQL = """WITH rs AS (SELECT DISTINCT * FROM run_scores),
j AS (SELECT rs.*, CASE WHEN m.score_kind = 'margin' THEN 0.0 ELSE 0.5 END AS t
      FROM rs JOIN model_runs m USING (run_id))
SELECT run_id, passenger_id, split, score,
  CASE WHEN score IS NULL OR isnan(score) THEN NULL ELSE (score > t)::INT END AS strict,
  CASE WHEN score IS NULL OR isnan(score) THEN NULL ELSE (score >= t)::INT END AS inclusive
FROM j"""


def rescale_margins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Min-max rescaled margins per margin-scored run and split, class 1 above 0.5."""
    rs = _scores_of_kind(spark, source_dir, "margin")
    ok = M.valid_score("score")
    rng = rs.where(ok).groupBy(*BY).agg(F.min("score").alias("_lo"), F.max("score").alias("_hi"))
    j = rs.join(rng, BY, "left")
    scaled = F.when(ok & (F.col("_hi") != F.col("_lo")),
                    (F.col("score") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    return j.select("run_id", "passenger_id", "split", "score", scaled.alias("rescaled")).withColumn(
        "prediction", F.when(F.col("rescaled").isNotNull(), (F.col("rescaled") > 0.5).cast("int")))


RESCALE_MARGINS_SQL = """WITH rs AS (SELECT DISTINCT s.* FROM run_scores s
             WHERE s.run_id IN (SELECT run_id FROM model_runs WHERE score_kind = 'margin')),
r AS (SELECT run_id, split, min(score) AS lo, max(score) AS hi FROM rs
      WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY ALL),
j AS (SELECT rs.*, CASE WHEN rs.score IS NOT NULL AND NOT isnan(rs.score) AND r.hi <> r.lo
                        THEN (rs.score - r.lo) / (r.hi - r.lo) END AS rescaled
      FROM rs LEFT JOIN r USING (run_id, split))
SELECT run_id, passenger_id, split, score, rescaled,
       CASE WHEN rescaled IS NOT NULL THEN (rescaled > 0.5)::INT END AS prediction
FROM j"""


def _test_run_summary(spark, source_dir) -> DataFrame:
    rs = scores(spark, source_dir).where(F.col("split") == "test")
    counts = M.confusion_counts(rs, ["run_id"], label="label", prediction="predicted")
    aucs = M.roc_auc(M.threshold_counts(rs, ["run_id"], label="label", score="score"), ["run_id"])
    return counts, aucs


def run_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """All logged runs on their test rows: counts, accuracy, score AUC and label AUC,
    ranked by AUC (1 = best, NULL AUC last)."""
    counts, aucs = _test_run_summary(spark, source_dir)
    rs_runs = scores(spark, source_dir).where(F.col("split") == "test").select("run_id").distinct()
    runs = _runs(spark, source_dir).select("run_id", "algorithm", "framework")
    t = (rs_runs.join(runs, "run_id").join(counts, "run_id", "left")
         .join(aucs.select("run_id", "auc"), "run_id", "left"))
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    t = t.select("run_id", "algorithm", "framework", z("tp"), z("tn"), z("fp"), z("fn"), "auc")
    t = t.withColumn("label_auc", M.label_auc(t)).withColumn(
        "accuracy", ratio(F.col("tp") + F.col("tn"), F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")))
    # one row per run: the ranking window sees as many rows as there are runs
    rank = F.rank().over(Window.orderBy(F.col("auc").desc_nulls_last())).cast("int")
    return t.select("run_id", "algorithm", "framework", "tp", "tn", "fp", "fn", "accuracy", "auc",
                    "label_auc", rank.alias("auc_rank"))


RUN_LEADERBOARD_SQL = """WITH rs AS (SELECT DISTINCT * FROM run_scores WHERE split = 'test'),
c AS (SELECT run_id,
        count(*) FILTER (WHERE predicted IS NOT NULL AND label = 1 AND predicted = 1) AS tp,
        count(*) FILTER (WHERE predicted IS NOT NULL AND label = 0 AND predicted = 0) AS tn,
        count(*) FILTER (WHERE predicted IS NOT NULL AND label = 0 AND predicted = 1) AS fp,
        count(*) FILTER (WHERE predicted IS NOT NULL AND label = 1 AND predicted = 0) AS fn
      FROM rs GROUP BY run_id),
v AS (SELECT * FROM rs WHERE score IS NOT NULL AND NOT isnan(score)),
g AS (SELECT run_id, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM v GROUP BY ALL),
pairs AS (SELECT a.run_id, sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS s
          FROM v a JOIN v b ON a.run_id = b.run_id AND a.label = 1 AND b.label = 0 GROUP BY ALL),
a AS (SELECT g.run_id, CASE WHEN pos > 0 AND neg > 0 THEN s / (pos * neg) END AS auc
      FROM g LEFT JOIN pairs USING (run_id)),
t AS (SELECT c.run_id, m.algorithm, m.framework, tp, tn, fp, fn,
        CASE WHEN tp + tn + fp + fn > 0 THEN (tp + tn)::DOUBLE / (tp + tn + fp + fn) END AS accuracy,
        a.auc,
        CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp::DOUBLE / (tp + fn) + tn::DOUBLE / (tn + fp)) / 2 END AS label_auc
      FROM c JOIN model_runs m USING (run_id) LEFT JOIN a USING (run_id))
SELECT t.*, (rank() OVER (ORDER BY auc DESC NULLS LAST))::INTEGER AS auc_rank FROM t"""


def framework_pairs_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """R and Spark runs of the same algorithm side by side: test accuracy, label AUC
    and their differences.  The pairing runs on the per-run summary (one row
    per run), never on score rows."""
    rs = scores(spark, source_dir).where(F.col("split") == "test")
    c = M.confusion_counts(rs, ["run_id"], label="label", prediction="predicted")
    per_run = c.select("run_id", ratio(F.col("tp") + F.col("tn"), "n").alias("accuracy"),
                       M.label_auc(c).alias("label_auc")).join(
        _runs(spark, source_dir).select("run_id", "algorithm", "framework"), "run_id")
    r = per_run.where(F.col("framework") == "R").select(
        "algorithm", F.col("run_id").alias("r_run_id"), F.col("accuracy").alias("r_accuracy"),
        F.col("label_auc").alias("r_label_auc"))
    s = per_run.where(F.col("framework") == "Spark").select(
        "algorithm", F.col("run_id").alias("spark_run_id"), F.col("accuracy").alias("spark_accuracy"),
        F.col("label_auc").alias("spark_label_auc"))
    j = r.join(s, "algorithm")
    return j.select("algorithm", "r_run_id", "spark_run_id", "r_accuracy", "spark_accuracy",
                    (F.col("spark_accuracy") - F.col("r_accuracy")).alias("accuracy_diff"),
                    "r_label_auc", "spark_label_auc",
                    (F.col("spark_label_auc") - F.col("r_label_auc")).alias("label_auc_diff"))


FRAMEWORK_PAIRS_COMPARISON_SQL = """WITH rs AS (SELECT DISTINCT * FROM run_scores WHERE split = 'test'),
c AS (SELECT run_id, count(*) AS n,
        count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp,
        count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn,
        count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
        count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn
      FROM rs WHERE predicted IS NOT NULL GROUP BY run_id),
p AS (SELECT c.run_id, m.algorithm, m.framework, (tp + tn)::DOUBLE / n AS acc,
        CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp::DOUBLE / (tp + fn) + tn::DOUBLE / (tn + fp)) / 2 END AS lauc
      FROM c JOIN model_runs m USING (run_id))
SELECT r.algorithm, r.run_id AS r_run_id, s.run_id AS spark_run_id, r.acc AS r_accuracy, s.acc AS spark_accuracy,
       s.acc - r.acc AS accuracy_diff, r.lauc AS r_label_auc, s.lauc AS spark_label_auc,
       s.lauc - r.lauc AS label_auc_diff
FROM p r JOIN p s ON r.algorithm = s.algorithm AND r.framework = 'R' AND s.framework = 'Spark'"""


def _sailings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sailing of every passenger's latest manifest version."""
    manifest = read_table(spark, source_dir, "manifest").select("passenger_id", "recorded_at", "sailing_id")
    return latest_versions(manifest, "passenger_id", "recorded_at").select("passenger_id", "sailing_id")


def cutoff_by_sailing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per probability-scored run and sailing: the cut-off in 0.30..0.70 with fewest
    training errors (lowest on ties) and the test accuracy it gives there."""
    by = ["run_id", "sailing_id"]
    rs = _scores_of_kind(spark, source_dir, "probability").where(M.valid_score("score"))
    errs = cutoff_errors(rs.join(_sailings(spark, source_dir), "passenger_id"), [*by, "split"], "label", "score")
    best = errs.where(F.col("split") == "train").groupBy(*by).agg(F.min(F.struct("errors", "cutoff", "n")).alias("best"))
    chosen = best.select(*by, "best.cutoff", F.col("best.errors").alias("train_errors"), F.col("best.n").alias("train_n"))
    test = errs.where(F.col("split") == "test").select(*by, "cutoff", F.col("errors").alias("test_errors"), F.col("n").alias("test_n"))
    return chosen.join(test, [*by, "cutoff"], "left").select(
        *by, "train_n", "cutoff", "train_errors", F.coalesce("test_n", F.lit(0)).cast("bigint").alias("test_n"),
        ratio(F.col("test_n") - F.col("test_errors"), "test_n").alias("test_accuracy"))


CUTOFF_BY_SAILING_SQL = """WITH rs AS (SELECT DISTINCT s.* FROM run_scores s
  JOIN model_runs m ON m.run_id = s.run_id AND m.score_kind = 'probability' WHERE score IS NOT NULL AND NOT isnan(score)),
v AS (SELECT passenger_id, arg_max(sailing_id, recorded_at) AS sailing_id FROM manifest GROUP BY passenger_id),
e AS (SELECT run_id, sailing_id, split, k / 100.0::DOUBLE AS cutoff, count(*) AS n,
        count(*) FILTER (WHERE (score >= k / 100.0::DOUBLE) <> (label = 1)) AS errors
      FROM rs JOIN v USING (passenger_id) CROSS JOIN range(30, 71) r(k) GROUP BY ALL),
b AS (SELECT * FROM e WHERE split = 'train'
      QUALIFY row_number() OVER (PARTITION BY run_id, sailing_id ORDER BY errors, cutoff) = 1)
SELECT b.run_id, b.sailing_id, b.n AS train_n, b.cutoff, b.errors AS train_errors, coalesce(t.n, 0) AS test_n,
  (t.n - t.errors)::DOUBLE / t.n AS test_accuracy
FROM b LEFT JOIN e t ON t.split = 'test' AND t.run_id = b.run_id AND t.sailing_id = b.sailing_id AND t.cutoff = b.cutoff"""


def calibration_by_decile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean score and observed positive rate of every run's test rows, by decile of the score.

    Equal scores share a decile, so ties can leave deciles empty."""
    rs = scores(spark, source_dir).where((F.col("split") == "test") & M.valid_score("score"))
    distinct = rs.groupBy("run_id", "score").agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("pos"))
    ranked = running_totals(distinct, ["run_id"], "score", ["n"], descending=False)
    totals = distinct.groupBy("run_id").agg(F.sum("n").alias("rows"))
    decile = F.floor(10 * (F.col("cum_n") - F.col("n")) / F.col("rows")) + 1
    return (ranked.join(totals, "run_id").groupBy("run_id", decile.cast("int").alias("decile"))
            .agg(F.sum("n").alias("n"), (F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("mean_score"),
                 (F.sum("pos") / F.sum("n")).alias("positive_rate")))


CALIBRATION_BY_DECILE_SQL = """WITH rs AS (SELECT DISTINCT * FROM run_scores
  WHERE split = 'test' AND score IS NOT NULL AND NOT isnan(score)),
d AS (SELECT *, (10 * (rank() OVER (PARTITION BY run_id ORDER BY score) - 1)) // count(*) OVER (PARTITION BY run_id) + 1 AS decile
      FROM rs)
SELECT run_id, decile, count(*) AS n, avg(score) AS mean_score, avg((label = 1)::INT) AS positive_rate
FROM d GROUP BY run_id, decile"""


def metrics_by_sailing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test-row metrics of every run per sailing of the scored passenger.

    The sailing comes from each passenger's latest manifest version.  The
    group-by is partially aggregated, so the sailing that holds a large share
    of passengers is pre-summed in every map task before the shuffle.
    """
    rs = scores(spark, source_dir).where((F.col("split") == "test") & F.col("predicted").isNotNull())
    j = rs.join(_sailings(spark, source_dir), "passenger_id")
    c = M.confusion_counts(j, ["run_id", "sailing_id"], label="label", prediction="predicted")
    return c.select("run_id", "sailing_id", "n", "tp", "tn", "fp", "fn",
                    ratio(F.col("tp") + F.col("tn"), "n").alias("accuracy"),
                    M.label_auc(c).alias("label_auc"))


METRICS_BY_SAILING_SQL = """WITH rs AS (SELECT DISTINCT * FROM run_scores WHERE split = 'test'),
s AS (SELECT passenger_id, arg_max(sailing_id, recorded_at) AS sailing_id FROM manifest GROUP BY passenger_id),
j AS (SELECT rs.*, s.sailing_id FROM rs JOIN s USING (passenger_id) WHERE predicted IS NOT NULL),
c AS (SELECT run_id, sailing_id, count(*) AS n,
        count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp,
        count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn,
        count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
        count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn
      FROM j GROUP BY ALL)
SELECT run_id, sailing_id, n, tp, tn, fp, fn, (tp + tn)::DOUBLE / n AS accuracy,
  CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp::DOUBLE / (tp + fn) + tn::DOUBLE / (tn + fp)) / 2 END AS label_auc
FROM c"""

# Histogram resolution and allowed error of the approximate ROC area.
APPROX_BINS = 1 << 14
APPROX_TOLERANCE = 0.005


def approx_roc_auc(spark: SparkSession, source_dir: str, bins: int = APPROX_BINS,
                   tolerance: float = APPROX_TOLERANCE) -> DataFrame:
    """ROC area per run and split from equal-width score histograms.

    Rows collapse to at most ``bins`` cells per group (a partial aggregate),
    and the area is computed from the cells with pairs inside a cell counted
    half.  The error is bounded by half the share of positive-negative pairs
    that fall in cells holding more than one distinct score; a group whose
    bound exceeds ``tolerance`` is recomputed exactly, so the result is always
    within the tolerance.
    """
    rs = scores(spark, source_dir).where(M.valid_score("score"))
    rng = rs.groupBy(*BY).agg(F.min("score").alias("_lo"), F.max("score").alias("_hi"))
    width = F.col("_hi") - F.col("_lo")
    cell = F.when(width > 0, F.least(F.floor((F.col("score") - F.col("_lo")) / width * bins),
                                     F.lit(bins - 1))).otherwise(F.lit(0)).cast("int")
    hist = rs.join(rng, BY).groupBy(*BY, cell.alias("cell")).agg(
        F.count_if(F.col("label") == 1).alias("p_at"), F.count_if(F.col("label") == 0).alias("n_at"),
        (F.min("score") < F.max("score")).alias("mixed"))
    w = Window.partitionBy(*BY).orderBy(F.col("cell").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("tp", F.sum("p_at").over(w))
    agg = cum.groupBy(*BY).agg(
        F.sum("p_at").alias("pos"), F.sum("n_at").alias("neg"),
        F.sum(F.col("n_at") * (F.col("tp") - F.col("p_at") / 2.0)).alias("_area"),
        F.sum(F.when(F.col("mixed"), F.col("p_at").cast("double") * F.col("n_at")).otherwise(0)).alias("_mixed_pairs"))
    approx = agg.select(*BY, F.col("pos").cast("bigint"), F.col("neg").cast("bigint"),
                        ratio("_area", F.col("pos").cast("double") * F.col("neg")).alias("auc"),
                        ratio(F.col("_mixed_pairs") / 2.0, F.col("pos").cast("double") * F.col("neg")).alias("_bound"))
    approx = approx.where((F.col("pos") > 0) & (F.col("neg") > 0)).cache()
    loose = [tuple(r) for r in approx.where(F.col("_bound") > tolerance).select(*BY).collect()]
    result = approx.where(F.col("_bound") <= tolerance).drop("_bound")
    if loose:
        keys = spark.createDataFrame(loose, "run_id bigint, split string")
        exact = M.roc_auc(M.threshold_counts(rs.join(keys, BY, "left_semi"), BY), BY)
        result = result.unionByName(exact.select(*BY, "pos", "neg", "auc"))
    return result


def run_params_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each run's 'key=value;...' parameter text as (param, value) rows, plus its seed."""
    runs = _runs(spark, source_dir)
    pairs = runs.select("run_id", "algorithm", "framework",
                        F.explode(F.split("params", ";")).alias("_p")).where(F.trim("_p") != "")
    pairs = pairs.select(
        "run_id", "algorithm", "framework",
        F.trim(F.substring_index("_p", "=", 1)).alias("param"),
        F.when(F.instr("_p", "=") > 0, F.trim(F.expr("substring(_p, instr(_p, '=') + 1)"))).alias("value"))
    seeds = runs.select("run_id", "algorithm", "framework", F.lit("seed").alias("param"),
                        F.col("seed").cast("string").alias("value"))
    return pairs.unionByName(seeds)


RUN_PARAMS_TABLE_SQL = """SELECT run_id, algorithm, framework, trim(split_part(p, '=', 1)) AS param,
       CASE WHEN strpos(p, '=') > 0 THEN trim(substr(p, strpos(p, '=') + 1)) END AS value
FROM model_runs, unnest(string_split(params, ';')) AS t(p) WHERE trim(p) <> ''
UNION ALL
SELECT run_id, algorithm, framework, 'seed', seed::VARCHAR FROM model_runs"""


def run_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every two runs compared on the test passengers they share: how often they
    predict the same, and McNemar's test of which is right more often.

    Each passenger is one row of a matrix with a column per run.  The counts of
    all run pairs are products of such matrices, summed over the tasks, so no
    pairs are made per passenger.
    """
    once = scores(spark, source_dir).where("split = 'test' and predicted is not null and not isnan(predicted)").groupBy("passenger_id", "run_id").agg(
        F.count("*").alias("n"), F.first("label").alias("label"), F.first("predicted").alias("predicted")).where("n = 1")
    said = F.struct(F.col("run_id").alias("run"), (F.col("label") == F.col("predicted")).alias("right"), (F.col("predicted") == 1).alias("positive"))
    runs = np.array(sorted(r["run_id"] for r in once.select("run_id").distinct().collect()), np.int64)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((5, len(runs), len(runs)))
        for batch in batches:
            rows = batch.column(0)
            passenger = np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy())
            run, right, positive = (c.to_numpy(zero_copy_only=False) for c in rows.flatten().flatten())
            there, good, one = (np.zeros((len(rows), len(runs))) for _ in range(3))
            at = passenger, np.searchsorted(runs, run)
            there[at], good[at], one[at] = 1, right, positive
            bad, zero = there - good, there - one
            totals += [good.T @ good, good.T @ bad, bad.T @ good, bad.T @ bad, one.T @ one + zero.T @ zero]
        first, second = np.triu_indices(len(runs), 1)
        yield pa.RecordBatch.from_arrays([pa.array(runs[first]), pa.array(runs[second]), *[pa.array(t[first, second].astype(np.int64)) for t in totals]],
                                         names=names)

    counts = ["both_right", "only_first", "only_second", "both_wrong", "same"]
    names = ["first_run_id", "second_run_id", *counts]
    sums = once.groupBy("passenger_id").agg(F.collect_list(said).alias("said")).select("said").mapInArrow(
        multiply, ", ".join(f"{name} long" for name in names)).groupBy(*names[:2]).agg(*[F.sum(c).alias(c) for c in counts])
    differ = F.col("only_first") + F.col("only_second")
    tested = sums.withColumn("n", sum(F.col(c) for c in counts[:4])).where("n > 0").withColumn(
        "mcnemar", F.when(differ > 0, F.pow(F.abs(F.col("only_first") - F.col("only_second")) - 1, 2) / differ))
    return tested.select(*names[:2], "n", *counts[:4], ratio("same", "n").alias("agreement"), "mcnemar",
                         F.when(F.col("mcnemar").isNotNull(), stats.chi2_tail_1df(F.coalesce("mcnemar", F.lit(0.0)))).alias("mcnemar_p"))
