"""Evaluation of scored rows: confusion counts, derived rates, curves and areas.

Every operator takes a scored table and a list of grouping columns ``by``,
so many models, splits, folds or segments are evaluated in one job.  Counts
come from one partially aggregated group-by; curves and areas come from the
distinct scores of each group with bucketed running totals, so no group is
ever sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.ratios import ratio, ratio_or_zero
from tablelearn.operators.running import running_totals


def valid_score(score: str) -> Column:
    return F.col(score).isNotNull() & ~F.isnan(F.col(score))


def confusion_counts(scored: DataFrame, by: Sequence[str], label: str = "label",
                     prediction: str = "prediction", positive: int = 1) -> DataFrame:
    """``by`` + tp, tn, fp, fn and n, treating class ``positive`` as positive."""
    y = F.col(label) == positive
    p = F.col(prediction) == positive
    return (
        scored.where(F.col(prediction).isNotNull())
        .groupBy(*by)
        .agg(
            F.count_if(y & p).alias("tp"),
            F.count_if(~y & ~p).alias("tn"),
            F.count_if(~y & p).alias("fp"),
            F.count_if(y & ~p).alias("fn"),
            F.count(F.lit(1)).alias("n"),
        )
    )


def accuracy_from_counts(c: DataFrame) -> DataFrame:
    return c.withColumn("correct", F.col("tp") + F.col("tn")).withColumn(
        "accuracy", ratio(F.col("tp") + F.col("tn"), "n"))


def confusion_long(counts: DataFrame, by: Sequence[str], value: str = "n") -> DataFrame:
    """Four rows per group: (label, predicted, n) for every cell, empty cells 0."""
    cells = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) as (label, predicted, cell)"
    return counts.select(*by, "n", F.expr(cells)).select(
        *by, F.col("label").cast("int"), F.col("predicted").cast("int"),
        F.col("cell").cast("bigint").alias(value), F.col("n").alias("_total"))


def confusion_report(counts: DataFrame) -> DataFrame:
    """Kappa, sensitivity, specificity, predictive values, prevalence, detection
    rate and prevalence, balanced accuracy and F1; NULL where undefined."""
    tp, tn, fp, fn, n = (F.col(c) for c in ("tp", "tn", "fp", "fn", "n"))
    po = ratio(tp + tn, n)
    # Products of counts leave the range of 64-bit integers, so shares are multiplied instead.
    pe = ratio(tp + fp, n) * ratio(tp + fn, n) + ratio(tn + fn, n) * ratio(tn + fp, n)
    sens = ratio(tp, tp + fn)
    spec = ratio(tn, tn + fp)
    return counts.select(
        "*",
        ratio(po - pe, 1 - pe).alias("kappa"),
        sens.alias("sensitivity"),
        spec.alias("specificity"),
        ratio(tp, tp + fp).alias("ppv"),
        ratio(tn, tn + fn).alias("npv"),
        ratio(tp + fn, n).alias("prevalence"),
        ratio(tp, n).alias("detection_rate"),
        ratio(tp + fp, n).alias("detection_prevalence"),
        ((sens + spec) / 2).alias("balanced_accuracy"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def label_auc(counts: DataFrame) -> Column:
    """ROC area of 0/1 predictions used as scores = balanced accuracy."""
    return (ratio("tp", F.col("tp") + F.col("fn")) + ratio("tn", F.col("tn") + F.col("fp"))) / 2


def class_metrics(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Precision, recall and F1 with each class in turn as positive (0 when undefined)."""
    rows = []
    for c, (hit, pred_other, lab_other) in {0: ("tn", "fn", "fp"), 1: ("tp", "fp", "fn")}.items():
        precision = ratio_or_zero(F.col(hit), F.col(hit) + F.col(pred_other))
        recall = ratio_or_zero(F.col(hit), F.col(hit) + F.col(lab_other))
        rows.append(counts.select(*by, F.lit(c).alias("class_value"),
                                  precision.alias("precision"), recall.alias("recall")))
    out = rows[0].unionByName(rows[1])
    f1 = ratio_or_zero(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1)


def weighted_metrics(counts: DataFrame) -> DataFrame:
    """Support-weighted precision, recall, F1 and false positive rate over classes 0 and 1."""
    tp, tn, fp, fn, n = (F.col(c) for c in ("tp", "tn", "fp", "fn", "n"))
    n1, n0 = tp + fn, tn + fp
    prec1, rec1 = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, n1)
    prec0, rec0 = ratio_or_zero(tn, tn + fn), ratio_or_zero(tn, n0)
    f1_1 = ratio_or_zero(2 * prec1 * rec1, prec1 + rec1)
    f1_0 = ratio_or_zero(2 * prec0 * rec0, prec0 + rec0)
    fpr1 = ratio_or_zero(fp, n - n1)
    fpr0 = ratio_or_zero(fn, n - n0)
    w1, w0 = ratio(n1, n), ratio(n0, n)
    return counts.select(
        "*",
        (w0 * prec0 + w1 * prec1).alias("weighted_precision"),
        (w0 * rec0 + w1 * rec1).alias("weighted_recall"),
        (w0 * f1_0 + w1 * f1_1).alias("weighted_f1"),
        (w0 * fpr0 + w1 * fpr1).alias("weighted_fpr"),
    )


def threshold_counts(scored: DataFrame, by: Sequence[str], label: str = "label",
                     score: str = "score", positive: int = 1, negative: int = 0) -> DataFrame:
    """One row per group and distinct score t, in descending order.

    Columns: ``by``, threshold, point (1 for the highest score), p_at / n_at
    (positives and negatives scoring exactly t), tp / fp (scoring >= t), and
    the class totals pos / neg of the group.  NULL and NaN scores are left out.
    """
    by = list(by)
    if not by:
        scored = scored.withColumn("_all", F.lit(0))
        return threshold_counts(scored, ["_all"], label, score, positive, negative).drop("_all")
    per_score = (
        scored.where(valid_score(score))
        .groupBy(*by, F.col(score).alias("threshold"))
        .agg(
            F.count_if(F.col(label) == positive).alias("p_at"),
            F.count_if(F.col(label) == negative).alias("n_at"),
        )
        .withColumn("one", F.lit(1))
    )
    cum = running_totals(per_score, by, "threshold", ["p_at", "n_at", "one"], descending=True)
    totals = per_score.groupBy(*by).agg(F.sum("p_at").alias("pos"), F.sum("n_at").alias("neg"))
    joined = cum.join(totals, by)
    return joined.select(
        *by, "threshold",
        F.col("cum_one").cast("int").alias("point"),
        "p_at", "n_at",
        F.col("cum_p_at").cast("bigint").alias("tp"),
        F.col("cum_n_at").cast("bigint").alias("fp"),
        F.col("pos").cast("bigint"), F.col("neg").cast("bigint"),
    )


def threshold_metrics(tc: DataFrame) -> DataFrame:
    """Precision, recall, F1, F2 and false positive rate at each threshold."""
    tp, fp = F.col("tp"), F.col("fp")
    P = ratio(tp, tp + fp)
    R = ratio(tp, "pos")
    fbeta = lambda b2: F.when(P.isNull() | R.isNull(), F.lit(None)).otherwise(
        F.coalesce(F.try_divide((1 + b2) * P * R, b2 * P + R), F.lit(0.0)))
    return tc.select("*", P.alias("precision"), R.alias("recall"), fbeta(1.0).alias("f1"),
                     fbeta(4.0).alias("f2"), ratio(fp, "neg").alias("fpr"))


def roc_auc(tc: DataFrame, by: Sequence[str]) -> DataFrame:
    """Trapezoid ROC area per group (tied pairs count half); NULL without both classes."""
    contrib = F.col("n_at").cast("double") * (F.col("tp") - F.col("p_at") / 2.0)
    agg = tc.groupBy(*by).agg(
        F.sum(contrib).alias("_area"), F.first("pos").alias("pos"), F.first("neg").alias("neg"))
    return agg.select(*by, "pos", "neg", ratio("_area", F.col("pos").cast("double") * F.col("neg")).alias("auc"))


def pr_auc(tc: DataFrame, by: Sequence[str]) -> DataFrame:
    """Trapezoid area under precision-recall, per group with at least one positive.

    ``pr_auc`` starts the curve at (0, precision of the first point);
    ``pr_auc_one`` starts it at (0, 1).
    """
    tp, fp, pos = F.col("tp"), F.col("fp"), F.col("pos")
    prev_tp, prev_fp = tp - F.col("p_at"), fp - F.col("n_at")
    prec = tp / (tp + fp)
    rec = tp / pos
    prev_rec = prev_tp / pos
    prev_prec = F.try_divide(prev_tp.cast("double"), (prev_tp + prev_fp).cast("double"))
    first = (prev_tp + prev_fp) == 0
    step = rec - prev_rec
    area_first = F.when(first, step * prec).otherwise(step * (prec + prev_prec) / 2)
    area_one = F.when(first, step * (prec + 1.0) / 2).otherwise(step * (prec + prev_prec) / 2)
    agg = tc.where(pos > 0).groupBy(*by).agg(F.sum(area_first).alias("pr_auc"),
                                              F.sum(area_one).alias("pr_auc_one"))
    return agg


def roc_points(tc: DataFrame, by: Sequence[str]) -> DataFrame:
    """ROC curve with the origin as point 0; groups lacking a class are left out."""
    both = tc.where((F.col("pos") > 0) & (F.col("neg") > 0))
    pts = both.select(*by, "point", "threshold", ratio("fp", "neg").alias("fpr"),
                      ratio("tp", "pos").alias("tpr"))
    origin = both.select(*by).distinct().select(
        *by, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return pts.unionByName(origin)


def pr_points(tc: DataFrame, by: Sequence[str]) -> DataFrame:
    """Precision-recall curve; point 0 has recall 0 and the first point's precision."""
    withpos = tc.where(F.col("pos") > 0)
    pts = withpos.select(*by, "point", "threshold", ratio("tp", "pos").alias("recall"),
                         ratio("tp", F.col("tp") + F.col("fp")).alias("precision"))
    start = pts.where(F.col("point") == 1).select(
        *by, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("recall"), "precision")
    return pts.unionByName(start)
