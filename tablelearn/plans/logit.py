"""Logistic regression jobs: hold-out evaluation, coefficient tables, the
jackknife, cross-validated ridge penalties and threshold curves.

All fits use the batched Newton solver: every fold, penalty or jackknife
replicate of a job is fitted in the same passes over the data.
"""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.ratios import ratio
from tablelearn.functions.hashing import key_hash
from tablelearn.models.influence import coefficient_shifts
from tablelearn.models.logistic import ModelSpec, fit_logistic, fit_logistic_batch, held_out_margins, null_deviance
from tablelearn.operators import metrics as M
from tablelearn.operators.prepare import fit_standardizer, fold_standardizers, standardized
from tablelearn.operators.split import assign_folds, split_by_share
from tablelearn.plans.ingest import LIBSVM_FEATURES, parse_libsvm, read_status, write_lines
from tablelearn.plans.passengers import CORE_FEATURES, KEY, complete_core
from tablelearn.session import work_dir

GLM_FEATURES = ["pclass", "male", "age", "sibsp", "parch", "fare"]
JACKKNIFE_GROUPS = 10
RIDGE_FOLDS = 10
# Penalty grid 10^(k/4), k = -16 .. 0.
RIDGE_GRID = [10 ** (k / 4) for k in range(-16, 1)]
LASSO_FOLDS = 10
LASSO_STEPS = range(-16, 1)
DIRECTIONS = 3


def _one_group(df: DataFrame) -> DataFrame:
    return df.withColumn("_g", F.lit(0))


def holdout_summary(scored: DataFrame, n_train: int) -> DataFrame:
    """One row: n_train, n_test, confusion counts, accuracy and ROC area."""
    g = _one_group(scored)
    counts = M.confusion_counts(g, ["_g"])
    auc = M.roc_auc(M.threshold_counts(g, ["_g"], score="probability"), ["_g"])
    return counts.join(auc.select("_g", "auc"), "_g", "left").select(
        F.lit(n_train).cast("bigint").alias("n_train"), F.col("n").alias("n_test"), "tp", "tn", "fp", "fn",
        ratio(F.col("tp") + F.col("tn"), "n").alias("accuracy"), "auc")


def logit_glm_holdout(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unpenalised logistic model with intercept on six features: held-out counts,
    accuracy and AUC; writes the test predictions."""
    out_dir = out_dir or work_dir(spark, "logit_glm_holdout")
    core = complete_core(spark, source_dir).cache()
    train = core.where(F.col("split") == "train")
    fit = fit_logistic(train, "survived", GLM_FEATURES)
    test = core.where(F.col("split") == "test")
    scored = test.select(KEY, F.col("survived").alias("label"), fit.probability(GLM_FEATURES).alias("probability"))
    scored = scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    scored.write.parquet(os.path.join(out_dir, "predictions"))
    return holdout_summary(spark.read.parquet(os.path.join(out_dir, "predictions")), fit.n)


def glm_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimates, standard errors, z and p values, deviances and AIC as rows."""
    train = complete_core(spark, source_dir).where(F.col("split") == "train").cache()
    fit = fit_logistic(train, "survived", GLM_FEATURES)
    se = fit.standard_errors()
    null_dev = null_deviance(train, "survived")
    dev = fit.deviance()
    aic = dev + 2 * len(fit.coef)
    rows = []
    for term, est, s in zip(["intercept", *GLM_FEATURES], fit.coef, se):
        z = est / s
        rows.append((term, float(est), float(s), float(z), math.erfc(abs(z) / math.sqrt(2.0)), null_dev, dev, aic))
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, z double, p_value double, "
                                       "null_deviance double, residual_deviance double, aic double")


def logit_jackknife(spark: SparkSession, source_dir: str) -> DataFrame:
    """Jackknife bias and standard error of each coefficient over ten hash groups.

    The full fit and the ten delete-one-group fits run as one batch: each row
    belongs to the full model and to the nine replicates that keep its group.
    """
    train = complete_core(spark, source_dir).where(F.col("split") == "train") \
        .withColumn("_grp", (key_hash("jk", KEY) % JACKKNIFE_GROUPS).cast("int")).cache()
    specs = [ModelSpec(F.lit(True))] + [ModelSpec(F.col("_grp") != g) for g in range(JACKKNIFE_GROUPS)]
    fits = fit_logistic_batch(train, "survived", GLM_FEATURES, specs)
    est = fits[0].coef
    reps = np.array([f.coef for f in fits[1:]])
    g = JACKKNIFE_GROUPS
    mean = reps.mean(axis=0)
    bias = (g - 1) * (mean - est)
    se = np.sqrt((g - 1) / g * ((reps - mean) ** 2).sum(axis=0))
    rows = [(t, float(e), float(m), float(b), float(s))
            for t, e, m, b, s in zip(["intercept", *GLM_FEATURES], est, mean, bias, se)]
    return spark.createDataFrame(rows, "term string, estimate double, jk_mean double, bias double, std_error double")


def logit_row_influence(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """How far each coefficient moves, in standard errors, when one training passenger is left out.

    Each coefficient's delete-one jackknife standard error is written.
    """
    out_dir = out_dir or work_dir(spark, "logit_row_influence")
    train = complete_core(spark, source_dir).where(F.col("split") == "train").select(KEY, "survived", *GLM_FEATURES).cache()
    fit = fit_logistic(train, "survived", GLM_FEATURES)
    path, terms = os.path.join(out_dir, "shifts"), ["intercept", *GLM_FEATURES]
    coefficient_shifts(train, KEY, "survived", GLM_FEATURES, fit).write.parquet(path)
    train.unpersist()
    shifts = spark.read.parquet(path)
    spread = shifts.agg(*[F.var_pop(F.col("shifts")[i]).alias(t) for i, t in enumerate(terms)]).first()
    spark.createDataFrame([(t, math.sqrt((fit.n - 1) * (v or 0.0))) for t, v in zip(terms, spread)],
                          "term string, std_error double").write.parquet(os.path.join(out_dir, "jackknife"))
    moved = [F.col("shifts")[i] / float(se) for i, se in enumerate(fit.standard_errors())]
    return shifts.select(KEY, F.greatest(*map(F.abs, moved)).alias("influence"), *[m.alias(f"shift_{t}") for m, t in zip(moved, terms)])


def _standardizer_for(df: DataFrame, features, weights_col: str | None = None):
    stats = fit_standardizer(df, features)
    return [stats[f][0] for f in features], [stats[f][1] for f in features]


def ridge_logit_cv(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten-fold cross-validated L2 penalty for standardised logistic regression.

    All 10 x 17 (fold, penalty) models are fitted in one batch; each fold's
    features are standardised with the statistics of its own fitting rows.
    The CV error of every penalty is written to ``out_dir/cv_errors``.
    """
    out_dir = out_dir or work_dir(spark, "ridge_logit_cv")
    core = complete_core(spark, source_dir).withColumn("fold", assign_folds(KEY, RIDGE_FOLDS)).cache()
    train = core.where(F.col("split") == "train")
    feats = CORE_FEATURES
    # per-fold sums give each fold's complement statistics in one pass
    sums = train.groupBy("fold").agg(F.count(F.lit(1)).alias("n"),
                                     *[F.sum(F.col(f).cast("double")).alias(f"s_{f}") for f in feats],
                                     *[F.sum(F.col(f).cast("double") ** 2).alias(f"q_{f}") for f in feats]).collect()
    scaling = {}
    for f_out in range(RIDGE_FOLDS):
        rows = [r for r in sums if r["fold"] != f_out]
        n = sum(r["n"] for r in rows)
        means, sds = [], []
        for f in feats:
            s = sum(r[f"s_{f}"] for r in rows)
            q = sum(r[f"q_{f}"] for r in rows)
            m = s / n
            means.append(m)
            sds.append(math.sqrt(max(q - n * m * m, 0.0) / (n - 1)))
        scaling[f_out] = (means, sds)
    specs, keys = [], []
    for f_out in range(RIDGE_FOLDS):
        others = F.col("fold") != f_out
        for lam in RIDGE_GRID:
            specs.append(ModelSpec(others, lam, *scaling[f_out]))
            keys.append((f_out, lam))
    fits = fit_logistic_batch(train, "survived", feats, specs)
    # pooled held-out misclassification per penalty
    fitted = dict(zip(keys, fits))
    held_out = held_out_margins(train, feats, "fold", [[fitted[f_out, lam] for lam in RIDGE_GRID] for f_out in range(RIDGE_FOLDS)])
    wrong = (F.col("margin") > 0).cast("int") != F.col("survived")
    errs = {r["setting"]: r["error"] for r in held_out.groupBy("setting").agg(F.avg(wrong.cast("double")).alias("error")).collect()}
    cv = [(lam, float(errs[j])) for j, lam in enumerate(RIDGE_GRID)]
    spark.createDataFrame(cv, "lambda double, cv_error double").write.parquet(
        os.path.join(out_dir, "cv_errors"))
    best_lam, best_err = min(cv, key=lambda t: (t[1], -t[0]))
    means, sds = _standardizer_for(train, feats)
    final = fit_logistic(train, "survived", feats, l2=best_lam, center=means, scale=sds)
    test = core.where(F.col("split") == "test")
    scored = test.select(F.col("survived").alias("label"),
                         (final.probability(feats) > 0.5).cast("int").alias("prediction"))
    c = M.confusion_counts(_one_group(scored), ["_g"])
    return c.select(F.lit(best_lam).alias("lambda"), F.lit(best_err).alias("cv_error"),
                    ratio("tn", "n").alias("tn"), ratio("fp", "n").alias("fp"), ratio("fn", "n").alias("fn"),
                    ratio("tp", "n").alias("tp"), M.label_auc(c).alias("label_auc"))


def _scored_test(test: DataFrame, probability, n_train: int, out_dir: str) -> DataFrame:
    """Score test rows, write the predictions, their counts, accuracy and AUC, and the confusion matrix."""
    scored = test.select(KEY, F.col("survived").alias("label"), probability.alias("probability"))
    path = os.path.join(out_dir, "predictions")
    scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int")).write.parquet(path)
    scored = test.sparkSession.read.parquet(path)
    holdout_summary(scored, n_train).write.parquet(os.path.join(out_dir, "report"))
    M.confusion_long(M.confusion_counts(_one_group(scored), ["_g"]), ["_g"]).drop("_g", "_total").write.parquet(
        os.path.join(out_dir, "confusion_matrix"))
    return scored


def lasso_path_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coefficients of the L1-penalised logistic model at 17 penalties, with the
    ten-fold cross-validated log loss of each and the one that makes it smallest.

    All penalties and folds are fitted in the same passes.  Each model's features
    are standardised over its own fitting rows.  The chosen model's test
    predictions, confusion matrix, accuracy and AUC are written.
    """
    out_dir = out_dir or work_dir(spark, "lasso_path_job")
    core = complete_core(spark, source_dir).withColumn("fold", assign_folds(KEY, LASSO_FOLDS)).cache()
    train = core.where(F.col("split") == "train")
    scaling = fold_standardizers(train, GLM_FEATURES, "fold", LASSO_FOLDS)
    keys = [(fold, k) for fold in [None, *range(LASSO_FOLDS)] for k in LASSO_STEPS]
    rows = {fold: F.lit(True) if fold is None else F.col("fold") != fold for fold in [None, *range(LASSO_FOLDS)]}
    specs = [ModelSpec(rows[fold], 0.0, *scaling[fold], l1=10 ** (k / 4)) for fold, k in keys]
    fits = dict(zip(keys, fit_logistic_batch(train, "survived", GLM_FEATURES, specs, tol=1e-7)))

    held_out = held_out_margins(train, GLM_FEATURES, "fold", [[fits[fold, k] for k in LASSO_STEPS] for fold in range(LASSO_FOLDS)])
    signed = F.when(F.col("survived") == 1, -F.col("margin")).otherwise(F.col("margin"))
    loss = F.avg(F.greatest(signed, F.lit(0.0)) + F.log1p(F.exp(-F.abs(signed)))).alias("loss")
    found = {row["setting"]: row["loss"] for row in held_out.groupBy("setting").agg(loss).collect()}
    losses = {k: found.get(place) for place, k in enumerate(LASSO_STEPS)}
    chosen = min((k for k in LASSO_STEPS if losses[k] is not None), key=lambda k: (losses[k], -k), default=max(LASSO_STEPS))
    best = fits[None, chosen]
    _scored_test(core.where(F.col("split") == "test"), best.probability(GLM_FEATURES), best.n, out_dir)
    rows = [(k, 10 ** (k / 4), term, float(value), losses[k], k == chosen)
            for k in LASSO_STEPS for term, value in zip(["intercept", *GLM_FEATURES], fits[None, k].coef)]
    return spark.createDataFrame(rows, "k int, lambda double, term string, coefficient double, cv_loss double, chosen boolean")


def singular_directions(df: DataFrame, features: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Singular values, greatest first, and right singular vectors (as rows) of the columns' matrix.

    They follow from the products of all column pairs, one aggregate however many rows there are.
    """
    pairs = [(a, b) for a in range(len(features)) for b in range(a, len(features))]
    sums = df.agg(*[F.sum(F.col(features[a]) * F.col(features[b])).alias(f"p{a}_{b}") for a, b in pairs]).first()
    products = np.zeros((len(features), len(features)))
    for (a, b), value in zip(pairs, sums):
        products[a, b] = products[b, a] = value or 0.0
    squares, vectors = np.linalg.eigh(products)
    return np.sqrt(np.maximum(squares[::-1], 0.0)), vectors.T[::-1]


def svd_logit_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Logistic model on the three strongest singular directions of the standardised
    features: held-out probabilities and classes.

    Writes all singular values with their shares of variance and vectors, the
    projected rows, the confusion matrix, accuracy and AUC.  A feature that does
    not vary in the training rows counts as 0.
    """
    out_dir = out_dir or work_dir(spark, "svd_logit_job")
    core = complete_core(spark, source_dir)
    stats = fit_standardizer(core.where(F.col("split") == "train"), CORE_FEATURES)
    scaled = core.select(KEY, "split", "survived", *[F.coalesce(standardized(f, *stats[f]), F.lit(0.0)).alias(f) for f in CORE_FEATURES])
    values, vectors = singular_directions(scaled.where(F.col("split") == "train"), CORE_FEATURES)
    whole = float((values ** 2).sum()) or 1.0
    spark.createDataFrame([(i + 1, float(v), float(v * v) / whole, *map(float, vector)) for i, (v, vector) in enumerate(zip(values, vectors))],
                          "direction int, singular_value double, variance_share double, " + ", ".join(f"{f} double" for f in CORE_FEATURES)
                          ).write.parquet(os.path.join(out_dir, "directions"))
    names = [f"direction_{i + 1}" for i in range(DIRECTIONS)]
    path = os.path.join(out_dir, "projected")
    scaled.select(KEY, "split", "survived", *[sum(F.lit(float(w)) * F.col(f) for w, f in zip(vector, CORE_FEATURES)).alias(name)
                                              for name, vector in zip(names, vectors)]).write.parquet(path)
    projected = spark.read.parquet(path)
    fit = fit_logistic(projected.where(F.col("split") == "train"), "survived", names)
    return _scored_test(projected.where(F.col("split") == "test"), fit.probability(names), fit.n, out_dir)


def logit_lbfgs_curves(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Logistic model without intercept or penalty; precision, recall, F1, F2 and
    false positive rate at every distinct test probability.  ROC and PR areas
    are written beside the curve."""
    out_dir = out_dir or work_dir(spark, "logit_lbfgs_curves")
    core = complete_core(spark, source_dir).cache()
    fit = fit_logistic(core.where(F.col("split") == "train"), "survived", CORE_FEATURES, intercept=False)
    test = core.where(F.col("split") == "test").select(
        F.col("survived").alias("label"), fit.probability(CORE_FEATURES).alias("probability"))
    tc = M.threshold_counts(_one_group(test), ["_g"], score="probability").cache()
    M.roc_auc(tc, ["_g"]).join(M.pr_auc(tc, ["_g"]), "_g").drop("_g").write.parquet(
        os.path.join(out_dir, "areas"))
    return M.threshold_metrics(tc).select("threshold", "tp", "fp", "precision", "recall", "f1", "f2", "fpr")


def logit_libsvm_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Logistic model on parsed LIBSVM lines (six features): held-out counts,
    accuracy, class-0 recall, PR area of the 0/1 predictions (curve from (0, 1))
    and label AUC.  Quarantined lines and test predictions are written."""
    out_dir = out_dir or work_dir(spark, "logit_libsvm_job")
    lines = write_lines(parse_libsvm(spark, source_dir), out_dir)
    rows = read_status(spark, lines, "accepted").select("line_id", "label", *[F.col("features")[i].alias(f)
                                                         for i, f in enumerate(LIBSVM_FEATURES)])
    rows = rows.withColumn("split", split_by_share("line_id", 43, 28)).cache()
    fit = fit_logistic(rows.where(F.col("split") == "train"), "label", LIBSVM_FEATURES)
    test = rows.where(F.col("split") == "test").select(
        "line_id", F.col("label").cast("int").alias("label"),
        (fit.probability(LIBSVM_FEATURES) > 0.5).cast("int").alias("prediction"))
    test.write.parquet(os.path.join(out_dir, "predictions"))
    test = _one_group(spark.read.parquet(os.path.join(out_dir, "predictions")))
    c = M.confusion_counts(test, ["_g"])
    pr = M.pr_auc(M.threshold_counts(test.withColumn("_s", F.col("prediction").cast("double")), ["_g"],
                                     score="_s"), ["_g"])
    return c.join(pr, "_g", "left").select(
        "tp", "tn", "fp", "fn", ratio(F.col("tp") + F.col("tn"), "n").alias("accuracy"),
        ratio("tn", F.col("tn") + F.col("fp")).alias("recall_0"), F.col("pr_auc_one").alias("pr_area"),
        M.label_auc(c).alias("label_auc"))
