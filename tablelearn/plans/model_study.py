"""Studies over model families: stacking them, and how much data each one needs."""

from __future__ import annotations

import os

from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.hashing import hash_bucket
from tablelearn.models import naive_bayes as NB
from tablelearn.models import trees as T
from tablelearn.models.logistic import LogisticFit, ModelSpec, fit_logistic, fit_logistic_batch
from tablelearn.operators import metrics as M
from tablelearn.operators.split import assign_folds
from tablelearn.plans.passengers import CORE_FEATURES, KEY, complete_core
from tablelearn.session import work_dir

FOLDS = 5
BASE_MODELS = ["nb_gaussian", "logit", "tree"]
# Sixteenths of the training rows on which each family is fitted.
SIXTEENTHS = [1, 2, 4, 8, 16]
CURVE_MODELS = ["nb_gaussian", "logit", "tree_gini", "gbt"]
TREE = {"labelCol": "survived", "impurity": "gini", "maxDepth": 5}
BOOSTING = {"labelCol": "survived", "lossType": "logistic", "maxIter": 20, "maxDepth": 5, "stepSize": 0.1, "seed": 43}


def with_probability(rows: DataFrame, model, name: str) -> DataFrame:
    """``rows`` with a Spark classifier's class-1 probability as ``name``, and none of its other outputs."""
    scored = model.setPredictionCol("").setRawPredictionCol("").setProbabilityCol(name).transform(rows)
    return scored.withColumn(name, T.class_one_probability(name))


def base_scores(fitted_on: DataFrame, rows: DataFrame, logit: LogisticFit) -> DataFrame:
    """``rows`` with the class-1 probability of each base model; ``logit`` was fitted on the same rows as the others are."""
    bayes = NB.fit_gaussian(fitted_on, "survived", CORE_FEATURES)
    scored = with_probability(rows, DecisionTreeClassifier(**TREE).fit(fitted_on), "tree")
    return scored.select(KEY, F.col("survived").alias("label"), bayes.probability().alias("nb_gaussian"),
                         logit.probability(CORE_FEATURES).alias("logit"), "tree")


def model_report(scored: DataFrame, models: list[str]) -> DataFrame:
    """``model``, accuracy at a cut-off of 0.5 and ROC area, from one column of probabilities per model."""
    long = scored.unpivot(["label"], models, "model", "score")
    accuracy = long.groupBy("model").agg(F.avg(((F.col("score") > 0.5).cast("int") == F.col("label")).cast("double")).alias("accuracy"))
    return accuracy.join(M.roc_auc(M.threshold_counts(long, ["model"]), ["model"]).select("model", "auc"), "model")


def stacked_models_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Held-out passengers scored by naive Bayes, logistic regression, a tree and a model stacked on the three.

    The stacked model is a logistic regression on the base models'
    probabilities.  It learns from training rows that each base model scored
    without having seen their fold, so a base model that overfits earns no
    trust.  Accuracy and ROC area of all four are written to ``out_dir/report``.
    """
    out_dir = out_dir or work_dir(spark, "stacked_models_job")
    core = T.with_features(complete_core(spark, source_dir), CORE_FEATURES).cache()
    train = core.where(F.col("split") == "train").withColumn("fold", assign_folds(KEY, FOLDS))
    seen = [F.col("fold") != fold for fold in range(FOLDS)] + [F.lit(True)]
    *fold_logits, logit = fit_logistic_batch(train, "survived", CORE_FEATURES, [ModelSpec(rows) for rows in seen])
    held_out = None
    for fold, fitted in enumerate(fold_logits):
        part = base_scores(train.where(seen[fold]), train.where(F.col("fold") == fold), fitted)
        held_out = part if held_out is None else held_out.unionByName(part)
    combiner = fit_logistic(held_out, "label", BASE_MODELS)
    scored = base_scores(train, core.where(F.col("split") == "test"), logit).withColumn("probability", combiner.probability(BASE_MODELS))
    report = model_report(scored.withColumnRenamed("probability", "stacked"), [*BASE_MODELS, "stacked"])
    report.write.parquet(os.path.join(out_dir, "report"))
    return scored.select(KEY, "label", *BASE_MODELS, "probability", (F.col("probability") > 0.5).cast("int").alias("prediction"))


def learning_curve_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy and ROC area of four model families on the same test rows, by the share of training rows they saw.

    Each share holds all smaller ones.  Both figures are null where a class has fewer
    than two training rows and, for naive Bayes, where a feature does not vary within a class.
    """
    core = T.with_features(complete_core(spark, source_dir), CORE_FEATURES).cache()
    train = core.where(F.col("split") == "train").withColumn("part", hash_bucket("curve", KEY, 16))
    test = core.where(F.col("split") == "test")
    within = {size: F.col("part") < size for size in SIXTEENTHS}
    sizes = train.agg(*[F.count_if(rows & (F.col("survived") == label)).alias(f"{size}_{label}")
                        for size, rows in within.items() for label in (0, 1)]).first()
    usable = [size for size in SIXTEENTHS if min(sizes[f"{size}_0"], sizes[f"{size}_1"]) > 1]

    scores: dict[tuple[str, int], Column] = {}
    if usable:
        logits = fit_logistic_batch(train, "survived", CORE_FEATURES, [ModelSpec(within[size]) for size in usable])
        scores |= {("logit", size): fitted.probability(CORE_FEATURES) for size, fitted in zip(usable, logits)}
    shares = train.withColumn("size", F.explode(F.array_compact(F.array(*[F.when(within[size], size) for size in SIXTEENTHS]))))
    moments = NB.gaussian_params(shares, "survived", CORE_FEATURES, by=["size"]).collect()
    for size in usable:
        bayes = NB.GaussianNB.from_params([row for row in moments if row["size"] == size], CORE_FEATURES)
        if len(bayes.without_flat_classes().classes) == 2:
            scores["nb_gaussian", size] = bayes.probability()
        for name, family in (("tree_gini", DecisionTreeClassifier(**TREE)), ("gbt", GBTClassifier(**BOOSTING))):
            test = with_probability(test, family.fit(train.where(within[size])), f"{name}_{size}")
            scores[name, size] = F.col(f"{name}_{size}")

    cells = [F.struct(F.lit(name).alias("model"), F.lit(size).alias("size"), scores.get((name, size), F.lit(None).cast("double")).alias("score"))
             for name in CURVE_MODELS for size in SIXTEENTHS]
    scored = test.select(F.col("survived").alias("label"), F.explode(F.array(*cells)).alias("cell")).select("label", "cell.*").cache()
    right = ((F.col("score") > 0.5).cast("int") == F.col("label")).cast("double")
    table = scored.groupBy("model", "size").agg(F.count(F.lit(1)).alias("n_test"), F.avg(right).alias("accuracy"))
    areas = M.roc_auc(M.threshold_counts(scored, ["model", "size"]), ["model", "size"]).select("model", "size", "auc")
    n_train = F.create_map(*[F.lit(n) for size in SIXTEENTHS for n in (size, sizes[f"{size}_0"] + sizes[f"{size}_1"])])
    return table.join(areas, ["model", "size"], "left").select(
        "model", (F.col("size") / 16).alias("share"), n_train[F.col("size")].cast("long").alias("n_train"), "n_test", "accuracy", "auc")
