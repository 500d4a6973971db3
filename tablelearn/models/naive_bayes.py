"""Naive Bayes classifiers fitted by one aggregation.

Gaussian: class priors are class shares; each class and feature gets the
mean and sample standard deviation (n - 1).  Multinomial: class priors are
class shares and theta_cj = (sum of feature j in class c + s) /
(sum of all features in class c + d * s).  Both fits are a single
partially aggregated group-by over the label, whatever the row count, and
scoring is a column expression built from the fitted numbers.

Models can be fitted for many groups at once (folds, grid points) by passing
``by`` columns; a fitted model is a small DataFrame of parameters that can be
saved and loaded like any table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SQRT_2PI = 0.5 * math.log(2.0 * math.pi)


def gaussian_params(train: DataFrame, label: str, features: Sequence[str],
                    by: Sequence[str] = ()) -> DataFrame:
    """Parameter table: by + class_value, feature, n, prior, mean, sd."""
    by = list(by)
    per_class = train.groupBy(*by, F.col(label).cast("int").alias("class_value")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(F.col(f).cast("double")).alias(f"m_{i}") for i, f in enumerate(features)],
        *[F.stddev_samp(F.col(f).cast("double")).alias(f"s_{i}") for i, f in enumerate(features)])
    stack = ", ".join(f"'{f}', m_{i}, s_{i}" for i, f in enumerate(features))
    long = per_class.select(*by, "class_value", "n",
                            F.expr(f"stack({len(features)}, {stack}) as (feature, mean, sd)"))
    keys = by or ["_all"]
    classes = per_class.select(*by, "class_value", "n")
    if not by:
        classes = classes.withColumn("_all", F.lit(0))
    totals = classes.groupBy(*keys).agg(F.sum("n").alias("_total"))
    priors = classes.join(totals, keys).select(*by, "class_value", (F.col("n") / F.col("_total")).alias("prior"))
    return long.join(priors, [*by, "class_value"]).select(
        *by, "class_value", "feature", F.col("n").cast("bigint"), "prior", "mean", "sd")


@dataclass
class GaussianNB:
    """Fitted Gaussian naive Bayes: {class: (prior, {feature: (mean, sd)})}."""

    classes: dict
    features: list

    @staticmethod
    def from_params(rows, features: Sequence[str]) -> "GaussianNB":
        classes: dict = {}
        for r in rows:
            prior, moments = classes.setdefault(int(r["class_value"]), [r["prior"], {}])
            moments[r["feature"]] = (r["mean"], r["sd"])
        return GaussianNB({c: (v[0], v[1]) for c, v in classes.items()}, list(features))

    def params_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(c, f, float(p), m, s) for c, (p, mom) in self.classes.items() for f, (m, s) in mom.items()]
        return spark.createDataFrame(rows, "class_value int, feature string, prior double, mean double, sd double")

    def save(self, spark: SparkSession, path: str) -> None:
        self.params_frame(spark).coalesce(1).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str, features: Sequence[str]) -> "GaussianNB":
        return GaussianNB.from_params(spark.read.parquet(path).collect(), features)

    def log_joint(self, c: int) -> Column:
        prior, moments = self.classes[c]
        out = F.lit(math.log(prior))
        for f in self.features:
            mean, sd = moments[f]
            if mean is None or sd is None or sd == 0:
                continue
            z = (F.col(f).cast("double") - F.lit(mean)) / F.lit(sd)
            out = out - F.lit(math.log(sd) + LOG_SQRT_2PI) - 0.5 * z * z
        return out

    def probability(self, positive: int = 1) -> Column:
        """P(class = positive | x), normalised over the fitted classes."""
        lp = self.log_joint(positive)
        others = [self.log_joint(c) for c in self.classes if c != positive]
        if not others:
            return F.lit(1.0)
        denom = F.lit(1.0)
        for lo in others:
            denom = denom + F.exp(lo - lp)
        return 1.0 / denom


    def classify(self) -> tuple[Column, Column]:
        """The most probable class, the smallest on ties, and its probability."""
        classes = sorted(self.classes)
        if not classes:
            return F.lit(None).cast("int"), F.lit(None).cast("double")
        joint = {c: self.log_joint(c) for c in classes}
        greatest = F.greatest(*joint.values()) if len(classes) > 1 else joint[classes[0]]
        best = F.coalesce(*[F.when(value == greatest, F.lit(c)) for c, value in joint.items()])
        return best, 1.0 / sum(F.exp(value - greatest) for value in joint.values())

    def without_flat_classes(self) -> GaussianNB:
        """The model without classes in which some feature has no deviation, as with a single row."""
        return GaussianNB({c: (prior, moments) for c, (prior, moments) in self.classes.items()
                           if all(sd for _, sd in moments.values())}, self.features)


def fit_gaussian(train: DataFrame, label: str, features: Sequence[str]) -> GaussianNB:
    return GaussianNB.from_params(gaussian_params(train, label, features).collect(), features)


def multinomial_sums(train: DataFrame, label: str, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per group and class: row count and the sum of each feature."""
    return train.groupBy(*by, F.col(label).cast("int").alias("class_value")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col(f).cast("double")).alias(f"sum_{i}") for i, f in enumerate(features)])


@dataclass
class MultinomialNB:
    """Fitted multinomial naive Bayes: {class: (log prior, [log theta_j])}."""

    classes: dict
    features: list
    smoothing: float = 1.0

    @staticmethod
    def from_sums(rows, features: Sequence[str], smoothing: float) -> "MultinomialNB":
        d = len(features)
        total = sum(r["n"] for r in rows)
        classes = {}
        for r in rows:
            sums = [r[f"sum_{i}"] or 0.0 for i in range(d)]
            denom = sum(sums) + d * smoothing
            classes[int(r["class_value"])] = (
                math.log(r["n"] / total), [math.log((s + smoothing) / denom) for s in sums])
        return MultinomialNB(classes, list(features), smoothing)

    def score(self, c: int) -> Column:
        log_prior, log_theta = self.classes[c]
        out = F.lit(log_prior)
        for f, lt in zip(self.features, log_theta):
            out = out + F.col(f).cast("double") * F.lit(lt)
        return out

    def probability(self, positive: int = 1) -> Column:
        sp = self.score(positive)
        denom = F.lit(1.0)
        for c in self.classes:
            if c != positive:
                denom = denom + F.exp(self.score(c) - sp)
        return 1.0 / denom

    def prediction(self) -> Column:
        """Class with the larger score; 0 on ties (binary labels 0/1)."""
        if set(self.classes) != {0, 1}:
            return F.lit(next(iter(self.classes)))
        return (self.score(1) > self.score(0)).cast("int")


def fit_multinomial(train: DataFrame, label: str, features: Sequence[str], smoothing: float = 1.0) -> MultinomialNB:
    return MultinomialNB.from_sums(multinomial_sums(train, label, features).collect(), features, smoothing)
