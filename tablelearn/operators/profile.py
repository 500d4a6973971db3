"""Profiles of a table: numeric summaries, level counts, missing values, previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tablelearn.operators.running import running_totals

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("q1", "median", "q3")
# Relative rank error of approximate quantiles (1 / accuracy).
APPROX_ACCURACY = 10_000


def long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value) rows, one per input row and column, values as double."""
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    return wide.unpivot([], list(cols), "column_name", "value")


def _moments(vals: DataFrame) -> DataFrame:
    return vals.groupBy("column_name").agg(
        F.count("value").alias("n"), F.min("value").alias("min"),
        F.avg("value").alias("mean"), F.max("value").alias("max"))


def numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, min, quartiles (linear interpolation at (n - 1)p), mean and max per column.

    Exact quartiles without collecting a column anywhere: values are counted
    per distinct value, running counts come from the bucketed running-total
    operator, and the order statistics at the needed ranks are picked with
    one more aggregate.
    """
    vals = long_values(df, cols)
    moments = _moments(vals)
    freq = vals.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("c"))
    cum = running_totals(freq, ["column_name"], "value", ["c"], descending=False).join(
        moments.select("column_name", "n"), "column_name")
    picks = []
    for p, name in zip(QUARTILES, QUARTILE_NAMES):
        pos = (F.col("n") - 1) * p
        lo, hi = F.floor(pos), F.ceil(pos)
        picks += [F.min(F.when(F.col("cum_c") > lo, F.col("value"))).alias(f"{name}_lo"),
                  F.min(F.when(F.col("cum_c") > hi, F.col("value"))).alias(f"{name}_hi"),
                  F.first(pos - lo).alias(f"{name}_frac")]
    q = cum.groupBy("column_name").agg(*picks)
    out = moments.join(q, "column_name", "left")
    quart = {name: F.col(f"{name}_lo") + F.col(f"{name}_frac") * (F.col(f"{name}_hi") - F.col(f"{name}_lo"))
             for name in QUARTILE_NAMES}
    return out.select("column_name", F.col("n").cast("bigint"), "min", quart["q1"].alias("q1"),
                      quart["median"].alias("median"), quart["q3"].alias("q3"), "mean", "max")


def approx_numeric_summary(df: DataFrame, cols: Sequence[str], accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As :func:`numeric_summary` with quartiles from mergeable quantile sketches.

    One aggregate pass; each quartile is a value of the column whose rank is
    within ``n / accuracy`` of the exact one.
    """
    vals = long_values(df, cols)
    agg = vals.groupBy("column_name").agg(
        F.count("value").alias("n"), F.min("value").alias("min"),
        F.percentile_approx("value", list(QUARTILES), accuracy).alias("_q"),
        F.avg("value").alias("mean"), F.max("value").alias("max"))
    return agg.select("column_name", F.col("n").cast("bigint"), "min",
                      *[F.col("_q")[i].alias(nm) for i, nm in enumerate(QUARTILE_NAMES)], "mean", "max")


def level_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, level, n) with values as text; NULL is a level of its own."""
    wide = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    long = wide.unpivot([], list(cols), "column_name", "level")
    return long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (NULL, or NaN for floating columns) and the row count."""
    missing = []
    for f in df.schema.fields:
        cond = F.col(f.name).isNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cond = cond | F.isnan(F.col(f.name))
        missing.append(F.count_if(cond).alias(f.name))
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *missing)
    long = wide.unpivot(["_rows"], [f.name for f in df.schema.fields], "column_name", "n_missing")
    return long.select("column_name", F.col("n_missing").cast("bigint"), F.col("_rows").cast("bigint").alias("n_rows"))


def preview(df: DataFrame, key: str, n: int = 6) -> DataFrame:
    """The ``n`` rows with the smallest key (a distributed top-k, not a sort)."""
    return df.orderBy(key).limit(n)
