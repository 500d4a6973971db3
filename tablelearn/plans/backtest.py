"""Testing the survival model as it would have run in time."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.ratios import ratio
from tablelearn.operators.history import monthly_versions, running_sums, utc_month
from tablelearn.operators.prepare import nan_to_null, normalise_category
from tablelearn.plans.passengers import CORE_FEATURES, CURATED_CTE, KEY
from tablelearn.sources.tables import read_table

# Features are summed as exact decimals, so that sums taken away leave no rounding behind.
EXACT = "decimal(18,6)"
# A variance below this share of the mean square is the rounding of zero.
ZERO_VARIANCE = 1e-13


def _complete(rows: DataFrame) -> DataFrame:
    clean = rows.withColumns({"sex": normalise_category("sex", ["male", "female"]), "age": nan_to_null("age"), "fare": nan_to_null("fare")})
    return clean.dropna(subset=["survived", "pclass", "sex", "age", "fare"]).withColumn("male", (F.col("sex") == "male").cast("int"))


def _class_model(label: int) -> list[Column]:
    """Row count, and per feature mean and variance, of one class, from its sums."""
    one = lambda name: F.max(F.when(F.col("survived") == label, F.col(name))).cast("double")
    n, columns = one("n"), [F.coalesce(one("n"), F.lit(0.0)).alias(f"n{label}")]
    for f in CORE_FEATURES:
        rest = one(f"{f}_2") - one(f) * one(f) / F.nullif(n, F.lit(0.0))
        variance = F.when(n > 1, F.when(rest > ZERO_VARIANCE * one(f"{f}_2"), rest / (n - 1)))
        columns += [(one(f) / F.nullif(n, F.lit(0.0))).alias(f"mean{label}_{f}"), variance.alias(f"var{label}_{f}")]
    return columns


def _log_joint(label: int) -> Column:
    """Log share of a class plus its normal log densities; null if a deviation is 0 or unknown."""
    parts = [-0.5 * (F.log(f"var{label}_{f}") + F.pow(F.col(f) - F.col(f"mean{label}_{f}"), 2) / F.col(f"var{label}_{f}"))
             for f in CORE_FEATURES]
    return reduce(add, parts, F.log(f"n{label}"))


def monthly_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on what was known before each month, test on that month's passengers.

    Gaussian naive Bayes on class, sex, age and fare.  The training records of a
    month are the versions known at its start of passengers who had boarded by
    then; the test records are the latest versions of those who boarded in it.
    All monthly models come from one pass of running sums.
    """
    records = read_table(spark, source_dir, "manifest").select(KEY, "recorded_at", "boarded_at", "survived", "pclass", "sex", "age", "fare")
    known = _complete(monthly_versions(records, KEY, "recorded_at")).withColumn("boarded", utc_month("boarded_at"))
    test = known.where("known_until is null").select(F.col("boarded").alias("month"), "survived", *CORE_FEATURES)
    values = {"n": F.lit(1).cast("long")}
    for f in CORE_FEATURES:
        x = F.col(f).cast("long" if f in ("pclass", "male") else EXACT)
        values |= {f: x, f"{f}_2": x * x}
    since = F.greatest("known_from", F.add_months("boarded", 1))
    sums = running_sums(known.withColumn("since", since), "since", "known_until", "survived", [0, 1], values, test.select("month").distinct())
    models = sums.groupBy("month").agg(*_class_model(0), *_class_model(1))
    scored = test.join(models, "month", "left").select(
        "month", "survived", (F.coalesce("n0", F.lit(0)) + F.coalesce("n1", F.lit(0))).cast("long").alias("n_train"),
        (_log_joint(1) > _log_joint(0)).alias("positive"))
    label, positive = F.col("survived") == 1, F.col("positive")
    counts = scored.groupBy("month", "n_train").agg(
        F.count("*").alias("n_test"), F.count("positive").alias("_scored"), F.count_if(label & positive).alias("tp"),
        F.count_if(~label & ~positive).alias("tn"), F.count_if(~label & positive).alias("fp"), F.count_if(label & ~positive).alias("fn"))
    shown = lambda value: F.when(F.col("_scored") > 0, value)
    return counts.select("month", "n_train", "n_test", *[shown(F.col(c)).alias(c) for c in ("tp", "tn", "fp", "fn")],
                         shown(ratio(F.col("tp") + F.col("tn"), "n_test")).alias("accuracy"))


_MOMENTS = ", ".join(f"avg({f}) AS m_{f}, stddev_samp({f}) AS s_{f}" for f in CORE_FEATURES)
_DENSITY = " ".join(f"- ln(nullif(s_{f}, 0)) - 0.5 * pow((t.{f} - m_{f}) / nullif(s_{f}, 0), 2)" for f in CORE_FEATURES)
_FILTER = "survived IS NOT NULL AND pclass IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL AND fare IS NOT NULL"
_SEX = r"lower(regexp_replace(sex, '^\s+|\s+$', '', 'g'))"
MONTHLY_BACKTEST_SQL = rf"""WITH {CURATED_CTE},
test AS (SELECT date_trunc('month', boarded_at)::DATE AS month, passenger_id, survived, pclass, (sex = 'male')::INTEGER AS male, age, fare
         FROM curated WHERE {_FILTER}),
months AS (SELECT DISTINCT month FROM test),
known AS (SELECT month, v.* FROM months JOIN manifest v ON v.recorded_at < month::TIMESTAMPTZ
          QUALIFY row_number() OVER (PARTITION BY month, passenger_id ORDER BY recorded_at DESC, boarded_at DESC, survived DESC NULLS LAST,
            pclass DESC NULLS LAST, sex DESC NULLS LAST, age DESC NULLS LAST, fare DESC NULLS LAST) = 1),
train AS (SELECT month, survived, pclass, ({_SEX} = 'male')::INTEGER AS male, age, fare FROM known
          WHERE boarded_at < month::TIMESTAMPTZ AND {_FILTER} AND NOT isnan(age) AND NOT isnan(fare) AND {_SEX} IN ('male', 'female')),
prm AS (SELECT month, survived AS c, count(*) AS n, {_MOMENTS} FROM train GROUP BY ALL),
joint AS (SELECT t.month, t.passenger_id, any_value(t.survived) AS y,
                 max(CASE WHEN c = 1 THEN ln(n) {_DENSITY} END) > max(CASE WHEN c = 0 THEN ln(n) {_DENSITY} END) AS p
          FROM test t LEFT JOIN prm USING (month) GROUP BY ALL),
sizes AS (SELECT month, count(*) AS n_train FROM train GROUP BY month)
SELECT month, coalesce(any_value(n_train), 0) AS n_train, count(*) AS n_test,
       CASE WHEN count(p) > 0 THEN count(*) FILTER (WHERE y = 1 AND p) END AS tp,
       CASE WHEN count(p) > 0 THEN count(*) FILTER (WHERE y = 0 AND NOT p) END AS tn,
       CASE WHEN count(p) > 0 THEN count(*) FILTER (WHERE y = 0 AND p) END AS fp,
       CASE WHEN count(p) > 0 THEN count(*) FILTER (WHERE y = 1 AND NOT p) END AS fn,
       CASE WHEN count(p) > 0 THEN count(*) FILTER (WHERE (y = 1) = p) / count(*) END AS accuracy
FROM joint LEFT JOIN sizes USING (month) GROUP BY month"""
