"""Point-in-time versions: what was known about each key at the start of each month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def utc_month(col: str) -> Column:
    """First day of a timestamp's UTC calendar month, whatever the session's time zone."""
    return F.trunc(F.to_utc_timestamp(F.col(col), F.current_timezone()), "month")


def monthly_versions(df: DataFrame, key: str, recorded: str) -> DataFrame:
    """The version of each key that is the latest known one at the start of some month.

    ``known_from`` is the first month at whose start the version is known and
    ``known_until`` the month from which a later one replaces it (null for the
    latest version).  A version recorded in a month is known from the next one
    on, and of several in one month only the last ever counts.  Exact repeats
    collapse; different versions tied on ``recorded`` resolve to the greatest row.
    """
    others = [c for c in df.columns if c not in (key, recorded)]
    last = df.groupBy(key, utc_month(recorded).alias("_month")).agg(F.max(F.struct(recorded, *others)).alias("_row"))
    later = F.lead("_month").over(Window.partitionBy(key).orderBy("_month"))
    return last.select(key, "_row.*", F.add_months("_month", 1).alias("known_from"), F.add_months(later, 1).alias("known_until"))


def running_sums(rows: DataFrame, since: str, until: str, group: str, levels: Sequence, values: dict[str, Column],
                 months: DataFrame) -> DataFrame:
    """Sums over the rows that are valid in each month of ``months`` (one column ``month``), for each of the group's ``levels``.

    Each row adds its values in the month ``since`` and takes them away in the
    month ``until``; running totals over the monthly sums then give every month's
    state, so a row costs two terms however long it is valid.  ``values`` should
    be exact numbers (integers or decimals), which leave nothing behind when taken away.
    """
    changes = rows.where(F.col(until).isNull() | (F.col(since) < F.col(until))).select(
        group, *[value.alias(name) for name, value in values.items()],
        F.inline(F.array(F.struct(F.col(since).alias("month"), F.lit(1).alias("_sign")),
                         F.struct(F.col(until).alias("month"), F.lit(-1).alias("_sign"))))).where("month is not null")
    sums = changes.groupBy(group, "month").agg(*[F.sum(F.col(v) * F.col("_sign")).alias(v) for v in values])
    asked = months.select("month", F.lit(True).alias("_asked"), F.explode(F.lit(list(levels))).alias(group))
    known = sums.join(asked, [group, "month"], "full")
    before = Window.partitionBy(group).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return known.select(group, "month", "_asked", *[F.sum(v).over(before).alias(v) for v in values]).where("_asked").drop("_asked")
