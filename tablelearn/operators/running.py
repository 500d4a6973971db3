"""Running totals and numbers over an ordered column, without single-task windows.

A window ``partitionBy(group).orderBy(x)`` puts a whole group in one task,
which does not scale when one group (one model run, one column) holds a large
share of the rows.  Here rows are dealt out by ranges of group and order, as
many as the session has shuffle partitions; sums are taken inside each
range, and the totals of the earlier ranges are added from a table with one row per
range and group.  The result is exact wherever the ranges are cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.session import checkpoint_dir


def deal_ranges(df: DataFrame, order: Sequence, group_cols: Sequence[str]) -> DataFrame:
    """Add ``_bucket``, the number of a row's range of group and order.

    The rows are written once, so that later steps see the same ranges.
    """
    checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(*group_cols, *order).withColumn("_bucket", F.spark_partition_id()).checkpoint()


def running_totals(df: DataFrame, group_cols: Sequence[str], order_col: str,
                   value_cols: Sequence[str], descending: bool = True, prefix: str = "cum_") -> DataFrame:
    """Add ``prefix + v`` = sum of ``v`` over rows of the same group at or before this row.

    "Before" means a larger ``order_col`` when ``descending`` (else smaller).
    ``order_col`` must be non-null, not NaN and unique within a group, as it
    is after grouping by (group, order value).
    """
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    ranges, keys = deal_ranges(df, [order], group_cols), [*group_cols, "_bucket"]
    earlier = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy(*keys).agg(*[F.sum(v).alias(f"_all_{v}") for v in value_cols]).select(
        *keys, *[F.coalesce(F.sum(f"_all_{v}").over(earlier), F.lit(0)).alias(f"_before_{v}") for v in value_cols])
    inside = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = ranges.withColumns({f"_within_{v}": F.sum(v).over(inside) for v in value_cols})
    return within.join(before, keys).select(
        *df.columns, *[(F.col(f"_within_{v}") + F.col(f"_before_{v}")).alias(f"{prefix}{v}") for v in value_cols])


def number_rows(df: DataFrame, order_cols: Sequence, group_cols: Sequence[str] = (), out: str = "rank") -> DataFrame:
    """Add ``out`` = 1, 2, ... in the order of ``order_cols``, within each group if there are groups.

    Rows are dealt out by ranges of group and order and written once, so that
    later steps see the same ranges.  Each range is numbered for itself and
    the sizes of the earlier ones are added.  ``order_cols`` should tell all
    rows of a group apart; the group columns must not be null.
    """
    ranges = deal_ranges(df, order_cols, group_cols)
    earlier = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy(*group_cols, "_bucket").agg(F.count("*").alias("_n")).select(
        *group_cols, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols))
    numbered = ranges.withColumn("_within", within).join(before, [*group_cols, "_bucket"])
    return numbered.withColumn(out, F.col("_within") + F.col("_before")).drop("_bucket", "_within", "_before")
