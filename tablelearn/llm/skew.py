"""Joining rows with an aggregate of their own keys when single keys are very frequent."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_keys(rows: DataFrame, keys: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``keys``, which holds each combination of the long columns ``on`` once.

    A plain join would reuse the partitioning of the aggregation that made
    ``keys``, and Spark cannot split a partition that an aggregation needs
    whole.  Joining on the inverted keys deals ``keys`` out once more, after
    which adaptive execution splits the rows of a hot key over several tasks.
    """
    turned = keys.select(*[F.bitwise_not(c).alias(f"__{c}") for c in on], *[c for c in keys.columns if c not in on])
    same = reduce(lambda a, b: a & b, [F.bitwise_not(rows[c]) == turned[f"__{c}"] for c in on])
    return rows.join(turned, same, how).drop(*[f"__{c}" for c in on])
