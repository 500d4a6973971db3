"""Reproducible splits, folds and samples from seeded key hashes.

All assignments depend only on the key, never on partitioning or row order,
so re-running a job, repartitioning its input or losing an executor gives
the same split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.hashing import key_hash

# Hash bits by which keys are counted at a time in exact selection.
SELECT_BITS = 16


def split_by_share(key: str, seed, test_percent: int, test_label: str = "test",
                   train_label: str = "train") -> Column:
    """'test' when H(seed, key) % 100 < test_percent, else 'train'."""
    return F.when(key_hash(seed, key) % 100 < test_percent, F.lit(test_label)).otherwise(F.lit(train_label))


def split_weighted(key: str, seed, train_percent: int) -> Column:
    """'train' when H(seed, key) % 100 < train_percent, else 'test'."""
    return F.when(key_hash(seed, key) % 100 < train_percent, F.lit("train")).otherwise(F.lit("test"))


def assign_folds(key: str, k: int, salt="fold") -> Column:
    """Fold number 0 .. k-1 from H(salt, key) % k."""
    return (key_hash(salt, key) % k).cast("int")


def smallest_by_hash(df: DataFrame, key: str, seed, n: int) -> Column:
    """Boolean column: the row is among the ``n`` smallest (H(seed, key), key).

    Exact without a global sort: rows are counted by the leading bits of their
    hash, then those in the boundary bucket by the other bits.  Only rows that
    share the boundary hash are ordered, to find the last selected pair.
    The result is a plain comparison against that pair, so no join is needed.
    """
    if n <= 0:
        return F.lit(False)
    h = key_hash(seed, key)
    keys = df.select(h.alias("h"), F.col(key).alias("k"))
    boundary, need = 0, n
    for shift in (32 - SELECT_BITS, 0):
        inside = keys.where(F.shiftright("h", shift + SELECT_BITS) == boundary)
        for row in inside.groupBy(F.shiftright("h", shift).alias("b")).count().orderBy("b").collect():
            if row["count"] >= need:
                boundary = row["b"]
                break
            need -= row["count"]
        else:
            return F.lit(True)
    last = keys.where(F.col("h") == boundary).orderBy("k").limit(need).agg(F.max("k")).first()[0]
    return F.struct(h.alias("h"), F.col(key).alias("k")) <= F.struct(F.lit(boundary).alias("h"), F.lit(last).alias("k"))


def split_exact(df: DataFrame, key: str, seed, n_test: int) -> DataFrame:
    """Exactly ``n_test`` test rows: the smallest (H(seed, key), key); the rest train."""
    chosen = smallest_by_hash(df, key, seed, n_test)
    return df.withColumn("split", F.when(chosen, F.lit("test")).otherwise(F.lit("train")))


def leave_one_out(df: DataFrame, key: str, seed="loo") -> DataFrame:
    """Remove the single row with the smallest (H(seed, key), key)."""
    chosen = smallest_by_hash(df, key, seed, 1)
    return df.where(~chosen)


def sample_complement(df: DataFrame, key: str, seed, per_mille: int, compare: list[str]) -> DataFrame:
    """Bernoulli sample by hash as 'train'; 'test' = unsampled rows equal to no sampled row.

    Equality is NULL-safe over ``compare``.  The sampled tuples are made
    distinct before the anti-join, so a tuple shared by many rows is one row
    on the build side.
    """
    sampled = key_hash(seed, key) % 1000 < per_mille
    marked = df.withColumn("_sampled", sampled)
    train = marked.where("_sampled").drop("_sampled")
    rest = marked.where(~F.col("_sampled")).drop("_sampled")
    tuples = train.select(*compare).distinct()
    cond = None
    for c in compare:
        e = rest[c].eqNullSafe(tuples[c])
        cond = e if cond is None else cond & e
    test = rest.join(tuples, cond, "left_anti")
    return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
