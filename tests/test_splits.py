"""Splits: exact sizes, disjointness, and independence from partitioning."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tablelearn.functions.hashing import key_hash
from tablelearn.operators import split as S


def h(salt, key):
    return int(hashlib.md5(f"{salt}:{key}".encode()).hexdigest()[:8], 16)


def test_key_hash_check_value(spark):
    assert spark.range(7, 8).select(key_hash(43, "id")).first()[0] == 2844132515 == h(43, 7)


def test_exact_split_count_and_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    for n in (0, 1, 1234, 4999, 5000, 7000):
        a = S.split_exact(df, "k", 43, n)
        b = S.split_exact(df.repartition(13), "k", 43, n)
        ta = {r["k"] for r in a.where("split = 'test'").collect()}
        tb = {r["k"] for r in b.where("split = 'test'").collect()}
        assert ta == tb
        assert len(ta) == min(n, 5000)
        exp = set(sorted(range(5000), key=lambda k: (h(43, k), k))[: min(n, 5000)])
        assert ta == exp
        assert a.count() == 5000


def test_leave_one_out_removes_smallest_hash(spark):
    df = spark.range(0, 300).withColumnRenamed("id", "k")
    kept = {r["k"] for r in S.leave_one_out(df, "k", "loo").collect()}
    gone = min(range(300), key=lambda k: (h("loo", k), k))
    assert kept == set(range(300)) - {gone}


def test_sample_complement_semantics(spark):
    # made-up rows with repeated feature tuples, including NULLs
    rows = [(i, i % 7, None if i % 11 == 0 else i % 3) for i in range(200)]
    df = spark.createDataFrame(rows, "k long, a int, b int")
    out = {r["k"]: r["split"] for r in S.sample_complement(df, "k", 11, 600, ["a", "b"]).collect()}
    sampled = {k for k, a, b in rows if h(11, k) % 1000 < 600}
    tuples = {(a, b) for k, a, b in rows if k in sampled}
    exp = {k: "train" for k in sampled}
    exp.update({k: "test" for k, a, b in rows if k not in sampled and (a, b) not in tuples})
    assert out == exp


def test_folds_are_disjoint_and_cover(spark):
    df = spark.range(0, 1000).withColumnRenamed("id", "k")
    folds = df.select("k", S.assign_folds("k", 5).alias("f")).toPandas()
    assert set(folds["f"]) == set(range(5)) and folds["k"].is_unique and len(folds) == 1000
    assert all(f == h("fold", k) % 5 for k, f in zip(folds["k"], folds["f"]))
