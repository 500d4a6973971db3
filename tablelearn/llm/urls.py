"""Allow and block rules for URLs through a cascade of Bloom filters.

A rule names a host suffix and a path prefix.  Of every URL in the corpus all
keys that a rule could name are known, so membership can be made exact: the
first filter holds the listed keys, the second the corpus keys that wrongly
pass the first, the third the listed keys that pass the second, and so on
until nothing passes wrongly.  The filters travel to the tasks; neither the
rules nor the pages are joined or shuffled when pages are judged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 10
PROBES = 5
# No filter grows beyond this size; a longer list of rules is refused.
MOST_BITS = 1 << 31


@dataclass
class Cascade:
    """Alternating Bloom filters: odd levels hold listed keys, even levels hold others."""

    levels: list[np.ndarray]

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether each 64-bit key of the universe is listed."""
        depth, passing = np.zeros(len(keys), np.int64), np.ones(len(keys), bool)
        for bits in self.levels:
            passing = passing & passes(bits, keys)
            depth += passing
        return depth % 2 == 1


def _probes(keys: np.ndarray, size: int) -> np.ndarray:
    keys = keys.astype(np.uint64)
    step = (keys >> np.uint64(32)) | np.uint64(1)
    return np.stack([(keys + np.uint64(k) * step * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(16)) % np.uint64(size)
                     for k in range(1, PROBES + 1)])


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = _probes(keys, 8 * len(bits))
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).all(axis=0)


def _bloom(keys: DataFrame, n: int, level: int) -> np.ndarray:
    """One filter over the column ``key``: tasks set bits of their own part, byte by byte sums join them."""
    size = 8 * math.ceil(max(n, 8) * BITS_PER_KEY * (1 + 0.1 * level) / 8)
    if size > MOST_BITS:
        raise ValueError(f"{n} keys need a filter beyond {MOST_BITS} bits")

    def probed(frames):
        for frame in frames:
            yield pd.DataFrame({"at": _probes(frame["key"].to_numpy(), size).ravel().astype(np.int64)})

    set_bits = keys.select("key").mapInPandas(probed, "at long")
    packed = set_bits.groupBy(F.shiftright("at", 3).alias("byte")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(at & 7 as int))")).alias("value")).toPandas()
    bits = np.zeros(size // 8, np.uint8)
    bits[packed["byte"].to_numpy(np.int64)] = packed["value"].to_numpy(np.uint8)
    return bits


def build_cascade(listed: DataFrame, universe: DataFrame, most_levels: int = 40) -> Cascade:
    """Filters that tell listed keys from all other keys of ``universe``; both have a long ``key``."""
    inside, outside = listed.select("key").distinct(), universe.select("key").distinct().join(listed.select("key"), "key", "left_anti")
    cascade, n = Cascade([]), inside.count()
    outside = outside.persist()
    try:
        while n:
            if len(cascade.levels) == most_levels:
                raise RuntimeError("the filters do not separate the keys")
            bits = _bloom(inside, n, len(cascade.levels))
            cascade.levels.append(bits)
            wrong = F.pandas_udf(lambda keys, bits=bits: pd.Series(passes(bits, keys.to_numpy())), "boolean")
            inside, outside = outside.where(wrong("key")), inside
            n = inside.count()
    finally:
        outside.unpersist()
    return cascade


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty for null or without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _candidates(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """All rules that could fit, longest first, as structs with the rule's text."""
    labels = F.split(host, r"\.")
    fitting = [F.when((F.size(labels) >= n) & (F.length(path) >= m), F.concat(
        F.array_join(F.slice(labels, -n, n), "."), F.substring(path, 1, m))) for n, m in shapes]
    rules = F.array_compact(F.array(*fitting))
    return F.sort_array(F.transform(rules, lambda r: F.struct(F.length(r).alias("size"), r.alias("rule"))), asc=False)


def judge(pages: DataFrame, rules: list[tuple[str, str, str]], url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """Append ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` are tuples of host, path and verdict.  A rule fits its host and
    all subdomains when the path starts with the rule's; the longest fitting
    rule decides.  Without one, ``rule`` is null and the verdict is
    ``otherwise``, since an exact filter has nothing against the page.  Null
    URLs have an empty host and path.  Columns of these names are replaced.
    """
    host, path = host_and_path(F.col(url_col))
    judged = pages.withColumns({"host": host, "path": path})
    shapes = sorted({(len(h.split(".")), len(p)) for h, p, _ in rules})
    if not shapes:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    candidates = _candidates(F.col("host"), F.col("path"), shapes)
    universe = (judged.select("host", "path").distinct().select(F.explode(candidates).alias("c"))
                .select(F.xxhash64("c.rule").alias("key")).distinct())
    spark = pages.sparkSession
    verdicts = sorted({v for _, _, v in rules})
    cascades = [build_cascade(spark.createDataFrame([(h + p,) for h, p, v in rules if v == verdict], "rule string")
                              .select(F.xxhash64("rule").alias("key")), universe) for verdict in verdicts]
    shared = spark.sparkContext.broadcast(cascades)

    @F.pandas_udf("array<int>")
    def listed(keys: pd.Series) -> pd.Series:
        """For each key the number of its verdict, from 1, or 0."""
        sizes = keys.map(len).to_numpy()
        flat = np.concatenate([*keys, np.zeros(0, np.int64)]).astype(np.int64)
        found = sum((i * c.holds(flat) for i, c in enumerate(shared.value, 1)), np.zeros(len(flat), np.int64))
        return pd.Series(np.split(found.astype(np.int32), np.cumsum(sizes)[:-1]) if len(sizes) else [])

    taken = {"__fitting", "__found", "__first"}
    hits = listed(F.transform("__fitting", lambda c: F.xxhash64(c["rule"])))
    first = F.array_position(F.transform("__found", lambda v: v > 0), True).cast("int")
    named = F.array(*[F.lit(v) for v in verdicts])
    return (judged.withColumn("__fitting", candidates).withColumn("__found", hits).withColumn("__first", first)
            .withColumn("rule", F.when(F.col("__first") > 0, F.get("__fitting", F.col("__first") - 1)["rule"]))
            .withColumn("verdict", F.when(F.col("__first") > 0, F.get(named, F.get("__found", F.col("__first") - 1) - 1)).otherwise(otherwise))
            .drop(*taken))
