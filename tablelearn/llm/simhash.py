"""Near-duplicate texts by 64-bit SimHash fingerprints and a covering code.

Two fingerprints are linked when they differ in at most two bits.  To find
all such pairs without comparing everything, the first 46 bits are read as two
words of 23 bits, and the codewords of the binary Golay code serve as anchors:
spheres of radius 3 around them cover every word exactly once.  Each
fingerprint is at home at its covering anchor pair and is copied to every
anchor pair within covering radius plus threshold, so a linked pair always
meets at the home of either one, where the exact bit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.arrow import utf8
from tablelearn.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Shingles whose hash bits are added up at a time.
SHINGLE_BLOCK = 1 << 16
# Generator polynomial of the binary Golay code of length 23, dimension 12, covering radius 3.
GOLAY = 0b110001110101
WORD_BITS = 23
CHECK_BITS = 11
COVERING_RADIUS = 3


def fingerprint(text: bytes) -> int:
    """SimHash of the 3-word shingles of a text, repeats included, as a signed 64-bit integer.

    ASCII letters are lower-cased and words end at ASCII white space.  With
    fewer words than a shingle has, the whole word sequence is the only
    shingle; without any word the fingerprint is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < SHINGLE_WORDS:
        words = [b" ".join(words)]
        shingles = iter(words)
        total = 1
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(SHINGLE_WORDS))))
        total = len(words) - SHINGLE_WORDS + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, SHINGLE_BLOCK):
        hashes = b"".join([xxhash.xxh64_digest(next(shingles), HASH_SEED) for _ in range(min(SHINGLE_BLOCK, total - start))])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big", signed=True)


def fingerprints(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (long) of every whole text; a null text counts as empty."""
    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([fingerprint(t) for t in utf8(batch.column(1))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), values], names=["id", "fingerprint"])

    return rows.mapInArrow(hashed, rows.select("id", F.lit(0).cast("long").alias("fingerprint")).schema)


def syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words modulo the generator polynomial; 0 for codewords."""
    rest = words.copy()
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        rest ^= ((rest >> bit) & 1) * (GOLAY << (bit - CHECK_BITS))
    return rest


@cache
def errors_by_syndrome() -> list[list[np.ndarray]]:
    """For each syndrome, the error patterns of weight up to 3, of weight 4 and of weight 5."""
    table = []
    for weights in ((0, 1, 2, 3), (4,), (5,)):
        patterns = np.array([sum(1 << b for b in bits) for w in weights for bits in combinations(range(WORD_BITS), w)])
        found = syndrome(patterns)
        order = np.argsort(found, kind="stable")
        table.append(np.split(patterns[order], np.searchsorted(found[order], np.arange(1, 1 << CHECK_BITS))))
    return [list(x) for x in zip(*table)]


def _words(values: np.ndarray) -> list[np.ndarray]:
    """The two 23-bit words of each fingerprint that the anchors cover."""
    low = (1 << WORD_BITS) - 1
    return [values >> WORD_BITS & low, values & low]


def home_anchors(values: np.ndarray) -> np.ndarray:
    """The one anchor pair whose spheres cover each fingerprint."""
    leaders = np.array([tiers[0][0] for tiers in errors_by_syndrome()])
    first, second = (w ^ leaders[syndrome(w)] for w in _words(values))
    return first << WORD_BITS | second


def near_anchors(values: np.ndarray) -> list[np.ndarray]:
    """All anchor pairs at which a fingerprint within the threshold of each one can be at home."""
    table, words = errors_by_syndrome(), _words(values)
    near = []
    for a, b, x, y in zip(*words, *(syndrome(w) for w in words)):
        first, second = [(a ^ errors) << WORD_BITS for errors in table[x]], [b ^ errors for errors in table[y]]
        near.append(np.concatenate([(first[i][:, None] | second[j]).ravel()
                                    for i in range(MAX_BITS + 1) for j in range(MAX_BITS + 1 - i)]))
    return near


def links(distinct: DataFrame) -> DataFrame:
    """All pairs of different fingerprints at 2 or fewer differing bits.

    ``distinct`` has ``fingerprint``, without repeats, and ``first_id``.
    Returns the first ids of both ends as ``a`` and ``b``.
    """
    def at_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array(home_anchors(values)), *batch.columns],
                                             names=["anchor", "fingerprint", "first_id"])

    def copied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                near = near_anchors(part.column(0).to_numpy(zero_copy_only=False))
                rows = pa.array(np.repeat(np.arange(len(near)), [len(x) for x in near]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(near)), *(c.take(rows) for c in part.columns)],
                                                 names=["anchor", "fingerprint", "first_id"])

    rows = distinct.select("fingerprint", "first_id")
    schema = rows.select(F.lit(0).cast("long").alias("anchor"), "*").schema
    home = rows.mapInArrow(at_home, schema).toDF("anchor", "x", "a")
    near = rows.mapInArrow(copied, schema).toDF("anchor", "y", "b")
    differing = F.bit_count(F.col("x").bitwiseXOR(F.col("y")))
    met = (home["anchor"] == near["anchor"]) & (F.col("x") < F.col("y")) & (differing <= MAX_BITS)
    # Spark takes the copies to be as few as the fingerprints and would send them all through the driver.
    return home.join(near.hint("merge"), met).select("a", "b")


def near_duplicate_groups(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and group of every text.

    Returns ``id``, ``fingerprint`` (long) and ``component_id``, the smallest
    id reachable over links, one row per input row.  Equal fingerprints are
    one node of the link graph, whatever their number.  Null and empty texts
    have fingerprint 0 and are linked like any other.  A row with a null id
    keeps its fingerprint and belongs to its group, but never names it unless
    no other id is there.
    """
    marked = fingerprints(texts, id_col, text_col).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    groups = connected_components(links(distinct)).withColumnRenamed("node", "first_id")
    named = (distinct.join(groups, "first_id", "left")
             .select("fingerprint", F.coalesce("component", "first_id").alias("component_id")))
    return marked.join(named, "fingerprint").select("id", "fingerprint", "component_id")


def keep_first(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that name their near-duplicate group: one text of each group stays.

    Rows that repeat the kept id stay together; rows without an id cannot be
    told apart and all stay.
    """
    groups = near_duplicate_groups(texts, id_col, text_col)
    dropped = groups.where("id != component_id").select(F.col("id").alias("__dropped")).distinct()
    return texts.join(dropped, texts[id_col] == dropped["__dropped"], "left_anti")
