"""Drawing texts that resemble a target, by importance weights over hashed word n-grams.

The texts of a batch are joined with separators and lower-cased, and one regular
expression finds all their words.  A search of the words' places among the
texts' offsets tells to which text each word belongs, so n-grams that reach
from one text into the next are masked before anything is counted.

One pass counts the corpus by hash bucket, a second gives each text the sum of
its buckets' gains: the logarithm of how much more frequent a bucket is in the
target.  Texts are drawn without replacement by adding Gumbel noise to their
weights and taking the greatest sums.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.arrow import chunks, utf8
from tablelearn.operators.running import number_rows
from tablelearn.session import checkpoint_dir

# Digits, lower-case letters and everything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SEPARATOR = b"\n"
CHUNK_BYTES = 1 << 22
BLOCK_WORDS = 1 << 17
LARGEST_HASH = 1 << 32


def ngram_buckets(texts: list[bytes], longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Text number and bucket of all n-grams of up to ``longest`` words, as ``(texts, buckets, n)`` blocks."""
    offsets = np.cumsum([0, *(len(text) + len(SEPARATOR) for text in texts)])
    found = WORD.finditer(SEPARATOR.join(texts).lower())
    words: list[bytes] = []
    starts = np.zeros(0, np.int64)
    while block := list(islice(found, BLOCK_WORDS)):
        # The last words of the block before may begin n-grams that end in this one.
        old = min(len(words), longest - 1)
        words = words[len(words) - old:] + [match.group() for match in block]
        starts = np.concatenate([starts[len(starts) - old:], np.fromiter((match.start() for match in block), np.int64, len(block))])
        owner = np.searchsorted(offsets, starts, side="right") - 1
        hashes = list(map(crc32, words))
        for n in range(1, longest + 1):
            if n > 1:
                hashes = [crc32(b" " + word, begun) for word, begun in zip(words[n - 1:], hashes)]
            fresh = slice(max(0, old - n + 1), None)
            first, last = owner[:len(hashes)][fresh], owner[n - 1:][fresh]
            same = first == last
            yield first[same], (np.array(hashes, np.int64)[fresh] % buckets)[same], n


def bucket_counts(texts: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """N-grams of all texts in each bucket; every task sends one row per bucket it has met."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            held = utf8(batch.column(0))
            for a, b in chunks([len(text) for text in held], CHUNK_BYTES):
                for _, bucket, _ in ngram_buckets(held[a:b], longest, buckets):
                    total += np.bincount(bucket, minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select(F.col(text_col)).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log ratio of each bucket's smoothed share in the target to that in the corpus, rounded down."""
    whole, aimed, buckets = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (whole + buckets) / ((s + 1.0) * (aimed + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(texts: DataFrame, gain: np.ndarray, longest: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``n_words``, ``n_features`` and ``weight`` of every text."""
    shared = texts.sparkSession.sparkContext.broadcast(gain)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in batches:
            held = utf8(batch.column(1))
            words, features, weights = (np.zeros(len(held), np.int64) for _ in range(3))
            for a, b in chunks([len(text) for text in held], CHUNK_BYTES):
                for owner, bucket, n in ngram_buckets(held[a:b], longest, len(gain)):
                    met = np.bincount(owner, minlength=b - a)
                    features[a:b] += met
                    words[a:b] += met if n == 1 else 0
                    weights[a:b] += np.bincount(owner, gain[bucket], b - a).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words), pa.array(features), pa.array(weights)],
                                             names=["id", "n_words", "n_features", "weight"])

    zero = F.lit(0).cast("long")
    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(weighed, rows.select("id", zero.alias("n_words"), zero.alias("n_features"), zero.alias("weight")).schema)


def resample(texts: DataFrame, target: DataFrame, percent: int, longest: int = 2, buckets: int = 10_000, least_words: int = 20,
             seed: int = 0, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the texts of at least ``least_words`` words, preferring those that resemble ``target``.

    Returns one row per text: ``id``, ``n_features`` (its n-grams), ``weight``
    (thousandths of a log ratio), ``score`` (with noise) and ``rank``: 1, 2, ...
    for the texts drawn, best first, ties to the smaller id; null for the rest.
    The noise depends on ``seed`` and the id alone.  A null text has no words.
    Rows with a null id have no score and are never drawn.  An empty corpus
    gives an empty result; an empty target prefers rare words.
    """
    checkpoint_dir(texts.sparkSession)
    gain = gains(bucket_counts(texts, text_col, longest, buckets), bucket_counts(target, target_col, longest, buckets))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / LARGEST_HASH
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = (weigh(texts, gain, longest, id_col, text_col)
              .withColumn("score", F.when(F.col("id").isNotNull(), F.col("weight") + noise)).checkpoint())
    fits = F.coalesce((F.col("n_words") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    draws = scored.where(fits).count() * percent // 100
    ranked = number_rows(scored.where(fits), [F.desc("score"), "id"])
    rank = F.when(F.col("rank") <= draws, F.col("rank")).cast("long").alias("rank")
    columns = ["id", "n_features", "weight", "score"]
    return ranked.select(*columns, rank).unionByName(scored.where(~fits).select(*columns, F.lit(None).cast("long").alias("rank")))
