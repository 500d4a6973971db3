"""SpotSigs fingerprints: signatures anchored at common words.

Wherever a common word such as "the" or "und" stands, the next content words
form a chain; anchor and chain together are one signature.  Edits change only
the signatures around them, and layout or boilerplate without running prose
gives few.  Likeness of two texts is the Jaccard index of their signature
sets.  To find pairs above a threshold, sets are partitioned by length, since
sets of very different length cannot be alike, and compared only if their
least signatures meet.  Everything is a DataFrame expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHAIN_WORDS = 3
# Articles, prepositions, conjunctions and forms of "to be" in English, French, German and Spanish.
COMMON_WORDS = ("a an and are as at be by for from in is it of on or that the this to was with "
                "au aux dans de des du elle en est et la le les par pas pour que qui sur un une "
                "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu "
                "con de del el en es la las los no para por que se un una y").split()


def add_signatures(texts: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Append the distinct signatures of a text column as an array of longs.

    A text without any full chain has one signature, of the whole text.  Null is an empty text.
    """
    common = lambda word: word.isin(*sorted(set(COMMON_WORDS)))
    said, told, spots = (f"__{out_col}_{part}" for part in ("said", "told", "spots"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    # The j-th anchor at word i has i - j content words before it.
    chain = lambda at, j: F.when(at - j + CHAIN_WORDS <= F.size(told), F.xxhash64(
        F.element_at(said, at + 1), *[F.element_at(told, at - j + k) for k in range(1, CHAIN_WORDS + 1)]))
    return (texts.withColumn(said, F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0))
            .withColumn(told, F.filter(said, lambda w: ~common(w)))
            .withColumn(spots, F.array_compact(F.transform(said, lambda w, i: F.when(common(w), i))))
            .withColumn(out_col, F.array_distinct(F.array_compact(F.transform(spots, chain))))
            .withColumn(out_col, F.when(F.size(out_col) > 0, F.col(out_col)).otherwise(F.array(F.xxhash64(text))))
            .drop(said, told, spots))


def digest(signatures: Column) -> Column:
    """A signature set as a short text: its size and 128 hash bits, equal for equal sets."""
    ordered = F.sort_array(signatures)
    part = lambda seed: F.lpad(F.lower(F.hex(F.xxhash64(ordered, F.lit(seed)))), 16, "0")
    return F.concat(F.size(signatures).cast("string"), F.lit("-"), part("first"), part("second"))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard index of two sets of signatures."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def near_duplicates(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Texts alike by at least ``threshold``: class members, and links between classes.

    Texts with equal signature sets are one class, named by its smallest id,
    so groups of copies are never paired off.  Members have ``id`` and
    ``class_id``; links have ``a``, ``b`` (class ids, ``a < b``) and
    ``likeness``.  Rows with a null id are left out.
    """
    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    signed = add_signatures(rows, "text", "signatures").withColumn("fingerprint", digest(F.col("signatures")))
    classes = signed.groupBy("fingerprint").agg(F.min(F.struct("id", "signatures")).alias("one"))
    members = signed.select("id", "fingerprint").join(
        classes.select("fingerprint", F.col("one.id").alias("class_id")), "fingerprint").select("id", "class_id").distinct()
    size = F.size("signatures")
    sets = (classes.select(F.col("one.id").alias("class_id"), F.sort_array("one.signatures").alias("signatures"))
            .withColumn("length_part", F.floor(F.log(size.cast("double")) / -math.log(threshold))))
    # Sets that alike share one of their least signatures, as many as may differ and one more.
    least = F.slice("signatures", 1, F.greatest(size - F.ceil(size * threshold - 1e-9).cast("int") + 1, F.lit(1)))
    keyed = sets.withColumn("signature", F.explode(least))
    near = keyed.withColumn("length_part", F.explode(F.array(*[F.col("length_part") + k for k in (-1, 0, 1)])))
    pairs = (keyed.select("signature", "length_part", F.col("class_id").alias("a"), F.size("signatures").alias("n_a"))
             .join(near.select("signature", "length_part", F.col("class_id").alias("b"), F.size("signatures").alias("n_b")),
                   ["signature", "length_part"])
             .where((F.col("a") < F.col("b")) & (F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * threshold - 1e-9))
             .select("a", "b").distinct())
    one = sets.select(F.col("class_id").alias("a"), F.col("signatures").alias("x"))
    two = sets.select(F.col("class_id").alias("b"), F.col("signatures").alias("y"))
    links = pairs.join(one, "a").join(two, "b").select("a", "b", likeness(F.col("x"), F.col("y")).alias("likeness"))
    return members, links.where(F.col("likeness") >= threshold - 1e-9)
