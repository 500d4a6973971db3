"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents it
keeps, with the columns it was given; the last returns the sequences.
``run`` writes every stage's result to the session's shared folder and reads
it back, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm import language, leaks, packing, simhash, suffixes
from tablelearn.llm.queries import SEQUENCE_WORDS, packing_input
from tablelearn.session import work_dir
from tablelearn.sources.tables import read_table

# A repeated passage has so many words, and words of ordinary prose fill so many bytes.
PASSAGE_WORDS = 50
PASSAGE_BYTES = 150


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents for which no language can be named; fill in missing labels."""
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    network = language.train(labelled)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.predict(docs, network, whole_rows=True).where(F.col("lang_pred") != language.UNDETERMINED)
    columns = [F.coalesce("row.lang", "lang_pred").alias("lang") if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns]
    return found.select(*columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_first(docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that stand more than once out of the texts; every document stays."""
    cut = suffixes.remove_repeats(docs, whole_rows=True, length=PASSAGE_BYTES, least_words=PASSAGE_WORDS, whole_characters=True)
    text = F.when(F.col("n_spans") > 0, F.col("kept").cast("string")).otherwise(F.col("row.text"))
    replaced = {"text": text}
    if "n_chars" in docs.columns:
        replaced["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return cut.select(*[replaced.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return leaks.drop_leaking(docs, read_table(spark, source_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place every piece of the remaining documents in training sequences."""
    return packing.pack(packing_input(docs), SEQUENCE_WORDS).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language ID", identify_language),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_strings),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES:
        folder = work_dir(spark, "corpus")
        stage(spark, docs, source_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
