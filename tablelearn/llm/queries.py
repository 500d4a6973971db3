"""The text operators applied to whole tables: ``documents``, ``pages`` and ``benchmark``."""

from __future__ import annotations

import math
import os

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.llm import (alignment, language, leaks, packing, pages, resampling, simhash, spots, suffixes, tokens,
                            urls, windows)
from tablelearn.sources.tables import read_table

# Host, path and verdict of the page rules; the longest fitting rule decides.
PAGE_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 1024
SEQUENCE_WORDS = 1024
# Documents in a block of neighbouring ids, when a document meets the next one.
BLOCK_DOCUMENTS = 1024
MOST_BLOCKS = 10_000


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, also with other numbers, names or units."""
    found = leaks.find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def with_next_text(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the text of the next document in descending order of id; the last meets the first.

    Ids are cut at their quantiles into blocks of near-equal size, however they
    are spread, and every block gets a copy of the document that follows its
    last one, so texts move once and no task orders the table.  A null text is empty.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    blocks = min(MOST_BLOCKS, rows.count() // BLOCK_DOCUMENTS + 1)
    if blocks > 1:
        cuts = rows.agg(F.percentile_approx("doc_id", [i / blocks for i in range(1, blocks)], 10 * MOST_BLOCKS)).first()[0]
        # Neighbouring ids that are one as doubles share a block.
        edges = [-math.inf, *sorted({float(cut) for cut in cuts}), math.inf]
        rows = rows.withColumn("key", F.col("doc_id").cast("double"))
        rows = Bucketizer(splits=edges, inputCol="key", outputCol="block").transform(rows).drop("key")
    else:
        rows = rows.withColumn("block", F.lit(0.0))
    tops = rows.groupBy("block").agg(F.max("doc_id").alias("top"))
    first = F.max("top").over(Window.partitionBy())
    follows = F.coalesce(F.lag("top").over(Window.orderBy("block")), first)
    guests = F.broadcast(tops.select(F.col("block").alias("host"), follows.alias("doc_id")))
    hosted = rows.join(guests, "doc_id").select(F.col("host").alias("block"), "doc_id", "text", F.lit(True).alias("guest"))
    order = Window.partitionBy("block").orderBy("guest", F.desc("doc_id"))
    return (rows.select("block", "doc_id", "text", F.lit(False).alias("guest")).unionByName(hosted)
            .withColumn("next_text", F.lead("text").over(order)).where("not guest").select("doc_id", "text", "next_text"))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Anchored-chain fingerprints of documents and of edited copies, with their likeness.

    The last third of the edited copy comes from the beginning of the next document.
    """
    pairs = with_next_text(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    replaced = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - replaced), F.substring("next_text", F.lit(1), replaced))
    signed = pairs.withColumn("edited", edited)
    for name in ("text", "edited", "next_text"):
        signed = spots.add_signatures(signed, name, f"{name}_set")
    return signed.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        spots.digest(F.col("text_set")).alias("fingerprint"), spots.digest(F.col("edited_set")).alias("edited_fingerprint"),
        spots.likeness(F.col("text_set"), F.col("edited_set")).alias("near_edited"),
        spots.likeness(F.col("text_set"), F.col("next_text_set")).alias("near_next"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, source_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")


def repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remains of every document once all repeated strings of 400 bytes are cut out.

    ``text`` shows the remaining bytes; where a cut fell into a character, its rest is a replacement character.
    """
    cut = suffixes.remove_repeats(read_table(spark, source_dir, "documents"))
    return cut.select("row.doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                      "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                      F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents from which the language model never learns."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, by a network trained on three quarters of them."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    network = language.train(documents.where(~held_out(F.col("doc_id"))))
    predicted = language.predict(documents, network)
    return predicted.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    judged = urls.judge(read_table(spark, source_dir, "pages").select("page_id", "url"), PAGE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    table = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    texts = pages.extract(table, pages.train(table))
    return texts.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def packing_input(documents: DataFrame) -> DataFrame:
    """Length in words and duplicate cluster (equal but for letter case and white space) of every document."""
    # White space around a text leaves empty words at its ends.
    spoken = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"), lambda word: word != "")
    return (documents.select("doc_id", "source", spoken.alias("words"))
            .select("doc_id", "source", F.size("words").alias("length"), F.xxhash64("words").alias("cluster")))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1,024 words."""
    packed = packing.pack(packing_input(read_table(spark, source_dir, "documents")), SEQUENCE_WORDS)
    return packed.withColumnRenamed("id", "doc_id")


def tokenizer_file(name: str, tokenizer_dir: str | None) -> bytes:
    """Content of a tokenizer's file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document."""
    counted = tokens.count_tokens(read_table(spark, source_dir, "documents"), tokenizer_file(TOKENIZER_FILE, tokenizer_dir).decode())
    return counted.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def token_windows(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in near-equal training windows of 1,024 tokens."""
    packed = windows.pack_tokens(read_table(spark, source_dir, "documents"), tokenizer_file(TOKENIZER_FILE, tokenizer_dir).decode(), TOKEN_LIMIT)
    return packed.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         F.col("text_tokens").alias("doc_tokens"), F.col("window_id").alias("sequence_id"), "offset")


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn for their likeness to the benchmark's words."""
    drawn = resampling.resample(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"),
                                percent=10, longest=1, seed=2024)
    return drawn.withColumnRenamed("id", "doc_id")


def tokenizer_alignment(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers fit together in every document, and how common their links are."""
    found = alignment.align_tokenizers(read_table(spark, source_dir, "documents"), tokenizer_file(TOKENIZER_FILE, tokenizer_dir).decode(),
                                       tokenizer_file(PIECE_FILE, tokenizer_dir))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select(F.col("id").alias("doc_id"), F.col("n_one").alias("n_a"), F.col("n_two").alias("n_b"), "n_groups", "n_links",
                        "n_best", "count_sum", digest.alias("groups_sha256"))
