"""Removal of long repeated byte strings by bucket-pointer refinement of sampled suffixes.

A byte goes when a string of a given length around it also starts anywhere
else.  Suffixes are first put into buckets by the q-gram of half that length
they start with.  Only one suffix in about a quarter of the length is sampled,
the one with the least q-gram hash in reach of a string's start; equal strings
sample the same place, so nothing is missed.  Buckets that hold one suffix are unique text and
leave.  The others are refined: suffixes are sorted into finer buckets by the
identifiers of the q-grams at later offsets, and buckets that still disagree
are split into ever shorter ranges of string starts, each range reusing the
identifiers found before, down to single strings.

Each refinement is a pair of aggregations and joins on bucket identifiers.
However many texts share a passage, one representative of each finer bucket
goes on to the next step, so hot passages cost one row.  Identifiers are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.arrow import utf8
from tablelearn.llm.rolling import Powers, mix, sliding_argmin, window_hashes
from tablelearn.llm.skew import join_keys
from tablelearn.session import checkpoint_dir

LENGTH = 400
# Lengths of the ranges of string starts into which open buckets are split, step by step.
RANGES = (16, 1)
# A place packs the first string start, the number of further starts and the sampled suffix's distance.
FIELD_BITS = 10
FIELD = (1 << FIELD_BITS) - 1


def sampled_suffixes(text: bytes, powers: Powers, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First bucket, refined bucket and place of each sampled suffix of a text.

    A place stands for the range of string starts that sample the suffix.  The
    refined bucket joins the identifiers of the q-grams that together cover
    all strings of the range.
    """
    gram = -(-length // 2)
    grams = window_hashes(np.frombuffer(text, np.uint8), gram, powers)
    sampled = sliding_argmin(grams, length - gram + 1)
    if not len(sampled):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    cuts = np.flatnonzero(np.diff(sampled)) + 1
    first, last = np.concatenate([[0], cuts]), np.concatenate([cuts - 1, [len(sampled) - 1]])
    ahead, more = sampled[first] - first, last - first
    shape = (ahead << FIELD_BITS | more).astype(np.uint64)
    refined = mix(mix(mix(grams[first] + shape) + grams[first + length - gram]) + grams[last + length - gram])
    return grams[sampled[first]], refined, first << 2 * FIELD_BITS | more << FIELD_BITS | ahead


def _suffix_table(texts: DataFrame, length: int) -> DataFrame:
    """``bucket``, ``finer``, ``text_key`` and ``place`` of all sampled suffixes."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            keys, held, size = batch.column(0).to_numpy(zero_copy_only=False), [], 0
            for key, text in zip(keys, utf8(batch.column(1))):
                bucket, finer, place = sampled_suffixes(text, powers, length)
                held.append((bucket.view(np.int64), finer.view(np.int64), np.full(len(place), key), place))
                size += len(place)
                if size > 50_000:
                    yield _joined(held)
                    held, size = [], 0
            if held:
                yield _joined(held)

    def _joined(parts: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)],
                                          names=["bucket", "finer", "text_key", "place"])

    return texts.select("text_key", "text").mapInArrow(sample, "bucket long, finer long, text_key long, place long")


def _refine(suffixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One step: places of the repeated finer buckets, and representatives of the buckets still open.

    ``suffixes`` has ``bucket``, ``finer``, ``text_key``, ``place`` and the
    place in whose passage it lies, ``outer``.

    A bucket with one row is unique and leaves.  A finer bucket with several
    rows is repeated as a whole.  A bucket that also has a finer bucket of one
    row is open: it goes on with one row of each of its finer buckets.
    """
    shared = suffixes.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    held = join_keys(suffixes, shared, ["bucket"]).checkpoint()
    kinds = held.groupBy("bucket", "finer").agg(F.count("*").alias("n"), F.min(F.struct("text_key", "place", "outer")).alias("one"))
    repeated = join_keys(held, kinds.where("n > 1").select("bucket", "finer"), ["bucket", "finer"], "left_semi")
    still_open = kinds.where("n = 1").select("bucket").distinct()
    return repeated.select("text_key", "place"), join_keys(kinds, still_open, ["bucket"], "left_semi").select("one.*")


def _start(place: Column) -> Column:
    return F.shiftright(place, 2 * FIELD_BITS)


def _more(place: Column) -> Column:
    return F.shiftright(place, FIELD_BITS).bitwiseAND(F.lit(FIELD))


def _ahead(place: Column) -> Column:
    return place.bitwiseAND(F.lit(FIELD))


def _split(passages: DataFrame, size: int, length: int) -> DataFrame:
    """Cut ranges of string starts into ranges of up to ``size``, aligned on the sampled suffix.

    ``passages`` has ``text_key``, ``place``, and ``passage`` with the bytes of
    the place's strings.  The new bucket is the stretch that all strings of a full range share.
    """
    place = F.col("place")
    nearest = (_ahead(place) - _more(place)) / size
    ranges = passages.withColumn("step", F.explode(F.sequence(F.floor(nearest), F.floor(_ahead(place) / size))))
    # Starts count from the place's own first start here.
    full_end = _ahead(place) - F.col("step") * size
    ranges = ranges.select("*", full_end.alias("full_end"), F.greatest(full_end - size + 1, F.lit(0)).alias("low"),
                           F.least(full_end, _more(place)).alias("high"))
    cut = F.shiftleft(_start(place) + F.col("low"), 2 * FIELD_BITS)
    cut = cut + F.shiftleft(F.col("high") - F.col("low"), FIELD_BITS) + (_ahead(place) - F.col("low"))
    part = lambda start, size: F.xxhash64(F.substring("passage", (start + 1).cast("int"), size.cast("int")))
    return ranges.select(part(F.col("full_end"), F.lit(length - size + 1)).alias("bucket"),
                         part(F.col("low"), F.col("high") - F.col("low") + length).alias("finer"),
                         "text_key", cut.alias("place"), "outer")


def _passages(texts: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The bytes of each place's strings, read from the texts."""
    one_each = texts.select("text_key", F.col("text").cast("binary").alias("bytes"))
    found = one_each.join(places.hint("shuffle_hash"), "text_key")
    place = F.col("place")
    bounds = ((_start(place) + 1).cast("int"), (_more(place) + length).cast("int"))
    return found.select("text_key", "place", F.col("place").alias("outer"), F.substring("bytes", *bounds).alias("passage")).distinct()


def repeated_ranges(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``text_key``, ``start`` and ``stop`` of byte ranges made of repeated strings; ranges may overlap."""
    repeated, places = _refine(_suffix_table(texts, length).withColumn("outer", F.lit(0).cast("long")))
    passages = _passages(texts, places, length).checkpoint()
    open_parts = passages
    for size in RANGES:
        again, places = _refine(_split(open_parts, size, length))
        repeated = repeated.union(again)
        offset = (_start(F.col("place")) - _start(F.col("outer")) + 1).cast("int")
        open_parts = (passages.drop("place").join(places, ["text_key", "outer"])
                      .select("text_key", "place", "outer",
                              F.substring("passage", offset, (_more(F.col("place")) + length).cast("int")).alias("passage")))
    place = F.col("place")
    return repeated.select("text_key", _start(place).alias("start"), (_start(place) + _more(place) + length).alias("stop"))


def remove_repeats(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text", whole_rows: bool = False,
                   length: int = LENGTH, least_words: int = 0, whole_characters: bool = False) -> DataFrame:
    """Cut every byte covered by a repeated string of ``length`` bytes out of whole texts.

    Returns ``row`` (a struct of the id, or of all input columns with
    ``whole_rows``), ``n_bytes``, ``n_spans`` (maximal removed runs) and
    ``kept``, the remaining bytes; one row per input row.  A null text is an
    empty one.  Texts that repeat as a whole lose all copies.  With
    ``least_words``, runs of fewer words stay.  The remaining bytes can begin or
    end within a character where a cut fell into it; with ``whole_characters``
    such a character goes as a whole.  ``length`` is 32 to 1,023.
    """
    if not 32 <= length < FIELD:
        raise ValueError("repeated strings must have 32 to 1,023 bytes")
    checkpoint_dir(texts.sparkSession)
    rows = texts.select(F.struct(*(texts.columns if whole_rows else [id_col])).alias("row"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        F.xxhash64(F.col(id_col), F.col(text_col)).alias("text_key"))
    ranges = (repeated_ranges(rows.select("text_key", "text").where(F.octet_length("text") >= length), length).distinct()
              .groupBy("text_key").agg(F.collect_list(F.struct("start", "stop")).alias("ranges")))
    marked = rows.join(ranges, "text_key", "left").select("row", "text", "ranges.start", "ranges.stop")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                results = [without(text, starts, stops, least_words, whole_characters) for text, starts, stops in
                           zip(utf8(part.column(1)), part.column(2).to_pylist(), part.column(3).to_pylist())]
                sizes, spans, kept = zip(*results)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pa.array(spans, pa.int64()),
                                                  pa.array(kept, pa.binary())], names=["row", "n_bytes", "n_spans", "kept"])

    zero = F.lit(0).cast("long")
    schema = rows.select("row", zero.alias("n_bytes"), zero.alias("n_spans"), F.lit(b"").alias("kept")).schema
    return marked.mapInArrow(cut, schema)


def without(text: bytes, starts: list[int] | None, stops: list[int] | None, least_words: int = 0,
            whole_characters: bool = False) -> tuple[int, int, bytes]:
    """Length of a text, number of maximal runs that the ranges cover, and the bytes outside them."""
    runs: list[list[int]] = []
    for start, stop in sorted(zip(starts or (), stops or ())):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], stop)
        else:
            runs.append([start, stop])
    if least_words:
        runs = [run for run in runs if len(text[slice(*run)].split()) >= least_words]
    if whole_characters:
        runs = [[_boundary(text, start, -1), _boundary(text, stop, 1)] for start, stop in runs]
    edges = [0, *(edge for run in runs for edge in run), len(text)]
    return len(text), len(runs), b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _boundary(text: bytes, at: int, step: int) -> int:
    """The nearest place from ``at`` on, in steps of ``step``, that does not lie within a UTF-8 character."""
    while 0 < at < len(text) and text[at] & 0xC0 == 0x80:
        at += step
    return at
