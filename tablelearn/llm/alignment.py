"""Alignment of two tokenizers over a corpus, with counts of the tokens they put together.

Two tokenizers cut the same bytes at different places.  Where both end a token,
the text falls into groups, and the two tokens that end there are linked.  Of
two linked tokens one is always the end of the other.  All pairs that can ever
be linked therefore follow from the vocabularies alone, a few for each token,
whatever the corpus holds.

These distinct pairs get a minimal perfect hash: a number below their count for
each, without gaps.  One pass aligns all texts and counts links in dense vectors
indexed by that hash.  Vectors are cut into slices, and the slices are summed in a tree
of two shuffles.  A second pass aligns the texts again and looks up the counts.
Keys are verified at each look-up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.arrow import chunks, utf8
from tablelearn.llm.rolling import mix
from tablelearn.llm.vocabularies import byte_level_encoder, byte_level_tokens, piece_encoder, piece_tokens

ID_BITS = 32
CHUNK_BYTES = 1 << 21
# Counts of a slice of the dense vectors.
SLICE = 4096
# Sums of a slice before the last one.
LANES = 32


class PerfectHash:
    """Minimal perfect hash of distinct keys.

    Each level has a bit for every key still without a place.  Keys alone on
    their bit stay, the others go on to the next level.  A key's number is the count of bits
    set before its own.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.starts, self.sizes, levels, left, start = [], [], [], keys, 0
        while len(left):
            places = self._places(left, len(self.sizes), len(left))
            alone = np.bincount(places, minlength=len(left)) == 1
            levels.append(alone)
            self.starts.append(start)
            self.sizes.append(len(left))
            start += len(left)
            left = left[~alone[places]]
        self.bits = np.concatenate([np.zeros(0, bool), *levels])
        self.before = np.cumsum(self.bits) - self.bits
        self.keys = np.zeros(len(keys), keys.dtype)
        self.keys[self._numbers(keys)] = keys

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys.astype(np.uint64) + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        numbers, open_rows = np.full(len(keys), -1), np.arange(len(keys))
        for level, (start, size) in enumerate(zip(self.starts, self.sizes)):
            places = start + self._places(keys[open_rows], level, size)
            here = self.bits[places]
            numbers[open_rows[here]] = self.before[places[here]]
            open_rows = open_rows[~here]
            if not len(open_rows):
                break
        return numbers

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key.  Raises ``KeyError`` for a key that was not given at first."""
        numbers = self._numbers(keys)
        if len(keys) and (not len(self.keys) or (self.keys[numbers] != keys).any()):
            raise KeyError("a key outside the hashed set")
        return numbers


def possible_links(one: dict[bytes, int], two: Sequence[bytes]) -> np.ndarray:
    """Packed id pairs of all tokens of two vocabularies of which one is the end of the other."""
    numbers = defaultdict(list)
    for number, token in enumerate(two):
        numbers[token].append(number)
    ends = {(a, b) for token, a in one.items() for i in range(len(token)) for b in numbers.get(token[i:], ())}
    ends |= {(one[token[i:]], b) for b, token in enumerate(two) for i in range(len(token)) if token[i:] in one}
    return np.array(sorted(a << ID_BITS | b for a, b in ends), np.int64)


@dataclass
class Aligned:
    """Token ids of one text by both tokenizers and the last token of each group on either side."""

    one: np.ndarray
    two: np.ndarray
    one_ends: np.ndarray
    two_ends: np.ndarray

    def links(self) -> np.ndarray:
        return self.one[self.one_ends] << ID_BITS | self.two[self.two_ends]


@cache
class Aligner:
    """Encodes texts with both tokenizers and cuts them into groups; one for each worker."""

    def __init__(self, definition: str, model: bytes) -> None:
        self.one, self.two = byte_level_encoder(definition), piece_encoder(model)
        tokens = byte_level_tokens(definition)
        self.one_sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        self.one_sizes[list(tokens.values())] = list(map(len, tokens))
        self.two_bytes = piece_tokens(model)
        self.two_sizes = np.array(list(map(len, self.two_bytes)), np.int64)

    def align(self, texts: list[bytes]) -> list[Aligned]:
        """Alignment of each text with a space before it; empty where a tokenizer does not keep its bytes."""
        plain = [text.decode() for text in texts]
        return [self._aligned(b" " + text, self.one.encode_to_numpy(" " + said, disallowed_special=()), pieces)
                for text, said, pieces in zip(texts, plain, self.two.encode(plain, num_threads=1))]

    def _aligned(self, text: bytes, one: np.ndarray, two: list[int]) -> Aligned:
        a, b = one.astype(np.int64), np.array(two, np.int64)
        # Byte-level tokens always spell the text; pieces may not.
        if not two or b"".join(map(self.two_bytes.__getitem__, two)) != text:
            a = b = np.zeros(0, np.int64)
        cut, other = np.cumsum(self.one_sizes[a]), np.cumsum(self.two_sizes[b])
        ended, both = np.zeros(len(text) + 1, bool), np.zeros(len(text) + 1, bool)
        ended[cut] = True
        both[other] = ended[other]
        return Aligned(a, b, np.flatnonzero(both[cut]), np.flatnonzero(both[other]))


@cache
class GroupWriter:
    """Writes groups as ``1,2|3;4|5,6``: ids of one tokenizer, those of the other, groups in order."""

    def __init__(self, one: int, two: int) -> None:
        self.words = [f"{i}{mark}" for i in range(one) for mark in ",|"] + [f"{i}{mark}" for i in range(two) for mark in ",;"]
        self.second = 2 * one

    def write(self, text: Aligned) -> str:
        # A token stands behind the earlier ones of its own side and behind the other side's earlier groups.
        words = np.zeros(len(text.one) + len(text.two), np.int64)
        one, two = np.diff(text.one_ends, prepend=-1), np.diff(text.two_ends, prepend=-1)
        words[np.arange(len(text.one)) + np.repeat(text.two_ends + 1 - two, one)] = 2 * text.one
        words[np.arange(len(text.two)) + np.repeat(text.one_ends + 1, two)] = 2 * text.two + self.second
        # The last token of each side of a group has the mark of its end.
        words[text.one_ends + text.two_ends + 1 - two] += 1
        words[text.one_ends + text.two_ends + 1] += 1
        return "".join(map(self.words.__getitem__, words.tolist()))[:-1]


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the slices of dense vectors; a task holds one sum per slice, however many rows it reads."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts = np.frombuffer(counts, np.int64)
            totals[part] = totals[part] + counts if part in totals else counts
    yield _slices(totals)


def _slices(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int64()), pa.array([v.tobytes() for v in parts.values()], pa.binary())],
                                      names=["part", "counts"])


def align_tokenizers(texts: DataFrame, definition: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level tokenizer and a sentence-piece model over whole texts.

    ``definition`` and ``model`` are the contents of their files.  Both encode a
    text with a space before it; special strings are plain text.  Returns one
    row per text: ``id``, ``n_one`` and ``n_two`` (tokens), ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair is, over all texts, as frequent as
    any with the same second token), ``count_sum`` (how often the linked pairs
    occur in all texts) and ``groups``, the ids of all groups as text.  A null or
    empty text, or one whose bytes a tokenizer changes, has no tokens.
    """
    pairs = PerfectHash(possible_links(byte_level_tokens(definition), piece_tokens(model)))
    context, size = texts.sparkSession.sparkContext, len(pairs.keys)
    shared = context.broadcast((definition, model, pairs))
    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def aligned(aligner: Aligner, documents: list[bytes]) -> Iterator[list[Aligned]]:
        for a, b in chunks([len(text) for text in documents], CHUNK_BYTES):
            yield aligner.align(documents[a:b])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, model, pairs = shared.value
        aligner, total = Aligner(definition, model), np.zeros(-(-size // SLICE) * SLICE, np.int64)
        for batch in batches:
            for part in aligned(aligner, utf8(batch.column(0))):
                total += np.bincount(pairs(np.concatenate([text.links() for text in part])), minlength=len(total))
        yield _slices({i: v for i, v in enumerate(total.reshape(-1, SLICE)) if v.any()})

    slices = rows.select("text").mapInArrow(count, "part long, counts binary").withColumn("lane", F.spark_partition_id() % LANES)
    for keys in (["part", "lane"], ["part"]):
        slices = slices.repartition(*keys).select("part", "counts").mapInArrow(_summed, "part long, counts binary")
        slices = slices.withColumn("lane", F.lit(0))
    counts = np.zeros(-(-size // SLICE) * SLICE, np.int64)
    for row in slices.select("part", "counts").collect():
        counts[row["part"] * SLICE:(row["part"] + 1) * SLICE] += np.frombuffer(row["counts"], np.int64)
    second = pairs.keys & (1 << ID_BITS) - 1
    greatest = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(greatest, second, counts[:size])
    table = context.broadcast((counts[:size], counts[:size] == greatest[second]))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, model, pairs = shared.value
        counts, best = table.value
        aligner = Aligner(definition, model)
        writer = GroupWriter(len(aligner.one_sizes), len(aligner.two_bytes))
        for batch in batches:
            at = 0
            for part in aligned(aligner, utf8(batch.column(1))):
                links = [text.links() for text in part]
                numbers = pairs(np.concatenate(links))
                edges = np.cumsum([0, *map(len, links)])
                sums, bests = (np.diff(np.concatenate([[0], np.cumsum(v[numbers])])[edges]) for v in (counts, best))
                columns = [[len(text.one) for text in part], [len(text.two) for text in part], np.diff(edges), np.diff(edges), bests, sums]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(part)), *[pa.array(c, pa.int64()) for c in columns],
                                                  pa.array([writer.write(text) for text in part], pa.string())], names=names)
                at += len(part)

    names = ["id", "n_one", "n_two", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    zero = F.lit(0).cast("long")
    return rows.mapInArrow(looked_up, rows.select("id", *[zero] * 6, F.lit("")).toDF(*names).schema)
