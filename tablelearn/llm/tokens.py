"""Exact token counts of whole texts without running the tokenizer on most of the text.

Byte-level tokenizers cut a text before they merge bytes, and never across a
single space between two words.  The token count of a text is therefore the sum over its
words.  A broadcast table holds the lengths of frequent words; others are
encoded once per worker and kept in a bounded cache.  No word is ever shuffled.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablelearn.llm.arrow import utf8

# White space next to a space: words there depend on each other, so the tokenizer gets the whole text.
IRREGULAR = re.compile(r"\s | \s")
CACHED_WORDS = 400_000
CACHED_CHARS = 64


@cache
def _tokenizer(definition: str) -> Tokenizer:
    # Spark runs a task on every core already; the library's own threads would only compete.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(definition)


class TokenCounter:
    """Counts tokens through a table of word lengths; ``frequent`` is its fixed part."""

    def __init__(self, definition: str, frequent: dict[str, int]) -> None:
        self.tokenizer = _tokenizer(definition)
        self.special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.frequent, self.recent = frequent, dict(frequent)

    def encode(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, text: str) -> int:
        """Number of tokens of a text, as the tokenizer gives it."""
        if IRREGULAR.search(text) or any(s in text for s in self.special):
            return self.encode([text])[0]
        first, *words = text.split(" ")
        lengths = list(map(self.recent.get, words))
        total = self.encode([first])[0] if first else 0
        if None not in lengths:
            return total + sum(lengths)
        missed = Counter(w for w, n in zip(words, lengths) if n is None)
        found = dict(zip(missed, self.encode([" " + w for w in missed])))
        if len(self.recent) + len(found) > CACHED_WORDS:
            self.recent = dict(self.frequent)
        self.recent.update((w, n) for w, n in found.items() if len(w) <= CACHED_CHARS)
        return total + sum(n for n in lengths if n is not None) + sum(found[w] * times for w, times in missed.items())


def frequent_words(texts: DataFrame, definition: str, text_col: str, words: int, sample_texts: int) -> dict[str, int]:
    """Token lengths of the most frequent words of about ``sample_texts`` texts.

    The sample decides only which words need no first encoding; counts are exact whatever it holds.
    """
    short = texts.select(F.col(text_col).alias("text")).where(F.octet_length("text") < 1 << 16)
    sample = short.sample(min(1.0, sample_texts / max(1, texts.count())), seed=1).collect()
    seen = Counter(w for row in sample for w in row["text"].split(" ")[1:] if len(w) <= CACHED_CHARS)
    top = [w for w, _ in seen.most_common(words)]
    return dict(zip(top, TokenCounter(definition, {}).encode([" " + w for w in top])))


def count_tokens(texts: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
                 table_words: int = 20_000, sample_texts: int = 500) -> DataFrame:
    """``row`` (a struct of the id), ``n_bytes`` and ``n_tokens`` of every whole text.

    ``definition`` is the content of a tokenizer's JSON file with a byte-level
    pre-tokenizer; its own rules for special strings inside texts hold.  One
    row per input row; a null text counts as empty.
    """
    cut = json.loads(definition)
    if cut["normalizer"] or (cut["pre_tokenizer"] or {}).get("type") != "ByteLevel" or cut["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError("the tokenizer must cut texts by its byte-level rule alone")
    table = frequent_words(texts, definition, text_col, table_words, sample_texts)
    shared = texts.sparkSession.sparkContext.broadcast((definition, table))
    rows = texts.select(F.struct(F.col(id_col)).alias("row"), F.col(text_col).alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(*shared.value)
        for batch in batches:
            documents = utf8(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(d) for d in documents], pa.int64()),
                 pa.array([counter.count(d.decode()) for d in documents], pa.int64())], names=["row", "n_bytes", "n_tokens"])

    zero = F.lit(0).cast("long")
    return rows.mapInArrow(counted, rows.select("row", zero.alias("n_bytes"), zero.alias("n_tokens")).schema)
