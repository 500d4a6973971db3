"""Language identification with a small convolutional network over bytes.

A text is cut into fixed-length byte windows that together cover all of it.
Filters of several widths slide over each window, the strongest response of
each filter is kept (max pooling) and a softmax turns the responses into
language probabilities; a text's prediction averages those of its windows.
The network is trained with numpy on a bounded sample of labelled texts and
is small enough to travel with the task closure.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.arrow import chunks, utf8

WINDOW = 256
WIDTHS = (2, 3, 4)
# Places of a window at which every filter fits.
POSITIONS = WINDOW - max(WIDTHS) + 1
UNDETERMINED = "und"
# Bytes of text scored at a time in a task.
CHUNK_BYTES = 2 << 20


@dataclass
class ByteNetwork:
    """Trained weights: ``filters[i]`` has shape (width, 256, filters), ``out`` (all filters, languages)."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def log_probabilities(self, windows: np.ndarray, block: int = 2048) -> np.ndarray:
        """Log probability of each language for each row of ``windows`` (rows, WINDOW) of bytes."""
        # One table per offset, with all filters side by side; narrow filters have zeros beyond their width.
        tables = np.zeros((max(WIDTHS), 256, len(self.bias)), np.float32)
        size = self.filters[0].shape[2]
        for i, layer in enumerate(self.filters):
            tables[:len(layer), :, i * size:(i + 1) * size] = layer
        pooled = [_strongest(windows[at:at + block], tables) for at in range(0, len(windows), block)]
        return _log_softmax((np.concatenate(pooled) + self.bias).clip(0) @ self.out + self.out_bias)


def _strongest(windows: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Max pooling: each filter's greatest response over the positions of a window."""
    codes = np.ascontiguousarray(windows.T).astype(np.intp)
    best = np.full((len(windows), tables.shape[2]), -np.inf, np.float32)
    total, term = np.empty_like(best), np.empty_like(best)
    for at in range(POSITIONS):
        np.take(tables[0], codes[at], axis=0, out=total, mode="clip")
        for k in range(1, len(tables)):
            np.take(tables[k], codes[at + k], axis=0, out=term, mode="clip")
            np.add(total, term, out=total)
        np.maximum(best, total, out=best)
    return best


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def byte_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Zero-padded windows over whole texts, and each text's number of windows (one at least)."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts], np.int64)
    padded = np.zeros(int(counts.sum()) * WINDOW, np.uint8)
    at = 0
    for text, n in zip(texts, counts):
        padded[at:at + len(text)] = np.frombuffer(text, np.uint8)
        at += int(n) * WINDOW
    return padded.reshape(-1, WINDOW), counts


def fit_network(texts: list[bytes], labels: list[str], filters: int = 8, epochs: int = 8,
                batch: int = 64, seed: int = 7) -> ByteNetwork:
    """Train the network with Adam on labelled texts of at most one window each."""
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    windows = byte_windows([t[:WINDOW] for t in texts])[0]
    rng = np.random.default_rng(seed)
    total = filters * len(WIDTHS)
    params = [rng.normal(0, 0.1, (w, 256, filters)).astype(np.float32) for w in WIDTHS]
    params += [np.zeros(total, np.float32), rng.normal(0, 0.1, (total, len(languages))).astype(np.float32),
               np.zeros(len(languages), np.float32)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            step += 1
            for p, g, m, v in zip(params, _gradients(params, windows[rows], target[rows]), first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-7)
    return ByteNetwork(languages, params[:-3], *params[-3:])


def _gradients(params: list[np.ndarray], windows: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy; only each filter's strongest position passes one back."""
    *layers, bias, out, out_bias = params
    rows = np.arange(len(windows))[:, None]
    at, pooled = [], []
    for layer in layers:
        response = sum(layer[k][windows[:, k:k + POSITIONS]] for k in range(len(layer)))
        at.append(response.argmax(axis=1))
        pooled.append(np.take_along_axis(response, at[-1][:, None], axis=1)[:, 0])
    raw = np.concatenate(pooled, axis=1) + bias
    hidden = raw.clip(0)
    error = np.exp(_log_softmax(hidden @ out + out_bias))
    error[np.arange(len(target)), target] -= 1
    error /= len(target)
    back = (error @ out.T) * (raw > 0)
    grads, size = [], layers[0].shape[2]
    for i, layer in enumerate(layers):
        grad, part = np.zeros_like(layer), back[:, i * size:(i + 1) * size]
        for k in range(len(layer)):
            np.add.at(grad[k], (windows[rows, at[i] + k], np.arange(size)[None]), part)
        grads.append(grad + 1e-5 * layer)
    return [*grads, back.sum(axis=0), hidden.T @ error + 1e-4 * out, error.sum(axis=0)]


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          texts_per_language: int = 300, windows_per_text: int = 2) -> ByteNetwork | None:
    """Fit the network on a bounded sample of the labelled rows.

    At most about ``texts_per_language`` texts of each language, chosen by a
    hash of the id, give ``windows_per_text`` passages each from anywhere in
    the text.  That bounds the fit alone; prediction covers all text.  Rows
    with a null or empty text or label are not used.  Returns ``None`` when no
    labelled text remains.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           F.col(lang_col).alias("lang")).where("lang is not null and text is not null")
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, texts_per_language / n))])
    draw = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    places = F.transform(F.sequence(F.lit(1), F.lit(windows_per_text)),
                         lambda k: F.pmod(F.xxhash64("id", k), F.greatest(F.length("text") - WINDOW + 1, F.lit(1))))
    sample = (rows.where(draw < share[F.col("lang")])
              .select("id", "lang", "text", F.explode(F.array_distinct(places)).alias("place"))
              .select("id", "place", "lang", F.substring("text", F.col("place").cast("int") + 1, F.lit(WINDOW)).alias("part"))
              .where(F.col("part").rlike(r"\p{L}")).orderBy("lang", "id", "place").collect())
    if not sample:
        return None
    return fit_network([r["part"].encode() for r in sample], [r["lang"] for r in sample])


def predict(texts: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text",
            whole_rows: bool = False) -> DataFrame:
    """Predict the language of each whole text.

    Returns ``row``, ``lang_pred`` and ``score``, one row per input row,
    repeated rows included.  ``row`` is a struct of the id, or of all input
    columns with ``whole_rows``, so no column name can clash.  A null text or
    one without any letter gets ``und`` with score 1.  Without a network all
    other texts get ``und`` with score 0.
    """
    text = F.col(text_col)
    rows = texts.select(F.struct(*(texts.columns if whole_rows else [id_col])).alias("row"), text.alias("text"),
                        F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if network is None:
        return rows.select("row", F.lit(UNDETERMINED).alias("lang_pred"), F.when(F.col("letters"), 0.0).otherwise(1.0).alias("score"))
    shared = texts.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        names = np.array([*net.languages, UNDETERMINED], object)
        for batch in batches:
            known = np.array(batch.column(2).to_pylist(), bool)
            documents = [d if ok else b"" for d, ok in zip(utf8(batch.column(1)), known)]
            best, sure = np.full(len(known), -1), np.ones(len(known))
            for start, stop in chunks([len(d) for d in documents], CHUNK_BYTES):
                windows, counts = byte_windows(documents[start:stop])
                first = np.concatenate([[0], np.cumsum(counts)[:-1]])
                mean = np.add.reduceat(net.log_probabilities(windows), first, axis=0) / counts[:, None]
                share = np.exp(_log_softmax(mean))
                best[start:stop], sure[start:stop] = share.argmax(axis=1), share.max(axis=1).clip(0, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[np.where(known, best, -1)], pa.string()),
                 pa.array(np.where(known, sure, 1.0))], names=["row", "lang_pred", "score"])

    schema = rows.select("row").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return rows.mapInArrow(score, schema)
