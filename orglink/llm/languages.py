"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over a window of bytes, each keeps its highest response, and
a softmax over these responses gives the language.  A text is cut into windows of a fixed
length that cover all of it; their probabilities are averaged.  The network is trained in
numpy on a bounded sample of labelled windows, and the same seed gives the same network.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orglink.llm.corpus import fold, read_corpus, uniform
from orglink.llm.words import text_slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
# About so many windows, from as many documents, are learned for each language.
SAMPLE = 1500
EPOCHS = 6
UNKNOWN = "und"


@dataclass
class Network:
    """``tables[w][i]`` holds what each byte at place i adds to the filters of width w."""

    languages: list[str]
    tables: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray


def _responses(windows: np.ndarray, tables: dict[int, np.ndarray]) -> Iterator[np.ndarray]:
    """The filters' responses at every place, one array per width."""
    x = windows.astype(np.intp)
    for width, table in tables.items():
        places = WINDOW - width + 1
        total = table[0].take(x[:, :places], axis=0)
        for i in range(1, width):
            total += table[i].take(x[:, i:i + places], axis=0)
        yield total


def _softmax(scores: np.ndarray) -> np.ndarray:
    out = np.exp(scores - scores.max(axis=1, keepdims=True))
    return out / out.sum(axis=1, keepdims=True)


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that cover each text, the last one filled up with zeros, and where each text's begin."""
    sizes = np.diff(offsets)
    first = np.r_[0, np.cumsum(np.maximum(-(-sizes // WINDOW), 1))]
    flat = np.zeros(first[-1] * WINDOW, dtype=np.uint8)
    for at, a, b in zip((first[:-1] * WINDOW).tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
        flat[at:at + b - a] = data[a:b]
    return flat.reshape(-1, WINDOW), first


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 0) -> Network:
    """Fit a network by gradient steps with momentum scaled per weight (Adam)."""
    rng = np.random.default_rng(seed)
    tables = {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
    weights = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
    net = Network(languages, tables, weights, np.zeros(len(languages), dtype=np.float32))
    values = [*tables.values(), net.weights, net.bias]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    step, size = 0, 64
    for _ in range(EPOCHS):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), size):
            rows = order[start:start + size]
            x = windows[rows]
            responses = list(_responses(x, tables))
            peaks = [r.argmax(axis=1) for r in responses]
            pooled = np.concatenate([np.take_along_axis(r, p[:, None], axis=1)[:, 0] for r, p in zip(responses, peaks)], axis=1)
            error = _softmax(pooled @ net.weights + net.bias)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            back = error @ net.weights.T
            slopes = []
            for i, (width, peak) in enumerate(zip(WIDTHS, peaks)):
                # Only the place of the highest response learns.
                slope, part = np.zeros_like(tables[width]), back[:, i * FILTERS:(i + 1) * FILTERS]
                for place in range(width):
                    np.add.at(slope[place], (np.take_along_axis(x, peak + place, axis=1), np.arange(FILTERS)[None, :]), part)
                slopes.append(slope)
            step += 1
            for value, slope, (mean, square) in zip(values, [*slopes, pooled.T @ error, error.sum(axis=0)], moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                value -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> Network | None:
    """Train on one window from about ``sample`` documents of each language; None without labels."""
    known = docs.where("lang is not null and length(text) > 0")
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    start = F.floor(uniform("doc_id", "window") * F.greatest(F.length("text") - WINDOW // 2, F.lit(1))).cast("int") + 1
    # One row for each language.
    rows = (
        known.join(F.broadcast(counts), "lang").where(uniform("doc_id", "language") * F.col("n") < sample)
        .select("doc_id", "lang", F.substring("text", start, F.lit(WINDOW)).alias("text")).toPandas().sort_values(["doc_id", "text"])
    )
    if rows.empty:
        return None
    languages = sorted(rows["lang"].unique())
    windows = np.zeros((len(rows), WINDOW), dtype=np.uint8)
    for window, text in zip(windows, rows["text"]):
        part = np.frombuffer(text.encode()[:WINDOW], dtype=np.uint8)
        window[:len(part)] = part
    return train(windows, np.searchsorted(languages, rows["lang"]), languages)


def _predict(net: Network):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch["text"]):
                windows, first = cut_windows(data, offsets)
                chances = np.concatenate([
                    _softmax(np.concatenate([r.max(axis=1) for r in _responses(windows[at:at + 64], net.tables)], axis=1) @ net.weights + net.bias)
                    for at in range(0, len(windows), 64)
                ])
                # A window counts by the bytes that it holds.
                held = np.count_nonzero(windows, axis=1) + 1e-6
                mean = np.add.reduceat(chances * held[:, None], first[:-1]) / np.add.reduceat(held, first[:-1])[:, None]
                best, part = mean.argmax(axis=1), batch.slice(row, len(first) - 1)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], part["letters"], pa.array([net.languages[i] for i in best], pa.string()),
                    pa.array(np.clip(mean.max(axis=1), 0, 1).astype(np.float64)),
                ], names=["doc_id", "letters", "best", "chance"])

    return predict


def predict_languages(docs: DataFrame, net: Network | None) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred and score, its probability.

    A text that is null or has no letter gets ``und`` with score 0, and so does every text if
    there is no network.  Each row of ``docs`` gives one row; other columns are not read.
    """
    texts = docs.select("doc_id", "text", F.coalesce(F.regexp_like("text", F.lit(r"\p{L}")), F.lit(False)).alias("letters"))
    doc_type = dict(docs.dtypes)["doc_id"]
    if net is None:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = texts.mapInArrow(_predict(net), f"doc_id {doc_type}, letters boolean, best string, chance double")
    return found.select(
        "doc_id", F.when(F.col("letters"), F.col("best")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("letters"), F.col("chance")).otherwise(0.0).alias("score"),
    )


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the ``documents`` table; a fifth of it is held out from training."""
    docs = read_corpus(spark, folder, "documents")
    net = learn_languages(docs.where(fold("doc_id", 5) != 0))
    return predict_languages(docs, net).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")
