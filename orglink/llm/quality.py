"""Quality of documents, learned from trusted good ones and unlabelled text.

Bad examples are not needed.  The classifier minimises the non-negative unbiased risk: the
share of good documents (the class prior) tells how much of the unlabelled text is good, so
the loss on bad text is the loss on unlabelled text less that share of the loss on good text;
where a batch drives this difference below zero, the step goes back.  Scores are estimates of
the chance that a document is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orglink.llm.corpus import fold, read_corpus, uniform
from orglink.llm.words import split_words, text_slices

# About so many good documents, and as many unlabelled ones, are learned.
SAMPLE = 8000
HIDDEN = 16
STEPS = 1000
BATCH = 512
GOOD_SCORE = 0.7

# Classes of bytes whose shares describe a text: each ASCII mark is one, letters and digits are kinds.
_CLASS = np.zeros(256, dtype=np.int64)
_marks = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASS[_marks] = np.arange(len(_marks)) + 6
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:], _CLASS[10] = 1, 2, 3, 4, 5
_CLASSES = len(_marks) + 6
FEATURES = _CLASSES + 4


def describe(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of features per text: shares of byte classes, repeated words, word and text length."""
    texts = len(offsets) - 1
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(texts), sizes)
    shares = np.bincount(owner * _CLASSES + _CLASS[data], minlength=texts * _CLASSES).reshape(texts, _CLASSES)
    shares = shares / np.maximum(sizes, 1)[:, None]
    words = split_words(data, offsets, lower=True)
    counts = np.diff(words.first)
    word_owner = np.repeat(np.arange(texts), counts)
    same = np.r_[False, words.hashes[1:] == words.hashes[:-1]][:len(words.hashes)]
    repeats = np.bincount(word_owner, weights=same, minlength=texts) / np.maximum(counts, 1)
    distinct = np.unique(word_owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ words.hashes, return_index=True)[1]
    variety = np.bincount(word_owner[distinct], minlength=texts) / np.sqrt(np.maximum(counts, 1))
    more = np.stack([np.log1p(200 * repeats), np.log1p(variety), np.log1p(sizes / np.maximum(counts, 1)), np.log1p(counts)], axis=1)
    return np.concatenate([np.log1p(200 * shares), more], axis=1).astype(np.float32)


@dataclass
class Classifier:
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        return _chance(self, (features - self.mean) / self.scale)[1]


def _chance(net: Classifier, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first, bias, last, offset = net.layers
    hidden = np.tanh(x @ first + bias)
    return hidden, 1 / (1 + np.exp(-np.clip(hidden @ last + offset, -30, 30)))[:, 0]


def train(good: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 0) -> Classifier:
    """Minimise the non-negative unbiased risk with logistic loss."""
    rng = np.random.default_rng(seed)
    every = np.concatenate([good, unlabelled])
    layers = [rng.normal(0, FEATURES**-0.5, (FEATURES, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, (HIDDEN, 1)), np.zeros(1)]
    net = Classifier(every.mean(axis=0), every.std(axis=0) + 0.05, layers)
    good, unlabelled = (good - net.mean) / net.scale, (unlabelled - net.mean) / net.scale
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in layers]
    for step in range(1, STEPS + 1):
        a, b = (rng.choice(len(x), min(BATCH, len(x)), replace=False) for x in (good, unlabelled))
        x = np.concatenate([good[a], unlabelled[b]])
        hidden, p = _chance(net, x)
        is_good = np.arange(len(x)) < len(a)
        n_good, n_other = max(len(a), 1), max(len(b), 1)
        # Loss of calling a text bad is -log(1 - p), with slope p; of calling it good, slope p - 1.
        bad_loss = -np.log1p(-np.minimum(p, 1 - 1e-12))
        bad_risk = bad_loss[~is_good].sum() / n_other - prior * bad_loss[is_good].sum() / n_good
        bad_slope = np.where(is_good, -prior * p / n_good, p / n_other)
        slope = bad_slope + np.where(is_good, prior * (p - 1) / n_good, 0) if bad_risk >= 0 else -bad_slope
        back = slope[:, None] @ layers[2].T * (1 - hidden**2)
        slopes = [x.T @ back, back.sum(axis=0), hidden.T @ slope[:, None], slope.sum(keepdims=True)]
        for value, slope, (mean, square) in zip(layers, slopes, moments):
            slope = slope + 1e-4 * value
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            value -= 0.005 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among unlabelled ones, from features of both, less one standard error.

    Half of each trains a classifier.  Of the other half, the share of unlabelled texts above a score
    is at least the prior times the share of good ones there, and comes closest where no bad text
    scores so high.  That score is chosen by an upper bound, so few texts at the top do not mislead.
    The halves then change places.
    """
    found = []
    for own, other in ((0, 1), (1, 0)):
        net = train(good[own::2], unlabelled[own::2], 0.5)
        top, every = (np.sort(net.score(part[other::2] if len(part) > 1 else part)) for part in (good, unlabelled))
        shares = [1 - np.searchsorted(scores, top) / len(scores) for scores in (top, every)]
        doubt = np.sqrt(np.log(40) / 2) * (len(top)**-0.5 + len(every)**-0.5)
        best = np.argmin((shares[1] + doubt) / shares[0])
        found.append(shares[1][best] / shares[0][best])
    prior = min(np.mean(found), 1)
    return float(np.clip(prior - np.sqrt(prior * (1 - prior) * (1 / len(good) + 1 / len(unlabelled))), 0.01, 0.99))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch["text"]):
            rows = describe(data, offsets)
            part = batch.slice(row, len(rows))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["good"], pa.array([r.tobytes() for r in rows], pa.binary())], names=["doc_id", "good", "features"])


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Classifier | None:
    """Train on about ``sample`` documents labelled good and as many others; None without either.

    ``labels`` holds doc_id and quality; 1 is good, and only such labels are used.
    """
    known = labels.where("quality = 1")
    n_good, n_docs = known.count(), docs.count()
    if not n_good or not n_docs:
        return None
    # Both samples are bounded, so the ids of the good one are broadcast.
    trusted = known.where(uniform("doc_id", "good") * n_good < sample).select("doc_id").distinct().limit(2 * sample)
    good = docs.join(F.broadcast(trusted), "doc_id").select("doc_id", "text", F.lit(True).alias("good"))
    others = docs.where(uniform("doc_id", "unlabelled") * n_docs < sample).select("doc_id", "text", F.lit(False).alias("good"))
    rows = good.unionByName(others).mapInArrow(_features, f"doc_id {dict(docs.dtypes)['doc_id']}, good boolean, features binary")
    rows = rows.toPandas().sort_values(["doc_id", "features"])
    features = np.frombuffer(b"".join(rows["features"]), dtype=np.float32).reshape(-1, FEATURES)
    is_good = rows["good"].to_numpy(dtype=bool)
    if is_good.all() or not is_good.any():
        return None
    # Rows come by doc_id; the halves that the prior is estimated from must not depend on that.
    features, is_good = (part[np.random.default_rng(1).permutation(len(features))] for part in (features, is_good))
    return train(features[is_good], features[~is_good], estimate_prior(features[is_good], features[~is_good]))


def score_quality(docs: DataFrame, net: Classifier | None, column: str = "score") -> DataFrame:
    """``docs`` with ``column``, the chance that each whole text is good.

    A null text counts as empty.  Without a classifier every score is 1, so nothing is rejected.
    All rows stay, and all columns but one of that name.
    """
    if net is None:
        return docs.withColumn(column, F.lit(1.0))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [net.score(describe(data, offsets)) for _, data, offsets in text_slices(pa.Array.from_pandas(texts, type=pa.large_string()))]
        return pd.Series(np.concatenate(parts) if parts else np.empty(0))

    return docs.withColumn(column, score("text"))


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the ``documents`` table; labels of a quarter of it are held out from training."""
    docs, labels = read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels")
    net = learn_quality(docs.where(fold("doc_id", 4) != 2), labels.where(fold("doc_id", 4) != 2))
    return score_quality(docs.select("doc_id", "text"), net).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )
