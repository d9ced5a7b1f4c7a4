"""Removal of passages that recur anywhere in a corpus.

1. Every window of ``WINDOW`` words holds a phrase that its words alone determine: the one with
   the least hash.  Counting these phrases over the corpus leaves those that recur.
2. The documents are dealt into shards.  Each shard compiles an Aho-Corasick automaton of the
   recurring phrases that occur in it, and all its texts are streamed through the automaton.
   The windows around the phrases found are counted over the corpus, which confirms passages.
3. Each shard then marks the words of every confirmed window and removes them.

A shard's automaton is bounded by the shard's own text, so the work stays in proportion to
the corpus however many passages recur.  Windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orglink.llm.corpus import partitions, read_corpus
from orglink.llm.words import run_hashes, split_words, text_slices

WINDOW = 35
PHRASE = 6
# Shards for each shuffle partition: they bound what one task holds at a time.
SHARDS_PER_PARTITION = 4
_MOST = np.uint64(0xFFFFFFFFFFFFFFFF)


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or largest (``pick``) of each ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _windows(hashes: np.ndarray, inside: np.ndarray, usable: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the phrases, and for each window the least of them (the largest number outside a text)."""
    phrases = run_hashes(hashes, PHRASE)
    values = phrases if usable is None else np.where(usable, phrases, _MOST)
    return phrases, np.where(inside, _sliding(np.minimum, values, WINDOW - PHRASE + 1), _MOST)


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The determining phrase of every window, once for each place where it stands."""
    for batch in batches:
        shards = batch["shard"].to_numpy()
        for row, data, offsets in text_slices(batch["text"]):
            words = split_words(data, offsets)
            phrases, least = _windows(words.hashes, words.runs_inside(WINDOW))
            if not len(least):
                continue
            # A phrase is chosen if it is the least of some window around it.
            spread = np.zeros(len(least) + 2 * (WINDOW - PHRASE), dtype=np.uint64)
            spread[WINDOW - PHRASE:WINDOW - PHRASE + len(least)] = np.where(least == _MOST, 0, least)
            at = np.flatnonzero(_sliding(np.maximum, spread, WINDOW - PHRASE + 1) == phrases)
            text = data.tobytes()
            found = [b" ".join(text[a:b].split()) for a, b in zip(words.start[at].tolist(), words.end[at + PHRASE - 1].tolist())]
            owner = np.searchsorted(words.first, at, side="right") - 1
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(shards[row + owner])], names=["phrase", "shard"])


def _recurring(found: DataFrame, what: str, times: str) -> DataFrame:
    """What occurs twice or more in the corpus, for each shard that holds it."""
    return (
        found.groupBy(what).agg(F.sum(times).alias("times"), F.collect_set("shard").alias("shards"))
        .where("times > 1").select(F.explode("shards").alias("shard"), what)
    )


def _locate(texts: pa.Table, phrases: pa.Table) -> pa.Table:
    """Stream a shard's texts through the automaton of its phrases; count the windows around them."""
    found = []
    if phrases.num_rows:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for phrase in phrases["phrase"].to_pylist():
            # Latin-1 keeps one character for each byte.
            automaton.add_word(f" {phrase.decode('latin-1')} ", 1)
        automaton.make_automaton()
        for _, data, offsets in text_slices(texts["text"]):
            words = split_words(data, offsets)
            inside = words.runs_inside(WINDOW)
            if not inside.any():
                continue
            text = data.tobytes()
            joined = b" ".join(chain.from_iterable(text[a:b].split() for a, b in zip(offsets[:-1], offsets[1:])))
            begins = np.zeros(len(words.start) + 1, dtype=np.int64)
            np.cumsum(words.end - words.start + 1, out=begins[1:])
            ends = np.fromiter((end for end, _ in automaton.iter(f" {joined.decode('latin-1')} ")), dtype=np.int64)
            usable = np.zeros(len(words.start) - PHRASE + 1, dtype=bool)
            usable[np.searchsorted(begins, ends) - PHRASE] = True
            _, least = _windows(words.hashes, inside)
            _, located = _windows(words.hashes, inside, usable)
            found.append(run_hashes(words.hashes, WINDOW)[inside & (least == located)])
    windows, times = np.unique(np.concatenate(found) if found else np.empty(0, np.uint64), return_counts=True)
    shard = texts["shard"][0].as_py() if texts.num_rows else 0
    return pa.table({"window": windows.view(np.int64), "shard": np.full(len(windows), shard, np.int32), "times": times.astype(np.int64)})


def _remove(texts: pa.Table, windows: pa.Table) -> pa.Table:
    """Drop the words of a shard's texts that a recurring window covers."""
    recurring = np.sort(windows["window"].to_numpy().view(np.uint64)) if windows.num_rows else np.empty(0, np.uint64)
    kept, counts, removed = [], [], []
    for _, data, offsets in text_slices(texts["text"]):
        words = split_words(data, offsets)
        edges = np.zeros(len(words.start) + 1, dtype=np.int64)
        hashes = run_hashes(words.hashes, WINDOW)
        if len(recurring) and len(hashes):
            at = np.minimum(np.searchsorted(recurring, hashes), len(recurring) - 1)
            hit = np.flatnonzero((recurring[at] == hashes) & words.runs_inside(WINDOW))
            edges[hit] += 1
            edges[hit + WINDOW] -= 1
        keep = np.cumsum(edges)[:-1] == 0
        text = data.tobytes()
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            mine = keep[words.first[i]:words.first[i + 1]]
            kept.append(b" ".join(compress(text[a:b].split(), mine.tolist())))
            counts.append(len(mine))
            removed.append(len(mine) - int(np.count_nonzero(mine)))
    return pa.table({
        "doc_id": texts["doc_id"], "text": pa.array(kept, pa.binary()).cast(pa.string()),
        "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
    })


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove each word that lies in a window of ``WINDOW`` words occurring twice or more.

    Both places may lie in one document, and all places lose their words.  Returns doc_id, text
    (the words kept, joined by one space), n_words and n_removed.  A text with fewer words than a
    window stays; a null text counts as empty.  Rows that repeat a doc_id, or have none, count as
    documents of their own.  Other columns are ignored and an empty table gives an empty result.
    """
    shards = SHARDS_PER_PARTITION * partitions(docs.sparkSession)
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    texts = docs.select("doc_id", "text", shard.alias("shard"))
    phrases = texts.select("text", "shard").mapInArrow(_phrases, "phrase binary, shard int").withColumn("one", F.lit(1))
    windows = texts.groupBy("shard").cogroup(_recurring(phrases, "phrase", "one").groupBy("shard")).applyInArrow(
        _locate, "window long, shard int, times long"
    )
    doc_type = dict(docs.dtypes)["doc_id"]
    return texts.groupBy("shard").cogroup(_recurring(windows, "window", "times").groupBy("shard")).applyInArrow(
        _remove, f"doc_id {doc_type}, text string, n_words long, n_removed long"
    )


def corpus_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each of the ``documents`` recur, and a hash of the text that is left."""
    return remove_repeated_passages(read_corpus(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
