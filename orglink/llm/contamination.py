"""Documents that hold benchmark items, found by latent semantic retrieval.

1. Documents are read as overlapping passages of ``PASSAGE`` words, weighted by TF-IDF.  The
   items' words have their document frequencies in the whole corpus; any other word counts as
   one that is found nowhere else.
2. A randomised singular value decomposition of the passages, multiplied out in Spark tasks,
   gives a latent space.  It is fitted on a sample of documents and on the items themselves.
3. In that space each passage of every document is compared with every item.  A passage is a
   candidate if it points the same way as the item, or if it may hold enough of the item's own
   words, whatever stands around them: a short item is a small part of its passage.
4. A candidate counts as a leak if the longest common subsequence of words with the text around
   the passage covers enough of the item, and enough of its last part, the answer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orglink.llm.corpus import read_corpus, uniform
from orglink.llm.words import PUNCTUATION, Words, split_words, text_slices

PASSAGE = 32
STEP = PASSAGE // 2
RANK = 512
# Directions of the latent space beyond one for each item.
LATENT_TOPICS = 56
# About so many documents serve to fit the latent space.
FIT_DOCUMENTS = 20_000
# Items that are searched at a time; a larger benchmark takes several passes over the documents.
ITEMS_AT_ONCE = 400
# In the fit an item counts like so many passages: the space holds every item's direction first,
# then those that the corpus itself has most of.
ITEM_WEIGHT = 1e6
NEAR = 0.25
COMMON = 0.65
ANSWER_PART = 0.25


@dataclass
class Index:
    """Items by their words' places in the vocabulary that they span, and the latent space."""

    item_ids: pa.Array
    items: list[np.ndarray]
    vocabulary: np.ndarray
    weights: np.ndarray
    rare: float
    basis: np.ndarray | None = None
    # The basis with each word's row times its weight.
    weighted: np.ndarray | None = None
    latent: np.ndarray | None = None
    # For each item, the least product with a passage that holds the share ``COMMON`` of its words.
    enough: np.ndarray | None = None

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each word in the vocabulary, -1 for other words."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1)


def _words(data: np.ndarray, offsets: np.ndarray) -> Words:
    return split_words(data, offsets, lower=True, separators=PUNCTUATION)


def _near_passages(index: Index, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Passages that may come near an item: start, end and full length of the vector; words' places."""
    places = index.places(words.hashes)
    square = np.where(places >= 0, index.weights[places], index.rare).astype(np.float64) ** 2
    full, known = np.r_[0, np.cumsum(square)], np.r_[0, np.cumsum(np.where(places >= 0, square, 0))]
    counts = np.diff(words.first)
    passages = np.where(counts > 0, np.maximum(-(-(counts - PASSAGE) // STEP), 0) + 1, 0)
    nth = np.arange(passages.sum()) - np.repeat(np.cumsum(passages) - passages, passages)
    start = np.repeat(words.first[:-1], passages) + STEP * nth
    end = np.minimum(start + PASSAGE, np.repeat(words.first[1:], passages))
    length = full[end] - full[start]
    least = NEAR**2 * length
    if index.enough is not None:
        least = np.minimum(least, index.enough.min() ** 2)
    keep = known[end] - known[start] >= least
    return start[keep], end[keep], np.sqrt(length[keep]), places


def _sums(matrix: np.ndarray, start: np.ndarray, end: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each passage's TF-IDF vector times a matrix, given as ``matrix`` with its rows weighted; also each word's place and passage."""
    sizes = end - start
    owner = np.repeat(np.arange(len(start)), sizes)
    word = places[np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + start[owner]]
    owner, word = owner[word >= 0], word[word >= 0]
    total = np.zeros((len(start), matrix.shape[1]), dtype=matrix.dtype)
    if len(word):
        found, first = np.unique(owner, return_index=True)
        total[found] = np.add.reduceat(matrix[word], first, axis=0)
    return total, word, owner


def _latent_vectors(index: Index, start: np.ndarray, end: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Each passage in the latent space; the half that two neighbours share is summed once."""
    two = start + STEP < end
    halves, first, at = np.unique(np.r_[start, start[two] + STEP], return_index=True, return_inverse=True)
    ends = np.r_[np.minimum(start + STEP, end), end[two]][first]
    sums = _sums(index.weighted, halves, ends, places)[0]
    vectors = sums[at[:len(start)]]
    vectors[two] += sums[at[len(start):]]
    return vectors


def _count_words(index: Index) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(index.vocabulary), dtype=np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch["text"]):
                words = _words(data, offsets)
                places = index.places(words.hashes)
                owner = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
                seen = np.zeros((len(offsets) - 1, len(held)), dtype=bool)
                seen[owner[places >= 0], places[places >= 0]] = True
                held += seen.sum(axis=0)
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], names=["word", "held"])

    return count


def _multiply(index: Index, matrix: np.ndarray) -> Callable:
    """The passages' matrix, transposed, times itself times ``matrix``: a task's share by word."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, weighted = np.zeros_like(matrix), matrix * index.weights[:, None]
        for batch in batches:
            for _, data, offsets in text_slices(batch["text"]):
                start, end, length, places = _near_passages(index, _words(data, offsets))
                if len(start):
                    rows, word, owner = _sums(weighted, start, end, places)
                    rows /= length[:, None] ** 2
                    order = np.argsort(word, kind="stable")
                    found, first = np.unique(word[order], return_index=True)
                    total[found] += np.add.reduceat(rows[owner[order]] * index.weights[word[order], None], first, axis=0)
        at = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array([total[i].tobytes() for i in at], pa.binary())], names=["word", "row"])

    return multiply


def _add_rows(rows: pd.DataFrame) -> pd.DataFrame:
    matrix = np.frombuffer(b"".join(rows["row"]), dtype=np.float32).reshape(len(rows), -1)
    words, at = np.unique(rows["word"], return_inverse=True)
    total = np.zeros((len(words), matrix.shape[1]), dtype=np.float32)
    np.add.at(total, at, matrix)
    return pd.DataFrame({"word": words, "row": [t.tobytes() for t in total]})


def _item_matrix(index: Index) -> np.ndarray:
    """The items' TF-IDF vectors, each of length 1."""
    matrix = np.zeros((len(index.items), len(index.vocabulary)), dtype=np.float32)
    for row, item in zip(matrix, index.items):
        np.add.at(row, item, index.weights[item])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _enough(index: Index) -> np.ndarray:
    """The products that passages reach with the lightest words that make up ``COMMON`` of each item."""
    found = []
    for item in index.items:
        square = np.sort(index.weights[item].astype(np.float64) ** 2)
        length = np.linalg.norm(np.bincount(item) * index.weights[:item.max() + 1])
        found.append(square[:int(np.ceil(COMMON * len(item)))].sum() / length)
    # A little less, for rounding.
    return 0.99 * np.array(found)


def fit_index(docs: DataFrame, items: pa.Table, rank: int = RANK) -> Index:
    """Weigh the items' words over all ``docs`` and fit the latent space; items must have words."""
    n_docs = docs.count()
    found = []
    for _, data, offsets in text_slices(items["text"]):
        words = _words(data, offsets)
        found += [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
    vocabulary = np.unique(np.concatenate(found))
    placed = [np.searchsorted(vocabulary, item) for item in found]
    index = Index(items["item_id"].combine_chunks(), placed, vocabulary, np.ones(len(vocabulary), np.float32), 1.0)
    counted = docs.select("text").mapInArrow(_count_words(index), "word long, held long").groupBy("word").agg(F.sum("held").alias("held")).toPandas()
    held = np.zeros(len(vocabulary))
    held[counted["word"]] = counted["held"]
    index.rare = float(np.log(n_docs + 1) + 1)
    index.weights = (np.log((n_docs + 1) / (held + 1)) + 1).astype(np.float32)

    own = _item_matrix(index)
    sample = docs.where(uniform("doc_id", "latent") * n_docs < FIT_DOCUMENTS).select("text")

    def times(matrix: np.ndarray) -> np.ndarray:
        parts = sample.mapInArrow(_multiply(index, matrix), "word long, row binary")
        summed = parts.groupBy(F.col("word") % 64).applyInPandas(_add_rows, "word long, row binary").toPandas()
        total = ITEM_WEIGHT * own.T @ (own @ matrix)
        if len(summed):
            total[summed["word"]] += np.frombuffer(b"".join(summed["row"]), dtype=np.float32).reshape(len(summed), -1)
        return total

    rank = min(rank, len(vocabulary), len(found) + LATENT_TOPICS)
    width = min(rank + 16, len(vocabulary))
    start = np.random.default_rng(0).normal(size=(len(vocabulary), width)).astype(np.float32)
    space = np.linalg.qr(times(start))[0].astype(np.float32)
    values, vectors = np.linalg.eigh(space.T @ times(space))
    index.basis = np.ascontiguousarray(space @ vectors[:, np.argsort(-values)[:rank]].astype(np.float32))
    latent = own @ index.basis
    index.latent = latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-6)
    index.weighted = index.basis * index.weights[:, None]
    index.enough = _enough(index)
    return index


def answer_of(item: np.ndarray) -> np.ndarray:
    """The last part of an item, its answer."""
    return item[-max(1, round(ANSWER_PART * len(item))):]


def common_share(item: np.ndarray, text: np.ndarray) -> tuple[float, float]:
    """The share of an item's words in the longest common subsequence with a text; the same for its answer.

    Bit i of ``row`` is 0 where the subsequence grows with word i of the item.
    """

    def length(words: list[int]) -> int:
        masks: dict[int, int] = {}
        for i, word in enumerate(words):
            masks[word] = masks.get(word, 0) | 1 << i
        every = (1 << len(words)) - 1
        row = every
        for word in text.tolist():
            met = row & masks.get(word, 0)
            row = (row + met | row - met) & every
        return len(words) - row.bit_count()

    answer = answer_of(item).tolist()
    return length(item.tolist()) / len(item), length(answer) / len(answer)


def find_leaks(index: Index, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, float, float]]:
    """Leaks in some texts: text, item, cosine of the passage, share of the item's words."""
    words = _words(data, offsets)
    start, end, length, places = _near_passages(index, words)
    best: dict[tuple[int, int], tuple[float, float]] = {}
    # Marks the words around a passage; the last mark is for words that no item has.
    near = np.zeros(len(index.vocabulary) + 1, dtype=bool)
    for at in range(0, len(start), 1024):
        part = slice(at, at + 1024)
        products = _latent_vectors(index, start[part], end[part], places) @ index.latent.T
        for passage, item in zip(*np.nonzero(products >= np.minimum(NEAR * length[part, None], index.enough))):
            text = int(np.searchsorted(words.first, start[at + passage], side="right")) - 1
            if (text, int(item)) in best:
                continue
            size = len(index.items[item])
            low = max(start[at + passage] - size, words.first[text])
            high = min(end[at + passage] + size, words.first[text + 1])
            around = places[low:high]
            near[around] = True
            held = near[index.items[item]]
            near[around] = False
            # A common subsequence is never longer than the item's words that occur there at all.
            if min(np.count_nonzero(part) / len(part) for part in (held, answer_of(held))) < COMMON:
                continue
            share, answer = common_share(index.items[item], around)
            if share >= COMMON and answer >= COMMON:
                best[text, int(item)] = float(products[passage, item] / length[at + passage]), share
    return [(*key, *value) for key, value in sorted(best.items())]


def _indexes(docs: DataFrame, benchmark: DataFrame) -> Iterator[Index]:
    """An index for every ``ITEMS_AT_ONCE`` items or so that have words."""
    worded = benchmark.where(F.regexp_like("text", F.lit(r"[A-Za-z0-9\x80-\x{10FFFF}]"))).select("item_id", "text")
    blocks = -(-worded.count() // ITEMS_AT_ONCE)
    for i in range(blocks):
        items = worded.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).toArrow()
        if len(items):
            yield fit_index(docs, items.sort_by([("item_id", "ascending"), ("text", "ascending")]))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, word for word or paraphrased.

    Returns doc_id, item_id, cosine and share (of the item's words, in order).  Case and
    punctuation do not count.  Null texts and items without words match nothing; rows that repeat
    an id are judged each for itself.  Other columns are ignored; an empty table gives no pairs.
    """
    doc_type, item_type = dict(docs.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
    schema = f"doc_id {doc_type}, item_id {item_type}, cosine double, share double"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(docs, benchmark):

        def search(batches: Iterator[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, data, offsets in text_slices(batch["text"]):
                    leaks = find_leaks(index, data, offsets)
                    if leaks:
                        texts, items, cosines, shares = zip(*leaks)
                        ids = batch["doc_id"].take(pa.array([row + t for t in texts]))
                        named = index.item_ids.take(pa.array(items))
                        yield pa.RecordBatch.from_arrays([ids, named, pa.array(cosines), pa.array(shares)], names=["doc_id", "item_id", "cosine", "share"])

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay."""
    for index in _indexes(docs, benchmark):

        def clean(batches: Iterator[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                for row, data, offsets in text_slices(batch["text"]):
                    keep[[row + leak[0] for leak in find_leaks(index, data, offsets)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def contaminated_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the ``benchmark`` table in the ``documents`` table."""
    return contaminated_documents(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
