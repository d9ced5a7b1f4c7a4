"""Which tokens of two tokenizers cover the same text, and how often they meet in a corpus.

Both tokenizers name the span of text behind each token.  These spans are coarse cuts: inside a
character of several bytes, and where a piece falls back to single bytes, the token's own decoded
bytes give the exact end.  Where a token of either side ends at the same byte, a group ends; all
tokens of a group are linked.  A pair of ids counts once for each document that links it.

Neither tokenizer joins text across a single space between two other characters, so such a text
falls into words.  Tasks take chunks of documents, a bounded number of bytes each, and align every
distinct word of a chunk once.  The counts of a chunk's pairs are summed over the corpus and come
back to the chunk, where each document adds up those of its words: no table of all pairs is ever
held in one place.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from zstandard import ZstdCompressor, ZstdDecompressor

from orglink.llm.corpus import read_corpus, stored

CHUNK_BYTES = 8 << 20
# Words are tokenized so many at a time, as one text.
WORDS_AT_ONCE = 4096
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _pairs_of(spans: list[tuple[int, int]]) -> np.ndarray:
    """Begin and end of each span, one pair a row."""
    return np.fromiter(chain.from_iterable(spans), dtype=np.int64, count=2 * len(spans)).reshape(-1, 2)


class ByteLevelTokens:
    """Tokens of a byte-level vocabulary, from the contents of its ``tokenizers`` file."""

    def __init__(self, contents: bytes):
        self.tokenizer = Tokenizer.from_str(contents.decode())
        self.tokenizer.encode_special_tokens = True
        letters, vocabulary = _byte_letters(), self.tokenizer.get_vocab()
        self.decoded = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.decoded[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.lengths = np.array([len(d) for d in self.decoded])

    def cut(self, text: str, data: bytes) -> tuple[list[int], np.ndarray] | None:
        """Ids, and the byte after each token; None if the tokens do not spell the text."""
        found = self.tokenizer.encode(text, add_special_tokens=False)
        if b"".join([self.decoded[i] for i in found.ids]) != data:
            return None
        spans = _pairs_of(found.offsets)
        starts = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) & 0xC0 != 0x80)
        ends = np.append(starts, len(data))[spans[:, 1]]
        inside = np.append(spans[1:, 0] < spans[:-1, 1], False)
        ends[inside] = np.cumsum(self.lengths[found.ids])[inside]
        return found.ids, ends


class PieceTokens:
    """Tokens of a vocabulary of pieces with byte fallback, from the contents of its ``sentencepiece`` model."""

    def __init__(self, contents: bytes):
        self.processor = SentencePieceProcessor(model_proto=contents)
        size = self.processor.get_piece_size()
        self.single = np.array([self.processor.is_byte(i) for i in range(size)])
        pieces = [self.processor.id_to_piece(i) for i in range(size)]
        self.decoded = [bytes([int(p[1:-1], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in zip(pieces, self.single)]
        self.lengths = np.array([len(d) for d in self.decoded])

    def cut(self, text: str, data: bytes) -> tuple[list[int], np.ndarray] | None:
        """The same for a text that starts with a space, which this tokenizer adds by itself."""
        found = self.processor.encode(text[1:], return_type="offset_mapping", return_bytes=True)
        ids = found["ids"]
        if b"".join([self.decoded[i] for i in ids]) != data:
            return None
        ends = _pairs_of(found["offsets"])[:, 1] + 1
        single = self.single[ids]
        ends[single] = np.cumsum(self.lengths[ids])[single]
        return ids, ends


@lru_cache(maxsize=2)
def _loaded(kind: type, contents: bytes) -> ByteLevelTokens | PieceTokens:
    return kind(contents)


# What stands between tokens of a side, between the sides, and after a group.
_MARKS = (",", "|", ";")


@lru_cache(maxsize=4)
def _decimals(count: int) -> pa.Array:
    """The marks, then the first numbers as text."""
    return pa.array([*_MARKS, *map(str, range(count))])


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values, ascending, and how often each occurs; quick where they are nearly in order."""
    values = np.sort(values, kind="stable")
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.empty(0, dtype=np.int64)
    return values[first], np.diff(np.append(first, len(values)))


class AlignedWords:
    """Tokens, groups and links of some distinct words, each as it stands after a space."""

    def __init__(self, a: ByteLevelTokens, b: PieceTokens, words: list[str]):
        self.sides = a, b
        self.ids = max(len(a.decoded), len(b.decoded))
        self.faithful = np.ones(len(words), dtype=bool)
        self.texts = [b""] * len(words)
        self.counts = np.zeros((len(_COUNTS), len(words)), dtype=np.int64)
        self._links: list[np.ndarray] = []
        # Next to a word that ends in white space, another could be cut differently.
        plain = [i for i, w in enumerate(words) if not (w[0].isspace() or w[-1].isspace())]
        alone = set(range(len(words))).difference(plain)
        for at in range(0, len(plain), WORDS_AT_ONCE):
            part = plain[at:at + WORDS_AT_ONCE]
            if not self._align(part, [words[i] for i in part]):
                alone.update(part)
        for i in sorted(alone):
            self.faithful[i] = self._align([i], [words[i]])
        links = np.concatenate(self._links, axis=1) if self._links else np.zeros((4, 0), dtype=np.int64)
        self.links = links[:, np.argsort(links[0], kind="stable")]

    def _align(self, numbers: list[int], words: list[str]) -> bool:
        text = " " + " ".join(words)
        data = text.encode()
        found = [side.cut(text, data) for side in self.sides]
        if None in found:
            return False
        (a, a_ends), (b, b_ends) = found
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        word = np.array(numbers)[np.searchsorted(word_ends, cuts)]
        groups = [np.searchsorted(cuts, ends) for ends in (a_ends, b_ends)]
        sizes = [np.bincount(g, minlength=len(cuts)) for g in groups]
        for row, values in zip(self.counts, (*sizes, np.ones(len(cuts), dtype=np.int64), sizes[0] * sizes[1])):
            np.add.at(row, word, values)
        a, b = np.array(a), np.array(b)
        self._write(numbers, word, groups, [a, b])
        self._link(word, groups, (a, b))
        return True

    def _write(self, words: list[int], word: np.ndarray, groups: list[np.ndarray], ids: list[np.ndarray]) -> None:
        """Write each word's groups as ``a1,a2|b1;``."""
        # Tokens by group, a before b; each has its own mark behind it.
        side = np.concatenate([2 * groups[0], 2 * groups[1] + 1])
        order = np.argsort(side, kind="stable")
        side, token = side[order], np.concatenate(ids)[order]
        last = np.append(side[1:] != side[:-1], True)
        marked = np.stack([token + len(_MARKS), np.where(last, 1 + side % 2, 0)], axis=1).ravel()
        written = _decimals(self.ids).take(pa.array(marked))
        ends = np.frombuffer(written.buffers()[1], dtype=np.int32)[:len(written) + 1]
        last_of_word = np.flatnonzero(np.append(np.diff(word[side // 2]) != 0, True))
        bounds = np.append(0, ends[2 * last_of_word + 2])
        text = written.buffers()[2].to_pybytes()
        for i, start, end in zip(words, bounds[:-1].tolist(), bounds[1:].tolist()):
            self.texts[i] = text[start:end]

    def _link(self, word: np.ndarray, groups: list[np.ndarray], ids: tuple[np.ndarray, np.ndarray]) -> None:
        """Add word, both ids and number of occurrences of every pair of ids within a group."""
        (a, a_times), (b, b_times) = (_counted(g << 32 | i) for g, i in zip(groups, ids))
        first = np.searchsorted(b >> 32, np.arange(len(word) + 1))
        partners = np.diff(first)[a >> 32]
        left = np.repeat(np.arange(len(a)), partners)
        right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + first[a[left] >> 32]
        low = (1 << 32) - 1
        self._links.append(np.stack([word[a[left] >> 32], a[left] & low, b[right] & low, a_times[left] * b_times[right]]))


def _expand(items: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item the members ``first[item]`` to ``first[item + 1]``: place in ``items``, and member."""
    sizes = first[items + 1] - first[items]
    owner = np.repeat(np.arange(len(items)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[items[owner]]


_CHUNK_SCHEMA = (
    "chunk long, doc_id {doc_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, words binary, "
    "linked binary, pairs binary, held binary"
)


def _chunk(number: int, ids: list[pa.Array], texts: list[np.ndarray], index: dict[str, int], sides: tuple) -> pa.RecordBatch:
    """Align a chunk: a row for each document, and one with the links of the chunk's words.

    ``texts`` holds the words of each document as places in ``index``.
    """
    words = AlignedWords(*sides, list(index))
    sizes = np.array([len(t) for t in texts])
    word = np.concatenate(texts)
    doc = np.repeat(np.arange(len(texts)), sizes)
    whole = np.bincount(doc, weights=~words.faithful[word], minlength=len(texts)) == 0
    texts = [t if ok else t[:0] for t, ok in zip(texts, whole)]
    doc, word = doc[whole[doc]], word[whole[doc]]
    counts = [np.bincount(doc, weights=row[word], minlength=len(texts)).astype(np.int64) for row in words.counts]
    digests = [sha256(b"".join([words.texts[i] for i in t.tolist()])[:-1]).hexdigest() if len(t) else "" for t in texts]

    pairs, pair = np.unique(words.links[1] << 32 | words.links[2], return_inverse=True)
    first = np.searchsorted(words.links[0], np.arange(len(index) + 1))
    # Whole documents are taken, some at a time; a pair counts once in each.
    held = np.zeros(len(pairs), dtype=np.int64)
    once = _counted(doc * len(index) + word)[0]
    owners = once // max(len(index), 1)
    for part in np.split(once, np.unique(np.searchsorted(owners, owners[1_000_000::1_000_000]))):
        owner, link = _expand(part % max(len(index), 1), first)
        if len(link):
            seen = _counted(part[owner] // len(index) * len(pairs) + pair[link])[0]
            held += np.bincount(seen % len(pairs), minlength=len(pairs))
    linked = np.stack([words.links[0], pair, words.links[3]]).astype(np.int32)
    none, packed = [None] * len(texts), ZstdCompressor(level=1).compress
    return pa.RecordBatch.from_arrays([
        pa.array([number] * (len(texts) + 1), pa.int64()),
        pa.concat_arrays([*ids, pa.nulls(1, ids[0].type)]),
        *[pa.array([*c, None], pa.int64()) for c in counts],
        pa.array([*digests, None], pa.string()),
        pa.array([*[packed(t.astype(np.int32).tobytes()) for t in texts], None], pa.binary()),
        *[pa.array([*none, value.tobytes()], pa.binary()) for value in (linked, pairs, held)],
    ], names=["chunk", "doc_id", *_COUNTS, "groups_sha256", "words", "linked", "pairs", "held"])


def _align(files: tuple[bytes, bytes], chunk_bytes: int) -> Callable:
    """Gather documents to chunks and align them."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _loaded(ByteLevelTokens, files[0]), _loaded(PieceTokens, files[1])
        number = TaskContext.get().partitionId() << 32
        ids, texts, index, size = [], [], defaultdict(), 0
        index.default_factory = index.__len__
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch["text"][row].as_py()
                words = _BETWEEN_WORDS.split(text) if text else []
                ids.append(batch["doc_id"].slice(row, 1))
                texts.append(np.fromiter(map(index.__getitem__, words), dtype=np.int64, count=len(words)))
                size += len(text or "")
                if size >= chunk_bytes:
                    yield _chunk(number, ids, texts, index, sides)
                    number += 1
                    ids, texts, size = [], [], 0
                    index.clear()
        if ids:
            yield _chunk(number, ids, texts, index, sides)

    return align


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct pairs of each chunk and the number of its documents that link them."""
    for batch in batches:
        for chunk, *values in zip(*(batch[c].to_pylist() for c in ("chunk", "pairs", "held"))):
            pairs, held = (np.frombuffer(v, dtype=np.int64) for v in values)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), chunk)), pa.array(pairs), pa.array(held)], names=["chunk", "pair", "held"])


def _add_up(docs: pa.Table, known: pa.Table) -> pa.Table:
    """Add up the counts of the links in each document of a chunk, and the links that are their first id's best."""
    own = docs.filter(docs["linked"].is_valid())
    docs = docs.filter(docs["linked"].is_null())
    word, pair, times = np.frombuffer(own["linked"][0].as_py(), dtype=np.int32).reshape(3, -1)
    known = known.sort_by("pair")
    size = int(word.max()) + 1 if len(word) else 1
    unpacked = ZstdDecompressor().decompress
    words = [np.frombuffer(unpacked(w), dtype=np.int32) for w in docs["words"].to_pylist()]
    sums = []
    for column in ("best", "documents"):
        weight = known[column].to_numpy().astype(np.int64)
        total = np.zeros(size, dtype=np.int64)
        if len(word):
            np.add.at(total, word, weight[pair] * times)
        sums.append(pa.array([int(total[w].sum()) for w in words], pa.int64()))
    return docs.select(["doc_id", *_COUNTS]).append_column("n_best", sums[0]).append_column("count_sum", sums[1]).append_column(
        "groups_sha256", docs["groups_sha256"])


def pair_counts(chunks: DataFrame) -> DataFrame:
    """Ids ``a`` and ``b`` that are linked anywhere, in how many ``documents``, and whether that is the most for ``a``."""
    summed = chunks.groupBy("pair").agg(F.sum("held").alias("documents")).withColumn("a", F.shiftright("pair", 32))
    most = summed.groupBy("a").agg(F.max("documents").alias("most"))
    return summed.join(most, "a").select(
        "pair", "a", F.col("pair").bitwiseAND((1 << 32) - 1).alias("b"), "documents", (F.col("documents") == F.col("most")).alias("best"))


def aligned_documents(docs: DataFrame, byte_level: str, pieces: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Align the tokens of two tokenizers in every whole text.

    ``byte_level`` is the path of a ``tokenizers`` file with a byte-level vocabulary (a), ``pieces``
    that of a ``sentencepiece`` model with byte fallback (b); each text is read after a space.
    Returns one row per row of ``docs``: doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of
    tokens that share a group), n_best (links whose pair of ids is in as many documents as any with
    the same a), count_sum (over the links, the documents that have the link's pair) and
    groups_sha256 (digest of the groups, as ``a1,a2|b1;a3|b2,b3``).  A text that is null or empty,
    or that a side's tokens do not spell byte for byte, has zeros and an empty digest.  Rows that
    repeat an id, or have none, count each for itself.  Other columns are ignored and an empty table
    gives an empty result.
    """
    doc_type = dict(docs.dtypes)["doc_id"]
    files = Path(byte_level).read_bytes(), Path(pieces).read_bytes()
    chunks = stored(docs.select("doc_id", "text").mapInArrow(_align(files, chunk_bytes), _CHUNK_SCHEMA.format(doc_type=doc_type)), "aligned")
    pairs = chunks.where("linked is not null").select("chunk", "pairs", "held").mapInArrow(_pairs, "chunk long, pair long, held long")
    known = pairs.select("chunk", "pair").join(pair_counts(pairs), "pair").select("chunk", "pair", "documents", "best")
    return chunks.drop("pairs", "held").groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(
        _add_up, f"doc_id {doc_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def aligned_corpus(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The ``documents`` table under two public tokenizers from the folder ``tokenizers`` (default: TOKENIZER_DIR)."""
    source = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    return aligned_documents(read_corpus(spark, folder, "documents"), str(source / "byte_bpe_50k.json"), str(source / "piece_bpe_32k.model"))
