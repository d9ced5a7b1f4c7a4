"""Documents whose sets of word runs overlap enough: an exact similarity join by T-occurrence search.

A document's set can only be similar to one that occurs in at least T of the inverted lists of its
own runs.  DivideSkip finds those: the longest lists are set aside, the short ones are merged, and
whatever the merge brings up often enough is looked for in the long lists by binary search.

The search needs related documents in one place, which the same lists provide.  First the lists of
each set's runs with the lowest hashes are formed over the whole corpus; a set that shares too few
of them is similar to none.  For the others all lists are formed.  Two similar sets share so many
that each can leave out its longest ones, phrases that countless documents have, and still meet the
other in a list.  Documents that meet, directly or through others, are a family.

A family that fits a task is searched there.  A larger one is dealt into blocks.  Only links
between parts that are not yet joined can matter, so after the blocks and a few documents have been
searched for everywhere, the only further searches are for documents outside the largest part.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orglink.llm.corpus import partitions, read_corpus, stored, uniform
from orglink.llm.groups import groups_of, whole_groups
from orglink.llm.sieves import passes, sieve_of, sifted
from orglink.llm.words import Words, mixed, run_hashes, split_words, text_slices
from orglink.operators.components import connected_components

RUN_WORDS = 5
# The lists formed at first are as many as two similar sets may differ in, and one more for every so many runs.
SPARE = 12
# Lists that this share of a sample of documents is in are long wherever they are formed.
LONG_SHARE = 0.01
SAMPLE = 5000
# The most documents and runs of a family that one task searches at a time.
BLOCK_ROWS = 512
BLOCK_RUNS = 1 << 20
# Documents of a large family that are searched for in all its blocks at first.
PIVOTS = 16

_NO_ID = -(1 << 63)
_NAME_SALTS = (0x5851F42D4C957F2D, 0x14057B7EF767814F)


def needed(size, percent: int):
    """The least overlap of a set of ``size`` with any set that is similar enough."""
    return -(-percent * size // 100)


def _run_sets(words: Words) -> Iterator[np.ndarray]:
    """The distinct hashes, ascending, of each text's runs of words; a shorter text is one run."""
    runs = run_hashes(words.hashes, RUN_WORDS)
    for first, last in zip(words.first[:-1], words.first[1:]):
        size = last - first
        if size >= RUN_WORDS:
            yield np.unique(runs[first:last - RUN_WORDS + 1])
        else:
            yield run_hashes(words.hashes[first:last], size) if size else runs[:0]


def _name(runs: np.ndarray) -> tuple[int, int]:
    """Two numbers that name a set of runs."""
    return tuple(int(mixed(runs ^ np.uint64(salt)).sum(dtype=np.uint64).view(np.int64)) for salt in _NAME_SALTS)


def named_sets(batch: pa.RecordBatch) -> Iterator[tuple[int, list[np.ndarray], list[tuple[int, int]]]]:
    """For slices of a batch: the first row, each text's set of runs, and each set's name."""
    for row, data, offsets in text_slices(batch["text"]):
        sets = list(_run_sets(split_words(data, offsets, lower=True)))
        yield row, sets, [_name(s) for s in sets]


def _name_rows(sieve: np.ndarray | None = None) -> Callable:
    """Size and name of each text's set; with a ``sieve``, only rows that pass it, with their text, and once from each task."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple] = set()
        for batch in batches:
            for row, sets, names in named_sets(batch):
                part = batch.slice(row, len(sets))
                columns = {"key": part["key"], "size": pa.array([len(s) for s in sets], pa.int64())}
                columns |= {"node": pa.array([n[0] for n in names], pa.int64()), "check": pa.array([n[1] for n in names], pa.int64())}
                if sieve is None:
                    yield pa.RecordBatch.from_pydict(columns)
                    continue
                fresh = passes(sieve, columns["node"].to_numpy(), part["key"].to_numpy())
                for i in np.flatnonzero(fresh):
                    one = part["key"][i].as_py(), names[i]
                    fresh[i] = one not in seen
                    seen.add(one)
                yield pa.RecordBatch.from_pydict(columns | {"text": part["text"]}).filter(pa.array(fresh))

    return name


def _first_lists(percent: int, long: np.ndarray) -> Callable:
    """The lists (run, node, size) that each set enters; ``long`` names the run where its list is known to be long.

    Such lists are not gathered, so their rows are spread by document.
    """

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            for _, sets, names in named_sets(batch):
                lists, nodes, sizes = [np.empty(0, dtype=np.uint64)], [], []
                for runs, name in zip(sets, names):
                    if len(runs) and name not in seen:
                        seen.add(name)
                        lists.append(runs[:len(runs) - needed(len(runs), percent) + len(runs) // SPARE + 1])
                        nodes.append(name[0])
                        sizes.append(len(runs))
                entered = [len(part) for part in lists[1:]]
                # 48 bits of a run make shorter rows, and can only bring more sets together.
                run = (np.concatenate(lists) >> np.uint64(16)).view(np.int64)
                node = np.repeat(np.array(nodes, dtype=np.int64), entered)
                is_long = np.isin(run, long)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.where(is_long, run ^ node, run)), pa.array(node), pa.array(np.repeat(np.array(sizes, dtype=np.int64), entered)),
                    pa.array(run, mask=~is_long),
                ], names=["run", "node", "size", "long"])

    return form


_LISTS = "run long, node long, size long, long long"


def _met(entered: DataFrame) -> DataFrame:
    """Lists of two or more sets: each set with the list's ``length`` (null if known to be long) and the ``center`` of those in it."""
    same = Window.partitionBy("run")
    met = entered.select("*", F.count(F.lit(1)).over(same).alias("length"), F.min("node").over(same).alias("first"), F.max("node").over(same).alias("last"))
    return met.where("first != last or long is not null")


def accompanied(texts: DataFrame, percent: int) -> DataFrame:
    """The sets (``node``) that share enough of their first lists to be similar to any other."""
    none = np.empty(0, dtype=np.int64)
    n_texts = texts.count()
    # Which lists count as long decides the cost and never the result, so a sample will do.
    sample = texts.where(uniform("text", "lists") * n_texts < SAMPLE).mapInArrow(_first_lists(percent, none), _LISTS)
    common = sample.groupBy("run").count().where(F.col("count") > LONG_SHARE * min(SAMPLE, n_texts)).where("count > 4")
    long = np.sort(np.array([r.run for r in common.select("run").collect()], dtype=np.int64))
    met = _met(texts.mapInArrow(_first_lists(percent, long), _LISTS))
    # Two similar sets share at least so many of the first lists of either.
    least = F.floor(F.ceil(F.col("size") * percent / 100) / SPARE) + 1
    return met.groupBy("node", "size").agg(F.count(F.lit(1)).alias("shared")).where(F.col("shared") >= least).select("node").distinct()


def _all_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = [np.frombuffer(r, dtype=np.int64) for r in batch["runs"].to_pylist()]
        sizes = np.array([len(r) for r in runs], dtype=np.int64)
        run = np.concatenate([np.empty(0, dtype=np.int64), *runs])
        yield pa.RecordBatch.from_arrays([
            pa.array(run), pa.array(np.repeat(batch["node"].to_numpy(), sizes)), pa.array(np.repeat(sizes, sizes)), pa.nulls(len(run), pa.int64()),
        ], names=["run", "node", "size", "long"])


def families(sets: DataFrame, percent: int) -> DataFrame:
    """Nodes by ``family``: sets that meet in a list, directly or through others, where each leaves out its longest lists.

    A set can leave out as many lists as it must share with a similar one, less one.  Lists of the
    same length and center tie a set to the same others, so they are only counted.
    """
    met = _met(sets.mapInArrow(_all_lists, _LISTS)).groupBy("node", "size", "length", F.col("first").alias("center")).agg(F.count(F.lit(1)).alias("lists"))
    own = Window.partitionBy("node")
    upto = F.sum("lists").over(own.orderBy(F.col("length").desc(), F.col("center").desc()))
    kept = met.withColumn("upto", upto).where(F.col("upto") >= F.ceil(F.col("size") * percent / 100))
    # A set is tied to one of its lists' centers and the centers to each other: most sets have the same few.
    tied = kept.select("node", "center", F.min("center").over(own).alias("main"))
    edges = tied.select("node", "main").union(tied.select("center", "main")).distinct().where("node != main")
    return connected_components(edges, "node", "main").withColumnRenamed("component", "family")


class Lists:
    """Inverted lists over some sets: for each run, the places of the sets that have it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        every = np.concatenate(sets)
        order = np.argsort(every, kind="stable")
        self.owner = owner[order]
        self.runs, first = np.unique(every[order], return_index=True)
        self.first = np.append(first, len(every))
        # All lists one after the other, as one ascending sequence for binary search.
        self.entries = np.repeat(np.arange(len(self.runs)), np.diff(self.first)) * len(sets) + self.owner

    def similar(self, runs: np.ndarray, percent: int, wanted: np.ndarray) -> np.ndarray:
        """The places of the ``wanted`` sets that are similar enough to the set of ``runs``."""
        at = np.searchsorted(self.runs, runs)
        at = at[self.runs[np.minimum(at, len(self.runs) - 1)] == runs]
        least = needed(len(runs), percent)
        if len(at) < least:
            return at[:0]
        lengths = self.first[at + 1] - self.first[at]
        at = at[np.argsort(-lengths, kind="stable")]
        # With the longest lists set aside, a result occurs at least once more in the others.
        skipped, merged = at[:least - 1], at[least - 1:]
        lists = [self.owner[self.first[i]:self.first[i + 1]] for i in merged]
        counts = {place: sum(1 for _ in same) for place, same in groupby(heapq.merge(*[part[wanted[part]].tolist() for part in lists]))}
        places = np.fromiter(counts, dtype=np.int64, count=len(counts))
        overlap = np.fromiter(counts.values(), dtype=np.int64, count=len(counts))
        if len(skipped) and len(places):
            asked = skipped[:, None] * len(self.sizes) + places
            found = np.minimum(np.searchsorted(self.entries, asked), len(self.entries) - 1)
            overlap += (self.entries[found] == asked).sum(axis=0)
        return places[100 * overlap >= percent * (len(runs) + self.sizes[places] - overlap)]


def _join_within(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A label for each set, the same for those that links join.

    Links between sets that are joined already are not looked for.  Once all sets that have not
    been searched for are in one part, no link can be missing.
    """
    label = np.arange(len(sets))
    if len(sets) < 2:
        return label
    lists, left = Lists(sets), np.ones(len(sets), dtype=bool)
    while True:
        sizes = np.bincount(label[left], minlength=len(sets))
        outside = np.flatnonzero(left & (label != sizes.argmax()))
        if not len(outside):
            return label
        # Any order gives the same parts; the largest part is left for last.
        one = outside[0]
        left[one] = False
        for found in np.unique(label[lists.similar(sets[one], percent, label != label[one])]):
            label[label == found] = label[one]


def _sets_of(rows: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(r, dtype=np.uint64) for r in rows["runs"].to_pylist()]


def _edges(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["src", "dst"])


def _search_cells(percent: int, within: bool) -> Callable:
    """Link the sets of each cell: those of a block to one another (``within``), and the sets asked for to the block's."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            for first, last in groups_of(table["cell"].to_numpy()):
                rows = table.slice(first, last - first)
                asked = rows["asked"].to_numpy(zero_copy_only=False)
                nodes, sets = rows["node"].to_numpy(), _sets_of(rows)
                block, queries = np.flatnonzero(~asked), np.flatnonzero(asked)
                if not len(block):
                    continue
                own = [sets[i] for i in block]
                if within:
                    label = _join_within(own, percent)
                    moved = np.flatnonzero(label != np.arange(len(own)))
                    yield _edges(nodes[block[label[moved]]], nodes[block[moved]])
                if len(queries):
                    lists, every = Lists(own), np.ones(len(own), dtype=bool)
                    for i in queries:
                        found = block[lists.similar(sets[i], percent, every)]
                        yield _edges(np.full(len(found), nodes[i]), nodes[found])

    return search


def _searched(cells: DataFrame, runs: DataFrame, percent: int, within: bool) -> DataFrame:
    runs = runs.mapInArrow(sifted(sieve_of(cells, "node"), "node"), runs.schema)
    dealt = cells.join(runs, "node").select("cell", "node", "asked", "runs").repartition(partitions(cells.sparkSession), "cell").sortWithinPartitions("cell")
    return stored(dealt.mapInArrow(_search_cells(percent, within), "src long, dst long").where("src != dst"), "links")


def links_in_families(sets: DataFrame, near: DataFrame, percent: int, block_rows: int = BLOCK_ROWS, block_runs: int = BLOCK_RUNS) -> DataFrame:
    """Links (``src``, ``dst``) that join just the similar sets of each family.

    ``sets`` has node, size and runs, ``near`` node and family.  Not every link is returned, but enough to reach whatever links reach.
    """
    blocks = F.greatest(F.ceil(F.sum("size") / block_runs), F.ceil(F.count(F.lit(1)) / block_rows)).cast("int")
    placed = sets.select("node", "size").distinct().join(near, "node")
    placed = placed.join(placed.groupBy("family").agg(blocks.alias("blocks"), F.count(F.lit(1)).alias("members")), "family").where("members > 1")
    placed = stored(placed.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).drop("members"), "families")
    runs = sets.select("node", "runs")
    cell = F.xxhash64("family", "block")
    own = placed.select(cell.alias("cell"), "node", F.lit(False).alias("asked"))
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return _searched(own, runs, percent, within=True)

    everywhere = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    nth = F.row_number().over(Window.partitionBy("family").orderBy(F.xxhash64("node", F.lit("pivot"))))
    pivots = large.select("node", "family").withColumn("nth", nth).where(F.col("nth") <= PIVOTS).select("node")
    asked = large.join(pivots, "node").select("node", "family", everywhere).select(cell.alias("cell"), "node", F.lit(True).alias("asked"))
    links = _searched(own.unionByName(asked), runs, percent, within=True)

    # What is left: links between documents of different parts, neither of them a pivot.
    parts = connected_components(links)
    reached = stored(large.select("node", "family", "blocks").join(parts, "node", "left").join(pivots.withColumn("pivot", F.lit(True)), "node", "left").select(
        "node", "family", "blocks", F.coalesce("component", "node").alias("part"), F.col("pivot").isNull().alias("open")), "parts")
    sizes = reached.where("open").groupBy("family", "part").count()
    largest = sizes.groupBy("family").agg(F.max(F.struct("count", "part"))["part"].alias("largest"))
    outside = reached.where("open").join(largest, "family").where("part != largest")
    rounds = F.ceil(F.count(F.lit(1)) / block_rows).cast("int")
    outside = outside.join(outside.groupBy("family").agg(rounds.alias("rounds")), "family").withColumn("round", F.pmod(F.xxhash64("node", F.lit("round")), F.col("rounds")).cast("int"))
    outside = stored(outside.select("node", "family", "rounds", "round"), "outside")
    if outside.isEmpty():
        return links
    cell = F.xxhash64("family", "block", "round")
    asked = large.join(outside.select("node", "round"), "node").select("node", "family", "round", everywhere)
    every_round = F.explode(F.sequence(F.lit(0), F.col("rounds") - 1)).alias("round")
    blocks = large.join(outside.select("family", "rounds").distinct(), "family").select("node", "family", "block", every_round)
    cells = asked.select(cell.alias("cell"), "node", F.lit(True).alias("asked")).unionByName(
        blocks.select(cell.alias("cell"), "node", F.lit(False).alias("asked")))
    return links.unionByName(_searched(cells, runs, percent, within=False))


def _with_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, sets, _ in named_sets(batch):
            part = batch.slice(row, len(sets))
            yield pa.RecordBatch.from_arrays(
                [part["node"], part["size"], pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "size", "runs"])


def keyed_texts(docs: DataFrame) -> DataFrame:
    """The texts by doc_id as ``key``; a missing one counts as the smallest."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("key"), "text")


def joined_texts(texts: DataFrame, near: DataFrame, percent: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Join similar texts (``key``, ``text``) among the sets (``node``) of ``near``, by their ``family`` if it names that.

    Returns for each row key, size (of its set) and lowest (the smallest key that links lead to).
    """
    named = stored(texts.mapInArrow(_name_rows(), "key long, size long, node long, check long"), "names")
    distinct = named.where("size > 0").groupBy("node", "check").agg(F.min("key").alias("key"), F.first("size").alias("size"))
    members = stored(distinct.join(near.select("node"), "node"), "members")
    # Members grow with the corpus, so this join merges at every size rather than broadcast them.
    whole = texts.mapInArrow(_name_rows(sieve_of(members, "node", "key")), "key long, size long, node long, check long, text string")
    found = whole.join(members.select("key", "node", "check").hint("merge"), ["key", "node", "check"]).select("node", "size", "text")
    sets = stored(found.mapInArrow(_with_runs, "node long, size long, runs binary"), "sets")
    near = near if "family" in near.columns else families(sets, percent)
    joined = connected_components(links_in_families(sets, near, percent, block_rows))
    lowest = joined.join(distinct.select("node", "key"), "node").groupBy("component").agg(F.min("key").alias("lowest"))
    groups = stored(distinct.join(joined.join(lowest, "component"), "node", "left").select(
        "node", "check", F.coalesce("lowest", "key").alias("lowest")), "groups")
    return named.join(groups, ["node", "check"], "left").select("key", "size", F.coalesce("lowest", "key").alias("lowest"))


def by_document(joined: DataFrame) -> DataFrame:
    """The result of ``joined_texts`` as doc_id, n_shingles and component_id."""
    real = lambda c: F.when(F.col(c) != F.lit(_NO_ID), F.col(c))
    return joined.select(real("key").alias("doc_id"), F.col("size").alias("n_shingles"), real("lowest").alias("component_id"))


def similar_components(docs: DataFrame, percent: int = 80, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Join documents whose sets of five-word runs have ``percent`` of similarity or more.

    Returns one row per row of ``docs``: doc_id, n_shingles (size of its set) and component_id (the
    smallest doc_id that links lead to, itself included).  No link between different texts is
    missed.  Letters A to Z count as lower case.  A text of fewer than five words is one run; a text
    without words, or null, has an empty set and no links.  Rows that share a doc_id each get the
    component of their own text; a missing doc_id counts as the smallest and stays null.  Other
    columns are ignored and an empty table gives an empty result.
    """
    texts = keyed_texts(docs)
    return by_document(joined_texts(texts, accompanied(texts, percent), percent, block_rows))


def similar_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Similar documents of the ``documents`` table."""
    return similar_components(read_corpus(spark, folder, "documents"))
