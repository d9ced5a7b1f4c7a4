"""Blocked TF-IDF cosine similarity as a postings join.

Documents are grouped by ``field`` (which text column they come from) and
``block`` (a coarse key such as a ZIP prefix).  Each (field, block) pair has its
own vocabulary and smoothed inverse document frequency::

    idf(t)    = ln((1 + N) / (1 + df(t))) + 1
    w(d, t)   = count(t in d) * idf(t), scaled to unit Euclidean length
    sim(q, r) = sum over shared t of w(q, t) * w(r, t)

``N`` and ``df`` count corpus rows including duplicates.  Query terms outside
the block's vocabulary are dropped before scaling.  Candidates come from an
equi-join of postings on (field, block, term) and are scored in the join: pairs
with no shared term score 0 and are never formed, so the search is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orglink.functions.text import DEFAULT_STOP_WORDS, tokens
from orglink.operators.ordering import dense_ids
from orglink.sources.storage import written_once

FIELD, BLOCK, TERM = "field", "block", "term"

# Joined rows of one term that one task makes; a term that makes more is shared out.
TERM_ROWS = 1_000_000
# Hash values that tell which terms a search pass asks for, whatever the corpus.
ASKED_HASHES = 1 << 21
# The first search pass takes a query's terms until the norm of the rest is below this.
FIRST_NORM = 0.7
# Places in the order of ties that a corpus can have.
PLACE_BITS = 33
PLACES = 1 << PLACE_BITS


def term_counts(docs: DataFrame, text: str, stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """Replace ``text`` by (term, tf) rows, counted inside each row (no shuffle)."""
    others = [c for c in docs.columns if c != text]
    toks = tokens(F.col(text), stop_words)
    with_terms = docs.select(*others, toks.alias("__toks")).select(
        *others,
        "__toks",
        F.array_distinct("__toks").alias("__terms"),
    )
    counted = with_terms.select(
        *others,
        F.transform(
            "__terms",
            lambda t: F.struct(
                t.alias(TERM),
                F.size(F.filter("__toks", lambda x: x == t)).alias("tf"),
            ),
        ).alias("__tf"),
    )
    return counted.select(*others, F.explode("__tf").alias("__p")).select(
        *others, F.col(f"__p.{TERM}").alias(TERM), F.col("__p.tf").cast("long").alias("tf")
    )


def fit_vocabulary(docs: DataFrame, text: str, copies: str | None = None,
                   stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """Per (field, block, term): the smoothed idf learned from the corpus.

    ``docs`` holds field, block, text and, optionally, a ``copies`` column that
    says how many corpus rows share that exact (field, block, text).
    """
    weight = F.col(copies) if copies else F.lit(1)
    sized = docs.select(FIELD, BLOCK, text, weight.cast("long").alias("__copies"))
    n_docs = sized.groupBy(FIELD, BLOCK).agg(F.sum("__copies").alias("n_docs"))
    doc_freq = (
        term_counts(sized, text, stop_words)
        .groupBy(FIELD, BLOCK, TERM)
        .agg(F.sum("__copies").alias("doc_freq"))
    )
    return doc_freq.join(n_docs, [FIELD, BLOCK]).select(
        FIELD, BLOCK, TERM,
        (F.log((F.lit(1) + F.col("n_docs")) / (F.lit(1) + F.col("doc_freq"))) + F.lit(1.0)).alias("idf"),
    )


def weigh(docs: DataFrame, ids: Sequence[str], text: str, vocabulary: DataFrame,
          stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """Unit-length TF-IDF postings (field, block, *ids, term, weight) of ``docs``.

    Terms outside the block's vocabulary are dropped before the scaling, so a
    document whose terms are all unknown has no postings.
    """
    counted = term_counts(docs.select(FIELD, BLOCK, *ids, text), text, stop_words)
    raw = counted.join(vocabulary, [FIELD, BLOCK, TERM]).select(
        FIELD, BLOCK, *ids, TERM, (F.col("tf") * F.col("idf")).alias("__w")
    )
    doc = Window.partitionBy(FIELD, BLOCK, *ids)
    return raw.select(
        FIELD, BLOCK, *ids, TERM,
        (F.col("__w") / F.sqrt(F.sum(F.col("__w") * F.col("__w")).over(doc))).alias("weight"),
    )


def term_join_rows(queries: DataFrame, corpus: DataFrame) -> DataFrame:
    """(field, block, term, __q, __r, __rows): postings of each shared term on either side, and the rows their join emits."""
    keys = [FIELD, BLOCK, TERM]
    q = queries.groupBy(*keys).agg(F.count(F.lit(1)).alias("__q"))
    r = corpus.groupBy(*keys).agg(F.count(F.lit(1)).alias("__r"))
    return q.join(r, keys).select(*keys, "__q", "__r", (F.col("__q") * F.col("__r")).alias("__rows"))


def join_load(queries: DataFrame, corpus: DataFrame, query_ids: Sequence[str],
              corpus_ids: Sequence[str]) -> DataFrame:
    """Per (field, block): the rows a postings join of ``queries`` and ``corpus`` makes.

    A term held by q query documents and r corpus documents of a block yields
    q * r joined rows, so counting each side per term sizes the join without
    forming a single pair.  Returns (field, block, query_docs, corpus_docs,
    candidate_rows, hottest_term, hottest_term_rows) for blocks sharing a term;
    the hottest term makes the most rows (ties: the smallest term).
    """
    per_term = term_join_rows(queries, corpus)
    blocks = per_term.groupBy(FIELD, BLOCK).agg(
        F.sum("__rows").alias("candidate_rows"),
        F.min(F.struct((-F.col("__rows")).alias("neg"), F.col(TERM).alias("t"))).alias("__hot"),
    )
    q_docs = queries.select(FIELD, BLOCK, *query_ids).distinct().groupBy(FIELD, BLOCK).agg(
        F.count(F.lit(1)).alias("query_docs"))
    r_docs = corpus.select(FIELD, BLOCK, *corpus_ids).distinct().groupBy(FIELD, BLOCK).agg(
        F.count(F.lit(1)).alias("corpus_docs"))
    return blocks.join(q_docs, [FIELD, BLOCK]).join(r_docs, [FIELD, BLOCK]).select(
        FIELD, BLOCK, "query_docs", "corpus_docs", "candidate_rows",
        F.col("__hot.t").alias("hottest_term"), (-F.col("__hot.neg")).alias("hottest_term_rows"),
    )


def _shared_out(queries: DataFrame, corpus: DataFrame, query_ids: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Both sets of postings with the shares ``__share_q`` and ``__share_r`` in which they meet.

    A term makes as many rows as its query postings times its corpus postings.  One that makes more
    than ``TERM_ROWS`` has both sides cut into parts of about the square root of that, and each part
    of one side meets each part of the other.  A posting is copied once for every part of the other
    side, so a term that is frequent on one side only has just its few postings of the other copied.
    """
    keys = [FIELD, BLOCK, TERM]
    part = math.isqrt(TERM_ROWS)
    parts = term_join_rows(queries, corpus).where(F.col("__rows") > TERM_ROWS).select(
        *keys, *[F.ceil(F.col(f"__{side}") / part).cast("int").alias(f"__parts_{side}") for side in "qr"])
    # A term that is shared out has 2,000 postings or more, so there are few: broadcasting them spares the postings a shuffle.
    frequent = F.broadcast(parts)

    def cut(postings: DataFrame, ids: Sequence[str], own: str, other: str) -> DataFrame:
        own_parts, other_parts = (F.coalesce(f"__parts_{side}", F.lit(1)) for side in (own, other))
        return (
            postings.join(frequent, keys, "left")
            .withColumn(f"__share_{own}", F.pmod(F.xxhash64(*ids), own_parts).cast("int"))
            .withColumn(f"__share_{other}", F.explode(F.sequence(F.lit(0), other_parts - 1)))
            .drop("__parts_q", "__parts_r")
        )

    corpus_ids = [name for name, kind in corpus.dtypes if not kind.startswith("map")]
    return cut(queries, query_ids, "q", "r"), cut(corpus, corpus_ids, "r", "q")


def _shared_terms(queries: DataFrame, corpus: DataFrame, query_ids: Sequence[str]) -> DataFrame:
    """Join two sets of postings on (field, block, term), a frequent term over several tasks."""
    q, r = _shared_out(queries, corpus, query_ids)
    shares = ["__share_q", "__share_r"]
    return q.join(r, [FIELD, BLOCK, TERM, *shares]).drop(*shares)


def _vectors(postings: DataFrame, ids: Sequence[str]) -> DataFrame:
    """One row per document of ``postings``, its ``terms`` with their weights by descending weight."""
    terms = F.sort_array(F.collect_list(F.struct("weight", TERM)), asc=False)
    return postings.groupBy(FIELD, BLOCK, *ids).agg(terms.alias("terms"))


def _numbered(corpus: DataFrame, corpus_ids: Sequence[str], ties: Sequence[Column | str]) -> DataFrame:
    """One row per corpus document with its weights by term and its place (``nth``) in the order of ``ties``."""
    docs = _vectors(corpus, corpus_ids)
    weights = F.map_from_entries(F.transform("terms", lambda t: F.struct(t[TERM], t["weight"])))
    return dense_ids(docs.withColumn("weights", weights).drop("terms"), [*ties, FIELD, BLOCK, *corpus_ids], "nth")


def _asked_postings(open_terms: DataFrame, documents: DataFrame) -> DataFrame:
    """One row per document and term, with the document's whole vector, for the terms that queries ask for.

    Terms are told apart by hash, so a few that no query asks for come along.
    """
    hashed = F.pmod(F.xxhash64(FIELD, BLOCK, TERM), F.lit(ASKED_HASHES)).alias("__hash")
    # At most ``ASKED_HASHES`` numbers: a proven bound, so broadcasting them is safe.
    asked = F.broadcast(open_terms.select(hashed).distinct())
    postings = documents.select(FIELD, BLOCK, F.explode(F.map_keys("weights")).alias(TERM), "weights", "nth")
    return postings.select("*", hashed).join(asked, "__hash", "left_semi").drop("__hash")


def _best(open_terms: DataFrame, documents: DataFrame, digits: int) -> DataFrame:
    """The best document of each query vector (``terms``) among those that share one of its open terms.

    Both sides of the join carry their whole vectors.  A pair is scored where it is made and goes no
    further unless it is its query's best in that task, so pairs take neither shuffle nor disk.
    """
    pairs = _shared_terms(open_terms, _asked_postings(open_terms, documents), ["terms"])
    similarity = F.aggregate("terms", F.lit(0.0), lambda s, t: s + t["weight"] * F.coalesce(F.col("weights")[t[TERM]], F.lit(0.0)))
    # Score and place in one number, which a hash aggregate can keep the greatest of.
    rank = F.floor(similarity * 10 ** digits + 0.5) * F.lit(PLACES) + (F.lit(PLACES - 1) - F.col("nth"))
    return pairs.select(FIELD, BLOCK, "terms", rank.alias("rank")).groupBy(FIELD, BLOCK, "terms").agg(F.max("rank").alias("rank"))


def nearest(queries: DataFrame, corpus: DataFrame, query_ids: Sequence[str],
            corpus_ids: Sequence[str], ties: Sequence[Column | str], digits: int = 9) -> DataFrame:
    """Top-1 corpus document per query: highest similarity to ``digits`` (9 at most), then ``ties``.

    The search goes through a query's terms by weight, the rare ones first.  Corpus documents have
    length 1, so one that shares none of the terms seen so far scores at most the norm of the
    terms left.  The first pass takes terms until that norm falls below ``FIRST_NORM``; the second
    goes on until it falls below the query's best score so far, which leaves nothing to find.
    Most queries never join their frequent terms, and the result is exact.  Queries of the same
    weights, such as spellings that differ in case, are searched for once.

    Queries without any shared term are absent; callers left-join them back with similarity 0.
    """
    vector = [FIELD, BLOCK, "terms"]
    # Both passes read the vectors and the first winners, so these are computed once.
    asked = written_once(_vectors(queries, query_ids), "query-vectors")
    documents = _numbered(corpus, corpus_ids, ties)
    left = lambda i: F.sqrt(F.aggregate(F.slice("terms", i + 1, F.size("terms")), F.lit(0.0), lambda s, t: s + t["weight"] * t["weight"]))
    ranked = asked.select(*vector).distinct().select(
        *vector, F.explode(F.transform("terms", lambda t, i: F.struct(t[TERM].alias(TERM), left(i).alias("left")))).alias("t"),
    ).select(*vector, f"t.{TERM}", "t.left")
    first = written_once(_best(ranked.where(F.col("left") >= FIRST_NORM).drop("left"), documents, digits), "first-winners")
    so_far = first.select(*vector, (F.shiftright("rank", PLACE_BITS) / 10 ** digits).alias("best"))
    # The slack covers rounding, so that a document of equal score still takes part in the ties.
    open_terms = ranked.where(F.col("left") < FIRST_NORM).join(so_far, vector, "left").where(
        F.col("left") >= F.coalesce("best", F.lit(0.0)) - 1e-8).drop("left", "best")
    second = _best(open_terms, documents, digits)
    best = first.unionByName(second).groupBy(*vector).agg(F.max("rank").alias("rank"))
    place = F.pmod("rank", F.lit(PLACES))
    found = best.select(*vector, (F.lit(PLACES - 1) - place).alias("nth"), (F.shiftright("rank", PLACE_BITS) / 10 ** digits).alias("similarity"))
    return asked.join(found, vector).join(documents.select("nth", *corpus_ids), "nth").select(
        FIELD, BLOCK, *query_ids, *corpus_ids, "similarity")
