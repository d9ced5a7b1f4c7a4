"""Fingerprints of documents that add up from their paragraphs.

A paragraph is hashed to a wide vector, and a document's fingerprint is the sum of its
paragraphs' vectors, each lane modulo 2**32.  The order of paragraphs therefore
does not matter, and a paragraph can be put in or taken out by adding or subtracting its
vector alone.  The vector has two parts: ``IDENTITY`` lanes hold hashes of the
whole paragraph and settle equality; 64 lanes count the paragraph's word triples,
each up or down by one bit of its hash, so that texts sharing much have vectors pointing
the same way.  Everything runs as built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orglink.llm.corpus import read_corpus, whole_text
from orglink.operators.ordering import dense_ids

IDENTITY = 8
_PAIRS = 32
_LOW = (1 << 32) - 1


def _triples(words: Column) -> Column:
    """Hashes of the runs of three words; a shorter list of words is one run."""
    return F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0))),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )


def fingerprint_rows(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """One fingerprint per distinct ``keys``: the sum over the paragraphs of their texts.

    Returns the keys, ``fingerprint`` (hex of all lanes) and ``lanes`` (the signed counting
    lanes).  Rows that share their keys add up, which is how paragraphs are put in.
    """
    paragraphs = texts.select(*keys, F.explode(F.split(F.col(text), "\n")).alias("__p"))
    # The words are a column of their own, so that they are split once and not for every run.
    split = paragraphs.select(
        *keys, F.split("__p", r"[ \t-\r]+").alias("__words"),
        *[F.xxhash64(F.lit(i), "__p").alias(f"__w{i}") for i in range(IDENTITY // 2)],
    )
    runs = split.select(*keys, *[f"__w{i}" for i in range(IDENTITY // 2)], F.posexplode(_triples(F.col("__words"))).alias("__i", "__h"))
    lead = F.col("__i") == 0
    sums = []
    for i in range(IDENTITY // 2):
        whole = F.when(lead, F.col(f"__w{i}")).otherwise(0)
        sums += [F.sum(whole.bitwiseAND(F.lit(_LOW))).alias(f"__s{2 * i}"),
                 F.sum(F.shiftrightunsigned(whole, 32)).alias(f"__s{2 * i + 1}")]
    # Two bits of a hash, 32 apart, are counted in one sum.
    both = F.lit((1 << 32) + 1)
    sums += [F.sum(F.shiftrightunsigned(F.col("__h"), i).bitwiseAND(both)).alias(f"__c{i}") for i in range(_PAIRS)]
    total = runs.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), *sums)

    def signed(count: Column) -> Column:
        return (F.pmod(2 * count - F.col("__n") + F.lit(1 << 31), F.lit(1 << 32)) - F.lit(1 << 31)).cast("int")

    lanes = F.array(*[signed(F.col(f"__c{i}").bitwiseAND(F.lit(_LOW))) for i in range(_PAIRS)],
                    *[signed(F.shiftrightunsigned(F.col(f"__c{i}"), 32)) for i in range(_PAIRS)])
    identity = [F.lpad(F.hex(F.col(f"__s{i}").bitwiseAND(F.lit(_LOW))), 8, "0") for i in range(IDENTITY)]
    counted = total.select(*keys, F.concat(*identity).alias("__identity"), lanes.alias("lanes"))
    as_hex = F.transform("lanes", lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(_LOW))), 8, "0"))
    return counted.select(
        *keys, F.lower(F.concat("__identity", F.array_join(as_hex, ""))).alias("fingerprint"), "lanes"
    )


def _product(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda s, x: s + x)


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: the cosine between two lists of counting lanes, 0 where they point apart."""
    size = F.sqrt(_product(a, a) * _product(b, b))
    return F.when(a == b, 1.0).when(size == 0, 0.0).otherwise(F.least(F.greatest(_product(a, b) / size, F.lit(0.0)), F.lit(1.0)))


def previous_ids(docs: DataFrame, key: str) -> DataFrame:
    """Distinct values of ``key`` with the next lower one in ``before``; the first one's is the last."""
    numbered = dense_ids(docs.select(key).distinct(), [key], "__at")
    last = numbered.agg(F.max("__at")).first()[0] or 1
    before = numbered.select(F.col(key).alias("before"), (F.col("__at") % F.lit(last) + 1).alias("__at"))
    return numbered.join(before, "__at").drop("__at")


def with_edited_text(docs: DataFrame) -> DataFrame:
    """Each document (``key``, ``text``) with the id before it and an edited text.

    The last quarter of the edited text is the start of the next document, as many characters
    or all of them.  A row without an id gets the lowest possible one.
    """
    texts = (
        docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("key"), whole_text().alias("text"))
        .groupBy("key").agg(F.min("text").alias("text"))
    )
    ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("key"))
    quarter = F.floor(F.length("text") / 4).cast("int")
    wanted = previous_ids(ids, "key").join(
        texts.select(F.col("key").alias("before"), quarter.alias("take")), "before"
    )
    linked = texts.join(wanted, "key")
    lent = linked.select(F.col("before").alias("key"), F.expr("left(text, take)").alias("lent"))
    kept = F.expr("left(text, length(text) - cast(floor(length(text) / 4) as int))")
    return linked.join(lent, "key").select("key", "before", "text", F.concat(kept, "lent").alias("edited"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited text of it, and compare them.

    The edited text has its last quarter replaced by as many characters from the start of the
    next document (by ``doc_id``; after the last comes the first).  Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next (likeness to the
    edited text and to the next document).  A null text is empty.  Rows with the same id are
    one document with the smallest of their texts; a null id sorts first.  Other columns are
    ignored and an empty table gives an empty result.
    """
    about = [F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256")]
    texts = with_edited_text(docs).select(
        "key", "before", *about,
        F.explode(F.array(F.struct(F.lit(0).alias("role"), "text"), F.struct(F.lit(1).alias("role"), F.col("edited").alias("text"))))
        .alias("t"),
    ).select("key", "before", "n_chars", "edited_sha256", "t.role", "t.text")
    prints = fingerprint_rows(texts, ["key", "before", "n_chars", "edited_sha256", "role"], "text")
    # A document's own fingerprint also goes to the document before it: three rows meet at each id.
    row = ["role", "n_chars", "edited_sha256", "fingerprint", "lanes"]
    own = F.struct("key", *row)
    to_previous = F.struct(F.col("before").alias("key"), F.lit(2).alias("role"), *row[1:])
    sent = prints.select(F.explode(F.when(F.col("role") == 0, F.array(own, to_previous)).otherwise(F.array(own))).alias("r"))
    met = sent.groupBy("r.key").agg(
        *[F.max(F.when(F.col("r.role") == i, F.col("r"))).alias(name) for i, name in enumerate(("own", "edited", "next"))]
    )
    return met.select(
        F.when(F.col("key") > F.lit(-(1 << 63)), F.col("key")).alias("doc_id"),
        "own.n_chars", "own.edited_sha256", "own.fingerprint",
        F.col("edited.fingerprint").alias("edited_fingerprint"),
        likeness(F.col("own.lanes"), F.col("edited.lanes")).alias("near_edited"),
        likeness(F.col("own.lanes"), F.col("next.lanes")).alias("near_next"),
    )


def fingerprinted_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the ``documents`` table."""
    return fingerprint_documents(read_corpus(spark, folder, "documents"))
