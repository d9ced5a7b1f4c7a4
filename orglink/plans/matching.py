"""Fuzzy matching of residue rows to the registry within ZIP blocks.

The registry is fitted once per (field, block): names and streets each get a
vocabulary and smoothed idf from the registry rows of that ZIP block.  Query
texts are weighted with the block's idf, and the nearest registry text is found
by a postings join.  Identical query texts are scored once, and identical
registry texts of a block are collapsed (after the statistics are counted) to
the one that wins ties, the lowest (shard, ein).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orglink.functions.scores import passes
from orglink.functions.text import DEFAULT_STOP_WORDS, has_religious_word, is_po_box, zip_block
from orglink.operators import tfidf
from orglink.plans.channels import CHANNELS, Channel

FIELDS: tuple[str, ...] = ("name", "street")
_TIES = ["r_shard", "r_ein"]


@dataclass
class RegistryIndex:
    """Per-block vocabulary and the postings of distinct registry texts."""

    vocabulary: DataFrame   # field, block, term, idf
    postings: DataFrame     # field, block, r_shard, r_ein, r_text, term, weight


def registry_documents(rows: DataFrame) -> DataFrame:
    """(field, block, text, ein, shard): one document per registry row and field."""
    return rows.select(
        "ein", "shard", F.col("zip_prefix").alias(tfidf.BLOCK),
        F.explode(F.array(*[
            F.struct(F.lit(f).alias(tfidf.FIELD), F.col(f).alias("text")) for f in FIELDS
        ])).alias("d"),
    ).select("d.field", tfidf.BLOCK, "d.text", "ein", "shard")


def registry_texts(rows: DataFrame) -> DataFrame:
    """(field, block, text, copies, rep): each distinct registry text of a block, with the first row that has it."""
    return registry_documents(rows).groupBy(tfidf.FIELD, tfidf.BLOCK, "text").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("shard", "ein")).alias("rep")
    )


def registry_vocabulary(texts: DataFrame, stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """Every block's vocabulary, fitted on ``registry_texts``."""
    return tfidf.fit_vocabulary(texts, "text", copies="copies", stop_words=stop_words)


def registry_postings(texts: DataFrame, vocabulary: DataFrame, stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """The postings of ``registry_texts``, each text weighed once."""
    docs = texts.select(
        tfidf.FIELD, tfidf.BLOCK, F.col("rep.shard").alias("r_shard"), F.col("rep.ein").alias("r_ein"),
        F.col("text").alias("r_text"), F.col("text").alias("__doc"),
    )
    return tfidf.weigh(docs, ["r_shard", "r_ein", "r_text"], "__doc", vocabulary, stop_words)


def build_registry_index(rows: DataFrame, stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> RegistryIndex:
    """Fit every block's vocabulary and weigh each distinct registry text once."""
    stop_words = tuple(stop_words)
    texts = registry_texts(rows)
    vocabulary = registry_vocabulary(texts, stop_words)
    return RegistryIndex(vocabulary, registry_postings(texts, vocabulary, stop_words))


def registry_tfidf_index(rows: DataFrame, index: RegistryIndex) -> DataFrame:
    """(field, zip_prefix, ein, shard, term, weight) for every registry row with a token."""
    docs = registry_documents(rows)
    post = index.postings.select(tfidf.FIELD, tfidf.BLOCK, F.col("r_text").alias("text"), "term", "weight")
    return docs.join(post, [tfidf.FIELD, tfidf.BLOCK, "text"]).select(
        tfidf.FIELD, F.col(tfidf.BLOCK).alias("zip_prefix"), "ein", "shard", "term", "weight"
    )


def _query_postings(texts: DataFrame, index: RegistryIndex, stop_words) -> DataFrame:
    q = (
        texts.where(F.col(tfidf.BLOCK).isNotNull() & F.col("text").isNotNull())
        .select(tfidf.FIELD, tfidf.BLOCK, "text").distinct()
        .select(tfidf.FIELD, tfidf.BLOCK, F.col("text").alias("q_text"), F.col("text").alias("__doc"))
    )
    return tfidf.weigh(q, ["q_text"], "__doc", index.vocabulary, stop_words)


def score_texts(texts: DataFrame, index: RegistryIndex,
                stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """Nearest registry text per distinct (field, block, text) that has a candidate.

    Returns (field, block, text, match_text, similarity); texts with no known
    term or no registry rows in their block are absent (they score 0).
    """
    qpost = _query_postings(texts, index, tuple(stop_words))
    best = tfidf.nearest(qpost, index.postings, ["q_text"], ["r_shard", "r_ein", "r_text"], _TIES)
    return best.select(tfidf.FIELD, tfidf.BLOCK, F.col("q_text").alias("text"),
                       F.col("r_text").alias("match_text"), "similarity")


def similarity_join_load(texts: DataFrame, index: RegistryIndex,
                         stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """Per field and ZIP block, the size of the exact similarity join before it runs.

    Candidate rows are what the postings join of the distinct query texts and
    the distinct registry texts emits, term by term; a block whose count dwarfs
    the others is where the join's time goes (frequent street words, one large
    block).  Returns (field, zip_prefix, query_texts, registry_texts,
    candidate_rows, hottest_term, hottest_term_rows) for blocks sharing a term.
    """
    qpost = _query_postings(texts, index, tuple(stop_words))
    load = tfidf.join_load(qpost, index.postings, ["q_text"], ["r_text"])
    return load.select(
        tfidf.FIELD, F.col(tfidf.BLOCK).alias("zip_prefix"), F.col("query_docs").alias("query_texts"),
        F.col("corpus_docs").alias("registry_texts"), "candidate_rows", "hottest_term", "hottest_term_rows",
    )


def channel_texts(rows: DataFrame, name_col: str) -> DataFrame:
    """(field, block, text) of rows: their name and their street."""
    return rows.select(
        zip_block("zip").alias(tfidf.BLOCK),
        F.explode(F.array(
            F.struct(F.lit("name").alias(tfidf.FIELD), F.col(name_col).alias("text")),
            F.struct(F.lit("street").alias(tfidf.FIELD), F.col("address1").alias("text")),
        )).alias("t"),
    ).select("t.field", tfidf.BLOCK, "t.text")


def residue_texts(residues: DataFrame) -> DataFrame:
    """Distinct texts of all channels' residues, to be scored in one pass."""
    parts = [channel_texts(residues.where(F.col("channel") == ch.name), ch.roster_name) for ch in CHANNELS]
    return reduce(DataFrame.unionByName, parts).distinct()


def attach_scores(rows: DataFrame, scores: DataFrame, name_col: str) -> DataFrame:
    """Add the name and street scores of each row, 0 when it has no candidate."""
    with_block = rows.withColumn("zip_prefix", zip_block("zip"))
    out = with_block
    for field, text_col, suffix in (("name", name_col, "name"), ("street", "address1", "address")):
        s = scores.where(F.col(tfidf.FIELD) == field).select(
            F.col(tfidf.BLOCK).alias("__b"), F.col("text").alias("__t"),
            F.col("match_text").alias(f"__m_{suffix}"), F.col("similarity").alias(f"__s_{suffix}"),
        )
        out = out.join(s, (out["zip_prefix"] == s["__b"]) & (out[text_col] == s["__t"]), "left").drop("__b", "__t")
    return out


def decide(scored: DataFrame, ch: Channel, name_col: str) -> DataFrame:
    """Thresholds: 0/1 flags, matched texts blanked below the threshold."""
    sim_name = F.coalesce(F.col("__s_name"), F.lit(0.0))
    sim_street = F.coalesce(F.col("__s_address"), F.lit(0.0))
    on_name = passes(sim_name, ch.name_threshold, ch.name_inclusive)
    on_street = passes(sim_street, ch.street_threshold, True)
    return scored.select(
        "line_no" if "line_no" in scored.columns else F.lit(None).alias("line_no"),
        name_col, "address1", "zip", "zip_prefix",
        F.when(on_name, F.col("__m_name")).alias("best_match_name"),
        sim_name.alias("similarity_name"),
        on_name.cast("int").alias("match_on_name"),
        F.when(on_street, F.col("__m_address")).alias("best_match_address"),
        sim_street.alias("similarity_address"),
        on_street.cast("int").alias("match_on_address"),
        (on_name | on_street).cast("int").alias("match_either"),
    )


def match_residue(residues: DataFrame, scores: DataFrame, ch: Channel) -> DataFrame:
    """One scored row per residue row of the channel."""
    rows = residues.where(F.col("channel") == ch.name).select(
        "line_no", ch.roster_name, "address1", "zip")
    return decide(attach_scores(rows, scores, ch.roster_name), ch, ch.roster_name)


def accept_matches(scored: DataFrame, ch: Channel) -> DataFrame:
    """Scored rows passing the channel's score test and vetoes.

    Vetoes inspect the matched registry text, which is null unless that field
    matched: a PO-box street always vetoes; a religious keyword in the matched
    name vetoes where the channel says so.
    """
    po_box = is_po_box("best_match_address")
    street_ok = passes("similarity_address", ch.street_threshold, True)
    ok = street_ok
    if ch.accept_on_name:
        ok = ok | passes("similarity_name", ch.name_threshold, ch.name_inclusive)
    extra = []
    keep = ok & ~po_box
    if ch.veto_religious:
        religious = has_religious_word("best_match_name")
        keep = keep & ~religious
        extra.append(religious.alias("has_religious_word"))
    return scored.where(keep).select("*", *extra, po_box.alias("is_po_box"))


def residue_match_review(accepted: dict[str, DataFrame], registry_rows: DataFrame) -> DataFrame:
    """Accepted matches whose matched name and matched street belong to no common organization.

    Both texts are looked up among the registry rows of the row's ZIP block;
    a match is consistent when some ``ein`` lists that name and some listing
    of the same ``ein`` has that street.  Rows where only one field matched
    are not reviewed.  Agreement depends only on (block, name, street), so it
    is decided once per distinct triple and the rows are filtered by an anti
    join.  Returns (channel, line_no, name, address1, zip_prefix,
    best_match_name, best_match_address, similarity_name, similarity_address).
    """
    parts = [
        accepted[ch.name].select(
            F.lit(ch.name).alias("channel"), "line_no", F.col(ch.roster_name).alias("name"), "address1",
            "zip_prefix", "best_match_name", "best_match_address", "similarity_name", "similarity_address")
        for ch in CHANNELS
    ]
    both = reduce(DataFrame.unionByName, parts).where(
        F.col("best_match_name").isNotNull() & F.col("best_match_address").isNotNull())
    triple = ["zip_prefix", "best_match_name", "best_match_address"]
    by_name = registry_rows.select("zip_prefix", F.col("name").alias("best_match_name"), "ein").distinct()
    by_street = registry_rows.select("zip_prefix", F.col("street").alias("best_match_address"), "ein").distinct()
    agreeing = (
        both.select(*triple).distinct()
        .join(by_name, ["zip_prefix", "best_match_name"])
        .join(by_street, ["zip_prefix", "best_match_address", "ein"], "left_semi")
        .select(*triple).distinct()
    )
    return both.join(agreeing, triple, "left_anti").select(*both.columns)


def match_score_bands(scored: dict[str, DataFrame]) -> DataFrame:
    """(channel, field, matched, between, zero): six rows, zero counts included."""
    parts = []
    for ch in CHANNELS:
        df = scored[ch.name]
        for field, sim, flag in (("name", "similarity_name", "match_on_name"),
                                 ("street", "similarity_address", "match_on_address")):
            parts.append(df.select(
                F.lit(ch.name).alias("channel"), F.lit(field).alias("field"),
                F.col(sim).alias("sim"), F.col(flag).alias("flag")))
    stacked = reduce(DataFrame.unionByName, parts)
    counts = stacked.groupBy("channel", "field").agg(
        F.count_if(F.col("flag") == 1).alias("matched"),
        F.count_if((F.col("sim") > 0) & (F.col("flag") == 0)).alias("between"),
        F.count_if(F.col("sim") == 0).alias("zero"),
    )
    spark = stacked.sparkSession
    labels = spark.createDataFrame([(ch.name, f) for ch in CHANNELS for f in FIELDS],
                                   "channel string, field string")
    return labels.join(counts, ["channel", "field"], "left").select(
        "channel", "field",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("matched", "between", "zero")],
    )


def block_sizes(registry_rows: DataFrame, residues: DataFrame) -> DataFrame:
    """Per ZIP block, registry rows and residue rows per channel (a null ZIP is its own block)."""
    reg = registry_rows.select(F.col("zip_prefix"), F.lit("registry").alias("src"))
    res = residues.select(zip_block("zip").alias("zip_prefix"), F.col("channel").alias("src"))
    both = reg.unionByName(res)
    return both.groupBy("zip_prefix").agg(
        F.count_if(F.col("src") == "registry").alias("registry_rows"),
        *[F.count_if(F.col("src") == ch.name).alias(f"{ch.name}_rows") for ch in CHANNELS],
    )


def approx_similarity_quantiles(scored: dict[str, DataFrame], qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                                accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of name and street similarity per channel."""
    parts = []
    for ch in CHANNELS:
        df = scored[ch.name]
        for field, sim in (("name", "similarity_name"), ("street", "similarity_address")):
            parts.append(df.select(F.lit(ch.name).alias("channel"), F.lit(field).alias("field"),
                                   F.col(sim).alias("value")))
    stacked = reduce(DataFrame.unionByName, parts)
    agg = stacked.groupBy("channel", "field").agg(
        F.percentile_approx("value", list(qs), accuracy).alias("values"))
    return agg.select(
        "channel", "field",
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                               F.col("values").alias("value"))).alias("z"),
    ).select("channel", "field", F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def roster_name_texts(roster: DataFrame) -> DataFrame:
    """Distinct (expl7, address1, zip) of the roster, nulls included."""
    return roster.select("expl7", "address1", "zip").distinct()


def match_all_roster_names(roster: DataFrame, scores: DataFrame, ch: Channel) -> DataFrame:
    """Scores of every distinct roster hospital name and street, residue or not."""
    rows = roster_name_texts(roster)
    scored = decide(attach_scores(rows, scores, "expl7"), ch, "expl7")
    return scored.select("expl7", "address1", "zip", "zip_prefix", "best_match_name", "similarity_name",
                         "best_match_address", "similarity_address")


def nearest_names(residues: DataFrame, scores: DataFrame, ch: Channel) -> DataFrame:
    """(line_no, candidate_name, similarity_name): the nearest registry name of each residue row."""
    rows = residues.where(F.col("channel") == ch.name).select("line_no", ch.roster_name, "zip")
    rows = rows.withColumn("zip_prefix", zip_block("zip"))
    s = scores.where(F.col(tfidf.FIELD) == "name").select(
        F.col(tfidf.BLOCK).alias("__b"), F.col("text").alias("__t"), "match_text", "similarity")
    joined = rows.join(s, (rows["zip_prefix"] == s["__b"]) & (rows[ch.roster_name] == s["__t"]), "left")
    return joined.select(
        "line_no", F.col("match_text").alias("candidate_name"),
        F.coalesce(F.col("similarity"), F.lit(0.0)).alias("similarity_name"),
    )
