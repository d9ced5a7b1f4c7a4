"""Secrets in texts, found through an inverted index of trigrams.

Each rule's regular expression yields a Boolean query: the trigrams that any match must
hold.  Postings (trigram, document) are intersected per query, and only the documents left
are searched with the expression itself.  A rule without mandatory trigrams searches every
document.  Everything runs as built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product
from re import _constants as ops
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orglink.llm.corpus import read_corpus, whole_text

# Alternatives of literal text that are followed one by one; beyond it a part counts as unknown.
MOST_LITERALS = 64
# Matches of one text whose places are summed at a time.
BLOCK = 256


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` or more characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


ASSIGNMENT = Rule(
    "assign",
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2, least=12,
)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]+", least=18)
HEX_RUN = Rule("hex", r"[0-9a-f]{16,}")
BASE_RULES = (ASSIGNMENT, ACCESS_KEY, HEX_RUN)
# What parts the lines of a key: white space, quote marks of mail, or line ends written as escapes.
_GAP = r"(?:[\s>]|\\[nr])"
# From the first line of a key to its last, over nothing but what can belong to a key: header lines if
# base64 text follows them, long lines of such text, and a shorter one before the last line or at an end.
PRIVATE_KEY = Rule(
    "private_key",
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    rf"(?:(?:{_GAP}*+[A-Za-z0-9-]++:\x20[^\r\n\\]*+)++(?={_GAP}*+[A-Za-z0-9+/=]{{20}}))?+"
    rf"(?:{_GAP}*+[A-Za-z0-9+/=]{{20,}}+)*+"
    rf"(?:{_GAP}++[A-Za-z0-9+/]++=++|{_GAP}++[A-Za-z0-9+/]++(?={_GAP}*+-----END )"
    rf"|[ \t]*+(?:[\r\n]|\\[nr]){_GAP}*+[A-Za-z0-9+/]++(?=[ \t]*+(?:[\r\n]|$)|\\[nr]|[\"']))?+"
    rf"(?:{_GAP}*+-----END [A-Z ]*PRIVATE KEY-----)?+",
)
MORE_RULES = (
    PRIVATE_KEY,
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)


def _literals(item) -> set[str] | None:
    """All texts that one part of an expression can match, or None if they are too many."""
    kind, value = item
    if kind is ops.LITERAL:
        return {chr(value).lower()}
    if kind is ops.SUBPATTERN:
        return _joined(value[3])
    if kind is ops.BRANCH:
        found = [_joined(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if kind is ops.MAX_REPEAT and value[:2] == (0, 1):
        once = _joined(value[2])
        return None if once is None else once | {""}
    return None


def _joined(items) -> set[str] | None:
    texts = {""}
    for item in items:
        found = _literals(item)
        if found is None or len(found) * len(texts) > MOST_LITERALS:
            return None
        texts = {a + b for a in texts for b in found}
    return texts


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; every match holds all trigrams of at least one set.

    An empty list means that nothing is mandatory.
    """
    parts, run = [], {""}
    for item in [*parser.parse(pattern), None]:
        found = _literals(item) if item else None
        if found is not None and len(found) * len(run) <= MOST_LITERALS:
            run = {a + b for a in run for b in found}
            continue
        parts.append(run)
        run = found or {""}
    parts.append(run)
    parts = [p for p in parts if min(map(len, p)) >= 3]
    return sorted({frozenset(t[i:i + 3] for t in texts for i in range(len(t) - 2)) for texts in product(*parts)} - {frozenset()}, key=sorted)


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index of ``docs`` (``key``, ``text``) for the given trigrams: (trigram, key)."""
    lower = docs.select("key", F.lower("text").alias("__lower"))
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("__lower"), t))
    return lower.select("key", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Documents that may match each indexed rule: (key, kinds)."""
    clauses = [(r.kind, i, t, len(c)) for r in rules for i, c in enumerate(trigram_query(r.pattern)) for t in sorted(c)]
    terms = index.sparkSession.createDataFrame(clauses, "kind string, clause int, trigram string, terms int")
    # One row per trigram of a rule: as small as the rules themselves.
    return (
        index.join(F.broadcast(terms), "trigram")
        .groupBy("key", "kind", "clause", "terms").agg(F.countDistinct("trigram").alias("held"))
        .where("held = terms")
        .groupBy("key").agg(F.collect_set("kind").alias("kinds"))
    )


def _matches(text: Column, rule: Rule) -> Column:
    """The text cut at a rule's matches: structs (gap, found, keep), each match after its gap.

    The last gap has no match.  ``keep`` tells whether the rule accepts the match.
    """
    between = F.split(text, rule.pattern, -1)
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    judged = F.zip_with(found, measured, lambda m, g: F.struct(m.alias("found"), (F.length(g) >= rule.least).alias("keep")))
    return F.zip_with(between, judged, lambda gap, m: F.struct(
        gap.alias("gap"), F.coalesce(m["found"], F.lit("")).alias("found"), F.coalesce(m["keep"], F.lit(False)).alias("keep")
    ))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _ends(sizes: Column) -> Column:
    """The running sums of an array of sizes."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("ends"))
    return F.aggregate(sizes, start, lambda state, size: F.struct(
        (state["at"] + size).alias("at"), F.concat(state["ends"], F.array(state["at"] + size)).alias("ends")), lambda state: state["ends"])


def _long_ends(sizes: Column) -> Column:
    """The same for arrays of any length: each step copies its sums so far, so they are taken in two levels."""
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / BLOCK).cast("int")), lambda i: _ends(F.slice(sizes, i * BLOCK + 1, F.lit(BLOCK))))

    def joined(parts: Column) -> Column:
        whole = _ends(F.transform(parts, lambda part: F.element_at(part, -1)))
        return F.flatten(F.zip_with(parts, whole, lambda part, end: F.transform(part, lambda e: e + end - F.element_at(part, -1))))

    return _once(blocks, joined)


def spans(text: Column, rule: Rule, order: int) -> Column:
    """Matches of a rule in a text: structs (start, order, end, kind), in code points."""

    def placed(matches: Column) -> Column:
        ends = _once(F.transform(matches, lambda m: F.length(m["gap"]) + F.length(m["found"])), _long_ends)
        found = F.zip_with(matches, ends, lambda m, end: F.struct(
            (end - F.length(m["found"])).alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"), m["keep"].alias("keep")))
        kept = F.filter(found, lambda s: s["keep"])
        return F.transform(kept, lambda s: F.struct(*[s[c].alias(c) for c in ("start", "order", "end", "kind")]))

    return _once(_matches(text, rule), placed)


def _text_of(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def with_candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``docs`` with ``__kinds``: the rules whose expressions each document must be searched with."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    asked = {r.kind: trigram_query(r.pattern) for r in rules}
    trigrams = sorted({t for query in asked.values() for c in query for t in c})
    index = postings(docs.select(key.alias("key"), whole_text().alias("text")), trigrams)
    always = F.array(*[F.lit(k) for k, query in asked.items() if not query]).cast("array<string>")
    found = candidates(index, rules).select(F.col("key").alias("__key"), F.col("kinds").alias("__found"))
    return (
        docs.withColumn("__key", key).join(found, "__key", "left")
        .withColumn("__kinds", F.concat(F.coalesce("__found", F.array().cast("array<string>")), always))
        .drop("__key", "__found")
    )


def scan_secrets(docs: DataFrame, more: tuple[Rule, ...] = MORE_RULES) -> DataFrame:
    """Find secrets in every document: the base rules and ``more``.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the base rules' spans as
    ``kind:start:end`` by start and rule, joined by commas) and ``spans`` (all rules' spans,
    written alike).  A null text is empty and has no spans.  Rows without an id or with the
    same id are searched each for itself.  Other columns are ignored.
    """
    rules = (*BASE_RULES, *more)
    searched = with_candidates(docs.select("doc_id", "text"), rules)
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    found = searched.select("doc_id", *[
        F.when(F.array_contains("__kinds", r.kind), spans(whole_text(), r, i)).otherwise(none).alias(f"__{r.kind}")
        for i, r in enumerate(rules)
    ])
    return found.select(
        "doc_id",
        *[F.size(f"__{r.kind}").cast("long").alias(f"n_{r.kind}") for r in BASE_RULES],
        F.sha2(_text_of(F.concat(*[f"__{r.kind}" for r in BASE_RULES])), 256).alias("base_sha256"),
        _text_of(F.concat(*[f"__{r.kind}" for r in rules])).alias("spans"),
    )


def redact(text: Column, rule: Rule) -> Column:
    """The text with each match of a rule replaced by its kind in brackets."""
    return F.array_join(F.transform(_matches(text, rule), lambda m: F.concat(
        m["gap"], F.when(m["keep"], F.lit(f"[{rule.kind}]")).otherwise(m["found"])
    )), "")


def redact_secrets(docs: DataFrame, more: tuple[Rule, ...] = MORE_RULES) -> DataFrame:
    """``docs`` with every secret replaced, rule by rule, and ``n_chars`` counted anew where it changed.

    All rows and columns stay; a text without secrets, or null, stays as it is.
    """
    searched, text = with_candidates(docs, (*BASE_RULES, *more)), F.col("__text")
    searched = searched.withColumn("__text", F.col("text"))
    # Other rules could match inside a private key and break it up, so it goes first.
    for rule in sorted((*BASE_RULES, *more), key=lambda r: r != PRIVATE_KEY):
        hit = F.array_contains("__kinds", rule.kind) & F.regexp_like(text, F.lit(rule.pattern))
        searched = searched.withColumn("__text", F.when(hit, redact(text, rule)).otherwise(text))
    changed = ~F.col("__text").eqNullSafe(F.col("text"))
    columns = {"text": F.col("__text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(changed, F.length("__text").cast("long")).otherwise(F.col("n_chars"))
    return searched.select(*[columns.get(c, F.col(c)).alias(c) for c in docs.columns])


def scanned_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the ``documents`` table."""
    return scan_secrets(read_corpus(spark, folder, "documents"))
