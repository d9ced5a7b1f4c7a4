"""Blocked TF-IDF similarity: worked cases and a dense brute-force comparison."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orglink.operators import tfidf
from orglink.plans.matching import build_registry_index, score_texts, similarity_join_load

STOP = {"the", "inc"}


def _registry(spark, rows):
    return spark.createDataFrame(
        [(f"{i:09d}", 1, name, street, zip_, zip_[:2]) for i, (name, street, zip_) in enumerate(rows)],
        "ein string, shard int, name string, street string, zip string, zip_prefix string",
    )


def _scores(spark, registry_rows, queries):
    index = build_registry_index(_registry(spark, registry_rows))
    texts = spark.createDataFrame([("name", b, t) for b, t in queries], "field string, block string, text string")
    got = {(r.block, r.text): (r.match_text, r.similarity) for r in score_texts(texts, index).collect()}
    return {q: got.get(q, (None, 0.0)) for q in queries}


def _tokens(text):
    return [t for t in re.findall(r"[^\W]{2,}", (text or "").lower()) if t not in STOP]


def _brute(corpus, query):
    """Dense scores from the formula: smoothed idf, unit rows, dot product."""
    docs = [Counter(_tokens(d)) for d in corpus]
    n = len(docs)
    vocab = sorted({t for d in docs for t in d})
    idf = {t: math.log((1 + n) / (1 + sum(t in d for d in docs))) + 1 for t in vocab}

    def unit(counts):
        w = {t: c * idf[t] for t, c in counts.items() if t in idf}
        norm = math.sqrt(sum(v * v for v in w.values()))
        return {t: v / norm for t, v in w.items()} if norm else {}

    q = unit(Counter(_tokens(query)))
    best, best_i = 0.0, None
    for i, d in enumerate(docs):
        s = round(sum(q.get(t, 0.0) * v for t, v in unit(d).items()), 9)
        if s > best:
            best, best_i = s, i
    return best_i, best


def test_worked_cases(spark):
    block = [("MERCY HOSPITAL", "1 A ST", "19001"), ("MERCY CLINIC", "2 A ST", "19002"),
             ("GRACE CHURCH", "3 A ST", "19003")]
    cases = {
        ("19", "The Mercy Hospital, Inc."): ("MERCY HOSPITAL", 1.0),
        ("19", "Mercy Hospital Downtown"): ("MERCY HOSPITAL", 1.0),
        ("19", "Church Grace"): ("GRACE CHURCH", 1.0),
        ("19", "Mercy Mercy Hospital"): ("MERCY HOSPITAL", 0.943086),
        ("19", "Mercy Mercy Mercy Hospital"): ("MERCY HOSPITAL", 0.873954),
        ("19", "Hospital"): ("MERCY HOSPITAL", 0.795961),
        ("19", "Mercy"): ("MERCY HOSPITAL", 0.605349),
        ("19", "Zenith"): (None, 0.0),
        ("60", "Mercy Hospital"): (None, 0.0),
    }
    got = _scores(spark, block, list(cases))
    for q, (name, score) in cases.items():
        assert got[q][0] == name, q
        assert got[q][1] == pytest.approx(score, abs=1e-6), q


words = st.sampled_from(["mercy", "grace", "hospital", "clinic", "church", "north", "st", "a", "the", "main"])
texts = st.lists(words, min_size=0, max_size=5).map(" ".join)


@settings(max_examples=15, deadline=None)
@given(corpus=st.lists(texts, min_size=1, max_size=6), query=texts)
def test_matches_dense_brute_force(spark, corpus, query):
    rows = [(t or "x", f"{i} main", "19000") for i, t in enumerate(corpus)]
    got = _scores(spark, rows, [("19", query)])[("19", query)]
    want_i, want = _brute([r[0] for r in rows], query)
    assert got[1] == pytest.approx(want, abs=1e-9)
    if want > 0:
        assert got[0] == rows[want_i][0]


@pytest.mark.parametrize("norm", [0.3, 0.7, 0.95, 2.0])
def test_every_split_of_the_search_finds_the_best(spark, monkeypatch, norm):
    """Wherever the first pass stops, and however terms are shared out, the winners are those of brute force."""
    monkeypatch.setattr(tfidf, "FIRST_NORM", norm)
    monkeypatch.setattr(tfidf, "TERM_ROWS", 20)
    rng = random.Random(norm)
    text = lambda: " ".join(rng.choices(["mercy", "grace", "hospital", "clinic", "church", "north", "main"], [9, 3, 9, 5, 2, 1, 1], k=rng.randint(1, 5)))
    rows = [(text(), f"{i} main", "19000") for i in range(40)]
    queries = sorted({text() for _ in range(60)})
    got = _scores(spark, rows, [("19", q) for q in queries])
    for query in queries:
        want_i, want = _brute([r[0] for r in rows], query)
        assert got["19", query] == (rows[want_i][0] if want else None, pytest.approx(want, abs=1e-9))


def test_a_word_shared_by_all_texts_is_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(tfidf, "TERM_ROWS", 1000)
    postings = lambda name: spark.range(200).selectExpr("'name' as field", "'19' as block", f"id as {name}", "'box' as term")
    joined = tfidf._shared_terms(postings("q"), postings("r"), ["q"])
    per_task = [r["count"] for r in joined.repartition("q").groupBy("q").count().collect()]
    assert per_task == [200] * 200
    # Small as these tables are, Spark would broadcast them and join all partitions into one.
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in plain.items():
        spark.conf.set(name, value)
    try:
        tasks = joined.groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name in plain:
            spark.conf.unset(name)
    assert len(tasks) > 3 and max(r["count"] for r in tasks) < 40_000 / 2


def test_pairs_are_reduced_where_they_are_made(spark):
    """Of all pairs that share a term, only the best of each query leaves the task that joins them."""
    postings = lambda name: spark.range(50).selectExpr("'name' as field", "'19' as block", f"id as {name}", "'box' as term", "1D as weight")
    best = tfidf.nearest(postings("q"), postings("r"), ["q"], ["r"], ["r"])
    assert {(row.q, row.r, row.similarity) for row in best.collect()} == {(q, 0, 1.0) for q in range(50)}
    steps = [line.strip(" :+-*()0123456789") for line in best._jdf.queryExecution().sparkPlan().toString().splitlines()]
    joined = max(i for i, step in enumerate(steps) if "Join" in step and "__share" in step)
    above = [step for step in steps[:joined] if not step.startswith("Project")][-1]
    assert above.startswith("HashAggregate(keys=[field") and "partial_max(rank" in above and "r#" not in above.split("functions")[0]


@settings(max_examples=10, deadline=None)
@given(corpus=st.lists(texts, min_size=1, max_size=8), queries=st.lists(texts, min_size=1, max_size=5))
def test_join_load_counts_the_pairs_the_join_makes(spark, corpus, queries):
    rows = [(t, f"{i % 3} main st", "19000" if i % 2 else "20000") for i, t in enumerate(corpus)]
    index = build_registry_index(_registry(spark, rows))
    qs = [("name", "19" if i % 2 else "20", q) for i, q in enumerate(queries)]
    df = spark.createDataFrame(qs, "field string, block string, text string")
    got = {(r.zip_prefix, r.candidate_rows, r.hottest_term, r.hottest_term_rows)
           for r in similarity_join_load(df, index).collect()}
    # Brute force: per block, every (distinct query text, distinct registry text, shared term).
    want = set()
    for block in ("19", "20"):
        reg = {name for name, _, z in rows if z[:2] == block}
        vocab = {t for name in reg for t in _tokens(name)}
        qtexts = {q for _, b, q in qs if b == block and q is not None}
        per_term = Counter()
        for q in qtexts:
            for t in set(_tokens(q)) & vocab:
                per_term[t] += sum(t in _tokens(name) for name in reg)
        if per_term:
            hot = min(per_term, key=lambda t: (-per_term[t], t))
            want.add((block, sum(per_term.values()), hot, per_term[hot]))
    assert got == want


def test_frequent_terms_cost_the_postings_no_shuffle(spark):
    """Which terms are shared out is broadcast at every size; the postings move once, for the join itself."""
    postings = lambda name: spark.range(50).selectExpr("string(id % 2) as field", "string(id % 3) as block", f"id as {name}", "string(id % 5) as term")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = tfidf._shared_terms(postings("q"), postings("r"), ["q"])._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("BroadcastHashJoin") == 2


def test_a_term_that_only_the_registry_repeats_is_not_copied(spark, monkeypatch):
    """Sharing out a term copies its few postings of the one side, not its many of the other."""
    monkeypatch.setattr(tfidf, "TERM_ROWS", 100)
    postings = lambda name, n: spark.range(n).selectExpr("'name' as field", "'19' as block", f"id as {name}", "'street' as term")
    few, many = postings("q", 5), postings("r", 1000)
    q, r = tfidf._shared_out(few, many, ["q"])
    assert (q.count(), r.count()) == (500, 1000)
    joined = tfidf._shared_terms(few, many, ["q"])
    assert joined.distinct().count() == joined.count() == 5000


def test_only_terms_that_queries_ask_for_leave_the_registry(spark):
    asked = spark.sql("select 'name' as field, '19' as block, 'mercy' as term")
    documents = spark.sql("select 'name' as field, '19' as block, map('mercy', 0.6D, 'hospital', 0.8D) as weights, 1L as nth")
    assert [(r.term, r.weights) for r in tfidf._asked_postings(asked, documents).collect()] == [("mercy", {"mercy": 0.6, "hospital": 0.8})]
