"""Near duplicates and repeated passages against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from orglink.llm import near_duplicates as nd
from orglink.llm import repeated_passages as rp

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _sets(rows):
    out = {}
    for key, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        out[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    return out


def _components(sets, percent):
    label = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_components_equal_brute_force(docs, rows):
    sets = _sets(rows)
    for percent in (80, 85):
        label = _components(sets, percent)
        found = {r.doc_id: r for r in nd.duplicate_components(docs, percent).collect()}
        assert {k: r.component_id for k, r in found.items()} == label
        assert {k: r.n_shingles for k, r in found.items()} == {k: len(s) for k, s in sets.items()}
        assert all(r.kept == (k == label[k]) for k, r in found.items())


def test_no_copy_of_a_large_group_is_lost(spark):
    """Made-up texts: three families, each of copies that differ in a word."""
    rng, texts = random.Random(5), []
    for size in (150, 60, 40):
        base = [f"w{rng.randrange(10**6)}" for _ in range(200)]
        for _ in range(size):
            copy = list(base)
            copy[rng.randrange(200)] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    found = {r.doc_id: r.component_id for r in nd.duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"), 85).collect()}
    assert found == _components(_sets(rows), 85)
    assert set(found.values()) == {0, 150, 210}


def test_near_duplicates_of_odd_tables(no_docs, unnamed_docs):
    assert nd.duplicate_components(no_docs).count() == 0
    found = nd.duplicate_components(unnamed_docs).collect()
    assert sorted((str(r.doc_id), r.n_shingles) for r in found) == [("4", 1), ("4", 1), ("None", 0), ("None", 1)]
    assert all(r.component_id == r.doc_id and r.kept for r in found)


def test_one_document_of_each_group_stays(docs, rows):
    label = _components(_sets(rows), 80)
    kept = nd.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(label.values())


def test_rows_that_share_an_id_or_have_none_are_kept_by_their_text(spark):
    """Made-up rows: two texts under one id, one of them copied, and copies without an id."""
    base, other = " ".join(f"w{i}" for i in range(90)), "an unrelated text that is found only once"
    rows = [(3, base), (4, f"{base} more"), (4, other), (None, "copied without any id at all"), (None, "copied without any id at all"), (5, None), (5, None)]
    kept = nd.without_near_duplicates(spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, key string"))
    assert kept.columns == ["doc_id", "text", "key"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(*r, "clash") for r in (rows[0], rows[2], rows[3], rows[5], rows[6])], key=str)


def test_repeated_passages_equal_brute_force(docs, rows):
    words = {key: WORD.findall(text or "") for key, text, *_ in rows}
    seen = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    found = {r.doc_id: r for r in rp.remove_repeated_passages(docs).withColumn("digest", F.sha2("text", 256)).collect()}
    assert len(found) == len(rows)
    for key, w in words.items():
        gone = {i + j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(35)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        assert (found[key].n_words, found[key].n_removed) == (len(w), len(gone))
        assert found[key].digest == hashlib.sha256(kept.encode()).hexdigest()


def test_repeated_passages_of_odd_tables(no_docs, unnamed_docs):
    assert rp.remove_repeated_passages(no_docs).count() == 0
    assert sorted(r.text for r in rp.remove_repeated_passages(unnamed_docs).collect()) == ["", "a b c", "a b c", "some text here"]
