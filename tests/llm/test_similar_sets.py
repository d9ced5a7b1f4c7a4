"""The similarity join against brute force over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from orglink.llm import similar_sets as ss
from orglink.llm.sieves import sieve_of, sifted

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _sets(rows):
    out = {}
    for key, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        out[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    return out


def _components(sets, percent):
    """The smallest key that links between any two sets lead to."""
    keys = sorted(sets)
    near = {k: [o for o in keys if sets[k] and sets[o] and 100 * len(sets[k] & sets[o]) >= percent * len(sets[k] | sets[o])] for k in keys}
    label = {}
    for key in keys:
        waiting = [] if key in label else [key]
        while waiting:
            one = waiting.pop()
            if one not in label:
                label[one] = key
                waiting += near[one]
    return label


def _check(spark, rows, percent, **settings):
    found = {r.doc_id: r for r in ss.similar_components(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), percent, **settings).collect()}
    sets = _sets(rows)
    assert {k: r.component_id for k, r in found.items()} == _components(sets, percent)
    assert {k: r.n_shingles for k, r in found.items()} == {k: len(s) for k, s in sets.items()}


@pytest.mark.parametrize("percent", [80, 60])
def test_components_equal_brute_force(spark, rows, percent):
    _check(spark, [r[:2] for r in rows], percent)


@pytest.mark.parametrize("block_rows", [8, ss.BLOCK_ROWS])
def test_every_link_of_large_families_counts(spark, block_rows):
    """Invented families, some tight, some held together by a few links; all share one long phrase."""
    rng, texts = random.Random(5), []
    phrase = [f"p{i}" for i in range(60)]
    for size, changes in ((90, 2), (60, 9), (40, 12)):
        base = [f"w{rng.randrange(10**6)}" for _ in range(200)]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randint(1, changes)):
                copy[rng.randrange(200)] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy + phrase))
    for _ in range(60):
        texts.append(" ".join([f"y{rng.randrange(10**6)}" for _ in range(20)] + phrase))
    rng.shuffle(texts)
    _check(spark, list(enumerate(texts)), 80, block_rows=block_rows)


def test_the_search_finds_just_the_similar_sets():
    rng = np.random.default_rng(1)
    base = np.arange(40, dtype=np.uint64)
    sets = [np.unique(np.where(rng.random(40) < rate, rng.integers(100, 200, 40).astype(np.uint64), base)) for rate in np.linspace(0, 0.5, 60)]
    lists, every = ss.Lists(sets), np.ones(60, dtype=bool)
    for percent in (50, 80, 100):
        for one in sets:
            expected = [i for i, other in enumerate(sets) if 100 * len(np.intersect1d(one, other)) >= percent * len(np.union1d(one, other))]
            assert sorted(lists.similar(one, percent, every)) == expected


def test_texts_under_one_id_and_odd_tables(spark, no_docs):
    assert ss.similar_components(no_docs).count() == 0
    base = " ".join(f"w{i}" for i in range(80))
    rows = [(3, base), (4, f"{base} more"), (4, "quite another text that has nothing in common"), (5, None), (None, base), (None, base), (None, "alone"), (7, "!"), (7, "!")]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, node string")
    found = sorted(map(tuple, ss.similar_components(table).collect()), key=str)
    # A missing id counts as the smallest, so the family of ``base`` has none to show.
    assert found == sorted([(3, 76, None), (4, 77, None), (4, 4, 4), (5, 0, 5), (None, 76, None), (None, 76, None), (None, 1, None), (7, 1, 7), (7, 1, 7)], key=str)


def test_a_sieve_holds_back_what_a_join_would_drop(spark):
    table = spark.range(-5000, 5000).selectExpr("id as key", "xxhash64(id) as node").repartition(3)
    wanted = table.where("key % 10 = 0")
    passed = {r.key for r in table.mapInArrow(sifted(sieve_of(wanted, "node", "key"), "node", "key"), table.schema).collect()}
    assert passed >= {r.key for r in wanted.collect()} and len(passed) < 1100
    assert table.mapInArrow(sifted(sieve_of(wanted.limit(0), "node"), "node"), table.schema).count() == 0


def test_only_texts_with_company_are_gathered(spark):
    """Invented texts: two that are alike, and many that are like no other."""
    base = " ".join(f"w{i}" for i in range(80))
    rows = [base, f"{base} more", *[" ".join(f"t{n}x{i}" for i in range(80)) for n in range(200)]]
    texts = spark.createDataFrame(list(enumerate(rows)), "key long, text string").repartition(3)
    names = "key long, size long, node long, check long"
    members = texts.mapInArrow(ss._name_rows(), names).where("key < 2")
    gathered = texts.mapInArrow(ss._name_rows(sieve_of(members, "node", "key")), f"{names}, text string")
    assert sorted(r.key for r in gathered.collect()) == [0, 1]
