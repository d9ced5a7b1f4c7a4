"""Witnesses of the corpus manifest against trees built in plain Python."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from orglink.llm import manifest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, extra string"


def _hash(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, text, lang, source, n_chars) -> str:
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return _hash("-" if v is None else f"{len(v.encode())}:{v}" for v in values)


def _tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each node the siblings on its way up."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, over = [], []
        for start in range(0, len(nodes), 8):
            run = nodes[start:start + 8]
            for i, leaves in enumerate(under[start:start + 8]):
                for leaf in leaves:
                    proofs[leaf] += run[:i] + run[i + 1:]
            above.append(_hash(run))
            over.append(sum(under[start:start + 8], []))
        nodes, under = above, over
    return nodes[0], proofs


def _expected(rows: list[tuple]) -> dict:
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append(row[:5])
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    built = {n: _tree([_leaf(*r) for r in sorted(trees[n], key=lambda r: r[0])]) for n in names}
    root, upper = _tree([built[n][0] for n in names])
    return {
        row[0]: (_leaf(*row), built[n][0], root, _hash(proof + upper[i]))
        for i, n in enumerate(names) for row, proof in zip(sorted(trees[n], key=lambda r: r[0]), built[n][1])
    }


def _rows(count: int) -> list[tuple]:
    """Invented rows; one language holds most of them and some rows hold nulls."""
    rng = random.Random(count)
    texts = ["", None, "no capitals", "With Capitals", "Ünï CÖDE"]
    return [(i * 7, rng.choice(texts), rng.choice(["en"] * 6 + [None, "de", "zz", "É"]), rng.choice([None, "web"]), rng.choice([None, 5]), "x") for i in range(count)]


@pytest.mark.parametrize("count", [1, 2, 9, 80, 1500])
def test_witnesses_equal_those_of_a_tree_in_plain_python(spark, count):
    rows = _rows(count)
    found = manifest.verified_documents(spark.createDataFrame(rows, COLUMNS).repartition(3), manifest.lowered_every_third(), levels=3 if count > 1000 else 1).collect()
    expected = _expected(rows)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in found} == expected
    changed = {r[0] for r in rows if zlib.crc32(str(r[0]).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in r[1] or "")}
    assert {r.doc_id for r in found if not r.verified} == changed
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_untouched_texts_are_verified_also_in_odd_tables(spark, docs, no_docs, unnamed_docs):
    assert manifest.verified_documents(no_docs).count() == 0
    assert all(r.verified for r in manifest.verified_documents(docs).collect())
    odd = unnamed_docs.withColumns({"lang": F.lit(None).cast("string"), "source": F.lit("web"), "n_chars": F.lit(1)})
    found = manifest.verified_documents(odd).collect()
    assert len(found) == 4 and all(r.verified for r in found) and len({r.root for r in found}) == 1


def test_a_witness_fits_its_own_place_only(spark):
    rows = _rows(40)
    table = spark.createDataFrame(rows, COLUMNS).withColumn("leaf", manifest.leaf_digest([F.col("doc_id")]))
    for r in manifest.with_witnesses(table, "lang", ["doc_id"]).collect():
        path = [*manifest.runs_to_root(r.at, r.size), *manifest.runs_to_root(r.tree_at, r.trees)]
        assert manifest.root_from(r.leaf, r.witness.hex(), path) == r.root
        assert manifest.root_from("0" * 64, r.witness.hex(), path) != r.root
