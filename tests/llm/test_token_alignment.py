"""Aligned tokens against a plain version that encodes whole texts and compares byte ends."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orglink.llm import token_alignment as ta

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _groups(a: list[tuple[int, bytes]], b: list[tuple[int, bytes]]) -> list[tuple[list[int], list[int]]]:
    groups, i, j = [], 0, 0
    while i < len(a):
        left, right = [i], [j]
        x, y = len(a[i][1]), len(b[j][1])
        while x != y:
            if x < y:
                left.append(left[-1] + 1)
                x += len(a[left[-1]][1])
            else:
                right.append(right[-1] + 1)
                y += len(b[right[-1]][1])
        groups.append(([a[k][0] for k in left], [b[k][0] for k in right]))
        i, j = left[-1] + 1, right[-1] + 1
    return groups


def _expected(rows) -> list[tuple]:
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    decoded = ta.ByteLevelTokens(open(FILES[0], "rb").read()).decoded
    found = []
    for key, text in rows:
        groups = []
        if text:
            left = [(i, decoded[i]) for i in a.encode(f" {text}", add_special_tokens=False).ids]
            right = [(i, bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
            if b"".join(t for _, t in left) == b"".join(t for _, t in right) == f" {text}".encode():
                groups = _groups(left, right)
        found.append((key, groups))
    held = Counter(pair for _, groups in found for pair in {p for g in groups for p in product(*g)})
    most = Counter()
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    out = []
    for key, groups in found:
        links = [p for g in groups for p in product(*g)]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out.append((key, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
                    sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links), sha256(text.encode()).hexdigest() if text else ""))
    return out


def _texts() -> list[str | None]:
    """Invented texts: white space of all kinds, several scripts, marks that vocabularies treat apart."""
    rng = random.Random(8)
    parts = ["plain", "words", "Unbelievable", "naïve", "Ünïcödé", "日本語", "한국어", "🎉🎊", "é", "x▁y", "<|endoftext|>", "<s>", "<0x41>",
             "'s", "it's", "12345", "3.14", "a-b_c", "\x00", "ﬁ", " ", " ", "zzzzqqqq" * 9, "def"]
    spaces = [" "] * 8 + ["  ", "\n", "\t", "\r\n", " \n ", "   ", "　", ""]
    texts = [None, "", " ", "  ", "\n", " lead", "trail ", "two  spaces", "a\n b", "a \nb", "a" * 3000, "ab " * 500]
    return texts + ["".join(rng.choice(parts) + rng.choice(spaces) for _ in range(rng.randint(1, 60))) for _ in range(150)]


@pytest.mark.parametrize("chunk_bytes", [1, 3000, ta.CHUNK_BYTES])
def test_alignment_equals_a_plain_version(spark, chunk_bytes):
    rows = [(i, t) for i, t in enumerate(_texts())]
    rows += [(5, "a repeated id"), (None, "no id at all")]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, words string").repartition(3)
    found = ta.aligned_documents(table, *FILES, chunk_bytes=chunk_bytes).collect()
    assert sorted(map(tuple, found), key=str) == sorted(_expected(rows), key=str)


def test_alignment_of_an_empty_table(spark, no_docs):
    assert ta.aligned_documents(no_docs, *FILES).count() == 0
    nothing = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert sorted(map(tuple, ta.aligned_documents(nothing, *FILES).collect())) == [(i, 0, 0, 0, 0, 0, 0, "") for i in (1, 2)]
