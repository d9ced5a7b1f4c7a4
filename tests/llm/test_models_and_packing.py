"""Classifiers on held-out made-up texts, decontamination, packing and the pipeline."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from orglink.llm import contamination, languages, packing, quality
from orglink.llm.words import run_hashes, split_words, text_slices


def _text(rng: random.Random, letters: str, words: int) -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(words))


def test_languages_of_held_out_texts(spark, no_docs):
    rng = random.Random(1)
    kinds = {"aa": "aeioulmnr", "bb": "aeiktpszw", "cc": "äöüthgren"}
    rows = [(i, _text(rng, kinds[lang], rng.randint(5, 200)), lang) for i in range(600) for lang in [rng.choice(list(kinds))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = languages.learn_languages(docs.where("doc_id < 450"))
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, "123 !?")], "doc_id long, text string")
    found = {r.doc_id: r for r in languages.predict_languages(docs.select("doc_id", "text").unionByName(odd), net).collect()}
    right = [found[i].lang_pred == lang for i, _, lang in rows if i >= 450]
    assert np.mean(right) > 0.95
    assert all((found[i].lang_pred, found[i].score) == ("und", 0) for i in (1000, 1001, 1002))
    assert languages.learn_languages(no_docs) is None
    assert languages.predict_languages(no_docs, None).count() == 0


def test_quality_is_learned_without_bad_examples(spark, docs, no_docs):
    rng = random.Random(2)
    rows = []
    for i in range(1200):
        text = _text(rng, "abcdefghilmnorstu", rng.randint(5, 200))
        good = rng.random() < 0.7
        rows.append((i, text if good else rng.choice([text.upper() + "!!", text.replace(" ", "### "), f"{text.split()[0]} " * 50]), int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    known = table.where("doc_id < 800")
    net = quality.learn_quality(known.select("doc_id", "text"), known.select("doc_id", "quality"))
    found = {r.doc_id: r.score for r in quality.score_quality(table, net).collect()}
    assert np.mean([(found[i] >= quality.GOOD_SCORE) == good for i, _, good in rows[800:]]) > 0.95
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, net).collect())
    assert quality.learn_quality(no_docs, known) is None
    # Labels of good texts alone serve as well.
    net = quality.learn_quality(known.select("doc_id", "text"), known.where("quality = 1").select("doc_id", "quality"))
    found = {r.doc_id: r.score for r in quality.score_quality(table, net).collect()}
    assert np.mean([(found[i] >= quality.GOOD_SCORE) == good for i, _, good in rows[800:]]) > 0.95


def test_benchmark_items_are_found_also_when_paraphrased(spark, rows):
    rng = random.Random(4)
    items = [(i, _text(rng, "abcdefghilmnorstu", rng.randint(12, 60))) for i in range(30)] + [(99, None), (98, "?!"), (None, "an item without any id is looked for like all others are")]
    pad = lambda: _text(rng, "abcdefghilmnorstu", 90)
    texts = [(i, f"{pad()}\n{items[i][1]}. {pad()}") for i in range(20)]
    swapped = items[25][1].split()
    swapped[3], swapped[7] = "another", "thing"
    texts += [(50, f"{pad()} {' '.join(swapped).upper()} {pad()}"), (51, f"{pad()} {' '.join(items[26][1].split()[:5])} {pad()}"), (52, f"{pad()} {items[32][1]} {pad()}")]
    docs = spark.createDataFrame(texts + [(1000 + r[0], r[1]) for r in rows], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.contaminated_documents(docs, benchmark).collect()}
    assert found == {(i, i) for i in range(20)} | {(50, 25), (52, None)}
    left = contamination.without_contaminated(docs, benchmark)
    assert left.count() == docs.count() - 22 and left.columns == docs.columns
    assert contamination.contaminated_documents(docs, benchmark.limit(0)).count() == 0
    assert contamination.contaminated_documents(docs.limit(0), benchmark).count() == 0


def test_short_items_are_found_whatever_stands_around_them(spark):
    """Made-up texts of words that occur once; every text also has the item's words, but all except one backwards."""
    rng = random.Random(4)
    item = "what is the name of the first king".split()
    texts = []
    for i in range(200):
        words = [f"w{rng.randrange(10**9)}" for _ in range(100)]
        texts.append(" ".join(words[:50] + (item if i == 17 else item[::-1]) + words[50:]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in contamination.contaminated_documents(docs, benchmark).collect()] == [(17, 1)]


def test_packing_places_every_byte_once(docs, rows, no_docs, unnamed_docs):
    lengths = (64, 256, 1024)
    placed = packing.pack_documents(docs, lengths).collect()
    sizes = {key: len((text or "").encode()) + 1 for key, text, *_ in rows}
    covered, bins = {}, {}
    for r in placed:
        covered.setdefault(r.doc_id, []).append((r.piece_start, r.piece_size))
        bins.setdefault((r.bin, r.bin_length), []).append((r.bin_start, r.piece_size))
    for key, size in sizes.items():
        end = 0
        for start, length in sorted(covered[key]):
            assert start == end
            end += length
        assert end == size
    for (_, length), pieces in bins.items():
        end = 0
        for start, size in sorted(pieces):
            assert start == end
            end += size
        assert length == min(n for n in lengths if n >= end)
    assert packing.pack_documents(no_docs).count() == 0
    assert packing.pack_documents(unnamed_docs).count() == 4


def test_best_fit_fills_bins():
    sizes = np.random.default_rng(5).integers(1, 1025, 3000)
    bins, _, length = packing.pack(sizes, (256, 512, 1024))
    opened = dict(zip(bins.tolist(), length.tolist()))
    assert sizes.sum() > 0.97 * sum(opened.values())


def test_word_hashes_depend_on_words_alone():
    import pyarrow as pa

    (_, data, offsets), = text_slices(pa.array(["a  bc\nd", None, "a bc d", "ab cd"]))
    words = split_words(data, offsets)
    assert words.first.tolist() == [0, 3, 3, 6, 8]
    assert words.hashes[:3].tolist() == words.hashes[3:6].tolist()
    assert run_hashes(words.hashes, 3)[0] == run_hashes(words.hashes, 3)[3]
    assert words.runs_inside(3).tolist() == [True, False, False, True, False, False]


def test_pipeline_runs_over_a_folder(spark, data_dir):
    kept = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").count()
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert len(names) == 5
    result = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert 0.5 * kept < result.select("doc_id").distinct().count() <= kept
