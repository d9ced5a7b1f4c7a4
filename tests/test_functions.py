"""Hand-sized cases for the column functions."""

from __future__ import annotations

from pyspark.sql import functions as F

from orglink.functions.nulls import MISSING_TOKENS, normalize_null_tokens
from orglink.functions.scores import any_flag, lenient_double, passes
from orglink.functions.text import company_key, entity_key, has_religious_word, is_po_box, tokens, ustrip


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_tokens_become_null_and_nothing_else_changes(spark):
    values = ["00123", "NA", " x ", " NA", "na", None, *MISSING_TOKENS]
    df = spark.createDataFrame([(v, 7) for v in values], "v string, n int")
    once = normalize_null_tokens(df)
    got = [r.v for r in once.collect()]
    assert got[:6] == ["00123", None, " x ", " NA", "na", None]
    assert all(v is None for v in got[6:])
    assert [r.n for r in once.collect()] == [7] * len(values)
    assert sorted(map(str, once.collect())) == sorted(map(str, normalize_null_tokens(once).collect()))


def test_unicode_strip_matches_python(spark):
    values = ["  x ", " y ", "\x1cz\x1f", "\tq\n", "a b", None]
    got = _one(spark, values, ustrip("v"))
    assert got == [None if v is None else v.strip() for v in values]


def test_entity_and_company_keys(spark):
    assert _one(spark, ["Zeta ", None, "ALPHA"], entity_key("v")) == ["zeta", "", "alpha"]
    assert _one(spark, ["ACME ", None, " Acme"], company_key("v")) == ["acme", None, "acme"]


def test_tokens_keep_repeats_and_drop_short_and_stop_words(spark):
    got = _one(spark, ["The Mercy Mercy Hospital, Inc. 5 N Main St", None, "Café_2 ö"], tokens("v"))
    assert got == [["mercy", "mercy", "hospital", "main", "st"], [], ["café_2"]]


def test_po_box_cases(spark):
    yes = ["PO BOX 12", "p.o. box", "POBOX 9", "Post Office Box", "RR 2 BOX 14", "P O 55", "P.O. 55"]
    no = ["PO55", "POBOX9", "BOXWOOD LN", "EXPO 5", "BOX A", None]
    assert _one(spark, yes + no, is_po_box("v")) == [True] * len(yes) + [False] * len(no)


def test_religious_words(spark):
    yes = ["Grace Church", "HOPE MINISTRIES", "CHURCHILL CLINIC"]
    no = ["HOPE MINISTRY", "TEMPLE HEALTH", None]
    assert _one(spark, yes + no, has_religious_word("v")) == [True] * 3 + [False] * 3


def test_score_tests_fail_on_null_and_nan(spark):
    values = [0.95, 0.9499, float("nan"), None, 1.0]
    assert _one(spark, values, passes("v", 0.95, True), "v double") == [True, False, False, False, True]
    assert _one(spark, [0.90, 0.91], passes("v", 0.90, False), "v double") == [False, True]
    assert _one(spark, ["0.5", "junk", "NaN", None], lenient_double("v")) == [0.5, None, None, None]


def test_any_flag_counts_missing_as_zero(spark):
    df = spark.createDataFrame([(1, None), (None, None), (0, 1)], "a int, b int")
    assert [r[0] for r in df.select(any_flag("a", "b")).collect()] == [1, 0, 1]
