"""Text cleaning, tokens and emoticon labels on hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skymood.functions import text as tx
from skymood.functions.lexicon import ALL_TERMS, NEGATIVE_TERMS, POSITIVE_TERMS
from skymood.operators.corpus import prepare_emoticon_corpus

# Made-up post texts and what each cleaning stage makes of them.
CHAIN = [
    ("@Bob I'm sooooo HAPPY!!! http://t.co/x :)", "USERNAME i'm soo happy!!! URL :)", "im soo happy",
     ["im", "soo", "happy"]),
    ("mail a@b.com", "mail a@b.com", "mail abcom", ["mail", "abcom"]),
    ("not good :(", "not good :(", "not good", ["good"]),
    ("great :D", "great :d", "great d", ["great", "d"]),
    ("@only https://x.y", "USERNAME URL", "", [""]),
    ("café 1000 #Wow", "café 1000 #wow", "caf 1000 wow", ["caf", "1000", "wow"]),
    ("good,bad well-known", "good,bad well-known", "goodbad wellknown", ["goodbad", "wellknown"]),
    ("www.site.com", "ww.site.com", "wwsitecom", ["wwsitecom"]),
    # A letter of another script before '@' makes it part of a word, not a mention.
    ("é@bob x", "é@bob x", "bob x", ["bob", "x"]),
    ("tab\there\r\nnbsp x", "tab\there\r\nnbsp x", "tab here nbspx", ["tab", "nbspx"]),
]


def test_lexicon_sizes():
    assert len(POSITIVE_TERMS) == 40 and len(NEGATIVE_TERMS) == 36
    assert len(set(POSITIVE_TERMS) | set(NEGATIVE_TERMS)) == 76


def test_cleaning_chain(spark):
    df = spark.createDataFrame([(r[0],) for r in CHAIN], "t string")
    out = df.select(tx.reduce_features("t").alias("r"), tx.clean_text("t").alias("c"),
                    tx.model_terms("t").alias("k"), F.expr(tx.clean_text_sql("t")).alias("s")).collect()
    for row, (_, reduced, clean, terms) in zip(out, CHAIN):
        assert (row.r, row.c, row.k) == (reduced, clean, terms)
        assert row.s == row.c


def test_null_text_reads_as_empty(spark):
    df = spark.createDataFrame([(None,)], "t string")
    row = df.select(tx.clean_text("t").alias("c"), tx.model_terms("t").alias("k")).first()
    assert row.c is None and row.k == [""]


def test_cleaning_is_idempotent(spark):
    df = spark.createDataFrame([(r[0],) for r in CHAIN], "t string")
    once = df.select(tx.clean_text("t").alias("c"))
    twice = once.select("c", tx.clean_text("c").alias("cc")).collect()
    assert all(r.c == r.cc for r in twice)


@pytest.mark.parametrize("line,stripped", [
    ("RT nice :)", "nice :)"), ("RTL down :(", "L down :("), (" RT x", "RT x"),
    ("RTRT x", "RT x"), ("rt x ", "rt x"), ("\t\u0001 hi \r\n", "hi"), ("", ""),
])
def test_strip_retweet(spark, line, stripped):
    assert spark.range(1).select(tx.strip_retweet(F.lit(line)).alias("s")).first().s == stripped


def test_flatten(spark):
    df = spark.createDataFrame([("a\r\n\nb,c\rd",), (None,)], "t string")
    rows = df.select(tx.flatten_text("t").alias("a"), tx.flatten_text("t", commas=True).alias("b")).collect()
    assert (rows[0].a, rows[0].b) == ("a b,c d", "a b c d")
    assert rows[1].a is None


def test_emoticon_corpus(spark):
    lines = spark.createDataFrame(
        [("RT nice :)",), ("nice :)",), ("RTL down :(",), ("hm :) :(",), ("plain",), ("ok :d",),
         ("\U0001F60D love",), ("\U0001F494 sad",), ("",), (None,)], "line string")
    got = {(r.raw_text, r.label) for r in prepare_emoticon_corpus(lines).collect()}
    assert got == {("nice :)", 1.0), ("L down :(", 0.0), ("\U0001F60D love", 1.0), ("\U0001F494 sad", 0.0)}


def test_stripping_keeps_emoticons(spark):
    edges = ("RT{}", "RT \n{} \u2028", "\t{}\r\n", " RT{}T")
    lines = spark.createDataFrame([(edge.format(term), term) for term in ALL_TERMS for edge in edges], "line string, term string")
    assert lines.where(~tx.strip_retweet("line").contains(F.col("term"))).count() == 0
    assert not set("".join(ALL_TERMS)) & {"R", "T", *map(chr, range(33))}


def test_emoticon_corpus_strips_each_line_once(spark, capsys):
    capsys.readouterr()
    prepare_emoticon_corpus(spark.createDataFrame([("RT nice :)",)], "line string")).explain()
    assert capsys.readouterr().out.count("^RT") == 1


def test_term_search_matches_substrings(spark):
    texts = ["x :-)", ":D", ":d", "=)", "☺", "☺x", ":-(", "none", "\U0001F600\U0001F622"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", tx.contains_any("t", POSITIVE_TERMS).alias("p"),
                    tx.contains_any("t", NEGATIVE_TERMS).alias("n")).collect()
    for r in got:
        assert r.p == any(term in r.t for term in POSITIVE_TERMS)
        assert r.n == any(term in r.t for term in NEGATIVE_TERMS)


def test_mentions_after_any_letter_stay(spark):
    # Made-up texts; the first letter needs two UTF-16 units.
    texts = ["\U0001d41b@bob", "é@bob", "b@bob", "_@x", "@@x", "hi @bob"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(tx.reduce_features("t").alias("r")).collect()
    assert [r.r for r in rows] == ["\U0001d41b@bob", "é@bob", "b@bob", "_@x", "USERNAMEUSERNAME", "hi USERNAME"]
