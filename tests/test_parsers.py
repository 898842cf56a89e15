"""Malformed-line handling of the three text formats."""

from __future__ import annotations

from skymood.operators.corpus import prepare_labelled_corpus
from skymood.sources.lines import (
    corpus_line_rejects, geo_line_rejects, parse_geo_lines, parse_labelled_csv, parse_observations)


def _lines(spark, lines):
    return spark.createDataFrame([(i, "training", s) for i, s in enumerate(lines)],
                                 "line_no bigint, source string, line string")


def test_labelled_csv(spark):
    # Made-up labelled lines, several deliberately malformed.
    lines = ['"4","1","d","q","u","fine, thanks"', '"0","1","d","q","u","a ""bad"" day"',
             '"2","1","d","q","u","meh"', '"4","1","","q","u","x"', 'no quotes at all', '"4","1"',
             '"x","1","d","q","u","y"', '"0","1","d","q","u","cut "," here"', '"4","1","d","q","u","end","']
    got = {r.line_no: (r.raw_text, r.label) for r in prepare_labelled_corpus(_lines(spark, lines)).collect()}
    assert got == {0: ("fine, thanks", 1.0), 1: ("a bad day", 0.0), 7: ("cut ", 0.0), 8: ("end", 1.0)}
    assert {r.line_no for r in parse_labelled_csv(_lines(spark, lines)).collect()} == {0, 1, 2, 7, 8}
    reasons = {r.line_no: r.reason for r in corpus_line_rejects(_lines(spark, lines)).collect()}
    assert reasons == {3: "empty_field", 4: "no_separator", 5: "too_few_fields", 6: "bad_sentiment"}


def test_geo_lines(spark):
    # Made-up located lines, several deliberately malformed.
    lines = ["51.5,-0.1,1451152800000,", "x,-0.1,1451152800000,hi", "51.5,-0.1,1451152800000,hi",
             "51.5,-0.1,1451152800000,hi", " 5.15E1 , -0.1 ,1451152800000,a,b", "1,2,3.5,t",
             "1,2", "", "1,2,1e3,t", "NaN,1,2,t", "1,2, 3,t"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = sorted(tuple(r) for r in parse_geo_lines(df).collect())
    assert got == [(51.5, -0.1, 1451152800000, ""), (51.5, -0.1, 1451152800000, "a"),
                   (51.5, -0.1, 1451152800000, "hi")]
    rejects = {r.line: (r.reason, r.n_rows) for r in geo_line_rejects(df).collect()}
    assert rejects == {"x,-0.1,1451152800000,hi": ("bad_lat", 1), "1,2,3.5,t": ("bad_time", 1),
                       "1,2": ("too_few_fields", 1), "": ("too_few_fields", 1),
                       "1,2,1e3,t": ("bad_time", 1), "NaN,1,2,t": ("bad_lat", 1),
                       "1,2, 3,t": ("bad_time", 1)}


def test_observations(spark):
    # Made-up observation strings, several deliberately malformed.
    values = ["0.5,2.9E2,100000,50", "0.5,,100000,50", "0.5,NaN,100000,50", "0.5,290,100000",
              " 0.25 , 280 ,1e5, 40 ", "0.5,290,100000,50,1", None, "0.5,1e999,1,1"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = sorted(tuple(r) for r in parse_observations(df).collect())
    assert got == [(0.25, 280.0, 100000.0, 40.0), (0.5, 290.0, 100000.0, 50.0)]


def test_null_lines_are_rejected(spark):
    lines = spark.createDataFrame([(1, "training", None)], "line_no bigint, source string, line string")
    assert parse_labelled_csv(lines).count() == 0
    assert [r.reason for r in corpus_line_rejects(lines).collect()] == ["no_separator"]
    geo = spark.createDataFrame([(None,)], "line string")
    assert parse_geo_lines(geo).count() == 0
    assert [r.reason for r in geo_line_rejects(geo).collect()] == ["too_few_fields"]
