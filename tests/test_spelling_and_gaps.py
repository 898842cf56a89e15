"""Spelling corrections and feed gaps on small made-up rows."""

from __future__ import annotations

import datetime as dt

from skymood.operators.feeds import feed_gaps
from skymood.operators.spelling import correct_spelling


def test_one_letter_apart_and_rare_is_a_misspelling(spark):
    terms = [("happy", 500), ("hapy", 5), ("happpy", 6), ("zappy", 50), ("appy", 7), ("hpapy", 2), ("happy2", 1), ("", 900), ("the", 900),
             ("thhe", 3), ("th", 2), ("mood", 100), ("moon", 100), ("moo", 4), ("mooo", 9), ("hippy", 51), ("zapy", 1), (None, 3)]
    got = {r.term: (r.correction, r.n_occurrences, r.correction_occurrences)
           for r in correct_spelling(spark.createDataFrame(terms, "term string, n_occurrences long")).collect()}
    # Swapped letters are two changes; "mood" comes before "moon"; "zapy" leads to "zappy", itself a misspelling of "happy".
    assert got == {"hapy": ("happy", 5, 500), "happpy": ("happy", 6, 500), "appy": ("happy", 7, 500), "zappy": ("happy", 50, 500),
                   "thhe": ("the", 3, 900), "mooo": ("mood", 9, 100), "zapy": ("zappy", 1, 50)}


def test_silent_hours_and_missed_posts(spark):
    at = lambda hour, minute, second=0: dt.datetime(2026, 10, 5, hour, minute, second)
    rows = [(1, 1, at(0, 5)), (1, 1, at(0, 5)), (2, 1, at(0, 5, 59)), (3, 1, at(3, 0)),  # feed 1 is silent for two hours
            (4, 2, at(1, 30)), (4, 2, at(1, 31)), (5, 2, at(0, 5)), (1, 2, at(1, 40)), (None, 2, at(1, 41)), (6, None, at(1, 30)), (7, 1, None)]
    table = spark.createDataFrame(rows, "post_id long, feed int, received_at timestamp")
    got = {(r.feed, r.hour.hour): (r.silent_minutes, r.missed_posts) for r in feed_gaps(table).collect()}
    assert got == {(1, 0): (59, 0), (1, 1): (60, 1), (1, 2): (60, 0), (1, 3): (59, 0),
                   (2, 0): (59, 0), (2, 1): (56, 0), (2, 2): (60, 0), (2, 3): (60, 1)}
    assert feed_gaps(table.limit(0)).count() == 0
