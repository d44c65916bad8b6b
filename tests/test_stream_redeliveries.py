"""Posts that are delivered again with other content: streams end as the batch jobs do."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from repscope.operators.campaigns import keyword_index, match_posts, with_listed_tokens
from repscope.operators.dedup import dedup_posts

T0 = dt.datetime(2024, 1, 1)


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


# Made up for the test: (post, created, arrived, author, language, text), unsorted within a file.
FILES = [
    [(1, _at(1), _at(9), 1, "en", "good phone"), (1, _at(1), _at(5), None, "en", "bad phone"),
     (2, _at(2), _at(6), 2, "en", "good bad phone"), (3, _at(3), _at(6), 3, "en", None)],
    [(1, _at(70), _at(20), 1, "en", "bad bad phone"), (2, _at(2), _at(21), 2, "en", "good"),
     (4, _at(4), _at(22), 4, "fr", "phone"), (3, _at(3), _at(23), 3, "en", "phone good \"quoted\"\n")],
    [(4, _at(4), _at(30), 4, "en", "phone"), (2, _at(2), _at(7), 2, "en", "late bad phone"),
     (3, _at(3), _at(23), 3, "en", "phone good \"quoted\"\n")],
]


def _rows(df, columns=None):
    return sorted(map(repr, df.select(*(columns or df.columns)).collect()))


def test_only_words_that_start_a_keyword_lookup_are_matched(spark):
    campaigns = spark.createDataFrame([("a", "en", "red phone,car", T0), ("b", "en", "car,phone", T0), ("c", "fr", None, T0)],
                                      "campaign_id string, lang string, keywords string, created_at timestamp")
    posts = spark.createDataFrame([(1, "en", ["a", "red", "phone", "red"]), (2, "en", ["car", "phone"]), (3, "fr", ["x"]), (4, "en", [])],
                                  "post_id long, lang string, tokens array<string>")
    index = keyword_index(campaigns)
    listed = with_listed_tokens(posts, index)
    assert {r.post_id: r._listed for r in listed.collect()} == {1: [" ", "phone"], 2: [" ", "car", "phone"], 3: [" "], 4: [" "]}
    assert with_listed_tokens(posts, index, max_entries=2).columns == posts.columns
    for by_language in (True, False):
        assert _rows(match_posts(listed, campaigns, by_language)) == _rows(match_posts(posts, campaigns, by_language))
