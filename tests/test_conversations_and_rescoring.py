"""Conversations and the rescored store against slow Python versions."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from repscope.operators.components import connected_components
from repscope.plans import conversations, rescoring
from tests import brute


def roots(links):
    """Smallest id of each id's component, by union-find."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {x: find(x) for x in list(parent)}


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1400)] + [(2000, 2001), (2001, 2002), (2002, 2000), (3000, 3000), (None, 5), (7000, None), (1399, 299)]
    found = connected_components(spark.createDataFrame(links, "a long, b long").repartition(3)).collect()
    expected = roots([x for x in links if None not in x and x[0] != x[1]])
    assert {r.node: r.root for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_conversation_reputation(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    links = [(r["post_id"], r["reply_to_id"]) for r in brute.table(data_dir, "replies") if r["reply_to_id"] is not None and r["reply_to_id"] != r["post_id"]]
    root, scored = roots(links), brute.scored_posts(data_dir)
    posts = {p["post_id"]: p for p in brute.latest_posts(data_dir)}
    members, matching = defaultdict(list), Counter()
    for i in scored:
        if i in root:
            members[root[i], posts[i]["lang"]].append(i)
    for r in brute.campaign_rows(data_dir):
        if r["post_id"] in root:
            matching[r["campaign_id"], root[r["post_id"]], posts[r["post_id"]]["lang"]] += 1
    expected = set()
    for (campaign, conversation, lang), n in matching.items():
        ids = members[conversation, lang]
        times = [brute.utc(posts[i]["created_at"]) for i in ids]
        expected.add((campaign, conversation, n, len(ids), len({posts[i]["author_id"] for i in ids}), brute.round_mean([scored[i]["score"] for i in ids]), min(times), max(times)))
    found = conversations.conversation_reputation(spark, data_dir).collect()
    assert {(*r[:6], brute.utc(r.started_at), brute.utc(r.ended_at)) for r in found} == expected and len(found) == len(expected) > 0


def test_swapped_lists_negate_scores(spark):
    rows = spark.createDataFrame([("k1", "en", ["a", "a", "b"], ["b", "b"], ["", "c"]), ("k2", "en", [], [], [])], "row_key string, lang string, positive_words array<string>, negative_words array<string>, neutral_words array<string>")
    lexicon = spark.createDataFrame([("en", "positive", "a"), ("en", "negative", "b"), ("en", "negative", "c"), ("en", "stop", ""), ("en", "positive", "a")], "lang string, kind string, word string")
    swapped = lexicon.replace({"positive": "negative", "negative": "positive"}, subset=["kind"])
    found = {r.row_key: r for r in rescoring.rescore(rows, lexicon).collect()}
    assert found["k1"].positive_words == ["a", "a"] and found["k1"].negative_words == ["b", "b", "c"] and found["k1"].neutral_words == []
    assert {r.row_key: -r.score for r in rescoring.rescore(rows, swapped).collect()} == {k: r.score for k, r in found.items()} == {"k1": -100.0, "k2": 0.0}
