"""Estimates stay within their error bounds against exact answers."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

from repscope.plans import campaigns, posts
from tests import brute


def test_distinct_authors_within_bound(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    exact = defaultdict(set)
    for r in brute.campaign_rows(data_dir):
        exact[(r["campaign_id"], r["ts"].date())].add(r["author_id"])
    got = {(r["campaign_id"], r["day"]): r["authors"] for r in campaigns.approx_distinct_authors(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for key, authors in exact.items():
        assert abs(got[key] - len(authors)) <= max(2, 0.05 * len(authors))


def test_top_positive_words_within_bound(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    counts = defaultdict(Counter)
    for p in brute.scored_posts(data_dir).values():
        counts[p["lang"]].update(p["positive_words"])
    got = defaultdict(list)
    for r in posts.approx_top_words(spark, data_dir).collect():
        got[r["lang"]].append((r["rank"], r["word"], r["n"]))
    for lang, c in counts.items():
        total = sum(c.values())
        rows = sorted(got[lang])
        assert [r[0] for r in rows] == list(range(1, min(10, len(c)) + 1))
        for _, word, n in rows:
            assert abs(n - c[word]) <= 0.01 * total
        tenth = sorted(c.values(), reverse=True)[min(9, len(c) - 1)]
        listed = {w for _, w, _ in rows}
        assert all(w in listed for w, v in c.items() if v > tenth + 0.02 * total)


def test_score_quantiles_within_rank_bound(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    scores = defaultdict(list)
    for r in brute.campaign_rows(data_dir):
        scores[r["campaign_id"]].append(r["score"])
    got = {r["campaign_id"]: r for r in campaigns.approx_score_quantiles(spark, data_dir).collect()}
    assert set(got) == set(scores)
    for cid, values in scores.items():
        values.sort()
        n = len(values)
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")):
            v = got[cid][col]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1
