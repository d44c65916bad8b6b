"""Jobs checked against slow Python versions on the small test tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from repscope.plans import campaigns, feed, posts
from tests import brute

FOLDERS = ["sf0.01", "odd"]


def _utc(ts):
    return brute.utc(ts) if isinstance(ts, dt.datetime) else ts


@pytest.mark.parametrize("folder", FOLDERS)
def test_score_posts(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    expected = brute.scored_posts(data_dir)
    got = {r["post_id"]: r for r in posts.score_posts(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for pid, e in expected.items():
        g = got[pid]
        assert (g["positive_words"], g["negative_words"], g["neutral_words"]) == (
            e["positive_words"], e["negative_words"], e["neutral_words"]), pid
        assert g["score"] == e["score"], pid


@pytest.mark.parametrize("folder", FOLDERS)
def test_score_campaigns(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    expected = {(r["campaign_id"], r["post_id"]): r for r in brute.campaign_rows(data_dir)}
    got = {(r["campaign_id"], r["post_id"]): r for r in campaigns.score_campaigns(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for key, e in expected.items():
        g = got[key]
        assert g["row_key"] == e["row_key"]
        assert _utc(g["ts"]) == e["ts"]
        assert g["score"] == e["score"]
        assert g["neutral_words"] == e["neutral_words"]


def test_filter_keywords(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    posts_ = [p for p in brute.latest_posts(data_dir) if p["text"] is not None]
    expected = set()
    for c in brute.table(data_dir, "campaigns"):
        alts = brute.alternatives(c["keywords"])
        for p in posts_:
            if brute.matches(brute.py_tokenize(p["text"]), alts):
                expected.add((c["campaign_id"], p["post_id"]))
    got = {(r[0], r[1]) for r in campaigns.filter_keywords(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_campaign_report(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = brute.campaign_rows(data_dir)
    by = defaultdict(list)
    for r in rows:
        by[r["campaign_id"]].append(r)
    got = {r["campaign_id"]: r for r in campaigns.campaign_report(spark, data_dir).collect()}
    assert set(got) == {c["campaign_id"] for c in brute.table(data_dir, "campaigns")}
    for cid, g in got.items():
        mine = by.get(cid, [])
        assert g["n_posts"] == len(mine)
        pos = Counter(w for r in mine for w in r["positive_words"] if w)
        neg = Counter(w for r in mine for w in r["negative_words"] if w)
        assert [(e["word"], e["count"]) for e in g["top_positive"]] == brute.top5(pos)
        assert [(e["word"], e["count"]) for e in g["top_negative"]] == brute.top5(neg)
        assert g["evaluation"] == brute.round_mean([r["score"] for r in mine])
        dates = sorted(r["ts"].strftime("%Y-%m-%d-%H-%M") for r in mine)
        assert (g["start_date"], g["stop_date"]) == ((dates[0], dates[-1]) if dates else (None, None))


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_posts(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {(r["post_id"], _utc(r["ingested_at"])) for r in posts.late_posts(spark, data_dir).collect()}
    assert got == brute.late_rows(data_dir)


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_parsing(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    lines = brute.table(data_dir, "feed_lines")
    reasons, first = {}, {}
    for ln in sorted(lines, key=lambda r: (brute.utc(r["received_at"]), r["line_id"])):
        reason, msg = brute.feed_reason(ln["payload"])
        if reason:
            reasons[ln["line_id"]] = reason
        elif msg[0] not in first:
            first[msg[0]] = (msg, brute.utc(ln["received_at"]))
    got_q = {r["line_id"]: r["reason"] for r in feed.quarantine_feed(spark, data_dir).collect()}
    assert got_q == reasons
    got = {r["post_id"]: r for r in feed.ingest_feed(spark, data_dir).collect()}
    assert set(got) == set(first)
    for pid, ((_, ts, author, lang, text), received) in first.items():
        g = got[pid]
        assert (_utc(g["created_at"]), g["author_id"], g["lang"], g["text"]) == (ts, author, lang, text)
        assert _utc(g["ingested_at"]) == received
