"""Per-campaign, per-window and lexicon analytics against slow Python versions."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from repscope.functions.scoring import py_score
from repscope.plans import campaigns, lexicons, posts
from tests import brute

EPOCH = dt.datetime(1970, 1, 1)


def _utc(ts):
    return brute.utc(ts) if isinstance(ts, dt.datetime) else ts


def _window_start(ts: dt.datetime, seconds: int) -> dt.datetime:
    us = (ts - EPOCH) // dt.timedelta(microseconds=1)
    return EPOCH + dt.timedelta(microseconds=us - us % (seconds * 1_000_000))


@pytest.fixture(scope="module")
def case(data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    return data_dir, brute.campaign_rows(data_dir)


def test_window_counts_and_timeline(spark, case):
    data_dir, rows = case
    groups = defaultdict(list)
    for r in rows:
        groups[(r["campaign_id"], _window_start(r["ts"], 30))].append(r["score"])
    got = {(r["campaign_id"], _utc(r["window_start"])): r for r in campaigns.sentiment_timeline(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for key, scores in groups.items():
        g = got[key]
        assert g["n_posts"] == len(scores)
        assert g["evaluation"] == brute.round_mean(scores)
        assert (g["n_positive"], g["n_negative"]) == (sum(s > 0 for s in scores), sum(s < 0 for s in scores))
    counts = {(r["campaign_id"], _utc(r["window_start"])): (r["n_posts"], _utc(r["window_end"]))
              for r in campaigns.window_counts(spark, data_dir).collect()}
    assert counts == {k: (len(v), k[1] + dt.timedelta(seconds=30)) for k, v in groups.items()}


def test_window_preview_and_lines(spark, case):
    data_dir, rows = case
    groups = defaultdict(list)
    for r in rows:
        groups[(r["campaign_id"], _window_start(r["ts"], 30))].append(r)
    expected_lines = {}
    expected_preview = {}
    for key, items in groups.items():
        first = sorted(items, key=lambda r: (r["ts"], r["post_id"]))[:5]
        end = (key[1] + dt.timedelta(seconds=30)).strftime("%Y-%m-%d-%H:%M:%S")
        expected_lines[key] = "".join(f"{r['text'].lower()}-{end}/////" for r in first)
        for i, r in enumerate(first, 1):
            expected_preview[(key[0], key[1], i)] = (r["post_id"], r["text"].lower())
    got = {(r["campaign_id"], _utc(r["window_start"]), r["position"]): (r["post_id"], r["preview_text"])
           for r in campaigns.window_preview(spark, data_dir).collect()}
    assert got == expected_preview
    lines = {(r["campaign_id"], _utc(r["window_start"])): r["line"]
             for r in campaigns.preview_line(spark, data_dir).collect()}
    assert lines == expected_lines


def test_daily_reputation_trend_branches_extremes(spark, case):
    data_dir, rows = case
    days = defaultdict(list)
    for r in rows:
        days[(r["campaign_id"], r["ts"].date())].append(r["score"])
    got = {(r["campaign_id"], r["day"]): r for r in campaigns.report_by_day(spark, data_dir).collect()}
    assert set(got) == set(days)
    for key, scores in days.items():
        g = got[key]
        assert (g["n_posts"], g["n_positive"], g["n_negative"], g["n_zero"]) == (
            len(scores), sum(s > 0 for s in scores), sum(s < 0 for s in scores), sum(s == 0 for s in scores))
        assert g["evaluation"] == brute.round_mean(scores)
    trend = {(r["campaign_id"], r["day"]): r for r in campaigns.reputation_trend(spark, data_dir).collect()}
    by_campaign = defaultdict(list)
    for (cid, day) in sorted(days):
        by_campaign[cid].append(day)
    for cid, ds in by_campaign.items():
        prev = None
        for day in ds:
            t = trend[(cid, day)]
            ev = brute.round_mean(days[(cid, day)])
            assert t["previous_evaluation"] == prev
            assert t["change"] == (None if prev is None else float(Decimal(repr(ev)) - Decimal(repr(prev))))
            prev = ev
    branches = Counter()
    for r in rows:
        p, n, z = len(r["positive_words"]), len(r["negative_words"]), len(r["neutral_words"])
        name = ("tie" if p == n else ("pos_half" if p == z else "pos_full" if z == 0 else "pos_ratio") if p > n
                else ("neg_half" if n == z else "neg_full" if z == 0 else "neg_ratio"))
        assert py_score(p, n, z) == r["score"]
        branches[(r["campaign_id"], name)] += 1
    got_b = {(r["campaign_id"], r["branch"]): r["n_posts"] for r in campaigns.score_branch_counts(spark, data_dir).collect()}
    assert got_b == dict(branches)
    by = defaultdict(list)
    for r in rows:
        by[r["campaign_id"]].append((r["score"], r["post_id"]))
    expected = {}
    for cid, items in by.items():
        best = sorted(items, key=lambda x: (-x[0], x[1]))[:10]
        worst = sorted(items, key=lambda x: (x[0], x[1]))[:10]
        for side, lst in (("best", best), ("worst", worst)):
            for i, (s, pid) in enumerate(lst, 1):
                expected[(cid, side, i)] = (pid, s)
    got_e = {(r["campaign_id"], r["side"], r["rank"]): (r["post_id"], r["score"])
             for r in campaigns.extreme_posts(spark, data_dir).collect()}
    assert got_e == expected


def test_overlap_and_keyword_counts(spark, case):
    data_dir, rows = case
    per_post = defaultdict(set)
    for r in rows:
        per_post[r["post_id"]].add(r["campaign_id"])
    pairs = Counter()
    for ids in per_post.values():
        ids = sorted(ids, key=lambda s: s.encode())
        for i, a in enumerate(ids):
            for b in ids[i + 1:]:
                pairs[(a, b)] += 1
    got = {(r["campaign_a"], r["campaign_b"]): r["shared_posts"] for r in campaigns.campaign_overlap(spark, data_dir).collect()}
    assert got == dict(pairs)
    scored = [p for p in brute.latest_posts(data_dir) if p["text"] is not None]
    expected = {}
    for c in brute.table(data_dir, "campaigns"):
        if c["keywords"] is None:
            continue
        lang = brute.resolved(c["lang"])
        for pos, piece in enumerate(c["keywords"].split(",")):
            toks = {t for t in brute.py_tokenize(piece) if t}
            if toks:
                n = sum(1 for p in scored if p["lang"] == lang and toks <= set(brute.py_tokenize(p["text"])))
                expected[(c["campaign_id"], pos)] = (piece, n)
    got_k = {(r["campaign_id"], r["position"]): (r["keyword"], r["n_posts"])
             for r in campaigns.keyword_match_counts(spark, data_dir).collect()}
    assert got_k == expected


def test_lexicon_coverage_unmatched_histogram(spark, case):
    data_dir, _ = case
    scored = brute.scored_posts(data_dir)
    sets = brute.lexicon_sets(data_dir)
    per_lang = defaultdict(lambda: [0, 0, 0, 0, 0])
    neutral = defaultdict(Counter)
    buckets = Counter()
    for p in scored.values():
        kept = [t for t in p["tokens"] if t not in sets[(p["lang"], "stop")]]
        agg = per_lang[p["lang"]]
        agg[0] += 1
        agg[1] += len(kept)
        agg[2] += len(p["positive_words"])
        agg[3] += len(p["negative_words"])
        agg[4] += len(p["neutral_words"])
        neutral[p["lang"]].update(w for w in p["neutral_words"] if w)
        buckets[(p["lang"], float(math.floor(Decimal(repr(p["score"])) / 10) * 10))] += 1
    got = {r["lang"]: r for r in posts.lexicon_coverage(spark, data_dir).collect()}
    for lang, (n, kept, pos, neg, neu) in per_lang.items():
        g = got[lang]
        assert (g["n_posts"], g["n_kept"], g["n_positive"], g["n_negative"], g["n_neutral"]) == (n, kept, pos, neg, neu)
        assert g["coverage"] == pytest.approx((kept - neu) / kept)
    top = {(r["lang"], r["rank"]): (r["word"], r["n"]) for r in posts.unmatched_frequent_words(spark, data_dir).collect()}
    for lang, counter in neutral.items():
        ranked = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
        assert [top[(lang, i)] for i in range(1, len(ranked) + 1)] == ranked
    hist = {(r["lang"], r["bucket"]): r["n_posts"] for r in posts.score_histogram(spark, data_dir).collect()}
    assert hist == dict(buckets)


def test_lexicon_audit(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    raw = brute.table(data_dir, "lexicon")
    sets = brute.lexicon_sets(data_dir)
    entries = Counter((r["lang"], r["kind"]) for r in raw)
    got = {(r["lang"], r["kind"]): r for r in lexicons.lexicon_audit(spark, data_dir).collect()}
    assert set(got) == set(entries)
    for (lang, kind), n in entries.items():
        words = sets[(lang, kind)]
        g = got[(lang, kind)]
        assert g["entries"] == n and g["distinct_entries"] == len(words)

        def unmatchable(w):
            toks = brute.py_tokenize(w) if w else [""]
            return w != "" and toks != [w]

        assert g["unmatchable"] == sum(unmatchable(w) for w in words)
        polar = kind in ("positive", "negative")
        assert g["also_stop"] == (sum(w in sets[(lang, "stop")] for w in words) if polar else 0)
        both = sets[(lang, "positive")] & sets[(lang, "negative")]
        assert g["in_both"] == (sum(w in both for w in words) if polar else 0)


def test_author_reputation(spark, case):
    data_dir, _ = case
    per_author = defaultdict(list)
    for p in brute.scored_posts(data_dir).values():
        per_author[p["author_id"]].append(p)
    got = {r["author_id"]: r for r in posts.author_reputation(spark, data_dir).collect()}
    assert set(got) == set(per_author)
    for author, items in per_author.items():
        g = got[author]
        scores = [p["score"] for p in items]
        assert (g["n_posts"], g["n_positive"], g["n_negative"]) == (
            len(items), sum(s > 0 for s in scores), sum(s < 0 for s in scores))
        assert g["evaluation"] == brute.round_mean(scores)
        times = sorted(brute.utc(p["created_at"]) for p in items)
        assert (g["start_date"], g["stop_date"]) == (
            times[0].strftime("%Y-%m-%d-%H-%M"), times[-1].strftime("%Y-%m-%d-%H-%M"))


def test_campaign_keyword_report(spark, case):
    data_dir, _ = case
    scored = brute.scored_posts(data_dir)
    expected = {}
    for c in brute.table(data_dir, "campaigns"):
        if c["keywords"] is None:
            continue
        lang = brute.resolved(c["lang"])
        for pos, piece in enumerate(c["keywords"].split(",")):
            toks = {t for t in brute.py_tokenize(piece) if t}
            if not toks:
                continue
            hit = [p for p in scored.values() if p["lang"] == lang and toks <= set(p["tokens"])]
            pos_c = Counter(w for p in hit for w in p["positive_words"] if w)
            expected[(c["campaign_id"], pos)] = (piece, len(hit), brute.top5(pos_c),
                                                 brute.round_mean([p["score"] for p in hit]))
    got = {(r["campaign_id"], r["position"]): (r["keyword"], r["n_posts"],
                                               [(e["word"], e["count"]) for e in r["top_positive"]], r["evaluation"])
           for r in campaigns.campaign_keyword_report(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_text_tables(spark, data_root, folder):
    from repscope.functions.text import py_clean_text

    data_dir = os.path.join(data_root, folder)
    latest = [p for p in brute.latest_posts(data_dir) if p["text"] is not None]
    clean = {r["post_id"]: r["clean_text"] for r in posts.clean_text(spark, data_dir).collect()}
    assert clean == {p["post_id"]: py_clean_text(p["text"]) for p in latest}
    tokens = defaultdict(dict)
    for r in posts.tokenize_posts(spark, data_dir).collect():
        tokens[r["post_id"]][r["position"]] = r["token"]
    expected = {p["post_id"]: dict(enumerate(brute.py_tokenize(p["text"]))) for p in latest}
    assert {k: v for k, v in expected.items() if v} == dict(tokens)


def test_word_polarity_table(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    sets = brute.lexicon_sets(data_dir)
    expected = {}
    for pid, p in brute.scored_posts(data_dir).items():
        for i, t in enumerate(p["tokens"]):
            if t not in sets[(p["lang"], "stop")]:
                expected[(pid, i)] = (p["lang"], t, t in sets[(p["lang"], "positive")], t in sets[(p["lang"], "negative")])
    got = {(r["post_id"], r["position"]): (r["lang"], r["token"], r["is_positive"], r["is_negative"])
           for r in posts.word_polarity_table(spark, data_dir).collect()}
    assert got == expected


def test_campaign_lang_mix(spark, case):
    data_dir, _ = case
    latest = [p for p in brute.latest_posts(data_dir) if p["text"] is not None]
    expected = {}
    for c in brute.table(data_dir, "campaigns"):
        alts = brute.alternatives(c["keywords"])
        langs = Counter(p["lang"] for p in latest if brute.matches(brute.py_tokenize(p["text"]), alts))
        for lang, n in langs.items():
            expected[(c["campaign_id"], lang)] = (n, lang == brute.resolved(c["lang"]))
    got = {(r["campaign_id"], r["lang"]): (r["n_posts"], r["kept"]) for r in campaigns.campaign_lang_mix(spark, data_dir).collect()}
    assert got == expected
