"""Slow, obviously-correct Python versions of the jobs, for small test tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from repscope.functions.scoring import py_score
from repscope.functions.text import py_tokenize

LANGS = ("en", "fr", "es", "pt")


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def utc(ts: dt.datetime) -> dt.datetime:
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def latest_posts(data_dir: str) -> list[dict]:
    best = {}
    for r in table(data_dir, "posts"):
        def low_null(v):
            return (v is not None, v if v is not None else "")

        key = (utc(r["ingested_at"]), low_null(r["text"]), low_null(r["created_at"] and utc(r["created_at"])),
               low_null(r["author_id"]), low_null(r["lang"]))
        cur = best.get(r["post_id"])
        if cur is None or key > cur[0]:
            best[r["post_id"]] = (key, r)
    return [v[1] for v in best.values()]


def lexicon_sets(data_dir: str) -> dict[tuple[str, str], set[str]]:
    sets = defaultdict(set)
    for r in table(data_dir, "lexicon"):
        sets[(r["lang"], r["kind"])].add(r["word"])
    return sets


def score_text(text: str, lang: str, sets) -> dict:
    tokens = py_tokenize(text)
    kept = [t for t in tokens if t not in sets[(lang, "stop")]]
    pos = [t for t in kept if t in sets[(lang, "positive")]]
    neg = [t for t in kept if t in sets[(lang, "negative")]]
    neu = [t for t in kept if t not in sets[(lang, "positive")] and t not in sets[(lang, "negative")]]
    return {"tokens": tokens, "positive_words": pos, "negative_words": neg, "neutral_words": neu,
            "score": py_score(len(pos), len(neg), len(neu))}


def scored_posts(data_dir: str) -> dict[int, dict]:
    sets = lexicon_sets(data_dir)
    out = {}
    for p in latest_posts(data_dir):
        if p["lang"] in LANGS and p["text"] is not None:
            out[p["post_id"]] = {**p, **score_text(p["text"], p["lang"], sets)}
    return out


def resolved(lang):
    return lang if lang in LANGS else "en"


def alternatives(keywords) -> list[set[str]]:
    if keywords is None:
        return []
    alts = []
    for piece in keywords.split(","):
        toks = {t for t in py_tokenize(piece) if t != ""}
        if toks:
            alts.append(toks)
    return alts


def matches(tokens: list[str], alts: list[set[str]]) -> bool:
    have = set(tokens)
    return not alts or any(a <= have for a in alts)


def key_time(ts: dt.datetime) -> str:
    ts = utc(ts)
    return ts.strftime("%Y%m%d%H%M%S") + "%02d" % (ts.microsecond // 1000)


def campaign_rows(data_dir: str) -> list[dict]:
    posts = scored_posts(data_dir)
    rows = []
    for c in table(data_dir, "campaigns"):
        lang, alts = resolved(c["lang"]), alternatives(c["keywords"])
        for p in posts.values():
            if p["lang"] == lang and matches(p["tokens"], alts):
                rows.append({**p, "campaign_id": c["campaign_id"], "ts": utc(p["created_at"]),
                             "row_key": c["campaign_id"] + key_time(p["created_at"])})
    return rows


def round_mean(values) -> float | None:
    values = [Decimal(repr(v)) if isinstance(v, float) else Decimal(v) for v in values]
    if not values:
        return None
    return float((sum(values) / len(values)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def top5(counter: Counter) -> list[tuple[str, int]]:
    return sorted(counter.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:5]


def late_rows(data_dir: str, delay: int = 30, window: int = 30) -> set[tuple]:
    rows = sorted(table(data_dir, "posts"), key=lambda r: utc(r["ingested_at"]))
    out, seen_max, i = set(), None, 0
    while i < len(rows):
        j = i
        t = utc(rows[i]["ingested_at"])
        while j < len(rows) and utc(rows[j]["ingested_at"]) == t:
            j += 1
        if seen_max is not None:
            mark = seen_max - dt.timedelta(seconds=delay)
            for r in rows[i:j]:
                c = utc(r["created_at"])
                epoch = (c - dt.datetime(1970, 1, 1)).total_seconds()
                end = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=(epoch // window + 1) * window)
                if end <= mark:
                    out.add((r["post_id"], t))
        group_max = max(utc(r["created_at"]) for r in rows[i:j])
        seen_max = group_max if seen_max is None else max(seen_max, group_max)
        i = j
    return out


CREATED_AT = re.compile(r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
                        r"\d{2} \d{2}:\d{2}:\d{2} \+0000 \d{4}$")


def feed_reason(payload: str):
    """The rejection reason of a feed line, or the parsed message when valid."""
    if payload is None or payload.strip() == "":
        return "empty", None
    try:
        msg = json.loads(payload)
    except ValueError:
        return "malformed", None
    if not isinstance(msg, dict):
        return "malformed", None
    if "delete" in msg:
        return "delete", None
    if "limit" in msg:
        return "limit", None

    def is_int(v):
        return isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63

    user = msg.get("user")
    ts = None
    ms = msg.get("timestamp_ms")
    if isinstance(ms, str) and ms.isdigit() and ms.isascii():
        ts = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(ms))
    elif isinstance(msg.get("created_at"), str) and CREATED_AT.match(msg["created_at"]):
        try:
            ts = dt.datetime.strptime(msg["created_at"][4:], "%b %d %H:%M:%S +0000 %Y")
        except ValueError:
            ts = None
    ok = (is_int(msg.get("id")) and isinstance(msg.get("text"), str) and isinstance(user, dict)
          and is_int(user.get("id")) and ts is not None)
    if not ok:
        return "invalid", None
    lang = msg.get("lang") if isinstance(msg.get("lang"), str) else None
    return None, (msg["id"], ts, user["id"], lang, msg["text"])
