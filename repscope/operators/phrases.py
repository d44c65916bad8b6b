"""Phrases and hyphenated entries of the word lists, found in posts.

A token never holds a blank or a hyphen, so such entries can only be found as several tokens
in a row.  Each position of a post is looked up by its first two tokens and then compared in
full.  The longest phrase that begins at a position counts, and the search goes on after it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repscope.functions.arrays import posexplode_list
from repscope.functions.scoring import score
from repscope.functions.text import keyword_tokens
from repscope.operators.scoring import scorable, score_tokens, with_tokens
from repscope.sources.lexicon import load_lexicon

SIZES = ("n_positive", "n_negative", "n_neutral")


def phrase_entries(lexicon: DataFrame) -> DataFrame:
    """``lang``, ``words`` (two tokens or more) and the lists that hold them.  Entries with the same tokens count as one."""
    entries = load_lexicon(lexicon).withColumn("words", keyword_tokens(F.col("word"))).where(F.size("words") > 1)
    return entries.groupBy("lang", "words").agg(*[F.max(F.col("kind") == kind).alias(f"is_{kind}") for kind in ("stop", "positive", "negative")])


def phrases_in_posts(posts: DataFrame, entries: DataFrame) -> DataFrame:
    """``post_id`` and its ``taken`` phrases in order, for posts with ``lang`` and ``tokens`` that hold one.

    Each phrase has ``start`` (from 0), ``n_tokens`` and the three flags of :func:`phrase_entries`.
    """
    most = entries.agg(F.max(F.size("words"))).first()[0] or 2
    following = F.transform("tokens", lambda _, i: F.slice("tokens", i + 1, most))
    places = posexplode_list(posts.select("post_id", "lang", following.alias("_next")), "_next", "start", "next", "post_id", "lang")
    entries = entries.withColumnRenamed("lang", "_lang")
    same = (F.col("lang") == F.col("_lang")) & (F.get("next", F.lit(0)) == F.col("words")[0]) & (F.get("next", F.lit(1)) == F.col("words")[1])
    found = places.join(entries, same & (F.slice("next", F.lit(1), F.size("words")) == F.col("words")))
    phrase = F.struct("start", (-F.size("words")).alias("order"), F.size("words").alias("n_tokens"), "is_stop", "is_positive", "is_negative")
    by_post = found.groupBy("post_id").agg(F.sort_array(F.collect_list(phrase)).alias("_found"))
    nothing = F.struct(F.lit(0).alias("after"), F.filter("_found", lambda _: F.lit(False)).alias("taken"))

    def take(so_far, p):
        longer = F.struct((p["start"] + p["n_tokens"]).alias("after"), F.concat(so_far["taken"], F.array(p)).alias("taken"))
        return F.when(p["start"] >= so_far["after"], longer).otherwise(so_far)

    return by_post.select("post_id", F.aggregate("_found", nothing, take, lambda done: done["taken"]).alias("taken"))


def score_with_phrases(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score posts as :func:`~repscope.operators.scoring.score_posts` does, with each phrase as one word.

    Returns ``post_id``, ``lang``, ``phrases`` (in order, with repeats), the list sizes and ``score``.
    """
    posts = with_tokens(scorable(posts)).select("post_id", "lang", "tokens")
    posts = posts.join(phrases_in_posts(posts, phrase_entries(lexicon)), "post_id", "left")
    texts = F.transform("taken", lambda p: F.array_join(F.slice("tokens", p["start"] + 1, p["n_tokens"]), " "))
    posts = posts.withColumn("phrases", F.coalesce(texts, F.array().cast("array<string>")))
    single = F.filter("tokens", lambda _, i: ~F.exists("taken", lambda p: (i >= p["start"]) & (i < p["start"] + p["n_tokens"])))
    scored = score_tokens(posts.withColumn("tokens", F.when(F.col("taken").isNull(), F.col("tokens")).otherwise(single)), lexicon)

    def with_phrases(size: str, test: Callable[[Column], Column]) -> Column:
        return F.col(size) + F.coalesce(F.size(F.filter("taken", lambda p: ~p["is_stop"] & test(p))), F.lit(0)).cast("long")

    scored = scored.withColumns({
        "n_positive": with_phrases("n_positive", lambda p: p["is_positive"]),
        "n_negative": with_phrases("n_negative", lambda p: p["is_negative"]),
        "n_neutral": with_phrases("n_neutral", lambda p: ~p["is_positive"] & ~p["is_negative"]),
    })
    return scored.select("post_id", "lang", "phrases", *SIZES, score(*[F.col(name) for name in SIZES]).alias("score"))
