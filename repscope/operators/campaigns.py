"""Campaigns: tracked keyword sets, their language, and the posts they match.

A campaign's keywords are split at commas into *alternatives*; each one is
cleaned and tokenised like post text, without empty tokens.  A post matches an
alternative when every one of its tokens occurs among the post's tokens (before
stop-word removal), in any order.  A campaign with no usable alternative
matches every post.

Matching is one join, whatever the number of keywords.  Each alternative is
listed under its longest token, a post looks up its distinct tokens there, and
only alternatives found that way are tested in full.  A post thus costs as much
with ten thousand keywords as with ten.  The keywords are broadcast after a check
of their size, so that posts are not shuffled; larger tables are joined as Spark
sees fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repscope.functions.arrays import explode_list
from repscope.functions.formats import row_key
from repscope.functions.literals import sql_in, sql_string
from repscope.functions.text import keyword_tokens
from repscope.operators.scoring import score_tokens, scorable, with_tokens
from repscope.sources.lexicon import MAX_INLINE_ENTRIES, InlineLexicon, inline_lexicon, resolve_lang

# Keywords of all campaigns together that are sent to every executor, in bytes.
MAX_BROADCAST_BYTES = 64 << 20

# Stands for any post in the list of keywords; tokens never hold a space.
ANY_POST = " "


def keyword_pieces(campaigns: DataFrame) -> DataFrame:
    """``campaign_id, position, keyword``: each comma-separated piece of the
    keywords, untrimmed; empty pieces kept; campaigns with null keywords skipped."""
    return campaigns.where(F.col("keywords").isNotNull()).select(
        "campaign_id", F.posexplode(F.split(F.col("keywords"), ",", -1)).alias("position", "keyword")
    ).withColumn("position", F.col("position").cast("int"))


def alternatives(campaigns: DataFrame) -> DataFrame:
    """``campaign_id, lang, position, keyword, tokens``: each keyword piece
    that keeps at least one token, with its distinct tokens and the campaign's
    resolved language."""
    langs = campaigns.select("campaign_id", resolve_lang(F.col("lang")).alias("lang"))
    pieces = keyword_pieces(campaigns).withColumn("tokens", F.array_distinct(keyword_tokens(F.col("keyword"))))
    return pieces.where(F.size("tokens") > 0).join(langs, "campaign_id")


def write_keyword_files(pieces: DataFrame, path: str) -> None:
    """One text file per campaign (``campaign_id=<id>/``), a keyword per line."""
    (pieces.repartition("campaign_id").sortWithinPartitions("campaign_id", "position")
     .select("campaign_id", F.col("keyword").alias("value"))
     .write.mode("overwrite").partitionBy("campaign_id").text(path))


def campaign_langs(campaigns: DataFrame) -> DataFrame:
    """``campaign_id, lang, match_all``: resolved language, and whether the
    campaign has no usable keyword (so it tracks every post)."""
    usable = alternatives(campaigns).select("campaign_id").distinct().withColumn("_has", F.lit(True))
    return campaigns.select("campaign_id", resolve_lang(F.col("lang")).alias("lang")).join(
        usable, "campaign_id", "left"
    ).select("campaign_id", "lang", F.col("_has").isNull().alias("match_all"))


def keyword_bytes(campaigns: DataFrame) -> int:
    """Size of all ids and keywords together."""
    return campaigns.agg(F.sum(F.octet_length(F.concat_ws(",", "campaign_id", "keywords")))).first()[0] or 0


def keyword_index(campaigns: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Keyword alternatives by the token they are looked up with.

    Columns: ``_token``, ``campaign_id``, ``_clang`` (the campaign's language), ``position``
    and ``_needed`` (all tokens of the alternative).  A campaign without a usable keyword has
    one row under :data:`ANY_POST`, with a null position.
    """
    pieces = F.coalesce(F.split("keywords", ",", -1), F.array().cast("array<string>"))
    alts = F.filter(
        F.transform(pieces, lambda k, i: F.struct(i.alias("position"), F.array_distinct(keyword_tokens(k)).alias("needed"))),
        lambda a: F.size(a["needed"]) > 0,
    )
    rows = campaigns.select("campaign_id", resolve_lang(F.col("lang")).alias("_clang"), F.explode_outer(alts).alias("_alt"))
    longest = F.array_max(F.transform("_alt.needed", lambda t: F.struct(F.length(t).alias("n"), t.alias("token"))))["token"]
    index = rows.select(
        F.coalesce(longest, F.lit(ANY_POST)).alias("_token"), "campaign_id", "_clang",
        F.col("_alt.position").alias("position"), F.col("_alt.needed").alias("_needed"),
    )
    return F.broadcast(index) if keyword_bytes(campaigns) <= max_bytes else index


def with_listed_tokens(posts: DataFrame, index: DataFrame, max_entries: int = MAX_INLINE_ENTRIES) -> DataFrame:
    """Add ``_listed``: those ``tokens`` of each post that some keyword of ``index`` is listed under.

    Matching then makes a row for each of them only, and not for every word of a post.  It takes one
    small job to fetch the list, which pays off for a stream.  Above ``max_entries`` tokens the posts stay as they are.
    """
    rows = index.select("_token").distinct().limit(max_entries + 1).collect()
    if len(rows) > max_entries:
        return posts
    listed = sql_in("t", sorted(r["_token"] for r in rows))
    return posts.withColumn("_listed", F.expr(f"filter(concat(array({sql_string(ANY_POST)}), array_distinct(tokens)), t -> {listed})"))


def match_alternatives(posts: DataFrame, index: DataFrame, by_language: bool, lang_col: str = "lang") -> DataFrame:
    """Pair each post carrying ``tokens`` with every keyword alternative it contains.

    Returns the post columns plus ``campaign_id`` and ``position``; the position is null for
    campaigns that track every post.  With ``by_language`` the post's ``lang_col`` must equal
    the campaign's language.
    """
    looked_up = F.col("_listed") if "_listed" in posts.columns else F.concat(F.array(F.lit(ANY_POST)), F.array_distinct("tokens"))
    rows = explode_list(posts, looked_up, "_found")
    same = F.col("_found") == F.col("_token")
    if by_language:
        same = same & (F.col(lang_col) == F.col("_clang"))
    contained = F.col("position").isNull() | F.forall("_needed", lambda t: F.array_contains("tokens", t))
    return rows.join(index, same).where(contained).drop("_found", "_listed", "_token", "_clang", "_needed")


def match_posts(posts: DataFrame, campaigns: DataFrame, by_language: bool, lang_col: str = "lang",
                index: DataFrame | None = None, dealt_by: Sequence[str] = ()) -> DataFrame:
    """Pair each post carrying ``tokens`` with every campaign it matches.

    Returns the post columns plus ``campaign_id`` (one row per pair).  ``posts`` must have one
    row per ``post_id``.  If they are dealt out by other columns already, ``dealt_by`` names
    these, and the posts stay where they are.
    """
    index = index if index is not None else keyword_index(campaigns)
    found = match_alternatives(posts, index, by_language, lang_col).groupBy(*dealt_by, "post_id", "campaign_id")
    columns = [c for c in posts.columns if c != "_listed"]
    others = [F.first(c).alias(c) for c in columns if c not in ("post_id", *dealt_by)]
    return (found.agg(*others) if others else found.count()).select(*columns, "campaign_id")


def score_campaign_posts(posts: DataFrame, campaigns: DataFrame, lexicon: DataFrame,
                         index: DataFrame | None = None, lex: InlineLexicon | None = None,
                         max_entries: int = MAX_INLINE_ENTRIES) -> DataFrame:
    """Score deduplicated ``posts`` for every campaign they match.

    One row per (campaign, post) whose post language equals the campaign's
    language and whose tokens contain one of its keyword alternatives.  Keeps
    the post columns and adds ``campaign_id``, ``ts`` (the creation time),
    ``row_key``, the word lists, their sizes and ``score``.  Each post is scored
    once, then paired with its campaigns.
    """
    return match_scored_posts(score_tokens(with_tokens(scorable(posts)), lexicon, lex, max_entries=max_entries), campaigns, index)


def match_scored_posts(scored: DataFrame, campaigns: DataFrame, index: DataFrame | None = None, dealt_by: Sequence[str] = ()) -> DataFrame:
    """Pair posts that are scored already with the campaigns they match, as :func:`score_campaign_posts` does."""
    matched = match_posts(scored, campaigns, by_language=True, index=index, dealt_by=dealt_by)
    return matched.withColumn("ts", F.col("created_at")).withColumn("row_key", row_key(F.col("campaign_id"), F.col("ts")))
