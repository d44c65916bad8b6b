"""Scoring posts against word lists.

Two forms that give identical results:

* **Array form** (default).  The distinct lexicon entries are fetched once,
  bounded by :data:`~repscope.sources.lexicon.MAX_INLINE_ENTRIES`, and inlined as
  hashed ``IN`` sets inside array filters.  Each post is scored within its own
  row: no shuffle, no state, so the same code serves batch jobs and streams.
* **Join form**, for lexicons too large to inline.  Tokens are exploded with
  their positions, joined to the lexicon on ``(lang, word)`` (Spark picks a
  broadcast or a shuffled join from the measured size) and regrouped by post in
  position order.

Stop words are removed first, so a word in the stop list never counts.  A word
in both polarity lists counts in both.  Repeats count every time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repscope.functions.arrays import posexplode_list
from repscope.functions.literals import sql_ident, sql_in, sql_string
from repscope.functions.scoring import branch, score
from repscope.functions.text import with_tokens as add_tokens
from repscope.sources.lexicon import LEXICON_LANGS, MAX_INLINE_ENTRIES, InlineLexicon, inline_lexicon, word_flags

SCORE_COLUMNS = (
    "positive_words", "negative_words", "neutral_words", "n_positive", "n_negative", "n_neutral", "score",
)


def empty_words():
    """An empty ``array<string>`` literal."""
    return F.array().cast("array<string>")


def scorable(posts: DataFrame) -> DataFrame:
    """Posts that can be scored: a lexicon language tag and non-null text."""
    return posts.where(F.col("lang").isin(*LEXICON_LANGS) & F.col("text").isNotNull())


def with_tokens(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the ordered ``tokens`` list of each post."""
    return add_tokens(posts, text_col, "tokens")


def _per_lang_sql(lang_col: str, build) -> str:
    """SQL ``CASE`` choosing ``build(l)`` for the row's language ``l``."""
    lang = sql_ident(lang_col)
    branches = " ".join(f"WHEN {lang} = {sql_string(code)} THEN {build(code)}" for code in LEXICON_LANGS)
    return f"CASE {branches} END"


def classify_arrays(df: DataFrame, lex: InlineLexicon, lang_col: str = "lang") -> DataFrame:
    """Array form: add the three word lists from ``tokens`` with inlined sets.

    Each list is one array ``filter`` whose predicate is a hashed ``IN`` set of
    the post's language; stop words are removed first, once, into ``_kept``.
    """
    def keep(source: str, predicate) -> str:
        return _per_lang_sql(lang_col, lambda code: f"filter({source}, w -> {predicate(code)})")

    def member(code: str, kind: str) -> str:
        return sql_in("w", lex.words(code, kind))

    kept = keep("tokens", lambda code: f"NOT {member(code, 'stop')}")
    df = df.withColumn("_kept", F.expr(kept))
    pos = keep("_kept", lambda code: member(code, "positive"))
    neg = keep("_kept", lambda code: member(code, "negative"))
    neu = keep("_kept", lambda code: f"NOT {member(code, 'positive')} AND NOT {member(code, 'negative')}")
    return (
        df.withColumn("positive_words", F.expr(pos))
        .withColumn("negative_words", F.expr(neg))
        .withColumn("neutral_words", F.expr(neu))
        .withColumn("n_kept", F.size("_kept").cast("long"))
        .drop("_kept")
    )


def word_rows(df: DataFrame, lexicon: DataFrame, lex: InlineLexicon | None = None,
              lang_col: str = "lang") -> DataFrame:
    """One row per token: ``post_id, position, lang, token`` plus ``is_stop``,
    ``is_positive`` and ``is_negative`` flags for the post's language.

    With an inlined lexicon the flags are hashed ``IN`` tests on each exploded
    row; otherwise the rows are joined to the lexicon on ``(lang, word)``.
    """
    exploded = posexplode_list(
        df.select("post_id", F.col(lang_col).alias("lang"), "tokens"), "tokens", "position", "token", "post_id", "lang"
    )
    if lex is not None:
        flags = {
            f"is_{kind}": F.coalesce(
                F.expr(_per_lang_sql("lang", lambda code, k=kind: sql_in("token", lex.words(code, k)))), F.lit(False)
            )
            for kind in ("stop", "positive", "negative")
        }
        return exploded.select("*", *[v.alias(k) for k, v in flags.items()])
    flags_df = word_flags(lexicon).withColumnRenamed("lang", "_lex_lang")
    joined = exploded.join(
        flags_df,
        (exploded["lang"] == flags_df["_lex_lang"]) & (exploded["token"] == flags_df["word"]),
        "left",
    )
    return joined.select(
        "post_id", "position", "lang", "token",
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("is_stop", "is_positive", "is_negative")],
    )


def classify_joined(df: DataFrame, lexicon: DataFrame, lang_col: str = "lang") -> DataFrame:
    """Join form: add the three word lists by exploding, joining and regrouping."""
    words = word_rows(df, lexicon, None, lang_col).where(~F.col("is_stop"))
    item = F.struct("position", "token", "is_positive", "is_negative")
    lists = words.groupBy("post_id").agg(F.sort_array(F.collect_list(item)).alias("_items"))
    lists = lists.withColumn("n_kept", F.size("_items").cast("long"))
    items = F.col("_items")
    lists = lists.select(
        F.col("post_id").alias("_pid"), "n_kept",
        F.transform(F.filter(items, lambda i: i["is_positive"]), lambda i: i["token"]).alias("positive_words"),
        F.transform(F.filter(items, lambda i: i["is_negative"]), lambda i: i["token"]).alias("negative_words"),
        F.transform(F.filter(items, lambda i: ~i["is_positive"] & ~i["is_negative"]), lambda i: i["token"]).alias(
            "neutral_words"
        ),
    )
    out = df.join(lists, df["post_id"] == lists["_pid"], "left").drop("_pid")
    for c in ("positive_words", "negative_words", "neutral_words"):
        out = out.withColumn(c, F.coalesce(F.col(c), empty_words()))
    return out.withColumn("n_kept", F.coalesce(F.col("n_kept"), F.lit(0).cast("long")))


def add_score(df: DataFrame) -> DataFrame:
    """Add list sizes and the score from the three word lists."""
    p, n, z = F.size("positive_words"), F.size("negative_words"), F.size("neutral_words")
    return (
        df.withColumn("n_positive", p.cast("long"))
        .withColumn("n_negative", n.cast("long"))
        .withColumn("n_neutral", z.cast("long"))
        .withColumn("score", score(F.col("n_positive"), F.col("n_negative"), F.col("n_neutral")))
    )


def score_branch(df: DataFrame) -> Column:
    return branch(F.size("positive_words"), F.size("negative_words"), F.size("neutral_words"))


def score_tokens(df: DataFrame, lexicon: DataFrame, lex: InlineLexicon | None = None,
                 method: str = "auto", lang_col: str = "lang", max_entries: int = MAX_INLINE_ENTRIES) -> DataFrame:
    """Score rows that already carry ``tokens`` and a lexicon language."""
    if method not in ("auto", "array", "join"):
        raise ValueError(f"unknown scoring method {method!r}")
    if method != "join" and lex is None:
        lex = inline_lexicon(lexicon, max_entries)
    if method == "array" and lex is None:
        raise ValueError("lexicon too large to inline; use method='join'")
    if method == "join" or lex is None:
        classified = classify_joined(df, lexicon, lang_col)
    else:
        classified = classify_arrays(df, lex, lang_col)
    return add_score(classified)


def score_posts(posts: DataFrame, lexicon: DataFrame, method: str = "auto",
                lex: InlineLexicon | None = None) -> DataFrame:
    """Score each post of a lexicon language with non-null text.

    Keeps the input columns and adds ``tokens``, the three word lists, their
    sizes and ``score``.
    """
    return score_tokens(with_tokens(scorable(posts)), lexicon, lex, method)
