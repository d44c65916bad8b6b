"""Jobs over the post table: delivery dedup, cleaning, tokens and scores.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame with the job's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repscope.functions.arrays import explode_list, posexplode_list
from repscope.functions.formats import exact_sum, minute, round_mean
from repscope.operators.arrival import strict_prefix_max, window_end
from repscope.operators.reports import reputation_report as report_op, top_k_per_group

from repscope.functions.text import clean_text as clean_expr
from repscope.operators.dedup import dedup_posts as dedup
from repscope.operators.phrases import score_with_phrases as phrase_score
from repscope.operators.scoring import SCORE_COLUMNS, score_posts as score_op, with_tokens, word_rows
from repscope.sources.lexicon import inline_lexicon
from repscope.sources.tables import read_table


def latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post table with repeated deliveries collapsed to the latest one."""
    return dedup(read_table(spark, data_dir, "posts"))


def dedup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post: its latest delivery, columns unchanged."""
    return latest_posts(spark, data_dir)


def scored_posts(spark: SparkSession, data_dir: str, method: str = "auto") -> DataFrame:
    """Every deduplicated post of a lexicon language, scored with its own
    language's lists; keeps the post columns and adds the score columns."""
    lexicon = read_table(spark, data_dir, "lexicon")
    return score_op(latest_posts(spark, data_dir), lexicon, method)


def score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word lists, their sizes and the score of every post in a lexicon language."""
    return scored_posts(spark, data_dir).select("post_id", "lang", *SCORE_COLUMNS)


def score_with_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores in which phrases and hyphenated entries of the word lists count too, each as one word."""
    return phrase_score(latest_posts(spark, data_dir), read_table(spark, data_dir, "lexicon"))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's text as the scorer sees it before splitting."""
    posts = latest_posts(spark, data_dir).where(F.col("text").isNotNull())
    return posts.select("post_id", "lang", clean_expr(F.col("text")).alias("clean_text"))


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of every post, in order, before stop-word removal."""
    posts = with_tokens(latest_posts(spark, data_dir).where(F.col("text").isNotNull()))
    return posexplode_list(posts, "tokens", "position", "token", "post_id", "lang").withColumn(
        "position", F.col("position").cast("int")
    )


def word_polarity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word-level form of scoring: one row per token left after stop-word
    removal, with its position before removal and its polarity flags."""
    lexicon = read_table(spark, data_dir, "lexicon")
    posts = with_tokens(
        latest_posts(spark, data_dir).where(F.col("lang").isin("en", "fr", "es", "pt") & F.col("text").isNotNull())
    )
    words = word_rows(posts, lexicon, inline_lexicon(lexicon))
    return words.where(~F.col("is_stop")).select(
        "post_id", F.col("position").cast("int").alias("position"), "lang", "token", "is_positive", "is_negative"
    )


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: posts, kept tokens, polarity sizes and the share of kept
    tokens found in at least one polarity list."""
    rows = scored_posts(spark, data_dir)
    agg = rows.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum("n_kept").alias("n_kept"),
        F.sum("n_positive").alias("n_positive"),
        F.sum("n_negative").alias("n_negative"),
        F.sum("n_neutral").alias("n_neutral"),
    )
    coverage = F.when(F.col("n_kept") > 0, (F.col("n_kept") - F.col("n_neutral")) / F.col("n_kept"))
    return agg.withColumn("coverage", coverage.cast("double"))


def unmatched_frequent_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per language, the most frequent words no list covers: candidates for
    the word lists.  Counting is partially aggregated and the top ``k`` is
    limited per partition before the final ranking."""
    rows = scored_posts(spark, data_dir)
    words = explode_list(rows.select("lang", F.filter("neutral_words", lambda w: w != "").alias("_w")), "_w", "word", "lang")
    counts = words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    top = top_k_per_group(counts, ["lang"], "n", "word", k)
    return top.select("lang", F.col("rank").cast("int"), "word", "n")


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per language and ten-point score bucket (floor of score / 10)."""
    rows = scored_posts(spark, data_dir)
    bucket = (F.floor(F.col("score").cast("decimal(38,2)") / 10) * 10).cast("double")
    return rows.groupBy("lang", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n_posts"))


def report_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reputation report per post language over all scored posts."""
    rows = scored_posts(spark, data_dir)
    rep = report_op(rows, ["lang"], F.col("positive_words"), F.col("negative_words"), F.col("score"),
                    F.col("created_at"), date_format=minute)
    return rep.select("lang", F.col("n_rows").alias("n_posts"), "top_positive", "top_negative", "evaluation",
                      "start_date", "stop_date")


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """Estimated top ``k`` positive words per language, from mergeable
    frequent-item sketches (bounded error, partial aggregation)."""
    rows = scored_posts(spark, data_dir)
    words = explode_list(rows.select("lang", "positive_words"), "positive_words", "word", "lang")
    top = words.groupBy("lang").agg(F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top"))
    ordered = top.select("lang", F.sort_array(F.transform(
        "top", lambda e: F.struct((-e["count"]).alias("neg"), e["item"].alias("word"), e["count"].alias("n"))
    )).alias("top"))
    return ordered.select("lang", F.posexplode("top").alias("pos", "e")).select(
        "lang", (F.col("pos") + 1).cast("int").alias("rank"), F.col("e.word").alias("word"),
        F.col("e.n").cast("long").alias("n"),
    )


def post_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts and authors per language tag and UTC hour."""
    posts = latest_posts(spark, data_dir)
    return posts.groupBy("lang", F.date_trunc("hour", "created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.countDistinct("author_id").alias("n_authors")
    )


def late_posts(spark: SparkSession, data_dir: str, delay_seconds: int = 30, window_seconds: int = 30) -> DataFrame:
    """Deliveries too late for a windowed aggregate with an allowed delay.

    A delivery's watermark is the largest ``created_at`` among deliveries
    ingested strictly earlier, minus the delay; it is late when the window of
    its ``created_at`` ends at or before that watermark.  The running maximum
    is computed without a global window (see :mod:`repscope.operators.arrival`).
    """
    posts = read_table(spark, data_dir, "posts").select("post_id", "created_at", "ingested_at")
    seen = strict_prefix_max(posts, "ingested_at", "created_at", "_seen")
    watermark = F.col("_seen") - F.make_dt_interval(secs=F.lit(delay_seconds))
    late = seen.withColumn("watermark", watermark).where(
        window_end(F.col("created_at"), window_seconds) <= F.col("watermark")
    )
    return late.select("post_id", "ingested_at", "created_at", "watermark").distinct()


def author_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author over all scored posts: posts, positive and negative posts,
    exact mean score and first and last post minute.

    Shows which accounts drive reputation (one bot can write a large share of
    all posts).  A hot author costs no more than others: the aggregation is
    combined on the map side before the shuffle.
    """
    rows = scored_posts(spark, data_dir)
    return rows.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("score") > 0).alias("n_positive"),
        F.count_if(F.col("score") < 0).alias("n_negative"),
        round_mean(exact_sum(F.col("score")), F.count(F.lit(1))).alias("evaluation"),
        minute(F.min("created_at")).alias("start_date"),
        minute(F.max("created_at")).alias("stop_date"),
    )


# DuckDB SQL (UTC session) stating what the post jobs return where plain SQL states
# exactly; the tables are views named after them.
DEDUP_POSTS_SQL = """
SELECT post_id, created_at, ingested_at, author_id, lang, text FROM (
  SELECT *, row_number() OVER (
    PARTITION BY post_id
    ORDER BY ingested_at DESC, text DESC NULLS LAST, created_at DESC NULLS LAST,
             author_id DESC NULLS LAST, lang DESC NULLS LAST) AS rn
  FROM posts)
WHERE rn = 1
"""

POST_VOLUME_SQL = f"""
SELECT lang, date_trunc('hour', created_at) AS hour, count(*) AS n_posts, count(DISTINCT author_id) AS n_authors
FROM ({DEDUP_POSTS_SQL}) GROUP BY lang, date_trunc('hour', created_at)
"""

LATE_POSTS_SQL = """
WITH seen AS (
  SELECT post_id, ingested_at, created_at,
         max(created_at) OVER (ORDER BY ingested_at
                               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS seen_max
  FROM posts)
SELECT DISTINCT post_id, ingested_at, created_at, seen_max - INTERVAL 30 SECOND AS watermark
FROM seen
WHERE seen_max IS NOT NULL
  AND make_timestamp(CAST((floor(epoch_us(created_at) / 30000000) + 1) * 30000000 AS BIGINT))
      <= seen_max - INTERVAL 30 SECOND
"""


def suggest_lexicon_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each unlisted word leans towards positively or negatively scored posts.

    ``leaning`` compares the shares of positive and of negative posts that hold the word,
    smoothed by one post: above 1 the word leans positive, below 1 negative."""
    posts = score_posts(spark, data_dir).select("lang", F.signum("score").alias("sign"), F.array_distinct(F.col("neutral_words")).alias("words"))
    # The null item counts the posts themselves, in the same pass.
    items = posts.select("lang", "sign", F.explode_outer(F.concat(F.col("words"), F.array(F.lit(None).cast("string")))).alias("word"))
    # Posts with score 0 are left out only here: a filter on the score would run the tokeniser twice.
    counts = items.groupBy("lang", "word").agg(
        F.count_if(F.col("sign") > 0).alias("n_positive"), F.count_if(F.col("sign") < 0).alias("n_negative")
    ).where("n_positive + n_negative > 0 and (word is null or word != '')")
    totals = counts.where("word is null").select("lang", F.col("n_positive").alias("p"), F.col("n_negative").alias("n"))
    leaning = ((F.col("n_positive") + 1) / (F.col("p") + 2)) / ((F.col("n_negative") + 1) / (F.col("n") + 2))
    return counts.where("word is not null").join(totals, "lang").select("lang", "word", "n_positive", "n_negative", leaning.alias("leaning"))
