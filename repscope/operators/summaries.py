"""Hourly summaries of scored posts, from which a report over any period can be added up.

A summary holds the number of posts and their exact score sum, a sketch of their authors, and
the most frequent words.  Its size is limited, however many posts the hour has.

* **Words.**  Each hour keeps its ``WORDS_PER_HOUR`` most frequent words of either polarity.  A
  word left out occurred at most once for every ``WORDS_PER_HOUR`` occurrences of all words in
  that hour.  Over any period a count is thus too low by at most 1/200 of all occurrences, and
  never too high.
* **Authors.**  The sketches are merged.  Their standard error is below 1%, and small numbers are
  close to exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repscope.functions.arrays import explode_list
from repscope.functions.formats import exact_sum, round_mean
from repscope.operators.reports import WORD_COUNT, top_k_per_group

WORDS_PER_HOUR = 200
AUTHOR_SKETCH_BITS = 14  # 2**14 registers of one byte

POLARITIES = ("positive", "negative")
SUMMARY_SCHEMA = (
    "campaign_id string, hour timestamp, n_posts bigint, score_sum decimal(38,12), authors binary, "
    f"positive array<{WORD_COUNT}>, negative array<{WORD_COUNT}>, day date"
)


def _ranked(counts: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Per ``keys``, the ``k`` most frequent words of each polarity as lists, most frequent first."""
    top = top_k_per_group(counts, [*keys, "polarity"], "count", "word", k)

    def words(polarity: str) -> Column:
        listed = F.sort_array(F.collect_list(F.when(F.col("polarity") == polarity, F.struct("rank", "word", "count"))))
        return F.transform(listed, lambda w: F.struct(w["word"], w["count"])).cast(f"array<{WORD_COUNT}>").alias(polarity)

    return top.groupBy(*keys).agg(*map(words, POLARITIES))


def _with_words(figures: DataFrame, words: DataFrame, keys: list[str]) -> DataFrame:
    none = F.array().cast(f"array<{WORD_COUNT}>")
    return figures.join(words, keys, "left").withColumns({p: F.coalesce(p, none) for p in POLARITIES})


def hourly_summaries(rows: DataFrame) -> DataFrame:
    """One summary per ``campaign_id`` and hour of scored campaign rows.

    The rows are read twice, so pass a stored table."""
    keys = ["campaign_id", "hour"]
    rows = rows.withColumn("hour", F.date_trunc("hour", "ts"))
    figures = rows.groupBy(*keys).agg(
        F.count("*").alias("n_posts"), exact_sum(F.col("score")).alias("score_sum"), F.hll_sketch_agg("author_id", AUTHOR_SKETCH_BITS).alias("authors")
    )

    def tagged(polarity: str) -> Column:
        return F.transform(F.filter(f"{polarity}_words", lambda w: w != ""), lambda w: F.struct(F.lit(polarity).alias("polarity"), w.alias("word")))

    words = explode_list(rows.select(*keys, F.concat(*map(tagged, POLARITIES)).alias("_words")), "_words", "w", *keys)
    counts = words.groupBy(*keys, "w.polarity", "w.word").agg(F.count("*").alias("count"))
    return _with_words(figures, _ranked(counts, keys, WORDS_PER_HOUR), keys).withColumn("day", F.to_date("hour"))


def report_of_summaries(summaries: DataFrame, k: int = 5) -> DataFrame:
    """Per campaign: posts, estimated authors, mean score and the ``k`` most frequent words of either polarity."""
    figures = summaries.groupBy("campaign_id").agg(
        F.sum("n_posts").alias("n_posts"), F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors"), F.sum("score_sum").cast("decimal(38,12)").alias("score_sum")
    )

    def tagged(polarity: str) -> Column:
        return F.transform(polarity, lambda w: F.struct(F.lit(polarity).alias("polarity"), w["word"].alias("word"), w["count"].alias("count")))

    words = explode_list(summaries.select("campaign_id", F.concat(*map(tagged, POLARITIES)).alias("_words")), "_words", "w", "campaign_id")
    counts = words.groupBy("campaign_id", "w.polarity", "w.word").agg(F.sum("w.count").alias("count"))
    return _with_words(figures, _ranked(counts, ["campaign_id"], k), ["campaign_id"]).select(
        "campaign_id", "n_posts", "authors", round_mean(F.col("score_sum"), F.col("n_posts")).alias("evaluation"),
        F.col("positive").alias("top_positive"), F.col("negative").alias("top_negative"),
    )
