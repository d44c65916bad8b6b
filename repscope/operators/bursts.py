"""Bursts: runs of a campaign's posts with no long pause between them.

Posts are first added up per moment, and moments are joined into pieces within each hour.
Only these pieces are then put in order per campaign.  Their number depends on the length of
the period and not on the number of posts, so a campaign with most of all posts is no burden.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repscope.functions.formats import round_mean


def _join_neighbours(pieces: DataFrame, keys: Sequence[str], gap_seconds: float) -> DataFrame:
    """Join pieces of the same ``keys`` that begin at most ``gap_seconds`` after the one before has ended."""
    in_order = Window.partitionBy(*keys).orderBy("started_at")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    begins = pieces.withColumn("_begins", F.coalesce(pause > round(gap_seconds * 1_000_000), F.lit(True)).cast("int"))
    numbered = begins.withColumn("_run", F.sum("_begins").over(in_order))
    return numbered.groupBy(*keys, "_run").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("n_posts").alias("n_posts"), F.sum("score_sum").alias("score_sum"),
    ).drop("_run")


def bursts(moments: DataFrame, gap_seconds: float = 60) -> DataFrame:
    """Each campaign's bursts of at least two posts: start, end, posts and mean score.

    ``moments`` has one row per ``campaign_id`` and ``ts`` with ``n_posts`` and the exact
    ``score_sum``.  Posts belong together if at most ``gap_seconds`` lie between them.
    """
    pieces = moments.select("campaign_id", F.date_trunc("hour", "ts").alias("_hour"), F.col("ts").alias("started_at"), F.col("ts").alias("ended_at"), "n_posts", "score_sum")
    pieces = _join_neighbours(pieces, ["campaign_id", "_hour"], gap_seconds)
    joined = _join_neighbours(pieces, ["campaign_id"], gap_seconds).where("n_posts > 1")
    return joined.select("campaign_id", "started_at", "ended_at", "n_posts", round_mean(F.col("score_sum").cast("decimal(38,12)"), F.col("n_posts")).alias("evaluation"))
