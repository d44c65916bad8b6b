"""Jobs over the raw feed (``feed_lines``): parsing, quarantine and merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repscope.session import job_dir
from repscope.sources.feed import POST_COLUMNS, feed_posts, new_posts, quarantined_lines
from repscope.sources.tables import read_table


def ingest_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed posts parsed from the raw feed, one per post id.

    Also writes the rejected lines to a quarantine table, and the posts whose id
    the post table does not have yet to ``new_posts``, both under ``out_dir``. The
    post table and these make up the merged posts; nothing stored is written again.
    """
    lines = read_table(spark, data_dir, "feed_lines")
    posts = feed_posts(lines)
    out_dir = out_dir or job_dir(spark, "ingest-feed")
    quarantined_lines(lines).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    posts.write.mode("overwrite").parquet(f"{out_dir}/feed_posts")
    parsed = spark.read.parquet(f"{out_dir}/feed_posts")
    new_posts(parsed, read_table(spark, data_dir, "posts")).write.mode("overwrite").parquet(f"{out_dir}/new_posts")
    return parsed.select(*POST_COLUMNS)


def quarantine_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that yield no post, with the reason each was rejected."""
    return quarantined_lines(read_table(spark, data_dir, "feed_lines"))
