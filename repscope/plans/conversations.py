"""Reputation of whole conversations: posts that answer each other, whether they name a keyword or not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repscope.functions.formats import exact_sum, round_mean
from repscope.operators.campaigns import match_posts
from repscope.operators.components import connected_components
from repscope.plans.posts import scored_posts
from repscope.session import job_dir
from repscope.sources.tables import read_table


def conversations(replies: DataFrame) -> DataFrame:
    """``post_id`` and ``conversation_id`` (the smallest id) of all ids that answers connect.

    Links count in both directions and also through posts that are not stored. Answers to an
    unknown post and to the post itself connect nothing.
    """
    return connected_components(replies, "post_id", "reply_to_id").withColumnsRenamed({"node": "post_id", "root": "conversation_id"})


def conversation_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign and conversation that holds one of its posts: posts, authors, mean score and duration.

    These figures cover all the conversation's posts in the campaign's language. They do not
    depend on the campaign otherwise, so each conversation is summed up once per language and
    then joined with the campaigns found in it, however long it is.
    """
    folder = job_dir(spark, "conversations")
    members = conversations(read_table(spark, data_dir, "replies"))
    posts = scored_posts(spark, data_dir).select("post_id", "lang", "author_id", "created_at", "score", "tokens")
    posts.join(members, "post_id").write.parquet(f"{folder}/posts")
    posts = spark.read.parquet(f"{folder}/posts")
    whole = posts.groupBy("conversation_id", "lang").agg(
        F.count("*").alias("n_posts"), F.count_distinct("author_id").alias("n_authors"), exact_sum(F.col("score")).alias("total"),
        F.min("created_at").alias("started_at"), F.max("created_at").alias("ended_at"),
    )
    matched = match_posts(posts.select("post_id", "lang", "conversation_id", "tokens"), read_table(spark, data_dir, "campaigns"), by_language=True)
    found = matched.groupBy("campaign_id", "conversation_id", "lang").agg(F.count("*").alias("n_matching"))
    return found.join(whole, ["conversation_id", "lang"]).select(
        "campaign_id", "conversation_id", "n_matching", "n_posts", "n_authors", round_mean(F.col("total"), F.col("n_posts")).alias("evaluation"), "started_at", "ended_at"
    )
