"""Keeping one row per key: repeated deliveries and overwritten store rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POST_COLUMNS = ("post_id", "created_at", "ingested_at", "author_id", "lang", "text")
STORE_COLUMNS = (
    "row_key", "written_at", "written_minute", "positive_words", "negative_words", "neutral_words", "eval",
)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per ``keys``, the first row in ``order``.

    ``row_number() <= 1`` lets Spark limit each group on the map side before the
    shuffle (a partial window group limit), so repeated deliveries are pruned
    early, and each key's rows meet in one task only once.  Keys are post or
    row ids, which have a handful of rows each, so no group is hot.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_posts(posts: DataFrame) -> DataFrame:
    """One row per ``post_id``: the latest delivery (greatest ``ingested_at``),
    ties broken by the greatest text in code-point order, null lowest."""
    order = [
        F.col("ingested_at").desc(),
        F.col("text").desc_nulls_last(),
        F.col("created_at").desc_nulls_last(),
        F.col("author_id").desc_nulls_last(),
        F.col("lang").desc_nulls_last(),
    ]
    return keep_first(posts.select(*POST_COLUMNS), ["post_id"], order)


def first_deliveries(posts: DataFrame) -> DataFrame:
    """One row per ``post_id``: the first delivery (smallest ``ingested_at``),
    ties broken by the greatest text in code-point order, null lowest."""
    order = [
        F.col("ingested_at").asc(),
        F.col("text").desc_nulls_last(),
        F.col("created_at").desc_nulls_last(),
        F.col("author_id").desc_nulls_last(),
        F.col("lang").desc_nulls_last(),
    ]
    return keep_first(posts.select(*POST_COLUMNS), ["post_id"], order)


def live_rows(store: DataFrame) -> DataFrame:
    """The score store as its readers see it: per ``row_key`` the row with the
    latest ``written_at``; ties keep the greatest cells, compared in column
    order as strings with nulls lowest (so exact repeats count once)."""
    order = [F.col("written_at").desc()] + [
        F.col(c).desc_nulls_last()
        for c in ("written_minute", "positive_words", "negative_words", "neutral_words", "eval")
    ]
    return keep_first(store.select(*STORE_COLUMNS), ["row_key"], order)
