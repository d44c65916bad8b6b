"""The inlined and the join forms give the same results on real tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from repscope.operators.campaigns import keyword_index, match_posts, score_campaign_posts
from repscope.operators.dedup import dedup_posts
from repscope.operators.scoring import score_posts, with_tokens
from repscope.sources.lexicon import inline_lexicon
from repscope.sources.tables import read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_join_form_scores_like_array_form(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    posts = dedup_posts(read_table(spark, data_dir, "posts"))
    lexicon = read_table(spark, data_dir, "lexicon")
    cols = ["post_id", "positive_words", "negative_words", "neutral_words", "n_kept", "score"]
    array_form = score_posts(posts, lexicon, method="array").select(*cols)
    join_form = score_posts(posts, lexicon, method="join").select(*cols)
    assert _same(array_form, join_form)


def test_oversized_lexicon_is_not_inlined(spark, data_root):
    lexicon = read_table(spark, os.path.join(data_root, "sf0.001"), "lexicon")
    assert inline_lexicon(lexicon, max_entries=10) is None
    assert inline_lexicon(lexicon) is not None


def test_keywords_match_alike_with_broadcast_and_shuffled_joins(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    posts = with_tokens(dedup_posts(read_table(spark, data_dir, "posts")).where(F.col("text").isNotNull()))
    campaigns = read_table(spark, data_dir, "campaigns")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for by_language in (True, False):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            shuffled = match_posts(posts, campaigns, by_language, index=keyword_index(campaigns, max_bytes=0))
            pairs = sorted(tuple(r) for r in shuffled.select("campaign_id", "post_id").collect())
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        sent = match_posts(posts, campaigns, by_language).select("campaign_id", "post_id")
        assert "BroadcastHashJoin" in sent._jdf.queryExecution().executedPlan().toString()
        assert sorted(tuple(r) for r in sent.collect()) == pairs and pairs


def test_campaigns_score_alike_with_a_large_lexicon(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    posts = dedup_posts(read_table(spark, data_dir, "posts"))
    campaigns = read_table(spark, data_dir, "campaigns")
    lexicon = read_table(spark, data_dir, "lexicon")
    cols = ["campaign_id", "post_id", "row_key", "positive_words", "negative_words", "neutral_words", "score"]
    inline = score_campaign_posts(posts, campaigns, lexicon).select(*cols)
    fallback = score_campaign_posts(posts, campaigns, lexicon, max_entries=0).select(*cols)
    assert _same(inline, fallback)
