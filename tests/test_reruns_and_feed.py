"""Reruns of writing jobs, incomplete feed lines, alerts and deletions. All posts are made up."""

from datetime import datetime, timedelta

from repscope.operators.campaigns import match_alternatives, match_posts, keyword_index
from repscope.plans import campaigns, posts


def tables(spark, folder, keywords, texts):
    """Write a small set of input tables: one campaign and one post per text, an hour apart."""
    start = datetime(2024, 3, 4, 1)
    rows = [(i, start + timedelta(hours=h), start + timedelta(hours=h), 1, "en", t) for i, (h, t) in enumerate(texts)]
    spark.createDataFrame(rows, "post_id long, created_at timestamp, ingested_at timestamp, author_id long, lang string, text string").write.mode("overwrite").parquet(f"{folder}/posts.parquet")
    spark.createDataFrame([("c", "en", keywords, start)], "campaign_id string, lang string, keywords string, created_at timestamp").write.mode("overwrite").parquet(f"{folder}/campaigns.parquet")
    spark.createDataFrame([("en", "positive", "good"), ("en", "negative", "bad"), ("en", "stop", "the")], "lang string, kind string, word string").write.mode("overwrite").parquet(f"{folder}/lexicon.parquet")
    return str(folder)


def test_a_rerun_clears_campaigns_that_match_no_more(spark, tmp_path):
    out = str(tmp_path / "scored")
    assert campaigns.score_campaigns(spark, tables(spark, tmp_path / "a", "phone", [(0, "good phone")]), out).count() == 1
    assert campaigns.score_campaigns(spark, tables(spark, tmp_path / "b", "radio", [(0, "good phone")]), out).count() == 0


def test_alerts_name_the_hour_with_many_negative_posts(spark, tmp_path):
    calm = [(h, "good phone") for h in range(4) for _ in range(5)]
    folder = tables(spark, tmp_path, "phone", calm + [(4, "bad phone")] * 4 + [(5, "bad phone")] * 2)
    assert [tuple(r)[2:] for r in campaigns.reputation_alerts(spark, folder).collect()] == [(4, 4, 0.0)]
    found = {r.word: (r.n_positive, r.n_negative, r.leaning) for r in posts.suggest_lexicon_words(spark, folder).collect()}
    assert found == {"phone": (20, 6, (21 / 22) / (7 / 8))}


def test_posts_are_matched_with_any_number_of_keywords(spark):
    posts = spark.createDataFrame(
        [(1, "en", ["a", "k7", "k7", "long", "b"]), (2, "en", []), (3, "fr", ["k7", "long"]), (4, "en", ["k7"])],
        "post_id long, lang string, tokens array<string>",
    )
    for n in (8, 60_000):
        keywords = ",".join(f"k{i} long" for i in range(n)) + ",b"
        campaigns = spark.createDataFrame(
            [("many", "en", keywords), ("all", "en", " , "), ("every", "en", None)], "campaign_id string, lang string, keywords string",
        )
        found = match_posts(posts, campaigns, by_language=True).select("post_id", "campaign_id").collect()
        assert sorted(map(tuple, found)) == [(p, c) for p in (1, 2, 4) for c in ("all", "every", "many") if c != "many" or p == 1]
        places = match_alternatives(posts, keyword_index(campaigns), by_language=False).where("campaign_id = 'many'")
        assert sorted((r.post_id, r.position) for r in places.collect()) == [(1, 7), (1, n), (3, 7)]
