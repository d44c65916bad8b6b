"""Jobs over campaigns and the posts they track.

The central job is :func:`campaign_rows`, the batch form of the stream scorer:
posts are deduplicated, tokenised and scored once, and then paired with the
campaigns whose keywords they contain.  All per-campaign analytics start
from its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repscope.functions.arrays import explode_list
from repscope.functions.formats import (
    exact_sum, minute, preview_time, round_mean, row_key, shortest_decimal,
)
from repscope.operators.campaigns import (
    alternatives, campaign_langs, keyword_index, keyword_pieces, match_alternatives, match_posts,
    score_campaign_posts, write_keyword_files,
)
from repscope.operators.dedup import dedup_posts
from repscope.operators.legacy import join_words
from repscope.operators.misspellings import misspelled_mentions as near_matches
from repscope.operators.reports import reputation_report as report_op, top_k_per_group
from repscope.operators.scoring import score_branch, score_posts, scorable, with_tokens
from repscope.plans.store import render_report_json, write_report_json
from repscope.session import job_dir
from repscope.sources.feed import deleted_posts
from repscope.sources.lexicon import LEXICON_LANGS, load_lexicon, resolve_lang
from repscope.sources.tables import read_table

SCORED_COLUMNS = (
    "campaign_id", "post_id", "ts", "lang", "row_key", "positive_words", "negative_words", "neutral_words", "score",
)
SCORED_SCHEMA = (
    "post_id bigint, ts timestamp, lang string, row_key string, positive_words array<string>, "
    "negative_words array<string>, neutral_words array<string>, score double, campaign_id string"
)
REPORT_COLUMNS = ("n_posts", "top_positive", "top_negative", "evaluation", "start_date", "stop_date")


def campaign_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored rows of every campaign (not written), with post columns."""
    posts = dedup_posts(read_table(spark, data_dir, "posts"))
    return score_campaign_posts(posts, read_table(spark, data_dir, "campaigns"), read_table(spark, data_dir, "lexicon"))


def write_scored(rows: DataFrame, path: str, campaigns: DataFrame | None = None) -> None:
    """Write scored rows partitioned by campaign.  Only the campaigns present
    in ``rows`` are replaced, so a rerun never duplicates a campaign's rows.

    With ``campaigns``, all of these are replaced, also those that no longer match
    a post: each partition then holds one more row without a post, which
    :func:`read_scored` leaves out."""
    rows = rows.select(*SCORED_COLUMNS)
    if campaigns is not None:
        rows = rows.unionByName(campaigns.select("campaign_id").distinct(), allowMissingColumns=True)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("campaign_id").parquet(path))


def read_scored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCORED_SCHEMA).parquet(path).where("post_id is not null").select(*SCORED_COLUMNS)


def score_campaigns(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Batch backfill of the stream scorer: score each campaign's matching
    posts and store one keyed row per campaign and post, partitioned by
    campaign.  Returns the stored table."""
    out_path = out_path or job_dir(spark, "scored")
    write_scored(campaign_rows(spark, data_dir), out_path, read_table(spark, data_dir, "campaigns"))
    return read_scored(spark, out_path)


# ---------------------------------------------------------------- lexicons and keywords

def load_lexicon_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's stop, positive and negative entries, repeats removed."""
    return load_lexicon(read_table(spark, data_dir, "lexicon"))


def resolve_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word lists each campaign uses and their sizes."""
    campaigns = read_table(spark, data_dir, "campaigns")
    lex = load_lexicon(read_table(spark, data_dir, "lexicon"))
    sizes = lex.groupBy("lang").agg(*[
        F.count(F.when(F.col("kind") == k, F.lit(1))).alias(f"n_{k}") for k in ("stop", "positive", "negative")
    ])
    chosen = campaigns.select("campaign_id", resolve_lang(F.col("lang")).alias("lang"))
    out = chosen.join(sizes, "lang", "left")
    return out.select(
        "campaign_id", "lang",
        *[F.coalesce(F.col(f"n_{k}"), F.lit(0)).cast("long").alias(f"n_{k}") for k in ("stop", "positive", "negative")],
    )


def campaign_keywords(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Each campaign's keyword pieces in order, also written as one text file
    per campaign with one keyword per line."""
    pieces = keyword_pieces(read_table(spark, data_dir, "campaigns"))
    out_path = out_path or job_dir(spark, "keywords")
    write_keyword_files(pieces, out_path)
    return pieces


def _tokens_of_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = dedup_posts(read_table(spark, data_dir, "posts")).where(F.col("text").isNotNull())
    return with_tokens(posts)


def filter_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign and post pairs where the post contains one of the campaign's
    keyword alternatives (any language)."""
    campaigns = read_table(spark, data_dir, "campaigns")
    return match_posts(_tokens_of_posts(spark, data_dir), campaigns, by_language=False).select(
        "campaign_id", "post_id"
    )


def misspelled_mentions(spark: SparkSession, data_dir: str, min_length: int = 5) -> DataFrame:
    """Campaign and post pairs that keyword matching misses because the post misspells
    keywords of at least ``min_length`` characters, with the spellings found."""
    posts = _tokens_of_posts(spark, data_dir).where(F.col("lang").isin(*LEXICON_LANGS))
    return near_matches(posts, read_table(spark, data_dir, "campaigns"), min_length)


def filter_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign and post pairs where the post's language tag equals the
    campaign's language; the campaign side is small and broadcast by Spark."""
    posts = dedup_posts(read_table(spark, data_dir, "posts")).select("post_id", "lang")
    langs = campaign_langs(read_table(spark, data_dir, "campaigns")).select("campaign_id", F.col("lang").alias("_cl"))
    return posts.join(langs, posts["lang"] == langs["_cl"]).select("campaign_id", "post_id")


def keyword_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts in the campaign's language matched by each keyword alternative."""
    campaigns = read_table(spark, data_dir, "campaigns")
    alts = alternatives(campaigns).select("campaign_id", "position", "keyword")
    posts = _tokens_of_posts(spark, data_dir).where(F.col("lang").isin(*LEXICON_LANGS))
    hits = match_alternatives(posts, keyword_index(campaigns), by_language=True).where("position is not null")
    counts = hits.groupBy("campaign_id", "position").agg(F.count(F.lit(1)).alias("n_posts"))
    return alts.join(counts, ["campaign_id", "position"], "left").select(
        "campaign_id", "position", "keyword", F.coalesce(F.col("n_posts"), F.lit(0)).cast("long").alias("n_posts")
    )


def campaign_keyword_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign keyword alternative: the reputation report of the scored
    posts in the campaign's language that it matches (posts, top five
    positive and negative words, mean score, first and last minute), to see
    which keywords drive a campaign's score.  Alternatives matching nothing
    report zero posts.

    Each post is scored once, and the report is one partially aggregated pass.
    """
    campaigns_df = read_table(spark, data_dir, "campaigns")
    lexicon = read_table(spark, data_dir, "lexicon")
    alts = alternatives(campaigns_df).select("campaign_id", "position", "keyword")
    scored = score_posts(dedup_posts(read_table(spark, data_dir, "posts")), lexicon)
    rows = match_alternatives(scored, keyword_index(campaigns_df), by_language=True).where("position is not null")
    rep = report_op(rows, ["campaign_id", "position"], F.col("positive_words"), F.col("negative_words"),
                    F.col("score"), F.col("created_at"), all_keys=alts, date_format=minute)
    return alts.join(rep, ["campaign_id", "position"]).select(
        "campaign_id", "position", "keyword", F.col("n_rows").alias("n_posts"), "top_positive", "top_negative",
        "evaluation", "start_date", "stop_date",
    )


def campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of campaigns that score the same posts, with the shared count.

    Pairs are formed from each post's list of matched campaigns, then counted
    with a partially aggregated group-by.
    """
    posts = dedup_posts(read_table(spark, data_dir, "posts"))
    campaigns = read_table(spark, data_dir, "campaigns")
    pairs = match_posts(with_tokens(scorable(posts)), campaigns, by_language=True)
    ids = pairs.groupBy("post_id").agg(F.sort_array(F.collect_set("campaign_id")).alias("ids"))
    pair_list = F.flatten(F.transform(
        "ids", lambda a: F.transform(F.filter("ids", lambda b: b > a), lambda b: F.struct(a.alias("campaign_a"), b.alias("campaign_b")))
    ))
    pairs = explode_list(ids.select(pair_list.alias("_pairs")), "_pairs", "p", "_pairs").select("p.*")
    return pairs.groupBy("campaign_a", "campaign_b").agg(F.count(F.lit(1)).alias("shared_posts"))


def campaign_lang_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign, the languages of the posts its keywords match, and
    whether the language filter keeps them."""
    campaigns = read_table(spark, data_dir, "campaigns")
    pairs = match_posts(_tokens_of_posts(spark, data_dir), campaigns, by_language=False)
    counts = pairs.groupBy("campaign_id", "lang").agg(F.count(F.lit(1)).alias("n_posts"))
    langs = campaign_langs(campaigns).select("campaign_id", F.col("lang").alias("_cl"))
    return counts.join(langs, "campaign_id").select(
        "campaign_id", "lang", "n_posts", F.coalesce(F.col("lang") == F.col("_cl"), F.lit(False)).alias("kept")
    )


# ---------------------------------------------------------------- reports over campaign rows

def report_of_rows(rows: DataFrame, campaign_ids: DataFrame | None = None) -> DataFrame:
    """The report of each campaign from scored rows, stored or just computed.

    ``campaign_ids`` adds campaigns that have no row."""
    rep = report_op(rows, ["campaign_id"], F.col("positive_words"), F.col("negative_words"), F.col("score"),
                    F.col("ts"), all_keys=campaign_ids, date_format=minute)
    return rep.withColumnRenamed("n_rows", "n_posts").select("campaign_id", *REPORT_COLUMNS)


def report_of_all_rows(rows: DataFrame, report_path: str) -> DataFrame:
    """One report over all scored rows, campaigns and languages mixed, as one row.

    A post stored for several campaigns counts once for each. The file under ``report_path`` is
    replaced with the report as one JSON line."""
    report = report_op(rows, [], F.col("positive_words"), F.col("negative_words"), F.col("score"), F.col("ts"), date_format=minute)
    report = report.select("top_positive", "top_negative", "evaluation", "start_date", "stop_date")
    write_report_json(render_report_json(report), report_path)
    return report


def campaign_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign (all of them): post count, top five positive and negative
    words, mean score, and first and last post minute."""
    return report_of_rows(campaign_rows(spark, data_dir), read_table(spark, data_dir, "campaigns").select("campaign_id"))


def report_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily reputation per campaign: counts by sign and the mean score."""
    rows = campaign_rows(spark, data_dir)
    return daily_reputation(rows)


def daily_reputation(rows: DataFrame) -> DataFrame:
    return rows.groupBy("campaign_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("score") > 0).alias("n_positive"),
        F.count_if(F.col("score") < 0).alias("n_negative"),
        F.count_if(F.col("score") == 0).alias("n_zero"),
        round_mean(exact_sum(F.col("score")), F.count(F.lit(1))).alias("evaluation"),
    )


def reputation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of each campaign's mean score (days without posts
    are skipped).  A campaign's days are few, so its window is small."""
    daily = daily_reputation(campaign_rows(spark, data_dir))
    w = Window.partitionBy("campaign_id").orderBy("day")
    prev = F.lag("evaluation").over(w)
    out = daily.select("campaign_id", "day", "evaluation", prev.alias("previous_evaluation"))
    change = (F.col("evaluation").cast("decimal(38,2)") - F.col("previous_evaluation").cast("decimal(38,2)"))
    return out.withColumn("change", F.round(change, 2).cast("double"))


def score_branch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's posts counted by the score-rule branch that applied."""
    rows = campaign_rows(spark, data_dir)
    return rows.groupBy("campaign_id", score_branch(rows).alias("branch")).agg(
        F.count(F.lit(1)).alias("n_posts")
    )


def extreme_posts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best- and worst-scored posts of each campaign (ties by id).

    Each scored row is tagged for both sides inside its task, then ranked once
    per (campaign, side); ``row_number() <= k`` is limited on the map side, so
    a campaign holding most posts still sends only ``k`` rows per partition,
    and the scoring upstream runs once.
    """
    rows = campaign_rows(spark, data_dir).select("campaign_id", "post_id", "score")
    sides = rows.select("*", F.explode(F.array(F.lit("best"), F.lit("worst"))).alias("side"))
    order = F.when(F.col("side") == "best", -F.col("score")).otherwise(F.col("score"))
    w = Window.partitionBy("campaign_id", "side").orderBy(order, F.col("post_id").asc())
    ranked = sides.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("campaign_id", "side", F.col("rank").cast("int"), "post_id", "score")


def export_legacy_store(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Freshly scored rows in the legacy text layout, written keyed by row key."""
    rows = campaign_rows(spark, data_dir)
    legacy = legacy_layout(rows)
    out_path = out_path or job_dir(spark, "legacy-export")
    legacy.repartition("row_key").sortWithinPartitions("row_key", "post_id").write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path).select(*legacy.columns)


def legacy_layout(rows: DataFrame) -> DataFrame:
    """Scored rows as text cells: comma-joined lists and the score's shortest
    decimal form; ``post_id`` disambiguates posts written in one millisecond."""
    return rows.select(
        "row_key", "post_id", minute(F.col("ts")).alias("written_minute"),
        join_words(F.col("positive_words")).alias("positive_words"),
        join_words(F.col("negative_words")).alias("negative_words"),
        join_words(F.col("neutral_words")).alias("neutral_words"),
        shortest_decimal(F.col("score")).alias("eval"),
    )


def upsert(table: DataFrame, batch: DataFrame, delivered: DataFrame) -> DataFrame:
    """Merge scored rows into ``table`` by post.

    All rows of each ``post_id`` in ``delivered`` give way to its rows in ``batch``, so a post
    also leaves campaigns that it no longer matches.  Merging the same batch twice changes nothing."""
    kept = table.join(delivered.select("post_id"), "post_id", "left_anti")
    return kept.select(*table.columns).unionByName(batch.select(*table.columns))


def upsert_scored(spark: SparkSession, data_dir: str, cutoff: str = "2024-03-11 00:00:00",
                  out_dir: str | None = None) -> DataFrame:
    """Merge the rows scored after ``cutoff`` into the table scored before it,
    twice, and return the final stored table."""
    out_dir = out_dir or job_dir(spark, "upsert")
    posts = read_table(spark, data_dir, "posts")
    campaigns = read_table(spark, data_dir, "campaigns")
    lexicon = read_table(spark, data_dir, "lexicon")
    cut = F.to_timestamp(F.lit(cutoff))
    before = score_campaign_posts(dedup_posts(posts.where(F.col("ingested_at") < cut)), campaigns, lexicon)
    delivered = posts.where(F.col("ingested_at") >= cut)
    after = score_campaign_posts(dedup_posts(delivered), campaigns, lexicon)
    write_scored(before, f"{out_dir}/v0")
    write_scored(after, f"{out_dir}/batch")
    batch = read_scored(spark, f"{out_dir}/batch")
    current = f"{out_dir}/v0"
    for version in (1, 2):
        merged = upsert(read_scored(spark, current), batch, delivered)
        target = f"{out_dir}/v{version}"
        write_scored(merged, target)
        current = target
    return read_scored(spark, current)


# ---------------------------------------------------------------- windows

def window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored posts per campaign and 30-second window (empty windows omitted)."""
    return windowed_counts(campaign_rows(spark, data_dir))


def windowed_counts(rows: DataFrame, length: str = "30 seconds") -> DataFrame:
    return rows.groupBy("campaign_id", F.window("ts", length).alias("w")).agg(
        F.count(F.lit(1)).alias("n_posts")
    ).select("campaign_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_posts")


def _previews(rows: DataFrame, k: int = 5, length: str = "30 seconds") -> DataFrame:
    w_col = F.window("ts", length)
    win = rows.select(
        "campaign_id", "post_id", "ts", "text", w_col.start.alias("window_start"), w_col.end.alias("window_end")
    )
    w = Window.partitionBy("campaign_id", "window_start").orderBy("ts", "post_id")
    return win.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k).select(
        "campaign_id", "window_start", "window_end", F.col("position").cast("int").alias("position"), "post_id",
        F.lower(F.col("text")).alias("preview_text"),
    )


def window_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five posts of each campaign window, as lower-cased raw text."""
    return _previews(campaign_rows(spark, data_dir)).drop("window_end")


def preview_lines(previews: DataFrame) -> DataFrame:
    """Each window's preview as one line: per post, its text, '-', the window
    end as yyyy-MM-dd-HH:mm:ss and '/////', in position order."""
    piece = F.concat(F.col("preview_text"), F.lit("-"), preview_time(F.col("window_end")), F.lit("/////"))
    grouped = previews.groupBy("campaign_id", "window_start").agg(
        F.sort_array(F.collect_list(F.struct("position", piece.alias("piece")))).alias("_items")
    )
    return grouped.select("campaign_id", "window_start", F.array_join(F.col("_items.piece"), "").alias("line"))


def preview_line(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The live preview line of every campaign window; each campaign's latest
    window line is also written as that campaign's preview file."""
    lines = preview_lines(_previews(campaign_rows(spark, data_dir)))
    write_latest_previews(lines, out_path or job_dir(spark, "previews"))
    return lines


def write_latest_previews(lines: DataFrame, path: str) -> None:
    """Replace each campaign's preview file with its latest window's line."""
    w = Window.partitionBy("campaign_id").orderBy(F.col("window_start").desc())
    latest = lines.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    (latest.select("campaign_id", F.col("line").alias("value")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("campaign_id").text(path))


def sentiment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and polarity counts per campaign and 30-second window."""
    return windowed_sentiment(campaign_rows(spark, data_dir))


def windowed_sentiment(rows: DataFrame, length: str = "30 seconds") -> DataFrame:
    return rows.groupBy("campaign_id", F.window("ts", length).alias("w")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        round_mean(exact_sum(F.col("score")), F.count(F.lit(1))).alias("evaluation"),
        F.count_if(F.col("score") > 0).alias("n_positive"),
        F.count_if(F.col("score") < 0).alias("n_negative"),
    ).select("campaign_id", F.col("w.start").alias("window_start"), "n_posts", "evaluation", "n_positive", "n_negative")


def window_top_words(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top five positive and negative words per campaign and hourly window."""
    rows = campaign_rows(spark, data_dir)
    items = F.concat(
        F.transform(F.filter("positive_words", lambda w: w != ""), lambda w: F.struct(F.lit("positive").alias("polarity"), w.alias("word"))),
        F.transform(F.filter("negative_words", lambda w: w != ""), lambda w: F.struct(F.lit("negative").alias("polarity"), w.alias("word"))),
    )
    words = explode_list(
        rows.select("campaign_id", F.window("ts", "1 hour").start.alias("window_start"), items.alias("_items")),
        "_items", "i", "campaign_id", "window_start",
    )
    counts = words.groupBy("campaign_id", "window_start", "i.polarity", "i.word").agg(F.count(F.lit(1)).alias("n"))
    top = top_k_per_group(counts, ["campaign_id", "window_start", "polarity"], "n", "word", k)
    return top.select("campaign_id", "window_start", "polarity", F.col("rank").cast("int"), "word", "n")


# ---------------------------------------------------------------- estimates

def approx_distinct_authors(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per campaign and day (HyperLogLog++, about
    1% relative error), with partial aggregation of the sketches."""
    rows = campaign_rows(spark, data_dir)
    return rows.groupBy("campaign_id", F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct("author_id", rsd).alias("authors")
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated quartiles and 90th percentile of each campaign's scores; each
    value is an actual score whose rank is within ``n / accuracy`` of exact."""
    rows = campaign_rows(spark, data_dir)
    q = F.percentile_approx("score", [0.25, 0.5, 0.75, 0.9], accuracy)
    return rows.groupBy("campaign_id").agg(q.alias("q")).select(
        "campaign_id", *[F.col("q")[i].alias(name) for i, name in enumerate(("q25", "q50", "q75", "q90"))]
    )


# DuckDB SQL stating what the campaign jobs return where plain SQL states it exactly;
# the tables are views named after them.
RESOLVED_CAMPAIGNS_SQL = """
SELECT campaign_id, CASE WHEN lang IN ('en', 'fr', 'es', 'pt') THEN lang ELSE 'en' END AS lang FROM campaigns
"""

RESOLVE_LEXICON_SQL = f"""
WITH lex AS (SELECT DISTINCT lang, kind, word FROM lexicon),
sizes AS (
  SELECT lang, count(*) FILTER (WHERE kind = 'stop') AS n_stop,
         count(*) FILTER (WHERE kind = 'positive') AS n_positive,
         count(*) FILTER (WHERE kind = 'negative') AS n_negative
  FROM lex GROUP BY lang)
SELECT c.campaign_id, c.lang, coalesce(n_stop, 0) AS n_stop, coalesce(n_positive, 0) AS n_positive,
       coalesce(n_negative, 0) AS n_negative
FROM ({RESOLVED_CAMPAIGNS_SQL}) c LEFT JOIN sizes USING (lang)
"""

CAMPAIGN_KEYWORDS_SQL = """
SELECT campaign_id, CAST(pos - 1 AS INTEGER) AS position, parts[pos] AS keyword
FROM (SELECT campaign_id, string_split(keywords, ',') AS parts FROM campaigns WHERE keywords IS NOT NULL),
     LATERAL (SELECT unnest(range(1, len(parts) + 1)) AS pos)
"""

FILTER_LANGUAGE_SQL = """
WITH latest AS (
  SELECT post_id, lang FROM (
    SELECT *, row_number() OVER (
      PARTITION BY post_id
      ORDER BY ingested_at DESC, text DESC NULLS LAST, created_at DESC NULLS LAST,
               author_id DESC NULLS LAST, lang DESC NULLS LAST) AS rn
    FROM posts) WHERE rn = 1)
SELECT c.campaign_id, p.post_id
FROM latest p JOIN (
  SELECT campaign_id, CASE WHEN lang IN ('en', 'fr', 'es', 'pt') THEN lang ELSE 'en' END AS lang FROM campaigns
) c ON p.lang = c.lang
"""


def reputation_alerts(spark: SparkSession, data_dir: str, baseline: int = 24, factor: int = 3) -> DataFrame:
    """Hours in which a campaign gets far more negative posts than the ``baseline`` hours before suggest.

    ``expected`` is the hour's posts times the earlier share of negative ones. An hour is
    reported if it exceeds that by more than ``factor`` times the square root of the larger
    of ``expected`` and 1."""
    hours = campaign_rows(spark, data_dir).groupBy("campaign_id", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count("*").alias("n_posts"), F.count_if(F.col("score") < 0).alias("n_negative")
    )
    before = Window.partitionBy("campaign_id").orderBy((F.unix_timestamp("hour") / 3600).cast("long")).rangeBetween(-baseline, -1)
    hours = hours.withColumns({"b": F.sum("n_posts").over(before), "bad": F.sum("n_negative").over(before)}).where("b > 0")

    def exact(name: str) -> Column:
        return F.col(name).cast("decimal(12,0)")

    # Both sides times the earlier posts, so that only whole numbers are compared.
    excess = exact("n_negative") * exact("b") - exact("n_posts") * exact("bad")
    allowed = factor * factor * exact("b") * F.greatest(exact("n_posts") * exact("bad"), exact("b").cast("decimal(25,0)"))
    return hours.where((excess > 0) & (excess * excess > allowed)).select(
        "campaign_id", "hour", "n_posts", "n_negative", (F.col("n_posts") * F.col("bad") / F.col("b")).alias("expected")
    )


def apply_deletions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored table without the posts that a deletion notice of the feed names.

    The deleted ids are kept beside the table, under ``out_dir``, so that later deliveries
    of these posts can be left out."""
    out_dir = out_dir or job_dir(spark, "deletions")
    deleted_posts(read_table(spark, data_dir, "feed_lines")).write.mode("overwrite").parquet(f"{out_dir}/deleted")
    rows = campaign_rows(spark, data_dir).join(spark.read.parquet(f"{out_dir}/deleted"), "post_id", "left_anti")
    write_scored(rows, f"{out_dir}/scored", read_table(spark, data_dir, "campaigns"))
    return read_scored(spark, f"{out_dir}/scored")
