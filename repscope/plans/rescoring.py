"""Scoring the legacy store anew from its stored words, after the word lists have changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repscope.functions.arrays import explode_list
from repscope.functions.scoring import score
from repscope.plans.store import live_with_campaigns, typed_store_rows
from repscope.session import job_dir
from repscope.sources.lexicon import resolve_lang, word_flags
from repscope.sources.tables import read_table

LISTS = ("positive_words", "negative_words", "neutral_words")


def stored_word_counts(rows: DataFrame) -> DataFrame:
    """``row_key, lang, word, n``: how often each word occurred in the post behind a stored row.

    A word that was both positive and negative stands in both lists, so the larger of its two
    counts is taken; neutral words stand nowhere else.
    """
    def listed(name: str) -> Column:
        return F.transform(name, lambda word: F.struct(word.alias("word"), F.lit(name).alias("list")))

    items = F.flatten(F.array(*map(listed, LISTS)))
    words = explode_list(rows.select("row_key", "lang", items.alias("_items")), "_items", "item", "row_key", "lang")

    def times(name: str) -> Column:
        return F.count_if(F.col("item.list") == name)

    n = F.greatest(times("positive_words"), times("negative_words")) + times("neutral_words")
    return words.groupBy("row_key", "lang", F.col("item.word").alias("word")).agg(n.alias("n"))


def rescore(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """New word lists, their sizes and the score of stored rows with ``row_key``, ``lang`` and three word lists.

    The lists are joined by word, so they may have any size. New lists are in alphabetical order,
    as the store does not tell the order of words across lists.
    """
    flags = word_flags(lexicon)
    words = stored_word_counts(rows).join(flags, ["lang", "word"], "left").where("not coalesce(is_stop, false)")
    positive, negative = F.coalesce("is_positive", F.lit(False)), F.coalesce("is_negative", F.lit(False))
    kinds = dict(zip(LISTS, (positive, negative, ~positive & ~negative)))

    def in_order(condition: Column) -> Column:
        found = F.sort_array(F.collect_list(F.when(condition, F.struct("word", "n"))))
        return F.flatten(F.transform(found, lambda x: F.array_repeat(x["word"], x["n"].cast("int"))))

    counted = words.groupBy("row_key").agg(
        *[in_order(condition).alias(name) for name, condition in kinds.items()],
        *[F.sum(F.when(condition, F.col("n")).otherwise(0)).alias("n_" + name.removesuffix("_words")) for name, condition in kinds.items()],
    )
    out = rows.drop(*LISTS).join(counted, "row_key", "left")
    out = out.withColumns({name: F.coalesce(name, F.array().cast("array<string>")) for name in LISTS})
    sizes = ["n_positive", "n_negative", "n_neutral"]
    out = out.withColumns({name: F.coalesce(name, F.lit(0)).cast("long") for name in sizes})
    return out.withColumn("score", score(*[F.col(name) for name in sizes]))


def rescore_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the whole legacy store anew with the present word lists.

    Writes the rows with their new lists under ``out_dir``, and beside them, as ``quarantine``,
    those that lack a word list and so cannot be scored. Returns old and new scores.
    """
    out_dir = out_dir or job_dir(spark, "rescored")
    typed = typed_store_rows(live_with_campaigns(spark, data_dir).where("campaign_id is not null")).withColumnRenamed("score", "old_score")
    langs = read_table(spark, data_dir, "campaigns").select("campaign_id", resolve_lang(F.col("lang")).alias("lang"))
    complete = " and ".join(f"{name} is not null" for name in LISTS)
    typed.join(langs, "campaign_id").withColumn("complete", F.expr(complete)).write.mode("overwrite").parquet(f"{out_dir}/read")
    rows = spark.read.parquet(f"{out_dir}/read")
    rows.where("not complete").drop("complete").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    rescored = rescore(rows.where("complete").drop("complete"), read_table(spark, data_dir, "lexicon"))
    rescored.write.mode("overwrite").parquet(f"{out_dir}/scored")
    return spark.read.schema(rescored.schema).parquet(f"{out_dir}/scored").select(
        "row_key", "campaign_id", "old_score", "n_positive", "n_negative", "n_neutral", "score"
    )
