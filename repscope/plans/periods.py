"""Jobs on when a campaign's posts were written: bursts, and reports over any period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repscope.functions.formats import exact_sum
from repscope.operators.bursts import bursts
from repscope.operators.summaries import SUMMARY_SCHEMA, hourly_summaries, report_of_summaries
from repscope.plans.campaigns import campaign_rows
from repscope.session import job_dir


def campaign_bursts(spark: SparkSession, data_dir: str, gap_seconds: float = 60) -> DataFrame:
    """Each campaign's bursts of posts, with their start, end, posts and mean score."""
    moments = campaign_rows(spark, data_dir).groupBy("campaign_id", "ts").agg(F.count("*").alias("n_posts"), exact_sum(F.col("score")).alias("score_sum"))
    return bursts(moments, gap_seconds)


def write_summaries(rows: DataFrame, path: str) -> None:
    """Store the hourly summaries of scored campaign rows by day.  Days that ``rows`` hold are replaced."""
    (hourly_summaries(rows).repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def report_of_period(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """The report of each campaign from ``start`` up to ``end`` (whole UTC hours), from stored summaries alone."""
    first, last = (F.to_timestamp(F.lit(t)) for t in (start, end))
    summaries = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    return report_of_summaries(summaries.where(F.col("day").between(F.to_date(first), F.to_date(last)) & (F.col("hour") >= first) & (F.col("hour") < last)))


def period_report(spark: SparkSession, data_dir: str, start: str = "2024-03-11 00:00:00", end: str = "2024-03-18 00:00:00", out_dir: str | None = None) -> DataFrame:
    """Sum up all scored posts by hour, then report on one period from the summaries."""
    out_dir = out_dir or job_dir(spark, "summaries")
    rows = campaign_rows(spark, data_dir).select("campaign_id", "ts", "author_id", "score", "positive_words", "negative_words")
    rows.write.mode("overwrite").parquet(f"{out_dir}/rows")
    write_summaries(spark.read.schema(rows.schema).parquet(f"{out_dir}/rows"), f"{out_dir}/hours")
    return report_of_period(spark, f"{out_dir}/hours", start, end)
