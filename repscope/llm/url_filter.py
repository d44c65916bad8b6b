"""URL filter: allow and block rules for hosts and paths, matched by hashed expressions.

Each URL is expanded into expressions, one for each suffix of its host and each folder of
its path. Rules are keyed in the same form. An equi-join on a short prefix of the
expressions' SHA-256 digests finds candidates, the full digest confirms them, and the
longest rule decides. Expansion goes no deeper than the rules do, so its size depends on
the rules and not on the URL.

Results for odd input: a null URL or one without ``://`` has an empty host and path and
gets the default verdict; repeated rows give repeated results; other columns are ignored;
without rules every URL gets the default verdict.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffixes(host: Column, most_labels: int) -> Column:
    """The host and its parent domains that have at most ``most_labels`` labels."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels))), lambda n: F.array_join(F.slice(labels, -n, n), "."))


def path_folders(path: Column, most_depth: int) -> Column:
    """The path's beginnings that end in ``/``, or are empty, with at most ``most_depth`` slashes."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(most_depth))), lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))))


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), folder), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, the ``rule`` that decided (or null) and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if
    the URL's path starts with the rule's. The longest rule wins; of equally long ones, that
    with the longer host.
    """
    keyed = rules.select(
        F.lower("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"),
        F.regexp_extract("path", r"(?s)^(.*/)?", 0).alias("folder"),
    ).where("rule_host is not null and rule_path is not null")
    most = keyed.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("folder", "/")) - 1)).first()
    keyed = keyed.withColumn("digests", F.array(_digest(F.col("rule_host"), F.col("folder")))).select(
        F.explode("digests").alias("rule_digest"), "rule_host", "rule_path", "rule_verdict"
    ).withColumn("prefix", F.left("rule_digest", F.lit(PREFIX_DIGITS)))
    parts = pages.select(F.col(id_column), url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"))
    expressions = F.flatten(F.transform(host_suffixes(F.col("host"), most[0] or 1), lambda host: F.transform(path_folders(F.col("path"), most[1] or 0), lambda folder: _digest(host, folder))))
    rank = F.struct(F.length(F.concat("rule_host", "rule_path")), F.length("rule_host"), "rule_host", "rule_path", "rule_verdict")
    # Equal URLs are judged once, so a frequent one costs no more than a rare one.
    best = (
        parts.select("host", "path").distinct().select("host", "path", F.explode(expressions).alias("digest"))
        .withColumn("prefix", F.left("digest", F.lit(PREFIX_DIGITS)))
        .join(keyed, "prefix").where((F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path"))
        .groupBy("host", "path").agg(F.max(rank).alias("best"))
        .select("host", "path", F.concat("best.rule_host", "best.rule_path").alias("rule"), F.col("best.rule_verdict").alias("rule_verdict"))
    )
    return parts.join(best, ["host", "path"], "left").select(id_column, "host", "path", "rule", F.coalesce("rule_verdict", F.lit(default)).alias("verdict"))
