"""Jobs auditing the word lists themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repscope.functions.text import has_unmatchable_char
from repscope.sources.lexicon import load_lexicon
from repscope.sources.tables import read_table


def unmatchable(word) -> F.Column:
    """True for entries no token can equal: they contain a delimiter or a code
    point above U+FFFF, change when lower-cased, or contain a link start
    (``http`` followed by a non-whitespace character).  The empty entry can
    match the leading empty token, so it is matchable."""
    return has_unmatchable_char(word) | (F.lower(word) != word) | word.rlike(r"http[^ \t\n\x0B\f\r]")


def lexicon_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language and kind: entries, distinct entries, entries that can
    never match, polarity entries also in the stop list, and entries in both
    polarity lists."""
    raw = read_table(spark, data_dir, "lexicon")
    entries = raw.groupBy("lang", "kind").agg(F.count(F.lit(1)).alias("entries"))
    lex = load_lexicon(raw)
    kinds = lex.groupBy("lang", "word").agg(
        F.max(F.col("kind") == "stop").alias("_stop"),
        F.max(F.col("kind") == "positive").alias("_pos"),
        F.max(F.col("kind") == "negative").alias("_neg"),
    )
    flagged = lex.join(kinds, ["lang", "word"])
    polar = F.col("kind").isin("positive", "negative")
    stats = flagged.groupBy("lang", "kind").agg(
        F.count(F.lit(1)).alias("distinct_entries"),
        F.count_if(unmatchable(F.col("word"))).alias("unmatchable"),
        F.count_if(polar & F.col("_stop")).alias("also_stop"),
        F.count_if(polar & F.col("_pos") & F.col("_neg")).alias("in_both"),
    )
    return entries.join(stats, ["lang", "kind"]).select(
        "lang", "kind", "entries", "distinct_entries", "unmatchable", "also_stop", "in_both"
    )


def lexicon_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words filed under more than one kind in a language, with those kinds."""
    lex = load_lexicon(read_table(spark, data_dir, "lexicon"))
    kinds = lex.groupBy("lang", "word").agg(F.sort_array(F.collect_set("kind")).alias("kinds"))
    return kinds.where(F.size("kinds") > 1)


# DuckDB SQL stating what the lexicon jobs return; the table is a view named lexicon.
LOAD_LEXICON_SQL = "SELECT DISTINCT lang, kind, word FROM lexicon"

LEXICON_OVERLAP_SQL = """
SELECT lang, word, list_sort(list_distinct(list(kind))) AS kinds
FROM lexicon GROUP BY lang, word HAVING count(DISTINCT kind) > 1
"""

LEXICON_AUDIT_SQL = r"""
WITH lex AS (SELECT DISTINCT lang, kind, word FROM lexicon),
flags AS (
  SELECT lang, word, bool_or(kind = 'stop') AS is_stop, bool_or(kind = 'positive') AS is_pos,
         bool_or(kind = 'negative') AS is_neg
  FROM lex GROUP BY lang, word),
stats AS (
  SELECT l.lang, l.kind, count(*) AS distinct_entries,
    count(*) FILTER (WHERE regexp_matches(l.word,
        '[ \t\n\x0B\f\r\x{FE0F}\[\]:,;''.<>=+!?\-/*@#|&()"“‘’»–❤⛽✅]|[\x{10000}-\x{10FFFF}]|http[^ \t\n\x0B\f\r]')
      OR lower(l.word) <> l.word) AS unmatchable,
    count(*) FILTER (WHERE l.kind IN ('positive', 'negative') AND f.is_stop) AS also_stop,
    count(*) FILTER (WHERE l.kind IN ('positive', 'negative') AND f.is_pos AND f.is_neg) AS in_both
  FROM lex l JOIN flags f USING (lang, word) GROUP BY l.lang, l.kind),
entries AS (SELECT lang, kind, count(*) AS entries FROM lexicon GROUP BY lang, kind)
SELECT lang, kind, entries, distinct_entries, unmatchable, also_stop, in_both FROM entries JOIN stats USING (lang, kind)
"""
