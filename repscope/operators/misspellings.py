"""Posts that miss a campaign because they misspell its keywords.

Two words that differ by one edit share a form with at most one character left out.  So
misspelled words meet their keyword in an equi-join on these forms, and no word is compared
with all others.  The join takes the distinct words of all posts, not the posts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repscope.functions.arrays import explode_list
from repscope.operators.campaigns import MAX_BROADCAST_BYTES, alternatives, keyword_bytes


def shortened_forms(word: Column) -> Column:
    """The word itself and each form with one character left out."""
    every = F.sequence(F.lit(1), F.length(word))
    return F.array_distinct(F.concat(F.array(word), F.transform(every, lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))))


def one_edit_apart(a: Column, b: Column) -> Column:
    """True if one character is added, removed or replaced, or two neighbours are swapped."""
    def swapped(i: Column) -> Column:
        return F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a)))

    swap = (F.length(a) == F.length(b)) & F.exists(F.sequence(F.lit(1), F.length(a)), lambda i: swapped(i) == b)
    return (a != b) & ((F.levenshtein(a, b, 1) == 1) | swap)


def misspellings(words: DataFrame, keywords: DataFrame) -> DataFrame:
    """``keyword`` and its ``spellings``: the ``token`` values of ``words`` one edit away from a ``keyword``."""
    longest = keywords.agg(F.max(F.length("keyword"))).first()[0] or 0
    words = words.where(F.length("token").between(1, longest + 1)).distinct()
    forms = words.select("token", F.explode(shortened_forms(F.col("token"))).alias("form"))
    wanted = keywords.select("keyword", F.explode(shortened_forms(F.col("keyword"))).alias("form"))
    near = forms.join(wanted, "form").where(one_edit_apart(F.col("token"), F.col("keyword")))
    return near.groupBy("keyword").agg(F.collect_set("token").alias("spellings"))


def misspelled_mentions(posts: DataFrame, campaigns: DataFrame, min_length: int = 5, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Posts in a campaign's language that hold one of its keyword alternatives only if near spellings count.

    ``posts`` has one row per ``post_id`` with ``lang`` and ``tokens``.  Keyword tokens of at
    least ``min_length`` characters (2 or more) may be misspelled, others must occur as they are.
    Posts that the campaign matches anyway are left out.  Returns ``campaign_id``, ``post_id``
    and ``spellings``, the misspelled tokens of the post in alphabetical order.
    """
    posts = posts.select("post_id", "lang", "tokens")
    alts = alternatives(campaigns).select("campaign_id", F.col("lang").alias("_clang"), "position", F.col("tokens").alias("_needed"))
    needed = alts.select("campaign_id", "_clang", "position", F.explode("_needed").alias("keyword"))
    keywords = needed.where(F.length("keyword") >= min_length).select("keyword").distinct()
    tokens = explode_list(posts, F.array_distinct("tokens"), "token", "post_id", "lang")
    near = misspellings(tokens.select("token"), keywords)
    options = needed.join(near, "keyword", "left").withColumn("spellings", F.coalesce("spellings", F.array().cast("array<string>")))
    options = options.groupBy("campaign_id", "_clang", "position").agg(F.collect_list(F.struct("keyword", "spellings")).alias("_options"))
    exact = alts.groupBy("campaign_id").agg(F.collect_list("_needed").alias("_exact"))
    if keyword_bytes(campaigns) <= max_bytes:
        exact = F.broadcast(exact)

    # Only ids and single tokens meet here; whole posts join once a spelling has been found in them.
    index = options.select("campaign_id", "_clang", "position", F.explode(F.array_distinct(F.flatten("_options.spellings"))).alias("_found"))
    hits = tokens.join(index, (F.col("token") == F.col("_found")) & (F.col("lang") == F.col("_clang")))
    hits = hits.groupBy("post_id", "campaign_id", "position").agg(F.collect_set("token").alias("_spelled"))
    found = hits.join(posts.select("post_id", "tokens"), "post_id").join(options.drop("_clang"), ["campaign_id", "position"])
    found = found.where(F.forall("_options", lambda o: F.array_contains("tokens", o["keyword"]) | F.arrays_overlap("tokens", o["spellings"])))
    found = found.join(exact, "campaign_id").where(~F.exists("_exact", lambda words: F.forall(words, lambda w: F.array_contains("tokens", w))))
    spellings = F.array_sort(F.array_distinct(F.flatten(F.collect_list("_spelled"))))
    return found.groupBy("campaign_id", "post_id").agg(spellings.alias("spellings"))
