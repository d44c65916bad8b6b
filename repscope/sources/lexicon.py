"""Word lists: loading, language resolution and bounded in-memory sets.

A lexicon is a table ``(lang, kind, word)`` with kind ``stop``, ``positive``
or ``negative``.  Entries are used exactly as listed: no trimming, case or
Unicode folding, and phrases stay whole (so they can never equal a token).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Languages that have word lists; any other requested language means English.
LEXICON_LANGS = ("en", "fr", "es", "pt")
DEFAULT_LANG = "en"
KINDS = ("stop", "positive", "negative")

# Largest lexicon (distinct entries) held as hashed in-memory sets inside the
# scoring expressions.  Larger lexicons are joined instead.
MAX_INLINE_ENTRIES = 200_000


def load_lexicon(lexicon: DataFrame) -> DataFrame:
    """One row per distinct ``(lang, kind, word)``, entries kept exactly."""
    return lexicon.select("lang", "kind", "word").where(
        F.col("lang").isNotNull() & F.col("kind").isNotNull() & F.col("word").isNotNull()
    ).distinct()


def read_word_list(spark: SparkSession, path: str, lang: str, kind: str) -> DataFrame:
    """Read a word-list text file (one entry per line) as lexicon rows."""
    return (
        spark.read.text(path)
        .select(F.lit(lang).alias("lang"), F.lit(kind).alias("kind"), F.col("value").alias("word"))
        .distinct()
    )


def resolve_lang(lang: Column) -> Column:
    """A campaign's language: its tag when it is exactly a lexicon language,
    otherwise English (so 'EN', 'fr ', 'de', '' and null all mean en)."""
    return F.when(lang.isin(*LEXICON_LANGS), lang).otherwise(F.lit(DEFAULT_LANG))


def word_flags(lexicon: DataFrame) -> DataFrame:
    """One row per ``(lang, word)`` with ``is_stop``, ``is_positive`` and
    ``is_negative`` flags: the lookup side of the join form of scoring."""
    lex = load_lexicon(lexicon)
    return lex.groupBy("lang", "word").agg(
        F.max(F.col("kind") == "stop").alias("is_stop"),
        F.max(F.col("kind") == "positive").alias("is_positive"),
        F.max(F.col("kind") == "negative").alias("is_negative"),
    )


@dataclass
class InlineLexicon:
    """Word sets per language and kind, small enough to inline as hash sets."""

    sets: dict[tuple[str, str], list[str]] = field(default_factory=dict)

    def words(self, lang: str, kind: str) -> list[str]:
        return self.sets.get((lang, kind), [])

    @property
    def size(self) -> int:
        return sum(len(v) for v in self.sets.values())


def inline_lexicon(lexicon: DataFrame, max_entries: int = MAX_INLINE_ENTRIES) -> InlineLexicon | None:
    """Fetch the distinct lexicon entries of the lexicon languages when there
    are at most ``max_entries`` of them, else ``None`` (use the join form).

    At most ``max_entries + 1`` rows ever reach the driver, so the size bound
    holds whatever the table holds.
    """
    lex = load_lexicon(lexicon).where(F.col("lang").isin(*LEXICON_LANGS) & F.col("kind").isin(*KINDS))
    rows = lex.limit(max_entries + 1).collect()
    if len(rows) > max_entries:
        return None
    out = InlineLexicon()
    for r in rows:
        out.sets.setdefault((r["lang"], r["kind"]), []).append(r["word"])
    for key in out.sets:
        out.sets[key].sort()
    return out
