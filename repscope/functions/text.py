"""Text cleaning and tokenisation as Spark column expressions.

Everything here is a built-in expression, so it runs inside whole-stage
code generation, per row, with no shuffle and no Python worker.

The rules are exact, quirks included:

* text is lower-cased with full Unicode case mapping (no locale rules);
* every line feed is deleted (which glues the words on either side);
* ``http`` plus the non-empty run of non-whitespace after it is deleted, even
  inside a word, so a link that ends a line swallows the next line's first word;
* every code point above U+FFFF (most emoji) is deleted, which also glues words;
* the rest is split at runs of delimiter characters.  A leading empty token is
  kept, trailing empty tokens are dropped, so ``''`` gives ``['']``,
  ``'#good'`` gives ``['', 'good']`` and ``'!!!'`` gives no token at all.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Token delimiters of the scorer: the six ASCII whitespace characters (space, TAB,
# LF, VT, FF, CR), the variation selector U+FE0F, then the punctuation and symbols.
WHITESPACE_DELIMITERS = " \t\n\x0b\x0c\r"
OTHER_DELIMITERS = "\ufe0f" + "[]:,;'.<>=+!?-/*@#|&()\"“‘’»–❤⛽✅"
DELIMITERS = WHITESPACE_DELIMITERS + OTHER_DELIMITERS


def _java_class(chars: str) -> str:
    """A Java regex character class matching exactly ``chars``."""
    return "[" + "".join(f"\\x{{{ord(c):X}}}" for c in chars) + "]"


DELIMITER_CLASS = _java_class(DELIMITERS)
DELIMITER_RUN = DELIMITER_CLASS + "+"
# Whitespace for the link rule is ASCII whitespace, as in Java's ``\s``.
LINK_PATTERN = "http[^" + "".join(f"\\x{{{ord(c):X}}}" for c in WHITESPACE_DELIMITERS) + "]+"
ASTRAL_PATTERN = "[\\x{10000}-\\x{10FFFF}]"

# The same rules for Python-side checks (tests and small helpers).
PY_DELIMITER_RUN = re.compile("[" + re.escape(DELIMITERS) + "]+")
PY_LINK = re.compile("http[^" + re.escape(WHITESPACE_DELIMITERS) + "]+")
PY_ASTRAL = re.compile("[\U00010000-\U0010ffff]")


def lower_text(text: Column) -> Column:
    """Lower-case with full Unicode case mapping; accents and symbols stay."""
    return F.lower(text)


# Links and astral code points in one pass.  Deleting astral code points
# after links can only join pieces into a new "http" that neither order
# removes, and a link containing an astral code point is removed whole either
# way, so one left-to-right pass equals the two passes.
LINK_OR_ASTRAL_PATTERN = LINK_PATTERN + "|" + ASTRAL_PATTERN


def clean_text(text: Column) -> Column:
    """Lower-case, then delete line feeds, links and code points above U+FFFF."""
    no_lf = F.replace(lower_text(text), F.lit("\n"), F.lit(""))
    return F.regexp_replace(no_lf, LINK_OR_ASTRAL_PATTERN, "")


# Every delimiter other than the space, mapped to a space before splitting.
_NON_SPACE_DELIMITERS = DELIMITERS.replace(" ", "")


def split_pieces(cleaned: Column) -> Column:
    """Split cleaned text at every delimiter; keeps the empty pieces.

    Delimiters are first mapped to a space (a per-character table lookup, no
    regular expression), and the text is then split at single spaces, which
    the JVM does without a regex engine; together about 40% cheaper than a
    regex split at delimiter runs.  The pieces differ from a split at runs
    only by extra empty pieces, which :func:`tokens_from_pieces` drops.
    """
    spaced = F.translate(cleaned, _NON_SPACE_DELIMITERS, " " * len(_NON_SPACE_DELIMITERS))
    return F.split(spaced, " ", -1)


def tokens_from_pieces(pieces: Column, words: Column) -> Column:
    """The token list from the raw ``pieces`` and ``words``, the pieces with
    empties removed.

    A split keeps empty pieces at both ends (and, splitting at single
    delimiters, between adjacent ones); the rule keeps only a leading empty
    token.  So every empty piece is removed and a leading one is put back when
    the text starts with a delimiter and has a real token.  Text with no token
    gives ``['']`` when it was empty (one piece) and ``[]`` otherwise (two or
    more empty pieces).
    """
    empty = F.array().cast("array<string>")
    return (
        F.when(F.size(words) == 0, F.when(F.size(pieces) == 1, F.array(F.lit(""))).otherwise(empty))
        .when(F.element_at(pieces, 1) == "", F.concat(F.array(F.lit("")), words))
        .otherwise(words)
    )


def tokenize(text: Column) -> Column:
    """Clean ``text`` and split it into the scorer's ordered token list.

    As one expression the split appears several times; on DataFrames use
    :func:`with_tokens`, which computes it once per row.
    """
    pieces = split_pieces(clean_text(text))
    return tokens_from_pieces(pieces, F.array_remove(pieces, ""))


def with_tokens(df: DataFrame, text_col: str = "text", out_col: str = "tokens") -> DataFrame:
    """Add the ordered token list of ``text_col``, splitting each text once."""
    return (
        df.withColumn("_pieces", split_pieces(clean_text(F.col(text_col))))
        .withColumn("_words", F.array_remove(F.col("_pieces"), ""))
        .withColumn(out_col, tokens_from_pieces(F.col("_pieces"), F.col("_words")))
        .drop("_pieces", "_words")
    )


def keyword_tokens(keyword: Column) -> Column:
    """Tokens of one keyword alternative: cleaned like post text, empties dropped."""
    return F.array_remove(split_pieces(clean_text(keyword)), "")


def py_clean_text(text: str) -> str:
    """Python twin of :func:`clean_text`, for tests and brute-force checks."""
    t = text.lower().replace("\n", "")
    t = PY_LINK.sub("", t)
    return PY_ASTRAL.sub("", t)


def py_tokenize(text: str) -> list[str]:
    """Python twin of :func:`tokenize`, written the other way round, as Java's
    ``String.split`` behaves: no delimiter gives the text itself, otherwise
    split and drop every trailing empty piece, keeping a leading one."""
    cleaned = py_clean_text(text)
    if not PY_DELIMITER_RUN.search(cleaned):
        return [cleaned]
    pieces = PY_DELIMITER_RUN.split(cleaned)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def has_unmatchable_char(word: Column) -> Column:
    """True when ``word`` contains a delimiter or a code point above U+FFFF."""
    return word.rlike(DELIMITER_CLASS) | word.rlike(ASTRAL_PATTERN)
