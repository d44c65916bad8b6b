"""Golden posts: each score branch and each text quirk of the scorer."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from repscope.functions.scoring import py_score
from repscope.functions.text import py_tokenize
from repscope.operators.scoring import score_posts

STOP = ["the", "not", "well", "rt", "i", "it", "for"]
POSITIVE = ["good", "great", "love", "well", "wicked", "zest for life"]
NEGATIVE = ["bad", "awful", "wicked"]

# (text, tokens before stop-word removal, P, N, Z, score)
GOLDEN = [
    ("Good", ["good"], 1, 0, 0, 100.0),
    ("good phone", ["good", "phone"], 1, 0, 1, 50.0),
    ("good phone case screen", ["good", "phone", "case", "screen"], 1, 0, 3, 33.33),
    ("good great phone", ["good", "great", "phone"], 2, 0, 1, 200.0),
    ("bad", ["bad"], 0, 1, 0, -100.0),
    ("bad phone", ["bad", "phone"], 0, 1, 1, -50.0),
    ("bad awful phone case screen", ["bad", "awful", "phone", "case", "screen"], 0, 2, 3, -66.67),
    ("good bad phone", ["good", "bad", "phone"], 1, 1, 1, 0.0),
    ("the phone", ["the", "phone"], 0, 0, 1, 0.0),
    ("good good bad phone case screen", ["good", "good", "bad", "phone", "case", "screen"], 2, 1, 3, 66.67),
    ("#good", ["", "good"], 1, 0, 1, 50.0),
    ("good!!!", ["good"], 1, 0, 0, 100.0),
    ("", [""], 0, 0, 1, 0.0),
    ("!!!", [], 0, 0, 0, 0.0),
    ("good\nphone", ["goodphone"], 0, 0, 1, 0.0),
    ("good http://t.co/x\nbad phone", ["good", "phone"], 1, 0, 1, 50.0),
    ("good\U0001F600great", ["goodgreat"], 0, 0, 1, 0.0),
    ("good❤great", ["good", "great"], 2, 0, 0, 100.0),
    ("“good”", ["", "good”"], 0, 0, 2, 0.0),
    ("not good", ["not", "good"], 1, 0, 0, 100.0),
    ("well", ["well"], 0, 0, 0, 0.0),
    ("wicked good", ["wicked", "good"], 2, 1, 0, 100.0),
    ("zest for life", ["zest", "for", "life"], 0, 0, 2, 0.0),
    ("http good", ["http", "good"], 1, 0, 1, 50.0),
    ("good phone", ["good phone"], 0, 0, 1, 0.0),
    # A made-up retweet with a made-up account name.
    ("RT @bob: I love it", ["rt", "bob", "i", "love", "it"], 1, 0, 1, 50.0),
]


def _lexicon(spark, lang="en"):
    rows = [(lang, "stop", w) for w in STOP] + [(lang, "positive", w) for w in POSITIVE]
    rows += [(lang, "negative", w) for w in NEGATIVE]
    rows += [(lang, "positive", "good")]  # a repeated entry must count once
    return spark.createDataFrame(rows, "lang string, kind string, word string")


def _posts(spark, lang="en"):
    rows = [Row(post_id=i, lang=lang, text=t) for i, (t, *_rest) in enumerate(GOLDEN)]
    return spark.createDataFrame(rows, "post_id long, lang string, text string")


@pytest.mark.parametrize("text,tokens", [(g[0], g[1]) for g in GOLDEN])
def test_python_tokenizer_matches_golden(text, tokens):
    assert py_tokenize(text) == tokens


@pytest.mark.parametrize("method", ["array", "join"])
def test_golden_scores(spark, method):
    out = score_posts(_posts(spark), _lexicon(spark), method=method).orderBy("post_id").collect()
    assert len(out) == len(GOLDEN)
    for row, (text, tokens, p, n, z, expected) in zip(out, GOLDEN):
        assert row["tokens"] == tokens, text
        assert (row["n_positive"], row["n_negative"], row["n_neutral"]) == (p, n, z), text
        assert row["score"] == expected, text
    total = sum(r["score"] for r in out)
    assert round(total, 2) == 833.33


def test_word_lists_keep_order_and_repeats(spark):
    out = score_posts(_posts(spark), _lexicon(spark)).where("post_id = 9").first()
    assert out["positive_words"] == ["good", "good"]
    assert out["negative_words"] == ["bad"]
    assert out["neutral_words"] == ["phone", "case", "screen"]


def test_other_languages_are_not_scored(spark):
    posts = spark.createDataFrame(
        [(1, "de", "good"), (2, None, "good"), (3, "en", None), (4, "EN", "good")],
        "post_id long, lang string, text string",
    )
    assert score_posts(posts, _lexicon(spark)).count() == 0


def test_each_language_uses_its_own_lists(spark):
    lex = _lexicon(spark, "en").union(
        spark.createDataFrame([("fr", "positive", "bon"), ("fr", "stop", "bon")], "lang string, kind string, word string")
    )
    posts = spark.createDataFrame(
        [(1, "fr", "bon good"), (2, "en", "bon good")], "post_id long, lang string, text string"
    )
    out = {r["post_id"]: r for r in score_posts(posts, lex).collect()}
    assert out[1]["positive_words"] == [] and out[1]["neutral_words"] == ["good"]
    assert out[2]["positive_words"] == ["good"] and out[2]["neutral_words"] == ["bon"]


@pytest.mark.parametrize("p,n,z,expected", [(23, 0, 160, 14.37), (2, 0, 3, 66.67), (2, 0, 1, 200.0)])
def test_rounding_divides_first(spark, p, n, z, expected):
    assert py_score(p, n, z) == expected
    text = " ".join(["good"] * p + ["bad"] * n + ["x"] * z)
    posts = spark.createDataFrame([(1, "en", text)], "post_id long, lang string, text string")
    assert score_posts(posts, _lexicon(spark)).first()["score"] == expected


@pytest.mark.parametrize("text", [
    "a http://x\U0001F600y b", "htt\U0001F600p://x b", "\U0001F600http://x b", "http\U0001F600 b",
    "xhttp://a\nb c", "http", "http http://z", "a\U0001F600\U0001F601b",
])
def test_cleaning_follows_the_rule_in_order(spark, text):
    import re

    from pyspark.sql import functions as F

    from repscope.functions.text import clean_text

    two = re.sub("[\U00010000-\U0010ffff]", "", re.sub(r"http[^ \t\n\x0b\x0c\r]+", "", text.lower().replace("\n", "")))
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(clean_text(F.col("t"))).first()[0] == two
