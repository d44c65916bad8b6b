"""Properties of tokenising and scoring on generated text."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from repscope.functions.scoring import py_score
from repscope.functions.text import DELIMITERS, py_tokenize, with_tokens
from repscope.operators.scoring import score_posts

WORDS = ["good", "bad", "ok", "http", "https://x.y/z", "Ünï", "İx", "ΣΑΣ", "the", "", "\U0001F600", "a b",
         "“q”", "«x»", "don't", "#tag", "@who", "1.5"]
PIECES = st.sampled_from(WORDS) | st.sampled_from(list(DELIMITERS)) | st.sampled_from(["\n", "  ", "!!!", "–"])
TEXTS = st.lists(st.lists(PIECES, max_size=12).map("".join), min_size=20, max_size=40)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(texts=TEXTS)
def test_spark_tokens_equal_python_tokens(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    got = {r["id"]: r["tokens"] for r in with_tokens(df).collect()}
    for i, t in enumerate(texts):
        assert got[i] == py_tokenize(t), repr(t)
        assert all(tok == "" or not any(c in DELIMITERS for c in tok) for tok in got[i])
        assert all(tok != "" for tok in got[i][1:])


def _lexicon(spark, positive, negative):
    rows = [("en", "stop", "the")] + [("en", "positive", w) for w in positive]
    rows += [("en", "negative", w) for w in negative]
    return spark.createDataFrame(rows, "lang string, kind string, word string")


@SETTINGS
@given(texts=TEXTS)
def test_swapping_polarity_lists_negates_scores(spark, texts):
    posts = spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts)], "post_id long, lang string, text string")
    pos, neg = ["good", "ok", "ünï"], ["bad", "http", "ok"]
    a = {r["post_id"]: r["score"] for r in score_posts(posts, _lexicon(spark, pos, neg)).collect()}
    b = {r["post_id"]: r["score"] for r in score_posts(posts, _lexicon(spark, neg, pos)).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == -b[k] or (a[k] == 0 and b[k] == 0)


@SETTINGS
@given(texts=TEXTS)
def test_repartitioning_changes_nothing(spark, texts):
    posts = spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts)], "post_id long, lang string, text string")
    lex = _lexicon(spark, ["good"], ["bad"])
    cols = ["post_id", "positive_words", "negative_words", "neutral_words", "score"]
    one = score_posts(posts.coalesce(1), lex).select(*cols)
    many = score_posts(posts.repartition(7), lex).select(*cols)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


@given(p=st.integers(0, 300), n=st.integers(0, 300), z=st.integers(0, 2000))
@settings(max_examples=300, deadline=None)
def test_score_rule_is_antisymmetric(p, n, z):
    assert py_score(p, n, z) == -py_score(n, p, z) or py_score(p, n, z) == 0


def test_score_rule_grid_matches_spark(spark):
    rows = [(p, n, z) for p in range(0, 25) for n in range(0, 25) for z in range(0, 170, 7)]
    df = spark.createDataFrame(rows, "p int, n int, z int")
    from repscope.functions.scoring import score

    got = df.select("p", "n", "z", score(F.col("p"), F.col("n"), F.col("z")).alias("s")).collect()
    for r in got:
        assert r["s"] == py_score(r["p"], r["n"], r["z"]), (r["p"], r["n"], r["z"])
