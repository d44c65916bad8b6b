"""Physical plans: scoring stays in one narrow stage with one tokeniser."""

from __future__ import annotations

import re

from repscope.operators.scoring import score_posts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_has_no_shuffle_no_python_and_one_tokeniser(spark):
    posts = spark.createDataFrame([(1, "en", "good day")], "post_id long, lang string, text string")
    lex = spark.createDataFrame([("en", "positive", "good"), ("en", "stop", "the")], "lang string, kind string, word string")
    plan = _plan(score_posts(posts, lex))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert len(re.findall(r"split\(", plan)) == 1


def test_join_form_is_only_used_on_request(spark):
    posts = spark.createDataFrame([(1, "en", "good day")], "post_id long, lang string, text string")
    lex = spark.createDataFrame([("en", "positive", "good")], "lang string, kind string, word string")
    assert "Join" not in _plan(score_posts(posts, lex))
    assert "Join" in _plan(score_posts(posts, lex, method="join"))
