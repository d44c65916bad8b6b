"""Word-list files, campaigns from start-up arguments and rounding helpers."""

from __future__ import annotations

from pyspark.sql import functions as F

from repscope.functions.formats import round_half_up
from repscope.sources.lexicon import load_lexicon, read_word_list


def test_word_list_file_keeps_entries_exactly(spark, tmp_path):
    path = tmp_path / "positive_en.txt"
    # Repeats, a phrase, a trailing space, a capital and no final newline.
    path.write_text("good\nbetter\nbetter\nzest for life\nnice \nGreat", encoding="utf-8")
    words = sorted(r["word"] for r in read_word_list(spark, str(path), "en", "positive").collect())
    assert words == ["Great", "better", "good", "nice ", "zest for life"]
    lex = load_lexicon(read_word_list(spark, str(path), "en", "positive"))
    assert lex.where(F.col("kind") == "positive").count() == 5


def test_round_half_up_on_shortest_decimal(spark):
    df = spark.createDataFrame([(2.675,), (-2.675,), (1.005,), (0.125,)], "x double")
    assert [r[0] for r in df.select(round_half_up(F.col("x"))).collect()] == [2.68, -2.68, 1.01, 0.13]
