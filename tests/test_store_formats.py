"""The legacy store: live rows, the report and its JSON, keys and cells."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from repscope.functions.formats import exact_sum, parse_decimal, round_mean, row_key, shortest_decimal

STORE = "row_key string, written_at timestamp, written_minute string, positive_words string, " \
        "negative_words string, neutral_words string, eval string"
T0 = dt.datetime(2024, 1, 1)


def _store(spark, rows):
    return spark.createDataFrame(rows, STORE)


@pytest.mark.parametrize("values,expected", [
    (["1.005"], 1.01), (["2.675"], 2.68), (["-2.675"], -2.68), (["0.1", "0.2"], 0.15),
    (["1", "2", "2"], 1.67), (["-1", "-2", "-2"], -1.67), (["0.004"], 0.0), (["33.33", "33.33", "33.34"], 33.33),
])
def test_mean_is_rounded_exactly(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.agg(round_mean(exact_sum(F.col("v")), F.count("v")).alias("m")).first()["m"]
    assert out == expected


@pytest.mark.parametrize("value,text", [
    (50.0, "50.0"), (-66.67, "-66.67"), (200.0, "200.0"), (0.0, "0.0"), (14.37, "14.37"), (0.1, "0.1"),
    (10000000.0, "10000000.0"), (-0.5, "-0.5"),
])
def test_shortest_decimal(spark, value, text):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(shortest_decimal(F.col("x"))).first()[0] == text


def test_row_key_pads_milliseconds_to_two_digits(spark):
    df = spark.createDataFrame(
        [("c1", dt.datetime(2024, 1, 1, 0, 0, 1, 5000)), ("c1", dt.datetime(2024, 1, 1, 0, 0, 1, 123000))],
        "c string, ts timestamp",
    )
    assert [r[0] for r in df.select(row_key(F.col("c"), F.col("ts"))).collect()] == [
        "c12024010100000105", "c120240101000001123",
    ]


def test_scored_table_rerun_replaces_rows(spark, data_root, tmp_path):
    import os

    from repscope.plans import campaigns

    data_dir = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "scored")
    first = campaigns.score_campaigns(spark, data_dir, out).count()
    again = campaigns.score_campaigns(spark, data_dir, out)
    assert again.count() == first
    assert again.select("campaign_id", "post_id").distinct().count() == first
    assert sorted(os.listdir(out))[0].startswith("campaign_id=") or "_SUCCESS" in os.listdir(out)


def test_export_writes_legacy_cells(spark, data_root, tmp_path):
    import os

    from repscope.plans import campaigns

    data_dir = os.path.join(data_root, "odd")
    rows = {(r["row_key"], r["post_id"]): r for r in campaigns.campaign_rows(spark, data_dir).collect()}
    exported = campaigns.export_legacy_store(spark, data_dir, str(tmp_path / "legacy")).collect()
    assert len(exported) == len(rows)
    for e in exported:
        r = rows[(e["row_key"], e["post_id"])]
        assert e["positive_words"] == ",".join(r["positive_words"])
        assert e["neutral_words"] == ",".join(r["neutral_words"])
        assert float(e["eval"]) == r["score"] and "e" not in e["eval"].lower() and "." in e["eval"]
        assert e["written_minute"] == r["ts"].strftime("%Y-%m-%d-%H-%M")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_twice_equals_one_full_scoring(spark, data_root, tmp_path, folder):
    import os

    from repscope.plans import campaigns

    data_dir = os.path.join(data_root, folder)
    merged = campaigns.upsert_scored(spark, data_dir, out_dir=str(tmp_path / "upsert"))
    full = campaigns.score_campaigns(spark, data_dir, str(tmp_path / "full"))
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_upsert_removes_posts_from_campaigns_that_they_leave(spark, tmp_path):
    from repscope.plans import campaigns

    def at(day):
        return dt.datetime(2024, 3, day)

    # Made up for the test: posts 1 to 4 are delivered again without keyword, text, language or change.
    first = [(i, at(1), at(2), i, "en", "good phone") for i in range(1, 6)]
    again = [(1, at(1), at(12), 1, "en", "good"), (2, at(1), at(12), 2, "en", None), (3, at(1), at(12), 3, None, "good phone"), (4, at(1), at(12), 4, "en", "good phone")]
    tables = {
        "posts": (first + again, "post_id long, created_at timestamp, ingested_at timestamp, author_id long, lang string, text string"),
        "campaigns": ([("phones", "en", "phone", at(1)), ("all", "en", None, at(1))], "campaign_id string, lang string, keywords string, created_at timestamp"),
        "lexicon": ([("en", "positive", "good")], "lang string, kind string, word string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    merged = campaigns.upsert_scored(spark, str(tmp_path), out_dir=f"{tmp_path}/upsert")
    assert {(r.campaign_id, r.post_id) for r in merged.collect()} == {("phones", 4), ("phones", 5), ("all", 1), ("all", 4), ("all", 5)}
    full = campaigns.score_campaigns(spark, str(tmp_path), f"{tmp_path}/full")
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_means_keep_all_digits_of_a_score(spark):
    """Three scores whose mean lies just below a half only by their ninth place."""
    rows = spark.createDataFrame([("0.004999999",), ("0.005",), ("0.005",)], "eval string")
    score = parse_decimal(F.col("eval"))
    assert rows.agg(round_mean(exact_sum(score), F.count(score))).first()[0] == 0.0
