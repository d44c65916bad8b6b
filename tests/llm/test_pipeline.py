"""The corpus pipeline on a small made-up table."""

import random

import corpus_pipeline

WORDS = [a + b for a in "har win bo tra shop stre sal smo chim roof".split() for b in "bour ter at der s et ty ke ney tops".split()]


def test_each_stage_takes_effect(spark, vocabularies, tmp_path):
    choose = random.Random(6)
    texts = [" ".join(choose.choices(WORDS, k=120)) for _ in range(5)]
    passage = " ".join(choose.choices(WORDS, k=40))
    rows = [
        (1, texts[0]), (2, texts[1]), (3, texts[1] + " more"), (4, f"{texts[2]} {passage}"), (5, f"{texts[3]} call +1 (202) 555-0143"),
        (6, "too short"), (7, None), (8, ""), (None, texts[4]),
    ]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id for r in docs.collect()})
    assert kept == [{1, 2, 3, 4, 5, None}, {1, 2, 4, 5, None}, {1, 2, 5, None}, {1, 2, 5, None}]
    assert "555-0143" not in docs.where("doc_id = 5").first().text
    assert all(r.n_chars == len(r.text) for r in docs.collect())
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 2, 5, None}
    assert all(stage(spark, docs.limit(0), str(tmp_path)).count() == 0 for _, stage in corpus_pipeline.STAGES)
