"""The quality classifier on made-up texts."""

import random

from repscope.llm.quality_classifier import score_quality, train_quality_model

SYLLABLES = "ba ne ti ro lu sa ke mo".split()


def text(choose, good):
    words = ["".join(choose.choices(SYLLABLES, k=choose.randint(1, 3))) + ("" if good else choose.choice(["@@", "~~", "}"])) for _ in range(choose.randint(15, 60))]
    return " ".join(words)


def test_held_out_accuracy(spark, odd_docs):
    choose = random.Random(2)
    rows = [(i, text(choose, i % 4 > 0), int(i % 4 > 0)) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 300] + [(None, 1), (7, None)], "doc_id long, quality int")
    model = train_quality_model(docs, labels)
    scored = {r.doc_id: r for r in score_quality(docs, model).collect()}
    assert sum(scored[i].predicted == q for i, _, q in rows if i >= 300) >= 295
    assert all(0 <= r.score <= 1 for r in scored.values())
    again = {r.doc_id: r.score for r in score_quality(docs, train_quality_model(docs, labels)).collect()}
    assert again == {i: r.score for i, r in scored.items()}
    odd = score_quality(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(r.score is not None for r in odd)


def test_labels_of_one_class_give_their_share(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    ones = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert {r.predicted for r in score_quality(docs, train_quality_model(docs, ones)).collect()} == {1}
    assert {round(r.score, 6) for r in score_quality(docs, train_quality_model(docs, ones.limit(0))).collect()} == {0.5}
