"""Near-duplicate join and decontamination against brute-force versions. All texts are made up."""

import random

import numpy as np
import pytest

from repscope.llm import decontamination, jaccard_join

WORDS = [a + b for a in "ba ke li mo nu pa re si to vu".split() for b in "da ge hi jo lu na pe ri so tu".split()]


def grams(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def edited(choose, text, edits):
    words = text.split()
    for _ in range(edits):
        words[choose.randrange(len(words))] = choose.choice(WORDS)
    return " ".join(words)


@pytest.mark.parametrize("block_texts", [1000, 7])
def test_links_and_classes_equal_brute_force(spark, monkeypatch, block_texts):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", block_texts)
    choose = random.Random(3)
    originals = [" ".join(choose.choices(WORDS, k=150)) for _ in range(25)]
    texts = originals + [edited(choose, choose.choice(originals[:6]), choose.randrange(4)) for _ in range(60)] + ["One Two", "one  two", "", None, " "]
    expected, sets = [0] * len(texts), [grams(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                expected[i] += 1
                expected[j] += 1
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, class_id string")
    found = {r.doc_id: r for r in jaccard_join.jaccard_join(docs).collect()}
    assert [found[i].n_links for i in range(len(texts))] == expected
    assert [found[i].class_id for i in range(len(texts))] == root
    assert {r.doc_id for r in jaccard_join.keep_one(docs).collect()} == set(root)


def test_odd_and_empty_tables(spark, odd_docs):
    assert jaccard_join.jaccard_join(odd_docs).count() == odd_docs.count()
    assert jaccard_join.jaccard_join(odd_docs.limit(0)).count() == 0
    assert jaccard_join.keep_one(odd_docs).where("doc_id is null").count() == 1


def test_prefixes_get_shorter_for_more_recall():
    assert jaccard_join.prefix_depth(0.8, 0.5) > jaccard_join.prefix_depth(0.8, 0.99) > 1


def test_reordered_passages_are_found_and_clean_texts_are_not(spark, odd_docs):
    choose = random.Random(8)
    items = [" ".join(choose.choices(WORDS, k=40)) for _ in range(3)]
    filler = [" ".join(choose.choices(WORDS, k=60)) for _ in range(4)]
    words = items[1].split()
    docs = [
        (1, f"{filler[0]} {items[0]} {filler[1]}"), (2, " ".join([*words[20:], filler[2], *words[:20]]).upper()),
        (3, f"{filler[3]} {' '.join(items[2].split()[:12])}"), (4, filler[0]), (5, None), (None, items[0]),
    ]
    benchmark = spark.createDataFrame([*enumerate(items), (9, "too short"), (10, None)], "item_id long, text string")
    found = decontamination.find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage, len(r.tiles)) for r in found) == [(1, 0, 1.0, 1), (2, 1, 1.0, 2)]
    assert decontamination.remove_contaminated(odd_docs, benchmark).count() == odd_docs.count()
    assert decontamination.remove_contaminated(odd_docs, benchmark.limit(0)).count() == odd_docs.count()


def test_tiling_takes_the_longest_match_first():
    # words 0-9 of the text match 0-9 of the item, words 20-26 match 5-11
    text = np.array([*range(6), 20, 21, 22])
    item = np.array([*range(6), 5, 6, 7])
    assert decontamination.tiles(text, item, 5) == [(0, 0, 10)]
    assert decontamination.tiles(np.array([0, 9]), np.array([0, 0]), 5) == [(0, 0, 5)]
