"""Collocations against a brute-force version. All texts are made up."""

import random
import re
from collections import Counter

import pytest

from repscope.llm import collocations


def expected(docs, least, top):
    counts, total = Counter(), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    frequent = {k: n for k, n in counts.items() if n >= least}
    found = []
    for (lang, words), a in frequent.items():
        if len(words) == 1 or any(
            b >= a and other == lang and len(longer) > len(words) and any(longer[i : i + len(words)] == words for i in range(len(longer)))
            for (other, longer), b in frequent.items()
        ):
            continue
        cuts = [(1000 * a * total[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.append((lang, " ".join(words), a, counts[lang, words[:k]], counts[lang, words[k:]], total[lang], score))
    found.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    ranks = Counter()
    result = []
    for row in found:
        ranks[row[0]] += 1
        if ranks[row[0]] <= top:
            result.append((row[0], ranks[row[0]], *row[1:]))
    return result


@pytest.fixture(scope="module")
def texts():
    choose = random.Random(4)
    words = ["New", "york", "CITY", "über", "Ärger", "a", "b", "漢字", "x y", "​", "é"]
    phrases = ["New York city hall", "new  york", "a b a b a b", "über\tÄrger", "漢字 é a"]
    made = []
    for i in range(120):
        parts = [choose.choice([*words, *phrases]) for _ in range(choose.randrange(60))]
        made.append((choose.choice([" ", "  ", " \t"]).join(p + choose.choice(["", "", "", ".", ";\n", "!"]) for p in parts), choose.choice(["en", "fr", None])))
    return [*made, *made[:7], ("", "en"), (None, "en"), (" . , ", None), ("w " * 5000, "fr"), ("alone", "")]


@pytest.mark.parametrize("short_keys", [False, True])
def test_equals_brute_force_even_when_fingerprints_clash(spark, monkeypatch, texts, short_keys):
    if short_keys:
        whole = collocations.fingerprints

        def clashing(values, at, size, salt=0):
            h = whole(values, at, size, salt)
            return h if salt else h & ~h.dtype.type((1 << 56) - 1)

        monkeypatch.setattr(collocations, "fingerprints", clashing)
        monkeypatch.setattr(collocations, "PASSES", ((1, 2, 3, 4, 5),))  # workers know only what a job's own functions refer to
    docs = spark.createDataFrame([(t, lang, "x", 1) for t, lang in texts], "text string, lang string, phrase string, n int").repartition(3)
    rows = {tuple(r) for r in collocations.collocations(docs, least=12, top=40).collect()}
    assert rows ^ set(expected(texts, 12, 40)) == set()


def test_words_that_are_also_names_of_languages(spark):
    texts = [("la casa de Ana y de Eva", "es"), ("es ist kalt und es regnet", "de")] * 6
    docs = spark.createDataFrame(texts, "text string, lang string")
    assert {tuple(r) for r in collocations.frequent_phrases(docs, 12).where("phrase in ('de', 'es')").collect()} == {("es", "de", 12), ("de", "es", 12)}
    assert {tuple(r) for r in collocations.collocations(docs, least=6).collect()} == set(expected(texts, 6, 2000))


def test_empty_table(spark, odd_docs):
    assert collocations.collocations(odd_docs.selectExpr("text", "key as lang").limit(0)).count() == 0
    found = collocations.collocations(odd_docs.selectExpr("text", "key as lang")).collect()
    assert [(r.phrase, r.a) for r in found] == [(" ".join(["word"] * size), 40_001 - size) for size in (2, 3, 4, 5)]
