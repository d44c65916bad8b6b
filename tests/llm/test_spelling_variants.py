"""Spelling variants against a brute-force version. All words are made up."""

import random
import re
import zlib
from collections import Counter

import numpy as np

from repscope.llm import spelling_variants as variants


def brute_counts(docs, least, noise):
    counts = Counter()
    for i, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            if noise and h % noise == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            if len(run) >= least:
                counts[run] += 1
    return {word: n for word, n in counts.items() if n > 1}


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, ratio=10):
    near = {a: [b for b in counts if is_near(a, b)] for a in counts}
    form = {a: min(near[a], key=lambda b: (-counts[b], b), default=None) for a in counts}
    form = {a: b if b and counts[b] >= ratio * counts[a] else None for a, b in form.items()}

    def root(a):
        return root(form[a]) if form[a] else a

    return {(a, form[a], root(a), counts[a], len(near[a]), counts.get(form[a])) for a in counts}


def test_equals_brute_force(spark):
    choose = random.Random(2)
    words = ["".join(choose.choices("abÀéÿ", k=choose.randrange(6, 11))) for _ in range(60)]
    words += ["aaaaaaaa", "aaaaaaa", "aaaaaaaaa", "q" * 300, "q" * 299, "q" * 150 + "r" + "q" * 149, "String", "Strings", "Stringss"]
    docs = []
    for i in range(80):
        text = " ".join(choose.choices(words, range(1, len(words) + 1), k=150))
        docs.append((choose.choice([i, None]) if i > 70 else i, choose.choice([text, text.upper(), text.replace(" ", "-1")])))
    docs += [(100, None), (101, ""), (102, "12 漢字 Ābcdefgh"), (103, "Strings " * 3000), (104, "Stringss " * 200), (104, "Stringss " * 9)]
    table = spark.createDataFrame([(*d, "x", 3) for d in docs], "doc_id long, text string, word string, n int").repartition(3)
    counts = brute_counts(docs, 7, 5)
    found = variants.group_variants(variants.count_words(table, noise=5)).collect()
    assert {tuple(r) for r in found} == expected(counts) and len(found) == len(counts)
    plain = variants.count_words(table, least=3).collect()
    assert {r.word: r.n for r in plain} == brute_counts(docs, 3, 0)


def test_checksums_continue():
    before = np.array([zlib.crc32(b"12:"), zlib.crc32(b""), zlib.crc32(b"7:")], np.uint32)
    pieces = [b"one", b"", b"longer piece"]
    own = np.array([zlib.crc32(p) for p in pieces], np.uint32)
    assert variants.continue_crc(before, own, np.array([3, 0, 12])).tolist() == [zlib.crc32(b"12:one"), 0, zlib.crc32(b"7:longer piece")]


def test_odd_and_empty_tables(spark, odd_docs):
    assert variants.group_variants(variants.count_words(odd_docs, least=3)).count() == 3
    assert variants.group_variants(variants.count_words(odd_docs.limit(0))).count() == 0
