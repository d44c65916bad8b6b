"""Phrases whose words keep together more than chance explains, from Rabin-Karp fingerprints.

Numpy prefix polynomials give every run of words in every text a 64-bit fingerprint. Only
fingerprints, counts and a pointer to one occurrence are shuffled. A longer phrase is counted
only where its parts are frequent, which a bitmap of fixed size tells; its false hits cost
time and never change a count. Pairs of frequent words are so many that packed halves of their
fingerprints are counted first, and only those that may be frequent are shuffled in full. Only frequent phrases are read back from the texts, through
their pointers. A second fingerprint shows where two phrases share the first one; these are
counted again by their text.

Texts are split into pieces at ``.,;:!?`` and the control characters 10 to 13, and pieces
into words at spaces and tabs. No phrase spans two pieces. Only A-Z are lower-cased.

Results for odd input: null and empty texts have no words; a null language counts as ``und``;
repeated rows count again; other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repscope.llm import words as w
from repscope.session import job_dir

ENDS_PIECE = np.zeros(256, bool)
ENDS_PIECE[[*b".,;:!?\n\x0b\x0c\r"]] = True
ENDS_WORD = ENDS_PIECE.copy()
ENDS_WORD[[*b" \t"]] = True
#: The bitmap of frequent phrases has 2**BITMAP bits, 8 MB, at any size of the input.
BITMAP = 26
#: Words of text for each group in which halves of fingerprints are counted.
GROUP_WORDS = 4_000_000
#: Sizes counted in one pass over the texts. Each pass looks at the phrases of the one before.
PASSES = ((1,), (2,), (3,), (4, 5))


def fingerprints(values: np.ndarray, at: np.ndarray, size: int, salt: int = 0) -> np.ndarray:
    """Fingerprints of the ``size`` words from each place ``at`` on."""
    h = np.full(len(at), salt, np.uint64)
    for k in range(size):
        h = h * w.BASE + values[at + k]
    return w.mix(h)


def is_marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bitmap has the bit of each key."""
    place = keys >> np.uint64(64 - BITMAP)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def bitmap(keys: DataFrame) -> np.ndarray:
    """A bit for each value of ``key``; at most 2**20 numbers of 64 bits reach the driver."""
    place = F.shiftrightunsigned("key", 64 - BITMAP)
    rows = keys.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - BITMAP}) & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(1 << BITMAP - 6, np.uint64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def likely_pairs(texts: DataFrame, marked, words: int, least: int) -> DataFrame:
    """A superset of the fingerprints of word pairs that occur ``least`` times, as ``key`` with only its upper half set.

    Each slice of text sends its halves as packed numbers, once each with a count, so a pair that
    is everywhere costs no more than others. The number of groups grows with the number of ``words``.
    """
    groups = np.uint64(max(1, words // GROUP_WORDS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(batch: pa.RecordBatch, texts: w.Texts) -> pa.RecordBatch:
            phrases = Phrases(texts, w.text_bytes(batch["lang"]))
            keys, n = np.unique(fingerprints(phrases.values, phrases.candidates(2, 1, marked.value), 2), return_counts=True)
            group = keys % groups
            order = np.argsort(group, kind="stable")
            bounds = np.searchsorted(group[order], np.arange(int(groups) + 1))
            halves, n = (keys[order] >> np.uint64(32)).astype(np.uint32), n[order].astype(np.uint32)
            full = np.flatnonzero(np.diff(bounds))
            packed = [[x[bounds[g] : bounds[g + 1]].tobytes() for g in full] for x in (halves, n)]
            return pa.RecordBatch.from_arrays([pa.array(full, pa.int64()), pa.array(packed[0], pa.binary()), pa.array(packed[1], pa.binary())], ["part", "halves", "counts"])

        return w.map_texts(batches, "text", rows, 8 << 20)

    def count(table: pa.Table) -> pa.Table:
        halves, n = (np.frombuffer(b"".join(table[x].to_pylist()), np.uint32) for x in ("halves", "counts"))
        order = np.argsort(halves)
        halves, first = np.unique(halves[order], return_index=True)
        frequent = halves[np.add.reduceat(n[order].astype(np.int64), first) >= least]
        return pa.table({"key": (frequent.astype(np.uint64) << np.uint64(32)).view(np.int64)})

    return texts.mapInArrow(pack, "part long, halves binary, counts binary").groupBy("part").applyInArrow(count, "key long")


class Phrases:
    """The words of several texts: ``values`` are their hashes by language, ``left`` counts the words from each one to the end of its piece."""

    def __init__(self, texts: w.Texts, languages: w.Texts):
        texts = w.Texts(np.where((texts.data >= 65) & (texts.data <= 90), texts.data + np.uint8(32), texts.data), texts.bounds)
        self.words = w.find_runs(texts, ~ENDS_WORD[texts.data])
        counts = np.diff(self.words.first)
        self.text = np.repeat(np.arange(len(counts)), counts)
        self.language = w.span_hashes(languages, languages.bounds[:-1], languages.bounds[1:])
        # The language is hashed once more: a plain sum would be the same for "de" in es and "es" in de.
        self.values = w.word_hashes(self.words) + w.mix(self.language)[self.text]
        before = np.concatenate([[0], np.cumsum(ENDS_PIECE[texts.data], dtype=np.int32)])
        piece = before[self.words.start] + self.text
        last = np.append(np.flatnonzero(np.diff(piece)), len(piece) - 1)
        self.left = np.repeat(last, np.diff(np.concatenate([[-1], last]))) - np.arange(len(piece)) + 1 if len(piece) else np.zeros(0, np.int64)

    def candidates(self, size: int, known: int, bits: np.ndarray | None) -> np.ndarray:
        """Where phrases of ``size`` words begin whose parts of ``known`` words are all marked."""
        at = np.flatnonzero(self.left >= size)
        if bits is None:
            return at
        parts = np.flatnonzero(self.left >= known)
        marked = np.zeros(len(self.left) + 1, bool)
        marked[parts] = is_marked(bits, fingerprints(self.values, parts, known))
        for k in range(size - known + 1):
            at = at[marked[at + k]]
        return at

    def place(self, at: np.ndarray, size: int) -> np.ndarray:
        """Where a phrase stands in the bytes of its text, and their number, as one number."""
        start = self.words.start[at]
        return (start - self.words.texts.bounds[self.text[at]] << 31) + self.words.end[at + size - 1] - start


def frequent_phrases(docs: DataFrame, least: int = 100, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all runs of one to five words that occur ``least`` times or more.

    Words are joined by one space. The row with an empty phrase has the number of all words of
    its language.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "phrases")
    plain = docs.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.coalesce(text_column, F.lit("")).alias("text")).withColumn("source", F.xxhash64("lang", "text"))

    def count(sizes: tuple[int, ...], known: int, marked, likely):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def rows(batch: pa.RecordBatch, texts: w.Texts) -> pa.RecordBatch:
                phrases, source, found = Phrases(texts, w.text_bytes(batch["lang"])), batch["source"].to_numpy(), []
                for size in sizes:
                    at = phrases.candidates(size, known, marked and marked.value)
                    keys = fingerprints(phrases.values, at, size)
                    if likely:
                        hit = is_marked(likely.value, keys)
                        at, keys = at[hit], keys[hit]
                    order = np.argsort(keys, kind="stable")
                    keys, at = keys[order], at[order]
                    one = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
                    n, check = np.diff(np.append(one, len(keys))), fingerprints(phrases.values, at, size, salt=1) & np.uint64(0x7FFFFFFF)
                    again = np.flatnonzero((keys[1:] == keys[:-1]) & (check[1:] != check[:-1])) + 1  # other phrases with the same key
                    one, n = np.append(one, again), np.append(n, again * 0)
                    at = at[one]
                    found.append((keys[one], n, source[phrases.text[at]], phrases.place(at, size), check[one]))
                    if size == 1:
                        keys, one, which = np.unique(phrases.language, return_index=True, return_inverse=True)
                        found.append((w.mix(keys + np.uint64(1)), np.bincount(which, np.diff(phrases.words.first)).astype(np.int64), source[one], one * 0, one * 0))
                keys, n, source, place, check = (np.concatenate(x) for x in zip(*found))
                return pa.RecordBatch.from_arrays([pa.array(x) for x in (keys.view(np.int64), n, source, place, check.astype(np.int32))], ["key", "n", "source", "place", "other"])

            return w.map_texts(batches, "text", rows)

        return run

    def spell_out(sizes: tuple[int, ...], clashing):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def rows(batch: pa.RecordBatch, texts: w.Texts) -> pa.RecordBatch:
                phrases, found = Phrases(texts, w.text_bytes(batch["lang"])), []
                languages, data = batch["lang"].to_pylist(), phrases.words.texts.data
                for size in sizes:
                    at = np.flatnonzero(phrases.left >= size)
                    keys = fingerprints(phrases.values, at, size)
                    hit = is_marked(clashing.value, keys)
                    for key, i in zip(keys[hit].view(np.int64).tolist(), at[hit].tolist()):
                        found.append((key, languages[phrases.text[i]], data[phrases.words.start[i] : phrases.words.end[i + size - 1]].tobytes().decode()))
                return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*found) if found else ((), (), ()), (pa.int64(), pa.string(), pa.string()))], ["key", "lang", "phrase"])

            return w.map_texts(batches, "text", rows)

        return run

    one_space, results, recounted, marked, known = F.regexp_replace("phrase", "[ \t]+", " "), [], [], None, 0
    for sizes in PASSES:
        path, likely = f"{folder}/{sizes[0]}", None
        if known == 1:
            words = results[0].where("place = 0").agg(F.sum("n")).first()[0] or 0
            likely = spark.sparkContext.broadcast(bitmap(likely_pairs(plain, marked, words, least)))
        plain.mapInArrow(count(sizes, known, marked, likely), "key long, n long, source long, place long, other int").groupBy("key").agg(
            F.sum("n").alias("n"), F.min("source").alias("source"), F.min_by("place", "source").alias("place"), (F.min("other") != F.max("other")).alias("clashes")
        ).where((F.col("n") >= least) | (F.col("place") == 0)).write.parquet(path)
        counted = spark.read.parquet(path)
        results.append(counted.where("not clashes"))
        clashing = counted.where("clashes").select("key")
        if not clashing.isEmpty():
            again = plain.mapInArrow(spell_out(sizes, spark.sparkContext.broadcast(bitmap(clashing))), "key long, lang string, phrase string")
            again.join(clashing, "key").groupBy("lang", one_space.alias("phrase")).agg(F.count("*").alias("n")).where(F.col("n") >= least).write.parquet(f"{path}-again")
            recounted.append(spark.read.parquet(f"{path}-again"))
        if sizes != PASSES[-1]:
            marked, known = spark.sparkContext.broadcast(bitmap(counted.select("key"))), sizes[-1]
    pointers = results[0]
    for more in results[1:]:
        pointers = pointers.union(more)
    # The least source serves many phrases, so few texts are needed; copies of a text count once.
    sources = plain.join(pointers.select("source").distinct(), "source", "left_semi").dropDuplicates(["source"])
    phrase = F.expr("cast(substring(cast(text as binary), cast(shiftright(place, 31) as int) + 1, cast(place & 2147483647 as int)) as string)")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    found = pointers.join(sources, "source").select("lang", F.translate(phrase, upper, lower).alias("phrase"), "n").withColumn("phrase", one_space)
    for more in recounted:
        found = found.union(more)
    found.write.parquet(f"{folder}/phrases")
    return spark.read.parquet(f"{folder}/phrases")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The ``top`` phrases of two to five words of each language by how much their parts keep together.

    A phrase with ``a`` occurrences, cut into parts with ``l`` and ``r`` occurrences, scores
    floor(1000 * a * n / (l * r)), where ``n`` counts all words of its language. The cut with the
    lowest score counts (ties: the first). A phrase that only occurs within a longer one is left
    out. Ranks go by score, then ``a``, both descending, then phrase.
    """
    frequent = frequent_phrases(docs, least, lang_column, text_column)
    totals = frequent.where("phrase = ''").select("lang", F.col("n").alias("total"))
    frequent = frequent.where("phrase <> ''")
    candidates = frequent.withColumn("words", F.split("phrase", " ")).where("size(words) > 1")
    cuts = candidates.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)"))).select(
        "lang", "phrase", F.col("n").alias("a"), "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("head"), F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("tail")
    )
    heads = frequent.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = frequent.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    score = F.expr("(1000BD * a * total) div (cast(l as decimal(19,0)) * r)")
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = candidates.where("size(words) > 2").select(
        "lang", F.explode(F.expr("array(array_join(slice(words, 1, size(words) - 1), ' '), array_join(slice(words, 2, size(words)), ' '))")).alias("phrase"), F.col("n").alias("a")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.join(inner, ["lang", "phrase", "a"], "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
