"""Spelling variants: words that differ by one letter, found by walking tries as tables.

All words form a trie whose edges are rows, so it may be larger than any machine. A search
state (word, position, node, edits) joins the edges of its node. Edits are made only in the
second half of a word, where few words share a node; a second trie of reversed words covers
the first halves. States with one edit then move on level by level, over 2, 4, 8 and more
letters at a time, and are dropped where the trie has no such node. Those that reach the end
of a word are its neighbours, which the letters themselves confirm.

A node is named by the exclusive or of the hashes of its letters with their places, so a
state knows the names of the nodes ahead without carrying the word.

Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased.
Results for odd input: null and empty texts have no words; repeated rows count again; other
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repscope.llm import words as w
from repscope.session import job_dir

#: First byte of the UTF-8 form of U+00C0 to U+00FF; no other character starts with it.
LEAD = 0xC3
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), LEAD]] = True


@lru_cache(maxsize=4096)
def _crc_shift(length: int) -> np.ndarray:
    """How a checksum changes the one of ``length`` bytes after it, by each of its four bytes."""
    zeros = bytes(length)
    plain = zlib.crc32(zeros)
    return np.array([[zlib.crc32(zeros, value << 8 * place) ^ plain for value in range(256)] for place in range(4)], np.uint32)


def continue_crc(before: np.ndarray, own: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Checksums of two pieces in a row, from that of the first, that of the second and the second's length."""
    sizes, which = np.unique(lengths, return_inverse=True)
    if not len(sizes):
        return own
    tables = np.stack([_crc_shift(int(n)) for n in sizes])
    for place in range(4):
        own = own ^ tables[which, place, (before >> np.uint32(8 * place)) & np.uint32(255)]
    return own


def count_runs(ids: list[str], texts: w.Texts, least: int, noise: int) -> tuple[pa.Array, np.ndarray]:
    """Count the lower-cased letter runs of at least ``least`` letters, after the deletions of :func:`count_words`."""
    inside = LETTERS[texts.data]
    inside[1:] |= texts.data[:-1] == LEAD
    runs = w.find_runs(texts, inside)
    lead = np.concatenate([[0], np.cumsum(texts.data == LEAD)])
    long = np.flatnonzero(runs.end - runs.start - lead[runs.end] + lead[runs.start] >= least)
    start, size = runs.start[long], (runs.end - runs.start)[long]
    bounds = np.concatenate([[0], np.cumsum(size)])
    letters = texts.data[np.arange(bounds[-1]) + np.repeat(start - bounds[:-1], size)]
    letters = np.where((letters >= 65) & (letters <= 90), letters + np.uint8(32), letters)
    number, distinct = w.distinct(letters, bounds)
    if not noise or not len(number):
        return pa.array(distinct, pa.binary()), np.bincount(number, minlength=len(distinct))
    text = np.searchsorted(runs.first, long, "right") - 1
    pairs, times = np.unique(text * len(distinct) + number, return_counts=True)
    text, number = pairs // len(distinct), pairs % len(distinct)
    prefix = np.array([zlib.crc32(f"{i}:".encode()) for i in ids], np.uint32)
    own = np.fromiter(map(zlib.crc32, distinct), np.uint32, len(distinct))
    sums = continue_crc(prefix[text], own[number], np.fromiter(map(len, distinct), np.int64, len(distinct))[number])
    hit = sums % noise == 0
    shorter: Counter[bytes] = Counter()
    for k, h, n in zip(number[hit].tolist(), sums[hit].tolist(), times[hit].tolist()):
        word = distinct[k].decode()
        at = h % len(word)
        if len(word) > least:
            shorter[(word[:at] + word[at + 1 :]).encode()] += n
    counts = np.bincount(number[~hit], times[~hit], len(distinct)).astype(np.int64)
    return pa.array([*distinct, *shorter], pa.binary()), np.concatenate([counts, np.fromiter(shorter.values(), np.int64, len(shorter))])


def count_words(docs: DataFrame, least: int = 7, twice: int = 2, noise: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``word`` and ``n`` for all words of at least ``least`` letters that occur ``twice`` times or more.

    With ``noise``, words get typing errors that depend on the data alone, to measure how well
    variants are found: where the crc32 h of ``<id>:<word>`` is a multiple of ``noise``, letter
    h modulo the word's length is deleted. A null id counts as an empty string.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(batch: pa.RecordBatch, texts: w.Texts) -> pa.RecordBatch:
            found, n = count_runs(batch["id"].to_pylist(), texts, least, noise)
            seen = pa.array(n > 0)
            return pa.RecordBatch.from_arrays([pc.cast(found, pa.string()).filter(seen), pa.array(n, pa.int64()).filter(seen)], ["word", "n"])

        return w.map_texts(batches, "text", rows, 8 << 20)

    plain = docs.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("id"), F.col(text_column).alias("text"))
    return plain.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= twice)


class Spelled:
    """The letters of several words, forwards or backwards, and the names of their trie nodes.

    ``first[k]`` is where word k begins in ``letters``; a zero ends each word. ``node`` names the
    node before each letter, and ``later`` does so when everything stands one place later.
    """

    def __init__(self, column: pa.Array, backwards: bool):
        texts = w.text_bytes(column)
        lead = texts.data == LEAD
        codes = texts.data.copy()
        codes[1:][lead[:-1]] += 64
        kept = np.concatenate([[0], np.cumsum(~lead)])
        codes, bounds = codes[~lead], kept[texts.bounds]
        self.size = np.diff(bounds)
        if backwards:
            codes, self.size = codes[::-1], self.size[::-1]
        self.first = np.concatenate([[0], np.cumsum(self.size + 1)])
        self.letters = np.zeros(self.first[-1] + 3, np.uint8)
        place = np.arange(self.first[-1]) - np.repeat(self.first[:-1], self.size + 1)
        self.letters[np.flatnonzero(place < np.repeat(self.size, self.size + 1))] = codes
        self.seed = np.uint64(1 << 60 if backwards else 0)
        place = np.append(place, [0] * 3)
        self.node = self._names(self.step(place, self.letters))
        self.later = self._names(self.step(place + 1, self.letters))

    def _names(self, steps: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(steps)])

    def step(self, place: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """How a letter at a place changes the name of a node."""
        return w.mix((place.astype(np.uint64) << np.uint64(8)) + letter.astype(np.uint64) + self.seed)

    def places(self, since: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word and place of all letters from place ``since[k]`` of each word to its end mark."""
        counts = self.size + 1 - since
        word = np.repeat(np.arange(len(counts)), counts)
        return word, np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts - since, counts)

    def following(self, at: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A number under 64 for the two letters from ``at`` on, with zeros after the word's end mark."""
        one = np.where(at < end, self.letters[np.minimum(at, end)], 0).astype(np.uint64)
        two = np.where(at + 1 < end, self.letters[np.minimum(at + 1, end)], 0).astype(np.uint64)
        return (w.mix(one * np.uint64(256) + two) & np.uint64(63)).astype(np.int8)

    def ends(self) -> np.ndarray:
        """The name of the node after each word's end mark."""
        return self.node[self.first[1:]] ^ self.node[self.first[:-1]]


def trie_edges(words: Spelled) -> pa.RecordBatch:
    """An edge for each letter in the second half of each word, and for its end mark."""
    word, place = words.places(np.maximum(words.size - 1, 0) // 2)
    at, end = words.first[word] + place, words.first[word + 1] - 1
    node = words.node[at] ^ words.node[words.first[word]]
    letter = words.letters[at]
    columns = [node.view(np.int64), letter.astype(np.int16), words.step(place, letter).view(np.int64), words.following(at + 1, end)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["node", "letter", "step", "following"])


def _ahead(known: list[np.ndarray], there: list[np.ndarray]) -> pa.Array:
    values, mask = np.stack(known, 1), np.stack(there, 1)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(mask.sum(1))]), pa.int32()), pa.array(values[mask].view(np.int64)))


def search_states(words: Spelled, keys: np.ndarray, backwards: bool) -> pa.RecordBatch:
    """The states without edits in the second half of each word.

    ``replaced`` and ``inserted`` name the nodes to reach once the letter of an edge replaces the
    next one or comes before it; the step of that edge is still to be added to them.
    """
    word, place = words.places((words.size + backwards) // 2)
    first, at, end = words.first[word], words.first[word] + place, words.first[word + 1] - 1
    node, own = words.node[at] ^ words.node[first], words.letters[at]
    without = words.node[first] ^ words.step(place, own)
    same, moved, there, fits = [], [], [], []
    jump = 2
    while jump < int(words.size.max(initial=0)):
        jump *= 2
        same.append(words.node[np.minimum(at + 1 + jump, end)] ^ without)
        moved.append(node ^ words.later[np.minimum(at + jump, end)] ^ words.later[at])
        there.append(at + 1 + jump < end)
        fits.append(at + jump < end)
    always = np.ones(len(at), bool)
    same.append(words.node[end + 1] ^ without)
    moved.append(node ^ words.later[end + 1] ^ words.later[at])
    columns = [
        pa.array(keys[word]), pa.array(node.view(np.int64)), pa.array(own.astype(np.int16)),
        pa.array(words.following(at + 1, end)), pa.array(words.following(at, end)), _ahead(same, [*there, always]), _ahead(moved, [*fits, always]),
    ]
    return pa.RecordBatch.from_arrays(columns, ["word", "node", "own", "after_replaced", "after_inserted", "replaced", "inserted"])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``word`` and ``near`` that differ by one inserted, deleted or replaced letter, in both orders.

    ``words`` has distinct words of letters in the column ``word``. A state meets at most one edge
    per letter of the alphabet, so no node costs the square of its words, and joins are by node, so that Spark can split hot ones.
    """
    spark, folder = words.sparkSession, job_dir(words.sparkSession, "near_words")

    def per_direction(make):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 20_000):
                    part = batch["word"].slice(at, 20_000)
                    keys = Spelled(part, False).ends().view(np.int64)
                    for backwards in (False, True):
                        yield make(Spelled(part, backwards), keys[::-1] if backwards else keys, backwards, part)

        return run

    def entries(spelled: Spelled, keys: np.ndarray, backwards: bool, part: pa.Array) -> pa.RecordBatch:
        part = part.take(pa.array(np.arange(len(part))[::-1])) if backwards else part
        return pa.RecordBatch.from_arrays([pa.array(spelled.ends().view(np.int64)), part, pa.array(np.full(len(part), backwards))], ["name", "word", "backwards"])

    column = words.select("word")
    column.mapInArrow(per_direction(lambda s, k, b, p: trie_edges(s)), "node long, letter short, step long, following byte").groupBy("node", "letter", "step").agg(
        F.bit_or(F.expr("shiftleft(1L, following)")).alias("following")
    ).write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    column.mapInArrow(per_direction(entries), "name long, word string, backwards boolean").write.parquet(f"{folder}/entries")
    names = spark.read.parquet(f"{folder}/entries")

    states = column.mapInArrow(
        per_direction(lambda s, k, b, p: search_states(s, k, b)),
        "word long, node long, own short, after_replaced byte, after_inserted byte, replaced array<long>, inserted array<long>",
    )
    replaces = "own > 0 and letter > own and getbit(following, after_replaced) = 1"  # the other order follows from symmetry
    inserts = "getbit(following, after_inserted) = 1"
    frontier = (
        states.join(edges, "node").where(f"letter > 0 and letter <> own and (({replaces}) or {inserts})")
        .select("word", "step", F.explode(F.expr(f"filter(array(if({replaces}, replaced, null), if({inserts}, inserted, null)), x -> x is not null)")).alias("ahead"))
    )
    frontier.write.parquet(f"{folder}/0")
    frontier = spark.read.parquet(f"{folder}/0")
    levels = frontier.agg(F.max(F.size("ahead"))).first()[0] or 1
    nodes = edges.select(F.expr("node ^ step").alias("next"))
    for level in range(levels - 1):  # a state that is at its last node stays there
        frontier = frontier.withColumn("next", F.expr(f"ahead[least({level}, size(ahead) - 1)] ^ step")).join(nodes, "next", "left_semi").drop("next")
    ended = frontier.select("word", F.expr("ahead[size(ahead) - 1] ^ step").alias("name"))
    found = ended.join(names.select("name", F.col("word").alias("near")), "name").select(F.col("word").alias("name"), "near")
    found = found.join(names.where("not backwards").drop("backwards"), "name").where("levenshtein(word, near, 1) = 1").select("word", "near")
    return found.select(F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))).alias("pair")).select("pair.*").distinct()


def group_variants(counted: DataFrame, ratio: int = 10) -> DataFrame:
    """Give each word of ``counted`` (``word``, ``n``) its more frequent form and the last form that it leads to.

    ``form`` is the near word of the largest ``n`` (ties: the first in code-point order), if
    that is at least ``ratio`` times the word's own, else null. ``root`` follows forms to the last
    one. ``n_near`` counts near words.
    """
    spark, folder = counted.sparkSession, job_dir(counted.sparkSession, "spelling_variants")
    counted.select("word", "n").write.parquet(f"{folder}/words")
    counted = spark.read.parquet(f"{folder}/words")
    near = near_words(counted).join(counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = F.expr("-best.less") >= F.col("n") * ratio
    counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, F.expr("-best.less")).alias("form_n")
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    # Each round doubles the way to the root; ways are short, as every step multiplies n.
    forms.where("form is not null").select("word", F.col("form").alias("root")).write.parquet(f"{folder}/0")
    number, moved = 0, True
    while moved:
        roots = spark.read.parquet(f"{folder}/{number}")
        number += 1
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).write.parquet(f"{folder}/{number}")
        moved = not spark.read.parquet(f"{folder}/{number}").where("moved").isEmpty()
    roots = spark.read.parquet(f"{folder}/{number}").select("word", "root")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
