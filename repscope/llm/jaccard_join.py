"""Join of all documents whose sets of word n-grams are similar, by LSH banding.

Every distinct text gets several bands of MinHash minima, and texts that share a band are
candidates. All bands have the same length, which follows from the threshold before any
text is read: the longest at which a pair at the threshold meets with the target
probability. Candidate groups are then verified exactly: all pairs in them are compared by their full n-gram sets, with matrix
products over blocks, and only counts and a spanning forest of links leave a task.

Equal texts (same words, in lower case) are joined once, as one class. A group that is
too large for one task is dealt out in pairs of blocks.

Results for odd input: texts with fewer words than ``size`` form one n-gram of all their
words; empty and null texts are similar to nothing, not even each other; rows with a null
id get no partner; repeated ids count as one document per distinct text; other columns
are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repscope.llm import words as w
from repscope.operators.components import connected_components
from repscope.session import job_dir

TREES, DEPTH = 16, 10
#: Texts and n-grams that one block of a group holds at most, on average.
BLOCK_TEXTS, BLOCK_GRAMS = 1_000, 1_000_000


def prefix_depth(threshold: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """Shorten prefixes from ``depth`` until pairs at ``threshold`` meet in some tree with probability ``recall``."""
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def grams(texts: w.Texts, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's n-grams, where each text's begin, and a 16-byte key of its words."""
    words = w.split_words(texts)
    hashes = w.word_hashes(words)
    n_words = np.diff(words.first)
    found, begins = w.windows(hashes, words.first, size)
    place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(words.first[:-1], n_words).astype(np.uint64)
    halves = []
    for salt in (1, 2):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(w.mix(hashes + w.mix(place * np.uint64(2) + np.uint64(salt))))])
        halves.append(w.mix(sums[words.first[1:]] - sums[words.first[:-1]] + n_words.astype(np.uint64)))
    key = np.stack(halves, 1)
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    found = np.insert(found, begins[short], key[short, 0])
    return found, begins + np.concatenate([[0], np.cumsum((n_words > 0) & (n_words < size))]), key


def signatures(found: np.ndarray, begins: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """One 64-bit node per text and tree: the hashed prefix of ``depth`` minima. Texts must not be empty."""
    nodes = np.zeros((len(begins) - 1, trees), np.uint64)
    found = (found >> np.uint64(32)).astype(np.uint32)
    random = np.random.default_rng(20)
    for tree in range(trees):
        for _ in range(depth):
            factor, shift = random.integers(1, 1 << 32, 2, dtype=np.uint32)
            values = found * (factor | np.uint32(1)) + shift
            values ^= values >> np.uint32(15)
            values *= np.uint32(0x2C1B3C6D)
            nodes[:, tree] = nodes[:, tree] * w.BASE + np.minimum.reduceat(values, begins[:-1])
    return w.mix(nodes)


def _lowered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pc.utf8_lower(batch["text"]))


def compare_blocks(keys: list[bytes], copies: np.ndarray, blocks: np.ndarray, sets: list[np.ndarray], pair: tuple[int, int], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Compare all texts of one block, or each text of one with each of another.

    Returns how many documents each text is linked to here, and the number of the least
    text that links join it with.
    """
    sets = [np.unique(x) for x in sets]
    sizes = np.array([len(x) for x in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    values, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[columns] > 1
    number = np.cumsum(counts > 1) - 1
    rows, columns = rows[shared], number[columns[shared]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    left, right = np.flatnonzero(blocks == pair[0]), np.flatnonzero(blocks == pair[1])
    common = np.zeros((len(left), len(right)), np.float32)
    step = 8192
    for at in range(0, int(columns[-1]) + 1 if len(columns) else 0, step):
        a, b = np.searchsorted(columns, [at, at + step])
        dense = np.zeros((len(sets), min(step, int(columns[-1]) + 1 - at)), np.float32)
        dense[rows[a:b], columns[a:b] - at] = 1
        common += dense[left] @ dense[right].T
    linked = common >= threshold * (sizes[left][:, None] + sizes[right][None, :] - common) - 1e-3
    if pair[0] == pair[1]:
        np.fill_diagonal(linked, False)
    links = np.zeros(len(sets), np.int64)
    links[left] += linked @ copies[right]
    if pair[0] != pair[1]:
        links[right] += linked.T @ copies[left]
    root = np.arange(len(sets))
    while True:  # spread the least number along links until nothing changes
        across = np.where(linked, root[right][None, :], len(sets)).min(1, initial=len(sets))
        new = root.copy()
        new[left] = np.minimum(new[left], across)
        back = np.where(linked, new[left][:, None], len(sets)).min(0, initial=len(sets))
        new[right] = np.minimum(new[right], back)
        if (new == root).all():
            return links, root
        root = new


def jaccard_join(docs: DataFrame, threshold: float = 0.8, size: int = 5, recall: float = 0.998, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents whose n-gram sets have a Jaccard similarity of at
    least ``threshold``. ``class_id`` is the least id among all documents that links connect.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "jaccard_join")
    depth = prefix_depth(threshold, recall)
    kind = docs.schema[id_column].dataType.simpleString()
    plain = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(batch: pa.RecordBatch, texts: w.Texts) -> pa.RecordBatch:
            found, begins, key = grams(texts, size)
            full = np.flatnonzero(np.diff(begins))
            nodes = signatures(found, np.append(begins[full], begins[-1]), TREES, depth).view(np.int64)
            return pa.RecordBatch.from_arrays([batch["id"].take(pa.array(full)), pa.array([x.tobytes() for x in key[full]], pa.binary()), pa.array(list(nodes), pa.list_(pa.int64()))], ["id", "key", "nodes"])

        return w.giving_back(w.map_texts(_lowered(batches), "text", rows))

    plain.mapInArrow(sign, f"id {kind}, key binary, nodes array<bigint>").write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    texts = signed.groupBy("key").agg(F.min("id").alias("id"), F.count("id").alias("copies"), F.first("nodes").alias("nodes"))
    texts.write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    nodes = texts.select("key", F.posexplode("nodes").alias("tree", "node"))
    # Written first, so that Spark can split the join below where one node has very many texts.
    nodes.groupBy("tree", "node").agg(F.min("key").alias("least"), F.count("*").alias("n")).where("n > 1").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared").drop("n")
    groups = connected_components(nodes.join(shared, ["tree", "node"]).select("key", "least"), "key", "least").withColumnsRenamed({"node": "key", "root": "group"})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(batch: pa.RecordBatch, found: w.Texts) -> pa.RecordBatch:
            values, begins, key = grams(found, size)
            lists = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(values.view(np.int64)))
            same = pa.array([x.tobytes() == y for x, y in zip(key, batch["key"].to_pylist())], pa.bool_())  # rows may share an id
            return pa.RecordBatch.from_arrays([batch["key"], batch["copies"], batch["group"], lists], ["key", "copies", "group", "grams"]).filter(same)

        return w.giving_back(w.map_texts(_lowered(batches), "text", rows))

    members = plain.join(groups.join(texts.select("key", "id", "copies"), "key"), "id").select("text", "key", "copies", "group")
    members.mapInArrow(gather, "key binary, copies long, group binary, grams array<bigint>").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members").dropDuplicates(["key"])
    blocks = members.groupBy("group").agg(F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum(F.size("grams")) / BLOCK_GRAMS)).cast("int").alias("n_blocks"))
    dealt = (
        members.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("key"), "n_blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )

    def verify(table: pa.Table) -> pa.Table:
        keys = table["key"].to_pylist()
        order = np.array(sorted(range(len(keys)), key=keys.__getitem__))
        table, keys = table.take(pa.array(order)), [keys[i] for i in order]
        values = table["grams"].combine_chunks()
        flat, bounds = values.values.to_numpy(), values.offsets.to_numpy()
        sets = [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        links, root = compare_blocks(keys, table["copies"].to_numpy(), table["block"].to_numpy(), sets, (table["low"][0].as_py(), table["high"][0].as_py()), threshold)
        return pa.table({"key": pa.array(keys, pa.binary()), "links": links, "root": pa.array([keys[i] for i in root], pa.binary())})

    dealt.select("group", "low", "high", "block", "key", "copies", "grams").groupBy("group", "low", "high").applyInArrow(verify, "key binary, links long, root binary").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    classes = connected_components(links, "key", "root").withColumnsRenamed({"node": "key", "root": "class"})
    named = texts.select("key", "id", "copies").join(links.groupBy("key").agg(F.sum("links").alias("links")), "key", "left").join(classes, "key", "left").withColumn("class", F.coalesce("class", "key"))
    named.write.parquet(f"{folder}/named")
    named = spark.read.parquet(f"{folder}/named")
    named.groupBy("class").agg(F.min("id").alias("class_id")).write.parquet(f"{folder}/classes")
    least = spark.read.parquet(f"{folder}/classes")
    result = named.join(least, "class").select("key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    empty = plain.join(signed.select("id").distinct(), "id", "left_anti").select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return signed.where("id is not null").join(result, "key").select("id", "class_id", "n_links").union(empty).withColumnRenamed("id", id_column)


def keep_one(docs: DataFrame, threshold: float = 0.8, size: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without those whose class has a document with a smaller id."""
    joined = jaccard_join(docs, threshold, size, id_column=id_column, text_column=text_column)
    return docs.join(joined.where(F.col("class_id") < F.col(id_column)).select(id_column).distinct(), id_column, "left_anti").select(docs.columns)
