"""Nearest vectors by cosine, searched only in learned parts of the space.

A sample's neighbour graph is cut into equal parts with few edges between them. A small
classifier learns in which parts a vector's neighbours lie. It gives every vector its likeliest
part, and sends a query to as many parts as the target recall takes, measured on sampled
vectors that it has not learned from. Within these parts all vectors are compared exactly.

Equal vectors are compared once, however many there are. A part is dealt out in blocks of
vectors and of queries, so neither need fit into one task. The sample has at most
``sample_rows`` vectors, at any size of the input; all vectors are indexed.

Results for odd input: vectors that are null, empty or zero, or hold a null or non-finite
component, take no part, nor do those of another length than most of the sample; rows with a
null id are no candidates and no queries; of repeated ids each row counts, but a query never
finds its own id; other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repscope.session import job_dir

SAMPLE_ROWS = 10_000
#: Vectors per part that the number of parts aims at, and rows of a part that meet in one task.
PART_ROWS, BLOCK_ROWS, BLOCK_QUERIES = 3_000, 4_000, 20_000


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The rows of a column of lists of equal length."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def neighbour_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """The ``degree`` nearest other points of each unit vector."""
    found = np.zeros((len(points), degree), np.int64)
    small = points.astype(np.float32)
    for at in range(0, len(points), 500):
        near = small[at : at + 500] @ small.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -2
        found[at : at + 500] = np.argpartition(-near, degree - 1, 1)[:, :degree]
    return found


def cut_evenly(graph: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Split the points of a graph into two halves with few edges between them.

    ``start`` orders the points roughly. Averages over neighbours smooth it, its median cuts it,
    and pairs of points then change sides while that removes edges.
    """
    a, b = np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()
    a, b = a[b >= 0], b[b >= 0]
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    degree = np.maximum(np.bincount(a, minlength=len(graph)), 1)
    value = start - start.mean()
    for _ in range(30):
        value = value + np.bincount(a, value[b], len(graph)) / degree
        value = (value - value.mean()) / max(value.std(), 1e-12)
    side = np.zeros(len(graph), bool)
    side[np.argsort(value, kind="stable")[len(graph) // 2 :]] = True
    for _ in range(20):
        gain = np.bincount(a, np.where(side[a] != side[b], 1, -1), len(graph))
        left, right = (x[np.argsort(-gain[x], kind="stable")] for x in (np.flatnonzero(~side), np.flatnonzero(side)))
        pairs = min(len(left), len(right))
        moves = int(np.count_nonzero(gain[left[:pairs]] + gain[right[:pairs]] > 2)) // 2  # half of them, as neighbours that both move win nothing
        if not moves:
            break
        side[left[:moves]], side[right[:moves]] = True, False
    return side


def partition(points: np.ndarray, graph: np.ndarray, depth: int) -> np.ndarray:
    """Deal the points out to 2**depth parts of equal size, along the graph."""
    if not depth or len(points) < 4:
        return np.zeros(len(points), np.int64)
    centred = points - points.mean(0)
    direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
    side = cut_evenly(graph, centred @ direction)
    parts = np.zeros(len(points), np.int64)
    for half in (False, True):
        own = np.flatnonzero(side == half)
        number = np.full(len(points) + 1, -1)
        number[own] = np.arange(len(own))
        parts[own] = 2 * partition(points[own], number[graph[own]], depth - 1) + half
    return parts


@dataclass
class Router:
    """Weights of a softmax classifier from vectors to parts, and how many parts a query visits."""

    weights: np.ndarray
    visits: int

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """The parts of each vector, likeliest first."""
        points = unit(vectors)
        return np.argsort(-(points @ self.weights[:-1] + self.weights[-1]), 1, kind="stable")


def fit_router(sample: np.ndarray, parts: int, recall: float, degree: int = 10) -> Router:
    """Learn the router from sampled vectors; a tenth of them is kept apart to measure recall."""
    points = unit(sample)
    depth = max(0, int(np.log2(max(1, min(parts, len(points) // 50)))))
    if not depth:
        return Router(np.zeros((points.shape[1] + 1, 1)), 1)
    graph = neighbour_graph(points, degree)
    part = partition(points, graph, depth)
    held_out = np.arange(len(points)) % 10 == 0
    target = np.zeros((len(points), 1 << depth))
    np.add.at(target, (np.arange(len(points))[:, None], part[graph]), 1 / (degree + 1))
    target[np.arange(len(points)), part] += 1 / (degree + 1)
    inputs, target = np.hstack([points, np.ones((len(points), 1))])[~held_out], target[~held_out]
    weights, mean, square = (np.zeros((inputs.shape[1], 1 << depth)) for _ in range(3))
    for step in range(1, 301):  # Adam
        scores = inputs @ weights
        scores = np.exp(scores - scores.max(1, keepdims=True))
        slope = inputs.T @ (scores / scores.sum(1, keepdims=True) - target) / len(inputs)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    router = Router(weights, 1 << depth)
    order = router.order(points)
    rank = np.argsort(order[held_out], 1)  # place of each part in each order
    nearest = np.take_along_axis(rank, order[graph[held_out], 0], 1)
    reached = (nearest[:, :, None] < np.arange(1, (1 << depth) + 1)).mean((0, 1))
    router.visits = int(np.searchsorted(reached, min(recall, reached[-1])) + 1)
    return router


def compare(queries: np.ndarray, vectors: np.ndarray, ids: list[list[int]], most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the ``most`` nearest ids: query numbers, ids and cosines. Ties go to smaller ids."""
    lengths, sizes = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    counts = np.fromiter(map(len, ids), np.int64, len(ids))
    flat, first = np.fromiter((i for one in ids for i in one), np.int64, int(counts.sum())), np.cumsum(counts) - counts
    found = []
    for at in range(0, len(queries), 256):
        near = (queries[at : at + 256] @ vectors.T) / (lengths[at : at + 256, None] * sizes)
        least = np.partition(near, -min(most, near.shape[1]), 1)[:, -min(most, near.shape[1])]
        q, v = np.nonzero(near >= least[:, None] - 1e-12)  # the product of matrices may round equal cosines differently
        score = np.einsum("ij,ij->i", queries[at + q], vectors[v]) / (lengths[at + q] * sizes[v])
        q, score, v = np.repeat(q, counts[v]), np.repeat(score, counts[v]), np.repeat(first[v] - np.cumsum(counts[v]) + counts[v], counts[v]) + np.arange(int(counts[v].sum()))
        order = np.lexsort((flat[v], -score, q))
        q, score, v = q[order], score[order], v[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        found.append((at + q[place < most], flat[v[place < most]], score[place < most]))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest_vectors(
    table: DataFrame, is_query: Column, k: int = 5, recall: float = 0.97, sample_rows: int = SAMPLE_ROWS, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest other rows of each row that ``is_query`` marks.

    Returns ``query_id``, ``rank`` from 1, the id found and its cosine as ``score``. ``recall`` is the
    share of true neighbours to find, as measured on the sample.
    """
    spark, folder = table.sparkSession, job_dir(table.sparkSession, "nearest_vectors")
    usable = "size(vector) > 0 and forall(vector, x -> x is not null and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"
    rows = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")).where("id is not null").where(usable)
    rows = rows.withColumn("key", F.concat_ws("/", F.xxhash64("vector"), F.hash("vector")))
    least = Window.partitionBy("key").orderBy("id")
    # A query needs no more than k + 1 copies of a vector, its own row among them.
    rows.withColumn("copy", F.row_number().over(least)).where(F.col("copy") <= k + 1).groupBy("key").agg(F.first("vector").alias("vector"), F.sort_array(F.collect_list("id")).alias("ids")).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    asked = rows.where("asks").select("key", F.col("id").alias("query_id"))

    lists = vectors.orderBy("key").limit(sample_rows).select("vector").toArrow()["vector"].to_pylist()
    width = Counter(map(len, lists)).most_common(1)[0][0] if lists else 0
    sample = np.array([x for x in lists if len(x) == width]).reshape(-1, width or 1)
    vectors = vectors.where(F.size("vector") == width)
    router = fit_router(sample, vectors.count() // PART_ROWS, recall)
    model = spark.sparkContext.broadcast(router)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = model.value.order(matrix(batch["vector"]))[:, : model.value.visits] if batch.num_rows else np.zeros((0, 1), np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(order.astype(np.int32)), pa.list_(pa.int32()))], [*batch.schema.names, "parts"])

    vectors.mapInArrow(route, "key string, vector array<double>, ids array<long>, parts array<int>").write.parquet(f"{folder}/routed")
    queries = spark.read.parquet(f"{folder}/routed").join(asked.select("key").distinct(), "key", "left_semi").select("key", "vector", F.explode("parts").alias("part"))
    held = spark.read.parquet(f"{folder}/routed").select("vector", "ids", F.col("parts")[0].alias("part"))
    blocks = held.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    shares = queries.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("shares"))
    sizes = blocks.join(shares, "part")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    held = held.join(sizes, "part").withColumn("block", F.pmod(F.hash("ids"), "blocks")).withColumn("share", each("shares")).select("part", "block", "share", "vector", "ids")
    queries = queries.join(sizes, "part").withColumn("share", F.pmod(F.hash("key"), "shares")).withColumn("block", each("blocks")).select("part", "block", "share", "key", "vector")

    def search(asking: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asking) or not len(held):
            return pa.table({"key": pa.array([], pa.string()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        q, ids, score = compare(matrix(asking["vector"]), matrix(held["vector"]), held["ids"].to_pylist(), k + 1)
        return pa.table({"key": asking["key"].combine_chunks().take(pa.array(q)), "id": ids, "score": score})

    place = ["part", "block", "share"]
    near = queries.groupBy(place).cogroup(held.groupBy(place)).applyInArrow(search, "key string, id long, score double")
    best = Window.partitionBy("key").orderBy(F.desc("score"), "id")
    near = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1).drop("rank")
    own = Window.partitionBy("query_id", "key").orderBy(F.desc("score"), "id")
    found = asked.join(near, "key").where("id <> query_id").withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", F.col("id").alias(id_column), "score")
