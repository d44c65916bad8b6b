"""Nearest vectors against brute force. All vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from repscope.llm import nearest_vectors as nv


def brute(rows, k):
    rows = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    ids, points = np.array([i for i, _ in rows]), np.array([v / np.linalg.norm(v) for _, v in rows])
    found = {}
    for i, point in zip(ids, points):
        if i % 5 == 0:
            near = np.round(points @ point, 12)
            order = [j for j in np.lexsort((ids, -near)) if ids[j] != i][:k]
            found[int(i)] = [(int(ids[j]), near[j]) for j in order]
    return found


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(5)
    centres = random.normal(size=(12, 16))
    made = [(i, (centres[i % 12] + 0.6 * random.normal(size=16)).tolist()) for i in range(1500)]
    same = made[3][1]
    made += [(i, same) for i in range(1500, 1900)] + [(1900, [2 * x for x in same])]  # one vector with many copies, and one in its direction
    return made + [(1901, None), (1902, []), (1905, [0.0] * 16), (1910, [float("nan")] + same[1:]), (1915, [None, *same[1:]]), (1920, [float("inf")] * 16), (None, same)]


def test_most_neighbours_are_found(spark, monkeypatch, rows):
    monkeypatch.setattr(nv, "PART_ROWS", 120)
    monkeypatch.setattr(nv, "BLOCK_ROWS", 50)
    monkeypatch.setattr(nv, "BLOCK_QUERIES", 30)
    table = spark.createDataFrame([(*r, 0.5, "x") for r in rows], "vec_id long, embedding array<double>, score double, key string").repartition(3)
    found, expected = {}, brute(rows, 5)
    for r in sorted(nv.nearest_vectors(table, F.col("vec_id") % 5 == 0).collect()):
        found.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 12)))
        assert len(found[r.query_id]) == r["rank"]
    assert found.keys() == expected.keys() and all(len(x) == 5 for x in found.values())
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) for q in expected)
    assert hits >= 0.93 * 5 * len(expected)
    assert found[1500] == expected[1500] and [i for i, _ in found[1500]] == [3, 1501, 1502, 1503, 1504]


def test_few_vectors_and_empty_tables(spark, rows):
    few = spark.createDataFrame([rows[0], rows[1], rows[5]], "vec_id long, embedding array<float>")
    assert [(r.query_id, r["rank"], r.vec_id) for r in nv.nearest_vectors(few, F.col("vec_id") == 5).collect()] in ([(5, 1, 0), (5, 2, 1)], [(5, 1, 1), (5, 2, 0)])
    assert nv.nearest_vectors(few.limit(0), F.lit(True)).count() == 0


def test_parts_are_even_and_keep_neighbours_together(rows):
    points = nv.unit(np.array([v for _, v in rows[:1500]]))
    graph = nv.neighbour_graph(points, 10)
    parts = nv.partition(points, graph, 3)
    assert np.ptp(np.bincount(parts)) <= 3
    assert (parts[graph] == parts[:, None]).mean() > 0.6
