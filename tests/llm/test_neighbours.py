"""Approximate neighbours against a full comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import neighbours

VECTORS = "vec_id long, embedding array<float>, score string"


def exact(ids, vectors, k, query):
    scores = (vectors * vectors[ids.index(query)]).sum(axis=1)
    order = sorted((-scores[i], ids[i]) for i in range(len(ids)) if ids[i] != query)
    return [(i, -score) for score, i in order[:k]]


@pytest.mark.parametrize("part", [1 << 15, 200])
def test_neighbours_are_exact_pairs_with_a_high_recall(spark, monkeypatch, part):
    monkeypatch.setattr(neighbours, "PART_ROWS", part)
    monkeypatch.setattr(neighbours, "PART_QUERIES", part)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 24)).astype(np.float32)
    vectors[700:1000] = vectors[3]  # many copies
    ids = [int(i) for i in rng.permutation(5000)[:1500]]
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in zip(ids, vectors)], VECTORS)
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 5 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == {i for i in ids if i % 5 == 0}
    hits, vectors = 0, vectors.astype(np.float64)
    for query, pairs in found.items():
        best = exact(ids, vectors, 10, query)
        assert len(pairs) == 10 and pairs == sorted(pairs, key=lambda pair: (-pair[1], pair[0]))
        assert all(np.isclose(score, vectors[ids.index(query)] @ vectors[ids.index(i)], rtol=1e-12) for i, score in pairs)
        hits += len({i for i, _ in pairs} & {i for i, _ in best})
        if ids.index(query) in range(700, 1000):
            copies = sorted({ids[3], *ids[700:1000]} - {query})
            near = [i for i, _ in pairs if i in copies]
            assert near == copies[:len(near)] and len(near) >= 7
    assert hits >= 0.9 * 10 * len(found)


def test_neighbours_of_odd_vectors(spark):
    rows = [(0, [1.0, 0.0], ""), (5, [1.0, 0.0], ""), (2, [2.0, 1.0], ""), (2, [2.0, 1.0], ""), (3, None, ""), (4, [0.0, 0.0], ""),
            (6, [float("nan"), 1.0], ""), (7, [1.0, None], ""), (8, [1.0], ""), (None, [1.0, 1.0], ""), (10, [float("inf"), 1.0], "")]
    table = spark.createDataFrame(rows, VECTORS)
    found = neighbours.nearest(table, F.col("vec_id") % 5 == 0, k=3).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 2, 2.0), (0, 2, 5, 1.0), (5, 1, 2, 2.0), (5, 2, 0, 1.0)]
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0
