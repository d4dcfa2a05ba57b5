"""Nearest neighbours against brute force."""

import numpy as np
from pyspark.sql import functions as F

from storepulse.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, vector string, ids int"


def test_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=16).astype(np.float32) * 10.0 ** rng.integers(-3, 4) for i in range(3000)}
    vectors |= {i: vectors[i - 1] for i in range(1, 3000, 7)}  # exact ties
    vectors |= {i: vectors[0] + np.float32(1e-4) * rng.normal(size=16).astype(np.float32) for i in range(3000, 3100)}
    vectors = {i: v.astype(np.float32) for i, v in vectors.items()}
    odd = [
        (5000, None), (5100, []), (5200, [0.0] * 16), (5300, [float("nan")] * 16), (5400, [1.0] * 15 + [None]),
        (5500, [float("inf")] * 16), (None, [1.0] * 16), (5600, [1.0, 2.0]), (100, vectors[100].tolist()),
    ]
    rows = [(i, v.tolist(), None, i) for i, v in vectors.items()] + [(i, v, None, 0) for i, v in odd]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {}
    for r in nearest_neighbours(frame, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))

    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()), dtype=np.float64)
    assert found.keys() == {i for i in vectors if i % 100 == 0}
    for query, near in found.items():
        distance = np.sqrt(((matrix - vectors[query].astype(np.float64)) ** 2).sum(axis=1))
        order = [k for k in np.lexsort((ids, distance)) if ids[k] != query][:10]
        assert [n[:2] for n in near] == [(k + 1, ids[o]) for k, o in enumerate(order)]
        assert np.allclose([n[2] for n in near], distance[order], rtol=1e-12, atol=0)


def test_few_or_no_vectors(spark):
    asked = F.col("vec_id") == 0
    pair = spark.createDataFrame([(0, [1.0], "", 0), (1, [3.0], "", 0)], SCHEMA)
    assert [tuple(r) for r in nearest_neighbours(pair, asked).collect()] == [(0, 1, 1, 2.0)]
    assert nearest_neighbours(pair.limit(1), asked).count() == 0
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), asked).count() == 0


def test_copies_of_the_queries_are_not_broadcast(spark):
    frame = spark.range(300).select(F.col("id").alias("vec_id"), F.array(F.col("id") + 1.0, F.lit(1.0)).alias("embedding"))
    found = nearest_neighbours(frame, F.col("vec_id") % 100 == 0)
    assert len(found.collect()) == 30
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
