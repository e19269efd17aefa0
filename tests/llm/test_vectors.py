"""Nearest-neighbour search against brute force."""

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm.neighbours import nearest_vectors, usable_vectors


def test_recall_and_scores(spark):
    vectors = np.random.default_rng(1).normal(size=(1200, 16)).astype(np.float32)
    vectors *= np.random.default_rng(2).uniform(0.5, 2, size=(1200, 1)).astype(np.float32)
    unusable = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (None, [1.0] * 16), (5004, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + unusable
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 20).toPandas()
    exact = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    assert set(found["query_id"]) == set(range(0, 1200, 20))
    hits = 0
    for query, rows in found.groupby("query_id"):
        rows = rows.sort_values("rank")
        assert rows["rank"].tolist() == list(range(1, 21)) and rows["score"].is_monotonic_decreasing
        assert np.allclose(rows["score"], exact[query, rows["vec_id"]])
        hits += len(set(rows["vec_id"]) & set(np.argsort(-exact[query])[:20]))
    assert hits / len(found) >= 0.9


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [0.5, 0.0]), (3, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    rows = nearest_vectors(few, F.col("vec_id") == 0, 20).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in rows] == [(1, 0.5), (2, 0.5), (3, -1.0)]
    assert nearest_vectors(few.where("false"), F.col("vec_id") == 0, 20).count() == 0


def test_one_vector_that_is_too_long(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [1.0, 1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [r.id for r in usable_vectors(rows, "vec_id", "embedding").orderBy("id").collect()] == [0, 1]


def test_hundreds_of_copies(spark):
    vectors = np.random.default_rng(3).normal(size=(100, 8))
    common = 5 * vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, common.tolist()) for i in range(400)] + [(5000, (2 * common).tolist())]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id").isin(0, 1000, 1399), 20).orderBy("query_id", "rank").collect()
    lists = {query: [r.vec_id for r in found if r.query_id == query] for query in (0, 1000, 1399)}
    assert lists == {0: [5000, *range(1000, 1019)], 1000: [5000, *range(1001, 1020)], 1399: [5000, *range(1000, 1019)]}
