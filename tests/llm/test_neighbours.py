import numpy as np
import pytest
from pyspark.sql import functions as F

from credrisk.llm import neighbours


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 16))
    return {i: (centres[i % 12] + 0.3 * rng.normal(size=16)).tolist() for i in range(3000)}


def test_recall_and_exact_scores(spark, vectors, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found = neighbours.search(df, F.col("vec_id") % 20 == 0).toPandas()
    all_, hits = np.array(list(vectors.values())), []
    for query, own in found.sort_values("rank").groupby("query_id"):
        scores = all_ @ all_[query]
        assert own["score"].to_numpy() == pytest.approx(scores[own["vec_id"]])
        assert own["rank"].tolist() == list(range(1, 21)) and query not in own["vec_id"].values
        scores[query] = -np.inf
        hits.append(len(set(np.argsort(-scores)[:20]) & set(own["vec_id"])) / 20)
    assert len(hits) == 150 and np.mean(hits) >= 0.9


def test_queries_go_on_until_they_have_enough(spark, vectors):
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found = neighbours.search(df, F.col("vec_id") % 100 == 0, count=700, recall=0.01)
    assert {r["count"] for r in found.groupBy("query_id").count().collect()} == {700}


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 9.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]),
            (6, [inf, 1.0]), (7, [None, 1.0]), (8, []), (9, [1.0]), (10, [1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.search(df, F.col("vec_id").isin(0, 3, 4, 5)).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1.0), (0, 2, 10, 1.0), (0, 3, 2, 0.5)]
    assert neighbours.search(df.where("vec_id > 90"), F.lit(True)).count() == 0


def test_halves_are_equal_and_follow_the_graph():
    points = np.repeat([[0.0], [50.0]], 64, axis=0) + np.random.default_rng(0).normal(size=(128, 8))
    near = np.argsort(((points[:, None] - points) ** 2).sum(2), axis=1)[:, :10]
    part = neighbours.halve(near, np.arange(128), 1)
    assert np.bincount(part).tolist() == [64, 64] and len(set(part[:64])) == 1
