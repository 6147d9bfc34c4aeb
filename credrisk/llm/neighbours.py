"""Approximate nearest neighbours through learned partitions.

The nearest neighbours within a sample form a graph, which is halved again and
again along its weakest connections into partitions of equal size.  A small
classifier learns from a vector in which partitions its neighbours lie.  All
vectors are filed under their most probable partition; a query visits the most
probable ones, as many as it takes to reach the wanted recall in the sample,
and ranks what it finds by the exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from credrisk.llm.tables import stored
from credrisk.session import read_table

#: Vectors that the partitions are learned from, about, and vectors of one partition among them.
SAMPLE = 16_384
PART_ROWS = 256
#: Neighbours in the graph.
DEGREE = 40
#: Recall that the number of visited partitions is set for.
RECALL = 0.94
#: Vectors and queries that are compared in one piece.
BLOCK = 8192


def nearest(queries: np.ndarray, vectors: np.ndarray, count: int) -> np.ndarray:
    """Rows of the ``count`` vectors with the largest inner product, for each query."""
    found = [np.argpartition(-(queries[a:a + 128] @ vectors.T), min(count, len(vectors)) - 1, axis=1)[:, :count].copy()
             for a in range(0, len(queries), 128)]
    return np.concatenate(found)


def halve(graph: np.ndarray, rows: np.ndarray, depth: int, steps: int = 60) -> np.ndarray:
    """A partition number below 2**depth for each of ``rows``, all of one size.

    Each half gets the rows on one side of the median of a value that was
    evened out between neighbours, so few neighbours are parted.
    """
    if depth == 0 or len(rows) < 2:
        return np.zeros(len(rows), np.int64)
    place = np.full(len(graph), -1)
    place[rows] = np.arange(len(rows))
    own = place[graph[rows]]
    source, target = np.nonzero(own >= 0)[0], own[own >= 0]
    value = np.random.default_rng(len(rows)).normal(size=len(rows))
    degree = 1 + np.bincount(source, minlength=len(rows)) + np.bincount(target, minlength=len(rows))
    for _ in range(steps):
        value = (value + np.bincount(source, value[target], len(rows)) + np.bincount(target, value[source], len(rows))) / degree
        value -= np.average(value, weights=degree)
        value /= np.abs(value).max() or 1
    upper = np.zeros(len(rows), bool)
    upper[np.argsort(value, kind="stable")[len(rows) // 2:]] = True
    part = upper.astype(np.int64) << depth - 1
    for side in (upper, ~upper):
        part[side] += halve(graph, rows[side], depth - 1, steps)
    return part


@dataclass
class Router:
    """A network of one hidden layer from vectors to partitions."""

    weights: list[np.ndarray]
    visits: int

    def rank(self, vectors: np.ndarray) -> np.ndarray:
        """All partitions for each query, most probable first."""
        return np.argsort(-self._scores(vectors)[1], axis=1, kind="stable")

    def _scores(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        into, into_bias, out, out_bias = self.weights
        hidden = np.maximum(vectors @ into + into_bias, 0)
        return hidden, hidden @ out + out_bias

    @classmethod
    def learn(cls, vectors: np.ndarray, recall: float, count: int, hidden: int = 256, rounds: int = 30) -> Router:
        """Partitions a sample and learns to find them; ``count`` neighbours are asked for."""
        depth = max(0, round(np.log2(max(1, len(vectors) / PART_ROWS))))
        near = nearest(vectors, vectors, DEGREE + 1)
        part = halve(near, np.arange(len(vectors)), depth)
        goal = np.zeros((len(vectors), 1 << depth))
        np.add.at(goal, (np.arange(len(vectors))[:, None], part[near]), 1 / near.shape[1])

        draw, size = np.random.default_rng(2), vectors.shape[1]
        self = cls([draw.normal(0, (2 / size) ** 0.5, (size, hidden)), np.zeros(hidden),
                    draw.normal(0, hidden ** -0.5, (hidden, 1 << depth)), np.zeros(1 << depth)], 1 << depth)
        scale = 1 / max(1e-12, float(np.sqrt((vectors ** 2).sum(1).mean() / size)))
        mean, square, turn = [0.0] * 4, [0.0] * 4, 0
        for _ in range(rounds):
            for rows in np.array_split(draw.permutation(len(vectors)), ceil(len(vectors) / 256)):
                turn, x = turn + 1, vectors[rows] * scale
                layer, scores = self._scores(x)
                off = np.exp(scores - scores.max(1, keepdims=True))
                off = (off / off.sum(1, keepdims=True) - goal[rows]) / len(rows)
                back = off @ self.weights[2].T * (layer > 0)
                for i, grad in enumerate((x.T @ back, back.sum(0), layer.T @ off, off.sum(0))):
                    mean[i] = 0.9 * mean[i] + 0.1 * grad
                    square[i] = 0.99 * square[i] + 0.01 * grad * grad
                    self.weights[i] = self.weights[i] - 0.002 * mean[i] / (1 - 0.9 ** turn) / (
                        np.sqrt(square[i] / (1 - 0.99 ** turn)) + 1e-8)
        self.weights[0] = self.weights[0] * scale

        # Visits until enough of the sample's own neighbours are found.
        order = self.rank(vectors)
        home, asked = order[:, 0], np.arange(0, len(vectors), ceil(len(vectors) / 2048))
        true = nearest(vectors[asked], vectors, count + 1)
        turns = np.argsort(order[asked], axis=1)[np.arange(len(asked))[:, None], home[true]][true != asked[:, None]]
        found = np.cumsum(np.bincount(turns, minlength=1 << depth)) / max(1, turns.size)
        self.visits = min(1 << depth, int(np.searchsorted(found, recall)) + 1)
        return self


def usable(vector: Column) -> Column:
    """Vectors without null or non-finite components that are not zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & F.coalesce(fine, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def search(vectors: DataFrame, queries: Column, count: int = 20, recall: float = RECALL) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``vectors (vec_id,
    embedding)`` where ``queries`` holds, the ``count`` other rows found with
    the largest inner product, ties to the smaller ``vec_id``.

    Unusable vectors, and those of another length than most, take no part.
    With fewer other rows, all are returned; equal vectors count each.
    """
    good = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"),
                          queries.alias("asks")).where(usable(F.col("embedding")))
    sizes = good.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    good = good.where(F.size("vector") == sizes["size"])
    draw = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    sample = good.where(draw < SAMPLE / sizes["count"]).orderBy("vec_id").select("vector").toPandas()["vector"]
    sample = np.stack(sample) if len(sample) else np.zeros((1, sizes["size"]))
    learned = Router.learn(sample, recall, count)
    router = vectors.sparkSession.sparkContext.broadcast(learned)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(parts=list(router.value.rank(np.stack(batch["vector"])).astype(np.int32)))

    filed = stored(good.mapInPandas(file, "vec_id long, vector array<double>, asks boolean, parts array<int>"), "filed")

    # Partitions are cut into blocks of vectors and of queries; every two meet.
    home = F.get("parts", F.lit(0))
    held = {r[0]: r[1] for r in filed.groupBy(home).count().collect()}
    # A query goes on to further partitions while those before hold too few vectors.
    rows_in = F.array(*[F.lit(held.get(i, 0)) for i in range(1 + max(held))])
    held_before = lambda i: F.aggregate(F.slice("parts", 1, i), F.lit(0).cast("long"),
                                        lambda total, part: total + F.coalesce(F.get(rows_in, part), F.lit(0)))
    visited = F.explode(F.filter("parts", lambda part, i: (i < learned.visits) | (held_before(i) <= count))).alias("part")
    asked = {r[0]: r[1] for r in filed.where("asks").select(visited).groupBy("part").count().collect()}
    blocks = lambda counts: F.get(F.array(*[F.lit(ceil(counts.get(i, 1) / BLOCK)) for i in range(1 + max(held | asked))]), F.col("part"))
    own = lambda counts: F.pmod(F.xxhash64("vec_id"), blocks(counts)).cast("int")
    every = lambda counts: F.explode(F.sequence(F.lit(0), blocks(counts) - 1))
    there = filed.select("vec_id", "vector", home.alias("part")).select("*", own(held).alias("block")).select(
        "*", every(asked).alias("turn"))
    here = filed.where("asks").select("vec_id", "vector", visited).select(
        "*", own(asked).alias("turn")).select("*", every(held).alias("block"))

    def compare(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        held = held.sort_values("vec_id", ignore_index=True)
        vectors, ids, rows = np.stack(held["vector"]), held["vec_id"].to_numpy(), []
        for a in range(0, len(asking), 256):
            part = asking.iloc[a:a + 256]
            scores = np.stack(part["vector"]) @ vectors.T
            scores[part["vec_id"].to_numpy()[:, None] == ids] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :count]
            rows.append(pd.DataFrame({"query_id": np.repeat(part["vec_id"].to_numpy(), best.shape[1]), "vec_id": ids[best].ravel(),
                                      "score": np.take_along_axis(scores, best, 1).ravel()}))
        found = pd.concat(rows)
        return found[found["score"] > -np.inf]

    keys = ["part", "block", "turn"]
    found = here.groupBy(*keys).cogroup(there.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    return search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
