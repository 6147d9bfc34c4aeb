"""Random forests whose trees never stand in one place.

Features are cut into at most 256 ranges at evenly spaced ranks.  Large nodes are
split from counts that every partition sums up for its own rows; only these few
top nodes reach the driver.  As soon as a node is small enough, its rows are sent
to one task, which grows the rest of that branch.  Branches stay in a table, and
rows are scored by sending them to the branches that they reach.

Draws depend only on the seed, the tree, the row and the way to a node.  Forests
with fewer trees, a lower depth or a higher minimum to split are therefore parts
of the full forest, and one training run serves them all.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from credrisk.operators.partitioning import sized
from credrisk.session import checkpointed

#: Drawn rows of a node that one task takes over.
BRANCH_ROWS = 200_000
BLOCK = 8192
#: Evenly spaced values that each partition reports of a feature.
POINTS = 1000
LEAF, BRANCH = -1, -2
NODE = np.dtype([("feature", "i1"), ("cut", "u1"), ("depth", "i2"), ("left", "i4"), ("rows", "i4"), ("value", "f4")])
WHOLE = -1
KEYS = ["forest", "tree", "node"]


@dataclass(frozen=True)
class Limits:
    """Where trees end: ``depth`` None means never."""

    trees: int = 100
    depth: int | None = None
    min_split: int = 2

    def ends(self, nodes: np.ndarray) -> np.ndarray:
        low = nodes["rows"] < self.min_split
        return low if self.depth is None else low | (nodes["depth"] >= self.depth)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit numbers (the finalizer of SplitMix64)."""
    x = np.asarray(x, np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def root_key(seed: int, tree: int) -> np.ndarray:
    return mixed(mixed(np.array([seed])) + np.uint64(tree))


_SHARES = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])
#: How often a row is drawn, by the first 16 bits of its number for the tree: Poisson with mean 1.
DRAWS = np.searchsorted(_SHARES, (np.arange(65536) + 0.5) / 65536).astype(np.uint8)


def drawn_features(keys: np.ndarray, tried: np.ndarray, features: int) -> np.ndarray:
    """The next two features of each node, in the node's own random order."""
    order = np.argsort(mixed(keys[:, None] ^ mixed(np.arange(features))[None, :]), axis=1)
    return np.take_along_axis(order, np.minimum(tried[:, None] + np.arange(2), features - 1), 1)


def best_cuts(code: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """The cut of least Gini impurity of each node that can be cut.

    ``code`` rises and holds the node, which of its two features, and the range;
    ``counts`` are the drawn rows there, a row per class.  Returns the nodes, the
    codes of the last range on the left, and the counts on the left and in all.
    """
    part = code >> 8
    last = np.flatnonzero(np.diff(part, append=-1))
    sums = counts.cumsum(axis=1)
    before = np.concatenate([np.zeros((2, 1), sums.dtype), sums[:, last[:-1]]], axis=1)
    own = np.repeat(np.arange(len(last)), np.diff(last, prepend=-1))
    at = np.flatnonzero((np.diff(code, append=-1) != 0) & (np.diff(part, append=-1) == 0))
    own, node = own[at], part[at] >> 1
    left, total = sums[:, at] - before[:, own], (sums[:, last] - before)[:, own]
    if not len(at):
        return node, code[at], left, total
    a, b = left * weights[:, None], (total - left) * weights[:, None]
    purity = (a * a).sum(0) / a.sum(0) + (b * b).sum(0) / b.sum(0)
    starts = np.flatnonzero(np.diff(node, prepend=-1))
    best = np.repeat(np.maximum.reduceat(purity, starts), np.diff(starts, append=len(node)))
    hits = np.flatnonzero(purity == best)
    hits = hits[np.flatnonzero(np.diff(node[hits], prepend=-1))]
    return node[hits], code[at][hits], left[:, hits], total[:, hits]


def grow(bins: np.ndarray, marks: np.ndarray, key: np.ndarray, depth: int, limits: Limits, weights: np.ndarray) -> np.ndarray:
    """The nodes of a branch, all nodes of a level at a time.  ``marks`` holds
    twice the draws of each row, plus its class; ``key`` is the branch's own."""
    nodes = np.zeros(2 * len(marks), NODE)
    nodes["feature"], nodes["depth"][0], used = LEAF, depth, 1
    open_, keys, tried, at = np.zeros(1, int), key, np.zeros(1, int), np.zeros(len(marks), np.int64)
    while True:
        drawn = marks >> 1
        total = np.bincount(at, drawn, len(open_))
        ones = np.bincount(at, drawn * (marks & 1), len(open_))
        nodes["value"][open_] = ones * weights[1] / (ones * weights[1] + (total - ones) * weights[0])
        nodes["rows"][open_] = np.bincount(at, minlength=len(open_))
        going = (ones > 0) & (ones < total) & (tried < bins.shape[1]) & ~limits.ends(nodes[open_])
        if not going.any():
            return nodes[:used]
        kept = going[at]
        at, bins, marks = (np.cumsum(going) - 1)[at[kept]], bins[kept], marks[kept]
        open_, keys, tried = open_[going], keys[going], tried[going]
        features, row = drawn_features(keys, tried, bins.shape[1]), np.arange(len(at))
        packed = np.sort(np.concatenate([((at * 2 + i) << 8 | bins[row, features[at, i]]) << 8 | marks for i in range(2)]))
        mark = packed & 255
        ones_drawn = (mark >> 1) * (mark & 1)
        cut_nodes, code, _, _ = best_cuts(packed >> 8, np.stack([(mark >> 1) - ones_drawn, ones_drawn]), weights)

        parents, children = open_[cut_nodes], used + np.arange(2 * len(cut_nodes))
        feature, cut = np.zeros(len(open_), int), np.full(len(open_), 255)
        feature[cut_nodes], cut[cut_nodes] = features[cut_nodes, code >> 8 & 1], code & 255
        nodes["feature"][parents], nodes["cut"][parents], nodes["left"][parents] = feature[cut_nodes], cut[cut_nodes], children[::2]
        nodes["depth"][children] = np.repeat(nodes["depth"][parents] + 1, 2)
        used += len(children)
        # Nodes that neither feature could cut stay, and draw the next two.
        uncut = np.ones(len(open_), bool)
        uncut[cut_nodes] = False
        place = np.zeros(len(open_), np.int64)
        place[cut_nodes], place[uncut] = children[::2] - children[0] if len(children) else 0, len(children) + np.arange(uncut.sum())
        at = place[at] + (bins[row, feature[at]] > cut[at])
        open_ = np.concatenate([children, open_[uncut]])
        keys = np.concatenate([child_keys(keys[cut_nodes]), keys[uncut]])
        tried = np.concatenate([np.zeros(len(children), int), tried[uncut] + 2])


def child_keys(keys: np.ndarray) -> np.ndarray:
    return mixed(np.repeat(keys, 2) * np.uint64(2) + np.tile(np.arange(2, dtype=np.uint64), len(keys)))


def reached(nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """The last node on each row's way through ``nodes``."""
    at = np.zeros(len(bins), np.int64)
    going = np.arange(len(bins)) if nodes["feature"][0] >= 0 else np.zeros(0, int)
    while len(going):
        here = nodes[at[going]]
        at[going] = here["left"] + (bins[going, here["feature"]] > here["cut"])
        going = going[nodes["feature"][at[going]] >= 0]
    return at


def limited_values(nodes: np.ndarray, limits: list[Limits], above: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each node and limit, the value of the node where the way to it ends,
    and whether it has ended; ``above`` is that of the node in a branch's place."""
    values = np.repeat(nodes["value"][:, None], len(limits), 1)
    # A branch decides for its own first node.
    ended = np.stack([limit.ends(nodes) & (nodes["feature"] != BRANCH) for limit in limits], 1)
    if above is not None:
        values[0], ended[0] = np.where(above[1], above[0], values[0]), ended[0] | above[1]
    level = np.zeros(1, int)
    while len(level := level[nodes["feature"][level] >= 0]):
        for side in range(2):
            child = nodes["left"][level] + side
            values[child] = np.where(ended[level], values[level], values[child])
            ended[child] |= ended[level]
        level = np.concatenate([nodes["left"][level], nodes["left"][level] + 1])
    return values, ended


@dataclass
class Top:
    """The first nodes of a tree.  Those marked BRANCH go on in the table of branches."""

    nodes: np.ndarray
    keys: np.ndarray
    tried: np.ndarray
    large: list[int] = field(default_factory=list)

    def split(self, node: int, feature: int, cut: int, left: np.ndarray, total: np.ndarray, weights: np.ndarray, limits: Limits) -> None:
        """Cuts a large node; ``left`` and ``total`` are drawn rows per class."""
        first, children = len(self.nodes), np.zeros(2, NODE)
        for child, counts in zip(children, (left, total - left)):
            depth = self.nodes["depth"][node] + 1
            ends = not counts.all() or (limits.depth is not None and depth >= limits.depth)
            child["feature"], child["depth"], child["rows"] = LEAF if ends else BRANCH, depth, counts.sum()
            child["value"] = counts[1] * weights[1] / (counts * weights).sum()
        self.nodes["feature"][node], self.nodes["cut"][node], self.nodes["left"][node] = feature, cut, first
        self.nodes = np.concatenate([self.nodes, children])
        self.keys = np.concatenate([self.keys, child_keys(self.keys[[node]])])
        self.tried = np.concatenate([self.tried, np.zeros(2, int)])
        self.large += [first + i for i in range(2) if children["feature"][i] == BRANCH and children["rows"][i] > BRANCH_ROWS]


Tops = dict[tuple[int, int], Top]


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a ``_row`` number, rising by one within each partition."""
    return checkpointed(df.withColumn("_row", F.monotonically_increasing_id()))


def cut_points(rows: DataFrame) -> list[np.ndarray]:
    """Per feature, at most 255 values between its ranges, at evenly spaced ranks."""
    def points(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if parts := [np.stack(batch["features"]) for batch in batches if len(batch)]:
            x = np.sort(np.concatenate(parts), axis=0)
            at = np.unique(np.linspace(0, len(x) - 1, POINTS).astype(int))
            yield pd.DataFrame({"rows": len(x) / len(at), "feature": range(x.shape[1]), "points": list(x[at].T)})

    found = rows.select("features").mapInPandas(points, "rows double, feature int, points array<double>").toPandas()
    cuts = []
    for _, own in found.groupby("feature"):
        values = np.concatenate([np.asarray(p) for p in own["points"]])
        shares = np.repeat(own["rows"].to_numpy(), [len(p) for p in own["points"]])
        distinct, inverse = np.unique(values, return_inverse=True)
        if len(distinct) > 256:
            ranks = np.cumsum(np.bincount(inverse, shares))
            distinct = distinct[np.unique(np.searchsorted(ranks, ranks[-1] * np.arange(1, 257) / 256 * (1 - 1e-12)))]
        cuts.append(distinct[:-1])
    return cuts


def blocks(rows: DataFrame, cuts: list[np.ndarray]) -> DataFrame:
    """``rows (_row, features, label, fold)`` packed, up to 8192 in a row."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                own = batch.iloc[start:start + BLOCK]
                x = np.stack(own["features"])
                bins = np.stack([np.searchsorted(c, x[:, i]) for i, c in enumerate(cuts)], 1).astype(np.uint8)
                yield pd.DataFrame({"block": [own["_row"].iloc[0]], "bins": [bins.tobytes()],
                                    "label": [own["label"].to_numpy(np.uint8).tobytes()],
                                    "fold": [own["fold"].to_numpy(np.int32).tobytes()]})

    return checkpointed(rows.select("_row", "features", "label", "fold").mapInPandas(
        pack, "block long, bins binary, label binary, fold binary"))


def unpacked(batches: Iterator[pd.DataFrame], features: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for block, bins, label, fold in zip(batch["block"], batch["bins"], batch["label"], batch["fold"]):
            yield block, np.frombuffer(bins, np.uint8).reshape(-1, features), np.frombuffer(label, np.uint8), np.frombuffer(fold, np.int32)


def training_draws(block: int, fold: np.ndarray, tops: Tops, seed: int) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """How often each row of a block is drawn for each tree."""
    number = mixed(np.arange(block, block + len(fold)))
    for forest, tree in tops:
        draws = DRAWS[(mixed(number ^ root_key(seed, tree)) >> np.uint64(48)).astype(np.int64)]
        yield (forest, tree), draws if forest == WHOLE else draws * (fold != forest)


def split_large(packed: DataFrame, tops: Tops, features: int, limits: Limits, weights: np.ndarray, seed: int) -> None:
    """Cuts every large node of ``tops`` once, from counts over all rows."""
    wanted = {name: top for name, top in tops.items() if top.large}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {name: np.zeros((2, len(top.large) * 512), np.int64) for name, top in wanted.items()}
        for block, bins, label, fold in unpacked(batches, features):
            for name, draws in training_draws(block, fold, wanted, seed):
                top = wanted[name]
                place = np.full(len(top.nodes), -1)
                place[top.large] = range(len(top.large))
                at = place[reached(top.nodes, bins)]
                row = np.flatnonzero((at >= 0) & (draws > 0))
                at, drawn = at[row], drawn_features(top.keys[top.large], top.tried[top.large], features)
                for i in range(2):
                    code = (at * 2 + i) << 8 | bins[row, drawn[at, i]]
                    for own in range(2):
                        sums[name][own] += np.bincount(code, draws[row] * (label[row] == own), sums[name].shape[1]).astype(np.int64)
        yield pd.DataFrame([(*name, own.tobytes()) for name, own in sums.items()], columns=["forest", "tree", "counts"])

    def choose(name: tuple, own: pd.DataFrame) -> pd.DataFrame:
        counts = sum(np.frombuffer(part, np.int64).reshape(2, -1) for part in own["counts"])
        code = np.flatnonzero(counts.any(axis=0))
        node, code, left, total = best_cuts(code, counts[:, code], weights)
        return pd.DataFrame({"forest": name[0], "tree": name[1], "place": node, "code": code,
                             "left": list(left.T), "total": list(total.T)})

    chosen = packed.mapInPandas(count, "forest int, tree int, counts binary").groupBy("forest", "tree").applyInPandas(
        choose, "forest int, tree int, place int, code long, left array<long>, total array<long>").collect()
    cuts = {(c["forest"], c["tree"], c["place"]): c for c in chosen}
    for name, top in wanted.items():
        large, top.large = top.large, []
        drawn = drawn_features(top.keys[large], top.tried[large], features)
        for place, node in enumerate(large):
            if cut := cuts.get((*name, place)):
                top.split(node, drawn[place, cut["code"] >> 8 & 1], cut["code"] & 255, np.array(cut["left"]), np.array(cut["total"]), weights, limits)
            else:
                top.tried[node] += 2
                if top.tried[node] < features:
                    top.large.append(node)
                else:
                    top.nodes["feature"][node] = LEAF


@dataclass
class Forest:
    """Trees over ``features``: their tops, and a table of their branches."""

    features: list[str]
    cuts: list[np.ndarray]
    tops: dict[tuple[int, int], np.ndarray]
    branches: DataFrame

    def save(self, path: str) -> None:
        """Writes the model below ``path``, in place of an earlier one."""
        spark = self.branches.sparkSession
        self.branches.write.mode("overwrite").parquet(os.path.join(path, "branches"))
        spark.createDataFrame([(*name, bytearray(nodes.tobytes())) for name, nodes in self.tops.items()],
                              "forest int, tree int, nodes binary").write.mode("overwrite").parquet(os.path.join(path, "tops"))
        spark.createDataFrame([(i, name, own.tolist()) for i, (name, own) in enumerate(zip(self.features, self.cuts))],
                              "place int, feature string, cuts array<double>").write.mode("overwrite").parquet(os.path.join(path, "features"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> Forest:
        features = spark.read.parquet(os.path.join(path, "features")).orderBy("place").collect()
        tops = spark.read.parquet(os.path.join(path, "tops")).orderBy("forest", "tree").collect()
        return Forest([f["feature"] for f in features], [np.array(f["cuts"], float) for f in features],
                      {(t["forest"], t["tree"]): np.frombuffer(t["nodes"], NODE) for t in tops},
                      spark.read.parquet(os.path.join(path, "branches")))

    def probabilities(self, packed: DataFrame, limits: list[Limits]) -> DataFrame:
        """``(_row, probabilities)``: the share of class 1 under each of the
        ``limits``, for rows in ``blocks``.  Forests of a fold score its rows."""
        tops, width, count = self.tops, len(self.features), len(limits)
        # Limits that differ in the number of trees alone share their values.
        ways = {(limit.depth, limit.min_split): limit for limit in limits}
        way = [list(ways).index((limit.depth, limit.min_split)) for limit in limits]

        def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for block, bins, _, fold in unpacked(batches, width):
                out = []
                for (forest, tree), nodes in tops.items():
                    row = np.arange(len(bins)) if forest == WHOLE else np.flatnonzero(fold == forest)
                    at = reached(nodes, bins[row])
                    for node in np.unique(at):
                        own = row[at == node]
                        out.append((forest, tree, node, block, own.astype(np.uint16).tobytes(), bins[own].tobytes()))
                yield pd.DataFrame(out, columns=[*KEYS, "block", "places", "bins"])

        def score(name: tuple, rows: pd.DataFrame, branch: pd.DataFrame) -> pd.DataFrame:
            forest, tree, node = (int(x) for x in name)
            top = tops[forest, tree]
            # A tree for which no row was drawn has no say.
            if not len(rows) or (top["feature"][node] == BRANCH and not len(branch)):
                return pd.DataFrame({"block": [], "tree": [], "places": [], "found": []})
            values, ended = limited_values(top, list(ways.values()))
            values, nodes = values[[node]], np.zeros(1, NODE)
            nodes["feature"] = LEAF
            if len(branch):
                nodes = np.frombuffer(branch["nodes"].iloc[0], NODE)
                values = limited_values(nodes, list(ways.values()), (values[0], ended[node]))[0]
            found = [values[reached(nodes, np.frombuffer(bins, np.uint8).reshape(-1, width))].tobytes() for bins in rows["bins"]]
            return pd.DataFrame({"block": rows["block"], "tree": tree, "places": rows["places"], "found": found})

        def add(own: pd.DataFrame) -> pd.DataFrame:
            sums, done, seen = np.zeros((BLOCK, count)), np.zeros((BLOCK, count)), np.zeros(BLOCK, bool)
            # Always added in the order of the trees, so that reruns agree to the last bit.
            for tree, places, found in own.sort_values("tree", kind="stable")[["tree", "places", "found"]].itertuples(index=False):
                at = np.frombuffer(places, np.uint16)
                within = np.array([tree < limit.trees for limit in limits])
                sums[at] += np.frombuffer(found, np.float32).reshape(-1, len(ways))[:, way] * within
                done[at] += within
                seen[at] = True
            at = np.flatnonzero(seen)
            return pd.DataFrame({"_row": own["block"].iloc[0] + at, "probabilities": list(sums[at] / done[at])})

        sent = packed.mapInPandas(send, "forest int, tree int, node int, block long, places binary, bins binary")
        scored = sent.groupBy(*KEYS).cogroup(self.branches.groupBy(*KEYS)).applyInPandas(
            score, "block long, tree int, places binary, found binary")
        return scored.groupBy("block").applyInPandas(add, "_row long, probabilities array<double>")

    def score(self, df: DataFrame) -> DataFrame:
        """``df`` with ``risk_probability``, the mean share of class 1 over all trees."""
        rows = numbered(sized(df))
        packed = blocks(with_features(rows, self.features).withColumn("label", F.lit(0)).withColumn("fold", F.lit(0)), self.cuts)
        found = self.probabilities(packed, [Limits(len(self.tops), None, 0)])
        return rows.join(found.select("_row", F.col("probabilities")[0].alias("risk_probability")), "_row").drop("_row")


def with_features(df: DataFrame, features: list[str]) -> DataFrame:
    """``df`` with the named columns as one array; a missing value is an error."""
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error").transform(df).withColumn(
        "features", vector_to_array("features"))


def fit(train: DataFrame, features: list[str], label: str, limits: Limits, seed: int = 42,
        folds: int | None = None) -> tuple[Forest, DataFrame, DataFrame]:
    """Grows ``limits.trees`` trees on rows with ``features``, ``label`` (0 or 1) and
    ``weight``, one for each class; with ``folds``, as many for each fold on the rows
    outside it.  Returns the numbered rows and their blocks too."""
    # Draws follow the rows' numbers: equal tables must number their rows alike.
    rows = numbered(sized(with_features(train, features)).sortWithinPartitions(*train.columns))
    given = {r[label]: r["weight"] for r in rows.groupBy(label).agg(F.first("weight").alias("weight")).collect()}
    weights, width = np.array([given.get(0, 1.0), given.get(1, 1.0)]), len(features)
    cuts = cut_points(rows)
    packed = blocks(rows.withColumn("label", F.col(label)).withColumn("fold", F.col("fold") if folds else F.lit(0)), cuts)
    count = rows.count() * (folds - 1) // folds if folds else rows.count()

    tops: Tops = {}
    for forest in range(folds) if folds else [WHOLE]:
        for tree in range(limits.trees):
            first = np.zeros(1, NODE)
            first["feature"], first["rows"] = BRANCH, min(count, 2 ** 31 - 1)
            tops[forest, tree] = Top(first, root_key(seed, tree), np.zeros(1, int), [0] if count > BRANCH_ROWS else [])
    while any(top.large for top in tops.values()):
        split_large(packed, tops, width, limits, weights, seed)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, bins, label, fold in unpacked(batches, width):
            out = []
            for name, draws in training_draws(block, fold, tops, seed):
                nodes, row = tops[name].nodes, np.flatnonzero(draws)
                at = reached(nodes, bins[row])
                for node in np.unique(at):
                    if nodes["feature"][node] == BRANCH:
                        own = row[at == node]
                        out.append((*name, node, bins[own].tobytes(), (draws[own] * 2 + label[own]).astype(np.uint8).tobytes()))
            yield pd.DataFrame(out, columns=[*KEYS, "bins", "marks"])

    def branch(name: tuple, own: pd.DataFrame) -> pd.DataFrame:
        forest, tree, node = (int(x) for x in name)
        top = tops[forest, tree]
        bins = np.frombuffer(b"".join(own["bins"]), np.uint8).reshape(-1, width)
        marks = np.frombuffer(b"".join(own["marks"]), np.uint8).astype(np.int64)
        nodes = grow(bins, marks, top.keys[[node]], top.nodes["depth"][node], limits, weights)
        return pd.DataFrame({"forest": [forest], "tree": [tree], "node": [node], "nodes": [nodes.tobytes()]})

    sent = packed.mapInPandas(send, "forest int, tree int, node int, bins binary, marks binary")
    branches = checkpointed(sent.groupBy(*KEYS).applyInPandas(branch, "forest int, tree int, node int, nodes binary"))
    return Forest(features, cuts, {name: top.nodes for name, top in tops.items()}, branches), rows, packed
