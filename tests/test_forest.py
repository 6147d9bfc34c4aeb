import numpy as np
import pytest
from pyspark.sql import functions as F

from credrisk.operators import forest, models

NAMES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 3)).round(1)
    y = x[:, 0] + x[:, 1] * x[:, 2] + rng.normal(0, 0.5, 600) > 0
    return spark.createDataFrame([(i, *map(float, a), int(b), 1.5 if b else 0.75) for i, (a, b) in enumerate(zip(x, y))],
                                 "id int, a double, b double, c double, y int, weight double").coalesce(1)


def scores(model, rows):
    return {r["id"]: r["risk_probability"] for r in models.score(model, rows, ["id"]).collect()}


def test_trees_stay_in_the_table_of_branches_however_small_these_are(rows, monkeypatch):
    whole = models.fit_forest(rows, "y", 6, features=NAMES)
    assert all(len(nodes) == 1 for nodes in whole.tops.values())
    monkeypatch.setattr(forest, "BRANCH_ROWS", 60)
    parts = models.fit_forest(rows, "y", 6, features=NAMES)
    assert parts.branches.count() > 6 * 5
    assert max(len(nodes) for nodes in parts.tops.values()) < 100
    assert scores(parts, rows) == pytest.approx(scores(whole, rows), abs=1e-6)


def test_smaller_forests_are_parts_of_the_full_one(rows, monkeypatch):
    monkeypatch.setattr(forest, "BRANCH_ROWS", 150)
    full, numbered, packed = forest.fit(rows, NAMES, "y", forest.Limits(6))
    limits = [forest.Limits(4, 3, 2), forest.Limits(6, None, 9), forest.Limits(6, 1, 2)]
    found = numbered.join(full.probabilities(packed, limits), "_row").select("id", "probabilities").collect()
    for i, limit in enumerate(limits):
        alone = models.fit_forest(rows, "y", limit.trees, limit.depth, limit.min_split, features=NAMES)
        assert {r["id"]: r["probabilities"][i] for r in found} == pytest.approx(scores(alone, rows), abs=1e-6)


def test_order_of_rows_changes_nothing(rows):
    turned = rows.orderBy(F.desc("id")).coalesce(1)
    assert scores(models.fit_forest(turned, "y", 5, features=NAMES), rows) == scores(models.fit_forest(rows, "y", 5, features=NAMES), rows)


def test_saved_forest_scores_alike(spark, rows, tmp_path):
    model = models.fit_forest(rows, "y", 5, features=NAMES)
    model.save(str(tmp_path))
    assert scores(forest.Forest.load(spark, str(tmp_path)), rows) == scores(model, rows)


def test_first_cut_is_the_best_of_all(spark):
    """One tree on rows that all count once, against every possible cut."""
    x = np.array([[1, 5], [2, 3], [3, 4], [4, 1], [5, 2], [6, 0]], np.uint8)
    y = np.array([0, 0, 1, 0, 1, 1])
    nodes = forest.grow(x, 2 + y, forest.root_key(1, 0), 0, forest.Limits(1, 1), np.ones(2))

    def impurity(part):
        return len(part) * 2 * part.mean() * (1 - part.mean())

    least = min(impurity(y[x[:, f] <= c]) + impurity(y[x[:, f] > c]) for f in range(2) for c in np.sort(x[:, f])[:-1])
    side = x[:, nodes[0]["feature"]] <= nodes[0]["cut"]
    assert len(nodes) == 3 and impurity(y[side]) + impurity(y[~side]) == pytest.approx(least)
    assert nodes["value"][1:].tolist() == pytest.approx([y[side].mean(), y[~side].mean()])


def test_rows_that_no_feature_tells_apart_share_a_leaf(spark):
    same = spark.range(40).select(F.lit(1.0).alias("a"), F.lit(2.0).alias("b"), F.col("id").cast("int").alias("id"),
                                  (F.col("id") % 4 == 0).cast("int").alias("y"), F.lit(1.0).alias("weight"))
    found = scores(models.fit_forest(same, "y", 40, features=["a", "b"]), same)
    assert len(set(found.values())) == 1 and 0.1 < found[0] < 0.4
