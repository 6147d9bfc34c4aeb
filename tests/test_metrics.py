import random

import pytest

from credrisk.operators import metrics

H = [(0, .1), (0, .4), (1, .4), (1, .8), (0, .6)]


def scored(spark, rows):
    df = spark.createDataFrame(rows, "label INT, score DOUBLE")
    return df.withColumn("prediction", (df.score > 0.5).cast("int"))


def test_fixture_h(spark):
    df = scored(spark, H)
    m = metrics.classification_metrics(df).first()
    assert m["accuracy"] == pytest.approx(0.6)
    assert (m["precision"], m["recall"], m["f1"]) == pytest.approx((0.5, 0.5, 0.5))
    assert metrics.roc_auc(df).first()["roc_auc"] == pytest.approx(0.75)


def test_no_positive_predictions_give_zero(spark):
    m = metrics.classification_metrics(scored(spark, [(1, .1), (0, .2)])).first()
    assert (m["precision"], m["recall"], m["f1"]) == (0.0, 0.0, 0.0)


def test_one_class_gives_null_auc(spark):
    r = metrics.roc_auc(scored(spark, [(1, .1), (1, .2)])).first()
    assert (r["positives"], r["negatives"], r["roc_auc"]) == (2, 0, None)


def brute_force_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    credit = sum((n < p) + 0.5 * (n == p) for p in pos for n in neg)
    return credit / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_auc_against_all_pairs(spark, seed):
    rnd = random.Random(seed)
    # Scores drawn from a few rounded values so that many ties occur.
    rows = [(rnd.randint(0, 1), round(rnd.random(), rnd.choice([1, 2, 4]))) for _ in range(800)]
    got = metrics.roc_auc(scored(spark, rows), buckets=16).first()["roc_auc"]
    assert got == pytest.approx(brute_force_auc(rows), abs=1e-12)
    binned = metrics.roc_auc(scored(spark, rows), exact=False).first()["roc_auc"]
    assert abs(binned - got) <= 0.01 * got


def test_binned_auc_keeps_heavy_ties_apart(spark):
    rng = random.Random(0)
    rows = [(rng.choice([0.1, 0.2, 0.3, 0.6, 0.9]), rng.random()) for _ in range(16_000)] + [
        (rng.random(), rng.random()) for _ in range(4_000)]
    table = spark.createDataFrame([(s, int(u < 0.2 + 0.5 * s)) for s, u in rows], "score double, label int")
    exact, binned = (metrics.roc_auc(table, exact=way).first().roc_auc for way in (True, False))
    assert binned == pytest.approx(exact, rel=0.01)


@pytest.mark.parametrize("exact", [True, False])
def test_auc_without_labelled_rows_is_null(spark, exact):
    nothing = spark.createDataFrame([(0.5, None)], "score double, label int")
    assert tuple(metrics.roc_auc(nothing, exact=exact).first()) == (0, 0, None)
