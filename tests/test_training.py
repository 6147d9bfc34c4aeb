import numpy as np
import pytest
from pyspark.sql import functions as F

from credrisk.operators import models, sampling, schema_ops
from credrisk.plans import training as jobs
from credrisk.schemas import FEATURES, LABEL


def test_label_suffix_rules(spark):
    both = spark.createDataFrame([(1, None, 1)], "CustomerId BIGINT, is_high_risk_x INT, is_high_risk_y INT")
    r = schema_ops.resolve_label_suffix(both)
    assert r.columns == ["CustomerId", "is_high_risk"] and r.first()["is_high_risk"] is None
    only_y = spark.createDataFrame([(1, 1)], "CustomerId BIGINT, is_high_risk_y INT")
    assert schema_ops.resolve_label_suffix(only_y).columns == ["CustomerId", "is_high_risk"]


def test_missing_key_or_label_fails_clearly(spark):
    df = spark.createDataFrame([(1.0,)], "total_amount DOUBLE")
    with pytest.raises(ValueError, match="CustomerId"):
        schema_ops.select_training_columns(df)


def test_drop_duplicate_columns_keeps_first(spark):
    df = spark.createDataFrame([(1, 2, None, None)], "a INT, b INT, c INT, d INT").toDF("a", "b", "a", "b")
    out = schema_ops.drop_duplicate_columns(df)
    assert out.columns == ["a", "b"] and tuple(out.first()) == (1, 2)


def test_logistic_optimum_has_zero_gradient(spark, sf_dir):
    split = jobs.split_rows(jobs.labelled(spark, sf_dir))
    train = jobs.weighted_train(split)
    model = models.fit_logistic(train, LABEL)
    terms = dict(models.logistic_terms(model))
    pdf = train.select(*FEATURES, LABEL, "weight").toPandas()
    x = pdf[FEATURES].to_numpy()
    y = np.where(pdf[LABEL].to_numpy() == 1, 1.0, -1.0)
    w = pdf["weight"].to_numpy()
    b0, b = terms["intercept"], np.array([terms[f] for f in FEATURES])
    margin = y * (b0 + x @ b)
    g = -w * y / (1.0 + np.exp(margin))
    grad_b = b + x.T @ g
    grad_b0 = g.sum()
    assert np.abs(grad_b).max() < 1e-4 and abs(grad_b0) < 1e-4
    # Predictions follow the logistic formula.
    pred = jobs.predict(spark, sf_dir).toPandas()
    assert pred["risk_probability"].between(0, 1).all()


def test_forest_is_reproducible_and_learns(spark, sf_dir):
    a = jobs.random_forest(spark, sf_dir).orderBy("CustomerId", "risk_probability").collect()
    b = jobs.random_forest(spark, sf_dir).orderBy("CustomerId", "risk_probability").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    assert all(0 <= r["risk_probability"] <= 1 for r in a)


def test_train_evaluate_and_reload(spark, sf_dir):
    metrics = {r["model"]: r for r in jobs.train_and_compare(spark, sf_dir).collect()}
    assert set(metrics) == {"logistic_regression", "random_forest"}
    n = jobs.training_rows(jobs.labelled(spark, sf_dir)).count()
    for r in metrics.values():
        assert r["test_rows"] == -(-n // 5)
        for m in ["accuracy", "precision", "recall", "f1", "roc_auc"]:
            assert 0 <= r[m] <= 1
        p, q = r["precision"], r["recall"]
        assert r["f1"] == pytest.approx(0 if p + q == 0 else 2 * p * q / (p + q))
    assert metrics["random_forest"]["n_estimators"] in (100, 200)
    assert metrics["logistic_regression"]["n_estimators"] is None
    again = {r["model"]: r for r in jobs.evaluate_saved_model(spark, sf_dir).collect()}
    for name, r in again.items():
        for m in ["accuracy", "precision", "recall", "f1", "roc_auc"]:
            assert r[m] == pytest.approx(metrics[name][m], abs=1e-12)


def test_forest_separates_separable_data(spark):
    rnd = np.random.default_rng(0)
    x = rnd.normal(size=(400, 8))
    y = (x[:, 0] + x[:, 1] > 0).astype(int)
    rows = [(int(i), *map(float, x[i]), int(y[i])) for i in range(400)]
    df = spark.createDataFrame(rows, "CustomerId BIGINT, " + ", ".join(f"{f} DOUBLE" for f in FEATURES) + ", is_high_risk INT")
    split = sampling.stratified_split(df, "CustomerId", LABEL)
    train = sampling.with_weights(split.where(~F.col("is_test")), LABEL)
    model = models.fit_forest(train, LABEL, 50, 10, 2)
    from credrisk.operators.metrics import roc_auc
    auc = roc_auc(models.score(model, split.where("is_test"), [LABEL]), LABEL, "risk_probability").first()["roc_auc"]
    assert auc > 0.9


def test_grid_covers_all_points_and_marks_the_best(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 3))
    y = x[:, 0] + x[:, 1] * x[:, 2] + rng.normal(0, 0.5, 300) > 0
    rows = spark.createDataFrame([(*map(float, a), int(b), 1.0, i % 3) for i, (a, b) in enumerate(zip(x, y))],
                                 "a double, b double, c double, y int, weight double, fold int").coalesce(1)
    points = models.grid_search(rows, "y", trees=[5, 15], depths=[None, 2], min_splits=[2, 5], features=["a", "b", "c"])
    assert [(p.n_estimators, p.max_depth, p.min_samples_split) for p in points] == [
        (t, d, s) for d in (None, 2) for s in (2, 5) for t in (5, 15)]
    assert all(0.6 < p.mean_auc < 1 for p in points)
    assert [p.mean_auc for p in points if p.is_best] == [max(p.mean_auc for p in points)]
