import os

import pytest
from pyspark.sql import functions as F

from credrisk.operators import sampling
from credrisk.plans import training as jobs
from tests.oracle import compare


@pytest.fixture
def fixture_g(spark):
    rows = [(i, 0) for i in range(15)] + [(100 + i, 1) for i in range(5)]
    return spark.createDataFrame(rows, "CustomerId BIGINT, is_high_risk INT")


def test_quotas_and_weights_and_folds(fixture_g):
    split = sampling.stratified_split(fixture_g, "CustomerId", "is_high_risk").persist()
    test = {r["is_high_risk"]: r["count"] for r in split.where("is_test").groupBy("is_high_risk").count().collect()}
    assert test == {0: 3, 1: 1}
    w = {r["is_high_risk"]: r["weight"] for r in
         sampling.balanced_weights(split.where(~F.col("is_test")), "is_high_risk").collect()}
    assert w[0] == pytest.approx(2 / 3) and w[1] == pytest.approx(2.0)
    folds = sampling.stratified_folds(split).groupBy("fold", "is_high_risk").count().collect()
    got = {(r["fold"], r["is_high_risk"]): r["count"] for r in folds}
    assert got == {(0, 0): 4, (0, 1): 2, (1, 0): 4, (1, 1): 1, (2, 0): 4, (2, 1): 1}


def test_quota_rounding():
    assert sampling.test_quotas({0: 15, 1: 5}, 0.2) == {0: 3, 1: 1}
    assert sum(sampling.test_quotas({0: 7, 1: 6}, 0.2).values()) == 3
    with pytest.raises(ValueError):
        sampling.test_quotas({0: 10, 1: 1}, 0.2)


def test_split_does_not_depend_on_partitioning(spark, sf_dir):
    df = jobs.training_rows(jobs.labelled(spark, sf_dir))
    a = sampling.stratified_split(df.repartition(1), "CustomerId", "is_high_risk")
    b = sampling.stratified_split(df.repartition(7, "total_amount"), "CustomerId", "is_high_risk")
    key = ["CustomerId", "is_high_risk", "is_test"]
    assert a.select(key).exceptAll(b.select(key)).count() == 0


def test_hot_key_is_split_exactly(spark):
    # One key holding most rows straddles the cut; the count on each side is exact.
    rows = [(7, 0, float(i)) for i in range(300)] + [(i, 0, 0.0) for i in range(8, 108)] \
        + [(1000 + i, 1, 0.0) for i in range(50)]
    df = spark.createDataFrame(rows, "CustomerId BIGINT, is_high_risk INT, x DOUBLE")
    split = sampling.stratified_split(df, "CustomerId", "is_high_risk")
    counts = {r["is_high_risk"]: r["count"] for r in split.where("is_test").groupBy("is_high_risk").count().collect()}
    assert counts == sampling.test_quotas({0: 400, 1: 50}, 0.2)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_split_matches_duckdb_statements(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    compare(jobs.stratified_split(spark, d), d, jobs.STRATIFIED_SPLIT_SQL)
    compare(jobs.stratified_folds(spark, d), d, jobs.STRATIFIED_FOLDS_SQL)
    compare(jobs.balanced_class_weights(spark, d), d, jobs.BALANCED_CLASS_WEIGHTS_SQL)


def test_split_without_ranks_moves_no_rows(spark):
    df = spark.range(5000).select(F.col("id").alias("CustomerId"), (F.col("id") % 7 == 0).cast("int").alias("is_high_risk"))
    kept = ["CustomerId", "is_high_risk", "is_test"]
    found = sampling.stratified_split(df, "CustomerId", "is_high_risk", ranks=False)
    assert found.columns == kept and "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    ranked = sampling.stratified_split(df, "CustomerId", "is_high_risk").select(*kept)
    assert sorted(found.collect()) == sorted(ranked.collect())


@pytest.mark.parametrize("rows", [[(None, 0)] * 3 + [(i, 0) for i in range(4)] + [(9, 1)] * 9, [(i, i % 2) for i in range(4)]])
def test_split_without_ranks_is_exact(spark, rows):
    df = spark.createDataFrame(rows, "CustomerId BIGINT, is_high_risk INT")
    counts = [sampling.stratified_split(df, "CustomerId", "is_high_risk", ranks=ranks).groupBy("is_high_risk", "is_test").count().collect()
              for ranks in (False, True)]
    assert sorted(counts[0]) == sorted(counts[1])
