import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from credrisk.operators.quantiles import approximate_quantiles, exact_quantiles

QS = [0.0, 0.25, 0.5, 0.75, 1.0, 0.333]


@pytest.mark.parametrize("seed", [0, 1])
def test_search_matches_interpolated_quantiles(spark, seed):
    rnd = random.Random(seed)
    # Heavy ties, a wide spread and outliers, as in the amount column.
    columns = {
        "x": [rnd.choice([0.0, 50.0, -850.0]) for _ in range(1500)] + [rnd.gauss(0, 1000) for _ in range(1500)] + [5e9, -1e6],
        "one": [7.0] * 3002,
        "few": [1.0, 2.0] * 1501,
    }
    df = spark.createDataFrame(list(zip(*columns.values())) + [(None, None, None)], "x double, one double, few double")
    got = exact_quantiles(df, {c: F.col(c) for c in columns}, QS, few=5, accuracy=100)
    for name, values in columns.items():
        assert got[name] == pytest.approx(np.quantile(values, QS).tolist(), rel=1e-12)


def jobs_of(spark, run) -> int:
    spark.sparkContext.setJobGroup(group := f"count-{id(run)}", "")
    run()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_more_columns_take_no_more_jobs(spark):
    df = spark.range(20_000).select(*[(F.col("id") * 31 % (997 + i)).cast("double").alias(f"c{i}") for i in range(9)])
    search = lambda n: lambda: exact_quantiles(df, {f"c{i}": F.col(f"c{i}") for i in range(n)}, [0.25, 0.5, 0.75])
    assert jobs_of(spark, search(9)) <= jobs_of(spark, search(2))


@pytest.mark.parametrize("size", [2, 3, 4, 17, 60])
def test_approximate_quantiles_of_few_values_are_exact(spark, size):
    values = [float(i * i) for i in range(size)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert approximate_quantiles(df, {"x": F.col("x")}, QS)["x"] == pytest.approx(np.quantile(values, QS).tolist())


def test_empty_column_gives_none(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    for quantiles in (exact_quantiles, approximate_quantiles):
        assert quantiles(df, {"x": F.col("x")}, [0.5]) == {"x": [None]}
