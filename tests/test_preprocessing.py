import os

import pytest
from pyspark.sql import functions as F

from credrisk.operators import preprocessing as prep
from credrisk.operators.features import customer_features
from credrisk.plans import features as jobs
from credrisk.schemas import FEATURES
from tests.oracle import compare


def test_median_fill_values(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (10.0, None), (None, None)],
                               "a double, b double")
    assert prep.fit_medians(df, ["a", "b"]) == {"a": 2.5, "b": 0.0}
    filled = prep.impute_median(df, ["a", "b"], keep=[]).collect()
    assert [r["a"] for r in filled] == [1.0, 2.0, 3.0, 10.0, 2.5]
    assert all(r["b"] == 0.0 for r in filled)


def test_population_scaling(spark):
    df = spark.createDataFrame([(1.0, 5.0, None), (3.0, 5.0, 2.0)], "a double, b double, c double")
    out = prep.standard_scale(df, ["a", "b", "c"], keep=[]).collect()
    assert [r["a"] for r in out] == [-1.0, 1.0]
    assert [r["b"] for r in out] == [0.0, 0.0]
    assert [r["c"] for r in out] == [None, 0.0]


def test_mode_ties_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
    r = prep.mode_report(df, ["c"]).first()
    assert (r["fill_value"], r["filled"]) == ("a", 1)


def test_one_hot_unseen_is_all_zero(spark):
    fit = spark.createDataFrame([("b",), ("a",), ("b",)], "c string")
    apply = spark.createDataFrame([("a",), ("b",), ("z",), (None,)], "c string")
    got = {r["c"]: r["indicators"] for r in prep.one_hot_encode(apply, "c", fit_on=fit).collect()}
    assert got == {"a": [1, 0], "b": [0, 1], "z": [0, 0], None: [0, 0]}


def test_preprocessing_of_two_customers(spark):
    rows = [(1, 101, 100.0, "2023-01-01 10:00:00"), (1, 102, 200.0, "2023-01-02 11:00:00"),
            (2, 103, 300.0, "2023-01-03 12:00:00")]
    txns = spark.createDataFrame(rows, "CustomerId BIGINT, TransactionId BIGINT, Amount DOUBLE, "
                                       "TransactionStartTime STRING")
    table, sc = jobs.processed_table(txns)
    out = {r["CustomerId"]: r for r in table.collect()}
    assert len(out) == 2
    assert sc.fills["std_amount"] == pytest.approx(70.710678, rel=1e-6)
    expect = {1: [0, -1, 1, 0, -1, -1, 0, 0], 2: [0, 1, -1, 0, 1, 1, 0, 0]}
    for k, vals in expect.items():
        assert [out[k][c] for c in FEATURES] == pytest.approx(vals)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fitted_steps_match_duckdb_statements(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    compare(jobs.impute_median(spark, d), d, jobs.IMPUTE_MEDIAN_SQL)
    compare(jobs.standard_scale(spark, d), d, jobs.STANDARD_SCALE_SQL)
    compare(jobs.impute_mode(spark, d), d, jobs.IMPUTE_MODE_SQL)
    compare(jobs.one_hot_encode(spark, d), d, jobs.ONE_HOT_ENCODE_SQL)
    compare(jobs.processed_features(spark, d), d, jobs.PROCESSED_FEATURES_SQL)


def test_processed_feature_laws(spark, sf_dir):
    df = jobs.processed_features(spark, sf_dir)
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURES],
                   *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES],
                   *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in FEATURES]).first()
    for c in FEATURES:
        assert stats[f"n_{c}"] == 0
        assert abs(stats[f"m_{c}"]) < 1e-9
        assert stats[f"s_{c}"] == pytest.approx(1.0) or stats[f"s_{c}"] == 0.0


def test_written_feature_table_round_trips(spark, sf_dir):
    written = jobs.processed_features_job(spark, sf_dir)
    compare(written, sf_dir, jobs.PROCESSED_FEATURES_SQL)


def test_csv_sink_round_trip_and_overwrite(spark, sf_dir, tmp_path):
    from credrisk.sources.csv_files import read_csv, write_csv
    cf = customer_features(jobs.transactions(spark, sf_dir))
    out = str(tmp_path / "cf")
    write_csv(cf, out)
    write_csv(cf, out)
    back = read_csv(spark, out, cf.schema)
    assert back.count() == cf.count()
    assert back.exceptAll(cf).count() == 0 and cf.exceptAll(back).count() == 0


def test_fitted_statistics_apply_to_unseen_rows(spark, sf_dir):
    # A request equal to a customer's raw features gets that customer's processed values.
    txns = jobs.transactions(spark, sf_dir)
    table, sc = jobs.processed_table(txns)
    raw = customer_features(txns).orderBy("CustomerId").limit(20)
    applied = raw.select("CustomerId", *[sc.z_expr(c).alias(f"a_{c}") for c in FEATURES])
    joined = applied.join(table, "CustomerId").collect()
    assert len(joined) == 20
    for r in joined:
        assert [r[f"a_{c}"] for c in FEATURES] == [r[c] for c in FEATURES]


def test_column_preprocessing_has_one_indicator_per_category(spark, sf_dir):
    out = jobs.column_preprocessing(spark, sf_dir)
    t = jobs.transactions(spark, sf_dir)
    n_ch = t.select("ChannelId").where("ChannelId is not null").distinct().count()
    n_pc = t.select("ProductCategory").where("ProductCategory is not null").distinct().count()
    rows = out.select(F.slice("features", 3, n_ch).alias("ch"),
                      F.slice("features", 3 + n_ch, n_pc).alias("pc")).collect()
    assert len(rows) == t.count()
    assert all(sum(r["ch"]) == 1 and sum(r["pc"]) == 1 for r in rows)


def test_approximate_fill_values_within_band(spark, sf_dir):
    import numpy as np
    report = {r["column_name"]: r for r in jobs.approx_impute_median(spark, sf_dir).collect()}
    cf = customer_features(jobs.transactions(spark, sf_dir)).toPandas()
    assert set(report) == set(FEATURES)
    for c in FEATURES:
        values = cf[c].dropna().to_numpy(dtype=float)
        lo, hi = np.quantile(values, [0.49, 0.51])
        assert lo - 1e-9 <= report[c]["fill_value"] <= hi + 1e-9, c
        assert report[c]["filled"] == int(cf[c].isna().sum())


def test_levels_are_sent_to_the_rows(spark):
    """A frequent level must not gather its rows in one task, however large the table seems."""
    df = spark.range(1000).select("id", F.when(F.col("id") % 10 > 0, "web").otherwise("pos").alias("channel"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        placed = prep.fit_levels(df, "channel").add_place(df, F.col("channel"), "place")
        assert placed.select("id", F.spark_partition_id().alias("part")).exceptAll(
            df.select("id", F.spark_partition_id().alias("part"))).isEmpty()
        assert {tuple(r) for r in placed.select("channel", "place").distinct().collect()} == {("pos", 0), ("web", 1)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
