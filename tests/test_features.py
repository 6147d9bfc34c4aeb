import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from credrisk.functions.timestamps import offset_minutes, parse_event_time
from credrisk.operators.features import CUSTOMER_FEATURES_SQL, customer_features
from credrisk.plans import features as jobs
from tests.oracle import compare

TXN = "CustomerId BIGINT, TransactionId BIGINT, Amount DOUBLE, TransactionStartTime STRING"


def by_key(df):
    return {r["CustomerId"]: r for r in df.collect()}


def test_two_customer_aggregation(spark):
    rows = [(1, 101, 100.0, "2023-01-01 10:00:00"), (1, 102, 200.0, "2023-01-02 11:00:00"),
            (2, 201, 50.0, "2023-01-01 09:00:00"), (2, 202, 60.0, "2023-01-03 12:00:00"),
            (2, 203, 70.0, "2023-01-04 13:00:00")]
    out = by_key(customer_features(spark.createDataFrame(rows, TXN)))
    assert len(out) == 2
    assert out[1]["total_amount"] == 300
    assert out[1]["avg_amount"] == 150
    assert out[1]["std_amount"] == pytest.approx(70.710678, rel=1e-6)
    assert (out[1]["hour_median"], out[1]["day_median"]) == (10.5, 1.5)
    assert out[2]["transaction_count"] == 3
    assert out[2]["hour_median"] == 12
    assert out[2]["std_amount"] == pytest.approx(10.0)
    assert (out[2]["month_median"], out[2]["year_median"]) == (1, 2023)


def test_dirty_rows(spark):
    rows = [(None, 1, 5.0, "2023-01-01 10:00:00"),            # null key: no group
            (7, 7, None, "2023-01-01T23:30:00+03:00"),
            (7, 7, float("nan"), "bad"),
            (7, None, None, "2023-01-02 01:00:00"),
            (8, 1, 1.0, "2023-01-01 23:00:00"), (8, 2, 2.0, "2023-01-01 01:00:00")]
    out = by_key(customer_features(spark.createDataFrame(rows, TXN)))
    assert set(out) == {7, 8}
    c = out[7]
    assert c["total_amount"] == 0.0
    assert c["avg_amount"] is None and c["std_amount"] is None
    assert c["transaction_count"] == 2
    # "bad" is ignored by the medians; hours 23 (offset dropped) and 1 give 12.
    assert c["hour_median"] == 12.0
    assert out[8]["hour_median"] == 12.0


@pytest.mark.parametrize("text,expected", [
    ("2023-01-01T23:30:00+03:00", dt.datetime(2023, 1, 1, 23, 30)),
    ("2024-05-03T14:22:10Z", dt.datetime(2024, 5, 3, 14, 22, 10)),
    ("  2024-05-03 14:22:10 ", dt.datetime(2024, 5, 3, 14, 22, 10)),
    ("2024-05-03T14:22:10.123456", dt.datetime(2024, 5, 3, 14, 22, 10, 123456)),
    ("2024-05-03", dt.datetime(2024, 5, 3)),
    ("2024-02-30 10:00:00", None), ("2024-13-45T99:00:00Z", None), ("31/12/2024 10:00", None),
    ("N/A", None), ("", None), ("  ", None), ("yesterday", None), ("2024-05-03Z", None),
    ("2024-05-03 24:00:00", None), ("2024-05-03T14:22:10.1234567", None),
])
def test_parse_event_time(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_event_time(F.col("t"))).first()[0] == expected


def test_parse_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2023-01-01T23:30:00+03:00",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(parse_event_time(F.col("t"))).first()[0] == dt.datetime(2023, 1, 1, 23, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_offsets(spark):
    df = spark.createDataFrame([("2024-01-01T00:00:00Z",), ("2024-01-01T00:00:00+03:00",),
                                ("2024-01-01T00:00:00-05:00",), ("2024-01-01 00:00:00",)], "t string")
    got = [r[0] for r in df.select(offset_minutes(F.col("t"))).collect()]
    assert got == [0, 180, -300, None]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_features_match_duckdb_statement(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    compare(jobs.customer_features(spark, d), d, CUSTOMER_FEATURES_SQL)


def test_time_text_jobs(spark, sf_dir):
    compare(jobs.parse_timestamp(spark, sf_dir), sf_dir, jobs.PARSE_TIMESTAMP_SQL)
    compare(jobs.strip_timezone(spark, sf_dir), sf_dir, jobs.STRIP_TIMEZONE_SQL)
    compare(jobs.datetime_parts(spark, sf_dir), sf_dir, jobs.DATETIME_PARTS_SQL)


def test_approx_medians_within_allowed_band(spark, sf_dir):
    import numpy as np
    t = jobs.transactions(spark, sf_dir)
    exact = {r["CustomerId"]: r for r in jobs.customer_features(spark, sf_dir).collect()}
    approx = {r["CustomerId"]: r for r in jobs.approx_customer_features(spark, sf_dir).collect()}
    assert exact.keys() == approx.keys()
    parts = (t.select("CustomerId", parse_event_time(F.col("TransactionStartTime")).alias("ts"))
             .where("ts is not null and CustomerId is not null")
             .select("CustomerId", F.hour("ts").alias("hour"), F.dayofmonth("ts").alias("day"))
             .toPandas())
    for (cid, g) in parts.groupby("CustomerId"):
        for p in ["hour", "day"]:
            lo, hi = np.quantile(g[p], [0.49, 0.51])
            v = approx[cid][f"{p}_median"]
            assert lo - 1e-9 <= v <= hi + 1e-9
    for cid, r in exact.items():
        a = approx[cid]
        for c in ["total_amount", "avg_amount", "transaction_count", "std_amount"]:
            assert (r[c] is None and a[c] is None) or math.isclose(r[c], a[c], rel_tol=1e-12)
        assert (r["hour_median"] is None) == (a["hour_median"] is None)


def test_distinct_counts(spark, sf_dir):
    exact = jobs.distinct_customer_count(spark, sf_dir).first()
    assert exact["customers"] == jobs.customer_features(spark, sf_dir).count()
    compare(jobs.distinct_customer_count(spark, sf_dir), sf_dir, jobs.DISTINCT_CUSTOMER_COUNT_SQL)
    est = jobs.approx_distinct_customers(spark, sf_dir).first()["customers"]
    assert abs(est - exact["customers"]) <= 0.02 * exact["customers"]
