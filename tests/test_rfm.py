import datetime as dt
import os

import pytest

from credrisk.operators.rfm import RFM_AUTO_SNAPSHOT_SQL, RFM_FIXED_SNAPSHOT_SQL, rfm
from credrisk.plans import features as jobs
from tests.oracle import compare

TXN = "CustomerId BIGINT, TransactionId BIGINT, Amount DOUBLE, TransactionStartTime STRING"

FIXTURE_A = [(1, 101, 100.0, "2023-01-01 10:00:00"), (1, 102, 200.0, "2023-01-02 11:00:00"),
             (2, 201, 50.0, "2023-01-01 09:00:00"), (2, 202, 60.0, "2023-01-03 12:00:00"),
             (2, 203, 70.0, "2023-01-04 13:00:00")]


def test_recency_is_floored_elapsed_days(spark):
    rows = [(1, 1, 1.0, "2023-01-01 23:00:00"), (2, 2, 1.0, "2023-01-02 03:00:00"),
            (3, 3, None, "bad"), (3, 4, float("nan"), None)]
    out = {r["CustomerId"]: r for r in rfm(spark.createDataFrame(rows, TXN), dt.datetime(2023, 1, 2, 1)).collect()}
    assert out[1]["Recency"] == 0
    assert out[2]["Recency"] == -1
    assert out[3]["Recency"] is None
    assert out[3]["Monetary"] == 0.0 and out[3]["Frequency"] == 2


def test_recency_of_two_customers(spark):
    df = spark.createDataFrame(FIXTURE_A, TXN)
    auto = {r["CustomerId"]: r["Recency"] for r in rfm(df, None).collect()}
    fixed = {r["CustomerId"]: r["Recency"] for r in rfm(df).collect()}
    assert auto == {1: 3, 2: 1}
    assert fixed == {1: 910, 2: 908}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rfm_match_duckdb_statements(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    compare(jobs.rfm_fixed_snapshot(spark, d), d, RFM_FIXED_SNAPSHOT_SQL)
    auto = jobs.rfm_auto_snapshot(spark, d)
    compare(auto, d, RFM_AUTO_SNAPSHOT_SQL)
    rec = [r["Recency"] for r in auto.collect() if r["Recency"] is not None]
    assert min(rec) >= 1


def test_recency_ignores_session_time_zone(spark):
    df = spark.createDataFrame(FIXTURE_A, TXN)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        fixed = {r["CustomerId"]: r["Recency"] for r in rfm(df).collect()}
        auto = {r["CustomerId"]: r["Recency"] for r in rfm(df, None).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert fixed == {1: 910, 2: 908} and auto == {1: 3, 2: 1}


def test_recency_across_daylight_saving_change(spark):
    # 2024-03-10 is a 23-hour day in New York; wall-clock days must not shrink.
    rows = [(1, 1, 1.0, "2024-03-09 12:00:00")]
    df = spark.createDataFrame(rows, TXN)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = rfm(df, dt.datetime(2024, 3, 11, 12, 0)).first()["Recency"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == 2
