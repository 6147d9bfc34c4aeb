import json
import math

import pytest
from pyspark.sql import functions as F

from credrisk.operators.cleaning import clean
from credrisk.plans import features, insights, training
from credrisk.schemas import TRANSACTIONS
from tests.oracle import compare


def test_customers_are_the_sum_of_their_accounts(spark, sf_dir):
    accounts = features.customer_features_by_account(spark, sf_dir)
    summed = accounts.groupBy("CustomerId").agg(F.sum("total_amount").alias("t"), F.sum("transaction_count").alias("n"))
    both = features.customer_features(spark, sf_dir).join(summed, "CustomerId", "full")
    wrong = (F.abs(F.col("total_amount") - F.col("t")) > 1e-6 * (1 + F.abs("t"))) | (F.col("transaction_count") != F.col("n"))
    assert both.where(F.coalesce(wrong, F.lit(True))).count() == 0


def test_results_equal_their_statements(spark, sf_dir):
    compare(insights.fraud_rate_by_segment(spark, sf_dir), sf_dir, insights.FRAUD_RATE_BY_SEGMENT_SQL)
    compare(insights.label_drift(spark, sf_dir), sf_dir, insights.LABEL_DRIFT_SQL)
    compare(insights.weight_of_evidence(spark, sf_dir), sf_dir, insights.WEIGHT_OF_EVIDENCE_SQL)


def test_calibrated_scores_rise_and_match_the_training_risk(spark, sf_dir):
    rows = insights.calibrated_scores(spark, sf_dir).orderBy("risk_probability").collect()
    assert len(rows) == training.stratified_split(spark, sf_dir).where("is_test").count()
    found = [r.calibrated_probability for r in rows]
    assert found == sorted(found) and 0 <= found[0] and found[-1] <= 1
    train = training.split_rows(training.labelled(spark, sf_dir)).where("not is_test").agg(F.avg("is_high_risk")).first()[0]
    assert sum(found) / len(found) == pytest.approx(train, abs=0.1)


def test_label_drift_counts_customers(spark, tmp_path):
    rows = [(1, 0, 1), (1, 0, 1), (2, 1, 0), (2, 1, 1), (3, 1, 1), (4, None, 1), (5, 1, None), (5, 0, 0), (6, 0, 1), (6, 1, 0)]
    folder = str(tmp_path)
    columns = spark.createDataFrame(rows, "CustomerId long, is_high_risk_x int, is_high_risk_y int")
    columns.write.parquet(folder + "/labelled_customers.parquet")
    assert tuple(insights.label_drift(spark, folder).first()) == (5, 3, 2, 2, 1, 0.6)


def test_clean_keeps_the_latest_delivery(spark):
    # Made-up deliveries: (id, amount, time text, category, arrival).
    base = spark.createDataFrame([
        (1, 5.0, "2024-01-01T10:00:00Z", " Air time \n", "2024-01-01 10:00:00"), (1, 7.0, "bad", "x", "2024-01-02 10:00:00"),
        (None, float("nan"), None, None, "2024-01-01 10:00:00"), (None, float("nan"), None, None, "2024-01-03 10:00:00"),
        (None, 1.0, None, None, "2024-01-01 10:00:00"), (2, 3.0, "2024-01-01 10:00:00+19:00", "B ", "2024-01-01 10:00:00"),
        (2, 2.0, "2024-01-01", " A", "2024-01-01 10:00:00")],
        "TransactionId long, Amount double, TransactionStartTime string, ProductCategory string, ingested_at string")
    txns = base.select(*[(F.col(f.name) if f.name in base.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in TRANSACTIONS])
    found = clean(txns).orderBy("TransactionId", "Amount").select("TransactionId", "Amount", "ProductCategory", "deliveries",
                                                                  F.col("start_time").isNotNull())
    assert [tuple(r) for r in found.collect()] == [
        (None, None, None, 2, False), (None, 1.0, None, 1, False), (1, 7.0, "x", 2, False), (2, 2.0, "a", 2, True)]


def test_bands_hold_a_tenth_each(spark, sf_dir):
    bands = insights.risk_bands(spark, sf_dir).orderBy("band").collect()
    tests = training.stratified_split(spark, sf_dir).where("is_test").count()
    assert [b.band for b in bands] == list(range(1, 11)) and sum(b.rows for b in bands) == tests
    assert max(b.rows for b in bands) - min(b.rows for b in bands) <= 1
    lows = [b.min_probability for b in bands]
    assert lows == sorted(lows, reverse=True) and bands[-1].captured_share == 1


def test_stability_index():
    assert insights.stability_index([10, 10], [20, 20]) == pytest.approx(0)
    assert insights.stability_index([1, 1], [0, 4]) == pytest.approx((0.0001 - 0.5) * math.log(0.0002) + 0.5 * math.log(2))
    assert insights.stability_index([0, 0], [1, 1]) is None
