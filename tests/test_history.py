from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from credrisk.operators.features import customer_features
from credrisk.operators.history import feature_history, monthly_states
from credrisk.plans import features, history
from credrisk.schemas import FEATURES, TRANSACTIONS


def feed(spark, rows):
    """Made-up deliveries: (customer, id, amount, time text, arrival)."""
    base = spark.createDataFrame(rows, "CustomerId long, TransactionId long, Amount double, TransactionStartTime string, ingested_at string")
    return base.select(*[(F.col(f.name) if f.name in base.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in TRANSACTIONS])


def by_key(df):
    return {(r.as_of, r.CustomerId): tuple(r)[2:] for r in df.collect()}


ROWS = [(1, 1, 10.0, "2024-01-05T10:00:00", "2024-01-31 23:59:59"), (1, 2, 30.0, "2024-01-06T12:00:00", "2024-02-01 00:00:00"),
        (1, None, float("nan"), "bad", "2024-04-10 10:00:00"), (2, 5, None, None, "2024-04-11 10:00:00"),
        (None, 9, 1.0, "2024-01-01", "2024-04-11 10:00:00"), (2, 6, 4.0, "2023-12-31T23:00:00Z", "2024-04-12 10:00:00"),
        (2, 6, 4.0, "2023-12-31T23:00:00Z", "2024-04-12 10:00:00")]


def test_each_month_holds_what_had_arrived(spark):
    found = by_key(feature_history(feed(spark, ROWS)))
    feb, mar, may = (datetime(2024, month, 1) for month in (2, 3, 5))
    assert set(found) == {(feb, 1), (mar, 1), (may, 1), (may, 2)}
    assert found[feb, 1] == (10.0, 10.0, 1, None, 10.0, 5.0, 1.0, 2024.0)
    assert found[mar, 1] == pytest.approx((40.0, 20.0, 2, 200 ** 0.5, 11.0, 5.5, 1.0, 2024.0)) == found[may, 1]
    assert found[may, 2] == pytest.approx((8.0, 4.0, 3, 0.0, 23.0, 31.0, 12.0, 2023.0))


def test_late_rows_leave_earlier_months_alone(spark):
    late = (1, 7, 99.0, "2023-06-01T01:00:00", "2024-06-02 10:00:00")
    before, after = by_key(feature_history(feed(spark, ROWS))), by_key(feature_history(feed(spark, [*ROWS, late])))
    assert {key: after[key] for key in before} == before and len(after) == len(before) + 2


def test_states_are_no_more_than_transactions(spark):
    states = monthly_states(feed(spark, ROWS)).collect()
    assert len(states) == 5 and sum(state["rows"] for state in states) == 6


def test_empty_feed(spark):
    assert feature_history(feed(spark, [])).count() == 0


def test_every_month_equals_the_features_of_its_rows(spark, small_dir):
    found = history.monthly_feature_history(spark, small_dir).toPandas()
    txns = features.transactions(spark, small_dir)
    ends = sorted(found["as_of"].unique())
    for end in (ends[0], ends[len(ends) // 2], ends[-1]):
        rows = txns.where(F.col("ingested_at") < F.lit(str(end)[:10]).cast("timestamp_ntz"))
        expected = customer_features(rows).toPandas().sort_values("CustomerId")
        own = found[found["as_of"] == end].sort_values("CustomerId")
        assert own["CustomerId"].tolist() == expected["CustomerId"].tolist()
        for name in FEATURES:
            assert np.allclose(own[name].astype(float), expected[name].astype(float), rtol=1e-9, atol=1e-6, equal_nan=True), name


def test_first_crossing_before_the_change(spark):
    # Made-up labels and scores.
    day = lambda month, day=1: datetime(2024, month, day)
    labels = spark.createDataFrame(
        [(1, day(1), 0), (1, day(4, 15), 1), (1, day(5), 0), (1, day(6), 1), (2, day(1), 1), (2, day(2), 1), (3, day(1), 0), (3, day(3), 1)],
        "CustomerId long, labelled_at timestamp_ntz, is_high_risk int")
    scores = spark.createDataFrame(
        [(day(1), 1, 0.9), (day(2), 1, 0.5), (day(3), 1, 0.6), (day(4), 1, 0.4), (day(5), 1, 0.9), (day(2), 3, 0.1), (day(4), 3, 0.9)],
        "as_of timestamp_ntz, CustomerId long, risk_probability double")
    changes = history.first_changes(labels)
    found = {tuple(r) for r in history.lead_times(changes, scores).collect()}
    assert found == {(1, day(4, 15), day(3), 45), (3, day(3), None, None)}


def test_backtest_reports_every_month(spark, small_dir, monkeypatch):
    parts = []
    monkeypatch.setattr(history.models, "exact_auc", lambda scored, *names, auc=history.models.exact_auc: (
        parts.append(scored.rdd.getNumPartitions()), auc(scored, *names))[1])
    rows = history.early_warning_backtest(spark, small_dir).orderBy("as_of").collect()
    assert set(parts) == {1}
    assert len(rows) > 12 and rows == sorted(rows, key=lambda r: r.customers)
    for r in rows:
        assert r.test_rows == -(-r.customers // 5) and r.train_rows + r.test_rows == r.customers
        assert r.roc_auc is None or 0 <= r.roc_auc <= 1
