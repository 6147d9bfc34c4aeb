"""Recency, frequency and monetary value per customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from credrisk.functions.timestamps import parse_event_time, whole_days_between
from credrisk.operators.features import VALID_TIME_SQL, amount_value
from credrisk.session import checkpointed

DEFAULT_SNAPSHOT = dt.datetime(2025, 7, 1)


def wall_clock_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal of a naive datetime, read from its text so
    that no time zone of the driver or the session takes part."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _per_customer(txns: DataFrame, key: str, txn_id: str, amount: str, time: str) -> DataFrame:
    ts = parse_event_time(F.col(time))
    return txns.groupBy(key).agg(
        F.max(ts).alias("_latest"),
        F.count(F.col(txn_id)).alias("Frequency"),
        F.coalesce(F.sum(amount_value(txns, amount)).cast("double"), F.lit(0.0)).alias("Monetary"),
    )


def rfm(
    txns: DataFrame,
    snapshot: dt.datetime | None = DEFAULT_SNAPSHOT,
    key: str = "CustomerId",
    txn_id: str = "TransactionId",
    amount: str = "Amount",
    time: str = "TransactionStartTime",
) -> DataFrame:
    """CustomerId, Recency, Frequency, Monetary.

    Recency is the floored number of whole days from the customer's latest
    valid time to ``snapshot`` (NULL without a valid time; negative when the
    latest time lies after the snapshot).  With ``snapshot=None`` the snapshot
    is the latest valid time of the whole table, null-key rows included, plus
    24 hours.  Frequency counts non-null transaction ids, Monetary sums the
    non-missing amounts (0 when none).
    """
    grouped = _per_customer(txns, key, txn_id, amount, time)
    if snapshot is None:
        # The global latest time comes from the grouped table (one row per
        # customer plus the null-key group), kept so that the transactions
        # are scanned and shuffled once.
        grouped = checkpointed(grouped)
        latest = grouped.agg(F.max("_latest").alias("m")).first()["m"]
        snap_col = (wall_clock_literal(latest) + F.expr("INTERVAL 24 HOURS")
                    if latest is not None else F.lit(None).cast("timestamp_ntz"))
    else:
        snap_col = wall_clock_literal(snapshot)
    return grouped.where(F.col(key).isNotNull()).select(
        key,
        whole_days_between(F.col("_latest"), snap_col).alias("Recency"),
        "Frequency",
        "Monetary",
    )


# DuckDB oracle of rfm at the default snapshot 2025-07-01 00:00:00.
RFM_FIXED_SNAPSHOT_SQL = """
WITH t AS (
  SELECT CustomerId, TransactionId,
         CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS amt,
         {valid_time} AS ts
  FROM transactions)
SELECT CustomerId,
       floor((epoch_us(TIMESTAMP '2025-07-01 00:00:00') - epoch_us(max(ts))) / 86400000000.0)::BIGINT AS Recency,
       count(TransactionId)::BIGINT AS Frequency,
       coalesce(sum(amt), 0.0)::DOUBLE AS Monetary
FROM t WHERE CustomerId IS NOT NULL GROUP BY CustomerId
""".replace("{valid_time}", VALID_TIME_SQL)

# DuckDB oracle of rfm with the automatic snapshot.
RFM_AUTO_SNAPSHOT_SQL = """
WITH t AS (
  SELECT CustomerId, TransactionId,
         CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS amt,
         {valid_time} AS ts
  FROM transactions),
s AS (SELECT max(ts) + INTERVAL 24 HOURS AS snap FROM t)
SELECT CustomerId,
       floor((epoch_us(any_value(s.snap)) - epoch_us(max(ts))) / 86400000000.0)::BIGINT AS Recency,
       count(TransactionId)::BIGINT AS Frequency,
       coalesce(sum(amt), 0.0)::DOUBLE AS Monetary
FROM t, s WHERE CustomerId IS NOT NULL GROUP BY CustomerId
""".replace("{valid_time}", VALID_TIME_SQL)
