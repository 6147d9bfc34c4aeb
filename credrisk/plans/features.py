"""Feature jobs: per-customer features, RFM, fitted preprocessing and the
processed feature table."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from credrisk.functions.timestamps import offset_minutes, parse_event_time
from credrisk.operators import features as feat
from credrisk.operators import preprocessing as prep
from credrisk.operators import profiling
from credrisk.operators.rfm import DEFAULT_SNAPSHOT, RFM_AUTO_SNAPSHOT_SQL, RFM_FIXED_SNAPSHOT_SQL, rfm
from credrisk.schemas import FEATURES, KEY, TRANSACTIONS
from credrisk.session import checkpointed, job_dir, read_table
from credrisk.sources.csv_files import read_csv, write_csv

log = logging.getLogger(__name__)


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "transactions")


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Amount sum, mean and deviation, count, and median date parts per customer."""
    return feat.customer_features(transactions(spark, folder))


def approx_customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """As customer_features, with sketch-based medians for very large customers."""
    return feat.customer_features(transactions(spark, folder), approximate_medians=True)


def customer_features_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """As customer_features, for each account that a customer pays from."""
    return feat.customer_features(transactions(spark, folder), key=("CustomerId", "AccountId"))


def distinct_customer_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers, all rows and rows without a customer."""
    return profiling.distinct_keys(transactions(spark, folder), KEY)


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the distinct customers."""
    return profiling.approx_distinct_keys(transactions(spark, folder), KEY)


def rfm_fixed_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary value at 2025-07-01 00:00:00."""
    return rfm(transactions(spark, folder), DEFAULT_SNAPSHOT)


def rfm_auto_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """RFM with the snapshot one day after the table's latest valid time."""
    return rfm(transactions(spark, folder), None)


def _time_texts(spark: SparkSession, folder: str) -> DataFrame:
    t = transactions(spark, folder)
    return t.select("TransactionStartTime").where(F.col("TransactionStartTime").isNotNull()).distinct()


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct time text and the wall-clock time it holds (NULL if invalid)."""
    texts = _time_texts(spark, folder)
    return texts.select("TransactionStartTime",
                        parse_event_time(F.col("TransactionStartTime")).alias("start_time"))


def strip_timezone(spark: SparkSession, folder: str) -> DataFrame:
    """Valid time texts with a zone: the wall clock kept and the offset dropped."""
    texts = _time_texts(spark, folder)
    return (texts.select("TransactionStartTime",
                         parse_event_time(F.col("TransactionStartTime")).alias("wall_clock"),
                         offset_minutes(F.col("TransactionStartTime")).alias("offset_minutes"))
            .where(F.col("wall_clock").isNotNull() & F.col("offset_minutes").isNotNull()))


def datetime_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Hour, day, month and year of every valid time text."""
    texts = _time_texts(spark, folder).withColumn("_ts", parse_event_time(F.col("TransactionStartTime")))
    return texts.where(F.col("_ts").isNotNull()).select(
        "TransactionStartTime", F.hour("_ts").alias("hour"), F.dayofmonth("_ts").alias("day"),
        F.month("_ts").alias("month"), F.year("_ts").alias("year"))


def _features_written(spark: SparkSession, folder: str) -> DataFrame:
    # Read several times (medians, moments, projection): worked out once.
    return checkpointed(feat.customer_features(transactions(spark, folder)))


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Customer features with missing values filled by column medians."""
    cf = _features_written(spark, folder)
    return prep.impute_median(cf, FEATURES, keep=[KEY])


def approx_impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based fill value and the number of filled customers per feature."""
    cf = _features_written(spark, folder)
    return prep.median_fill_report(cf, FEATURES, approximate=True)


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary value as population z-scores."""
    r = checkpointed(rfm(transactions(spark, folder), DEFAULT_SNAPSHOT))
    return prep.standard_scale(r, ["Recency", "Frequency", "Monetary"], keep=[KEY]).toDF(
        KEY, "recency_z", "frequency_z", "monetary_z")


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Fill value (most frequent) and null count of the category columns."""
    return prep.mode_report(transactions(spark, folder), ["ProductCategory", "ChannelId"])


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Indicators of every ChannelId value over its sorted categories."""
    return prep.one_hot_encode(transactions(spark, folder), "ChannelId")


def column_preprocessing(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction: scaled Amount and PricingStrategy, then one-hot
    ChannelId and ProductCategory, as one feature array."""
    t = transactions(spark, folder)
    return prep.column_preprocessing(t, ["Amount", "PricingStrategy"], ["ChannelId", "ProductCategory"],
                                     keep=["TransactionId", "ingested_at"])


def processed_table(txns: DataFrame) -> tuple[DataFrame, prep.Scaling]:
    """The eight features median-filled and standardized, then the key;
    returns the fitted statistics too."""
    cf = checkpointed(feat.customer_features(txns))
    sc = prep.fit_fill_and_scale(cf, FEATURES)
    return cf.select(*[sc.z_expr(c).alias(c) for c in FEATURES], KEY), sc


def processed_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardized customer features keyed by CustomerId (not written)."""
    return processed_table(transactions(spark, folder))[0]


def write_processed_features(txns: DataFrame, path: str) -> DataFrame:
    table, _ = processed_table(txns)
    write_csv(table, path)
    return read_csv(txns.sparkSession, path, table.schema)


def processed_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read transactions under the declared schema, build the processed
    feature table and write it as a headed CSV folder; returns the written rows."""
    txns = spark.read.schema(TRANSACTIONS).parquet(os.path.join(folder, "transactions.parquet"))
    out = job_dir(spark, "processed_features", folder)
    return write_processed_features(txns, out)


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write customer features as a headed CSV folder and read them back."""
    cf = customer_features(spark, folder)
    out = job_dir(spark, "customer_features_csv", folder)
    write_csv(cf, out)
    return read_csv(spark, out, cf.schema)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results over the same tables, used as
# independent checks of the jobs above.

CUSTOMER_FEATURES_SQL = feat.CUSTOMER_FEATURES_SQL

DISTINCT_CUSTOMER_COUNT_SQL = """
SELECT count(DISTINCT CustomerId)::BIGINT AS customers, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE CustomerId IS NULL)::BIGINT AS null_customer_rows
FROM transactions
"""

_TEXTS = "(SELECT DISTINCT TransactionStartTime FROM transactions WHERE TransactionStartTime IS NOT NULL)"

PARSE_TIMESTAMP_SQL = f"""
SELECT TransactionStartTime, {feat.VALID_TIME_SQL} AS start_time FROM {_TEXTS}
"""

STRIP_TIMEZONE_SQL = f"""
WITH t AS (
  SELECT TransactionStartTime, {feat.VALID_TIME_SQL} AS wall_clock,
         regexp_extract(trim(TransactionStartTime), '(Z|[+-]\\d{{2}}:\\d{{2}})$', 1) AS zone
  FROM {_TEXTS})
SELECT TransactionStartTime, wall_clock,
       (CASE WHEN zone = 'Z' THEN 0
             ELSE (CASE WHEN zone[1] = '-' THEN -1 ELSE 1 END)
                  * (CAST(zone[2:3] AS INTEGER) * 60 + CAST(zone[5:6] AS INTEGER)) END)::INTEGER
         AS offset_minutes
FROM t WHERE wall_clock IS NOT NULL AND zone <> ''
"""

DATETIME_PARTS_SQL = f"""
WITH t AS (SELECT TransactionStartTime, {feat.VALID_TIME_SQL} AS ts FROM {_TEXTS})
SELECT TransactionStartTime, hour(ts)::INTEGER AS hour, day(ts)::INTEGER AS day,
       month(ts)::INTEGER AS month, year(ts)::INTEGER AS year
FROM t WHERE ts IS NOT NULL
"""

_FILLS = ",\n".join(f"coalesce(quantile_cont({c}, 0.5), 0.0) AS f_{c}" for c in FEATURES)

IMPUTE_MEDIAN_SQL = f"""
WITH cf AS ({feat.CUSTOMER_FEATURES_SQL}),
m AS (SELECT {_FILLS} FROM cf)
SELECT CustomerId, {", ".join(f"coalesce({c}::DOUBLE, f_{c}) AS {c}" for c in FEATURES)}
FROM cf, m
"""

_FILLED = f"""
filled AS (SELECT CustomerId, {", ".join(f"coalesce({c}::DOUBLE, f_{c}) AS {c}" for c in FEATURES)}
           FROM cf, m),
s AS (SELECT {", ".join(f"avg({c}) AS a_{c}, CASE WHEN min({c}) = max({c}) THEN 1.0 ELSE stddev_pop({c}) END AS d_{c}"
                       for c in FEATURES)} FROM filled)
"""

PROCESSED_FEATURES_SQL = f"""
WITH cf AS ({feat.CUSTOMER_FEATURES_SQL}),
m AS (SELECT {_FILLS} FROM cf),
{_FILLED}
SELECT {", ".join(f"({c} - a_{c}) / d_{c} AS {c}" for c in FEATURES)}, CustomerId
FROM filled, s
"""

STANDARD_SCALE_SQL = f"""
WITH r AS ({RFM_FIXED_SNAPSHOT_SQL}),
s AS (SELECT {", ".join(f"avg({c}) AS a_{c}, CASE WHEN min({c}) = max({c}) THEN 1.0 ELSE stddev_pop({c}) END AS d_{c}"
                       for c in ["Recency", "Frequency", "Monetary"])} FROM r)
SELECT CustomerId, (Recency - a_Recency) / d_Recency AS recency_z,
       (Frequency - a_Frequency) / d_Frequency AS frequency_z,
       (Monetary - a_Monetary) / d_Monetary AS monetary_z
FROM r, s
"""

IMPUTE_MODE_SQL = """
WITH v AS (SELECT 'ProductCategory' AS column_name, ProductCategory AS value FROM transactions
           UNION ALL SELECT 'ChannelId', ChannelId FROM transactions),
c AS (SELECT column_name, value, count(*) AS n FROM v GROUP BY ALL),
best AS (SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS r
         FROM c WHERE value IS NOT NULL)
SELECT k.column_name, b.value AS fill_value,
       coalesce((SELECT n FROM c WHERE c.column_name = k.column_name AND c.value IS NULL), 0)::BIGINT AS filled
FROM (SELECT DISTINCT column_name FROM v) k LEFT JOIN best b ON b.column_name = k.column_name AND b.r = 1
"""

ONE_HOT_ENCODE_SQL = """
WITH cats AS (SELECT list(DISTINCT ChannelId ORDER BY ChannelId) AS l FROM transactions WHERE ChannelId IS NOT NULL)
SELECT ChannelId,
       list_transform(l, lambda c: CASE WHEN c = ChannelId THEN 1 ELSE 0 END)::INTEGER[] AS indicators
FROM (SELECT DISTINCT ChannelId FROM transactions WHERE ChannelId IS NOT NULL
      UNION ALL SELECT NULL), cats
"""
