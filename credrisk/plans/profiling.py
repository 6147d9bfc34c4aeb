"""Profiling jobs over the raw transaction table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from credrisk.operators import profiling, schema_ops
from credrisk.operators.features import VALID_TIME_SQL
from credrisk.plans.features import transactions

CORRELATED = ["TransactionId", "BatchId", "AccountId", "SubscriptionId", "CustomerId", "CountryCode",
              "Amount", "PricingStrategy", "FraudResult", "Hour", "Day", "Month"]


def stored_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The table with all columns and types that its files have."""
    return spark.read.parquet(os.path.join(folder, "transactions.parquet"))


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns and the type of every column."""
    return profiling.table_shape(stored_transactions(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values (NULL, or NaN in floating columns) per column."""
    return profiling.null_counts(stored_transactions(spark, folder))


def head(spark: SparkSession, folder: str) -> DataFrame:
    """First five rows by arrival time, then transaction id (nulls last)."""
    t = transactions(spark, folder)
    return profiling.head(t, [F.col("ingested_at").asc(), F.col("TransactionId").asc_nulls_last()])


def describe(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max per numeric column."""
    return profiling.describe(transactions(spark, folder))


def approx_describe(spark: SparkSession, folder: str) -> DataFrame:
    """As describe, with sketch-based quartiles."""
    return profiling.describe(transactions(spark, folder), approximate=True)


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every value of every text column."""
    return profiling.value_counts(transactions(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of all pairs of numeric columns and derived time parts."""
    t = profiling.with_time_parts(transactions(spark, folder))
    return profiling.correlation_matrix(t, CORRELATED)


def select_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Text and numeric columns of the transaction table with their places."""
    return schema_ops.columns_by_type(stored_transactions(spark, folder))


def profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """All profiles of the notebook as one long table:
    (section, column_name, item, value), values as text."""
    t = stored_transactions(spark, folder)
    s = F.col
    shape = profiling.table_shape(t)
    parts = [
        shape.select(F.lit("shape").alias("section"), "column_name",
                                        F.lit("data_type").alias("item"), s("data_type").alias("value")),
        shape.limit(1).select(F.lit("shape"), F.lit(None).cast("string"), F.lit("rows"),
                                                 s("rows").cast("string")),
        profiling.null_counts(t).select(F.lit("missing"), "column_name", F.lit("missing"),
                                        s("missing").cast("string")),
        profiling.head(t, [s("ingested_at").asc(), s("TransactionId").asc_nulls_last()])
        .select(F.lit("head"), F.lit(None).cast("string"), s("ingested_at").cast("string"),
                F.to_json(F.struct(*t.columns))),
    ]
    stats = F.array(*[F.struct(F.lit(stat).alias("item"), s(stat).cast("string").alias("value"))
                      for stat in ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]])
    parts.append(profiling.describe(t).select(F.lit("describe"), "column_name", F.inline(stats)))
    parts.append(profiling.value_counts(t).select(
        F.lit("value_counts"), "column_name", "value", s("count").cast("string")))
    corr = profiling.correlation_matrix(profiling.with_time_parts(t), CORRELATED)
    parts.append(corr.select(F.lit("correlation"), "a", "b", s("r").cast("string")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p.toDF(*out.columns))
    return out


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used as independent checks.

_NUMERIC = ["TransactionId", "BatchId", "AccountId", "SubscriptionId", "CustomerId", "CountryCode",
            "Amount", "PricingStrategy", "FraudResult"]
_TEXT = ["CurrencyCode", "ProviderId", "ProductId", "ProductCategory", "ChannelId", "TransactionStartTime"]
_ALL = ["TransactionId", "BatchId", "AccountId", "SubscriptionId", "CustomerId", "CurrencyCode",
        "CountryCode", "ProviderId", "ProductId", "ProductCategory", "ChannelId", "Amount",
        "TransactionStartTime", "PricingStrategy", "FraudResult", "ingested_at"]


def _v(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)" if c == "Amount" else f"{c}::DOUBLE"


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c == "Amount" else "") + ")::BIGINT AS missing FROM transactions"
    for c in _ALL)

DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({_v(c)})::BIGINT AS count, avg({_v(c)}) AS mean, "
    f"stddev_samp({_v(c)}) AS std, min({_v(c)}) AS min, quantile_cont({_v(c)}, 0.25) AS p25, "
    f"quantile_cont({_v(c)}, 0.5) AS p50, quantile_cont({_v(c)}, 0.75) AS p75, max({_v(c)}) AS max "
    f"FROM transactions" for c in _NUMERIC)

VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*)::BIGINT AS count "
    f"FROM transactions WHERE {c} IS NOT NULL GROUP BY {c}" for c in _TEXT)

HEAD_SQL = """
SELECT * FROM transactions ORDER BY ingested_at, TransactionId NULLS LAST LIMIT 5
"""

_PARTS = """
WITH t AS (
  SELECT *, hour(ts)::DOUBLE AS Hour, day(ts)::DOUBLE AS Day, month(ts)::DOUBLE AS Month
  FROM (SELECT *, __VALID_TIME__ AS ts FROM transactions)),
v AS (SELECT __VALUES__ FROM t),
m AS (SELECT __MEANS__ FROM v),
d AS (SELECT __SHIFTED__ FROM v, m),
s AS (SELECT __SUMS__ FROM d)
"""


def _col(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)" if c == "Amount" else f"{c}::DOUBLE"


def _pair_sums(i: int, j: int) -> str:
    both = f"d{i} IS NOT NULL AND d{j} IS NOT NULL"
    return (f"count(*) FILTER (WHERE {both}) AS n_{i}_{j}, "
            f"sum(d{i}) FILTER (WHERE {both}) AS sx_{i}_{j}, sum(d{j}) FILTER (WHERE {both}) AS sy_{i}_{j}, "
            f"sum(d{i} * d{i}) FILTER (WHERE {both}) AS xx_{i}_{j}, "
            f"sum(d{j} * d{j}) FILTER (WHERE {both}) AS yy_{i}_{j}, "
            f"sum(d{i} * d{j}) FILTER (WHERE {both}) AS xy_{i}_{j}")


def _pair(i: int, j: int) -> str:
    lo, hi = min(i, j), max(i, j)
    k = f"{lo}_{hi}"
    sxx = f"(xx_{k} - sx_{k} * sx_{k} / n_{k})"
    syy = f"(yy_{k} - sy_{k} * sy_{k} / n_{k})"
    sxy = f"(xy_{k} - sx_{k} * sy_{k} / n_{k})"
    vx, vy = (f"{sxx} > 1e-12 * xx_{k}", f"{syy} > 1e-12 * yy_{k}")
    if i > j:
        vx, vy = vy, vx
    a, b = CORRELATED[i], CORRELATED[j]
    if i == j:
        r = f"CASE WHEN n_{k} >= 2 AND {vx} THEN 1.0 END"
    else:
        r = (f"CASE WHEN n_{k} >= 2 AND {vx} AND {vy} "
             f"THEN greatest(-1.0, least(1.0, {sxy} / sqrt({sxx} * {syy}))) END")
    return f"SELECT '{a}' AS a, '{b}' AS b, {r} AS r FROM s"


_N = len(CORRELATED)

CORRELATION_MATRIX_SQL = (
    _PARTS.replace("__VALID_TIME__", VALID_TIME_SQL)
    .replace("__VALUES__", ", ".join(f"{_col(c)} AS v{i}" for i, c in enumerate(CORRELATED)))
    .replace("__MEANS__", ", ".join(f"avg(v{i}) AS m{i}" for i in range(_N)))
    .replace("__SHIFTED__", ", ".join(f"v{i} - m{i} AS d{i}" for i in range(_N)))
    .replace("__SUMS__", ", ".join(_pair_sums(i, j) for i in range(_N) for j in range(i, _N)))
    + "\nUNION ALL\n".join(_pair(i, j) for i in range(_N) for j in range(_N))
)
