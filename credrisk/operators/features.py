"""Per-customer transaction features.

One shuffle by customer: a partial aggregate on each input partition, one
exchange, a final aggregate.  Exact medians of the date parts use Spark's
``median``, whose buffer is a value -> count map; hour, day, month and year
have small domains, so even a customer holding a third of all rows keeps a
tiny buffer and the map-side combine absorbs the skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from credrisk.functions.numbers import present
from credrisk.functions.timestamps import parse_event_time

# Sketch accuracy of the approximate medians (relative rank error 1e-4).
APPROX_ACCURACY = 10000


def amount_value(df: DataFrame, amount: str) -> Column:
    """The amount with NaN treated as missing; exact decimals stay exact."""
    if isinstance(df.schema[amount].dataType, (T.DoubleType, T.FloatType)):
        return present(F.col(amount))
    return F.col(amount)


def _approx_median(x: Column) -> Column:
    # The mean of the lower and the upper middle element: exact for small
    # groups, within the sketch's rank error for large ones.
    lo = F.percentile_approx(x, 0.5, APPROX_ACCURACY)
    hi = -F.percentile_approx(-x, 0.5, APPROX_ACCURACY)
    return (lo + hi) / 2.0


def customer_features(
    txns: DataFrame,
    key: str | tuple[str, ...] = "CustomerId",
    txn_id: str = "TransactionId",
    amount: str = "Amount",
    time: str = "TransactionStartTime",
    approximate_medians: bool = False,
) -> DataFrame:
    """Amount sum, mean and sample deviation, transaction count, and median
    hour, day, month and year per ``key``: the customer, or several columns
    that start with it.

    Rows with a null customer are ignored; repeated rows count each time.  Missing
    amounts (NULL or NaN) are skipped, a customer without amounts has total 0.
    Invalid time texts count everywhere except in the medians.
    """
    # Parse the time once per row in a projection; the aggregate then reads
    # the four parts instead of re-running the pattern match per function.
    median = _approx_median if approximate_medians else F.median
    parts = ["hour", "day", "month", "year"]
    keys = [key] if isinstance(key, str) else list(key)
    rows = (
        txns.where(F.col(keys[0]).isNotNull())
        .select(
            *keys, F.col(txn_id).alias("_id"),
            amount_value(txns, amount).alias("_amt"),
            parse_event_time(F.col(time)).alias("_ts"),
        )
        .select(
            *keys, "_id", "_amt",
            F.hour("_ts").alias("hour"), F.dayofmonth("_ts").alias("day"),
            F.month("_ts").alias("month"), F.year("_ts").alias("year"),
        )
    )
    amt = F.col("_amt")
    return rows.groupBy(*keys).agg(
        F.coalesce(F.sum(amt).cast("double"), F.lit(0.0)).alias("total_amount"),
        F.try_divide(F.sum(amt).cast("double"), F.count(amt)).alias("avg_amount"),
        F.count("_id").alias("transaction_count"),
        F.stddev_samp(amt.cast("double")).alias("std_amount"),
        *[median(F.col(p)).cast("double").alias(f"{p}_median") for p in parts],
    )


# DuckDB statement of the valid wall-clock time of TransactionStartTime.
VALID_TIME_SQL = r"""
CASE WHEN regexp_matches(trim(TransactionStartTime),
        '^(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)?)(Z|[+-]\d{2}:\d{2})?$')
      AND NOT regexp_matches(trim(TransactionStartTime), '^\d{4}-\d{2}-\d{2}(Z|[+-]\d{2}:\d{2})$')
     THEN try_cast(replace(regexp_extract(trim(TransactionStartTime),
        '^(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)?)(Z|[+-]\d{2}:\d{2})?$', 1), 'T', ' ')
        AS TIMESTAMP) END
"""

# DuckDB oracle of customer_features over the transactions table.
CUSTOMER_FEATURES_SQL = f"""
WITH t AS (
  SELECT CustomerId, TransactionId,
         CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS amt,
         {VALID_TIME_SQL} AS ts
  FROM transactions WHERE CustomerId IS NOT NULL)
SELECT CustomerId,
       coalesce(sum(amt), 0.0)::DOUBLE AS total_amount,
       avg(amt)::DOUBLE AS avg_amount,
       count(TransactionId)::BIGINT AS transaction_count,
       stddev_samp(amt)::DOUBLE AS std_amount,
       quantile_cont(hour(ts), 0.5)::DOUBLE AS hour_median,
       quantile_cont(day(ts), 0.5)::DOUBLE AS day_median,
       quantile_cont(month(ts), 0.5)::DOUBLE AS month_median,
       quantile_cont(year(ts), 0.5)::DOUBLE AS year_median
FROM t GROUP BY CustomerId
"""
