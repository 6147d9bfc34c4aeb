"""Customer features as they were known at the end of each month.

What arrives of a customer in one month is summed up in states, one for each hour
in which transactions took place: their number, and the number, sum and squared
deviations of the amounts.  States add up, so the features at a month end follow from
those of the month before and the month's own state; no month reads the rows of
earlier ones again, and late rows only count from the month they arrive in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from credrisk.functions.timestamps import parse_event_time
from credrisk.operators.features import amount_value
from credrisk.schemas import FEATURES, KEY

#: Customers, and about as many of their transactions, that are added up by one call.
CALL_CUSTOMERS = 1000
CALL_TRANSACTIONS = 500_000
PARTS = ["hour", "day", "month", "year"]


def month_end(arrived: str) -> Column:
    """The first instant of the month after ``arrived``."""
    return F.add_months(F.trunc(F.col(arrived).cast("date"), "month"), 1).cast("timestamp_ntz")


def monthly_states(txns: DataFrame, arrived: str = "ingested_at") -> DataFrame:
    """Per customer and month end, one row for every hour of the calendar with
    transactions, and one for those without a valid time (date parts NULL)."""
    when = parse_event_time(F.col("TransactionStartTime"))
    rows = txns.where(F.col(KEY).isNotNull()).select(
        KEY, month_end(arrived).alias("as_of"), "TransactionId", amount_value(txns, "Amount").cast("double").alias("amount"),
        when.alias("at")).select(
        KEY, "as_of", "TransactionId", "amount", F.hour("at").alias("hour"), F.dayofmonth("at").alias("day"),
        F.month("at").alias("month"), F.year("at").alias("year"))
    return rows.groupBy(KEY, "as_of", *PARTS).agg(
        F.count("*").alias("rows"), F.count("TransactionId").alias("n"), F.count("amount").alias("amounts"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total"),
        F.coalesce(F.var_pop("amount") * F.count("amount"), F.lit(0.0)).alias("squares"))


def medians(counts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Per row of ``counts``, the median of rising ``values`` that occur so often."""
    so_far = counts.cumsum(1)
    size = so_far[:, -1]
    middle = [values[(so_far > rank[:, None]).argmax(1)] for rank in ((size - 1) // 2, size // 2)]
    return np.where(size > 0, (middle[0] + middle[1]) / 2, np.nan)


def added_up(states: pd.DataFrame, ends: list[pd.Timestamp]) -> Iterator[pd.DataFrame]:
    """The features of the customers in ``states`` at each of ``ends``, from
    the month of their first row on."""
    who, customers = pd.factorize(states[KEY])
    size, months = len(customers), {end: rows for end, rows in states.assign(who=who).groupby("as_of")}
    values = [np.unique(states[part].dropna()).astype(float) for part in PARTS]
    values = [own if len(own) else np.zeros(1) for own in values]
    counts = [np.zeros((size, len(own)), np.int64) for own in values]
    middles = [np.full(size, np.nan) for _ in PARTS]
    present = np.zeros(size, bool)
    transactions, amounts, total, squares = (np.zeros(size) for _ in range(4))
    for end in ends:
        if end in months:
            now = months[end]
            at, some, sums = now["who"].to_numpy(), now["amounts"].to_numpy(), now["total"].to_numpy()
            summed = lambda column: np.bincount(at, column, size)
            n, more = summed(some), summed(sums)
            apart = np.where(some > 0, sums / np.maximum(some, 1) - (more / np.maximum(n, 1))[at], 0.0)
            squares += summed(now["squares"].to_numpy() + apart ** 2 * some)
            apart = np.where((n > 0) & (amounts > 0), more / np.maximum(n, 1) - total / np.maximum(amounts, 1), 0.0)
            squares += apart ** 2 * n * amounts / np.maximum(n + amounts, 1)
            transactions += summed(now["n"])
            amounts += n
            total += more
            new = np.unique(at)
            present[new] = True
            timed = now[now["hour"].notna()]
            for part, known, tally, middle in zip(PARTS, values, counts, middles):
                np.add.at(tally, (timed["who"].to_numpy(), np.searchsorted(known, timed[part])), timed["rows"].to_numpy())
                middle[new] = medians(tally[new], known)
        at = np.flatnonzero(present)
        with np.errstate(divide="ignore", invalid="ignore"):
            columns = [total[at], np.where(amounts[at] > 0, total[at] / amounts[at], np.nan), transactions[at].astype(np.int64),
                       np.where(amounts[at] > 1, np.sqrt(squares[at] / (amounts[at] - 1)), np.nan)]
        columns += [middle[at] for middle in middles]
        yield pd.DataFrame({"as_of": end, KEY: customers[at], **dict(zip(FEATURES, columns))})


def feature_history(txns: DataFrame, arrived: str = "ingested_at") -> DataFrame:
    """``(as_of, CustomerId, <eight features>)``: for every month in which rows
    of ``txns`` arrived, the features of all customers over the rows that had
    arrived before ``as_of``, the first instant of the next month.

    Rows without a customer are ignored and repeated rows count each time, as
    in the features of the whole table, which those of the last month equal.
    """
    ends = sorted(row[0] for row in txns.select(month_end(arrived)).distinct().collect())
    customers, rows = txns.agg(F.approx_count_distinct(KEY), F.count(KEY)).first()
    bucket = F.pmod(F.xxhash64(KEY), F.lit(max(customers // CALL_CUSTOMERS, rows // CALL_TRANSACTIONS) + 1))
    schema = f"as_of timestamp_ntz, {KEY} {txns.schema[KEY].dataType.simpleString()}, " + ", ".join(
        f"{name} {'long' if name == 'transaction_count' else 'double'}" for name in FEATURES)

    def add(states: pd.DataFrame) -> pd.DataFrame:
        return pd.concat(added_up(states.drop(columns="bucket"), [pd.Timestamp(end) for end in ends]))

    return monthly_states(txns, arrived).withColumn("bucket", bucket).groupBy("bucket").applyInPandas(add, schema)
