"""One clean row per transaction out of a feed with repeated deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from credrisk.functions.numbers import present
from credrisk.functions.timestamps import parse_event_time, wall_clock_micros

EDGES = r"(?U)^\s+|\s+\z"


def stripped(text: Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(text, EDGES, "")


def latest_deliveries(txns: DataFrame) -> DataFrame:
    """The latest delivery of every transaction, with the number of its
    ``deliveries``.

    Deliveries share a TransactionId or, where that is null, all columns but
    ``ingested_at``.  Of several latest ones the smallest row is taken.
    """
    unnamed = F.when(F.col("TransactionId").isNull(), F.struct(*[c for c in txns.columns if c != "ingested_at"]))
    newest_first = F.struct((-wall_clock_micros(F.col("ingested_at"))).alias("age"), F.struct(*txns.columns).alias("row"))
    return (txns.groupBy("TransactionId", unnamed.alias("_unnamed"))
            .agg(F.min(newest_first).alias("_first"), F.count("*").alias("deliveries"))
            .select("_first.row.*", "deliveries"))


def clean(txns: DataFrame) -> DataFrame:
    """One typed row per transaction, names of categories written one way."""
    changed = {
        "Amount": present(F.col("Amount")).alias("Amount"),
        "TransactionStartTime": parse_event_time(F.col("TransactionStartTime")).alias("start_time"),
        "ProductCategory": F.lower(stripped(F.col("ProductCategory"))).alias("ProductCategory"),
        "ChannelId": F.lower(stripped(F.col("ChannelId"))).alias("ChannelId"),
        "CurrencyCode": F.upper(stripped(F.col("CurrencyCode"))).alias("CurrencyCode"),
    }
    rows = latest_deliveries(txns)
    return rows.select(*[changed.get(c, F.col(c)) for c in rows.columns])
