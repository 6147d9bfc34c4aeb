"""Incrementally maintained per-customer features and RFM.

The state store keeps each customer's aggregation buffers (sums, counts,
moment sums and value -> count maps of the date parts), so every micro-batch
emits the new values of the customers it touched.  No watermark is set:
late rows, even days after their event time, still count.

A micro-batch rewrites every customer that it touches, and saves the state of
all.  Batches should therefore grow with the feed: ``files_per_batch`` says how
many files make up one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from credrisk.operators.features import customer_features
from credrisk.operators.rfm import DEFAULT_SNAPSHOT, rfm
from credrisk.schemas import TRANSACTIONS
from credrisk.streaming.runner import run_update
from credrisk.streaming.sinks import write_batch


def transaction_stream(spark: SparkSession, landing: str, files_per_batch: int = 2) -> DataFrame:
    return (spark.readStream.schema(TRANSACTIONS).option("recursiveFileLookup", True)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))


def _upsert_into(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)
    return write


def maintain_features(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int = 2) -> None:
    """Upsert the changed customers' features into ``table`` per micro-batch."""
    feats = customer_features(transaction_stream(spark, landing, files_per_batch))
    run_update(feats, _upsert_into(table), checkpoint, "stream_customer_features")


def maintain_rfm(spark: SparkSession, landing: str, table: str, checkpoint: str,
                 snapshot: dt.datetime = DEFAULT_SNAPSHOT, files_per_batch: int = 2) -> None:
    """Upsert the changed customers' RFM at a fixed snapshot into ``table``."""
    values = rfm(transaction_stream(spark, landing, files_per_batch), snapshot)
    run_update(values, _upsert_into(table), checkpoint, "stream_rfm")
