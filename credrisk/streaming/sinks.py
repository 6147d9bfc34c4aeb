"""Idempotent micro-batch sinks and readers of their results."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

BATCH = "batch_id"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``table/batch_id=<id>``; a replay of
    the same batch replaces exactly that folder."""
    df.write.mode("overwrite").parquet(os.path.join(table, f"{BATCH}={batch_id}"))


def read_appended(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows appended to ``table`` (the batch id column dropped); an empty
    DataFrame of ``schema`` when nothing was written."""
    try:
        return spark.read.parquet(table).drop(BATCH)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_upserted(spark: SparkSession, table: str, key: str) -> DataFrame:
    """Current rows of an upserted table: per key, the row of the latest batch.

    Batches hold the new version of every key they changed; readers merge on
    read, so writers never rewrite earlier batches.
    """
    rows = spark.read.parquet(table)
    cols = [c for c in rows.columns if c != BATCH]
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("_r"))
    return latest.select("_r.*")


def compact(spark: SparkSession, table: str, key: str, out: str) -> DataFrame:
    """Write the current rows of an upserted table as one plain table."""
    read_upserted(spark, table, key).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
