"""Streaming ingestion of CSV exports as they land."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from credrisk.schemas import UPLOAD_LINES
from credrisk.sources.csv_lines import ingest, release
from credrisk.streaming.runner import run_available
from credrisk.streaming.sinks import write_batch


def upload_stream(spark: SparkSession, landing: str, files_per_batch: int = 2) -> DataFrame:
    return (spark.readStream.schema(UPLOAD_LINES).option("recursiveFileLookup", True)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))


def ingest_stream(spark: SparkSession, landing: str, out: str, checkpoint: str) -> None:
    """Type the lines of newly landed files; accepted rows are appended to
    ``out/transactions``, rejected lines to ``out/quarantine``.  The source
    log records every file taken, so none is ingested twice."""
    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.persist(StorageLevel.MEMORY_AND_DISK)
        accepted, quarantine = ingest(lines)
        write_batch(accepted, os.path.join(out, "transactions"), batch_id)
        write_batch(quarantine, os.path.join(out, "quarantine"), batch_id)
        release(lines)
        lines.unpersist()

    run_available(upload_stream(spark, landing), write, checkpoint, "stream_ingest_uploads")
