"""Streaming validation, quarantine and scoring of scoring requests."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from credrisk.operators.models import score
from credrisk.schemas import SCORE_REQUESTS
from credrisk.sources.requests import validate_requests
from credrisk.streaming.runner import run_available
from credrisk.streaming.sinks import write_batch

KEYS = ["request_id", "received_at"]


def request_stream(spark: SparkSession, landing: str, files_per_batch: int = 2) -> DataFrame:
    return (spark.readStream.schema(SCORE_REQUESTS).option("recursiveFileLookup", True)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))


def _validated(batch: DataFrame) -> DataFrame:
    return validate_requests(batch, keep=[*KEYS, "body"]).persist(StorageLevel.MEMORY_AND_DISK)


def quarantine_requests(spark: SparkSession, landing: str, out: str, checkpoint: str) -> None:
    """Validate arriving requests; accepted rows go to ``out/accepted``,
    rejected ones with their reason to ``out/quarantine``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = _validated(batch)
        write_batch(checked.where("accepted").drop("body", "accepted", "reason"),
                    os.path.join(out, "accepted"), batch_id)
        write_batch(checked.where(~F.col("accepted")).select(*KEYS, "body", "reason"),
                    os.path.join(out, "quarantine"), batch_id)
        checked.unpersist()

    run_available(request_stream(spark, landing), write, checkpoint, "request_quarantine")


def score_requests(spark: SparkSession, landing: str, model_path: str, out: str, checkpoint: str) -> None:
    """Validate arriving requests, score the accepted ones with the saved
    model (loaded once) and append the scores; rejects go to the quarantine."""
    model = PipelineModel.load(model_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = _validated(batch)
        accepted = checked.where("accepted").drop("body", "accepted", "reason")
        write_batch(score(model, accepted, KEYS), os.path.join(out, "scores"), batch_id)
        write_batch(checked.where(~F.col("accepted")).select(*KEYS, "body", "reason"),
                    os.path.join(out, "quarantine"), batch_id)
        checked.unpersist()

    run_available(request_stream(spark, landing), write, checkpoint, "score_stream")
