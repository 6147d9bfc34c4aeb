"""Jobs over uploaded CSV exports stored as text lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from credrisk.operators import features as feat
from credrisk.session import job_dir, read_table
from credrisk.sources import csv_lines


def upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "upload_lines")


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transaction rows of every record line of the exports."""
    return csv_lines.csv_scan(upload_lines(spark, folder))


def ingest_to(lines: DataFrame, out: str) -> DataFrame:
    """Write accepted rows and the quarantine below ``out``; returns the
    accepted rows as written."""
    accepted, quarantine = csv_lines.ingest(lines)
    accepted.write.mode("overwrite").parquet(os.path.join(out, "transactions"))
    quarantine.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    csv_lines.release(lines)
    return lines.sparkSession.read.parquet(os.path.join(out, "transactions"))


def ingest_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Typed table of the accepted lines; rejected lines go to a quarantine."""
    return ingest_to(upload_lines(spark, folder), job_dir(spark, "ingest_uploads", folder))


def features_from_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer features straight from the exports."""
    return feat.customer_features(csv_scan(spark, folder))
