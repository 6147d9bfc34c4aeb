"""Streaming jobs replayed over the historical tables.

Each job lands its table in a fresh landing folder in arrival order, runs the
stream over the first half of the arrivals, stops, lands the second half and
restarts from the saved progress, then returns the sink's final content.  A
production deployment points the same stream functions at the real landing
folder instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from credrisk.plans.scoring import save_scoring_model
from credrisk.schemas import KEY
from credrisk.session import read_table, run_dir
from credrisk.streaming import landing, requests, transactions, uploads
from credrisk.streaming.sinks import read_appended, read_upserted

CHUNKS = 8
#: Chunks that make up a micro-batch of a stream that keeps state.
CHUNKS_PER_BATCH = 2

SCORES_SCHEMA = "request_id bigint, received_at timestamp_ntz, risk_probability double, prediction int"
QUARANTINE_SCHEMA = "request_id bigint, received_at timestamp_ntz, body string, reason string"


def _replay(table: DataFrame, order: str, base: str, run) -> None:
    """Land the first half, run, land the rest, run again from the checkpoint."""
    spot = os.path.join(base, "landing")
    staged = landing.chunk_ranges(table, order, CHUNKS)
    half = CHUNKS // 2
    landing.land(staged, spot, 0, half)
    run(spot)
    landing.land(staged, spot, half, CHUNKS)
    run(spot)


def score_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every accepted request, scored as the requests arrive."""
    base = run_dir(spark, "score_stream")
    model_path = os.path.join(base, "model")
    save_scoring_model(spark, folder, model_path)
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "checkpoint")
    _replay(read_table(spark, folder, "score_requests"), "received_at", base,
            lambda spot: requests.score_requests(spark, spot, model_path, out, ckpt))
    return read_appended(spark, os.path.join(out, "scores"), SCORES_SCHEMA)


def request_quarantine_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected request with its reason, validated as requests arrive."""
    base = run_dir(spark, "request_quarantine")
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "checkpoint")
    _replay(read_table(spark, folder, "score_requests"), "received_at", base,
            lambda spot: requests.quarantine_requests(spark, spot, out, ckpt))
    return read_appended(spark, os.path.join(out, "quarantine"), QUARANTINE_SCHEMA)


def _files_per_batch(table: DataFrame) -> int:
    """As many batches for a large table as for a small one.  Each chunk may
    hold an empty file besides those with its rows."""
    return CHUNKS_PER_BATCH * (landing.files_per_chunk(table, CHUNKS) + 1)


def stream_customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer features kept current while transactions arrive."""
    base = run_dir(spark, "stream_customer_features")
    table, ckpt = os.path.join(base, "features"), os.path.join(base, "checkpoint")
    feed = read_table(spark, folder, "transactions")
    files = _files_per_batch(feed)
    _replay(feed, "ingested_at", base,
            lambda spot: transactions.maintain_features(spark, spot, table, ckpt, files_per_batch=files))
    return read_upserted(spark, table, KEY)


def stream_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """RFM at the fixed snapshot kept current while transactions arrive."""
    base = run_dir(spark, "stream_rfm")
    table, ckpt = os.path.join(base, "rfm"), os.path.join(base, "checkpoint")
    feed = read_table(spark, folder, "transactions")
    files = _files_per_batch(feed)
    _replay(feed, "ingested_at", base,
            lambda spot: transactions.maintain_rfm(spark, spot, table, ckpt, files_per_batch=files))
    return read_upserted(spark, table, KEY)


def stream_ingest_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of every accepted export line, ingested file by file."""
    base = run_dir(spark, "stream_ingest_uploads")
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "checkpoint")
    _replay(read_table(spark, folder, "upload_lines"), "file_name", base,
            lambda spot: uploads.ingest_stream(spark, spot, out, ckpt))
    return spark.read.parquet(os.path.join(out, "transactions")).drop("batch_id")
