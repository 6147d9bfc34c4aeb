"""Labelling jobs: k-means on RFM, risk clusters and the labelled training table."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from credrisk.operators import clustering
from credrisk.operators.rfm import DEFAULT_SNAPSHOT, rfm
from credrisk.plans.features import processed_table, transactions
from credrisk.schemas import KEY, LABEL, TRANSACTIONS
from credrisk.session import checkpointed, job_dir
from credrisk.sources.csv_files import read_csv, write_csv

log = logging.getLogger(__name__)


def _rfm(spark: SparkSession, folder: str, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    return checkpointed(rfm(transactions(spark, folder), snapshot))


def rfm_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Three k-means clusters of customers by standardized R, F and M."""
    return clustering.rfm_kmeans(_rfm(spark, folder)).select(KEY, "cluster")


def cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Size and mean R, F, M per fitted cluster, numbered by risk order."""
    return clustering.cluster_report(clustering.rfm_kmeans(_rfm(spark, folder)))


def risk_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Proxy label per clustered customer by the lowest-frequency rule."""
    return clustering.risk_labels(_rfm(spark, folder), rule="lowest")


def risk_labels_auto(spark: SparkSession, folder: str) -> DataFrame:
    """As risk_labels, with RFM at the automatic snapshot."""
    return clustering.risk_labels(_rfm(spark, folder, None), rule="lowest")


def label_and_join(txns: DataFrame, rule: str = "argmin") -> DataFrame:
    """Processed features left-joined with k-means risk labels; customers
    without a valid time are not clustered and keep a NULL label (their
    number is logged)."""
    r = checkpointed(rfm(txns, DEFAULT_SNAPSHOT))
    unclustered = r.where(F.col("Recency").isNull()).count()
    log.info("customers without a valid time, not clustered: %d", unclustered)
    labels = clustering.risk_labels(r, rule=rule)
    features, _ = processed_table(txns)
    return clustering.join_labels(features, labels)


def risk_label_job(spark: SparkSession, folder: str) -> DataFrame:
    """Label customers by clustering (the training script's rule), attach
    the labels to the processed features and write the training table."""
    txns = spark.read.schema(TRANSACTIONS).parquet(os.path.join(folder, "transactions.parquet"))
    table = label_and_join(txns, rule="argmin")
    base = job_dir(spark, "risk_labels", folder)
    out = os.path.join(base, "processed_with_risk")
    write_csv(table, out)
    written = read_csv(spark, out, table.schema)
    written.agg(F.count_if(F.col(LABEL).isNull()).alias("unclustered_customers")).write.mode(
        "overwrite").parquet(os.path.join(base, "unclustered"))
    return written
