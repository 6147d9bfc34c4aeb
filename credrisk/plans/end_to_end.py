"""Raw transactions to scored customers in one run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from credrisk.operators import models
from credrisk.plans.features import transactions
from credrisk.plans.labelling import label_and_join
from credrisk.plans.training import load_model, train_models
from credrisk.schemas import FEATURES, KEY, LABEL
from credrisk.session import checkpointed, run_dir, shared_dir


def score_customers(spark: SparkSession, txns: DataFrame, base: str) -> DataFrame:
    """Features, k-means labels, split, both models (tuned forest), metrics
    written to ``base/models/metrics``, and every customer scored by both
    models.  Customers without a label are scored too."""
    table = checkpointed(label_and_join(txns, rule="argmin"))
    store = os.path.join(base, "models")
    train_models(table, store)
    logistic = load_model(spark, store, "logistic_regression")
    forest = load_model(spark, store, "random_forest")
    by_lr = models.score(logistic, table, [KEY, LABEL, *FEATURES]).select(
        KEY, LABEL, *FEATURES, F.col("risk_probability").alias("logistic_probability"))
    return models.score(forest, by_lr, [KEY, LABEL, "logistic_probability"]).select(
        KEY, LABEL, "logistic_probability", "risk_probability", "prediction")


def end_to_end_credit_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """CustomerId, the proxy label, the logistic probability, and the
    forest's probability and class for every customer of the feed."""
    shared_dir(spark)
    base = run_dir(spark, "end_to_end")
    scores = score_customers(spark, transactions(spark, folder), base)
    out = os.path.join(base, "scores")
    scores.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
