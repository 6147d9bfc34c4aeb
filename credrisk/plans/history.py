"""Jobs that look back: features and warnings as they were known at each month end."""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.util import inheritable_thread_target

from credrisk.operators import models, preprocessing, sampling
from credrisk.operators.history import feature_history
from credrisk.operators.partitioning import sized
from credrisk.plans import labelling
from credrisk.plans.features import transactions
from credrisk.schemas import FEATURES, KEY, LABEL
from credrisk.session import checkpointed, job_dir, read_table, run_dir

#: Month ends that are worked on at a time.
PARALLEL = 4
CUT_OFF = 0.5


def monthly_feature_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's features at each month end, written as a table that is
    split by month end."""
    out = job_dir(spark, "monthly_feature_history", folder)
    history = feature_history(transactions(spark, folder))
    history.write.mode("overwrite").partitionBy("as_of").parquet(out)
    return spark.read.schema(history.schema).parquet(out).select(history.columns)


def for_each_month(history: DataFrame, work: Callable[[datetime, DataFrame], tuple | None]) -> list[tuple]:
    """What ``work`` returns for the rows of each month end, earliest first."""
    ends = [row[0] for row in history.select("as_of").distinct().orderBy("as_of").collect()]
    run = lambda end: work(end, history.where(F.col("as_of") == F.lit(end).cast("timestamp_ntz")).drop("as_of"))
    with ThreadPoolExecutor(PARALLEL) as pool:
        return [found for found in pool.map(inheritable_thread_target(history.sparkSession)(run), ends) if found]


def standardized(df: DataFrame, scaling: preprocessing.Scaling, keep: list[str]) -> DataFrame:
    """``keep`` and the filled and scaled features of ``df``."""
    return df.select(*keep, *[scaling.z_expr(name, preprocessing.value_of(df, name)).alias(name) for name in FEATURES])


def early_warning_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How well today's risk labels could have been foreseen at each month end,
    by a model that was trained and tested on what was known then."""
    labels = checkpointed(labelling.risk_labels(spark, folder).where(F.col(LABEL).isNotNull()).select(KEY, LABEL))
    out = run_dir(spark, "early_warning_backtest")

    def test(end: datetime, known: DataFrame) -> tuple | None:
        labelled, path = known.join(labels, KEY), os.path.join(out, end.strftime("%Y-%m-%d"))
        labelled.write.parquet(path)
        rows = spark.read.schema(labelled.schema).parquet(path)
        counts = sampling.class_counts(rows, LABEL)
        customers, auc = sum(counts.values()), None
        if not customers:
            return None
        if len(counts) == 2 and min(counts.values()) >= 2 and min(sampling.test_quotas(counts, 0.2).values()) > 0:
            split = sampling.stratified_split(rows, KEY, LABEL, ranks=False)
            train = split.where(~F.col("is_test"))
            scaling = preprocessing.fit_fill_and_scale(train, FEATURES)
            weighted = checkpointed(sized(sampling.with_weights(standardized(train, scaling, [LABEL]), LABEL)))
            scored = models.score(models.fit_logistic(weighted, LABEL),
                                  standardized(split.where("is_test"), scaling, [LABEL]), [LABEL])
            auc = models.exact_auc(scored, LABEL, "risk_probability")
        tests = ceil(customers / 5)
        return end, customers, customers - tests, tests, auc

    found = for_each_month(monthly_feature_history(spark, folder), test)
    return spark.createDataFrame(found, "as_of timestamp_ntz, customers long, train_rows long, test_rows long, roc_auc double")


def monthly_scores(history: DataFrame, labels: DataFrame) -> DataFrame:
    """``(as_of, CustomerId, risk_probability)``: all customers of ``history``
    scored at each month end by a model of the latest ``labels (CustomerId,
    labelled_at, is_high_risk)`` given before.  Month ends at which one class
    has no labelled customer are left out."""
    spark = history.sparkSession
    out = run_dir(spark, "monthly_scores")

    def score(end: datetime, known: DataFrame) -> tuple | None:
        before = labels.where(F.col("labelled_at") < F.lit(end).cast("timestamp_ntz")).groupBy(KEY).agg(
            F.max_by(LABEL, "labelled_at").alias(LABEL))
        table = checkpointed(standardized(known, preprocessing.fit_fill_and_scale(known, FEATURES), [KEY]))
        train = checkpointed(table.join(before, KEY))
        if len(sampling.class_counts(train, LABEL)) < 2:
            return None
        model = models.fit_logistic(checkpointed(sized(sampling.with_weights(train, LABEL))), LABEL)
        path = os.path.join(out, end.strftime("%Y-%m-%d"))
        models.score(model, table, [KEY]).select(
            F.lit(end).cast("timestamp_ntz").alias("as_of"), KEY, "risk_probability").write.parquet(path)
        return (path,)

    paths = [path for path, in for_each_month(history, score)]
    schema = f"as_of timestamp_ntz, {KEY} {history.schema[KEY].dataType.simpleString()}, risk_probability double"
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def first_changes(labels: DataFrame) -> DataFrame:
    """``(CustomerId, changed_at)``: when each customer's label first turned
    from 0 to 1; customers whose label never did are left out."""
    earlier = F.lag(LABEL).over(Window.partitionBy(KEY).orderBy("labelled_at"))
    turned = labels.withColumn("earlier", earlier).where((F.col(LABEL) == 1) & (F.col("earlier") == 0))
    return turned.groupBy(KEY).agg(F.min("labelled_at").alias("changed_at"))


def lead_times(changes: DataFrame, scores: DataFrame, cut_off: float = CUT_OFF) -> DataFrame:
    """``changes (CustomerId, changed_at)`` with ``warned_at``, the first month
    end until then at which the customer's probability rose above ``cut_off``,
    and the whole days between; NULL where it never did."""
    before = F.lag("risk_probability").over(Window.partitionBy(KEY).orderBy("as_of"))
    warnings = scores.withColumn("before", before).where((F.col("risk_probability") > cut_off) & (F.col("before") <= cut_off))
    first = changes.join(warnings, KEY).where("as_of <= changed_at").groupBy(KEY).agg(F.min("as_of").alias("warned_at"))
    return changes.join(first, KEY, "left").select(
        KEY, "changed_at", "warned_at", F.expr("timestampdiff(DAY, warned_at, changed_at)").alias("lead_days"))


def early_warning_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """How many days before a customer's label turned high-risk a model of that
    time would first have warned."""
    labels = checkpointed(read_table(spark, folder, "label_runs").where(F.col(LABEL).isin(0, 1)).distinct())
    return lead_times(first_changes(labels), monthly_scores(monthly_feature_history(spark, folder), labels))
