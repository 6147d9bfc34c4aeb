"""Training jobs over the labelled handoff: repair, split, fit, tune,
evaluate and save."""

from __future__ import annotations

import hashlib
import logging
import os

from pyspark.ml import PipelineModel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from credrisk.operators import metrics, models, sampling, schema_ops
from credrisk.operators.forest import Forest
from credrisk.operators.partitioning import sized
from credrisk.schemas import FEATURES, KEY, LABEL
from credrisk.session import checkpointed, kept, read_table, run_dir, shared_dir

log = logging.getLogger(__name__)

MODEL_NAMES = ["logistic_regression", "random_forest"]


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labelled_customers")


def resolve_label_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """The handoff with its doubled label repaired (the _x value kept)."""
    return schema_ops.resolve_label_suffix(labelled(spark, folder))


def select_training_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Key, eight features and label of the repaired handoff."""
    return schema_ops.select_training_columns(resolve_label_suffix(spark, folder))


def repaired(df: DataFrame) -> DataFrame:
    """The handoff with repeated columns and the doubled label repaired, and
    the key, features and label required."""
    return schema_ops.select_training_columns(
        schema_ops.resolve_label_suffix(schema_ops.drop_duplicate_columns(df)))


def set_aside(df: DataFrame) -> int:
    """Rows without a label or with a missing (NULL or NaN) feature."""
    return schema_ops.complete_rows(repaired(df))[1].count()


def training_rows(df: DataFrame) -> DataFrame:
    """Usable rows of the repaired handoff (see ``set_aside`` for the rest)."""
    return schema_ops.complete_rows(repaired(df))[0]


def split_rows(df: DataFrame, seed: int = 42) -> DataFrame:
    """Usable rows with ``is_test`` and ``_train_rank``, checkpointed so that
    every consumer sees the same split and the ranking is not recomputed."""
    return checkpointed(sampling.stratified_split(checkpointed(training_rows(df)), KEY, LABEL, 0.2, seed))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 80/20 split keeping each class's share."""
    return split_rows(labelled(spark, folder)).select(KEY, LABEL, "is_test")


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and balanced weight per class of the training rows."""
    split = split_rows(labelled(spark, folder))
    return sampling.balanced_weights(split.where(~F.col("is_test")), LABEL)


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Three class-balanced folds of the training rows."""
    return sampling.stratified_folds(split_rows(labelled(spark, folder))).select(KEY, LABEL, "fold")


def weighted_train(split: DataFrame) -> DataFrame:
    """Training rows with their balanced class weight, in partitions sized
    for the iterative fits and worked out once."""
    return checkpointed(sized(sampling.with_weights(split.where(~F.col("is_test")), LABEL)))


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the class-balanced, L2-penalized logistic model."""
    split = split_rows(labelled(spark, folder))
    model = models.fit_logistic(weighted_train(split), LABEL)
    return spark.createDataFrame(models.logistic_terms(model), "term string, coefficient double")


def predict(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic probability and class for each held-out row."""
    split = split_rows(labelled(spark, folder))
    model = models.fit_logistic(weighted_train(split), LABEL)
    return models.score(model, split.where(F.col("is_test")), [KEY])


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Forest probability and class for each held-out row (100 trees,
    unlimited depth, seed 42)."""
    split = split_rows(labelled(spark, folder))
    model = models.fit_forest(weighted_train(split), LABEL, 100, None, 2)
    return models.score(model, split.where(F.col("is_test")), [KEY])


def _grid(split: DataFrame) -> list[models.GridPoint]:
    return models.grid_search(sampling.with_weights(sampling.stratified_folds(split), LABEL), LABEL)


def grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Mean 3-fold AUC of every forest grid point and the best one."""
    points = _grid(split_rows(labelled(spark, folder)))
    return spark.createDataFrame(
        [(p.n_estimators, p.max_depth, p.min_samples_split, p.mean_auc, p.is_best) for p in points],
        "n_estimators int, max_depth int, min_samples_split int, mean_auc double, is_best boolean")


def evaluate(model: PipelineModel | Forest, test: DataFrame) -> dict:
    scored = kept(models.score(model, test, [LABEL]))
    cls = metrics.classification_metrics(scored, LABEL, "prediction").first()
    auc = metrics.roc_auc(scored, LABEL, "risk_probability").first()
    scored.unpersist()
    return {"test_rows": int(cls["rows"]), "accuracy": cls["accuracy"], "precision": cls["precision"],
            "recall": cls["recall"], "f1": cls["f1"], "roc_auc": auc["roc_auc"]}


METRICS_SCHEMA = ("model string, accuracy double, precision double, recall double, f1 double, "
                  "roc_auc double, train_rows bigint, test_rows bigint, n_estimators int, "
                  "max_depth int, min_samples_split int")


def model_store(spark: SparkSession, folder: str) -> str:
    """Where the models trained on ``folder`` are kept, inside the shared folder."""
    tag = hashlib.sha1(folder.encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "models", tag)


def train_models(df: DataFrame, store: str) -> DataFrame:
    """Split, fit the logistic model and the tuned forest, evaluate both on
    the test rows, save both models and the metrics table under ``store``."""
    spark = df.sparkSession
    split = split_rows(df)
    train = weighted_train(split)
    test = split.where(F.col("is_test"))
    train_rows = train.count()

    logistic = models.fit_logistic(train, LABEL)
    points = _grid(split)
    best = next(p for p in points if p.is_best)
    forest = models.fit_forest(train, LABEL, best.n_estimators, best.max_depth, best.min_samples_split)

    rows = []
    for name, model, params in [("logistic_regression", logistic, (None, None, None)),
                                ("random_forest", forest,
                                 (best.n_estimators, best.max_depth, best.min_samples_split))]:
        if isinstance(model, Forest):
            model.save(os.path.join(store, name))
        else:
            model.write().overwrite().save(os.path.join(store, name))
        m = evaluate(model, test)
        rows.append((name, m["accuracy"], m["precision"], m["recall"], m["f1"], m["roc_auc"],
                     train_rows, m["test_rows"], *params))
    table = spark.createDataFrame(rows, METRICS_SCHEMA)
    table.write.mode("overwrite").parquet(os.path.join(store, "metrics"))
    aside = set_aside(df)
    log.info("rows set aside for a missing label or feature: %d", aside)
    spark.createDataFrame([(aside,)], "rows_set_aside bigint").write.mode("overwrite").parquet(
        os.path.join(store, "set_aside"))
    spark.createDataFrame(
        [(p.n_estimators, p.max_depth, p.min_samples_split, p.mean_auc, p.is_best) for p in points],
        "n_estimators int, max_depth int, min_samples_split int, mean_auc double, is_best boolean",
    ).write.mode("overwrite").parquet(os.path.join(store, "grid"))
    return spark.read.parquet(os.path.join(store, "metrics"))


def load_model(spark: SparkSession, store: str, name: str) -> PipelineModel | Forest:
    """One of the ``MODEL_NAMES`` that ``train_models`` saved below ``store``."""
    path = os.path.join(store, name)
    return Forest.load(spark, path) if name == "random_forest" else PipelineModel.load(path)


def _saved(spark: SparkSession, store: str) -> bool:
    try:
        spark.read.parquet(os.path.join(store, "metrics")).schema
        return True
    except AnalysisException:
        return False


def train_and_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, tune, save and evaluate both models; one metrics row per model."""
    return train_models(labelled(spark, folder), model_store(spark, folder))


def evaluate_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the saved models and evaluate them on the held-out rows."""
    store = model_store(spark, folder)
    if not _saved(spark, store):
        train_models(labelled(spark, folder), store)
    split = split_rows(labelled(spark, folder))
    test = split.where(F.col("is_test"))
    rows = []
    for name in MODEL_NAMES:
        model = load_model(spark, store, name)
        m = evaluate(model, test)
        rows.append((name, m["test_rows"], m["accuracy"], m["precision"], m["recall"], m["f1"], m["roc_auc"]))
    return spark.createDataFrame(
        rows, "model string, test_rows bigint, accuracy double, precision double, recall double, "
              "f1 double, roc_auc double")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used as independent checks.

_FEATURE_LIST = ", ".join(FEATURES)

RESOLVE_LABEL_SUFFIX_SQL = f"""
SELECT CustomerId, {_FEATURE_LIST}, is_high_risk_x AS is_high_risk FROM labelled_customers
"""

SELECT_TRAINING_COLUMNS_SQL = RESOLVE_LABEL_SUFFIX_SQL

_RANKED = f"""
WITH u AS (
  SELECT CustomerId, is_high_risk_x AS is_high_risk FROM labelled_customers
  WHERE is_high_risk_x IS NOT NULL
    {"".join(f" AND {c} IS NOT NULL AND NOT isnan({c})" for c in FEATURES)}),
c AS (SELECT is_high_risk, count(*) AS nc FROM u GROUP BY is_high_risk),
tot AS (SELECT sum(nc) AS n, (sum(nc) + 4) // 5 AS t FROM c),
q0 AS (SELECT is_high_risk, (t * nc) // n AS base, (t * nc) % n AS rem FROM c, tot),
lft AS (SELECT any_value(t) - sum(base) AS extra FROM q0, tot),
q AS (SELECT is_high_risk,
             base + CASE WHEN row_number() OVER (ORDER BY rem DESC, is_high_risk) <= extra THEN 1 ELSE 0 END AS quota
      FROM q0, lft),
r AS (SELECT u.CustomerId, u.is_high_risk, q.quota,
             row_number() OVER (PARTITION BY u.is_high_risk ORDER BY md5('42:' || u.CustomerId::VARCHAR), u.CustomerId) AS rn
      FROM u JOIN q USING (is_high_risk))
"""

STRATIFIED_SPLIT_SQL = _RANKED + """
SELECT CustomerId, is_high_risk, rn <= quota AS is_test FROM r
"""

STRATIFIED_FOLDS_SQL = _RANKED + """
SELECT CustomerId, is_high_risk, ((rn - quota - 1) % 3)::INTEGER AS fold FROM r WHERE rn > quota
"""

BALANCED_CLASS_WEIGHTS_SQL = _RANKED + """,
tr AS (SELECT is_high_risk, count(*) AS rows FROM r WHERE rn > quota GROUP BY is_high_risk)
SELECT is_high_risk, rows::BIGINT AS rows,
       (SELECT sum(rows) FROM tr) / ((SELECT count(*) FROM tr) * rows)::DOUBLE AS weight
FROM tr
"""
