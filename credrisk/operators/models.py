"""Class-balanced logistic regression on MLlib, and random forests.

Both models read a per-row ``weight`` column holding the balanced class weight,
so that each class carries the same total weight.  Fitting runs as distributed
jobs; only coefficients and the first nodes of large trees reach the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F
from pyspark.util import inheritable_thread_target

from credrisk.operators import forest
from credrisk.operators.partitioning import sized
from credrisk.schemas import FEATURES
from credrisk.session import checkpointed

# The forest's tuning grid: trees x depth (None = unlimited) x minimum rows to split.
GRID_TREES = [100, 200]
GRID_DEPTHS = [None, 10, 20]
GRID_MIN_SPLIT = [2, 5]


def assembler(features: list[str] = FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error")


def logistic_estimator(weight_sum: float, label: str) -> LogisticRegression:
    """L2 penalty 0.5 * |b|^2 (C = 1) on the weighted log-loss sum.

    MLlib minimises (1 / sum w) * sum w_i * loss_i + regParam / 2 * |b|^2,
    so regParam = 1 / sum w gives the same optimum.  Features are not
    rescaled inside the penalty, and the intercept is not penalised.
    """
    return LogisticRegression(
        featuresCol="features", labelCol=label, weightCol="weight",
        regParam=1.0 / weight_sum, elasticNetParam=0.0, standardization=False,
        fitIntercept=True, maxIter=1000, tol=1e-10,
    )


def fit_logistic(train: DataFrame, label: str, features: list[str] = FEATURES) -> PipelineModel:
    """Fit on rows holding ``features``, ``label`` and ``weight``."""
    weight_sum = train.agg(F.sum("weight")).first()[0]
    return Pipeline(stages=[assembler(features), logistic_estimator(weight_sum, label)]).fit(train)


def fit_forest(train: DataFrame, label: str, n_estimators: int = 100, max_depth: int | None = None,
               min_samples_split: int = 2, seed: int = 42, features: list[str] = FEATURES) -> forest.Forest:
    """Fit on rows holding ``features``, ``label`` and ``weight``; each split
    chooses among two randomly drawn features."""
    return forest.fit(train, features, label, forest.Limits(n_estimators, max_depth, min_samples_split), seed)[0]


def score(model: PipelineModel | forest.Forest, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus risk_probability (class 1) and prediction
    (1 when the probability exceeds 0.5)."""
    if isinstance(model, forest.Forest):
        out, prob = model.score(df), F.col("risk_probability")
    else:
        out, prob = model.transform(df), vector_to_array(F.col("probability"))[1]
    return out.select(*keep, prob.alias("risk_probability")).withColumn(
        "prediction", (F.col("risk_probability") > 0.5).cast("int"))


def logistic_terms(model: PipelineModel, features: list[str] = FEATURES) -> list[tuple[str, float]]:
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept))] + [
        (f, float(c)) for f, c in zip(features, lr.coefficients.toArray())]


def exact_auc(scored: DataFrame, label: str, score: str) -> float:
    """ROC AUC of rows of both classes, tied scores earning half credit."""
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, numBins=0).evaluate(scored)


@dataclass
class GridPoint:
    n_estimators: int
    max_depth: int | None
    min_samples_split: int
    mean_auc: float
    is_best: bool = False


def grid_search(train_folds: DataFrame, label: str, folds: int = 3, seed: int = 42,
                trees=GRID_TREES, depths=GRID_DEPTHS, min_splits=GRID_MIN_SPLIT,
                parallelism: int = 4, features: list[str] = FEATURES) -> list[GridPoint]:
    """Mean held-out ROC AUC per grid point over the given ``fold`` column.

    Every point is trained on the rows outside each fold and scored on those
    inside.  Its forest is part of the largest one, which is grown once per fold:
    the first of its trees, each ending where the point's limits are reached.  The
    best point has the highest mean AUC, ties going to the earliest point in order
    of depth (unlimited, 10, 20), then minimum split, then trees.
    """
    points = [(t, d, s) for d in depths for s in min_splits for t in trees]
    deepest = None if None in depths else max(depths)
    grown, rows, packed = forest.fit(train_folds, features, label, forest.Limits(max(trees), deepest, min(min_splits)), seed, folds)
    found = grown.probabilities(packed, [forest.Limits(*point) for point in points])
    scored = checkpointed(sized(checkpointed(rows.select("_row", label, "fold").join(found, "_row").select(
        label, "fold", *[F.col("probabilities")[i].alias(f"point_{i}") for i in range(len(points))]))))

    def held_out_auc(task: tuple[int, int]) -> float:
        fold, point = task
        return exact_auc(scored.where(F.col("fold") == fold), label, f"point_{point}")

    tasks = [(fold, point) for point in range(len(points)) for fold in range(folds)]
    with ThreadPoolExecutor(parallelism) as pool:
        aucs = dict(zip(tasks, pool.map(inheritable_thread_target(train_folds.sparkSession)(held_out_auc), tasks)))
    result = [GridPoint(*point, sum(aucs[fold, i] for fold in range(folds)) / folds) for i, point in enumerate(points)]
    max(result, key=lambda point: point.mean_auc).is_best = True
    return result
