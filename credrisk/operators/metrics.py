"""Classification metrics and ROC AUC, as distributed aggregates.

Exact AUC needs, for every positive, the number of negatives with a lower
score.  Scores are first reduced to one row per distinct score, then split
into at most ``buckets`` score ranges by approximate quantiles; offsets across
ranges come from a bounded table and the running count inside a range is a
window over that range only.  No task ever sees all scores.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, functions as F

BUCKETS = 1024


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def classification_metrics(scored: DataFrame, label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """One row: rows, accuracy, precision, recall and F1 of class 1; a zero
    denominator gives 0."""
    y, p = F.col(label), F.col(prediction)
    counts = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y == p).alias("_hit"),
        F.count_if((y == 1) & (p == 1)).alias("_tp"),
        F.count_if((y == 0) & (p == 1)).alias("_fp"),
        F.count_if((y == 1) & (p == 0)).alias("_fn"),
    )
    precision = _ratio(F.col("_tp"), F.col("_tp") + F.col("_fp"))
    recall = _ratio(F.col("_tp"), F.col("_tp") + F.col("_fn"))
    return (counts.select(
        "rows",
        _ratio(F.col("_hit"), F.col("rows")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"))
        .withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall"))))


def _score_ranges(scored: DataFrame, score: str, label: str, buckets: int) -> list[float]:
    """Scores that cut the positives and the negatives each into ``buckets``
    nearly equal parts; scores with many rows are among them."""
    shares = [i / buckets for i in range(1, buckets)]
    cuts = scored.agg(*[F.percentile_approx(F.when(F.col(label) == side, F.col(score)), shares, 10 * buckets).alias(str(side))
                        for side in (0, 1)]).first()
    return sorted({float(cut) for side in cuts for cut in side or ()} | {0.0})


def _range_of(per_score: DataFrame, score: str, cuts: list[float]) -> DataFrame:
    """``per_score`` plus ``_b``: even for a score that is a cut, odd for the
    scores between two cuts."""
    splits = [float("-inf"), *cuts, float("inf")]
    found = Bucketizer(splits=splits, inputCol=score, outputCol="_b", handleInvalid="keep").transform(per_score)
    lowest = F.expr(f"array({', '.join(f'CAST({str(split)!r} AS DOUBLE)' for split in splits[:-1])})")
    is_cut = F.get(lowest, F.col("_b").cast("int")) == F.col(score)
    return found.withColumn("_b", 2 * F.col("_b") + F.when(is_cut, 0).otherwise(1))


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score",
            buckets: int = BUCKETS, exact: bool = True) -> DataFrame:
    """One row: positives, negatives and the ROC AUC of ``score`` against
    ``label`` (1 positive, 0 negative), tied scores earning half credit; NULL
    without both classes.  ``exact=False`` treats the scores between two cuts as
    one tie; each such range holds about 1 / ``buckets`` of the rows of either
    class, and the error is at most half that share."""
    rows = scored.where(F.col(label).isNotNull() & F.col(score).isNotNull()).select(
        F.col(label), F.col(score).cast("double").alias("_s"))
    per_score = (rows.groupBy("_s")
                 .agg(F.count_if(F.col(label) == 1).alias("_pos"),
                      F.count_if(F.col(label) == 0).alias("_neg")))
    per_score = _range_of(per_score, "_s", _score_ranges(rows, "_s", label, buckets))
    ranges = per_score.groupBy("_b").agg(F.sum("_pos").alias("_bp"), F.sum("_neg").alias("_bn"))
    # At most ``buckets`` rows: a bounded table, safe to broadcast.
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_neg_before", F.coalesce(F.sum("_bn").over(before), F.lit(0)))
    if exact:
        inside = Window.partitionBy("_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
        credit = (per_score.withColumn("_in", F.coalesce(F.sum("_neg").over(inside), F.lit(0)))
                  .join(F.broadcast(ranges.select("_b", "_neg_before")), "_b")
                  .select((F.col("_pos") * (F.col("_neg_before") + F.col("_in") + 0.5 * F.col("_neg")))
                          .alias("_c"), "_pos", "_neg"))
    else:
        credit = ranges.select((F.col("_bp") * (F.col("_neg_before") + 0.5 * F.col("_bn"))).alias("_c"),
                               F.col("_bp").alias("_pos"), F.col("_bn").alias("_neg"))
    totals = credit.agg(F.sum("_c").alias("_c"),
                        F.coalesce(F.sum("_pos"), F.lit(0)).cast("bigint").alias("positives"),
                        F.coalesce(F.sum("_neg"), F.lit(0)).cast("bigint").alias("negatives"))
    return totals.select(
        "positives", "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_c") / (F.col("positives").cast("double") * F.col("negatives"))).alias("roc_auc"))


# DuckDB oracle of the exact AUC over a view ``scored(label, score)``.
EXACT_AUC_SQL = """
WITH g AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos,
                  count(*) FILTER (WHERE label = 0) AS neg
           FROM scored WHERE label IS NOT NULL GROUP BY score),
c AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + 0.5 * neg)) / (sum(pos)::DOUBLE * sum(neg)) END AS roc_auc
FROM c
"""
