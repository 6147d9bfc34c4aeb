"""Jobs that help people judge the feed, the labels and the scores."""

from __future__ import annotations

from math import log

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from credrisk.operators import features as feat
from credrisk.operators import models
from credrisk.operators.cleaning import clean, stripped
from credrisk.operators.quantiles import counted, values_at
from credrisk.operators.preprocessing import value_of
from credrisk.operators.ranking import ranked
from credrisk.plans import scoring, training
from credrisk.plans.features import processed_table, transactions
from credrisk.schemas import FEATURES, KEY, LABEL
from credrisk.session import checkpointed, job_dir, kept


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The feed as one typed row per transaction, written as a table."""
    out = job_dir(spark, "clean_transactions", folder)
    clean(transactions(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def fraud_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Share of transactions flagged as fraud per product category and channel."""
    names = [F.lower(stripped(F.col(c))).alias(c) for c in ("ProductCategory", "ChannelId")]
    return (transactions(spark, folder).groupBy(*names)
            .agg(F.count("*").alias("transactions"), F.count_if(F.col("FraudResult") == 1).alias("fraud_transactions"))
            .withColumn("fraud_rate", F.col("fraud_transactions") / F.col("transactions")))


def label_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers' risk label differs between two labelling runs."""
    earlier, latest = F.col(f"{LABEL}_x"), F.col(f"{LABEL}_y")
    ever = lambda condition: F.coalesce(F.max(condition), F.lit(False))
    customers = training.labelled(spark, folder).groupBy(KEY).agg(
        ever(earlier.isNotNull() & latest.isNotNull()).alias("compared"), ever(earlier != latest).alias("changed"),
        ever((earlier == 0) & (latest == 1)).alias("up"), ever((earlier == 1) & (latest == 0)).alias("down"))
    return customers.agg(
        F.count_if("compared").alias("compared"), F.count_if("changed").alias("changed"),
        F.count_if("up").alias("became_high_risk"), F.count_if("down").alias("became_low_risk"),
        F.count_if(~F.col("compared")).alias("not_compared")).withColumn(
        "changed_share", F.try_divide("changed", "compared"))


def risk_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Observed high-risk share in each tenth of the test customers by score."""
    split = training.split_rows(training.labelled(spark, folder))
    model = models.fit_logistic(training.weighted_train(split), LABEL)
    scored = models.score(model, split.where("is_test"), [LABEL])
    placed = checkpointed(ranked(scored, F.desc("risk_probability"), "place"))
    band = F.ceil(10 * (F.col("place") + 1) / placed.count()).cast("int").alias("band")
    bands = placed.groupBy(band).agg(
        F.count("*").alias("rows"), F.min("risk_probability").alias("min_probability"),
        F.avg("risk_probability").alias("mean_probability"), F.count_if(F.col(LABEL) == 1).alias("high_risk"))
    # At most ten rows from here on.
    so_far, all_ = Window.orderBy("band"), Window.partitionBy()
    return bands.select("*", (F.col("high_risk") / F.col("rows")).alias("high_risk_share"),
                        F.try_divide(F.sum("high_risk").over(so_far), F.sum("high_risk").over(all_)).alias("captured_share"))


def risk_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """How far every feature pushed each customer's score up or down."""
    table, _ = processed_table(transactions(spark, folder))
    split = training.split_rows(training.labelled(spark, folder))
    terms = dict(models.logistic_terms(models.fit_logistic(training.weighted_train(split), LABEL)))
    parts = F.array_sort(F.array(*[F.struct(
        (-F.col(name) * terms[name]).alias("less"), F.lit(i).alias("turn"), F.lit(name).alias("feature"))
        for i, name in enumerate(FEATURES)]))
    return table.select(KEY, F.posexplode(parts).alias("place", "part")).select(
        KEY, "part.feature", (-F.col("part.less")).alias("contribution"), (F.col("place") + 1).alias("reason_rank"))


def stability_index(expected: list[int], actual: list[int], least: float = 0.0001) -> float | None:
    """Population stability index of two histograms over the same bins."""
    if not sum(expected) or not sum(actual):
        return None
    shares = [[count / sum(side) or least for count in side] for side in (expected, actual)]
    return sum((a - e) * log(a / e) for e, a in zip(*shares))


def tenths(values: DataFrame, held: dict[str, int]) -> dict[str, list[float]]:
    """Per feature, the rising values that each have another tenth of its
    ``held`` values at or below them."""
    ranks = {(c, -(-held[c] * k // 10) - 1) for c in FEATURES if held[c] for k in range(1, 10)}
    found = values_at(values, held, sorted(ranks))
    return {c: sorted({value for (name, _), value in found.items() if name == c}) for c in FEATURES}


def request_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Whether scoring requests still resemble the customers behind the model."""
    customers = checkpointed(feat.customer_features(transactions(spark, folder)))
    # Counted twice: the values, then those between the customers' edges.
    asked = kept(scoring.validate_requests(spark, folder).where("accepted").select(*FEATURES))
    expected, held = counted(customers, {c: value_of(customers, c) for c in FEATURES})
    actual, sent = counted(asked, {c: value_of(asked, c) for c in FEATURES})
    edges = tenths(expected, held)

    def histogram(values: DataFrame) -> dict[str, list[int]]:
        bins = lambda c: F.array(*[F.count_if((F.col(c) > low) & (F.col(c) <= high)) for low, high in zip(
            [float("-inf"), *edges[c]], [*edges[c], float("inf")])])
        return values.agg(*[bins(c).alias(c) for c in FEATURES]).first().asDict()

    before, now = histogram(expected), histogram(actual)
    asked.unpersist()
    return spark.createDataFrame([(c, held[c], sent[c], stability_index(before[c], now[c])) for c in FEATURES],
                                 "feature string, expected_rows bigint, actual_rows bigint, psi double")


def calibrated_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The test customers' risk as a probability that matches the observed
    risk of the training customers with such scores."""
    split = training.split_rows(training.labelled(spark, folder))
    train = training.weighted_train(split)
    model = models.fit_logistic(train, LABEL)
    seen = models.score(model, train, [LABEL]).select(F.col(LABEL).cast("double").alias("label"), "risk_probability")
    calibration = IsotonicRegression(featuresCol="risk_probability", labelCol="label").fit(seen)
    return calibration.setPredictionCol("calibrated_probability").transform(
        models.score(model, split.where("is_test"), [KEY])).select(KEY, "risk_probability", "calibrated_probability")


def weight_of_evidence(spark: SparkSession, folder: str, least: float = 0.0001) -> DataFrame:
    """How strongly each tenth of every feature speaks for high risk.

    Missing values form bin 0.  A share of 0 counts as ``least``.
    """
    rows = training.labelled(spark, folder).withColumn("label", F.col(f"{LABEL}_x")).where("label in (0, 1)")
    values, held = counted(rows, {c: value_of(rows, c) for c in FEATURES})
    edges = tenths(values, held)
    binned = [F.struct(F.lit(c).alias("feature"), value_of(rows, c).alias("value"),
                       F.when(value_of(rows, c).isNull(), 0).otherwise(1 + sum(
                           ((value_of(rows, c) > edge).cast("int") for edge in edges[c]), F.lit(0))).alias("bin")) for c in FEATURES]
    bins = rows.select("label", F.inline(F.array(*binned))).groupBy("feature", "bin").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value"), F.count("*").alias("rows"),
        F.sum("label").alias("high_risk"))
    # At most eleven bins of eight features from here on.
    feature = Window.partitionBy("feature")
    part = lambda count: F.when(count == 0, least).otherwise(count / F.sum(count).over(feature))
    bad, good = part(F.col("high_risk")), part(F.col("rows") - F.col("high_risk"))
    both = (F.sum("high_risk").over(feature) > 0) & (F.sum(F.col("rows") - F.col("high_risk")).over(feature) > 0)
    return (bins.withColumns({"woe": F.when(both, F.log(bad / good)), "_apart": bad - good})
            .withColumn("information_value", F.sum(F.col("_apart") * F.col("woe")).over(feature)).drop("_apart"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used as independent checks.

FRAUD_RATE_BY_SEGMENT_SQL = r"""
SELECT lower(regexp_replace(ProductCategory, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS ProductCategory,
       lower(regexp_replace(ChannelId, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS ChannelId,
       count(*)::BIGINT AS transactions, (count(*) FILTER (WHERE FraudResult = 1))::BIGINT AS fraud_transactions,
       (count(*) FILTER (WHERE FraudResult = 1)) / count(*)::DOUBLE AS fraud_rate
FROM transactions GROUP BY ALL
"""

LABEL_DRIFT_SQL = """
WITH c AS (
  SELECT CustomerId, coalesce(bool_or(is_high_risk_x IS NOT NULL AND is_high_risk_y IS NOT NULL), false) AS compared,
         coalesce(bool_or(is_high_risk_x < is_high_risk_y), false) AS up,
         coalesce(bool_or(is_high_risk_x > is_high_risk_y), false) AS down
  FROM labelled_customers GROUP BY CustomerId)
SELECT (count(*) FILTER (WHERE compared))::BIGINT AS compared, (count(*) FILTER (WHERE up OR down))::BIGINT AS changed,
       (count(*) FILTER (WHERE up))::BIGINT AS became_high_risk, (count(*) FILTER (WHERE down))::BIGINT AS became_low_risk,
       (count(*) FILTER (WHERE NOT compared))::BIGINT AS not_compared,
       (count(*) FILTER (WHERE up OR down)) / nullif(count(*) FILTER (WHERE compared), 0)::DOUBLE AS changed_share
FROM c
"""

WEIGHT_OF_EVIDENCE_SQL = f"""
WITH v AS (
  SELECT is_high_risk_x AS label, feature, CASE WHEN NOT isnan(value) THEN value END AS value
  FROM (SELECT is_high_risk_x, {", ".join(f"coalesce({c}, 'nan'::DOUBLE) AS {c}" for c in FEATURES)} FROM labelled_customers
        WHERE is_high_risk_x IN (0, 1))
  UNPIVOT (value FOR feature IN ({", ".join(FEATURES)}))
), r AS (
  SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS place, count(*) OVER (PARTITION BY feature) AS n
  FROM v WHERE value IS NOT NULL
), e AS (
  SELECT DISTINCT feature, value AS edge FROM r, range(1, 10) AS t(k) WHERE place = (n * k + 9) // 10
), b AS (
  SELECT v.feature, CASE WHEN v.value IS NULL THEN 0 ELSE 1 + (SELECT count(*) FROM e WHERE e.feature = v.feature AND e.edge < v.value) END AS bin,
         v.value, v.label FROM v
), g AS (
  SELECT feature, bin::INTEGER AS bin, min(value) AS min_value, max(value) AS max_value, count(*)::BIGINT AS rows, sum(label)::BIGINT AS high_risk
  FROM b GROUP BY ALL
), s AS (
  SELECT *, CASE WHEN high_risk = 0 THEN 0.0001 ELSE high_risk / sum(high_risk) OVER f END::DOUBLE AS bad,
         CASE WHEN rows = high_risk THEN 0.0001 ELSE (rows - high_risk) / sum(rows - high_risk) OVER f END::DOUBLE AS good
  FROM g WINDOW f AS (PARTITION BY feature)
)
SELECT feature, bin, min_value, max_value, rows, high_risk, ln(bad / good) AS woe,
       sum((bad - good) * ln(bad / good)) OVER (PARTITION BY feature) AS information_value
FROM s
"""
