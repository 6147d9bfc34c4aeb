"""K-means on standardized RFM, risk-cluster rules and proxy risk labels.

K-means runs on MLlib (k-means|| start, Lloyd iterations as distributed jobs).
Afterwards a short check-and-repair pass, also distributed, makes sure every
customer sits in the cluster whose member mean is nearest: only the k cluster
means (k x 3 numbers) travel to the driver per pass.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window, functions as F

from credrisk.operators.partitioning import sized
from credrisk.operators.preprocessing import fit_moments
from credrisk.session import checkpointed

RFM = ["Recency", "Frequency", "Monetary"]
_Z = [f"_z_{c}" for c in RFM]


def _sq_dist(center: list[float]) -> Column:
    return sum(((F.col(z) - F.lit(c)) ** 2 for z, c in zip(_Z, center)), F.lit(0.0))


def _nearest(centers: list[list[float]], current: Column | None = None) -> Column:
    """Index of the nearest centre; a row keeps ``current`` when that centre
    is as near as the best one (so repairs never oscillate on ties)."""
    dists = [_sq_dist(c) for c in centers]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    pick = None
    for j, d in reversed(list(enumerate(dists))):
        pick = F.when(d <= best, F.lit(j)) if pick is None else F.when(d <= best, F.lit(j)).otherwise(pick)
    if current is None:
        return pick
    own = F.element_at(F.array(*dists), current + 1)
    return F.when(own <= best, current).otherwise(pick)


def _cluster_means(assigned: DataFrame, k: int) -> list[list[float]] | None:
    rows = assigned.groupBy("cluster").agg(*[F.avg(z).alias(z) for z in _Z]).collect()
    found = {r["cluster"]: [r[z] for z in _Z] for r in rows}
    if len(found) < k:
        return None
    return [found[j] for j in range(k)]


def rfm_kmeans(rfm: DataFrame, key: str = "CustomerId", k: int = 3, seed: int = 42,
               max_iter: int = 300, repair_passes: int = 1000) -> DataFrame:
    """CustomerId, Recency, Frequency, Monetary and ``cluster`` in 0..k-1 for
    customers with a non-null Recency.

    The three columns are standardized with the population deviation (divisor
    1 when constant).  Every customer ends in the cluster with the nearest
    mean; not getting there within ``repair_passes`` is an error, and so are
    fewer than k customers.  With fewer than k distinct points, single
    customers of shared points form the clusters that are left.
    """
    data = rfm.where(F.col("Recency").isNotNull()).select(key, *RFM)
    sc = fit_moments(data, RFM)
    scaled = data.select(key, *RFM, *[sc.z_expr(c).alias(z) for c, z in zip(RFM, _Z)])
    scaled = checkpointed(sized(scaled))
    if sc.count < k:
        raise ValueError(f"k-means needs at least {k} customers, found {sc.count}")
    points = [list(r) for r in scaled.select(*_Z).distinct().limit(k).collect()]
    if len(points) < k:
        return _few_points(scaled, points, key, k)
    vectors = VectorAssembler(inputCols=_Z, outputCol="_v").transform(scaled)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-6, featuresCol="_v",
                   predictionCol="cluster", initMode="k-means||").fit(vectors)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = scaled.withColumn("cluster", _nearest(centers))
    for _ in range(repair_passes):
        means = _cluster_means(assigned, k)
        if means is None:
            raise RuntimeError("k-means left a cluster empty")
        moved = _nearest(means, F.col("cluster"))
        if assigned.where(moved != F.col("cluster")).limit(1).count() == 0:
            break
        # Recompute from the stored input so the lineage stays one step long.
        assigned = scaled.withColumn("cluster", _nearest(means))
    else:
        raise RuntimeError(f"k-means did not settle within {repair_passes} passes")
    return assigned.select(key, *RFM, F.col("cluster").cast("int").alias("cluster"))


def _few_points(scaled: DataFrame, points: list[list[float]], key: str, k: int) -> DataFrame:
    """k clusters over fewer than k distinct points, by point; the first
    customers that are not the last of their point get clusters of their own."""
    assigned = scaled.withColumn("cluster", _nearest(points))
    last = {r[0] for r in assigned.groupBy("cluster").agg(F.max(key)).select(f"max({key})").collect()}
    alone = [r[0] for r in assigned.where(~F.col(key).isin(*last)).orderBy(key).limit(k - len(points)).select(key).collect()]
    cluster = F.col("cluster")
    for number, customer in enumerate(alone, len(points)):
        cluster = F.when(F.col(key) == customer, number).otherwise(cluster)
    return assigned.select(key, *RFM, cluster.cast("int").alias("cluster"))


def cluster_profile(clustered: DataFrame) -> DataFrame:
    """One row per cluster: customers and mean unscaled R, F and M."""
    return clustered.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("Recency").cast("double").alias("mean_recency"),
        F.avg("Frequency").cast("double").alias("mean_frequency"),
        F.avg("Monetary").cast("double").alias("mean_monetary"),
    )


def risk_cluster_lowest(profile: DataFrame) -> DataFrame:
    """The cluster with the lowest mean frequency, then lowest mean monetary
    value, then lowest number (a profile has one row per cluster)."""
    return (profile.orderBy("mean_frequency", "mean_monetary", "cluster").limit(1)
            .select("cluster", "mean_frequency", "mean_monetary"))


def risk_cluster_argmin(profile: DataFrame) -> DataFrame:
    """The smaller number of the lowest-frequency and the lowest-monetary
    clusters, each taking the smallest number on ties."""
    picked = profile.agg(
        F.min_by("cluster", F.struct("mean_frequency", "cluster")).alias("frequency_cluster"),
        F.min_by("cluster", F.struct("mean_monetary", "cluster")).alias("monetary_cluster"),
    )
    return picked.select(F.least("frequency_cluster", "monetary_cluster").alias("cluster"),
                         "frequency_cluster", "monetary_cluster")


def risk_rule_agreement(profile: DataFrame) -> DataFrame:
    low = risk_cluster_lowest(profile).first()["cluster"]
    arg = risk_cluster_argmin(profile).first()["cluster"]
    return profile.sparkSession.createDataFrame(
        [(low, arg, low == arg)], "lowest_rule int, argmin_rule int, agree boolean")


def risk_flag(clustered: DataFrame, risk: DataFrame, key: str = "CustomerId") -> DataFrame:
    """CustomerId, cluster and is_high_risk (1 in the chosen cluster).  The
    choice (one row) is fetched and applied as a literal, a narrow map."""
    chosen = risk.first()["cluster"]
    return clustered.select(
        key, "cluster", (F.col("cluster") == F.lit(chosen)).cast("int").alias("is_high_risk"))


def cluster_report(clustered: DataFrame) -> DataFrame:
    """Clusters renumbered 0.. by mean frequency, then mean monetary value;
    cluster 0 is the lowest-frequency rule's pick."""
    profile = cluster_profile(clustered)
    # A profile holds k rows, so an unpartitioned window over it is bounded.
    order = Window.orderBy("mean_frequency", "mean_monetary", "cluster")
    return profile.select(
        (F.row_number().over(order) - 1).cast("int").alias("cluster"),
        "customers", "mean_recency", "mean_frequency", "mean_monetary",
    ).withColumn("is_risk", F.col("cluster") == 0).orderBy("cluster")


def risk_labels(rfm: DataFrame, rule: str = "lowest", key: str = "CustomerId",
                k: int = 3, seed: int = 42) -> DataFrame:
    """CustomerId and is_high_risk per clustered customer.  ``rule`` picks the
    risk cluster: "lowest" (frequency, then monetary) or "argmin" (smaller of
    the lowest-frequency and lowest-monetary clusters)."""
    clustered = checkpointed(rfm_kmeans(rfm, key, k, seed))
    profile = cluster_profile(clustered)
    pick = risk_cluster_lowest(profile) if rule == "lowest" else risk_cluster_argmin(profile)
    return risk_flag(clustered, pick, key).select(key, "is_high_risk")


def join_labels(features: DataFrame, labels: DataFrame, key: str = "CustomerId") -> DataFrame:
    """Left equi-join: every feature row once, with its label or NULL.  Both
    sides grow with the customers, so the join is left to the planner
    (sort-merge or, under adaptive execution, broadcast when small)."""
    joined = features.join(labels.select(key, "is_high_risk"), key, "left")
    return joined.select(*features.columns, "is_high_risk")
