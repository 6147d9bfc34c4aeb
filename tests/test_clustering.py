import numpy as np
import pytest
from pyspark.sql import functions as F

from credrisk.operators import clustering
from credrisk.plans import labelling

PROFILE = "cluster INT, customers BIGINT, mean_recency DOUBLE, mean_frequency DOUBLE, mean_monetary DOUBLE"


@pytest.fixture
def fixture_f(spark):
    return spark.createDataFrame([(0, 1, 5.0, 50.0, -900.0), (1, 1, 5.0, 2.0, 100.0),
                                  (2, 1, 5.0, 10.0, 500.0)], PROFILE)


def test_two_risk_rules(fixture_f):
    assert clustering.risk_cluster_lowest(fixture_f).first()["cluster"] == 1
    r = clustering.risk_cluster_argmin(fixture_f).first()
    assert (r["cluster"], r["frequency_cluster"], r["monetary_cluster"]) == (0, 1, 0)
    a = clustering.risk_rule_agreement(fixture_f).first()
    assert (a["lowest_rule"], a["argmin_rule"], a["agree"]) == (1, 0, False)


def test_kmeans_laws(spark, sf_dir):
    rfm = labelling._rfm(spark, sf_dir)
    clustered = clustering.rfm_kmeans(rfm).toPandas()
    assert len(clustered) == rfm.where("Recency is not null").count()
    assert sorted(clustered["cluster"].unique()) == [0, 1, 2]
    x = clustered[["Recency", "Frequency", "Monetary"]].to_numpy(dtype=float)
    sd = x.std(axis=0)
    sd[(x.max(axis=0) == x.min(axis=0))] = 1.0
    z = (x - x.mean(axis=0)) / sd
    means = np.stack([z[clustered["cluster"] == j].mean(axis=0) for j in range(3)])
    d = ((z[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(z)), clustered["cluster"].to_numpy()]
    assert (own <= d.min(axis=1) + 1e-9).all()


def test_labels_are_one_whole_low_frequency_cluster(spark, sf_dir):
    rfm = labelling._rfm(spark, sf_dir)
    clustered = clustering.rfm_kmeans(rfm).persist()
    profile = clustering.cluster_profile(clustered)
    pick = clustering.risk_cluster_lowest(profile)
    flags = clustering.risk_flag(clustered, pick).toPandas()
    per_cluster = flags.groupby("cluster")["is_high_risk"].agg(["min", "max"])
    assert ((per_cluster["min"] == per_cluster["max"])).all()
    assert per_cluster["max"].sum() == 1
    prof = profile.toPandas().set_index("cluster")
    risky = flags.loc[flags.is_high_risk == 1, "cluster"].iloc[0]
    assert prof.loc[risky, "mean_frequency"] == prof["mean_frequency"].min()


def test_too_few_customers_is_an_error(spark):
    rfm = spark.createDataFrame([(1, 1, 1, 1.0), (2, 2, 2, 2.0)],
                                "CustomerId BIGINT, Recency BIGINT, Frequency BIGINT, Monetary DOUBLE")
    with pytest.raises(ValueError):
        clustering.rfm_kmeans(rfm)


def test_cluster_report_orders_by_risk(spark, sf_dir):
    rep = labelling.cluster_report(spark, sf_dir).collect()
    assert [r["cluster"] for r in rep] == [0, 1, 2]
    assert [r["is_risk"] for r in rep] == [True, False, False]
    freqs = [r["mean_frequency"] for r in rep]
    assert freqs == sorted(freqs)
    assert sum(r["customers"] for r in rep) == labelling._rfm(spark, sf_dir).where("Recency is not null").count()


def test_label_job_keeps_every_feature_row(spark, sf_dir):
    from credrisk.plans.features import processed_features
    out = labelling.risk_label_job(spark, sf_dir)
    assert out.count() == processed_features(spark, sf_dir).count()
    assert out.columns[-2:] == ["CustomerId", "is_high_risk"]
    labels = out.where(F.col("is_high_risk").isNotNull()).select("is_high_risk").distinct().count()
    assert labels == 2
