from pyspark.sql import functions as F

from credrisk.session import checkpointed, kept


def test_small_tables_are_kept_in_few_partitions(spark):
    setting = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = spark.conf.get(setting)
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("rest")).count()
    stored, held = checkpointed(counts), kept(counts)
    assert held.count() == stored.count() == 10
    assert stored.rdd.getNumPartitions() == 1
    assert spark.conf.get(setting) == before
    held.unpersist()
