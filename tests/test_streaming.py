import os

from pyspark.sql import functions as F

from credrisk.plans import streams, uploads
from credrisk.plans.features import RFM_FIXED_SNAPSHOT_SQL, CUSTOMER_FEATURES_SQL
from tests.oracle import compare


def test_stream_features_and_rfm_equal_batch(spark, sf_dir):
    compare(streams.stream_customer_features(spark, sf_dir), sf_dir, CUSTOMER_FEATURES_SQL)
    compare(streams.stream_rfm(spark, sf_dir), sf_dir, RFM_FIXED_SNAPSHOT_SQL)


def test_large_feeds_take_no_more_batches(spark, sf_dir, monkeypatch):
    from credrisk.streaming import landing, transactions

    written = []
    monkeypatch.setattr(transactions, "write_batch", lambda batch, table, number, write=transactions.write_batch: (
        written.append(number), write(batch, table, number)))
    monkeypatch.setattr(landing, "ROWS_PER_FILE", 1000)
    compare(streams.stream_rfm(spark, sf_dir), sf_dir, RFM_FIXED_SNAPSHOT_SQL)
    assert len(written) <= streams.CHUNKS // streams.CHUNKS_PER_BATCH


def test_landing_a_chunk_reads_no_other(spark):
    from credrisk.streaming import landing

    staged = landing.chunk_ranges(spark.range(1000).withColumnRenamed("id", "at"), "at", 4)
    for chunk in range(4):
        files = staged.where(F.col("_chunk") == chunk).select(F.input_file_name()).distinct().collect()
        assert files and all(f"_chunk={chunk}/" in file[0] for file in files)
    bounds = staged.groupBy("_chunk").agg(F.min("at"), F.max("at"), F.count("*")).orderBy("_chunk").collect()
    assert sum(b[3] for b in bounds) == 1000 and all(a[2] < b[1] for a, b in zip(bounds, bounds[1:]))


def test_stream_ingest_equals_batch(spark, sf_dir):
    s = streams.stream_ingest_uploads(spark, sf_dir)
    b = uploads.ingest_uploads(spark, sf_dir)
    assert s.count() == b.count()
    assert s.exceptAll(b.select(*s.columns)).count() == 0
