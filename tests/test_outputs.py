"""Jobs follow their input, release what they cache and replace earlier output."""

import os
import shutil
from types import SimpleNamespace

import pytest

from credrisk import session
from credrisk.plans import features, insights, labelling, profiling, uploads
from credrisk.streaming.sinks import read_appended

FOLLOWING = [features.customer_features, features.impute_median, features.standard_scale, features.processed_features,
             features.rfm_auto_snapshot, labelling.rfm_kmeans, labelling.risk_labels]


def put(data_root, scale, folder):
    for name in ("transactions", "upload_lines"):
        shutil.copyfile(os.path.join(data_root, scale, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))


def test_results_follow_a_replaced_input(spark, data_root, tmp_path):
    put(data_root, "sf0.001", tmp_path)
    held = set(spark.sparkContext._jsc.getPersistentRDDs())
    before = {job: job(spark, str(tmp_path)).count() for job in FOLLOWING}
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= held
    put(data_root, "sf0.01", tmp_path)
    for job, count in before.items():
        assert job(spark, str(tmp_path)).count() > 5 * count, job.__name__


@pytest.mark.parametrize("job,name", [
    (features.csv_sink, "customer_features_csv"), (features.processed_features_job, "processed_features"),
    (labelling.risk_label_job, "risk_labels"), (uploads.ingest_uploads, "ingest_uploads"),
    (insights.clean_transactions, "clean_transactions")])
def test_a_second_run_leaves_one_copy(spark, small_dir, job, name):
    first = job(spark, small_dir).count()
    out = session.job_dir(spark, name, small_dir)
    files = len([f for _, _, found in os.walk(out) for f in found if f.startswith("part-")])
    assert files > 0 and job(spark, small_dir).count() == first > 0
    assert len([f for _, _, found in os.walk(out) for f in found if f.startswith("part-")]) == files


def test_profiles_report_the_stored_columns(spark, data_root, tmp_path):
    table = spark.read.parquet(os.path.join(data_root, "sf0.001", "transactions.parquet"))
    table.selectExpr("*", "1.5D as extra").write.parquet(str(tmp_path / "transactions.parquet"))
    folder = str(tmp_path)
    assert profiling.table_shape(spark, folder).where("columns = 17").count() == 17
    assert profiling.null_counts(spark, folder).count() == 17
    assert profiling.select_by_type(spark, folder).where("column_name = 'extra' and kind = 'numeric'").count() == 1


def test_a_corrupt_stream_output_is_an_error(spark, tmp_path):
    assert read_appended(spark, str(tmp_path / "none"), "a int").count() == 0
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_bytes(b"not a parquet file")
    with pytest.raises(Exception):
        read_appended(spark, str(tmp_path / "bad"), "a int").count()


def test_a_cluster_needs_a_shared_folder():
    conf = SimpleNamespace(get=lambda key, default: None)
    cluster = SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(applicationId="other", master="spark://host:7077"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_dir(cluster)
