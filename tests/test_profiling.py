import os

import pytest

from credrisk.plans import profiling as jobs
from tests.oracle import compare


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profiles_match_duckdb_statements(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    compare(jobs.null_counts(spark, d), d, jobs.NULL_COUNTS_SQL)
    compare(jobs.describe(spark, d), d, jobs.DESCRIBE_SQL)
    compare(jobs.value_counts(spark, d), d, jobs.VALUE_COUNTS_SQL)
    compare(jobs.correlation_matrix(spark, d), d, jobs.CORRELATION_MATRIX_SQL)


def test_shape_and_types(spark, sf_dir):
    rows = jobs.table_shape(spark, sf_dir).collect()
    assert len(rows) == 16 and {r["columns"] for r in rows} == {16}
    types = {r["column_name"]: r["data_type"] for r in rows}
    assert types["ingested_at"] == "timestamp_ntz" and types["CountryCode"] == "int"
    kinds = {r["column_name"]: r["kind"] for r in jobs.select_by_type(spark, sf_dir).collect()}
    assert "ingested_at" not in kinds and kinds["Amount"] == "numeric" and kinds["ChannelId"] == "string"


def test_head_order(spark, sf_dir):
    from tests.oracle import duck
    got = jobs.head(spark, sf_dir).collect()
    _, want = duck(sf_dir, jobs.HEAD_SQL)
    assert [(r["ingested_at"], r["TransactionId"]) for r in got] == [(w[15], w[0]) for w in want]


def test_approx_quartiles_within_band(spark, sf_dir):
    import duckdb
    approx = {r["column_name"]: r for r in jobs.approx_describe(spark, sf_dir).collect()}
    con = duckdb.connect()
    for c, r in approx.items():
        expr = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c == "Amount" else f"{c}::DOUBLE"
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            lo, hi = con.execute(
                f"SELECT quantile_cont({expr}, {q - 0.01}), quantile_cont({expr}, {q + 0.01}) "
                f"FROM read_parquet('{sf_dir}/transactions.parquet')").fetchall()[0]
            assert lo - 1e-9 <= r[name] <= hi + 1e-9, (c, name)


def test_profile_report_has_every_section(spark, sf_dir):
    sections = {r["section"] for r in jobs.profile_report(spark, sf_dir).select("section").distinct().collect()}
    assert sections == {"shape", "missing", "head", "describe", "value_counts", "correlation"}
