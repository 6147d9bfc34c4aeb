import csv
import math

import pytest
from pyspark.sql import functions as F

from credrisk.plans import uploads
from credrisk.schemas import EXPORT_COLUMNS, FEATURES, TRANSACTIONS
from credrisk.sources import csv_lines

NULL_TOKENS = {"NA", "null", "NaN", "N/A", ""}


def python_fields(line):
    """Fields of one CSV line by the standard library reader."""
    return next(csv.reader([line]))


def expected_value(text, kind):
    if text is None:
        return None
    if kind == "string":
        return None if text in NULL_TOKENS else text
    t = text.strip(" ")
    if t in NULL_TOKENS:
        return None
    import re
    if kind == "double":
        return float(t) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", t) else None
    if not re.fullmatch(r"[+-]?\d+", t):
        return None
    v = int(t)
    limit = 2 ** 63 if kind == "bigint" else 2 ** 31
    return v if -limit <= v < limit else None


def test_csv_scan_against_standard_library(spark, data_root):
    import os
    d = os.path.join(data_root, "odd")
    lines = uploads.upload_lines(spark, d)
    got = {(r["file_name"], r["line_no"]): r for r in uploads.csv_scan(spark, d).collect()}
    kinds = {"LongType": "bigint", "IntegerType": "int", "DoubleType": "double"}
    checked = 0
    for row in lines.collect():
        line = row["line"]
        key = (row["file_name"], row["line_no"])
        first = line.split(",", 1)[0].lstrip("﻿").replace('"', "").replace(" ", "")
        if line == "" or first == "TransactionId":
            assert key not in got
            continue
        if '"' in line and not all(f.count('"') in (0,) or (f.startswith('"') and f.endswith('"'))
                                   for f in line.split(",")) and line.count('"') % 2:
            continue  # unbalanced quoting: the standard reader has no agreed answer
        fields = python_fields(line)
        out = got[key]
        for i, c in enumerate(EXPORT_COLUMNS):
            text = fields[i] if i < len(fields) else None
            want = expected_value(text, kinds.get(type(c.dataType).__name__, "string"))
            have = out[c.name]
            if isinstance(want, float):
                assert math.isclose(have, want, rel_tol=1e-15), (line, c.name)
            else:
                assert have == want, (line, c.name, have, want)
        checked += 1
    assert checked > 1000


def test_ingest_accounts_for_every_line(spark, data_root):
    import os
    d = os.path.join(data_root, "odd")
    lines = uploads.upload_lines(spark, d)
    accepted, quarantine = csv_lines.ingest(lines)
    kinds = {r["_kind"]: r["count"] for r in csv_lines.line_accounting(lines).collect()}
    assert accepted.count() + quarantine.count() == kinds["record"]
    assert sum(kinds.values()) == lines.count()
    assert quarantine.where(F.col("reason").isNull() | (F.col("reason") == "")).count() == 0
    # Accepted rows have all fifteen fields.
    assert accepted.count() == uploads.csv_scan(spark, d).count() - quarantine.count()


def test_quoted_fields_and_headers(spark):
    rows = [("f", 1, '﻿"TransactionId" ,BatchId'), ("f", 2, ""),
            ("f", 3, '1,2,3,4,5,UGX,800,p,d,"say ""hi"", pack",ch,"1,500",2024-01-01,2,0'),
            ("f", 4, '1,2,3,4,5,UGX,800,p,d,c,ch,NA,2024-01-01,2,0,"extra, field"'),
            ("f", 5, "1,2,3"),
            ("f", 6, '1,2,3,4,5,UGX,800,p,d,"a, b",ch, -7.5 ,2024-01-01,,0  ')]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    out = {r["line_no"]: r for r in csv_lines.csv_scan(lines).collect()}
    assert set(out) == {3, 4, 5, 6}
    assert out[3]["ProductCategory"] == 'say "hi", pack'
    assert out[3]["Amount"] is None
    assert out[4]["Amount"] is None and out[4]["FraudResult"] == 0
    assert out[5]["AccountId"] == 3 and out[5]["CustomerId"] is None
    accepted, quarantine = csv_lines.ingest(lines)
    assert sorted(r["line_no"] for r in accepted.collect()) == [6]
    # 3: Amount "1,500" does not parse; 4: sixteen fields; 5: three fields.
    assert {r["line_no"] for r in quarantine.collect()} == {3, 4, 5}
    six = accepted.first()
    assert (six["Amount"], six["PricingStrategy"], six["FraudResult"], six["ProductCategory"]) == (-7.5, None, 0, "a, b")


REQ = "request_id BIGINT, received_at TIMESTAMP_NTZ, body STRING"


def body(**kw):
    import json
    base = {f: 1.5 for f in FEATURES}
    base["transaction_count"] = 3
    base.update(kw)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


def test_features_from_uploads_follow_from_the_lines(spark, tmp_path):
    names = [f.name for f in TRANSACTIONS if f.name != "ingested_at"]
    record = lambda **values: ",".join(str(values.get(name, "")) for name in names)
    time = "TransactionStartTime"
    lines = [",".join(names), record(TransactionId=1, CustomerId=7, Amount=10, **{time: "2024-05-03T14:00:00Z"}),
             record(TransactionId=2, CustomerId=7, Amount=-4, **{time: "2024-05-06 16:00:00"}),
             record(CustomerId=7, Amount="NA"), record(TransactionId=3, CustomerId=8, Amount="2.5"),
             record(TransactionId=4, Amount=99)]
    rows = [("a.csv", i, line) for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(str(tmp_path / "upload_lines.parquet"))
    found = uploads.features_from_uploads(spark, str(tmp_path)).orderBy("CustomerId").collect()
    assert [tuple(r) for r in found] == [
        (7, 6.0, 3.0, 2, pytest.approx(98 ** 0.5), 15.0, 4.5, 5.0, 2024.0), (8, 2.5, 2.5, 1, None, None, None, None, None)]

