"""Typed transaction rows from uploaded CSV exports stored as text lines.

Every line is parsed independently (a record never spans lines), so parsing
is a narrow, JVM-side projection over any number of files and partitions.
Header lines (first field ``TransactionId`` after removing a byte-order mark,
quotes and spaces) and empty lines are skipped wherever they appear, which
also covers exports concatenated into one file.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from credrisk.functions.csvtext import fields, raw_fields
from credrisk.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from credrisk.schemas import EXPORT_COLUMNS

# Field texts that stand for a missing value.
NULL_TOKENS = ["NA", "null", "NaN", "N/A", ""]

_SQL_TYPE = {T.LongType: "bigint", T.IntegerType: "int", T.DoubleType: "double"}


def _kind(c: T.StructField) -> str:
    return _SQL_TYPE.get(type(c.dataType), "string")


def line_kind(line: Column) -> Column:
    """'blank', 'header' or 'record'."""
    first = F.substring_index(line, ",", 1)
    first = F.regexp_replace(F.regexp_replace(first, "^﻿", ""), '[" ]', "")
    return (F.when(F.length(line) == 0, F.lit("blank"))
            .when(first == "TransactionId", F.lit("header"))
            .otherwise(F.lit("record")))


def _typed(text: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, parse failure flag) of one field text."""
    if kind == "string":
        return F.when(~text.isin(NULL_TOKENS), text), F.lit(False)
    t = F.trim(text)
    is_null = text.isNull() | t.isin(NULL_TOKENS)
    pattern = DECIMAL_PATTERN if kind == "double" else INTEGER_PATTERN
    parsed = F.when(t.rlike(pattern), t.try_cast(kind))
    return F.when(~is_null, parsed), ~is_null & parsed.isNull()


def parse_lines(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Record lines with the 15 typed export columns plus ``_fields`` (the
    number of fields) and ``_reason`` (why the line does not fit the schema,
    NULL when it does)."""
    keep = keep if keep is not None else ["file_name", "line_no"]
    recs = (lines.withColumn("_kind", line_kind(F.col(line)))
            .where(F.col("_kind") == "record")
            .withColumn("_raw", raw_fields(F.col(line)))
            .withColumn("_f", fields(F.col(line))))
    typed, reasons = [], []
    for i, c in enumerate(EXPORT_COLUMNS):
        value, bad = _typed(F.get(F.col("_f"), i), _kind(c))
        typed.append(value.cast(c.dataType).alias(c.name))
        reasons.append(F.when(bad, F.lit(f"{c.name} is not a valid {_kind(c)}")))
    n = F.size("_raw")
    reason = F.when(n != len(EXPORT_COLUMNS),
                    F.format_string(f"expected {len(EXPORT_COLUMNS)} fields, found %d", n)
                    ).otherwise(F.coalesce(*reasons))
    return recs.select(*keep, *typed, n.alias("_fields"), reason.alias("_reason"), F.col(line))


def csv_scan(lines: DataFrame) -> DataFrame:
    """Typed rows of every record line; missing trailing fields are NULL,
    fields past the fifteenth are ignored, unparsable numbers are NULL."""
    return parse_lines(lines).drop("_fields", "_reason", "line")


def ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows, quarantine) of the record lines.  A line is
    accepted with exactly 15 fields and every non-null numeric field
    parsable; rejected lines keep file_name, line_no, the line and a reason.

    Both outputs come from one parse: the parsed lines are kept (memory, then
    disk) so that writing the two outputs does not split the lines twice.
    Call ``release`` on the accepted rows when both are written.
    """
    parsed = parse_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    accepted = parsed.where(F.col("_reason").isNull()).drop("_fields", "_reason", "line")
    quarantine = parsed.where(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", "line", F.col("_reason").alias("reason"))
    return accepted, quarantine


def release(lines: DataFrame) -> None:
    """Drop the kept parse of ``lines`` (see ``ingest``)."""
    parse_lines(lines).unpersist()


def line_accounting(lines: DataFrame) -> DataFrame:
    """Counts of blank, header, accepted and rejected lines."""
    parsed = lines.withColumn("_kind", line_kind(F.col("line")))
    return parsed.groupBy("_kind").count()
