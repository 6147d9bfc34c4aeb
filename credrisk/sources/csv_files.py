"""Headed CSV folders: written by Spark as a folder of part files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder without an index, replacing earlier output.

    NULL is written as an unquoted empty field and an empty string as ``""``,
    so the two stay apart on reading; doubles are written in their
    round-trip form.
    """
    (df.write.mode("overwrite")
     .option("header", True).option("escape", '"').option("nullValue", "")
     .option("emptyValue", '""')
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder under a declared schema."""
    return (spark.read.schema(schema)
            .option("header", True).option("escape", '"').option("nullValue", "")
            .option("mode", "FAILFAST")
            .csv(path))
