"""Replaying a table as files arriving in a landing folder.

A historical table is cut into ``chunks`` contiguous parts of its arrival
column.  Each part consists of as many ranges as its size needs, every range
sorted and written by a task of its own.  A file stream over the landing folder
then sees the rows arrive chunk by chunk.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, functions as F

from credrisk.session import run_dir

ROWS_PER_FILE = 250_000


def files_per_chunk(df: DataFrame, chunks: int) -> int:
    return max(1, math.ceil(df.count() / (chunks * ROWS_PER_FILE)))


def chunk_ranges(df: DataFrame, order: str, chunks: int) -> DataFrame:
    """``df`` plus ``_chunk`` in 0..chunks-1 by ranges of ``order``, written
    as a table that is split by chunk, so that landing one reads no other."""
    files = files_per_chunk(df, chunks)
    ranges = (df.repartitionByRange(chunks * files, F.col(order))
              .withColumn("_chunk", F.floor(F.spark_partition_id() / files).cast("int")).sortWithinPartitions("_chunk", order))
    out = run_dir(df.sparkSession, "chunks")
    ranges.write.partitionBy("_chunk").parquet(out)
    return df.sparkSession.read.schema(ranges.schema).parquet(out)


def land(staged: DataFrame, landing: str, first: int, last: int) -> None:
    """Write chunks ``first``..``last - 1`` of a chunked table into ``landing``,
    one folder per chunk, in order."""
    for i in range(first, last):
        (staged.where(F.col("_chunk") == i).drop("_chunk")
         .write.mode("overwrite").parquet(os.path.join(landing, f"chunk-{i:05d}")))
