"""Tables that the operators share: the documents, and steps that are stored."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from credrisk.session import read_table, run_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: later steps
    neither repeat its work nor depend on the executors that did it."""
    path = os.path.join(run_dir(df.sparkSession, "llm"), name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_clash(docs: DataFrame, added: list[str], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change(docs)`` with the columns of ``docs`` alone; those that are named
    as one that ``change`` adds keep their values."""
    own = {name: f"_own_{name}" for name in added if name in docs.columns}
    back = [F.col(own.get(name, name)).alias(name) for name in docs.columns]
    return change(docs.withColumnsRenamed(own)).select(back)


def slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts of about ``size`` bytes of ``text``, or
    of one longer text; tasks then need the same memory for rows of any length."""
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False)) // size
        for begin, end in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]):
            if end > begin:
                yield batch.slice(begin, end - begin)
