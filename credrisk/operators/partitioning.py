"""Partition counts sized to the data.

Iterative MLlib fits run one task per partition per iteration, so a small
table spread over many partitions pays task overhead on every pass, and a
large table in few partitions loses parallelism.  A forest draws rows by
their number, which follows the partitions: a table that grows past a multiple
of ``ROWS_PER_PARTITION`` therefore gives another, equally good forest.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_PER_PARTITION = 250_000


def sized(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """``df`` in one partition for every ``rows_per_partition`` rows."""
    return df.repartition(max(1, math.ceil(df.count() / rows_per_partition)))
