"""Running a micro-batch query to the end of the available input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

BatchWriter = Callable[[DataFrame, int], None]


def run_available(stream: DataFrame, write: BatchWriter, checkpoint: str, name: str) -> None:
    """Process everything available now, in micro-batches, then stop.

    Progress (source offsets and committed batches) is kept in
    ``checkpoint``; a later call with the same checkpoint resumes after the
    last committed batch and picks up files that arrived meanwhile.
    """
    query = (stream.writeStream.queryName(name)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .foreachBatch(write)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_update(stream: DataFrame, write: BatchWriter, checkpoint: str, name: str) -> None:
    """As ``run_available`` for an aggregating query in update mode: each
    micro-batch receives the new values of the keys it changed."""
    query = (stream.writeStream.queryName(name).outputMode("update")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .foreachBatch(write)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
