"""Session helpers: shared working folders and table loading."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import threading
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from credrisk.schemas import TABLE_SCHEMAS

_CHECKPOINT_CONF = "spark.checkpoint.dir"
# Folders created for local sessions that had no shared folder, per application.
_LOCAL_DIRS: dict[str, str] = {}
_MERGE_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_MERGE_LOCK = threading.Lock()


def share_code(spark: SparkSession) -> None:
    """Lets Python workers import the library from where this process did, so
    that a session works from any folder.  Machines that have it elsewhere are
    not affected."""
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    spark.sparkContext.environment.setdefault("PYTHONPATH", here)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is read from the session's ``spark.checkpoint.dir``.  A local session
    without that setting gets a private temporary folder; on a cluster, whose
    machines do not share such a folder, the missing setting is an error.
    """
    path = spark.conf.get(_CHECKPOINT_CONF, None) or _LOCAL_DIRS.get(spark.sparkContext.applicationId)
    if not path:
        if not re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        path = tempfile.mkdtemp(prefix="credrisk-")
        _LOCAL_DIRS[spark.sparkContext.applicationId] = path
        try:
            spark.conf.set(_CHECKPOINT_CONF, path)
        except Exception:
            # Some deployments refuse runtime changes of core settings; the
            # folder is still used for this context's checkpoints below.
            pass
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return os.path.join(shared_dir(spark), "runs", job, uuid.uuid4().hex)


def job_dir(spark: SparkSession, job: str, folder: str) -> str:
    """The folder that holds the latest output of ``job`` over the tables in
    ``folder``; a later run replaces it."""
    return os.path.join(shared_dir(spark), "jobs", job, hashlib.sha1(folder.encode()).hexdigest()[:16])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``folder/name.parquet`` under its declared schema."""
    share_code(spark)
    path = os.path.join(folder, f"{name}.parquet")
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def kept(df: DataFrame) -> DataFrame:
    """``df`` persisted in as many partitions as its size needs.

    Spark would otherwise keep one for each of ``spark.sql.shuffle.partitions``,
    and every later pass over a small table would start as many tasks.
    """
    conf = df.sparkSession.conf
    with _MERGE_LOCK:
        before = conf.get(_MERGE_CONF)
        conf.set(_MERGE_CONF, "true")
        try:
            return df.persist(StorageLevel.MEMORY_AND_DISK)
        finally:
            conf.set(_MERGE_CONF, before)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, its lineage cut.

    The rows are kept in memory while the checkpoint is written, so they are
    computed once rather than once for the action and once for the write.
    """
    shared_dir(df.sparkSession)
    rows = kept(df)
    out = rows.checkpoint(eager=True)
    rows.unpersist()
    return out
