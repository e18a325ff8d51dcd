"""Session helpers shared by jobs that materialize intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    The folder must be visible to every executor; jobs that cut lineage or
    write intermediate tables put them under it. Only a local session, whose
    tasks run on this machine, gets a folder of its own when the setting is
    missing; on a cluster that is a configuration error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one job's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/routeforge/{name}-{uuid.uuid4().hex[:12]}"


_kept: list[str] = []


@contextmanager
def short_lived_intermediates(spark: SparkSession):
    """Delete the intermediate tables written inside the block at its end, such as those of one micro-batch."""
    before = len(_kept)
    try:
        yield
    finally:
        remove_intermediates(spark, before)


def remove_intermediates(spark: SparkSession, keep: int = 0) -> int:
    """Delete the intermediate tables that this process has written, but for the first ``keep``; returns their number.

    For long sessions, once the results of earlier jobs are stored or no
    longer needed: a DataFrame that still reads from them fails afterwards.
    """
    removed = 0
    while len(_kept) > keep:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_kept.pop())
        removed += path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return removed


def materialize(df):
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Used for intermediates that several parts of one job read (the typed
    network and the matched fares), so that their parsing and joins run once.
    The table survives the loss of the executors that wrote it, and each
    reader takes only the columns and rows that it needs.
    """
    path = scratch_path(df.sparkSession, "kept")
    _kept.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
