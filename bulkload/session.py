"""Session helpers: the shared work folder, lineage cuts and size-checked broadcasts.

Every job that writes side tables (stores, rejects, reports) writes them under the
folder the cluster names in ``spark.checkpoint.dir``, so that they survive the loss
of an executor and can be read back by any node.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: How tables are written: ids and other texts without repeats take less room than in Parquet's default codec.
COMPACT = {"compression": "zstd"}
_lock = threading.Lock()
#: Per session that frees shuffles: how many threads ask for it, and the setting before the first did.
_freeing: dict[SparkSession, list] = {}


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` (or an earlier ``setCheckpointDir``). Only a
    local-mode session without one gets a fresh private folder; a cluster session
    without one is an error, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="bulkload-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for the outputs of one job run."""
    return f"{work_root(spark)}/bulkload/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def free_shuffles(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of a query run inside are deleted when it ends, not when Spark next collects garbage.

    For queries whose result is written out: nothing reads their shuffles again. Streams that
    run side by side share the session; its setting returns when the last of them is done.
    """
    with _lock:
        held = _freeing.setdefault(spark, [0, spark.conf.get(SHUFFLE_CLEANUP, None)])
        held[0] += 1
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _lock:
            held[0] -= 1
            if not held[0]:
                del _freeing[spark]
                if held[1] is None:
                    spark.conf.unset(SHUFFLE_CLEANUP)
                else:
                    spark.conf.set(SHUFFLE_CLEANUP, held[1])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared work folder and read it back.

    One pass writes it (a reliable RDD checkpoint would compute it twice), the copy
    survives the loss of executors, and its file sizes let the optimizer choose
    broadcasts from real statistics.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "stage")
    with free_shuffles(spark):
        df.write.options(**COMPACT).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class StageTables:
    """Tables that a job writes between its steps, each named by its step.

    A job that was stopped goes on when it gets the same ``folder`` again: steps whose
    table is whole are read instead of repeated. Tables can be dropped once no later step
    reads them; only those that this object wrote are ever deleted.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark, self.folder, self._made = spark, (folder or new_run_dir(spark, "stages")).rstrip("/"), {}

    def _files(self, pattern: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(pattern)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _finished(self, step: str) -> str | None:
        """The step's table: Spark adds ``_SUCCESS`` when all of it is written."""
        pattern, files = self._files(f"{self.folder}/{step}@*/_SUCCESS")
        found = files.globStatus(pattern)
        return found[0].getPath().getParent().toString() if found else None

    def cut(self, step: str, df: DataFrame) -> DataFrame:
        """``df`` as a written table; an earlier run's table of this step is taken as it is."""
        path = self._finished(step)
        if path is None:
            path = self._made[step] = f"{self.folder}/{step}@{uuid.uuid4().hex[:12]}"
            with free_shuffles(self.spark):
                df.write.options(**COMPACT).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *steps: str) -> None:
        """Delete the tables of these steps, or of all, as far as this object wrote them."""
        for step in steps or tuple(self._made):
            if step in self._made:
                path, files = self._files(self._made.pop(step))
                files.delete(path, True)


def bounded_broadcast(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably holds at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so the check stays cheap even when
    the table turns out large; a large table is returned unchanged and joins as a
    shuffle join (with adaptive skew handling).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
