"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_KEY = "lapsekit.output.dir"

# Largest number of rows a dimension may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and lineage cuts.

    Taken from ``lapsekit.output.dir`` if set, else from the cluster's
    ``spark.checkpoint.dir``. A cluster names a shared file system there; a
    machine-local folder would be lost with the executor that wrote it.
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or lapsekit.output.dir) to a shared folder"
        )
    return root.rstrip("/") + "/lapsekit"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, from ``spark.checkpoint.dir``."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_root(spark) + "/checkpoints")


def fingerprint(*parts: object) -> str:
    """Short stable tag for an output folder, from its inputs and parameters."""
    text = "|".join(str(p) for p in parts)
    return hashlib.sha1(text.encode()).hexdigest()[:12]


def full_path(path: str) -> str:
    """``path`` spelled the same from every working folder; one that names its store (``s3a://...``) already is."""
    return path.rstrip("/") if "://" in path or path.startswith("file:") else os.path.abspath(path)


def job_dir(spark: SparkSession, job: str, *parts: object) -> str:
    return os.path.join(work_root(spark), job, fingerprint(*parts))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in whichever store it names. Storage errors are raised."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it is proven small.

    The frame is checkpointed first, so it is computed once: the row count
    and the join both read the stored copy. Under ``max_rows`` it is marked
    for a broadcast join; larger frames join by shuffle, left to adaptive
    execution, which also splits skewed partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    stored = df.checkpoint()
    if stored.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(stored)
    return stored
