"""Session helpers: shared scratch space and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a cluster job should run with; the caller decides whether to apply them.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    # A message file is a few kilobytes; the default 4 MB open cost would put
    # only about 32 files in a 128 MB read split.  At 64 KB a split packs
    # about two thousand files, so a tree of billions of files becomes a
    # manageable number of tasks.
    "spark.sql.files.openCostInBytes": "65536",
    # Large streaming dedup state lives in RocksDB rather than the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Read splits of an input that is still worth spreading: at most 1 GB with Spark's default split size.
MOST_SPREAD_SPLITS = 8

# Fewer training rows than this are not worth a task of their own.
TRAINING_ROWS_PER_TASK = 2000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach.  In
    local mode, when it is unset, a fresh temporary folder is taken and set, since
    the local disk is then the only storage there is.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="mailsift-checkpoint-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the checkpoint root for one job's outputs."""
    root = checkpoint_root(spark)
    return root.rstrip("/") + "/mailsift/" + name + "-" + uuid.uuid4().hex[:12]


def local_path(uri: str) -> str:
    """Filesystem path of a ``file:`` URI (or the path itself)."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def ensure_parallelism(df, min_partitions: int | None = None):
    """Spread a small ``df`` over at least ``min_partitions`` tasks (default: the cluster's parallelism).

    Per-row text work (parsing, tokenizing, scoring) is as parallel as its
    input, and a table stored as one file or row group is one task.  Inputs of
    more than ``MOST_SPREAD_SPLITS`` read splits are returned unchanged on any
    number of cores, so a large text is never shuffled just to add tasks.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= min(target, MOST_SPREAD_SPLITS + 1):
        return df
    return df.repartition(target)


def spread_training_rows(df, rows: int):
    """Spread mail for training or scoring over the cores when there are ``rows`` training rows.

    Fitting goes over its rows again and again, and a compressed table can hold a
    million messages in one read split, with nothing in the splits beside it.  So
    the number of splits says little, and larger tables are always dealt out
    evenly.  Small tables keep their partitions: more tasks would only slow each
    iteration.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks = min(cores, rows // TRAINING_ROWS_PER_TASK)
    return df.repartition(max(tasks, df.rdd.getNumPartitions())) if tasks > 1 else df
