"""Session helpers: the shared work folder and a default session for local runs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, taken from ``spark.checkpoint.dir``.

    On a cluster this setting must name storage that every executor can reach. When it is
    unset in a local session, a folder beside the session's warehouse is registered instead.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = warehouse.rstrip("/") + "/_astrolake_checkpoints"
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects repeat a key; the last value then counts. Repeated keys are valid JSON, but
    Spark's VARIANT type refuses such text unless the session is told otherwise."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system its URI names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def local_session(app: str = "astrolake", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are tuned for (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # Image bytes travel to Python workers in Arrow batches of this many rows; keep
        # batches small enough that a batch of large photos fits in a worker's memory.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "512")
        .config("spark.driver.memory", os.environ.get("ASTROLAKE_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def ship_with_tasks() -> None:
    """Pickle this package's functions by value when they run in Python workers, so
    executors need no installed copy of the package (as with ``--py-files``)."""
    import sys

    from pyspark import cloudpickle

    pkg = sys.modules[__name__.split(".")[0]]
    try:
        cloudpickle.register_pickle_by_value(pkg)
    except ValueError:
        pass


#: Characters of text that a side may hold to be broadcast.
BROADCAST_CHARS = 32 << 20


def broadcast_if_small(df, limit: int = BROADCAST_CHARS):
    """``df``, a frame of text columns, marked for broadcast if it holds at most ``limit``
    characters (16 added for each row); a larger one is joined as Spark sees fit."""
    size = sum((F.coalesce(F.length(c), F.lit(0)) for c in df.columns), F.lit(16))
    return F.broadcast(df) if (df.agg(F.sum(size)).first()[0] or 0) <= limit else df


def materialize(df):
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared work folder, so
    later branches read stored rows instead of recomputing them (and a lost executor
    never forces a recompute from the landed tables)."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
