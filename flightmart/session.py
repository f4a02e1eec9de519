"""Session helpers: a tuned local session and the shared storage locations.

On a cluster the storage roots come from the session configuration
(``spark.sql.warehouse.dir`` for stored tables, ``spark.checkpoint.dir`` for
lineage cuts), which must point at shared storage.  A location is only chosen
by this module when the session leaves it unset, as in local tests.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_SUBDIR = "flightmart"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "flightmart", **extra: str) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in extra.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for the tables this library stores.

    Taken from ``spark.flightmart.warehouse`` when set, else a sub-folder of the
    session's ``spark.sql.warehouse.dir``.
    """
    explicit = spark.conf.get("spark.flightmart.warehouse", None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir")
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base.rstrip("/"), WAREHOUSE_SUBDIR)


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the folder already set on the context).
    Only when neither is set does it pick ``<warehouse>/_checkpoints`` and set it
    on the context, so iterative jobs can cut their lineage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    folder = configured or os.path.join(warehouse_dir(spark), "_checkpoints")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder in the shared checkpoint folder, deleted when the session's JVM ends."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(target)
    files.deleteOnExit(target)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, computed once, written as Parquet to the shared folder and read back."""
    path = os.path.join(new_folder(df.sparkSession, name), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
