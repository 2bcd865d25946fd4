"""Spark session settings and the shared scratch folder used by the jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Ledger rows are wide and many, so a join with a table too large to broadcast hashes that table's partitions, up to
# this size, instead of sorting both sides.
HASHED_PARTITION = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "256m"}

# Session settings the jobs rely on: UTC wall clock for date rendering and
# adaptive execution for runtime join selection, skew splitting and
# partition coalescing.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **HASHED_PARTITION,
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Per-product stream state lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "stockledger",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC, in which dates and timestamps are rendered, and let joins hash instead of sort."""
    for key, value in {"spark.sql.session.timeZone": "UTC", **HASHED_PARTITION}.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def scratch_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without one (a test or a laptop run) gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not sc.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
            current = tempfile.mkdtemp(prefix="stockledger-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the scratch folder for one run's output."""
    import uuid

    return f"{scratch_dir(spark)}/{name}-{uuid.uuid4().hex}"


def ship_by_value(module_name: str) -> None:
    """Pickle a module's functions by value when sent to Python workers.

    Lets the jobs' pandas functions run on executors where this package is
    not installed; an installed package works the same way.
    """
    import sys

    from pyspark import cloudpickle

    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
