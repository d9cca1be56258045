"""Session helpers: a sensible local session for tests and tools, and the shared
locations (warehouse root, checkpoint root) that jobs read from the session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.lendmart.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app_name: str = "lendmart", cores: str = "*", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session configured the way the library expects a cluster session to be:
    adaptive execution on, UTC session time zone, no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the layered warehouse: the session's own setting, else a folder
    under Spark's warehouse directory (a shared location on a cluster)."""
    root = _conf(spark, WAREHOUSE_CONF)
    if root:
        return root.rstrip("/")
    base = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    return base.rstrip("/") + "/lendmart"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    When the session names none, the checkpoint folder is placed under the warehouse
    root and registered with the SparkContext, so ``DataFrame.checkpoint`` works too."""
    root = _conf(spark, CHECKPOINT_CONF)
    if not root:
        root = warehouse_root(spark) + "/_checkpoints"
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(parent: str, prefix: str) -> str:
    """A fresh, unique folder name under ``parent`` for one run of a job."""
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"
