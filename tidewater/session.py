"""Session settings and the shared work folder.

Jobs run inside a ``SparkSession`` handed to them.  ``configure`` applies the
runtime settings the jobs rely on (UTC session zone, adaptive execution with
skew-join splitting); it only touches SQL settings that can change at run time.

``work_root`` returns the shared folder for intermediate tables and streaming
checkpoints.  On a cluster that is the folder named by ``spark.checkpoint.dir``,
which must then be set: executors can be lost, so intermediate tables never
live on one machine's disk.  Only a local-mode session with the setting unset
(development and tests) gets a fresh local folder as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume and return the session."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(app_name: str = "tidewater", cores: int = 8, shuffle_partitions: int = 8,
                  warehouse_dir: str | None = None) -> SparkSession:
    """A local session for development and tests (UI off, UTC, AQE on).

    ``warehouse_dir`` places the catalog's managed tables; tests pass a fresh
    folder so that registered namespaces do not land in the working directory.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if warehouse_dir is not None:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    for key, value in RUNTIME_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a local one only for an unset local-mode session."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder when running on a cluster")
    local = tempfile.mkdtemp(prefix="tidewater-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def work_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/tidewater-work/{purpose}-{uuid.uuid4().hex[:12]}"
