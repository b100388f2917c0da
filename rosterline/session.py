"""Session settings the library relies on, and the shared folder it writes to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

REQUIRED_SQL_CONF = {
    # JSON objects in delivered member lists may repeat a key; the last occurrence counts.
    # Without this setting Spark rejects the whole document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Bounds what a Python worker holds at a time, however long the texts of a table are.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4194304b",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings that the library's expressions need."""
    for key, value in REQUIRED_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


# Settings for large clusters: many shuffle partitions that adaptive execution coalesces
# to ~256 MB each, skew splitting for a hot key (a team holding a large share of rows),
# and broadcasts only of sides whose measured size is under 64 MB.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "rosterline", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or fetch a session configured for the library.

    On a cluster, pass no master and let spark-submit decide, pass ``CLUSTER_CONF`` as
    ``extra``, and set ``spark.checkpoint.dir`` to a shared folder.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        **REQUIRED_SQL_CONF,
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, shared by all executors.

    Local sessions without the setting get a fresh folder under the system temp
    directory; a cluster session without it is an error, since a machine-local folder
    would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder is None:
        if not sc.master.split("[")[0] == "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rosterline-"))
        folder = sc.getCheckpointDir()
    return folder


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one job's tables."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
