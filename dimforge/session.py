"""Session helpers: building a session and finding the shared work folder.

Jobs that write (history snapshots, cache appends, staging copies) put their
output under the folder the cluster names in ``spark.checkpoint.dir``, which
must be shared storage visible to every executor.  The library never picks a
machine-local folder on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, from the session's settings."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, NFS) "
            "that every executor can read and write"
        )
    return d.rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder name under the work folder."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def lasting_work_path(spark: SparkSession, label: str, tables_dir: str) -> str:
    """The same folder under the work folder for each run of a job over the same tables."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid5(uuid.NAMESPACE_URL, tables_dir.rstrip('/')).hex[:12]}"


def build_session(
    master: str | None = None,
    app_name: str = "dimforge",
    checkpoint_dir: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs assume: UTC clock, adaptive
    execution with skew splitting, and no web UI."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
