"""Spark session and scratch-folder helpers.

Jobs never pick their own machine-local folders on a cluster: anything that has to
be materialised (checkpoints that cut lineage, stream inputs and outputs made by a
job) lives under the shared folder named by ``spark.checkpoint.dir``.  Only a local
session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Let Spark remove checkpoint files of DataFrames that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "posada",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect (UTC session zone, AQE on).

    On a cluster, also size ``spark.sql.shuffle.partitions`` (or rely on AQE's
    coalescing from a generous value) and ``spark.sql.files.maxPartitionBytes`` so
    one task's share of the largest table fits executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_root(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return value or None


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-made data.

    Read from ``spark.checkpoint.dir``.  A local-mode session without the setting
    gets one temporary folder per SparkContext; any other session must set it.
    """
    root = _configured_root(spark)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    key = sc.applicationId
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="posada-")
        spark.conf.set("spark.checkpoint.dir", _LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if nothing has yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/checkpoints")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder for data a job writes itself."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"
