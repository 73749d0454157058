"""Session helpers: a tuned SparkSession and the shared working folder."""

from __future__ import annotations

import os
import shutil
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
    "spark.ui.showConsoleProgress": "false",
    # Remove checkpoint files once the checkpointed data is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_session(master: str | None = None, app_name: str = "cohortlab",
                shuffle_partitions: int | None = None,
                extra_conf: dict | None = None) -> SparkSession:
    """Return a SparkSession with the settings the operators assume.

    On a cluster pass ``master=None`` and let the launcher decide; locally
    ``local[N]`` with ``shuffle_partitions`` near the core count avoids
    hundreds of tiny shuffle tasks.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf_value(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if not value:
        value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream progress and job outputs.

    Read from ``spark.checkpoint.dir`` (the cluster's shared storage). Only a
    local session without that setting gets a fresh private folder, which is
    then registered as the session's checkpoint directory.
    """
    root = _conf_value(spark, "spark.checkpoint.dir")
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "reachable by every executor")
    root = tempfile.mkdtemp(prefix="cohortlab-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable directory."""
    root = checkpoint_root(spark)
    jsc = spark.sparkContext._jsc
    if jsc is not None and jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique sub-path of the shared folder for one run of a job."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


_shipped_to: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Let the session's Python workers import this package, also on
    executors where it is not installed. Done once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_to:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    folder = os.path.realpath(tempfile.mkdtemp(prefix="cohortlab-package-"))
    sc.addPyFile(shutil.make_archive(
        os.path.join(folder, "cohortlab"), "zip",
        root_dir=os.path.dirname(package), base_dir=os.path.basename(package)))
    _shipped_to.add(sc.applicationId)
