"""Spark session and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "claimforge.work.dir"


def build_session(app_name: str = "claimforge", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones (a single policy type can hold a third of all rows), the session
    time zone is UTC so timestamps render the same everywhere, and the web UI
    is off for batch runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share for job outputs and checkpoints.

    Taken from ``claimforge.work.dir`` or ``spark.checkpoint.dir``; on a
    cluster one of them must be set.  Only a local session without either gets
    a private folder of its own, which is then also used for checkpoints.
    """
    sc = spark.sparkContext
    for key in (WORK_DIR_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            if not sc._jsc.sc().getCheckpointDir().isDefined():
                sc.setCheckpointDir(f"{value.rstrip('/')}/checkpoints")
            return value.rstrip("/")
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get()).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="claimforge-")
    sc.setCheckpointDir(folder)
    spark.conf.set(WORK_DIR_CONF, folder)
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex[:12]}"
