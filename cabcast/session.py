"""Session settings every job relies on, and the shared folder jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_SHARED: dict[str, str] = {}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs' semantics depend on.

    Instants are computed and shown in UTC; New York local time is always
    derived explicitly. Adaptive execution re-plans joins from runtime sizes
    and splits skewed shuffle partitions. Python gets 1,000 rows at a time, so
    that long texts take little memory.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach: the session's ``spark.checkpoint.dir``.

    Written tables and checkpoints go below it. Only a local-mode session
    without the setting gets a fresh folder of its own, since there the
    local disk is the shared disk; a cluster session must name one.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach")
    key = sc.applicationId
    if key not in _LOCAL_SHARED:
        _LOCAL_SHARED[key] = tempfile.mkdtemp(prefix="cabcast-")
        sc.setCheckpointDir(_LOCAL_SHARED[key])
    return _LOCAL_SHARED[key]


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/cabcast/{job}/{uuid.uuid4().hex}"
