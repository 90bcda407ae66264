"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "flightstats",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the settings these jobs assume.

    Adaptive execution re-plans shuffles at run time (partition coalescing
    and skew splitting); the session time zone is UTC so dates and
    timestamps read the same everywhere.  The web UI stays off.  The number
    of shuffle partitions is the cluster's own unless one is given.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name a shared file system.  Only a
    local-mode session without the setting gets a fresh temporary folder,
    which is then recorded as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder; jobs cut lineage and keep "
            "streaming state there"
        )
    folder = tempfile.mkdtemp(prefix="flightstats-checkpoints-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run's files."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
