"""Session construction and the shared folder used for tables and checkpoints."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "valuelens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured for this library.

    Adaptive execution is on so that shuffle partition counts, join
    strategies and skewed partitions are re-planned from runtime statistics.
    The web UI is off; timestamps are handled in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Checkpointed rows are removed once nothing refers to them, so long runs do not fill the shared folder.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be configured (it has to be visible to every
    executor).  In local mode, where every task runs on this machine, a fresh
    private folder is created and registered when none is configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="valuelens-"))
    return sc.getCheckpointDir()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder (not created here)."""
    root = checkpoint_root(spark)
    return os.path.join(root, "valuelens", *parts) if "://" not in root else "/".join(
        [root.rstrip("/"), "valuelens", *parts]
    )


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder that no earlier call has handed out."""
    import uuid

    return shared_dir(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}") if parts else shared_dir(
        spark, uuid.uuid4().hex[:12]
    )
