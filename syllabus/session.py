"""Session helpers: storage locations taken from the session's settings."""

import hashlib

from pyspark.sql import SparkSession


def build_session(app_name: str = "syllabus", master: str | None = None) -> SparkSession:
    """Session for command-line runs; on a cluster the launcher sets the master."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, as named by ``spark.checkpoint.dir``.

    Falls back to the context's checkpoint folder, then to a folder inside the
    warehouse, which on a cluster lives on shared storage as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = warehouse_path(spark, "_checkpoints")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_path(spark: SparkSession, *parts: str) -> str:
    """A path under the session's warehouse folder."""
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return "/".join([base, *parts])


def path_tag(*values: str) -> str:
    """Short stable tag for folder names derived from input paths."""
    return hashlib.sha1("|".join(values).encode()).hexdigest()[:12]
