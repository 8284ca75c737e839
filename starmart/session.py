"""Session helpers: a tuned builder for command-line use and the shared work folder.

Jobs that cut lineage or write intermediate tables put them under the folder the cluster
names in ``spark.checkpoint.dir``.  That folder must be shared by all executors (HDFS, S3,
a network mount).  Only a local-mode session without the setting gets a fresh folder of
its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (runtime broadcast choice,
# partition coalescing and skew-join splitting), UTC session time and ANSI arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "starmart", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only for a local session without it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0] if _is_app_subdir(current) else current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="starmart-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def _is_app_subdir(path: str) -> bool:
    tail = path.rstrip("/").rsplit("/", 1)[-1]
    return len(tail) == 36 and tail.count("-") == 4


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for this application's intermediate tables, under the checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    app = spark.sparkContext.applicationId
    return "/".join([root, "starmart", app, *parts])


def path_token(path: str) -> str:
    """Short stable token naming an input folder inside the work folder."""
    normalized = os.path.abspath(path) if "://" not in path else path
    return hashlib.sha1(normalized.encode()).hexdigest()[:12]
