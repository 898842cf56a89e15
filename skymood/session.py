"""Session settings and shared storage locations."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for calendar output, adaptive
# execution for partition sizing and skewed joins, and Arrow for the few
# Python stages.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "skymood", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep stream checkpoints, saved models and lineage cuts under it, so it
    must be visible to every executor (HDFS, object storage or a shared mount).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        # A local session runs every task on this machine, so a scratch folder
        # here is visible to all of them.
        root = tempfile.mkdtemp(prefix="skymood-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint root."""
    return "/".join([checkpoint_root(spark), *parts])


def fresh_work_path(spark: SparkSession, kind: str) -> str:
    """A new, unused folder under the checkpoint root for one run."""
    return work_path(spark, kind, uuid.uuid4().hex)


def folder_key(folder: str) -> str:
    """A short stable key naming a data folder, for per-input artefacts."""
    return hashlib.sha1(folder.encode("utf-8")).hexdigest()[:12]
