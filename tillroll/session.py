"""Spark session helpers and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a production load wants on every session: adaptive execution with
# partition coalescing and skew-join splitting, and a broadcast threshold that
# Catalyst compares against upper-bound size estimates (AQE re-checks it with
# measured shuffle sizes at runtime).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tillroll", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Work tables, zone folders of ad-hoc runs and stream checkpoints live under
    it, so that they survive the loss of any executor. A local session without
    the setting (a test, a notebook) gets a fresh private folder, which is then
    registered as the session's checkpoint folder. On a cluster the setting is
    required: executors cannot see each other's temporary folders.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
        current = context.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        context, current = None, None
    if configured:
        if context is not None and not current:
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not spark.conf.get("spark.master", "").startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
    if context is not None:
        context.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/tillroll/{purpose}-{uuid.uuid4().hex[:12]}"
