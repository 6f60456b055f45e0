"""Session construction and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC wall-clock for rendered times,
# adaptive execution for skew and partition coalescing.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # Crawled pages are ~100 KB rows; smaller Arrow batches keep a Python
    # worker's input near 50 MB when pages are parsed.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
}


def build_session(app_name: str = "epiboard", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their result tables, staged segments and stream checkpoints
    below it so that every executor, and a restarted driver, can reach them.
    Only a local-mode session without the setting gets a fresh folder of its
    own; a cluster session without it is an error.
    """
    sc = spark.sparkContext
    value = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder "
                               "shared by the whole cluster")
        value = tempfile.mkdtemp(prefix="epiboard-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(value)
        value = sc.getCheckpointDir() or value
    return value.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
