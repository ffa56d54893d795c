"""Spark session settings for the warehouse jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI arithmetic (overflow fails loudly),
# UTC wall clock, adaptive execution with skew splitting, and Arrow for the
# grouped-map model functions.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "huella",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the warehouse defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables.

    Read from ``spark.checkpoint.dir``; jobs that write intermediate tables
    put them under it so they survive the loss of an executor. Only a
    local-mode session with no folder set gets a fresh temporary one; on a
    cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None)
        if not path and sc.master.startswith("local"):
            import tempfile
            path = tempfile.mkdtemp(prefix="huella-checkpoints-")
        if not path:
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir()
    return path
