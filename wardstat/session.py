"""Session settings and the shared folders a job may write to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def create_session(app_name: str = "wardstat", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and timestamps in UTC.

    On a cluster leave `master` and `shuffle_partitions` unset so the cluster's
    settings apply; adaptive execution coalesces small shuffle partitions and
    splits skewed ones at run time.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (spark.checkpoint.dir) for this application.

    Streaming checkpoints, staged tables and lineage cuts go here, never to a
    machine-local temporary folder. Raises when the setting is missing.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
        if not configured:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(configured)
        current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/")


def state_dir(spark: SparkSession) -> str:
    """Where jobs keep what the next application must find again: stream progress, versions, applied files.

    Set `spark.wardstat.state.dir` to a lasting folder that every executor can
    reach. Without it the application's own checkpoint folder is used, and a later
    application starts afresh.
    """
    lasting = spark.conf.get("spark.wardstat.state.dir", None)
    return lasting.rstrip("/") if lasting else shared_dir(spark)


def warehouse_dir(spark: SparkSession) -> str:
    """Where registered tables are written when a job is given no output location."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
