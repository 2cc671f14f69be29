"""Session settings the library relies on."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC wall clock, adaptive execution and
# AQE skew handling for shuffles whose keys are uneven.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "tickwise", **conf: str) -> SparkSession:
    """Create or reuse a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    Jobs put their outputs, stream checkpoints and lineage cuts under this
    folder.  It comes from ``spark.checkpoint.dir``, else the context's
    checkpoint folder.  A session on one machine may do without: it gets a
    ``_tickwise`` folder inside its warehouse.  On a cluster that folder could
    be local to the driver, so the setting is required there.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse or not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder that all executors share")
        path = f"{warehouse.rstrip('/')}/_tickwise"
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def default_buckets(spark: SparkSession) -> int:
    """Number of ordered buckets for prefix scans: one per shuffle partition."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def materialize(df: DataFrame, name: str = "rows") -> DataFrame:
    """Write ``df`` as Parquet under the cluster's shared folder and read it back.

    Later steps then start from compressed files that every executor can reach,
    so losing an executor repeats one step at most, and a table that is used
    several times (each ordered scan forks its input) is computed once.  The
    folder is new for each call and stays with the session's other checkpoints.
    The shuffle files behind the table go as soon as it is written, instead of
    whenever memory is next collected.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
