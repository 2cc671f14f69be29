"""Landed broker logs: batch and streaming readers, and redelivery handling.

A log is a Parquet folder with the Kafka source's columns (``schemas.LOG``).
The same reader functions accept a Kafka ``format`` so that a pipeline can
switch from landed files to the live broker without touching its operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.schemas import LOG, RECORD_ID


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed log with its declared schema (no inference)."""
    df = spark.read.schema(LOG).parquet(path)
    return df


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file rather than a folder (a metadata call)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed log as a stream with its declared schema.

    A log is normally a folder that grows by new files.  A log landed as one
    file is streamed as its folder restricted to that file name.
    """
    reader = spark.readStream.schema(LOG).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).load(parent or "/")
    return reader.load(path)


def read_kafka_stream(spark: SparkSession, servers: str, topics: str, starting: str = "earliest") -> DataFrame:
    """Read topics from a broker as a stream with the same columns as a landed log.

    Needs the Kafka connector on the classpath.  ``starting`` defaults to the
    beginning of the log; a checkpoint takes over once one exists.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting)
        .option("includeHeaders", "true")
        .load()
    )


def write_kafka(records: DataFrame, servers: str, order: list[str]) -> None:
    """Publish ``topic``, ``key`` and ``value`` to a broker, each key's records in ``order``.

    A broker keeps the order in which a producer sends, so all records of a
    topic's key are sent by one task.  Needs the Kafka connector on the classpath.
    """
    dealt = records.repartition(F.xxhash64("topic", "key")).sortWithinPartitions("topic", "key", *order)
    dealt.select("topic", "key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers).save()


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per record position; identical redelivered copies collapse.

    Landing is at least once, so a record may appear several times as
    identical rows.  The aggregate combines copies map-side before the
    shuffle, so a heavily redelivered position never reaches one task whole.
    It sorts by its keys: the offset comes first, since it tells most rows apart.
    """
    others = [c for c in log.columns if c not in RECORD_ID]
    return log.groupBy(*reversed(RECORD_ID)).agg(*(F.first(c).alias(c) for c in others)).select(*log.columns)


def key_text(col: str | Column = "key") -> Column:
    """The record key as UTF-8 text; null keys stay null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")
