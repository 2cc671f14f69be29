"""Running a stream to completion with exactly-once, resumable sinks.

Every streaming job here has the same shape: a log read as a stream with its
declared schema, redelivered records dropped, then a ``foreachBatch`` writer that puts each micro-batch's output in its own
``batch_id=N`` folder with overwrite.  A batch replayed after a restart
rewrites the same folder, so the sink holds each batch once; the checkpoint
under the job's folder records which batches are committed.

Runs use the ``availableNow`` trigger: process everything present, in as
many micro-batches as the source limits allow, then stop.  A later run with
the same name resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.schemas import RECORD_ID
from tickwise.session import shared_dir

BATCH = "batch_id"


def job_dir(spark: SparkSession, name: str) -> str:
    """The folder holding a named job's checkpoint and sinks."""
    return f"{shared_dir(spark)}/streams/{name}"


def progress_name(spark: SparkSession, name: str) -> str:
    """The name under which a stream keeps its progress since its last reset."""
    resets = read_sink(spark, f"{job_dir(spark, name)}/resets", "id bigint").count()
    return f"{name}/start-{resets}"


def reset(spark: SparkSession, name: str) -> None:
    """Let the named stream begin anew: its next run reads the log from the start.

    Earlier progress and results stay in their own folder and are not read again.
    """
    spark.range(1).coalesce(1).write.mode("append").parquet(f"{job_dir(spark, name)}/resets")


def write_batch(df: DataFrame, sink: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows to ``sink/batch_id=N``, in folders ``by`` their values, replacing an earlier attempt."""
    df.write.mode("overwrite").partitionBy(*by).parquet(f"{sink}/{BATCH}={batch_id}")


def without_landed(batch: DataFrame, sinks: list[str], batch_id: int) -> DataFrame:
    """The records of a micro-batch that no earlier batch has put into ``sinks``.

    The landed tables themselves are the memory of what was seen, so the stream
    keeps no state that grows with the log.  Only files whose offsets overlap
    the batch's are read, and of those only the position columns.
    """
    if batch_id == 0:
        return batch
    spark = batch.sparkSession
    low, high = batch.agg(F.min("offset"), F.max("offset")).first()
    for sink in sinks:
        landed = read_sink(spark, sink, "topic string, partition int, offset bigint")
        seen = landed.where((F.col(BATCH) < batch_id) & F.col("offset").between(F.lit(low), F.lit(high)))
        batch = batch.join(seen.select(*RECORD_ID), RECORD_ID, "left_anti")
    return batch


def unseen(batch: DataFrame, out: str, batch_id: int) -> DataFrame:
    """The records of a micro-batch that no earlier batch had, for jobs whose sinks don't hold every position.

    The positions are kept as a table of their own in ``out``, not as state of the stream.
    """
    new = without_landed(batch, [f"{out}/positions"], batch_id)
    write_batch(new.select(*RECORD_ID).distinct(), f"{out}/positions", batch_id)
    return new


def run_available(
    stream: DataFrame,
    name: str,
    handle: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> str | None:
    """Process all available input of ``stream`` with ``handle`` and stop.

    ``handle(batch_df, batch_id)`` must be idempotent per batch id.  Returns the
    newest event time of the run, if the stream has one.
    """
    spark = stream.sparkSession
    query = (
        stream.writeStream.queryName(name.replace("-", "_").replace("/", "_"))
        .outputMode(output_mode)
        .option("checkpointLocation", f"{job_dir(spark, name)}/checkpoint")
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return max((p.eventTime["max"] for p in query.recentProgress if "max" in p.eventTime), default=None)


def read_sink(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """All batches written to a sink; empty with ``schema`` when none was written."""
    try:
        return spark.read.parquet(sink)
    except Exception as error:  # a sink with no batch has no folder yet
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return spark.createDataFrame([], f"{schema}, {BATCH} int")
        raise


def last_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from its latest batch (one row per key per batch)."""
    latest = rows.groupBy(*keys).agg(F.max(BATCH).alias("_last"))
    return rows.join(latest, keys).where(F.col(BATCH) == F.col("_last")).drop(BATCH, "_last")
