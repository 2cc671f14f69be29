"""Trade streams over files that arrive one after another.

The trade log is landing 0; later files are landings 1, 2, ...  Each run reads
what has arrived so far, takes in what its committed progress lacks, and stops.
Whatever a later batch needs of earlier ones is stored with them: the landed
records, and one row of totals per ticker.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators.ordering import Scan, prefix_scan
from tickwise.operators.trades import worth_decimal
from tickwise.plans import inputs
from tickwise.schemas import LOG, LOG_ORDER, MAX_PRICE_FEED, MIN_PRICE_FEED, RECORD_ID, WORTH_FEED
from tickwise.streaming.jobs import CLEAN_TRADES, add_to_totals, land_trade_batch, totals_before
from tickwise.streaming.market import write_feeds
from tickwise.streaming.runner import BATCH, job_dir, progress_name, read_sink, reset, run_available, write_batch

LANDINGS = ("trade_log", "trade_arrivals_1", "trade_arrivals_2", "trade_arrivals_3", "trade_arrivals_4")
UPDATES = (
    "landing int, topic string, partition int, offset bigint, timestamp timestamp, symbol string, "
    "running_worth double, high decimal(18,2), low decimal(18,2)"
)

_AT = "struct<timestamp:timestamp,topic:string,partition:int,offset:bigint,price:decimal(18,2)>"
BARS = (
    f"symbol string, bar_start timestamp, first {_AT}, last {_AT}, high decimal(18,2), low decimal(18,2), "
    "trades bigint, volume bigint, worth decimal(38,2), landing int, replaces int, changed boolean"
)
CORRECTIONS = (
    "landing int, symbol string, bar_start timestamp, open decimal(18,2), high decimal(18,2), low decimal(18,2), "
    "close decimal(18,2), trades bigint, volume bigint, vwap double, replaces int"
)


def arrived(spark: SparkSession, data_dir: str, tables: tuple[str, ...]) -> DataFrame:
    """The given landings as one stream, each record with the number of its landing."""
    path = f"{data_dir.rstrip('/')}/{{{','.join(tables)}}}.parquet"
    # Casting an empty text raises and catches an error inside Spark, for every row of the trade log.
    number = F.nullif(F.regexp_extract("_metadata.file_path", r"/trade_arrivals_(\d+)\.parquet(/[^/]*)?$", 1), F.lit(""))
    landing = F.coalesce(F.expr("try_cast(_number as int)"), F.lit(0)).alias("landing")
    stream = spark.readStream.schema(LOG).format("parquet").load(path)
    return stream.withColumn("_number", number).select(*LOG.names, landing)


def take_in(
    spark: SparkSession,
    data_dir: str,
    name: str,
    tables: tuple[str, ...],
    then: Callable[[DataFrame, str, int], None] | None = None,
) -> str:
    """Run the named stream over the landings present, then stop; return its folder.

    New records go to the clean trades or the quarantine.  ``then`` gets each
    batch's landed trades, the folder and the batch's number, and must write
    the same again if the batch is repeated.
    """
    job = progress_name(spark, name)
    out = job_dir(spark, job)
    instruments = inputs.instruments(spark, data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_trade_batch(batch, batch_id, instruments, out, keep=("landing",))
        if then:
            then(spark.read.parquet(f"{out}/clean/{BATCH}={batch_id}"), out, batch_id)

    run_available(arrived(spark, data_dir, tables), job, handle)
    return out


def follow(spark: SparkSession, data_dir: str, name: str, then: Callable[[DataFrame, str, int], None] | None = None) -> str:
    """Run the named stream once after each landing, resuming every time."""
    for count in range(1, len(LANDINGS) + 1):
        out = take_in(spark, data_dir, name, LANDINGS[:count], then)
    return out


def _new_name(job: str) -> str:
    return f"{job}-{uuid.uuid4().hex[:12]}"


def trade_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trades of all landings, each record once, with the landing that brought it."""
    out = follow(spark, data_dir, _new_name("trade_arrivals"))
    return read_sink(spark, f"{out}/clean", f"{CLEAN_TRADES}, landing int").select(
        "landing", *RECORD_ID, "timestamp", "symbol", "code", "price", "volume", "correlation_id", "reply_topic"
    )


def update_symbols(landed: DataFrame, out: str, batch_id: int) -> None:
    """Write a ticker's worth, high and low after each trade of a batch.

    The batch starts from the totals stored by the one before and stores its
    own, one row per ticker, so no earlier trade is read again.
    """
    spark = landed.sparkSession
    before = totals_before(spark, out, batch_id)
    carried = before.select("symbol", F.struct("worth", "high", "low").alias("_before"))
    scans = [
        Scan("_worth", "sum", worth_decimal()),
        Scan("_high", "max", F.col("price")),
        Scan("_low", "min", F.col("price")),
    ]
    updates = prefix_scan(landed, ["symbol"], LOG_ORDER, scans).join(carried, "symbol", "left").select(
        "landing",
        *RECORD_ID,
        "timestamp",
        "symbol",
        (F.col("_worth") + F.coalesce("_before.worth", F.lit(0))).cast("double").alias("running_worth"),
        F.greatest("_high", "_before.high").alias("high"),
        F.least("_low", "_before.low").alias("low"),
    )
    write_batch(updates, f"{out}/updates", batch_id)
    written = spark.read.parquet(f"{out}/updates/{BATCH}={batch_id}")
    values = F.create_map(
        F.lit(WORTH_FEED), F.col("running_worth"),
        F.lit(MAX_PRICE_FEED), F.col("high").cast("double"),
        F.lit(MIN_PRICE_FEED), F.col("low").cast("double"),
    )
    columns = [F.explode(values).alias("feed", "value"), F.col("symbol").alias("key"), *RECORD_ID, "timestamp"]
    write_feeds(written, lambda rows: rows.select(*columns), f"{out}/feeds/{BATCH}={batch_id}")
    add_to_totals(landed, out, batch_id)


def symbol_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """A ticker's new worth, high and low for every trade, as the landings arrive."""
    out = follow(spark, data_dir, _new_name("symbol_updates"), update_symbols)
    return read_sink(spark, f"{out}/updates", UPDATES).drop(BATCH)


def restate_bars(landed: DataFrame, out: str, batch_id: int, width: str) -> None:
    """Merge a batch's trades into the table of current bars, and log every bar that they touch.

    A bar keeps its first and last trade in log order, so a late trade can
    change open and close without the earlier trades being read again.
    Landings taken in by one batch are published together, under the last one's number.
    """
    spark = landed.sparkSession
    trade, price = F.struct(*LOG_ORDER, "price"), F.col("price")
    new = landed.select(
        "symbol", F.window("timestamp", width).start.alias("bar_start"), trade.alias("first"), trade.alias("last"),
        price.alias("high"), price.alias("low"), F.lit(1).cast("bigint").alias("trades"),
        F.col("volume").cast("bigint").alias("volume"), worth_decimal().cast("decimal(38,2)").alias("worth"),
        "landing", F.lit(None).cast("int").alias("replaces"), F.lit(True).alias("changed"),
    )
    if batch_id:
        before = spark.read.schema(BARS).parquet(f"{out}/bars/{BATCH}={batch_id - 1}")
        new = new.unionByName(before.withColumns({"replaces": F.col("landing"), "changed": F.lit(False)}))
    bars = new.groupBy("symbol", "bar_start").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.sum("trades").alias("trades"), F.sum("volume").alias("volume"), F.sum("worth").cast("decimal(38,2)").alias("worth"),
        F.max("landing").alias("landing"), F.max("replaces").alias("replaces"), F.bool_or("changed").alias("changed"),
    )
    write_batch(bars, f"{out}/bars", batch_id)
    touched = spark.read.schema(BARS).parquet(f"{out}/bars/{BATCH}={batch_id}").where("changed")
    corrections = touched.select(
        "landing", "symbol", "bar_start", F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"),
        "trades", "volume", F.try_divide(F.col("worth").cast("double"), F.col("volume").cast("double")).alias("vwap"), "replaces",
    )
    write_batch(corrections, f"{out}/corrections", batch_id)


def bar_restatement(spark: SparkSession, data_dir: str, width: str = "1 hour") -> DataFrame:
    """Every new or corrected price bar, published after each landing."""
    out = follow(spark, data_dir, _new_name("price_bars"), lambda landed, path, n: restate_bars(landed, path, n, width))
    return read_sink(spark, f"{out}/corrections", CORRECTIONS).drop(BATCH)


def replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total worth of a named stream: resumed after each landing, then replayed from the start.

    One row per run with the records it took in and the worth since the last reset.
    """
    name = _new_name("worth_total")
    last = len(LANDINGS) + 1

    def summarise(run: int) -> Callable[[DataFrame, str, int], None]:
        def then(landed: DataFrame, out: str, batch_id: int) -> None:
            rejected = spark.read.parquet(f"{out}/quarantine/{BATCH}={batch_id}")
            rows = landed.select(worth_decimal().alias("worth")).unionByName(
                rejected.select(F.lit(None).cast("decimal(29,2)").alias("worth"))
            )
            summary = rows.agg(F.count(F.lit(1)).alias("records"), F.sum("worth").cast("decimal(38,2)").alias("worth"))
            write_batch(summary.select(F.lit(run).alias("run"), "records", "worth"), f"{out}/summary", batch_id)

        return then

    for run in range(1, last):
        first = take_in(spark, data_dir, name, LANDINGS[:run], summarise(run))
    reset(spark, name)
    second = follow(spark, data_dir, name, summarise(last))

    schema = "run int, records bigint, worth decimal(38,2)"
    batches = read_sink(spark, f"{first}/summary", schema).unionByName(read_sink(spark, f"{second}/summary", schema))
    sums = batches.groupBy("run").agg(F.sum("records").alias("records"), F.sum("worth").alias("worth"))
    mode = F.when(F.col("run") == 1, "start").when(F.col("run") == last, "replay").otherwise("resume")
    runs = spark.range(1, last + 1).select(F.col("id").cast("int").alias("run")).withColumn("mode", mode)
    since_reset = Window.partitionBy(F.col("mode") == "replay").orderBy("run")
    return runs.join(sums, "run", "left").select(
        "run",
        "mode",
        F.coalesce("records", F.lit(0)).alias("records"),
        F.coalesce(F.sum("worth").over(since_reset), F.lit(0)).cast("double").alias("total_worth"),
    )
