"""Prices carried along a shared time line: return correlations and indexes weighted by market cap.

Logs are first reduced to one row per ticker and point in time with map-side
aggregates.  Points are numbered by a bucketed scan, and a ticker's last state
is carried over the points at which it didn't change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.ordering import Scan, prefix_scan
from tickwise.operators.reports import utc_day
from tickwise.schemas import LOG_ORDER
from tickwise.session import materialize


def number_points(points: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column`` with ``n``, their number in order from 1."""
    numbered = prefix_scan(points.select(column).distinct(), [], [column], [Scan("n", "sum", F.lit(1))])
    return materialize(numbered.select(column, F.col("n").cast("bigint").alias("n")))


def carry_on(changes: DataFrame, last: int) -> DataFrame:
    """Repeat each ticker's row at every point up to its next one, or up to ``last``.

    ``changes`` has one row per ``symbol`` and ``n``.  ``changed`` tells the
    original rows from the repeated ones.
    """
    following = F.lead("n", 1, last + 1).over(Window.partitionBy("symbol").orderBy("n"))
    spans = changes.withColumn("_next", following).withColumnRenamed("n", "_from")
    rows = spans.withColumn("n", F.explode(F.sequence("_from", F.col("_next") - 1)))
    return rows.withColumn("changed", F.col("n") == F.col("_from")).drop("_from", "_next")


def return_correlation(valid: DataFrame, width: str = "1 hour") -> DataFrame:
    """Pearson correlation of the price returns of every two tickers that share two points or more.

    Points are the ends of the bars in which anything traded above 0; a ticker
    that didn't trade in one keeps its price there.  Returns are ratios of whole
    cents, so equal moves are equal numbers at any price.
    """
    closes = materialize(
        valid.where("price > 0")
        .groupBy("symbol", F.window("timestamp", width).end.alias("point"))
        .agg((F.max_by("price", F.struct(*LOG_ORDER)) * 100).cast("double").alias("cents"))
    )
    points = number_points(closes, "point")
    before = F.lag("cents").over(Window.partitionBy("symbol").orderBy("n"))
    moves = closes.join(points, "point").select("symbol", "n", (F.col("cents") / before - 1).alias("move"))
    # A first price has no return; from the next point on there is one, 0 without a trade.
    returns = materialize(
        carry_on(moves, points.count())
        .where("move is not null or not changed")
        .select("symbol", "n", F.when(F.col("changed"), F.col("move")).otherwise(0.0).alias("move"))
    )
    a = returns.select("n", F.col("symbol").alias("symbol_a"), F.col("move").alias("a"))
    b = returns.select("n", F.col("symbol").alias("symbol_b"), F.col("move").alias("b"))
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return (
        a.join(b, "n")
        .where("symbol_a < symbol_b")
        .groupBy("symbol_a", "symbol_b")
        .agg(F.count(F.lit(1)).alias("n"), F.when(varies, correlation).alias("correlation"))
        .where("n >= 2")
    )


def cap_weighted_index(valid: DataFrame, shares: DataFrame, constituents: DataFrame) -> DataFrame:
    """Level, market cap and divisor of every index at the end of each trading day.

    A day's move weighs prices by the share counts of the evening before, so a
    changed count moves the divisor and not the level.  Only constituents that
    had a price and shares by then take part.
    """
    order = F.struct(*LOG_ORDER)
    closes = materialize(
        valid.where("price > 0")
        .groupBy("symbol", utc_day("timestamp").alias("day"))
        .agg(F.max_by("price", order).alias("close"))
    )
    counts = shares.groupBy("symbol", utc_day("timestamp").alias("day")).agg(
        F.max_by(F.struct(F.when(F.col("shares") > 0, F.col("shares")).alias("shares")), order).alias("held")
    )
    days = number_points(closes.withColumn("day", F.unix_date("day")), "day").select(
        F.date_from_unix_date("day").alias("day"), "n"
    )
    last = days.count()
    # Counts of a day without trades hold from the next trading day on.
    line = days.select("day", "n").unionByName(counts.select("day").distinct(), allowMissingColumns=True)
    line = line.groupBy("day").agg(F.max("n").alias("n"))
    upcoming = F.min("n").over(Window.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing))
    line = line.select("day", upcoming.alias("n")).where("n is not null")
    changes = (
        closes.join(counts, ["symbol", "day"], "full_outer")
        .join(line, "day")
        .select("symbol", "day", "n", "close", "held")
        .unionByName(constituents.select("symbol", F.lit(1).cast("bigint").alias("n")).distinct(), allowMissingColumns=True)
        .groupBy("symbol", "n")
        .agg(F.max("close").alias("close"), F.max_by("held", F.when(F.col("held").isNotNull(), F.col("day"))).alias("held"))
    )
    by_day = Window.partitionBy("symbol").orderBy("n")
    state = changes.select(
        "symbol",
        "n",
        F.last("close", ignorenulls=True).over(by_day).alias("close"),
        F.last("held", ignorenulls=True).over(by_day)["shares"].cast("decimal(10,0)").alias("shares"),
    )
    daily = carry_on(state, last).where(F.col("n") <= last).select(
        "symbol", "n", "close", "shares", F.lag("close").over(by_day).alias("close_0"), F.lag("shares").over(by_day).alias("shares_0")
    )
    member = F.col("close_0").isNotNull() & F.col("shares_0").isNotNull()
    sums = (
        constituents.select("index_name", "symbol", "base_value")
        .join(daily, "symbol")
        .groupBy("index_name", "base_value", "n")
        .agg(
            F.count_if(member).alias("members"),
            F.sum(F.when(member, F.col("close") * F.col("shares_0"))).cast("double").alias("_now"),
            F.sum(F.col("close_0") * F.col("shares_0")).cast("double").alias("_before"),
            F.sum(F.col("close") * F.col("shares")).cast("double").alias("market_cap"),
        )
    )
    so_far = Window.partitionBy("index_name").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = F.when(F.col("members") > 0, F.col("_now") / F.col("_before")).otherwise(1.0)
    levels = sums.withColumn("level", F.col("base_value") * F.product(growth).over(so_far))
    return levels.join(days, "n").select(
        "index_name", "day", "level", "members", "market_cap", F.try_divide("market_cap", "level").alias("divisor")
    )
