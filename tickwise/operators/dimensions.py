"""Reference tables: the instrument dimension and index definitions.

Both are small and do not grow with the logs.  Index definitions are checked
before use; a malformed index is reported with its reason and left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INDEX_STATUSES = ("unequal_lengths", "duplicate_constituent", "unknown_constituent", "zero_divisor", "valid")


def symbol_dimension(instruments: DataFrame) -> DataFrame:
    """Instruments with ``valid``: ticker and code each name one instrument,
    and no code is another instrument's ticker (exact comparison)."""
    rows = instruments.withColumn("_row", F.monotonically_increasing_id())
    by_symbol = Window.partitionBy("symbol")
    by_code = Window.partitionBy("code")
    counted = rows.select(
        "*",
        F.count(F.lit(1)).over(by_symbol).alias("_n_symbol"),
        F.count(F.lit(1)).over(by_code).alias("_n_code"),
    )
    other = rows.select(F.col("symbol").alias("_other_symbol"), F.col("_row").alias("_other_row"))
    clash = (
        counted.join(other, (F.col("code") == F.col("_other_symbol")) & (F.col("_row") != F.col("_other_row")), "left")
        .groupBy(*instruments.columns, "_n_symbol", "_n_code", "_row")
        .agg(F.count("_other_row").alias("_n_clash"))
    )
    return clash.select(
        *instruments.columns,
        ((F.col("_n_symbol") == 1) & (F.col("_n_code") == 1) & (F.col("_n_clash") == 0)).alias("valid"),
    )


def index_definition_report(index_defs: DataFrame, instruments: DataFrame) -> DataFrame:
    """Each index with its status: the first failing check, else ``valid``."""
    listed = instruments.select(F.col("symbol").alias("_listed")).distinct()
    members = index_defs.select("index_name", F.explode_outer("constituents").alias("_member"))
    unknown = (
        members.join(listed, F.col("_member") == F.col("_listed"), "left")
        .groupBy("index_name")
        .agg(F.max(F.col("_listed").isNull() & F.col("_member").isNotNull() | F.col("_member").isNull()).alias("_unknown"))
    )
    n = F.size("constituents")
    status = (
        F.when(n != F.size("weights"), F.lit("unequal_lengths"))
        .when(F.size(F.array_distinct("constituents")) < n, F.lit("duplicate_constituent"))
        .when(F.coalesce(F.col("_unknown"), F.lit(False)) & (n > 0), F.lit("unknown_constituent"))
        .when(F.forall("weights", lambda w: w == 0), F.lit("zero_divisor"))
        .otherwise(F.lit("valid"))
    )
    return index_defs.join(unknown, "index_name", "left").select("index_name", status.alias("status"), n.alias("n_constituents"))


def index_constituents(index_defs: DataFrame, instruments: DataFrame, index_name: str | None = None) -> DataFrame:
    """One row per constituent of each well-formed index: ticker, weight,
    0-based position, base price and the index's base value.

    Indexes with unequal arrays, a repeated ticker or an unlisted ticker are
    rejected (see ``index_definition_report``); zero weights are kept.
    """
    report = index_definition_report(index_defs, instruments)
    usable = report.where(F.col("status").isin("valid", "zero_divisor")).select("index_name")
    defs = index_defs if index_name is None else index_defs.where(F.col("index_name") == F.lit(index_name))
    exploded = defs.join(usable, "index_name", "left_semi").select(
        "index_name",
        "base_value",
        F.posexplode(F.arrays_zip(F.col("constituents").alias("symbol"), F.col("weights").alias("weight"))).alias(
            "position", "_c"
        ),
    )
    prices = instruments.groupBy(F.col("symbol").alias("_listed")).agg(
        F.min_by("base_price", "listing_order").alias("base_price")
    )
    return exploded.join(prices, F.col("_c.symbol") == F.col("_listed"), "inner").select(
        "index_name",
        F.col("_listed").alias("symbol"),
        F.col("position").cast("int").alias("position"),
        F.col("_c.weight").alias("weight"),
        "base_price",
        "base_value",
    )


def index_divisor(constituents: DataFrame) -> DataFrame:
    """Σ(base price × weight) / base value per index, with the constituent count."""
    return (
        constituents.groupBy("index_name", "base_value")
        .agg(
            F.sum(F.col("base_price") * F.col("weight").cast("decimal(10,0)")).cast("decimal(38,2)").alias("base_sum"),
            F.count(F.lit(1)).alias("n_constituents"),
        )
        .select(
            "index_name",
            "base_sum",
            "base_value",
            F.try_divide(F.col("base_sum").cast("double"), F.col("base_value")).alias("divisor"),
            "n_constituents",
        )
    )
