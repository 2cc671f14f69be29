"""The instrument and index-definition tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.schemas import INDEX_DEFS, INSTRUMENTS


def read_instruments(spark: SparkSession, path: str) -> DataFrame:
    """Instrument table: ticker, payload code, company name, listing order, base price and shares."""
    return spark.read.schema(INSTRUMENTS).parquet(path)


def read_index_defs(spark: SparkSession, path: str) -> DataFrame:
    """Index definitions: constituents, their fixed weights and the base level."""
    return spark.read.schema(INDEX_DEFS).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
