"""Readers for the Parquet tables a deployment provides, one file set per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.schema import CONSUMERS_SCHEMA, ENVELOPE_SCHEMA
from tidemark.session import use_utc


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``folder``."""
    use_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def read_consumer_events(spark: SparkSession, folder: str) -> DataFrame:
    """The raw event envelope, read with its fixed schema (no inference pass)."""
    use_utc(spark)
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(table_path(folder, "consumer_events"))


def read_consumer_state(spark: SparkSession, folder: str) -> DataFrame:
    """The consumers table as a previous load left it, with the table's schema."""
    use_utc(spark)
    return spark.read.schema(CONSUMERS_SCHEMA).parquet(table_path(folder, "consumer_state"))
