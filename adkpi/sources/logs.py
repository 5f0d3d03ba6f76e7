"""Reading the typed logs and request tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import AD_EVENT_LOG, AD_EVENT_SCHEMA, PAYMENT_LOG, PAYMENT_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_ad_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ad event log with its pinned column order and types."""
    df = read_table(spark, base_dir, AD_EVENT_LOG)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in AD_EVENT_SCHEMA.fields])


def read_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The payment log with its pinned column order and types."""
    df = read_table(spark, base_dir, PAYMENT_LOG)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in PAYMENT_SCHEMA.fields])


def read_logs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_ad_events(spark, base_dir), read_payments(spark, base_dir)
