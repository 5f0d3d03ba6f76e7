"""Jobs that store logs and the mart: date partitions, CSV export, merges, rebuilds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import incremental
from ..operators import mart as mart_ops
from ..schemas import AD_EVENT_LOG, LOG_SCHEMAS, MART_SCHEMA, MONEY_COLUMN, PAYMENT_LOG
from ..sources import exports
from ..sources.logs import read_logs
from ..sources.store import Workspace, build_time
from .mart_jobs import build_mart, lenient_mart

# The last two business dates, rewritten to show that a rewrite touches only them.
REWRITE_DATES = ["2025-10-30", "2025-10-31"]


def partition_summary(df: DataFrame, log_name: str) -> DataFrame:
    """Rows and money per date of one log (NULL date included)."""
    money = MONEY_COLUMN[log_name]
    return df.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(money).cast("decimal(38,4)").alias("money")
    ).select(F.lit(log_name).alias("log"), "date", "rows", "money")


def write_partitioned_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store both logs by date, rewrite the last two dates, and summarise what was read back."""
    ws = Workspace(spark, "partitioned")
    ads, payments = read_logs(spark, base_dir)
    out = None
    for name, df in ((AD_EVENT_LOG, ads), (PAYMENT_LOG, payments)):
        path = ws.path("logs", name)
        exports.write_partitioned(df, path)
        exports.write_partitioned(df, path, dates=REWRITE_DATES)
        back = partition_summary(exports.read_partitioned(spark, path, LOG_SCHEMAS[name]), name)
        out = back if out is None else out.unionByName(back)
    return out


def mart_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the lenient mart as CSV and read it back with the mart's types."""
    ws = Workspace(spark, "csv")
    mart = ws.write_parquet(lenient_mart(spark, base_dir), "mart")
    path = ws.path("export", "mart_csv")
    exports.write_csv(mart, path)
    return exports.read_csv(spark, path, MART_SCHEMA)


def merge_into_store(
    spark: SparkSession,
    ws: Workspace,
    mart_path: str,
    ads: DataFrame,
    payments: DataFrame,
    new_ads: DataFrame,
    new_payments: DataFrame,
    at: str,
) -> None:
    """Recompute the campaign-days ``new_ads``/``new_payments`` touch and rewrite their dates.

    ``ads`` and ``payments`` are the logs including the new rows.  Only the
    date partitions holding a touched campaign-day are rewritten (dynamic
    partition overwrite); their untouched rows keep their ``updated_at``.
    The rows to write are checkpointed first because they are read from the
    partitions they replace.
    """
    touched = ws.checkpoint(incremental.touched_campaign_days(new_ads, new_payments))
    existing = exports.read_partitioned(spark, mart_path, MART_SCHEMA)
    current = incremental.rows_of_dates(existing, incremental.touched_dates(touched))
    recomputed = incremental.recompute_campaign_days(ads, payments, touched, at)
    rows = ws.checkpoint(incremental.merged_rows(current, recomputed, touched))
    exports.replace_partitions(rows, mart_path)


# Rows whose time text sorts below this form the first batch of the merge example.
UPSERT_SPLIT = "2025-10-25"


def upsert_mart_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the mart from the first batch, then merge the second batch into it."""
    ws = Workspace(spark, "upsert")
    ads, payments = read_logs(spark, base_dir)
    first_ads = ads.where(incremental.time_before("event_time", UPSERT_SPLIT))
    first_pay = payments.where(incremental.time_before("payment_time", UPSERT_SPLIT))
    later_ads = ads.where(~incremental.time_before("event_time", UPSERT_SPLIT))
    later_pay = payments.where(~incremental.time_before("payment_time", UPSERT_SPLIT))
    mart_path = ws.path("tables", "mart_by_date")
    first = mart_ops.daily_campaign_kpi(first_ads, first_pay, build_time(), on_overflow="null")
    first.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(mart_path)
    merge_into_store(spark, ws, mart_path, ads, payments, later_ads, later_pay, build_time())
    return exports.read_partitioned(spark, mart_path, MART_SCHEMA)


def rebuild_mart(spark: SparkSession, ws: Workspace, ads: DataFrame, payments: DataFrame) -> DataFrame:
    """Rebuild the stored mart (lenient) so a stopped earlier run leaves no trace.

    The new mart is written to a fresh folder and swapped in only when
    complete, so rerunning after any stop simply builds again.
    """
    return build_mart(spark, ws, ads, payments, on_overflow="null")
