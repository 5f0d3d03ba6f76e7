"""Where mart revenue and payment-log revenue part ways.

Mart revenue differs from the log's successful revenue for two reasons:
payments of campaign-days without ad rows are lost (orphans), and payments
repeat on every channel and country row of their campaign-day (fan-out).
Repeated payment rows and retried orders count each time in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import CAMPAIGN_DAY, PAYMENT_SCHEMA
from .mart import is_success, pay_daily


def _ad_campaign_days(ads: DataFrame) -> DataFrame:
    return (
        ads.where(F.col("date").isNotNull() & F.col("campaign_id").isNotNull())
        .select(*CAMPAIGN_DAY)
        .distinct()
    )


def orphan_payment_groups(ads: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment campaign-days with no ad row of the same non-NULL date and campaign.

    Groups with a NULL date or campaign never match and are always listed.
    """
    pay = pay_daily(payments)
    return pay.join(_ad_campaign_days(ads), on=CAMPAIGN_DAY, how="left_anti").select(
        *CAMPAIGN_DAY, "payment_attempts", "conversions", "revenue"
    )


def revenue_reconciliation(ads: DataFrame, payments: DataFrame, mart: DataFrame) -> DataFrame:
    """Per date: log revenue, mart revenue, orphan revenue and the fan-out excess."""
    success_amount = F.when(is_success(), F.coalesce(F.col("amount"), F.lit(0))).otherwise(F.lit(0))
    log_rev = (
        payments.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.sum(success_amount).alias("log_revenue"))
    )
    orphans = (
        orphan_payment_groups(ads, payments)
        .where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.sum("revenue").alias("orphan_revenue"))
    )
    mart_rev = mart.where(F.col("date").isNotNull()).groupBy("date").agg(F.sum("revenue").alias("mart_revenue"))
    out = log_rev.join(mart_rev, "date", "full").join(orphans, "date", "left")
    dec = "decimal(38,2)"
    log_r = F.coalesce(F.col("log_revenue"), F.lit(0)).cast(dec)
    mart_r = F.coalesce(F.col("mart_revenue"), F.lit(0)).cast(dec)
    orphan_r = F.coalesce(F.col("orphan_revenue"), F.lit(0)).cast(dec)
    return out.select(
        "date",
        log_r.alias("log_revenue"),
        mart_r.alias("mart_revenue"),
        orphan_r.alias("orphan_revenue"),
        (mart_r - (log_r - orphan_r)).cast(dec).alias("fanout_excess"),
    )


def duplicate_orders(payments: DataFrame) -> DataFrame:
    """Order ids on two or more payment rows, with how many rows differ.

    Rows are first grouped on all eight columns (NULL equal to NULL), so the
    distinct count needs no per-order set; both steps aggregate map-side.
    """
    columns = [f.name for f in PAYMENT_SCHEMA.fields]
    per_row = (
        payments.where(F.col("order_id").isNotNull())
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    per_order = per_row.groupBy("order_id").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.sum(F.when(is_success(), F.col("_copies")).otherwise(F.lit(0))).cast("bigint").alias("successes"),
        F.coalesce(
            F.sum(F.when(is_success(), F.coalesce(F.col("amount"), F.lit(0)) * F.col("_copies"))), F.lit(0)
        ).cast("decimal(22,2)").alias("success_amount"),
    )
    return per_order.where(F.col("rows") >= 2)
