"""The daily campaign KPI mart.

One row per ``(date, campaign_id, channel, country)`` of the ad log.  Ad
events are aggregated on those four keys; payments on ``(date, campaign_id)``
only, and the two are left-joined on the two shared keys.  Consequences
that are part of the mart's definition:

* Payments fan out: every channel and country row of a campaign-day carries
  that day's *whole* attempts, conversions and revenue, so summing revenue
  over mart rows overcounts whenever a campaign-day has several rows.
* Payments of a campaign-day without ad rows are lost (left join).
* NULL keys form groups of their own but never join.
* Flags match exactly: only ``'impression'``/``'click'`` count as such and
  only ``success_yn = 'Y'`` is a conversion; other event types still add cost.
* Repeated rows count each time; nothing is de-duplicated, no time is parsed.

Both sides are aggregated before the join (partial aggregation happens
map-side, so a hot campaign costs one row per task, not a skewed shuffle),
and the join then pairs a handful of 4-key rows with one 2-key row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ratios import (
    conversion_rate,
    ctr,
    payment_success_rate,
    ratio_overflows,
    roas,
    store_ratio,
)
from ..schemas import CAMPAIGN_DAY, MART_COLUMNS, MART_KEY, RATIO_COLUMNS



def is_impression() -> Column:
    """Event type exactly 'impression' (case and spaces matter)."""
    return F.col("event_type") == F.lit("impression")


def is_click() -> Column:
    """Event type exactly 'click'."""
    return F.col("event_type") == F.lit("click")


def is_success() -> Column:
    """Payment flag exactly 'Y'; any other value, NULL included, is a failed attempt."""
    return F.col("success_yn") == F.lit("Y")


def ad_daily(ads: DataFrame) -> DataFrame:
    """Impressions, clicks and total cost per date, campaign, channel and country.

    ``cost`` sums every row of the group (any event type) and is NULL when all
    of the group's costs are NULL.
    """
    return ads.groupBy(*MART_KEY).agg(
        F.count_if(is_impression()).alias("impressions"),
        F.count_if(is_click()).alias("clicks"),
        F.sum("cost").alias("cost"),
    )


def payment_sums() -> list[Column]:
    """Attempts, conversions and successful revenue of payment rows.

    Every row is an attempt, conversions are rows with ``success_yn = 'Y'``
    exactly, and revenue sums their amounts with NULL counted as 0.
    """
    amounts = F.sum(F.when(is_success(), F.coalesce(F.col("amount"), F.lit(0))))
    return [
        F.count(F.lit(1)).alias("payment_attempts"),
        F.count_if(is_success()).alias("conversions"),
        F.coalesce(amounts, F.lit(0)).cast("decimal(22,2)").alias("revenue"),
    ]


def pay_daily(payments: DataFrame) -> DataFrame:
    """Payment sums per date and campaign."""
    return payments.groupBy(*CAMPAIGN_DAY).agg(*payment_sums())


def join_ad_payments(ad: DataFrame, pay: DataFrame) -> DataFrame:
    """Left-join campaign-day payments onto every ad row of that campaign-day.

    Equality on both keys, so NULL dates or campaigns never match, and missing
    payment figures become 0 (cost is left as it is).
    """
    joined = ad.join(pay, on=CAMPAIGN_DAY, how="left")
    return joined.select(
        *MART_KEY,
        "impressions",
        "clicks",
        F.coalesce("payment_attempts", F.lit(0)).alias("payment_attempts"),
        F.coalesce("conversions", F.lit(0)).alias("conversions"),
        F.coalesce("revenue", F.lit(0).cast("decimal(22,2)")).alias("revenue"),
        "cost",
    )


def measures(ad: DataFrame, pay: DataFrame) -> DataFrame:
    """Mart rows before storing, from ad sums by four keys and payment sums by campaign-day.

    Counts, exact money sums and the four unrounded double ratios.
    """
    joined = join_ad_payments(ad, pay)
    return joined.select(
        *MART_KEY,
        "impressions",
        "clicks",
        "payment_attempts",
        "conversions",
        "revenue",
        "cost",
        ctr("clicks", "impressions").alias("ctr"),
        payment_success_rate("conversions", "payment_attempts").alias("payment_success_rate"),
        conversion_rate("conversions", "clicks").alias("conversion_rate"),
        roas("revenue", "cost").alias("roas"),
    )


def mart_measures(ads: DataFrame, payments: DataFrame) -> DataFrame:
    """Mart rows before storing, straight from the two logs."""
    return measures(ad_daily(ads), pay_daily(payments))


def updated_at_literal(at: str) -> Column:
    """One build time, as ``timestamp_ntz``, shared by every row of a build."""
    return F.lit(at).cast("timestamp_ntz")


def store_mart(measures: DataFrame, at: str, on_overflow: str = "fail") -> DataFrame:
    """Cast mart measures to the stored column types, in the mart's column order.

    Ratios are rounded half away from zero to six places; see ``store_ratio``
    for what happens to a ratio that does not fit.
    """
    return measures.select(
        "date",
        "campaign_id",
        "channel",
        "country",
        F.col("impressions").cast("bigint").alias("impressions"),
        F.col("clicks").cast("bigint").alias("clicks"),
        store_ratio("ctr", on_overflow).alias("ctr"),
        F.col("payment_attempts").cast("bigint").alias("payment_attempts"),
        F.col("conversions").cast("bigint").alias("conversions"),
        store_ratio("payment_success_rate", on_overflow).alias("payment_success_rate"),
        F.col("revenue").cast("decimal(18,2)").alias("revenue"),
        F.col("cost").cast("decimal(18,4)").alias("cost"),
        store_ratio("conversion_rate", on_overflow).alias("conversion_rate"),
        store_ratio("roas", on_overflow).alias("roas"),
        updated_at_literal(at).alias("updated_at"),
    ).select(*MART_COLUMNS)


def daily_campaign_kpi(
    ads: DataFrame, payments: DataFrame, at: str, on_overflow: str = "fail"
) -> DataFrame:
    """The KPI mart over both logs, stamped with build time ``at``.

    ``on_overflow="fail"`` (the faithful build) raises when a rounded ratio
    reaches 1,000,000; ``"null"`` (the lenient build) stores NULL for it.
    """
    return store_mart(mart_measures(ads, payments), at, on_overflow)


def ratio_overflow_rows(ads: DataFrame, payments: DataFrame) -> DataFrame:
    """Mart rows and ratio names whose rounded value does not fit ``decimal(12,6)``.

    ``value`` is the unrounded double ratio; ``revenue`` and ``cost`` are the
    row's stored money values.  No rows means the faithful build succeeds.
    """
    m = mart_measures(ads, payments)
    entries = F.array(
        *[F.struct(F.lit(r).alias("ratio"), F.col(r).alias("value")) for r in RATIO_COLUMNS]
    )
    return (
        m.select(
            *MART_KEY,
            F.col("revenue").cast("decimal(18,2)").alias("revenue"),
            F.col("cost").cast("decimal(18,4)").alias("cost"),
            F.inline(entries),
        )
        .where(ratio_overflows(F.col("value")))
        .select(*MART_KEY, "ratio", "value", "revenue", "cost")
    )


def campaign_day_payments(payments: DataFrame, ads: DataFrame) -> DataFrame:
    """Each payment campaign-day once, with whether ads ran that campaign-day.

    Unlike the mart, revenue here is not repeated per channel or country, so
    its total equals the log's successful revenue.  ``has_ad_rows`` needs an
    ad row with the same non-NULL date and campaign.
    """
    ad_days = (
        ads.where(F.col("date").isNotNull() & F.col("campaign_id").isNotNull())
        .select(*CAMPAIGN_DAY)
        .distinct()
        .withColumn("has_ad_rows", F.lit(True))
    )
    pay = pay_daily(payments)
    return pay.join(ad_days, on=CAMPAIGN_DAY, how="left").select(
        *CAMPAIGN_DAY,
        "payment_attempts",
        "conversions",
        "revenue",
        (F.col("conversions").cast("double") / F.col("payment_attempts").cast("double")).alias(
            "payment_success_rate"
        ),
        F.coalesce("has_ad_rows", F.lit(False)).alias("has_ad_rows"),
    )
