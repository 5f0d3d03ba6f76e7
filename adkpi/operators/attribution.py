"""Crediting payments to clicks, and finding where lost revenue went missing.

``revenue_by_last_click`` is an as-of match: each payment meets the user's latest
click on the paid campaign, however old.  Clicks and payments are first collapsed
to one row per user, campaign and minute, then sorted into one sequence in which
the last click is carried forward.  Nothing is joined, so no payment can be lost or
repeated, and one user's sequence holds at most 1,440 clicks a day however hot the
user is.

``locate_revenue_drop`` searches all combinations of campaign, channel and country
for the narrowest ones that explain a day's drop.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timetext import parse_minute_time
from .mart import is_click, payment_sums

DIMENSIONS = ["campaign_id", "channel", "country"]
CREDIT_KEY = ["date", *DIMENSIONS, "has_click"]


def _totals() -> list[Column]:
    """Payment sums of rows that are sums already."""
    return [
        F.sum("payment_attempts").alias("payment_attempts"),
        F.sum("conversions").alias("conversions"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    ]


def _credit() -> Column:
    """A click's channel and country; of several the lowest sorts first, NULL last."""
    return F.struct(F.col("channel").isNull().alias("a"), "channel", F.col("country").isNull().alias("b"), "country")


def revenue_by_last_click(ads: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment sums per date, campaign and the channel and country of the user's last click.

    The click has the payment's user and campaign and lies not after it; of the
    clicks of one minute the lowest channel, then country wins.  Payments without
    user, campaign, exact ``yyyy-MM-dd HH:mm`` time or earlier click keep
    ``has_click`` false, so the sums over all rows are those of the payment log.
    """
    group = ["user_id", "campaign_id", "_ts"]
    clicks = (
        ads.where(is_click() & F.col("user_id").isNotNull() & F.col("campaign_id").isNotNull())
        .withColumn("_ts", parse_minute_time(F.col("event_time")))
        .where(F.col("_ts").isNotNull())
        .groupBy(*group)
        .agg(F.min(_credit()).alias("_click"))
    )
    # Without a user, payments of the rest share one group a campaign and day, which no window sees.
    timed = payments.withColumn("_ts", F.when(F.col("campaign_id").isNotNull(), parse_minute_time(F.col("payment_time"))))
    matchable = F.col("user_id").isNotNull() & F.col("_ts").isNotNull()
    grouped = (
        timed.withColumn("_user", F.when(matchable, F.col("user_id")))
        .withColumn("_ts", F.when(matchable, F.col("_ts")))
        .groupBy("date", F.col("_user").alias("user_id"), "campaign_id", "_ts")
        .agg(*payment_sums())
    )
    before = Window.partitionBy("user_id", "campaign_id").orderBy("_ts", F.col("_click").isNull())
    sequence = clicks.unionByName(grouped.where(F.col("user_id").isNotNull()), allowMissingColumns=True)
    matched = (
        sequence.withColumn("_click", F.last("_click", ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("payment_attempts").isNotNull())
        .drop("user_id", "_ts")
    )
    rest = grouped.where(F.col("user_id").isNull()).drop("user_id", "_ts")
    return (
        matched.unionByName(rest, allowMissingColumns=True)
        .select("date", "campaign_id", F.col("_click.channel").alias("channel"), F.col("_click.country").alias("country"),
                F.col("_click").isNotNull().alias("has_click"), "payment_attempts", "conversions", "revenue")
        .groupBy(*CREDIT_KEY)
        .agg(*_totals())
    )


def locate_revenue_drop(credited: DataFrame, least_fall: float = 0.1, unexplained: float = 0.2) -> DataFrame:
    """The narrowest segments that explain each day's revenue drop.

    ``credited`` is the stored result of ``revenue_by_last_click``.  A date counts
    if its revenue fell by a share ``f`` of at least ``least_fall`` against the
    preceding day's.  A segment (all revenue, or that with given values in one to
    three dimensions; NULL is a value) explains the drop if what lies outside it
    fell by no more than ``f * unexplained``.  Segments that contain a narrower
    explaining one are left out.
    """
    daily = (
        credited.where(F.col("date").isNotNull())
        .groupBy("date", *DIMENSIONS)
        .agg(F.sum("revenue").alias("amount"))
    )
    zero = F.lit(0).cast("decimal(38,2)")
    # Every amount counts on its own date and as the past of the following one.
    both_days = daily.select(
        F.inline(F.array(
            F.struct("date", F.col("amount").cast("decimal(38,2)").alias("revenue"), zero.alias("previous"), F.lit(1).alias("own")),
            F.struct(F.date_add("date", 1).alias("date"), zero.alias("revenue"), F.col("amount").cast("decimal(38,2)").alias("previous"), F.lit(0).alias("own")),
        )),
        *DIMENSIONS,
    )
    sums = [F.sum(c).cast("decimal(38,2)").alias(c) for c in ("revenue", "previous")]
    total, past = F.col("total").cast("double"), F.col("past").cast("double")
    days = (
        both_days.groupBy("date").agg(*sums, F.max("own").alias("own"))
        .where("own = 1 AND previous > 0")
        .select("date", F.col("revenue").alias("total"), F.col("previous").alias("past"))
        .withColumn("fall", (past - total) / past)
        .where(F.col("fall") >= least_fall)
    )
    # One row a date with a drop: far smaller than the segments.
    dropped = both_days.join(F.broadcast(days), "date")
    subsets = [list(c) for n in range(len(DIMENSIONS) + 1) for c in combinations(DIMENSIONS, n)]
    segments = (
        dropped.groupingSets(
            [["date", "total", "past", "fall", *s] for s in subsets], "date", "total", "past", "fall", *DIMENSIONS
        )
        .agg(*sums, *[(1 - F.grouping(d)).cast("int").alias(f"_{d}") for d in DIMENSIONS])
    )
    outside, outside_before = F.col("total") - F.col("revenue"), F.col("past") - F.col("previous")
    explaining = segments.where(
        outside.cast("double") >= (1 - F.col("fall") * unexplained) * outside_before.cast("double")
    )
    # Each explaining segment also names all wider ones that hold it.
    flags = [f"_{d}" for d in DIMENSIONS]
    wider = F.array(*[F.struct(*[F.lit(int(d in s)).alias(f"_w{d}") for d in DIMENSIONS]) for s in subsets])
    named = (
        explaining.select("*", F.inline(wider))
        .where(" AND ".join(f"_w{d} <= _{d}" for d in DIMENSIONS))
        .withColumn("itself", F.expr(" AND ".join(f"_w{d} = _{d}" for d in DIMENSIONS)))
        .select("date", *[F.when(F.col(f"_w{d}") == 1, F.col(d)).alias(d) for d in DIMENSIONS],
                *[F.col(f"_w{d}").alias(f"_{d}") for d in DIMENSIONS], "itself", "revenue", "previous")
    )
    narrowest = (
        named.groupBy("date", *DIMENSIONS, *flags)
        .agg(F.every("itself").alias("narrowest"), F.max("revenue").alias("revenue"), F.max("previous").alias("previous"))
        .where("narrowest")
    )
    fixed = F.concat_ws("+", *[F.when(F.col(f"_{d}") == 1, F.lit(d)) for d in DIMENSIONS])
    return narrowest.select(
        "date", F.when(fixed == "", F.lit("all")).otherwise(fixed).alias("dimensions"), *DIMENSIONS, "revenue", "previous"
    )
