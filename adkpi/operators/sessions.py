"""Sessions of ad events per user, campaign and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timetext import parse_minute_time

SESSION_KEY = ["user_id", "campaign_id", "date"]


def sessionize(ads: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each (user, campaign, date) into sessions at gaps longer than ``gap_minutes``.

    Rows need a user and an ``event_time`` that is exactly a valid
    ``yyyy-MM-dd HH:mm`` time.  Events are first collapsed to one row per
    group and minute (counts and cost sums, partial aggregation on the map
    side), so the ordering window sees at most 1,440 rows per group and day
    however hot a user is; a gap of exactly ``gap_minutes`` stays in the
    session.
    """
    ts = parse_minute_time(F.col("event_time"))
    events = ads.where(F.col("user_id").isNotNull()).withColumn("_ts", ts).where(F.col("_ts").isNotNull())
    minutes = events.groupBy(*SESSION_KEY, "_ts").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "impression").alias("impressions"),
        F.count_if(F.col("event_type") == "click").alias("clicks"),
        F.sum("cost").alias("cost"),
    )
    w = Window.partitionBy(*SESSION_KEY).orderBy("_ts")
    previous = F.lag("_ts").over(w)
    too_far = (F.col("_ts") - previous) > F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    starts = minutes.withColumn(
        "_new", F.when(previous.isNull() | too_far, F.lit(1)).otherwise(F.lit(0))
    )
    numbered = starts.withColumn(
        "_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*SESSION_KEY, "_session").agg(
        F.min("_ts").alias("session_start"),
        F.max("_ts").alias("session_end"),
        F.sum("events").cast("bigint").alias("events"),
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("cost").cast("decimal(22,4)").alias("cost"),
    ).drop("_session")
