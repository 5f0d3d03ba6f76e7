"""Model input per campaign: totals, largest anomalies and diagnosed patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .explore import SUMMARY_COLUMNS, rate_columns, sum_columns

_ANOMALY_TYPE = "array<struct<date:date,metric:string,value:double,previous:double,change:double>>"
_PATTERN_TYPE = "array<struct<date:date,pattern:string>>"


def campaign_summaries(mart: DataFrame) -> DataFrame:
    """Per non-NULL campaign: the period summary over its dated rows (zeros if none)."""
    campaigns = mart.where(F.col("campaign_id").isNotNull())
    ids = campaigns.select("campaign_id").distinct()
    sums = campaigns.where(F.col("date").isNotNull()).groupBy("campaign_id").agg(*sum_columns())
    zero = {"impressions": "bigint", "clicks": "bigint", "revenue": "double", "cost": "double",
            "conversions": "bigint"}
    filled = ids.join(sums, "campaign_id", "left").select(
        "campaign_id", *[F.coalesce(F.col(c), F.lit(0).cast(t)).alias(c) for c, t in zero.items()]
    )
    return filled.select("campaign_id", F.struct(*SUMMARY_COLUMNS[:5], *rate_columns()).alias("summary"))


def largest_anomalies(anomalies: DataFrame, n: int = 10) -> DataFrame:
    """Per key, the ``n`` anomalies with the largest absolute change (ties: date, metric)."""
    w = Window.partitionBy("key").orderBy(F.abs("change").desc(), F.col("date").asc(), F.col("metric").asc())
    top = anomalies.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    listed = top.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("_rank", "date", "metric", "value", "previous", "change"))).alias("_a")
    )
    return listed.select(
        F.col("key").alias("campaign_id"),
        F.transform("_a", lambda s: s.dropFields("_rank")).alias("anomalies"),
    )


def pattern_lists(patterns: DataFrame) -> DataFrame:
    """Per campaign, every diagnosed (date, pattern), ordered by date then pattern."""
    return patterns.groupBy("campaign_id").agg(
        F.sort_array(F.collect_list(F.struct("date", "pattern"))).alias("patterns")
    )


def build_llm_context(mart: DataFrame, anomalies: DataFrame, patterns: DataFrame, n: int = 10) -> DataFrame:
    """One row per campaign: summary struct, top-n anomalies and all patterns.

    Lists are bounded per campaign (n anomalies; at most three patterns per
    day), and empty rather than NULL when nothing qualifies.
    """
    out = (
        campaign_summaries(mart)
        .join(largest_anomalies(anomalies, n), "campaign_id", "left")
        .join(pattern_lists(patterns), "campaign_id", "left")
    )
    return out.select(
        "campaign_id",
        "summary",
        F.coalesce("anomalies", F.array().cast(_ANOMALY_TYPE)).alias("anomalies"),
        F.coalesce("patterns", F.array().cast(_PATTERN_TYPE)).alias("patterns"),
    )
