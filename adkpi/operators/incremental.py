"""Merging later log rows into an existing mart, one campaign-day at a time.

A mart row depends only on the ad rows of its four keys and the payments of
its ``(date, campaign_id)``.  So when new rows arrive, exactly the
campaign-days they touch need recomputing; every other row, and its
``updated_at``, stays.  Keys are matched NULL-safely here because a NULL
date or campaign is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import CAMPAIGN_DAY, MART_COLUMNS
from .mart import daily_campaign_kpi


def _same_day(left: DataFrame, right: DataFrame):
    return (left["date"].eqNullSafe(right["date"])) & (left["campaign_id"].eqNullSafe(right["campaign_id"]))


def touched_campaign_days(new_ads: DataFrame, new_payments: DataFrame) -> DataFrame:
    """Distinct ``(date, campaign_id)`` of the new rows of either log."""
    return new_ads.select(*CAMPAIGN_DAY).unionByName(new_payments.select(*CAMPAIGN_DAY)).distinct()


def recompute_campaign_days(
    ads: DataFrame, payments: DataFrame, touched: DataFrame, at: str, on_overflow: str = "null"
) -> DataFrame:
    """Mart rows of the touched campaign-days, from all rows of both logs.

    The touched dates filter the logs where they are read; single campaigns
    are picked after the logs have been added up, so a campaign with very many
    rows never meets a join.
    """
    dates = [r["date"] for r in touched_dates(touched).collect()]
    of_dates = F.col("date").isin([d for d in dates if d is not None])
    if None in dates:
        of_dates = of_dates | F.col("date").isNull()
    mart = daily_campaign_kpi(ads.where(of_dates), payments.where(of_dates), at, on_overflow)
    return mart.join(touched, _same_day(mart, touched), "left_semi")


def merged_rows(existing: DataFrame, recomputed: DataFrame, touched: DataFrame) -> DataFrame:
    """Existing rows of untouched campaign-days plus the recomputed ones."""
    kept = existing.join(touched, _same_day(existing, touched), "left_anti")
    return kept.select(*MART_COLUMNS).unionByName(recomputed.select(*MART_COLUMNS))


def touched_dates(touched: DataFrame) -> DataFrame:
    return touched.select("date").distinct()


def rows_of_dates(df: DataFrame, dates: DataFrame) -> DataFrame:
    return df.join(dates, df["date"].eqNullSafe(dates["date"]), "left_semi")


def time_before(column: str, bound: str):
    """Rows whose time text is not NULL and sorts below ``bound`` as text."""
    return F.col(column).isNotNull() & (F.col(column) < F.lit(bound))
