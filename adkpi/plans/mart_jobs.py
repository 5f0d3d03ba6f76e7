"""Jobs that build, store and read the KPI mart."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import formatting
from ..operators import explore
from ..operators import mart as mart_ops
from ..schemas import RATIO_COLUMNS
from ..sources.logs import read_logs
from ..sources.store import Workspace, build_time
from ..sources.tables import create_tables, write_mart

log = logging.getLogger(__name__)


def lenient_mart(spark: SparkSession, base_dir: str, at: str | None = None) -> DataFrame:
    """The mart over both logs with NULL for ratios too large to store (not written)."""
    ads, payments = read_logs(spark, base_dir)
    return mart_ops.daily_campaign_kpi(ads, payments, at or build_time(), on_overflow="null")


def stored_lenient_mart(spark: SparkSession, ws: Workspace, base_dir: str) -> DataFrame:
    """Build the lenient mart once into the run folder and read it from there.

    Jobs that read the mart several times (per-request slices, payloads,
    context) use this instead of letting every branch rebuild it from the
    logs; the mart is far smaller than the logs it summarises.
    """
    return ws.write_parquet(lenient_mart(spark, base_dir), "mart")


def build_mart(spark: SparkSession, ws: Workspace, ads: DataFrame, payments: DataFrame,
               on_overflow: str = "fail", at: str | None = None) -> DataFrame:
    """Build the mart, replace the stored mart with it and return the stored table."""
    create_tables(spark, ws)
    mart = mart_ops.daily_campaign_kpi(ads, payments, at or build_time(), on_overflow=on_overflow)
    stored = write_mart(spark, ws, mart)
    if on_overflow == "null":
        nulled = stored.select(
            sum(F.count_if(F.col(c).isNull()) for c in RATIO_COLUMNS).alias("n")
        ).first()["n"]
        log.info("mart build stored %d ratios as NULL because they overflowed", nulled)
    return stored


def daily_campaign_kpi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Faithful mart build: replaces the stored mart, fails on a ratio overflow."""
    ws = Workspace(spark, "mart")
    ads, payments = read_logs(spark, base_dir)
    return build_mart(spark, ws, ads, payments, on_overflow="fail")


def daily_campaign_kpi_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lenient mart build: ratios that do not fit are stored as NULL."""
    ws = Workspace(spark, "mart")
    ads, payments = read_logs(spark, base_dir)
    return build_mart(spark, ws, ads, payments, on_overflow="null")


def campaign_day_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the campaign-day payment base table and return it."""
    ws = Workspace(spark, "payments")
    ads, payments = read_logs(spark, base_dir)
    return ws.write_parquet(mart_ops.campaign_day_payments(payments, ads), "campaign_day_payments")


def ratio_overflow_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mart rows and ratios too large for decimal(12,6), which make the faithful build fail."""
    ads, payments = read_logs(spark, base_dir)
    return mart_ops.ratio_overflow_rows(ads, payments)


def scan_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored (lenient) mart in display order with its row number."""
    ws = Workspace(spark, "mart")
    ads, payments = read_logs(spark, base_dir)
    stored = build_mart(spark, ws, ads, payments, on_overflow="null")
    return explore.number_in_display_order(stored)


# --- dashboard over the unfiltered or sliced mart ---------------------------

# The dashboard state used by the slice examples: two weeks of search traffic in Korea.
SLICE_START, SLICE_END, SLICE_CHANNEL, SLICE_COUNTRY = "2025-09-10", "2025-09-24", "search", "KR"


def _slice(mart: DataFrame) -> DataFrame:
    return explore.detail_table(mart, SLICE_START, SLICE_END, channel=SLICE_CHANNEL, country=SLICE_COUNTRY)


def date_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last business date of the unfiltered mart."""
    return explore.date_bounds(lenient_mart(spark, base_dir))


def dimension_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct channels, campaigns and countries of the mart, the filter choices."""
    return explore.dimension_values(lenient_mart(spark, base_dir))


def detail_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mart rows of the example dashboard state: two weeks of search traffic in Korea."""
    return _slice(lenient_mart(spark, base_dir))


def mart_has_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row telling whether the mart and the example slice have rows (one pass)."""
    m = lenient_mart(spark, base_dir)
    cond = explore.slice_condition(SLICE_START, SLICE_END, channel=SLICE_CHANNEL, country=SLICE_COUNTRY)
    return m.agg(
        (F.count(F.lit(1)) > 0).alias("mart_has_rows"),
        (F.count_if(cond) > 0).alias("slice_has_rows"),
    )


def kpi_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline cards of the default state: full period, no filters."""
    return explore.kpi_cards(explore.filter_date_range(lenient_mart(spark, base_dir)))


def format_kpi_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The default dashboard's headline cards as display text."""
    return formatting.format_kpi_cards(kpi_cards(spark, base_dir))


def period_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five sums and three rates of the example dashboard slice in one row."""
    return explore.period_summary(_slice(lenient_mart(spark, base_dir)))


# The campaign whose trend the trend example follows.
TREND_CAMPAIGN = "C0000001"


def daily_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily revenue, cost, volume and rates of one campaign, recomputed from daily sums."""
    m = lenient_mart(spark, base_dir)
    return explore.daily_trend(explore.filter_dimensions(m, campaign=TREND_CAMPAIGN))


def metric_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The series of the default dashboard's three trend charts."""
    return explore.metric_series(explore.daily_trend(lenient_mart(spark, base_dir)))


def top_by_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten campaigns with the highest revenue over the dated mart."""
    return explore.top_by(explore.filter_date_range(lenient_mart(spark, base_dir)), "campaign_id")


def top_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten channels with the highest revenue over the dated mart."""
    return explore.top_by(explore.filter_date_range(lenient_mart(spark, base_dir)), "channel")


def top_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries ranked by revenue over October 2025."""
    m = explore.filter_date_range(lenient_mart(spark, base_dir), "2025-10-01", "2025-10-31")
    return explore.top_by(m, "country")


# The day of the assistant's worked example.
ROAS_DAY = "2025-10-15"


def top_campaigns_by_roas(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten campaigns with the highest return on ad spend on one day."""
    return explore.top_campaigns_by_roas(lenient_mart(spark, base_dir), ROAS_DAY, n=10)
