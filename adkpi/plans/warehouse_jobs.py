"""Build a warehouse that outlives the session, and read its mart elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import mart as mart_ops
from ..schemas import AD_EVENT_LOG, MART, MART_COLUMNS, PAYMENT_LOG
from ..sources import landing
from ..sources.store import build_time
from ..sources.warehouse import Warehouse


def build(spark: SparkSession, root: str, lines: DataFrame) -> None:
    """Replace the warehouse's tables by what ``lines`` (all landing lines) give.

    Accepted lines become the raw logs, rejected ones are quarantined, and the
    mart is built from the logs as stored; ratios that do not fit are NULL.
    """
    new = Warehouse(spark, root).new_build()
    judged = new.write("judged_lines", landing.judged_lines(lines))
    ads, payments = (new.write(name, landing.accepted_rows(judged, name)) for name in (AD_EVENT_LOG, PAYMENT_LOG))
    new.write("quarantine", landing.quarantined(judged))
    new.write(MART, mart_ops.daily_campaign_kpi(ads, payments, build_time(), "null"))
    new.finish()


def open_mart(spark: SparkSession, root: str) -> DataFrame:
    """The stored mart of the latest finished build."""
    return Warehouse(spark, root).table(MART).select(*MART_COLUMNS)
