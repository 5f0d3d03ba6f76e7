"""Jobs over the lenient mart: request batches, KPI changes, anomalies,
diagnoses, model context, sessions, reconciliation and quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import attribution, changes, context, quality, reconcile, requests, sessions
from ..schemas import AD_EVENT_LOG, AD_EVENT_SCHEMA, PAYMENT_LOG, PAYMENT_SCHEMA
from ..sources.logs import read_logs, read_table
from ..sources.store import Workspace
from .mart_jobs import lenient_mart, stored_lenient_mart


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "insight_requests")


def _mart_once(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return stored_lenient_mart(spark, Workspace(spark, name), base_dir)


def period_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each saved request's effective period as yyyy-MM-dd text (NULL bounds become the mart's first/last date)."""
    return requests.period_labels(_requests(spark, base_dir), _mart_once(spark, base_dir, "requests"))


def request_kpi_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five headline cards of every saved request's slice, zeros for an empty slice."""
    return requests.request_kpi_cards(_requests(spark, base_dir), _mart_once(spark, base_dir, "requests"))


def request_daily_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per saved request and date present in its slice: sums and rates of that day."""
    return requests.request_daily_trend(_requests(spark, base_dir), _mart_once(spark, base_dir, "requests"))


def insight_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per saved dashboard state, the nested payload a report is written from."""
    return requests.insight_payloads(_requests(spark, base_dir), _mart_once(spark, base_dir, "payloads"))


# --- day-over-day changes ----------------------------------------------------


def kpi_changes_by_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-over-day value, previous value and change rate of ten KPIs per campaign."""
    return changes.kpi_changes(lenient_mart(spark, base_dir), "campaign")


def kpi_changes_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-over-day changes of ten KPIs per channel, payments once per campaign-day."""
    return changes.kpi_changes(lenient_mart(spark, base_dir), "channel")


def kpi_changes_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-over-day changes of ten business-wide KPIs (key 'all')."""
    return changes.kpi_changes(lenient_mart(spark, base_dir), "date")


def _anomalies(spark: SparkSession, base_dir: str, by: str) -> DataFrame:
    """Write the anomaly candidates table for ``by`` and return it."""
    ws = Workspace(spark, f"anomalies-{by}")
    found = changes.detect_anomaly(changes.kpi_changes(lenient_mart(spark, base_dir), by))
    return ws.write_parquet(found, "anomaly_candidates")


def detect_anomaly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign-day KPI changes of 30% or more either way, written as anomaly candidates."""
    return _anomalies(spark, base_dir, "campaign")


def detect_anomaly_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel-day KPI changes of 30% or more either way, written as anomaly candidates."""
    return _anomalies(spark, base_dir, "channel")


def detect_anomaly_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business-wide daily KPI changes of 30% or more either way, written as anomaly candidates."""
    return _anomalies(spark, base_dir, "date")


def diagnose_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign-days matching the payment-failure, weak-conversion or cost-inefficiency rules."""
    wide = changes.kpi_changes_wide(lenient_mart(spark, base_dir), "campaign")
    return changes.diagnose(wide, "campaign_id")


def diagnose_patterns_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which the business as a whole matches one of the three cause rules."""
    wide = changes.kpi_changes_wide(lenient_mart(spark, base_dir), "date")
    return changes.diagnose(wide, None)


def weekday_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI values unusual for their weekday, per campaign, per channel and business-wide."""
    m = _mart_once(spark, base_dir, "weekdays")
    levels = [changes.daily_metrics(m, by).withColumn("level", F.lit(by)) for by in ("campaign", "channel", "date")]
    return changes.weekday_anomalies(levels[0].unionByName(levels[1]).unionByName(levels[2]))


def explain_revenue_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: how much traffic, clicks, checkouts, payment success and order value moved revenue."""
    return changes.explain_revenue_change(changes.kpi_changes_wide(lenient_mart(spark, base_dir), "date"))


def payment_failure_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """The failure reasons behind every campaign-day diagnosed as a payment failure."""
    _, payments = read_logs(spark, base_dir)
    return changes.payment_failure_reasons(diagnose_patterns(spark, base_dir), payments)


def campaign_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign: impressions, clicks, payment attempts and conversions with stage rates."""
    return changes.campaign_funnel(lenient_mart(spark, base_dir))


def build_llm_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign: whole-mart summary, ten largest anomalies, all patterns."""
    # The mart feeds three branches; keep one copy instead of rebuilding it three times.
    m = _mart_once(spark, base_dir, "context")
    wide = changes.kpi_changes_wide(m, "campaign")
    anomalies = changes.detect_anomaly(changes.kpi_changes(m, "campaign"))
    patterns = changes.diagnose(wide, "campaign_id")
    return context.build_llm_context(m, anomalies, patterns)


# --- logs ----------------------------------------------------------------------


def sessionize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions of each user's ad events per campaign and date, split at gaps over 30 minutes."""
    ads, _ = read_logs(spark, base_dir)
    return sessions.sessionize(ads)


def revenue_by_last_click(spark: SparkSession, base_dir: str) -> DataFrame:
    """All payments by the channel and country of the user's last click on the paid campaign."""
    return attribution.revenue_by_last_click(*read_logs(spark, base_dir))


def locate_revenue_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """The narrowest campaign, channel and country combinations behind each day's revenue drop."""
    ws = Workspace(spark, "revenue-drop")
    credited = ws.write_parquet(revenue_by_last_click(spark, base_dir), "revenue_by_last_click")
    return attribution.locate_revenue_drop(credited)


def orphan_payment_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment campaign-days that no ad row matches, so the mart loses them."""
    ads, payments = read_logs(spark, base_dir)
    return reconcile.orphan_payment_groups(ads, payments)


def revenue_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per date: log revenue, mart revenue, lost orphan revenue and fan-out excess."""
    ads, payments = read_logs(spark, base_dir)
    return reconcile.revenue_reconciliation(ads, payments, lenient_mart(spark, base_dir))


def duplicate_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order ids on several payment rows: retries and exact repeats counted again by the mart."""
    _, payments = read_logs(spark, base_dir)
    return reconcile.duplicate_orders(payments)


def log_quality_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null, format, range, domain and repetition counts in both typed logs (16 rows)."""
    ads, payments = read_logs(spark, base_dir)
    return quality.log_quality_checks(ads, payments)


def validate_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both stored logs as they are (not re-cast) against their expected schemas."""
    ads = read_table(spark, base_dir, AD_EVENT_LOG)
    payments = read_table(spark, base_dir, PAYMENT_LOG)
    return quality.validate_schema(spark, ads, AD_EVENT_LOG, AD_EVENT_SCHEMA).unionByName(
        quality.validate_schema(spark, payments, PAYMENT_LOG, PAYMENT_SCHEMA)
    )


def mart_invariant_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mart's five laws against the ad log: unique key, matching totals, conversions within attempts."""
    ads, _ = read_logs(spark, base_dir)
    return quality.mart_invariant_checks(lenient_mart(spark, base_dir), ads)
