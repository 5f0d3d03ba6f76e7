"""Schemas of the raw logs and the KPI mart.

Every column is nullable: the logs arrive from trackers and payment gateways
that do not guarantee any field.
"""

from __future__ import annotations

from pyspark.sql import types as T

AD_EVENT_LOG = "ad_event_log"
PAYMENT_LOG = "payment_log"
MART = "mart_daily_campaign_kpi"

AD_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("cost", T.DecimalType(12, 4)),
        T.StructField("device", T.StringType()),
    ]
)

PAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("payment_time", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("success_yn", T.StringType()),
        T.StructField("fail_reason", T.StringType()),
    ]
)

MART_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("ctr", T.DecimalType(12, 6)),
        T.StructField("payment_attempts", T.LongType()),
        T.StructField("conversions", T.LongType()),
        T.StructField("payment_success_rate", T.DecimalType(12, 6)),
        T.StructField("revenue", T.DecimalType(18, 2)),
        T.StructField("cost", T.DecimalType(18, 4)),
        T.StructField("conversion_rate", T.DecimalType(12, 6)),
        T.StructField("roas", T.DecimalType(12, 6)),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

MART_KEY = ["date", "campaign_id", "channel", "country"]
CAMPAIGN_DAY = ["date", "campaign_id"]
MART_COLUMNS = [f.name for f in MART_SCHEMA.fields]
RATIO_COLUMNS = ["ctr", "payment_success_rate", "conversion_rate", "roas"]

LOG_SCHEMAS = {AD_EVENT_LOG: AD_EVENT_SCHEMA, PAYMENT_LOG: PAYMENT_SCHEMA}

# Declared maximum lengths of the text columns, in characters.
TEXT_LIMITS = {
    "user_id": 64,
    "campaign_id": 64,
    "order_id": 64,
    "channel": 32,
    "fail_reason": 32,
    "event_type": 16,
    "device": 16,
    "country": 8,
    "success_yn": 1,
}

# The money column and the time-text column of each log.
MONEY_COLUMN = {AD_EVENT_LOG: "cost", PAYMENT_LOG: "amount"}
TIME_COLUMN = {AD_EVENT_LOG: "event_time", PAYMENT_LOG: "payment_time"}

# Columns that may legitimately be empty.
OPTIONAL_COLUMNS = {"fail_reason"}


def ddl(schema: T.StructType) -> str:
    """Column list of ``schema`` as Spark DDL, e.g. ``date date, cost decimal(12,4)``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def text_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
