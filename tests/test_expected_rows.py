"""Small logs whose results were worked out by hand."""

import pytest
from pyspark.sql import functions as F

from adkpi.operators import changes, explore, quality, reconcile
from adkpi.operators import mart as mart_ops
from adkpi.operators.requests import insight_payloads
from adkpi.schemas import AD_EVENT_LOG, AD_EVENT_SCHEMA

from .fixtures import ads_from_csv, payments_from_csv

ADS = """event_time,date,user_id,campaign_id,channel,country,event_type,cost,device
2024-05-01 09:00,2024-05-01,U1,A,search,KR,impression,1.0000,mobile
2024-05-01 09:01,2024-05-01,U1,A,search,KR,click,2.0000,mobile
2024-05-01 09:02,2024-05-01,U2,B,social,JP,impression,4.0000,desktop
2024-05-02 09:00,2024-05-02,U1,A,search,KR,impression,1.0000,mobile
2024-05-02 09:00,2024-05-02,U1,A,search,KR,impression,1.0000,mobile
2024-05-02 09:01,2024-05-03,,A,search,KR,click,-3.0000,mobile
"""
PAYMENTS = """payment_time,date,user_id,order_id,campaign_id,amount,success_yn,fail_reason
2024-05-01 10:00,2024-05-01,U1,O1,A,100.00,Y,
2024-05-01 10:00,2024-05-01,U1,O1,A,100.00,Y,
2024-05-01 10:01,2024-05-01,U2,O2,B,50.00,N,LIMIT
2024-05-02 10:00,2024-05-02,U1,O3,A,30.00,Y,
2024-05-02 10:01,2024-05-02,U3,O4,Z,10.00,N,LIMIT
2024-05-02 10:02,2024-05-02,U3,O4,Z,10.00,Y,
"""


@pytest.fixture(scope="module")
def logs(spark):
    return ads_from_csv(spark, ADS), payments_from_csv(spark, PAYMENTS)


@pytest.fixture(scope="module")
def mart(logs):
    return mart_ops.daily_campaign_kpi(*logs, "2024-05-04 00:00:00", "null").cache()


def rows(df, *columns):
    return sorted(tuple(None if v is None else str(v) for v in r) for r in df.select(*(columns or df.columns)).collect())


def test_payments_without_ads(logs):
    assert rows(reconcile.orphan_payment_groups(*logs)) == [("2024-05-02", "Z", "2", "1", "10.00")]


def test_revenue_by_date(logs, mart):
    assert rows(reconcile.revenue_reconciliation(*logs, mart)) == [
        ("2024-05-01", "200.00", "200.00", "0.00", "0.00"),
        ("2024-05-02", "40.00", "30.00", "10.00", "0.00"),
        ("2024-05-03", "0.00", "0.00", "0.00", "0.00"),
    ]


def test_orders_on_several_rows(logs):
    assert rows(reconcile.duplicate_orders(logs[1])) == [("O1", "2", "1", "2", "200.00"), ("O4", "2", "2", "1", "10.00")]


def test_log_quality_counts(logs):
    found = {(r.log, r.rule): r.violations for r in quality.log_quality_checks(*logs).collect() if r.violations}
    assert found[AD_EVENT_LOG, "negative_money"] == 1 and found[AD_EVENT_LOG, "time_date_mismatch"] == 1


def test_schema_report(spark, logs):
    odd = logs[0].drop("device").withColumn("cost", F.col("cost").cast("string"))
    report = {r.column_name: r for r in quality.validate_schema(spark, odd, AD_EVENT_LOG, AD_EVENT_SCHEMA).collect()}
    assert not report["cost"].type_ok and report["cost"].actual_type == "string"
    assert report["device"].actual_type is None and report["device"].nulls == 0
    assert report["user_id"].type_ok and report["user_id"].nulls == 1


def test_filter_choices_and_dates(mart):
    assert rows(explore.dimension_values(mart), "dimension", "position", "value") == [
        ("campaign", "1", "A"), ("campaign", "2", "B"), ("channel", "1", "search"), ("channel", "2", "social"),
        ("country", "1", "JP"), ("country", "2", "KR"),
    ]
    assert rows(explore.date_bounds(mart)) == [("2024-05-01", "2024-05-03")]
    assert explore.has_rows(mart) and not explore.has_rows(mart.where("country = 'US'"))


def test_display_order_over_many_ranges(spark):
    mart = spark.range(1000).selectExpr("date_add(date'2024-01-01', CAST(id % 7 AS int)) AS date", "id % 3 AS campaign_id",
                                        "IF(id % 5 = 0, NULL, id) AS channel", "id AS country")
    got = [tuple(r) for r in explore.number_in_display_order(mart.repartition(9)).collect()]
    key = lambda r: [(v is None, v or 0) if i else v for i, v in enumerate(r[1:])]
    assert [r[0] for r in got] == list(range(1, 1001)) and [key(r) for r in got] == sorted(map(key, got))


def test_trend_and_its_charts(mart):
    trend = explore.daily_trend(mart)
    assert rows(trend, "date", "revenue", "cost", "impressions", "clicks", "conversions") == [
        ("2024-05-01", "200.0", "7.0", "2", "1", "2"), ("2024-05-02", "30.0", "2.0", "2", "0", "1"), ("2024-05-03", "0.0", "-3.0", "0", "1", "0"),
    ]
    series = explore.metric_series(trend, "cvr").where("date = date'2024-05-01'")
    assert rows(series, "chart", "metric", "value") == [
        ("1", "cost", "7.0"), ("1", "revenue", "200.0"), ("2", "ctr", "0.5"), ("2", "cvr", "2.0"),
        ("2", "roas", str(200 / 7)), ("3", "cvr", "2.0"),
    ]


def test_changes_by_date(mart):
    found = {(str(r.date), r.metric): (r.value, r.previous, r.change) for r in changes.kpi_changes(mart, "date").collect()}
    assert found["2024-05-02", "revenue"] == (30.0, 200.0, -0.85) and found["2024-05-02", "impressions"][2] == 0.0


def test_requests_for_one_state_get_equal_payloads(spark, mart):
    schema = "request_id long, requested_at timestamp, start_date date, end_date date, channel string, campaign string, country string"
    asked = spark.createDataFrame(
        [(k, None, None, None, "(ALL)" if k < 3 else "search", "(ALL)", None) for k in (1, 2, 3)], schema)
    got = {r.request_id: r.asDict(recursive=True) for r in insight_payloads(asked, mart).collect()}
    assert sorted(got) == [1, 2, 3]
    first, second = ({k: v for k, v in got[i].items() if k != "request_id"} for i in (1, 2))
    assert first == second and got[3]["filters"]["channel"] == "search"
