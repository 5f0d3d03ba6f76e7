from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from adkpi.functions.formatting import format_kpi_cards
from adkpi.functions.ratios import store_ratio
from adkpi.operators import explore
from adkpi.operators import mart as mart_ops
from adkpi.operators.quality import mart_invariant_checks
from adkpi.schemas import MART_COLUMNS, MART_SCHEMA

from .fixtures import (
    EDGE_ADS,
    EDGE_MART,
    EDGE_PAYMENTS,
    SHOP_ADS,
    SHOP_MART,
    SHOP_PAYMENTS,
    ads_from_csv,
    mart_tuple,
    payments_from_csv,
)

AT = "2026-01-03 00:00:00.123456"


def build(spark, ads_text, pay_text, on_overflow="null"):
    ads, pays = ads_from_csv(spark, ads_text), payments_from_csv(spark, pay_text)
    return mart_ops.daily_campaign_kpi(ads, pays, AT, on_overflow)


def test_shop_scenario(spark):
    m = build(spark, SHOP_ADS, SHOP_PAYMENTS, "fail")
    assert [(f.name, f.dataType) for f in m.schema] == [(f.name, f.dataType) for f in MART_SCHEMA]
    got = sorted(mart_tuple(r) for r in m.collect())
    assert got == SHOP_MART
    assert {str(r["updated_at"]) for r in m.collect()} == {"2026-01-03 00:00:00.123456"}


def test_shop_cards_text(spark):
    m = build(spark, SHOP_ADS, SHOP_PAYMENTS)
    cards = format_kpi_cards(explore.kpi_cards(explore.filter_date_range(m))).first()
    assert tuple(cards) == ("6", "3", "68.70", "4.3750", "15.70")


def test_edge_mart(spark):
    m = build(spark, EDGE_ADS, EDGE_PAYMENTS)
    got = sorted((mart_tuple(r) for r in m.collect()), key=repr)
    assert got == sorted(EDGE_MART, key=repr)


def test_edge_rollups(spark):
    m = build(spark, EDGE_ADS, EDGE_PAYMENTS)
    s = explore.period_summary(explore.filter_date_range(m)).first()
    assert (s.impressions, s.clicks, s.revenue, s.cost, s.conversions) == (4, 2, 410.0, 6.5, 6)
    assert (s.ctr, s.cvr) == (0.5, 3.0)
    channels = [(r["rank"], r.channel, r.revenue) for r in explore.top_by(m, "channel").collect()]
    assert sorted(channels) == [(1, "search", 200.0), (2, "social", 200.0), (3, "display", 10.0)]
    roas = sorted(explore.top_campaigns_by_roas(m, "2024-03-01").collect(), key=lambda r: r["rank"])
    assert [r.campaign_id for r in roas] == ["A", "B", None, "D", "C"]
    assert roas[0].roas == pytest.approx(400 / 7)
    assert roas[3].roas == -10.0 and roas[4].roas is None and roas[4].cost is None


def test_empty_slice_gives_zeros(spark):
    m = build(spark, EDGE_ADS, EDGE_PAYMENTS)
    empty = explore.detail_table(m, "2030-01-01", "2030-01-02")
    assert tuple(explore.kpi_cards(empty).first()) == (0, 0, 0.0, 0.0, 0.0)
    assert tuple(explore.period_summary(empty).first()) == (0, 0, 0.0, 0.0, 0, 0.0, 0.0, 0.0)
    assert explore.daily_trend(empty).count() == 0


def test_payments_counted_once_per_campaign_day(spark):
    ads, pays = ads_from_csv(spark, EDGE_ADS), payments_from_csv(spark, EDGE_PAYMENTS)
    cdp = {(str(r.date), r.campaign_id): r for r in mart_ops.campaign_day_payments(pays, ads).collect()}
    assert cdp[("2024-03-01", "A")].revenue == Decimal("200.00")
    assert cdp[("2024-03-01", "A")].payment_attempts == 3
    assert cdp[("2024-03-02", "A")].has_ad_rows is False
    assert cdp[("2024-03-01", None)].has_ad_rows is False
    assert cdp[("2024-03-01", "B")].payment_success_rate == 0.0


def test_ratio_rounding_ties_and_signs(spark):
    df = spark.createDataFrame([(41 / 640,), (-41 / 640,), (0.0000005,), (2 / 3,), (999999.9999994,)], "x double")
    got = [r[0] for r in df.select(store_ratio("x", "null")).collect()]
    assert got == [Decimal("0.064062"), Decimal("-0.064062"), Decimal("0.000001"), Decimal("0.666667"),
                   Decimal("999999.999999")]


def test_overflow_fails_or_nulls(spark):
    ads_text = """event_time,date,user_id,campaign_id,channel,country,event_type,cost,device
2024-03-01 09:00,2024-03-01,U1,A,search,KR,impression,0.0001,mobile
"""
    pay_text = """payment_time,date,user_id,order_id,campaign_id,amount,success_yn,fail_reason
2024-03-01 10:00,2024-03-01,U1,O1,A,100.00,Y,
"""
    with pytest.raises(PySparkException):
        build(spark, ads_text, pay_text, "fail").collect()
    lenient = build(spark, ads_text, pay_text, "null").first()
    assert lenient.roas is None and lenient.ctr == Decimal("0.000000")
    ads, pays = ads_from_csv(spark, ads_text), payments_from_csv(spark, pay_text)
    rows = mart_ops.ratio_overflow_rows(ads, pays).collect()
    assert [(r.ratio, r.value) for r in rows] == [("roas", 1_000_000.0)]


def test_mart_laws_hold(spark):
    ads = ads_from_csv(spark, EDGE_ADS)
    m = build(spark, EDGE_ADS, EDGE_PAYMENTS)
    checks = {r.check_name: (r.passed, r.violations) for r in mart_invariant_checks(m, ads).collect()}
    assert checks == {
        "key_unique": (True, 0), "impressions_total": (True, 0), "clicks_total": (True, 0),
        "cost_total": (True, 0), "conversions_within_attempts": (True, 0),
    }
    doubled = m.unionByName(m.limit(1))
    assert {r.check_name: r.violations for r in mart_invariant_checks(doubled, ads).collect()}["key_unique"] == 1


def test_rebuild_and_repartition_change_nothing(spark):
    ads, pays = ads_from_csv(spark, EDGE_ADS), payments_from_csv(spark, EDGE_PAYMENTS)
    a = mart_ops.daily_campaign_kpi(ads, pays, AT, "null")
    b = mart_ops.daily_campaign_kpi(ads.repartition(3), pays.repartition(2), AT, "null")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.columns == MART_COLUMNS


def test_display_order_numbering(spark):
    m = build(spark, EDGE_ADS, EDGE_PAYMENTS)
    numbered = explore.number_in_display_order(m).orderBy("row_number").collect()
    expected = m.orderBy(*[F.col(c).asc_nulls_last() for c in ["date", "campaign_id", "channel", "country"]]).collect()
    assert [r.row_number for r in numbered] == list(range(1, len(expected) + 1))
    assert [mart_tuple(r)[1:] for r in numbered] == [mart_tuple(r) for r in expected]
