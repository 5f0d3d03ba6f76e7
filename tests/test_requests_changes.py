import datetime as dt
import random
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from adkpi.operators import changes, context, requests
from adkpi.schemas import MART_SCHEMA

DAY0 = dt.date(2025, 9, 1)


def random_mart(spark, seed=3, days=8):
    """A made-up mart: several campaigns, odd dimension values, NULL keys, zero costs."""
    rnd = random.Random(seed)
    rows = []
    for d in range(days):
        day = DAY0 + dt.timedelta(days=d)
        for camp in ["C1", "C2", "C3", None]:
            if rnd.random() < 0.2:
                continue
            att, conv = rnd.randint(0, 5), None
            conv = rnd.randint(0, att)
            rev = Decimal(rnd.randint(0, 50000)) / 100
            for ch in ["search", "Search", None]:
                for co in ["KR", "kr"]:
                    if rnd.random() < 0.3:
                        continue
                    cost = None if rnd.random() < 0.1 else Decimal(rnd.randint(0, 900)) / 10000
                    rows.append((day, camp, ch, co, rnd.randint(0, 9), rnd.randint(0, 4), None,
                                 att if camp else 0, conv if camp else 0, None,
                                 rev if camp else Decimal(0), cost, None, None, None))
    return spark.createDataFrame(rows, MART_SCHEMA), rows


def off(value):
    return value is None or value == "(ALL)"


def brute_slice(rows, start, end, channel, campaign, country):
    dates = [r[0] for r in rows if r[0] is not None]
    s = start or min(dates)
    e = end or max(dates)
    return [r for r in rows if r[0] is not None and s <= r[0] <= e
            and (off(channel) or r[2] == channel) and (off(campaign) or r[1] == campaign)
            and (off(country) or r[3] == country)]


REQUESTS = [
    (1, None, None, "(ALL)", "(ALL)", "(ALL)"),
    (2, DAY0 + dt.timedelta(days=2), DAY0 + dt.timedelta(days=5), "search", "(ALL)", "KR"),
    (3, DAY0 + dt.timedelta(days=5), DAY0 + dt.timedelta(days=2), "(ALL)", "C1", "(ALL)"),
    (4, dt.date(2024, 1, 1), dt.date(2030, 1, 1), None, "C2", "kr"),
    (5, None, DAY0 + dt.timedelta(days=3), "Search", None, None),
    (6, None, None, "search ", "(ALL)", "(ALL)"),
]


def requests_df(spark):
    return spark.createDataFrame(
        [(i, dt.datetime(2025, 10, 1), s, e, ch, ca, co) for i, s, e, ch, ca, co in REQUESTS],
        "request_id bigint, requested_at timestamp, start_date date, end_date date, channel string, "
        "campaign string, country string",
    )


def test_request_cards_and_trends_match_brute_force(spark):
    mart, rows = random_mart(spark)
    cards = {r.request_id: r for r in requests.request_kpi_cards(requests_df(spark), mart).collect()}
    trend = {(r.request_id, r.date): r for r in requests.request_daily_trend(requests_df(spark), mart).collect()}
    expected_trend_keys = set()
    for rid, s, e, ch, ca, co in REQUESTS:
        sl = brute_slice(rows, s, e, ch, ca, co)
        rev = float(sum((r[10] for r in sl), Decimal(0)))
        cost = float(sum((r[11] or Decimal(0) for r in sl), Decimal(0)))
        c = cards[rid]
        assert (c.impressions, c.clicks) == (sum(r[4] for r in sl), sum(r[5] for r in sl))
        assert c.revenue == pytest.approx(rev) and c.cost == pytest.approx(cost)
        assert c.roas == pytest.approx(rev / cost if cost > 0 else 0.0)
        for day in {r[0] for r in sl}:
            expected_trend_keys.add((rid, day))
            day_rows = [r for r in sl if r[0] == day]
            assert trend[(rid, day)].conversions == sum(r[8] for r in day_rows)
    assert set(trend) == expected_trend_keys
    assert cards[3].impressions == 0 and cards[6].impressions == 0


def test_breakdowns_and_payload(spark):
    mart, rows = random_mart(spark)
    payload = {r.request_id: r for r in requests.insight_payloads(requests_df(spark), mart, n=2).collect()}
    p1 = payload[1]
    assert p1.filters.channel == "(ALL)" and p1.period.start == "2025-09-01"
    camps = {}
    for r in rows:
        if r[1] is not None:
            camps[r[1]] = camps.get(r[1], Decimal(0)) + r[10]
    best = sorted(camps.items(), key=lambda kv: (-kv[1], kv[0]))[:2]
    assert [(b.campaign_id, b.revenue) for b in p1.breakdown.by_campaign] == [(k, float(v)) for k, v in best]
    assert payload[3].breakdown.by_channel == [] and payload[3].summary.impressions == 0


def test_only_asked_filter_values_are_summed(spark):
    mart, _ = random_mart(spark)
    asked = requests_df(spark).where("request_id IN (2, 4)")
    days = requests.asked_days(asked, mart, requests.needed_patterns(asked))
    assert {(r.channel, r.campaign_id, r.country) for r in days.collect()} == {("search", None, "KR"), (None, "C2", "kr")}


@pytest.mark.parametrize("dimension,index", [("channel", 2), ("campaign", 1), ("country", 3)])
def test_highest_values_match_brute_force_over_many_parts(spark, monkeypatch, dimension, index):
    monkeypatch.setattr(requests, "RANKED_ROWS", 20)
    mart, rows = random_mart(spark)
    column = dict(requests.DIMENSIONS)[dimension]
    got = {r[0]: [tuple(item) for item in r[1]] for r in requests.request_breakdown(requests_df(spark), mart, dimension, 2).collect()}
    for rid, *state in REQUESTS:
        sums = {}
        for r in brute_slice(rows, *state):
            if r[index] is not None:
                old = sums.get(r[index], (0, 0, 0, 0))
                sums[r[index]] = tuple(a + b for a, b in zip(old, (r[10], r[11] or 0, r[5], r[8])))
        best = sorted(sums.items(), key=lambda kv: (-kv[1][0], kv[0]))[:2]
        assert got.get(rid, []) == [(v, float(s[0]), float(s[1]), s[2], s[3]) for v, s in best], (column, rid)


def test_date_blocks_make_up_every_period(spark):
    """All periods within 21 days: their blocks cover each day once, at most two of a length."""
    last = 20
    mart = spark.createDataFrame([(DAY0,), (DAY0 + dt.timedelta(days=last),)], "date date")
    periods = [(a, b) for a in range(last + 1) for b in range(a, last + 1)]
    rows = [(i, DAY0 + dt.timedelta(days=a), DAY0 + dt.timedelta(days=b), None, None, None) for i, (a, b) in enumerate(periods)]
    asked = spark.createDataFrame(rows, "request_id bigint, start_date date, end_date date, channel string, campaign string, country string")
    days, sizes = {}, {}
    for r in requests.request_blocks(asked, mart).collect():
        days.setdefault(r.request_id, []).extend(range(r.block << r.level, (r.block + 1) << r.level))
        sizes.setdefault(r.request_id, []).append(r.level)
    for i, (a, b) in enumerate(periods):
        assert sorted(days[i]) == list(range(a, b + 1))
        assert max(sizes[i].count(level) for level in sizes[i]) <= 2


def brute_changes(rows, key_index):
    per = {}
    for r in rows:
        if r[0] is None or r[key_index] is None:
            continue
        k = (r[0], r[key_index])
        acc = per.setdefault(k, {"impressions": 0, "clicks": 0, "cost": Decimal(0), "pay": {}})
        acc["impressions"] += r[4]
        acc["clicks"] += r[5]
        acc["cost"] += r[11] or Decimal(0)
        acc["pay"][r[1]] = (r[7], r[8], r[10])
    out = {}
    for k, a in per.items():
        att = sum(v[0] for v in a["pay"].values())
        conv = sum(v[1] for v in a["pay"].values())
        rev = float(sum((v[2] for v in a["pay"].values()), Decimal(0)))
        imp, clk, cost = float(a["impressions"]), float(a["clicks"]), float(a["cost"])
        out[k] = {"impressions": imp, "clicks": clk, "cost": cost, "payment_attempts": float(att),
                  "conversions": float(conv), "revenue": rev,
                  "ctr": clk / imp if imp > 0 else 0.0, "conversion_rate": conv / clk if clk > 0 else 0.0,
                  "payment_success_rate": conv / att if att > 0 else 0.0, "roas": rev / cost if cost > 0 else 0.0}
    return out


@pytest.mark.parametrize("by,key_index", [("campaign", 1), ("channel", 2)])
def test_changes_match_brute_force(spark, by, key_index):
    mart, rows = random_mart(spark)
    got = {(r.date, r.key, r.metric): r for r in changes.kpi_changes(mart, by).collect()}
    daily = brute_changes(rows, key_index)
    assert len(got) == 10 * len(daily)
    for (day, key), metrics in daily.items():
        prev = daily.get((day - dt.timedelta(days=1), key))
        for m, v in metrics.items():
            row = got[(day, key, m)]
            assert row.value == pytest.approx(v)
            p = None if prev is None else prev[m]
            assert (row.previous is None) == (p is None)
            if p is None or p == 0:
                assert row.change is None
            else:
                assert row.change == pytest.approx((v - p) / abs(p))


def test_patterns_fire_on_rules(spark):
    wide = spark.createDataFrame(
        [(DAY0, "C1", -0.5, 0.05, -0.2, -0.2, 0.0, -0.5),
         (DAY0, "C2", 0.0, 0.0, -0.4, 0.0, 0.2, -0.31),
         (DAY0, "C3", None, None, None, None, None, None)],
        "date date, key string, revenue_change double, ctr_change double, conversion_rate_change double, "
        "payment_success_rate_change double, cost_change double, roas_change double",
    )
    got = sorted((r.campaign_id, r.pattern) for r in changes.diagnose(wide).collect())
    assert got == [("C1", "payment_failure"), ("C2", "cost_inefficiency"), ("C2", "weak_conversion")]


def test_context_lists(spark):
    mart, _ = random_mart(spark)
    anomalies = changes.detect_anomaly(changes.kpi_changes(mart, "campaign"))
    patterns = changes.diagnose(changes.kpi_changes_wide(mart, "campaign"))
    ctx = {r.campaign_id: r for r in context.build_llm_context(mart, anomalies, patterns, n=3).collect()}
    assert set(ctx) == {"C1", "C2", "C3"}
    for camp, row in ctx.items():
        expected = sorted(anomalies.where(F.col("key") == camp).collect(),
                          key=lambda a: (-abs(a.change), a.date, a.metric))[:3]
        assert [(a.date, a.metric) for a in row.anomalies] == [(a.date, a.metric) for a in expected]
        assert row.patterns == sorted(row.patterns)


def test_campaign_funnel_matches_brute_force(spark):
    mart, rows = random_mart(spark)
    got = {r.campaign_id: r for r in changes.campaign_funnel(mart).collect()}
    per = {}
    for r in rows:
        if r[0] is None or r[1] is None:
            continue
        acc = per.setdefault(r[1], {"imp": 0, "clk": 0, "pay": {}})
        acc["imp"] += r[4]
        acc["clk"] += r[5]
        acc["pay"][r[0]] = (r[7], r[8], r[10])
    assert set(got) == set(per)
    for camp, a in per.items():
        att = sum(v[0] for v in a["pay"].values())
        conv = sum(v[1] for v in a["pay"].values())
        g = got[camp]
        assert (g.impressions, g.clicks, g.payment_attempts, g.conversions) == (a["imp"], a["clk"], att, conv)
        assert g.revenue == sum((v[2] for v in a["pay"].values()), Decimal(0))
        assert g.attempt_rate == pytest.approx(att / a["clk"] if a["clk"] else 0.0)
        assert g.success_rate == pytest.approx(conv / att if att else 0.0)


def test_one_group_ranks_many_filter_states():
    """States are far more than tasks, so a group holds several, each with its own dates and values."""
    days = pd.DataFrame(
        [(7, 1, "b", 5), (7, 1, "a", 5), (7, 2, "a", 1), (7, 2, "c", 9), (8, 2, "a", 3), (9, 1, "z", 99)],
        columns=["_slice", "_day", "_value", "revenue"],
    ).assign(cost=1, clicks=2, conversions=0)
    periods = pd.DataFrame([(7, 1, 1, 1), (7, 2, 1, 2), (8, 3, 1, 5), (8, 4, 3, 5), (6, 5, 1, 5)],
                           columns=["_slice", "request_id", "_begin", "_end"])
    top = requests._highest(2)(days, periods)
    assert sorted(top[["request_id", "_value", "revenue", "cost"]].itertuples(index=False, name=None)) == [
        (1, "a", 5, 1), (1, "b", 5, 1), (2, "a", 6, 2), (2, "c", 9, 1), (3, "a", 3, 1)]
    assert requests._highest(2)(days[:0], periods).empty and requests._highest(2)(days, periods[:0]).empty
