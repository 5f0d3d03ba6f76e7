"""Crediting payments to clicks, and explaining changes, on small made-up logs."""

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from adkpi.operators import attribution, changes
from adkpi.schemas import AD_EVENT_SCHEMA, PAYMENT_SCHEMA

DAY = dt.date(2025, 3, 3)
CREDIT = "date date, campaign_id string, channel string, country string, has_click boolean, revenue decimal(22,2)"


def made_up_logs(seed):
    """Few users, campaigns and minutes, so that clicks tie and payments fall before, on and after them."""
    rnd = random.Random(seed)
    times = ["2025-03-03 10:00", "2025-03-03 10:01", "2025-03-02 23:59", "2025-03-03T10:00", "2025-02-30 10:00", None]
    user, campaign = (lambda: rnd.choice(["U1", "U2", None])), (lambda: rnd.choice(["A", "B", "a", None]))
    ads = [(rnd.choice(times), DAY, user(), campaign(), rnd.choice(["social", "search", None]), rnd.choice(["KR", "JP", None]),
            rnd.choice(["click", "click", "Click", "impression"]), None, None) for _ in range(60)]
    payments = [(rnd.choice(times), rnd.choice([DAY, None]), user(), f"O{i}", campaign(), Decimal(i), rnd.choice("YYN"), None)
                for i in range(60)]
    return ads, payments


def last_click(ads, payment):
    def exact(text):
        return text if text and text[10] == " " and text[5:7] == "03" else None

    clicks = [a for a in ads if a[6] == "click" and a[2] and a[3] and (a[2], a[3]) == (payment[2], payment[4])
              and exact(a[0]) and exact(payment[0]) and a[0] <= payment[0]]
    latest = [a for a in clicks if a[0] == max(c[0] for c in clicks)]
    return min(latest, key=lambda a: (a[4] is None, a[4] or "", a[5] is None, a[5] or ""), default=None)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_every_payment_is_credited_once(spark, seed):
    ads, payments = made_up_logs(seed)
    expected = defaultdict(lambda: [0, 0, Decimal(0)])
    for p in payments:
        click = last_click(ads, p)
        sums = expected[(p[1], p[4], click and click[4], click and click[5], click is not None)]
        sums[0] += 1
        sums[1] += p[6] == "Y"
        sums[2] += p[5] if p[6] == "Y" else 0
    ad_rows = spark.createDataFrame(ads + ads, AD_EVENT_SCHEMA)  # repeated ad rows change nothing
    got = attribution.revenue_by_last_click(ad_rows, spark.createDataFrame(payments, PAYMENT_SCHEMA)).collect()
    assert {tuple(r)[:5]: list(r)[5:] for r in got} == dict(expected) and len(got) == len(expected)


def credited(spark, amounts):
    rows = [(DAY + dt.timedelta(days=d), *place, True, Decimal(v)) for d, day in enumerate(amounts) for place, v in day.items()]
    return spark.createDataFrame(rows, CREDIT)


def test_planted_causes_of_a_drop_are_found(spark):
    steady = {(c, ch, co): 100 for c in "AB" for ch in ("search", None) for co in ("KR", "JP")}
    one_cell = {**steady, ("A", None, "KR"): 5}
    one_channel = {k: 2 if k[1] == "search" else v for k, v in steady.items()}
    got = attribution.locate_revenue_drop(credited(spark, [steady, one_cell, steady, one_channel])).collect()
    assert sorted(tuple(r)[1:] for r in got) == [
        ("campaign_id+channel+country", "A", None, "KR", Decimal(5), Decimal(100)),
        ("channel", None, "search", None, Decimal(8), Decimal(400)),
    ]


def test_a_drop_everywhere_has_no_narrower_cause(spark):
    steady = {(c, ch, co): 100 for c in "ABC" for ch in ("search", "social") for co in ("KR", "US")}
    got = attribution.locate_revenue_drop(credited(spark, [steady, {k: 60 for k in steady}, {}])).collect()
    assert [(r.date, r.dimensions) for r in got] == [(DAY + dt.timedelta(days=1), "all")]


def metrics(spark, values, level="date"):
    rows = [(level, DAY + dt.timedelta(days=d), "all", *[float(v)] * len(changes.METRICS)) for d, v in values]
    return spark.createDataFrame(rows, "level string, date date, key string, " + ", ".join(f"{m} double" for m in changes.METRICS))


def test_a_weekly_rhythm_raises_no_alert_but_a_break_does(spark):
    rhythm = [100, 110, 105, 100, 120, 300, 20]
    days = [(d, rhythm[d % 7] + d % 3) for d in range(70) if d != 30]
    assert changes.weekday_anomalies(metrics(spark, days)).count() == 0
    broken = [(d, v if d != 61 else 100) for d, v in days]  # a Saturday that looks like a Monday
    got = changes.weekday_anomalies(metrics(spark, broken)).collect()
    assert {(r.date, r.value) for r in got} == {(DAY + dt.timedelta(days=61), 100.0)} and len(got) == len(changes.METRICS)


def test_effects_add_up_to_the_change(spark):
    figures = [(1000, 100, 20, 10, 500.0), (2000, 100, 20, 10, 500.0), (2000, 100, 20, 5, 250.0), (2000, 100, 20, 0, 0.0)]
    names = ["impressions", "clicks", "payment_attempts", "conversions", "revenue"]
    rows = [(DAY + dt.timedelta(days=d), *map(float, new + old)) for d, (old, new) in enumerate(zip(figures, figures[1:]))]
    wide = spark.createDataFrame(rows, "date date, " + ", ".join(f"{n} double" for n in names + [f"{n}_previous" for n in names]))
    same, failed, empty = changes.explain_revenue_change(wide).orderBy("date").collect()
    assert same.change == 0 and same.main_factor is None and math.isclose(same.impressions_effect, -same.ctr_effect)
    assert same.impressions_effect == pytest.approx(500 * math.log(2))
    assert failed.main_factor == "payment_success_rate" and failed.payment_success_rate_effect == pytest.approx(-250)
    assert empty.change == -250 and empty.impressions_effect is None and empty.main_factor is None


def test_vanished_and_new_failure_reasons(spark):
    on, before = DAY, DAY - dt.timedelta(days=1)
    rows = [(before, "A", "N", "LIMIT"), (on, "A", "N", "TIMEOUT"), (on, "A", "N", "TIMEOUT"), (on, "A", None, None),
            (on, "A", "y", ""), (on, "A", "Y", "LIMIT"), (on, "B", "N", "LIMIT")]
    payments = spark.createDataFrame([(None, d, None, None, c, None, ok, why) for d, c, ok, why in rows], PAYMENT_SCHEMA)
    patterns = spark.createDataFrame([(on, "A", "payment_failure"), (on, "B", "weak_conversion")], "date date, campaign_id string, pattern string")
    got = changes.payment_failure_reasons(patterns, payments).collect()
    assert {(r.fail_reason, r.failures, r.previous_failures, r.increase) for r in got} == {
        ("LIMIT", 0, 1, -1), ("TIMEOUT", 2, 0, 2), (None, 1, 0, 1), ("", 1, 0, 1)}
    assert {r.campaign_id for r in got} == {"A"}
