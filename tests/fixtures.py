"""Small hand-made logs with known marts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from adkpi.schemas import AD_EVENT_SCHEMA, PAYMENT_SCHEMA

D = Decimal


def _d(s):
    return dt.date.fromisoformat(s) if s else None


def _n(s, scale):
    return Decimal(s).quantize(Decimal(1).scaleb(-scale)) if s else None


def ads_from_csv(spark, text: str):
    rows = []
    for line in text.strip().splitlines()[1:]:
        f = [x if x != "" else None for x in line.split(",")]
        rows.append((f[0], _d(f[1]), f[2], f[3], f[4], f[5], f[6], _n(f[7], 4), f[8]))
    return spark.createDataFrame(rows, AD_EVENT_SCHEMA)


def payments_from_csv(spark, text: str):
    rows = []
    for line in text.strip().splitlines()[1:]:
        f = [x if x != "" else None for x in line.split(",")]
        rows.append((f[0], _d(f[1]), f[2], f[3], f[4], _n(f[5], 2), f[6], f[7]))
    return spark.createDataFrame(rows, PAYMENT_SCHEMA)


# A made-up bookshop: a sale shown on two channels, whose payments count on both (one of
# them after midnight, one after a refused attempt), and a campaign that sells nothing.
SHOP_ADS = """event_time,date,user_id,campaign_id,channel,country,event_type,cost,device
2023-05-12 18:40,2023-05-12,reader-17,spring-sale,video,FR,impression,0.2500,tablet
2023-05-12 18:41,2023-05-12,reader-17,spring-sale,video,FR,click,1.5000,tablet
2023-05-12 19:05,2023-05-12,reader-08,spring-sale,video,FR,impression,0.2500,mobile
2023-05-12 21:30,2023-05-12,reader-40,spring-sale,affiliate,BR,impression,0.1250,
2023-05-12 21:52,2023-05-12,reader-08,spring-sale,video,FR,impression,0.2500,mobile
2023-05-13 07:15,2023-05-13,reader-23,audiobooks,display,BR,impression,0.0500,desktop
2023-05-13 07:16,2023-05-13,reader-23,audiobooks,display,BR,click,0.9500,desktop
2023-05-13 07:20,2023-05-13,reader-23,audiobooks,display,BR,click,0.9500,desktop
2023-05-13 12:00,2023-05-13,reader-31,audiobooks,display,BR,impression,0.0500,smart_tv
"""
SHOP_PAYMENTS = """payment_time,date,user_id,order_id,campaign_id,amount,success_yn,fail_reason
2023-05-12 18:55,2023-05-12,reader-17,B-501,spring-sale,24.90,N,LIMIT
2023-05-12 18:57,2023-05-12,reader-17,B-501,spring-sale,24.90,Y,
2023-05-13 00:10,2023-05-12,reader-08,B-502,spring-sale,9.45,Y,
2023-05-13 12:34,2023-05-13,reader-31,B-503,audiobooks,13.00,N,TIMEOUT
"""

SHOP_MART = [
    ("2023-05-12", "spring-sale", "affiliate", "BR", 1, 0, "0.000000", 3, 2, "0.666667", "34.35", "0.1250", "0.000000", "274.800000"),
    ("2023-05-12", "spring-sale", "video", "FR", 3, 1, "0.333333", 3, 2, "0.666667", "34.35", "2.2500", "2.000000", "15.266667"),
    ("2023-05-13", "audiobooks", "display", "BR", 2, 2, "1.000000", 1, 0, "0.000000", "0.00", "2.0000", "0.000000", "0.000000"),
]

# Edge cases: fan-out, duplicate order, orphan payment, NULL keys, odd flags,
# NULL and negative cost, a date that disagrees with the event time.
EDGE_ADS = """event_time,date,user_id,campaign_id,channel,country,event_type,cost,device
2024-03-01 09:00,2024-03-01,U1,A,search,KR,impression,1.0000,mobile
2024-03-01 09:01,2024-03-01,U1,A,search,KR,click,2.0000,mobile
2024-03-01 09:02,2024-03-01,U2,A,social,JP,impression,4.0000,desktop
2024-03-01 09:03,2024-03-01,U3,B,search,KR,click,0.0000,mobile
2024-03-01 09:04,2024-03-01,U4,C,,US,impression,,mobile
2024-03-01 09:05,2024-03-01,U5,,search,KR,impression,0.5000,mobile
2024-03-02 09:00,2024-03-01,U6,D,display,US,CLICK,-1.0000,desktop
"""
EDGE_PAYMENTS = """payment_time,date,user_id,order_id,campaign_id,amount,success_yn,fail_reason
2024-03-01 10:00,2024-03-01,U1,O1,A,100.00,Y,
2024-03-01 10:00,2024-03-01,U1,O1,A,100.00,Y,
2024-03-01 10:01,2024-03-01,U2,O2,A,50.00,N,LIMIT
2024-03-01 10:02,2024-03-01,U3,O3,B,70.00,y,
2024-03-01 10:03,2024-03-01,U4,O4,C,,Y,
2024-03-01 10:04,2024-03-01,U5,O5,,30.00,Y,
2024-03-01 10:05,2024-03-01,U6,O6,D,10.00,Y,
2024-03-02 10:00,2024-03-02,U1,O7,A,999.00,Y,
"""

EDGE_MART = [
    ("2024-03-01", "A", "search", "KR", 1, 1, "1.000000", 3, 2, "0.666667", "200.00", "3.0000", "2.000000", "66.666667"),
    ("2024-03-01", "A", "social", "JP", 1, 0, "0.000000", 3, 2, "0.666667", "200.00", "4.0000", "0.000000", "50.000000"),
    ("2024-03-01", "B", "search", "KR", 0, 1, "0.000000", 1, 0, "0.000000", "0.00", "0.0000", "0.000000", "0.000000"),
    ("2024-03-01", "C", None, "US", 1, 0, "0.000000", 1, 1, "1.000000", "0.00", None, "0.000000", "0.000000"),
    ("2024-03-01", "D", "display", "US", 0, 0, "0.000000", 1, 1, "1.000000", "10.00", "-1.0000", "0.000000", "0.000000"),
    ("2024-03-01", None, "search", "KR", 1, 0, "0.000000", 0, 0, "0.000000", "0.00", "0.5000", "0.000000", "0.000000"),
]


def mart_tuple(row) -> tuple:
    """A stored mart row without updated_at, as plain text/int values."""
    def t(v):
        if v is None:
            return None
        if isinstance(v, (dt.date, Decimal)):
            return str(v)
        return v
    return tuple(t(row[c]) for c in row.__fields__ if c != "updated_at")
