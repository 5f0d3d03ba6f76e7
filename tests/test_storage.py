import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from adkpi.operators import incremental
from adkpi.operators import mart as mart_ops
from adkpi.plans.mart_jobs import build_mart
from adkpi.plans.storage_jobs import merge_into_store, partition_summary
from adkpi.schemas import AD_EVENT_SCHEMA, MART, MART_SCHEMA, PAYMENT_SCHEMA
from adkpi.sources import exports
from adkpi.sources.store import Workspace

from .fixtures import EDGE_ADS, EDGE_PAYMENTS, ads_from_csv, mart_tuple, payments_from_csv


def test_partition_rewrite_replaces_only_given_dates(spark, scratch):
    ads = ads_from_csv(spark, EDGE_ADS)
    more = ads.withColumn("date", F.lit(dt.date(2024, 3, 2)))
    nulls = ads.limit(2).withColumn("date", F.lit(None).cast("date"))
    logs = ads.unionByName(more).unionByName(nulls)
    path = f"{scratch}/ads"
    exports.write_partitioned(logs, path)
    exports.write_partitioned(logs, path, dates=["2024-03-02"])
    exports.write_partitioned(logs, path, dates=["2024-03-02"])
    back = partition_summary(exports.read_partitioned(spark, path, AD_EVENT_SCHEMA), "ad_event_log")
    direct = partition_summary(logs, "ad_event_log")
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0
    assert {r.date: r.rows for r in back.collect()} == {dt.date(2024, 3, 1): 7, dt.date(2024, 3, 2): 7, None: 2}
    # A given date without new rows ends up without rows.
    exports.write_partitioned(ads, path, dates=["2024-03-02"])
    back = exports.read_partitioned(spark, path, AD_EVENT_SCHEMA)
    assert {r["date"]: r["count"] for r in back.groupBy("date").count().collect()} == {dt.date(2024, 3, 1): 7, None: 2}


def test_csv_round_trip_keeps_every_value(spark, scratch):
    # Made-up text values that are hard for CSV.
    texts = [None, "", " a ", "x,y", 'q"t', "line\nbreak\r\nend", "한국어", "\\N", '""', "\\"]
    rows = []
    for i, t in enumerate(texts):
        rows.append((dt.date(2025, 9, 1) if i % 2 else None, t, t, t, i, i, Decimal("0.000001"), i, i,
                     None if i == 3 else Decimal("-1.500000"), Decimal("12345678.90"), None if i == 4 else Decimal("0.0001"),
                     Decimal("999999.999999"), None, dt.datetime(2025, 9, 1, 12, 0, 0, 123456)))
    df = spark.createDataFrame(rows, MART_SCHEMA)
    exports.write_csv(df, f"{scratch}/csv")
    back = exports.read_csv(spark, f"{scratch}/csv", MART_SCHEMA)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_merge_equals_full_rebuild(spark, scratch):
    ads, pays = ads_from_csv(spark, EDGE_ADS), payments_from_csv(spark, EDGE_PAYMENTS)
    first_ads = ads.where(incremental.time_before("event_time", "2024-03-01 09:03"))
    first_pay = pays.where(incremental.time_before("payment_time", "2024-03-01 10:02"))
    later_ads = ads.where(~incremental.time_before("event_time", "2024-03-01 09:03"))
    later_pay = pays.where(~incremental.time_before("payment_time", "2024-03-01 10:02"))
    ws = Workspace(spark, "merge-test")
    path = ws.path("mart")
    t1, t2 = "2024-03-05 00:00:00", "2024-03-06 00:00:00"
    mart_ops.daily_campaign_kpi(first_ads, first_pay, t1, "null").write.partitionBy("date").parquet(path)
    merge_into_store(spark, ws, path, ads, pays, later_ads, later_pay, t2)
    merged = exports.read_partitioned(spark, path, MART_SCHEMA)
    full = mart_ops.daily_campaign_kpi(ads, pays, t2, "null")
    assert sorted(map(mart_tuple, merged.collect()), key=repr) == sorted(map(mart_tuple, full.collect()), key=repr)
    touched = {(r.date, r.campaign_id) for r in incremental.touched_campaign_days(later_ads, later_pay).collect()}
    stamps = {(r.date, r.campaign_id): str(r.updated_at) for r in merged.collect()}
    assert stamps[(dt.date(2024, 3, 1), "A")].startswith("2024-03-05")
    for key, stamp in stamps.items():
        assert stamp.startswith("2024-03-06" if key in touched else "2024-03-05")


def test_failed_build_leaves_stored_mart_whole(spark):
    ads, pays = ads_from_csv(spark, EDGE_ADS), payments_from_csv(spark, EDGE_PAYMENTS)
    ws = Workspace(spark, "swap-test")
    build_mart(spark, ws, ads, pays, on_overflow="fail")
    before = sorted(map(mart_tuple, spark.table(ws.table(MART)).collect()), key=repr)
    overflowing = ads.withColumn("cost", F.lit(Decimal("0.0001")).cast("decimal(12,4)"))
    with pytest.raises(PySparkException):
        build_mart(spark, ws, overflowing, pays, on_overflow="fail")
    after = sorted(map(mart_tuple, spark.table(ws.table(MART)).collect()), key=repr)
    assert before == after and len(after) == 6


def test_payment_schema_pins_types(spark, scratch):
    pays = payments_from_csv(spark, EDGE_PAYMENTS)
    exports.write_partitioned(pays, f"{scratch}/p")
    back = exports.read_partitioned(spark, f"{scratch}/p", PAYMENT_SCHEMA)
    assert [f.dataType for f in back.schema] == [f.dataType for f in PAYMENT_SCHEMA]
    assert back.count() == 8
