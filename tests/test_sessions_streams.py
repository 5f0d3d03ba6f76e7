import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from adkpi.operators import changes
from adkpi.operators import mart as mart_ops
from adkpi.operators.sessions import sessionize
from adkpi.schemas import AD_EVENT_SCHEMA
from adkpi.sources.store import Workspace
from adkpi.streaming import kpi_stream

from .fixtures import EDGE_ADS, EDGE_PAYMENTS, ads_from_csv, payments_from_csv

DAY = dt.date(2025, 9, 1)


def test_sessions_split_after_thirty_minutes(spark):
    times = ["2025-09-01 10:00", "2025-09-01 10:30", "2025-09-01 11:01", "2025-09-01 11:01",
             "2025-09-01 11:31", "2025-09-01 12:02", "2025-09-01 25:00", "2025-9-01 10:00", None]
    rows = [(t, DAY, "U1", "C1", "search", "KR", "click" if i % 2 else "impression",
             None if i == 5 else Decimal("0.1000"), "mobile") for i, t in enumerate(times)]
    rows.append(("2025-09-01 10:05", DAY, None, "C1", "search", "KR", "click", Decimal("1"), "mobile"))
    rows.append(("2025-09-01 10:05", DAY, "U1", None, "search", "KR", "click", Decimal("1"), "mobile"))
    got = sorted(((r.campaign_id or ""), str(r.session_start), str(r.session_end), r.events, r.impressions, r.clicks,
                  r.cost) for r in sessionize(spark.createDataFrame(rows, AD_EVENT_SCHEMA)).collect())
    got = sorted(got, key=repr)
    assert got == sorted([
        ("C1", "2025-09-01 10:00:00", "2025-09-01 10:30:00", 2, 1, 1, Decimal("0.2000")),
        ("C1", "2025-09-01 11:01:00", "2025-09-01 11:31:00", 3, 2, 1, Decimal("0.3000")),
        ("C1", "2025-09-01 12:02:00", "2025-09-01 12:02:00", 1, 0, 1, None),
        ("", "2025-09-01 10:05:00", "2025-09-01 10:05:00", 1, 0, 1, Decimal("1.0000")),
    ], key=repr)


def test_kpi_stream_matches_batch_with_restart(spark):
    ads, pays = ads_from_csv(spark, EDGE_ADS), payments_from_csv(spark, EDGE_PAYMENTS)
    ws = Workspace(spark, "stream-test")
    ads_in, pay_in = ws.path("in", "ads"), ws.path("in", "pays")
    session = kpi_stream.stream_session(spark, state_partitions=4)
    store = kpi_stream.CampaignDayStore(session, ws.path("store"), with_alerts=True)
    first_a, first_p = F.col("event_time") < "2024-03-01 09:03", F.col("payment_time") < "2024-03-01 10:02"
    for a_cond, p_cond in ((first_a, first_p), (~first_a, ~first_p)):
        ads.where(a_cond).repartition(2).write.mode("append").parquet(ads_in)
        pays.where(p_cond).repartition(2).write.mode("append").parquet(pay_in)
        a, p = kpi_stream.log_streams(session, ads_in, pay_in, files_per_batch=1)
        kpi_stream.start_kpi_stream(session, a, p, store, ws.path("checkpoint")).awaitTermination()
    batch = mart_ops.daily_campaign_kpi(ads, pays, "2024-03-09 00:00:00", "null").drop("updated_at")
    streamed = store.mart().drop("updated_at")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    alerts = changes.detect_anomaly(changes.kpi_changes(store.mart(), "campaign"))
    assert store.alerts().exceptAll(alerts).count() == 0 and alerts.exceptAll(store.alerts()).count() == 0
    assert session.conf.get("spark.sql.shuffle.partitions") == "4"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_each_batch_of_sums_is_worked_out_once(spark, monkeypatch):
    seen, running_sums = spark.sparkContext.accumulator(0), kpi_stream.running_sums

    def watched(rows):
        def count(batches):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch

        sums = running_sums(rows)
        return sums.mapInArrow(count, sums.schema)

    monkeypatch.setattr(kpi_stream, "running_sums", watched)
    ws = Workspace(spark, "stream-once")
    ads_in, pay_in = ws.path("in", "ads"), ws.path("in", "pays")
    ads_from_csv(spark, EDGE_ADS).write.parquet(ads_in)
    payments_from_csv(spark, EDGE_PAYMENTS).write.parquet(pay_in)
    session = kpi_stream.stream_session(spark, state_partitions=4)
    store = kpi_stream.CampaignDayStore(session, ws.path("store"))
    a, p = kpi_stream.log_streams(session, ads_in, pay_in)
    kpi_stream.start_kpi_stream(session, a, p, store, ws.path("checkpoint")).awaitTermination()
    assert seen.value == spark.read.parquet(store.path("sums")).count() > 0


def test_state_has_more_partitions_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(kpi_stream, "STATE_ROWS", 10)
    cores = spark.sparkContext.defaultParallelism
    assert kpi_stream.state_partitions(spark.range(3), spark.range(4)) == cores
    assert kpi_stream.state_partitions(spark.range(10 * cores + 1), spark.range(10)) == cores + 2
