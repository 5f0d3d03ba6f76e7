"""The physical plans have the shape the jobs rely on at scale."""

import contextlib
import io

from adkpi.operators import explore, quality, requests
from adkpi.operators import mart as mart_ops
from adkpi.operators.sessions import sessionize
from adkpi.plans import analysis_jobs, mart_jobs
from adkpi.sources.logs import read_logs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    """The formatted physical plan, scan metadata untruncated."""
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain("formatted")
        return out.getvalue()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_slice_filters_reach_the_scan(spark, sf001):
    ads, payments = read_logs(spark, sf001)
    m = mart_ops.daily_campaign_kpi(ads, payments, "2025-11-01 00:00:00", "null")
    plan = plan_of(explore.detail_table(m, "2025-09-10", "2025-09-24", channel="search", country="KR"))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    ad_scan = next(p for p in pushed if "EqualTo(channel,search)" in p)
    for f in ("EqualTo(country,KR)", "GreaterThanOrEqual(date,2025-09-10)", "LessThanOrEqual(date,2025-09-24)"):
        assert f in ad_scan
    # The date range also reaches the payment scan through the join keys.
    assert any("GreaterThanOrEqual(date,2025-09-10)" in p and "IsNotNull(campaign_id)" in p for p in pushed)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(mart_jobs.top_by_channel(spark, sf001))
    assert "ReadSchema: struct<date:date,campaign_id:string,channel:string,country:string,event_type:string,cost:decimal(12,4)>" in plan
    assert "user_id" not in plan and "device" not in plan and "order_id" not in plan


def test_top_k_avoids_a_global_sort(spark, sf001):
    plan = plan_of(mart_jobs.top_by_campaign(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange rangepartitioning" not in plan and "Exchange SinglePartition" not in plan


def test_aggregations_are_partial_before_shuffles(spark, sf001):
    ads, payments = read_logs(spark, sf001)
    plan = plan_of(mart_ops.daily_campaign_kpi(ads, payments, "2025-11-01 00:00:00", "null"))
    assert plan.count("partial_count") >= 2 and "partial_sum" in plan


def test_no_python_outside_the_model_jobs(spark, sf001):
    ads, payments = read_logs(spark, sf001)
    m = mart_ops.daily_campaign_kpi(ads, payments, "2025-11-01 00:00:00", "null")
    for df in (m, sessionize(ads), analysis_jobs.detect_anomaly(spark, sf001),
               requests.request_kpi_cards(spark.read.parquet(f"{sf001}/insight_requests.parquet"), m),
               analysis_jobs.log_quality_checks(spark, sf001)):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_request_slices_use_equi_joins(spark, sf001):
    ads, payments = read_logs(spark, sf001)
    m = mart_ops.daily_campaign_kpi(ads, payments, "2025-11-01 00:00:00", "null")
    plan = plan_of(requests.request_kpi_cards(spark.read.parquet(f"{sf001}/insight_requests.parquet"), m))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Expand" in plan


def test_log_quality_groups_small_keys_not_whole_rows(spark, sf001):
    plan = plan_of(analysis_jobs.log_quality_checks(spark, sf001))
    assert "hashpartitioning(event_time" not in plan and "hashpartitioning(payment_time" not in plan


def test_row_digest_tells_shifted_and_null_values_apart(spark):
    texts = [None, "", "-", "a", "1:a", "a1:", "1:a1:"]
    rows = spark.createDataFrame([(a, b) for a in texts for b in texts], "a string, b string")
    assert rows.select(quality.row_digest(["a", "b"])).distinct().count() == len(texts) ** 2
