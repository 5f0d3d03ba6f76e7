import pytest
from pyspark.sql import functions as F

from adkpi.plans import mart_jobs

from .test_landing import AD_FILE, AD_HEADER, PAY_FILE, PAY_HEADER

# Made-up clean landing files.
CLEAN = [
    (AD_FILE, 1, AD_HEADER),
    (AD_FILE, 2, "2025-10-20 10:00,2025-10-20,U1,C1,search,KR,impression,0.0100,mobile"),
    (AD_FILE, 3, "2025-10-20 10:00,2025-10-20,U1,C1,search,KR,impression,0.0100,mobile"),
    (AD_FILE, 4, "2025-10-20 10:01,2025-10-20,U1,C1,search,KR,click,0.0500,mobile"),
    (PAY_FILE, 1, PAY_HEADER),
    (PAY_FILE, 2, "2025-10-20 10:05,2025-10-20,U1,O1,C1,30.00,Y,"),
]


def test_lenient_build_stores_the_mart(spark, sf001):
    stored = mart_jobs.daily_campaign_kpi_lenient(spark, sf001)
    direct = mart_jobs.lenient_mart(spark, sf001)
    assert stored.drop("updated_at").exceptAll(direct.drop("updated_at")).count() == 0
    assert stored.select("updated_at").distinct().count() == 1
    assert stored.where(F.col("roas").isNull()).count() > 0
