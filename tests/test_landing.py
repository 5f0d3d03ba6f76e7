import os

from pyspark.sql import functions as F

from adkpi.functions.timetext import parse_minute_time

AD_HEADER = "event_time,date,user_id,campaign_id,channel,country,event_type,cost,device"
PAY_HEADER = "payment_time,date,user_id,order_id,campaign_id,amount,success_yn,fail_reason"
AD_FILE = "landing/ad_event_log/dt=2025-10-20/batch-0000001.csv"
PAY_FILE = "landing/payment_log/dt=2025-10-21/batch-0050001.csv"
BAD_FILE = "landing/payment_log/dt=2025-10-22/batch-0050002.csv"
EMPTY_FILE = "landing/ad_event_log/dt=2025-10-23/batch-0000003.csv"

# Made-up landing lines with the usual defects.
LINES = [
    (AD_FILE, 1, "\ufeff" + AD_HEADER + "\r"),
    (AD_FILE, 2, "2025-10-20 10:00,2025-10-20,U1,C0000001,search,KR,impression,0.0100,mobile\r"),
    (AD_FILE, 3, '2025-10-20 10:01,2025-10-20,U2,C0000002,"display, native",KR,click,0.12345,mobile\r'),
    (AD_FILE, 4, "2025-10-20 10:02, 2025-10-19 ,U3,C0000003, search ,KR,view, 1.5 ,mobile\r"),
    (AD_FILE, 5, "2025-10-20 10:03,2025-10-32,U4,C0000004,search,KR,impression,0.0100,mobile\r"),
    (AD_FILE, 6, "2025-10-20 10:04,2025-10-20,U5,C0000005,search,KR,impression,oops,mobile\r"),
    (AD_FILE, 7, "2025-10-20 10:05,2025-10-20,U6,C0000006,search,KR,impression\r"),
    (AD_FILE, 8, "\r"),
    (AD_FILE, 9, "2025-10-20 10:00,2025-10-20,U1,C0000001,search,KR,impression,0.0100,mobile\r"),
    (AD_FILE, 10, "2025-10-21 00:10,2025-10-20,,C0000007,search,KR,impression,-0.5000,mobile\r"),
    (AD_FILE, 11, "2025-10-20 10:06,2025-10-20,U7,C0000008,search,KR,impression,123456789.0,mobile\r"),
    (PAY_FILE, 1, PAY_HEADER),
    (PAY_FILE, 2, "2025-10-21 10:00,2025-10-21,U1,O1,C0000001,12.345,Y,"),
    (PAY_FILE, 3, "2025-10-21 10:01,2025-10-21,U2,O2,C0000001,1,000.00,Y,"),
    (PAY_FILE, 4, "2025-10-21 10:02,2025-10-21,U3,O3,C0000001,NaN,N,TIMEOUT"),
    (PAY_FILE, 5, ""),
    (BAD_FILE, 1, "date,success_yn,order_id,fail_reason,campaign_id,amount,user_id,payment_time"),
    (BAD_FILE, 2, "2025-10-22,Y,O9,,C0000001,10.00,U9,2025-10-22 10:00"),
    (EMPTY_FILE, 1, AD_HEADER),
]


def test_times_that_end_in_a_line_feed_are_no_times(spark):
    df = spark.createDataFrame([("2025-09-01 10:00\n",), ("2025-09-01 10:00",)], "t string")
    times = [r[0] for r in df.select(parse_minute_time(F.col("t"))).collect()]
    assert times[0] is None and str(times[1]) == "2025-09-01 10:00:00"
