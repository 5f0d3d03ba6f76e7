"""Keeping the KPI mart (and the anomaly alerts) current as log rows stream in.

Both log streams are mapped to one shape and unioned, then aggregated per
``(source, date, campaign_id, channel, country)`` -- payment rows carry NULL
channel and country -- in update mode.  Spark's state store holds the
running sums and its checkpoint makes them exactly-once; no watermark is
set, because no row may be dropped for lateness (the state is one row per
mart key, the size of the mart itself).

Each micro-batch hands ``foreachBatch`` the *absolute* current sums of the
keys it changed.  The batch writer replaces those keys in a stored table of
running sums (ads by four keys, payments by campaign-day), recomputes
the mart rows of the touched campaign-days and replaces them; optionally it
recomputes the anomaly alerts of the touched campaigns on those dates and
the day after.  Every store is partitioned by date and rewritten only for
the dates a batch touches.  Because the sums are absolute, replaying a batch
after a restart rewrites the same values: nothing is lost or counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators import changes
from ..operators.mart import is_click, is_impression, is_success, measures, store_mart
from ..schemas import AD_EVENT_SCHEMA, CAMPAIGN_DAY, MART_KEY, MART_SCHEMA, PAYMENT_SCHEMA
from ..sources.exports import empty_date, read_partitioned, replace_partitions
from ..sources.store import build_time, shared_dir

#: Log rows for each part of the state, and where the state is kept.
STATE_ROWS = 1_000_000
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_AGG_COLUMNS = ["impressions", "clicks", "cost", "payment_attempts", "conversions", "revenue"]

SUMS_KEY = ["source", *MART_KEY]
SUMS_SCHEMA = T.StructType(
    [T.StructField("source", T.StringType())]
    + [MART_SCHEMA[k] for k in MART_KEY]
    + [T.StructField("impressions", T.LongType()), T.StructField("clicks", T.LongType()),
       T.StructField("cost", T.DecimalType(38, 4)),
       T.StructField("payment_attempts", T.LongType()), T.StructField("conversions", T.LongType()),
       T.StructField("revenue", T.DecimalType(38, 2))]
)
ALERT_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("key", T.StringType()),
     T.StructField("metric", T.StringType()), T.StructField("value", T.DoubleType()),
     T.StructField("previous", T.DoubleType()), T.StructField("change", T.DoubleType())]
)


def unified_rows(ads: DataFrame, payments: DataFrame) -> DataFrame:
    """Both logs as one stream of increments keyed like the mart."""
    zero = F.lit(0).cast("long")
    a = ads.select(
        F.lit("ad").alias("source"), *MART_KEY,
        F.when(is_impression(), 1).otherwise(0).cast("long").alias("impressions"),
        F.when(is_click(), 1).otherwise(0).cast("long").alias("clicks"),
        F.col("cost").cast("decimal(38,4)").alias("cost"),
        zero.alias("payment_attempts"), zero.alias("conversions"),
        F.lit(None).cast("decimal(38,2)").alias("revenue"),
    )
    p = payments.select(
        F.lit("payment").alias("source"), "date", "campaign_id",
        F.lit(None).cast("string").alias("channel"), F.lit(None).cast("string").alias("country"),
        zero.alias("impressions"), zero.alias("clicks"), F.lit(None).cast("decimal(38,4)").alias("cost"),
        F.lit(1).cast("long").alias("payment_attempts"),
        F.when(is_success(), 1).otherwise(0).cast("long").alias("conversions"),
        F.when(is_success(), F.coalesce(F.col("amount"), F.lit(0))).otherwise(F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )
    return a.unionByName(p)


def running_sums(rows: DataFrame) -> DataFrame:
    """Per source and key, the sums so far (cost stays NULL while all costs are NULL)."""
    return rows.groupBy("source", *MART_KEY).agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("cost").alias("cost"),
        F.sum("payment_attempts").alias("payment_attempts"),
        F.sum("conversions").alias("conversions"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


class CampaignDayStore:
    """Date-partitioned stores of the running sums (both logs), the mart and the alerts."""

    def __init__(self, spark: SparkSession, root: str, with_alerts: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.with_alerts = with_alerts

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        try:
            return read_partitioned(self.spark, self.path(name), schema)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def mart(self) -> DataFrame:
        return self._read("mart", MART_SCHEMA)

    def alerts(self) -> DataFrame:
        return self._read("alerts", ALERT_SCHEMA)

    def _replace(self, name: str, schema, current: DataFrame, updates: DataFrame, keys, dates) -> DataFrame:
        """Rows of the touched dates with ``updates`` replacing rows of equal key; written back."""
        existing = current.join(dates, current["date"].eqNullSafe(dates["date"]), "left_semi")
        # A stored batch looks small enough to broadcast but takes many times its size in memory.
        kept = existing.join(updates.hint("merge"), _null_safe(existing, updates, keys), "left_anti")
        rows = kept.select(*schema.fieldNames()).unionByName(updates.select(*schema.fieldNames()))
        rows = rows.checkpoint(eager=True)
        replace_partitions(rows, self.path(name))
        return rows

    def apply(self, sums: DataFrame, at: str) -> None:
        """Fold one micro-batch of absolute sums into the stores.

        The batch is stored first because several writes read it: each would
        otherwise work out the stream's state again.  Rows that replace the
        partitions they were read from are checkpointed first.
        """
        path = self.path(f"batches/{uuid.uuid4().hex}")
        sums.write.parquet(path)
        self._apply(self.spark.read.schema(SUMS_SCHEMA).parquet(path), at)

    def _apply(self, sums: DataFrame, at: str) -> None:
        touched = sums.select(*CAMPAIGN_DAY).distinct()
        dates = touched.select("date").distinct()
        stored = self._replace("sums", SUMS_SCHEMA, self._read("sums", SUMS_SCHEMA), sums, SUMS_KEY, dates)
        of_touched = stored.join(touched, _null_safe(stored, touched, CAMPAIGN_DAY), "left_semi")
        ad_t = of_touched.where(F.col("source") == "ad").select(*MART_KEY, "impressions", "clicks", "cost")
        pay_t = of_touched.where(F.col("source") == "payment").select(
            *CAMPAIGN_DAY, "payment_attempts", "conversions", "revenue"
        )
        fresh = store_mart(measures(ad_t, pay_t), at, on_overflow="null")
        mart_now = self.mart()
        mart_rows = mart_now.join(dates, mart_now["date"].eqNullSafe(dates["date"]), "left_semi")
        kept = mart_rows.join(touched, _null_safe(mart_rows, touched, CAMPAIGN_DAY), "left_anti")
        rows = kept.unionByName(fresh).checkpoint(eager=True)
        replace_partitions(rows, self.path("mart"))
        if self.with_alerts:
            self._refresh_alerts(touched)

    def _refresh_alerts(self, touched: DataFrame) -> None:
        """Recompute the alerts of touched campaigns on the touched dates and the day after."""
        days = touched.where(F.col("date").isNotNull() & F.col("campaign_id").isNotNull())
        affected = days.unionByName(days.select(F.date_add("date", 1).alias("date"), "campaign_id")).distinct()
        needed = affected.unionByName(affected.select(F.date_sub("date", 1).alias("date"), "campaign_id")).distinct()
        mart = self.mart()
        rows = mart.join(needed, ["date", "campaign_id"], "left_semi")
        found = changes.detect_anomaly(changes.kpi_changes(rows, "campaign"))
        found = found.join(affected.withColumnRenamed("campaign_id", "key"), ["date", "key"], "left_semi")
        current = self.alerts()
        a_dates = affected.select("date").distinct()
        had = current.select("date").distinct().join(a_dates, "date", "left_semi").checkpoint(eager=True)
        existing = current.join(a_dates, "date", "left_semi")
        keyed = affected.withColumnRenamed("campaign_id", "key")
        kept = existing.join(keyed, ["date", "key"], "left_anti")
        out = kept.select(*ALERT_SCHEMA.fieldNames()).unionByName(found.select(*ALERT_SCHEMA.fieldNames()))
        out = out.checkpoint(eager=True)
        # A dynamic overwrite only replaces dates present in its rows, so a date
        # whose alerts all vanished is overwritten with an empty partition.
        gone = [r["date"] for r in had.join(out.select("date").distinct(), "date", "left_anti").collect()]
        replace_partitions(out, self.path("alerts"))
        for day in gone:
            empty_date(self.spark, self.path("alerts"), ALERT_SCHEMA, day)


def state_partitions(*logs: DataFrame) -> int:
    """In how many parts to keep the state of streams that bring about as many rows as ``logs``.

    Nearly every log row can have a mart key of its own, so the parts are counted by rows.
    """
    rows = sum(log.count() for log in logs)
    return max(logs[0].sparkSession.sparkContext.defaultParallelism, -(-rows // STATE_ROWS))


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A session for running a stateful stream, sized for its state.

    A stateful aggregation fixes its number of state partitions when the
    stream first starts (from ``spark.sql.shuffle.partitions``) and adaptive
    execution cannot merge them later, so every micro-batch pays for each of
    them.  The state here is one row per mart key, so it gets its own count
    (default: the cluster's default parallelism, enough for small logs; see
    ``state_partitions``) in a new session that shares the caller's cluster and
    catalog but not its settings.  The state lies in RocksDB, on disk, because it
    can outgrow the memory of the executors.
    """
    session = spark.newSession()
    n = state_partitions or spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", str(n))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    return session


def start_kpi_stream(
    spark: SparkSession,
    ads: DataFrame,
    payments: DataFrame,
    store: CampaignDayStore,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps ``store`` current from two streaming log DataFrames."""
    shared_dir(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, build_time())

    sums = running_sums(unified_rows(ads, payments))
    writer = sums.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def log_streams(spark: SparkSession, ads_dir: str, payments_dir: str, files_per_batch: int | None = None):
    """Read two folders of Parquet log files as streams with the pinned schemas."""
    def reader(schema):
        r = spark.readStream.schema(schema)
        if files_per_batch:
            r = r.option("maxFilesPerTrigger", files_per_batch)
        return r
    return reader(AD_EVENT_SCHEMA).parquet(ads_dir), reader(PAYMENT_SCHEMA).parquet(payments_dir)
