"""Landing quality counts kept current while landing lines stream in.

Lines may arrive in any order: a file's header can come after its data.  So
each micro-batch stores its lines, partitioned by landing folder and batch (a
replayed batch overwrites its own partitions instead of adding to them), and
then recomputes the counts of only the folders it touched from all of their
lines so far.  A landing folder holds the many files of one log and day; a
partition per file would leave thousands of tiny ones to write and open.
Per-file counts are stored partitioned by folder; the totals are their sum,
so when every line has arrived they equal the batch counts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources import landing
from ..sources.store import shared_dir

COUNT_SCHEMA = "log string, file_path string, rule string, violations bigint"
STORED_LINES = f"{landing.LINES_SCHEMA}, folder string, batch_id bigint"


def folder_of(path: Column) -> Column:
    """The landing path without its last part."""
    return F.regexp_replace(path, r"/[^/]*\z", "")


class LandingQualityStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _lines_path(self) -> str:
        return f"{self.root}/lines"

    def _counts_path(self) -> str:
        return f"{self.root}/file_counts"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("file_path", "line_no", "line", folder_of(F.col("file_path")).alias("folder"))
        self._replace(lines.withColumn("batch_id", F.lit(batch_id)), ["folder", "batch_id"], self._lines_path())
        stored = self.spark.read.schema(STORED_LINES).parquet(self._lines_path())
        touched = stored.where(F.col("batch_id") == batch_id).select("folder").distinct()
        mine = stored.join(touched, "folder", "left_semi")
        counts = landing.quality_by_file(mine.select("file_path", "line_no", "line"))
        self._replace(counts.withColumn("folder", folder_of(F.col("file_path"))), ["folder"], self._counts_path())

    @staticmethod
    def _replace(rows: DataFrame, partitions: list[str], path: str) -> None:
        """Replace the partitions present in ``rows``; all others stay."""
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partitions).parquet(path)

    def by_file(self) -> DataFrame:
        try:
            return self.spark.read.parquet(self._counts_path()).select("log", "file_path", "rule", "violations")
        except AnalysisException:
            return self.spark.createDataFrame([], COUNT_SCHEMA)

    def totals(self) -> DataFrame:
        return landing.total_quality(self.by_file())


def lines_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(landing.LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_quality_stream(
    spark: SparkSession, lines: DataFrame, store: LandingQualityStore, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    shared_dir(spark)
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store.apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
