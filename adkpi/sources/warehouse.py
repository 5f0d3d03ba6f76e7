"""A warehouse in a named folder, which later sessions and other processes can open.

A build writes all its tables to a folder of its own and only counts once it has
been recorded as finished.  Readers see the latest finished build, all its tables
together, or the one before it, never a mixture.  Nothing that an earlier run has
written is deleted here: ``replaced`` lists what may go.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Build:
    """The tables of one build, not visible to readers until ``finish``."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.name = uuid.uuid4().hex

    def write(self, table: str, df: DataFrame) -> DataFrame:
        path = self._warehouse.path(self.name, table)
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)

    def finish(self) -> None:
        spark = self._warehouse.spark
        record = spark.range(1).select(F.lit(self.name).alias("build"), F.current_timestamp().alias("finished_at"))
        record.coalesce(1).write.mode("append").parquet(self._warehouse.record)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.record = f"{self.root}/finished"

    def path(self, build: str, table: str) -> str:
        return f"{self.root}/builds/{build}/{table}"

    def new_build(self) -> Build:
        return Build(self)

    def _finished(self) -> list[str]:
        """Names of the finished builds, the latest first."""
        try:
            rows = self.spark.read.parquet(self.record)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return [r["build"] for r in rows.orderBy(F.desc("finished_at"), "build").collect()]

    def table(self, name: str) -> DataFrame:
        """Table ``name`` of the latest finished build."""
        builds = self._finished()
        if not builds:
            raise FileNotFoundError(f"{self.root} holds no finished build")
        return self.spark.read.parquet(self.path(builds[0], name))

    def replaced(self) -> list[str]:
        """Folders of earlier finished builds, which no new reader opens."""
        return [f"{self.root}/builds/{b}" for b in self._finished()[1:]]
