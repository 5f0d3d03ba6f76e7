"""Where jobs keep what they write.

Every job run gets a fresh folder under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``) and a catalog database located there, so
runs never overwrite each other and nothing lands on a machine-local disk.
Tables inside one run may be replaced by that run.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local-mode session without the setting gets a private folder of
    its own; a cluster session without it is refused.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="adkpi-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def build_time() -> str:
    """The current wall-clock time as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` text."""
    return _dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S.%f")


class Workspace:
    """A fresh folder and catalog database for one job run."""

    def __init__(self, spark: SparkSession, name: str = "run", base: str | None = None):
        self.spark = spark
        token = uuid.uuid4().hex[:12]
        stamp = _dt.datetime.now().strftime("%Y%m%dT%H%M%S")
        self.root = f"{(base or shared_dir(spark)).rstrip('/')}/adkpi/{name}-{stamp}-{token}"
        self.database = f"adkpi_{name.replace('-', '_')}_{token}"
        self._versions: dict[str, int] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/catalog'")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, name: str) -> str:
        """Qualified catalog name of table ``name`` in this run's database."""
        return f"`{self.database}`.`{name}`"

    def next_version_path(self, name: str) -> str:
        n = self._versions.get(name, 0) + 1
        self._versions[name] = n
        return self.path("versions", name, f"v{n:05d}")

    def write_parquet(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as this run's table ``name`` and return it read back."""
        path = self.path("tables", name)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def checkpoint(self, df: DataFrame) -> DataFrame:
        """Cut lineage by a reliable checkpoint in the shared folder."""
        shared_dir(self.spark)
        return df.checkpoint(eager=True)
