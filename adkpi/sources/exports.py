"""Date-partitioned log stores and CSV export of the mart."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that keep every value.  RFC 4180 quoting (quotes doubled) and
# no trimming both ways.  On write, NULL is an empty unquoted field and an
# empty string is "" (quoted); on read, the NULL marker is a text that never
# occurs, so only a bare empty field turns into NULL and "" stays ''.
# Timestamps keep microseconds; multi-line values are read back whole.
_CSV_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
CSV_WRITE_OPTIONS = {**_CSV_COMMON, "nullValue": "", "emptyValue": '""'}
CSV_READ_OPTIONS = {
    **_CSV_COMMON,
    "nullValue": "\u0000null\u0000",
    "emptyValue": "",
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def write_partitioned(df: DataFrame, path: str, dates: list | None = None) -> None:
    """Store ``df`` partitioned by ``date``; with ``dates``, replace only those dates.

    Without ``dates`` this is a first write and refuses a folder that already
    exists.  With ``dates``, the rows of those dates are written with dynamic
    partition overwrite, so exactly those dates are replaced (by nothing, where
    ``df`` has no rows) and every other date is left as it is.  NULL dates get a partition of their own.  A
    ``rebalance`` hint lets adaptive execution split a heavy date over several
    tasks and merge light ones instead of one task per date.
    """
    if dates is None:
        df.hint("rebalance", "date").write.mode("errorifexists").partitionBy("date").parquet(path)
        return
    wanted = [d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d)) for d in dates]
    rows = df.where(F.col("date").isin(*wanted))
    found = {r["date"] for r in rows.select("date").distinct().collect()}
    replace_partitions(rows, path)
    for day in sorted({*wanted} - found):
        empty_date(df.sparkSession, path, df.schema, day)


def empty_date(spark: SparkSession, path: str, schema: T.StructType, day: _dt.date) -> None:
    """Leave one date of a store without rows, which a dynamic overwrite cannot do."""
    rows = spark.createDataFrame([], schema).drop("date")
    rows.write.mode("overwrite").parquet(f"{path}/date={day.isoformat()}")


def replace_partitions(rows: DataFrame, path: str) -> None:
    """Replace the date partitions present in ``rows``; all other dates stay."""
    (
        rows.hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a date-partitioned store back with its pinned schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed, fully quoted CSV files."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files with pinned column types; a value that does not parse fails."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
