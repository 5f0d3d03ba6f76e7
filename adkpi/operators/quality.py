"""Data-quality checks on the typed logs and laws the built mart must keep.

Every check is one aggregate pass (``count_if`` per rule) followed by an
unpivot into one row per rule, so zero counts are always reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timetext import parse_minute_time
from ..schemas import (
    AD_EVENT_LOG,
    MART_KEY,
    MONEY_COLUMN,
    OPTIONAL_COLUMNS,
    PAYMENT_LOG,
    TEXT_LIMITS,
    TIME_COLUMN,
    text_columns,
)

LOG_RULES = [
    "missing_required",
    "negative_money",
    "too_long",
    "bad_time",
    "time_date_mismatch",
    "unknown_value",
    "empty_text",
    "repeated_row",
]

# The only flag values the mart understands, per log and column.
KNOWN_VALUES = {AD_EVENT_LOG: ("event_type", ["impression", "click"]), PAYMENT_LOG: ("success_yn", ["Y", "N"])}


def _any(conds):
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def _unpivot(spark_df: DataFrame, log: str, rules: list[str]) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations")) for r in rules])
    return spark_df.select(F.lit(log).alias("log"), F.inline(entries))


def row_digest(columns: list[str]) -> Column:
    """16 bytes that equal rows share; NULL equals NULL and differs from every text.

    Each value is preceded by its length, so that no two different rows give the same text.
    """
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.md5(F.concat(*parts)))


def log_quality(df: DataFrame, log: str) -> DataFrame:
    """Eight rule counts for one typed log; rows are counted independently per rule.

    The log is grouped once on a digest of its rows and the rules they break
    (partial aggregation on the map side), and each rule is counted on those
    groups weighted by their number of copies, so one shuffle serves all eight
    rules.  Nearly every row is a group of its own, so what a task holds for
    one must be small: whole rows would take several times as much.
    """
    schema = df.schema
    columns = schema.fieldNames()
    texts = text_columns(schema)
    time_col, money_col = TIME_COLUMN[log], MONEY_COLUMN[log]
    flag_col, flag_values = KNOWN_VALUES[log]
    parsed = parse_minute_time(F.col(time_col))
    rules = {
        "missing_required": _any(F.col(c).isNull() for c in columns if c not in OPTIONAL_COLUMNS),
        "negative_money": F.col(money_col) < 0,
        "too_long": _any(F.length(c) > F.lit(TEXT_LIMITS[c]) for c in texts if c in TEXT_LIMITS),
        "bad_time": F.col(time_col).isNotNull() & parsed.isNull(),
        "time_date_mismatch": parsed.isNotNull() & F.col("date").isNotNull() & (F.to_date(parsed) != F.col("date")),
        "unknown_value": F.col(flag_col).isNotNull() & ~F.col(flag_col).isin(*flag_values),
        "empty_text": _any(F.col(c) == F.lit("") for c in texts),
    }
    # One pass: group identical rows, then count every rule on the groups
    # weighted by their copies; repeats are the copies beyond one.
    bits = {name: 1 << i for i, name in enumerate(rules)}
    broken = sum(F.when(cond, bits[name]).otherwise(0) for name, cond in rules.items())
    groups = df.groupBy(row_digest(columns).alias("_row"), broken.alias("_broken")).agg(F.count(F.lit(1)).alias("_n"))
    wide = groups.agg(
        *[F.coalesce(F.sum(F.when(F.col("_broken").bitwiseAND(bit) != 0, F.col("_n"))), F.lit(0)).alias(name)
          for name, bit in bits.items()],
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_row"),
    )
    return _unpivot(wide, log, LOG_RULES)


def log_quality_checks(ads: DataFrame, payments: DataFrame) -> DataFrame:
    """Rule counts for both typed logs: 8 rules x 2 logs."""
    return log_quality(ads, AD_EVENT_LOG).unionByName(log_quality(payments, PAYMENT_LOG))


def validate_schema(spark: SparkSession, df: DataFrame, log: str, expected: T.StructType) -> DataFrame:
    """Compare a log with its expected schema and count NULLs per column.

    One row per expected or present column: both type names, whether they
    agree, whether the column is required (all expected columns except
    ``fail_reason``) and its NULL count (0 when the column is missing).
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    wanted = {f.name: f.dataType.simpleString() for f in expected.fields}
    names = list(wanted) + [c for c in actual if c not in wanted]
    rows = [
        (log, c, wanted.get(c), actual.get(c),
         (c in wanted and c in actual and wanted[c] == actual[c]),
         (c not in OPTIONAL_COLUMNS) if c in wanted else None)
        for c in names
    ]
    meta = spark.createDataFrame(
        rows,
        "log string, column_name string, expected_type string, actual_type string, type_ok boolean, required boolean",
    )
    present = [c for c in names if c in actual]
    nulls = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in present])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias("nulls")) for c in present])
    long = nulls.select(F.inline(entries))
    out = meta.join(long, "column_name", "left")
    return out.select(
        "log", "column_name", "expected_type", "actual_type", "type_ok", "required",
        F.coalesce("nulls", F.lit(0).cast("bigint")).alias("nulls"),
    )


def _flag(ok):
    return F.when(ok, F.lit(0)).otherwise(F.lit(1))


MART_CHECKS = ["key_unique", "impressions_total", "clicks_total", "cost_total", "conversions_within_attempts"]


def mart_invariant_checks(mart: DataFrame, ads: DataFrame) -> DataFrame:
    """Five laws of a built mart against the ad log, one row each.

    The mart is read once: grouped on its key (NULL equal to NULL) with the
    sums each law needs, then totalled; the ad log is read once for its totals.
    """
    groups = mart.groupBy(*MART_KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("impressions").alias("_imp"),
        F.sum("clicks").alias("_clk"),
        F.sum("cost").alias("_cost"),
        F.count_if(F.col("conversions") > F.col("payment_attempts")).alias("_over"),
    )
    mart_tot = groups.agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("key_unique"),
        F.coalesce(F.sum("_imp"), F.lit(0)).alias("m_imp"),
        F.coalesce(F.sum("_clk"), F.lit(0)).alias("m_clk"),
        F.sum("_cost").alias("m_cost"),
        F.coalesce(F.sum("_over"), F.lit(0)).alias("conversions_within_attempts"),
    )
    ad_tot = ads.agg(
        F.count_if(F.col("event_type") == "impression").alias("a_imp"),
        F.count_if(F.col("event_type") == "click").alias("a_clk"),
        F.sum("cost").alias("a_cost"),
    )
    wide = (
        mart_tot.unionByName(ad_tot, allowMissingColumns=True)
        .agg(*[F.max(c).alias(c) for c in
               ["key_unique", "m_imp", "a_imp", "m_clk", "a_clk", "m_cost", "a_cost", "conversions_within_attempts"]])
    )
    values = {
        "key_unique": F.col("key_unique"),
        "impressions_total": _flag(F.col("m_imp") == F.col("a_imp")),
        "clicks_total": _flag(F.col("m_clk") == F.col("a_clk")),
        "cost_total": _flag(F.col("m_cost").eqNullSafe(F.col("a_cost"))),
        "conversions_within_attempts": F.col("conversions_within_attempts"),
    }
    entries = F.array(*[F.struct(F.lit(k).alias("check_name"), v.cast("bigint").alias("violations")) for k, v in values.items()])
    return wide.select(F.inline(entries)).select(
        "check_name", (F.col("violations") == 0).alias("passed"), "violations"
    )
