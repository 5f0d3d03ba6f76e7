"""Dashboard questions over the mart: slices, totals, trends and top-N lists.

Roll-ups are always ratios of sums (never averages of stored ratios), money
is summed exactly as decimal and only then converted to double, and a NULL
cost counts as 0 in a total.  Because payments repeat on each channel and
country row of a campaign-day, revenue totals here are mart totals.
"""

from __future__ import annotations

import datetime as _dt
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ratios import safe_ratio
from ..sources.store import shared_dir

ALL = "(ALL)"


def _is_filter(value) -> bool:
    return value is not None and value != ALL


def date_range_condition(start=None, end=None) -> Column:
    """Dated within ``[start, end]`` (either end may be open); a NULL date never is."""
    cond = F.col("date").isNotNull()
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(_as_date(start)))
    if end is not None:
        cond = cond & (F.col("date") <= F.lit(_as_date(end)))
    return cond


def dimension_condition(channel=None, campaign=None, country=None) -> Column:
    """Exact single-value filters; ``None`` or ``"(ALL)"`` turns a filter off."""
    cond = F.lit(True)
    for column, value in (("channel", channel), ("campaign_id", campaign), ("country", country)):
        if _is_filter(value):
            cond = cond & (F.col(column) == F.lit(value))
    return cond


def slice_condition(start=None, end=None, channel=None, campaign=None, country=None) -> Column:
    return date_range_condition(start, end) & dimension_condition(channel, campaign, country)


def filter_date_range(mart: DataFrame, start=None, end=None) -> DataFrame:
    """Rows dated within ``[start, end]``; NULL dates drop out."""
    return mart.where(date_range_condition(start, end))


def filter_dimensions(mart: DataFrame, channel=None, campaign=None, country=None) -> DataFrame:
    """Rows equal to every dimension filter that is on (case and spaces matter)."""
    return mart.where(dimension_condition(channel, campaign, country))


def detail_table(mart: DataFrame, start=None, end=None, channel=None, campaign=None, country=None) -> DataFrame:
    """The dashboard slice: a date range, then the dimension filters."""
    return mart.where(slice_condition(start, end, channel, campaign, country))


def has_rows(df: DataFrame) -> bool:
    return not df.isEmpty()


def date_bounds(mart: DataFrame) -> DataFrame:
    """First and last non-NULL date of the unfiltered mart (both NULL when none)."""
    return mart.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def dimension_values(mart: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL channels, campaigns and countries of the mart.

    Values compare exactly (case and spaces matter); ``position`` numbers each
    dimension's values from 1 in code point order.
    """
    choices = F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(column).alias("value"))
        for name, column in (("channel", "channel"), ("campaign", "campaign_id"), ("country", "country"))
    ])
    values = mart.select(F.inline(choices)).where(F.col("value").isNotNull()).distinct()
    numbered = numbered_in_order(values, [F.col("dimension"), F.col("value")], "_n")
    first = numbered.groupBy("dimension").agg(F.min("_n").alias("_first"))  # three rows
    return numbered.join(F.broadcast(first), "dimension").select(
        "dimension", "value", (F.col("_n") - F.col("_first") + 1).cast("int").alias("position")
    )


def numbered_in_order(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` sorted by ``order``, with column ``name`` counting its rows from 1.

    The sort is spread over ranges.  Each range numbers its rows on its own
    and adds the length of those before it, so no task sees all rows.
    """
    shared_dir(df.sparkSession)
    sorted_ = df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part, within = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    counts = sorted_.groupBy(part.alias("part")).agg(F.count("*").alias("n")).orderBy("part").collect()
    before = [0, *accumulate(r["n"] for r in counts)]
    offsets = df.sparkSession.createDataFrame(
        [(r["part"], n) for r, n in zip(counts, before)], "_part long, _before long"
    )  # a row a range
    return sorted_.join(F.broadcast(offsets), part == F.col("_part")).select(
        *df.columns, (F.col("_before") + within + 1).alias(name)
    )


# --- totals ------------------------------------------------------------------


def sum_columns() -> list[Column]:
    """The five slice totals: counts as bigint, money as exact sums converted to double."""
    return [
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("double").alias("cost"),
        F.coalesce(F.sum("conversions"), F.lit(0)).cast("bigint").alias("conversions"),
    ]


def rate_columns() -> list[Column]:
    """ROAS, CTR and CVR recomputed from the totals."""
    return [
        safe_ratio("revenue", "cost").alias("roas"),
        safe_ratio("clicks", "impressions").alias("ctr"),
        safe_ratio("conversions", "clicks").alias("cvr"),
    ]


SUMMARY_COLUMNS = ["impressions", "clicks", "revenue", "cost", "conversions", "roas", "ctr", "cvr"]
TREND_COLUMNS = ["date", "revenue", "cost", "impressions", "clicks", "conversions", "roas", "ctr", "cvr"]
CARD_COLUMNS = ["impressions", "clicks", "revenue", "cost", "roas"]


def kpi_cards(slice_: DataFrame) -> DataFrame:
    """One row of headline cards; an empty slice gives zeros."""
    return slice_.agg(*sum_columns()).select(*CARD_COLUMNS[:-1], safe_ratio("revenue", "cost").alias("roas"))


def period_summary(slice_: DataFrame) -> DataFrame:
    """One row: five sums and three rates of the sums; zeros for an empty slice."""
    return slice_.agg(*sum_columns()).select(*SUMMARY_COLUMNS[:5], *rate_columns())


def daily_trend(slice_: DataFrame) -> DataFrame:
    """One row per non-NULL date of the slice with its sums and rates; no gap filling."""
    return (
        slice_.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(*sum_columns())
        .select("date", "revenue", "cost", "impressions", "clicks", "conversions", *rate_columns())
    )


def top_by(slice_: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` values of ``key`` with the highest revenue, ties by key ascending.

    NULL keys are left out, so a breakdown need not add up to the totals.  The
    top-n is taken per partition and merged (no global sort of all groups).
    """
    grouped = (
        slice_.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.coalesce(F.sum("revenue"), F.lit(0)).alias("_revenue_exact"),
            F.coalesce(F.sum("cost"), F.lit(0)).cast("double").alias("cost"),
            F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
            F.coalesce(F.sum("conversions"), F.lit(0)).cast("bigint").alias("conversions"),
        )
    )
    order = [F.col("_revenue_exact").desc(), F.col(key).asc()]
    top = grouped.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        key,
        F.col("_revenue_exact").cast("double").alias("revenue"),
        "cost",
        "clicks",
        "conversions",
    ).orderBy("rank")


def top_campaigns_by_roas(mart: DataFrame, day, n: int = 10) -> DataFrame:
    """One day's campaigns ranked by ROAS, NULL campaign kept as its own group.

    ROAS here is 0 when total cost equals 0, NULL when cost is NULL, and
    otherwise revenue / cost even for a negative cost.  NULL ROAS and NULL
    campaign sort last.
    """
    grouped = (
        mart.where(F.col("date") == F.lit(_as_date(day)))
        .groupBy("campaign_id")
        .agg(F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"))
    )
    with_roas = grouped.withColumn(
        "roas",
        F.when(F.col("cost").isNull(), F.lit(None).cast("double"))
        .when(F.col("cost") == 0, F.lit(0.0))
        .otherwise(F.col("revenue").cast("double") / F.col("cost").cast("double")),
    )
    order = [F.col("roas").desc_nulls_last(), F.col("campaign_id").asc_nulls_last()]
    top = with_roas.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "campaign_id",
        "revenue",
        "cost",
        "roas",
    ).orderBy("rank")


def number_in_display_order(mart: DataFrame) -> DataFrame:
    """Add ``row_number`` in display order: date, campaign, channel, country, NULLs last.

    The mart is sorted by range, so no single task has to sort all of it.
    """
    order = [F.col(c).asc_nulls_last() for c in ("date", "campaign_id", "channel", "country")]
    return numbered_in_order(mart, order, "row_number").select("row_number", *mart.columns)


def metric_series(trend: DataFrame, chosen: str = "revenue") -> DataFrame:
    """The dashboard's three charts as rows: money, rates, and the one ``chosen`` metric.

    ``trend`` is a ``daily_trend``; each of its dates gives six rows.
    """
    charts = [(1, "revenue"), (1, "cost"), (2, "roas"), (2, "ctr"), (2, "cvr"), (3, chosen)]
    points = F.array(*[
        F.struct(F.lit(chart).alias("chart"), F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for chart, m in charts
    ])
    return trend.select("date", F.inline(points)).select("chart", "date", "metric", "value")


def _as_date(value):
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


__all__ = [
    "ALL",
    "filter_date_range",
    "filter_dimensions",
    "detail_table",
    "has_rows",
    "date_bounds",
    "dimension_values",
    "kpi_cards",
    "period_summary",
    "daily_trend",
    "top_by",
    "top_campaigns_by_roas",
    "number_in_display_order",
    "metric_series",
]
