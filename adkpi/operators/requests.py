"""Saved dashboard states ("insight requests") evaluated in one batch.

A request names a period and up to three single-value filters; ``(ALL)`` or
NULL turns a filter off and a NULL bound means the mart's first or last
date.  Instead of filtering the mart once per request (or pairing every
request with every mart row), the mart is rolled up once per date over the
filter patterns the requests use (``GROUPING SETS``, at most eight), and meets
the requests in an equi-join on the pattern and the filter values.

Daily figures join on the date.  Totals over a period join on blocks of 1, 2, 4,
8, ... days: the mart is summed over each aligned block once, and any period is
made of a few of them, at most two of each length.  So a period of years reads
some twenty rows per campaign, not one per day.

The highest values over a period (``request_breakdown``) would need a sum for each
pair of a period and a value.  These sums are never rows: tasks hold the running
totals of some values each, and return only their highest ones per period.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ratios import safe_ratio
from .explore import ALL, SUMMARY_COLUMNS, TREND_COLUMNS

# Request filter column -> mart column, in grouping order.
DIMENSIONS = [("channel", "channel"), ("campaign", "campaign_id"), ("country", "country")]
_BITS = {"channel": 4, "campaign": 2, "country": 1}

_SUMS = ["impressions", "clicks", "revenue", "cost", "conversions"]


def effective_periods(requests: DataFrame, mart: DataFrame) -> DataFrame:
    """Add ``eff_start``/``eff_end``: NULL bounds replaced by the mart's first/last date."""
    dated = mart.where(F.col("date").isNotNull())
    first = dated.select(F.min("date")).scalar()
    last = dated.select(F.max("date")).scalar()
    return requests.withColumn("eff_start", F.coalesce(F.col("start_date"), first)).withColumn(
        "eff_end", F.coalesce(F.col("end_date"), last)
    ).withColumn("_mart_first", first).withColumn("_mart_last", last)


def period_labels(requests: DataFrame, mart: DataFrame) -> DataFrame:
    """Effective start and end of each request as ``yyyy-MM-dd`` text."""
    p = effective_periods(requests, mart)
    return p.select(
        "request_id",
        F.date_format("eff_start", "yyyy-MM-dd").alias("start_label"),
        F.date_format("eff_end", "yyyy-MM-dd").alias("end_label"),
    )


def _is_off(value: Column) -> Column:
    return value.isNull() | (value == F.lit(ALL))


def _pattern(requests_cols: dict[str, Column]) -> Column:
    """Grouping id of the rolled-up rows a request reads: bit set = dimension not filtered."""
    gid = F.lit(0)
    for name, _ in DIMENSIONS:
        gid = gid + F.when(_is_off(requests_cols[name]), F.lit(_BITS[name])).otherwise(F.lit(0))
    return gid.cast("int")


def _clipped(requests: DataFrame, mart: DataFrame) -> DataFrame:
    """``requests`` with ``_lo`` and ``_hi``, their effective period clipped to the mart's dates.

    A request reaching far past the data costs no more than the data's span; a
    reversed period has ``_lo > _hi``.
    """
    p = effective_periods(requests, mart)
    return p.withColumn("_lo", F.greatest("eff_start", "_mart_first")).withColumn("_hi", F.least("eff_end", "_mart_last"))


def request_dates(requests: DataFrame, mart: DataFrame) -> DataFrame:
    """One row per request and date of its effective period that the mart can have."""
    days = F.when(F.col("_lo") <= F.col("_hi"), F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY")))
    return _clipped(requests, mart).select("request_id", "channel", "campaign", "country", F.explode(days).alias("date"))


# Blocks are numbered from the mart's first date: block b of level k holds the 2^k days from b * 2^k.
_BLOCK = ["level", "block"]


def _levels(days: str) -> str:
    """SQL for the levels of which a block can lie within ``days`` days."""
    return f"sequence(0, length(bin({days})) - 1)"


def request_blocks(requests: DataFrame, mart: DataFrame) -> DataFrame:
    """One row per request and date block; a request's blocks are disjoint and make up its period.

    From each end, level by level, a block is taken where the next longer one
    would reach beyond the period.
    """
    begins = F.expr("datediff(_lo, _mart_first)").alias("_begin")
    ends = F.expr("datediff(_hi, _mart_first) + 1").alias("_end")
    periods = _clipped(requests, mart).where("_lo <= _hi").select("request_id", "channel", "campaign", "country", begins, ends)
    edges = periods.select("*", F.explode(F.expr(_levels("_end"))).alias("level")).selectExpr(
        "*", "(_begin + shiftleft(1, level) - 1) div shiftleft(1, level) AS _first", "_end div shiftleft(1, level) AS _after"
    )
    taken = F.expr("filter(array(if(_first % 2 = 1, _first, null), if(_after % 2 = 1, _after - 1, null)), b -> b IS NOT NULL)")
    return edges.where("_first < _after").select(
        "request_id", "channel", "campaign", "country", "level", F.explode(taken).alias("block")
    )


def in_blocks(cube: DataFrame, mart: DataFrame) -> DataFrame:
    """The rolled-up rows of ``cube`` summed over every date block."""
    first, last = (mart.select(f("date")).scalar() for f in (F.min, F.max))
    days = cube.withColumn("_day", F.date_diff("date", first)).withColumn("_days", F.date_diff(last, first) + 1)
    blocks = days.withColumn("level", F.explode(F.expr(_levels("_days")))).withColumn("block", F.expr("_day div shiftleft(1, level)"))
    return blocks.groupBy(*_BLOCK, "gid", *[c for _, c in DIMENSIONS]).agg(*[F.sum(c).alias(c) for c in _SUMS])


def needed_patterns(requests: DataFrame) -> list[int]:
    """The distinct filter patterns (at most eight small ints) the requests use."""
    cols = {name: F.col(name) for name, _ in DIMENSIONS}
    return sorted(r[0] for r in requests.select(_pattern(cols)).distinct().collect())


def rolled_up(mart: DataFrame, patterns: list[int] | None = None) -> DataFrame:
    """Per date, the five sums over each needed combination of filtered dimensions.

    ``patterns`` are grouping ids (bit set = dimension not filtered); by
    default all eight.  Each pattern costs one copy of every mart row in the
    expansion before partial aggregation, so callers pass only the ones their
    requests use.
    """
    dims = [c for _, c in DIMENSIONS]
    masks = list(range(8)) if patterns is None else (list(patterns) or [7])
    sets = [["date"] + [c for (name, c) in DIMENSIONS if not (mask & _BITS[name])] for mask in masks]
    return (
        mart.where(F.col("date").isNotNull())
        .groupingSets(sets, "date", *dims)
        .agg(
            F.grouping_id("date", "channel", "campaign_id", "country").cast("int").alias("gid"),
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
            F.sum("revenue").alias("revenue"),
            F.sum("cost").alias("cost"),
            F.sum("conversions").alias("conversions"),
        )
    )


def _match(rd: DataFrame, cube: DataFrame, on: list[str]) -> DataFrame:
    """Join requests with the rolled-up rows of their dates or blocks (``on``) and filter pattern."""
    cols = {name: rd[name] for name, _ in DIMENSIONS}
    r = rd.withColumn("_gid", _pattern(cols))
    for name, _ in DIMENSIONS:
        r = r.withColumn(f"_k_{name}", F.when(_is_off(F.col(name)), F.lit(None)).otherwise(F.col(name)))
    cond = r["_gid"] == cube["gid"]
    for c in on:
        cond = cond & (r[c] == cube[c])
    for name, column in DIMENSIONS:
        cond = cond & r[f"_k_{name}"].eqNullSafe(cube[column])
    return r.join(cube, cond, "inner").select(
        r["request_id"], *[r[c] for c in on], *[cube[c] for _, c in DIMENSIONS], *[cube[c] for c in _SUMS]
    )


def _sums() -> list[Column]:
    return [
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("double").alias("cost"),
        F.coalesce(F.sum("conversions"), F.lit(0)).cast("bigint").alias("conversions"),
    ]


def _rates() -> list[Column]:
    return [
        safe_ratio("revenue", "cost").alias("roas"),
        safe_ratio("clicks", "impressions").alias("ctr"),
        safe_ratio("conversions", "clicks").alias("cvr"),
    ]


def _slice_columns(requests_cols: dict[str, Column]) -> list[Column]:
    """A request's filter pattern and values, named as in the rolled-up rows; NULL where a filter is off."""
    values = [F.when(~_is_off(requests_cols[name]), requests_cols[name]).alias(column) for name, column in DIMENSIONS]
    return [_pattern(requests_cols).alias("gid"), *values]


_SLICE = ["gid", *[column for _, column in DIMENSIONS]]


def asked_days(requests: DataFrame, mart: DataFrame, patterns: list[int], value: str | None = None) -> DataFrame:
    """``rolled_up`` rows of only those filter values that some request has.

    With ``value``, a mart column, there is one row for each of its values
    (``_value``, NULL left out).  Other rows are dropped before they are summed.
    """
    dims = {column: F.when(F.col("gid").bitwiseAND(_BITS[name]) == 0, F.col(column)) for name, column in DIMENSIONS}
    kept = [F.col(value).alias("_value")] if value else []
    rows = (
        mart.where(F.col("date").isNotNull() & (F.col(value).isNotNull() if value else F.lit(True)))
        .unpivot(["date", *dims, *_SUMS], [F.lit(p).alias(f"_{p}") for p in patterns or [7]], "_pattern", "gid")
        .select("date", "gid", *[c.alias(n) for n, c in dims.items()], *kept, *_SUMS)
    )
    slices = requests.select(*_slice_columns({name: F.col(name) for name, _ in DIMENSIONS})).distinct()
    same = F.lit(True)
    for c in _SLICE:
        same = same & rows[c].eqNullSafe(slices[c])
    return rows.join(slices, same, "left_semi").groupBy("date", *_SLICE, *["_value" for _ in kept]).agg(
        *[F.sum(c).alias(c) for c in _SUMS]
    )


def request_summaries(requests: DataFrame, mart: DataFrame, patterns: list[int] | None = None) -> DataFrame:
    """Per request: the five sums and three rates of its slice (zeros when empty)."""
    patterns = needed_patterns(requests) if patterns is None else patterns
    matched = _match(request_blocks(requests, mart), in_blocks(asked_days(requests, mart, patterns), mart), _BLOCK)
    per_request = matched.groupBy("request_id").agg(*_sums())
    ids = requests.select("request_id")
    return ids.join(per_request, "request_id", "left").select(
        "request_id",
        *[F.coalesce(F.col(c), F.lit(0).cast(t)).alias(c) for c, t in
          (("impressions", "bigint"), ("clicks", "bigint"), ("revenue", "double"),
           ("cost", "double"), ("conversions", "bigint"))],
    ).select("request_id", *SUMMARY_COLUMNS[:5], *_rates())


def request_kpi_cards(requests: DataFrame, mart: DataFrame) -> DataFrame:
    """The five headline cards of every request's slice."""
    s = request_summaries(requests, mart)
    return s.select("request_id", "impressions", "clicks", "revenue", "cost", "roas")


def request_daily_trend(requests: DataFrame, mart: DataFrame) -> DataFrame:
    """Per request and date present in its slice: sums and rates of that day."""
    matched = _match(request_dates(requests, mart), rolled_up(mart, needed_patterns(requests)), ["date"])
    return (
        matched.groupBy("request_id", "date")
        .agg(*_sums())
        .select("request_id", *TREND_COLUMNS[:6], *_rates())
    )


# Rolled-up rows that are ranked at once, about.
RANKED_ROWS = 500_000

# Money is added up in whole units of its last decimal place.
_UNITS = {"revenue": 100, "cost": 10_000}
_TOP = "request_id bigint, _value string, revenue bigint, cost bigint, clicks bigint, conversions bigint"


def _highest(n: int):
    """Ranks the values of some filter states within the period of each request for them."""
    columns = ["revenue", "cost", "clicks", "conversions"]

    def rank(days: pd.DataFrame, periods: pd.DataFrame) -> pd.DataFrame:
        found = []
        codes, names = pd.factorize(days["_value"].to_numpy(dtype=object), sort=True)
        day, sums = days["_day"].to_numpy(), [days[c].to_numpy() for c in columns]
        ids, first, last = (periods[c].to_numpy() for c in ("request_id", "_begin", "_end"))
        rows_of = days.groupby("_slice").indices
        for state, asked in periods.groupby("_slice").indices.items():
            rows = rows_of.get(state)
            if rows is None:
                continue
            dates, at = np.unique(day[rows], return_inverse=True)
            values, of = np.unique(codes[rows], return_inverse=True)
            # Running totals: row i holds the sums (last: the number of rows) before the i-th date.
            totals = np.zeros((len(columns) + 1, len(dates) + 1, len(values)), dtype=np.int64)
            for i, c in enumerate(sums):
                np.add.at(totals[i], (at + 1, of), c[rows])
            np.add.at(totals[-1], (at + 1, of), 1)
            totals = totals.cumsum(axis=1)
            begins = np.searchsorted(dates, first[asked], "left")
            ends = np.searchsorted(dates, last[asked], "right")
            for request, lo, hi in zip(ids[asked], begins, ends):
                if lo >= hi:
                    continue
                present = np.flatnonzero(totals[-1, hi] > totals[-1, lo])
                revenue = totals[0, hi, present] - totals[0, lo, present]
                if len(present) > n:
                    high = revenue >= np.partition(revenue, -n)[-n]
                    present, revenue = present[high], revenue[high]
                top = present[np.argsort(-revenue, kind="stable")[:n]]  # values ascend, so ties do
                found += zip([request] * len(top), names[values[top]], *(totals[:-1, hi, top] - totals[:-1, lo, top]).tolist())
        return pd.DataFrame(found, columns=["request_id", "_value", *columns])

    return rank


def request_breakdown(
    requests: DataFrame, mart: DataFrame, dimension: str, n: int = 10, patterns: list[int] | None = None
) -> DataFrame:
    """Per request, the ``n`` values of ``dimension`` with the highest revenue.

    Returns ``request_id`` and an array of structs (value, revenue, cost,
    clicks, conversions) ordered by revenue descending, ties by value; NULL
    values are left out.
    """
    column = dict(DIMENSIONS)[dimension]
    patterns = needed_patterns(requests) if patterns is None else patterns
    size = mart.agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("date").alias("dates"), F.approx_count_distinct(column).alias("values")
    ).first()
    # A state with many values is ranked in parts; one that filters this dimension has a single value.
    most = min(size["rows"], size["dates"] * size["values"]) // RANKED_ROWS + 1
    parts = F.when(F.col("gid").bitwiseAND(_BITS[dimension]) == 0, F.lit(1)).otherwise(F.lit(most)).cast("bigint")
    # States are many and mostly small, so each group holds a number of them.
    groups = max(4 * mart.sparkSession.sparkContext.defaultParallelism, len(patterns) * size["rows"] // RANKED_ROWS + 1)
    group = F.pmod(F.xxhash64("_slice", "_part"), F.lit(groups)).alias("_group")
    units = [F.coalesce(F.col(c) * F.lit(u), F.lit(0)).cast("bigint").alias(c) for c, u in _UNITS.items()]
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("clicks", "conversions")]
    days = asked_days(requests, mart, patterns, column).select(
        F.xxhash64(*_SLICE).alias("_slice"), F.pmod(F.xxhash64("_value"), parts).alias("_part"), F.unix_date("date").alias("_day"), "_value", *units, *counts
    )
    clipped = _clipped(requests, mart).where("_lo <= _hi")
    periods = clipped.select(
        *_slice_columns({name: F.col(name) for name, _ in DIMENSIONS}), "request_id", F.unix_date("_lo").alias("_begin"), F.unix_date("_hi").alias("_end")
    ).select(F.xxhash64(*_SLICE).alias("_slice"), F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)).alias("_part"), "request_id", "_begin", "_end")
    # Few bytes can take long to rank, so tasks are not merged by size.
    left, right = (side.select("*", group).repartition(groups, "_group").groupBy("_group") for side in (days, periods))
    tops = left.cogroup(right).applyInPandas(_highest(n), _TOP)
    money = {c: F.col(c).cast("decimal(20,0)") * F.lit(1 / Decimal(u)) for c, u in _UNITS.items()}
    per_value = tops.select(
        "request_id", F.col("_value").alias(column), money["revenue"].alias("_rev"), money["cost"].cast("double").alias("cost"), "clicks", "conversions"
    )
    w = Window.partitionBy("request_id").orderBy(F.col("_rev").desc(), F.col(column).asc())
    top = per_value.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    item = F.struct(
        F.col("_rank"),
        F.col(column).alias(column),
        F.col("_rev").cast("double").alias("revenue"),
        "cost",
        "clicks",
        "conversions",
    )
    listed = top.groupBy("request_id").agg(F.sort_array(F.collect_list(item)).alias("_items"))
    return listed.select(
        "request_id",
        F.transform("_items", lambda s: s.dropFields("_rank")).alias(f"by_{dimension}"),
    )


def insight_payloads(requests: DataFrame, mart: DataFrame, n: int = 10) -> DataFrame:
    """One nested payload per request: period, filters, summary and three top-n lists.

    Requests for the same dashboard state share one computation.
    """
    same_state = Window.partitionBy("start_date", "end_date", *[name for name, _ in DIMENSIONS])
    members = requests.withColumn("_state", F.min("request_id").over(same_state))
    payloads = _state_payloads(members.where(F.col("request_id") == F.col("_state")).drop("_state"), mart, n)
    shared = payloads.withColumnRenamed("request_id", "_state")
    return members.select("request_id", "_state").join(shared, "_state").drop("_state")


def _state_payloads(requests: DataFrame, mart: DataFrame, n: int) -> DataFrame:
    labels = period_labels(requests, mart)
    patterns = needed_patterns(requests)
    summaries = request_summaries(requests, mart, patterns)
    base = requests.select(
        "request_id",
        F.struct(
            *[F.when(_is_off(F.col(name)), F.lit(ALL)).otherwise(F.col(name)).alias(name)
              for name, _ in DIMENSIONS]
        ).alias("filters"),
    )
    out = base.join(labels, "request_id").join(summaries, "request_id")
    for name, column in DIMENSIONS:
        b = request_breakdown(requests, mart, name, n, patterns)
        out = out.join(b, "request_id", "left")
    empty = {
        name: F.array().cast(
            f"array<struct<{column}:string,revenue:double,cost:double,clicks:bigint,conversions:bigint>>"
        )
        for name, column in DIMENSIONS
    }
    return out.select(
        "request_id",
        F.struct(F.col("start_label").alias("start"), F.col("end_label").alias("end")).alias("period"),
        "filters",
        F.struct(*SUMMARY_COLUMNS).alias("summary"),
        F.struct(
            *[F.coalesce(F.col(f"by_{name}"), empty[name]).alias(f"by_{name}") for name, _ in DIMENSIONS]
        ).alias("breakdown"),
    )
