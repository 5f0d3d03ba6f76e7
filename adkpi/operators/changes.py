"""Day-over-day KPI changes, anomaly candidates and rule-based diagnoses.

The mart repeats a campaign-day's payments on each of its channel and
country rows.  Here they are counted once per campaign-day: first collapse
the mart to one row per (date, campaign) inside each group, taking the
payment figures once, then sum across campaigns.  A new channel row then
no longer looks like a revenue jump.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ratios import safe_ratio
from .mart import is_success

AD_MEASURES = ["impressions", "clicks", "cost"]
PAYMENT_MEASURES = ["payment_attempts", "conversions", "revenue"]
RATIOS = ["ctr", "conversion_rate", "payment_success_rate", "roas"]
METRICS = AD_MEASURES + PAYMENT_MEASURES + RATIOS

EVIDENCE = ["revenue", "ctr", "conversion_rate", "payment_success_rate", "cost", "roas"]

# Rule-based causes of a bad day: each rule is a conjunction of bounds on day-over-day
# change rates.  (metric, lower bound or None, upper bound or None).
PATTERNS = {
    "payment_failure": [("revenue", None, -0.3), ("ctr", -0.1, 0.1), ("payment_success_rate", None, -0.1)],
    "weak_conversion": [("ctr", -0.1, None), ("conversion_rate", None, -0.3)],
    "cost_inefficiency": [("cost", 0.1, None), ("roas", None, -0.3)],
}


def _campaign_days(mart: DataFrame, extra_keys: list[str]) -> DataFrame:
    """One row per date, extra keys and campaign: ad sums, payments taken once."""
    return mart.groupBy("date", *extra_keys, "campaign_id").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum(F.coalesce(F.col("cost"), F.lit(0))).alias("cost"),
        # Every row of a campaign-day carries the same payment figures.
        F.max("payment_attempts").alias("payment_attempts"),
        F.max("conversions").alias("conversions"),
        F.max("revenue").alias("revenue"),
    )


def _with_ratios(df: DataFrame) -> DataFrame:
    out = df
    for m in AD_MEASURES + PAYMENT_MEASURES:
        out = out.withColumn(m, F.col(m).cast("double"))
    return (
        out.withColumn("ctr", safe_ratio("clicks", "impressions"))
        .withColumn("conversion_rate", safe_ratio("conversions", "clicks"))
        .withColumn("payment_success_rate", safe_ratio("conversions", "payment_attempts"))
        .withColumn("roas", safe_ratio("revenue", "cost"))
    )


def daily_metrics(mart: DataFrame, by: str) -> DataFrame:
    """Ten KPIs per date and key, payments counted once per campaign-day.

    ``by`` is ``"campaign"`` (key = campaign_id), ``"channel"`` or ``"date"``
    (one key, ``'all'``).  Rows with a NULL date or NULL key are left out.
    """
    dated = mart.where(F.col("date").isNotNull())
    if by == "campaign":
        days = _campaign_days(dated.where(F.col("campaign_id").isNotNull()), [])
        keyed = days.withColumnRenamed("campaign_id", "key")
    elif by == "channel":
        days = _campaign_days(dated.where(F.col("channel").isNotNull()), ["channel"])
        keyed = days.groupBy("date", F.col("channel").alias("key")).agg(
            *[F.sum(m).alias(m) for m in AD_MEASURES + PAYMENT_MEASURES]
        )
    elif by == "date":
        days = _campaign_days(dated, [])
        keyed = days.groupBy("date").agg(
            *[F.sum(m).alias(m) for m in AD_MEASURES + PAYMENT_MEASURES]
        ).withColumn("key", F.lit("all"))
    else:
        raise ValueError(f"by must be 'campaign', 'channel' or 'date', not {by!r}")
    return _with_ratios(keyed.select("date", "key", *AD_MEASURES, *PAYMENT_MEASURES))


def _change(value: Column, previous: Column) -> Column:
    return F.when(previous.isNull() | (previous == 0), F.lit(None).cast("double")).otherwise(
        (value - previous) / F.abs(previous)
    )


def kpi_changes_wide(mart: DataFrame, by: str) -> DataFrame:
    """Per date and key: each metric's value, previous-day value and change rate.

    ``previous`` comes from the preceding calendar day of the same key and is
    NULL when that day has no row; ``change = (value - previous) / |previous|``
    is NULL when previous is NULL or 0.  The window is partitioned by key, and
    a key holds one row per date, so no partition grows with traffic.
    """
    daily = daily_metrics(mart, by)
    w = Window.partitionBy("key").orderBy("date")
    prev_date = F.lag("date").over(w)
    out = daily.withColumn("_adjacent", prev_date == F.date_sub(F.col("date"), 1))
    for m in METRICS:
        out = out.withColumn(
            f"{m}_previous", F.when(F.col("_adjacent"), F.lag(m).over(w)).otherwise(F.lit(None).cast("double"))
        )
    for m in METRICS:
        out = out.withColumn(f"{m}_change", _change(F.col(m), F.col(f"{m}_previous")))
    return out.drop("_adjacent")


def change_entries(metrics: list[str]) -> Column:
    """The changes of a wide row as an array of ``metric, value, previous, change``."""
    return F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"),
                 F.col(f"{m}_previous").alias("previous"), F.col(f"{m}_change").alias("change"))
        for m in metrics
    ])


def kpi_changes(mart: DataFrame, by: str) -> DataFrame:
    """Long form: one row per (date, key, metric) with value, previous and change."""
    return kpi_changes_wide(mart, by).select("date", "key", F.inline(change_entries(METRICS)))


def detect_anomaly(changes: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Change rows whose absolute change rate is at least ``threshold``."""
    return changes.where(F.col("change").isNotNull() & (F.abs("change") >= F.lit(threshold)))


def _rule(bounds) -> Column:
    cond = F.lit(True)
    for metric, lo, hi in bounds:
        c = F.col(f"{metric}_change")
        if lo is not None:
            cond = cond & (c >= F.lit(lo))
        if hi is not None:
            cond = cond & (c <= F.lit(hi))
    # A NULL change fails every test on it.
    return F.coalesce(cond, F.lit(False))


def fired_patterns() -> Column:
    """Names of the rules that fire on a wide row."""
    return F.array_compact(F.array(*[F.when(_rule(b), F.lit(name)) for name, b in PATTERNS.items()]))


def diagnose(wide: DataFrame, key_name: str | None = "campaign_id") -> DataFrame:
    """One row per (date, key, pattern) that fires, with six change rates as evidence."""
    keys = ["date"] + ([F.col("key").alias(key_name)] if key_name else [])
    return wide.select(
        *keys,
        F.explode(fired_patterns()).alias("pattern"),
        *[F.col(f"{m}_change").alias(f"{m}_change") for m in EVIDENCE],
    )


# Revenue as a product: impressions x clicks per impression x attempts per click
# x conversions per attempt x revenue per conversion.
REVENUE_FACTORS = ["impressions", "ctr", "attempt_rate", "payment_success_rate", "order_value"]


def explain_revenue_change(wide: DataFrame) -> DataFrame:
    """Split each day's revenue change into the effects of the five revenue factors.

    ``wide`` holds business-wide changes (``kpi_changes_wide(mart, "date")``).  A
    factor's effect is the logarithmic mean of both days' revenue times the
    logarithm of the factor's growth, so the five effects add up to the change
    with nothing left over.  They are NULL unless every count and the revenue
    exceed 0 on both days.  ``main_factor`` is the one with the largest effect in
    the direction of the change.
    """
    counts = ["impressions", "clicks", "payment_attempts", "conversions", "revenue"]
    known = F.lit(True)
    for c in counts:
        known = known & (F.col(c) > 0) & (F.col(f"{c}_previous") > 0)
    change = F.col("revenue") - F.col("revenue_previous")
    mean = F.when(change == 0, F.col("revenue")).otherwise(change / F.log1p(change / F.col("revenue_previous")))
    growth = {c: F.log(F.col(c) / F.col(f"{c}_previous")) for c in counts}
    steps = [growth["impressions"], *[growth[b] - growth[a] for a, b in zip(counts, counts[1:])]]
    effects = [F.when(known, mean * step).alias(f"{f}_effect") for f, step in zip(REVENUE_FACTORS, steps)]
    split = wide.where(F.col("revenue_previous").isNotNull()).select(
        "date", "revenue", F.col("revenue_previous").alias("previous"), change.alias("change"), *effects
    )
    ranked = F.array_max(F.array(*[
        F.struct((F.signum("change") * F.col(f"{f}_effect")).alias("effect"), F.lit(-i).alias("place"), F.lit(f).alias("name"))
        for i, f in enumerate(REVENUE_FACTORS)
    ]))
    decided = (F.col("change") != 0) & F.col("impressions_effect").isNotNull()
    return split.withColumn("main_factor", F.when(decided, ranked["name"]))


def payment_failure_reasons(patterns: DataFrame, payments: DataFrame) -> DataFrame:
    """Failed attempts by reason on each campaign-day with the ``payment_failure`` pattern and the day before.

    ``patterns`` is the result of ``diagnose``.  Reasons that appear or vanish
    count 0 on the other day; NULL and the empty text are reasons of their own.
    """
    failed = (
        payments.where(~F.coalesce(is_success(), F.lit(False)) & F.col("date").isNotNull() & F.col("campaign_id").isNotNull())
        .groupBy("date", "campaign_id", "fail_reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    none = F.lit(0).cast("bigint")
    both_days = failed.select(
        "campaign_id", "fail_reason",
        F.inline(F.array(
            F.struct("date", F.col("n").alias("failures"), none.alias("previous_failures")),
            F.struct(F.date_add("date", 1).alias("date"), none.alias("failures"), F.col("n").alias("previous_failures")),
        )),
    )
    days = patterns.where(F.col("pattern") == "payment_failure").select("date", "campaign_id")
    counts = (
        both_days.join(days, ["date", "campaign_id"])
        .groupBy("date", "campaign_id", "fail_reason")
        .agg(F.sum("failures").alias("failures"), F.sum("previous_failures").alias("previous_failures"))
    )
    return counts.withColumn("increase", F.col("failures") - F.col("previous_failures"))


# A value is compared with those of the same weekday in the weeks before it.
HISTORY_WEEKS = 8
LEAST_HISTORY = 4


def weekday_anomalies(daily: DataFrame, spreads: float = 5.0, threshold: float = 0.3) -> DataFrame:
    """KPI values far from what their weekday usually brings.

    ``daily`` holds ``level, date, key`` and a column per metric.  The baseline is the
    median of up to eight earlier values 7, 14, ... days before, the spread their
    median distance from it; both ignore single odd days.  A value is reported
    when at least four earlier ones exist and it lies more than ``spreads``
    spreads and at least ``threshold`` of the baseline away.  A window holds one
    key's days of one weekday.
    """
    day = F.unix_date("date")
    weeks_before = (
        Window.partitionBy("level", "key", F.pmod(day, F.lit(7))).orderBy(day).rangeBetween(-7 * HISTORY_WEEKS, -7)
    )
    past = daily.withColumn("_past", F.collect_list(F.struct(*METRICS)).over(weeks_before)).where(
        F.size("_past") >= LEAST_HISTORY
    )
    entries = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.sort_array(F.col("_past")[m]).alias("_history"))
        for m in METRICS
    ])

    def median(values: Column) -> Column:
        n = F.size(values)
        return (values[F.floor((n - 1) / 2).cast("int")] + values[F.floor(n / 2).cast("int")]) / 2

    rows = past.select("level", "date", "key", F.inline(entries)).withColumn("baseline", median(F.col("_history")))
    distances = F.sort_array(F.transform("_history", lambda v: F.abs(v - F.col("baseline"))))
    distance = F.abs(F.col("value") - F.col("baseline"))
    return (
        rows.withColumn("_distances", distances).withColumn("spread", median(F.col("_distances")))
        .where((distance > F.col("spread") * spreads) & (distance >= F.abs("baseline") * threshold))
        .select("level", "date", "key", "metric", "value", "baseline", "spread")
    )


def campaign_funnel(mart: DataFrame) -> DataFrame:
    """Per campaign over its dated rows: impressions -> clicks -> attempts -> conversions.

    Ad counts sum the campaign's rows; payment figures are taken once per
    campaign-day (not once per channel and country row) and then summed.
    Each stage's rate is the next stage over this one, 0 without a base.
    """
    days = _campaign_days(mart.where(F.col("date").isNotNull() & F.col("campaign_id").isNotNull()), [])
    totals = days.groupBy("campaign_id").agg(
        *[F.sum(m).alias(m) for m in AD_MEASURES + PAYMENT_MEASURES]
    )
    return totals.select(
        "campaign_id",
        F.col("impressions").cast("bigint").alias("impressions"),
        F.col("clicks").cast("bigint").alias("clicks"),
        F.col("payment_attempts").cast("bigint").alias("payment_attempts"),
        F.col("conversions").cast("bigint").alias("conversions"),
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        F.col("cost").cast("decimal(38,4)").alias("cost"),
        safe_ratio("clicks", "impressions").alias("click_rate"),
        safe_ratio("payment_attempts", "clicks").alias("attempt_rate"),
        safe_ratio("conversions", "payment_attempts").alias("success_rate"),
        safe_ratio("conversions", "clicks").alias("conversion_rate"),
    )
