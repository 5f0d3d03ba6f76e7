"""Explaining KPI movements that operators ask about in their own words.

The day and the campaign or channel are read from the question by fixed rules, so the
figures and diagnosed causes handed to the model are the right ones whatever the
model then makes of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timetext import parse_iso_date
from . import assistant, changes

CAMPAIGN = r"(?i)(?<![A-Za-z0-9])(C[0-9]{7})(?![A-Za-z0-9])"
CHANNEL = r"(?i)(?<![A-Za-z0-9])(search|social|display|video|affiliate)(?![A-Za-z0-9])"
DATES = r"(?<![0-9])([0-9]{4}-[0-9]{2}-[0-9]{2})(?![0-9])"

SYSTEM = """You explain to marketing operators why a KPI moved. The JSON holds their question, that day's
figures with the day before and the relative change, and the causes that fixed rules found: payment_failure
(checkouts broke), weak_conversion (clicks stayed, purchases fell) and cost_inefficiency (spend rose without
return). Answer in the language of the question, in at most five sentences, with the figures given and no
others. If there are none for that day, say so."""


def subjects(questions: DataFrame) -> DataFrame:
    """``questions`` with the ``level``, ``key`` and ``date`` each one is about; NULL for blank ones.

    The first campaign id named wins, then the first channel, else the whole
    business; the first real date, else the day before the question was asked.
    """
    q = F.when(~assistant.blank(F.col("question")), F.col("question"))
    campaign, channel = (F.regexp_extract(q, pattern, 1) for pattern in (CAMPAIGN, CHANNEL))
    dates = F.filter(F.transform(F.regexp_extract_all(q, F.lit(DATES), F.lit(1)), parse_iso_date), lambda d: d.isNotNull())
    named = F.when(campaign != "", "campaign").when(channel != "", "channel").when(q.isNotNull(), "date")
    key = F.when(campaign != "", F.upper(campaign)).when(channel != "", F.lower(channel)).when(q.isNotNull(), "all")
    date = F.when(q.isNotNull(), F.coalesce(F.get(dates, F.lit(0)), F.date_sub(F.col("asked_at").cast("date"), 1)))
    return questions.select("question_id", q.alias("question"), named.alias("level"), key.alias("key"), date.alias("date"))


def explain_kpi_questions(questions: DataFrame, mart: DataFrame, complete: assistant.Complete, keep: assistant.Keep,
                          model: str = "default", parallelism: int = assistant.MODEL_CALLS) -> DataFrame:
    """Per question: what it is about, that day's KPI changes and causes, and the model's explanation.

    ``mart`` is read three times, so pass a stored one.  Lists are empty when the
    mart knows nothing of that day; the explanation is NULL when the call fails.
    """
    asked = subjects(questions)
    facts = reduce(DataFrame.unionByName, [
        changes.kpi_changes_wide(mart, level).select(
            F.lit(level).alias("level"), "key", "date",
            changes.change_entries(sorted(changes.METRICS)).alias("changes"),
            F.sort_array(changes.fired_patterns()).alias("patterns"),
        )
        for level in ("campaign", "channel", "date")
    ])
    found = asked.join(facts, ["level", "key", "date"], "left")
    filled = found.select(
        "question_id", "question", "key", "date",
        *[F.coalesce(c, F.array().cast(facts.schema[c].dataType)).alias(c) for c in ("changes", "patterns")],
    )
    prompt = F.when(F.col("question").isNotNull(), F.to_json(F.struct("question", "key", "date", "changes", "patterns")))
    told = assistant.ask_once(filled, prompt, SYSTEM, complete, model, 0.0, keep, parallelism)
    return told.select("question_id", "key", "date", "changes", "patterns", F.col("reply").alias("explanation"))
