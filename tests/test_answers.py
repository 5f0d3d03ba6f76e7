"""Questions answered and explained with a scripted model, over a small made-up mart."""

import datetime as dt
import json
import threading

import pytest

from adkpi.operators import explanations

TABLE = "mart_daily_campaign_kpi"
GOOD, NONE = f"select campaign_id, clicks from {TABLE} order by clicks desc, campaign_id limit 3", f"select 1 from {TABLE} where clicks < 0"
BAD_COLUMN, BAD_VALUE = f"select nothing from {TABLE}", f"select cast(channel as int) from {TABLE} where channel = 'search'"
SLOW = f"select count(*) from {TABLE}, range(100000000000000) r where r.id * clicks % 7 = 3"

# Made-up questions with the model's two replies (an exception's name is raised), and what must come of them.
SCRIPT = {
    "good": ([GOOD], 1, "answered", 3),
    "no rows": ([NONE], 1, "answered", 0),
    "mended": ([BAD_COLUMN, GOOD], 2, "answered", 3),
    "fails when run": ([BAD_VALUE, BAD_VALUE], 2, "failed", None),
    "refused": (["select * from payment_log", f"select 1 from {TABLE}, payment_log"], 2, "refused", None),
    "refused, then fails": (["drop table x", BAD_COLUMN], 2, "failed", None),
    "broken call": (["TimeoutError", GOOD], 2, "answered", 3),
    "broken twice": (["TimeoutError", "TimeoutError"], 2, "model_error", None),
    "lost on retry": ([BAD_COLUMN, "TimeoutError"], 2, "model_error", None),
    "slow": ([SLOW, GOOD], 2, "answered", 3),
}


def scripted(replies):
    def complete(system, user, model, temperature):
        question = next(q for q in sorted(replies, key=len, reverse=True) if q in user.split("Failed SQL")[0])
        reply = replies[question]["Failed SQL" in user]
        if reply.endswith("Error"):
            raise TimeoutError(reply)
        return f" {reply}\n"

    return complete


def test_what_a_question_is_about(spark):
    asked = dt.datetime(2025, 9, 3, 8)
    cases = {
        "Why did c0000012 drop on 2025-02-30 and 2025-09-01?": ("campaign", "C0000012", dt.date(2025, 9, 1)),
        "Video or search? 12025-09-01, C00000123": ("channel", "video", dt.date(2025, 9, 2)),
        "researching social_media, 2025-09-011": ("channel", "social", dt.date(2025, 9, 2)),
        "매출은 왜 떨어졌나요?": ("date", "all", dt.date(2025, 9, 2)),
        " ": (None, None, None), None: (None, None, None),
    }
    rows = [(i, asked, q) for i, q in enumerate(cases)]
    got = explanations.subjects(spark.createDataFrame(rows, "question_id bigint, asked_at timestamp_ntz, question string"))
    assert [(r.level, r.key, r.date) for r in got.orderBy("question_id").collect()] == list(cases.values())
