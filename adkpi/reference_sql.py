"""Reference SQL statements (DuckDB dialect) of the queries SQL can state exactly.

They are an independent second statement of what the Spark jobs compute,
used by the test suite: each runs over the same tables, registered as views
under their names, and must give the same rows.  Statements that read the
mart start from the mart CTE (``operators/sql/mart_cte.sql``).
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def _read(folder: str, name: str) -> str:
    return (_ROOT / folder / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _ops(name: str) -> str:
    return _read("operators", name)


def statements() -> dict[str, str]:
    """Query name -> reference SQL."""
    mart = _ops("mart_cte")
    slices = mart + _ops("request_slices")
    out = {
        "campaign_day_payments": _ops("campaign_day_payments"),
        "ratio_overflow_rows": mart + _ops("ratio_overflow_rows"),
        "date_bounds": mart + _ops("date_bounds"),
        "dimension_values": mart + _ops("dimension_values"),
        "mart_has_rows": mart + _ops("mart_has_rows"),
        "kpi_cards": mart + _ops("kpi_cards"),
        "format_kpi_cards": mart + _read("functions", "format_kpi_cards"),
        "period_summary": mart + _ops("period_summary"),
        "daily_trend": mart + _ops("daily_trend"),
        "top_by_campaign": mart + _ops("top_by_campaign"),
        "top_by_channel": mart + _ops("top_by_channel"),
        "top_by_country": mart + _ops("top_by_country"),
        "top_campaigns_by_roas": mart + _ops("top_campaigns_by_roas"),
        "period_labels": slices + _ops("period_labels"),
        "request_kpi_cards": slices + _ops("request_kpi_cards"),
        "request_daily_trend": slices + _ops("request_daily_trend"),
        "sessionize": _ops("sessionize"),
        "orphan_payment_groups": _ops("orphan_payment_groups"),
        "revenue_reconciliation": mart + _ops("revenue_reconciliation"),
        "duplicate_orders": _ops("duplicate_orders"),
        "mart_invariant_checks": mart + _ops("mart_invariant_checks"),
        "log_quality_checks": _ops("log_quality_checks"),
        "screen_sql": _read("functions", "screen_sql"),
        "text2sql_outcomes": _read("functions", "text2sql_outcomes"),
        "write_partitioned_logs": _read("sources", "write_partitioned_logs"),
    }
    changes_cols = "SELECT date, key, metric, value, previous, change FROM changes"
    anomaly = changes_cols + " WHERE change IS NOT NULL AND abs(change) >= 0.3"
    evidence = ("revenue_change, ctr_change, conversion_rate_change, payment_success_rate_change, "
                "cost_change, roas_change")
    for by, suffix in (("campaign", ""), ("channel", "_by_channel"), ("date", "_by_date")):
        base = mart + _ops(f"kpi_changes_{by}")
        out[f"kpi_changes_by_{by}"] = base + changes_cols
        out[f"detect_anomaly{suffix}"] = base + anomaly
    out["diagnose_patterns"] = (
        mart + _ops("kpi_changes_campaign") + _ops("diagnose_select")
        + f"SELECT date, key AS campaign_id, pattern, {evidence} FROM fired"
    )
    out["diagnose_patterns_by_date"] = (
        mart + _ops("kpi_changes_date") + _ops("diagnose_select")
        + f"SELECT date, pattern, {evidence} FROM fired"
    )
    out["payment_failure_reasons"] = (
        mart + _ops("kpi_changes_campaign") + _ops("diagnose_select") + _ops("payment_failure_reasons")
    )
    out["explain_revenue_change"] = mart + _ops("kpi_changes_date") + _ops("explain_revenue_change")
    out["weekday_anomalies"] = " UNION ALL ".join(
        "(" + mart + _ops(f"kpi_changes_{level}") + _ops("weekday_anomalies").replace("{level}", level) + ")"
        for level in ("campaign", "channel", "date")
    )
    for name in ("revenue_by_last_click", "locate_revenue_drop"):
        out[name] = _ops("last_click_cte") + _ops(name)
    return out
