"""Display text for dashboard numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Decimal places of each headline card.
CARD_DECIMALS = {"impressions": 0, "clicks": 0, "revenue": 2, "cost": 4, "roas": 2}


def grouped_number(value: Column | str, decimals: int) -> Column:
    """``1234567.891`` -> ``'1,234,567.89'``: comma groups, fixed decimals.

    The double is rounded at that place with ties to the even digit, and a
    negative value gets a leading '-'.
    """
    c = F.col(value) if isinstance(value, str) else value
    return F.format_number(c, decimals)


def format_kpi_cards(cards: DataFrame) -> DataFrame:
    """The five card values as display text."""
    return cards.select(*[grouped_number(name, d).alias(name) for name, d in CARD_DECIMALS.items()])
