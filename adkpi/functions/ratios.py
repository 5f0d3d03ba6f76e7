"""KPI ratios and the rule that stores them as ``decimal(12,6)``.

All four KPI ratios follow one rule: the quotient of two sums as a double,
and 0 unless the denominator is positive.  Decimal operands are cast to
double first so that Spark does not divide in decimal arithmetic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A stored ratio must stay below this magnitude to fit decimal(12,6).
RATIO_LIMIT = 1_000_000
_SCALE = 1_000_000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, or 0.0 unless the denominator is > 0."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d > 0, n.cast("double") / d.cast("double")).otherwise(F.lit(0.0))


def ctr(clicks, impressions) -> Column:
    """Click-through rate: clicks per impression."""
    return safe_ratio(clicks, impressions)


def payment_success_rate(conversions, attempts) -> Column:
    """Share of payment attempts that succeeded."""
    return safe_ratio(conversions, attempts)


def conversion_rate(conversions, clicks) -> Column:
    """Successful payments per click; can exceed 1 because payments fan out."""
    return safe_ratio(conversions, clicks)


def roas(revenue, cost) -> Column:
    """Return on ad spend; 0 when cost is zero, negative or NULL."""
    return safe_ratio(revenue, cost)


def _scaled(x: Column) -> Column:
    # |x| * 10^6 + 0.5: its floor is |x| rounded half away from zero, in millionths.
    return F.abs(x) * F.lit(_SCALE) + F.lit(0.5)


def ratio_overflows(x: Column | str) -> Column:
    """True when ``x`` rounded to six places reaches the stored limit in magnitude."""
    return _scaled(_col(x)) >= F.lit(RATIO_LIMIT * _SCALE)


def store_ratio(x: Column | str, on_overflow: str = "fail") -> Column:
    """Round a double ratio half away from zero to 6 places as ``decimal(12,6)``.

    The rounding is done on the double (``floor(|x| * 1e6 + 0.5)``) and only then
    turned into a decimal, which keeps ties such as 41/640 on the same side as
    a double-based ``round``.  A value that would reach 1,000,000 in magnitude
    does not fit the column: ``on_overflow="fail"`` raises an error when such a
    row is evaluated, ``"null"`` stores NULL instead.
    """
    if on_overflow not in ("fail", "null"):
        raise ValueError(f"on_overflow must be 'fail' or 'null', not {on_overflow!r}")
    x = _col(x)
    millionths = F.floor(_scaled(x)).cast("decimal(18,0)") * F.lit(Decimal("0.000001"))
    signed = F.when(x < 0, -millionths).otherwise(millionths).cast("decimal(12,6)")
    overflow = ratio_overflows(x)
    if on_overflow == "fail":
        bad = F.raise_error(
            F.concat(F.lit("KPI ratio too large for decimal(12,6): "), x.cast("string"))
        ).cast("decimal(12,6)")
    else:
        bad = F.lit(None).cast("decimal(12,6)")
    return F.when(x.isNull(), F.lit(None).cast("decimal(12,6)")).when(overflow, bad).otherwise(signed)
