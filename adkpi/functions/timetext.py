"""Parsing the logs' time text (``yyyy-MM-dd HH:mm``, no zone)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z, unlike $, does not pass over a line feed at the end.
MINUTE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: Column) -> Column:
    """A real calendar date written exactly ``yyyy-MM-dd``; NULL for anything else."""
    return F.when(text.rlike(ISO_DATE), text.try_cast("date")).otherwise(F.lit(None).cast("date"))


def parse_minute_time(text: Column) -> Column:
    """Exactly ``yyyy-MM-dd HH:mm`` on a real day, as ``timestamp_ntz``; NULL otherwise."""
    day = parse_iso_date(F.substring(text, 1, 10))
    ok = text.rlike(MINUTE_TIME) & day.isNotNull()
    return F.when(ok, F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm"))).otherwise(
        F.lit(None).cast("timestamp_ntz")
    )
