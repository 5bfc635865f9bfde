"""Order statuses and feed timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.schemas import ORDER_STAGES


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_status(status: Column | str) -> Column:
    """Trim blanks and lower-case a status; null stays null."""
    return F.lower(F.trim(_c(status)))


def stage_rank(normalized: Column | str) -> Column:
    """Position of a normalized status in the order lifecycle, 1 to 5; 0 for any other value."""
    n = _c(normalized)
    rank = F.lit(0)
    for i, stage in reversed(list(enumerate(ORDER_STAGES, start=1))):
        rank = F.when(n == stage, F.lit(i)).otherwise(rank)
    return rank


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_c(ts), F.current_timezone()))
