"""Snapshot keys: a run date as eight digits, YYYYMMDD."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_KEY = re.compile(r"^[0-9]{8}$")
_ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def snapshot_key(date: Column | str) -> Column:
    """Format a date column as its YYYYMMDD snapshot key (2018-01-05 gives 20180105)."""
    d = F.col(date) if isinstance(date, str) else date
    return F.date_format(d, "yyyyMMdd")


def run_date_key(run_date: dt.date | str | None = None) -> str:
    """Key of a run date; ``None`` means today in UTC.

    Accepts a ``date``, an ISO ``YYYY-MM-DD`` text or an existing ``YYYYMMDD`` key,
    and raises ``ValueError`` on anything else, so that no path is built from a bad value.
    """
    if run_date is None:
        run_date = dt.datetime.now(dt.timezone.utc).date()
    if isinstance(run_date, dt.datetime):
        run_date = run_date.date()
    if isinstance(run_date, dt.date):
        return run_date.strftime("%Y%m%d")
    text = str(run_date)
    if _KEY.match(text):
        return dt.datetime.strptime(text, "%Y%m%d").strftime("%Y%m%d")
    if _ISO.match(text):
        return dt.date.fromisoformat(text).strftime("%Y%m%d")
    raise ValueError(f"not a run date (YYYY-MM-DD): {text!r}")


# The snapshot key of every distinct order date, as SQL over the orders export.
SNAPSHOT_KEYS_SQL = """
SELECT DISTINCT order_date, strftime(order_date, '%Y%m%d') AS snapshot_key
FROM raw_orders WHERE order_date IS NOT NULL
"""
