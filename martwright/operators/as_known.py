"""The orders mart as it was known at the end of a past day, from what had been received by then."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.csv_line import file_date
from martwright.operators import marts, payment_files, staging, status_feed
from martwright.schemas import DEFAULT_PAYMENT_METHODS, SUMMED_AMOUNT

# The past days for which the mart is rebuilt unless others are asked for.
KNOWN_DAYS = (dt.date(2021, 1, 5), dt.date(2021, 1, 10), dt.date(2021, 1, 17))


def _midnight_after(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)


def _statuses(order_status_updates: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Per order id and for the day at position i: ``status_i``, current by the changes received by then.

    For each day only the changes received since the day before it are looked at, and the latest over
    all days so far is taken at the end. Most orders have no new changes on most days, so their rows
    stay small while they are moved and sorted.
    """
    loaded, ends = F.col("loaded_at"), [F.lit(_midnight_after(day)) for day in days]
    since = [loaded < ends[0], *[(loaded >= start) & (loaded < end) for start, end in zip(ends, ends[1:])]]
    latest = (
        status_feed.normalized_changes(order_status_updates.where(loaded < ends[-1]))
        .groupBy("order_id")
        .agg(*[F.max(F.when(new, status_feed.winner_key())).alias(f"w_{i}") for i, new in enumerate(since)])
    )
    known = [F.array_max(F.array(*[f"w_{k}" for k in range(i + 1)])) for i in range(len(days))]
    return latest.select("order_id", *[w["norm"].alias(f"status_{i}") for i, w in enumerate(known)])


def _halves(cents: Column, name: str) -> list[Column]:
    """The sums of the upper and of the lower 32 bits of whole cents.

    Both fit into a long, which takes half of a decimal's place in the groups, and there is a group
    for nearly every payment.
    """
    lower = cents.bitwiseAND(F.lit(0xFFFFFFFF))
    return [F.sum(F.shiftright(cents, 32)).alias(f"{name}_upper"), F.sum(lower).alias(f"{name}_lower")]


def _units(name: str) -> Column:
    """The exact sum in units from its ``_halves``."""
    upper, lower = F.col(f"{name}_upper"), F.col(f"{name}_lower")
    total = upper.cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)") + lower.cast("decimal(20,0)")
    return (total / F.lit(100)).cast(SUMMED_AMOUNT)


def _paid(raw_payments: DataFrame, lines: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Per order id and for the day at position i: ``_halves`` of the amounts of the payments merged by then."""
    received = lines.where(file_date(F.col("file_name")) <= F.lit(days[-1]))
    rows = payment_files.merge_inputs(raw_payments, payment_files.parse_payment_files(received))
    merged = rows.groupBy("payment_id").agg(
        F.min(payment_files.raw_values()).alias("raw_low"),
        F.max(payment_files.raw_values()).alias("raw_high"),
        *[
            F.max(F.when(file_date(F.col("file_name")) <= F.lit(day), payment_files.line_values())).alias(f"line_{i}")
            for i, day in enumerate(days)
        ],
    )
    agreed = F.when(F.col("raw_low").eqNullSafe(F.col("raw_high")), F.col("raw_low"))

    def payment(i: int) -> Column:
        line = F.col(f"line_{i}")
        newest = F.struct(*[line[c].alias(c) for c in payment_files.PAYMENT_COLUMNS])
        return F.when(line.isNotNull(), newest).otherwise(agreed).alias(f"payment_{i}")

    # One row for each order that the payment belonged to on any of the days, so nearly always one.
    payments = merged.select(*[payment(i) for i in range(len(days))])
    orders = F.array_distinct(F.array_compact(F.array(*[F.col(f"payment_{i}.order_id") for i in range(len(days))])))
    placed = payments.select(F.explode(orders).alias("order_id"), "*")

    def sums(i: int) -> list[Column]:
        mine = F.col(f"payment_{i}.order_id") == F.col("order_id")
        method, cents = F.col(f"payment_{i}.payment_method"), F.col(f"payment_{i}.amount")
        listed = {f"{m}_amount": F.when(method == m, cents).otherwise(0) for m in DEFAULT_PAYMENT_METHODS}
        amounts = {**listed, "amount": cents}
        return [half for name, value in amounts.items() for half in _halves(F.when(mine, value), f"{name}_{i}")]

    return placed.groupBy("order_id").agg(*[s for i in range(len(days)) for s in sums(i)])


def orders_marts_as_known(
    raw_orders: DataFrame,
    raw_payments: DataFrame,
    order_status_updates: DataFrame,
    lines: DataFrame,
    days: Sequence[dt.date],
) -> DataFrame:
    """The orders mart as known at the end of each of ``days`` (UTC), with the day as ``as_of``.

    It holds the exports and all status changes and payment files received by then. ``lines`` are those
    of the payment files. Files without a date in their path were received on no known day and never
    count. What arrived after the last day is not even parsed. Each table is grouped and joined once for
    all days together, as most orders and payments are the same on all of them. Amounts get their
    final, wider type after the joins, so that less is held while rows are sorted for them.
    """
    days = sorted(days)
    joined = (
        staging.stg_orders(raw_orders)
        .join(_statuses(order_status_updates, days), "order_id", "left")
        .join(_paid(raw_payments, lines, days), "order_id", "left")
    )
    amounts = [f"{m}_amount" for m in DEFAULT_PAYMENT_METHODS] + ["amount"]
    known = [
        F.struct(
            F.lit(day).alias("as_of"),
            F.coalesce(f"status_{i}", "status").alias("status"),
            *[_units(f"{a}_{i}").alias(a) for a in amounts],
        )
        for i, day in enumerate(days)
    ]
    copies = joined.select("order_id", "customer_id", "order_date", F.inline(F.array(*known)))
    return copies.select("as_of", "order_id", "customer_id", "order_date", "status", *amounts)


def orders_mart_as_known(
    raw_orders: DataFrame, raw_payments: DataFrame, order_status_updates: DataFrame, lines: DataFrame, day: dt.date
) -> DataFrame:
    """The orders mart as known at the end of one day, see ``orders_marts_as_known``."""
    return orders_marts_as_known(raw_orders, raw_payments, order_status_updates, lines, [day]).drop("as_of")


def _as_known_sql(day: dt.date) -> str:
    orders = f"""(SELECT order_id AS id, customer_id AS user_id, order_date, status
                  FROM ({status_feed.ORDERS_CURRENT_STATUS_SQL}) cur)"""
    mart = marts.orders_mart_sql(orders=orders, payments=payment_files.MERGED_AS_RAW_PAYMENTS_SQL)
    received = "regexp_extract(file_name, '(?:^|/)([0-9]{8})/', 1)"
    return f"""
SELECT DATE '{day}' AS as_of, * FROM (
  WITH order_status_updates AS (
    SELECT * FROM main.order_status_updates WHERE CAST(timezone('UTC', loaded_at) AS DATE) <= DATE '{day}'),
  payment_files AS (
    SELECT * FROM main.payment_files WHERE CAST(try_strptime(nullif({received}, ''), '%Y%m%d') AS DATE) <= DATE '{day}')
  {mart.replace('WITH p AS', ', p AS', 1)})
"""


ORDERS_MART_AS_KNOWN_SQL = " UNION ALL ".join(map(_as_known_sql, KNOWN_DAYS))
