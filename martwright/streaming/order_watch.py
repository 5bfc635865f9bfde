"""Watching orders while they stream in: those stuck in a stage, and those not paid in time.

Both watches report by a moment, not by an arrival: an order is reported once its time has passed, even
if no further row of it arrives, and the report is taken back by a row that disproves it, however late
that row is. So nothing may be thrown away for lateness, and no watermark is used. What arrived is kept
in change logs (see ``changelog``), keyed by batch, so a replayed batch changes nothing and a run that
starts again goes on where the last one stopped.

``run_stalled_orders`` keeps the changes of each order and the period it is in. A batch only works
out the periods of its own orders, and an order with very many changes is spread over months.
``run_unpaid_orders`` keeps one row for each order and one for each paid order id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.operators import payment_files
from martwright.operators.status_feed import ORDER_STATUS_HISTORY_SQL, normalized_changes, order_status_history
from martwright.streaming import changelog
from martwright.streaming.runs import read_stream, run_for_each_batch

OPEN_STAGES = ("placed", "shipped", "return_pending")
STALLED_DAYS = 14
PAYMENT_TERM_DAYS = 14
COMPACT_AFTER = 8
DAY_SECONDS = 24 * 60 * 60

ORDER_KEY = ["order_id"]
CHANGE_KEY = ["order_id", "changed_at"]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(*field) for field in fields])


CHANGES = _schema(
    ("order_id", T.LongType()), ("changed_at", T.TimestampType()), ("loaded_at", T.TimestampType()), ("status", T.StringType())
)
PERIODS = _schema(("order_id", T.LongType()), ("status", T.StringType()), ("since", T.TimestampType()))
FEED_END = _schema(("feed_end", T.TimestampType()))
ORDERS = _schema(
    ("order_id", T.LongType()), ("placed_at", T.TimestampType()), ("loaded_at", T.TimestampType()), ("customer_id", T.LongType())
)
PAID = _schema(("order_id", T.LongType()))


def _winning_changes(changes: DataFrame) -> DataFrame:
    """The change that counts at each instant of an order."""
    winner = F.max(F.struct("loaded_at", "rank", "norm")).alias("w")
    won = normalized_changes(changes).where("norm is not null").groupBy(*CHANGE_KEY).agg(winner)
    return won.select(*CHANGE_KEY, F.col("w.loaded_at").alias("loaded_at"), F.col("w.norm").alias("status"))


class StatusWatch:
    """Orders by the stage they are in and since when, kept under ``store`` as the change feed streams in."""

    def __init__(self, spark: SparkSession, store: str, compact_after: int = COMPACT_AFTER):
        self.spark = spark
        self.compact_after = compact_after
        self.changes, self.periods, self.ends = (f"{store}/{name}" for name in ("changes", "periods", "feed_end"))
        self.checkpoint = f"{store}/checkpoint"

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(_winning_changes(batch), self.changes, batch_id)
        changelog.write_batch(batch.agg(F.max("loaded_at").alias("feed_end")), self.ends, batch_id)
        known = changelog.read_log(self.spark, self.changes, CHANGES, before=batch_id + 1)
        touched = known.where(F.col(changelog.BATCH) == batch_id).select("order_id").distinct()
        history = order_status_history(known.join(touched, "order_id", "left_semi"))
        current = history.where("is_current").select("order_id", "status", F.col("valid_from").alias("since"))
        changelog.write_batch(current, self.periods, batch_id)

    def run(self, source: str, max_files_per_trigger: int | None = None) -> None:
        """Take in the feed files that have arrived since the last run."""
        feed = read_stream(self.spark, "order_status_updates", source, max_files_per_trigger)
        run_for_each_batch(feed, self._apply, self.checkpoint, output_mode="append")
        for location, schema, fold in (
            (self.changes, CHANGES, _winning_changes),
            (self.periods, PERIODS, lambda log: changelog.latest(log, ORDER_KEY)),
            (self.ends, FEED_END, lambda log: log.agg(F.max("feed_end").alias("feed_end"))),
        ):
            changelog.compact(self.spark, location, schema, fold, self.compact_after)

    def stalled(self, days: int = STALLED_DAYS) -> DataFrame:
        """Orders in an open stage for more than ``days`` before the last row of the feed was received."""
        periods = changelog.read_table(self.spark, self.periods, PERIODS, ORDER_KEY)
        end = changelog.read_log(self.spark, self.ends, FEED_END).agg(F.max("feed_end")).first()[0]
        seconds = (F.unix_micros(F.lit(end).cast("timestamp")) - F.unix_micros("since")) / 1_000_000
        return periods.where(F.col("status").isin(*OPEN_STAGES) & (seconds > days * DAY_SECONDS)).select(
            "order_id", "status", "since", F.floor(seconds / DAY_SECONDS).cast("bigint").alias("days_in_stage")
        )


def run_stalled_orders(
    spark: SparkSession, source: str, store: str, days: int = STALLED_DAYS, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take in what has arrived and return the orders that are stalled by now."""
    watch = StatusWatch(spark, store)
    watch.run(source, max_files_per_trigger)
    return watch.stalled(days)


def _fold_orders(rows: DataFrame) -> DataFrame:
    """Per order its first placing, and the customer of the row received last."""
    last = F.max(F.struct("loaded_at", "customer_id")).alias("last")
    folded = rows.groupBy("order_id").agg(F.min("placed_at").alias("placed_at"), last)
    return folded.select("order_id", "placed_at", "last.loaded_at", "last.customer_id")


def run_unpaid_orders(
    spark: SparkSession,
    orders_source: str,
    payments_source: str,
    store: str,
    payments: DataFrame,
    moment: dt.datetime,
    days: int = PAYMENT_TERM_DAYS,
) -> DataFrame:
    """Take in what has arrived of both streams and return the orders overdue at ``moment``.

    An order is overdue if no payment names it ``days`` after it was placed. ``payments`` is the export of
    payments known before the files.
    """
    orders, paid = f"{store}/orders", f"{store}/paid"
    received = read_stream(spark, "later_orders", orders_source).select(
        F.col("id").alias("order_id"), "placed_at", "loaded_at", F.col("user_id").alias("customer_id")
    )
    lines = payment_files.parse_payment_files(read_stream(spark, "payment_files", payments_source))
    distinct = lambda rows: rows.select("order_id").where("order_id is not null").distinct()
    for rows, fold, location, schema in ((received, _fold_orders, orders, ORDERS), (lines, distinct, paid, PAID)):
        run_for_each_batch(
            rows,
            lambda batch, batch_id, fold=fold, location=location: changelog.write_batch(fold(batch), location, batch_id),
            f"{location}-checkpoint",
            output_mode="append",
        )
        changelog.compact(spark, location, schema, fold, COMPACT_AFTER)

    due = F.timestamp_micros(F.unix_micros("placed_at") + days * DAY_SECONDS * 1_000_000)
    open_orders = (
        _fold_orders(changelog.read_log(spark, orders, ORDERS))
        .select("order_id", "customer_id", "placed_at", due.alias("due_at"))
        .where(F.col("due_at") < F.lit(moment))
    )
    paid_ids = distinct(changelog.read_log(spark, paid, PAID)).unionByName(distinct(payments))
    return open_orders.join(paid_ids, "order_id", "left_anti")


# The final results, as SQL over the whole tables.
STALLED_ORDERS_SQL = f"""
WITH e AS (SELECT max(loaded_at) AS feed_end FROM order_status_updates)
SELECT order_id, status, valid_from AS since,
       CAST(floor((epoch_us(feed_end) - epoch_us(valid_from)) / 86400000000) AS BIGINT) AS days_in_stage
FROM ({ORDER_STATUS_HISTORY_SQL}), e
WHERE is_current AND status IN {OPEN_STAGES} AND epoch_us(feed_end) - epoch_us(valid_from) > {STALLED_DAYS} * 86400000000
"""
UNPAID_ORDERS_SQL = f"""
WITH o AS (SELECT id AS order_id, min(placed_at) AS placed_at,
                  first(user_id ORDER BY loaded_at DESC, user_id DESC NULLS LAST) AS customer_id
           FROM later_orders GROUP BY id)
SELECT order_id, customer_id, placed_at, placed_at + INTERVAL {PAYMENT_TERM_DAYS} DAY AS due_at FROM o
WHERE placed_at + INTERVAL {PAYMENT_TERM_DAYS} DAY < TIMESTAMPTZ '2021-02-01 00:00:00+00'
  AND order_id NOT IN (SELECT order_id FROM later_payments WHERE order_id IS NOT NULL)
  AND order_id NOT IN (SELECT order_id FROM ({payment_files.PAYMENT_FILES_PARSE_SQL}) WHERE order_id IS NOT NULL)
"""
