"""What held at the time: the status of an order when it was paid, and how long orders take.

Statuses are looked up by day. An order has at most one last status for each day, so its rows grow with
the calendar and not with its changes or payments, and finding the status in force takes one pass over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.csv_line import file_date
from martwright.functions.status import utc_date
from martwright.operators.payment_files import PAYMENT_FILE_SUMMARY_SQL, PAYMENT_FILES_PARSE_SQL
from martwright.operators.status_feed import (
    ORDER_STATUS_HISTORY_SQL,
    ORDER_STATUS_TIMELINE_SQL,
    order_status_history,
    order_status_timeline,
)

# Days after an order is placed for which the share of completed orders is worked out.
FOLLOWED_DAYS = 60


def order_status_at_payment(parsed: DataFrame, order_status_updates: DataFrame) -> DataFrame:
    """Each payment file line with the status its order had at the end of the file's day (UTC).

    Status and its start are null where the line names no order or day, or the order had no status yet.
    """
    lines = parsed.withColumn("paid_on", file_date(F.col("file_name")))
    asked = lines.select("order_id", F.col("paid_on").alias("day")).where("order_id is not null and day is not null").distinct()
    ends = (
        order_status_history(order_status_updates)
        .groupBy("order_id", utc_date("valid_from").alias("day"))
        .agg(F.max(F.struct("valid_from", "status")).alias("last"))
    )
    # Days with a question and days with a new status, in order; each question takes the last status before it.
    days = ends.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("order_id").orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, 0)
    known = (
        days.withColumn("last", F.last("last", ignorenulls=True).over(so_far))
        .where("asked and last is not null")
        .select("order_id", F.col("day").alias("paid_on"), F.col("last.status").alias("status"), F.col("last.valid_from").alias("status_since"))
    )
    return lines.join(known, ["order_id", "paid_on"], "left").select(
        "file_name", "line_no", "payment_id", "order_id", "amount", "paid_on", "status", "status_since"
    )


def time_to_completion(raw_orders: DataFrame, order_status_updates: DataFrame, days: int = FOLLOWED_DAYS) -> DataFrame:
    """Per month of order and number of days: the estimated share of orders completed by then.

    Orders that are still open count for as long as they were observed (the Kaplan-Meier estimate).
    """
    starts = raw_orders.where("order_date is not null").groupBy(F.col("id").alias("order_id")).agg(F.min("order_date").alias("start"))
    end = order_status_updates.agg(utc_date(F.max("loaded_at")).alias("last_day"))
    ends = order_status_timeline(order_status_updates).select("order_id", utc_date("completed_at").alias("completed_on"))
    duration = F.greatest(F.lit(0), F.datediff(F.coalesce("completed_on", "last_day"), "start"))
    # One row for each month and duration; the table of the last day has a single row.
    counts = (
        starts.join(ends, "order_id")
        .join(F.broadcast(end))
        .groupBy(F.trunc("start", "month").alias("order_month"), F.least(duration, F.lit(days + 1)).alias("days"))
        .agg(F.count("*").alias("orders"), F.count("completed_on").alias("completed"))
    )
    every_day = counts.select("order_month").distinct().select("order_month", F.explode(F.sequence(F.lit(0), F.lit(days + 1))).alias("days"))
    by_day = Window.partitionBy("order_month").orderBy("days")
    at_risk = (
        every_day.join(counts, ["order_month", "days"], "left")
        .na.fill(0, ["orders", "completed"])
        .withColumn("at_risk", F.sum("orders").over(by_day.rowsBetween(0, Window.unboundedFollowing)))
    )
    open_share = F.when(F.col("at_risk") > 0, 1 - F.col("completed") / F.col("at_risk")).otherwise(1.0)
    return (
        at_risk.withColumn("completed_share", 1 - F.product(open_share).over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("days") <= days)
        .select("order_month", "days", "at_risk", "completed", "completed_share")
    )


ORDER_STATUS_AT_PAYMENT_SQL = f"""
WITH p AS (SELECT l.*, s.file_date AS paid_on, timezone('UTC', CAST(s.file_date + 1 AS TIMESTAMP)) AS midnight
           FROM ({PAYMENT_FILES_PARSE_SQL}) l JOIN ({PAYMENT_FILE_SUMMARY_SQL}) s USING (file_name))
SELECT p.file_name, p.line_no, p.payment_id, p.order_id, p.amount, p.paid_on, h.status, h.valid_from AS status_since
FROM p LEFT JOIN ({ORDER_STATUS_HISTORY_SQL}) h
  ON h.order_id = p.order_id AND h.valid_from < p.midnight AND (h.valid_to IS NULL OR h.valid_to >= p.midnight)
"""

TIME_TO_COMPLETION_SQL = f"""
WITH s AS (SELECT id AS order_id, min(order_date) AS start FROM raw_orders WHERE order_date IS NOT NULL GROUP BY id),
e AS (SELECT CAST(timezone('UTC', max(loaded_at)) AS DATE) AS last_day FROM order_status_updates),
d AS (SELECT CAST(date_trunc('month', start) AS DATE) AS order_month, completed_at IS NOT NULL AS done,
             greatest(0, coalesce(CAST(timezone('UTC', completed_at) AS DATE), last_day) - start) AS duration
      FROM s JOIN ({ORDER_STATUS_TIMELINE_SQL}) USING (order_id), e),
n AS (SELECT order_month, CAST(days AS INTEGER) AS days,
             count(*) FILTER (WHERE duration >= days) AS at_risk,
             count(*) FILTER (WHERE duration = days AND done) AS completed
      FROM d, range({FOLLOWED_DAYS + 1}) r(days) GROUP BY ALL)
SELECT *, 1 - product(CASE WHEN at_risk = 0 THEN 1 ELSE 1 - completed / at_risk END)
              OVER (PARTITION BY order_month ORDER BY days) AS completed_share
FROM n
"""
