"""The order status change feed: current status, lifecycle timeline, history and checks.

Rows arrive in load order, some up to 30 days late, so every result is defined by
the shop's change time, never by arrival. The current status of an order is a
``max`` over a struct whose field order encodes the tie-break rules, which Spark
aggregates partially per map task; an order with many changes therefore costs
one partial row per task, not a large group in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.status import normalize_status, stage_rank
from martwright.operators.marts import orders_mart_sql
from martwright.schemas import ORDER_STAGES

LATE_AFTER_SECONDS = 24 * 60 * 60


def normalized_changes(order_status_updates: DataFrame) -> DataFrame:
    """Feed rows with ``norm`` (trimmed, lower-cased status) and its lifecycle ``rank``."""
    norm = normalize_status("status")
    return order_status_updates.select(
        "order_id", "status", "changed_at", "loaded_at", norm.alias("norm"), stage_rank(norm).alias("rank")
    )


def winner_key() -> F.Column:
    # Greatest changed_at, then greatest loaded_at, then the later stage, any
    # other value ranking before the stages and among themselves by code point.
    return F.when(
        F.col("norm").isNotNull(),
        F.struct("changed_at", "loaded_at", "rank", "norm"),
    )


def order_status_latest(order_status_updates: DataFrame) -> DataFrame:
    """Per order id: current normalized status, when it changed, and all feed rows counted."""
    latest = normalized_changes(order_status_updates).groupBy("order_id").agg(
        F.max(winner_key()).alias("w"), F.count(F.lit(1)).alias("update_count")
    )
    return latest.select(
        "order_id",
        F.col("w.norm").alias("status"),
        F.col("w.changed_at").alias("changed_at"),
        "update_count",
    )


def orders_current_status(stg_orders: DataFrame, latest: DataFrame) -> DataFrame:
    """Each order row with its status replaced by the feed's current status where there is one."""
    feed = latest.where(F.col("status").isNotNull()).select(
        "order_id", F.col("status").alias("feed_status"), F.col("changed_at").alias("feed_changed_at")
    )
    has_feed = F.col("feed_status").isNotNull()
    return stg_orders.join(feed, "order_id", "left").select(
        "order_id",
        "customer_id",
        "order_date",
        F.when(has_feed, F.col("feed_status")).otherwise(F.col("status")).alias("status"),
        F.col("feed_changed_at").alias("status_changed_at"),
        F.when(has_feed, F.lit("feed")).otherwise(F.lit("export")).alias("status_source"),
    )


def order_status_timeline(order_status_updates: DataFrame) -> DataFrame:
    """Per order id: the first change time of each lifecycle stage."""
    changes = normalized_changes(order_status_updates)
    return changes.groupBy("order_id").agg(
        *[
            F.min(F.when(F.col("norm") == stage, F.col("changed_at"))).alias(f"{stage}_at")
            for stage in ORDER_STAGES
        ]
    )


def late_status_updates(order_status_updates: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Feed rows received more than a day after the change, with the delay in whole seconds."""
    delay_us = F.unix_micros("loaded_at") - F.unix_micros("changed_at")
    return order_status_updates.where(delay_us > F.lit(late_after_seconds * 1_000_000)).select(
        "order_id",
        "status",
        "changed_at",
        "loaded_at",
        F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )


def order_status_ties(order_status_updates: DataFrame) -> DataFrame:
    """(order, instant) pairs whose changes disagree on the normalized status."""
    changes = normalized_changes(order_status_updates).where(F.col("norm").isNotNull())
    return (
        changes.groupBy("order_id", "changed_at")
        .agg(F.array_sort(F.collect_set("norm")).alias("statuses"))
        .where(F.size("statuses") > 1)
    )


def order_status_history(order_status_updates: DataFrame) -> DataFrame:
    """Per order, the periods during which each status held (valid_from, valid_to, is_current).

    Each distinct change instant takes its winning status; consecutive instants
    with one status merge into a period. Instants are put in order within each month
    of an order, and months then by one row each, so an order with very many changes is
    spread over as many tasks as it has months.
    """
    instants = (
        normalized_changes(order_status_updates)
        .where(F.col("norm").isNotNull())
        .groupBy("order_id", "changed_at")
        .agg(F.max(F.struct("loaded_at", "rank", "norm")).alias("w"))
        .select("order_id", "changed_at", F.date_trunc("month", "changed_at").alias("month"), F.col("w.norm").alias("status"))
    )
    by_time = Window.partitionBy("order_id", "month").orderBy("changed_at")
    by_month = Window.partitionBy("order_id").orderBy("month")
    months = (
        instants.groupBy("order_id", "month")
        .agg(F.max_by("status", "changed_at").alias("last_status"))
        .select("order_id", "month", F.lag("last_status").over(by_month).alias("carried"))
    )
    starts = (
        instants.withColumn("before", F.lag("status").over(by_time))
        .join(months, ["order_id", "month"])
        .where(~F.coalesce("before", "carried").eqNullSafe(F.col("status")))
    )
    following = (
        starts.groupBy("order_id", "month")
        .agg(F.min("changed_at").alias("first_start"))
        .select("order_id", "month", F.lead("first_start").over(by_month).alias("next_start"))
    )
    return (
        starts.withColumn("next_within", F.lead("changed_at").over(by_time))
        .join(following, ["order_id", "month"])
        .select(
            "order_id",
            "status",
            F.col("changed_at").alias("valid_from"),
            F.coalesce("next_within", "next_start").alias("valid_to"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def status_updates_unknown_order(order_status_updates: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Feed rows naming an order missing from the orders export."""
    return order_status_updates.join(
        stg_orders.select("order_id"), "order_id", "left_anti"
    ).select("order_id", "status", "changed_at", "loaded_at")


def daily_status_changes(order_status_updates: DataFrame) -> DataFrame:
    """Distinct (order, status, instant) changes per UTC day of change and normalized status."""
    from martwright.functions.status import utc_date

    changes = normalized_changes(order_status_updates).where(F.col("norm").isNotNull())
    distinct = changes.select("order_id", "norm", "changed_at").distinct()
    return distinct.groupBy(utc_date("changed_at").alias("change_date"), F.col("norm").alias("status")).agg(
        F.count(F.lit(1)).alias("changes")
    )


_NORM = "lower(trim(status))"
_RANK_SQL = (
    "CASE " + " ".join(f"WHEN {_NORM} = '{s}' THEN {i}" for i, s in enumerate(ORDER_STAGES, 1)) + " ELSE 0 END"
)

ORDER_STATUS_LATEST_SQL = f"""
WITH c AS (SELECT order_id, {_NORM} AS norm, changed_at, loaded_at, {_RANK_SQL} AS rnk
           FROM order_status_updates),
w AS (SELECT order_id, norm, changed_at,
             row_number() OVER (PARTITION BY order_id
                                ORDER BY changed_at DESC, loaded_at DESC, rnk DESC, norm DESC) AS rn
      FROM c WHERE norm IS NOT NULL),
n AS (SELECT order_id, count(*) AS update_count FROM order_status_updates GROUP BY order_id)
SELECT n.order_id, w.norm AS status, w.changed_at, n.update_count
FROM n LEFT JOIN w ON n.order_id = w.order_id AND w.rn = 1
"""

ORDER_STATUS_TIMELINE_SQL = "SELECT order_id, " + ", ".join(
    f"min(changed_at) FILTER (WHERE {_NORM} = '{s}') AS {s}_at" for s in ORDER_STAGES
) + " FROM order_status_updates GROUP BY order_id"

LATE_STATUS_UPDATES_SQL = """
SELECT order_id, status, changed_at, loaded_at,
       CAST(floor((epoch_us(loaded_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM order_status_updates
WHERE epoch_us(loaded_at) - epoch_us(changed_at) > 86400000000
"""

STATUS_UPDATES_UNKNOWN_ORDER_SQL = """
SELECT u.order_id, u.status, u.changed_at, u.loaded_at FROM order_status_updates u
WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.id = u.order_id)
"""

ORDERS_CURRENT_STATUS_SQL = f"""
WITH latest AS ({ORDER_STATUS_LATEST_SQL})
SELECT o.id AS order_id, o.user_id AS customer_id, o.order_date,
       CASE WHEN l.status IS NOT NULL THEN l.status ELSE o.status END AS status,
       CASE WHEN l.status IS NOT NULL THEN l.changed_at END AS status_changed_at,
       CASE WHEN l.status IS NOT NULL THEN 'feed' ELSE 'export' END AS status_source
FROM raw_orders o LEFT JOIN latest l ON o.id = l.order_id
"""

ORDER_STATUS_HISTORY_SQL = f"""
WITH c AS (SELECT order_id, {_NORM} AS norm, changed_at, loaded_at, {_RANK_SQL} AS rnk
           FROM order_status_updates WHERE status IS NOT NULL),
i AS (SELECT order_id, changed_at, norm AS status FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, changed_at
                                     ORDER BY loaded_at DESC, rnk DESC, norm DESC) AS rn FROM c)
      WHERE rn = 1),
s AS (SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY changed_at) AS prev FROM i)
SELECT order_id, status, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at) AS valid_to,
       lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at) IS NULL AS is_current
FROM s WHERE prev IS NULL OR prev <> status
"""

ORDER_STATUS_TIES_SQL = f"""
SELECT order_id, changed_at, list_sort(list(DISTINCT {_NORM})) AS statuses
FROM order_status_updates WHERE status IS NOT NULL
GROUP BY order_id, changed_at
HAVING count(DISTINCT {_NORM}) > 1
"""

# The orders mart with each order's status taken from the feed where it has one.
ORDERS_MART_CURRENT_STATUS_SQL = orders_mart_sql(
    orders=f"""(SELECT order_id AS id, customer_id AS user_id, order_date, status
               FROM ({ORDERS_CURRENT_STATUS_SQL}) cur)"""
)
