"""The order status change feed as a stream: current status per order and daily change counts.

Rows arrive in load order and up to 30 days after the change they record. Both
jobs key their state by event time (``changed_at``), never by arrival, so a
late row lands where it belongs:

- ``latest_status`` keeps one aggregate per order in the state store (the
  greatest change by the tie-break of the batch job, and the row count). No
  watermark evicts it, so a change is never dropped for lateness; the state is
  one small row per order, the same size as the result.
- ``daily_changes`` drops repeated (order, status, instant) rows and counts
  the rest per UTC day and status. No watermark closes a day, so a change counts
  however late it arrives. The state holds one small row for each distinct change;
  for a long feed, keep it in RocksDB (``spark.sql.streaming.stateStore.providerClass``).

Each micro-batch's changed aggregates go to a change log (see ``changelog``);
the current table is the newest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.functions.status import utc_date
from martwright.operators.status_feed import normalized_changes, order_status_latest
from martwright.streaming import changelog
from martwright.streaming.runs import read_stream, run_for_each_batch

# Fold the change log once this many batches have piled up since the last fold.
COMPACT_AFTER = 8

LATEST_KEY = ["order_id"]
LATEST_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("update_count", T.LongType()),
    ]
)

DAILY_KEY = ["change_date", "status"]
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("change_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("changes", T.LongType()),
    ]
)


def latest_status_updates(feed: DataFrame) -> DataFrame:
    """Streaming aggregate of the current status per order (the batch job's rules, kept as state)."""
    return order_status_latest(feed)


def daily_change_updates(feed: DataFrame) -> DataFrame:
    """Streaming count of distinct (order, status, instant) changes per UTC day and status."""
    changes = (
        normalized_changes(feed)
        .where(F.col("norm").isNotNull())
        .dropDuplicates(["order_id", "norm", "changed_at"])
    )
    # Day windows are aligned to the epoch, so each one is a UTC calendar day.
    per_day = changes.groupBy(F.window("changed_at", "1 day").alias("day"), F.col("norm").alias("status")).agg(
        F.count(F.lit(1)).alias("changes")
    )
    return per_day.select(utc_date(F.col("day.start")).alias("change_date"), "status", "changes")


def _to_log(location: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, location, batch_id)

    return handle


def _compact(spark, location, schema, key, min_batches):
    changelog.compact(spark, location, schema, lambda log: changelog.latest(log, key), min_batches)


def run_latest_status(
    spark: SparkSession,
    source: str,
    store: str,
    max_files_per_trigger: int | None = None,
    compact_after: int = COMPACT_AFTER,
) -> DataFrame:
    """Apply the feed files that arrived since the last run; return each order's current status.

    ``store`` holds the checkpoint and the change log; a later call with the
    same ``store`` resumes after the last committed batch.
    """
    feed = read_stream(spark, "order_status_updates", source, max_files_per_trigger)
    run_for_each_batch(latest_status_updates(feed), _to_log(f"{store}/table"), f"{store}/checkpoint")
    _compact(spark, f"{store}/table", LATEST_SCHEMA, LATEST_KEY, compact_after)
    return latest_status_table(spark, store)


def latest_status_table(spark: SparkSession, store: str) -> DataFrame:
    return changelog.read_table(spark, f"{store}/table", LATEST_SCHEMA, LATEST_KEY)


def run_daily_changes(
    spark: SparkSession,
    source: str,
    store: str,
    max_files_per_trigger: int | None = None,
    compact_after: int = COMPACT_AFTER,
) -> DataFrame:
    """Count the feed files that arrived since the last run; return the counts per day and status."""
    feed = read_stream(spark, "order_status_updates", source, max_files_per_trigger)
    run_for_each_batch(daily_change_updates(feed), _to_log(f"{store}/table"), f"{store}/checkpoint")
    _compact(spark, f"{store}/table", DAILY_SCHEMA, DAILY_KEY, compact_after)
    return daily_changes_table(spark, store)


def daily_changes_table(spark: SparkSession, store: str) -> DataFrame:
    return changelog.read_table(spark, f"{store}/table", DAILY_SCHEMA, DAILY_KEY)


# The final daily counts, as SQL over the whole feed table.
DAILY_STATUS_CHANGES_SQL = """
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS change_date, lower(trim(status)) AS status,
       count(DISTINCT (order_id, lower(trim(status)), changed_at)) AS changes
FROM order_status_updates WHERE status IS NOT NULL
GROUP BY 1, 2
"""
