"""Runnable jobs: each takes a Spark session and the folder of input tables.

Every job reads the input tables it needs from ``<folder>/<name>.parquet`` with
declared schemas and returns a DataFrame. Jobs whose purpose includes storing a
table return the rows read back from storage. They store it where the caller says,
so that a later call finds it, or else in a fresh folder under the session's
checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import functools
import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import schemas
from martwright.functions.snapshot import run_date_key, snapshot_key as snapshot_key_of
from martwright.operators import (
    as_known,
    as_of,
    change_points,
    changes,
    double_payments,
    marts,
    payer_sketches,
    payment_files,
    quality,
    revenue,
    staging,
    status_feed,
    status_paths,
    storage_expiry,
)
from martwright.operators.sql import ORDER_HISTORY_TEXT, sql_over_frames as run_sql
from martwright.plans import materialize, pipeline
from martwright.plans.daily_run import daily_run
from martwright.sources import csv_io, storage
from martwright.sources.tables import read_input


def _read(spark, folder, *names):
    return [read_input(spark, folder, n) for n in names]


def _staged(spark, folder):
    c, o, p = _read(spark, folder, "raw_customers", "raw_orders", "raw_payments")
    return staging.stg_customers(c), staging.stg_orders(o), staging.stg_payments(p)


def _stored(df: DataFrame, name: str) -> DataFrame:
    return storage.store(df, storage.new_location(df.sparkSession, name))


# Staging and money -----------------------------------------------------------


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    (raw,) = _read(spark, folder, "raw_customers")
    return _stored(staging.stg_customers(raw), "stg_customers")


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    (raw,) = _read(spark, folder, "raw_orders")
    return _stored(staging.stg_orders(raw), "stg_orders")


def stg_payments(spark: SparkSession, folder: str) -> DataFrame:
    (raw,) = _read(spark, folder, "raw_payments")
    return _stored(staging.stg_payments(raw), "stg_payments")


def cents_to_units(spark: SparkSession, folder: str) -> DataFrame:
    (raw,) = _read(spark, folder, "raw_payments")
    return staging.cents_side_by_side(raw)


def snapshot_key(spark: SparkSession, folder: str) -> DataFrame:
    (raw,) = _read(spark, folder, "raw_orders")
    dates = raw.select("order_date").where(F.col("order_date").isNotNull()).distinct()
    return dates.select("order_date", snapshot_key_of("order_date").alias("snapshot_key"))


# Aggregates and joins ----------------------------------------------------------


def customer_order_history(spark: SparkSession, folder: str) -> DataFrame:
    _, o, _ = _staged(spark, folder)
    return marts.customer_order_history(o)


def customer_payment_total(spark: SparkSession, folder: str) -> DataFrame:
    _, o, p = _staged(spark, folder)
    return marts.customer_payment_total(p, o)


def order_payment_total(spark: SparkSession, folder: str) -> DataFrame:
    _, _, p = _staged(spark, folder)
    return marts.order_payment_total(p)


def payment_method_pivot(spark: SparkSession, folder: str) -> DataFrame:
    _, _, p = _staged(spark, folder)
    return marts.payment_method_pivot(p)


def join_payments_orders(spark: SparkSession, folder: str) -> DataFrame:
    _, o, p = _staged(spark, folder)
    return marts.join_payments_orders(p, o)


def join_customers_history(spark: SparkSession, folder: str) -> DataFrame:
    c, o, _ = _staged(spark, folder)
    return marts.join_customers_history(c, marts.customer_order_history(o))


def join_customers_value(spark: SparkSession, folder: str) -> DataFrame:
    c, o, p = _staged(spark, folder)
    return marts.join_customers_value(c, marts.customer_payment_total(p, o))


def join_orders_payments(spark: SparkSession, folder: str) -> DataFrame:
    _, o, p = _staged(spark, folder)
    methods = schemas.DEFAULT_PAYMENT_METHODS
    return marts.join_orders_payments(o, marts.payment_method_pivot(p, methods), methods)


# Marts -------------------------------------------------------------------------


def customers_mart(spark: SparkSession, folder: str) -> DataFrame:
    c, o, p = _staged(spark, folder)
    return _stored(marts.customers_mart(c, o, p), "customers")


def orders_mart(spark: SparkSession, folder: str) -> DataFrame:
    _, o, p = _staged(spark, folder)
    return _stored(marts.orders_mart(o, p), "orders")


def generated_columns(spark: SparkSession, folder: str) -> DataFrame:
    _, o, p = _staged(spark, folder)
    return marts.orders_mart(o, p, marts.GENERATED_COLUMNS_METHODS)


def customers_mart_truncating(spark: SparkSession, folder: str) -> DataFrame:
    c, o, _ = _staged(spark, folder)
    (raw_p,) = _read(spark, folder, "raw_payments")
    return marts.customers_mart(c, o, staging.stg_payments(raw_p, truncate=True))


def orders_mart_truncating(spark: SparkSession, folder: str) -> DataFrame:
    _, o, _ = _staged(spark, folder)
    (raw_p,) = _read(spark, folder, "raw_payments")
    return marts.orders_mart(o, staging.stg_payments(raw_p, truncate=True))


def customers_mart_unstored(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.build_unstored(pipeline.raw_inputs(spark, folder))["customers"]


def customer_value_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    c, o, p = _staged(spark, folder)
    return marts.customer_value_reconciliation(marts.customers_mart(c, o, p), marts.orders_mart(o, p))


def customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    c, o, _ = _staged(spark, folder)
    return marts.customers_without_orders(c, o)


def payments_without_order(spark: SparkSession, folder: str) -> DataFrame:
    _, o, p = _staged(spark, folder)
    return marts.payments_without_order(p, o)


def orders_unknown_customer(spark: SparkSession, folder: str) -> DataFrame:
    c, o, _ = _staged(spark, folder)
    return marts.orders_unknown_customer(o, c)


def sql_over_frames(spark: SparkSession, folder: str) -> DataFrame:
    _, o, _ = _staged(spark, folder)
    return run_sql(spark, ORDER_HISTORY_TEXT, {"source": o})


# Payment files -----------------------------------------------------------------


def _payment_files(spark, folder):
    return read_input(spark, folder, "payment_files")


def _parse_with_quarantine(spark, folder) -> DataFrame:
    """Parsed rows; the quarantine of the same lines is stored as a side output."""
    lines = _payment_files(spark, folder)
    storage.write_table(
        payment_files.quarantine_payment_files(lines), storage.new_location(spark, "payment_quarantine")
    )
    return payment_files.parse_payment_files(lines)


def payment_files_parse(spark: SparkSession, folder: str) -> DataFrame:
    return _parse_with_quarantine(spark, folder)


def payment_files_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return payment_files.quarantine_payment_files(_payment_files(spark, folder))


def payment_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    return payment_files.payment_file_summary(_payment_files(spark, folder))


def payment_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    (raw,) = _read(spark, folder, "raw_payments")
    return payment_files.payment_id_conflicts(raw)


def _merged_payments(spark, folder) -> DataFrame:
    (raw,) = _read(spark, folder, "raw_payments")
    parsed = _parse_with_quarantine(spark, folder)
    return _stored(payment_files.payments_upsert(raw, parsed), "payments")


def payments_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return _merged_payments(spark, folder)


def payment_restatements(spark: SparkSession, folder: str) -> DataFrame:
    (raw,) = _read(spark, folder, "raw_payments")
    return payment_files.payment_restatements(raw, payment_files.parse_payment_files(_payment_files(spark, folder)))


def customers_mart_after_upsert(spark: SparkSession, folder: str) -> DataFrame:
    c, o = _read(spark, folder, "raw_customers", "raw_orders")
    merged = payment_files.as_raw_payments(_merged_payments(spark, folder))
    return marts.customers_mart(
        staging.stg_customers(c), staging.stg_orders(o), staging.stg_payments(merged)
    )


def orders_mart_after_upsert(spark: SparkSession, folder: str) -> DataFrame:
    (o,) = _read(spark, folder, "raw_orders")
    merged = payment_files.as_raw_payments(_merged_payments(spark, folder))
    return marts.orders_mart(staging.stg_orders(o), staging.stg_payments(merged))


# Quality and revenue reports -------------------------------------------------


def _inputs(spark, folder):
    return {name: read_input(spark, folder, name) for name in schemas.INPUT_TABLES}


def raw_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.raw_quality_report(_inputs(spark, folder))


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_rows_report(_inputs(spark, folder))


def customer_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    (raw,) = _read(spark, folder, "raw_customers")
    return quality.customer_id_conflicts(raw)


def payment_method_variants(spark: SparkSession, folder: str) -> DataFrame:
    _, _, p = _staged(spark, folder)
    return quality.payment_method_variants(p)


def status_values_report(spark: SparkSession, folder: str) -> DataFrame:
    o, u = _read(spark, folder, "raw_orders", "order_status_updates")
    return quality.status_values_report(o, u)


def monthly_order_revenue(spark: SparkSession, folder: str) -> DataFrame:
    _, o, p = _staged(spark, folder)
    return revenue.monthly_order_revenue(marts.orders_mart(o, p))


def revenue_by_order_status(spark: SparkSession, folder: str) -> DataFrame:
    _, o, p = _staged(spark, folder)
    return revenue.revenue_by_order_status(marts.orders_mart(o, p))


def top_customers_by_value(spark: SparkSession, folder: str) -> DataFrame:
    _, o, p = _staged(spark, folder)
    return revenue.top_customers_by_value(marts.customer_payment_total(p, o))


def busiest_orders(spark: SparkSession, folder: str) -> DataFrame:
    (raw,) = _read(spark, folder, "raw_payments")
    return revenue.busiest_orders(raw)


def customer_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    _, o, p = _staged(spark, folder)
    return revenue.customer_value_quantiles(marts.customer_payment_total(p, o))


def distinct_paying_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    _, o, p = _staged(spark, folder)
    return revenue.distinct_paying_customers_approx(o, p)


def customers_mart_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Customers that are new, gone or changed between the customers marts of two exports."""
    old, new = (pipeline.build_unstored(i)["customers"] for i in (pipeline.raw_inputs(spark, folder), pipeline.later_inputs(spark, folder)))
    return changes.customers_mart_changes(old, new)


def orders_mart_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that are new, gone or changed between the orders marts of two exports."""
    old, new = (pipeline.build_unstored(i)["orders"] for i in (pipeline.raw_inputs(spark, folder), pipeline.later_inputs(spark, folder)))
    return changes.orders_mart_changes(old, new)


def double_payment_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Payments that were probably entered twice, each with the one entered before it."""
    (raw,) = _read(spark, folder, "raw_payments")
    return double_payments.double_payment_candidates(raw)


def refund_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Each refund with the payments it gives back, and refunded money that was never paid."""
    (raw,) = _read(spark, folder, "raw_payments")
    return double_payments.refund_allocation(raw)


def paying_customers_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """About how many customers paid in every span of months, answered from stored monthly summaries."""
    o, p = _read(spark, folder, "raw_orders", "raw_payments")
    return payer_sketches.paying_customers_by_period(_stored(payer_sketches.monthly_payers(o, p), "monthly_payers"))


def revenue_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of steady daily revenue for each payment method."""
    _, o, p = _staged(spark, folder)
    return change_points.revenue_change_points(marts.orders_mart(o, p))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    from martwright.operators import retention

    _, o, p = _staged(spark, folder)
    return retention.customer_cohort_retention(o, p)


# Status feed -------------------------------------------------------------------


def _feed(spark, folder):
    return read_input(spark, folder, "order_status_updates")


def order_status_latest(spark: SparkSession, folder: str) -> DataFrame:
    return status_feed.order_status_latest(_feed(spark, folder))


def orders_current_status(spark: SparkSession, folder: str) -> DataFrame:
    (o,) = _read(spark, folder, "raw_orders")
    latest = status_feed.order_status_latest(_feed(spark, folder))
    return _stored(status_feed.orders_current_status(staging.stg_orders(o), latest), "orders_current_status")


def order_status_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return status_feed.order_status_timeline(_feed(spark, folder))


def late_status_updates(spark: SparkSession, folder: str) -> DataFrame:
    return status_feed.late_status_updates(_feed(spark, folder))


def order_status_ties(spark: SparkSession, folder: str) -> DataFrame:
    return status_feed.order_status_ties(_feed(spark, folder))


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(status_feed.order_status_history(_feed(spark, folder)), "order_status_history")


def orders_mart_current_status(spark: SparkSession, folder: str) -> DataFrame:
    _, o, p = _staged(spark, folder)
    current = status_feed.orders_current_status(o, status_feed.order_status_latest(_feed(spark, folder)))
    return marts.orders_mart(current.select("order_id", "customer_id", "order_date", "status"), p)


def status_updates_unknown_order(spark: SparkSession, folder: str) -> DataFrame:
    _, o, _ = _staged(spark, folder)
    return status_feed.status_updates_unknown_order(_feed(spark, folder), o)


def order_status_at_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment that arrived by file, with the status its order had that day."""
    parsed = payment_files.parse_payment_files(_payment_files(spark, folder))
    return as_of.order_status_at_payment(parsed, _feed(spark, folder))


def status_path_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Common sequences of statuses; the orders that go against one are stored beside the report."""
    root = storage.new_location(spark, "status_paths")
    names = itertools.count()
    keep = lambda df: storage.store(df, f"{root}/step-{next(names)}")
    report, against = status_paths.status_path_patterns(order_status_history(spark, folder), keep)
    storage.write_table(against, f"{root}/orders_against")
    return report


def time_to_completion(spark: SparkSession, folder: str) -> DataFrame:
    """By month of order, the share of orders completed within each number of days."""
    (o,) = _read(spark, folder, "raw_orders")
    return as_of.time_to_completion(o, _feed(spark, folder))


# Storage policies ----------------------------------------------------------------


def stored_table_expiry(
    spark: SparkSession, folder: str, listed_at: dt.datetime = dt.datetime(2021, 2, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Replaced copies and folded batches that are old enough to delete, with their size."""
    commits, files = _read(spark, folder, "storage_commits", "storage_files")
    return storage_expiry.stored_table_expiry(commits, files, listed_at)


def raw_ingest(spark: SparkSession, folder: str) -> DataFrame:
    root = storage.new_location(spark, "raw")
    stored = {}
    for name, df in pipeline.raw_inputs(spark, folder).items():
        stored[name] = storage.store(df, f"{root}/{name}", schemas.RAW_TABLES[name])
    return pipeline.row_counts(spark, stored)


def full_refresh_build(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Build or refresh all eight tables at ``location``; report the rows of each."""
    location = location or storage.new_location(spark, "refresh")
    locations = pipeline.full_refresh(spark, pipeline.raw_inputs(spark, folder), location)
    return pipeline.row_counts(
        spark,
        {n: storage.read_table(spark, loc, schemas.PIPELINE_TABLES[n]) for n, loc in locations.items()},
    )


def pipeline_refresh_on_new_input(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Build the stored tables from one export, refresh them from the later one, return the customers mart."""
    location = location or storage.new_location(spark, "refresh")
    pipeline.full_refresh(spark, pipeline.raw_inputs(spark, folder), location)
    stored = pipeline.full_refresh(spark, pipeline.later_inputs(spark, folder), location)
    return storage.read_table(spark, stored["customers"], schemas.CUSTOMERS_MART)


def materialize_if_absent(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The customers mart stored at ``location``, built there first if there is none."""

    def build():
        c, o, p = _staged(spark, folder)
        return marts.customers_mart(c, o, p)

    location = location or storage.new_location(spark, "customers")
    return materialize.materialize_if_absent(spark, location, build, schemas.CUSTOMERS_MART)


def snapshot_build(
    spark: SparkSession, folder: str, root: str | None = None, run_date: dt.date | None = None
) -> DataFrame:
    """The customers mart of a run date (default: today, UTC), built under ``root`` unless it is there."""
    root = root or storage.new_location(spark, "snapshots")
    return pipeline.build_dated(spark, pipeline.raw_inputs(spark, folder), root, run_date, ("customers",)).labelled("customers")


def snapshot_dates_isolated(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    run_dates: tuple[dt.date, dt.date] = (dt.date(2021, 1, 4), dt.date(2021, 2, 1)),
) -> DataFrame:
    """The customers marts of two run dates, the first from the raw exports, the second from the later ones."""
    root = root or storage.new_location(spark, "snapshots")
    for run_date, inputs in zip(run_dates, (pipeline.raw_inputs(spark, folder), pipeline.later_inputs(spark, folder))):
        pipeline.build_dated(spark, inputs, root, run_date, ("customers",))
    first, second = (
        materialize.snapshot_read(spark, root, "customers", run_date, schemas.CUSTOMERS_MART) for run_date in run_dates
    )
    return first.unionByName(second)


def orders_mart_as_known(
    spark: SparkSession, folder: str, root: str | None = None, days: Sequence[dt.date] = as_known.KNOWN_DAYS
) -> DataFrame:
    """The orders mart as known at the end of each of some past days, stored under ``root`` once per day."""
    root = root or storage.new_location(spark, "as_known")

    def build(missing: list[dt.date]) -> DataFrame:
        tables = ("raw_orders", "raw_payments", "order_status_updates", "payment_files")
        return as_known.orders_marts_as_known(*_read(spark, folder, *tables), missing)

    stored = materialize.dated_copies(spark, root, "orders_as_known", days, build, schemas.ORDERS_MART)
    copies = [copy.select(F.lit(day).alias("as_of"), "*") for day, copy in zip(days, stored)]
    return functools.reduce(DataFrame.unionByName, copies)


def snapshot_read(
    spark: SparkSession, folder: str, root: str | None = None, run_date: dt.date | None = None
) -> DataFrame:
    """Store the customers snapshot of a run date, then read the table back as stored for it."""
    root = root or storage.new_location(spark, "snapshots")
    run = pipeline.build_dated(spark, pipeline.raw_inputs(spark, folder), root, run_date, ("customers",))
    return materialize.snapshot_read(spark, root, "customers", run.key, schemas.CUSTOMERS_MART)


def snapshot_coverage(
    spark: SparkSession, folder: str, root: str | None = None, run_date: dt.date | None = None
) -> DataFrame:
    """Store the customers snapshot of a run date; report presence and rows for it and the day before."""
    root = root or storage.new_location(spark, "snapshots")
    run = pipeline.build_dated(spark, pipeline.raw_inputs(spark, folder), root, run_date, ("customers",))
    day = dt.datetime.strptime(run.key, "%Y%m%d").date()
    return materialize.snapshot_coverage(spark, root, "customers", [day, day - dt.timedelta(days=1)])


def dual_mart_build(
    spark: SparkSession, folder: str, root: str | None = None, run_date: dt.date | None = None
) -> DataFrame:
    """Both marts of a run date under ``root``, each table built at most once; report the rows of each."""
    root = root or storage.new_location(spark, "snapshots")
    return pipeline.dated_row_counts(spark, pipeline.build_dated(spark, pipeline.raw_inputs(spark, folder), root, run_date))


def daily_run_entry(
    spark: SparkSession, folder: str, root: str | None = None, run_date: dt.date | None = None
) -> DataFrame:
    return daily_run(spark, folder, root or storage.new_location(spark, "daily"), run_date_key(run_date))


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    c, _, _ = _staged(spark, folder)
    location = storage.new_location(spark, "stg_customers_csv")
    csv_io.csv_sink(c, location)
    return csv_io.csv_read(spark, location, schemas.STG_CUSTOMERS)


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    _, o, _ = _staged(spark, folder)
    location = storage.new_location(spark, "stg_orders_csv")
    csv_io.csv_sink(o, location)
    return csv_io.csv_scan(spark, location)


# The exported customers mart with its row index, as SQL over the input tables.
CUSTOMERS_INDEXED_EXPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, first_name NULLS FIRST,
                                        last_name NULLS FIRST) - 1 AS BIGINT) AS row_index, m.*
FROM ({marts.CUSTOMERS_MART_SQL}) m
"""


def csv_indexed_export(spark: SparkSession, folder: str) -> DataFrame:
    c, o, p = _staged(spark, folder)
    location = storage.new_location(spark, "customers_indexed_csv")
    order = [F.col(k).asc_nulls_first() for k in ("customer_id", "first_name", "last_name")]
    csv_io.csv_indexed_export(marts.customers_mart(c, o, p), location, order)
    return csv_io.read_indexed_export(spark, location, schemas.CUSTOMERS_MART)


# Learned models ----------------------------------------------------------------


def customer_value_segments(spark: SparkSession, folder: str) -> DataFrame:
    from martwright.operators import segments

    c, o, p = _staged(spark, folder)
    return segments.customer_value_segments(marts.customers_mart(c, o, p))


def order_return_model(spark: SparkSession, folder: str) -> DataFrame:
    from martwright.operators import return_model

    _, o, p = _staged(spark, folder)
    return return_model.order_return_model(o, p)


def customer_reorder_model(spark: SparkSession, folder: str, month: dt.date = dt.date(2021, 1, 1)) -> DataFrame:
    """The chance that each customer orders in ``month``, learned from the months before."""
    from martwright.operators import retention

    c, o, p = _staged(spark, folder)
    (later,) = _read(spark, folder, "later_orders")
    return retention.customer_reorder_model(c, o, p, later, month)


def customer_name_matching(spark: SparkSession, folder: str) -> DataFrame:
    from martwright.operators import name_matching

    (c,) = _read(spark, folder, "raw_customers")
    return name_matching.customer_name_matches(c, lambda rows: _stored(rows, "customer_names"))
