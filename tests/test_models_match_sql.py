"""Each model against SQL that states its result, over the smallest tables and the odd rows.

The odd tables hold nulls, repeated rows and repeated keys in every input.
"""

from __future__ import annotations

import pytest

from martwright import jobs
from martwright.functions import snapshot
from martwright.plans import pipeline
from martwright.operators import (
    as_known,
    as_of,
    changes,
    double_payments,
    marts,
    payment_files,
    quality,
    revenue,
    staging,
    status_feed,
    storage_expiry,
)
from martwright.streaming import status_stream
from tests.conftest import assert_same_as_sql

CASES = {
    "customers_mart": (jobs.customers_mart, marts.CUSTOMERS_MART_SQL),
    "customers_mart_unstored": (jobs.customers_mart_unstored, marts.CUSTOMERS_MART_SQL),
    "materialize_if_absent": (jobs.materialize_if_absent, marts.CUSTOMERS_MART_SQL),
    "orders_mart": (jobs.orders_mart, marts.ORDERS_MART_SQL),
    "join_orders_payments": (jobs.join_orders_payments, marts.ORDERS_MART_SQL),
    "stg_customers": (jobs.stg_customers, staging.STG_CUSTOMERS_SQL),
    "csv_sink": (jobs.csv_sink, staging.STG_CUSTOMERS_SQL),
    "stg_orders": (jobs.stg_orders, staging.STG_ORDERS_SQL),
    "csv_scan": (jobs.csv_scan, staging.STG_ORDERS_SQL),
    "stg_payments": (jobs.stg_payments, staging.STG_PAYMENTS_SQL),
    "cents_to_units": (jobs.cents_to_units, staging.CENTS_SIDE_BY_SIDE_SQL),
    "customer_order_history": (jobs.customer_order_history, marts.CUSTOMER_ORDER_HISTORY_SQL),
    "sql_over_frames": (jobs.sql_over_frames, marts.CUSTOMER_ORDER_HISTORY_SQL),
    "customer_payment_total": (jobs.customer_payment_total, marts.CUSTOMER_PAYMENT_TOTAL_SQL),
    "payment_method_pivot": (jobs.payment_method_pivot, marts.PAYMENT_METHOD_PIVOT_SQL),
    "join_payments_orders": (jobs.join_payments_orders, marts.JOIN_PAYMENTS_ORDERS_SQL),
    "generated_columns": (jobs.generated_columns, marts.GENERATED_COLUMNS_SQL),
    "order_payment_total": (jobs.order_payment_total, marts.ORDER_PAYMENT_TOTAL_SQL),
    "join_customers_history": (jobs.join_customers_history, marts.JOIN_CUSTOMERS_HISTORY_SQL),
    "join_customers_value": (jobs.join_customers_value, marts.JOIN_CUSTOMERS_VALUE_SQL),
    "customers_mart_truncating": (jobs.customers_mart_truncating, marts.CUSTOMERS_MART_TRUNCATING_SQL),
    "orders_mart_truncating": (jobs.orders_mart_truncating, marts.ORDERS_MART_TRUNCATING_SQL),
    "customer_value_reconciliation": (
        jobs.customer_value_reconciliation,
        marts.CUSTOMER_VALUE_RECONCILIATION_SQL,
    ),
    "customers_without_orders": (jobs.customers_without_orders, marts.CUSTOMERS_WITHOUT_ORDERS_SQL),
    "payments_without_order": (jobs.payments_without_order, marts.PAYMENTS_WITHOUT_ORDER_SQL),
    "orders_unknown_customer": (jobs.orders_unknown_customer, marts.ORDERS_UNKNOWN_CUSTOMER_SQL),
    "payment_id_conflicts": (jobs.payment_id_conflicts, payment_files.PAYMENT_ID_CONFLICTS_SQL),
    "payment_files_parse": (jobs.payment_files_parse, payment_files.PAYMENT_FILES_PARSE_SQL),
    "payment_files_quarantine": (jobs.payment_files_quarantine, payment_files.PAYMENT_FILES_QUARANTINE_SQL),
    "payment_file_summary": (jobs.payment_file_summary, payment_files.PAYMENT_FILE_SUMMARY_SQL),
    "payments_upsert": (jobs.payments_upsert, payment_files.PAYMENTS_UPSERT_SQL),
    "payment_restatements": (jobs.payment_restatements, payment_files.PAYMENT_RESTATEMENTS_SQL),
    "customers_mart_after_upsert": (
        jobs.customers_mart_after_upsert,
        payment_files.CUSTOMERS_MART_AFTER_UPSERT_SQL,
    ),
    "orders_mart_after_upsert": (jobs.orders_mart_after_upsert, payment_files.ORDERS_MART_AFTER_UPSERT_SQL),
    "raw_quality_report": (jobs.raw_quality_report, quality.RAW_QUALITY_REPORT_SQL),
    "duplicate_rows_report": (jobs.duplicate_rows_report, quality.DUPLICATE_ROWS_REPORT_SQL),
    "customer_id_conflicts": (jobs.customer_id_conflicts, quality.CUSTOMER_ID_CONFLICTS_SQL),
    "payment_method_variants": (jobs.payment_method_variants, quality.PAYMENT_METHOD_VARIANTS_SQL),
    "status_values_report": (jobs.status_values_report, quality.STATUS_VALUES_REPORT_SQL),
    "monthly_order_revenue": (jobs.monthly_order_revenue, revenue.MONTHLY_ORDER_REVENUE_SQL),
    "revenue_by_order_status": (jobs.revenue_by_order_status, revenue.REVENUE_BY_ORDER_STATUS_SQL),
    "top_customers_by_value": (jobs.top_customers_by_value, revenue.TOP_CUSTOMERS_BY_VALUE_SQL),
    "busiest_orders": (jobs.busiest_orders, revenue.BUSIEST_ORDERS_SQL),
    "order_status_latest": (jobs.order_status_latest, status_feed.ORDER_STATUS_LATEST_SQL),
    "order_status_timeline": (jobs.order_status_timeline, status_feed.ORDER_STATUS_TIMELINE_SQL),
    "late_status_updates": (jobs.late_status_updates, status_feed.LATE_STATUS_UPDATES_SQL),
    "status_updates_unknown_order": (
        jobs.status_updates_unknown_order,
        status_feed.STATUS_UPDATES_UNKNOWN_ORDER_SQL,
    ),
    "orders_current_status": (jobs.orders_current_status, status_feed.ORDERS_CURRENT_STATUS_SQL),
    "order_status_history": (jobs.order_status_history, status_feed.ORDER_STATUS_HISTORY_SQL),
    "order_status_ties": (jobs.order_status_ties, status_feed.ORDER_STATUS_TIES_SQL),
    "raw_ingest": (jobs.raw_ingest, pipeline.RAW_ROW_COUNTS_SQL),
    "full_refresh_build": (jobs.full_refresh_build, pipeline.PIPELINE_ROW_COUNTS_SQL),
    "orders_mart_current_status": (jobs.orders_mart_current_status, status_feed.ORDERS_MART_CURRENT_STATUS_SQL),
    "order_status_at_payment": (jobs.order_status_at_payment, as_of.ORDER_STATUS_AT_PAYMENT_SQL),
    "orders_mart_as_known": (jobs.orders_mart_as_known, as_known.ORDERS_MART_AS_KNOWN_SQL),
    "time_to_completion": (jobs.time_to_completion, as_of.TIME_TO_COMPLETION_SQL),
    "stored_table_expiry": (jobs.stored_table_expiry, storage_expiry.STORED_TABLE_EXPIRY_SQL),
    "double_payment_candidates": (jobs.double_payment_candidates, double_payments.DOUBLE_PAYMENT_CANDIDATES_SQL),
    "refund_allocation": (jobs.refund_allocation, double_payments.REFUND_ALLOCATION_SQL),
    "orders_mart_changes": (jobs.orders_mart_changes, changes.ORDERS_MART_CHANGES_SQL),
    "snapshot_key": (jobs.snapshot_key, snapshot.SNAPSHOT_KEYS_SQL),
    "csv_indexed_export": (jobs.csv_indexed_export, jobs.CUSTOMERS_INDEXED_EXPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_model_matches_sql(spark, folder, name):
    job, sql = CASES[name]
    assert_same_as_sql(job(spark, folder), folder, sql)


def test_daily_status_changes_batch_matches_sql(spark, folder):
    from martwright.sources.tables import read_input

    feed = read_input(spark, folder, "order_status_updates")
    assert_same_as_sql(status_feed.daily_status_changes(feed), folder, status_stream.DAILY_STATUS_CHANGES_SQL)
