"""Physical plans of the main jobs: pruned scans, partial aggregation, no Python in the hot path."""

from __future__ import annotations

from martwright import jobs
from martwright.operators import payment_files as pf
from martwright.sources.tables import read_input


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _no_python(plan: str) -> bool:
    return "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_customers_mart_reads_only_needed_columns_and_aggregates_partially(spark, data_root):
    plan = _plan(jobs.customers_mart_unstored(spark, f"{data_root}/sf0.001"))
    # Payments are read for two of their four columns.
    assert "ReadSchema: struct<order_id:bigint,amount:bigint>" in plan
    # Both aggregates (per order, per customer) combine partially before their shuffle.
    assert plan.count("partial_sum") >= 2
    assert _no_python(plan)


def test_payments_merge_combines_winners_before_the_shuffle(spark, data_root):
    folder = f"{data_root}/sf0.001"
    raw = read_input(spark, folder, "raw_payments")
    lines = read_input(spark, folder, "payment_files")
    plan = _plan(pf.payments_upsert(raw, pf.parse_payment_files(lines)))
    assert "partial_max" in plan and "partial_min" in plan
    assert _no_python(plan)


def test_late_updates_read_the_feed_once_without_a_shuffle(spark, data_root):
    plan = _plan(jobs.late_status_updates(spark, f"{data_root}/sf0.001"))
    assert plan.count("FileScan parquet") == 1 and "Exchange" not in plan
