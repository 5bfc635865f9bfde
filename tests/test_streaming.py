"""The streaming jobs over small hand-made arrivals: late and out-of-order rows, stops and restarts.

All rows here are made up for the test. Each test lands files in arrival
folders, runs the stream, stops, lands more and runs again from the same
checkpoint, and compares the final table with the batch job over all rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from martwright import schemas
from martwright.operators import payment_files as pf
from martwright.operators import status_feed
from martwright.schemas import ORDER_STATUS_UPDATES, PAYMENT_FILES, RAW_PAYMENTS
from martwright.streaming import changelog, mart_stream, order_watch, payment_stream, status_stream
from tests.conftest import rows_of


@pytest.fixture()
def root(spark):
    return f"{spark.sparkContext.getCheckpointDir()}/streaming-{uuid.uuid4().hex}"


def _t(day, hour=0):
    return dt.datetime(2024, 3, day, hour)


# Arrivals of the status feed, in load order; some changes arrive days late.
FEED_ARRIVALS = [
    [
        (1, "placed", _t(1), _t(1, 1)),
        (1, " Shipped ", _t(2), _t(2, 1)),
        (2, "placed", _t(2), _t(2, 2)),
        (3, None, _t(2), _t(2, 3)),
    ],
    [
        (1, "completed", _t(5), _t(5, 1)),
        (2, "RETURNED", _t(9), _t(9, 1)),
        (1, "shipped", _t(2), _t(9, 2)),  # a repeat, seven days late
    ],
    [
        (1, "placed", _t(3), _t(20)),  # late and older than the current status: never wins
        (2, "return_pending", _t(10), _t(25)),  # late and newer: wins
        (4, "placed", _t(1), _t(30)),  # 29 days late
    ],
]


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)


def test_latest_status_stream_equals_batch_after_restarts(spark, root):
    source, store = f"{root}/source", f"{root}/store"
    for k, rows in enumerate(FEED_ARRIVALS):
        _land(spark, rows, ORDER_STATUS_UPDATES, f"{source}/arrival={k}")
        got = status_stream.run_latest_status(spark, source, store)
    everything = spark.createDataFrame([r for a in FEED_ARRIVALS for r in a], ORDER_STATUS_UPDATES)
    assert rows_of(got.collect()) == rows_of(status_feed.order_status_latest(everything).collect())
    current = {r.order_id: (r.status, r.update_count) for r in got.collect()}
    assert current == {1: ("completed", 5), 2: ("return_pending", 3), 3: (None, 1), 4: ("placed", 1)}


@pytest.mark.parametrize("compact_after", [1, 2])
def test_latest_status_stream_is_the_same_with_its_log_folded(spark, root, compact_after):
    source, store = f"{root}/source", f"{root}/store"
    for k, rows in enumerate(FEED_ARRIVALS):
        _land(spark, rows, ORDER_STATUS_UPDATES, f"{source}/arrival={k}")
        got = status_stream.run_latest_status(spark, source, store, compact_after=compact_after)
    everything = spark.createDataFrame([r for a in FEED_ARRIVALS for r in a], ORDER_STATUS_UPDATES)
    assert rows_of(got.collect()) == rows_of(status_feed.order_status_latest(everything).collect())
    assert changelog.compactions(spark, f"{store}/table")  # at least one fold happened


def test_latest_status_stream_counts_each_row_once_when_rerun(spark, root):
    source, store = f"{root}/source", f"{root}/store"
    _land(spark, FEED_ARRIVALS[0], ORDER_STATUS_UPDATES, f"{source}/arrival=0")
    status_stream.run_latest_status(spark, source, store)
    again = status_stream.run_latest_status(spark, source, store)  # nothing new arrived
    assert {r.order_id: r.update_count for r in again.collect()} == {1: 2, 2: 1, 3: 1}


def test_daily_changes_stream_counts_late_rows_in_their_day(spark, root):
    source, store = f"{root}/source", f"{root}/store"
    for k, rows in enumerate(FEED_ARRIVALS):
        _land(spark, rows, ORDER_STATUS_UPDATES, f"{source}/arrival={k}")
        got = status_stream.run_daily_changes(spark, source, store)
    everything = spark.createDataFrame([r for a in FEED_ARRIVALS for r in a], ORDER_STATUS_UPDATES)
    assert rows_of(got.collect()) == rows_of(status_feed.daily_status_changes(everything).collect())
    counts = {(str(r.change_date), r.status): r.changes for r in got.collect()}
    assert counts[("2024-03-02", "shipped")] == 1  # the late repeat counts once
    assert counts[("2024-03-01", "placed")] == 2  # order 4 arrived 29 days late


# Payment file lines, arriving in an order unrelated to (file_name, line_no).
F1, F2 = "p/20240301/a.csv", "p/20240302/b.csv"
LINE_ARRIVALS = [
    [(F2, 1, "id,order_id,payment_method,amount"), (F2, 2, "1,20,coupon,900"), (F1, 3, "bad,line")],
    [(F1, 2, "1,10,credit_card,1000"), (F1, 4, "2,10,coupon,50"), (F1, 5, "3,11,gift_card,")],
    [(F2, 3, "2,11,coupon,70"), (F1, 6, "4,,coupon,5"), (F2, 4, "5,12,coupon,x")],
]
RAW = [(1, 10, "credit_card", 1000), (6, 10, "coupon", 20), (7, 13, "coupon", 1), (7, 13, "coupon", 2)]


def _all_lines(spark):
    return spark.createDataFrame([r for a in LINE_ARRIVALS for r in a], PAYMENT_FILES)


def test_parse_stream_writes_each_line_once(spark, root):
    source, store = f"{root}/source", f"{root}/store"
    for k, rows in enumerate(LINE_ARRIVALS):
        _land(spark, rows, PAYMENT_FILES, f"{source}/arrival={k}")
        parsed, quarantined = payment_stream.run_parse(spark, source, store)
    parsed, quarantined = payment_stream.run_parse(spark, source, store)  # a rerun adds nothing
    assert rows_of(parsed.collect()) == rows_of(pf.parse_payment_files(_all_lines(spark)).collect())
    assert rows_of(quarantined.collect()) == rows_of(pf.quarantine_payment_files(_all_lines(spark)).collect())


@pytest.mark.parametrize("compact_after", [1, 8])
def test_merge_stream_keeps_newest_line_and_order_totals(spark, root, compact_after):
    source, store = f"{root}/source", f"{root}/store"
    raw = spark.createDataFrame(RAW, RAW_PAYMENTS)
    for k, rows in enumerate(LINE_ARRIVALS):
        _land(spark, rows, PAYMENT_FILES, f"{source}/arrival={k}")
        merge = payment_stream.PaymentMerge(spark, store, raw, order_totals=True, compact_after=compact_after)
        merge.run(source)
    batch = pf.payments_upsert(raw, pf.parse_payment_files(_all_lines(spark)))
    assert rows_of(merge.payments().collect()) == rows_of(batch.collect())
    # Payment 1's older line arrived after the newer one and did not override it.
    assert {r.payment_id: r.order_id for r in merge.payments().collect()}[1] == 20
    totals = {r.order_id: (r.total_amount, r.payment_count) for r in merge.order_totals_table().collect()}
    expected = {
        r.order_id: (r.total_amount, r.payment_count)
        for r in batch.groupBy("order_id")
        .agg(
            (F.sum(F.col("amount").cast("decimal(20,0)")) / 100).cast("decimal(29,2)").alias("total_amount"),
            F.count(F.lit(1)).alias("payment_count"),
        )
        .collect()
    }
    assert totals == expected
    assert 10 in totals and totals[10][1] == 1  # order 10 lost payments 1 and 2 but keeps 6
    assert totals[11][0] is not None and totals[None][0] is not None
    assert rows_of(merge.quarantine().collect()) == rows_of(pf.quarantine_payment_files(_all_lines(spark)).collect())


def test_merge_stream_without_malformed_lines_has_an_empty_quarantine(spark, root):
    source, store = f"{root}/source", f"{root}/store"
    raw = spark.createDataFrame(RAW, RAW_PAYMENTS)
    _land(spark, [(F1, 1, "1,10,coupon,5")], PAYMENT_FILES, f"{source}/arrival=0")
    merge = payment_stream.PaymentMerge(spark, store, raw)
    merge.run(source)
    assert merge.quarantine().count() == 0
    assert {r.payment_id: r.amount for r in merge.payments().collect()}[1] == 5


def test_merge_stream_in_bounded_batches_equals_one_batch(spark, root):
    source, store = f"{root}/source", f"{root}/store"
    raw = spark.createDataFrame(RAW, RAW_PAYMENTS)
    for k, rows in enumerate(LINE_ARRIVALS):
        _land(spark, rows, PAYMENT_FILES, f"{source}/arrival={k}")
    merge = payment_stream.PaymentMerge(spark, store, raw, order_totals=True, compact_after=2)
    merge.run(source, max_files_per_trigger=1)  # one arrival file per micro-batch
    # The batches have been folded by now and lie where folding puts them.
    assert len(changelog.committed_batches(spark, f"{merge.lines_location}/_folded")) == len(LINE_ARRIVALS)
    batch = pf.payments_upsert(raw, pf.parse_payment_files(_all_lines(spark)))
    assert rows_of(merge.payments().collect()) == rows_of(batch.collect())


def test_daily_counts_keep_very_late_changes(spark, root):
    source, store = f"{root}/source", f"{root}/store"
    arrivals = [
        [(1, "placed", _t(1), _t(1)), (2, "shipped", _t(30), _t(30))],
        [(3, "placed", dt.datetime(2024, 1, 5), _t(31)), (1, "PLACED", _t(1), _t(31))],  # 86 days late; a repeat
    ]
    for k, rows in enumerate(arrivals):
        _land(spark, rows, ORDER_STATUS_UPDATES, f"{source}/arrival={k}")
        got = status_stream.run_daily_changes(spark, source, store)
    assert {tuple(r) for r in got.collect()} == {
        (dt.date(2024, 3, 1), "placed", 1),
        (dt.date(2024, 3, 30), "shipped", 1),
        (dt.date(2024, 1, 5), "placed", 1),
    }


def test_a_folded_log_stays_short(spark, root):
    log, key = f"{root}/log", ["order_id"]
    schema = status_stream.LATEST_SCHEMA
    for i in range(6):
        changelog.write_batch(spark.createDataFrame([(i % 2, str(i), None, i)], schema), log, i)
        changelog.compact(spark, log, schema, lambda rows: changelog.latest(rows, key), 2)
        assert len(changelog.committed_batches(spark, log)) + len(changelog.compactions(spark, log)) <= 2
    assert {(r.order_id, r.status) for r in changelog.read_table(spark, log, schema, key).collect()} == {(0, "4"), (1, "5")}


def test_customers_mart_stream(spark, root):
    customers = spark.createDataFrame([(1, "A", "B"), (1, "A", "B"), (2, "C", None), (3, None, None)], schemas.RAW_CUSTOMERS)
    payments = spark.createDataFrame([(1, 10, "coupon", 150), (2, 11, "coupon", None)], RAW_PAYMENTS)
    day = dt.date(2021, 1, 5)
    orders = [
        [(10, 1, day, "placed", _t(1), _t(1)), (11, 2, None, "placed", _t(1), _t(1))],
        # Order 10 moves to another customer; of two rows received at once the greater customer counts.
        [(10, 3, day, "placed", _t(1), _t(3)), (10, 2, day, "placed", _t(1), _t(3)), (12, 1, day, None, _t(1), _t(2))],
    ]
    name = "landing/payments/20210104/export-0000001.csv"
    lines = [
        [(name, 1, "id,order_id,payment_method,amount"), (name, 2, "3,12,coupon,7"), (name, 5, "1,10,coupon,99")],
        [(name, 3, "1,10,coupon,1"), (name, 4, "4,12,coupon,1.5")],  # an older line for payment 1; a malformed one
    ]
    for k in range(2):
        _land(spark, orders[k], schemas.LATER_ORDERS, f"{root}/orders/arrival={k}")
        _land(spark, lines[k], PAYMENT_FILES, f"{root}/lines/arrival={k}")
        mart = mart_stream.run_customers_mart(spark, f"{root}/orders", f"{root}/lines", f"{root}/store", customers, payments)
    assert sorted(
        (r.customer_id, r.first_order, r.number_of_orders, r.customer_lifetime_value and float(r.customer_lifetime_value))
        for r in mart.collect()
    ) == [(1, day, 1, 0.07), (1, day, 1, 0.07), (2, None, 1, None), (3, day, 1, 0.99)]
    assert spark.read.parquet(f"{root}/store/payments/quarantine").count() == 1


def test_stalled_orders_are_reported_and_taken_back(spark, root):
    source, store = f"{root}/source", f"{root}/store"
    arrivals = [
        [(1, "placed", _t(1), _t(1)), (2, "placed", _t(1), _t(1)), (3, "completed", _t(1), _t(1))],
        [(9, None, _t(20), _t(20))],  # nothing new of the others, but time has passed
        [(1, "Shipped", _t(2), _t(28)), (2, "placed", _t(5), _t(28))],  # order 1 had moved on to another open stage
        [(1, "completed", _t(3), _t(29))],
    ]
    found = []
    for k, rows in enumerate(arrivals):
        _land(spark, rows, ORDER_STATUS_UPDATES, f"{source}/arrival={k}")
        stalled = order_watch.run_stalled_orders(spark, source, store)
        found.append({(r.order_id, r.status, r.since.day, r.days_in_stage) for r in stalled.collect()})
    assert found == [
        set(),
        {(1, "placed", 1, 19), (2, "placed", 1, 19)},
        {(1, "shipped", 2, 26), (2, "placed", 1, 27)},
        {(2, "placed", 1, 28)},
    ]


def test_unpaid_orders_are_taken_back_when_paid(spark, root):
    orders, lines, store = (f"{root}/{name}" for name in ("orders", "lines", "store"))
    row = lambda i, customer, day, loaded: (i, customer, None, "placed", _t(day), _t(loaded))
    arrivals = [
        ([row(1, 10, 1, 1), row(2, 20, 1, 1), row(3, 30, 1, 1)], [("f/20240301/a.csv", 1, "7,4,coupon,5")]),
        ([row(1, 11, 2, 9), row(4, 40, 1, 9), row(5, 50, 20, 20)], [("f/20240302/a.csv", 1, "8,2,coupon,0")]),
    ]
    exported = spark.createDataFrame([(1, 3, "coupon", 5), (2, None, "coupon", 5)], RAW_PAYMENTS)
    found = []
    for k, (received, paid) in enumerate(arrivals):
        _land(spark, received, schemas.LATER_ORDERS, f"{orders}/arrival={k}")
        _land(spark, paid, PAYMENT_FILES, f"{lines}/arrival={k}")
        unpaid = order_watch.run_unpaid_orders(spark, orders, lines, store, exported, _t(30))
        found.append({(r.order_id, r.customer_id, r.placed_at.day, r.due_at.day) for r in unpaid.collect()})
    assert found == [{(1, 10, 1, 15), (2, 20, 1, 15)}, {(1, 11, 1, 15)}]


def test_a_batch_moves_few_payments_that_it_does_not_name(spark):
    payments = spark.range(20_000).selectExpr("id", "id order_id", "'coupon' payment_method", "id amount")
    payments = payments.unionByName(payments.where("id < 50"))
    ids = spark.range(40, 60).select(F.col("id").alias("payment_id"))
    named = sorted([*range(40, 60), *range(40, 50)])
    assert sorted(r.id for r in payment_stream._rows_of(payments, ids).collect()) == named
    likely = [r.id for r in payment_stream._likely_rows(payments, ids).collect()]
    assert set(named) <= set(likely) and len(likely) < 100


def test_a_batch_is_computed_once_and_reads_the_stored_payments_once(spark, root, monkeypatch):
    computed, plans = spark.sparkContext.accumulator(0), []
    newest, write = payment_stream.newest_line_updates, changelog.write_batch

    def counted(parts):
        for part in parts:
            computed.add(part.num_rows)
            yield part

    def noted(rows, *where):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        write(rows, *where)

    monkeypatch.setattr(payment_stream, "newest_line_updates", lambda p: newest(p).mapInArrow(counted, payment_stream.LINE_SCHEMA))
    monkeypatch.setattr(changelog, "write_batch", noted)
    lines = [(F1, 1, "1,20,coupon,5"), (F1, 2, "6,,,"), (F1, 3, "7,13,coupon,3"), (F1, 4, "8,10,coupon,7")]
    _land(spark, lines, PAYMENT_FILES, f"{root}/source/arrival=0")
    merge = payment_stream.PaymentMerge(spark, f"{root}/store", spark.createDataFrame(RAW, RAW_PAYMENTS), order_totals=True)
    merge.run(f"{root}/source")
    assert computed.value == len(lines)
    assert plans[-1].count("Relation [id#") == 1  # the stored payments
    totals = {r.order_id: (r.total_amount and int(r.total_amount * 100), r.payment_count) for r in merge.order_totals_table().collect()}
    assert totals == {10: (7, 1), 13: (3, 1), 20: (5, 1), None: (None, 1)}
