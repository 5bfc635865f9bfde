"""Reports on orders and payments against hand-made rows and plain Python. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from martwright import jobs, schemas
from martwright.operators import as_known, as_of, change_points, double_payments, payment_files, status_paths, storage_expiry
from martwright.sources import storage

DAY = dt.date(2024, 3, 1)


def _t(day, hour=0):
    return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)


def test_status_counts_from_its_change_and_not_its_arrival(spark):
    feed = spark.createDataFrame(
        [(1, "placed", _t(1), _t(1)), (1, "shipped", _t(3, 23), _t(20)), (1, "returned", _t(4), _t(4)), (2, None, _t(1), _t(1))],
        schemas.ORDER_STATUS_UPDATES,
    )
    lines = [(f"landing/202403{day:02}/a.csv", day, 7, order, "coupon", 5) for day in (1, 2, 3, 4) for order in (1, 2, None)]
    lines.append(("landing/undated/a.csv", 9, 7, 1, "coupon", 5))
    parsed = spark.createDataFrame(
        lines, "file_name string, line_no long, payment_id long, order_id long, payment_method string, amount long"
    )
    found = as_of.order_status_at_payment(parsed, feed).collect()
    assert len(found) == len(lines)
    assert {r.line_no: r.status for r in found if r.order_id == 1} == {1: "placed", 2: "placed", 3: "shipped", 4: "returned", 9: None}
    assert all(r.status is None and r.status_since is None for r in found if r.order_id != 1)


def test_past_day_knows_only_what_was_received_by_its_end(spark):
    orders = spark.createDataFrame([(1, 5, DAY, "placed"), (1, 5, DAY, "placed"), (2, None, None, None)], schemas.RAW_ORDERS)
    payments = spark.createDataFrame([(7, 1, "coupon", 100)], schemas.RAW_PAYMENTS)
    feed = spark.createDataFrame(
        [(1, "shipped", _t(2), _t(2, 23)), (1, "returned", _t(2, 5), _t(3))], schemas.ORDER_STATUS_UPDATES
    )
    lines = [("20240302", "7,1,coupon,300"), ("20240303", "7,2,coupon,900"), ("undated", "8,1,coupon,5000")]
    files = spark.createDataFrame([(f"landing/{day}/a.csv", 2, line) for day, line in lines], schemas.PAYMENT_FILES)
    known = lambda day: sorted(
        (r.order_id, r.status, r.amount and int(r.amount))
        for r in as_known.orders_mart_as_known(orders, payments, feed, files, dt.date(2024, 3, day)).collect()
    )
    assert known(1) == [(1, "placed", 1), (1, "placed", 1), (2, None, None)]
    assert known(2) == [(1, "shipped", 3), (1, "shipped", 3), (2, None, None)]
    assert known(3) == [(1, "returned", None), (1, "returned", None), (2, None, 9)]


def test_past_days_are_built_together_and_only_once(spark, tmp_path, monkeypatch):
    big = 2**62
    tables = {
        "raw_orders": spark.createDataFrame([(1, 5, DAY, "placed"), (2, 5, DAY, "placed")], schemas.RAW_ORDERS),
        "raw_payments": spark.createDataFrame(
            [(7, 1, "coupon", big), (8, 1, "coupon", big), (9, 1, None, big), (10, 2, "coupon", -5)], schemas.RAW_PAYMENTS
        ),
        "order_status_updates": spark.createDataFrame([], schemas.ORDER_STATUS_UPDATES),
        "payment_files": spark.createDataFrame([("landing/20240302/a.csv", 2, "7,2,coupon,30")], schemas.PAYMENT_FILES),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/in/{name}.parquet")
    parse, parsed = payment_files.parse_payment_files, []
    monkeypatch.setattr(payment_files, "parse_payment_files", lambda lines: parsed.append(1) or parse(lines))
    days = [dt.date(2024, 3, d) for d in (1, 2, 3)]

    def known(days):
        rows = jobs.orders_mart_as_known(spark, f"{tmp_path}/in", f"{tmp_path}/kept", days).collect()
        return {(r.as_of.day, r.order_id): (int(r.coupon_amount * 100), int(r.amount * 100)) for r in rows}

    before = {(1, 1): (2 * big, 3 * big), (1, 2): (-5, -5)}
    after = {(d, o): v for d in (2, 3) for o, v in {1: (big, 2 * big), 2: (25, 25)}.items()}
    assert known(days[:1]) == before and len(parsed) == 1
    assert known(days) == before | after and len(parsed) == 2
    assert known(days) == before | after and len(parsed) == 2


def test_past_day_without_orders_has_an_empty_copy(spark, tmp_path):
    for name in ("raw_orders", "raw_payments", "order_status_updates", "payment_files"):
        spark.createDataFrame([], schemas.READABLE_TABLES[name]).write.parquet(f"{tmp_path}/in/{name}.parquet")
    assert jobs.orders_mart_as_known(spark, f"{tmp_path}/in", f"{tmp_path}/kept", [DAY]).count() == 0


def test_past_days_in_any_order_keep_the_latest_change(spark):
    orders = spark.createDataFrame([(i, 5, DAY, "placed") for i in (1, 2, 3)], schemas.RAW_ORDERS)
    feed = spark.createDataFrame(
        [
            (1, "shipped", _t(2), _t(2)), (1, "paid", _t(1), _t(3)), (1, None, _t(5), _t(3)),
            (2, "shipped", _t(1), _t(3)), (None, "shipped", _t(1), _t(1)), (3, "returned", _t(4), _t(5)),
        ],
        schemas.ORDER_STATUS_UPDATES,
    )
    payments = spark.createDataFrame([(7, 1, "coupon", 100), (8, 2, None, None)], schemas.RAW_PAYMENTS)
    files = spark.createDataFrame([("landing/20240302/a.csv", 2, "9,1,coupon,50")], schemas.PAYMENT_FILES)
    days = [dt.date(2024, 3, d) for d in (3, 1, 2)]
    mart = as_known.orders_marts_as_known(orders, payments, feed, files, days)
    found = {(r.as_of.day, r.order_id): (r.status, r.amount and int(r.amount * 100)) for r in mart.collect()}
    assert found == {
        (1, 1): ("placed", 100), (2, 1): ("shipped", 150), (3, 1): ("shipped", 150),
        (1, 2): ("placed", None), (2, 2): ("placed", None), (3, 2): ("shipped", None),
        (1, 3): ("placed", None), (2, 3): ("placed", None), (3, 3): ("placed", None),
    }

    def joins(plan):
        below = [plan.children().apply(i) for i in range(plan.children().size())]
        return [plan] * (plan.nodeName() == "Join") + [j for p in below for j in joins(p)]

    # Decimals would be half of what a task holds while it sorts for the joins.
    joined = joins(mart._jdf.queryExecution().optimizedPlan())
    assert len(joined) == 2 and not any("decimal" in j.schema().simpleString() for j in joined)


def test_more_tables_than_a_task_writes_side_by_side(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "OPEN_TABLES", 2)
    limit = "spark.sql.maxConcurrentOutputFileWriters"
    before, during, write = spark.conf.get(limit), [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *a: during.append(spark.conf.get(limit)) or write(*a))
    rows = spark.range(0, 1000, 1, 2).select("id", (F.col("id") % 5).alias("part"))
    storage.write_tables(rows, "part", {k: f"{tmp_path}/{k}" for k in (0, 1, 2, 3, 7)})
    stored = {k: sorted(r.id for r in storage.read_table(spark, f"{tmp_path}/{k}").collect()) for k in (0, 1, 2, 3, 7)}
    assert stored == {k: [i for i in range(1000) if i % 5 == k] for k in (0, 1, 2, 3, 7)}
    assert during[0] == "2" and spark.conf.get(limit) == before


def test_refunds_give_back_the_oldest_payments_first(spark, monkeypatch):
    rows = [(1, 1, 500), (2, 1, -700), (3, 1, 300), (4, 1, -200), (5, 2, -100), (6, None, -100), (7, 1, None), (8, 3, 900)]
    raw = spark.createDataFrame([(i, order, "coupon", cents) for i, order, cents in rows * 2], schemas.RAW_PAYMENTS)
    expected = {(2, 1): 5, (2, 3): 2, (4, 3): 1, (4, None): 1, (5, None): 1}
    for ids, cents in ((1 << 20, 100_000_000), (2, 100)):  # also with ranges so small that each has a row or two
        monkeypatch.setattr(double_payments, "RANGE_IDS", ids)
        monkeypatch.setattr(double_payments, "RANGE_CENTS", cents)
        found = double_payments.refund_allocation(raw).collect()
        assert {(r.refund_id, r.payment_id): int(r.amount) for r in found} == expected and len(found) == len(expected)


def test_payment_entered_three_times_gives_two_rows(spark):
    rows = [(99, 1, "gift_card"), (101, 1, "Gift Card"), (150, 1, " gift-card"), (251, 1, "gift_card"), (102, 2, "gift_card")]
    raw = spark.createDataFrame([(i, order, method, 700) for i, order, method in rows * 2], schemas.RAW_PAYMENTS)
    found = double_payments.double_payment_candidates(raw).collect()
    assert sorted((r.payment_id, r.earlier_payment_id) for r in found) == [(101, 99), (150, 101)]


def test_only_replaced_copies_and_folded_batches_expire(spark, monkeypatch):
    monkeypatch.setattr(storage_expiry, "RANGE_COMMITS", 2)
    commits = [
        (1, "a", "copy", None), (2, "a", "batch", None), (3, "a", "batch", None), (4, "a", "copy", 2),
        (5, "a", "copy", 3), (6, "a", "batch", None), (7, "b", "copy", None),
    ]
    table = spark.createDataFrame(
        [(*c, _t(c[0])) for c in commits], "commit_id long, location string, kind string, folded_through long, committed_at timestamp"
    )
    files = spark.createDataFrame(
        [(f"{i}/{k}", i, 10) for i in (1, 2, 3, 4, 5, 6, 7, 99) for k in (0, 1, 1)], "path string, commit_id long, size_bytes long"
    )
    found = storage_expiry.stored_table_expiry(table, files, _t(11), days=7).collect()
    day = lambda moment: moment.day
    assert sorted((r.commit_id, day(r.unused_since), r.file_count, r.total_bytes) for r in found) == [
        (1, 4, 2, 20), (2, 4, 2, 20), (3, 5, 2, 20),
    ]


def test_open_orders_count_until_the_end_of_the_feed(spark):
    orders = spark.createDataFrame([(i, 1, DAY, "placed") for i in (1, 2, 3, 4)], schemas.RAW_ORDERS)
    feed = spark.createDataFrame(
        [(1, "completed", _t(2), _t(2)), (2, "completed", _t(5), _t(5)), (3, "placed", _t(1), _t(4)), (4, "placed", _t(1), _t(5))],
        schemas.ORDER_STATUS_UPDATES,
    )
    found = {r.days: r for r in as_of.time_to_completion(orders, feed).collect()}
    assert len(found) == as_of.FOLLOWED_DAYS + 1 and found[0].completed_share == 0
    # The last row of the feed came on the 5th: three orders are at risk after four days, and one completes.
    assert (found[1].at_risk, found[1].completed_share) == (4, 0.25)
    assert (found[4].at_risk, found[4].completed) == (3, 1) and found[60].completed_share == pytest.approx(1 - 0.75 * 2 / 3)


def _cheapest(values):
    """The best division by trying all of them."""
    import pandas as pd

    ranks, n = pd.Series(values).rank().to_numpy(), len(values)
    cost = {}
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
        parts = np.split(ranks, cuts)
        cost[cuts] = sum(((p - p.mean()) ** 2).sum() for p in parts) / (ranks.var() or 1) + 3 * np.log(n) * len(cuts)
    least = min(cost.values())
    return [0, *min((c for c, v in cost.items() if v <= least + 1e-7), key=lambda c: (len(c), c))]


def test_change_points_are_the_cheapest_division(monkeypatch):
    rng = np.random.default_rng(4)
    for n in (1, 2, 9, 11):
        for _ in range(6):
            values = rng.integers(0, 4, n) + 50 * (np.arange(n) > n // 2)
            assert change_points.best_periods(values) == _cheapest(values)
    level = np.concatenate([rng.integers(100, 200, 200), rng.integers(300, 400, 150), rng.integers(100, 200, 150)])
    assert change_points.best_periods(level) == [0, 200, 350]
    assert change_points.best_periods(rng.integers(0, 100, 400)) == [0]


def test_paying_customers_are_within_their_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    orders, payments = (spark.read.parquet(f"{folder}/{t}.parquet").toPandas() for t in ("raw_orders", "raw_payments"))
    orders = orders[orders.id.isin(payments.order_id.dropna()) & orders.user_id.notna() & orders.order_date.notna()]
    months = {}
    for customer, day in zip(orders.user_id, orders.order_date):
        months.setdefault(day.replace(day=1), set()).add(customer)
    found = jobs.paying_customers_by_period(spark, folder).collect()
    count = (max(months).year - min(months).year) * 12 + max(months).month - min(months).month + 1
    assert len(found) == count * (count + 1) // 2
    for r in found:
        within = set().union(*(c for m, c in months.items() if r.from_month <= m <= r.to_month))
        before = set().union(*(c for m, c in months.items() if m < r.from_month))
        assert abs(r.paying_customers - len(within)) <= 0.03 * len(within)
        assert abs(r.returning_customers - len(within & before)) <= 0.03 * len(within | before)


def _follows(path, pattern):
    rest = iter(path)
    return all(status in rest for status in pattern)


def test_status_patterns_equal_counting_by_hand(spark):
    paths = ["psc", "psc", "psc", "pcs", "psps", "c", "scp", "psccr"]
    history = [(i, status, _t(k + 1)) for i, path in enumerate(paths) for k, status in enumerate(path)]
    table = spark.createDataFrame(history, "order_id long, status string, valid_from timestamp")
    keep = lambda df: storage.store(df, storage.new_location(spark, "paths"))
    report, against = status_paths.status_path_patterns(table, keep, share=0.25)
    expected, orders = {}, Counter()
    for n in range(2, 6):
        for pattern in itertools.product("pscr", repeat=n):
            followers = sum(_follows(p, pattern) for p in paths)
            if followers >= 0.25 * len(paths):
                holders = [i for i, p in enumerate(paths) if not Counter(pattern) - Counter(p) and not _follows(p, pattern)]
                expected[" > ".join(pattern)] = (n, followers, followers / len(paths), len(holders))
                orders.update((i, " > ".join(pattern)) for i in holders)
    assert {r.pattern: tuple(r)[1:] for r in report.collect()} == expected
    assert Counter((r.order_id, r.pattern) for r in against.collect()) == orders
    nothing, _ = status_paths.status_path_patterns(table.where("false"), keep)
    assert nothing.count() == 0 and nothing.columns == report.columns


def test_payments_of_one_order_are_placed_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(double_payments, "RANGE_IDS", 10)
    money = spark.range(1000).selectExpr("1L as order_id", "id", "cast(5 as decimal(28,0)) as cents")
    refunded = spark.createDataFrame([(1, 4000)], "order_id long, refunded long")
    names = ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")
    before = [spark.conf.get(n) for n in names]
    try:
        for name, value in zip(names, ("false", "-1")):
            spark.conf.set(name, value)
        placed = double_payments._positions(money, refunded).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
    assert sorted((r.id, int(r.at)) for r in placed) == [(i, 5 * i) for i in range(800)]
    assert len({r.task for r in placed}) > 1
