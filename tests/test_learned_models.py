"""Name matching, value segments and the return model over small made-up inputs.

Every customer, order and payment below is made up for the test, built so that
the right answer is known: names spelled several ways, customers in clearly
separated groups, and returns that follow the payment mix.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from martwright.functions.names import name_key_of
from martwright.operators import marts, name_matching, return_model, segments, staging
from martwright.schemas import RAW_CUSTOMERS, RAW_ORDERS, RAW_PAYMENTS


def test_name_keys_ignore_case_blanks_marks_and_script():
    assert name_key_of(" JÓSE ") == name_key_of("jose") == "jose"
    assert name_key_of("Ana-Lú") == name_key_of("ana lu")
    assert name_key_of("Дарко") == name_key_of("Darko") == "darko"
    assert name_key_of("Łukasz") == "lukasz" and name_key_of("Ærin") == "aerin"
    assert name_key_of("N/A") is None and name_key_of("  ") is None and name_key_of(None) is None
    long_name = "-".join(["Dalelis"] * 400)
    assert name_key_of(long_name) == "dalelis" * 400  # the whole value, never a prefix


CUSTOMERS = [
    (1, "José", "Ñandú"),
    (2, "JOSE", " nandu "),
    (3, "Jose", "N."),  # the only full N-name of Jose: joins 1 and 2
    (4, "Darko", "Ivanov"),
    (5, "Дарко", "Иванов"),
    (6, "Mia", "K."),  # two full K-names for Mia: too weak
    (7, "Mia", "Kern"),
    (8, "Mia", "Kolb"),
    (9, "Li", None),
    (10, "Li", None),
    (4, "Darko", "Ivanov"),  # a repeated row
]


def test_name_matching_groups_rows_of_one_person(spark):
    raw = spark.createDataFrame(CUSTOMERS, RAW_CUSTOMERS)
    got = {r.customer_id: (r.person_id, r.customer_ids) for r in name_matching.customer_name_matches(raw).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 5: (4, 2)}


def _segment_inputs(spark):
    rng = random.Random(5)
    customers, orders, payments = [], [], []
    oid = pid = 0
    as_of = dt.date(2024, 6, 30)
    # Three made-up groups: rare small old buyers, regular mid buyers, frequent big recent buyers.
    groups = [(1, 400, 1000), (6, 60, 10000), (30, 5, 200000)]
    for g, (n_orders, days_ago, cents) in enumerate(groups):
        for i in range(20):
            cid = g * 100 + i
            customers.append((cid, f"C{cid}", "X."))
            for k in range(n_orders + rng.randint(0, n_orders // 3)):
                oid += 1
                day = as_of - dt.timedelta(days=days_ago + rng.randint(0, 20) + k)
                orders.append((oid, cid, day, "completed"))
                pid += 1
                payments.append((pid, oid, "credit_card", cents + rng.randint(0, cents // 10)))
    customers.append((999, "No", "Orders"))
    return (
        spark.createDataFrame(customers, RAW_CUSTOMERS),
        spark.createDataFrame(orders, RAW_ORDERS),
        spark.createDataFrame(payments, RAW_PAYMENTS),
    )


def test_segments_separate_the_groups_and_number_them_by_value(spark):
    c, o, p = _segment_inputs(spark)
    mart = marts.customers_mart(staging.stg_customers(c), staging.stg_orders(o), staging.stg_payments(p))
    got = {r.customer_id: r.segment for r in segments.customer_value_segments(mart, k=3).collect()}
    assert got[999] is None
    for g in range(3):
        assert {got[g * 100 + i] for i in range(20)} == {g}


def _return_inputs(spark):
    rng = random.Random(11)
    orders, payments = [], []
    pid = 0
    for oid in range(1, 3001):
        cid = rng.randint(1, 300)
        coupon = rng.random() < 0.3
        # Made-up rule: orders paid mostly by coupon are usually returned.
        returned = rng.random() < (0.8 if coupon else 0.05)
        orders.append((oid, cid, dt.date(2024, 1, 1), "returned" if returned else "completed"))
        pid += 1
        payments.append((pid, oid, "coupon" if coupon else "credit_card", rng.randint(500, 5000)))
        if rng.random() < 0.3:
            pid += 1
            payments.append((pid, oid, "gift_card", rng.randint(100, 500)))
    return spark.createDataFrame(orders, RAW_ORDERS), spark.createDataFrame(payments, RAW_PAYMENTS)


def test_return_model_scores_every_order_and_predicts_held_out_orders(spark):
    o, p = _return_inputs(spark)
    scored = return_model.order_return_model(staging.stg_orders(o), staging.stg_payments(p)).cache()
    assert scored.count() == 3000 and scored.select("order_id").distinct().count() == 3000
    held_out = scored.where(~F.col("in_training")).count()
    assert 400 < held_out < 800
    assert return_model.evaluate(scored) > 0.85
    accuracy = scored.where(~F.col("in_training")).where(F.col("returned") == F.col("predicted_returned")).count()
    assert accuracy / held_out > 0.8


def test_order_history_counts_only_earlier_days(spark):
    d = dt.date(2024, 1, 1)
    orders = [
        (1, 7, d, "returned"),
        (2, 7, d, "completed"),
        (3, 7, d + dt.timedelta(days=1), "completed"),
        (4, 7, d + dt.timedelta(days=5), " RETURNED"),
        (5, None, d, "completed"),
        (6, 8, None, "completed"),
    ]
    payments = [(i, i, "coupon", 100 * i) for i in range(1, 7)]
    examples = return_model.order_examples(
        staging.stg_orders(spark.createDataFrame(orders, RAW_ORDERS)),
        staging.stg_payments(spark.createDataFrame(payments, RAW_PAYMENTS)),
    )
    got = {r.order_id: (r.returned, r.prior_orders, r.prior_return_rate) for r in examples.collect()}
    assert got == {
        1: (1, 0.0, 0.0),
        2: (0, 0.0, 0.0),  # same day as order 1: not earlier
        3: (0, 2.0, 0.5),
        4: (1, 3.0, 1 / 3),
        5: (0, 0.0, 0.0),
        6: (0, 0.0, 0.0),
    }


def test_segments_that_have_not_settled_are_an_error(spark):
    rows = [(i, "a", "b", dt.date(2020, 1, 1 + i % 28), dt.date(2020, 1 + i % 12, 1), 1 + i % 9, i * 1.5) for i in range(300)]
    customers = spark.createDataFrame(
        rows,
        "customer_id long, first_name string, last_name string, first_order date, most_recent_order date, "
        "number_of_orders long, customer_lifetime_value double",
    )
    with pytest.raises(RuntimeError, match="settled"):
        segments.customer_value_segments(customers, max_iter=1)


def test_common_names_alone_are_no_evidence(spark):
    common = [(i, ["Ana", "Ben", "Eva"][i % 3], ["Kern", "Kolb", "Moos", "Noll"][i % 4]) for i in range(240)]
    raw = spark.createDataFrame([*common, (900, "Zoë", "Quist"), (901, "ZOE", "quist ")], RAW_CUSTOMERS)
    assert {r.customer_id for r in name_matching.customer_name_matches(raw).collect()} == {900, 901}
