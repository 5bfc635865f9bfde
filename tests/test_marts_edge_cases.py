"""Both marts over small hand-made exports with the awkward cases spelled out.

The customers, orders and payments are made up for the test: odd cents, a
refund, an unlisted method, a zero payment, an unpaid order, an order of an
unknown customer, a payment of no order, a null date and a null amount.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from martwright.operators import marts, staging
from martwright.schemas import RAW_CUSTOMERS, RAW_ORDERS, RAW_PAYMENTS

CUSTOMERS = [(1, "Ada", "L."), (2, "Ben", "K."), (3, "Cy", "M."), (4, "NA", 'Ng, "Jr."')]
ORDERS = [
    (10, 1, dt.date(2020, 1, 5), "completed"),
    (11, 1, dt.date(2020, 2, 1), "returned"),
    (12, 2, dt.date(2020, 1, 20), "shipped"),
    (13, 4, dt.date(2020, 3, 1), "placed"),
    (14, 99, dt.date(2020, 3, 2), "placed"),
    (15, 2, None, "placed"),
]
PAYMENTS = [
    (1, 10, "credit_card", 1999),
    (2, 10, "credit_card", 501),
    (3, 10, "coupon", 100),
    (4, 11, "gift_card", 0),
    (5, 12, "store_credit", 700),
    (6, 12, "bank_transfer", -250),
    (7, 14, "coupon", 300),
    (8, 77, "credit_card", 900),
    (9, 15, "coupon", None),
]


def _staged(spark, customers=CUSTOMERS, orders=ORDERS, payments=PAYMENTS, truncate=False):
    return (
        staging.stg_customers(spark.createDataFrame(customers, RAW_CUSTOMERS)),
        staging.stg_orders(spark.createDataFrame(orders, RAW_ORDERS)),
        staging.stg_payments(spark.createDataFrame(payments, RAW_PAYMENTS), truncate=truncate),
    )


def _by_key(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_customers_mart(spark):
    c, o, p = _staged(spark)
    got = _by_key(marts.customers_mart(c, o, p))
    assert got == {
        1: ("Ada", "L.", dt.date(2020, 1, 5), dt.date(2020, 2, 1), 2, D("26.00")),
        2: ("Ben", "K.", dt.date(2020, 1, 20), dt.date(2020, 1, 20), 2, D("4.50")),
        3: ("Cy", "M.", None, None, None, None),
        4: ("NA", 'Ng, "Jr."', dt.date(2020, 3, 1), dt.date(2020, 3, 1), 1, None),
    }


def test_customers_mart_with_truncating_amounts(spark):
    c, o, p = _staged(spark, truncate=True)
    got = {k: v[-1] for k, v in _by_key(marts.customers_mart(c, o, p)).items()}
    assert got == {1: D("25.00"), 2: D("5.00"), 3: None, 4: None}


def test_orders_mart(spark):
    _, o, p = _staged(spark)
    got = _by_key(marts.orders_mart(o, p))
    z = D("0.00")
    assert got == {
        10: (1, dt.date(2020, 1, 5), "completed", D("25.00"), D("1.00"), z, z, D("26.00")),
        11: (1, dt.date(2020, 2, 1), "returned", z, z, z, z, z),
        12: (2, dt.date(2020, 1, 20), "shipped", z, z, D("-2.50"), z, D("4.50")),
        13: (4, dt.date(2020, 3, 1), "placed", None, None, None, None, None),
        14: (99, dt.date(2020, 3, 2), "placed", z, D("3.00"), z, z, D("3.00")),
        15: (2, None, "placed", z, None, z, z, None),
    }


def test_payment_without_order_forms_the_null_customer_group(spark):
    _, o, p = _staged(spark)
    got = _by_key(marts.customer_payment_total(p, o))
    assert got[None] == (D("9.00"),)


def test_a_repeated_order_row_counts_its_payments_again(spark):
    c, o, p = _staged(spark, orders=ORDERS + [ORDERS[0]])
    customers = _by_key(marts.customers_mart(c, o, p))
    assert customers[1][-2:] == (3, D("52.00"))
    assert marts.orders_mart(o, p).count() == 7


@pytest.mark.parametrize("mart", ["customers", "orders"])
def test_header_only_inputs_give_empty_marts_with_their_schemas(spark, mart):
    c, o, p = _staged(spark, customers=[], orders=[], payments=[])
    df = marts.customers_mart(c, o, p) if mart == "customers" else marts.orders_mart(o, p)
    assert df.count() == 0
    full_c, full_o, full_p = _staged(spark)
    expected = marts.customers_mart(full_c, full_o, full_p) if mart == "customers" else marts.orders_mart(full_o, full_p)
    assert df.schema == expected.schema


def test_results_do_not_depend_on_partitioning(spark):
    c, o, p = _staged(spark)
    once = sorted(marts.customers_mart(c, o, p).collect())
    spread = sorted(marts.customers_mart(c.repartition(3), o.repartition(5), p.repartition(7)).collect())
    assert once == spread
