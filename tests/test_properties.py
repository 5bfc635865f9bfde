"""Properties of the marts over generated exports with unique keys, and agreement of the build policies."""

from __future__ import annotations

import datetime as dt
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martwright.operators import marts, staging
from martwright.plans import materialize, pipeline
from martwright.schemas import RAW_CUSTOMERS, RAW_ORDERS, RAW_PAYMENTS
from tests.conftest import rows_of

METHODS = st.sampled_from(["credit_card", "coupon", "bank_transfer", "gift_card", "store_credit", None])


@st.composite
def exports(draw):
    n_customers = draw(st.integers(0, 6))
    customers = [(i, f"F{i}", None if i % 3 == 0 else f"L{i}.") for i in range(1, n_customers + 1)]
    orders = [
        (
            100 + j,
            draw(st.one_of(st.none(), st.integers(1, n_customers + 2))),
            draw(st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2020, 12, 31)))),
            "completed",
        )
        for j in range(draw(st.integers(0, 8)))
    ]
    order_ids = [o[0] for o in orders] + [999]
    payments = [
        (
            1000 + k,
            draw(st.one_of(st.none(), st.sampled_from(order_ids))),
            draw(METHODS),
            draw(st.one_of(st.none(), st.integers(-5000, 5000))),
        )
        for k in range(draw(st.integers(0, 10)))
    ]
    return customers, orders, payments


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=exports())
def test_lifetime_value_is_the_sum_of_the_customers_order_amounts(spark, data):
    customers, orders, payments = data
    c = staging.stg_customers(spark.createDataFrame(customers, RAW_CUSTOMERS))
    o = staging.stg_orders(spark.createDataFrame(orders, RAW_ORDERS))
    p = staging.stg_payments(spark.createDataFrame(payments, RAW_PAYMENTS))
    cust = {r.customer_id: r for r in marts.customers_mart(c, o, p).collect()}
    order_rows = marts.orders_mart(o, p).collect()
    assert len(cust) == len(customers) and len(order_rows) == len(orders)
    for cid, row in cust.items():
        amounts = [r.amount for r in order_rows if r.customer_id == cid and r.amount is not None]
        assert row.customer_lifetime_value == (sum(amounts) if amounts else None)
        own = [r for r in order_rows if r.customer_id == cid]
        assert row.number_of_orders == (len(own) or None)


def test_build_policies_give_the_same_marts(spark, folder):
    root = f"{spark.sparkContext.getCheckpointDir()}/policies-{uuid.uuid4().hex}"
    raw = pipeline.raw_inputs(spark, folder)
    unstored = pipeline.build_unstored(raw)
    refreshed = pipeline.full_refresh(spark, raw, f"{root}/refresh")
    run = pipeline.build_dated(spark, raw, f"{root}/dated", dt.date(2024, 2, 1))
    c, o, p = (staging.stg_customers(raw["raw_customers"]), staging.stg_orders(raw["raw_orders"]),
               staging.stg_payments(raw["raw_payments"]))
    absent = materialize.materialize_if_absent(spark, f"{root}/memo", lambda: marts.customers_mart(c, o, p))
    for name in ("customers", "orders"):
        expected = rows_of(unstored[name].collect())
        assert rows_of(spark.read.parquet(refreshed[name]).collect()) == expected
        assert rows_of(spark.read.parquet(run.location(name)).collect()) == expected
    assert rows_of(absent.collect()) == rows_of(unstored["customers"].collect())
