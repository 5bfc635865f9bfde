"""Staging models: the raw exports with renamed keys and amounts in currency units.

Each is a projection, so it adds no shuffle: Catalyst folds it into whatever
reads it and pushes column pruning down to the file scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.money import cents_to_units


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """``id`` becomes ``customer_id``; names are copied unchanged."""
    return raw_customers.select(F.col("id").alias("customer_id"), "first_name", "last_name")


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """``id`` becomes ``order_id`` and ``user_id`` becomes ``customer_id``."""
    return raw_orders.select(
        F.col("id").alias("order_id"),
        F.col("user_id").alias("customer_id"),
        "order_date",
        "status",
    )


def stg_payments(raw_payments: DataFrame, truncate: bool = False) -> DataFrame:
    """``id`` becomes ``payment_id``; cents become units as ``decimal(19,2)``.

    ``truncate=True`` applies the legacy rule: the integer quotient by 100,
    rounded toward zero, per payment.
    """
    return raw_payments.select(
        F.col("id").alias("payment_id"),
        "order_id",
        "payment_method",
        cents_to_units("amount", truncate=truncate).alias("amount"),
    )


def cents_side_by_side(raw_payments: DataFrame) -> DataFrame:
    """Each payment's cents with the exact and the truncated unit amount."""
    return raw_payments.select(
        F.col("id").alias("payment_id"),
        F.col("amount").alias("amount_cents"),
        cents_to_units("amount").alias("amount_exact"),
        cents_to_units("amount", truncate=True).alias("amount_truncated"),
    )


STG_CUSTOMERS_SQL = "SELECT id AS customer_id, first_name, last_name FROM raw_customers"
STG_ORDERS_SQL = (
    "SELECT id AS order_id, user_id AS customer_id, order_date, status FROM raw_orders"
)
STG_PAYMENTS_SQL = """
SELECT id AS payment_id, order_id, payment_method,
       CAST(CAST(amount AS DECIMAL(20,0)) * 0.01 AS DECIMAL(19,2)) AS amount
FROM raw_payments
"""
CENTS_SIDE_BY_SIDE_SQL = """
SELECT id AS payment_id, amount AS amount_cents,
       CAST(CAST(amount AS DECIMAL(20,0)) * 0.01 AS DECIMAL(19,2)) AS amount_exact,
       CAST(CAST(CASE WHEN amount < 0 THEN -((-amount) // 100) ELSE amount // 100 END
                 AS DECIMAL(20,0)) AS DECIMAL(19,2)) AS amount_truncated
FROM raw_payments
"""
