"""Revenue and ranking reports over the marts and the payment totals.

Top-k reports use ``orderBy(...).limit(k)``, which Spark plans as a
per-partition top-k followed by a merge of k rows per partition, never a
global sort of the data. Quantiles and distinct counts use Spark's
approximate aggregates, whose partial states are small and bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.schemas import SUMMED_AMOUNT

QUANTILES = (0.5, 0.9, 0.99)


def monthly_order_revenue(orders_mart: DataFrame) -> DataFrame:
    """Per month of order date (null date: null month): order rows and amount paid."""
    return orders_mart.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("amount").cast(SUMMED_AMOUNT).alias("paid_amount"),
    )


def revenue_by_order_status(orders_mart: DataFrame) -> DataFrame:
    """Per stored status value: order rows, amount paid and unpaid rows."""
    return orders_mart.groupBy("status").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("amount").cast(SUMMED_AMOUNT).alias("paid_amount"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("unpaid_orders"),
    )


def top_customers_by_value(customer_totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customer ids with the largest total paid, ties by id."""
    ranked = (
        customer_totals.where(F.col("customer_id").isNotNull() & F.col("total_amount").isNotNull())
        .orderBy(F.col("total_amount").desc(), F.col("customer_id").asc())
        .limit(k)
    )
    return ranked.select(
        F.row_number().over(_rank_window("total_amount", "customer_id")).cast("int").alias("rank"),
        "customer_id",
        "total_amount",
    )


def _rank_window(value: str, key: str):
    from pyspark.sql import Window

    # Applied to at most k rows, after the limit.
    return Window.orderBy(F.col(value).desc(), F.col(key).asc())


def busiest_orders(raw_payments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` order ids with the most payment rows, and their share of all payment rows."""
    counts = (
        raw_payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("payment_count"))
    )
    top = counts.orderBy(F.col("payment_count").desc(), F.col("order_id").asc()).limit(k)
    total = raw_payments.select(F.count(F.lit(1))).scalar()
    return top.select(
        F.row_number().over(_rank_window("payment_count", "order_id")).cast("int").alias("rank"),
        "order_id",
        "payment_count",
        (F.col("payment_count") / total.cast("double")).alias("share"),
    )


def customer_value_quantiles(customer_totals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of total paid per customer.

    ``percentile_approx`` keeps a bounded sketch per partition; with the default
    accuracy the rank error is at most 1/10,000 of the population.
    """
    population = customer_totals.where(
        F.col("customer_id").isNotNull() & F.col("total_amount").isNotNull()
    )
    stats = population.agg(
        F.percentile_approx("total_amount", list(QUANTILES), accuracy).alias("values"),
        F.count(F.lit(1)).alias("customers"),
    )
    return stats.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("quantile"), F.col("values").alias("value"))).alias("z"),
        "customers",
    ).select(
        F.col("z.quantile").cast("double").alias("quantile"),
        F.col("z.value").cast(SUMMED_AMOUNT).alias("value"),
        "customers",
    )


def distinct_paying_customers_approx(stg_orders: DataFrame, stg_payments: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate number of distinct customer ids with at least one order that has a payment row.

    Paid order ids are reduced to distinct values first (a hot order collapses
    map-side), then used in a semi join; HyperLogLog++ counts the customers.
    """
    paid = stg_payments.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    paying = stg_orders.join(paid, "order_id", "left_semi")
    return paying.agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("estimate"))


MONTHLY_ORDER_REVENUE_SQL = """
WITH p AS (SELECT order_id, sum(amount) AS cents FROM raw_payments GROUP BY order_id)
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS order_month, count(*) AS order_count,
       CAST(CAST(sum(p.cents) AS DECIMAL(27,0)) * 0.01 AS DECIMAL(29,2)) AS paid_amount
FROM raw_orders o LEFT JOIN p ON o.id = p.order_id
GROUP BY 1
"""

REVENUE_BY_ORDER_STATUS_SQL = """
WITH p AS (SELECT order_id, sum(amount) AS cents FROM raw_payments GROUP BY order_id)
SELECT o.status, count(*) AS order_count,
       CAST(CAST(sum(p.cents) AS DECIMAL(27,0)) * 0.01 AS DECIMAL(29,2)) AS paid_amount,
       count(*) FILTER (WHERE p.cents IS NULL) AS unpaid_orders
FROM raw_orders o LEFT JOIN p ON o.id = p.order_id
GROUP BY o.status
"""

TOP_CUSTOMERS_BY_VALUE_SQL = """
WITH t AS (
  SELECT o.user_id AS customer_id, sum(p.amount) AS cents
  FROM raw_payments p JOIN raw_orders o ON p.order_id = o.id
  GROUP BY o.user_id)
SELECT CAST(row_number() OVER (ORDER BY cents DESC, customer_id) AS INTEGER) AS rank, customer_id,
       CAST(CAST(cents AS DECIMAL(27,0)) * 0.01 AS DECIMAL(29,2)) AS total_amount
FROM t WHERE customer_id IS NOT NULL AND cents IS NOT NULL
ORDER BY cents DESC, customer_id LIMIT 10
"""

BUSIEST_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, order_id) AS INTEGER) AS rank, order_id,
       count(*) AS payment_count,
       count(*) / (SELECT count(*) FROM raw_payments)::DOUBLE AS share
FROM raw_payments WHERE order_id IS NOT NULL
GROUP BY order_id ORDER BY payment_count DESC, order_id LIMIT 10
"""
