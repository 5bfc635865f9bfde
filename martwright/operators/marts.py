"""Aggregates, joins and the two marts.

Plan shape, chosen for skewed keys at scale (one customer places about 5% of
orders, one order receives about 10% of payments):

* payments are reduced to one row per order id first, with every per-method sum
  and the total in one ``groupBy``; its partial aggregation combines a hot order's
  payments inside each map task, so no reducer receives more than one partial
  row per map task for that order;
* order rows are joined to that one-row-per-order result, so the join never
  fans out and has no hot key (order ids are nearly unique on the order side);
* history and lifetime value per customer come from one further ``groupBy`` over
  the joined order rows, again with partial aggregation for the hot customer;
* only then is the customer export joined, one row per customer on the right.

No side is broadcast by hint: every input grows with the data. Adaptive
execution may still pick a broadcast at run time from measured sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.schemas import DEFAULT_PAYMENT_METHODS, SUMMED_AMOUNT


def _sum_amount(values: Column) -> Column:
    return F.sum(values).cast(SUMMED_AMOUNT)


def check_methods(methods: Sequence[str]) -> tuple[str, ...]:
    """Validate a list of payment methods: non-empty names, none repeated.

    Names that differ in case alone count as repeated, as their columns could not be told apart.
    """
    methods = tuple(methods)
    if not methods:
        raise ValueError("the list of payment methods is empty")
    seen = set()
    for m in methods:
        if not isinstance(m, str) or not m:
            raise ValueError(f"not a payment method name: {m!r}")
        if m.lower() in seen:
            raise ValueError(f"payment method listed twice: {m!r}")
        seen.add(m.lower())
    return methods


def method_amount(method: str) -> Column:
    """The amount when the payment's method equals ``method`` exactly, else 0 (also for null)."""
    return F.when(F.col("payment_method") == F.lit(method), F.col("amount")).otherwise(F.lit(0))


def customer_order_history(stg_orders: DataFrame) -> DataFrame:
    """First and latest order date and number of order rows, per customer id (null is a group)."""
    return stg_orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("most_recent_order"),
        F.count("order_id").alias("number_of_orders"),
    )


def join_payments_orders(stg_payments: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Each payment with its order's customer; no matching order gives a null customer."""
    orders = stg_orders.select("order_id", "customer_id")
    return stg_payments.join(orders, "order_id", "left").select(
        "payment_id", "order_id", "payment_method", "amount", "customer_id"
    )


def customer_payment_total(stg_payments: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Total paid per customer id; payments with no known order form the null-customer group.

    Payments are summed per order before the join, so a hot order is combined
    map-side and the join sees one row per order id.
    """
    per_order = order_payment_total(stg_payments).select("order_id", "total_amount", "payment_count")
    orders = stg_orders.select("order_id", "customer_id")
    matched = per_order.join(orders, "order_id", "left")
    return matched.groupBy("customer_id").agg(_sum_amount("total_amount").alias("total_amount"))


def order_payment_total(stg_payments: DataFrame, methods: Sequence[str] = ()) -> DataFrame:
    """Total paid and number of payment rows per order id (null is a group), whatever the method.

    Ahead of them comes one ``<method>_amount`` for each of ``methods``.
    """
    return stg_payments.groupBy("order_id").agg(
        *[_sum_amount(method_amount(m)).alias(f"{m}_amount") for m in methods],
        _sum_amount("amount").alias("total_amount"),
        F.count(F.lit(1)).alias("payment_count"),
    )


def payment_method_pivot(
    stg_payments: DataFrame, methods: Sequence[str] = DEFAULT_PAYMENT_METHODS
) -> DataFrame:
    """Per order id: one ``<method>_amount`` per listed method, in list order, and ``total_amount``.

    A conditional sum per method rather than ``pivot()``: an unused method on a paid
    order must be 0, and a method whose only amounts are null must stay null.
    """
    return order_payment_total(stg_payments, check_methods(methods)).drop("payment_count")


def join_customers_history(stg_customers: DataFrame, history: DataFrame) -> DataFrame:
    """Each customer with its order history; no orders gives null in all three measures."""
    return stg_customers.join(history, "customer_id", "left").select(
        "customer_id", "first_name", "last_name", "first_order", "most_recent_order", "number_of_orders"
    )


def join_customers_value(stg_customers: DataFrame, totals: DataFrame) -> DataFrame:
    """Each customer with the total paid for its orders, null when nothing was paid."""
    return stg_customers.join(totals, "customer_id", "left").select(
        "customer_id",
        "first_name",
        "last_name",
        F.col("total_amount").alias("customer_lifetime_value"),
    )


def join_orders_payments(stg_orders: DataFrame, pivot: DataFrame, methods: Sequence[str]) -> DataFrame:
    """Each order with its per-method and total sums; an unpaid order gets nulls."""
    return stg_orders.join(pivot, "order_id", "left").select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        *[f"{m}_amount" for m in methods],
        F.col("total_amount").alias("amount"),
    )


def customers_mart(
    stg_customers: DataFrame, stg_orders: DataFrame, stg_payments: DataFrame, orders: DataFrame | None = None
) -> DataFrame:
    """One row per customer row: first and latest order, order count and lifetime value.

    Order history and value come from a single aggregate over the order rows, each
    carrying its order's payment total: summing per-order totals over order rows
    equals summing over (order row, payment) pairs, so repeated order rows count
    their payments again, as the join semantics require.

    ``orders`` is the orders mart of the same orders and payments, if it is stored already. It has
    these order rows with their totals, so neither orders nor payments are read again.
    """
    if orders is not None:
        order_rows = orders.select("order_id", "customer_id", "order_date", F.col("amount").alias("total_amount"))
    else:
        per_order = order_payment_total(stg_payments).select("order_id", "total_amount")
        order_rows = stg_orders.select("order_id", "customer_id", "order_date").join(
            per_order, "order_id", "left"
        )
    per_customer = order_rows.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("most_recent_order"),
        F.count("order_id").alias("number_of_orders"),
        _sum_amount("total_amount").alias("customer_lifetime_value"),
    )
    return stg_customers.join(per_customer, "customer_id", "left").select(
        "customer_id",
        "first_name",
        "last_name",
        "first_order",
        "most_recent_order",
        "number_of_orders",
        "customer_lifetime_value",
    )


def orders_mart(
    stg_orders: DataFrame,
    stg_payments: DataFrame,
    methods: Sequence[str] = DEFAULT_PAYMENT_METHODS,
) -> DataFrame:
    """One row per order row with the amount paid by each listed method and in total."""
    methods = check_methods(methods)
    return join_orders_payments(stg_orders, payment_method_pivot(stg_payments, methods), methods)


def customers_without_orders(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Customer rows whose id is the customer id of no order row."""
    # Distinct first: a customer with very many orders then sends one row of each task.
    return stg_customers.join(stg_orders.select("customer_id").distinct(), "customer_id", "left_anti")


def payments_without_order(stg_payments: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Payment rows whose order id is null or names no order row."""
    return stg_payments.join(stg_orders.select("order_id"), "order_id", "left_anti").select(
        "payment_id", "order_id", "payment_method", "amount"
    )


def orders_unknown_customer(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Order rows whose customer id is null or names no exported customer."""
    return stg_orders.join(stg_customers.select("customer_id"), "customer_id", "left_anti").select(
        "order_id", "customer_id", "order_date", "status"
    )


def customer_value_reconciliation(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer id: lifetime value in the customers mart against the sum of its orders' amounts."""
    mart = customers.groupBy("customer_id").agg(
        F.max("customer_lifetime_value").alias("mart_value")
    )
    summed = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(_sum_amount("amount").alias("orders_value"))
    )
    return mart.join(summed, "customer_id", "left").select(
        "customer_id",
        "mart_value",
        "orders_value",
        F.col("mart_value").eqNullSafe(F.col("orders_value")).alias("matches"),
    )


def units_sql(expr: str) -> str:
    return f"CAST(CAST({expr} AS DECIMAL(27,0)) * 0.01 AS DECIMAL(29,2))"


def _method_sql(methods: Sequence[str]) -> str:
    return ",\n".join(
        f"{units_sql(f'sum(CASE WHEN payment_method = {chr(39)}{m}{chr(39)} THEN amount ELSE 0 END)')}"
        f" AS {m}_amount"
        for m in methods
    )


CUSTOMER_ORDER_HISTORY_SQL = """
SELECT user_id AS customer_id, min(order_date) AS first_order,
       max(order_date) AS most_recent_order, count(id) AS number_of_orders
FROM raw_orders GROUP BY user_id
"""

CUSTOMER_PAYMENT_TOTAL_SQL = f"""
SELECT o.user_id AS customer_id, {units_sql('sum(p.amount)')} AS total_amount
FROM raw_payments p LEFT JOIN raw_orders o ON p.order_id = o.id
GROUP BY o.user_id
"""

ORDER_PAYMENT_TOTAL_SQL = f"""
SELECT order_id, {units_sql('sum(amount)')} AS total_amount, count(*) AS payment_count
FROM raw_payments GROUP BY order_id
"""

PAYMENT_METHOD_PIVOT_SQL = f"""
SELECT order_id, {_method_sql(DEFAULT_PAYMENT_METHODS)},
       {units_sql('sum(amount)')} AS total_amount
FROM raw_payments GROUP BY order_id
"""

JOIN_PAYMENTS_ORDERS_SQL = """
SELECT p.id AS payment_id, p.order_id, p.payment_method,
       CAST(CAST(p.amount AS DECIMAL(20,0)) * 0.01 AS DECIMAL(19,2)) AS amount,
       o.user_id AS customer_id
FROM raw_payments p LEFT JOIN raw_orders o ON p.order_id = o.id
"""

JOIN_CUSTOMERS_HISTORY_SQL = f"""
WITH h AS ({CUSTOMER_ORDER_HISTORY_SQL})
SELECT c.id AS customer_id, c.first_name, c.last_name,
       h.first_order, h.most_recent_order, h.number_of_orders
FROM raw_customers c LEFT JOIN h ON c.id = h.customer_id
"""

JOIN_CUSTOMERS_VALUE_SQL = f"""
WITH t AS ({CUSTOMER_PAYMENT_TOTAL_SQL})
SELECT c.id AS customer_id, c.first_name, c.last_name, t.total_amount AS customer_lifetime_value
FROM raw_customers c LEFT JOIN t ON c.id = t.customer_id
"""


def orders_mart_sql(
    methods: Sequence[str] = DEFAULT_PAYMENT_METHODS,
    truncate: bool = False,
    orders: str = "raw_orders",
    payments: str = "raw_payments",
) -> str:
    """DuckDB text of the orders mart; ``orders`` and ``payments`` have the exports' columns."""
    cents = "(CASE WHEN amount < 0 THEN -((-amount) // 100) ELSE amount // 100 END) * 100" if truncate else "amount"
    return f"""
WITH p AS (SELECT order_id, payment_method, {cents} AS amount FROM {payments}),
split AS (
  SELECT order_id, {_method_sql(methods)}, {units_sql('sum(amount)')} AS total_amount
  FROM p GROUP BY order_id)
SELECT o.id AS order_id, o.user_id AS customer_id, o.order_date, o.status,
       {', '.join(f's.{m}_amount' for m in methods)}, s.total_amount AS amount
FROM {orders} o LEFT JOIN split s ON o.id = s.order_id
"""


def customers_mart_sql(truncate: bool = False, payments: str = "raw_payments") -> str:
    """DuckDB text of the customers mart; ``payments`` has the payments export's columns."""
    cents = "(CASE WHEN amount < 0 THEN -((-amount) // 100) ELSE amount // 100 END) * 100" if truncate else "amount"
    return f"""
WITH p AS (SELECT order_id, {cents} AS amount FROM {payments}),
history AS (
  SELECT user_id AS customer_id, min(order_date) AS first_order,
         max(order_date) AS most_recent_order, count(id) AS number_of_orders
  FROM raw_orders GROUP BY user_id),
value AS (
  SELECT o.user_id AS customer_id, sum(p.amount) AS cents
  FROM p LEFT JOIN raw_orders o ON p.order_id = o.id GROUP BY o.user_id)
SELECT c.id AS customer_id, c.first_name, c.last_name, h.first_order, h.most_recent_order,
       h.number_of_orders, {units_sql('v.cents')} AS customer_lifetime_value
FROM raw_customers c
LEFT JOIN history h ON c.id = h.customer_id
LEFT JOIN value v ON c.id = v.customer_id
"""


CUSTOMERS_MART_SQL = customers_mart_sql()
ORDERS_MART_SQL = orders_mart_sql()
CUSTOMERS_MART_TRUNCATING_SQL = customers_mart_sql(truncate=True)
ORDERS_MART_TRUNCATING_SQL = orders_mart_sql(truncate=True)
GENERATED_COLUMNS_METHODS = ("credit_card", "bank_transfer", "coupon", "gift_card", "store_credit")
GENERATED_COLUMNS_SQL = orders_mart_sql(GENERATED_COLUMNS_METHODS)

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT c.id AS customer_id, c.first_name, c.last_name FROM raw_customers c
WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.user_id = c.id)
"""
PAYMENTS_WITHOUT_ORDER_SQL = """
SELECT p.id AS payment_id, p.order_id, p.payment_method,
       CAST(CAST(p.amount AS DECIMAL(20,0)) * 0.01 AS DECIMAL(19,2)) AS amount
FROM raw_payments p
WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.id = p.order_id)
"""
ORDERS_UNKNOWN_CUSTOMER_SQL = """
SELECT o.id AS order_id, o.user_id AS customer_id, o.order_date, o.status FROM raw_orders o
WHERE NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.id = o.user_id)
"""
CUSTOMER_VALUE_RECONCILIATION_SQL = f"""
WITH cm AS ({CUSTOMERS_MART_SQL}), om AS ({ORDERS_MART_SQL}),
mv AS (SELECT customer_id, max(customer_lifetime_value) AS mart_value FROM cm GROUP BY customer_id),
ov AS (SELECT customer_id, CAST(sum(amount) AS DECIMAL(29,2)) AS orders_value FROM om
       WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT mv.customer_id, mv.mart_value, ov.orders_value,
       mv.mart_value IS NOT DISTINCT FROM ov.orders_value AS matches
FROM mv LEFT JOIN ov ON mv.customer_id = ov.customer_id
"""
