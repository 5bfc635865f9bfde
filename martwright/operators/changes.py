"""How the marts changed between two exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.status import normalize_status, stage_rank
from martwright.operators.marts import orders_mart_sql
from martwright.schemas import ORDER_STAGES

OLD, NEW = 1, 2


def customers_mart_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per customer id whose rows differ between two customers marts.

    Both marts are read once, side by side: equal rows meet in one group and carry a mark for
    each mart that has them, and so do equal names of an id. Rows repeated within a mart
    change nothing.
    """
    rows = old.withColumn("side", F.lit(OLD)).unionByName(new.withColumn("side", F.lit(NEW)))
    distinct = rows.groupBy(*old.columns).agg(F.bit_or("side").alias("sides"))
    measure = lambda side, column: F.max(F.when(F.col("sides").bitwiseAND(side) != 0, F.col(column)))
    measures = {
        f"{label}_{name}": (side, column)
        for name, column in (("number_of_orders", "number_of_orders"), ("lifetime_value", "customer_lifetime_value"))
        for label, side in (("old", OLD), ("new", NEW))
    }
    per_name = distinct.groupBy("customer_id", "first_name", "last_name").agg(
        F.bit_or("sides").alias("name_sides"),
        F.bool_or(F.col("sides") != OLD | NEW).alias("differs"),
        *(measure(side, column).alias(name) for name, (side, column) in measures.items()),
    )
    per_id = per_name.groupBy("customer_id").agg(
        F.bit_or("name_sides").alias("id_sides"),
        F.bool_or("differs").alias("differs"),
        F.bool_or(F.col("name_sides") != OLD | NEW).alias("names_differ"),
        *(F.max(name).alias(name) for name in measures),
    )
    change = F.when(F.col("id_sides") == NEW, "added").when(F.col("id_sides") == OLD, "removed").otherwise("changed")
    return per_id.where("differs").select(
        "customer_id",
        change.alias("change"),
        F.when(F.col("id_sides") == OLD | NEW, F.col("names_differ")).alias("name_changed"),
        *measures,
    )


# The same as SQL over two views of the mart, old_mart and new_mart.
CUSTOMERS_MART_CHANGES_SQL = """
WITH old_rows AS (SELECT DISTINCT * FROM old_mart), new_rows AS (SELECT DISTINCT * FROM new_mart),
differing AS ((FROM old_rows EXCEPT FROM new_rows) UNION (FROM new_rows EXCEPT FROM old_rows)),
names AS ((SELECT customer_id, first_name, last_name FROM old_rows EXCEPT SELECT customer_id, first_name, last_name FROM new_rows)
    UNION (SELECT customer_id, first_name, last_name FROM new_rows EXCEPT SELECT customer_id, first_name, last_name FROM old_rows)),
o AS (SELECT customer_id, any_value(number_of_orders) n, any_value(customer_lifetime_value) v FROM old_rows GROUP BY 1),
w AS (SELECT customer_id, any_value(number_of_orders) n, any_value(customer_lifetime_value) v FROM new_rows GROUP BY 1)
SELECT d.customer_id,
    CASE WHEN o.customer_id IS NULL THEN 'added' WHEN w.customer_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    CASE WHEN o.customer_id IS NOT NULL AND w.customer_id IS NOT NULL
         THEN d.customer_id IN (SELECT customer_id FROM names) END AS name_changed,
    o.n AS old_number_of_orders, w.n AS new_number_of_orders, o.v AS old_lifetime_value, w.v AS new_lifetime_value
FROM (SELECT DISTINCT customer_id FROM differing) d LEFT JOIN o USING (customer_id) LEFT JOIN w USING (customer_id)
"""


def orders_mart_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per order id whose distinct rows differ between two orders marts.

    Where an order has several statuses in a mart, its latest stage is given, then the greatest text.
    """
    rows = old.withColumn("side", F.lit(OLD)).unionByName(new.withColumn("side", F.lit(NEW)))
    distinct = rows.groupBy(*old.columns).agg(F.bit_or("side").alias("sides"))
    status = F.struct(stage_rank(normalize_status("status")).alias("rank"), "status")
    shown = F.when(F.col("status").isNotNull(), status)
    on = lambda side, value: F.max(F.when(F.col("sides").bitwiseAND(side) != 0, value))
    per_id = distinct.groupBy("order_id").agg(
        F.bit_or("sides").alias("id_sides"),
        F.bool_or(F.col("sides") != OLD | NEW).alias("differs"),
        *(on(side, shown).alias(f"{label}_shown") for label, side in (("old", OLD), ("new", NEW))),
        *(on(side, F.col("amount")).alias(f"{label}_amount") for label, side in (("old", OLD), ("new", NEW))),
    )
    change = F.when(F.col("id_sides") == NEW, "added").when(F.col("id_sides") == OLD, "removed").otherwise("changed")
    return per_id.where("differs").select(
        "order_id",
        change.alias("change"),
        F.col("old_shown.status").alias("old_status"),
        F.col("new_shown.status").alias("new_status"),
        "old_amount",
        "new_amount",
    )


_RANK_SQL = "coalesce(list_position({stages}, lower(trim(status))), 0)".format(stages=list(ORDER_STAGES))
_ORDER_SIDE_SQL = """
SELECT order_id, any_value(amount) AS amount,
       first(status ORDER BY status IS NULL, {rank} DESC, status DESC) AS status
FROM {rows} GROUP BY order_id
"""

ORDERS_MART_CHANGES_SQL = f"""
WITH old_rows AS (SELECT DISTINCT * FROM ({orders_mart_sql()})),
new_rows AS (SELECT DISTINCT * FROM ({orders_mart_sql(orders='later_orders', payments='later_payments')})),
differing AS (SELECT DISTINCT order_id FROM (
    (FROM old_rows EXCEPT FROM new_rows) UNION ALL (FROM new_rows EXCEPT FROM old_rows))),
o AS ({_ORDER_SIDE_SQL.format(rank=_RANK_SQL, rows='old_rows')}),
n AS ({_ORDER_SIDE_SQL.format(rank=_RANK_SQL, rows='new_rows')})
SELECT d.order_id, CASE WHEN o.order_id IS NULL THEN 'added' WHEN n.order_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.status AS old_status, n.status AS new_status, o.amount AS old_amount, n.amount AS new_amount
FROM differing d LEFT JOIN o USING (order_id) LEFT JOIN n USING (order_id)
"""
