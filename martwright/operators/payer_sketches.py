"""How many customers paid in any span of months, from one small summary for each month.

A month's summary is a theta sketch of the customers who paid for an order of that month. It has a fixed
greatest size. Sketches can be united and intersected, so any span of months, and those of its
customers who had paid before, are answered without reading the orders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Customers kept in a sketch, as a power of two. The standard error is one over the root of their number: 0.6 %.
SKETCH_SIZE = 15


def monthly_payers(raw_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """A sketch of the customers who paid for an order of each month: (month, payers)."""
    paid = raw_payments.select(F.col("order_id").alias("id")).where("id is not null").distinct()
    return (
        raw_orders.where("user_id is not null and order_date is not null")
        .join(paid, "id", "left_semi")
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("payers"))
    )


def paying_customers_by_period(summaries: DataFrame) -> DataFrame:
    """Paying and returning customers of every span of months, from the monthly summaries alone."""
    first, last = F.min("month"), F.max("month")
    months = summaries.agg(F.sequence(first, last, F.expr("interval 1 month")).alias("months")).select(
        F.explode("months").alias("from_month"), "months"
    )
    spans = months.select("from_month", F.explode(F.filter("months", lambda m: m >= F.col("from_month"))).alias("to_month"))
    united = F.theta_union_agg("payers", SKETCH_SIZE)
    # The number of months is that of the calendar, so all spans together are a small table.
    within = spans.join(summaries, F.col("month").between(F.col("from_month"), F.col("to_month")))
    within = within.groupBy("from_month", "to_month").agg(united.alias("payers"))
    earlier = months.join(summaries, F.col("month") < F.col("from_month")).groupBy("from_month").agg(united.alias("earlier"))
    returning = F.theta_sketch_estimate(F.theta_intersection("payers", "earlier"))
    count = lambda estimate: F.coalesce(estimate.cast("double"), F.lit(0.0))
    return (
        spans.join(within, ["from_month", "to_month"], "left")
        .join(earlier, "from_month", "left")
        .select(
            "from_month",
            "to_month",
            count(F.theta_sketch_estimate("payers")).alias("paying_customers"),
            count(F.when(F.col("payers").isNotNull() & F.col("earlier").isNotNull(), returning)).alias("returning_customers"),
        )
    )
