"""Do customers come back: retention of monthly cohorts, and the chance of an order next month."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.marts import order_payment_total, units_sql
from martwright.sources import storage


def _month(date: Column) -> Column:
    return F.trunc(date, "month")


def customer_cohort_retention(stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Per month of first order and month since: customers who ordered, their share, and what they paid.

    Orders without a customer or date do not count. Orders are first reduced to a row for each
    customer and month, which bounds the rows that any later step sees of one customer.
    """
    paid = order_payment_total(stg_payments).select("order_id", "total_amount")
    monthly = (
        stg_orders.where("customer_id is not null and order_date is not null")
        .join(paid, "order_id", "left")
        .groupBy("customer_id", _month(F.col("order_date")).alias("month"))
        .agg(F.sum("total_amount").alias("paid"))
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    months = lambda date: F.year(date) * 12 + F.month(date)
    cohorts = (
        monthly.withColumn("cohort_month", first)
        .groupBy("cohort_month", (months("month") - months("cohort_month")).cast("int").alias("months_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("paid").cast("decimal(29,2)").alias("paid_amount"))
    )
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / size).alias("retention"),
        "paid_amount",
    )


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH dated AS (SELECT id, user_id, date_trunc('month', order_date)::DATE AS month FROM raw_orders
               WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
paid AS (SELECT order_id, sum(amount) AS cents FROM raw_payments GROUP BY 1),
cohort AS (SELECT user_id, min(month) AS cohort_month FROM dated GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT user_id) AS active_customers, count(DISTINCT user_id) / any_value(cohort_size) AS retention,
       {units_sql('sum(cents)')} AS paid_amount
FROM dated JOIN cohort USING (user_id) JOIN sizes USING (cohort_month) LEFT JOIN paid ON paid.order_id = dated.id
GROUP BY cohort_month, month
"""

REORDER_FEATURES = ("log_orders", "log_recent_orders", "days_since", "known_days", "log_paid")
RECENT_DAYS = 90


def _history(orders: DataFrame, before: dt.date) -> list[Column]:
    """What is known of a customer's orders before a date; for customers without any, all zero but the gaps."""
    known = F.col("order_date") < F.lit(before)
    days = lambda date: F.coalesce(F.datediff(F.lit(before), date), F.lit(10_000)).cast("double")
    count = lambda which: F.log1p(F.count(F.when(which, 1))).cast("double")
    return [
        count(known).alias("log_orders"),
        count(known & (F.col("order_date") >= F.lit(before - dt.timedelta(days=RECENT_DAYS)))).alias("log_recent_orders"),
        F.log1p(days(F.max(F.when(known, F.col("order_date"))))).alias("days_since"),
        F.log1p(days(F.min(F.when(known, F.col("order_date"))))).alias("known_days"),
        F.log1p(F.greatest(F.coalesce(F.sum(F.when(known, F.col("total_amount"))), F.lit(0)), F.lit(0)).cast("double")).alias(
            "log_paid"
        ),
    ]


def customer_reorder_model(
    stg_customers: DataFrame, stg_orders: DataFrame, stg_payments: DataFrame, later_orders: DataFrame, month: dt.date
) -> DataFrame:
    """Each customer id with the estimated chance of an order in ``month``, and whether one followed.

    The model learns from the month before: what was known of each customer when it began, and who
    ordered in it. ``month`` is its first day. ``later_orders`` (user_id, order_date) only tells what followed.
    """
    last_month = (month - dt.timedelta(days=1)).replace(day=1)
    next_month = (month + dt.timedelta(days=31)).replace(day=1)
    location = storage.new_location(stg_orders.sparkSession, "reorder_features")
    customers = stg_customers.select("customer_id").distinct()
    paid = order_payment_total(stg_payments).select("order_id", "total_amount")
    orders = storage.store(
        stg_orders.where("customer_id is not null").join(paid, "order_id", "left").select("customer_id", "order_date", "total_amount"),
        f"{location}/orders",
    )

    def features(before: dt.date, *more: Column) -> DataFrame:
        found = orders.groupBy("customer_id").agg(*_history(orders, before), *more)
        blank = orders.limit(0).agg(*_history(orders, before)).first().asDict()
        return customers.join(found, "customer_id", "left").fillna(blank)

    ordered = F.max(((F.col("order_date") >= F.lit(last_month)) & (F.col("order_date") < F.lit(month))).cast("double"))
    training = storage.store(features(last_month, ordered.alias("label")).fillna(0.0, ["label"]), f"{location}/training")
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(REORDER_FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=200),
        ]
    ).fit(training)
    followed = (
        later_orders.where((F.col("order_date") >= F.lit(month)) & (F.col("order_date") < F.lit(next_month)))
        .select(F.col("user_id").alias("customer_id"), F.lit(True).alias("followed"))
        .distinct()
    )
    scored = model.transform(features(month, F.count("*").alias("past_orders")))
    return scored.join(followed, "customer_id", "left").select(
        "customer_id",
        vector_to_array("probability")[1].alias("reorder_probability"),
        F.coalesce("past_orders", F.lit(0)).cast("bigint").alias("past_orders"),
        F.coalesce("followed", F.lit(False)).alias("reordered"),
    )
