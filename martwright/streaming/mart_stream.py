"""The customers mart kept current while orders and payment files stream in.

Orders are received again when they change; the state keeps the newest row of each order id, so an
order that moved to another customer leaves the old one. Payments are merged by payment id as in
``payment_stream``. After each run the mart is built from the two current tables and takes the place of
the stored one. Orders and payments may arrive in any order and however late: they meet in the build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright import schemas
from martwright.operators import marts, payment_files, staging
from martwright.sources import storage
from martwright.streaming import changelog
from martwright.streaming.payment_stream import COMPACT_AFTER, PaymentMerge
from martwright.streaming.runs import read_stream, run_for_each_batch

ORDER_KEY = ["order_id"]
ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
    ]
)


def newest_orders(orders: DataFrame) -> DataFrame:
    """Per order id the row received last; of equal times the one with the greatest customer, then date."""
    newest = orders.groupBy(F.col("id").alias("order_id")).agg(
        F.max(F.struct("loaded_at", "user_id", "order_date")).alias("row")
    )
    return newest.select("order_id", F.col("row.user_id").alias("customer_id"), F.col("row.order_date").alias("order_date"))


def run_customers_mart(
    spark: SparkSession,
    orders_source: str,
    payments_source: str,
    store: str,
    raw_customers: DataFrame,
    raw_payments: DataFrame,
) -> DataFrame:
    """Take in what has arrived since the last run and return the customers mart stored under ``store``.

    ``raw_payments`` is the export that the first run starts from. Malformed payment lines go to the
    quarantine under ``<store>/payments/quarantine``. A run that stopped midway is finished by the next.
    """
    log = f"{store}/orders"
    run_for_each_batch(
        newest_orders(read_stream(spark, "later_orders", orders_source)),
        lambda batch, batch_id: changelog.write_batch(batch, log, batch_id),
        f"{store}/checkpoint-orders",
    )
    changelog.compact(spark, log, ORDER_SCHEMA, lambda rows: changelog.latest(rows, ORDER_KEY), COMPACT_AFTER)
    merge = PaymentMerge(spark, f"{store}/payments", raw_payments)
    merge.run(payments_source)

    orders = changelog.read_table(spark, log, ORDER_SCHEMA, ORDER_KEY)
    payments = staging.stg_payments(payment_files.as_raw_payments(merge.stored_payments()))
    mart = marts.customers_mart(staging.stg_customers(raw_customers), orders, payments)
    storage.write_table(mart, f"{store}/customers")
    return storage.read_table(spark, f"{store}/customers", schemas.CUSTOMERS_MART)
