"""Declared schemas of the raw inputs and the eight pipeline tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Payment methods that get their own column in the orders mart, in column order.
DEFAULT_PAYMENT_METHODS = ("credit_card", "coupon", "bank_transfer", "gift_card")

# Lifecycle stages of an order, earliest first.
ORDER_STAGES = ("placed", "shipped", "completed", "return_pending", "returned")

# Header line of an arriving payment CSV file.
PAYMENT_FILE_HEADER = "id,order_id,payment_method,amount"

UNIT_AMOUNT = T.DecimalType(19, 2)
SUMMED_AMOUNT = T.DecimalType(29, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_CUSTOMERS = _struct(
    ("id", T.LongType()), ("first_name", T.StringType()), ("last_name", T.StringType())
)
RAW_ORDERS = _struct(
    ("id", T.LongType()),
    ("user_id", T.LongType()),
    ("order_date", T.DateType()),
    ("status", T.StringType()),
)
RAW_PAYMENTS = _struct(
    ("id", T.LongType()),
    ("order_id", T.LongType()),
    ("payment_method", T.StringType()),
    ("amount", T.LongType()),
)
PAYMENT_FILES = _struct(
    ("file_name", T.StringType()), ("line_no", T.LongType()), ("line", T.StringType())
)
ORDER_STATUS_UPDATES = _struct(
    ("order_id", T.LongType()),
    ("status", T.StringType()),
    ("changed_at", T.TimestampType()),
    ("loaded_at", T.TimestampType()),
)

STG_CUSTOMERS = _struct(
    ("customer_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
)
STG_ORDERS = _struct(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("order_date", T.DateType()),
    ("status", T.StringType()),
)
STG_PAYMENTS = _struct(
    ("payment_id", T.LongType()),
    ("order_id", T.LongType()),
    ("payment_method", T.StringType()),
    ("amount", UNIT_AMOUNT),
)
CUSTOMERS_MART = _struct(
    ("customer_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("first_order", T.DateType()),
    ("most_recent_order", T.DateType()),
    ("number_of_orders", T.LongType()),
    ("customer_lifetime_value", SUMMED_AMOUNT),
)


def orders_mart_schema(methods=DEFAULT_PAYMENT_METHODS) -> T.StructType:
    """Schema of the orders mart for a list of payment methods."""
    return _struct(
        ("order_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("order_date", T.DateType()),
        ("status", T.StringType()),
        *[(f"{m}_amount", SUMMED_AMOUNT) for m in methods],
        ("amount", SUMMED_AMOUNT),
    )


ORDERS_MART = orders_mart_schema()

# Raw inputs by table name.
RAW_TABLES = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_orders": RAW_ORDERS,
    "raw_payments": RAW_PAYMENTS,
}

# Every input table the reports read, by table name.
INPUT_TABLES = {
    **RAW_TABLES,
    "payment_files": PAYMENT_FILES,
    "order_status_updates": ORDER_STATUS_UPDATES,
}

# The same exports taken again later; orders then carry when they were placed and received.
LATER_ORDERS = _struct(
    *((f.name, f.dataType) for f in RAW_ORDERS),
    ("placed_at", T.TimestampType()),
    ("loaded_at", T.TimestampType()),
)
LATER_TABLES = {
    "later_customers": RAW_CUSTOMERS,
    "later_orders": LATER_ORDERS,
    "later_payments": RAW_PAYMENTS,
}
# The log of commits to stored tables, and the files found in the storage.
STORAGE_TABLES = {
    "storage_commits": _struct(
        ("commit_id", T.LongType()),
        ("location", T.StringType()),
        ("kind", T.StringType()),
        ("folded_through", T.LongType()),
        ("committed_at", T.TimestampType()),
    ),
    "storage_files": _struct(("path", T.StringType()), ("commit_id", T.LongType()), ("size_bytes", T.LongType())),
}
READABLE_TABLES = {**INPUT_TABLES, **LATER_TABLES, **STORAGE_TABLES}

# The eight tables of the pipeline, in build order.
PIPELINE_TABLES = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_orders": RAW_ORDERS,
    "raw_payments": RAW_PAYMENTS,
    "stg_customers": STG_CUSTOMERS,
    "stg_orders": STG_ORDERS,
    "stg_payments": STG_PAYMENTS,
    "customers": CUSTOMERS_MART,
    "orders": ORDERS_MART,
}
